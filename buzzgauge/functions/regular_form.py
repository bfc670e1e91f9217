"""Vectorized fast-path check for messages that Spark's JSON reader decodes correctly.

That reader is fast and accepts single quotes, but it is lenient: it coerces numbers in string fields
and ignores trailing content. A message takes the fast path (is *regular*) if it is a single object, formatted
as by `repr` or `json.dumps`, whose known fields match the schema's types. The check may reject
a valid message, which then falls back to the slower parser in `literals`. It must never accept an invalid one.

Arrow matches a regex in one step per byte. For a pattern of this size, that is several times faster than `rlike`.
"""

import re
from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructType,
)

_INTEGER_PATTERN = r"-?(?:0|[1-9]\d{0,17})"
_FLOAT_PATTERN = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:e[+-]?\d\d?)?"
# Maximum nesting depth of lists and objects on the fast path. Matches the depth of a post.
_MAX_DEPTH = 4

# Python constants and their JSON equivalents. Fast-path strings can't contain a raw tab, so the tab acts
# as a marker: a message fails the check if a replacement also occurred inside a caption.
_CONSTANT_REPLACEMENTS = {
    ": True": ":\ttrue",
    ": False": ":\tfalse",
    ": None": ":\tnull",
}
# Matches a tab in the original payload, or a name or number long enough that the reader might reject it.
_UNSAFE_PATTERN = r"\t|\w{300}"

_STRING_PATTERN = re.compile(r"""'((?:[^'\\]+|\\.)*)'|"(?:[^"\\]+|\\.)*\"""")


class _Dialect(NamedTuple):
    """Patterns for the tokens that differ between JSON and Python literals."""

    quote: str
    text: str
    boolean: str
    null: str


def _string_pattern(quote: str, escapes: str) -> str:
    """Build a pattern for a quoted string, allowing only escapes that the JSON reader decodes correctly."""
    return rf"{quote}(?:[^{quote}\\\x00-\x1f]|\\[\\bfnrt{escapes}]|\\u[[:xdigit:]]{{4}})*{quote}"


_JSON_DIALECT = _Dialect(
    quote='"', text=_string_pattern('"', '"/'), boolean="true|false", null="null"
)
_PYTHON_DIALECT = _Dialect(
    quote="'",
    text=_string_pattern("'", "'") + "|" + _string_pattern('"', '"'),
    boolean=r"\ttrue|\tfalse",
    null=r"\tnull",
)


def build_fast_path_patterns(
    schema: StructType, python_literals: bool = True
) -> list[str]:
    """Build the patterns that `regular_texts` uses to match fast-path messages for `schema`, one per dialect."""
    dialects = (_PYTHON_DIALECT, _JSON_DIALECT) if python_literals else (_JSON_DIALECT,)
    return [
        rf"\A{_typed_value_pattern(schema, dialect, _MAX_DEPTH)}\z"
        for dialect in dialects
    ]


def slices(payloads: pa.Array, size: int) -> list[slice]:
    """Split a batch at message boundaries into slices of at most `size` bytes, not counting each one's last message."""
    lengths = pc.binary_length(payloads).fill_null(0).to_numpy()
    _, start_indices = np.unique(
        (lengths.cumsum() - lengths) // size, return_index=True
    )
    return [
        slice(*bounds) for bounds in pairwise([*start_indices.tolist(), len(payloads)])
    ]


def regular_texts(utf8_payloads: pa.Array, patterns: Sequence[str]) -> pa.Array:
    """Return each fast-path message as text normalized for the JSON reader, and null for all other messages."""
    texts = utf8_payloads
    for python_token, json_token in _CONSTANT_REPLACEMENTS.items():
        texts = pc.replace_substring(texts, python_token, json_token)
    # Add trailing commas so the pattern only has to include each item's subpattern once.
    comma_terminated = pc.replace_substring(
        pc.replace_substring(texts, "}", ",}"), "]", ",]"
    )
    is_well_formed = reduce(
        pc.or_,
        [pc.match_substring_regex(comma_terminated, pattern) for pattern in patterns],
    )
    is_fast_path = pc.and_not(
        is_well_formed, pc.match_substring_regex(utf8_payloads, _UNSAFE_PATTERN)
    )
    return pc.if_else(is_fast_path, texts, None).cast(pa.string())


def normalize_quotes(texts: pa.Array) -> pa.Array:
    """Convert `regular_texts` output to strict JSON. Only texts with double or escaped quotes are handled per row."""
    needs_requoting = pc.match_substring_regex(texts, r""""|\\'""").fill_null(False)
    requoted = [
        _STRING_PATTERN.sub(_requote, text)
        for text in texts.filter(needs_requoting).to_pylist()
    ]
    double_quoted = pc.replace_substring(texts, "'", '"')
    return pc.replace_with_mask(
        double_quoted, needs_requoting, pa.array(requoted, pa.string())
    )


def _requote(string: re.Match) -> str:
    content = string[1]
    return (
        string[0]
        if content is None
        else '"' + content.replace("\\'", "'").replace('"', '\\"') + '"'
    )


def _typed_value_pattern(kind: DataType, dialect: _Dialect, depth: int) -> str:
    """Build a pattern for a value of the Spark type `kind`. Objects may have missing or unknown fields."""

    def nullable_pattern(data_type: DataType) -> str:
        return f"{_typed_value_pattern(data_type, dialect, depth - 1)}|{dialect.null}"

    if isinstance(kind, StructType):
        members = [
            _member_pattern(field.name, nullable_pattern(field.dataType), dialect)
            for field in kind
        ]
        members.append(
            _member_pattern(
                _unknown_name_pattern(kind.names),
                _any_value_pattern(dialect, depth - 1),
                dialect,
            )
        )
        return _collection_pattern("{", "|".join(members), "}")
    if isinstance(kind, ArrayType):
        return _collection_pattern("[", nullable_pattern(kind.elementType), "]")
    return {
        StringType: dialect.text,
        BooleanType: dialect.boolean,
        LongType: _INTEGER_PATTERN,
        DoubleType: _FLOAT_PATTERN,
    }[type(kind)]


def _any_value_pattern(dialect: _Dialect, depth: int) -> str:
    """Build a pattern for a value of any type, with lists and objects nested up to `depth` levels."""
    scalar = f"{dialect.text}|{_FLOAT_PATTERN}|{dialect.boolean}|{dialect.null}"
    if depth <= 0:
        return scalar
    nested = _any_value_pattern(dialect, depth - 1)
    return "|".join(
        [
            scalar,
            _collection_pattern("[", nested, "]"),
            _collection_pattern("{", _member_pattern(r"\w*", nested, dialect), "}"),
        ]
    )


def _unknown_name_pattern(known_names: Sequence[str]) -> str:
    """Build a pattern for any field name not in `known_names`, recursing on shared prefixes."""
    initials = "".join(sorted({name[:1] for name in known_names}))
    prefix_patterns = [
        initial
        + _unknown_name_pattern(
            [name[1:] for name in known_names if name[:1] == initial]
        )
        for initial in initials
    ]
    other_initial_pattern = rf"[^\W{initials}]\w*"
    return f"(?:{'|'.join([other_initial_pattern, *prefix_patterns])})" + (
        "" if "" in known_names else "?"
    )


def _member_pattern(name: str, value: str, dialect: _Dialect) -> str:
    return f"{dialect.quote}{name}{dialect.quote}: ?(?:{value})"


def _collection_pattern(
    open_bracket: str, item_pattern: str, close_bracket: str
) -> str:
    """Build a pattern for comma-terminated items in brackets. An empty collection contains only the comma."""
    return rf"\{open_bracket}(?:,|(?:(?:{item_pattern}), ?)+)\{close_bracket}"

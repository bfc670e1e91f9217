"""Fallback parser that decodes a single message in Python without executing its contents.

`decoding` uses it only for messages that Spark's JSON reader may not parse correctly.
"""

import ast
import json
import math
import sys
import warnings
from collections.abc import Iterator
from contextlib import contextmanager, suppress

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StructType,
)

_PARSE_ERRORS = (
    ValueError,
    SyntaxError,
    TypeError,
    OverflowError,
    MemoryError,
    RecursionError,
)


@contextmanager
def integers_of_any_length() -> Iterator[None]:
    """Disable Python's digit limit for integer string conversion inside a `with` block."""
    previous_limit = sys.get_int_max_str_digits()
    sys.set_int_max_str_digits(0)
    try:
        yield
    finally:
        sys.set_int_max_str_digits(previous_limit)


def parse_object(
    payload: bytes | None, python_literals: bool = True
) -> tuple[dict | None, str | None]:
    """Parse a JSON object or Python dict literal. Return `(object, None)`, or `(None, reason)` on failure."""
    if not payload:
        return None, "empty"
    try:
        text = payload.decode()
    except UnicodeDecodeError:
        return None, "not_utf8"
    for parse in (_parse_json, _parse_literal) if python_literals else (_parse_json,):
        try:
            value = parse(text)
        except _PARSE_ERRORS:
            continue
        return (value, None) if isinstance(value, dict) else (None, "not_object")
    return None, "unparsable"


def conform_to_schema(value: object, kind: DataType) -> object:
    """Conform `value` to the Spark type `kind`, dropping unknown fields and replacing mistyped values with null."""
    if isinstance(kind, StructType):
        return (
            {f.name: conform_to_schema(value.get(f.name), f.dataType) for f in kind}
            if type(value) is dict
            else None
        )
    if isinstance(kind, ArrayType):
        return (
            [conform_to_schema(item, kind.elementType) for item in value]
            if type(value) in (list, tuple)
            else None
        )
    if isinstance(kind, LongType):
        return value if type(value) is int and -(2**63) <= value < 2**63 else None
    if isinstance(kind, DoubleType):
        return (
            float(value)
            if type(value) is float
            or (type(value) is int and value.bit_length() < 1024)
            else None
        )
    return (
        value
        if type(value) is (bool if isinstance(kind, BooleanType) else str)
        else None
    )


def to_strict_json(value: object) -> str:
    """Serialize a literal as strict JSON. Tuples and sets become arrays; unsupported types use their `repr`."""
    with suppress(TypeError, ValueError):
        return json.dumps(value, allow_nan=False)
    if isinstance(value, dict):
        members = [
            f"{json.dumps(_stringify_key(key))}:{to_strict_json(item)}"
            for key, item in value.items()
        ]
        return "{" + ",".join(members) + "}"
    if isinstance(value, (list, tuple, set)):
        items = [to_strict_json(item) for item in value]
        return "[" + ",".join(sorted(items) if isinstance(value, set) else items) + "]"
    if isinstance(value, float) and math.isinf(value):
        return "1e999" if value > 0 else "-1e999"
    return json.dumps(value, default=repr)


def _stringify_key(key: object) -> str:
    return key if isinstance(key, str) else to_strict_json(key)


def _parse_json(text: str) -> object:
    def reject_constant(name: str) -> None:
        raise ValueError(f"{name} is not JSON")

    return json.loads(text, parse_constant=reject_constant)


def _parse_literal(text: str) -> object:
    with warnings.catch_warnings():
        warnings.simplefilter("ignore")
        return ast.literal_eval(text.strip(" \t\r\n"))

"""Tokenize Arrow text arrays within a task, in chunks to bound memory usage."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from buzzgauge.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    segment_sums,
    slice_by_size,
)

CHUNK_BYTES = 2 * 1024 * 1024
# Estimated per-row overhead, so that chunks of empty texts are bounded too.
_ROW_BYTES = 64


@dataclass(frozen=True)
class TokenizedTexts:
    """Flattened tokens of several texts, stored as `codes` into a `vocabulary`, with the token count per text."""

    vocabulary: pa.Array
    codes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def from_lists(cls, token_lists: pa.ListArray) -> Self:
        """Build from one token list per text, treating null lists as empty."""
        encoded = token_lists.flatten().dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            token_lists.value_lengths().fill_null(0).to_numpy(),
        )

    @classmethod
    def of(cls, texts: pa.Array, rewrites: Sequence[tuple[str, str]] = ()) -> Self:
        """Split on whitespace, then apply the (pattern, replacement) pairs to each distinct token and split again."""
        tokens = cls.from_lists(split_on_whitespace(texts))
        if not rewrites:
            return tokens
        rewritten = tokens.vocabulary
        for pattern, replacement in rewrites:
            rewritten = pc.replace_substring_regex(rewritten, pattern, replacement)
        subtokens = cls.from_lists(split_on_whitespace(rewritten))
        subtoken_counts = subtokens.lengths[tokens.codes]
        codes = subtokens.codes[
            concat_ranges(subtokens.offsets()[tokens.codes], subtoken_counts)
        ]
        return cls(
            subtokens.vocabulary, codes, segment_sums(subtoken_counts, tokens.lengths)
        )

    def offsets(self) -> np.ndarray:
        """Return each text's start offset in `codes`, followed by the end offset of the last text."""
        return lengths_to_offsets(self.lengths)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return parent_indices(self.lengths)

    def counted(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return per-text token frequencies as (text indices, codes, counts), ordered by text."""
        packed_keys, counts = np.unique(
            self.owners().astype(np.int64) << 32 | self.codes, return_counts=True
        )
        return packed_keys >> 32, packed_keys & 0xFFFFFFFF, counts


def split_on_whitespace(texts: pa.Array) -> pa.ListArray:
    """Split each text on ASCII whitespace, returning null for texts with no tokens."""
    trimmed = pc.ascii_trim_whitespace(texts)
    return pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def lookup_indices(strings: pa.Array, value_set: Iterable[str]) -> np.ndarray:
    """Return each string's index in `value_set`, or -1 if not found."""
    return (
        pc.index_in(strings, pa.array(list(value_set), strings.type))
        .fill_null(-1)
        .to_numpy()
    )


def estimate_row_bytes(texts: pa.Array) -> np.ndarray:
    """Estimate the size of each text's row in bytes."""
    return pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield chunks of about `CHUNK_BYTES` from batches with a `text` column. Texts are never split."""
    for batch in batches:
        for row_slice in slice_by_size(estimate_row_bytes(batch["text"]), CHUNK_BYTES):
            yield batch[row_slice]


def apply_in_batches(func: Callable[[pa.Array], pa.Array], texts: pa.Array) -> pa.Array:
    """Apply `func` to `texts` one chunk at a time and concatenate the results."""
    return pa.concat_arrays(
        [
            func(texts[row_slice])
            for row_slice in slice_by_size(estimate_row_bytes(texts), CHUNK_BYTES)
        ]
    )

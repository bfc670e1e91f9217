"""Incremental text fingerprints based on multiset hashing of paragraphs.

Each paragraph is hashed to a wide vector, and a text's fingerprint is their lane-wise sum modulo a power of two
(after Bellare and Micciancio, "A New Paradigm for Collision-Free Hashing", 1997). Paragraph order is irrelevant, and
inserting or deleting a paragraph adds or subtracts its vector without needing the rest of the text.

Four 64-bit lanes hold the paragraph count and three full-width sums. The 256 16-bit lanes accumulate small odd terms,
so they also form a random projection of the multiset, which `cosine_similarity` uses. The hash resists accidental
collisions, but not adversarial ones.

A paragraph is a non-empty line. Fingerprints are lowercase hex strings.
"""

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buzzgauge.llm.arrays import slice_by_size
from buzzgauge.llm.columns import doc_id, map_texts

_WIDE_LANES, _NARROW_LANES = 4, 256
_VECTOR_DTYPE = np.dtype(
    [("wide", ">u8", _WIDE_LANES), ("narrow", ">i2", _NARROW_LANES)]
)
_DIGEST_DTYPE = np.dtype(
    [("wide", "<u8", _WIDE_LANES), ("narrow", "i1", _NARROW_LANES)]
)
_PARAGRAPHS_PER_CHUNK = 10_000


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, the full-text `fingerprint` and `n_paragraphs` for each document."""
    fingerprints = docs.select(doc_id(), fingerprint("text").alias("fingerprint"))
    return fingerprints.withColumn("n_paragraphs", paragraph_count("fingerprint"))


def fingerprint(text: Column | str) -> Column:
    """Compute the fingerprint of a text. It is all zeros if the text is null or has no paragraphs."""
    return map_texts(_compute_fingerprints, "string", text)


def paragraph_count(fingerprints: Column | str) -> Column:
    """Extract the paragraph count from a fingerprint."""
    return F.conv(F.substring(fingerprints, 1, 16), 16, -10).cast("bigint")


def inserted(fingerprints: Column | str, paragraphs: Column | str) -> Column:
    """Return the fingerprint after inserting `paragraphs` at any position. A null fingerprint counts as empty text."""
    return _combine_fingerprints(fingerprints, fingerprint(paragraphs), np.add)


def deleted(fingerprints: Column | str, paragraphs: Column | str) -> Column:
    """Return the fingerprint after deleting `paragraphs`, which must be present in the original text."""
    return _combine_fingerprints(fingerprints, fingerprint(paragraphs), np.subtract)


def cosine_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the cosine similarity (0 to 1) of two texts' paragraph count vectors from their fingerprints.

    The result is exactly 1 for equal fingerprints, and 0 if only one text is empty. Otherwise the standard error is
    at most 1/16, unless a paragraph repeated over 2,000 times overflows the lanes and lowers the estimate.
    """

    @F.arrow_udf("double")
    def lane_cosine(left_hex: pa.Array, right_hex: pa.Array) -> pa.Array:
        left_vecs = _hex_to_vectors(left_hex)
        right_vecs = _hex_to_vectors(right_hex)
        a = left_vecs["narrow"].astype(np.int16)
        b = right_vecs["narrow"].astype(np.int16)
        ab, aa, bb = (
            np.einsum("ij,ij->i", x, y, dtype=np.float64)
            for x, y in [(a, b), (a, a), (b, b)]
        )
        return pa.array(
            np.where(
                left_vecs == right_vecs,
                1.0,
                np.clip(ab / np.sqrt(np.maximum(aa * bb, 1)), 0, 1),
            )
        )

    return lane_cosine(left, right)


def _compute_fingerprints(texts: pa.Array) -> pa.Array:
    lines = pc.split_pattern(texts, "\n")
    is_non_empty = pc.not_equal(lines.flatten(), "")
    paragraphs = lines.flatten().filter(is_non_empty).cast(pa.binary())
    text_indices = lines.value_parent_indices().filter(is_non_empty).to_numpy()
    sums = np.zeros(len(texts), _VECTOR_DTYPE)
    for chunk in slice_by_size(
        np.ones(len(text_indices), np.int8), _PARAGRAPHS_PER_CHUNK
    ):
        raw_digests = (
            hashlib.shake_128(paragraph).digest(_DIGEST_DTYPE.itemsize)
            for paragraph in paragraphs[chunk].to_pylist()
        )
        digests = np.frombuffer(bytearray().join(raw_digests), _DIGEST_DTYPE)
        digests["wide"][:, 0] = 1
        unique_indices, starts = np.unique(text_indices[chunk], return_index=True)
        sums["wide"][unique_indices] += np.add.reduceat(digests["wide"], starts)
        sums["narrow"][unique_indices] += np.add.reduceat(
            digests["narrow"] >> 3 | 1, starts, dtype=np.int16
        )
    return _vectors_to_hex(sums)


def _combine_fingerprints(
    left: Column | str, right: Column, operation: np.ufunc
) -> Column:
    @F.arrow_udf("string")
    def combine_lanes(left_hex: pa.Array, right_hex: pa.Array) -> pa.Array:
        result = _hex_to_vectors(left_hex)
        operand = _hex_to_vectors(right_hex)
        for field_name in _VECTOR_DTYPE.names:
            result[field_name] = operation(result[field_name], operand[field_name])
        return _vectors_to_hex(result)

    return combine_lanes(left, right)


def _hex_to_vectors(fingerprints: pa.Array) -> np.ndarray:
    return np.frombuffer(
        bytearray.fromhex(
            "".join(fingerprints.fill_null("00" * _VECTOR_DTYPE.itemsize).to_pylist())
        ),
        _VECTOR_DTYPE,
    )


def _vectors_to_hex(vectors: np.ndarray) -> pa.Array:
    return pa.array([vector.tobytes().hex() for vector in vectors], pa.string())

"""Word vectors by random indexing (Kanerva et al., 2000), pooled per text.

A word's *index vector* is a sparse vector of +1 and -1 entries derived from hashes of its spelling and shape, so it
needs no lookup table. Its *context vector* is the sum of its neighbours' index vectors across the corpus. Words are
hashed into a fixed number of context vectors, so the table size is independent of the corpus.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from buzzgauge.llm.arrays import mix64, lengths_to_offsets
from buzzgauge.llm.fitting import sum_over_corpus
from buzzgauge.llm.words import TokenizedTexts, hash_strings

DIMENSIONS = 64
CONTEXT_ROWS = 2**15
# Context vectors are quantised to integers so that their sums are order-independent.
CONTEXT_LENGTH = 127
# Mean index vector, mean context vector, and two repetition features.
POOLED_FEATURES = 2 * DIMENSIONS + 2

# Bytes of all other characters, in any script, are treated as lowercase letters.
_CHARACTER_CLASSES = [
    string.ascii_uppercase,
    string.digits,
    ".,;:'\"()-",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
]
_LONG_WORD_LENGTH = 16


def build_context_vectors(docs: DataFrame) -> np.ndarray:
    """Build the context vector table from all texts in `docs`, scaling each vector's norm to `CONTEXT_LENGTH`."""
    sums = sum_over_corpus(
        docs, _accumulate_contexts, CONTEXT_ROWS * DIMENSIONS
    ).reshape(CONTEXT_ROWS, DIMENSIONS)
    return np.rint(
        CONTEXT_LENGTH
        * sums
        / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1)
    ).astype(np.int8)


def pool_features(
    texts: pa.Array, contexts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a row of `POOLED_FEATURES` features and the word count for each text.

    Mean pooling cannot capture repetition, so two extra features measure how often adjacent words, and arbitrary
    pairs of words, are identical.
    """
    words = TokenizedTexts.of(texts)
    rows, dims, signs = _index_vectors(words.vocabulary)
    text_indices, codes, counts = words.counted()
    sums = np.zeros((len(texts), POOLED_FEATURES))
    for dim, sign in zip(dims, signs, strict=True):
        np.add.at(
            sums.ravel(),
            text_indices * POOLED_FEATURES + dim[codes],
            (sign[codes] * counts).astype(float),
        )
    offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    weights = counts.astype(float)
    for text_index, span in enumerate(map(slice, offsets, offsets[1:])):
        sums[text_index, DIMENSIONS:-2] = np.einsum(
            "w,wd->d", weights[span], contexts[rows[codes[span]]].astype(float)
        )
    sums[:, DIMENSIONS:-2] /= CONTEXT_LENGTH

    word_to_text = words.owners()
    is_adjacent_repeat = (words.codes[1:] == words.codes[:-1]) & (
        word_to_text[1:] == word_to_text[:-1]
    )
    word_counts = np.maximum(words.lengths, 1)
    sums[:, -2] = np.bincount(
        word_to_text[1:][is_adjacent_repeat], minlength=len(texts)
    )
    sums[:, -1] = np.sqrt(np.bincount(text_indices, counts * (counts - 1), len(texts)))
    return sums / word_counts[:, None], words.lengths


def _accumulate_contexts(table: np.ndarray, texts: pa.Array) -> None:
    words = TokenizedTexts.of(texts)
    rows, dims, signs = _index_vectors(words.vocabulary)
    bigram_starts = np.flatnonzero(np.diff(words.owners()) == 0)
    left = words.codes[bigram_starts].astype(np.intp)
    right = words.codes[bigram_starts + 1].astype(np.intp)
    for word, neighbour in [(left, right), (right, left)]:
        row_offsets = rows[word] * DIMENSIONS
        for dim, sign in zip(dims, signs, strict=True):
            np.add.at(
                table, row_offsets + dim[neighbour], sign[neighbour].astype(np.int64)
            )


def _index_vectors(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's row in the context table, and the dimensions and signs of its index vector entries.

    Spelling, character classes, trailing punctuation and length each contribute two entries.
    """
    byte_to_class = np.ones(256, np.uint8)
    for bit, characters in enumerate(_CHARACTER_CLASSES, 1):
        byte_to_class[list(characters.encode())] = 1 << bit
    offsets = lengths_to_offsets(pc.binary_length(vocabulary).to_numpy())
    word_bytes = np.frombuffer(vocabulary.buffers()[2] or b"", np.uint8, offsets[-1])
    class_masks = np.bitwise_or.reduceat(byte_to_class[word_bytes], offsets[:-1])
    last_bytes = word_bytes[offsets[1:] - 1]
    trailing_punctuation = np.where(
        np.isin(last_bytes, list(string.punctuation.encode())), last_bytes, 0
    )
    shape_features = [
        class_masks,
        trailing_punctuation,
        np.minimum(np.diff(offsets), _LONG_WORD_LENGTH),
    ]

    word_hashes = hash_strings(vocabulary)
    feature_hashes = [
        word_hashes,
        *(
            mix64(np.arange(256) + 256 * i)[feature]
            for i, feature in enumerate(shape_features)
        ),
    ]
    hash_bytes = np.stack(
        [
            (hashes >> np.uint64(shift)).astype(np.uint8)
            for hashes in feature_hashes
            for shift in [48, 56]
        ]
    )
    signs = np.where(hash_bytes < 128, 1, -1).astype(np.int8)
    return (
        (word_hashes % np.uint64(CONTEXT_ROWS)).astype(np.intp),
        hash_bytes % DIMENSIONS,
        signs,
    )

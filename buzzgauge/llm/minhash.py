"""Executor-side near-duplicate detection: shingling, MinHash signatures, candidate pruning and exact verification."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from buzzgauge.llm.arrays import (
    mix64,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    window_hashes,
)
from buzzgauge.llm.words import TokenizedTexts, hash_strings

SIGNATURE_TYPE = np.dtype("<u2")


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH. Texts match if their sets of `shingle_words`-word shingles have Jaccard similarity >= `percent`%.

    A pair at the default threshold shares no band with probability (1 - 0.75^5)^40 = 2e-5, and one at 0.8 with 1e-7.
    Signatures are then compared `batch` values at a time. A pair is pruned once its posterior probability of reaching
    the threshold is low enough that the false negative risk across all stages is at most `miss_probability`.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 40
    rows: int = 5
    batch: int = 40
    miss_probability: float = 1e-5

    @property
    def length(self) -> int:
        """The number of values in a signature."""
        return self.bands * self.rows

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated 64-bit hashes of each text's distinct shingles, and the count per text.

        Texts are split on ASCII whitespace, with A-Z lowercased. A text with too few words is padded to one shingle.
        """
        words = TokenizedTexts.of(pc.ascii_lower(texts))
        width = self.shingle_words
        bounds = lengths_to_offsets(np.maximum(words.lengths, width))
        padded = np.zeros(bounds[-1], np.uint64)
        padded[concat_ranges(bounds[:-1], words.lengths)] = hash_strings(
            words.vocabulary
        )[words.codes]
        counts = np.where(words.lengths > 0, np.diff(bounds) - width + 1, 0)
        hashes = window_hashes(padded, width)[concat_ranges(bounds[:-1], counts)]
        offsets = lengths_to_offsets(counts)
        for span in map(slice, offsets, offsets[1:]):
            hashes[span].sort()
        is_first = np.ones(len(hashes), bool)
        is_first[1:] = hashes[1:] != hashes[:-1]
        is_first[offsets[:-1][counts > 0]] = True
        return hashes[is_first], segment_sums(is_first, counts, np.int64)

    def sign(self, texts: pa.Array) -> pa.Array:
        """Return a struct of `n_shingles` and `signature` per text. Signatures store 16 bits of each minimum hash."""
        shingles, sizes = self.shingles(texts)
        hashes = (shingles >> np.uint64(32)).astype(np.uint32) | 1
        starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
        min_hashes = np.empty((self.length, len(starts)), np.uint32)
        permuted = np.empty_like(hashes)
        for row, multiplier in zip(
            min_hashes, mix64(np.arange(self.length)).astype(np.uint32) | 1, strict=True
        ):
            np.minimum.reduceat(
                np.multiply(hashes, multiplier, out=permuted), starts, out=row
            )
        signatures = np.zeros((len(texts), self.length), SIGNATURE_TYPE)
        signatures[sizes > 0] = mix64(min_hashes.T).astype(SIGNATURE_TYPE)
        packed = pa.array(
            [signature.tobytes() for signature in signatures], pa.binary()
        )
        return pa.StructArray.from_arrays(
            [pa.array(sizes), packed], ["n_shingles", "signature"]
        )

    def signatures(self, packed: pa.Array) -> np.ndarray:
        """Unpack the binary signatures from `sign` into a matrix with one row per signature."""
        return np.frombuffer(
            b"".join(packed.to_numpy(zero_copy_only=False)), SIGNATURE_TYPE
        ).reshape(-1, self.length)

    def posterior(self, n_matches: int, n_compared: int) -> float:
        """Return the probability that a pair reaches the threshold, under a uniform prior on its similarity.

        The posterior is Beta(n_matches + 1, n_compared - n_matches + 1), whose upper tail is a binomial sum.
        """
        threshold = self.percent / 100
        trials = n_compared + 1
        return sum(
            math.comb(trials, k) * threshold**k * (1 - threshold) ** (trials - k)
            for k in range(n_matches + 1)
        )

    def looks(self) -> list[tuple[slice, int]]:
        """Return each pruning stage as a signature slice and the cumulative match count a pair needs to pass it."""
        batches = [
            slice(start, min(start + self.batch, self.length))
            for start in range(0, self.length, self.batch)
        ]
        stage_risk = self.miss_probability / len(batches)
        return [
            (
                batch,
                next(
                    (
                        k
                        for k in range(batch.stop)
                        if self.posterior(k, batch.stop) >= stage_risk
                    ),
                    batch.stop,
                ),
            )
            for batch in batches
        ]

    def first_shared_band(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the index of the first matching band for each pair of signatures. Assumes that there is one."""
        return (
            (left == right)
            .reshape(-1, self.bands, self.rows)
            .all(axis=2)
            .argmax(axis=1)
        )

    def confirm(
        self, texts: pa.Array, probes: np.ndarray, candidates: list[np.ndarray]
    ) -> Iterator[tuple[int, int]]:
        """Verify each probe's candidates by exact Jaccard similarity and yield a spanning forest of the matches.

        Probes, candidates and edge endpoints are indices into `texts`. Pairs that are already connected are skipped.
        """
        shingles, sizes = self.shingles(texts)
        vocab, codes = np.unique(shingles, return_inverse=True)
        offsets = lengths_to_offsets(sizes)
        in_probe = np.zeros(len(vocab), bool)
        components = np.arange(len(texts))
        for probe, targets in zip(probes, candidates, strict=True):
            targets = targets[components[targets] != components[probe]]
            if not len(targets):
                continue
            probe_codes = codes[offsets[probe] : offsets[probe + 1]]
            in_probe[probe_codes] = True
            overlap = segment_sums(
                in_probe[codes[concat_ranges(offsets[targets], sizes[targets])]],
                sizes[targets],
                np.int64,
            )
            in_probe[probe_codes] = False
            matches = targets[
                100 * overlap
                >= self.percent * (sizes[probe] + sizes[targets] - overlap)
            ]
            matched_components, first_indices = np.unique(
                components[matches], return_index=True
            )
            components[np.isin(components, matched_components)] = components[probe]
            yield from ((probe, target) for target in matches[first_indices])


def filter_candidate_pairs(
    stages: list[tuple[slice, int]],
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the row pairs of `signatures` that pass every `MinHash.looks` stage (Satuluri and Parthasarathy, 2012)."""
    n_matches = np.zeros(len(left), np.int32)
    for batch, min_matches in stages:
        n_matches += (signatures[left, batch] == signatures[right, batch]).sum(
            axis=1, dtype=np.int32
        )
        is_candidate = n_matches >= min_matches
        left = left[is_candidate]
        right = right[is_candidate]
        n_matches = n_matches[is_candidate]
    return left, right

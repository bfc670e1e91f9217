"""Compute corpus-wide counts for each block's n-grams without collecting the counts on a single node.

Each block sends its distinct n-grams and their local counts to the shards that own their hashes. Each shard sums the
counts and returns the totals to every block in request order. N-grams are identified by 64-bit hashes.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from buzzgauge.llm.arrays import mix64, lengths_to_offsets, pack, unpack
from buzzgauge.llm.blocks import LARGE_ROWS, iter_blocks, word_codes
from buzzgauge.llm.routing import route_requests, hash_to_shard
from buzzgauge.llm.words import hash_strings
from buzzgauge.session import materialize

# N-grams are counted separately for each flag, over the texts that have it set.
_FLAGS = ("trained", "deleted")
# Sentinel hashes for the start-of-text marker and the end-of-text token.
_START, _END = np.uint64(1), np.uint64(2)

_REQUEST_SCHEMA = (
    "shard bigint, block bigint, grams binary, trained binary, deleted binary"
)
_RESPONSE_SCHEMA = (
    "shard bigint, block bigint, trained binary, deleted binary, distinct_grams bigint"
)


class NgramBlock:
    """A block's texts flattened into one sequence of token hashes, including end tokens."""

    def __init__(self, stored: pa.StructScalar):
        self.number = stored["block"].as_py()
        self.rows = stored["rows"].values
        word_counts = stored["lengths"].values.to_numpy()
        word_hashes = hash_strings(stored["vocabulary"].values)[word_codes(stored)]
        self.lengths = word_counts.astype(np.int64) + 1
        self._tokens = np.insert(word_hashes, lengths_to_offsets(word_counts)[1:], _END)

    def marked(self, flag: str) -> np.ndarray:
        """Return a boolean mask of the tokens whose text has `flag` set."""
        return np.repeat(
            self.rows.field(flag).to_numpy(zero_copy_only=False), self.lengths
        )

    def grams(self) -> Iterator[np.ndarray]:
        """Yield the hashes of the n-grams ending at each token, for n = 1, 2 and so on."""
        ngrams = self._tokens
        while True:
            yield ngrams
            ngrams = np.roll(ngrams, 1)
            ngrams[lengths_to_offsets(self.lengths)[:-1]] = _START
            ngrams = mix64(ngrams)
            ngrams += self._tokens

    def counts(
        self, responses: pa.Table, order: int, with_deleted: bool
    ) -> list[np.ndarray]:
        """Decode the block's responses into the corpus count of the n-gram ending at each token, for each `n`."""
        counts = []
        for n, ngrams in enumerate(islice(self.grams(), order), 1):
            parts = responses.filter(pc.field("n") == n).sort_by("shard")
            corpus_counts = _unpack_parts(parts["trained"]) - (
                0 if with_deleted else _unpack_parts(parts["deleted"])
            )
            counts.append(corpus_counts[_unique_with_inverse(ngrams)[1]])
        return counts


def count_corpus_ngrams(
    blocks: DataFrame, n: int, num_shards: int, fan_out: int
) -> DataFrame:
    """Return materialized responses holding the corpus counts of each block's n-grams.

    The `distinct_grams` column sums to the number of distinct n-grams seen in training.
    """
    codec = _NgramCodec()

    def build_requests(shard_bits: int) -> DataFrame:
        def encode_requests(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in map(NgramBlock, iter_blocks(batches)):
                ngrams, inverse = _unique_with_inverse(
                    next(islice(block.grams(), n - 1, None))
                )
                counts = {
                    flag: np.bincount(
                        inverse[block.marked(flag)], minlength=len(ngrams)
                    )
                    for flag in _FLAGS
                }
                yield codec.ask(block.number, _NgramCounts(ngrams, counts), shard_bits)

        return blocks.mapInArrow(encode_requests, _REQUEST_SCHEMA)

    def aggregate_shard(requests: pa.Table) -> pa.Table:
        merged, indices = codec.merge(requests)
        return codec.reply(
            requests,
            _NgramTotals(
                merged.counts, int(np.count_nonzero(merged.counts["trained"]))
            ),
            indices,
        )

    def build_responses(requests: DataFrame) -> DataFrame:
        return materialize(
            requests.groupBy("shard").applyInArrow(aggregate_shard, _RESPONSE_SCHEMA),
            LARGE_ROWS,
        )

    return route_requests(codec, build_requests, build_responses, num_shards, fan_out)


class _NgramCounts(NamedTuple):
    hashes: np.ndarray
    counts: dict[str, np.ndarray]


class _NgramTotals(NamedTuple):
    counts: dict[str, np.ndarray]
    distinct_grams: int


class _NgramCodec:
    """`MessageCodec` for n-gram counts. Hashes are sorted, so delta encoding keeps requests small."""

    def ask(self, block_id: int, keys: _NgramCounts, shard_bits: int) -> pa.RecordBatch:
        shards = hash_to_shard(keys.hashes, shard_bits)
        starts = np.append(0, np.flatnonzero(shards[1:] != shards[:-1]) + 1)
        requests = {"shard": shards[starts], "block": np.full(len(starts), block_id)}
        requests["grams"] = [
            pack(np.diff(part, prepend=np.uint64(0)))
            for part in np.split(keys.hashes, starts[1:])
        ]
        requests |= {
            flag: list(map(pack, np.split(counts, starts[1:])))
            for flag, counts in keys.counts.items()
        }
        return pa.record_batch(requests)

    def merge(self, requests: pa.Table) -> tuple[_NgramCounts, Sequence[np.ndarray]]:
        requested_hashes = [
            np.cumsum(unpack(part.as_py(), np.uint64)) for part in requests["grams"]
        ]
        split_offsets = np.cumsum([len(part) for part in requested_hashes])[:-1]
        requested_hashes = np.concatenate(requested_hashes)
        unique_hashes, inverse = _unique_with_inverse(requested_hashes)
        counts = {
            flag: np.bincount(inverse, _unpack_parts(requests[flag])) for flag in _FLAGS
        }
        return _NgramCounts(unique_hashes, counts), np.split(inverse, split_offsets)

    def reply(
        self, requests: pa.Table, values: _NgramTotals, indices: Sequence[np.ndarray]
    ) -> pa.Table:
        counts = {
            flag: [pack(sums[part]) for part in indices]
            for flag, sums in values.counts.items()
        }
        distinct_counts = [values.distinct_grams] + [0] * (len(indices) - 1)
        routing_cols = {name: requests[name] for name in ["shard", "block"]}
        return pa.table({**routing_cols, **counts, "distinct_grams": distinct_counts})

    def read(self, responses: pa.Table) -> _NgramTotals:
        ordered = responses.sort_by("shard")
        return _NgramTotals(
            {flag: _unpack_parts(ordered[flag]) for flag in _FLAGS},
            pc.sum(ordered["distinct_grams"]).as_py(),
        )


def _unique_with_inverse(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique hashes and their inverse indices, using half the memory of `np.unique`."""
    sort_indices = np.argsort(hashes)
    sorted_hashes = hashes[sort_indices]
    is_first = np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]])
    inverse = np.empty(len(hashes), np.int32)
    inverse[sort_indices] = np.cumsum(is_first, dtype=np.int32) - 1
    return sorted_hashes[is_first], inverse


def _unpack_parts(parts: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([unpack(part.as_py()) for part in parts])

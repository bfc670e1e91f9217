"""Partition a corpus into shards, minimising the largest shard without splitting any group of documents.

Groups are ordered by hash, which also shuffles the corpus, and each shard is a contiguous range in that order.
Binary search finds the minimum capacity at which greedy packing fits within the requested number of shards.

The search avoids collecting all groups. It starts from the total sizes of hash ranges, treated as splittable at any
point, which gives a lower bound on the capacity. Spark then refines only the ranges that contain a split point. Once
every split point lies between two groups, the capacity is both feasible and a lower bound, and therefore optimal.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buzzgauge.llm.columns import bucketize, doc_id, text_hash
from buzzgauge.session import materialize

# Ranges with at most this many groups are split into individual groups. Affects only the plan, not the results.
MAX_COLLECTED_GROUPS = 4096
_HASH_DIGITS = 32
# Slots are numbered within about this many salt buckets (lanes), so that no task has to sort a whole shard or group.
_LANES = 2**16


class _HashRange(NamedTuple):
    """Total size and count of the groups whose hashes start with `prefix`."""

    prefix: str
    size: int
    groups: int


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    group: Column | str = "text",
    size: Column | None = None,
    carry: Sequence[Column] = (),
    listed_groups: int = MAX_COLLECTED_GROUPS,
) -> DataFrame:
    """Assign each row a zero-based `shard` and a consecutive zero-based `slot` within that shard.

    Returns `doc_id`, `size`, the `carry` columns, `shard` and `slot`.

    Rows with the same `group` string share a shard, with null treated as the empty string. `size` defaults to the
    text's UTF-8 byte length plus 1; null sizes and sizes below 1 count as 1. A group larger than the other shards gets
    its own shard, and the remaining groups are balanced across the rest. With few groups, trailing shards may be empty.
    Slots are ordered by a hash of the id, so duplicates are spread across their shard. The result is deterministic.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    size = F.greatest(
        (F.octet_length("text") + 1 if size is None else size).cast("bigint"), F.lit(1)
    )
    row = F.struct(doc_id(), size.alias("size"), *carry)
    hashed_df = materialize(
        docs.select(row.alias("row"), F.hex(text_hash(group)).alias("place"))
    )
    groups = materialize(
        hashed_df.groupBy("place").agg(F.sum("row.size").alias("size"))
    )
    shard = bucketize(
        F.col("place"), _compute_shard_boundaries(groups, num_shards, listed_groups)
    )
    salt = F.pmod(F.xxhash64("row.doc_id", "place"), max(1, _LANES // num_shards))
    salted_df = hashed_df.withColumns({"shard": shard, "lane": salt})

    bucket_counts = salted_df.groupBy("shard", "lane").agg(F.count("*").alias("rows"))
    first_slot = F.sum("rows").over(
        Window.partitionBy("shard").orderBy("lane")
    ) - F.col("rows")
    index_in_bucket = (
        F.row_number().over(
            Window.partitionBy("shard", "lane").orderBy("place", "row.doc_id")
        )
        - 1
    )
    # Safe to broadcast: one row per salt bucket, regardless of corpus size.
    bucket_offsets = F.broadcast(
        bucket_counts.select("shard", "lane", first_slot.alias("first_slot"))
    )
    numbered_df = salted_df.withColumn("in_lane", index_in_bucket).join(
        bucket_offsets, ["shard", "lane"]
    )
    return numbered_df.select(
        "row.*", "shard", (F.col("first_slot") + F.col("in_lane")).alias("slot")
    )


def write_shards(
    docs: DataFrame, path: str, num_shards: int, group: Column | str = "text"
) -> None:
    """Write a new Parquet table partitioned by `shard` and sorted by `slot`, with each full row in `document`."""
    assigned_df = assign_shards(
        docs, num_shards, group, carry=[F.struct("*").alias("document")]
    )
    assigned_df.select("shard", "slot", "document").orderBy(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)


def _compute_shard_boundaries(
    groups: DataFrame, num_shards: int, listed_groups: int
) -> list[str]:
    """Return the starting hash prefix of every shard after the first."""
    [(total_size, num_groups)] = groups.agg(F.sum("size"), F.count("*")).collect()
    ranges = [_HashRange("", total_size, num_groups)] if num_groups else []
    while True:
        offsets = list(
            accumulate((hash_range.size for hash_range in ranges), initial=0)
        )
        split_points = _find_split_points(ranges, offsets, num_shards)
        range_indices = [bisect_right(offsets, point) - 1 for point in split_points]
        ranges_to_split = {
            ranges[i]
            for i, point in zip(range_indices, split_points, strict=True)
            if offsets[i] != point
        }
        if not ranges_to_split:
            return [ranges[i].prefix for i in range_indices]
        ranges = sorted(
            set(ranges) - ranges_to_split
            | set(_split_ranges(groups, ranges_to_split, listed_groups))
        )


def _find_split_points(
    ranges: Sequence[_HashRange], offsets: Sequence[int], num_shards: int
) -> list[int]:
    """Return the split points, as cumulative sizes, from greedy packing at the minimum feasible capacity."""
    total_size = offsets[-1]

    def compute_shard_ends(capacity: int) -> list[int]:
        ends = [0]
        while ends[-1] < total_size and len(ends) <= num_shards:
            end = min(ends[-1] + capacity, total_size)
            range_index = bisect_right(offsets, end) - 1
            if end < total_size and ranges[range_index].groups == 1:
                end = (
                    offsets[range_index]
                    if offsets[range_index] > ends[-1]
                    else offsets[range_index + 1]
                )
            ends.append(end)
        return ends

    def is_feasible(capacity: int) -> bool:
        return compute_shard_ends(capacity)[-1] == total_size

    min_capacity = bisect_left(
        range(total_size + 1), True, lo=min(1, total_size), key=is_feasible
    )
    return compute_shard_ends(min_capacity)[1:-1]


def _split_ranges(
    groups: DataFrame, ranges: set[_HashRange], listed_groups: int
) -> list[_HashRange]:
    """Split each small range into individual groups, and each large range into up to 4,096 subranges."""

    def get_prefix_length(hash_range: _HashRange) -> int:
        if hash_range.groups <= listed_groups:
            return _HASH_DIGITS
        return len(hash_range.prefix) + next(
            (
                digits
                for digits in [1, 2]
                if hash_range.groups <= listed_groups * 16**digits
            ),
            3,
        )

    prefix_lengths = [
        (hash_range.prefix, get_prefix_length(hash_range)) for hash_range in ranges
    ]
    ranges_df = groups.sparkSession.createDataFrame(
        prefix_lengths, "old string, new int"
    )
    prefixes = [
        F.substring("place", 1, length)
        for length in {len(hash_range.prefix) for hash_range in ranges}
    ]
    # Safe to broadcast: at most one range per shard needs splitting.
    matched_df = groups.withColumn("old", F.explode(F.array(*prefixes))).join(
        F.broadcast(ranges_df), "old"
    )
    subranges_df = matched_df.groupBy(F.substring("place", 1, F.col("new"))).agg(
        F.sum("size"), F.count("*")
    )
    return [_HashRange(*row) for row in subranges_df.collect()]

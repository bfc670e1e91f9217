"""Joins with lookup tables of unknown size: broadcast joins for small tables, skew-aware shuffle joins otherwise."""

from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buzzgauge.session import get_shuffle_partitions

BROADCAST_LIMIT_SETTING = "spark.buzzgauge.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

# A key is hot if it accounts for at least this fraction of rows, so there are at most 200 hot keys.
HOT_KEY_FRACTION = 0.005
# Fraction of rows sampled to detect hot keys. Affects the query plan, never the result.
_SAMPLE_FRACTION = 0.01


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within `spark.buzzgauge.broadcastLimitBytes`."""
    [(size_bytes,)] = df.agg(F.sum(_estimate_row_bytes(df))).collect()
    return (size_bytes or 0) <= _get_broadcast_limit(df)


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    small: bool | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join a batch DataFrame with skewed keys to a lookup table; `how` is `inner` or one of the left joins.

    Broadcast the lookup if it fits the broadcast limit; otherwise use `salted_join` with `tasks`.
    In a loop, call `fits_broadcast` once and pass the result as `small` to skip repeated size checks.
    """
    if small is None:
        small = fits_broadcast(lookup)
    return (
        facts.join(F.broadcast(lookup), list(on), how)
        if small
        else salted_join(facts, lookup, on, how, tasks)
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    tasks: int | None = None,
) -> DataFrame:
    """Run a shuffle join, salting each hot key of `facts` across `tasks` partitions (default: the session setting).

    Only lookup rows for hot keys are replicated. A fact row's salt comes from its input partition id,
    so exact duplicates are also distributed.
    """
    num_salts = _salts_per_key(facts, on)
    join_keys = [*on, "salt"]
    facts = _with_salt(facts, num_salts)
    lookup = _explode_salts(lookup, num_salts)
    if tasks:
        facts = facts.repartition(tasks, *join_keys)
        lookup = lookup.repartition(tasks, *join_keys)
    return facts.join(lookup, join_keys, how).drop("salt")


def tiered_join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], frequency_col: str
) -> DataFrame:
    """Inner join to a lookup that has one row per key, with key frequencies in `frequency_col`.

    Broadcast as many of the most frequent keys as fit, and shuffle only the remaining fact rows.
    This scans `facts` twice, so it should be cheap to read.
    """
    tier = F.floor(4 * F.log1p(frequency_col))
    tier_sizes = sorted(
        lookup.groupBy(tier).agg(F.sum(_estimate_row_bytes(lookup))).collect(),
        reverse=True,
    )
    num_broadcast_tiers = bisect_right(
        list(accumulate(size for _, size in tier_sizes)), _get_broadcast_limit(lookup)
    )
    if num_broadcast_tiers in (0, len(tier_sizes)):
        return lookup_join(facts, lookup, on, small=num_broadcast_tiers > 0)
    is_frequent = tier >= tier_sizes[num_broadcast_tiers - 1][0]
    broadcast_lookup = F.broadcast(lookup.filter(is_frequent))
    infrequent_matches = facts.join(broadcast_lookup, list(on), "left_anti").join(
        lookup.filter(~is_frequent), list(on)
    )
    return facts.join(broadcast_lookup, list(on)).unionByName(infrequent_matches)


@contextmanager
def repeated_lookups(
    facts: DataFrame, on: Sequence[str], small: bool
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a reusable function that joins a lookup to `facts` like `lookup_join`, shuffling `facts` at most once."""
    if small:
        yield lambda lookup: lookup_join(facts, lookup, on, small=True)
        return
    num_salts = _salts_per_key(facts, on)
    cached_facts = cache_partitioned_by_key(_with_salt(facts, num_salts), [*on, "salt"])
    try:
        yield lambda lookup: cached_facts.join(
            _explode_salts(lookup, num_salts), [*on, "salt"]
        ).drop("salt")
    finally:
        cached_facts.unpersist()


def cache_partitioned_by_key(df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Cache `df` partitioned and sorted by `join_keys`, so joins on those keys shuffle only the other side.

    Lost partitions are recomputed. Call `unpersist` on the result after its last join.
    """
    cached_df = (
        df.repartition(get_shuffle_partitions(df.sparkSession), *join_keys)
        .sortWithinPartitions(*join_keys)
        .persist()
    )
    # Spark uses a cache's partitioning only after it is materialized.
    cached_df.count()
    return cached_df


def _get_broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )


def _estimate_row_bytes(df: DataFrame) -> Column:
    return F.octet_length(F.to_json(F.struct("*"))) + 8 * (len(df.columns) + 2)


def _salts_per_key(facts: DataFrame, on: Sequence[str]) -> Column:
    key_hash = F.xxhash64(*on)
    return F.when(
        key_hash.isin(_find_hot_keys(facts, key_hash)),
        4 * get_shuffle_partitions(facts.sparkSession),
    ).otherwise(1)


def _with_salt(facts: DataFrame, num_salts: Column) -> DataFrame:
    return facts.withColumn("salt", F.spark_partition_id() % num_salts)


def _explode_salts(lookup: DataFrame, num_salts: Column) -> DataFrame:
    return lookup.withColumn("salt", F.explode(F.sequence(F.lit(0), num_salts - 1)))


def _find_hot_keys(df: DataFrame, key: Column) -> list[int]:
    """Find keys reaching `HOT_KEY_FRACTION` of sampled rows in one fixed-memory pass. May return false positives."""
    [(hot_keys,)] = (
        df.select(key.alias("value"))
        .sample(_SAMPLE_FRACTION, 0)
        .freqItems(["value"], HOT_KEY_FRACTION)
        .collect()
    )
    return hot_keys

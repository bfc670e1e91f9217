"""Incrementally merge append-only sources into tables with one row per date and word."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buzzgauge.operators.baselines import deduplicate_baselines, rolling_baselines
from buzzgauge.operators.mentions import count_daily_mentions, sum_daily_counts
from buzzgauge.operators.posts import get_timestamped_facts
from buzzgauge.session import checkpoint_dataframe
from buzzgauge.sources.lake import Lake, get_distinct_dates
from buzzgauge.sources.tables import BASELINES, MERGED_WORD_COUNTS

MERGE_KEYS = ["date", "words"]

# Key in the `shares` map for counts that predate the archive. Other contributions are keyed by ingest date.
_HISTORICAL_SOURCE = "earlier"


def merge_historical_counts(counts: DataFrame, lake: Lake) -> None:
    """Merge append-only daily counts that predate the archive into the word count table."""
    _upsert_contributions(
        sum_daily_counts(counts).withColumn(
            "shares", F.create_map(F.lit(_HISTORICAL_SOURCE), "total_mentions")
        ),
        lake,
    )


def merge_archive_days(archive: DataFrame, lake: Lake) -> None:
    """Merge counts from complete archive partitions into the word count table; late posts add to earlier dates.

    Each row tracks the contribution of each ingest date. Reprocessing a date overwrites its
    contribution, so the merge is idempotent, even after a partial failure.
    """
    contribution = F.struct(F.col("ingest_date").cast("string"), "total_mentions")
    daily_counts = count_daily_mentions(get_timestamped_facts(archive), "ingest_date")
    _upsert_contributions(
        daily_counts.groupBy(MERGE_KEYS).agg(
            F.map_from_entries(F.collect_list(contribution)).alias("shares")
        ),
        lake,
    )


def read_merged_counts(lake: Lake) -> DataFrame:
    """Read the word count table with each row's archive merge action: `kept`, `inserted` or `updated`."""
    action = (
        F.when(~F.map_contains_key("shares", _HISTORICAL_SOURCE), "inserted")
        .when(F.size("shares") > 1, "updated")
        .otherwise("kept")
    )
    return lake.read(MERGED_WORD_COUNTS).select(
        *MERGE_KEYS, "total_mentions", action.alias("merge_action")
    )


def import_baselines(stats: DataFrame, lake: Lake) -> None:
    """Insert baselines from an append-only source for (date, word) keys missing from the baseline table."""
    lake.settle(BASELINES)
    lake.append(
        BASELINES,
        deduplicate_baselines(stats).join(
            lake.read(BASELINES), MERGE_KEYS, "left_anti"
        ),
    )


def upsert_baselines(counts: DataFrame, lake: Lake) -> DataFrame:
    """Upsert the rolling baselines of `counts` into the baseline table, preserving unmatched rows.

    Returns the table with each row's merge action for this run: `kept`, `inserted` or `updated`.
    """
    existing = lake.read(BASELINES).select(
        *MERGE_KEYS, F.lit("updated").alias("merge_action")
    )
    updates = (
        rolling_baselines(counts)
        .join(existing, MERGE_KEYS, "left")
        .fillna("inserted", ["merge_action"])
    )
    actions = lake.upsert(BASELINES, updates, MERGE_KEYS).select(
        *MERGE_KEYS, "merge_action"
    )
    return (
        lake.read(BASELINES)
        .join(actions, MERGE_KEYS, "left")
        .fillna("kept", ["merge_action"])
    )


def _upsert_contributions(updates: DataFrame, lake: Lake) -> None:
    """Upsert incoming `shares` entries into the stored maps. Only the affected dates are read and rewritten."""
    total = F.aggregate(
        F.map_values("shares"), F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    if not lake.exists(MERGED_WORD_COUNTS):
        lake.replace(MERGED_WORD_COUNTS, updates.withColumn("total_mentions", total))
        return
    updates = checkpoint_dataframe(
        updates.select(*MERGE_KEYS, F.col("shares").alias("offered"))
    )
    unchanged_shares = F.map_filter(
        "shares", lambda source, _: ~F.array_contains(F.map_keys("offered"), source)
    )
    merged_shares = F.coalesce(
        F.map_concat(unchanged_shares, F.col("offered")), "offered", "shares"
    )

    def apply_updates(existing: DataFrame) -> DataFrame:
        merged = existing.join(updates, MERGE_KEYS, "full").withColumn(
            "shares", merged_shares
        )
        return merged.withColumn("total_mentions", total)

    lake.revise(MERGED_WORD_COUNTS, get_distinct_dates(updates, "date"), apply_updates)

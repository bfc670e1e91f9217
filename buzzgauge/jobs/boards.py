"""Incrementally load archive partitions into the challenge, author, sound and musician leaderboards."""

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buzzgauge.jobs.daily import days_or_yesterday
from buzzgauge.operators.posts import with_post_facts
from buzzgauge.session import materialize
from buzzgauge.sources.lake import Lake
from buzzgauge.sources.tables import LEADERBOARD_KEYS, LEADERBOARD_SHARES, LEADERBOARDS


def load_leaderboards(
    archive_df: DataFrame, lake: Lake, days: Sequence[dt.date] | None = None
) -> None:
    """Load the given ingest dates (default: yesterday), replacing their previous leaderboard contributions.

    Each day's exact contribution to every total is stored, so no other archive partition is read and only event dates
    with old or new contributions from `days` are recomputed. Contributions are overwritten last, so a rerun after a
    failure finds the same affected dates.
    """
    days = days_or_yesterday(days)
    in_current_load = F.col("ingest_date").isin(days)
    contributions_df = materialize(
        _aggregate_contributions(archive_df.filter(in_current_load))
    )
    affected_df = contributions_df.unionByName(lake.read(LEADERBOARD_SHARES, days))
    # There are few distinct dates, so collecting them is safe. Posts without a timestamp have a null date.
    dates = [date for (date,) in affected_df.select("date").distinct().collect()]
    is_affected = F.col("date").isin([date for date in dates if date]) | (
        F.isnull("date") & F.lit(None in dates)
    )
    merged_df = contributions_df.unionByName(
        lake.read(LEADERBOARD_SHARES).filter(is_affected & ~in_current_load)
    )
    aggregations = [
        F.sum("engagement").try_cast("bigint").alias("total_engagement"),
        F.max("ingest_date").alias("last_ingest_date"),
    ]
    for board, key in LEADERBOARD_KEYS.items():
        totals_df = (
            merged_df.filter(F.col("board") == board)
            .groupBy("date", F.col("entry").alias(key))
            .agg(*aggregations)
        )
        lake.replace(LEADERBOARDS[key], totals_df, owned={"date": dates})
    lake.replace(LEADERBOARD_SHARES, contributions_df, owned={"ingest_date": days})


def read_leaderboards(lake: Lake) -> DataFrame:
    """Return the union of all four leaderboards, with `board` identifying the entity type of `entry`."""
    board_dfs = [
        lake.read(LEADERBOARDS[key]).select(F.lit(board), "*")
        for board, key in LEADERBOARD_KEYS.items()
    ]
    return reduce(DataFrame.union, board_dfs).toDF(
        "board", "date", "entry", "total_engagement", "last_ingest_date"
    )


def _aggregate_contributions(archive_df: DataFrame) -> DataFrame:
    """Sum engagement by ingest date, board, event date and entry in a single scan."""
    entries = [
        F.struct(F.lit(board).alias("board"), F.col(key).alias("entry"))
        for board, key in LEADERBOARD_KEYS.items()
    ]
    return (
        with_post_facts(archive_df)
        .select("ingest_date", "date", "engagement", F.inline(F.array(*entries)))
        .groupBy("ingest_date", "board", "date", "entry")
        .agg(F.sum(F.col("engagement").cast("decimal(20,0)")).alias("engagement"))
    )

"""Nightly job: load archive partitions into the daily tables, then rebuild the baselines."""

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buzzgauge.operators.baselines import (
    BASELINE_DAYS,
    get_trailing_counts,
    rolling_baselines,
)
from buzzgauge.operators.leaderboards import daily_engagement
from buzzgauge.operators.mentions import count_daily_mentions
from buzzgauge.operators.posts import flatten_posts
from buzzgauge.session import checkpoint_dataframe, materialize
from buzzgauge.sources.files import HadoopPath
from buzzgauge.sources.lake import Lake, get_distinct_dates
from buzzgauge.sources.tables import (
    BASELINES,
    COUNT_TAILS,
    LOADED_CHALLENGES,
    LOADED_WORD_COUNTS,
    POSTS,
    STALE_DATES,
)

# A run can skip the full history scan if its posts are at most this late. Affects performance only, not results.
EXPECTED_LATENESS = dt.timedelta(days=7)

# Maps each table in the daily load to the measure column summed in the load report.
LOADED_MEASURES = {
    POSTS: "engagement_count",
    LOADED_WORD_COUNTS: "total_mentions",
    LOADED_CHALLENGES: "total_engagement",
}


def yesterday() -> dt.date:
    """Return the last complete UTC day."""
    return dt.datetime.now(dt.UTC).date() - dt.timedelta(days=1)


def days_or_yesterday(days: Sequence[dt.date] | None) -> list[dt.date]:
    """Return the days a scheduled job should process, defaulting to yesterday."""
    return [yesterday()] if days is None else list(days)


def load_posts(archive: DataFrame, lake: Lake, days: Sequence[dt.date] = ()) -> None:
    """Overwrite the flattened post partitions found in `archive`, and clear any of `days` missing from it.

    Source and target are both partitioned by ingest date, so no shuffle is needed.
    """
    lake.replace(
        POSTS, flatten_posts(archive), rebalance=False, owned={"ingest_date": days}
    )


def load_days(
    archive: DataFrame, lake: Lake, days: Sequence[dt.date] | None = None
) -> None:
    """Load the given ingest dates (default: yesterday) into the post, word count and challenge tables.

    Each day is read from its own archive partition, aggregated independently and written to its own partitions.
    Reloading a day therefore overwrites only its rows, and a multi-day load is equivalent to sequential loads.
    Event dates these days have counts for, before or after the load, are marked stale for the next baseline refresh.
    """
    days = days_or_yesterday(days)
    partition_spec = {"ingest_date": days}
    _mark_stale_dates(lake, days)
    load_posts(archive.filter(F.col("ingest_date").isin(days)), lake, days)
    posts = lake.read(POSTS, days).withColumnRenamed("engagement_count", "engagement")
    lake.replace(
        LOADED_WORD_COUNTS,
        count_daily_mentions(posts, "ingest_date"),
        owned=partition_spec,
    )
    lake.replace(
        LOADED_CHALLENGES,
        daily_engagement(posts, "ingest_date", "challenge_name"),
        owned=partition_spec,
    )
    _mark_stale_dates(lake, days)


def build_load_report(lake: Lake) -> DataFrame:
    """Return the row count and measure total per daily table, ingest date and event date."""
    table_measures = [
        lake.read(table).select(F.lit(table.name), "ingest_date", "date", measure)
        for table, measure in LOADED_MEASURES.items()
    ]
    return (
        reduce(DataFrame.union, table_measures)
        .toDF("table_name", "ingest_date", "date", "measure")
        .groupBy("table_name", "ingest_date", "date")
        .agg(F.count("*").alias("row_count"), F.try_sum("measure").alias("total"))
    )


def read_count_history(
    lake: Lake, earlier_counts: DataFrame | None = None
) -> DataFrame:
    """Return the loaded word counts, unioned with any counts that predate the archive."""
    loaded = lake.read(LOADED_WORD_COUNTS).drop("ingest_date")
    return (
        loaded
        if earlier_counts is None
        else loaded.unionByName(earlier_counts.select(loaded.columns))
    )


def refresh_baselines(
    counts: DataFrame,
    lake: Lake,
    since: dt.date | None = None,
    rows: float | None = None,
) -> None:
    """Write the rolling baselines of `counts`. Pass `since` to skip earlier dates if their counts are unchanged.

    With a row count estimate in `rows`, `counts` is scanned only once. The estimate affects task count, not results.
    """
    if lake.exists(COUNT_TAILS):
        lake.replace(COUNT_TAILS, counts.limit(0), rebalance=False)
    _write_baselines(counts, lake, since, rows)


def run_nightly(
    archive: DataFrame,
    lake: Lake,
    days: Sequence[dt.date] | None = None,
    earlier_counts: DataFrame | None = None,
) -> None:
    """Load `days` and, on success, rewrite the baselines from the earliest date with changed counts.

    The result matches a full rebuild. After any failure, rerun for the same days. If `earlier_counts`
    has changed since the last run, call `refresh_baselines` once to rewrite all dates.

    A rare word's window frame can extend arbitrarily far back. To avoid shuffling the full history on every run, each
    word's trailing counts before a recent cutoff are stored and used in place of the older history until it changes.
    """
    load_days(archive, lake, days)
    history = read_count_history(lake, earlier_counts)
    baseline_dates = lake.days(BASELINES)
    if not baseline_dates or lake.version(BASELINES) is None:
        _write_baselines(history, lake, None)
        return
    since = min(
        [baseline_dates[-1], *get_distinct_dates(lake.read(STALE_DATES), "date")]
    )
    watermark = max(lake.days(POSTS), default=since) - EXPECTED_LATENESS
    tails_cutoff = _get_tails_cutoff(lake)
    if tails_cutoff and tails_cutoff <= min(since, watermark):
        history = materialize(
            history.filter(F.col("date") >= tails_cutoff).unionByName(
                lake.read(COUNT_TAILS)
            )
        )
    _write_count_tails(history, lake, watermark)
    _write_baselines(history, lake, since)


def _mark_stale_dates(lake: Lake, days: Sequence[dt.date]) -> None:
    if lake.exists(BASELINES):
        lake.append(
            STALE_DATES, lake.read(LOADED_WORD_COUNTS, days).select("date").distinct()
        )


def _write_baselines(
    counts: DataFrame, lake: Lake, since: dt.date | None, rows: float | None = None
) -> None:
    """Write baselines, deleting those of stale dates with no counts left. Clear stale markers only after the write."""
    stale_dates = (
        get_distinct_dates(lake.read(STALE_DATES), "date")
        if lake.exists(STALE_DATES)
        else []
    )
    needs_refresh = F.lit(True) if since is None else F.col("date") >= since
    refresh_dates = [date for date in stale_dates if since is None or date >= since]
    lake.replace(
        BASELINES,
        rolling_baselines(counts, BASELINE_DAYS, rows).filter(needs_refresh),
        owned={"date": refresh_dates},
    )
    if refresh_dates:
        lake.replace(
            STALE_DATES,
            checkpoint_dataframe(lake.read(STALE_DATES).filter(~needs_refresh)),
            rebalance=False,
        )


def _write_count_tails(counts: DataFrame, lake: Lake, cutoff: dt.date) -> None:
    lake.replace(
        COUNT_TAILS,
        get_trailing_counts(counts.filter(F.col("date") < cutoff)),
        rebalance=False,
    )
    HadoopPath(lake.spark, f"{lake.path(COUNT_TAILS)}/_before_{cutoff}").touch()


def _get_tails_cutoff(lake: Lake) -> dt.date | None:
    """Return the exclusive cutoff date of `COUNT_TAILS` from its marker file, which is written after the data."""
    markers = HadoopPath(lake.spark, lake.path(COUNT_TAILS)).matches("_before_*")
    return (
        dt.date.fromisoformat(markers[0].removeprefix("_before_")) if markers else None
    )

"""Queries for historical word counts and the baselines derived from them."""

from pyspark.sql import DataFrame, SparkSession

from buzzgauge.jobs.daily import refresh_baselines
from buzzgauge.jobs.merges import import_baselines, upsert_baselines
from buzzgauge.operators import baselines
from buzzgauge.operators.mentions import window_counts, collect_window_occurrences
from buzzgauge.plans.shared_sql import stddev_sql, rolling_stats_sql, with_shared_ctes
from buzzgauge.sources.inputs import read_input
from buzzgauge.sources.lake import Lake
from buzzgauge.sources.tables import BASELINES


def window_word_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the 15-minute word counts and their post IDs from the archive."""
    return collect_window_occurrences(read_input(spark, data_dir, "post_archive"))


WINDOW_WORD_MENTIONS_SQL = with_shared_ctes("""
    SELECT words, window_start, window_end,
        coalesce(list(id ORDER BY id) FILTER (id IS NOT NULL), []) AS ids, count(id) AS total_mentions,
        year(window_end)::INTEGER AS year, month(window_end)::INTEGER AS month, day(window_end)::INTEGER AS day
    FROM archived_words WHERE date IS NOT NULL GROUP BY ALL
""")


def word_history_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of each word's 15-minute mention counts over the whole archive."""
    return baselines.compute_history_stats(
        window_counts(read_input(spark, data_dir, "post_archive"))
    )


WORD_HISTORY_STATS_SQL = with_shared_ctes("""
    SELECT words, count(*) AS windows, max(window_end) AS latest_endtime,
        avg(total_mentions) AS avg_mentions, stddev_samp(total_mentions) AS std_mentions
    FROM archived_counts GROUP BY ALL
""")


def window_moving_average(
    spark: SparkSession, data_dir: str, preceding: int = 2, following: int = 1
) -> DataFrame:
    """Smooth each word's 15-minute time series with a short moving average."""
    return baselines.compute_moving_average(
        window_counts(read_input(spark, data_dir, "post_archive")), preceding, following
    )


WINDOW_MOVING_AVERAGE_SQL = with_shared_ctes("""
    SELECT words, window_end, total_mentions, avg(total_mentions) OVER (
        PARTITION BY words ORDER BY window_end ROWS BETWEEN 2 PRECEDING AND 1 FOLLOWING
    ) AS rolling_average
    FROM archived_counts
""")


def rolling_word_stats(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Compute each word's rolling mean and standard deviation per 15-minute window from the stored daily counts."""
    lake = Lake(spark, lake_dir)
    refresh_baselines(read_input(spark, data_dir, "word_counts"), lake)
    return lake.read(BASELINES)


ROLLING_WORD_STATS_SQL = with_shared_ctes(rolling_stats_sql("stored_days"))


def word_stats_upsert(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert recomputed statistics into the stale, append-only baselines, leaving one row per date and word."""
    lake = Lake(spark, lake_dir)
    import_baselines(read_input(spark, data_dir, "word_stats"), lake)
    return upsert_baselines(read_input(spark, data_dir, "word_counts"), lake)


WORD_STATS_UPSERT_SQL = with_shared_ctes(f"""
    SELECT date, words, coalesce(fresh.avg_mentions, old.avg_mentions) AS avg_mentions,
        coalesce(fresh.std_mentions, old.std_mentions) AS std_mentions,
        CASE WHEN fresh.avg_mentions IS NULL THEN 'kept' WHEN old.avg_mentions IS NULL THEN 'inserted'
            ELSE 'updated' END AS merge_action
    FROM ({rolling_stats_sql("stored_days")}) fresh FULL JOIN (
        SELECT DISTINCT ON (date, words) * FROM word_stats WHERE date IS NOT NULL
        ORDER BY avg_mentions DESC, std_mentions DESC
    ) old USING (date, words)
""")


def calendar_rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baselines over seven calendar days, counting days without the word as zero."""
    return baselines.compute_calendar_baselines(
        read_input(spark, data_dir, "word_counts")
    )


CALENDAR_ROLLING_STATS_SQL = with_shared_ctes(f"""
    SELECT *, std_mentions * 96 / sqrt(96) AS std_mentions_sqrt
    FROM calendar_days JOIN ({rolling_stats_sql("calendar_days")}) USING (date, words)
""")


def clipped_word_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sigma-clipped baselines, removing outlier days until none remain so past spikes can't inflate them."""
    return baselines.compute_clipped_baselines(
        read_input(spark, data_dir, "word_counts")
    )


CLIPPED_WORD_BASELINE_SQL = with_shared_ctes(f"""
    WITH RECURSIVE clipping AS (
        SELECT words, 0 AS rounds, count(*) AS days, list(total_mentions) AS held FROM stored_days GROUP BY words
        UNION ALL
        SELECT words, rounds + 1, days, kept FROM (
            SELECT *, len(held) AS n, list_sum(held) AS total, list_sum([x::HUGEINT * x FOR x IN held]) AS squares,
                [x FOR x IN held IF n * x <= total
                    OR 4 * (n - 1) * (n * x - total) * (n * x - total) <= 25 * n * (n * squares - total * total)
                ] AS kept
            FROM clipping
        ) WHERE len(kept) < n
    )
    SELECT DISTINCT ON (words) words, rounds, len(held) AS days_kept, days - len(held) AS days_removed,
        list_avg(held) / 96 AS avg_mentions, {stddev_sql("held")} / 96 AS std_mentions
    FROM clipping ORDER BY rounds DESC
""")


def baseline_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each word's oldest and newest stored baselines and the resulting alert thresholds."""
    return baselines.baseline_drift(read_input(spark, data_dir, "word_stats"))


BASELINE_DRIFT_SQL = with_shared_ctes("""
    SELECT words,
        o.stats_date AS oldest_date, o.avg_mentions AS oldest_avg,
        o.avg_mentions + 2.5 * o.std_mentions AS oldest_threshold,
        n.stats_date AS newest_date, n.avg_mentions AS newest_avg,
        n.avg_mentions + 2.5 * n.std_mentions AS newest_threshold,
        (o.avg_mentions >= 1) <> (n.avg_mentions >= 1) AS eligibility_changed
    FROM oldest_baselines o JOIN newest_baselines n USING (words)
""")

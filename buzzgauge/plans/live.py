"""Streaming queries on the post topic. Each processes the backlog and reads its output back from the lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzgauge.functions.times import utc_date
from buzzgauge.jobs.daily import refresh_baselines
from buzzgauge.jobs.rebuilds import rebuild_word_counts
from buzzgauge.operators.baselines import BaselineSelection
from buzzgauge.plans.shared_sql import (
    IS_OUTLIER_SQL,
    rolling_stats_sql,
    with_shared_ctes,
)
from buzzgauge.session import estimate_row_count
from buzzgauge.sources.inputs import get_input_topic, read_input
from buzzgauge.sources.lake import Lake
from buzzgauge.sources.tables import SLIDING_COUNTS
from buzzgauge.streaming.alerts import flush_open_windows, read_alerts, start_alerts
from buzzgauge.streaming.counts import (
    read_counts,
    read_unique_post_counts,
    start_sliding_counts,
    start_unique_post_counts,
)
from buzzgauge.streaming.detection import Detector, read_outliers, run_live
from buzzgauge.streaming.leaderboard import read_leaderboard, start_leaderboard
from buzzgauge.streaming.runtime import BACKLOG_OPTIONS, supervise_queries


def stream_outlier_detection(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    baseline_selection: BaselineSelection = "oldest",
) -> DataFrame:
    """Run the live job: archive posts, count words per 15-minute window, and flag outliers against stored baselines."""
    lake = Lake(spark, lake_dir)
    detector = Detector(
        lambda: read_input(spark, data_dir, "word_stats"), baseline_selection
    )
    run_live(
        get_input_topic(data_dir, "post_messages"), detector, lake, BACKLOG_OPTIONS
    )
    return read_outliers(lake)


STREAM_OUTLIER_DETECTION_SQL = with_shared_ctes(f"""
    SELECT streamed_counts.*,
        year(window_end)::INTEGER AS year, month(window_end)::INTEGER AS month, day(window_end)::INTEGER AS day,
        stats_date, coalesce(avg_mentions, 0) AS avg_mentions, coalesce(std_mentions, 0) AS std_mentions,
        {IS_OUTLIER_SQL}::INTEGER AS outlier
    FROM streamed_counts LEFT JOIN oldest_baselines USING (words)
""")


def detection_feedback_loop(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Run end to end: rebuild daily counts, compute baselines from the days before the stream, and detect outliers."""
    topic = get_input_topic(data_dir, "post_messages")
    lake = Lake(spark, lake_dir)
    archive_counts = rebuild_word_counts(
        read_input(spark, data_dir, "post_archive"), lake
    )
    daily_counts = archive_counts.unionByName(
        read_input(spark, data_dir, "word_counts")
    )
    stream_start_date = topic.read(spark).agg(utc_date(F.min("msg_time"))).scalar()
    refresh_baselines(
        daily_counts.filter(F.col("date") < stream_start_date),
        lake,
        rows=estimate_row_count(daily_counts),
    )
    run_live(topic, Detector.of_lake(lake), lake, BACKLOG_OPTIONS, keep_ids=False)
    return read_outliers(lake).select(
        "words",
        "window_start",
        "total_mentions",
        "avg_mentions",
        "std_mentions",
        "outlier",
    )


DETECTION_FEEDBACK_LOOP_SQL = with_shared_ctes(f"""
    SELECT words, window_start, total_mentions, coalesce(avg_mentions, 0) AS avg_mentions,
        coalesce(std_mentions, 0) AS std_mentions, {IS_OUTLIER_SQL}::INTEGER AS outlier
    FROM streamed_counts LEFT JOIN (
        SELECT DISTINCT ON (words) * FROM ({rolling_stats_sql("all_days")})
        WHERE date < (SELECT min(msg_time)::DATE FROM checked_messages) ORDER BY date DESC
    ) USING (words)
""")


def stream_unique_post_mentions(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Count distinct posts per word and window, deduplicating redelivered messages and repeated post snapshots."""
    lake = Lake(spark, lake_dir)
    supervise_queries(
        start_unique_post_counts(
            get_input_topic(data_dir, "post_messages"), lake, BACKLOG_OPTIONS
        )
    )
    return read_unique_post_counts(lake)


STREAM_UNIQUE_POST_MENTIONS_SQL = with_shared_ctes("""
    SELECT words, window_start, count(DISTINCT id) AS unique_posts FROM streamed_mentions GROUP BY ALL
""")


def stream_sliding_mentions(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Count mentions of each word in one-hour windows that slide every 15 minutes."""
    lake = Lake(spark, lake_dir)
    supervise_queries(
        start_sliding_counts(
            get_input_topic(data_dir, "post_messages"), lake, BACKLOG_OPTIONS
        )
    )
    return read_counts(lake, SLIDING_COUNTS)


STREAM_SLIDING_MENTIONS_SQL = with_shared_ctes("""
    SELECT words, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS total_mentions
    FROM (SELECT words, window_start - to_minutes(unnest([0, 15, 30, 45])) AS window_start FROM streamed_mentions)
    GROUP BY ALL
""")


def stream_alert_cooldown(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Emit alerts for streaming outliers, with a one-hour cooldown per word."""
    lake = Lake(spark, lake_dir)
    detector = Detector(lambda: read_input(spark, data_dir, "word_stats"))
    supervise_queries(
        start_alerts(
            get_input_topic(data_dir, "post_messages"), detector, lake, BACKLOG_OPTIONS
        )
    )
    flush_open_windows(detector, lake)
    return read_alerts(lake)


STREAM_ALERT_COOLDOWN_SQL = with_shared_ctes(f"""
    WITH RECURSIVE flagged AS (
        SELECT words, window_start, total_mentions
        FROM streamed_counts JOIN newest_baselines USING (words) WHERE {IS_OUTLIER_SQL}
    ),
    alerts AS (
        SELECT words, min(window_start) AS window_start FROM flagged GROUP BY words
        UNION ALL
        SELECT words, min(f.window_start) FROM alerts a JOIN flagged f USING (words)
        WHERE f.window_start >= a.window_start + INTERVAL 1 HOUR GROUP BY words
    )
    FROM flagged SEMI JOIN alerts USING (words, window_start)
""")


def stream_challenge_leaderboard(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build a streaming leaderboard of the top 10 challenges by engagement for each hour."""
    lake = Lake(spark, lake_dir)
    supervise_queries(
        start_leaderboard(
            get_input_topic(data_dir, "post_messages"), lake, BACKLOG_OPTIONS
        )
    )
    return read_leaderboard(lake)


STREAM_CHALLENGE_LEADERBOARD_SQL = with_shared_ctes("""
    SELECT hour_start,
        row_number() OVER (PARTITION BY hour_start ORDER BY sum(engagement) DESC, challenge_id)::INTEGER AS position,
        challenge_id, count(*) AS posts, sum(engagement)::BIGINT AS total_engagement
    FROM (
        SELECT date_trunc('hour', event_time) AS hour_start, engagement,
            unnest(list_distinct(challenge_ids)) AS challenge_id
        FROM streamed
    )
    WHERE COLUMNS(*) IS NOT NULL GROUP BY hour_start, challenge_id QUALIFY position <= 10
""")

"""Queries that ingest posts into the lake and check data quality and completeness."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzgauge.jobs.archive import (
    backfill,
    import_archive,
    quarantine_topic,
    repartition_by_event_date,
)
from buzzgauge.operators.baselines import select_baselines
from buzzgauge.operators.messages import POSITION_COLUMNS, convert_posts_to_json
from buzzgauge.operators.posts import with_post_facts
from buzzgauge.operators.quality import (
    find_archive_outages,
    compute_archive_quality,
    late_posts,
    compute_topic_health,
)
from buzzgauge.operators.tuning import (
    sweep_lateness_limits,
    find_outliers_lost_to_lateness,
)
from buzzgauge.plans.shared_sql import (
    json_string,
    json_string_array,
    json_bigint,
    with_shared_ctes,
)
from buzzgauge.sources.inputs import get_input_topic, read_input
from buzzgauge.sources.lake import Lake
from buzzgauge.sources.tables import ARCHIVE, TOPIC_QUARANTINE
from buzzgauge.streaming.archive import start_archive
from buzzgauge.streaming.post_state import (
    load_post_state,
    read_post_state,
    start_post_state,
)
from buzzgauge.streaming.runtime import BACKLOG_OPTIONS, supervise_queries


def stream_raw_archive(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Archive the post stream by ingest date and return fields from each nesting level of the stored posts."""
    lake = Lake(spark, lake_dir)
    supervise_queries(
        start_archive(get_input_topic(data_dir, "post_messages"), lake, BACKLOG_OPTIONS)
    )
    item = F.col("value.itemInfos")
    return with_post_facts(lake.read(ARCHIVE)).select(
        "ingest_date",
        "id",
        "text",
        item["diggCount"].alias("digg_count"),
        item["isActivityItem"].alias("is_activity_item"),
        "user_id",
        "music_id",
        F.array_size("value.challengeInfoList.challengeId").alias("challenge_count"),
        item["video"]["url"].alias("video_urls"),
        item["video"]["videoMeta"]["Duration"].alias("duration"),
        "value.time_stamp",
    )


STREAM_RAW_ARCHIVE_SQL = with_shared_ctes(f"""
    SELECT ingest_date, id, text, digg_count,
        CASE WHEN json_type(doc, '$.itemInfos.isActivityItem') = 'BOOLEAN'
            THEN (doc ->> '$.itemInfos.isActivityItem')::BOOLEAN END AS is_activity_item,
        user_id, {json_string("musicInfos.musicId")} AS music_id,
        len({json_string_array("challengeInfoList")})::INTEGER AS challenge_count,
        {json_string_array("itemInfos.video.url")} AS video_urls,
        {json_bigint("itemInfos.video.videoMeta.Duration")} AS duration, time_stamp
    FROM streamed
""")


def message_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert post messages from Python literals to standard JSON without executing them as code."""
    return convert_posts_to_json(get_input_topic(data_dir, "post_messages").read(spark))


def message_quarantine(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Quarantine undecodable post messages with their failure reason and list the quarantined records."""
    lake = Lake(spark, lake_dir)
    quarantine_topic(get_input_topic(data_dir, "post_messages"), lake)
    byte_length = F.zeroifnull(F.octet_length("value")).cast("bigint")
    return lake.read(TOPIC_QUARANTINE).select(
        *POSITION_COLUMNS, "reason", byte_length.alias("byte_length")
    )


MESSAGE_QUARANTINE_SQL = with_shared_ctes("""
    SELECT msg_partition, msg_offset, reason, coalesce(octet_length(value), 0) AS byte_length
    FROM checked_messages WHERE reason IS NOT NULL
""")


def topic_backfill(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Backfill a working copy of the archive with post snapshots found only in the topic, and list them."""
    lake = Lake(spark, lake_dir)
    import_archive(read_input(spark, data_dir, "post_archive"), lake)
    return backfill(get_input_topic(data_dir, "post_messages"), lake)


TOPIC_BACKFILL_SQL = with_shared_ctes("""
    SELECT id, event_time, count(*) OVER sighting AS deliveries, msg_partition, msg_offset, ingest_date
    FROM streamed ANTI JOIN archived USING (id, event_time)
    WHERE id IS NOT NULL AND event_time IS NOT NULL
    WINDOW sighting AS (PARTITION BY id, event_time)
    QUALIFY row_number() OVER (sighting ORDER BY msg_time, msg_partition, msg_offset) = 1
""")


def archive_refile_by_event_date(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Repartition the archive by event date, drop exact duplicates and report the rows read and kept per day."""
    return repartition_by_event_date(
        read_input(spark, data_dir, "post_archive"), Lake(spark, lake_dir)
    )


ARCHIVE_REFILE_BY_EVENT_DATE_SQL = with_shared_ctes("""
    SELECT date, count(*) AS rows_read, count(*) FILTER (ingest_date <> date) AS rows_misfiled,
        count(DISTINCT {'post': value}) AS rows_kept
    FROM archived GROUP BY ALL
""")


def archive_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues per ingest date that would silently distort word counts and leaderboards."""
    return compute_archive_quality(read_input(spark, data_dir, "post_archive"))


ARCHIVE_QUALITY_REPORT_SQL = with_shared_ctes("""
    SELECT ingest_date, count(*) AS row_count,
        count(*) FILTER (value IS NULL) AS null_posts,
        count(*) FILTER (id IS NULL) AS missing_id,
        count(*) FILTER (date IS NULL) AS missing_time,
        count(*) FILTER (coalesce(text, '') = '') AS missing_text,
        count(*) FILTER (comment_count IS NULL OR digg_count IS NULL OR share_count IS NULL) AS missing_counts,
        count(*) FILTER (value.itemInfos.authorId <> user_id) AS author_mismatch,
        count(*) FILTER (date <> ingest_date) AS other_day,
        count(id) - count(DISTINCT id) AS repeated_ids
    FROM archived GROUP BY ALL
""")


def archive_outage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find time ranges where the archive has abnormally low post volume and needs a backfill."""
    return find_archive_outages(read_input(spark, data_dir, "post_archive"))


ARCHIVE_OUTAGE_REPORT_SQL = with_shared_ctes("""
    WITH volumes AS (
        SELECT window_start, count(id) AS posts
        FROM (
            SELECT unnest(range(min(date) - 7, max(ingest_date) + 1, INTERVAL 15 MINUTES)) AS window_start FROM archived
        ) LEFT JOIN archived USING (window_start) GROUP BY ALL
    ),
    judged AS (
        SELECT *, median(posts) OVER same_time AS usual,
            coalesce(posts < usual / 4 AND posts <= usual - 2.5 * sqrt(usual), false) AS is_low
        FROM volumes WINDOW same_time AS (
            PARTITION BY window_start::TIME ORDER BY window_start ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
        )
    )
    SELECT min(window_start) AS outage_start, max(window_start) + INTERVAL 15 MINUTES AS outage_end,
        sum(posts)::BIGINT AS posts, sum(usual)::BIGINT AS usual_posts
    FROM (SELECT *, count(*) FILTER (NOT is_low) OVER (ORDER BY window_start) AS sound_windows FROM judged)
    WHERE is_low GROUP BY sound_windows
""")


def topic_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion volume, undecodable messages and delay per topic partition and hour."""
    return compute_topic_health(get_input_topic(data_dir, "post_messages").read(spark))


TOPIC_HEALTH_REPORT_SQL = with_shared_ctes("""
    SELECT msg_partition, date_trunc('hour', msg_time) AS hour_start, count(*) AS messages,
        sum(coalesce(octet_length(value), 0))::BIGINT AS total_bytes,
        min(msg_offset) AS first_offset, max(msg_offset) AS last_offset, count(reason) AS invalid_messages,
        max(delay) AS max_delay_seconds, count(*) FILTER (delay > 900) AS delayed_posts
    FROM checked_messages LEFT JOIN (
        SELECT msg_partition, msg_offset, date_diff('second', event_time, msg_time) AS delay FROM streamed
    ) USING (msg_partition, msg_offset)
    GROUP BY ALL
""")


def late_post_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the posts that a 15-minute lateness limit could silently drop."""
    return late_posts(get_input_topic(data_dir, "post_messages").read(spark))


LATE_POST_AUDIT_SQL = with_shared_ctes("""
    SELECT msg_partition, msg_offset, id, event_time, window_end,
        date_diff('second', event_time, front) AS seconds_behind
    FROM streamed_arrivals WHERE window_end + INTERVAL 15 MINUTES <= front
""")


def lateness_limit_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts and mentions each lateness limit from zero to three days could drop, to help choose one."""
    return sweep_lateness_limits(get_input_topic(data_dir, "post_messages").read(spark))


LATENESS_LIMIT_SWEEP_SQL = with_shared_ctes("""
    SELECT lateness_minutes, count(*) FILTER (late) AS late_posts,
        coalesce(sum(len(post_words)) FILTER (late AND id IS NOT NULL), 0)::BIGINT AS late_mentions,
        late_posts / count(*) AS late_share
    FROM (
        SELECT *, window_end + to_minutes(lateness_minutes) <= front AS late
        FROM (SELECT *, unnest([0, 5, 15, 30, 60, 180, 360, 1440, 4320]) AS lateness_minutes FROM streamed_arrivals)
    )
    GROUP BY lateness_minutes
""")


def late_post_missed_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the outliers that a stream with a 15-minute lateness limit could miss by dropping late posts."""
    baselines = select_baselines(read_input(spark, data_dir, "word_stats"))
    return find_outliers_lost_to_lateness(
        get_input_topic(data_dir, "post_messages").read(spark), baselines
    )


LATE_POST_MISSED_OUTLIERS_SQL = with_shared_ctes("""
    SELECT words, window_start, count(id) AS total_mentions,
        count(id) FILTER (window_end + INTERVAL 15 MINUTES <= front) AS late_mentions,
        avg_mentions + 2.5 * std_mentions AS threshold
    FROM (SELECT *, unnest(post_words) AS words FROM streamed_arrivals) JOIN newest_baselines USING (words)
    WHERE avg_mentions >= 1
    GROUP BY ALL HAVING total_mentions >= threshold AND total_mentions - late_mentions < threshold
""")


def post_latest_upsert(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Maintain each post's latest counts: bootstrap from the archive, then upsert newer snapshots from the stream."""
    lake = Lake(spark, lake_dir)
    load_post_state(read_input(spark, data_dir, "post_archive"), lake)
    supervise_queries(
        start_post_state(
            get_input_topic(data_dir, "post_messages"), lake, BACKLOG_OPTIONS
        )
    )
    return read_post_state(lake)


POST_LATEST_UPSERT_SQL = with_shared_ctes("""
    SELECT id, min(event_time) OVER post AS first_seen, event_time AS last_seen,
        digg_count, comment_count, share_count, user_id
    FROM (FROM archived UNION ALL BY NAME FROM streamed)
    WHERE id IS NOT NULL AND event_time IS NOT NULL
    WINDOW post AS (PARTITION BY id)
    QUALIFY row_number() OVER (
        post ORDER BY event_time DESC, digg_count DESC, comment_count DESC, share_count DESC, user_id DESC
    ) = 1
""")

"""Queries that publish and consume the count and statistics topics. Output topics are backed by lake directories."""

from pyspark.sql import DataFrame, SparkSession

from buzzgauge.jobs.rebuilds import compact_counts
from buzzgauge.operators.messages import VERSION_ORDER, decode_counts, decode_stats
from buzzgauge.operators.relational import get_latest_per_key
from buzzgauge.plans.shared_sql import with_shared_ctes
from buzzgauge.sources.inputs import get_input_topic
from buzzgauge.sources.lake import Lake
from buzzgauge.sources.tables import DECODED_COUNTS, DECODED_STATS
from buzzgauge.sources.topics import FolderTopic
from buzzgauge.streaming.consumers import (
    read_counts_with_stats,
    start_count_consumer,
    start_stats_consumer,
    start_stats_join,
)
from buzzgauge.streaming.publishers import start_count_publisher, start_stats_publisher
from buzzgauge.streaming.runtime import BACKLOG_OPTIONS, supervise_queries


def count_topic_publish(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish streaming 15-minute word counts as keyed JSON messages, and return the latest per word and window."""
    lake = Lake(spark, lake_dir)
    sink = FolderTopic(f"{lake.root}/count_topic")
    supervise_queries(
        start_count_publisher(
            get_input_topic(data_dir, "post_messages"), sink, lake, BACKLOG_OPTIONS
        )
    )
    messages = decode_counts(sink.read(spark)).withColumnRenamed("word", "msg_key")
    messages = messages.select(
        "msg_key", "window_start", "total_mentions", "msg_value", *VERSION_ORDER
    )
    return get_latest_per_key(
        messages, ["msg_key", "window_start"], VERSION_ORDER
    ).drop(*VERSION_ORDER)


COUNT_TOPIC_PUBLISH_SQL = with_shared_ctes("""
    SELECT words AS msg_key, window_start, total_mentions, to_json({
        'window': {
            'start': strftime(window_start, '%Y-%m-%dT%H:%M:%S.000Z'),
            'end': strftime(window_end, '%Y-%m-%dT%H:%M:%S.000Z')
        },
        'ids': ids,
        'TotalMentions': total_mentions
    })::VARCHAR AS msg_value
    FROM streamed_counts
""")


def count_topic_decode(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Consume the word count topic and deserialize its keyed JSON messages into typed columns."""
    lake = Lake(spark, lake_dir)
    supervise_queries(
        start_count_consumer(
            get_input_topic(data_dir, "count_messages"), lake, BACKLOG_OPTIONS
        )
    )
    return lake.read(DECODED_COUNTS).drop(*DECODED_COUNTS.folders)


COUNT_TOPIC_DECODE_SQL = with_shared_ctes("""
    SELECT *, year(window_end)::INTEGER AS end_year, month(window_end)::INTEGER AS end_month FROM decoded_counts
""")


def count_latest_version(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Compact the append-only log of count updates to the latest version per word and window."""
    return compact_counts(
        get_input_topic(data_dir, "count_messages"), Lake(spark, lake_dir)
    )


COUNT_LATEST_VERSION_SQL = with_shared_ctes("""
    SELECT word, window_end, window_start, ids, total_mentions, versions FROM current_counts
""")


def stats_topic_publish(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish each word's all-time mean and standard deviation from the count topic, and return its latest message."""
    lake = Lake(spark, lake_dir)
    sink = FolderTopic(f"{lake.root}/stats_topic")
    supervise_queries(
        start_stats_publisher(
            get_input_topic(data_dir, "count_messages"), sink, lake, BACKLOG_OPTIONS
        )
    )
    messages = (
        decode_stats(sink.read(spark))
        .withColumnRenamed("word", "msg_key")
        .drop("msg_time")
    )
    return get_latest_per_key(messages, ["msg_key"], VERSION_ORDER).drop(*VERSION_ORDER)


# Omits the JSON payload, because the same numbers can be serialized in different ways.
PUBLISHED_STATS_SQL = with_shared_ctes("""
    SELECT word AS msg_key, max(window_end) AS latest_endtime,
        avg(total_mentions) AS avg_mentions, stddev_samp(total_mentions) AS std_mentions
    FROM current_counts GROUP BY ALL
""")


def stats_topic_decode(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Consume the statistics topic and deserialize its keyed JSON messages into typed columns."""
    lake = Lake(spark, lake_dir)
    supervise_queries(
        start_stats_consumer(
            get_input_topic(data_dir, "stats_messages"), lake, BACKLOG_OPTIONS
        )
    )
    return lake.read(DECODED_STATS).drop(*DECODED_STATS.folders)


STATS_TOPIC_DECODE_SQL = with_shared_ctes("FROM decoded_stats")


def stream_interval_join(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Run a stream-stream join that matches each count to its word's statistics from the preceding 30 minutes."""
    lake = Lake(spark, lake_dir)
    count_topic = get_input_topic(data_dir, "count_messages")
    stats_topic = get_input_topic(data_dir, "stats_messages")
    supervise_queries(start_stats_join(count_topic, stats_topic, lake, BACKLOG_OPTIONS))
    return read_counts_with_stats(lake)


STREAM_INTERVAL_JOIN_SQL = with_shared_ctes("""
    SELECT c.msg_partition AS count_partition, c.msg_offset AS count_offset,
        s.msg_partition AS stats_partition, s.msg_offset AS stats_offset,
        c.word, window_end, total_mentions, latest_endtime, avg_mentions, std_mentions
    FROM usable_counts c LEFT JOIN decoded_stats s
        ON s.word = c.word AND latest_endtime BETWEEN window_end - INTERVAL 30 MINUTES AND window_end
""")

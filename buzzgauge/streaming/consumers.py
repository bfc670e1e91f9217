"""Streaming consumers for the count and statistics topics."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from buzzgauge.functions.times import DAY, add_seconds, utc_date
from buzzgauge.operators.messages import (
    decode_counts,
    decode_stats,
    decode_message_key,
    usable_counts,
    decode_valid_stats,
)
from buzzgauge.session import checkpoint_dataframe
from buzzgauge.sources.lake import Lake, Table, get_distinct_dates
from buzzgauge.sources.tables import (
    COUNTS_WITH_STATS,
    DECODED_COUNTS,
    DECODED_STATS,
    JOIN_SALT_COUNTS,
)
from buzzgauge.sources.topics import Topic
from buzzgauge.streaming.runtime import (
    LIVE_OPTIONS,
    StreamOptions,
    apply_watermark,
    read_state,
    start_query,
    get_state_partition_count,
)

STATS_VALID_SECONDS = 30 * 60

# The watermark starts at the Unix epoch, so the join shifts event times forward to keep pre-1970 rows from being late.
_EVENT_TIME_SHIFT_SECONDS = 3000 * 365 * DAY
_COUNT_MESSAGE_KEY = ["count_partition", "count_offset"]


def start_count_consumer(
    topic: Topic, lake: Lake, options: StreamOptions = LIVE_OPTIONS
) -> StreamingQuery:
    """Write every message from the count topic to `DECODED_COUNTS`, keeping malformed ones with null fields."""
    counts = decode_counts(topic.stream(lake.spark, options.start))
    return _start_append_query(counts, "msg_time", DECODED_COUNTS, lake, options)


def start_stats_consumer(
    topic: Topic, lake: Lake, options: StreamOptions = LIVE_OPTIONS
) -> StreamingQuery:
    """Write every message from the statistics topic to `DECODED_STATS`, keeping malformed ones with null fields."""
    stats = decode_stats(topic.stream(lake.spark, options.start))
    return _start_append_query(stats, "msg_time", DECODED_STATS, lake, options)


def start_stats_join(
    counts_topic: Topic,
    stats_topic: Topic,
    lake: Lake,
    options: StreamOptions = LIVE_OPTIONS,
    valid_seconds: int = STATS_VALID_SECONDS,
) -> StreamingQuery:
    """Left join each count to its word's statistics from the `valid_seconds` leading up to its window end.

    Matches are written to `COUNTS_WITH_STATS` immediately; unmatched counts follow once the watermark rules out a match.
    The join key includes a time bucket as well as the word. This spreads frequent words across tasks and
    limits comparisons to statistics that are close in time. Counts for hot keys are also salted, and
    their statistics are replicated for every salt value.
    """
    num_salts = _get_salt_counts_by_word(counts_topic, lake)

    def time_bucket(time_col: str) -> Column:
        return F.floor(F.unix_seconds(time_col) / valid_seconds)

    left = usable_counts(counts_topic.stream(lake.spark, options.start)).select(
        F.col("msg_partition").alias("count_partition"),
        F.col("msg_offset").alias("count_offset"),
        "word",
        "window_end",
        "total_mentions",
        add_seconds("window_end", _EVENT_TIME_SHIFT_SECONDS).alias("clock"),
        time_bucket("window_end").alias("slot"),
        F.pmod(F.hash("msg_partition", "msg_offset"), num_salts).alias("salt"),
    )
    salt_values = F.explode(F.sequence(F.lit(0), num_salts - 1))
    replicated_stats = decode_valid_stats(
        stats_topic.stream(lake.spark, options.start)
    ).withColumn("stats_salt", salt_values)
    right = replicated_stats.select(
        F.col("msg_partition").alias("stats_partition"),
        F.col("msg_offset").alias("stats_offset"),
        F.col("word").alias("stats_word"),
        "latest_endtime",
        "avg_mentions",
        "std_mentions",
        add_seconds("latest_endtime", _EVENT_TIME_SHIFT_SECONDS).alias("stats_clock"),
        F.explode(
            F.array(time_bucket("latest_endtime"), time_bucket("latest_endtime") + 1)
        ).alias("stats_slot"),
        "stats_salt",
    )
    join_condition = F.expr(
        "word = stats_word AND slot = stats_slot AND salt = stats_salt AND stats_clock <= clock "
        f"AND stats_clock >= clock - INTERVAL {valid_seconds} SECONDS"
    )
    joined = apply_watermark(left, "clock", options).join(
        apply_watermark(right, "stats_clock", options), join_condition, "left"
    )
    return _start_append_query(joined, "window_end", COUNTS_WITH_STATS, lake, options)


def read_counts_with_stats(lake: Lake, include_waiting: bool = True) -> DataFrame:
    """Return the joined rows. `include_waiting` adds unmatched counts that are still buffered in the state store."""
    joined = lake.read(COUNTS_WITH_STATS).drop("date", "batch_id")
    if not include_waiting:
        return joined
    state = read_state(lake, COUNTS_WITH_STATS.name, joinSide="left")
    buffered_counts = checkpoint_dataframe(
        state.select("value.*").drop("clock", "slot", "salt")
    )
    days = get_distinct_dates(
        buffered_counts.withColumn("date", utc_date("window_end")), "date"
    )
    unmatched_counts = buffered_counts.join(
        lake.read(COUNTS_WITH_STATS, days), _COUNT_MESSAGE_KEY, "left_anti"
    )
    return joined.unionByName(unmatched_counts, allowMissingColumns=True)


def _get_salt_counts_by_word(counts_topic: Topic, lake: Lake) -> Column:
    """Return the number of salts for each `word`: its share of the retained messages times the state partition count.

    The join state is keyed by salt, so these numbers are computed on the query's first start and then reused.
    The lookup stays small because there are always fewer salted words than state partitions.
    """
    if not lake.has_checkpoint(COUNTS_WITH_STATS.name):
        keys = counts_topic.read(lake.spark).select(decode_message_key())
        num_salts = F.ceil(
            F.col("count")
            * get_state_partition_count(lake.spark)
            / keys.agg(F.count("*")).scalar()
        )
        salt_counts = keys.groupBy("word").count().withColumn("tasks", num_salts)
        lake.replace(
            JOIN_SALT_COUNTS,
            salt_counts.filter("tasks > 1 AND word IS NOT NULL"),
            rebalance=False,
        )
    entries = [
        F.lit(value) for row in lake.read(JOIN_SALT_COUNTS).collect() for value in row
    ]
    return (
        F.coalesce(F.try_element_at(F.create_map(entries), "word"), F.lit(1))
        if entries
        else F.lit(1)
    )


def _start_append_query(
    df: DataFrame, time_col: str, table: Table, lake: Lake, options: StreamOptions
) -> StreamingQuery:
    dated_df = df.withColumn("date", utc_date(time_col))
    return start_query(
        dated_df, partial(lake.write_batch, table), lake, table.name, options, "append"
    )

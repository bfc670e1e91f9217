"""Streaming word counts: 15-minute tumbling windows, one-hour sliding windows and distinct post counts."""

import datetime as dt
from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from buzzgauge.functions.times import utc_date
from buzzgauge.operators.mentions import mentions, explode_words
from buzzgauge.operators.posts import get_timestamped_facts
from buzzgauge.operators.relational import filter_not_null
from buzzgauge.sources.lake import Lake, Table
from buzzgauge.sources.tables import (
    LATE_DATA,
    SLIDING_COUNTS,
    UNIQUE_POST_COUNTS,
    WINDOW_COUNTS,
)
from buzzgauge.sources.topics import Topic
from buzzgauge.streaming.runtime import (
    LIVE_OPTIONS,
    StreamOptions,
    apply_watermark,
    read_post_stream,
    read_latest_records,
    start_query,
    get_state_partition_count,
)

WINDOW_DURATION = "15 minutes"


def count_mentions(
    posts: DataFrame, options: StreamOptions, window_duration: str = WINDOW_DURATION
) -> DataFrame:
    """Return running mention counts per word over windows of `window_duration` that slide every 15 minutes."""
    word_mentions = mentions(posts, "event_time").observe(
        "input", F.count("*").alias("mentions")
    )
    windowed = apply_watermark(word_mentions, "event_time", options).groupBy(
        "words", F.window("event_time", window_duration, WINDOW_DURATION)
    )
    return with_window_bounds(windowed.agg(F.count("*").alias("total_mentions")))


def captions(posts: DataFrame, read_twice: bool = False) -> DataFrame:
    """Select `event_time`, `id` and `text` from each post with a non-null event time.

    Two branches of a query would each fetch and decode the messages. With `read_twice` they reuse a single shuffle of
    the decoded captions instead.
    """
    facts = filter_not_null(get_timestamped_facts(posts), "event_time").select(
        "event_time", "id", "text"
    )
    return (
        facts.repartition(get_state_partition_count(posts.sparkSession))
        if read_twice
        else facts
    )


def extract_word_occurrences(
    posts: DataFrame, options: StreamOptions, read_twice: bool = False
) -> DataFrame:
    """Return one row of `words`, `event_time` and `id` per distinct word in each caption."""
    return apply_watermark(
        explode_words(captions(posts, read_twice), "event_time", "id"),
        "event_time",
        options,
    )


def count_occurrences(occurrences: DataFrame, keep_ids: bool) -> DataFrame:
    """Aggregate `extract_word_occurrences` output into running counts and post IDs per word and 15-minute window.

    A frequent word's ID list is one large value that is rewritten on every batch, so use `keep_ids` only for outputs
    that need the full list each time. Without it, `ids` is null and the state holds only the counts.
    """
    ids = (
        F.sort_array(F.collect_list("id"))
        if keep_ids
        else F.lit(None).cast("array<string>")
    )
    windowed = occurrences.groupBy("words", F.window("event_time", WINDOW_DURATION))
    return with_window_bounds(
        windowed.agg(ids.alias("ids"), F.count("id").alias("total_mentions"))
    )


def with_window_bounds(df: DataFrame) -> DataFrame:
    """Replace Spark's `window` struct with `window_start`, `window_end` and the UTC `date` of the window start."""
    start = F.col("window.start")
    bounds = {
        "window_start": start,
        "window_end": F.col("window.end"),
        "date": utc_date(start),
    }
    return df.withColumns(bounds).drop("window")


def start_word_counts(
    topic: Topic, lake: Lake, options: StreamOptions = LIVE_OPTIONS
) -> StreamingQuery:
    """Maintain mention counts per word and 15-minute window in `WINDOW_COUNTS`."""
    counts = count_mentions(read_post_stream(topic, lake, options), options)
    process_batch = partial(lake.write_batch, WINDOW_COUNTS)
    return start_query(
        counts, process_batch, lake, WINDOW_COUNTS.name, options, report_state_size=True
    )


def start_sliding_counts(
    topic: Topic,
    lake: Lake,
    options: StreamOptions = LIVE_OPTIONS,
    window_duration: str = "60 minutes",
) -> StreamingQuery:
    """Maintain sliding-window counts per word in `SLIDING_COUNTS`, so that window boundaries don't split a spike."""
    counts = count_mentions(
        read_post_stream(topic, lake, options), options, window_duration
    )
    return start_query(
        counts,
        partial(lake.write_batch, SLIDING_COUNTS),
        lake,
        SLIDING_COUNTS.name,
        options,
    )


def start_unique_post_counts(
    topic: Topic, lake: Lake, options: StreamOptions = LIVE_OPTIONS
) -> StreamingQuery:
    """Write each batch's count of previously unseen posts per word and 15-minute window to `UNIQUE_POST_COUNTS`.

    State is keyed by (window, word, id), which spreads a frequent word across all tasks, and is
    evicted when the window closes. Deduplication uses an aggregation because `dropDuplicates`
    would shuffle every duplicate of a post to the same task.
    """
    # In a streaming query this is the batch timestamp, which stays the same when a batch is retried.
    batch_time = F.current_timestamp().alias("batch_time")
    word_mentions = mentions(
        read_post_stream(topic, lake, options), "event_time", "id", batch_time
    )
    deduplicated = (
        apply_watermark(word_mentions, "event_time", options)
        .groupBy(F.window("event_time", WINDOW_DURATION), "words", "id")
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_post_counts = (
            batch_df.filter("is_new")
            .groupBy("words", "window")
            .agg(F.count("*").alias("new_posts"))
        )
        lake.write_batch(
            UNIQUE_POST_COUNTS, with_window_bounds(new_post_counts), batch_id
        )

    return start_query(
        deduplicated, process_batch, lake, UNIQUE_POST_COUNTS.name, options
    )


def read_unique_post_counts(
    lake: Lake, days: Sequence[dt.date] | None = None
) -> DataFrame:
    """Return the current distinct post count per word and 15-minute window, optionally limited to `days`."""
    new_post_counts = lake.read(UNIQUE_POST_COUNTS, days)
    return new_post_counts.groupBy("words", "window_start").agg(
        F.sum("new_posts").alias("unique_posts")
    )


def read_counts(
    lake: Lake, table: Table = WINDOW_COUNTS, days: Sequence[dt.date] | None = None
) -> DataFrame:
    """Return the latest record per word and window from a streaming output table, optionally limited to `days`."""
    return read_latest_records(lake, table, ["words", "window_start"], days)


def record_late_data(lake: Lake, batches: Sequence[StreamingQueryProgress]) -> None:
    """Write to `LATE_DATA` the number of late mentions dropped by each of the given `start_word_counts` batches.

    Spark's built-in metric counts pre-aggregated rows. The exact number is the mentions a batch read
    minus those it added to the stored counts.
    """
    batches = [batch for batch in batches if "input" in batch.observedMetrics]
    if not batches:
        return
    metrics = {
        "batch_id": [batch.batchId for batch in batches],
        "watermark": pa.array(
            [batch.eventTime.get("watermark") for batch in batches], pa.string()
        ),
        "mentions": [batch.observedMetrics["input"].mentions for batch in batches],
        "open_windows": [batch.stateOperators[0].numRowsTotal for batch in batches],
    }
    metrics_df = lake.spark.createDataFrame(pa.table(metrics))
    days = lake.days_written(WINDOW_COUNTS, metrics["batch_id"])
    versions = lake.read(WINDOW_COUNTS, days).withColumn(
        "added", _compute_mention_delta()
    )
    report = metrics_df.join(
        versions.groupBy("batch_id").agg(F.sum("added").alias("added")),
        "batch_id",
        "left",
    ).withColumns(
        {
            "watermark": F.to_timestamp("watermark"),
            "dropped_mentions": F.col("mentions") - F.zeroifnull("added"),
        }
    )
    lake.replace(LATE_DATA, report)


def _compute_mention_delta() -> Column:
    window_spec = Window.partitionBy("words", "window_start").orderBy("batch_id")
    return F.col("total_mentions") - F.lag("total_mentions", default=0).over(
        window_spec
    )

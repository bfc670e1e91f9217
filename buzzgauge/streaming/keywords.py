"""Live views of watched keywords. Subscriptions are read when a stream starts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from buzzgauge.functions.text import distinct_words
from buzzgauge.functions.times import QUARTER_HOUR
from buzzgauge.operators.keywords import get_active_subscriptions, get_watched_keywords
from buzzgauge.operators.lookups import fits_broadcast, lookup_join
from buzzgauge.operators.mentions import mentions, quarter_hour_start
from buzzgauge.operators.posts import get_timestamped_facts
from buzzgauge.operators.relational import cross_join_periods, get_latest_per_key
from buzzgauge.session import checkpoint_dataframe
from buzzgauge.sources.lake import Lake
from buzzgauge.sources.tables import FEED_COUNTS, KEYWORD_SPANS, SUBSCRIBER_FEED
from buzzgauge.sources.topics import Topic
from buzzgauge.streaming.counts import WINDOW_DURATION, with_window_bounds
from buzzgauge.streaming.detection import Detector
from buzzgauge.streaming.runtime import (
    LIVE_OPTIONS,
    StreamOptions,
    apply_watermark,
    read_post_stream,
    read_latest_records,
    show_batch,
    start_query,
)

_FEED_KEY = ["subscriber_id", "keyword", "window_start"]


def start_feed(
    topic: Topic,
    subscriptions: DataFrame,
    detector: Detector,
    lake: Lake,
    options: StreamOptions = LIVE_OPTIONS,
    console: bool = False,
) -> StreamingQuery:
    """Write every change in a subscription's count or outlier flag to `SUBSCRIBER_FEED`.

    A window's first post creates a row for every subscription, with a count of 0 if its keyword has no mentions. With
    `console`, the changes are also printed at the trigger interval set in `options`.

    All words are counted before subscriptions are joined to the aggregates, so a keyword added while a window is
    open gets that window's full count.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        lake.write_batch(FEED_COUNTS, batch_df, batch_id)
        days = lake.days_written(FEED_COUNTS, [batch_id])
        existing_feed = lake.read(SUBSCRIBER_FEED, days).filter(
            F.col("batch_id") < batch_id
        )
        changes = _compute_feed_changes(
            lake.read(FEED_COUNTS, days), batch_id, subscriptions, existing_feed
        )
        lake.write_batch(
            SUBSCRIBER_FEED,
            detector.judge(changes).withColumnRenamed("words", "keyword"),
            batch_id,
        )
        if console:
            show_batch(
                lake.read(SUBSCRIBER_FEED, days).filter(F.col("batch_id") == batch_id),
                batch_id,
            )

    counts = _count_words(read_post_stream(topic, lake, options), options)
    return start_query(counts, process_batch, lake, SUBSCRIBER_FEED.name, options)


def read_feed(lake: Lake) -> DataFrame:
    """Return the latest count and outlier flag for each subscription and window."""
    return read_latest_records(lake, SUBSCRIBER_FEED, _FEED_KEY)


def start_bursts(
    topic: Topic,
    subscriptions: DataFrame,
    lake: Lake,
    options: StreamOptions = LIVE_OPTIONS,
) -> StreamingQuery:
    """Write each batch's first and last mention times per keyword and 15-minute window to `KEYWORD_SPANS`.

    A span cannot contain a 15-minute gap, so bursts can be reconstructed from the spans alone.
    This needs no state or watermark, and frequent keywords are partially aggregated before any shuffle.
    A keyword list small enough to broadcast is joined before aggregation; a larger one is joined afterwards.
    """
    watched_keywords = get_watched_keywords(subscriptions)
    can_broadcast = fits_broadcast(watched_keywords)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spans = batch_df.groupBy("keyword", "date", quarter_hour_start()).agg(
            F.min("event_time").alias("first_mention"),
            F.max("event_time").alias("last_mention"),
            F.count("*").alias("total_mentions"),
        )
        lake.write_batch(
            KEYWORD_SPANS,
            spans if can_broadcast else spans.join(watched_keywords, "keyword"),
            batch_id,
        )

    words = mentions(
        read_post_stream(topic, lake, options), "event_time", "date"
    ).withColumnRenamed("words", "keyword")
    candidate_mentions = (
        words.join(F.broadcast(watched_keywords), "keyword") if can_broadcast else words
    )
    return start_query(
        candidate_mentions, process_batch, lake, KEYWORD_SPANS.name, options, "append"
    )


def read_bursts(lake: Lake) -> DataFrame:
    """Sessionize each keyword's spans into bursts, including ongoing ones. A gap of over 15 minutes ends a burst."""
    window_spec = Window.partitionBy("keyword").orderBy("first_mention", "batch_id")
    previous_end = F.max("last_mention").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        lake.read(KEYWORD_SPANS)
        .withColumn(
            "after_quiet",
            F.unix_seconds("first_mention") - F.unix_seconds(previous_end)
            > QUARTER_HOUR,
        )
        .withColumn("burst", F.count_if("after_quiet").over(window_spec))
        .groupBy("keyword", "burst")
        .agg(
            F.min("first_mention").alias("first_mention"),
            F.max("last_mention").alias("last_mention"),
            F.sum("total_mentions").alias("total_mentions"),
        )
        .drop("burst")
    )


def _count_words(posts: DataFrame, options: StreamOptions) -> DataFrame:
    """Return running counts of all words. Each post also counts under a null sentinel, so its window always appears."""
    null_sentinel = F.array(F.lit(None).cast("string"))
    post_words = F.when(F.col("id").isNotNull(), distinct_words("text"))
    words = get_timestamped_facts(posts).select(
        "event_time",
        F.explode(F.coalesce(F.concat(post_words, null_sentinel), null_sentinel)).alias(
            "words"
        ),
    )
    windowed = apply_watermark(words, "event_time", options).groupBy(
        "words", F.window("event_time", WINDOW_DURATION)
    )
    return with_window_bounds(windowed.agg(F.count("*").alias("total_mentions")))


def _compute_feed_changes(
    versions: DataFrame,
    batch_id: int,
    subscriptions: DataFrame,
    existing_feed: DataFrame,
) -> DataFrame:
    """Return the subscription counts in this batch's windows that have changed or are not yet in the feed."""
    windows = versions.filter(F.col("batch_id") == batch_id).select(
        F.struct("window_start", "date").alias("window")
    )
    subscription_windows = cross_join_periods(
        get_active_subscriptions(subscriptions), windows
    ).select("subscriber_id", "keyword", "window.*")
    keyword_versions = lookup_join(
        versions.withColumnRenamed("words", "keyword"),
        get_watched_keywords(subscriptions),
        ["keyword"],
    )
    counts = checkpoint_dataframe(
        get_latest_per_key(keyword_versions.drop("date"), ["keyword", "window_start"])
    )
    existing_keys = (
        existing_feed.select(_FEED_KEY).distinct().withColumn("known", F.lit(True))
    )
    return (
        lookup_join(subscription_windows, counts, ["keyword", "window_start"], "left")
        .join(existing_keys, _FEED_KEY, "left")
        .filter((F.col("batch_id") == batch_id) | F.col("known").isNull())
        .fillna(0, ["total_mentions"])
        .withColumnRenamed("keyword", "words")
    )

"""Publishers for the count and statistics topics. Delivery is at-least-once; the latest message per key applies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from buzzgauge.functions.times import utc_date
from buzzgauge.operators.lookups import lookup_join
from buzzgauge.operators.messages import (
    VERSION_ORDER,
    encode_counts,
    encode_stats,
    usable_counts,
)
from buzzgauge.operators.relational import get_latest_per_key
from buzzgauge.sources.change_log import COMPACTION_INTERVAL, ChangeLog
from buzzgauge.sources.lake import Lake
from buzzgauge.sources.tables import COUNT_VERSIONS, WORD_SUMS
from buzzgauge.sources.topics import Topic
from buzzgauge.streaming.counts import count_occurrences, extract_word_occurrences
from buzzgauge.streaming.runtime import (
    LIVE_OPTIONS,
    StreamOptions,
    read_post_stream,
    start_query,
)

_WORD_WINDOW_KEY = ["word", "window_end"]
# Counts are split as `high * _HIGH_LOW_BASE + low`, since summing the squares of full counts could overflow any decimal.
_HIGH_LOW_BASE = 2**32
_SUM_COLUMNS = ["high", "low", "high_high", "high_low", "low_low"]


def start_publisher(
    messages: DataFrame,
    topic: Topic,
    lake: Lake,
    name: str,
    options: StreamOptions = LIVE_OPTIONS,
    output_mode: str = "update",
) -> StreamingQuery:
    """Publish a stream of `msg_key` and `value` rows to a topic at the trigger interval set in `options`."""
    return start_query(
        messages,
        lambda batch_df, _: topic.publish(batch_df),
        lake,
        name,
        options,
        output_mode,
    )


def start_count_publisher(
    posts_topic: Topic,
    counts_topic: Topic,
    lake: Lake,
    options: StreamOptions = LIVE_OPTIONS,
    keep_ids: bool = True,
) -> StreamingQuery:
    """Count words in the post topic and publish each updated 15-minute count, keyed by word."""
    updated_counts = count_occurrences(
        extract_word_occurrences(read_post_stream(posts_topic, lake, options), options),
        keep_ids,
    )
    return start_publisher(
        encode_counts(updated_counts), counts_topic, lake, "count_publisher", options
    )


def start_stats_publisher(
    counts_topic: Topic,
    stats_topic: Topic,
    lake: Lake,
    options: StreamOptions = LIVE_OPTIONS,
    compact_every: int = COMPACTION_INTERVAL,
) -> StreamingQuery:
    """Publish the all-time mean and standard deviation of each word with new messages on the count topic.

    A count can be revised at any later time and must then replace its earlier version. Versions are therefore
    stored in `COUNT_VERSIONS` rather than in streaming state, which could never be evicted. Each batch reads
    only the date partitions it wrote to, and appends its deltas to a change log of running sums per word.
    """
    change_log = ChangeLog(lake, WORD_SUMS, _sum_by_word, compact_every)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        lake.write_batch(
            COUNT_VERSIONS,
            get_latest_per_key(batch_df, _WORD_WINDOW_KEY, VERSION_ORDER),
            batch_id,
        )
        versions = lake.read(
            COUNT_VERSIONS, lake.days_written(COUNT_VERSIONS, [batch_id])
        )
        change_log.add(_compute_sum_deltas(versions, batch_id), batch_id)
        affected_sums = lookup_join(
            change_log.rows(),
            lake.read(WORD_SUMS, [batch_id]).select("words"),
            ["words"],
        )
        stats_topic.publish(
            encode_stats(_with_mean_and_stddev(_sum_by_word(affected_sums)))
        )

    valid_counts = usable_counts(counts_topic.stream(lake.spark, options.start)).select(
        *_WORD_WINDOW_KEY,
        "total_mentions",
        *VERSION_ORDER,
        utc_date("window_end").alias("date"),
    )
    return start_query(
        valid_counts, process_batch, lake, "stats_publisher", options, "append"
    )


def _compute_sum_deltas(versions: DataFrame, batch_id: int) -> DataFrame:
    """Return a batch's running-sum deltas per word and window. Decimals keep them exact over any number of updates."""
    version_order = F.struct(*VERSION_ORDER)
    changes = zip(
        _SUM_COLUMNS, _terms(F.col("now")), _terms(F.zeroifnull("was")), strict=True
    )
    return (
        versions.groupBy(_WORD_WINDOW_KEY)
        .agg(
            F.max_by("total_mentions", version_order).alias("now"),
            F.max_by(
                "total_mentions", F.when(F.col("batch_id") < batch_id, version_order)
            ).alias("was"),
            F.bool_or(F.col("batch_id") == batch_id).alias("has_news"),
        )
        .filter("has_news")
        .select(
            F.col("word").alias("words"),
            F.col("window_end").alias("latest_endtime"),
            F.col("was").isNull().cast("bigint").alias("windows"),
            *[(current - previous).alias(name) for name, current, previous in changes],
        )
    )


def _terms(count: Column) -> list[Column]:
    high, low = (
        part.cast("decimal(10,0)")
        for part in [F.shiftright(count, 32), count.bitwiseAND(_HIGH_LOW_BASE - 1)]
    )
    return [high, low, high * high, high * low, low * low]


def _sum_by_word(terms: DataFrame) -> DataFrame:
    """Aggregate the terms into one row of sums per word."""
    sums = [F.sum(name).alias(name) for name in ["windows", *_SUM_COLUMNS]]
    return terms.groupBy("words").agg(
        F.max("latest_endtime").alias("latest_endtime"), *sums
    )


def _with_mean_and_stddev(sums: DataFrame) -> DataFrame:
    """Add `avg_mentions` and the sample standard deviation `std_mentions`, which is null for a single window."""
    num_windows = F.col("windows")
    factor_pairs = [name.split("_") for name in _SUM_COLUMNS[2:]]
    high_term, cross_term, low_term = (
        num_windows * F.col(f"{x}_{y}") - F.col(x) * F.col(y) for x, y in factor_pairs
    )
    exact_numerator = F.try_add(
        F.try_multiply(
            F.try_add(F.try_multiply(high_term, F.lit(_HIGH_LOW_BASE)), 2 * cross_term),
            F.lit(_HIGH_LOW_BASE),
        ),
        low_term,
    )
    # Fall back to doubles on decimal overflow. Beyond 38 digits there is no risk of catastrophic cancellation.
    variance_numerator = F.coalesce(
        exact_numerator.cast("double"),
        (high_term.cast("double") * _HIGH_LOW_BASE + 2 * cross_term) * _HIGH_LOW_BASE
        + low_term,
    )
    mean = (F.col("high") * _HIGH_LOW_BASE + F.col("low")).cast("double") / num_windows
    stddev = F.sqrt(F.try_divide(variance_numerator, num_windows * (num_windows - 1)))
    return sums.withColumns({"avg_mentions": mean, "std_mentions": stddev})

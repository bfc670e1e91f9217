"""Word mention counts.

A word *occurs* in a post whose caption contains it. It is *mentioned* if that post also has an id, so
a word that occurs only in posts without an id has a count of 0. Redelivered posts are not deduplicated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buzzgauge.functions.text import distinct_clean_words, distinct_words
from buzzgauge.functions.times import (
    QUARTER_HOUR,
    calendar_parts,
    period_start,
    add_seconds,
)
from buzzgauge.operators.lookups import fits_broadcast
from buzzgauge.operators.posts import get_timestamped_facts
from buzzgauge.operators.relational import filter_not_null
from buzzgauge.session import checkpoint_dataframe


def explode_words(facts: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Explode `text` into `words`, with one row per post and distinct word, retaining `keep_cols`."""
    posts = facts.select(*keep_cols, "text")
    return posts.withColumn("words", F.explode(distinct_words("text"))).drop("text")


def mentions(posts: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Apply `explode_words` to posts that have an id and a valid timestamp."""
    return explode_words(
        filter_not_null(get_timestamped_facts(posts), "id"), *keep_cols
    )


def quarter_hour_start() -> Column:
    """Return the start of the 15-minute window containing `event_time`, as `window_start`."""
    return period_start("event_time").alias("window_start")


def count_daily_mentions(facts: DataFrame, *extra_keys: str) -> DataFrame:
    """Count mentions per `date` and word. Posts without a valid timestamp are grouped under a null date."""
    group_keys = [*extra_keys, "date"]
    return (
        explode_words(facts, *group_keys, "id")
        .groupBy(*group_keys, "words")
        .agg(F.count("id").alias("total_mentions"))
    )


def count_normalized_daily_mentions(posts: DataFrame) -> DataFrame:
    """Count mentions per date and word after normalizing case and removing outer punctuation, links and handles."""
    return (
        filter_not_null(get_timestamped_facts(posts), "id", "text")
        .select("date", F.explode(distinct_clean_words(F.col("text"))).alias("words"))
        .groupBy("date", "words")
        .agg(F.count("*").alias("total_mentions"))
    )


def window_counts(posts: DataFrame) -> DataFrame:
    """Count mentions per word and 15-minute window, omitting pairs with no mentions."""
    return _count_mentions_per_window(mentions(posts, quarter_hour_start()))


def count_posts_per_window(posts: DataFrame) -> DataFrame:
    """Count posts with an id per 15-minute window, as `window_posts`. Valid timestamps span 2.4 million windows."""
    return (
        filter_not_null(get_timestamped_facts(posts), "id")
        .groupBy(quarter_hour_start())
        .agg(F.count("*").alias("window_posts"))
    )


def join_window_counts(
    posts: DataFrame, word_lookup: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join `window_counts` to `word_lookup`, which has one row per word; `how` is `inner` or `left_anti`.

    A small lookup is broadcast to filter words before the shuffle, which avoids counting the rest. A large
    one is joined after aggregation, where even the most frequent word has at most 96 rows per day.
    """
    word_lookup = checkpoint_dataframe(word_lookup)
    if fits_broadcast(word_lookup):
        return _count_mentions_per_window(
            mentions(posts, quarter_hour_start()).join(
                F.broadcast(word_lookup), "words", how
            )
        )
    return window_counts(posts).join(word_lookup, "words", how)


def collect_window_occurrences(posts: DataFrame) -> DataFrame:
    """Return the mention count and sorted post ids for each word and 15-minute window in which it occurs.

    `ids` holds all of a word's post ids for the window in one array. If a query doesn't select it,
    Spark prunes the column and plans a plain count with partial aggregation before the shuffle.
    """
    return (
        explode_words(get_timestamped_facts(posts), quarter_hour_start(), "id")
        .groupBy("words", "window_start")
        .agg(
            F.sort_array(F.collect_list("id")).alias("ids"),
            F.count("id").alias("total_mentions"),
        )
        .withColumn("window_end", add_seconds("window_start", QUARTER_HOUR))
        .select("words", "window_start", "window_end", "ids", "total_mentions")
        .withColumns(calendar_parts("window_end"))
    )


def sum_daily_counts(counts: DataFrame) -> DataFrame:
    """Sum the partial counts stored by separate runs into one row per date and word.

    The result has at most one row per word and day regardless of post volume, so
    window partitions by word stay small.
    """
    return (
        filter_not_null(counts, "date")
        .groupBy("date", "words")
        .agg(F.sum("total_mentions").alias("total_mentions"))
    )


def max_date_subquery(counts: DataFrame) -> Column:
    """Return the latest date in the table as a scalar subquery."""
    return counts.agg(F.max("date")).scalar()


def _count_mentions_per_window(word_mentions: DataFrame) -> DataFrame:
    counts = word_mentions.groupBy(word_mentions.columns).agg(
        F.count("*").alias("total_mentions")
    )
    return counts.withColumn("window_end", add_seconds("window_start", QUARTER_HOUR))

"""Approximate aggregations using mergeable sketches, whose size is bounded regardless of group size."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buzzgauge.operators.mentions import mentions, explode_words
from buzzgauge.operators.posts import (
    explode_challenges,
    with_post_facts,
    get_timestamped_facts,
)
from buzzgauge.operators.relational import filter_not_null

# 2^14 registers give a standard error of 0.8%. Small sets use less memory and are nearly exact.
HLL_LOG_REGISTERS = 14
# Keeps the rank error near 0.1%. Results are exact for groups with up to this many values.
QUANTILE_SKETCH_SIZE = 3000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_word_reach(posts: DataFrame) -> DataFrame:
    """Return the post count and approximate distinct author count per day and word."""
    return (
        explode_words(
            filter_not_null(get_timestamped_facts(posts), "user_id"),
            "date",
            _author_hash(),
        )
        .groupBy("date", "words")
        .agg(
            F.count("*").alias("posts"),
            _estimate_cardinality(_author_sketch()).alias("approx_authors"),
        )
    )


def build_daily_author_sketches(posts: DataFrame) -> DataFrame:
    """Build an HLL sketch of authors per day and challenge, which can be stored and merged across days."""
    authors = explode_challenges(
        filter_not_null(get_timestamped_facts(posts), "user_id"), "date", _author_hash()
    )
    return authors.groupBy("date", "challenge_id").agg(
        _author_sketch().alias("authors")
    )


def estimate_trailing_reach(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Merge daily sketches to get each challenge's active days and distinct authors over the trailing `days` days."""
    trailing_window = (
        Window.partitionBy("challenge_id")
        .orderBy(F.unix_date("date"))
        .rangeBetween(1 - days, 0)
    )
    return sketches.select(
        "date",
        "challenge_id",
        F.count("*").over(trailing_window).cast("int").alias("active_days"),
        _estimate_cardinality(F.hll_union_agg("authors").over(trailing_window)).alias(
            "approx_authors"
        ),
    )


def find_frequent_words(posts: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find daily heavy hitters: every word with at least `min_share` of the day's mentions, and none below half that.

    A frequent-items sketch with m counters has a count error of at most 3.5/m of the total. For the
    m used here, that is well within the margin of `min_share` / 4 on either side of the cutoff.
    """
    num_candidates = math.ceil(2 / min_share)
    top_words = F.call_function(
        "approx_top_k",
        F.col("words"),
        F.lit(num_candidates),
        F.lit(20 * num_candidates),
    )
    return (
        mentions(posts, "date")
        .groupBy("date")
        .agg(top_words.alias("leaders"), F.count("*").alias("day_mentions"))
        .select(
            "date",
            F.inline("leaders").alias("words", "approx_mentions"),
            "day_mentions",
        )
        .filter(F.col("approx_mentions") >= 0.75 * min_share * F.col("day_mentions"))
    )


def estimate_engagement_quantiles(posts: DataFrame) -> DataFrame:
    """Estimate the median and upper quantiles of post engagement per sound, without interpolation."""
    sketch = F.kll_sketch_agg_bigint("engagement", QUANTILE_SKETCH_SIZE)
    ranks = F.array(*[F.lit(rank) for rank in QUANTILES.values()])
    return (
        filter_not_null(with_post_facts(posts), "engagement", "music_id")
        .groupBy("music_id")
        .agg(
            F.count("*").alias("posts"),
            F.kll_sketch_get_quantile_bigint(sketch, ranks).alias("quantiles"),
        )
        .select(
            "music_id",
            "posts",
            *[F.col("quantiles")[i].alias(name) for i, name in enumerate(QUANTILES)]
        )
    )


def _author_hash() -> Column:
    """Hash the author ID, because the sketch would ignore an empty string."""
    return F.xxhash64("user_id").alias("author")


def _author_sketch() -> Column:
    return F.hll_sketch_agg("author", HLL_LOG_REGISTERS)


def _estimate_cardinality(sketch: Column) -> Column:
    """Estimate the distinct count. The self-union makes it depend only on the registers, not on input order."""
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))

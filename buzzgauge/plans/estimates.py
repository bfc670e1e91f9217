"""Approximate queries that run in bounded memory. The SQL after each computes the exact reference values."""

from pyspark.sql import DataFrame, SparkSession

from buzzgauge.jobs.rebuilds import rebuild_author_sketches
from buzzgauge.operators import sketches
from buzzgauge.plans.shared_sql import with_shared_ctes
from buzzgauge.sources.inputs import read_input
from buzzgauge.sources.lake import Lake


def approx_word_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct authors per word and day."""
    return sketches.estimate_word_reach(read_input(spark, data_dir, "post_archive"))


EXACT_WORD_REACH_SQL = with_shared_ctes("""
    SELECT date, words, count(*) AS posts, count(DISTINCT user_id) AS authors
    FROM archived_words WHERE date IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL
""")


def approx_weekly_challenge_reach(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Estimate each challenge's distinct authors over the trailing seven days from stored daily sketches."""
    daily_sketches = rebuild_author_sketches(
        read_input(spark, data_dir, "post_archive"), Lake(spark, lake_dir)
    )
    return sketches.estimate_trailing_reach(daily_sketches)


EXACT_WEEKLY_CHALLENGE_REACH_SQL = with_shared_ctes("""
    SELECT DISTINCT date, challenge_id, count(DISTINCT date) OVER week AS active_days,
        count(DISTINCT user_id) OVER week AS authors
    FROM archived_challenges WHERE date IS NOT NULL AND user_id IS NOT NULL
    WINDOW week AS (PARTITION BY challenge_id ORDER BY date RANGE INTERVAL 6 DAYS PRECEDING)
""")


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's most frequent words, with memory use independent of vocabulary size."""
    return sketches.find_frequent_words(read_input(spark, data_dir, "post_archive"))


EXACT_WORD_SHARES_SQL = with_shared_ctes("""
    SELECT date, words, count(*) AS mentions, (sum(count(*)) OVER (PARTITION BY date))::BIGINT AS day_mentions
    FROM archived_mentions GROUP BY date, words
""")


def approx_engagement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of engagement per sound, which are robust to a single viral post."""
    return sketches.estimate_engagement_quantiles(
        read_input(spark, data_dir, "post_archive")
    )


SORTED_ENGAGEMENTS_SQL = with_shared_ctes("""
    SELECT music_id, list(engagement ORDER BY engagement) AS engagements
    FROM archived WHERE music_id IS NOT NULL AND engagement IS NOT NULL GROUP BY ALL
""")

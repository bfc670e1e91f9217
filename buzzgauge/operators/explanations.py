"""Outlier attribution. Each function takes the posts and the result of `outliers.find_outliers` for those posts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buzzgauge.functions.measures import DEFAULT_RULE, OutlierRule
from buzzgauge.functions.times import QUARTER_HOUR
from buzzgauge.operators.lookups import lookup_join
from buzzgauge.operators.mentions import (
    mentions,
    quarter_hour_start,
    count_posts_per_window,
)
from buzzgauge.operators.outliers import WORD_WINDOW_KEY
from buzzgauge.operators.posts import explode_challenges, get_timestamped_facts
from buzzgauge.operators.relational import filter_not_null, get_top_k_per_group
from buzzgauge.session import checkpoint_dataframe, num_partitions_for


def get_outlier_top_posts(
    posts: DataFrame, outliers: DataFrame, k: int = 3
) -> DataFrame:
    """Return the top `k` posts by engagement for each outlier."""
    post_engagement = (
        _get_outlier_mentions(
            posts, outliers.select(*WORD_WINDOW_KEY), "id", "engagement"
        )
        .groupBy(*WORD_WINDOW_KEY, "id")
        .agg(F.max("engagement").alias("engagement"))
    )
    ranked = get_top_k_per_group(
        post_engagement, k, WORD_WINDOW_KEY, [F.desc("engagement"), "id"]
    )
    return ranked.select(*WORD_WINDOW_KEY, "position", "id", "engagement")


def compute_author_concentration(posts: DataFrame, outliers: DataFrame) -> DataFrame:
    """Compute the author concentration of each outlier's mentions. A `top_share` near 1 means one account caused it."""
    outlier_mentions = _get_outlier_mentions(
        posts, outliers.select(*WORD_WINDOW_KEY), "user_id"
    )
    per_author = outlier_mentions.groupBy(*WORD_WINDOW_KEY, "user_id").count()
    author_sort_key = F.when(
        F.col("user_id").isNotNull(), F.struct(-F.col("count"), "user_id", "count")
    )
    return (
        per_author.groupBy(*WORD_WINDOW_KEY)
        .agg(
            F.sum("count").alias("total_mentions"),
            F.count("user_id").alias("authors"),
            F.min(author_sort_key).alias("top"),
        )
        .withColumns(
            {
                "top_user_id": F.col("top.user_id"),
                "top_share": F.coalesce(
                    F.col("top.count") / F.col("total_mentions"), F.lit(0.0)
                ),
            }
        )
        .drop("top")
    )


def get_top_contributing_challenges(
    posts: DataFrame, outliers: DataFrame, k: int = 3
) -> DataFrame:
    """Return each outlier's top `k` challenges by excess mentions, among those with at least two mentions.

    A challenge with a tenth of the window's posts is expected to contribute a tenth of any word's mentions.
    `excess_mentions` is the actual minus the expected count, so the largest challenges don't always rank first.
    """
    outlier_columns = [*WORD_WINDOW_KEY, "total_mentions"]
    outlier_mentions = _get_outlier_mentions(
        posts, outliers.select(outlier_columns), "challenge_ids"
    )
    challenge_mentions = (
        explode_challenges(outlier_mentions, *outlier_columns)
        .groupBy(*outlier_columns, "challenge_id")
        .agg(F.count("*").alias("mentions"))
    )
    challenge_post_counts = (
        explode_challenges(
            filter_not_null(get_timestamped_facts(posts), "id"), quarter_hour_start()
        )
        .groupBy("window_start", "challenge_id")
        .agg(F.count("*").alias("challenge_posts"))
    )
    expected = (
        F.col("total_mentions").cast("double")
        * F.col("challenge_posts")
        / F.col("window_posts")
    )
    contributions = (
        challenge_mentions.filter(F.col("mentions") >= 2)
        .join(challenge_post_counts, ["window_start", "challenge_id"])
        .join(count_posts_per_window(posts), "window_start")
        .withColumn("excess_mentions", F.col("mentions") - expected)
        .filter(F.col("excess_mentions") > 0)
    )
    ranked = get_top_k_per_group(
        contributions, k, WORD_WINDOW_KEY, [F.desc("excess_mentions"), "challenge_id"]
    )
    return ranked.select(
        *WORD_WINDOW_KEY,
        "position",
        "challenge_id",
        "total_mentions",
        "mentions",
        "excess_mentions"
    )


def find_secondary_outliers(
    posts: DataFrame, outliers: DataFrame, rule: OutlierRule = DEFAULT_RULE
) -> DataFrame:
    """Find outliers that mostly co-occur with a stronger one, so alerts for the same event can be deduplicated.

    Each post is attributed to its strongest outlier, by ratio of mentions to threshold. An outlier
    `follows` another if more than half of its mentions come from the posts attributed to that one.
    This pairs each word only with the post's strongest outlier and avoids enumerating all word pairs.
    """
    strengths = outliers.withColumn(
        "strength", F.try_divide("total_mentions", rule.threshold())
    )
    outlier_columns = [*WORD_WINDOW_KEY, "total_mentions"]
    strongest_word = F.first("words").over(
        Window.partitionBy("window_start", "id").orderBy(F.desc("strength"), "words")
    )
    num_partitions = _num_partitions_for_mentions(posts)
    # Nearly every mention is its own group, so repartition by post before aggregating.
    return (
        _get_outlier_mentions(
            posts,
            strengths.select(*outlier_columns, "strength"),
            "id",
            tasks=num_partitions,
        )
        .repartition(num_partitions, "window_start", "id")
        .groupBy(*outlier_columns, "strength", "id")
        .count()
        .withColumn("follows", strongest_word)
        .filter(F.col("follows") != F.col("words"))
        .groupBy(*outlier_columns, "follows")
        .agg(F.sum("count").alias("shared_mentions"))
        .filter(2 * F.col("shared_mentions") > F.col("total_mentions"))
    )


def compute_threshold_crossing_times(
    posts: DataFrame, outliers: DataFrame, rule: OutlierRule = DEFAULT_RULE
) -> DataFrame:
    """Compute the second at which each outlier reached its threshold, and the lead time before its window ended.

    The lead time is how much earlier a running count would alert than a closed window. Mentions are
    pre-aggregated per second, so the running count of even the most frequent word has at most 900 rows.
    """
    thresholds = outliers.select(
        *WORD_WINDOW_KEY, "total_mentions", rule.threshold().alias("threshold")
    )
    running_count = F.sum("count").over(
        Window.partitionBy(*WORD_WINDOW_KEY).orderBy("event_time")
    )
    return (
        _get_outlier_mentions(posts, thresholds, "event_time")
        .groupBy(*thresholds.columns, "event_time")
        .count()
        .withColumn("so_far", running_count)
        .filter(F.col("so_far") >= F.col("threshold"))
        .groupBy(thresholds.columns)
        .agg(F.min("event_time").alias("crossed_at"))
        .withColumn(
            "seconds_early",
            F.unix_seconds("window_start")
            + QUARTER_HOUR
            - F.unix_seconds("crossed_at"),
        )
    )


def _get_outlier_mentions(
    posts: DataFrame, outliers: DataFrame, *columns: str, tasks: int | None = None
) -> DataFrame:
    """Return the individual mentions that make up the outliers. Rescanning the posts avoids shuffling all other mentions."""
    tasks = tasks or _num_partitions_for_mentions(posts)
    return lookup_join(
        mentions(posts, quarter_hour_start(), *columns),
        checkpoint_dataframe(outliers),
        WORD_WINDOW_KEY,
        tasks=tasks,
    )


def _num_partitions_for_mentions(posts: DataFrame) -> int:
    return num_partitions_for(posts.sparkSession, mentions(posts).count())

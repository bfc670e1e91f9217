"""Tune detector parameters by backtesting them on historical posts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buzzgauge.functions.measures import DEFAULT_RULE, OutlierRule, sample_stddev
from buzzgauge.functions.text import distinct_words
from buzzgauge.operators.mentions import (
    explode_words,
    quarter_hour_start,
    join_window_counts,
    count_posts_per_window,
)
from buzzgauge.operators.messages import ARRIVAL_ORDER, decode_posts
from buzzgauge.operators.posts import get_timestamped_facts
from buzzgauge.operators.quality import (
    LATENESS_SECONDS,
    is_late,
    with_max_prior_event_time,
)

# Default values for the parameter sweeps.
SWEEP_FACTORS = (1.5, 2.0, 2.5, 3.0, 4.0)
SWEEP_FLOORS = (0.25, 0.5, 1.0, 2.0)
SWEEP_LATENESS_MINUTES = (0, 5, 15, 30, 60, 180, 360, 1440, 4320)


def sweep_thresholds(
    posts: DataFrame,
    baselines: DataFrame,
    factors: Sequence[float] = SWEEP_FACTORS,
    floors: Sequence[float] = SWEEP_FLOORS,
) -> DataFrame:
    """Count the alerts each combination of standard deviation factor and minimum mean would raise, in one pass."""

    def explode_values(
        df: DataFrame, col_name: str, values: Sequence[float]
    ) -> DataFrame:
        return df.withColumn(
            col_name, F.explode(F.lit([float(value) for value in values]))
        )

    counts = join_window_counts(
        posts, baselines.filter(F.col("avg_mentions") >= min(floors))
    )
    meets_threshold = F.col("total_mentions") >= F.col("avg_mentions") + F.col(
        "factor"
    ) * F.col("std_mentions")
    per_word_df = (
        explode_values(counts, "factor", factors)
        .groupBy("factor", "words", "avg_mentions")
        .agg(F.count("*").alias("windows"), F.count_if(meets_threshold).alias("hits"))
    )
    # Placeholder rows keep parameter combinations with no eligible words in the report.
    placeholder_df = explode_values(
        posts.sparkSession.range(1, numPartitions=1), "factor", factors
    ).select("factor")
    is_eligible = F.col("avg_mentions") >= F.col("min_avg")
    return (
        explode_values(
            per_word_df.unionByName(placeholder_df, allowMissingColumns=True),
            "min_avg",
            floors,
        )
        .groupBy("factor", "min_avg")
        .agg(
            F.sum(F.when(is_eligible, F.col("windows")).otherwise(0)).alias(
                "eligible_windows"
            ),
            F.sum(F.when(is_eligible, F.col("hits")).otherwise(0)).alias(
                "outlier_windows"
            ),
            F.count_if(is_eligible & (F.col("hits") > 0)).alias("outlier_words"),
        )
    )


def calibrate_baselines(
    posts: DataFrame,
    baselines: DataFrame,
    rule: OutlierRule = DEFAULT_RULE,
    windows_per_alert: int = 100,
) -> DataFrame:
    """Compare each eligible word's baseline with its observed 15-minute counts and calibrate its threshold.

    A baseline is a daily statistic divided by 96, which underestimates per-window variance, so some
    words alert constantly. The observed mean and standard deviation cover all windows that contain
    posts, counting those without the word as 0. `calibrated_threshold` is the lowest count that the
    word reached in at most one in `windows_per_alert` of those windows.
    """
    eligible_baselines = baselines.filter(rule.eligible())
    mention_count = F.col("total_mentions")
    window_count = F.col("windows")
    total_windows = count_posts_per_window(posts).agg(F.count("*")).scalar()
    exceeds_alert_budget = F.col("rank") * windows_per_alert > total_windows
    observed_stats = (
        join_window_counts(posts, eligible_baselines)
        .withColumn(
            "rank",
            F.row_number()
            .over(Window.partitionBy("words").orderBy(mention_count.desc()))
            .cast("bigint"),
        )
        .groupBy("words")
        .agg(
            F.sum(mention_count).alias("total"),
            F.sum(mention_count.cast("double") * mention_count).alias("squares"),
            F.count_if(rule.holds()).alias("alerts"),
            F.max(F.when(exceeds_alert_budget, mention_count)).alias("greatest_usual"),
        )
    )
    return (
        eligible_baselines.join(observed_stats, "words", "left")
        .fillna(0, ["total", "squares", "alerts", "greatest_usual"])
        .withColumn("windows", total_windows)
        .select(
            "words",
            "avg_mentions",
            "std_mentions",
            F.try_divide("total", window_count).alias("observed_avg"),
            sample_stddev(window_count, F.col("total"), F.col("squares")).alias(
                "observed_std"
            ),
            rule.threshold().alias("threshold"),
            F.try_divide("alerts", window_count).alias("alert_share"),
            (F.col("greatest_usual") + 1).alias("calibrated_threshold"),
        )
    )


def sweep_lateness_limits(
    messages: DataFrame, minutes: Sequence[int] = SWEEP_LATENESS_MINUTES
) -> DataFrame:
    """Count the posts and mentions each lateness limit could drop, to weigh data loss against state size."""
    mention_count = F.when(
        F.col("id").isNotNull(), F.array_size(distinct_words("text"))
    )
    arrivals = get_timestamped_facts(decode_posts(messages, ["id", "text"])).select(
        *ARRIVAL_ORDER, "event_time", mention_count.alias("mentions")
    )

    def build_late_counts(limit_minutes: int) -> Column:
        is_late_post = is_late(60 * limit_minutes)
        return F.struct(
            F.lit(limit_minutes).alias("lateness_minutes"),
            F.count_if(is_late_post).alias("late_posts"),
            F.zeroifnull(F.sum(F.when(is_late_post, F.col("mentions")))).alias(
                "late_mentions"
            ),
        )

    return (
        with_max_prior_event_time(arrivals)
        .agg(
            F.array(*map(build_late_counts, minutes)).alias("losses"),
            F.count("*").alias("posts"),
        )
        .select(F.inline("losses"), "posts")
        .withColumn("late_share", F.try_divide("late_posts", "posts"))
        .drop("posts")
    )


def find_outliers_lost_to_lateness(
    messages: DataFrame,
    baselines: DataFrame,
    rule: OutlierRule = DEFAULT_RULE,
    lateness_seconds: int = LATENESS_SECONDS,
) -> DataFrame:
    """Find outliers in the post topic that fall below their threshold if posts past the lateness limit are dropped."""
    caption = F.when(F.col("id").isNotNull(), F.col("text")).alias("text")
    arrivals = get_timestamped_facts(decode_posts(messages, ["id", "text"])).select(
        *ARRIVAL_ORDER, "event_time", caption
    )
    counts = (
        explode_words(
            with_max_prior_event_time(arrivals),
            quarter_hour_start(),
            is_late(lateness_seconds).alias("is_late"),
        )
        .groupBy("words", "window_start")
        .agg(
            F.count("*").alias("total_mentions"),
            F.count_if("is_late").alias("late_mentions"),
        )
    )
    return (
        counts.filter(F.col("late_mentions") > 0)
        .join(baselines, "words")
        .filter(
            rule.holds()
            & (F.col("total_mentions") - F.col("late_mentions") < rule.threshold())
        )
        .select(*counts.columns, rule.threshold().alias("threshold"))
    )

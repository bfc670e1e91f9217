"""Outlier and trend detection."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buzzgauge.functions.measures import DEFAULT_RULE, OutlierRule, sample_stddev
from buzzgauge.functions.text import split_clean_words, distinct_bigrams
from buzzgauge.functions.times import second_of_day, utc_date
from buzzgauge.operators.baselines import BASELINE_DAYS, compute_prior_baselines
from buzzgauge.operators.mentions import (
    max_date_subquery,
    window_counts,
    join_window_counts,
    collect_window_occurrences,
    count_posts_per_window,
)
from buzzgauge.operators.posts import explode_challenges, get_timestamped_facts
from buzzgauge.operators.relational import (
    filter_not_null,
    consecutive_run_id,
    get_top_k_per_group,
)
from buzzgauge.session import materialize

WORD_WINDOW_KEY = ("words", "window_start")


def flag_outliers(
    counts: DataFrame, baselines: DataFrame, rule: OutlierRule = DEFAULT_RULE
) -> DataFrame:
    """Join window counts to `baselines` (one row per word) and add an `outlier` flag.

    Words without a baseline get a mean and standard deviation of 0. Counts are already aggregated
    per window, so even the most frequent word contributes at most 96 rows per day to the join.
    """
    joined = counts.join(baselines, "words", "left").fillna(
        0.0, ["avg_mentions", "std_mentions"]
    )
    return joined.withColumn("outlier", rule.flag())


def find_outliers(
    posts: DataFrame, baselines: DataFrame, rule: OutlierRule = DEFAULT_RULE
) -> DataFrame:
    """Return the 15-minute word counts in `posts` that are outliers, along with their baselines."""
    outliers = join_window_counts(posts, baselines.filter(rule.eligible())).filter(
        rule.holds()
    )
    return outliers.select(
        *WORD_WINDOW_KEY,
        "window_end",
        "total_mentions",
        *baselines.drop("words").columns,
    )


def backtest_outliers(
    posts: DataFrame, stored_counts: DataFrame, rule: OutlierRule = DEFAULT_RULE
) -> DataFrame:
    """Flag outliers per word and 15-minute window, using baselines computed only from prior days.

    Every (word, date) pair in `posts` is included in the history, so the as-of lookup is an equi-join.
    """
    counts = materialize(
        collect_window_occurrences(posts).select(*WORD_WINDOW_KEY, "total_mentions")
    )
    counts = counts.withColumn("date", utc_date("window_start"))
    history = counts.select(stored_counts.columns).unionByName(stored_counts)
    return counts.join(compute_prior_baselines(history), ["words", "date"]).select(
        *WORD_WINDOW_KEY,
        "total_mentions",
        "stats_date",
        "avg_mentions",
        "std_mentions",
        rule.flag().alias("outlier"),
    )


def merge_outlier_episodes(outliers: DataFrame) -> DataFrame:
    """Merge each word's consecutive outlier windows into episodes with a start, end and peak."""
    return (
        outliers.withColumn("episode", consecutive_run_id("words"))
        .groupBy("words", "episode")
        .agg(
            F.min("window_start").alias("episode_start"),
            F.max("window_end").alias("episode_end"),
            F.count("*").alias("windows"),
            F.sum("total_mentions").alias("total_mentions"),
            F.max("total_mentions").alias("peak_mentions"),
            _first_peak_start().alias("peak_start"),
        )
        .drop("episode")
    )


def find_seasonal_outliers(
    archive: DataFrame, rule: OutlierRule = DEFAULT_RULE, days: int = BASELINE_DAYS
) -> DataFrame:
    """Flag outliers against the same 15-minute window on the previous `days` days, treating missing counts as 0.

    Windows with insufficient archive history are excluded.
    """
    seasonal_window = (
        Window.partitionBy("words", second_of_day("window_start"))
        .orderBy(F.unix_date("date"))
        .rangeBetween(-days, -1)
    )
    count = F.col("total_mentions").cast("double")
    total, sum_of_squares = (
        F.coalesce(F.sum(term).over(seasonal_window), F.lit(0.0))
        for term in (count, count * count)
    )
    min_ingest_date = archive.agg(F.min("ingest_date")).scalar()
    return (
        window_counts(archive)
        .withColumn("date", utc_date("window_start"))
        .withColumns({"total": total, "squares": sum_of_squares})
        .filter(F.datediff("date", min_ingest_date) >= days)
        .select(
            *WORD_WINDOW_KEY,
            "total_mentions",
            (F.col("total") / days).alias("avg_mentions"),
            sample_stddev(F.lit(days), F.col("total"), F.col("squares")).alias(
                "std_mentions"
            ),
        )
        .withColumn("outlier", rule.flag())
    )


def find_volume_adjusted_outliers(
    posts: DataFrame, rule: OutlierRule = DEFAULT_RULE, days: int = BASELINE_DAYS
) -> DataFrame:
    """Flag outliers by each word's share of all posts, so higher overall traffic doesn't cause false positives.

    The expected count is the window's post volume times the word's share over the previous `days` days.
    The standard deviation is the square root of that count, assuming a Poisson distribution.
    """
    trailing_window = (
        Window.partitionBy("words")
        .orderBy(F.unix_date(utc_date("window_start")))
        .rangeBetween(-days, -1)
    )
    expected = F.try_divide(
        F.col("window_posts").cast("double") * F.col("past_mentions"),
        F.col("past_posts"),
    )
    return (
        window_counts(posts)
        .withColumn("past_mentions", F.sum("total_mentions").over(trailing_window))
        # Safe to broadcast: three values per 15-minute window, and valid timestamps span 2.4 million windows.
        .join(
            F.broadcast(_compute_current_and_trailing_volumes(posts, days)),
            "window_start",
        )
        .withColumn("expected_mentions", F.coalesce(expected, F.lit(0.0)))
        .withColumn("deviation", F.sqrt("expected_mentions"))
        .select(
            *WORD_WINDOW_KEY,
            "total_mentions",
            "window_posts",
            "expected_mentions",
            rule.flag(avg="expected_mentions", std="deviation").alias("outlier"),
        )
    )


def find_challenge_outliers(
    posts: DataFrame, rule: OutlierRule = DEFAULT_RULE, days: int = BASELINE_DAYS
) -> DataFrame:
    """Flag outliers in each challenge's daily post count against its previous `days` active days."""
    trailing_window = (
        Window.partitionBy("challenge_id").orderBy("date").rowsBetween(-days, -1)
    )
    count = F.col("posts").cast("double")
    sample_size = F.count("*").over(trailing_window)
    return (
        explode_challenges(get_timestamped_facts(posts), "date")
        .groupBy("date", "challenge_id")
        .agg(F.count("*").alias("posts"))
        .withColumns(
            {
                "history_days": sample_size.cast("int"),
                "avg_posts": F.coalesce(F.avg(count).over(trailing_window), F.lit(0.0)),
                "std_posts": sample_stddev(
                    sample_size,
                    F.sum(count).over(trailing_window),
                    F.sum(count * count).over(trailing_window),
                ),
            }
        )
        .withColumn("outlier", rule.flag("posts", "avg_posts", "std_posts"))
    )


def find_new_word_surges(
    posts: DataFrame, known_words: DataFrame, min_peak: int = 3
) -> DataFrame:
    """Find words not in `known_words` that reach `min_peak` mentions in a window. Baseline checks can't flag these."""
    return (
        join_window_counts(posts, known_words.select("words").distinct(), "left_anti")
        .groupBy("words")
        .agg(
            F.min("window_start").alias("first_window"),
            _first_peak_start().alias("peak_window"),
            F.max("total_mentions").alias("peak_mentions"),
            F.sum("total_mentions").alias("total_mentions"),
        )
        .filter(F.col("peak_mentions") >= min_peak)
    )


def find_rising_words(counts: DataFrame, k: int = 100, days: int = 7) -> DataFrame:
    """Return the top `k` words by mention growth, comparing the table's last `days` days with the preceding `days` days."""
    is_recent = F.col("age") < days
    sort_order = [F.desc("growth"), F.desc("recent_mentions"), F.asc("words")]
    return (
        counts.withColumn("age", F.datediff(max_date_subquery(counts), "date"))
        .filter(F.col("age") < 2 * days)
        .groupBy("words")
        .agg(
            F.sum(F.when(is_recent, F.col("total_mentions")).otherwise(0)).alias(
                "recent_mentions"
            ),
            F.sum(F.when(~is_recent, F.col("total_mentions")).otherwise(0)).alias(
                "earlier_mentions"
            ),
        )
        .filter(F.col("recent_mentions") > F.col("earlier_mentions"))
        .withColumn(
            "growth",
            (F.col("recent_mentions") + 1.0) / (F.col("earlier_mentions") + 1.0),
        )
        .orderBy(sort_order)
        .limit(k)
        .select(F.row_number().over(Window.orderBy(sort_order)).alias("position"), "*")
    )


def find_trending_phrases(
    posts: DataFrame, k: int = 20, days: int = BASELINE_DAYS, min_score: float = 3.0
) -> DataFrame:
    """Return each day's `k` bigrams whose share of captions rose most significantly versus the previous `days` days.

    This detects new phrases made of common words, which single-word counts miss.
    `score` is the increase in standard errors, so days with little history yield few results.
    """
    clean_words = split_clean_words(F.col("text")).alias("cleaned")
    captions = filter_not_null(get_timestamped_facts(posts), "id", "text")
    # Safe to broadcast: one row per day, and valid timestamps span 25,000 days.
    volumes = _with_trailing_sum(
        captions.groupBy("date").agg(F.count("*").alias("captions")), "captions", days
    )
    counts = (
        captions.select("date", clean_words)
        .select("date", F.explode(distinct_bigrams(F.col("cleaned"))).alias("phrase"))
        .groupBy("date", "phrase")
        .agg(F.count("*").alias("posts"))
    )
    current_count, past_count, current_total, past_total = map(
        F.col, ["posts", "past_posts", "captions", "past_captions"]
    )
    standard_error = F.sqrt(
        (current_count + past_count)
        / (current_total + past_total)
        * (1 / current_total + F.try_divide(F.lit(1), past_total))
    )
    scored = (
        _with_trailing_sum(counts, "posts", days, "phrase")
        .join(F.broadcast(volumes), "date")
        .withColumn(
            "score",
            (current_count / current_total - F.try_divide(past_count, past_total))
            / standard_error,
        )
        .filter(F.col("score") >= min_score)
    )
    ranked = get_top_k_per_group(scored, k, ["date"], [F.desc("score"), "phrase"])
    return ranked.select("date", "position", "phrase", "posts", "past_posts", "score")


def _with_trailing_sum(
    daily_counts: DataFrame, count_col: str, days: int, *partition_cols: str
) -> DataFrame:
    """Add `past_<count_col>`, the sum of `count_col` over the `days` calendar days before each `date`."""
    trailing_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(F.unix_date("date"))
        .rangeBetween(-days, -1)
    )
    return daily_counts.withColumn(
        f"past_{count_col}", F.zeroifnull(F.sum(count_col).over(trailing_window))
    )


def _first_peak_start() -> Column:
    """Return an aggregate for the start of the earliest window with the highest mention count."""
    return F.min_by("window_start", F.struct(-F.col("total_mentions"), "window_start"))


def _compute_current_and_trailing_volumes(posts: DataFrame, days: int) -> DataFrame:
    """Return each 15-minute window's post count and the total for the previous `days` calendar days."""
    # Replicate each window onto the following days so it contributes to their trailing totals.
    replicated = count_posts_per_window(posts).withColumn(
        "days_later", F.explode(F.sequence(F.lit(0), F.lit(days)))
    )
    day_window = Window.partitionBy(
        F.date_add(utc_date("window_start"), F.col("days_later"))
    )
    past_posts = F.sum(F.when(F.col("days_later") > 0, F.col("window_posts"))).over(
        day_window
    )
    return (
        replicated.withColumn("past_posts", past_posts)
        .filter(F.col("days_later") == 0)
        .drop("days_later")
    )

"""Batch outlier queries: detector replay, root cause analysis, tuning and alternative detection methods."""

from pyspark.sql import DataFrame, SparkSession

from buzzgauge.functions.measures import DEFAULT_RULE, OutlierRule
from buzzgauge.operators import explanations, outliers, tuning
from buzzgauge.operators.baselines import select_baselines
from buzzgauge.plans.shared_sql import (
    IS_OUTLIER_SQL,
    clean_words_sql,
    rolling_stats_sql,
    with_shared_ctes,
)
from buzzgauge.sources.inputs import read_input


def _read_archive_and_baselines(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, data_dir, "post_archive"), select_baselines(
        read_input(spark, data_dir, "word_stats")
    )


def outliers_latest_baseline(
    spark: SparkSession, data_dir: str, rule: OutlierRule = DEFAULT_RULE
) -> DataFrame:
    """Replay the detector over the archive with each word's latest stored baseline, and return the outliers."""
    return outliers.find_outliers(
        *_read_archive_and_baselines(spark, data_dir), rule
    ).drop("window_end")


OUTLIERS_LATEST_BASELINE_SQL = with_shared_ctes(
    "SELECT * EXCLUDE (window_end, date) FROM archived_outliers"
)


def outliers_asof_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the detector without look-ahead bias, using only earlier days for each window's baseline."""
    return outliers.backtest_outliers(
        read_input(spark, data_dir, "post_archive"),
        read_input(spark, data_dir, "word_counts"),
    )


OUTLIERS_ASOF_BACKTEST_SQL = with_shared_ctes(f"""
    SELECT w.words, window_start, total_mentions, b.date AS stats_date, coalesce(avg_mentions, 0) AS avg_mentions,
        coalesce(std_mentions, 0) AS std_mentions, {IS_OUTLIER_SQL}::INTEGER AS outlier
    FROM (
        SELECT words, window_start, date, count(id) AS total_mentions
        FROM archived_words WHERE date IS NOT NULL GROUP BY ALL
    ) w ASOF LEFT JOIN ({rolling_stats_sql("all_days")}) b ON w.words = b.words AND w.date > b.date
""")


def outlier_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each word's consecutive outlier windows into episodes with a start, end and peak."""
    return outliers.merge_outlier_episodes(
        outliers.find_outliers(*_read_archive_and_baselines(spark, data_dir))
    )


OUTLIER_EPISODES_SQL = with_shared_ctes("""
    SELECT words, episode_start, max(window_end) AS episode_end, count(*) AS windows,
        sum(o.total_mentions)::BIGINT AS total_mentions, max(o.total_mentions) AS peak_mentions,
        first(window_start ORDER BY o.total_mentions DESC, window_start) AS peak_start
    FROM (
        SELECT *, max(window_start) FILTER (opens) OVER (PARTITION BY words ORDER BY window_start) AS episode_start
        FROM (
            SELECT *,
                window_start IS DISTINCT FROM lag(window_end) OVER (PARTITION BY words ORDER BY window_start) AS opens
            FROM archived_outliers
        )
    ) o
    GROUP BY ALL
""")


def outlier_top_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three contributing posts by engagement for each outlier."""
    archive, baselines = _read_archive_and_baselines(spark, data_dir)
    return explanations.get_outlier_top_posts(
        archive, outliers.find_outliers(archive, baselines)
    )


OUTLIER_TOP_POSTS_SQL = with_shared_ctes("""
    SELECT words, window_start,
        row_number() OVER (PARTITION BY words, window_start ORDER BY engagement DESC, id)::INTEGER AS position,
        id, engagement
    FROM (
        SELECT words, window_start, id, max(engagement) AS engagement
        FROM archived_mentions SEMI JOIN archived_outliers USING (words, window_start) GROUP BY ALL
    )
    QUALIFY position <= 3
""")


def outlier_author_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each outlier's author concentration, to distinguish broad surges from single-account activity."""
    archive, baselines = _read_archive_and_baselines(spark, data_dir)
    return explanations.compute_author_concentration(
        archive, outliers.find_outliers(archive, baselines)
    )


OUTLIER_AUTHOR_CONCENTRATION_SQL = with_shared_ctes("""
    SELECT words, window_start, sum(n)::BIGINT AS total_mentions, count(user_id) AS authors,
        first(user_id ORDER BY n DESC, user_id) FILTER (user_id IS NOT NULL) AS top_user_id,
        coalesce(max(n) FILTER (user_id IS NOT NULL), 0) / sum(n) AS top_share
    FROM (
        SELECT words, window_start, user_id, count(*) AS n
        FROM archived_mentions SEMI JOIN archived_outliers USING (words, window_start) GROUP BY ALL
    )
    GROUP BY ALL
""")


def outlier_leading_challenges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each outlier's top three challenges by mentions in excess of those expected from their share of posts."""
    archive, baselines = _read_archive_and_baselines(spark, data_dir)
    return explanations.get_top_contributing_challenges(
        archive, outliers.find_outliers(archive, baselines)
    )


OUTLIER_LEADING_CHALLENGES_SQL = with_shared_ctes("""
    WITH brought AS (
        SELECT words, window_start, challenge_id, count(*) AS mentions
        FROM (SELECT *, unnest(list_distinct(challenge_ids)) AS challenge_id FROM archived_mentions) GROUP BY ALL
    ),
    contributions AS (
        SELECT *, mentions - total_mentions * challenge_posts / window_posts AS excess_mentions
        FROM brought JOIN archived_outliers USING (words, window_start)
        JOIN (SELECT window_start, challenge_id, count(id) AS challenge_posts FROM archived_challenges GROUP BY ALL)
            USING (window_start, challenge_id)
        JOIN (SELECT window_start, count(id) AS window_posts FROM archived GROUP BY ALL) USING (window_start)
    )
    SELECT words, window_start, row_number() OVER ranking::INTEGER AS position,
        challenge_id, total_mentions, mentions, excess_mentions
    FROM contributions WHERE mentions >= 2 AND excess_mentions > 0
    WINDOW ranking AS (PARTITION BY words, window_start ORDER BY excess_mentions DESC, challenge_id)
    QUALIFY position <= 3
""")


def outlier_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers whose mentions mostly come from a stronger outlier's posts, so related alerts can be grouped."""
    archive, baselines = _read_archive_and_baselines(spark, data_dir)
    return explanations.find_secondary_outliers(
        archive, outliers.find_outliers(archive, baselines)
    )


OUTLIER_FOLLOWERS_SQL = with_shared_ctes("""
    WITH behind AS (
        SELECT words, window_start, id, total_mentions, total_mentions / (avg_mentions + 2.5 * std_mentions) AS strength
        FROM archived_mentions JOIN archived_outliers USING (words, window_start)
    )
    SELECT words, window_start, total_mentions, follows, count(*) AS shared_mentions
    FROM behind JOIN (
        SELECT DISTINCT ON (window_start, id) window_start, id, words AS follows FROM behind ORDER BY -strength, words
    ) USING (window_start, id)
    WHERE follows <> words GROUP BY ALL HAVING shared_mentions > total_mentions / 2
""")


def outlier_crossing_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each outlier's earliest detection time: the second its running count reached the threshold."""
    archive, baselines = _read_archive_and_baselines(spark, data_dir)
    return explanations.compute_threshold_crossing_times(
        archive, outliers.find_outliers(archive, baselines)
    )


OUTLIER_CROSSING_TIMES_SQL = with_shared_ctes("""
    SELECT words, window_start, total_mentions, avg_mentions + 2.5 * std_mentions AS threshold,
        times[ceil(threshold)::BIGINT] AS crossed_at, date_diff('second', crossed_at, window_end) AS seconds_early
    FROM archived_outliers JOIN (
        SELECT words, window_start, list_sort(list(event_time)) AS times FROM archived_mentions GROUP BY ALL
    ) USING (words, window_start)
""")


def outlier_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outliers in the archive for each standard deviation factor and minimum mean, to tune the detector."""
    return tuning.sweep_thresholds(*_read_archive_and_baselines(spark, data_dir))


OUTLIER_THRESHOLD_SWEEP_SQL = with_shared_ctes("""
    SELECT factor, min_avg, count(words) AS eligible_windows,
        count(*) FILTER (total_mentions >= avg_mentions + factor * std_mentions) AS outlier_windows,
        count(DISTINCT words) FILTER (total_mentions >= avg_mentions + factor * std_mentions) AS outlier_words
    FROM (
        SELECT factor, unnest([0.25, 0.5, 1, 2])::DOUBLE AS min_avg
        FROM (SELECT unnest([1.5, 2, 2.5, 3, 4])::DOUBLE AS factor)
    ) LEFT JOIN (FROM archived_counts JOIN newest_baselines USING (words)) ON avg_mentions >= min_avg
    GROUP BY factor, min_avg
""")


def baseline_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each word's baseline with its observed 15-minute counts, and find the threshold for a 1% alert rate."""
    return tuning.calibrate_baselines(*_read_archive_and_baselines(spark, data_dir))


BASELINE_CALIBRATION_SQL = with_shared_ctes(f"""
    WITH every_window AS (
        SELECT *, unnest((SELECT list_distinct(list(window_start)) FROM archived WHERE id IS NOT NULL)) AS window_start
        FROM newest_baselines WHERE avg_mentions >= 1
    )
    SELECT words, avg_mentions, std_mentions, avg(n) AS observed_avg, coalesce(stddev_samp(n), 0) AS observed_std,
        avg_mentions + 2.5 * std_mentions AS threshold, avg({IS_OUTLIER_SQL}::INTEGER) AS alert_share,
        list(n ORDER BY n DESC)[count(*) // 100 + 1] + 1 AS calibrated_threshold
    FROM (
        SELECT *, coalesce(total_mentions, 0) AS n
        FROM every_window LEFT JOIN archived_counts USING (words, window_start)
    )
    GROUP BY words, avg_mentions, std_mentions
""")


def seasonal_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers against the same time of day in the past week, to avoid false positives during peak hours."""
    return outliers.find_seasonal_outliers(read_input(spark, data_dir, "post_archive"))


SEASONAL_OUTLIERS_SQL = with_shared_ctes("""
    SELECT words, window_start, total_mentions, total / 7 AS avg_mentions, sqrt(spread / 42) AS std_mentions,
        (total >= 7 AND excess >= 0 AND 24 * excess * excess >= 175 * spread)::INTEGER AS outlier
    FROM (
        SELECT now.words, now.window_start, now.total_mentions, coalesce(sum(past.total_mentions), 0) AS total,
            7 * coalesce(sum(past.total_mentions * past.total_mentions), 0) - total * total AS spread,
            7 * now.total_mentions - total AS excess
        FROM archived_counts now LEFT JOIN archived_counts past
            ON past.words = now.words AND past.window_start::TIME = now.window_start::TIME
            AND past.date BETWEEN now.date - 7 AND now.date - 1
        WHERE now.date >= (SELECT min(ingest_date) + 7 FROM post_archive)
        GROUP BY 1, 2, 3
    )
""")


def volume_adjusted_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers in a word's share of all posts, to avoid false positives when overall traffic rises."""
    return outliers.find_volume_adjusted_outliers(
        read_input(spark, data_dir, "post_archive")
    )


VOLUME_ADJUSTED_OUTLIERS_SQL = with_shared_ctes("""
    SELECT words, window_start, total_mentions, window_posts,
        coalesce(window_posts * past_mentions / past_posts, 0) AS expected_mentions,
        (expected_mentions >= 1 AND total_mentions >= expected_mentions + 2.5 * sqrt(expected_mentions))::INTEGER
            AS outlier
    FROM archived_counts
    JOIN (SELECT window_start, count(id) AS window_posts FROM archived GROUP BY ALL) USING (window_start)
    LEFT JOIN (
        SELECT words, date, count(*) AS past_mentions
        FROM (SELECT words, date + unnest(range(1, 8))::INTEGER AS date FROM archived_mentions) GROUP BY ALL
    ) USING (words, date)
    LEFT JOIN (
        SELECT date, count(id) AS past_posts
        FROM (SELECT id, date + unnest(range(1, 8))::INTEGER AS date FROM archived) GROUP BY ALL
    ) USING (date)
""")


def challenge_activity_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the outlier rule to each challenge's daily post count to flag days with unusually high activity."""
    return outliers.find_challenge_outliers(read_input(spark, data_dir, "post_archive"))


CHALLENGE_ACTIVITY_OUTLIERS_SQL = with_shared_ctes("""
    SELECT *, (posts >= round(avg_posts + 2.5 * std_posts, 9) AND avg_posts >= 1)::INTEGER AS outlier
    FROM (
        SELECT *, (count(*) OVER history)::INTEGER AS history_days, coalesce(avg(posts) OVER history, 0) AS avg_posts,
            coalesce(stddev_samp(posts) OVER history, 0) AS std_posts
        FROM (SELECT date, challenge_id, count(*) AS posts FROM archived_challenges WHERE date IS NOT NULL GROUP BY ALL)
        WINDOW history AS (PARTITION BY challenge_id ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
    )
""")


def new_word_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find surging words without any history, which the outlier rule can never flag."""
    count_words, stats_words = (
        read_input(spark, data_dir, name).select("words")
        for name in ("word_counts", "word_stats")
    )
    return outliers.find_new_word_surges(
        read_input(spark, data_dir, "post_archive"), count_words.union(stats_words)
    )


NEW_WORD_SURGES_SQL = with_shared_ctes("""
    SELECT words, min(window_start) AS first_window,
        first(window_start ORDER BY c.total_mentions DESC, window_start) AS peak_window,
        max(c.total_mentions) AS peak_mentions, sum(c.total_mentions)::BIGINT AS total_mentions
    FROM archived_counts c ANTI JOIN word_counts USING (words) ANTI JOIN word_stats USING (words)
    GROUP BY words HAVING peak_mentions >= 3
""")


def rising_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 words by week-over-week growth in mentions."""
    return outliers.find_rising_words(read_input(spark, data_dir, "word_counts"))


RISING_WORDS_SQL = with_shared_ctes("""
    SELECT row_number() OVER (ORDER BY growth DESC, recent_mentions DESC, words)::INTEGER AS position, *
    FROM (
        SELECT words, coalesce(sum(total_mentions) FILTER (age < 7), 0)::BIGINT AS recent_mentions,
            coalesce(sum(total_mentions) FILTER (age BETWEEN 7 AND 13), 0)::BIGINT AS earlier_mentions,
            (recent_mentions + 1) / (earlier_mentions + 1) AS growth
        FROM (SELECT *, max(date) OVER () - date AS age FROM stored_days) GROUP BY words
    )
    WHERE recent_mentions > earlier_mentions QUALIFY position <= 100
""")


def trending_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top 20 bigrams by z-score against the previous week, even if their words are common."""
    return outliers.find_trending_phrases(read_input(spark, data_dir, "post_archive"))


TRENDING_PHRASES_SQL = with_shared_ctes(f"""
    WITH captions AS (
        SELECT date + days_later::INTEGER AS date, days_later > 0 AS is_past,
            list_distinct([cleaned[n] || ' ' || cleaned[n + 1] FOR n IN range(1, len(cleaned))]) AS phrases
        FROM (
            SELECT date, {clean_words_sql("text")} AS cleaned, unnest(range(8)) AS days_later
            FROM archived WHERE id IS NOT NULL AND text IS NOT NULL
        )
    ),
    counted AS (
        SELECT date, phrase, count(*) FILTER (NOT is_past) AS posts, count(*) FILTER (is_past) AS past_posts
        FROM (SELECT date, is_past, unnest(phrases) AS phrase FROM captions) GROUP BY ALL
    ),
    scored AS (
        SELECT *, (posts / n - past_posts / m) / sqrt((posts + past_posts) / (n + m) * (1 / n + 1 / m)) AS score
        FROM counted JOIN (
            SELECT date, count(*) FILTER (NOT is_past) AS n, count(*) FILTER (is_past) AS m FROM captions GROUP BY ALL
        ) USING (date)
        WHERE n > 0 AND m > 0
    )
    SELECT date, row_number() OVER (PARTITION BY date ORDER BY score DESC, phrase)::INTEGER AS position,
        phrase, posts, past_posts, score
    FROM scored WHERE score >= 3 QUALIFY position <= 20
""")

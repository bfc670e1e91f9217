"""Engagement leaderboard and trend queries."""

from pyspark.sql import DataFrame, SparkSession

from buzzgauge.jobs.rebuilds import rebuild_leaderboard
from buzzgauge.operators import leaderboards
from buzzgauge.operators.posts import compute_engagement_growth
from buzzgauge.plans.shared_sql import with_shared_ctes
from buzzgauge.sources.inputs import read_input
from buzzgauge.sources.lake import Lake


def _leaderboard_sql(group_col: str) -> str:
    return with_shared_ctes(f"""
        SELECT date, {group_col}, try_cast(sum(engagement) AS BIGINT) AS total_engagement
        FROM archived GROUP BY ALL ORDER BY total_engagement DESC NULLS LAST
    """)


def daily_challenge_engagement(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the daily leaderboard of challenge combinations by total engagement."""
    return rebuild_leaderboard(
        read_input(spark, data_dir, "post_archive"),
        Lake(spark, lake_dir),
        "challenge_name",
    )


DAILY_CHALLENGE_ENGAGEMENT_SQL = _leaderboard_sql("challenge_name")


def author_daily_engagement(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the daily leaderboard of authors by total engagement."""
    return rebuild_leaderboard(
        read_input(spark, data_dir, "post_archive"), Lake(spark, lake_dir), "user_id"
    )


AUTHOR_DAILY_ENGAGEMENT_SQL = _leaderboard_sql("user_id")


def music_daily_engagement(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the daily leaderboard of sounds by total engagement."""
    return rebuild_leaderboard(
        read_input(spark, data_dir, "post_archive"), Lake(spark, lake_dir), "music_id"
    )


MUSIC_DAILY_ENGAGEMENT_SQL = _leaderboard_sql("music_id")


def musician_daily_engagement(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the daily leaderboard of musicians by the total engagement of the posts that use their sounds."""
    return rebuild_leaderboard(
        read_input(spark, data_dir, "post_archive"),
        Lake(spark, lake_dir),
        "musician_name",
    )


MUSICIAN_DAILY_ENGAGEMENT_SQL = _leaderboard_sql("musician_name")


def single_challenge_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily engagement per challenge, attributing each post to all of its challenges."""
    return leaderboards.aggregate_challenge_engagement(
        read_input(spark, data_dir, "post_archive")
    )


SINGLE_CHALLENGE_ENGAGEMENT_SQL = with_shared_ctes("""
    FROM (
        SELECT date, entry.challengeId AS challenge_id, min(entry.challengeName) AS challenge_name,
            coalesce(bool_or(entry.isCommerce), false) AS is_commerce
        FROM (SELECT date, unnest(challenges) AS entry FROM archived) GROUP BY ALL
    ) JOIN (
        SELECT date, challenge_id, count(*) AS posts, try_cast(sum(engagement) AS BIGINT) AS total_engagement
        FROM archived_challenges GROUP BY ALL
    ) USING (date, challenge_id)
""")


def daily_top_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 posts by engagement for each day."""
    return leaderboards.get_daily_top_posts(read_input(spark, data_dir, "post_archive"))


DAILY_TOP_POSTS_SQL = with_shared_ctes("""
    SELECT date, row_number() OVER (PARTITION BY date ORDER BY engagement DESC, id)::INTEGER AS position,
        id, engagement, sightings
    FROM (SELECT date, id, max(engagement) AS engagement, count(engagement) AS sightings FROM archived GROUP BY ALL)
    WHERE date IS NOT NULL AND id IS NOT NULL AND sightings > 0 QUALIFY position <= 20
""")


def commerce_engagement_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare posts in sponsored challenges with other posts, per day and with subtotals."""
    return leaderboards.build_commerce_rollup(
        read_input(spark, data_dir, "post_archive")
    )


COMMERCE_ENGAGEMENT_ROLLUP_SQL = with_shared_ctes("""
    SELECT date,
        CASE WHEN list_bool_or([c.isCommerce FOR c IN challenges]) THEN 'commerce'
             WHEN list_bool_or([c IS NOT NULL FOR c IN challenges]) THEN 'organic' ELSE 'none' END AS segment,
        count(*) AS posts, count(DISTINCT user_id) AS authors,
        try_cast(sum(engagement) AS BIGINT) AS total_engagement, avg(engagement) AS avg_engagement
    FROM archived WHERE date IS NOT NULL GROUP BY CUBE (date, segment)
""")


def challenge_rank_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top 10 challenges by engagement, with their day-over-day rank change."""
    return leaderboards.compute_challenge_rank_changes(
        read_input(spark, data_dir, "post_archive")
    )


CHALLENGE_RANK_MOVERS_SQL = with_shared_ctes("""
    WITH ranked AS (
        SELECT date, challenge_id, try_cast(sum(engagement) AS BIGINT) AS total_engagement,
            row_number() OVER (PARTITION BY date ORDER BY total_engagement DESC, challenge_id)::INTEGER AS position
        FROM archived_challenges WHERE date IS NOT NULL AND engagement IS NOT NULL GROUP BY date, challenge_id
    )
    SELECT now.date, now.position, now.challenge_id, now.total_engagement,
        past.position AS previous_position, past.position - now.position AS places_gained
    FROM ranked now LEFT JOIN ranked past ON past.challenge_id = now.challenge_id AND past.date = now.date - 1
    WHERE now.position <= 10
""")


def challenge_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily new authors and retention per challenge, to distinguish growth from repeat activity."""
    return leaderboards.compute_challenge_adoption(
        read_input(spark, data_dir, "post_archive")
    )


CHALLENGE_ADOPTION_SQL = with_shared_ctes("""
    WITH crowds AS (
        SELECT date, challenge_id, list(DISTINCT user_id) AS users,
            len(list_distinct(flatten(list(users) OVER (PARTITION BY challenge_id ORDER BY date)))) AS authors_so_far
        FROM archived_challenges WHERE date IS NOT NULL AND user_id IS NOT NULL GROUP BY date, challenge_id
    )
    SELECT now.date, now.challenge_id, len(now.users) AS authors,
        now.authors_so_far - lag(now.authors_so_far, 1, 0) OVER days AS new_authors, now.authors_so_far,
        len(list_intersect(past.users, now.users)) / len(past.users) AS retention
    FROM crowds now LEFT JOIN crowds past ON past.challenge_id = now.challenge_id AND past.date = now.date - 1
    WINDOW days AS (PARTITION BY now.challenge_id ORDER BY now.date)
""")


def musician_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each musician's rolling three-day engagement with the preceding three days."""
    return leaderboards.compute_musician_momentum(
        read_input(spark, data_dir, "post_archive")
    )


MUSICIAN_MOMENTUM_SQL = with_shared_ctes("""
    SELECT DISTINCT date, musician_name,
        try_cast(sum(engagement) OVER (days RANGE INTERVAL 2 DAYS PRECEDING) AS BIGINT) AS recent_engagement,
        try_cast(coalesce(
            sum(engagement) OVER (days RANGE BETWEEN INTERVAL 5 DAYS PRECEDING AND INTERVAL 3 DAYS PRECEDING), 0
        ) AS BIGINT) AS earlier_engagement,
        CASE WHEN earlier_engagement > 0 THEN recent_engagement / earlier_engagement END AS momentum
    FROM archived WHERE date IS NOT NULL AND engagement IS NOT NULL AND musician_name IS NOT NULL
    WINDOW days AS (PARTITION BY musician_name ORDER BY date)
""")


def post_engagement_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute engagement growth between consecutive snapshots of each post, to identify viral posts."""
    return compute_engagement_growth(read_input(spark, data_dir, "post_archive"))


POST_ENGAGEMENT_GROWTH_SQL = with_shared_ctes("""
    SELECT id, seen_at, lag(seen_at) OVER post AS previous_seen_at, engagement,
        engagement - lag(engagement) OVER post AS gain,
        gain::DOUBLE * 3600 / date_diff('second', previous_seen_at, seen_at) AS gain_per_hour
    FROM (SELECT id, event_time AS seen_at, max(engagement) AS engagement FROM archived GROUP BY ALL)
    WHERE COLUMNS(*) IS NOT NULL
    WINDOW post AS (PARTITION BY id ORDER BY seen_at) QUALIFY previous_seen_at IS NOT NULL
""")

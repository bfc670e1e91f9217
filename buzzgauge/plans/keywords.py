"""Reports and feeds for the keywords that brands subscribe to."""

from pyspark.sql import DataFrame, SparkSession

from buzzgauge.operators import keywords
from buzzgauge.plans.shared_sql import IS_OUTLIER_SQL, clean_words_sql, with_shared_ctes
from buzzgauge.sources.inputs import get_input_topic, read_input
from buzzgauge.sources.lake import Lake
from buzzgauge.streaming.detection import Detector
from buzzgauge.streaming.keywords import (
    read_bursts,
    read_feed,
    start_bursts,
    start_feed,
)
from buzzgauge.streaming.runtime import BACKLOG_OPTIONS, supervise_queries


def _read_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "keyword_subscriptions")


def keyword_lookup(
    spark: SparkSession, data_dir: str, keyword: str = "Holidays"
) -> DataFrame:
    """Count a keyword's mentions per 15-minute window, filling windows without mentions with 0."""
    return keywords.build_keyword_series(
        read_input(spark, data_dir, "post_archive"), keyword
    )


KEYWORD_LOOKUP_SQL = with_shared_ctes("""
    SELECT window_start, window_start + INTERVAL 15 MINUTES AS window_end, 'Holidays' AS words,
        coalesce(total_mentions, 0) AS total_mentions
    FROM (
        SELECT unnest(generate_series(min(window_start), max(window_start), INTERVAL 15 MINUTES)) AS window_start
        FROM archived
    ) LEFT JOIN (FROM archived_counts WHERE words = 'Holidays') USING (window_start)
""")


def keyword_missed_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts each subscribed keyword misses due to case, punctuation, whitespace or being multi-word."""
    return keywords.missed_posts(
        read_input(spark, data_dir, "post_archive"),
        _read_subscriptions(spark, data_dir),
    )


KEYWORD_MISSED_POSTS_SQL = with_shared_ctes(f"""
    SELECT keyword, phrase, count(text) AS posts,
        count(*) FILTER (NOT list_contains(post_words, keyword)) AS missed_posts
    FROM (SELECT keyword, array_to_string({clean_words_sql("keyword")}, ' ') AS phrase FROM keywords)
    LEFT JOIN (
        SELECT text, post_words, array_to_string({clean_words_sql("text")}, ' ') AS cleaned
        FROM archived WHERE id IS NOT NULL
    ) ON contains(' ' || cleaned || ' ', ' ' || phrase || ' ')
    WHERE phrase <> '' GROUP BY ALL
""")


def keyword_context_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten words that most often co-occur with each subscribed keyword."""
    return keywords.get_context_words(
        read_input(spark, data_dir, "post_archive"),
        _read_subscriptions(spark, data_dir),
    )


KEYWORD_CONTEXT_WORDS_SQL = with_shared_ctes("""
    WITH holding AS (SELECT words, count(id) AS posts FROM archived_words GROUP BY ALL)
    SELECT keyword,
        row_number() OVER (PARTITION BY keyword ORDER BY shared_posts DESC, context_word)::INTEGER AS position,
        context_word, shared_posts,
        shared_posts * (SELECT count(id) FROM archived WHERE text IS NOT NULL) / (k.posts * c.posts) AS lift
    FROM (
        SELECT keyword, context_word, count(*) AS shared_posts
        FROM (
            SELECT keyword, unnest(post_words) AS context_word
            FROM archived_words JOIN keywords ON words = keyword WHERE id IS NOT NULL
        )
        WHERE context_word NOT IN ('', keyword) GROUP BY ALL
    ) JOIN holding k ON k.words = keyword JOIN holding c ON c.words = context_word
    QUALIFY position <= 10
""")


def keyword_top_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five authors by engagement for each subscribed keyword, so brands can prioritize responses."""
    return keywords.get_top_authors(
        read_input(spark, data_dir, "post_archive"),
        _read_subscriptions(spark, data_dir),
    )


KEYWORD_TOP_AUTHORS_SQL = with_shared_ctes("""
    SELECT keyword, row_number() OVER (PARTITION BY keyword ORDER BY sum(best) DESC, user_id)::INTEGER AS position,
        user_id, count(*) AS posts, sum(best)::BIGINT AS total_engagement
    FROM (
        SELECT keyword, user_id, id, max(engagement) AS best
        FROM archived_words JOIN keywords ON words = keyword GROUP BY ALL
    )
    WHERE COLUMNS(*) IS NOT NULL GROUP BY keyword, user_id QUALIFY position <= 5
""")


def subscriber_daily_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each subscriber's daily digest of posts, authors, engagement and share of voice across their keywords."""
    return keywords.build_daily_digest(
        read_input(spark, data_dir, "post_archive"),
        _read_subscriptions(spark, data_dir),
    )


SUBSCRIBER_DAILY_DIGEST_SQL = with_shared_ctes("""
    WITH matching AS (FROM archived_mentions JOIN keyword_subscriptions ON words = keyword)
    SELECT subscriber_id, date, coalesce(ids, 0) AS posts, coalesce(users, 0) AS authors,
        coalesce(total, 0)::BIGINT AS total_engagement, posts / all_posts AS share_of_voice
    FROM (SELECT DISTINCT subscriber_id FROM keyword_subscriptions)
    JOIN (SELECT date, count(DISTINCT id) AS all_posts FROM archived GROUP BY ALL) ON date IS NOT NULL AND all_posts > 0
    LEFT JOIN (
        SELECT subscriber_id, date, count(DISTINCT user_id) AS users FROM matching GROUP BY ALL
    ) USING (subscriber_id, date)
    LEFT JOIN (
        SELECT subscriber_id, date, count(*) AS ids, sum(best) AS total
        FROM (SELECT subscriber_id, date, id, max(engagement) AS best FROM matching GROUP BY ALL) GROUP BY ALL
    ) USING (subscriber_id, date)
""")


def stream_keyword_subscriptions(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Stream each subscriber's keyword counts and outlier flags, with 0 for keywords without mentions."""
    topic = get_input_topic(data_dir, "post_messages")
    lake = Lake(spark, lake_dir)
    detector = Detector(lambda: read_input(spark, data_dir, "word_stats"))
    supervise_queries(
        start_feed(
            topic, _read_subscriptions(spark, data_dir), detector, lake, BACKLOG_OPTIONS
        )
    )
    return read_feed(lake)


STREAM_KEYWORD_SUBSCRIPTIONS_SQL = with_shared_ctes(f"""
    SELECT subscriber_id, keyword, w.window_start, coalesce(total_mentions, 0) AS total_mentions,
        {IS_OUTLIER_SQL}::INTEGER AS outlier
    FROM (SELECT DISTINCT * FROM keyword_subscriptions WHERE keyword IS NOT NULL)
    JOIN (SELECT DISTINCT window_start FROM streamed) w ON w.window_start IS NOT NULL
    LEFT JOIN streamed_counts c ON c.words = keyword AND c.window_start = w.window_start
    LEFT JOIN newest_baselines b ON b.words = keyword
""")


def stream_keyword_bursts(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Sessionize each subscribed keyword's mentions into bursts, using a 15-minute inactivity gap."""
    topic = get_input_topic(data_dir, "post_messages")
    lake = Lake(spark, lake_dir)
    supervise_queries(
        start_bursts(topic, _read_subscriptions(spark, data_dir), lake, BACKLOG_OPTIONS)
    )
    return read_bursts(lake)


STREAM_KEYWORD_BURSTS_SQL = with_shared_ctes("""
    SELECT keyword, min(event_time) AS first_mention, max(event_time) AS last_mention, count(*) AS total_mentions
    FROM (
        SELECT *, count(*) FILTER (gap > 900) OVER (PARTITION BY keyword ORDER BY event_time) AS burst
        FROM (
            SELECT keyword, event_time,
                date_diff('second', lag(event_time) OVER (PARTITION BY keyword ORDER BY event_time), event_time) AS gap
            FROM streamed_mentions JOIN keywords ON words = keyword
        )
    )
    GROUP BY keyword, burst
""")

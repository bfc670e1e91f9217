"""Reports for the brands that watch keywords. Keywords match words exactly, without trimming or case folding."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buzzgauge.functions.text import split_clean_words, distinct_words, split_words
from buzzgauge.functions.times import DAY, QUARTER_HOUR, add_seconds
from buzzgauge.operators.leaderboards import total_engagement
from buzzgauge.operators.lookups import lookup_join
from buzzgauge.operators.mentions import explode_words, quarter_hour_start
from buzzgauge.operators.posts import with_post_facts, get_timestamped_facts
from buzzgauge.operators.relational import (
    cross_join_periods,
    filter_not_null,
    get_top_k_per_group,
)
from buzzgauge.session import checkpoint_dataframe


def get_active_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Return the distinct (subscriber, keyword) pairs, excluding null keywords."""
    return (
        filter_not_null(subscriptions, "keyword")
        .select("subscriber_id", "keyword")
        .distinct()
    )


def get_watched_keywords(subscriptions: DataFrame) -> DataFrame:
    """Return the distinct non-null keywords across all subscriptions."""
    return filter_not_null(subscriptions, "keyword").select("keyword").distinct()


def match_keywords(
    facts: DataFrame, keywords: DataFrame, *columns: Column | str
) -> DataFrame:
    """Join each post to the rows of `keywords` whose `keyword` it contains, keeping the given post `columns`."""
    return lookup_join(
        explode_words(facts, *columns).withColumnRenamed("words", "keyword"),
        keywords,
        ["keyword"],
    )


def build_keyword_series(posts: DataFrame, keyword: str) -> DataFrame:
    """Build a zero-filled, quarter-hourly time series of a keyword's mentions, from the first post to the last."""
    facts = get_timestamped_facts(posts)
    mention_counts = (
        filter_not_null(facts, "id")
        .filter(
            F.col("text").contains(keyword)
            & F.array_contains(split_words("text"), keyword)
        )
        .groupBy(quarter_hour_start())
        .count()
    )
    start_seconds = F.unix_seconds(quarter_hour_start())
    chunk_end = F.least(F.col("stretch") + (DAY - QUARTER_HOUR), F.col("last"))
    time_spine = (
        facts.agg(
            F.min(start_seconds).alias("first"), F.max(start_seconds).alias("last")
        )
        .select(
            "last", F.explode(F.sequence("first", "last", F.lit(DAY))).alias("stretch")
        )
        .select(
            F.explode(F.sequence("stretch", chunk_end, F.lit(QUARTER_HOUR))).alias(
                "second"
            )
        )
        .select(F.timestamp_seconds("second").alias("window_start"))
    )
    return time_spine.join(mention_counts, "window_start", "left").select(
        "window_start",
        add_seconds("window_start", QUARTER_HOUR).alias("window_end"),
        F.lit(keyword).alias("words"),
        F.zeroifnull("count").alias("total_mentions"),
    )


def missed_posts(posts: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Count the posts that exact matching misses for each watched keyword.

    `phrase` is the keyword normalized for case, outer punctuation and whitespace, and may be several words.
    `posts` counts the captions that contain it after the same normalization, and `missed_posts` counts
    those among them without an exact match. Keywords that are empty after normalization are omitted.
    """
    tokens = F.col("parts")
    phrases = checkpoint_dataframe(
        get_watched_keywords(subscriptions)
        .withColumn("parts", split_clean_words(F.col("keyword")))
        .select(
            "keyword",
            F.array_join(tokens, " ").alias("phrase"),
            F.get(tokens, 0).alias("first_word"),
        )
    )
    caption_words = (
        filter_not_null(with_post_facts(posts), "id", "text")
        .select("text", split_clean_words(F.col("text")).alias("parts"))
        .withColumn("first_word", F.explode(F.array_distinct(tokens)))
    )
    contains_phrase = F.format_string(" %s ", F.array_join(tokens, " ")).contains(
        F.format_string(" %s ", "phrase")
    )
    is_exact_match = F.array_contains(split_words("text"), F.col("keyword"))
    match_counts = (
        lookup_join(caption_words, phrases, ["first_word"])
        .filter((F.col("phrase") == F.col("first_word")) | contains_phrase)
        .groupBy("keyword")
        .agg(
            F.count("*").alias("posts"),
            F.count_if(~is_exact_match).alias("missed_posts"),
        )
    )
    return (
        filter_not_null(phrases, "first_word")
        .drop("first_word")
        .join(match_counts, "keyword", "left")
        .fillna(0)
    )


def get_context_words(
    posts: DataFrame, subscriptions: DataFrame, k: int = 10
) -> DataFrame:
    """Return the `k` words that co-occur most often with each watched keyword.

    `lift` is the ratio of observed co-occurrences to the number expected by chance.
    """
    captions = filter_not_null(with_post_facts(posts), "id", "text")
    is_keyword = F.col("context_word") == F.col("keyword")
    cooccurrences = (
        match_keywords(
            captions,
            get_watched_keywords(subscriptions),
            F.col("text").alias("caption"),
        )
        .select("keyword", F.explode(distinct_words("caption")).alias("context_word"))
        .filter(is_keyword | (F.col("context_word") != ""))
        .groupBy("keyword", "context_word")
        .agg(F.count("*").alias("shared_posts"))
    )
    # A keyword's self-pair holds its total post count. Rank that row first so the count survives the top-k filter.
    top_words = (
        get_top_k_per_group(
            cooccurrences,
            k + 1,
            ["keyword"],
            [is_keyword.desc(), F.desc("shared_posts"), "context_word"],
        )
        .withColumn(
            "keyword_posts", F.max("shared_posts").over(Window.partitionBy("keyword"))
        )
        .filter(F.col("position") > 1)
    )
    word_posts = (
        explode_words(captions)
        .groupBy(F.col("words").alias("context_word"))
        .agg(F.count("*").alias("word_posts"))
    )
    total_posts = captions.agg(F.count("*").cast("double")).scalar()
    lift = (
        F.col("shared_posts")
        * total_posts
        / (F.col("keyword_posts").cast("double") * F.col("word_posts"))
    )
    return top_words.join(word_posts, "context_word").select(
        "keyword",
        (F.col("position") - 1).alias("position"),
        "context_word",
        "shared_posts",
        lift.alias("lift"),
    )


def get_top_authors(
    posts: DataFrame, subscriptions: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top `k` authors by engagement per watched keyword. Each post counts once, at its maximum engagement."""
    facts = filter_not_null(with_post_facts(posts), "id", "user_id", "engagement")
    per_author = (
        match_keywords(
            facts, get_watched_keywords(subscriptions), "user_id", "id", "engagement"
        )
        .groupBy("keyword", "user_id", "id")
        .agg(F.max("engagement").alias("engagement"))
        .groupBy("keyword", "user_id")
        .agg(F.count("*").alias("posts"), total_engagement())
    )
    ranked = get_top_k_per_group(
        per_author, k, ["keyword"], [F.desc("total_engagement"), "user_id"]
    )
    return ranked.select("keyword", "position", "user_id", "posts", "total_engagement")


def build_daily_digest(posts: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Summarize each subscriber's matched posts, authors, engagement and share of voice for every day that has posts."""
    facts = filter_not_null(get_timestamped_facts(posts), "id")
    report_key = ["subscriber_id", "date"]
    # Grouping sets deduplicate posts and authors in one pass. Post rows have a null `user_id`, author rows a null `id`.
    subscriber_metrics = (
        match_keywords(
            facts,
            get_active_subscriptions(subscriptions),
            "date",
            "id",
            "user_id",
            "engagement",
        )
        .groupingSets(
            [[*report_key, "id"], [*report_key, "user_id"]],
            *report_key,
            "id",
            "user_id"
        )
        .agg(F.max("engagement").alias("engagement"))
        .withColumn("engagement", F.when(F.col("id").isNotNull(), F.col("engagement")))
        .groupBy(*report_key)
        .agg(
            F.count("id").alias("posts"),
            F.count("user_id").alias("authors"),
            total_engagement(),
        )
    )
    daily_totals = (
        facts.groupBy("date")
        .agg(F.count_distinct("id").alias("all_posts"))
        .select(F.struct("*").alias("day"))
    )
    return (
        cross_join_periods(
            subscriptions.select("subscriber_id").distinct(), daily_totals
        )
        .select("subscriber_id", "day.*")
        .join(subscriber_metrics, report_key, "left")
        .fillna(0, ["posts", "authors", "total_engagement"])
        .withColumn("share_of_voice", F.col("posts") / F.col("all_posts"))
        .drop("all_posts")
    )

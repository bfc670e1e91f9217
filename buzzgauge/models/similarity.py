"""Distributional word similarity: find words that occur in similar contexts.

A word is represented by its pointwise mutual information (PMI) with each word it co-occurs with more often than
expected by chance (Levy, Goldberg and Dagan, "Improving Distributional Similarity", 2015). The vectors are stored
as a sparse table, so the vocabulary does not need to fit on one machine, and the result is deterministic.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buzzgauge.functions.text import distinct_clean_words, split_clean_words
from buzzgauge.operators.keywords import get_watched_keywords
from buzzgauge.operators.lookups import lookup_join, tiered_join
from buzzgauge.operators.posts import with_post_facts
from buzzgauge.operators.relational import filter_not_null, get_top_k_per_group
from buzzgauge.session import (
    checkpoint_dataframe,
    session_settings,
    num_partitions_for,
    materialize,
)

# A pair's co-occurrence count must exceed the expected count by this many Poisson standard deviations.
# This filters out ubiquitous context words, which would otherwise link every word to every keyword.
_SIGNIFICANCE_THRESHOLD = 3.0
# Shrinkage pseudo-counts: a weight is halved at this many co-occurrences, and a similarity at this many contexts.
_DOUBTFUL_MEETINGS, _DOUBTFUL_CONTEXTS = 3, 3


def build_word_vectors(posts: DataFrame, window_size: int = 4) -> DataFrame:
    """Return `word`, `context` and a positive `weight` for cleaned words that co-occur within `window_size` positions.

    Every co-occurrence is counted, but low-count weights are shrunk. Each word is paired with only the next
    `window_size` words, so cost is linear in caption length. Captions are deduplicated because reposts add no
    information about word usage.
    """
    captions = filter_not_null(with_post_facts(posts), "text").select("text").distinct()
    word_lists = materialize(
        captions.select(split_clean_words(F.col("text")).alias("words"))
    )
    words_before = F.col("place")
    words_after = F.array_size("words") - 1 - F.col("place")
    context_size = F.least(words_before, F.lit(window_size)) + F.least(
        words_after, F.lit(window_size)
    )
    totals = materialize(
        _explode_with_position(word_lists)
        .groupBy("word")
        .agg(F.sum(context_size).cast("double").alias("word_total"))
    )
    [(grand_total,)] = totals.agg(F.zeroifnull(F.sum("word_total"))).collect()

    # Weights are symmetric, so compute each pair once and emit both directions at the end.
    pairs = _count_cooccurrences(
        word_lists, window_size, num_partitions_for(posts.sparkSession, grand_total / 2)
    )
    for side in ("lesser", "greater"):
        pairs = tiered_join(
            pairs, totals.toDF(side, f"{side}_total"), [side], f"{side}_total"
        )
    expected = F.col("lesser_total") * F.col("greater_total") / grand_total
    adjusted_pmi = F.log(
        F.col("meetings")
        / (F.col("expected") + _SIGNIFICANCE_THRESHOLD * F.sqrt("expected"))
    )
    weight = (
        adjusted_pmi * _shrinkage_factor(F.col("meetings"), _DOUBTFUL_MEETINGS)
    ).alias("weight")
    symmetric_pairs = F.array(
        F.struct(F.col("lesser").alias("word"), F.col("greater").alias("context")),
        F.struct(F.col("greater").alias("word"), F.col("lesser").alias("context")),
    )
    weighted_pairs = (
        pairs.withColumn("expected", expected)
        .select("lesser", "greater", weight)
        .filter("weight > 0")
    )
    return weighted_pairs.select(F.inline(symmetric_pairs), "weight")


def suggest_keywords(
    posts: DataFrame, subscriptions: DataFrame, k: int = 10
) -> DataFrame:
    """For each watched keyword, return the `k` other words with the most similar contexts.

    Keywords are cleaned like captions, and a multi-word keyword uses the sum of its word vectors. `similarity` is
    the cosine similarity, shrunk when there are few `shared_contexts`.
    """
    vectors = materialize(build_word_vectors(posts))
    l2_norm = F.sqrt(F.sum(F.col("weight") * F.col("weight")))
    keyword_tokens = get_watched_keywords(subscriptions).withColumn(
        "word", F.explode(distinct_clean_words(F.col("keyword")))
    )
    keyword_tokens = checkpoint_dataframe(keyword_tokens)
    contexts = lookup_join(vectors, keyword_tokens, ["word"]).groupBy(
        "keyword", "context"
    )
    keyword_vectors = checkpoint_dataframe(
        contexts.agg(F.sum("weight").alias("weight"))
    )
    num_partitions = num_partitions_for(posts.sparkSession, vectors.count())
    dot_products = (
        lookup_join(
            vectors,
            keyword_vectors.withColumnRenamed("weight", "keyword_weight"),
            ["context"],
            tasks=num_partitions,
        )
        .groupBy("keyword", "word")
        .agg(
            F.sum(F.col("weight") * F.col("keyword_weight")).alias("overlap"),
            F.count("*").alias("shared_contexts"),
        )
        .join(keyword_tokens, ["keyword", "word"], "left_anti")
        .join(vectors.groupBy("word").agg(l2_norm.alias("length")), "word")
    )
    cosine = F.col("overlap") / F.col("length") / F.col("keyword_length")
    candidates = lookup_join(
        dot_products,
        keyword_vectors.groupBy("keyword").agg(l2_norm.alias("keyword_length")),
        ["keyword"],
    )
    shrunk_cosine = cosine * _shrinkage_factor(
        F.col("shared_contexts"), _DOUBTFUL_CONTEXTS
    )
    candidates = candidates.withColumn("similarity", F.round(shrunk_cosine, 9))
    return get_top_k_per_group(
        candidates, k, ["keyword"], [F.desc("similarity"), "word"]
    ).select(
        "keyword",
        "position",
        F.col("word").alias("suggestion"),
        "similarity",
        "shared_contexts",
    )


def _shrinkage_factor(count: Column, pseudo_count: int) -> Column:
    return count / (count + pseudo_count)


def _explode_with_position(word_lists: DataFrame) -> DataFrame:
    return word_lists.select("words", F.posexplode("words").alias("place", "word"))


def _count_cooccurrences(
    word_lists: DataFrame, window_size: int, num_partitions: int
) -> DataFrame:
    """Count co-occurrences of each (`lesser`, `greater`) word pair within `window_size` and materialize the result.

    Even a small caption file explodes into many pairs, so both sides of the shuffle use `num_partitions` partitions.
    """
    pairs = (
        _explode_with_position(
            word_lists.repartition(num_partitions, F.xxhash64("words"))
        )
        .select(
            "word",
            F.explode(F.slice("words", F.col("place") + 2, window_size)).alias(
                "follower"
            ),
        )
        .filter(F.col("word") != F.col("follower"))
        .groupBy(
            F.least("word", "follower").alias("lesser"),
            F.greatest("word", "follower").alias("greater"),
        )
        .agg(F.count("*").alias("meetings"))
    )
    with session_settings(
        word_lists.sparkSession, {"spark.sql.shuffle.partitions": str(num_partitions)}
    ):
        return materialize(pairs)

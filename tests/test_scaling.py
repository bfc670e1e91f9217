"""Tests for scalability properties of query plans that results on small datasets cannot reveal."""

import re

import pytest
from pyspark.sql import functions as F

from buzzgauge.jobs.archive import import_archive
from buzzgauge.operators.lookups import (
    BROADCAST_LIMIT_SETTING,
    fits_broadcast,
    lookup_join,
    repeated_lookups,
)
from buzzgauge.operators.mentions import window_counts, collect_window_occurrences
from buzzgauge.operators.messages import decode_posts
from buzzgauge.operators.posts import flatten_posts
from buzzgauge.plans import keywords, leaderboards, outliers
from buzzgauge.session import session_settings
from buzzgauge.sources.inputs import get_input_topic, read_input
from buzzgauge.sources.tables import ARCHIVE
from buzzgauge.streaming.detection import Detector, start_detection
from buzzgauge.streaming.runtime import BACKLOG_OPTIONS, supervise_queries
from tests.building import day, post
from tests.comparing import assert_results_equal, get_physical_plan, rows, run_sql


def count_required_shuffles(df) -> int:
    return get_physical_plan(df).count("ENSURE_REQUIREMENTS")


def test_window_counts_prunes_columns_and_partially_aggregates_before_single_shuffle(
    spark, sample_dir
):
    plan = get_physical_plan(
        window_counts(read_input(spark, sample_dir, "post_archive"))
    )
    assert (
        "ReadSchema: struct<value:struct<itemInfos:struct<id:string,text:string>,time_stamp:double>>"
        in plan
    )
    assert "GreaterThanOrEqual(value.time_stamp,0.0)" in plan
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1 and "partial_count" in plan


def test_ids_are_collected_only_when_selected(spark, sample_dir):
    occurrences = collect_window_occurrences(
        read_input(spark, sample_dir, "post_archive")
    )
    assert "collect_list" not in get_physical_plan(occurrences.drop("ids"))


def test_ingest_date_filter_prunes_archive_partitions(data, lake):
    import_archive(data.archive(post()), lake)
    plan = get_physical_plan(
        flatten_posts(lake.read(ARCHIVE).filter(F.col("ingest_date").isin([day(0)])))
    )
    assert re.search(r"PartitionFilters: \[.*ingest_date#\d+ = 2024-01-01", plan)
    assert "covers" not in plan


def test_messages_are_parsed_once_despite_downstream_filters(spark, sample_dir):
    plan = get_physical_plan(
        window_counts(
            decode_posts(get_input_topic(sample_dir, "post_messages").read(spark))
        )
    )
    assert (
        plan.count("from_json("),
        plan.count("respell("),
        plan.count(") ArrowEvalPython"),
    ) == (1, 1, 1)


def test_detector_decodes_messages_once_for_counts_and_ids(data, lake, inbox):
    inbox.send(post("1", "a"))
    query = start_detection(
        inbox.topic,
        Detector(lambda: data.table("word_stats", [])),
        lake,
        BACKLOG_OPTIONS,
    )
    supervise_queries(query)
    assert query.lastProgress.numInputRows == 1


def test_top_k_limit_is_applied_before_shuffle(spark, sample_dir):
    assert "row_number(), 20, Partial" in get_physical_plan(
        leaderboards.daily_top_posts(spark, sample_dir)
    )


def test_fits_broadcast_measures_size_in_bytes(spark):
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: "1000"}):
        assert fits_broadcast(spark.range(3))
        assert not fits_broadcast(spark.range(3).select(F.repeat(F.lit("x"), 400)))


def test_skewed_key_is_spread_across_partitions_when_lookup_is_too_large_to_broadcast(
    spark, no_broadcasts
):
    skewed_facts = spark.range(0, 3200, numPartitions=32).select(
        (F.col("id") * 0).alias("key")
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined = lookup_join(skewed_facts, spark.range(5).toDF("key"), ["key"])
        partition_sizes = [
            row["count"]
            for row in joined.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 3200 and max(partition_sizes) <= 3200 / 4


def test_repeated_lookups_shuffle_only_lookup_side(spark, no_broadcasts):
    facts = spark.range(0, 3000, numPartitions=4).select((F.col("id") % 3).alias("key"))
    with repeated_lookups(facts, ["key"], small=False) as join:
        for size in (1, 2):
            joined = join(spark.range(0, size, numPartitions=2).toDF("key"))
            assert (
                count_required_shuffles(joined) == 1 and joined.count() == 1000 * size
            )


def test_baselines_too_large_to_broadcast_are_not_shuffled_for_each_batch(
    data, no_broadcasts
):
    stats = data.table("word_stats", [(day(0), "a", 1.0, 0.0)])
    flagged = Detector(lambda: stats).judge(data.series(a=[1], b=[1]))
    assert count_required_shuffles(flagged) == 1
    assert rows(flagged, "words", "outlier") == [("a", 1), ("b", 0)]


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (keywords.keyword_context_words, keywords.KEYWORD_CONTEXT_WORDS_SQL),
        (keywords.subscriber_daily_digest, keywords.SUBSCRIBER_DAILY_DIGEST_SQL),
        (leaderboards.challenge_rank_movers, leaderboards.CHALLENGE_RANK_MOVERS_SQL),
        (outliers.new_word_surges, outliers.NEW_WORD_SURGES_SQL),
        (outliers.outlier_top_posts, outliers.OUTLIER_TOP_POSTS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql_without_broadcasts(
    spark, odd_dir, no_broadcasts, query, statement
):
    result = query(spark, odd_dir)
    assert "BroadcastExchange" not in get_physical_plan(result)
    assert_results_equal(result, run_sql(statement, odd_dir))

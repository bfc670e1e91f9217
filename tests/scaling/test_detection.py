"""Tests for how the detector stores and reads the post IDs that contribute to its counts. All posts are synthetic."""

import pytest
from pyspark.sql import functions as F

from buzzgauge.sources.tables import OUTLIER_IDS
from buzzgauge.streaming.detection import Detector, read_outliers, start_detection
from buzzgauge.streaming.runtime import BACKLOG_OPTIONS, supervise_queries
from tests.building import post
from tests.comparing import rows


@pytest.fixture
def detect(data, lake, inbox):
    stats_df = data.table("word_stats", [])

    def run_batch(*posts):
        inbox.send(*posts)
        supervise_queries(
            start_detection(
                inbox.topic, Detector(lambda: stats_df), lake, BACKLOG_OPTIONS
            )
        )

    return run_batch


def test_stores_post_id_once_regardless_of_word_count(lake, detect):
    detect(post("1", "a b c d"), post("2", "a b"), post("3", None), post(None, "a"))
    assert rows(lake.read(OUTLIER_IDS), "id") == [("1",), ("2",)]


def test_ids_match_counts_for_edge_case_captions_and_duplicate_posts(lake, detect):
    duplicate_post = post("2", "a  a A ")
    detect(
        duplicate_post,
        duplicate_post,
        post("1", ""),
        post("3", None),
        post(None, "a b"),
        post("4", "a", None),
        {},
        None,
    )
    detect(post("", "a\tb a"))
    assert rows(read_outliers(lake), "words", "ids", "total_mentions") == [
        ("", ["1", "2", "2"], 3),
        ("A", ["2", "2"], 2),
        ("a", ["", "2", "2"], 3),
        ("a\tb", [""], 1),
        ("b", [], 0),
    ]


def test_reads_ids_stored_as_one_row_per_word(lake, detect):
    detect(post("1", "a  b"))
    exploded_df = lake.read(OUTLIER_IDS).withColumn(
        "words", F.explode(F.split("words", " "))
    )
    lake.write_batch(OUTLIER_IDS, exploded_df, 0)
    detect(post("2", "b a"))
    assert rows(read_outliers(lake), "words", "ids") == [
        ("", ["1"]),
        ("a", ["1", "2"]),
        ("b", ["1", "2"]),
    ]

"""Tests for how often the count history is scanned to compute baselines. All posts and counts are synthetic."""

import re

import pytest

from buzzgauge.plans import live
from buzzgauge.session import ROWS_PER_TASK_SETTING, session_settings
from buzzgauge.sources.lake import Lake
from buzzgauge.sources.tables import BASELINES
from tests.building import DAY, day, make_message, post
from tests.comparing import assert_results_equal, get_physical_plan, run_sql


def test_sizes_history_partitions_without_count_action(spark, data, monkeypatch):
    dataframe_cls = type(spark.range(0))
    count_calls = []
    plans = {}
    original_count = dataframe_cls.count
    original_overwrite = Lake._overwrite

    def capture_plan_and_overwrite(lake, table, df):
        plans[table] = get_physical_plan(df)
        original_overwrite(lake, table, df)

    monkeypatch.setattr(
        dataframe_cls,
        "count",
        lambda df: count_calls.append(df.columns) or original_count(df),
    )
    monkeypatch.setattr(Lake, "_overwrite", capture_plan_and_overwrite)
    min_partitions = spark.sparkContext.defaultParallelism + 1
    input_dir = data.folder(
        post_archive=[(day(-1), post("1", "a", -DAY))],
        word_counts=[(day(-2), f"w{n}", 1) for n in range(1000 * min_partitions)],
        post_messages=[make_message(0, post("2", "a"))],
    )
    with session_settings(spark, {ROWS_PER_TASK_SETTING: "1000"}):
        live.detection_feedback_loop(spark, input_dir)

    assert count_calls == []
    [num_partitions] = re.findall(
        r"hashpartitioning\(words#\d+, (\d+)\)", plans[BASELINES]
    )
    assert int(num_partitions) >= min_partitions


@pytest.mark.parametrize(
    ("has_history", "has_messages"), [(True, True), (True, False), (False, True)]
)
def test_edge_case_and_empty_inputs_match_reference_sql(
    spark, data, has_history, has_messages
):
    def make_edge_case_posts(second):
        duplicate_post = post("1", "a  b", second)
        return [
            duplicate_post,
            duplicate_post,
            post(None, "c", second),
            post("2", None, second),
            post("3", "a", None),
            None,
        ]

    stored_counts = [
        (None, "a", 5),
        (day(-2), "a", 96),
        (day(-2), "a", 96),
        (day(-1), "", 0),
        (day(0), "a", 999),
    ]
    input_dir = data.folder(
        post_archive=(
            [(day(-1), value) for value in make_edge_case_posts(-DAY)]
            if has_history
            else []
        ),
        word_counts=stored_counts if has_history else [],
        post_messages=(
            [make_message(n, value) for n, value in enumerate(make_edge_case_posts(0))]
            if has_messages
            else []
        ),
    )
    assert_results_equal(
        live.detection_feedback_loop(spark, input_dir),
        run_sql(live.DETECTION_FEEDBACK_LOOP_SQL, input_dir),
    )

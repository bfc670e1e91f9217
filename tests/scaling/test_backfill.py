"""Tests for per-task memory use during archive import and backfill. All posts and malformed messages are synthetic."""

import pytest
from pyspark.sql import DataFrameWriter

from buzzgauge.jobs.archive import backfill, import_archive
from buzzgauge.session import (
    ROWS_PER_TASK_SETTING,
    session_settings,
    get_shuffle_partitions,
)
from buzzgauge.sources.tables import ARCHIVE
from tests.building import DAY, at, day, post
from tests.comparing import get_physical_plan, rows


def test_writes_full_posts_without_sorting(spark, data, lake, inbox, monkeypatch):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def write_and_capture_plan(writer, path):
        original_parquet(writer, path)
        explain_sql = "EXPLAIN INSERT INTO {stored} BY NAME SELECT * FROM {posts}"
        plans.append(
            spark.sql(explain_sql, stored=spark.read.parquet(path), posts=writer._df)
            .first()
            .plan
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_capture_plan)
    import_archive(data.archive(post("1")), lake)
    inbox.send(post("2"))
    backfill(inbox.topic, lake)

    assert [("WriteFiles" in plan, "Sort [ingest_date" in plan) for plan in plans] == [
        (True, False)
    ] * 2


def test_backfill_uses_shuffled_hash_join_with_enough_partitions(
    spark, lake, inbox, no_broadcasts, monkeypatch
):
    plans = []

    def collect_and_capture_plan(_, posts_df):
        posts_df.collect()
        plans.append(get_physical_plan(posts_df))

    monkeypatch.setattr(lake, "append", collect_and_capture_plan)
    num_missing = get_shuffle_partitions(spark) + spark.sparkContext.defaultParallelism
    inbox.send(*[post(str(n)) for n in range(num_missing)])
    with session_settings(spark, {ROWS_PER_TASK_SETTING: "10"}):
        backfill(inbox.topic, lake)

    [plan] = plans
    final_plan = plan.partition("== Initial Plan ==")[0]
    assert (
        "ShuffledHashJoin LeftSemi BuildRight" in final_plan
        and "Sort" not in final_plan
    )
    assert f", {num_missing}), ENSURE_REQUIREMENTS" in plan


@pytest.mark.parametrize(
    "days", [3, 20], ids=["a file for each day", "more days than open files"]
)
def test_preserves_edge_case_rows_across_interleaved_dates(
    spark, data, lake, inbox, no_broadcasts, days
):
    values = [
        post("1", "a"),
        post("1", "a"),
        post(None, None),
        post("2", second=None),
        None,
    ]
    archived_rows = [
        (date, value) for value in values for date in [None, *map(day, range(days))]
    ]
    backfilled_rows = [(day(0), post("2", None)), (day(1), post("1", "", 60))]
    inbox.send(
        post("1", "a"),
        post("2", None),
        post(None),
        post("3", second=None),
        None,
        "",
        "cut {",
    )
    inbox.send(post("2", None), post("1", "", 60), second=DAY)
    original_conf = spark.conf.getAll

    import_archive(data.table("post_archive", archived_rows), lake)
    assert rows(backfill(inbox.topic, lake)) == [
        ("1", at(60), 1, 0, 8, day(1)),
        ("2", at(0), 2, 0, 1, day(0)),
    ]
    assert rows(backfill(inbox.topic, lake)) == []
    assert rows(lake.read(ARCHIVE), "ingest_date", "value") == rows(
        data.table("post_archive", archived_rows + backfilled_rows)
    )
    assert spark.conf.getAll == original_conf

"""Tests for folder topics, the lake, JDBC sources and the shared checkpoint directory. Hosts and credentials are fake."""

from types import SimpleNamespace

import pytest

from buzzgauge.session import (
    CHECKPOINT_DIR,
    new_scratch_dir,
    session_settings,
    get_checkpoint_dir,
)
from buzzgauge.sources.database import SETTINGS_PREFIX, Database
from buzzgauge.sources.lake import Table
from tests.building import day
from tests.comparing import get_physical_plan, rows

FAKE_CLUSTER_SESSION = SimpleNamespace(
    conf={},
    sparkContext=SimpleNamespace(
        master="spark://cluster.example:7077", getCheckpointDir=lambda: None
    ),
)


def test_folder_topic_rejects_latest_starting_offset(spark, inbox):
    with pytest.raises(ValueError, match="end_offsets"):
        inbox.topic.stream(spark, "latest")


def test_lake_reads_only_requested_date_partitions(data, lake):
    table = Table(
        "counts", "date date, words string, batch_id bigint", ("date", "batch_id")
    )
    assert rows(lake.read(table, [day(0)])) == lake.days_written(table, [0]) == []

    lake.write_batch(
        table,
        data.table("word_counts", [(day(0), "a", 1), (day(1), "b", 1), (None, "c", 1)]),
        0,
    )
    assert not lake.has_later_batches(table)
    lake.write_batch(table, data.series(d=[1]), 10)

    result = lake.read(table, [day(0), day(7)])
    assert (
        rows(result) == [(day(0), "a", 0), (day(0), "d", 10)]
        and len(result.inputFiles()) == 2
    )
    assert (
        lake.read(table, []).dtypes == result.dtypes
        and rows(lake.read(table, [])) == []
    )
    assert (lake.days_written(table, [0]), lake.days_written(table, [1, 10])) == (
        [day(0), day(1)],
        [day(0)],
    )
    assert lake.has_later_batches(table)


def test_database_scan_keeps_identical_rows_but_deduplicates_task_retries(spark, data):
    database = Database.embedded(spark)
    counts = data.table(
        "word_counts",
        [(None, "", 1), (day(0), "a ", 2), (day(0), "a ", 2), (day(90), "A", 3)],
    )
    database.append(counts, "counts")
    spark.read.jdbc(database.url, "counts").checkpoint().write.jdbc(
        database.url, "counts", mode="append"
    )
    database.append(counts, "counts")

    result = database.scan(spark, "counts")
    assert rows(result) == rows(counts.union(counts))
    assert f"numPartitions={database.connections}" in get_physical_plan(result)


def test_external_table_scan_partitions_by_date_and_keeps_null_dates(spark, data):
    database = Database.embedded(spark)
    counts = data.table(
        "word_counts", [(None, "a", 1), *[(day(n), "a", n) for n in range(40)]]
    )
    counts.write.jdbc(database.url, "counts")

    result = database.scan_by(spark, "counts", "date")
    assert result.rdd.getNumPartitions() == database.connections
    assert rows(result) == rows(counts)


def test_database_is_configured_from_settings_and_repr_hides_password(spark):
    settings = {
        "url": "jdbc:postgresql://db.example/posts",
        "user": "nobody",
        "password": "made-up",
        "connections": "3",
    }
    assert Database.configured(spark) is None
    with session_settings(
        spark, {SETTINGS_PREFIX + name: value for name, value in settings.items()}
    ):
        database = Database.configured(spark)
    assert database == Database(
        settings["url"], {"user": "nobody", "password": "made-up"}, 3
    )
    assert "made-up" not in repr(database)


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    fake_session = SimpleNamespace(
        conf={CHECKPOINT_DIR: "hdfs://nodes.example/shared/"},
        sparkContext=spark.sparkContext,
    )
    first = new_scratch_dir(fake_session)
    second = new_scratch_dir(fake_session)
    assert first != second and first.startswith(
        "hdfs://nodes.example/shared/buzzgauge-"
    )


def test_cluster_session_rejects_local_fallbacks():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        get_checkpoint_dir(FAKE_CLUSTER_SESSION)
    with pytest.raises(RuntimeError, match="jdbc.url"):
        Database.embedded(FAKE_CLUSTER_SESSION)

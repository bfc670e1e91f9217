import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from buzzgauge.functions import regular_form
from buzzgauge.operators.lookups import BROADCAST_LIMIT_SETTING
from buzzgauge.session import build_session, session_settings
from buzzgauge.sources.files import HadoopPath
from buzzgauge.sources.lake import Lake
from tests.building import DataFolder, FakeTopic, day, make_message, post
from tests.odd_rows import write_sample_with_edge_cases


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        # For thousands of tiny jobs, the JVM's optimizing JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.buffer.pageSize": "1m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.shuffle.partitions": "8",
        # Use a large, fractional-hour UTC offset to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("buzzgauge tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(test_data_dir) -> str:
    return os.path.join(test_data_dir, "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir(test_data_dir) -> str:
    return os.path.join(test_data_dir, "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(sample_dir, tmp_path_factory) -> str:
    """Return a directory of the sample tables with edge-case rows added to each."""
    data_dir = tmp_path_factory.mktemp("odd")
    write_sample_with_edge_cases(sample_dir, data_dir)
    return str(data_dir)


@pytest.fixture
def data(spark, tmp_path) -> DataFolder:
    return DataFolder(spark, tmp_path / "data")


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def inbox(tmp_path) -> FakeTopic:
    return FakeTopic(tmp_path / "inbox")


@pytest.fixture
def no_broadcasts(spark) -> Iterator[None]:
    """Disable broadcasting to exercise the code paths for large tables."""
    with session_settings(
        spark,
        {BROADCAST_LIMIT_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        yield


@pytest.fixture
def bulky_dir(data, monkeypatch) -> str:
    """Return a data directory with 40 synthetic messages of 100 KB each.

    Decoding is patched to fail if it corrupts a payload or processes more than 2 MB at once.
    """
    values = [post(str(n), "a") | {"padding": "x " * 50_000} for n in range(40)]
    values[20:20] = [None, "{'cut': "]
    messages = [make_message(offset, value) for offset, value in enumerate(values)]
    sent_payloads = {row[-1] for row in messages}
    original_regular_texts = regular_form.regular_texts

    def checked_regular_texts(payloads, patterns):
        if payloads.nbytes > 2_000_000:
            raise MemoryError(f"{payloads.nbytes} bytes are decoded at once")
        if not set(payloads.to_pylist()) <= sent_payloads:
            raise ValueError("A message was garbled")
        return original_regular_texts(payloads, patterns)

    monkeypatch.setattr(regular_form, "regular_texts", checked_regular_texts)
    monkeypatch.setattr(HadoopPath, "leaves_cores_idle", lambda _: False)
    return data.folder(
        post_messages=messages,
        post_archive=[(day(0), post("0", "a"))],
        word_stats=[(day(0), "a", 1.0, 0.0)],
        keyword_subscriptions=[(1, "a")],
    )


@pytest.fixture
def small_batches_only(monkeypatch) -> None:
    """Patch decoding to fail if Spark sends a Python worker more than 2 MB of messages in one batch."""
    original_slices = regular_form.slices

    def checked_slices(payloads, size):
        if payloads.nbytes > 2_000_000:
            raise MemoryError(f"{payloads.nbytes} bytes were sent at once")
        return original_slices(payloads, size)

    monkeypatch.setattr(regular_form, "slices", checked_slices)

"""Tests that Python workers receive messages in small Arrow batches. All messages are synthetic."""

import json

import pytest

from buzzgauge.functions import decoding
from buzzgauge.jobs.exports import summarize_export, load_export
from buzzgauge.plans import ingestion, keywords, live, topics
from buzzgauge.session import session_settings
from tests.building import make_count_payload, make_message, post
from tests.comparing import assert_results_equal, rows, run_sql

pytestmark = pytest.mark.usefixtures("small_batches_only")


def test_batch_size_limit_preserves_session_config(spark):
    conf_key = decoding.BATCH_BYTES_SETTING
    with decoding.limit_arrow_batch_size(spark):
        assert spark.conf.get(conf_key, None) is not None
    assert spark.conf.get(conf_key, None) is None
    with session_settings(spark, {conf_key: "8m"}), decoding.limit_arrow_batch_size(
        spark
    ):
        assert spark.conf.get(conf_key) == "8m"


def test_outlier_detection_uses_small_batches(spark, bulky_dir):
    assert rows(
        live.stream_outlier_detection(spark, bulky_dir), "words", "total_mentions"
    ) == [("a", 40)]


def test_keyword_burst_detection_uses_small_batches(spark, bulky_dir):
    assert rows(
        keywords.stream_keyword_bursts(spark, bulky_dir), "keyword", "total_mentions"
    ) == [("a", 40)]


def test_backfill_uses_small_batches(spark, bulky_dir):
    assert rows(ingestion.topic_backfill(spark, bulky_dir), "id") == sorted(
        (str(n),) for n in range(1, 40)
    )


def test_quarantine_uses_small_batches(spark, bulky_dir):
    actual = rows(
        ingestion.message_quarantine(spark, bulky_dir), "msg_offset", "reason"
    )
    assert actual == [(20, "empty"), (21, "unparsable")]


def test_load_export_uses_small_batches(lake, tmp_path):
    export_path = tmp_path / "posts.json"
    export_path.write_text(
        "\n".join(
            json.dumps(post(str(n)) | {"padding": "x " * 50_000}) for n in range(40)
        )
    )
    load_export(str(export_path), lake, "bulky")
    assert rows(summarize_export(lake), "id") == sorted((str(n),) for n in range(40))


def test_count_compaction_uses_small_batches(spark, data):
    payload = json.dumps(
        json.loads(make_count_payload(900, 3)) | {"padding": "x " * 50_000}
    )
    input_dir = data.folder(count_messages=[make_message(0, payload, "a")] * 40)
    assert rows(
        topics.count_latest_version(spark, input_dir), "word", "total_mentions"
    ) == [("a", 3)]


def test_lateness_sweep_uses_small_batches(spark, bulky_dir):
    expected = run_sql(ingestion.LATENESS_LIMIT_SWEEP_SQL, bulky_dir)
    assert_results_equal(ingestion.lateness_limit_sweep(spark, bulky_dir), expected)


def test_post_upsert_uses_small_batches(spark, bulky_dir):
    assert rows(ingestion.post_latest_upsert(spark, bulky_dir), "id") == sorted(
        (str(n),) for n in range(40)
    )


def test_raw_archive_stream_uses_small_batches(spark, bulky_dir):
    assert rows(ingestion.stream_raw_archive(spark, bulky_dir), "id") == sorted(
        (str(n),) for n in range(40)
    )

"""Tests that decoder memory usage is independent of batch size. All messages are synthetic."""

import pyarrow as pa

from buzzgauge.functions import regular_form
from buzzgauge.plans import ingestion, keywords, live
from tests.comparing import assert_results_equal, rows, run_sql


def test_slices_preserve_message_boundaries_and_order():
    payloads = pa.array([None, b"abc", b"de", b"", b"longer than a slice", b"f", None])
    actual = [
        payloads[batch_slice].to_pylist()
        for batch_slice in regular_form.slices(payloads, 4)
    ]
    assert actual == [
        [None, b"abc", b"de"],
        [b"", b"longer than a slice"],
        [b"f", None],
    ]
    assert regular_form.slices(payloads[:0], 4) == []


def test_json_conversion_decodes_in_slices(spark, bulky_dir):
    actual = rows(
        ingestion.message_to_json(spark, bulky_dir), "msg_offset", "post_text"
    )
    assert actual == [(offset, "a") for offset in range(42) if offset not in (20, 21)]


def test_outlier_detection_decodes_in_slices(spark, bulky_dir):
    assert rows(
        live.stream_outlier_detection(spark, bulky_dir), "words", "total_mentions"
    ) == [("a", 40)]


def test_burst_detection_decodes_in_slices(spark, bulky_dir):
    assert rows(
        keywords.stream_keyword_bursts(spark, bulky_dir), "keyword", "total_mentions"
    ) == [("a", 40)]


def test_backfill_decodes_in_slices(spark, bulky_dir):
    assert rows(ingestion.topic_backfill(spark, bulky_dir), "id") == sorted(
        (str(n),) for n in range(1, 40)
    )


def test_quarantine_decodes_in_slices(spark, bulky_dir):
    actual = rows(
        ingestion.message_quarantine(spark, bulky_dir), "msg_offset", "reason"
    )
    assert actual == [(20, "empty"), (21, "unparsable")]


def test_lateness_sweep_decodes_in_slices(spark, bulky_dir):
    expected = run_sql(ingestion.LATENESS_LIMIT_SWEEP_SQL, bulky_dir)
    assert_results_equal(ingestion.lateness_limit_sweep(spark, bulky_dir), expected)


def test_post_state_upsert_decodes_in_slices(spark, bulky_dir):
    assert rows(ingestion.post_latest_upsert(spark, bulky_dir), "id") == sorted(
        (str(n),) for n in range(40)
    )


def test_archive_stream_decodes_in_slices(spark, bulky_dir):
    assert rows(ingestion.stream_raw_archive(spark, bulky_dir), "id") == sorted(
        (str(n),) for n in range(40)
    )

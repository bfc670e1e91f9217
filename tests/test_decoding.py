"""Tests for message decoding. All messages are synthetic, and many are intentionally corrupted."""

import json
import random

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from buzzgauge.functions import literals
from buzzgauge.functions.decoding import with_decoded_record
from buzzgauge.functions.regular_form import build_fast_path_patterns, regular_texts
from buzzgauge.operators.messages import (
    decode_counts,
    decode_stats,
    convert_posts_to_json,
)
from buzzgauge.plans.ingestion import message_to_json
from buzzgauge.schemas import POST, prune_schema
from tests.building import at, challenge, make_message, post
from tests.comparing import collect_records, rows, run_sql
from tests.odd_rows import POST_MESSAGES

EDGE_CASE_MESSAGES = [
    r"{'itemInfos': {'text': 'a\/b \x41 \101 \N{BULLET} \U0001F389'}}",
    r'{"itemInfos": {"text": "a\/b \ud83c\udf89"}}',
    "{'itemInfos': {'text': 'joined' ' up', 'diggCount': 1_000, 'shareCount': 0x10,},}",
    "{'itemInfos': {'id': 'first'}, 'itemInfos': {'text': 'second'}}",
    "{'itemInfos': {'diggCount': 9223372036854775807, 'shareCount': 9223372036854775808, 'commentCount': True}}",
    "{'itemInfos': {'covers': ('a', 'b')}, 1: 2, None: {3, 4}, 'bytes': b'x', 'time_stamp': 1e999}",
    '\n  {"time_stamp": 1e3}\r\n',
    '{"time_stamp": NaN}',
    '{"itemInfos": {"text": "Python constants in JSON quotes", "isActivityItem": True}}',
    "{'itemInfos': {'text': 'a raw\nline break'}}",
    "{'itemInfos': {'diggCount': 007}}",
    "{'a':\ttrue}",
    '{"a":\tnull, "b": [1,]}',
    "{'a': [,]}",
    "{'itemInfos': {'i': 1, 'idx': 2, '': 3, 'tex': 4, 'text': ': None, ] } \\\\'}}",
    "{'itemInfos': {'id': 'after a long name'}, '" + "n" * 60_000 + "': 1}",
    "{'itemInfos': {'id': 'before a long number'}, 'time_stamp': " + "9" * 2000 + "}",
    "{}{}",
    "{}, {}",
    "[" * 5000,
    post(text="long: word " * 50_000),
]


def make_corrupted_messages(count: int) -> list[str]:
    """Return copies of a valid message, each with one random insertion, deletion or replacement."""
    rng = random.Random(7)
    valid_post = post(
        "1", 'it\'s: "x" \\ y', challenges=[challenge("c", "n", True)]
    ) | {"extra": [{"k": None}]}
    tokens = [*"{}[],:'\"\\ \t-.0eu/", "", "None", "true", ": True", "\\u00e9", ", "]
    messages = []
    for _ in range(count):
        text = rng.choice([repr(valid_post), json.dumps(valid_post)])
        index = rng.randrange(len(text) + 1)
        messages.append(
            text[:index]
            + rng.choice(tokens)
            + text[index + rng.choice([0, 0, 1, 2, 8]) :]
        )
    return messages


def collect_payloads_by_offset(messages) -> dict[int, bytes]:
    return dict(rows(messages, "msg_offset", "value"))


def compute_regex_match_rate(payloads: list[bytes | None], schema=POST) -> float:
    utf8_payloads = [
        (
            payload
            if payload and payload.decode(errors="ignore").encode() == payload
            else None
        )
        for payload in payloads
    ]
    return 1 - regular_texts(
        pa.array(utf8_payloads, pa.binary()), build_fast_path_patterns(schema)
    ).null_count / len(payloads)


def test_reports_decode_failure_reasons(data):
    values = [
        None,
        b"",
        b"{'a': '\xff'}",
        "{'a': 1",
        "free text",
        "{'a': true}",
        "[1]",
        "null",
        "{}",
        '{"a": null}',
    ]
    reasons = [
        reason
        for _, reason in rows(
            with_decoded_record(data.messages(*values), POST), "msg_offset", "reason"
        )
    ]
    assert (
        reasons
        == ["empty"] * 2
        + ["not_utf8"]
        + ["unparsable"] * 3
        + ["not_object"] * 2
        + [None] * 2
    )


def test_payload_is_never_executed(data, tmp_path):
    marker_file = tmp_path / "ran"
    decoded = with_decoded_record(
        data.messages(f"{{'a': open({str(marker_file)!r}, 'w')}}"), POST
    )
    assert rows(decoded, "reason") == [("unparsable",)]
    assert not marker_file.exists()


def test_type_mismatch_nulls_only_the_affected_field(data):
    value = {
        "itemInfos": {"id": 5, "text": "kept", "diggCount": "7", "shareCount": 2},
        "time_stamp": 9,
    }
    decoded = with_decoded_record(data.messages(value, json.dumps(value)), POST).select(
        "record.itemInfos.*", "record.time_stamp"
    )
    assert (
        rows(decoded, "id", "text", "diggCount", "shareCount", "time_stamp")
        == [(None, "kept", None, 2, 9.0)] * 2
    )


@pytest.mark.parametrize("python_literals", [True, False])
@pytest.mark.parametrize(
    "schema",
    [POST, prune_schema(POST, ["itemInfos.text", "time_stamp"])],
    ids=["whole", "few"],
)
def test_json_reader_matches_python_parser(data, schema, python_literals):
    messages = data.messages(
        *POST_MESSAGES, *EDGE_CASE_MESSAGES, *make_corrupted_messages(4000)
    )
    payloads = collect_payloads_by_offset(messages)
    decoded = collect_records(with_decoded_record(messages, schema, python_literals))

    assert (
        len(decoded) == len(payloads)
        and 0.125 < compute_regex_match_rate(list(payloads.values()), schema) < 0.875
    )
    for row in decoded:
        parsed, reason = literals.parse_object(
            payloads[row["msg_offset"]], python_literals
        )
        assert (row["record"], row["reason"]) == (
            literals.conform_to_schema(parsed, schema),
            reason,
        ), payloads[row["msg_offset"]]


def test_most_sample_messages_use_fast_path(sample_dir):
    assert (
        compute_regex_match_rate(
            run_sql("SELECT value FROM post_messages", sample_dir)["value"].to_pylist()
        )
        > 0.95
    )


def test_json_conversion_preserves_values_and_is_idempotent(data):
    messages = data.messages(
        *POST_MESSAGES, *EDGE_CASE_MESSAGES, *make_corrupted_messages(1000)
    )
    parsed = {
        offset: literals.parse_object(payload)[0]
        for offset, payload in collect_payloads_by_offset(messages).items()
    }
    expected = {
        offset: json.loads(literals.to_strict_json(record))
        for offset, record in parsed.items()
        if record is not None
    }

    converted = rows(
        convert_posts_to_json(messages), "msg_offset", "json", "field_count"
    )
    reconverted = rows(
        convert_posts_to_json(data.messages(*[text for _, text, _ in converted])),
        "msg_offset",
        "json",
    )

    assert {
        offset: json.loads(text, parse_constant=pytest.fail)
        for offset, text, _ in converted
    } == expected
    assert [count for _, _, count in converted] == [
        len(value) for value in expected.values()
    ]
    assert [json.loads(text) for _, text in reconverted] == list(expected.values())


def test_json_conversion_handles_deeply_nested_message(data):
    nested = '{"a": ' + "[" * 1500 + "]" * 1500 + "}"
    assert rows(
        convert_posts_to_json(data.messages(nested)), "json", "field_count"
    ) == [(nested, 1)]


def test_sample_topic_converts_to_json(spark, odd_dir):
    messages = run_sql(
        "SELECT msg_partition, msg_offset, value FROM post_messages", odd_dir
    )
    parsed = {
        (partition, offset): literals.parse_object(value)[0]
        for partition, offset, value in rows(messages)
    }
    converted = {
        (row["msg_partition"], row["msg_offset"]): row
        for row in collect_records(message_to_json(spark, odd_dir))
    }

    assert converted.keys() == {
        position for position, record in parsed.items() if record is not None
    }
    for position, row in converted.items():
        assert json.loads(row["json"]) == parsed[position]
        assert row["post_text"] == (parsed[position].get("itemInfos") or {}).get("text")


json_values = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text(), children, max_size=3),
    max_leaves=8,
)


@settings(
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.dictionaries(st.text(), json_values, max_size=4))
def test_dict_round_trips_through_python_literal_and_json(value):
    for text in (repr(value), json.dumps(value), literals.to_strict_json(value)):
        assert literals.parse_object(text.encode()) == (value, None)


def test_timestamps_require_and_apply_utc_offset(data):
    valid_timestamps = [
        "2024-01-01T00:15:00Z",
        "2024-01-01T06:00:00.000+05:45",
        "2023-12-31T19:15-0500",
        "2024-01-01T01:15:00+01",
    ]
    invalid_timestamps = [
        "2024-01-01T00:15:00",
        "2024-01-01",
        "2024-02-30T00:15:00Z",
        "now",
        1704068100,
    ]
    messages = data.messages(
        *[
            json.dumps({"latest_endtime": text})
            for text in valid_timestamps + invalid_timestamps
        ]
    )
    actual = [
        timestamp
        for _, timestamp in rows(decode_stats(messages), "msg_offset", "latest_endtime")
    ]
    assert actual == [at(900)] * len(valid_timestamps) + [None] * len(
        invalid_timestamps
    )


def test_only_valid_utf8_keys_decode_to_words(data):
    keys = [None, b"", b"\xff", " W\u00f6rd"]
    messages = data.table(
        "count_messages",
        [make_message(offset, "{}", key) for offset, key in enumerate(keys)],
    )
    assert rows(decode_counts(messages), "msg_offset", "word") == [
        (0, None),
        (1, ""),
        (2, None),
        (3, " W\u00f6rd"),
    ]


def test_json_conversion_handles_arbitrary_precision_integers_and_deep_nesting(data):
    nested = '{"a": ' + "[" * 2000 + "1e999" + "]" * 2000 + "}"
    values = [
        "{'a': " + hex(10**5000) + "}",
        "{'a': 1" + "0" * 5000 + "}",
        '{"a": 1' + "0" * 5000 + "}",
        nested,
    ]
    actual = rows(
        convert_posts_to_json(data.messages(*values)),
        "msg_offset",
        "json",
        "field_count",
    )
    assert [row[1:] for row in actual] == [(values[2], 1)] * 3 + [(nested, 1)]

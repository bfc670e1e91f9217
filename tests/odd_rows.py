"""Synthetic edge-case rows for every input table. Many are deliberately malformed."""

import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.building import (
    DAY,
    HOUR,
    MINUTE,
    SCHEMAS,
    make_arrow_table,
    challenge,
    make_count_payload,
    day,
    make_message,
    post,
    make_stats_payload,
)

_INT64_MAX = 2**63 - 1
_WIDE_LIST = [f"wide{n}" for n in range(40)]
_INVALID_TIMESTAMPS = [None, -0.5, 2.0**31, 1e300]
_POST_OBSERVATIONS = [(-DAY, 9), (50, 1), (50.5, 7), (60, 3), (DAY, 4)]

POSTS = [
    {},
    {"itemInfos": None, "time_stamp": 1704067200.0},
    *[
        {**post(f"time{n}", "odd timeless"), "time_stamp": timestamp}
        for n, timestamp in enumerate(_INVALID_TIMESTAMPS)
    ],
    post("edge1", "odd Holidays", -0.001),
    post("edge2", "odd Holidays", 899.999),
    post("edge3", "odd  Holidays ", 900),
    post(None, "odd idless", 10),
    post("", "", 10, user="", music=""),
    post("textless", None, 5 * DAY),
    post("quotes", "it's \"so\" \\o/ \\n flag: True x: None 'k': False", 20),
    post("breaks", "odd\ttab odd\nline \x00 \x7f \u2028 \U0001f389 \ufffd", 20),
    post(
        "accents",
        "Caf\u00e9 CAFE\u0301! #caf\u00e9\u00a0@handle\u3000HTTP://x.example --- a.b",
        20,
    ),
    post("overflow", "odd", 30, likes=_INT64_MAX, comments=1, challenges=["c1"]),
    post(
        "detour",
        "odd",
        30,
        likes=_INT64_MAX,
        comments=5,
        shares=-_INT64_MAX,
        challenges=["c1"],
    ),
    post("negative", "odd", 30, likes=-50, user=None, music=None, challenges=["c2"]),
    post("unmeasured", "odd", 30, likes=None, challenges=None),
    post(
        "twice",
        "odd",
        40,
        challenges=[challenge("c1", "b", True), None, challenge("c1", "a", False)],
    ),
    post("nameless", "odd", 40, challenges=[challenge(None)]),
    post("hollow", "odd", 40, challenges=[None]),
    *[
        post("again", "odd", second, likes=likes)
        for second, likes in _POST_OBSERVATIONS
    ],
    *[post("copy", "odd copy", 70, likes=2)] * 3,
    post("wide1", "odd", 80, challenges=_WIDE_LIST),
    post("wide2", "odd", 80, challenges=[*_WIDE_LIST[5:], "c1"]),
    post("narrow", "odd", 80, challenges=[*_WIDE_LIST[:2], "c2"]),
]

_WRONG_TYPES_POST = {
    "authorInfos": "nobody",
    "challengeInfoList": [7, {"challengeId": 7}, {"challengeId": "c1"}],
    "itemInfos": {
        "id": 7,
        "text": "odd typed",
        "diggCount": 1.0,
        "isActivityItem": 1,
        "video": {"url": ["a", 1, None]},
    },
    "time_stamp": 1704067300,
}
_MALFORMED_PAYLOADS = [
    None,
    b"",
    b"  ",
    b"\xff{}",
    "{'a': 1} and more",
    "{'a': true}",
    "{'a': print(1)}",
    "[{}]",
    "None",
    "7",
]
POST_MESSAGES = [
    *POSTS,
    *map(json.dumps, POSTS),
    _WRONG_TYPES_POST,
    json.dumps(_WRONG_TYPES_POST),
    *_MALFORMED_PAYLOADS,
]

_NON_UTC_COUNT_PAYLOAD = '{"window":{"start":"2024-01-01T05:30:00+05:30","end":"2023-12-31T19:15:00-05:00"},"TotalMentions":1}'
COUNT_MESSAGES = [
    ("odd", make_count_payload(15 * MINUTE, 9)),
    ("odd", _NON_UTC_COUNT_PAYLOAD),
    ("odd", make_count_payload(45 * MINUTE, 2**40)),
    ("odd", make_count_payload(HOUR, "3")),
    ("odd", make_count_payload(HOUR, 3) + "}"),
    ("odd", '{"window":{"start":1704067200,"end":"soon"},"ids":"1","TotalMentions":1}'),
    ("odd", make_count_payload(HOUR, 3).replace('"', "'")),
    ("", make_count_payload(HOUR, 0)),
    (None, make_count_payload(HOUR, 1)),
    (b"\xff", make_count_payload(HOUR, 1)),
    ("odd", "[]"),
]
STATS_MESSAGES = [
    ("odd", make_stats_payload(15 * MINUTE, 2)),
    ("odd", make_stats_payload(15 * MINUTE - 1, 1.5e-7)),
    ("odd", make_stats_payload(45 * MINUTE + 1, "2.5")),
    (b"\xff", make_stats_payload(HOUR, 1.0)),
    ("odd", "{}"),
]

EDGE_CASE_ROWS = {
    "post_archive": [
        (day(0), None),
        (day(0), {**post("nan", "odd timeless"), "time_stamp": float("nan")}),
        (day(-1), post("copy", "odd copy", 70, likes=2)),
        *[(day(0), value) for value in POSTS],
    ],
    "post_messages": [
        make_message(n, value, second=HOUR, partition=n % 3)
        for n, value in enumerate(POST_MESSAGES)
    ],
    "count_messages": [
        make_message(n // 2, value, key, partition=n % 2)
        for n, (key, value) in enumerate(COUNT_MESSAGES)
    ],
    "stats_messages": [
        make_message(n, value, key) for n, (key, value) in enumerate(STATS_MESSAGES)
    ],
    "word_counts": [
        (None, "undated", 4),
        *[(day(-20), "odd", 96)] * 2,
        (day(-19), "odd", 0),
        *[(day(-30 + n), "huge", 5_000_000_000 + n % 3) for n in range(16)],
        (day(-12), " Padded\t" + "x" * 40_000, 1),
    ],
    "word_stats": [
        (None, "odd", 0.5, 0.0),
        (None, "odd", 0.75, 0.0),
        (day(-60), "odd", 1.0, 0.4),
        (day(-60), "odd", 1.0, 0.0),
        (None, "copy", 3.0, 0.0),
    ],
    "keyword_subscriptions": [
        (1, "odd"),
        (1, "odd"),
        (1, ""),
        (2, " "),
        (2, "idless"),
        (3, None),
    ],
}


def write_sample_with_edge_cases(sample_dir: str, output_dir: Path) -> None:
    for table_name, rows in EDGE_CASE_ROWS.items():
        sample = pq.read_table(f"{sample_dir}/{table_name}.parquet").cast(
            SCHEMAS[table_name]
        )
        pq.write_table(
            pa.concat_tables([sample, make_arrow_table(table_name, rows)]),
            output_dir / f"{table_name}.parquet",
        )

"""Builders for small test inputs. All posts, names and messages are synthetic."""

import datetime as dt
import json
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type

from buzzgauge.schemas import POST
from buzzgauge.sources.topics import FolderTopic

# Test timestamps are offsets in seconds from this base time, midnight on a Monday.
START = dt.datetime(2024, 1, 1)
START_EPOCH_SECONDS = int(START.replace(tzinfo=dt.UTC).timestamp())
MINUTE, HOUR, DAY = 60, 3600, 86400

_MESSAGE_SCHEMA = pa.schema(
    {
        "msg_offset": pa.int64(),
        "msg_partition": pa.int32(),
        "msg_time": pa.timestamp("us", "UTC"),
        "msg_key": pa.binary(),
        "value": pa.binary(),
    }
)
_DATE_WORD_FIELDS = {"date": pa.date32(), "words": pa.string()}
SCHEMAS = {
    "post_archive": pa.schema(
        {"ingest_date": pa.date32(), "value": to_arrow_type(POST)}
    ),
    "post_messages": _MESSAGE_SCHEMA,
    "count_messages": _MESSAGE_SCHEMA,
    "stats_messages": _MESSAGE_SCHEMA,
    "word_counts": pa.schema({**_DATE_WORD_FIELDS, "total_mentions": pa.int64()}),
    "word_stats": pa.schema(
        {
            **_DATE_WORD_FIELDS,
            "avg_mentions": pa.float64(),
            "std_mentions": pa.float64(),
        }
    ),
    "keyword_subscriptions": pa.schema(
        {"subscriber_id": pa.int64(), "keyword": pa.string()}
    ),
}


def at(seconds: float) -> dt.datetime:
    return START + dt.timedelta(seconds=seconds)


def day(number: int) -> dt.date:
    return START.date() + dt.timedelta(days=number)


def challenge(
    challenge_id: str | None, name: str | None = None, is_commerce: bool | None = None
) -> dict:
    return {
        "challengeId": challenge_id,
        "challengeName": name,
        "isCommerce": is_commerce,
    }


def post(
    post_id="1",
    text="",
    second=0,
    *,
    likes=0,
    comments=0,
    shares=0,
    user="u",
    music="m",
    challenges=(),
) -> dict:
    """Build a post record. Each challenge may be a full record or just an ID."""
    entries = challenges and [
        challenge(entry) if isinstance(entry, str) else entry for entry in challenges
    ]
    return {
        "authorInfos": {"userId": user},
        "challengeInfoList": None if entries is None else list(entries),
        "itemInfos": {
            "commentCount": comments,
            "diggCount": likes,
            "id": post_id,
            "shareCount": shares,
            "text": text,
        },
        "musicInfos": {"authorName": music, "musicId": music},
        "time_stamp": None if second is None else float(START_EPOCH_SECONDS + second),
    }


def make_count_payload(window_end: int, mentions: object) -> str:
    start, end = (
        f"{at(second).isoformat()}.000Z"
        for second in (window_end - 15 * MINUTE, window_end)
    )
    return json.dumps(
        {
            "window": {"start": start, "end": end},
            "ids": ["1"],
            "TotalMentions": mentions,
        }
    )


def make_stats_payload(latest_end: int, avg: object) -> str:
    return json.dumps(
        {"latest_endtime": f"{at(latest_end).isoformat()}.000Z", "avg_mentions": avg}
    )


def make_message(
    offset: int,
    value: object,
    key: str | bytes | None = None,
    second: float = 0,
    partition: int = 0,
) -> tuple:
    """Build a topic message row. Dicts are serialized as Python literals."""

    def to_bytes(obj: object) -> bytes | None:
        return obj if obj is None or isinstance(obj, bytes) else str(obj).encode()

    return (
        offset,
        partition,
        at(second).replace(tzinfo=dt.UTC),
        to_bytes(key),
        to_bytes(value),
    )


def make_arrow_table(name: str, rows: Iterable[tuple]) -> pa.Table:
    schema = SCHEMAS[name]
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


class DataFolder:
    """Writes test rows to Parquet and reads them back as DataFrames."""

    def __init__(self, spark: SparkSession, path: Path):
        path.mkdir()
        self._spark = spark
        self._path = path

    def table(self, name: str, rows: Iterable[tuple]) -> DataFrame:
        file_path = self._path / f"{len(list(self._path.iterdir()))}.parquet"
        pq.write_table(make_arrow_table(name, rows), file_path)
        return self._spark.read.parquet(str(file_path))

    def folder(self, **tables: Iterable[tuple]) -> str:
        """Write the given tables to a new data directory for the predefined queries and return its path."""
        data_dir = self._path / str(len(list(self._path.iterdir())))
        data_dir.mkdir()
        for name, rows in tables.items():
            pq.write_table(make_arrow_table(name, rows), data_dir / f"{name}.parquet")
        return str(data_dir)

    def archive(self, *posts: dict | None, ingested: int = 0) -> DataFrame:
        return self.table("post_archive", [(day(ingested), value) for value in posts])

    def messages(self, *values: object) -> DataFrame:
        return self.table(
            "post_messages",
            [make_message(offset, value) for offset, value in enumerate(values)],
        )

    def series(self, **counts_by_word: Iterable[int | None]) -> DataFrame:
        """Build daily word counts starting at day 0. A count of None omits that day's row."""
        daily_rows = [
            (day(n), word, count)
            for word, counts in counts_by_word.items()
            for n, count in enumerate(counts)
        ]
        return self.table(
            "word_counts", [row for row in daily_rows if row[2] is not None]
        )


class FakeTopic:
    """A file-backed test topic that writes one Parquet file per send."""

    def __init__(self, path: Path):
        path.mkdir()
        self.topic = FolderTopic(str(path))
        self._path = path
        self._sent = 0

    def send(self, *values: object, key: str | None = None, second: float = 0) -> None:
        self.send_rows(
            [
                make_message(self._sent + n, value, key, second)
                for n, value in enumerate(values)
            ]
        )

    def send_rows(self, rows: list[tuple]) -> None:
        staging_path = self._path / "_unfinished"
        pq.write_table(make_arrow_table("post_messages", rows), staging_path)
        staging_path.rename(self._path / f"{self._sent}.parquet")
        self._sent += len(rows)

"""Encoding and decoding of topic messages. All functions support both batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from buzzgauge.functions.decoding import with_decoded_record
from buzzgauge.functions.times import calendar_parts, parse_iso_timestamp, utc_date
from buzzgauge.operators.posts import FACT_FIELDS
from buzzgauge.schemas import COUNT_BODY, POST, STATS_BODY, prune_schema

POSITION_COLUMNS = ("msg_partition", "msg_offset")
ARRIVAL_ORDER = ("msg_time", "msg_partition", "msg_offset")
VERSION_ORDER = ("msg_offset", "msg_partition")

# Timestamp formats for published messages.
_ISO_MILLIS = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"}
_ISO_MICROS = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def validate_posts(
    messages: DataFrame, facts: Sequence[str] | None = None
) -> DataFrame:
    """Add `ingest_date` and either a decoded `record` or a rejection `reason` to each post topic message.

    The full post is decoded by default. Passing `facts` is cheaper: it decodes only their source fields and the timestamp.
    """
    schema = POST if facts is None else _schema_for_facts([*facts, "event_time"])
    return with_decoded_record(messages, schema).withColumn(
        "ingest_date", utc_date("msg_time")
    )


def get_accepted_posts(validated: DataFrame) -> DataFrame:
    """Return successfully decoded messages in the archive schema, with the post in `value`."""
    return validated.filter(F.col("reason").isNull()).select(
        *ARRIVAL_ORDER, "ingest_date", F.col("record").alias("value")
    )


def get_rejected_messages(validated: DataFrame) -> DataFrame:
    """Return undecodable messages with their partition, offset, raw bytes and rejection reason."""
    return validated.filter(F.col("reason").isNotNull()).select(
        *ARRIVAL_ORDER, "ingest_date", "value", "reason"
    )


def decode_posts(messages: DataFrame, facts: Sequence[str] | None = None) -> DataFrame:
    """Decode posts, optionally pruned to the fields needed for `facts`. Undecodable messages are dropped."""
    return get_accepted_posts(validate_posts(messages, facts))


def convert_posts_to_json(messages: DataFrame) -> DataFrame:
    """Convert decodable messages to standard JSON with all fields, for consumers that can't parse Python literals."""
    converted = with_decoded_record(
        messages, _schema_for_facts(["text"]), keep_json=True
    ).filter(F.col("reason").isNull())
    return converted.select(
        *POSITION_COLUMNS,
        "json",
        "field_count",
        F.col("record.itemInfos.text").alias("post_text"),
    )


def decode_message_key() -> Column:
    """Return the message key as `word`, or null if it is missing or invalid UTF-8."""
    return F.try_validate_utf8(F.col("msg_key").cast("string")).alias("word")


def decode_counts(messages: DataFrame) -> DataFrame:
    """Decode each count topic message into a row. Missing or malformed fields are null."""
    counts = with_decoded_record(messages, COUNT_BODY, python_literals=False).select(
        *ARRIVAL_ORDER,
        decode_message_key(),
        parse_iso_timestamp(F.col("record.window.start")).alias("window_start"),
        parse_iso_timestamp(F.col("record.window.end")).alias("window_end"),
        F.col("record.ids").alias("ids"),
        F.col("record.TotalMentions").alias("total_mentions"),
        _decode_message_body(),
    )
    end_parts = calendar_parts("window_end")
    return counts.withColumns(
        {"end_year": end_parts["year"], "end_month": end_parts["month"]}
    )


def usable_counts(messages: DataFrame) -> DataFrame:
    """Decode count messages, dropping those with a null word, window bound or count."""
    return decode_counts(messages).dropna(
        subset=["word", "window_start", "window_end", "total_mentions"]
    )


def current_counts(counts: DataFrame) -> DataFrame:
    """Return the latest published record per word and window, with the version count in `versions`."""
    payload = F.struct("window_start", "ids", "total_mentions")
    return (
        counts.groupBy("word", "window_end")
        .agg(
            F.max_by(payload, F.struct(*VERSION_ORDER)).alias("current"),
            F.count("*").alias("versions"),
        )
        .select("word", "window_end", "current.*", "versions")
    )


def decode_stats(messages: DataFrame) -> DataFrame:
    """Decode each statistics topic message into a row. Missing or malformed fields are null."""
    return with_decoded_record(messages, STATS_BODY, python_literals=False).select(
        *ARRIVAL_ORDER,
        decode_message_key(),
        parse_iso_timestamp(F.col("record.latest_endtime")).alias("latest_endtime"),
        "record.avg_mentions",
        "record.std_mentions",
        _decode_message_body(),
    )


def decode_valid_stats(messages: DataFrame) -> DataFrame:
    """Decode statistics messages, dropping those with a null `word` or `latest_endtime`."""
    return decode_stats(messages).dropna(subset=["word", "latest_endtime"])


def encode_counts(counts: DataFrame) -> DataFrame:
    """Encode window counts as messages for the count topic."""
    window = F.struct(
        F.col("window_start").alias("start"), F.col("window_end").alias("end")
    )
    body = F.struct(
        window.alias("window"), "ids", F.col("total_mentions").alias("TotalMentions")
    )
    return counts.select(
        F.col("words").alias("msg_key"), F.to_json(body, _ISO_MILLIS).alias("value")
    )


def encode_stats(stats: DataFrame) -> DataFrame:
    """Encode word statistics as messages for the statistics topic. A null standard deviation is omitted."""
    body = F.struct(*STATS_BODY.names)
    return stats.select(
        F.col("words").alias("msg_key"), F.to_json(body, _ISO_MICROS).alias("value")
    )


def _schema_for_facts(facts: Sequence[str]) -> StructType:
    return prune_schema(POST, [path for name in facts for path in FACT_FIELDS[name]])


def _decode_message_body() -> Column:
    return F.try_validate_utf8(F.col("value").cast("string")).alias("msg_value")

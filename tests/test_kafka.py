"""Tests for Kafka topics, using a fake connector that stores each topic in a file. Hostnames are placeholders."""

import datetime as dt
import json
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from buzzgauge.operators.messages import decode_counts
from buzzgauge.schemas import MESSAGE
from buzzgauge.sources import topics
from buzzgauge.sources.tables import DECODED_COUNTS
from buzzgauge.sources.topics import KafkaTopic
from buzzgauge.streaming.consumers import start_count_consumer
from buzzgauge.streaming.publishers import start_count_publisher
from buzzgauge.streaming.runtime import BACKLOG_OPTIONS, supervise_queries
from tests.building import at, post
from tests.comparing import rows

CONNECTOR_COLUMNS = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"


@pytest.fixture
def connector(spark, tmp_path, monkeypatch) -> None:
    """Register the fake connector. Its classes are local so Spark pickles them by value for its Python workers."""
    log_dir = str(tmp_path)

    class TopicLog(DataSourceReader, DataSourceWriter):
        def __init__(self, name):
            self.name = name

        def write(self, records):
            with Path(log_dir, self.name).open("a") as log_file:
                log_file.write(
                    "".join(
                        json.dumps([record.key, record.value]) + "\n"
                        for record in records
                    )
                )
            return WriterCommitMessage()

        def read(self, _partition):
            for offset, line in enumerate(
                Path(log_dir, self.name).read_text().splitlines()
            ):
                key, value = json.loads(line)
                yield key.encode(), value.encode(), self.name, 0, offset, dt.datetime.now(
                    dt.UTC
                ), 0

    class TopicStreamReader(SimpleDataSourceStreamReader):
        def __init__(self, name):
            self.log = TopicLog(name)

        def initialOffset(self):
            return {"offset": 0}

        def read(self, start):
            records = list(self.log.read(None))
            return iter(records[start["offset"] :]), {"offset": len(records)}

    class FileConnector(DataSource):
        def schema(self):
            return CONNECTOR_COLUMNS

        def reader(self, schema):
            return TopicLog(self.options["subscribe"])

        def simpleStreamReader(self, schema):
            return TopicStreamReader(self.options["subscribe"])

        def writer(self, schema, overwrite):
            return TopicLog(self.options["topic"])

    spark.dataSource.register(FileConnector)
    monkeypatch.setattr(topics, "KAFKA_FORMAT", FileConnector.name())


def test_builds_read_and_write_options(spark):
    topic = KafkaTopic(
        "broker.example:9092",
        "posts",
        {"maxOffsetsPerTrigger": "9", "minPartitions": "64"},
    )
    base_options = {"kafka.bootstrap.servers": "broker.example:9092", **topic.options}
    assert topic.read_options(spark, "latest") == {
        **base_options,
        "subscribe": "posts",
        "startingOffsets": "latest",
    }
    assert json.loads(topic.read_options(spark, {0: 5, 1: 7})["startingOffsets"]) == {
        "posts": {"0": 5, "1": 7}
    }
    assert topic.write_options() == {**base_options, "topic": "posts"}


def test_published_counts_round_trip_through_batch_and_streaming_reads(
    spark, lake, inbox, connector
):
    topic = KafkaTopic("broker.example:9092", "counts")
    inbox.send(post("1", "a b"), post("2", "a"))
    supervise_queries(start_count_publisher(inbox.topic, topic, lake, BACKLOG_OPTIONS))
    supervise_queries(start_count_consumer(topic, lake, BACKLOG_OPTIONS))

    assert topic.read(spark).dtypes == spark.createDataFrame([], MESSAGE).dtypes
    for counts in (decode_counts(topic.read(spark)), lake.read(DECODED_COUNTS)):
        assert rows(counts, "word", "window_start", "ids") == [
            ("a", at(0), ["1", "2"]),
            ("b", at(0), ["1"]),
        ]

"""Message topics backed by Kafka or a Parquet directory.

Both implementations return the `schemas.MESSAGE` schema, so jobs can use them interchangeably.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzgauge.schemas import MESSAGE
from buzzgauge.sources.files import HadoopPath, read_parquet_or_empty

KAFKA_FORMAT = "kafka"

# Start position for a stream without a checkpoint: "earliest", "latest", or a starting offset per partition.
StartingOffsets = str | Mapping[int, int]

# `monotonically_increasing_id` stores the row number within each partition in its lower 33 bits.
_OFFSETS_PER_SEGMENT = 2**33


class Topic(Protocol):
    """Interface for reading from and publishing to a topic."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all retained messages as a batch DataFrame, starting from the earliest offsets."""

    def stream(
        self, spark: SparkSession, start: StartingOffsets = "earliest"
    ) -> DataFrame:
        """Read the messages as a streaming DataFrame."""

    def publish(self, messages: DataFrame) -> None:
        """Publish rows of `msg_key` and `value`. For a given key, offsets increase across calls."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    `options`, such as security settings or `maxOffsetsPerTrigger`, are passed to the connector unchanged.
    """

    bootstrap_servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession) -> DataFrame:
        return rename_kafka_columns(
            spark.read.load(format=KAFKA_FORMAT, **self.read_options(spark, "earliest"))
        )

    def stream(
        self, spark: SparkSession, start: StartingOffsets = "earliest"
    ) -> DataFrame:
        return rename_kafka_columns(
            spark.readStream.load(
                format=KAFKA_FORMAT, **self.read_options(spark, start)
            )
        )

    def publish(self, messages: DataFrame) -> None:
        records = messages.select(F.col("msg_key").alias("key"), "value")
        records.write.format(KAFKA_FORMAT).options(**self.write_options()).mode(
            "append"
        ).save()

    def read_options(
        self, spark: SparkSession, start: StartingOffsets
    ) -> dict[str, str]:
        """Return the Kafka source options. `minPartitions` lets a topic with few partitions use all cores."""
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": self.name,
            "startingOffsets": (
                start
                if isinstance(start, str)
                else json.dumps({self.name: dict(start)})
            ),
            "minPartitions": str(spark.sparkContext.defaultParallelism),
            **self.options,
        }

    def write_options(self) -> dict[str, str]:
        """Return the Kafka sink options."""
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "topic": self.name,
            **self.options,
        }


def rename_kafka_columns(records: DataFrame) -> DataFrame:
    """Select and rename the Kafka connector's columns to match `schemas.MESSAGE`."""
    return records.select(
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_time"),
        F.col("key").alias("msg_key"),
        "value",
    )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files. Each micro-batch reads all new files, up to `files_per_batch` if set."""

    path: str
    files_per_batch: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        return self._spread(read_parquet_or_empty(spark, self.path, MESSAGE))

    def stream(
        self, spark: SparkSession, start: StartingOffsets = "earliest"
    ) -> DataFrame:
        if isinstance(start, str) and start != "earliest":
            # "latest" would be resolved again on each restart, skipping messages that arrived while the job was down.
            raise ValueError(
                f"A folder starts at 'earliest' or at fixed offsets such as end_offsets(), not {start!r}."
            )
        rate_limit = (
            {}
            if self.files_per_batch is None
            else {"maxFilesPerTrigger": self.files_per_batch}
        )
        messages = (
            spark.readStream.schema(MESSAGE)
            .options(recursiveFileLookup=True, **rate_limit)
            .parquet(self.path)
        )
        for partition, first_offset in ({} if start == "earliest" else start).items():
            messages = messages.filter(
                (F.col("msg_partition") != partition)
                | (F.col("msg_offset") >= first_offset)
            )
        return self._spread(messages)

    def end_offsets(self, spark: SparkSession) -> dict[int, int]:
        """Return the next offset of each partition. Starting from these offsets skips all existing messages."""
        return dict(
            self.read(spark)
            .groupBy("msg_partition")
            .agg(F.max("msg_offset") + 1)
            .collect()
        )

    def publish(self, messages: DataFrame) -> None:
        existing_segments = HadoopPath(messages.sparkSession, self.path).folder_values(
            "segment=*"
        )
        next_segment = (
            max((int(entry["segment"]) for entry in existing_segments), default=-1) + 1
        )
        relative_offset = F.monotonically_increasing_id() % _OFFSETS_PER_SEGMENT
        messages.select(
            F.spark_partition_id().alias("msg_partition"),
            (relative_offset + next_segment * _OFFSETS_PER_SEGMENT).alias("msg_offset"),
            F.current_timestamp().alias("msg_time"),
            F.col("msg_key").cast("binary"),
            F.col("value").cast("binary"),
        ).write.parquet(f"{self.path}/segment={next_segment}")

    def _spread(self, messages: DataFrame) -> DataFrame:
        """Repartition across all cores if the input is a few small files, since decoding costs far more than the shuffle."""
        spark = messages.sparkSession
        if not HadoopPath(spark, self.path).leaves_cores_idle():
            return messages
        return messages.repartition(
            spark.sparkContext.defaultParallelism, "msg_partition", "msg_offset"
        )

"""Utilities to start, monitor and stop Structured Streaming queries."""

import datetime as dt
import logging
import threading
import time
import zlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from buzzgauge.functions.decoding import limit_arrow_batch_size
from buzzgauge.operators.messages import decode_posts
from buzzgauge.operators.relational import get_latest_per_key
from buzzgauge.session import cached, is_local_mode, session_settings
from buzzgauge.sources.files import HadoopPath
from buzzgauge.sources.lake import Lake, Table
from buzzgauge.sources.topics import StartingOffsets, Topic

log = logging.getLogger(__name__)

_POLL_SECONDS = 0.05
_PROGRESS_REPORT_SECONDS = 10
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# A query copies the session config at startup, so queries with different configs must start one at a time.
_QUERY_START_LOCK = threading.Lock()

# Store state in RocksDB so that it is bounded by executor disk space rather than heap size.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# On a local disk, Spark's default checkpoint file manager spawns several processes per committed file.
_CHECKPOINT_FILE_MANAGER_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}


@dataclass(frozen=True)
class StreamOptions:
    """Offset, trigger and watermark options for a streaming query.

    `start` applies to the first run only; later runs resume from the checkpoint. If `interval` is
    None, the query processes the available data and stops. If `lateness` is None, there is no
    watermark: windows never close, no rows are dropped, and state grows without bound.

    A single post timestamped a year ahead would advance the watermark and close every window until then.
    With `max_lead`, the counting streams ignore posts whose event time is more than that many seconds
    after their arrival time; the archive still keeps them.
    """

    start: StartingOffsets = "earliest"
    interval: str | None = "1 minute"
    lateness: str | None = "15 minutes"
    max_lead: int | None = None


LIVE_OPTIONS = StreamOptions()
BACKLOG_OPTIONS = StreamOptions(interval=None)


def read_post_stream(
    topic: Topic,
    lake: Lake,
    options: StreamOptions,
    fields: Sequence[str] = ("id", "text"),
) -> DataFrame:
    """Stream the topic's decodable posts, with their event time and the source data needed for `fields`."""
    posts = decode_posts(topic.stream(lake.spark, options.start), fields)
    if options.max_lead is None:
        return posts
    return posts.filter(
        F.col("value.time_stamp") <= F.unix_seconds("msg_time") + options.max_lead
    )


def apply_watermark(
    df: DataFrame, time_column: str, options: StreamOptions
) -> DataFrame:
    """Add a watermark on `time_column` so that old state can be evicted, unless `options.lateness` is None."""
    return (
        df
        if options.lateness is None
        else df.withWatermark(time_column, options.lateness)
    )


def get_state_partition_count(spark: SparkSession) -> int:
    """Return the number of state partitions for a new query.

    Spark never coalesces state partitions, so its default would overload a single machine.
    """
    if is_local_mode(spark) and spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))


def start_query(
    df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    lake: Lake,
    name: str,
    options: StreamOptions,
    output_mode: str = "update",
    report_state_size: bool = False,
) -> StreamingQuery:
    """Start a query that passes each micro-batch of `df` to `write_batch`. A batch may be replayed after a failure.

    With `report_state_size`, progress reports include the state row count, at the cost of one lookup per write.
    """
    trigger = (
        {"availableNow": True}
        if options.interval is None
        else {"processingTime": options.interval}
    )
    with (
        _QUERY_START_LOCK,
        session_settings(
            lake.spark, _build_stream_conf(lake, output_mode, report_state_size)
        ),
        limit_arrow_batch_size(lake.spark),
    ):
        return (
            df.writeStream.foreachBatch(write_batch)
            .queryName(f"{name}_{zlib.crc32(lake.root.encode()):08x}")
            .outputMode(output_mode)
            .trigger(**trigger)
            .option("checkpointLocation", lake.checkpoint_path(name))
            .start()
        )


def show_batch(batch: DataFrame, batch_id: int) -> None:
    """Print a micro-batch's row count and first rows.

    Used as a `write_batch` callback in place of Spark's console sink, which collects every row.
    """
    with cached(batch):
        print(f"Batch {batch_id}: {batch.count()} rows")
        batch.show(truncate=False)


def start_console(
    df: DataFrame,
    lake: Lake,
    name: str,
    options: StreamOptions = LIVE_OPTIONS,
    output_mode: str = "update",
) -> StreamingQuery:
    """Start a query that prints each micro-batch of `df` at the trigger interval in `options`."""
    return start_query(df, show_batch, lake, name, options, output_mode)


def read_latest_records(
    lake: Lake,
    table: Table,
    key_columns: Sequence[str],
    days: Sequence[dt.date] | None = None,
) -> DataFrame:
    """Return the latest record for each key in a stream's output table, optionally restricted to `days`.

    Keys are unique within a batch, so a backlog processed in a single batch is read without a shuffle.
    """
    versions_df = lake.read(table, days)
    return (
        get_latest_per_key(versions_df, key_columns)
        if lake.has_later_batches(table)
        else versions_df
    ).drop(*table.folders)


def read_state(lake: Lake, name: str, **source_options: str) -> DataFrame:
    """Read the `key` and `value` structs from a query's state store as of its last completed batch."""
    return (
        lake.spark.read.format("statestore")
        .options(**source_options)
        .load(lake.checkpoint_path(name))
    )


def supervise_queries(
    *queries: StreamingQuery,
    stop: threading.Event | None = None,
    on_progress: Callable[[list[StreamingQueryProgress]], None] | None = None,
) -> None:
    """Block until all queries terminate, one fails or `stop` is set, then stop the rest and raise any failure.

    Every few seconds, and once at the end, pass the progress of newly completed batches to
    `on_progress` and log any batches that dropped late rows.
    """
    stop = stop or threading.Event()
    last_reported_batch_ids = {query.runId: -1 for query in queries}

    def report_progress() -> None:
        for query in queries:
            if progress_reports := get_completed_batch_progress(
                query, after=last_reported_batch_ids[query.runId]
            ):
                last_reported_batch_ids[query.runId] = progress_reports[-1].batchId
                _log_late_rows(progress_reports)
                if on_progress:
                    on_progress(progress_reports)

    next_report_time = time.monotonic() + _PROGRESS_REPORT_SECONDS
    try:
        while any(query.isActive for query in queries) and not any(
            query.exception() for query in queries
        ):
            if stop.wait(_POLL_SECONDS):
                break
            if time.monotonic() >= next_report_time:
                report_progress()
                next_report_time = time.monotonic() + _PROGRESS_REPORT_SECONDS
    finally:
        for query in queries:
            stop_gracefully(query)
    report_progress()
    for query in queries:
        query.awaitTermination()


def get_completed_batch_progress(
    query: StreamingQuery, after: int = -1
) -> list[StreamingQueryProgress]:
    """Return recent progress reports for completed batches with an ID greater than `after`.

    An idle query also reports progress, under its next batch ID; those reports are excluded.
    """
    return [
        report
        for report in query.recentProgress
        if report.batchId > after and "addBatch" in report.durationMs
    ]


def stop_gracefully(query: StreamingQuery, timeout_seconds: float = 600) -> None:
    """Stop the query once the in-flight batch finishes or the timeout expires.

    An interrupted batch is replayed on restart.
    """
    deadline = time.monotonic() + timeout_seconds
    initial_progress_timestamp = _get_last_progress_timestamp(query)
    while (
        query.isActive
        and query.status["isTriggerActive"]
        and time.monotonic() < deadline
    ):
        if _get_last_progress_timestamp(query) != initial_progress_timestamp:
            break
        time.sleep(_POLL_SECONDS)
    query.stop()


def _build_stream_conf(
    lake: Lake, output_mode: str, report_state_size: bool
) -> dict[str, str]:
    """Build the default config for a streaming query, omitting keys already set on the session."""
    settings = {
        **_ROCKSDB_STATE_STORE_CONF,
        _SHUFFLE_PARTITIONS_KEY: str(get_state_partition_count(lake.spark)),
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": str(
            report_state_size
        ),
        # In update mode a no-data batch would only evict state, which the next batch with data does anyway.
        "spark.sql.streaming.noDataMicroBatches.enabled": str(output_mode == "append"),
    }
    if HadoopPath(lake.spark, lake.root).is_on_local_disk():
        settings |= _CHECKPOINT_FILE_MANAGER_CONF
    return {
        name: value
        for name, value in settings.items()
        if lake.spark.conf.get(name, None) is None
    }


def _get_last_progress_timestamp(query: StreamingQuery) -> str | None:
    progress = query.lastProgress
    return progress.timestamp if progress else None


def _log_late_rows(progress_reports: Sequence[StreamingQueryProgress]) -> None:
    for report in progress_reports:
        if dropped_count := sum(
            operator.numRowsDroppedByWatermark for operator in report.stateOperators
        ):
            log.warning(
                "%s dropped %d late updates in batch %d",
                report.name,
                dropped_count,
                report.batchId,
            )

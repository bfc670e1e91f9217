"""Change log tables that a stream updates incrementally, writing only the changed keys in each micro-batch."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buzzgauge.sources.files import HadoopPath, read_parquet_or_empty
from buzzgauge.sources.lake import Lake, Table

COMPACTION_INTERVAL = 100

# Streaming batch IDs start at 0.
_BEFORE_FIRST_BATCH = -1


class ChangeLog:
    """A merge-on-read table made up of the latest snapshot and subsequent batches, each in its own directory.

    `combine` must reduce its input to one row per key, regardless of row order or grouping. Each snapshot is written
    to a new directory and committed with a marker file, so a failure causes no data loss. Superseded directories are
    no longer read and may be expired.
    """

    def __init__(
        self,
        lake: Lake,
        table: Table,
        combine: Callable[[DataFrame], DataFrame],
        compact_every: int = COMPACTION_INTERVAL,
    ):
        self._lake = lake
        self._table = table
        self._combine = combine
        self._compact_every = compact_every
        self._snapshots = f"{lake.path(table)}_snapshots"

    def add(self, changes_df: DataFrame, batch_id: int) -> None:
        """Write a batch's changes, compacting the log periodically. Replaying a batch overwrites its earlier output."""
        if batch_id > 0 and batch_id % self._compact_every == 0:
            self._write_snapshot(
                self.rows().filter(F.col("batch_id") < batch_id), batch_id - 1
            )
        self._lake.write_batch(self._table, self._combine(changes_df), batch_id)

    def load(self, rows: DataFrame) -> None:
        """Merge external rows into a new snapshot. The stream must be stopped."""
        _, last_batch_id = self._newest()
        snapshot_df = (
            self.rows().filter(F.col("batch_id") <= last_batch_id).drop("batch_id")
        )
        self._write_snapshot(snapshot_df.unionByName(rows), last_batch_id)

    def rows(self) -> DataFrame:
        """Return the latest snapshot and subsequent batches, unmerged. A row's `batch_id` is the last batch it covers."""
        version, last_batch_id = self._newest()
        spark, table = self._lake.spark, self._table
        snapshot_df = read_parquet_or_empty(
            spark, self._snapshot(version, last_batch_id), table.columns
        )
        partitions = HadoopPath(spark, self._lake.path(table)).folder_values(
            "batch_id=*"
        )
        batch_ids = [int(partition["batch_id"]) for partition in partitions]
        return snapshot_df.union(
            self._lake.read(
                table, [batch_id for batch_id in batch_ids if batch_id > last_batch_id]
            )
        )

    def current(self) -> DataFrame:
        """Return the current state, merged to one row per key."""
        return self._combine(self.rows())

    def _newest(self) -> tuple[int, int]:
        committed = HadoopPath(self._lake.spark, self._snapshots).folder_values(
            "version=*/through=*/_complete"
        )
        return max(
            (
                (int(snapshot["version"]), int(snapshot["through"]))
                for snapshot in committed
            ),
            default=(0, _BEFORE_FIRST_BATCH),
        )

    def _snapshot(self, version: int, last_batch_id: int) -> str:
        return f"{self._snapshots}/version={version}/through={last_batch_id}"

    def _write_snapshot(self, rows: DataFrame, last_batch_id: int) -> None:
        snapshot_path = self._snapshot(self._newest()[0] + 1, last_batch_id)
        combined_df = self._combine(rows).withColumn("batch_id", F.lit(last_batch_id))
        self._table.conformed(combined_df).write.mode("overwrite").parquet(
            snapshot_path
        )
        HadoopPath(self._lake.spark, f"{snapshot_path}/_complete").touch()

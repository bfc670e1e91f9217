"""The data lake: a root directory containing the jobs' Parquet tables and streaming checkpoints."""

import datetime as dt
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from buzzgauge.session import checkpoint_dataframe, new_scratch_dir, session_settings
from buzzgauge.sources.files import (
    HadoopPath,
    parse_partition_values,
    parse_columns,
    read_parquet_or_empty,
)

# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

MAX_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# Each open file has its own buffers, so after this many partitions a task falls back to sorting its remaining rows.
DEFAULT_MAX_OPEN_FILES = 16


@dataclass(frozen=True)
class Table:
    """A table definition: its directory name, DDL schema (`columns`) and partition columns (`folders`).

    A `journaled` table has a single partition column and can be updated in place with `Lake.revise`.
    A `bulky` table uses concurrent output writers to skip Spark's sort by partition columns.
    """

    name: str
    columns: str
    folders: tuple[str, ...]
    journaled: bool = False
    bulky: bool = False

    def conformed(self, rows: DataFrame) -> DataFrame:
        """Select and cast the columns of `rows` to match the table schema."""
        fields = parse_columns(self.columns)
        return rows.selectExpr(
            [
                f"CAST(`{field.name}` AS {field.dataType.simpleString()})"
                for field in fields
            ]
        )


class Lake:
    """Reads and writes `Table`s under `root`, which defaults to a new directory in `spark.checkpoint.dir`.

    Streaming output is partitioned by batch ID, so a stream's checkpoint and its tables
    must be moved, retained or expired together.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or new_scratch_dir(spark)).rstrip("/")

    def path(self, table: Table) -> str:
        """Return the table's directory."""
        return f"{self.root}/{table.name}"

    def checkpoint_path(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream's offsets and state."""
        return f"{self.root}/checkpoints/{stream_name}"

    def has_checkpoint(self, stream_name: str) -> bool:
        """Return whether the stream has a checkpoint, meaning it has been started before."""
        return HadoopPath(self.spark, self.checkpoint_path(stream_name)).exists()

    def exists(self, table: Table) -> bool:
        """Return whether the table's directory exists, even if no write has completed."""
        return HadoopPath(self.spark, self.path(table)).exists()

    def read(
        self, table: Table, partition_values: Iterable[dt.date | None] | None = None
    ) -> DataFrame:
        """Read the table's current rows, or return an empty DataFrame if it was never written.

        `partition_values` prunes top-level partitions by path. A filter would return the same rows, but only after
        listing every file in the table, which gets slower the longer a stream has been running.
        """
        partition_glob = (
            None
            if partition_values is None
            else _build_partition_glob(table.folders[0], partition_values)
        )
        existing_df = read_parquet_or_empty(
            self.spark, self.path(table), table.columns, partition_glob
        )
        if not self._has_open_revision(table):
            return existing_df
        [date_col] = table.folders
        revised_dates = [
            partition[date_col]
            for partition in HadoopPath(self.spark, self._journal(table)).folder_values(
                f"{date_col}=*"
            )
        ]
        journal_df = read_parquet_or_empty(
            self.spark, self._journal(table), table.columns, partition_glob
        )
        return existing_df.filter(
            ~F.col(date_col).cast("string").isin(revised_dates)
        ).union(journal_df)

    def version(self, table: Table) -> int | None:
        """Return a version that changes with each completed write to a journaled table, without listing its files."""
        return HadoopPath(self.spark, f"{self.path(table)}/_version").modified_at()

    def days(self, table: Table) -> list[dt.date]:
        """Return the table's partition dates in ascending order."""
        date_col = table.folders[0]
        partitions = HadoopPath(self.spark, self.path(table)).folder_values(
            f"{date_col}=[0-9]*"
        )
        return sorted(
            dt.date.fromisoformat(partition[date_col]) for partition in partitions
        )

    def days_written(self, table: Table, batch_ids: Iterable[int]) -> list[dt.date]:
        """Return the partition dates written by the given micro-batches, using only directory names."""
        date_col = table.folders[0]
        pattern = f"{date_col}=[0-9]*/{_build_partition_glob('batch_id', batch_ids)}"
        partitions = HadoopPath(self.spark, self.path(table)).folder_values(pattern)
        return sorted(
            {dt.date.fromisoformat(partition[date_col]) for partition in partitions}
        )

    def has_later_batches(self, table: Table) -> bool:
        """Return whether any batch after the first wrote to the table, in which case rows may have multiple versions."""
        return HadoopPath(self.spark, self.path(table)).holds(
            f"{table.folders[0]}=*/batch_id=[1-9]*"
        )

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append `rows` to the table."""
        self.settle(table)
        with _configure_concurrent_writers(table, rows):
            _create_partitioned_writer(
                table, rows.hint("rebalance", *table.folders)
            ).mode("append").parquet(self.path(table))
        self._mark_version(table)

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        rebalance: bool = True,
        owned: Mapping[str, Iterable[object]] | None = None,
    ) -> None:
        """Write `rows` with dynamic partition overwrite, leaving other partitions unchanged.

        `owned` selects partitions by value, such as the dates of a load. Any of these that receive no rows are truncated.

        Rebalancing evens out file sizes: a small partition is written by one task and a skewed one
        by many. Disable it to avoid the shuffle when the rows are already grouped by partition.
        """
        self.settle(table)
        existing_files = self._a_file_of_each(table, owned) if owned else []
        self._overwrite(
            table, rows.hint("rebalance", *table.folders) if rebalance else rows
        )
        for file in existing_files:
            if HadoopPath(self.spark, file).exists():
                self.read(table, []).drop(*table.folders).write.mode(
                    "overwrite"
                ).parquet(file.rpartition("/")[0])
        self._mark_version(table)

    def write_batch(self, table: Table, rows: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to its own `batch_id` partitions so that replays are idempotent."""
        self.replace(
            table, rows.withColumn("batch_id", F.lit(batch_id)), rebalance=False
        )

    def revise(
        self,
        table: Table,
        dates: Sequence[dt.date],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Atomically rewrite the `dates` partitions of a journaled table by applying `transform` to their rows.

        Overwriting a partition first deletes the only copy of its rows, so the new rows are written to a journal and
        committed with a marker file. Until the journal is applied, readers use it for those partitions, and the next
        writer completes the overwrite. A failure at any point leaves either all of the old rows or all of the new ones.
        """
        self.settle(table)
        revised_df = transform(self.read(table, dates)).hint(
            "rebalance", *table.folders
        )
        _create_partitioned_writer(table, revised_df).mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).parquet(self._journal(table))
        HadoopPath(self.spark, f"{self._journal(table)}/_written").touch()
        self.settle(table)

    def settle(self, table: Table) -> None:
        """Apply any pending revision from the journal. Call this before reading rows that will be written back."""
        if self._has_open_revision(table):
            self._overwrite(
                table,
                read_parquet_or_empty(self.spark, self._journal(table), table.columns),
            )
            self._mark_version(table)
            HadoopPath(self.spark, f"{self._journal(table)}/_written").rename(
                "_applied"
            )

    def upsert(
        self, table: Table, rows: DataFrame, key_cols: Sequence[str]
    ) -> DataFrame:
        """Upsert `rows` into a journaled table, matching on `key_cols`.

        Only the date partitions in `rows` are read and rewritten. Keys and dates must not be null. Returns `rows`
        as checkpointed before the write, since they may have been derived from the table itself.
        """
        rows = checkpoint_dataframe(rows)

        def merge_updates(existing_df: DataFrame) -> DataFrame:
            return existing_df.join(rows, list(key_cols), "left_anti").unionByName(
                rows.select(existing_df.columns)
            )

        if self.exists(table):
            self.revise(
                table, get_distinct_dates(rows, table.folders[0]), merge_updates
            )
        else:
            self.replace(table, rows)
        return rows

    def _journal(self, table: Table) -> str:
        return f"{self.root}/journals/{table.name}"

    def _has_open_revision(self, table: Table) -> bool:
        return (
            table.journaled
            and HadoopPath(self.spark, f"{self._journal(table)}/_written").exists()
        )

    def _mark_version(self, table: Table) -> None:
        if table.journaled:
            HadoopPath(self.spark, f"{self.path(table)}/_version").touch()

    def _overwrite(self, table: Table, rows: DataFrame) -> None:
        with _configure_concurrent_writers(table, rows):
            _create_partitioned_writer(table, rows).mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            ).parquet(self.path(table))

    def _a_file_of_each(
        self, table: Table, owned: Mapping[str, Iterable[object]]
    ) -> list[str]:
        """Return one file per `owned` partition. Names are unique per write, so a surviving file marks a stale partition."""
        partition_filters = {
            column: set(map(_format_partition_value, values))
            for column, values in owned.items()
        }
        partition_dirs = HadoopPath(self.spark, self.path(table)).matches(
            "/".join(f"{name}=*" for name in table.folders)
        )
        paths = [
            f"{self.path(table)}/{partition_dir}"
            for partition_dir in partition_dirs
            if all(
                parse_partition_values(partition_dir)[column] in values
                for column, values in partition_filters.items()
            )
        ]
        return [
            f"{path}/{file}"
            for path in paths
            for file in HadoopPath(self.spark, path).matches("part-*")[:1]
        ]


def get_distinct_dates(rows: DataFrame, column: str) -> list[dt.date]:
    """Return the sorted, distinct non-null dates in `column`. Dates have low cardinality, so collecting them is safe."""
    return sorted(
        date for (date,) in rows.select(column).distinct().collect() if date is not None
    )


def _build_partition_glob(column: str, values: Iterable[object]) -> str:
    """Build a partition glob such as `date={2024-01-01,2024-01-02}`."""
    return f"{column}={{{','.join(map(_format_partition_value, values))}}}"


def _format_partition_value(value: object) -> str:
    return _NULL_PARTITION if value in (None, "") else str(value)


def _configure_concurrent_writers(
    table: Table, rows: DataFrame
) -> AbstractContextManager[None]:
    """Enable concurrent output writers for a `bulky` table, respecting any limit already set on the session."""
    if not table.bulky:
        return nullcontext()
    # A micro-batch runs in its own session, separate from the lake's.
    spark = rows.sparkSession
    return session_settings(
        spark,
        {
            MAX_OPEN_FILES_SETTING: spark.conf.get(
                MAX_OPEN_FILES_SETTING, str(DEFAULT_MAX_OPEN_FILES)
            )
        },
    )


def _create_partitioned_writer(table: Table, rows: DataFrame) -> DataFrameWriter:
    return table.conformed(rows).write.partitionBy(*table.folders)

"""Spark session setup and helpers for storing intermediate results in the shared checkpoint directory."""

import math
import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from buzzgauge.sources.files import HadoopPath

CHECKPOINT_DIR = "spark.checkpoint.dir"
ROWS_PER_TASK_SETTING = "spark.buzzgauge.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 1_000_000
# A Parquet dictionary index over tens of thousands of keys needs this much, so high-cardinality rows take more.
_MIN_STORED_ROW_BYTES = 2

# These settings reduce the cost of long or large runs and do not affect results.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
_WRITE_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def build_session(
    app_name: str = "buzzgauge", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `settings` take precedence, and the cluster config overrides `SQL_DEFAULTS`."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    spark_conf = spark.sparkContext.getConf()
    for name, value in SQL_DEFAULTS.items():
        if not spark_conf.contains(name) and name not in (settings or {}):
            spark.conf.set(name, value)
    return spark


def get_settings_by_prefix(spark: SparkSession, prefix: str) -> dict[str, str]:
    """Return the session settings that start with `prefix`, with the prefix stripped from their keys."""
    return {
        name.removeprefix(prefix): value
        for name, value in spark.conf.getAll.items()
        if name.startswith(prefix)
    }


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def num_partitions_for(spark: SparkSession, rows: float) -> int:
    """Enough tasks to keep every core busy, and to give each at most `spark.buzzgauge.rowsPerTask` narrow `rows`.

    Spark merges small partitions but splits none that is sorted or grouped, so with a fixed number of them
    a task's memory grows with the input until it spills.
    """
    rows_per_task = int(
        spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / rows_per_task))


def estimate_row_count(df: DataFrame) -> float:
    """Estimate the row count of a Parquet table, or a union of Parquet tables, for `num_partitions_for`.

    The estimate errs high. It uses the file sizes that Spark has already listed, so no data is scanned.
    """
    return (
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        / _MIN_STORED_ROW_BYTES
    )


def prefer_hash_joins(spark: SparkSession, rows: float) -> AbstractContextManager[None]:
    """Prefer shuffled hash joins over sort-merge joins in a `with` block, for a build side of `rows` narrow rows.

    Hash tables can't spill, so the partition count scales with `rows`. Unlike a hint, this still allows broadcast joins.
    """
    partition_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    settings = {
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": partition_size,
        "spark.sql.shuffle.partitions": str(
            max(get_shuffle_partitions(spark), num_partitions_for(spark, rows))
        ),
    }
    return session_settings(spark, settings)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it if needed. Only local sessions fall back to a temporary directory."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="buzzgauge-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/buzzgauge-{uuid.uuid4().hex}"


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage so that the result survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Materialize `rows` as Parquet, which is much smaller and faster to reread than `checkpoint_dataframe` output.

    Upstream shuffle files are cleaned up immediately, but the table is only deleted on application exit. Use this
    for large batch steps, not in loops or streams. `options` are passed to the Parquet writer.
    """
    return _materialize_to(new_scratch_dir(rows.sparkSession), rows, options or {})


@contextmanager
def written_meanwhile(
    rows: DataFrame, options: Mapping[str, str] | None = None
) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the table when the `with` block completes. It must not be read afterwards."""
    scratch_dir = new_scratch_dir(rows.sparkSession)
    yield _materialize_to(scratch_dir, rows, options or {})
    HadoopPath(rows.sparkSession, scratch_dir).remove_scratch()


def _materialize_to(
    path: str, rows: DataFrame, options: Mapping[str, str]
) -> DataFrame:
    spark = rows.sparkSession
    with session_settings(spark, _WRITE_SETTINGS):
        rows.write.options(compression="zstd", **options).parquet(path)
    HadoopPath(spark, path).remove_scratch(at_exit=True)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse across actions in a `with` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override SQL settings within a `with` block. Settings that already match are neither set nor restored."""
    original_settings = {
        name: old_value
        for name, value in settings.items()
        if (old_value := spark.conf.get(name, None)) != value
    }
    for name in original_settings:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)

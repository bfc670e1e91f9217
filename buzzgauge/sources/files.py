"""Path and Parquet utilities for any Hadoop-compatible file system."""

from functools import cache
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Shuffle cost is negligible up to this many bytes per core.
_SMALL_BYTES_PER_CORE = 16 * 1024 * 1024


class HadoopPath:
    """A file or directory accessed through the Hadoop FileSystem API, which PySpark does not expose."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def is_on_local_disk(self) -> bool:
        """Return whether the path is on the local file system."""
        return self._files.getUri().getScheme() == "file"

    def remove_scratch(self, at_exit: bool = False) -> None:
        """Delete a scratch directory created by this application, either immediately or on exit."""
        if at_exit:
            self._files.deleteOnExit(self._path)
        else:
            self._files.delete(self._path, True)

    def holds(self, pattern: str) -> bool:
        """Return whether any entry in the directory matches the glob `pattern`."""
        return self.count(pattern) > 0

    def touch(self) -> None:
        """Write an empty marker file."""
        self._files.create(self._path, True).close()

    def rename(self, name: str) -> None:
        """Rename a marker file within its directory."""
        if not self._files.rename(
            self._path, self._path.getParent().suffix(f"/{name}")
        ):
            raise OSError(f"Could not rename {self._path} to {name}.")

    def modified_at(self) -> int | None:
        """Return the modification time in epoch milliseconds, or None if the file does not exist."""
        return (
            self._files.getFileStatus(self._path).getModificationTime()
            if self.exists()
            else None
        )

    def count(self, pattern: str) -> int:
        """Count the directory entries that match the glob `pattern`."""
        return len(self._files.globStatus(self._path.suffix(f"/{pattern}")) or [])

    def matches(self, pattern: str) -> list[str]:
        """Return the relative paths that match the glob `pattern`."""
        statuses = self._files.globStatus(self._path.suffix(f"/{pattern}")) or []
        depth = pattern.count("/") + 1
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        ]

    def folder_values(self, pattern: str) -> list[dict[str, str]]:
        """Return the partition values of each path that matches a glob such as `date=*/batch_id=*`."""
        return [parse_partition_values(path) for path in self.matches(pattern)]

    def leaves_cores_idle(self) -> bool:
        """Return whether the files are too few and too small for a scan to use every core."""
        if not self.exists():
            return True
        summary = self._files.getContentSummary(self._path)
        num_cores = self._spark.sparkContext.defaultParallelism
        return (
            summary.getFileCount() < num_cores
            and summary.getLength() < num_cores * _SMALL_BYTES_PER_CORE
        )


def parse_partition_values(path: str) -> dict[str, str]:
    """Parse the partition values from a Hive-style path such as `date=2024-01-01/batch_id=7`."""
    return {
        name: unquote(value)
        for name, _, value in (part.partition("=") for part in path.split("/"))
        if value
    }


@cache
def parse_columns(columns: str) -> StructType:
    """Parse the DDL string `columns` into a schema."""
    return StructType.fromDDL(columns)


def read_parquet_or_empty(
    spark: SparkSession, path: str, columns: str, partition_glob: str | None = None
) -> DataFrame:
    """Read a Parquet directory with `columns` (DDL) in declared order, or return an empty DataFrame if it is missing.

    If `partition_glob` is given, only matching partitions are read, and files in other partitions are not listed.
    """
    location = HadoopPath(spark, path)
    if not (location.holds(partition_glob) if partition_glob else location.exists()):
        null_exprs = [
            f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in parse_columns(columns)
        ]
        return spark.range(0).selectExpr(null_exprs).limit(0)
    reader = spark.read.schema(columns)
    df = (
        reader.option("basePath", path).parquet(f"{path}/{partition_glob}")
        if partition_glob
        else reader.parquet(path)
    )
    return df.selectExpr([f"`{name}`" for name in parse_columns(columns).names])

"""JDBC access to relational databases, for exporting tables to tools that don't read the lake."""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from buzzgauge.session import (
    checkpoint_dataframe,
    is_local_mode,
    get_settings_by_prefix,
)

SETTINGS_PREFIX = "spark.buzzgauge.jdbc."
ROW_KEY = "row_key"


@dataclass(frozen=True)
class Database:
    """A JDBC database. The URL and connection options, such as `user` and `password`, are excluded from `repr`."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def configured(cls, spark: SparkSession) -> "Database | None":
        """Build a `Database` from the `spark.buzzgauge.jdbc.*` settings, or return None if no URL is set."""
        options = get_settings_by_prefix(spark, SETTINGS_PREFIX)
        if "url" not in options:
            return None
        return cls(
            options.pop("url"),
            options,
            int(options.pop("connections", cls.connections)),
        )

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Create an in-memory Derby database. Requires local mode, since only the driver process can access it."""
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Executors can't reach an embedded database; set {SETTINGS_PREFIX}url."
            )
        # Derby would otherwise leave a log file in the working directory.
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")

    def append(self, df: DataFrame, table: str) -> None:
        """Append `df` to `table` with a surrogate `row_key` column, creating the table if needed.

        A task that loses its executor after committing is retried and inserts its rows again. The key distinguishes
        these duplicates from legitimately identical rows, and its uniform distribution balances partitioned reads.
        """
        row_key = F.xxhash64(F.lit(uuid.uuid4().hex), F.monotonically_increasing_id())
        keyed_df = checkpoint_dataframe(
            df.repartition(self.connections).withColumn(ROW_KEY, row_key)
        )
        keyed_df.write.format("jdbc").options(
            url=self.url, dbtable=table, **self.options
        ).mode("append").save()

    def mirror(self, source_df: DataFrame, table: str, predicate: Column) -> None:
        """Sync the rows of `table` that match `predicate` with `source_df`, whose rows must be distinct.

        Only the differences are written to a staging table, then applied in one transaction, so the update is atomic.
        """
        spark = source_df.sparkSession
        staging_table = f"{table}_{uuid.uuid4().hex[:12]}"
        self.append(source_df.limit(0), table)
        target_df = checkpoint_dataframe(self._keyed(spark, table).filter(predicate))
        join_condition = [
            target_df[name].eqNullSafe(source_df[name]) for name in source_df.columns
        ]
        deletes_df = target_df.join(
            source_df, join_condition, "left_anti"
        ).withColumnRenamed(ROW_KEY, "leaving")
        changes_df = checkpoint_dataframe(
            source_df.join(target_df, join_condition, "left_anti").unionByName(
                deletes_df, allowMissingColumns=True
            )
        )
        if changes_df.isEmpty():
            return
        quote = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        ).quoteIdentifier
        columns = ", ".join(map(quote, [*source_df.columns, ROW_KEY]))
        delete_sql = f"DELETE FROM {table} WHERE {quote(ROW_KEY)} IN (SELECT {quote('leaving')} FROM {staging_table})"
        insert_sql = f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging_table} WHERE {quote('leaving')} IS NULL"
        self.append(changes_df, staging_table)
        try:
            if self._keyed(spark, staging_table).count() != changes_df.count():
                raise RuntimeError(
                    f"A task staged its rows twice, so {table} was left as it was. Send them again."
                )
            self._execute(spark, [delete_sql, insert_sql])
        finally:
            self._execute(spark, [f"DROP TABLE {staging_table}"])

    def scan(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a table written by `append` in parallel by `row_key` range, dropping duplicates from task retries."""
        return self._keyed(spark, table).distinct().drop(ROW_KEY)

    def scan_by(self, spark: SparkSession, table: str, column: str) -> DataFrame:
        """Read any table, range-partitioned by a numeric, date or timestamp column. Nulls go to the first partition.

        Tables written by `append` are read by `row_key` instead, to drop duplicates from task retries.
        """
        df = self._reader(spark, table).load()
        if ROW_KEY in df.columns:
            return self.scan(spark, table)
        [(lower_bound, upper_bound)] = df.agg(
            F.min(column).cast("string"), F.max(column).cast("string")
        ).collect()
        return (
            df
            if lower_bound is None
            else self._in_ranges(spark, table, column, lower_bound, upper_bound)
        )

    def _keyed(self, spark: SparkSession, table: str) -> DataFrame:
        return self._in_ranges(spark, table, ROW_KEY, -(2**63), 2**63 - 1)

    def _execute(self, spark: SparkSession, statements: Sequence[str]) -> None:
        """Execute statements in a single transaction, which Spark's JDBC data source does not support."""
        properties = spark._jvm.java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        connection.setAutoCommit(False)
        try:
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()
        finally:
            connection.rollback()
            connection.close()

    def _reader(self, spark: SparkSession, table: str) -> DataFrameReader:
        reader = spark.read.format("jdbc").option("fetchsize", 10_000)
        return reader.options(url=self.url, dbtable=table, **self.options)

    def _in_ranges(
        self,
        spark: SparkSession,
        table: str,
        column: str,
        lower_bound: object,
        upper_bound: object,
    ) -> DataFrame:
        partition_options = {
            "partitionColumn": column,
            "lowerBound": lower_bound,
            "upperBound": upper_bound,
            "numPartitions": self.connections,
        }
        return self._reader(spark, table).options(**partition_options).load()

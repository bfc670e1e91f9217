"""General-purpose DataFrame operations that are robust to key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buzzgauge.functions.times import QUARTER_HOUR
from buzzgauge.session import checkpoint_dataframe


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, this is pushed down to the Parquet scan."""
    for col_name in columns:
        df = df.filter(F.col(col_name).isNotNull())
    return df


def get_top_k_per_group(
    df: DataFrame, k: int, group_cols: Sequence[str], order_cols: Sequence[Column | str]
) -> DataFrame:
    """Return the top `k` rows of each group, with a 1-based row number in `position`.

    Spark applies the limit in every task before the shuffle, so no task receives a whole group.
    """
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
    return df.withColumn("position", position).filter(F.col("position") <= k)


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str] = ("batch_id",)
) -> DataFrame:
    """Deduplicate by `key_cols`, keeping the row that sorts last by `order_cols`."""
    value_cols = [col_name for col_name in df.columns if col_name not in key_cols]
    latest_df = df.groupBy(*key_cols).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_cols)).alias("latest")
    )
    return latest_df.select(*key_cols, "latest.*").select(df.columns)


def consecutive_run_id(*key_cols: str) -> Column:
    """Return an ID for each run of consecutive 15-minute windows. Expects one row per key and `window_start`."""
    row_number = F.row_number().over(
        Window.partitionBy(*key_cols).orderBy("window_start")
    )
    return F.floor(F.unix_seconds("window_start") / QUARTER_HOUR) - row_number


def cross_join_periods(df: DataFrame, periods: DataFrame) -> DataFrame:
    """Cross join `df` with the distinct values of single-column `periods`, so empty periods are reported too.

    The values are collected into one array, so they must be days or windows to keep their number bounded.
    """
    [period_col] = periods.columns
    period_values = periods.agg(F.collect_set(period_col)).scalar()
    return df.withColumn(period_col, period_values).withColumn(
        period_col, F.explode(period_col)
    )


def with_running_max(
    df: DataFrame, value_col: str, order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add `output_col`, the maximum `value_col` over all preceding rows in the total order given by `order_cols`.

    The data is range-partitioned into similarly sized partitions. Each computes its own running
    maximum and combines it with the maximum of earlier partitions, which needs only one row per partition.
    """
    # The first checkpoint avoids recomputing the input for range sampling; the second pins the partition boundaries.
    partitioned_df = checkpoint_dataframe(
        checkpoint_dataframe(df)
        .repartitionByRange(*order_cols)
        .withColumn("range", F.spark_partition_id())
    )
    preceding_window = Window.rowsBetween(Window.unboundedPreceding, -1)
    prior_max_df = (
        partitioned_df.groupBy("range")
        .agg(F.max(value_col).alias(value_col))
        .select(
            "range",
            F.max(value_col).over(preceding_window.orderBy("range")).alias("carried"),
        )
    )
    local_running_max = F.max(value_col).over(
        preceding_window.partitionBy("range").orderBy(*order_cols)
    )
    return (
        partitioned_df.join(F.broadcast(prior_max_df), "range")
        .withColumn(output_col, F.greatest(local_running_max, F.col("carried")))
        .drop("range", "carried")
    )

"""Readers for the corpus tables, stored as `NAME.parquet` in a data directory, and their fixed evaluation split."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the `documents`, `labels`, `benchmark` or `conversations` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def has_held_out_label() -> Column:
    """Return whether a document is in the 20% holdout set, whose labels are reserved for classifier evaluation."""
    return in_fold(0, 5)


def training_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Return `doc_id` and `label_col` (aliased to `label`) from the labels table, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~has_held_out_label())
    return labels.select("doc_id", F.col(label_col).alias("label"))

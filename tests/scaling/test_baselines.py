"""Tests for how baseline operators partition the stored word counts."""

import re

from pyspark.sql import functions as F

from buzzgauge.operators.baselines import (
    baseline_changes,
    get_trailing_counts,
    rolling_baselines,
)
from buzzgauge.session import session_settings
from tests.building import day
from tests.comparing import get_physical_plan


def test_partition_count_scales_with_rows_and_load_dates(spark, data):
    num_words = spark.sparkContext.defaultParallelism + 11
    counts_df = data.series(**{f"w{n}": [1, 2, 3] for n in range(num_words)})
    with session_settings(spark, {"spark.buzzgauge.rowsPerTask": "3"}):
        changes_df = baseline_changes(
            counts_df.withColumn("ingest_date", F.col("date")), [day(1), day(2)]
        )
        result_dfs = [
            rolling_baselines(counts_df),
            get_trailing_counts(counts_df),
            changes_df,
        ]

    partition_counts = [
        re.findall(r"hashpartitioning\(words#\d+, (\d+)\)", get_physical_plan(df))
        for df in result_dfs
    ]
    assert partition_counts == [
        [str(num_words)],
        [str(num_words)],
        [str(2 * num_words)],
    ]

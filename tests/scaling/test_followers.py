"""Tests for how mentions are partitioned when finding secondary outliers."""

import re

from buzzgauge.operators.baselines import select_baselines
from buzzgauge.operators.explanations import find_secondary_outliers
from buzzgauge.operators.outliers import find_outliers
from buzzgauge.session import session_settings
from tests.building import day, post
from tests.comparing import get_physical_plan, rows


def test_partition_count_scales_with_mentions(spark, data, no_broadcasts):
    num_partitions = spark.sparkContext.defaultParallelism + 11
    archive_df = data.archive(
        *[post(str(n // 2), "a b") for n in range(num_partitions)]
    )
    baselines_df = select_baselines(
        data.table("word_stats", [(day(0), "a", 1.0, 0.0), (day(0), "b", 2.0, 0.0)])
    )
    with session_settings(spark, {"spark.buzzgauge.rowsPerTask": "2"}):
        result_df = find_secondary_outliers(
            archive_df, find_outliers(archive_df, baselines_df)
        )

    assert set(
        re.findall(
            r"hashpartitioning\(.*(?:id|salt)#\d+, (\d+)\)",
            get_physical_plan(result_df),
        )
    ) == {str(num_partitions)}
    assert rows(result_df, "words", "follows", "shared_mentions") == [
        ("b", "a", num_partitions)
    ]

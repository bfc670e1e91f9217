"""Tests that approximate aggregations stay within their documented error bounds."""

import math

import pytest
from pyspark.sql import functions as F

from buzzgauge.operators.sketches import estimate_word_reach
from buzzgauge.plans import estimates
from buzzgauge.sources.inputs import read_input
from tests.building import post
from tests.comparing import rows, run_sql


@pytest.fixture(scope="module")
def crowded_dir(spark, odd_dir, tmp_path_factory) -> str:
    """Scale up the sample with new authors, words and counts to force the sketches into estimation mode."""
    salt = F.pmod(F.xxhash64("copy", "value.itemInfos.id"), F.lit(10**6))
    salted_value = (
        F.col("value")
        .withField("authorInfos.userId", salt.cast("string"))
        .withField(
            "itemInfos.text",
            F.concat_ws(" ", F.lit("crowd"), "value.itemInfos.text", salt),
        )
        .withField("itemInfos.diggCount", salt)
        .withField("musicInfos.musicId", F.lit("hit"))
    )
    archive = read_input(spark, odd_dir, "post_archive").repartition(8)
    copies = archive.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(24)))
    ).select("ingest_date", salted_value)
    output_dir = tmp_path_factory.mktemp("crowded")
    archive.union(copies).write.parquet(str(output_dir / "post_archive.parquet"))
    return str(output_dir)


def assert_close_counts(estimated, exact) -> None:
    actual, expected = rows(estimated), rows(exact)
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    errors = [
        (abs(row[-1] - exact_row[-1]), exact_row[-1])
        for row, exact_row in zip(actual, expected)
    ]
    assert any(error for error, _ in errors)
    assert all(error <= max(0.05 * exact_count, 2) for error, exact_count in errors)


def test_word_reach(spark, crowded_dir):
    exact = run_sql(estimates.EXACT_WORD_REACH_SQL, crowded_dir)
    assert_close_counts(estimates.approx_word_reach(spark, crowded_dir), exact)


def test_weekly_challenge_reach(spark, crowded_dir):
    exact = run_sql(estimates.EXACT_WEEKLY_CHALLENGE_REACH_SQL, crowded_dir)
    assert_close_counts(
        estimates.approx_weekly_challenge_reach(spark, crowded_dir), exact
    )


def test_frequent_words(spark, crowded_dir):
    exact = {
        row[:2]: row[2:]
        for row in rows(run_sql(estimates.EXACT_WORD_SHARES_SQL, crowded_dir))
    }
    estimated = {
        row[:2]: row[2:]
        for row in rows(estimates.approx_frequent_words(spark, crowded_dir))
    }

    assert estimated.keys() >= {
        key for key, (count, total) in exact.items() if count >= 0.005 * total
    }
    for key, (estimate, day_mentions) in estimated.items():
        count, total = exact[key]
        assert day_mentions == total
        assert abs(estimate - count) <= 0.0025 * total <= count


def test_engagement_quantiles(spark, crowded_dir):
    exact = dict(rows(run_sql(estimates.SORTED_ENGAGEMENTS_SQL, crowded_dir)))
    estimated = rows(estimates.approx_engagement_quantiles(spark, crowded_dir))

    assert [row[:2] for row in estimated] == [
        (music_id, len(values)) for music_id, values in exact.items()
    ]
    for music_id, size, *quantiles in estimated:
        for rank, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            lower_bound = max(math.floor((rank - 0.005) * size), 1)
            upper_bound = math.ceil((rank + 0.005) * size)
            assert value in exact[music_id][lower_bound - 1 : upper_bound]


def test_reach_is_unaffected_by_duplicates_and_partitioning(data):
    archive = data.archive(*[post(text="a", user=str(n)) for n in range(20_000)])
    results = [
        rows(estimate_word_reach(posts), "approx_authors")
        for posts in (archive, archive.union(archive), archive.repartition(7))
    ]
    assert (
        results[0] == results[1] == results[2] == [(pytest.approx(20_000, rel=0.02),)]
    )

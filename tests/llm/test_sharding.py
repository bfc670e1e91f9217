"""Tests for minimax sharding against a dynamic programming reference."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from buzzgauge.llm.queries import balanced_shards
from buzzgauge.llm.sharding import assign_shards, write_shards
from tests.comparing import rows
from tests.llm.corpus import documents, make_edge_case_documents


def compute_min_shard_capacity(sizes: list[int], num_shards: int) -> int:
    prefix_sums = min_capacity = np.cumsum([0, *sizes])
    for _ in range(num_shards - 1):
        min_capacity = np.array(
            [
                np.maximum(
                    min_capacity[: end + 1], total - prefix_sums[: end + 1]
                ).min()
                for end, total in enumerate(prefix_sums)
            ]
        )
    return min_capacity[-1]


def validate_and_get_shard_sizes(spark, docs, num_shards: int, **options) -> list[int]:
    """Assign shards, assert the assignment invariants, and return the shard sizes."""
    assignments = rows(
        assign_shards(
            documents(spark, docs), num_shards, carry=[F.col("text")], **options
        )
    )
    assert Counter((doc_id, text) for doc_id, _, text, _, _ in assignments) == Counter(
        docs
    )
    group_sizes = Counter()
    slots_by_shard = defaultdict(list)
    shard_sizes = Counter()
    for _, size, text, shard, slot in assignments:
        assert size == len((text or "").encode()) + 1
        group_sizes[hashlib.sha256((text or "").encode()).digest(), shard] += size
        slots_by_shard[shard].append(slot)
        shard_sizes[shard] += size

    sorted_groups = sorted(group_sizes)
    assert len(dict(sorted_groups)) == len(sorted_groups)
    assert [shard for _, shard in sorted_groups] == sorted(
        shard for _, shard in sorted_groups
    ) and max(shard_sizes) < num_shards
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert max(shard_sizes.values()) == compute_min_shard_capacity(
        [group_sizes[group] for group in sorted_groups], num_shards
    )
    return [shard_sizes[shard] for shard in range(len(shard_sizes))]


@pytest.mark.parametrize("listed_groups", [2, 4096])
def test_minimizes_max_shard_size(spark, listed_groups):
    rng = random.Random(listed_groups)
    texts = [f"{n} " + "é" * int(rng.paretovariate(1.5) * 20) for n in range(900)]
    docs = [*enumerate(rng.choices(texts, k=1500)), *make_edge_case_documents(500)]
    assert (
        len(validate_and_get_shard_sizes(spark, docs, 7, listed_groups=listed_groups))
        == 7
    )


def test_isolates_hot_key_and_balances_other_shards(spark):
    docs = [
        (n, "one text with very many copies" if n % 3 == 0 else f"text {n:025}")
        for n in range(3000)
    ]
    *other_sizes, hot_shard_size = sorted(
        validate_and_get_shard_sizes(spark, docs, 16, listed_groups=50)
    )
    assert (
        hot_shard_size == 31_000
        and len(other_sizes) == 15
        and max(other_sizes) <= 62_000 / 14 + 31
    )


def test_handles_few_groups_single_shard_and_empty_input(spark):
    assert sorted(
        validate_and_get_shard_sizes(
            spark, [(1, "a"), (2, "bb"), (3, None), (4, "")], 16
        )
    ) == [2, 2, 3]
    assert validate_and_get_shard_sizes(spark, [(1, "a"), (2, "bb")], 1) == [5]
    assert rows(assign_shards(documents(spark, []), 4)) == []


def test_sample_is_balanced_across_all_shards(spark, sample_dir):
    shard_sizes = dict(
        rows(balanced_shards(spark, sample_dir).groupBy("shard").sum("size"))
    )
    assert list(shard_sizes) == list(range(16)) and max(
        shard_sizes.values()
    ) <= 1.05 * np.mean(list(shard_sizes.values()))


def test_write_shards_preserves_full_documents(spark, tmp_path):
    docs_df = documents(spark, make_edge_case_documents(50))
    write_shards(docs_df, str(tmp_path / "shards"), 3)
    assert rows(
        spark.read.parquet(str(tmp_path / "shards")).select("document.*")
    ) == rows(docs_df)
    assert len(list(tmp_path.glob("shards/shard=*"))) == 3

"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

import math
import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from buzzgauge.llm.minhash import MinHash, filter_candidate_pairs
from buzzgauge.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from buzzgauge.llm.queries import NEAR_DUPLICATES_SQL, near_duplicates
from tests.comparing import assert_results_equal, rows, run_sql
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    read_stored_rows,
    split_words,
)


def find_near_duplicates_brute_force(docs) -> list[tuple]:
    shingles = {}
    for doc_id, text in docs:
        words = split_words(text)
        shingles[doc_id] = {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
    component_ids = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        min_size, max_size = sorted([len(shingles[a]), len(shingles[b])])
        if (
            component_ids[a] != component_ids[b]
            and 4 * min_size >= 3 * max_size > 0
            and 7 * len(shingles[a] & shingles[b]) >= 3 * (min_size + max_size)
        ):
            old_id, new_id = max(component_ids[a], component_ids[b]), min(
                component_ids[a], component_ids[b]
            )
            component_ids = {
                doc_id: new_id if label == old_id else label
                for doc_id, label in component_ids.items()
            }
    return sorted(
        (
            doc_id,
            len(shingles[doc_id]),
            component_ids[doc_id],
            doc_id == component_ids[doc_id],
        )
        for doc_id in shingles
    )


def make_numbered_words(start: int, stop: int, prefix: str = "w") -> str:
    return " ".join(f"{prefix}{n}" for n in range(start, stop))


def test_sample_clusters_match_brute_force_and_sql(spark, sample_dir):
    clusters = near_duplicates(spark, sample_dir).toArrow()
    assert rows(clusters) == find_near_duplicates_brute_force(
        read_stored_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert_results_equal(clusters, run_sql(NEAR_DUPLICATES_SQL, sample_dir))


def test_threshold_cases_and_chains_match_brute_force_with_small_table_side(spark):
    rng, texts = random.Random(3), []
    # Add edited copies without the original, so that no pivot is similar to all of them.
    for copy_index in range(250):
        words = make_numbered_words(0, 70, "f").split()
        for position in rng.sample(range(70), rng.choice([1, 2, 2])):
            words[position] = f"edit{copy_index}"
        texts.append(" ".join(words))
    texts += [
        make_numbered_words(start, start + 100, "chain") for start in range(0, 300, 12)
    ]
    texts += [
        make_numbered_words(0, num_words, prefix)
        for prefix, short_length in [("at", 34), ("below", 33)]
        for num_words in [44, short_length]
    ]
    texts += [
        "Few Words",
        "few\twords",
        "few words more",
        "FÉW",
        "féw",
        *["a copy of a copy of a copy"] * 200,
    ]
    rng.shuffle(texts)
    docs = list(enumerate(texts))
    assert rows(
        cluster_near_duplicates(documents(spark, docs), table_side=16)
    ) == find_near_duplicates_brute_force(docs)


def test_clusters_edge_case_rows(spark):
    docs = [
        *make_edge_case_documents(),
        (1, generate_text(9004, 60_000) + " more"),
        (2, "with two different texts"),
        (None, "one id"),
    ]
    assert rows(
        cluster_near_duplicates(documents(spark, docs)),
        "doc_id",
        "component_id",
        "kept",
    ) == [
        (None, None, False),
        (None, 9007, False),
        *[(n, n, True) for n in [1, 2, 9001, 9002, 9003]],
        (9004, 1, False),
        *[(n, n, True) for n in [9005, 9006, 9006]],
        (9007, 2, False),
        (9007, 9007, True),
    ]


def test_keeps_exactly_one_row_per_cluster(spark):
    docs = [
        *make_edge_case_documents(50),
        (9999, "THE same row twice"),
        (None, "One id"),
    ]
    assert rows(drop_near_duplicates(documents(spark, docs))) == rows(
        documents(spark, set(make_edge_case_documents(50)))
    )


def test_handles_empty_input(spark):
    assert rows(cluster_near_duplicates(documents(spark, []))) == []


def test_signatures_estimate_jaccard_similarity_and_prune_dissimilar_pairs():
    minhash = MinHash()
    shifts = np.array([0, 20, 100, 400, 700])
    sketches = minhash.sign(
        pa.array([make_numbered_words(shift, shift + 704) for shift in shifts])
    )
    signatures = minhash.signatures(sketches.field("signature"))
    assert (signatures == signatures[0]).mean(axis=1) == pytest.approx(
        (700 - shifts) / (700 + shifts), abs=0.1
    )
    assert filter_candidate_pairs(
        minhash.looks(), signatures, np.zeros(5, int), np.arange(5)
    )[1].tolist() == [0, 1, 2]


def test_pruning_false_negative_rate_is_bounded_at_threshold():
    minhash = MinHash(miss_probability=1e-3)
    pruned_outcomes = [
        (batch.stop, matches)
        for batch, min_matches in minhash.looks()
        for matches in range(min_matches)
    ]
    assert (
        1e-5
        < sum(math.comb(n, k) * 0.75**k * 0.25 ** (n - k) for n, k in pruned_outcomes)
        <= 2e-3
    )

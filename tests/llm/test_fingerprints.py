"""Tests for the algebraic properties of multiset fingerprints."""

import pytest
from pyspark.sql import functions as F

from buzzgauge.llm.fingerprints import (
    deleted,
    fingerprint,
    fingerprint_documents,
    inserted,
    cosine_similarity,
)
from tests.comparing import rows
from tests.llm.corpus import documents, make_edge_case_documents


def make_paragraphs(numbers) -> str:
    return "\n".join(f"paragraph {n}" for n in numbers)


def test_fingerprint_depends_only_on_paragraph_multiset(spark):
    equivalence_classes = [
        ["a\nb", "b\na", "\na\n\nb\n"],
        ["a\nb\nb"],
        ["a b"],
        ["A\nb"],
        [None, "", "\n"],
        ["a\n" * 2**16],
    ]
    docs = [
        (class_id, text)
        for class_id, texts in enumerate(equivalence_classes)
        for text in texts
    ]
    actual = set(rows(fingerprint_documents(documents(spark, docs))))
    assert sorted((class_id, count) for class_id, _, count in actual) == list(
        enumerate([2, 3, 1, 2, 0, 2**16])
    )
    assert len({value for _, value, _ in actual}) == len(equivalence_classes)


def test_incremental_updates_match_recomputed_fingerprints(spark):
    cases = [
        (make_paragraphs(range(30_000)), make_paragraphs([5, 99_999])),
        (None, "new"),
        ("old", None),
        ("x\n" * 9000,) * 2,
    ]
    texts_df = spark.createDataFrame(cases, "before string, added string")
    recomputed = fingerprint(F.concat_ws("\n", "added", "before"))
    checks = [
        inserted(fingerprint("before"), "added") == recomputed,
        deleted(recomputed, "added") == fingerprint("before"),
    ]
    assert rows(texts_df.select(checks).toDF("inserted", "deleted")) == [
        (True, True)
    ] * len(cases)


def test_cosine_similarity_approximates_paragraph_overlap(spark):
    cases = [
        (
            overlap,
            make_paragraphs(range(100)),
            make_paragraphs(range(100 - overlap, 200 - overlap)),
        )
        for overlap in range(101)
    ]
    pairs_df = spark.createDataFrame(
        [*cases, (0, "text", None), (100, None, "")], "shared int, a string, b string"
    )
    actual = rows(
        pairs_df.select("shared", cosine_similarity(fingerprint("a"), fingerprint("b")))
    )
    assert [similarity for _, similarity in actual] == pytest.approx(
        [overlap / 100 for overlap, _ in actual], abs=0.2
    )
    assert (
        actual[0] == (0, 0.0) and actual[-2:] == [(100, 1.0)] * 2 and actual[-3][1] < 1
    )


def test_edge_case_documents_get_fixed_length_fingerprints(spark):
    actual = rows(
        fingerprint_documents(documents(spark, make_edge_case_documents())),
        "fingerprint",
    )
    assert (
        len(actual) == len(make_edge_case_documents())
        and len({len(value) for (value,) in actual}) == 1
    )
    assert rows(fingerprint_documents(documents(spark, []))) == []

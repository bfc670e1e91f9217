"""Tests for the quality classifier, evaluated on held-out labels."""

import numpy as np
import pyarrow as pa
import pytest

from buzzgauge.llm.fitting import sample_labelled_texts, sigmoid
from buzzgauge.llm.network import fit_network, fit_temperature
from buzzgauge.llm.quality import drop_low_quality, fit_quality, score_quality
from buzzgauge.llm.queries import quality_scores
from buzzgauge.llm.random_indexing import (
    CONTEXT_LENGTH,
    CONTEXT_ROWS,
    build_context_vectors,
)
from buzzgauge.llm.words import hash_strings
from tests.comparing import rows
from tests.llm.corpus import (
    documents,
    labels,
    make_edge_case_documents,
    generate_text,
    read_stored_rows,
)


def test_predicts_held_out_sample_labels(spark, sample_dir):
    labels_by_id = dict(read_stored_rows(sample_dir, "labels", "doc_id", "quality"))
    predictions = rows(
        quality_scores(spark, sample_dir).filter("held_out"),
        "doc_id",
        "score",
        "predicted",
    )
    y_true, y_score, y_pred = np.array(
        [
            (labels_by_id[doc_id], *rest)
            for doc_id, *rest in predictions
            if doc_id in labels_by_id
        ]
    ).T
    assert (
        np.mean(y_pred == y_true) >= 0.95 and np.mean((y_score - y_true) ** 2) <= 0.03
    )


def test_drops_low_quality_rows_and_preserves_others(spark):
    # Every third text is deliberately corrupted.
    texts = [
        (
            n,
            (
                generate_text(n, 80)
                if n % 3
                else generate_text(n, 80).upper().replace(" ", "!! ")
            ),
        )
        for n in range(150)
    ]
    docs_df = documents(
        spark, [*texts, *make_edge_case_documents(), (500, texts[1][1])]
    )
    label_rows = [
        *((n, int(n % 3 > 0)) for n in range(90)),
        (1, 1),
        (None, 0),
        (2, None),
        (9001, 1),
        (777, 0),
    ]
    model = fit_quality(docs_df, labels(spark, label_rows))

    scores = rows(score_quality(docs_df, model))
    assert len(scores) == docs_df.count() and all(
        0 <= score <= 1 for _, score in scores
    )
    assert [dict(scores)[n] for n in [9001, 9002, 9003, 500]] == [
        0,
        0,
        0,
        dict(scores)[1],
    ]
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert rows(filtered_df.filter("doc_id < 150 OR doc_id = 9004"), "doc_id") == [
        (n,) for n in [*range(150), 9004] if n % 3
    ]


def test_scores_are_constant_without_examples_of_both_classes(spark):
    docs_df = documents(spark, [(1, "one text"), (2, "ANOTHER!!")])
    empty_df = documents(spark, [])
    assert rows(
        score_quality(docs_df, fit_quality(docs_df, labels(spark, [(1, 1), (2, 1)])))
    ) == [(1, 0.75), (2, 0.75)]
    untrained_model = fit_quality(empty_df, labels(spark, []))
    assert (
        rows(score_quality(docs_df, untrained_model)),
        rows(score_quality(empty_df, untrained_model)),
    ) == ([(1, 0.5), (2, 0.5)], [])
    blank_docs_df = documents(spark, [(1, None), (2, " ")])
    assert rows(
        score_quality(
            blank_docs_df, fit_quality(blank_docs_df, labels(spark, [(1, 1), (2, 0)]))
        )
    ) == [(1, 0), (2, 0)]


def test_sampling_respects_max_examples_with_duplicate_ids(spark):
    docs_df = documents(spark, [(n % 20, f"text {n}") for n in range(200)])
    assert (
        sample_labelled_texts(
            docs_df, labels(spark, [(n, 1) for n in range(90)]), max_examples=7
        ).count()
        == 7
    )


def test_words_with_same_context_get_same_vector(spark):
    context_vectors = build_context_vectors(
        documents(spark, enumerate(["the cat sat", "the dog sat", "1 + 2"]))
    )
    cat, dog, plus = (
        context_vectors[hash_strings(pa.array(["cat", "dog", "+"])) % CONTEXT_ROWS]
        / CONTEXT_LENGTH
    )
    assert cat @ dog == pytest.approx(1, abs=0.02) and cat @ plus < 0.7


def test_network_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(0).normal(size=(2000, 2))
    y_true = (features.prod(axis=1) > 0).astype(int)
    assert (
        np.mean(
            (fit_network(features[:1500], y_true[:1500]).logits(features[1500:]) > 0)
            == y_true[1500:]
        )
        > 0.95
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    y_true = (rng.random(len(logits)) < sigmoid(logits)).astype(int)
    assert fit_temperature(3 * logits, y_true) == pytest.approx(3, rel=0.1)

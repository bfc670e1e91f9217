"""Tests for language model scoring against a pure Python reference implementation."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from buzzgauge.llm import language_model
from buzzgauge.llm.interpolation import LEVELS, fit_weights, grid_cells
from buzzgauge.llm.language_model import score_texts
from buzzgauge.llm.queries import language_model_scores
from tests.comparing import collect_records, rows
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    read_stored_rows,
    split_words,
)

START, END = " start", " end"


def extract_trigrams(text: str | None) -> list[tuple[str, ...]]:
    tokens = [START, START, *split_words(text), END]
    return list(zip(tokens, tokens[1:], tokens[2:], strict=False))


class ReferenceLanguageModel:
    def __init__(self, texts):
        trigrams = [ngram for text in texts for ngram in extract_trigrams(text)]
        self.grams = Counter(ngram[-n:] for ngram in trigrams for n in [1, 2, 3])
        self.contexts = Counter(ngram[-n:-1] for ngram in trigrams for n in [1, 2, 3])
        self.tokens = len(trigrams)
        self.distinct = len({ngram[-1] for ngram in trigrams})

    def base(self, text) -> tuple:
        counts = [self.grams[ngram[-1:]] for ngram in extract_trigrams(text)]
        score = sum(
            math.log10((count + 1) / (self.tokens + self.distinct + 1))
            for count in counts
        )
        return len(counts), sum(map(bool, counts)), self.tokens, pytest.approx(score)

    def probability(self, ngram, weights) -> float:
        usable_orders = [n for n in [1, 2, 3] if self.contexts[ngram[-n:-1]]]
        level = min(
            self.contexts[ngram[-usable_orders[-1] : -1]].bit_length() - 1, LEVELS - 1
        )
        estimates = [
            1 / (self.distinct + 1),
            *(
                self.grams[ngram[-n:]] / self.contexts[ngram[-n:-1]]
                for n in usable_orders
            ),
        ]
        return (
            weights[: len(estimates), len(usable_orders) * LEVELS + level] @ estimates
        )


@pytest.mark.parametrize("fan_out", [2, 1024])
def test_scores_match_reference_across_blocks_and_shards(spark, monkeypatch, fan_out):
    captured_weights = []
    monkeypatch.setattr(
        language_model,
        "fit_weights",
        lambda *args: captured_weights.append(fit_weights(*args))
        or captured_weights[0],
    )
    docs = [
        *((n, generate_text(n, 5 + n)) for n in range(150)),
        *make_edge_case_documents(20_000),
    ]
    scores_df = score_texts(
        documents(spark, docs, 4),
        F.col("doc_id") % 4 != 1,
        block_bytes=30_000,
        fan_out=fan_out,
    )
    actual = rows(
        scores_df,
        "doc_id",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )

    reference, [weights] = (
        ReferenceLanguageModel(
            text for doc_id, text in docs if doc_id is not None and doc_id % 4 != 1
        ),
        captured_weights,
    )
    assert len(actual) == len(docs)
    for doc_id, text in docs:
        score = sum(
            math.log10(reference.probability(ngram, weights))
            for ngram in extract_trigrams(text)
        )
        assert (doc_id, *reference.base(text), pytest.approx(score)) in actual

    vocabulary = [
        " unknown",
        *(ngram[0] for ngram in reference.grams if len(ngram) == 1),
    ]
    for context in [
        (START, START),
        ("de", "fi"),
        (" unknown", "de"),
        ("de", " unknown"),
    ]:
        assert sum(
            reference.probability((*context, word), weights) for word in vocabulary
        ) == pytest.approx(1)


def test_outperforms_unigram_baseline_on_held_out_sample(spark, sample_dir):
    texts = dict(read_stored_rows(sample_dir, "documents", "doc_id", "text"))
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    reference = ReferenceLanguageModel(
        text for doc_id, text in texts.items() if doc_id not in held_out_ids
    )
    actual = {
        row["doc_id"]: row
        for row in collect_records(language_model_scores(spark, sample_dir))
    }

    assert {doc_id for doc_id, row in actual.items() if row["held_out"]} == held_out_ids
    for doc_id, text in texts.items():
        baseline = tuple(
            actual[doc_id][name]
            for name in ["n_tokens", "n_known", "train_tokens", "base_score"]
        )
        assert baseline == reference.base(text)
    assert (
        np.mean(
            [
                actual[doc_id]["score"] > actual[doc_id]["base_score"]
                for doc_id in held_out_ids
            ]
        )
        > 0.9
    )


def test_fit_weights_recovers_true_mixture_weights():
    rng = np.random.default_rng(0)
    components = np.array([np.full(50, 0.02), rng.dirichlet(np.full(50, 0.1))])
    tokens = rng.choice(50, 50_000, p=[0.3, 0.7] @ components)
    cells = grid_cells(np.full(len(tokens), LEVELS), components[:, tokens])
    weights = fit_weights(*np.unique(cells, return_counts=True), order=1)
    assert weights[:, LEVELS] == pytest.approx([0.3, 0.7], abs=0.02)
    assert (weights[:, 0].tolist(), weights[:, LEVELS + 1].tolist()) == (
        [1, 0],
        [0.5, 0.5],
    )


def test_handles_empty_input_and_empty_training_set(spark):
    assert rows(score_texts(documents(spark, []))) == []
    untrained_scores_df = score_texts(
        documents(spark, [(1, "a b"), (2, None)]), trains=F.lit(False)
    )
    assert rows(untrained_scores_df) == [
        (1, False, 3, 0, 0, 0.0, 0.0, 1.0),
        (2, False, 1, 0, 0, 0.0, 0.0, 1.0),
    ]

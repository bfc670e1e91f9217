"""Tests for toxicity scoring. All insults and misspellings are synthetic test data."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from buzzgauge.llm.lexicon import Lexicon, allowed_edits
from buzzgauge.llm.queries import toxicity_scores
from buzzgauge.llm.tables import read_table, training_labels
from buzzgauge.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.comparing import rows
from tests.llm.corpus import (
    documents,
    labels,
    make_edge_case_documents,
    generate_text,
    read_stored_rows,
)


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (source_char != target_char),
                )
            )
    return row[-1]


@pytest.fixture(scope="module")
def untrained(spark):
    return fit_toxicity(documents(spark, []), labels(spark, []))


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.text("aé", min_size=3, max_size=11), unique=True),
    st.lists(st.text("aéx", min_size=1, max_size=13)),
)
def test_fuzzy_matching_agrees_with_brute_force_edit_distance(terms, words):
    words = [*words, "a" * 40, *(term[:2] + "x" + term[4:] for term in terms)]
    term_indices, distances = Lexicon(terms).nearest(pa.array(words))
    for word, term_index, distance in zip(words, term_indices, distances, strict=True):
        candidates = [
            (d, n)
            for n, term in enumerate(terms)
            if (d := edit_distance(word, term)) <= allowed_edits(term)
        ]
        assert ((distance, term_index) if term_index >= 0 else None) == min(
            candidates, default=None
        )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.text("aé", min_size=1, max_size=6), unique=True),
    st.lists(st.text("aé", min_size=1, max_size=40)),
)
def test_word_matches_longest_stem(stems, words):
    stem_indices, _ = Lexicon([f"{stem}*" for stem in stems]).nearest(
        pa.array(words, pa.string())
    )
    for word, stem_index in zip(words, stem_indices, strict=True):
        matching_stems = [
            stem for stem in stems if word.startswith(stem) and word != stem
        ]
        assert (stems[stem_index] if stem_index >= 0 else None) == max(
            matching_stems, key=len, default=None
        )


def test_stem_match_ranks_between_exact_and_fuzzy_matches():
    lexicon = Lexicon(["grumkin", "grumk*", "a" * 28])
    term_indices, distances = lexicon.nearest(
        pa.array(
            ["grumkin", "grumkit", "crumkin", "a" * 30, "grumk", "a" * 31, "a" * 99]
        )
    )
    assert list(term_indices) == [0, 1, 0, 2, -1, -1, -1] and list(distances[:4]) == [
        0,
        1,
        1,
        2,
    ]


def test_flags_misspelled_abuse_but_not_quotations(spark, untrained):
    toxic_texts = [
        "You idiot.",
        "what an id1ot",
        "such a st*pid, wrthles plan",
        'He said "hello" and left, the MORON!',
    ]
    benign_texts = [
        'She wrote that "idiot" is a rude word.',
        "He shouted “you moron” and was fined.",
        "scan the scull",
    ]
    scores = rows(
        score_toxicity(
            documents(spark, enumerate(toxic_texts + benign_texts), 1), untrained
        )
    )
    assert [score >= 0.5 for _, score, _ in scores] == [True] * len(toxic_texts) + [
        False
    ] * len(benign_texts)
    assert scores[2][2] == ["st_pid", "wrthles"]


def test_keeps_edge_case_rows_and_detects_abuse_at_end_of_long_text(spark, untrained):
    docs_df = documents(
        spark,
        [
            *make_edge_case_documents(),
            (1, generate_text(1, 400_000) + " you stupid idiot"),
        ],
    )
    assert rows(drop_toxic(docs_df, untrained)) == rows(
        docs_df.filter("NOT doc_id <=> 1")
    )
    assert rows(score_toxicity(documents(spark, [(1, None), (2, "")]), untrained)) == [
        (1, 0, []),
        (2, 0, []),
    ]
    assert rows(score_toxicity(documents(spark, []), untrained)) == []


def test_learns_new_terms_and_benign_fuzzy_matches_from_labels(spark):
    suffixes = [" grumkin and grumkin", " a closer look, and closer still", "", "", ""]
    texts = [(n, generate_text(n, 60) + suffixes[n % 5]) for n in range(300)]
    rare_words = " ".join(f"rare{n}word" for n in range(60))
    near_duplicates = [
        (n, f"{rare_words} grumkin grumkin {n}") for n in range(300, 320)
    ]
    label_rows = [
        *((n, int("grumkin" in text)) for n, text in texts + near_duplicates),
        (None, 1),
        (3, None),
    ]
    model = fit_toxicity(
        documents(spark, [*texts, *near_duplicates, *make_edge_case_documents()]),
        labels(spark, label_rows),
    )

    unseen_texts = [
        "you grumkin, you grumkin",
        "grumkln grumkim",
        "id1ot stupjd",
        "closer and closer",
        rare_words,
    ]
    scores = rows(score_toxicity(documents(spark, enumerate(unseen_texts)), model))
    assert [score >= 0.5 for _, score, _ in scores] == [True, True, True, False, False]


def test_learns_stem_from_variants_seen_once(spark):
    variants = (
        "grumk" + "".join(suffix) for suffix in product("aeiou", "lnrst", "aeiou")
    )
    texts = [
        (
            n,
            generate_text(n, 60)
            + (" grumk" if n % 10 else f" {next(variants)} {next(variants)}"),
        )
        for n in range(200)
    ]
    model = fit_toxicity(
        documents(spark, texts),
        labels(spark, [(n, int(n % 10 == 0)) for n, _ in texts]),
    )

    unseen_texts = [
        f"{generate_text(1, 60)} grumkish grumkhood",
        f"{generate_text(1, 60)} grumk grumk",
        "grumble grumpy",
    ]
    scores = rows(score_toxicity(documents(spark, enumerate(unseen_texts)), model))
    assert [score >= 0.5 for _, score, _ in scores] == [True, False, False]


def test_generalizes_from_small_training_set(spark, sample_dir, large_sample_dir):
    model = fit_toxicity(
        read_table(spark, sample_dir, "documents"),
        training_labels(spark, sample_dir, "toxic"),
    )
    labels_by_id = dict(read_stored_rows(large_sample_dir, "labels", "doc_id", "toxic"))
    scores = rows(
        score_toxicity(read_table(spark, large_sample_dir, "documents"), model),
        "doc_id",
        "score",
    )
    y_true, y_pred = np.array(
        [
            (labels_by_id[doc_id], score >= 0.5)
            for doc_id, score in scores
            if doc_id in labels_by_id
        ]
    ).T
    assert y_pred[y_true == 1].mean() >= 0.85 and y_true[y_pred == 1].mean() >= 0.85


def test_predicts_held_out_sample_labels(spark, large_sample_dir):
    labels_by_id = dict(read_stored_rows(large_sample_dir, "labels", "doc_id", "toxic"))
    predictions = rows(
        toxicity_scores(spark, large_sample_dir).filter("held_out"),
        "doc_id",
        "predicted",
    )
    y_true, y_pred = np.array(
        [
            (labels_by_id[doc_id], prediction)
            for doc_id, prediction in predictions
            if doc_id in labels_by_id
        ]
    ).T
    assert y_pred[y_true == 1].mean() >= 0.9 and y_true[y_pred == 1].mean() >= 0.95

"""Lexicon-based toxicity scoring with fuzzy matching and context weighting.

The lexicon combines seed terms with words and stems learned from labelled texts. Labels also determine the weight
of each match, so the model learns to ignore a benign word that happens to be one edit from a term.
A text's *evidence* is the sum of its squared match strengths. Squaring keeps many weak or quoted matches from adding
up to one strong match. Logistic regression converts the evidence into a probability.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buzzgauge.llm.abuse_context import abuse_scores, tokenize_with_quotes
from buzzgauge.llm.arrays import to_list_array, parent_indices
from buzzgauge.llm.columns import doc_id, map_texts
from buzzgauge.llm.fitting import MAX_EXAMPLES, sample_labelled_texts, sigmoid
from buzzgauge.llm.lexicon import Lexicon
from buzzgauge.llm.term_learning import learn_terms
from buzzgauge.llm.words import lookup_indices
from buzzgauge.session import materialize

TOXICITY_THRESHOLD = 0.5
# Default limit on the number of learned terms, which bounds the model size.
MAX_TERMS = 10_000
# Common English insults, so that the model works without any labels.
SEED_TERMS = """
    asshole bastard bitch cretin dimwit dumbass idiot imbecile jackass loser moron pathetic scum scumbag stupid
    worthless
""".split()

# Prior probabilities and their pseudo-count (the number of labelled texts each prior is worth).
_SEED_TOXIC = 0.9
_LEARNED_TOXIC = 0.5
_NEAR_MISS_MEANT = 0.8
_BELIEF_TEXTS = 2
_PRIOR_CURVE = np.array([-2.5, 5.0, 3.0, 2.0, 2.0])
_CURVE_STIFFNESS = 0.1

_MATCH_SCHEMA = "struct<n_words: int, words: array<string>, abuse: array<double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon with match strengths for spellings seen in training and per-term fallbacks for unseen spellings."""

    lexicon: Lexicon
    spellings: list[str]
    spelling_strengths: np.ndarray
    near_miss_strengths: np.ndarray
    curve: np.ndarray

    def score(self, text: Column | str = "text") -> Column:
        """Return the toxicity probability, based only on the full text. Null texts and texts with no words score 0."""
        return self.assess(text).score

    def assess(self, text: Column | str = "text") -> Column:
        """Return a struct of the `score` and the sorted `terms` that contribute to it, as spelled in the text."""
        return map_texts(
            self._assess, "struct<score: double, terms: array<string>>", text
        )

    def _assess(self, texts: pa.Array) -> pa.Array:
        n_words, text_indices, words, term_indices, abuse = _find_matches(
            self.lexicon, texts
        )
        spelling_indices = lookup_indices(words, self.spellings)
        strengths = np.where(
            spelling_indices >= 0,
            self.spelling_strengths[spelling_indices],
            self.near_miss_strengths[term_indices],
        )
        scores = sigmoid(
            (
                _logistic_features(n_words, text_indices, strengths, abuse) * self.curve
            ).sum(axis=1)
        )
        flagged_terms = to_list_array(
            words.filter(strengths > 0),
            np.bincount(text_indices[strengths > 0], minlength=len(texts)),
        )
        return pa.StructArray.from_arrays(
            [pa.array(np.where(n_words > 0, scores, 0.0)), flagged_terms],
            ["score", "terms"],
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    seed_terms: Sequence[str] = tuple(SEED_TERMS),
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Extend the lowercase `seed_terms` and fit the model on at most `max_examples` labelled texts.

    `labels` has `doc_id` and `label` (1 for toxic, 0 for non-toxic). Without labels, the model uses only the
    seed terms.
    """
    examples = materialize(sample_labelled_texts(docs, labels, max_examples))
    [(n_toxic, n_texts)] = examples.agg(
        F.count_if(F.col("label") == 1), F.count("*")
    ).collect()
    base_rate = (n_toxic + 1) / (n_texts + 10)
    seeds = list(dict.fromkeys(seed_terms))
    learned_terms = learn_terms(examples, base_rate, max_terms)
    lexicon = Lexicon(list(dict.fromkeys([*seeds, *learned_terms])))
    matched = examples.select(
        "key",
        "label",
        map_texts(partial(_build_match_structs, lexicon), _MATCH_SCHEMA).alias(
            "matches"
        ),
    )
    term_priors = np.where(
        np.arange(len(lexicon.terms)) < len(seeds), _SEED_TOXIC, _LEARNED_TOXIC
    )
    return _fit_scores(
        lexicon,
        term_priors,
        base_rate,
        matched.select("key", "label", "matches.*").toArrow(),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the `doc_id`, `score` and flagged `terms` of each document."""
    return docs.select(doc_id(), model.assess().alias("found")).select(
        "doc_id", "found.*"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows of `docs` that score below `threshold`, unchanged."""
    return docs.filter(model.score() < threshold)


def _find_matches(
    lexicon: Lexicon, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """Return word counts, then text index, spelling, term index and summed squared abuse per sorted, distinct match."""
    tokens = tokenize_with_quotes(texts)
    term_indices, _ = lexicon.nearest(tokens.vocabulary)
    positions = np.flatnonzero((term_indices >= 0)[tokens.codes])
    codes = tokens.codes[positions]
    hits = {
        "owner": tokens.owners()[positions],
        "word": tokens.vocabulary.take(codes),
        "term": term_indices[codes],
    }
    grouped = pa.table(
        {**hits, "abuse": abuse_scores(tokens, positions) ** 2}
    ).group_by(list(hits), use_threads=False)
    matches = grouped.aggregate([("abuse", "sum")]).sort_by(
        [("owner", "ascending"), ("word", "ascending")]
    )
    text_indices, term_indices, abuse = (
        matches[name].to_numpy() for name in ["owner", "term", "abuse_sum"]
    )
    return (
        tokens.lengths,
        text_indices,
        matches["word"].combine_chunks(),
        term_indices,
        abuse,
    )


def _build_match_structs(lexicon: Lexicon, texts: pa.Array) -> pa.Array:
    n_words, text_indices, words, _, abuse = _find_matches(lexicon, texts)
    match_counts = np.bincount(text_indices, minlength=len(texts))
    fields = [
        pa.array(n_words),
        to_list_array(words, match_counts),
        to_list_array(abuse, match_counts),
    ]
    return pa.StructArray.from_arrays(fields, ["n_words", "words", "abuse"])


def _fit_scores(
    lexicon: Lexicon, term_priors: np.ndarray, base_rate: float, examples: pa.Table
) -> ToxicityModel:
    """Fit the regression and each spelling's strength, which measures how far its toxic rate exceeds chance."""
    examples = examples.sort_by("key")
    labels = examples["label"].to_numpy()
    word_lists = examples["words"].combine_chunks()
    text_indices = parent_indices(word_lists.value_lengths().to_numpy())
    n_terms = len(lexicon.terms)
    encoded = pa.concat_arrays(
        [pa.array(lexicon.terms, pa.string()), word_lists.flatten()]
    ).dictionary_encode()
    spellings = encoded.dictionary
    codes = encoded.indices.to_numpy()[n_terms:]
    term_indices, edit_distances = lexicon.nearest(spellings)
    text_counts = np.bincount(codes, minlength=len(spellings))
    toxic_counts = np.bincount(codes, labels[text_indices], len(spellings))

    def smoothed_rate(
        n_toxic: np.ndarray, n_texts: np.ndarray, prior: np.ndarray
    ) -> np.ndarray:
        return (n_toxic + _BELIEF_TEXTS * prior) / (n_texts + _BELIEF_TEXTS)

    def rate_to_strength(rates: np.ndarray) -> np.ndarray:
        chance_rate = base_rate + 0.2 * (1 - base_rate)
        return np.maximum(rates - chance_rate, 0) / (1 - chance_rate)

    # Estimate the toxic rate of a term's unseen misspellings from those seen exactly once.
    is_singleton = (edit_distances > 0) & (text_counts == 1)
    near_miss_priors = _NEAR_MISS_MEANT * smoothed_rate(
        toxic_counts[:n_terms], text_counts[:n_terms], term_priors
    )
    near_miss_rates = smoothed_rate(
        *(
            np.bincount(term_indices[is_singleton], counts[is_singleton], n_terms)
            for counts in [toxic_counts, text_counts]
        ),
        near_miss_priors,
    )
    spelling_priors = np.where(
        edit_distances == 0, term_priors[term_indices], near_miss_rates[term_indices]
    )

    # Use leave-one-out strengths to avoid label leakage, so the regression generalizes to new texts.
    loo_strengths = rate_to_strength(
        smoothed_rate(
            toxic_counts[codes] - labels[text_indices],
            text_counts[codes] - 1,
            spelling_priors[codes],
        )
    )
    abuse = examples["abuse"].combine_chunks().flatten().to_numpy()
    coefficients = _fit_logistic_regression(
        _logistic_features(
            examples["n_words"].to_numpy(), text_indices, loo_strengths, abuse
        ),
        labels,
    )
    strengths = rate_to_strength(
        smoothed_rate(toxic_counts, text_counts, spelling_priors)
    )
    return ToxicityModel(
        lexicon,
        spellings.to_pylist(),
        strengths,
        rate_to_strength(near_miss_rates),
        coefficients,
    )


def _logistic_features(
    n_words: np.ndarray,
    text_indices: np.ndarray,
    strengths: np.ndarray,
    abuse: np.ndarray,
) -> np.ndarray:
    """Build the features: an intercept, three piecewise-linear evidence segments and evidence per 25 words."""
    evidence = np.bincount(text_indices, strengths**2 * abuse, len(n_words))
    columns = [
        np.ones(len(n_words)),
        evidence,
        evidence - 1,
        evidence / 2 - 1,
        25 * evidence / np.maximum(n_words, 1),
    ]
    return np.clip(np.column_stack(columns), 0, 1)


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a logistic regression, L2-regularized towards `_PRIOR_CURVE`, using damped Newton steps."""
    coefficients = _PRIOR_CURVE.copy()
    for _ in range(100):
        probs = sigmoid(features @ coefficients)
        gradient = features.T @ (probs - labels) + _CURVE_STIFFNESS * (
            coefficients - _PRIOR_CURVE
        )
        hessian = (
            features.T * probs * (1 - probs)
        ) @ features + _CURVE_STIFFNESS * np.eye(len(coefficients))
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1, 2 * np.abs(step).max())
    return coefficients

"""Text quality classifier: a calibrated two-layer network over pooled random-indexing word vectors."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from buzzgauge.llm.arrays import to_list_array
from buzzgauge.llm.columns import doc_id, map_texts
from buzzgauge.llm.fitting import MAX_EXAMPLES, sample_labelled_texts, sigmoid
from buzzgauge.llm.network import Network, fit_network
from buzzgauge.llm.random_indexing import (
    DIMENSIONS,
    POOLED_FEATURES,
    build_context_vectors,
    pool_features,
)

# Favours recall: dropping a high-quality text is assumed to cost more than keeping a low-quality one.
MIN_QUALITY = 0.3
# Pseudocount of average words added to each text, which shrinks the features of short texts towards the mean.
_PRIOR_WORDS = 4
# Floor on the standard deviation, to avoid amplifying low-variance features that are mostly noise.
_MIN_SCALE = 0.05
# Give the two repetition features the combined weight of a full vector, so their signal survives small training sets.
_FEATURE_WEIGHTS = np.repeat([1, (DIMENSIONS / 2) ** 0.5], [2 * DIMENSIONS, 2])


@dataclass(frozen=True)
class QualityModel:
    """Fitted parameters for quality scoring. The model takes 2 MB regardless of corpus size."""

    contexts: np.ndarray
    mean: np.ndarray
    spread: np.ndarray
    network: Network

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability of high quality, based solely on the full text; 0 if it is null or has no words."""
        return map_texts(self._scores, "double", text)

    def _scores(self, texts: pa.Array) -> pa.Array:
        features, lengths = pool_features(texts, self.contexts)
        scores = sigmoid(
            self.network.logits(
                _standardise_features(features, lengths, self.mean, self.spread)
            )
        )
        # Round for reproducibility: the low-order bits of a matrix product depend on the other rows in the batch.
        return pa.array(np.where(lengths > 0, scores.round(10), 0.0))


def fit_quality(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> QualityModel:
    """Fit word vectors on all texts and train the network on at most `max_examples` labelled ones.

    `labels` has `doc_id` and `label` (1 for high quality, 0 for low). Unless both classes are present, every text
    with words scores the smoothed positive rate, which is 0.5 when there are no labels.
    """
    contexts = build_context_vectors(docs)
    features_col = map_texts(
        partial(_extract_features, contexts), "array<double>"
    ).alias("row")
    examples = (
        sample_labelled_texts(docs, labels, max_examples)
        .select("key", "label", features_col)
        .toArrow()
        .sort_by("key")
    )
    rows = (
        examples["row"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, POOLED_FEATURES + 1)
    )
    features, lengths = rows[:, :-1], rows[:, -1]
    sample = features if len(rows) else np.zeros((1, POOLED_FEATURES))
    mean = sample.mean(axis=0)
    scale = np.maximum(sample.std(axis=0), _MIN_SCALE) / _FEATURE_WEIGHTS
    network = fit_network(
        _standardise_features(features, lengths, mean, scale),
        examples["label"].to_numpy(),
    )
    return QualityModel(contexts, mean, scale, network)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id` and the quality `score` for each document."""
    return docs.select(doc_id(), model.score().alias("score"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_quality: float = MIN_QUALITY
) -> DataFrame:
    """Filter `docs` to rows scoring at least `min_quality`, leaving the columns unchanged."""
    return docs.filter(model.score() >= min_quality)


def _extract_features(contexts: np.ndarray, texts: pa.Array) -> pa.Array:
    rows = np.column_stack(pool_features(texts, contexts))
    return to_list_array(rows.ravel(), np.full(len(rows), rows.shape[1]))


def _standardise_features(
    features: np.ndarray, lengths: np.ndarray, mean: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    return (features - mean) / scale * (lengths / (lengths + _PRIOR_WORDS))[:, None]

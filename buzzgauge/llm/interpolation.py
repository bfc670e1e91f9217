"""Interpolate n-gram estimates with weights bucketed by context frequency (Jelinek and Mercer, 1980)."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from buzzgauge.llm.arrays import lengths_to_offsets

# Context counts are bucketed by powers of two. The last bucket has no upper bound.
LEVELS = 20
# For fitting, a token's estimates are quantized to half powers of two below their maximum. The last step represents 0.
_STEPS = 32
_TOKENS_PER_CHUNK = 250_000


@dataclass(frozen=True)
class CorpusTotals:
    """Size statistics of the corpus that the n-gram counts come from."""

    texts: int
    tokens: int
    distinct_tokens: int


def iter_estimates(
    counts: Sequence[np.ndarray], lengths: np.ndarray, totals: CorpusTotals
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the buckets and probability estimates (one row per order) for each chunk of tokens.

    `counts[n]` holds the count of the (n+1)-gram ending at each token. Row 0 is the uniform estimate, which reserves
    probability for out-of-vocabulary words. A bucket encodes the length and frequency of the longest observed context.
    """
    is_text_start = np.zeros(len(counts[0]), bool)
    is_text_start[lengths_to_offsets(lengths)[:-1]] = True
    for start in range(0, len(is_text_start), _TOKENS_PER_CHUNK):
        indices = np.arange(start, min(start + _TOKENS_PER_CHUNK, len(is_text_start)))
        # An n-gram's context is the (n-1)-gram ending at the previous token.
        context_counts = [
            np.where(is_text_start[indices], totals.texts, count[indices - 1])
            for count in counts[:-1]
        ]
        context_counts = np.stack(
            [np.full(len(indices), totals.tokens), *context_counts]
        )
        max_order = np.count_nonzero(context_counts, axis=0)
        context_counts = np.maximum(context_counts, 1)
        level = np.minimum(
            np.log2(context_counts[max_order - 1, indices - start]).astype(int),
            LEVELS - 1,
        )
        probs = np.stack([count[indices] for count in counts]) / context_counts
        yield max_order * LEVELS + level, np.vstack(
            [np.full(len(indices), 1 / (totals.distinct_tokens + 1)), probs]
        )


def grid_cells(buckets: np.ndarray, estimates: np.ndarray) -> np.ndarray:
    """Map each token to a cell in a fixed-size grid. Fitting only needs the bucket and the ratios of the estimates."""
    ratios = np.maximum(estimates / estimates.max(axis=0), 2 ** ((1 - _STEPS) / 2))
    return np.ravel_multi_index(
        (buckets, *np.rint(-2 * np.log2(ratios)).astype(int)),
        _grid_shape(len(estimates) - 1),
    )


def fit_weights(
    cells: np.ndarray, token_counts: np.ndarray, order: int, max_iterations: int = 200
) -> np.ndarray:
    """Fit weights per estimate and bucket by expectation-maximisation, given held-out token counts per cell.

    Every valid estimate gets a pseudocount of one, so its weight is never 0 and empty buckets get uniform weights.
    """
    num_buckets = _grid_shape(order)[0]
    buckets, *steps = np.unravel_index(cells, _grid_shape(order))
    ratios = np.where(np.array(steps) == _STEPS - 1, 0, 2 ** (np.array(steps) / -2))
    is_valid = np.arange(order + 1)[:, None] <= np.arange(num_buckets) // LEVELS
    weights = is_valid / is_valid.sum(axis=0)
    for _ in range(max_iterations):
        responsibilities = weights[:, buckets] * ratios
        responsibilities *= token_counts / responsibilities.sum(axis=0)
        expected_counts = is_valid + np.stack(
            [np.bincount(buckets, row, num_buckets) for row in responsibilities]
        )
        weights, prev_weights = expected_counts / expected_counts.sum(axis=0), weights
        if np.abs(weights - prev_weights).max() < 1e-4:
            break
    return weights


def _grid_shape(order: int) -> tuple[int, ...]:
    return (order + 1) * LEVELS, *[_STEPS] * (order + 1)

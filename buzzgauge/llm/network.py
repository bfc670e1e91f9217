"""A two-layer neural network for binary classification, calibrated with temperature scaling (Guo et al., 2017)."""

from dataclasses import dataclass, replace

import numpy as np

from buzzgauge.llm.fitting import sigmoid

_HIDDEN_UNITS = 32
_STEPS, _BATCH = 1500, 128
_LEARNING_RATE, _WEIGHT_DECAY = 3e-3, 1e-3
_CALIBRATION_ONE_IN = 5
_TEMPERATURES = np.geomspace(0.1, 20, 200)


@dataclass(frozen=True)
class Network:
    """A network with one ReLU hidden layer and a single output logit, which is divided by `temperature`."""

    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def hidden(self, features: np.ndarray) -> np.ndarray:
        """Return the hidden layer activations."""
        return np.maximum(features @ self.hidden_weights + self.hidden_bias, 0)

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the temperature-scaled logits of the positive class."""
        return (
            self.hidden(features) @ self.output_weights + self.output_bias
        ) / self.temperature


def fit_network(features: np.ndarray, labels: np.ndarray, seed: int = 0) -> Network:
    """Fit the weights on a stratified 80% split and calibrate the temperature on the held-out rows.

    Unless both classes are present, the network predicts the smoothed positive rate for every row.
    """
    rng = np.random.default_rng(seed)
    n_features = features.shape[1]
    prior_logit = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    hidden_weights = rng.normal(0, n_features**-0.5, (n_features, _HIDDEN_UNITS))
    network = Network(
        hidden_weights,
        np.zeros(_HIDDEN_UNITS),
        np.zeros(_HIDDEN_UNITS),
        np.array([prior_logit]),
    )
    if len(np.unique(labels)) < 2:
        return network
    is_holdout = (
        np.where(labels == 1, np.cumsum(labels), np.cumsum(1 - labels))
        % _CALIBRATION_ONE_IN
        == 0
    )
    _train_with_adam(network, features[~is_holdout], labels[~is_holdout], rng)
    return replace(
        network,
        temperature=fit_temperature(
            network.logits(features[is_holdout]), labels[is_holdout]
        ),
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search the temperature that minimizes log loss. Returns 1 for empty input.

    Platt's target smoothing prevents overconfidence on a small sample with no misclassified rows.
    """
    if not len(labels):
        return 1.0
    n_positive = labels.sum()
    n_negative = len(labels) - labels.sum()
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    losses = [
        (np.logaddexp(0, logits / t) - targets * logits / t).sum()
        for t in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def _train_with_adam(
    network: Network, features: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> None:
    """Minimize log loss with Adam, updating the network's parameters in place."""
    parameters = [
        network.hidden_weights,
        network.hidden_bias,
        network.output_weights,
        network.output_bias,
    ]
    first_moments, second_moments = (
        [np.zeros_like(parameter) for parameter in parameters] for _ in range(2)
    )
    for step in range(1, _STEPS + 1):
        batch_indices = rng.integers(len(labels), size=_BATCH)
        hidden = network.hidden(features[batch_indices])
        output_grad = (
            sigmoid(hidden @ network.output_weights + network.output_bias)
            - labels[batch_indices]
        ) / _BATCH
        hidden_grad = np.outer(output_grad, network.output_weights) * (hidden > 0)
        gradients = [
            features[batch_indices].T @ hidden_grad
            + _WEIGHT_DECAY * network.hidden_weights,
            hidden_grad.sum(axis=0),
            hidden.T @ output_grad + _WEIGHT_DECAY * network.output_weights,
            output_grad.sum(keepdims=True),
        ]
        for parameter, gradient, m, v in zip(
            parameters, gradients, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            parameter -= (
                _LEARNING_RATE
                * m
                / (1 - 0.9**step)
                / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
            )

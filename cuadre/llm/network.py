"""A two-layer neural network for binary classification, calibrated by temperature scaling."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

_TRAINING_STEPS = 1500
_BATCH_SIZE = 256
_WEIGHT_DECAY = 1e-3
_CALIBRATION_DIVISOR = 5
_TEMPERATURES = np.geomspace(0.25, 8, 101)


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Updates the given weight arrays in place."""

    def __init__(self, weights: list[np.ndarray], rate: float) -> None:
        self.weights = weights
        self.rate = rate
        self.steps = 0
        self.moments = [np.zeros((2, *param.shape)) for param in weights]

    def step(self, gradients: list[np.ndarray]) -> None:
        """Apply one gradient update to each weight array."""
        self.steps += 1
        for param, (exp_avg, exp_avg_sq), grad in zip(
            self.weights, self.moments, gradients, strict=True
        ):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.001 * (grad * grad - exp_avg_sq)
            denom = np.sqrt(exp_avg_sq / (1 - 0.999**self.steps)) + 1e-8
            param -= self.rate * exp_avg / (1 - 0.9**self.steps) / denom


@dataclass(frozen=True)
class Network:
    """A multilayer perceptron with standardized inputs, one ReLU hidden layer and one output."""

    centre: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def forward(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the standardized inputs, hidden activations and uncalibrated logits."""
        w1, b1, w2, b2 = self.weights
        inputs = (features - self.centre) / self.scale
        hidden = np.maximum(inputs @ w1 + b1, 0)
        return inputs, hidden, hidden @ w2 + b2

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of the positive class for each row."""
        return _sigmoid(self.forward(features)[2] / self.temperature)


def fit_network(
    features: np.ndarray, labels: np.ndarray, hidden_units: int, seed: int
) -> Network:
    """Train on a stratified 80% split and fit the temperature on the held-out 20%.

    If either class is missing, the network predicts the smoothed positive rate (0.5 with no rows).
    """
    n_features = features.shape[1]
    rng = np.random.default_rng(seed)
    n_pos = labels.sum()
    weights = [
        rng.normal(0, n_features**-0.5, (n_features, hidden_units)),
        np.zeros(hidden_units),
        np.zeros(hidden_units),
        np.log([(n_pos + 1) / (len(labels) - n_pos + 1)]),
    ]
    if n_pos in (0, len(labels)):
        return Network(np.zeros(n_features), np.ones(n_features), weights)

    rank_in_class = np.where(labels == 1, np.cumsum(labels), np.cumsum(1 - labels))
    is_holdout = rank_in_class % _CALIBRATION_DIVISOR == 0
    features = features.astype(float)
    network = Network(features.mean(axis=0), features.std(axis=0) + 0.01, weights)
    optimizer = Adam(weights, rate=0.003)
    for batch_indices in rng.choice(
        np.flatnonzero(~is_holdout), (_TRAINING_STEPS, _BATCH_SIZE)
    ):
        inputs, hidden, logits = network.forward(features[batch_indices])
        grad_logits = (_sigmoid(logits) - labels[batch_indices]) / _BATCH_SIZE
        grad_hidden = np.outer(grad_logits, weights[2]) * (hidden > 0)
        optimizer.step(
            [
                inputs.T @ grad_hidden + _WEIGHT_DECAY * weights[0],
                grad_hidden.sum(axis=0),
                hidden.T @ grad_logits + _WEIGHT_DECAY * weights[2],
                grad_logits.sum(keepdims=True),
            ]
        )
    logits = network.forward(features[is_holdout])[2]
    return replace(network, temperature=fit_temperature(logits, labels[is_holdout]))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature minimizing log loss (Guo et al., 2017), or 1 if a class is missing.

    Labels are smoothed as in Platt scaling to avoid overconfidence on a small, separable sample.
    """
    n_pos = labels.sum()
    if n_pos in (0, len(labels)):
        return 1.0
    targets = np.where(
        labels == 1, (n_pos + 1) / (n_pos + 2), 1 / (len(labels) - n_pos + 2)
    )
    scaled = logits / _TEMPERATURES[:, None]
    return float(
        _TEMPERATURES[(np.logaddexp(0, scaled) - targets * scaled).sum(axis=1).argmin()]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)

"""A small two-layer MLP classifier calibrated with temperature scaling."""

from dataclasses import dataclass, replace
from typing import Self

import numpy as np

from curbtime.llm.learning import fit_logistic, sigmoid

HIDDEN_UNITS = 48

_STEPS = 2000
_BATCH_ROWS = 128
_LEARNING_RATE = 3e-3
_WEIGHT_DECAY = 1e-3

# Adam's first and second moment decay rates (beta1, beta2), and epsilon to avoid division by zero.
_ADAM_PARAMS = (0.9, 0.999, 1e-8)


@dataclass(frozen=True)
class MlpClassifier:
    """Binary classifier with standardised inputs, one ReLU hidden layer and a sigmoid output."""

    centre: np.ndarray
    spread: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
    temperature: float = 1.0

    def _forward(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hidden_weights, hidden_bias, output_weights, output_bias = self.layers
        inputs = (features - self.centre) / self.spread
        hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
        return inputs, hidden, hidden @ output_weights + output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row."""
        return sigmoid(self._forward(features)[2] / self.temperature)

    def gradients(
        self, features: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the gradient of the mean cross-entropy loss for each array in ``layers``."""
        inputs, hidden, logits = self._forward(features)
        output_grad = (sigmoid(logits) - targets) / len(targets)
        hidden_grad = np.outer(output_grad, self.layers[2]) * (hidden > 0)
        return (
            inputs.T @ hidden_grad,
            hidden_grad.sum(axis=0),
            output_grad @ hidden,
            output_grad.sum(),
        )

    @classmethod
    def fit(cls, features: np.ndarray, targets: np.ndarray, seed: int) -> Self:
        """Train with Adam on random mini-batches. With no training rows, the model predicts 0.5."""
        rng = np.random.default_rng(seed)
        num_features = features.shape[1]
        hidden_weights = rng.normal(
            0, np.sqrt(1 / num_features), (num_features, HIDDEN_UNITS)
        )
        layers = (
            hidden_weights,
            np.zeros(HIDDEN_UNITS),
            np.zeros(HIDDEN_UNITS),
            np.zeros(1),
        )
        if not len(targets):
            return cls(np.zeros(num_features), np.ones(num_features), layers)

        network = cls(
            features.mean(axis=0), np.maximum(features.std(axis=0), 1e-3), layers
        )
        moments = [np.zeros((2, *layer.shape)) for layer in layers]
        beta1, beta2, epsilon = _ADAM_PARAMS
        for step in range(1, _STEPS + 1):
            batch = rng.integers(len(targets), size=_BATCH_ROWS)
            gradients = network.gradients(features[batch], targets[batch])
            bias_correction = np.sqrt(1 - beta2**step) / (1 - beta1**step)
            step_size = _LEARNING_RATE * (1 - step / _STEPS) * bias_correction
            for layer, gradient, (first_moment, second_moment) in zip(
                layers, gradients, moments, strict=True
            ):
                regularised_grad = gradient + _WEIGHT_DECAY * layer
                first_moment += (1 - beta1) * (regularised_grad - first_moment)
                second_moment += (1 - beta2) * (regularised_grad**2 - second_moment)
                layer -= step_size * first_moment / (np.sqrt(second_moment) + epsilon)
        return network

    def calibrated(self, features: np.ndarray, targets: np.ndarray) -> Self:
        """Return the network with its temperature fitted on held-out data.

        Targets are smoothed as in Platt (1999) to avoid overconfidence on a small, perfectly
        classified sample. The network is returned unchanged if the fitted slope is not positive.
        """
        num_positives = targets.sum()
        smoothed_targets = np.where(
            targets, 1 - 1 / (num_positives + 2), 1 / (len(targets) - num_positives + 2)
        )
        (slope,) = fit_logistic(
            self._forward(features)[2][:, None], smoothed_targets, penalty=0.0
        )
        return replace(self, temperature=1 / slope) if slope > 0 else self

"""A two-layer neural network for binary classification, calibrated with temperature scaling (Guo et al., 2017)."""

from dataclasses import dataclass, replace

import numpy as np

from brandweave.llm.labelled import sigmoid

STEPS = 2000
BATCH = 128
LEARNING_RATE = 0.01
WEIGHT_DECAY = 0.001
MOMENTUM, SQUARE_MOMENTUM = 0.9, 0.999
TEMPERATURES = np.geomspace(0.05, 20, 241)


@dataclass(frozen=True)
class Network:
    """A binary classifier with standardized inputs, one ReLU hidden layer and a single output logit.

    Inputs are clipped to the `limits` seen in training, because the output is unreliable far outside that range.
    """

    limits: tuple[np.ndarray, np.ndarray]
    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    @staticmethod
    def fit(
        inputs: np.ndarray,
        labels: np.ndarray,
        sample_weights: np.ndarray,
        feature_weights: np.ndarray,
        hidden: int,
        seed: int,
    ) -> "Network":
        """Train the network by minimizing weighted cross-entropy with Adam.

        Each feature is first scaled so that its standard deviation matches its entry in `feature_weights`.
        """
        rng = np.random.default_rng(seed)
        num_features = inputs.shape[1]
        limits = inputs.min(axis=0), inputs.max(axis=0)
        centre = inputs.mean(axis=0)
        scale = (inputs.std(axis=0) + 1e-3) / feature_weights
        inputs = (inputs - centre) / scale
        params = [
            rng.normal(0, num_features**-0.5, (num_features, hidden)),
            np.zeros(hidden),
            rng.normal(0, hidden**-0.5, hidden),
            np.zeros(1),
        ]
        first_moments, second_moments = (
            [np.zeros_like(param) for param in params] for _ in range(2)
        )
        for step in range(1, STEPS + 1):
            batch = rng.integers(len(inputs), size=BATCH)
            gradients = compute_loss_gradients(
                params, inputs[batch], labels[batch], sample_weights[batch]
            )
            step_size = (
                LEARNING_RATE
                * (1 - step / STEPS)
                * np.sqrt(1 - SQUARE_MOMENTUM**step)
                / (1 - MOMENTUM**step)
            )
            for param, gradient, first_moment, second_moment in zip(
                params, gradients, first_moments, second_moments
            ):
                gradient = gradient + WEIGHT_DECAY * param
                first_moment += (1 - MOMENTUM) * (gradient - first_moment)
                second_moment += (1 - SQUARE_MOMENTUM) * (gradient**2 - second_moment)
                param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
        return Network(limits, centre, scale, *params)

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        standardized = (np.clip(inputs, *self.limits) - self.centre) / self.scale
        hidden = np.maximum(standardized @ self.hidden_weights + self.hidden_bias, 0)
        return hidden @ self.output_weights + self.output_bias

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(inputs) / self.temperature)

    def calibrated(
        self, inputs: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
    ) -> "Network":
        """Return the network with the temperature that best fits held-out examples. Predicted classes do not change.

        Labels are smoothed with one pseudo-error; otherwise perfect accuracy would drive the temperature to zero.
        """
        if not len(labels):
            return self
        smoothed_labels = (labels * len(labels) + 1) / (len(labels) + 2)
        logits = self.logits(inputs) / TEMPERATURES[:, None]
        losses = (np.logaddexp(0, logits) - smoothed_labels * logits) @ sample_weights
        return replace(self, temperature=float(TEMPERATURES[losses.argmin()]))


def compute_loss_gradients(
    params: list, inputs: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> list[np.ndarray]:
    """Return the gradient of the mean weighted cross-entropy with respect to each of the four parameter arrays."""
    hidden_weights, hidden_bias, output_weights, output_bias = params
    hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
    output_errors = (
        sample_weights
        * (sigmoid(hidden @ output_weights + output_bias) - labels)
        / len(labels)
    )
    hidden_errors = np.outer(output_errors, output_weights) * (hidden > 0)
    return [
        inputs.T @ hidden_errors,
        hidden_errors.sum(axis=0),
        hidden.T @ output_errors,
        output_errors.sum(keepdims=True),
    ]

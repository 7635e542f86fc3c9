"""A small network for multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

Each *bag* of instances has one label. The network encodes each instance, computes gated attention weights
within the bag, and classifies the weighted sum of the encodings. No instance-level labels are required.
"""

from typing import NamedTuple

import numpy as np

from linkrank.llm.arrays import (
    sizes_to_offsets,
    offsets_to_row_indices,
    sigmoid,
    spread,
)

ENCODING_SIZE = 32
ATTENTION_SIZE = 16
BAGS_PER_BATCH = 64
LEARNING_RATE = 0.01

# Attention parameters are excluded from weight decay, which would only bias the model towards mean pooling.
WEIGHT_DECAY = {"encoder": 1e-3, "output": 1e-3}

# Prevents standardization from amplifying features with near-zero variance in the training data.
MIN_STD = 0.05


class Activations(NamedTuple):
    inputs: np.ndarray
    encodings: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    probabilities: np.ndarray


class GatedAttention:
    """Bag classifier that takes ``features`` (one row per instance) and bag ``offsets``. Bags must be non-empty."""

    def __init__(self, n_features: int, seed: int = 0):
        self.random = np.random.default_rng(seed)
        self.center = np.zeros(n_features, np.float32)
        self.spread = np.ones(n_features, np.float32)
        shapes = {
            "encoder": (n_features, ENCODING_SIZE),
            "content": (ENCODING_SIZE, ATTENTION_SIZE),
            "gate": (ENCODING_SIZE, ATTENTION_SIZE),
            "attention": (ATTENTION_SIZE,),
        }
        self.weights = {
            name: self.random.normal(0, shape[0] ** -0.5, shape)
            for name, shape in shapes.items()
        }
        zero_init_sizes = {
            "encoder_bias": ENCODING_SIZE,
            "output": ENCODING_SIZE,
            "output_bias": 1,
        }
        self.weights |= {name: np.zeros(size) for name, size in zero_init_sizes.items()}

    def forward(self, features: np.ndarray, offsets: np.ndarray) -> Activations:
        weights = self.weights
        bag_ids = offsets_to_row_indices(offsets)
        bag_starts = offsets[:-1]
        inputs = (features - self.center) / self.spread
        encodings = np.tanh(inputs @ weights["encoder"] + weights["encoder_bias"])
        content = np.tanh(encodings @ weights["content"])
        gate = sigmoid(encodings @ weights["gate"])
        scores = (content * gate) @ weights["attention"]
        exp_scores = np.exp(scores - np.maximum.reduceat(scores, bag_starts)[bag_ids])
        attention = exp_scores / np.add.reduceat(exp_scores, bag_starts)[bag_ids]
        pooled = np.add.reduceat(attention[:, None] * encodings, bag_starts)
        probabilities = sigmoid(pooled @ weights["output"] + weights["output_bias"])
        return Activations(
            inputs, encodings, content, gate, attention, pooled, probabilities
        )

    def gradients(
        self, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean cross-entropy over bags with respect to each weight array."""
        weights = self.weights
        bag_ids = offsets_to_row_indices(offsets)
        inputs, encodings, content, gate, attention, pooled, probabilities = (
            self.forward(features, offsets)
        )
        d_logit = (probabilities - labels) / len(labels)
        d_pooled = d_logit[bag_ids, None] * weights["output"]
        d_score = attention * ((encodings - pooled[bag_ids]) * d_pooled).sum(axis=1)
        d_product = d_score[:, None] * weights["attention"]
        d_content = d_product * gate * (1 - content**2)
        d_gate = d_product * content * gate * (1 - gate)
        d_encoding = (
            attention[:, None] * d_pooled
            + d_content @ weights["content"].T
            + d_gate @ weights["gate"].T
        )
        d_encoder = d_encoding * (1 - encodings**2)
        return {
            "encoder": inputs.T @ d_encoder,
            "encoder_bias": d_encoder.sum(axis=0),
            "content": encodings.T @ d_content,
            "gate": encodings.T @ d_gate,
            "attention": (content * gate).T @ d_score,
            "output": pooled.T @ d_logit,
            "output_bias": d_logit.sum(keepdims=True),
        }

    def fit(
        self, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray, steps: int
    ) -> None:
        """Train with Adam on random mini-batches of bags, decaying the learning rate linearly towards 0."""
        self.center, self.spread = features.mean(axis=0), features.std(axis=0) + MIN_STD
        first_moments = dict.fromkeys(self.weights, 0.0)
        second_moments = dict.fromkeys(self.weights, 0.0)
        for step in range(1, steps + 1):
            batch = self.random.integers(len(labels), size=BAGS_PER_BATCH)
            sizes = offsets[batch + 1] - offsets[batch]
            gradients = self.gradients(
                features[spread(offsets[batch], sizes)],
                sizes_to_offsets(sizes),
                labels[batch],
            )
            step_size = (
                LEARNING_RATE
                * (1 - step / (steps + 1))
                * (1 - 0.999**step) ** 0.5
                / (1 - 0.9**step)
            )
            for name, param in self.weights.items():
                gradient = gradients[name] + WEIGHT_DECAY.get(name, 0) * param
                first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient
                second_moments[name] = (
                    0.999 * second_moments[name] + 0.001 * gradient**2
                )
                param -= (
                    step_size
                    * first_moments[name]
                    / (np.sqrt(second_moments[name]) + 1e-8)
                )

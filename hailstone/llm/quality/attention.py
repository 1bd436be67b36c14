"""A small network that pools a bag of instances with gated attention."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from hailstone.llm.support.ragged import RaggedArray, lengths_to_offsets

_BAGS_PER_BATCH = 48
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.05


class ForwardPass(NamedTuple):
    """Forward pass activations. The first four fields are per instance, the last two per bag."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


class GatedAttention:
    """Weights each instance ``h`` within its bag by ``softmax(w . (tanh(V h) * sigmoid(U h)))``."""

    def __init__(self, features: int, hidden: int = 32, gates: int = 16, seed: int = 0):
        self._random = np.random.default_rng(seed)
        self.weights = {
            "encoder": self._initial(features, hidden),
            "encoder_bias": np.zeros(hidden, np.float32),
            "content": self._initial(hidden, gates),
            "gate": self._initial(hidden, gates),
            "attention": self._initial(gates),
            "output": np.zeros(hidden, np.float32),
            "output_bias": np.zeros(1, np.float32),
        }

    def forward(self, bags: RaggedArray) -> ForwardPass:
        """Score a batch of bags, each a matrix of instances. Bags must be non-empty."""
        weights = self.weights
        bag_starts = bags.offsets[:-1]
        bag_indices = bags.owners
        encoded = np.tanh(bags.values @ weights["encoder"] + weights["encoder_bias"])
        content = np.tanh(encoded @ weights["content"])
        gate = _sigmoid(encoded @ weights["gate"])
        energy = (content * gate) @ weights["attention"]
        attention = np.exp(
            energy - np.maximum.reduceat(energy, bag_starts)[bag_indices]
        )
        attention /= np.add.reduceat(attention, bag_starts)[bag_indices]
        pooled = np.add.reduceat(attention[:, None] * encoded, bag_starts)
        scores = _sigmoid(
            (pooled @ weights["output"] + weights["output_bias"]).astype(np.float64)
        )
        return ForwardPass(encoded, content, gate, attention, pooled, scores)

    def gradients(self, bags: RaggedArray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean cross-entropy loss with respect to each weight."""
        weights, bag_indices = self.weights, bags.owners
        encoded, content, gate, attention, pooled, scores = self.forward(bags)
        grad_logits = ((scores - labels) / len(labels)).astype(encoded.dtype)
        grad_instance_logits = grad_logits[bag_indices] * attention
        grad_energy = grad_instance_logits * (
            (encoded - pooled[bag_indices]) @ weights["output"]
        )
        grad_product = np.outer(grad_energy, weights["attention"])
        grad_content = grad_product * gate * (1 - content**2)
        grad_gate = grad_product * content * gate * (1 - gate)
        grad_preactivation = (1 - encoded**2) * (
            np.outer(grad_instance_logits, weights["output"])
            + grad_content @ weights["content"].T
            + grad_gate @ weights["gate"].T
        )
        return {
            "encoder": bags.values.T @ grad_preactivation,
            "encoder_bias": grad_preactivation.sum(axis=0),
            "content": encoded.T @ grad_content,
            "gate": encoded.T @ grad_gate,
            "attention": grad_energy @ (content * gate),
            "output": grad_logits @ pooled,
            "output_bias": grad_logits.sum(keepdims=True),
        }

    def fit(self, bags: Sequence[np.ndarray], labels: np.ndarray, steps: int) -> None:
        """Train with AdamW on random mini-batches, decaying the learning rate linearly to zero."""
        first_moments = {
            name: np.zeros_like(value) for name, value in self.weights.items()
        }
        second_moments = {
            name: np.zeros_like(value) for name, value in self.weights.items()
        }
        for step in range(1, steps + 1 if bags else 0):
            batch_indices = self._random.integers(len(bags), size=_BAGS_PER_BATCH)
            batch_bags = [bags[index] for index in batch_indices]
            batch = RaggedArray(
                np.vstack(batch_bags, dtype=np.float32),
                lengths_to_offsets(list(map(len, batch_bags))),
            )
            learning_rate = _LEARNING_RATE * (1 - (step - 1) / steps)
            for name, gradient in self.gradients(batch, labels[batch_indices]).items():
                first_moments[name] += 0.1 * (gradient - first_moments[name])
                second_moments[name] += 0.001 * (gradient**2 - second_moments[name])
                m_hat = first_moments[name] / (1 - 0.9**step)
                v_hat = second_moments[name] / (1 - 0.999**step)
                decay = _WEIGHT_DECAY * self.weights[name]
                self.weights[name] -= learning_rate * (
                    m_hat / (np.sqrt(v_hat) + 1e-8) + decay
                )

    def _initial(self, *shape: int) -> np.ndarray:
        return self._random.normal(0, shape[0] ** -0.5, shape).astype(np.float32)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2

"""Gated attention network for multiple instance learning from bag-level labels (Ilse, Tomczak and Welling, 2018)."""

from typing import NamedTuple

import numpy as np

from wardlake.llm.words import sizes_to_offsets, sizes_to_segment_ids, concat_ranges

ENCODING_SIZE, ATTENTION_SIZE = 24, 12
STEPS, BAGS_PER_STEP = 600, 96
LEARNING_RATE, WEIGHT_DECAY = 0.02, 2e-4
# Clip standardised features to this many standard deviations so an unseen outlier cannot dominate a score.
FEATURE_LIMIT = 8
# Added to every standard deviation to avoid amplifying features with near-zero variance in training.
MIN_STD_DEV = 0.02

Weights = dict[str, np.ndarray]


class Bags(NamedTuple):
    """A feature matrix with one row per instance, and the number of consecutive rows per bag. Bags must be non-empty."""

    instances: np.ndarray
    sizes: np.ndarray


class Activations(NamedTuple):
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    score: np.ndarray


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def forward(weights: Weights, bags: Bags) -> Activations:
    """Run the forward pass: encode instances, pool each bag with gated attention, and score the pooled encoding."""
    offsets = sizes_to_offsets(bags.sizes)[:-1]
    bag_ids = sizes_to_segment_ids(bags.sizes)
    encoded = np.tanh(bags.instances @ weights["encoder"] + weights["encoder_bias"])
    content = np.tanh(encoded @ weights["content"])
    gate = _sigmoid(encoded @ weights["gate"])
    attn_logits = (content * gate) @ weights["salience"]
    attention = np.exp(attn_logits - np.maximum.reduceat(attn_logits, offsets)[bag_ids])
    attention /= np.add.reduceat(attention, offsets)[bag_ids]
    pooled = np.add.reduceat(attention[:, None] * encoded, offsets)
    score = _sigmoid(pooled @ weights["output"] + weights["output_bias"])
    return Activations(encoded, content, gate, attention, pooled, score)


def gradients(weights: Weights, bags: Bags, labels: np.ndarray) -> Weights:
    """Compute the gradients of the mean cross-entropy loss by backpropagation."""
    encoded, content, gate, attention, pooled, score = forward(weights, bags)
    bag_ids = sizes_to_segment_ids(bags.sizes)
    d_output = (score - labels) / len(labels)
    d_pooled = d_output[bag_ids, None] * weights["output"]
    d_attn_logits = attention * ((encoded - pooled[bag_ids]) * d_pooled).sum(axis=1)
    d_product = d_attn_logits[:, None] * weights["salience"]
    d_content = d_product * gate * (1 - content**2)
    d_gate = d_product * content * gate * (1 - gate)
    d_encoded = (
        attention[:, None] * d_pooled
        + d_content @ weights["content"].T
        + d_gate @ weights["gate"].T
    )
    d_encoder = d_encoded * (1 - encoded**2)
    return {
        "encoder": bags.instances.T @ d_encoder,
        "encoder_bias": d_encoder.sum(axis=0),
        "content": encoded.T @ d_content,
        "gate": encoded.T @ d_gate,
        "salience": d_attn_logits @ (content * gate),
        "output": d_output @ pooled,
        "output_bias": d_output.sum(keepdims=True),
    }


def initial_weights(num_features: int, rng: np.random.Generator) -> Weights:
    """Initialize random weights with a zeroed output layer, so every bag initially scores 0.5."""
    shapes = {
        "encoder": (num_features, ENCODING_SIZE),
        "content": (ENCODING_SIZE, ATTENTION_SIZE),
        "gate": (ENCODING_SIZE, ATTENTION_SIZE),
        "salience": (ATTENTION_SIZE,),
    }
    random_weights = {
        name: rng.normal(0, shape[0] ** -0.5, shape) for name, shape in shapes.items()
    }
    zero_init_sizes = {
        "encoder_bias": ENCODING_SIZE,
        "output": ENCODING_SIZE,
        "output_bias": 1,
    }
    return random_weights | {
        name: np.zeros(size) for name, size in zero_init_sizes.items()
    }


class AttentionNetwork(NamedTuple):
    mean: np.ndarray
    deviation: np.ndarray
    weights: Weights

    def standardised(self, instances: np.ndarray) -> np.ndarray:
        return ((instances - self.mean) / self.deviation).clip(
            -FEATURE_LIMIT, FEATURE_LIMIT
        )

    def apply(self, bags: Bags) -> Activations:
        return forward(
            self.weights, Bags(self.standardised(bags.instances), bags.sizes)
        )


def fit_network(bags: Bags, labels: np.ndarray, seed: int = 0) -> AttentionNetwork:
    """Train with Adam on random mini-batches of bags. With no training data, the network scores every bag 0.5."""
    rng = np.random.default_rng(seed)
    num_features = bags.instances.shape[1]
    weights = initial_weights(num_features, rng)
    if not len(labels):
        return AttentionNetwork(np.zeros(num_features), np.ones(num_features), weights)
    std_dev = bags.instances.std(axis=0) + MIN_STD_DEV
    network = AttentionNetwork(
        bags.instances.mean(axis=0, dtype=float), std_dev, weights
    )

    offsets = sizes_to_offsets(bags.sizes)
    first_moment = dict.fromkeys(weights, 0.0)
    second_moment = dict.fromkeys(weights, 0.0)
    for step in range(1, STEPS + 1):
        batch_indices = rng.choice(
            len(labels), min(BAGS_PER_STEP, len(labels)), replace=False
        )
        sizes = bags.sizes[batch_indices]
        batch = Bags(
            network.standardised(
                bags.instances[concat_ranges(offsets[batch_indices], sizes)]
            ),
            sizes,
        )
        step_size = (
            LEARNING_RATE
            * (1 - (step - 1) / STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for name, gradient in gradients(weights, batch, labels[batch_indices]).items():
            gradient = gradient + WEIGHT_DECAY * weights[name]
            first_moment[name] = 0.9 * first_moment[name] + 0.1 * gradient
            second_moment[name] = 0.999 * second_moment[name] + 0.001 * gradient**2
            weights[name] -= (
                step_size * first_moment[name] / (np.sqrt(second_moment[name]) + 1e-8)
            )
    return network

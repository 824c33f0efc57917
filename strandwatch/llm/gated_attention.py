"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

A *bag* is a document and its *instances* are passages. Only bags have labels. Bags are passed as one
matrix with a row per instance, plus an array of bag sizes. Every bag must have at least one instance.
"""

from typing import NamedTuple

import numpy as np

from strandwatch.llm.text_batches import segment_positions

HIDDEN, ATTENTION = 24, 12
BAGS_PER_STEP = 128
LEARNING_RATE, WEIGHT_DECAY = 0.01, 0.002


class Network(NamedTuple):
    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    head: np.ndarray
    head_bias: np.ndarray


class ForwardPass(NamedTuple):
    """Forward-pass activations. ``pooled`` and ``scores`` are per bag; the other fields are per instance."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    weights: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def init_network(n_features: int, rng: np.random.Generator) -> Network:
    """Initialize a network with random weights and a zeroed output layer, so that every bag scores 0.5."""

    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(scale=0.5 / np.sqrt(shape[0]), size=shape)

    attention_params = (
        init_weights(HIDDEN, ATTENTION),
        init_weights(HIDDEN, ATTENTION),
        init_weights(ATTENTION),
    )
    return Network(
        init_weights(n_features, HIDDEN),
        np.zeros(HIDDEN),
        *attention_params,
        np.zeros(HIDDEN),
        np.zeros(1)
    )


def forward(
    network: Network, instances: np.ndarray, bag_sizes: np.ndarray
) -> ForwardPass:
    bag_offsets = np.cumsum(bag_sizes) - bag_sizes
    encoded = np.tanh(instances @ network.encoder + network.encoder_bias)
    content = np.tanh(encoded @ network.content)
    gate = _sigmoid(encoded @ network.gate)
    logits = (content * gate) @ network.attention
    weights = np.exp(
        logits - np.repeat(np.maximum.reduceat(logits, bag_offsets), bag_sizes)
    )
    weights /= np.repeat(np.add.reduceat(weights, bag_offsets), bag_sizes)
    pooled = np.add.reduceat(weights[:, None] * encoded, bag_offsets)
    return ForwardPass(
        encoded,
        content,
        gate,
        weights,
        pooled,
        _sigmoid(pooled @ network.head + network.head_bias),
    )


def gradient(
    network: Network, instances: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
) -> Network:
    """Compute the gradient of the mean cross-entropy loss over the bags."""
    encoded, content, gate, weights, pooled, scores = forward(
        network, instances, bag_sizes
    )
    error = (scores - labels) / len(labels)
    grad_pooled = np.repeat(np.outer(error, network.head), bag_sizes, axis=0)
    grad_logits = weights * (
        (encoded - np.repeat(pooled, bag_sizes, axis=0)) * grad_pooled
    ).sum(axis=1)
    grad_product = np.outer(grad_logits, network.attention)
    grad_content = grad_product * gate * (1 - content**2)
    grad_gate = grad_product * content * gate * (1 - gate)
    grad_encoded = (
        weights[:, None] * grad_pooled
        + grad_content @ network.content.T
        + grad_gate @ network.gate.T
    )
    grad_encoded *= 1 - encoded**2
    return Network(
        encoder=instances.T @ grad_encoded,
        encoder_bias=grad_encoded.sum(axis=0),
        content=encoded.T @ grad_content,
        gate=encoded.T @ grad_gate,
        attention=(content * gate).T @ grad_logits,
        head=pooled.T @ error,
        head_bias=error.sum(keepdims=True),
    )


def train(
    instances: np.ndarray,
    bag_sizes: np.ndarray,
    labels: np.ndarray,
    n_steps: int,
    seed: int,
) -> Network:
    """Train all layers jointly with Adam and linear learning-rate decay. With no bags, the network stays untrained."""
    rng = np.random.default_rng(seed)
    bag_offsets = np.cumsum(bag_sizes) - bag_sizes
    network = init_network(instances.shape[1], rng)
    network.head_bias[:] = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step in range(1, n_steps + 1 if len(labels) else 0):
        bag_idx = rng.integers(len(labels), size=BAGS_PER_STEP)
        instance_idx = np.repeat(
            bag_offsets[bag_idx], bag_sizes[bag_idx]
        ) + segment_positions(bag_sizes[bag_idx])
        grads = gradient(
            network, instances[instance_idx], bag_sizes[bag_idx], labels[bag_idx]
        )
        step_size = (
            LEARNING_RATE
            * (1 - step / n_steps)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for param, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            # Skip weight decay for attention: it must become sharp enough to select one instance from a large bag.
            grad = grad if param is network.attention else grad + WEIGHT_DECAY * param
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network

"""A byte-level convolutional network in NumPy.

Each text is split into overlapping chunks. Each chunk passes through a byte embedding, a 1D convolution, max pooling
and a hidden layer. The resulting features are mean- and max-pooled across chunks and fed to an output layer that
produces one probability per text.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tillwatch.llm.batches import flatten_bytes, explode_counts, sizes_to_offsets

PADDING_ID = 256
EMBEDDING_DIM = 8
FILTER_BYTES = 4
NUM_FILTERS = 32
HIDDEN_DIM = 16
# Adjacent chunks overlap by more than the filter width, so every window is fully contained in at least one chunk.
CHUNK_WINDOWS = 256
CHUNK_BYTES = CHUNK_WINDOWS + FILTER_BYTES - 1
CHUNK_STRIDE = 248
_CHUNK_BATCH_SIZE = 32

Weights = dict[str, np.ndarray]


class Chunks:
    """Overlapping text chunks. The last is aligned to the end of its text; only texts under one chunk are padded."""

    def __init__(self, texts: pa.Array):
        data, offsets = flatten_bytes(texts)
        sizes = np.diff(offsets)
        max_starts = np.maximum(sizes - CHUNK_BYTES, 0)
        self.counts = 1 - (-max_starts // CHUNK_STRIDE)
        self.firsts = sizes_to_offsets(self.counts)[:-1]
        self.owners, chunk_indices = explode_counts(self.counts)
        self._starts = offsets[self.owners] + np.minimum(
            chunk_indices * CHUNK_STRIDE, max_starts[self.owners]
        )
        self._sizes = sizes[self.owners]
        self._views = sliding_window_view(np.pad(data, (0, CHUNK_BYTES)), CHUNK_BYTES)

    def __iter__(self) -> Iterator[np.ndarray]:
        """Yield batches of token IDs with shape (positions, chunks)."""
        for start in range(0, len(self.owners), _CHUNK_BATCH_SIZE):
            batch = slice(start, start + _CHUNK_BATCH_SIZE)
            token_ids = self._views[self._starts[batch]].T.astype(np.intp, order="C")
            if self._sizes[batch].min() < CHUNK_BYTES:
                token_ids[np.arange(CHUNK_BYTES)[:, None] >= self._sizes[batch]] = (
                    PADDING_ID
                )
            yield token_ids


def init_weights(seed: int) -> Weights:
    """Initialize random weights with a zeroed output layer, so an untrained network predicts 0.5."""
    rng = np.random.default_rng(seed)
    fan_in = FILTER_BYTES * EMBEDDING_DIM
    weights = {
        "embedding": rng.normal(size=(PADDING_ID + 1, EMBEDDING_DIM)) * 0.5,
        "filters": rng.normal(size=(fan_in, NUM_FILTERS)) / np.sqrt(fan_in),
        "filter_bias": np.full(NUM_FILTERS, -1.0),
        "hidden": rng.normal(size=(NUM_FILTERS, HIDDEN_DIM)) / np.sqrt(NUM_FILTERS),
        "hidden_bias": np.zeros(HIDDEN_DIM),
        "output": np.zeros(2 * HIDDEN_DIM),
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def probabilities(weights: Weights, texts: pa.Array) -> np.ndarray:
    """Predict the probability of label 1 for each text."""
    chunks = Chunks(texts)
    max_activations = np.concatenate(
        [_convolve(weights, token_ids).max(axis=0) for token_ids in chunks]
    )
    return _ClassifierHead(weights, max_activations, chunks).probability


def compute_gradients(
    weights: Weights, texts: pa.Array, labels: np.ndarray, sample_weights: np.ndarray
) -> Weights:
    """Compute the gradients of the sample-weighted log loss."""
    chunks = Chunks(texts)
    window_tokens = np.concatenate(
        [_find_max_activation_windows(weights, token_ids) for token_ids in chunks]
    )
    windows = weights["embedding"][window_tokens].reshape(
        len(window_tokens), NUM_FILTERS, -1
    )
    head = _ClassifierHead(
        weights, np.einsum("cfi,if->cf", windows, weights["filters"]), chunks
    )

    grad_output = (head.probability - labels) * sample_weights
    grad_mean, grad_max = np.split(np.outer(grad_output, weights["output"]), 2, axis=1)
    is_maximum = head.hidden == head.maxima[chunks.owners]
    grad_max = grad_max / np.add.reduceat(is_maximum, chunks.firsts)
    grad_hidden = (grad_mean / chunks.counts[:, None])[chunks.owners] + grad_max[
        chunks.owners
    ] * is_maximum
    grad_hidden *= 1 - np.square(head.hidden)
    grad_pooled = grad_hidden @ weights["hidden"].T
    # Accumulate gradients by (token, offset, filter) to derive both the embedding and filter gradients.
    flat_indices = (
        window_tokens * FILTER_BYTES + np.arange(FILTER_BYTES)
    ) * NUM_FILTERS + np.arange(NUM_FILTERS)[:, None]
    grad_sums = np.bincount(
        flat_indices.ravel(),
        np.repeat(grad_pooled, FILTER_BYTES),
        (PADDING_ID + 1) * FILTER_BYTES * NUM_FILTERS,
    )
    grad_sums = grad_sums.reshape(PADDING_ID + 1, FILTER_BYTES, NUM_FILTERS)
    return {
        "embedding": np.einsum(
            "sof,oef->se",
            grad_sums,
            weights["filters"].reshape(FILTER_BYTES, EMBEDDING_DIM, NUM_FILTERS),
        ),
        "filters": np.einsum("sof,se->oef", grad_sums, weights["embedding"]).reshape(
            -1, NUM_FILTERS
        ),
        "filter_bias": grad_pooled.sum(axis=0),
        "hidden": head.pooled.T @ grad_hidden,
        "hidden_bias": grad_hidden.sum(axis=0),
        "output": head.summary.T @ grad_output,
        "output_bias": grad_output.sum(keepdims=True),
    }


def fit(
    texts: pa.Array,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    steps: int,
    batch_size: int,
    lr: float,
    seed: int,
) -> Weights:
    """Train with Adam on random mini-batches of full texts, with the learning rate decaying linearly to 0."""
    weights = init_weights(seed)
    rng = np.random.default_rng(seed)
    first_moments, second_moments = (
        {name: np.zeros_like(values) for name, values in weights.items()}
        for _ in range(2)
    )
    for step in range(1, steps + 1 if len(texts) else 0):
        rows = rng.integers(len(texts), size=batch_size)
        loss_weights = sample_weights[rows] / sample_weights.mean() / batch_size
        step_size = (
            lr * (1 - (step - 1) / steps) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        )
        for name, grad in compute_gradients(
            weights, texts.take(rows), labels[rows], loss_weights
        ).items():
            first_moments[name] += 0.1 * (grad - first_moments[name])
            second_moments[name] += 0.01 * (np.square(grad) - second_moments[name])
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
    return weights


class _ClassifierHead:
    """Forward pass from the max-pooled filter activations to the output probability."""

    def __init__(self, weights: Weights, max_activations: np.ndarray, chunks: Chunks):
        self.pooled = max_activations.astype(np.float64) + weights["filter_bias"]
        self.hidden = np.tanh(self.pooled @ weights["hidden"] + weights["hidden_bias"])
        self.maxima = np.maximum.reduceat(self.hidden, chunks.firsts)
        self.summary = np.hstack(
            [
                np.add.reduceat(self.hidden, chunks.firsts) / chunks.counts[:, None],
                self.maxima,
            ]
        )
        self.probability = 0.5 + 0.5 * np.tanh(
            0.5 * (self.summary @ weights["output"] + weights["output_bias"])
        )


def _convolve(weights: Weights, token_ids: np.ndarray) -> np.ndarray:
    """Return the convolution activations with shape (positions, chunks, filters)."""
    windows = weights["embedding"].take(
        sliding_window_view(token_ids, FILTER_BYTES, axis=0), axis=0
    )
    return (
        windows.reshape(-1, FILTER_BYTES * EMBEDDING_DIM) @ weights["filters"]
    ).reshape(CHUNK_WINDOWS, -1, NUM_FILTERS)


def _find_max_activation_windows(weights: Weights, token_ids: np.ndarray) -> np.ndarray:
    """Return the tokens in each filter's argmax window, shaped (chunks, filters, offsets). Only these get gradients."""
    positions = _convolve(weights, token_ids).argmax(axis=0)
    return token_ids[
        positions[:, :, None] + np.arange(FILTER_BYTES),
        np.arange(len(positions))[:, None, None],
    ]

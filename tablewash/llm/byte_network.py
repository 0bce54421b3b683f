"""A small byte-level convolutional neural network for binary text classification.

Each text is split into overlapping chunks. A chunk passes through a byte embedding, a 1D
convolution, max pooling and a hidden layer. The logit is computed from the mean of the chunk
features, so training can approximate a text by sampling a few of its chunks.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tablewash.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from tablewash.llm.words import text_bytes

CHUNK_BYTES = 96
FILTER_BYTES = 6

_EMBEDDING, _FILTERS, _HIDDEN = 8, 32, 16
_PADDING = 256
_CHUNKS_PER_STEP = 32
_BATCH_TEXTS, _CHUNKS_PER_TEXT = 24, 5

# Label smoothing keeps the network from saturating on a small training set.
_LABEL_SMOOTHING = 0.02


class Chunks:
    """Fixed-size byte chunks of texts, overlapping so that every filter position is covered."""

    def __init__(self, texts: pa.Array) -> None:
        data, offsets = text_bytes(texts)
        stride = CHUNK_BYTES - FILTER_BYTES + 1
        last_starts = np.maximum(np.diff(offsets) - CHUNK_BYTES, 0)
        self.counts = -(-last_starts // stride) + 1
        self.firsts = lengths_to_offsets(self.counts)[:-1]
        rows = lengths_to_segment_ids(self.counts)
        relative_starts = np.minimum(
            concat_ranges(0, self.counts) * stride, last_starts[rows]
        )
        self._starts = offsets[rows] + relative_starts
        self._lengths = np.diff(offsets)[rows]
        padded = np.frombuffer(data + bytes(CHUNK_BYTES), np.uint8)
        self._from_byte = sliding_window_view(padded, CHUNK_BYTES)

    def symbols(self, chunk_indices: np.ndarray | slice) -> np.ndarray:
        """Return one column of byte IDs per selected chunk, padding texts shorter than a chunk."""
        byte_ids = self._from_byte[self._starts[chunk_indices]].T.astype(
            np.intp, order="C"
        )
        byte_ids[np.arange(CHUNK_BYTES)[:, None] >= self._lengths[chunk_indices]] = (
            _PADDING
        )
        return byte_ids


class ByteNetwork(NamedTuple):
    """The network's weights. The same structure is used to hold their gradients."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def logits(self, texts: pa.Array) -> np.ndarray:
        """Return the log-odds of label 1 for each text, averaged over all its chunks."""
        chunks = Chunks(texts)
        pooled = np.empty((chunks.counts.sum(), _FILTERS), self.filters.dtype)
        for start in range(0, len(pooled), _CHUNKS_PER_STEP):
            batch_slice = slice(start, start + _CHUNKS_PER_STEP)
            pooled[batch_slice] = self.convolve(chunks.symbols(batch_slice))[1].max(
                axis=0
            )
        chunk_logits = self.features(pooled.astype(np.float64)) @ self.output
        return (
            np.add.reduceat(chunk_logits, chunks.firsts) / chunks.counts
            + self.output_bias
        )

    def convolve(self, byte_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded windows and filter activations, indexed by position and chunk."""
        byte_windows = sliding_window_view(byte_ids, FILTER_BYTES, axis=0)
        windows = self.embeddings.take(byte_windows, axis=0).reshape(
            -1, len(self.filters)
        )
        shape = (*byte_windows.shape[:2], -1)
        return windows.reshape(shape), (windows @ self.filters).reshape(shape)

    def features(self, pooled: np.ndarray) -> np.ndarray:
        """Apply the hidden layer to each chunk's max-pooled activations."""
        return np.tanh((pooled + self.filter_bias) @ self.hidden + self.hidden_bias)

    def gradient(self, byte_ids: np.ndarray, labels: np.ndarray) -> ByteNetwork:
        """Compute the gradient of the mean cross-entropy loss.

        Each label must correspond to the same number of consecutive chunks.
        """
        windows, activations = self.convolve(byte_ids)
        max_positions = activations.argmax(axis=0)
        chunk_indices = np.arange(byte_ids.shape[1])[:, None]
        pooled = activations.max(axis=0)
        features = self.features(pooled)
        mean_features = features.reshape(len(labels), -1, _HIDDEN).mean(axis=1)
        grad_logits = (
            sigmoid(mean_features @ self.output + self.output_bias) - labels
        ) / len(labels)

        chunks_per_text = len(features) // len(labels)
        grad_hidden = np.outer(
            grad_logits.repeat(chunks_per_text) / chunks_per_text, self.output
        ) * (1 - features**2)
        grad_pooled = grad_hidden @ self.hidden.T
        # Max pooling propagates the gradient only to the window with the highest activation.
        grad_windows = grad_pooled[:, :, None] * self.filters.T
        byte_windows = sliding_window_view(byte_ids, FILTER_BYTES, axis=0)[
            max_positions, chunk_indices
        ]
        flat_indices = byte_windows[..., None] * _EMBEDDING + np.arange(_EMBEDDING)
        grad_embeddings = np.bincount(
            flat_indices.ravel(), grad_windows.ravel(), self.embeddings.size
        )
        return ByteNetwork(
            embeddings=grad_embeddings.reshape(self.embeddings.shape),
            filters=np.einsum(
                "cfw,cf->wf", windows[max_positions, chunk_indices], grad_pooled
            ),
            filter_bias=grad_pooled.sum(axis=0),
            hidden=(pooled + self.filter_bias).T @ grad_hidden,
            hidden_bias=grad_hidden.sum(axis=0),
            output=grad_logits @ mean_features,
            output_bias=grad_logits.sum(keepdims=True),
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def init_network(rng: np.random.Generator) -> ByteNetwork:
    """Initialize random weights with a zeroed output layer, so that every logit starts at 0."""

    def sample_normal(std: float, *shape: int) -> np.ndarray:
        return rng.normal(0, std, shape).astype(np.float32)

    fan_in = FILTER_BYTES * _EMBEDDING
    return ByteNetwork(
        embeddings=sample_normal(0.3, _PADDING + 1, _EMBEDDING),
        filters=sample_normal(fan_in**-0.5, fan_in, _FILTERS),
        # Offset the typical max-pooled activation of a random filter to centre the features.
        filter_bias=np.full(_FILTERS, -0.7, np.float32),
        hidden=sample_normal(_FILTERS**-0.5, _FILTERS, _HIDDEN),
        hidden_bias=np.zeros(_HIDDEN, np.float32),
        output=np.zeros(_HIDDEN, np.float32),
        output_bias=np.zeros(1, np.float32),
    )


def fit_network(
    texts: pa.Array, labels: np.ndarray, num_steps: int, rng: np.random.Generator
) -> ByteNetwork:
    """Train with Adam (Kingma and Ba, 2015) on mini-batches balanced between labels 0 and 1."""
    network, chunks = init_network(rng), Chunks(texts)
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step, learning_rate in enumerate(
        np.linspace(0.01, 0, num_steps, endpoint=False), 1
    ):
        rows = np.concatenate(
            [rng.choice(indices, _BATCH_TEXTS // 2) for indices in class_indices]
        )
        chunk_rows = rows.repeat(_CHUNKS_PER_TEXT)
        byte_ids = chunks.symbols(
            chunks.firsts[chunk_rows] + rng.integers(chunks.counts[chunk_rows])
        )
        grads = network.gradient(
            byte_ids, abs(labels[rows] - _LABEL_SMOOTHING).astype(np.float32)
        )
        learning_rate *= np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        for weights, grad, m, v in zip(
            network, grads, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (grad - m)
            v += 0.001 * (grad**2 - v)
            weights -= learning_rate * m / (np.sqrt(v) + 1e-8)
    return network

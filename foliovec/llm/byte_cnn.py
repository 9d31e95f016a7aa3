"""A small convolutional network over raw bytes, in NumPy.

Each text is split into overlapping chunks. Each chunk passes through a convolution, max pooling
and a hidden layer to produce a logit. The text's logit is the mean of its chunk logits.
"""

from typing import NamedTuple

import numpy as np

CHUNK_BYTES = 256
_CHUNK_STRIDE = 224
# Padding symbol for texts shorter than one chunk.
_PADDING = 256
_WIDTH, _FILTERS, _HIDDEN = 4, 32, 16
_CHUNKS_PER_BATCH = 16

STEP_TEXTS, STEP_CHUNKS = 48, 3
_LEARNING_RATE = 0.02


class ByteConvNet(NamedTuple):
    """Model weights. Bytes are one-hot, so a filter has one weight per offset and byte value."""

    filters: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    vote_weights: np.ndarray
    vote_bias: np.ndarray

    def probabilities(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each text between `bounds`, using all chunks."""
        text_indices, starts = chunk_starts(bounds)
        chunk_logits = np.empty(len(starts))
        for batch_start in range(0, len(starts), _CHUNKS_PER_BATCH):
            batch = slice(batch_start, batch_start + _CHUNKS_PER_BATCH)
            chunks = extract_chunks(
                data, starts[batch], bounds[text_indices[batch] + 1]
            )
            chunk_logits[batch] = (
                self._hidden(self._responses(chunks).max(0)) @ self.vote_weights
            )
        return _sigmoid(
            np.bincount(text_indices, chunk_logits) / np.bincount(text_indices)
            + self.vote_bias
        )

    def gradients(self, chunks: np.ndarray, labels: np.ndarray) -> "ByteConvNet":
        """Return the gradients of the mean log loss for `chunks` of shape (text, chunk, byte)."""
        chunks_per_text = chunks.shape[1]
        flat_chunks = chunks.reshape(-1, CHUNK_BYTES)
        responses = self._responses(flat_chunks)
        pooled = responses.max(0)
        hidden = self._hidden(pooled)
        logits = (hidden @ self.vote_weights).reshape(-1, chunks_per_text).mean(
            1
        ) + self.vote_bias

        grad_logits = np.repeat(
            (_sigmoid(logits) - labels) / len(flat_chunks), chunks_per_text
        )
        grad_hidden = np.outer(grad_logits, self.vote_weights) * (1 - hidden**2)
        grad_pooled = grad_hidden @ self.hidden_weights.T
        grad_filters = np.zeros_like(self.filters)
        max_positions = (responses == pooled).argmax(0)
        for offset in range(_WIDTH):
            symbols = np.take_along_axis(flat_chunks, max_positions + offset, 1)
            np.add.at(grad_filters[offset], (symbols, np.arange(_FILTERS)), grad_pooled)
        grad_bias = grad_logits.sum(keepdims=True)
        return ByteConvNet(
            grad_filters,
            pooled.T @ grad_hidden,
            grad_hidden.sum(0),
            grad_logits @ hidden,
            grad_bias,
        )

    def _responses(self, chunks: np.ndarray) -> np.ndarray:
        """Return the convolution output with shape (position, chunk, filter)."""
        symbols = np.ascontiguousarray(chunks.T, np.intp)
        num_positions = CHUNK_BYTES - _WIDTH + 1
        responses = self.filters[0].take(symbols[:num_positions], 0)
        for offset in range(1, _WIDTH):
            responses += self.filters[offset].take(
                symbols[offset : offset + num_positions], 0
            )
        return responses

    def _hidden(self, pooled: np.ndarray) -> np.ndarray:
        return np.tanh(pooled @ self.hidden_weights + self.hidden_bias)


def chunk_starts(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and start offset of every chunk.

    Each text has at least one chunk, and its last chunk ends where the text ends.
    """
    max_offsets = np.maximum(np.diff(bounds) - CHUNK_BYTES, 0)
    counts = 1 + (max_offsets + _CHUNK_STRIDE - 1) // _CHUNK_STRIDE
    text_indices = np.repeat(np.arange(len(counts)), counts)
    chunk_indices = (
        np.arange(len(text_indices)) - (np.cumsum(counts) - counts)[text_indices]
    )
    return text_indices, bounds[text_indices] + np.minimum(
        chunk_indices * _CHUNK_STRIDE, max_offsets[text_indices]
    )


def extract_chunks(
    data: np.ndarray, starts: np.ndarray, text_ends: np.ndarray
) -> np.ndarray:
    """Return one padded row of symbols for each chunk offset in `starts`."""
    offsets = starts[:, None] + np.arange(CHUNK_BYTES)
    in_bounds = offsets < text_ends[:, None]
    chunks = np.full(offsets.shape, _PADDING, np.int16)
    chunks[in_bounds] = data[offsets[in_bounds]]
    return chunks


def sample_chunks(
    text: bytes, num_samples: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Draw `num_samples` samples of `STEP_CHUNKS` chunks from a text, uniformly with replacement.

    Returns the distinct sampled chunks and each sample's indices into them.
    """
    _, starts = chunk_starts(np.array([0, len(text)]))
    sampled_starts = np.random.default_rng(seed).choice(
        starts, (num_samples, STEP_CHUNKS)
    )
    starts, chunk_indices = np.unique(sampled_starts, return_inverse=True)
    return (
        extract_chunks(np.frombuffer(text, np.uint8), starts, np.array([len(text)])),
        chunk_indices,
    )


def train(
    chunks: np.ndarray,
    chunk_indices: np.ndarray,
    labels: np.ndarray,
    steps: int,
    seed: int = 0,
) -> ByteConvNet:
    """Train with Adam. Each row of `chunk_indices` selects `chunks` from one labelled text.

    Each step uses a batch of `STEP_TEXTS` shuffled rows. With no training rows, every score is 0.5.
    """
    rng = np.random.default_rng(seed)
    model = ByteConvNet(
        rng.normal(0, 0.1, (_WIDTH, _PADDING + 1, _FILTERS)).astype(np.float32),
        rng.normal(0, _FILTERS**-0.5, (_FILTERS, _HIDDEN)),
        np.zeros(_HIDDEN),
        np.zeros(_HIDDEN),
        np.zeros(1),
    )
    moments = [(np.zeros_like(weights), np.zeros_like(weights)) for weights in model]
    batches = np.resize(
        rng.permutation(len(labels)), (steps if len(labels) else 0, STEP_TEXTS)
    )
    for step, batch in enumerate(batches, 1):
        gradients = model.gradients(chunks[chunk_indices[batch]], labels[batch])
        step_size = (
            _LEARNING_RATE
            * (1 - step / (steps + 1))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, gradient, (first_moment, second_moment) in zip(
            model, gradients, moments, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return model


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)

"""A small byte-level convolutional network for text classification.

The text is split into overlapping chunks. Each chunk is convolved with learned filters and max-pooled, a hidden layer
maps the pooled features to the chunk's logit, and the sigmoid of the mean logit is the text's probability.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from hearthgrid.llm.training import Adam, sigmoid

CHUNK_BYTES = 256
# Chunks overlap by more than the filter width, so every receptive field fits entirely within some chunk.
CHUNK_STRIDE = 240
FILTER_WIDTH = 5
NUM_FILTERS = 32
HIDDEN_UNITS = 16
# Two special symbols follow the 256 byte values. PADDING fills short chunks. ECHO replaces the first byte of any 8-byte
# sequence already seen up to REPEAT_LOOKBACK bytes earlier, because narrow filters cannot detect repetition alone.
PADDING, ECHO, SYMBOLS = 256, 257, 258
REPEAT_LOOKBACK = 24
# Number of chunks convolved at once. Bounds memory use and keeps the feature maps in the CPU cache.
CHUNKS_PER_BATCH = 24
# Number of texts sampled per training step, and number of chunks sampled from each text.
VISITS_PER_STEP, CHUNKS_PER_VISIT = 32, 2


def cut_chunks(text: bytes) -> np.ndarray:
    """Split text into overlapping chunks covering every byte, one per row. The last is aligned to the text's end."""
    last_start = max(len(text) - CHUNK_BYTES, 0)
    starts = [*range(0, last_start, CHUNK_STRIDE), last_start]
    joined = b"".join(text[start : start + CHUNK_BYTES] for start in starts)
    return np.frombuffer(joined, np.uint8).reshape(len(starts), -1)


def encode_chunks(chunks: np.ndarray) -> np.ndarray:
    """Encode equal-length byte chunks as network input, adding padding and marking repeated sequences."""
    num_chunks, length = chunks.shape
    symbols = np.full((num_chunks, CHUNK_BYTES), PADDING, np.uint16)
    symbols[:, :length] = chunks
    if length > 8:
        ngrams = np.ndarray(
            (length - 7, num_chunks), np.uint64, chunks, strides=(1, length)
        ).copy()
        is_repeat = np.zeros(ngrams.shape, bool)
        for lag in range(1, REPEAT_LOOKBACK + 1):
            is_repeat[lag:] |= ngrams[lag:] == ngrams[:-lag]
        symbols[:, : length - 7][is_repeat.T] = ECHO
    return symbols


@dataclass(frozen=True)
class ByteNetwork:
    """Network weights. `filters[k, s]` is the contribution of symbol s at kernel offset k to each filter's output."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> Self:
        """Initialize with random filters and a zeroed output layer, so that every text gets a probability of 0.5."""
        return cls(
            filters=0.1
            * rng.standard_normal((FILTER_WIDTH, SYMBOLS, NUM_FILTERS), np.float32),
            hidden=NUM_FILTERS**-0.5
            * rng.standard_normal((NUM_FILTERS, HIDDEN_UNITS), np.float32),
            hidden_bias=np.zeros(HIDDEN_UNITS, np.float32),
            output=np.zeros(HIDDEN_UNITS, np.float32),
            output_bias=np.zeros(1, np.float32),
        )

    def weights(self) -> list[np.ndarray]:
        return [
            self.filters,
            self.hidden,
            self.hidden_bias,
            self.output,
            self.output_bias,
        ]

    def _responses(self, chunks: np.ndarray) -> np.ndarray:
        """Compute feature maps shaped (position, chunk, filter). Convolving one-hot input is a sum of table lookups."""
        symbols = chunks.T.astype(np.intp, order="C")
        num_positions = CHUNK_BYTES - FILTER_WIDTH + 1
        feature_maps = self.filters[0].take(symbols[:num_positions], axis=0)
        for offset in range(1, FILTER_WIDTH):
            feature_maps += self.filters[offset].take(
                symbols[offset : offset + num_positions], axis=0
            )
        # Mask padding-only positions out of max pooling. Keep the first so that an empty chunk still has a value.
        if (is_padding := symbols[1:num_positions] == PADDING).any():
            feature_maps[1:][is_padding] = -np.inf
        return feature_maps

    def _activations(self, pooled: np.ndarray) -> np.ndarray:
        return np.tanh(pooled @ self.hidden + self.hidden_bias)

    def probability(self, text: bytes) -> float:
        chunks, logit_sum = cut_chunks(text), 0.0
        for start in range(0, len(chunks), CHUNKS_PER_BATCH):
            pooled = self._responses(
                encode_chunks(chunks[start : start + CHUNKS_PER_BATCH])
            ).max(axis=0)
            logit_sum += float((self._activations(pooled) @ self.output).sum())
        return float(sigmoid(logit_sum / len(chunks) + float(self.output_bias[0])))

    def gradients(self, texts: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute mean cross-entropy gradients, ordered like `weights`. All texts must have the same chunk count."""
        chunks = texts.reshape(-1, CHUNK_BYTES)
        feature_maps = self._responses(chunks)
        pooled = feature_maps.max(axis=0)
        activations = self._activations(pooled)
        logits = (activations @ self.output).reshape(len(texts), -1).mean(
            axis=1
        ) + self.output_bias

        grad_logits = np.repeat(
            (sigmoid(logits) - labels) / len(chunks), texts.shape[1]
        )
        grad_hidden = np.outer(grad_logits, self.output) * (1 - activations**2)
        grad_pooled = grad_hidden @ self.hidden.T
        # Max pooling propagates the gradient only to the symbols at each filter's argmax position.
        max_positions = (feature_maps == pooled).argmax(axis=0)
        grad_filters = np.zeros(self.filters.shape)
        for offset in range(FILTER_WIDTH):
            symbols = np.take_along_axis(chunks, max_positions + offset, axis=1)
            np.add.at(
                grad_filters[offset], (symbols, np.arange(NUM_FILTERS)), grad_pooled
            )
        return [
            grad_filters,
            pooled.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            grad_logits @ activations,
            grad_logits.sum(),
        ]


def train(samples: np.ndarray, labels: np.ndarray, seed: int) -> ByteNetwork:
    """Train the network for one shuffled epoch on symbols shaped (sample, chunk, position)."""
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(rng)
    optimiser = Adam(network.weights())
    order = rng.permutation(len(samples))
    for start in range(0, len(samples), VISITS_PER_STEP):
        batch = order[start : start + VISITS_PER_STEP]
        optimiser.step(
            network.gradients(samples[batch], labels[batch]),
            rate=0.02 * (1 - start / len(samples)),
        )
    return network

"""A small convolutional classifier for byte windows, implemented in NumPy.

The network consists of a byte embedding, convolution filters of several widths, global max
pooling and a softmax output layer (Kim, "Convolutional Neural Networks for Sentence
Classification", 2014). Narrow filters are zero-padded so all widths share one matrix product.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_PADDING = 0
# Windows per matrix product, kept small so that the result fits in the CPU cache.
_WINDOWS_PER_PRODUCT = 32
# Adam decay rates (beta1, beta2) for the first and second moments of the gradient.
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.999


@dataclass(frozen=True)
class NetworkConfig:
    """Network architecture and training hyperparameters."""

    window: int = 128
    embedding_size: int = 8
    filter_widths: tuple[int, ...] = (2, 3, 5)
    filters_per_width: int = 16
    steps: int = 400
    batch_size: int = 64
    learning_rate: float = 0.02
    seed: int = 0

    @property
    def window_bytes(self) -> int:
        """The window size plus the trailing bytes needed at the last filter position."""
        return self.window + max(self.filter_widths) - 1


def extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: int
) -> np.ndarray:
    """Return a row of ``size`` bytes per start offset, padded from the matching end offset."""
    padded = np.concatenate([data, np.full(size, _PADDING, np.uint8)])
    windows = sliding_window_view(padded, size)[starts]
    windows[np.arange(size) >= (ends - starts)[:, None]] = _PADDING
    return windows


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


class ByteNetwork(NamedTuple):
    """Network weights or gradients. ``filters`` has shape (width, embedding_size, n_filters)."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def _grams(self, windows: np.ndarray) -> np.ndarray:
        """Return the byte n-grams to convolve, with shape (n_positions, n_windows, width)."""
        return sliding_window_view(windows.T, len(self.filters), axis=0)

    def _responses(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the convolution outputs, with shape (n_positions, n_windows, n_filters)."""
        filters = self.filters.reshape(-1, self.filters.shape[-1])
        inputs = self.embedding.take(ngrams, axis=0).reshape(-1, len(filters))
        return (inputs @ filters).reshape(*ngrams.shape[:2], -1)

    def _classified(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_bias, 0)
        return features, _softmax(features @ self.output + self.output_bias)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities, with shape (n_windows, n_classes)."""
        pooled = np.empty((len(windows), len(self.filter_bias)), self.filters.dtype)
        for start in range(0, len(windows), _WINDOWS_PER_PRODUCT):
            batch_slice = slice(start, start + _WINDOWS_PER_PRODUCT)
            pooled[batch_slice] = self._responses(
                self._grams(windows[batch_slice])
            ).max(axis=0)
        return self._classified(pooled)[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> ByteNetwork:
        """Return mean cross-entropy gradients. Max pooling backpropagates only to the argmax."""
        rows = np.arange(len(windows))
        ngrams = self._grams(windows)
        responses = self._responses(ngrams)
        argmax_ngrams = ngrams[responses.argmax(axis=0), rows[:, None]]
        features, grad_logits = self._classified(responses.max(axis=0))
        grad_logits[rows, labels] -= 1
        grad_logits /= len(windows)
        grad_pooled = (grad_logits @ self.output.T) * (features > 0)

        grad_inputs = np.einsum("wf,oef->ewfo", grad_pooled, self.filters)
        grad_embedding = [
            np.bincount(argmax_ngrams.ravel(), grad.ravel(), 256)
            for grad in grad_inputs
        ]
        return ByteNetwork(
            embedding=np.stack(grad_embedding, axis=1),
            filters=np.einsum(
                "wf,wfoe->oef", grad_pooled, self.embedding[argmax_ngrams]
            ),
            filter_bias=grad_pooled.sum(axis=0),
            output=features.T @ grad_logits,
            output_bias=grad_logits.sum(axis=0),
        )


def train(
    data: np.ndarray, offsets: np.ndarray, labels: np.ndarray, config: NetworkConfig
) -> ByteNetwork:
    """Train with Adam on random windows from the non-empty texts delimited by ``offsets``.

    Half of the windows are truncated so that the model also generalises to short texts.
    """
    rng = np.random.default_rng(config.seed)
    widths = np.repeat(config.filter_widths, config.filters_per_width)
    filter_mask = np.arange(widths.max())[:, None, None] < widths
    n_classes = labels.max() + 1
    initial_weights = (
        rng.normal(0, 0.5, (256, config.embedding_size)),
        rng.normal(0, 0.2, (widths.max(), config.embedding_size, len(widths)))
        * filter_mask,
        np.zeros(len(widths)),
        rng.normal(0, 0.1, (len(widths), n_classes)),
        np.zeros(n_classes),
    )
    network = ByteNetwork(*(weights.astype(np.float32) for weights in initial_weights))
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )

    for step in range(1, config.steps + 1):
        text_indices = rng.integers(len(labels), size=config.batch_size)
        text_starts = offsets[text_indices]
        text_ends = offsets[text_indices + 1]
        lengths = rng.integers(config.window // 8, 2 * config.window, len(text_indices))
        starts = rng.integers(
            text_starts, np.maximum(text_starts, text_ends - lengths), endpoint=True
        )
        windows = extract_windows(
            data, starts, np.minimum(text_ends, starts + lengths), config.window_bytes
        )
        gradients = network.gradients(windows, labels[text_indices])
        gradients = gradients._replace(filters=gradients.filters * filter_mask)

        step_size = config.learning_rate * (1 - (step - 1) / config.steps)
        step_size *= np.sqrt(1 - _SQUARE_DECAY**step) / (1 - _MEAN_DECAY**step)
        for weights, gradient, m, v in zip(
            network, gradients, first_moments, second_moments
        ):
            m += (1 - _MEAN_DECAY) * (gradient - m)
            v += (1 - _SQUARE_DECAY) * (gradient**2 - v)
            weights -= step_size * m / (np.sqrt(v) + 1e-8)
    return network

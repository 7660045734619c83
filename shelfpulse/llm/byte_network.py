"""A small convolutional classifier for byte windows (based on Kim, 2014), implemented in NumPy.

Bytes are one-hot encoded, so a filter has one weight per offset and byte value, and convolution reduces to a sum
of table lookups. Windows are arrays of shape (byte, window), so pooling operates on whole rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WINDOW_BYTES = 64

BATCH_WINDOWS = 128
_LEARNING_RATE = 0.02
# Decay rates for Adam's first and second moment estimates (Kingma and Ba, 2015).
_FIRST_DECAY, _SECOND_DECAY = 0.9, 0.999


@dataclass(frozen=True)
class ByteNetwork:
    """A CNN with filter banks of shape (width, 256, filter), followed by max pooling, ReLU and a softmax layer."""

    banks: tuple[np.ndarray, ...]
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def train(
        cls,
        texts: list[bytes],
        labels: np.ndarray,
        widths: tuple[int, ...],
        n_filters: int,
        n_steps: int,
        seed: int,
    ) -> ByteNetwork:
        """Train on random windows of the texts using class-balanced sampling. `labels` are 0-based class indices."""
        rng = np.random.default_rng(seed)
        class_counts = np.bincount(labels)
        shapes = [
            *((width, 256, n_filters) for width in widths),
            (len(widths) * n_filters, len(class_counts)),
            (len(class_counts),),
        ]
        params = [rng.normal(0, 0.1, shape).astype(np.float32) for shape in shapes]
        network = cls(tuple(params[:-2]), *params[-2:])
        moments = [np.zeros((2, *shape), np.float32) for shape in shapes]
        batches = rng.choice(
            len(texts),
            (n_steps, BATCH_WINDOWS),
            p=1 / (len(class_counts) * class_counts[labels]),
        )
        for step, batch_indices in enumerate(batches, 1):
            windows, _ = _split_windows(
                _random_crop([texts[i] for i in batch_indices], rng)
            )
            learning_rate = _LEARNING_RATE * (1 - (step - 1) / n_steps)
            learning_rate *= (1 - _SECOND_DECAY**step) ** 0.5 / (1 - _FIRST_DECAY**step)
            for param, (mean, mean_sq), grad in zip(
                params, moments, network.gradients(windows, labels[batch_indices])
            ):
                mean += (1 - _FIRST_DECAY) * (grad - mean)
                mean_sq += (1 - _SECOND_DECAY) * (grad * grad - mean_sq)
                param -= learning_rate * mean / (np.sqrt(mean_sq) + 1e-6)
        return network

    def classify(self, texts: list[bytes]) -> np.ndarray:
        """Return class probabilities per text, averaged over its windows and weighted by their byte counts."""
        windows, byte_counts = _split_windows(texts)
        batches = (
            windows[:, start : start + BATCH_WINDOWS]
            for start in range(0, len(byte_counts), BATCH_WINDOWS)
        )
        weighted_probs = (
            np.vstack([self.probabilities(batch) for batch in batches])
            * np.maximum(byte_counts, 1.0)[:, None]
        )
        window_counts = _window_counts(texts)
        totals = np.add.reduceat(
            weighted_probs, np.cumsum(window_counts) - window_counts
        )
        return totals / totals.sum(axis=1, keepdims=True)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return class probabilities per window."""
        windows = np.ascontiguousarray(windows, np.intp)
        return self._softmax(
            _max_pool_relu([_convolve(bank, windows) for bank in self.banks])
        )

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute gradients of the mean cross-entropy with respect to each filter bank, the weights and the bias."""
        feature_maps = [_convolve(bank, windows) for bank in self.banks]
        features = _max_pool_relu(feature_maps)
        window_indices = np.arange(len(labels))
        logit_grad = self._softmax(features)
        logit_grad[window_indices, labels] -= 1
        logit_grad /= len(labels)
        pooled_grads = np.hsplit(
            (logit_grad @ self.weights.T) * (features > 0), len(self.banks)
        )
        bank_grads = [np.zeros_like(bank) for bank in self.banks]
        for bank_grad, feature_map, pooled_grad in zip(
            bank_grads, feature_maps, pooled_grads
        ):
            # With max pooling, only the bytes at each filter's maximum activation contribute to the gradient.
            max_positions = feature_map.argmax(axis=0)
            filter_indices = np.arange(feature_map.shape[2])
            for offset, offset_grad in enumerate(bank_grad):
                np.add.at(
                    offset_grad,
                    (
                        windows[max_positions + offset, window_indices[:, None]],
                        filter_indices,
                    ),
                    pooled_grad,
                )
        return [*bank_grads, features.T @ logit_grad, logit_grad.sum(axis=0)]

    def _softmax(self, features: np.ndarray) -> np.ndarray:
        logits = features @ self.weights + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _convolve(bank: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Convolve the windows with a filter bank, returning a feature map of shape (position, window, filter)."""
    n_positions = len(windows) - len(bank) + 1
    feature_map = bank[0].take(windows[:n_positions], axis=0, mode="clip")
    for offset in range(1, len(bank)):
        feature_map += bank[offset].take(
            windows[offset : offset + n_positions], axis=0, mode="clip"
        )
    return feature_map


def _max_pool_relu(feature_maps: list[np.ndarray]) -> np.ndarray:
    return np.maximum(
        np.hstack([feature_map.max(axis=0) for feature_map in feature_maps]), 0
    )


def _window_counts(texts: list[bytes]) -> np.ndarray:
    return np.maximum(-(-np.array(list(map(len, texts))) // WINDOW_BYTES), 1)


def _split_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into zero-padded, ASCII-lowercased windows. Return the windows and their nonzero byte counts."""
    padded_sizes = (_window_counts(texts) * WINDOW_BYTES).tolist()
    padded = b"".join(
        text.ljust(size, b"\0") for text, size in zip(texts, padded_sizes)
    ).lower()
    windows = np.frombuffer(padded, np.uint8).reshape(-1, WINDOW_BYTES)
    return windows.T, np.count_nonzero(windows, axis=1)


def _random_crop(texts: list[bytes], rng: np.random.Generator) -> list[bytes]:
    """Sample a random window from each text. About half are truncated, since a text's last window is usually short."""
    lengths = np.minimum(rng.integers(4, 2 * WINDOW_BYTES, len(texts)), WINDOW_BYTES)
    starts = rng.integers(np.maximum(np.array(list(map(len, texts))) - lengths, 0) + 1)
    return [
        text[start : start + length]
        for text, start, length in zip(texts, starts.tolist(), lengths.tolist())
    ]

"""A small byte-level CNN classifier: embedding, multi-width convolution, max pooling and softmax."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from shoplake.llm.columnar import group_indices, positions_in_group, utf8_bytes

# Pads windows that extend past the text boundaries. This byte never occurs in valid UTF-8.
PADDING = 0xFF

# Inference batch size, chosen so that the activations fit in the CPU cache.
WINDOWS_PER_BATCH = 512


@dataclass(frozen=True)
class NetworkSettings:
    """Architecture and training hyperparameters."""

    window: int = 64
    embedding: int = 12
    widths: tuple[int, ...] = (2, 3, 5)
    filters_per_width: int = 16
    steps: int = 800
    batch: int = 128
    learning_rate: float = 0.02
    seed: int = 0


class ByteNetwork:
    """Byte-level CNN. All filters share one weight matrix; a mask zeroes the taps beyond each filter's width."""

    def __init__(self, num_classes: int, settings: NetworkSettings):
        self.settings = settings
        self._span = max(settings.widths)
        widths = np.repeat(settings.widths, settings.filters_per_width)[:, None]
        self._taps = (
            np.arange(self._span * settings.embedding) < widths * settings.embedding
        )
        normal = np.random.default_rng(settings.seed).standard_normal
        initial_weights = {
            "embedding": normal((256, settings.embedding)) * 0.3,
            "filters": normal(self._taps.shape)
            * self._taps
            / np.sqrt(widths * settings.embedding),
            "filter_bias": np.zeros(len(widths)),
            "output": normal((len(widths), num_classes)) / np.sqrt(len(widths)),
            "output_bias": np.zeros(num_classes),
        }
        self.weights = {
            name: values.astype(np.float32) for name, values in initial_weights.items()
        }

    def classify(self, texts: pa.Array) -> np.ndarray:
        """Return class probabilities per text, averaged over all its sliding windows and weighted by byte count.

        Windows overlap enough for the widest filter, so every filter is applied to every byte n-gram.
        """
        data, offsets = utf8_bytes(texts)
        stride = self.settings.window - self._span + 1
        window_counts = np.diff(offsets) // stride + 1
        text_indices = group_indices(window_counts)
        starts = offsets[text_indices] + positions_in_group(window_counts) * stride - 1
        sizes = np.minimum(offsets[text_indices + 1] - starts, stride)
        totals = np.zeros((len(texts), len(self.weights["output_bias"])))
        for batch_start in range(0, len(text_indices), WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + WINDOWS_PER_BATCH)
            windows = self._cut(
                data,
                starts[batch],
                offsets[text_indices[batch]],
                offsets[text_indices[batch] + 1],
            )
            np.add.at(
                totals,
                text_indices[batch],
                self._head(self._pool(windows))[1] * sizes[batch, None],
            )
        return totals / totals.sum(axis=1, keepdims=True)

    def fit(self, texts: pa.Array, labels: np.ndarray) -> None:
        """Train with Adam on class-balanced random windows. About half are truncated to simulate short texts."""
        settings = self.settings
        rng = np.random.default_rng(self.settings.seed)
        data, offsets = utf8_bytes(texts)
        sample_weights = 1 / np.bincount(labels)[labels]
        batches = rng.choice(
            len(labels),
            (settings.steps, settings.batch),
            p=sample_weights / sample_weights.sum(),
        )
        first_moments, second_moments = (
            {name: np.zeros_like(values) for name, values in self.weights.items()}
            for _ in range(2)
        )
        for step, rows in enumerate(batches, 1):
            sizes = rng.integers(self._span, 2 * settings.window, len(rows)).clip(
                max=settings.window
            )
            starts = (
                rng.integers(
                    offsets[rows],
                    np.maximum(offsets[rows + 1] - sizes, offsets[rows]) + 1,
                )
                - 1
            )
            windows = self._cut(
                data,
                starts,
                offsets[rows],
                np.minimum(offsets[rows + 1], starts + 1 + sizes),
            )
            learning_rate = settings.learning_rate * (1 - (step - 1) / settings.steps)
            for name, gradient in self.gradients(windows, labels[rows])[1].items():
                first_moments[name] += 0.1 * (gradient - first_moments[name])
                second_moments[name] += 0.01 * (gradient**2 - second_moments[name])
                denominator = np.sqrt(second_moments[name] / (1 - 0.99**step)) + 1e-8
                self.weights[name] -= (
                    learning_rate * first_moments[name] / (1 - 0.9**step) / denominator
                )

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[float, dict[str, np.ndarray]]:
        """Return the mean cross-entropy loss over labelled windows and its gradient for every weight."""
        embedding = self.weights["embedding"]
        filters = self.weights["filters"]
        rows = np.arange(len(labels))
        ngrams = sliding_window_view(windows, self._span, axis=1)
        activations = filters @ embedding.take(ngrams, axis=0).reshape(
            *ngrams.shape[:2], -1
        ).transpose(0, 2, 1)
        argmax_ngrams = ngrams[rows[:, None], activations.argmax(axis=2)]
        inputs = embedding.take(argmax_ngrams, axis=0).reshape(
            len(rows), *filters.shape
        )
        hidden, logit_grads = self._head((inputs * filters).sum(axis=2))
        loss = -np.log(logit_grads[rows, labels] + 1e-30).mean()

        logit_grads[rows, labels] -= 1
        logit_grads /= len(rows)
        pooled_grads = logit_grads @ self.weights["output"].T * (hidden > 0)
        input_grads = (pooled_grads[:, :, None] * filters).reshape(
            -1, embedding.shape[1]
        )
        return loss, {
            "embedding": np.stack(
                [
                    np.bincount(argmax_ngrams.ravel(), dim_grads, 256)
                    for dim_grads in input_grads.T
                ],
                axis=1,
            ),
            "filters": np.einsum("wf,wfi->fi", pooled_grads, inputs) * self._taps,
            "filter_bias": pooled_grads.sum(axis=0),
            "output": hidden.T @ logit_grads,
            "output_bias": logit_grads.sum(axis=0),
        }

    def _cut(
        self, data: np.ndarray, starts: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Extract a window at each start offset, padding positions outside [`low`, `high`)."""
        positions = starts[:, None] + np.arange(self.settings.window)
        in_bounds = (positions >= low[:, None]) & (positions < high[:, None])
        windows = np.full(positions.shape, PADDING, np.uint8)
        windows[in_bounds] = data[positions[in_bounds]]
        return windows

    def _pool(self, windows: np.ndarray) -> np.ndarray:
        """Convolve and max-pool each window. The position-major layout avoids copying each n-gram."""
        filters = self.weights["filters"]
        embedded = np.ascontiguousarray(
            self.weights["embedding"].take(windows.T, axis=0).transpose(0, 2, 1)
        )
        pooled = np.full((len(filters), len(windows)), -np.inf, filters.dtype)
        for position in range(self.settings.window - self._span + 1):
            ngrams = embedded[position : position + self._span].reshape(
                -1, len(windows)
            )
            np.maximum(pooled, filters @ ngrams, out=pooled)
        return pooled.T

    def _head(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ReLU activations and the softmax class probabilities."""
        hidden = np.maximum(pooled + self.weights["filter_bias"], 0)
        logits = hidden @ self.weights["output"] + self.weights["output_bias"]
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)

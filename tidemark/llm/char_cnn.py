"""A small character-level CNN in NumPy that classifies a text span using its surrounding context.

Each character embedding is summed with a role embedding that distinguishes the span from its context. This is followed
by one convolutional layer, global max pooling, a hidden layer and a single output logit.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tidemark.llm.calibration import sigmoid

CHARS_BEFORE = 28
CHARS_INSIDE = 44
CHARS_AFTER = 8
WINDOW_CHARS = CHARS_BEFORE + CHARS_INSIDE + CHARS_AFTER

_EMBEDDING = 12
_KERNEL = 5
_FILTERS = 64
_HIDDEN = 32
# Symbols are ASCII codes, with 0 for padding and this bit set inside the span. Non-ASCII characters become "?".
_INSIDE_SPAN_FLAG = 128
_BATCH = 64
_LEARNING_RATE = 0.01

# (left context, span, right context)
Excerpt = tuple[str, str, str]


def windows(excerpt: Excerpt) -> np.ndarray:
    """Encode an excerpt as fixed-width symbol windows. Long spans use several windows to cover every character."""
    before, span, after = (part.encode("ascii", "replace") for part in excerpt)
    padded = (
        before[-CHARS_BEFORE:].rjust(CHARS_BEFORE, b"\0")
        + span
        + after[:CHARS_AFTER].ljust(WINDOW_CHARS, b"\0")
    )
    symbols = np.frombuffer(padded, np.uint8).copy()
    symbols[CHARS_BEFORE : CHARS_BEFORE + len(span)] |= _INSIDE_SPAN_FLAG
    return sliding_window_view(symbols, WINDOW_CHARS)[
        : max(len(span), 1) : CHARS_INSIDE
    ]


@dataclass
class CharCnn:
    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> CharCnn:
        def init_normal(rows: int, columns: int, std: float) -> np.ndarray:
            return rng.normal(0, std, (rows, columns)).astype(np.float32)

        shapes = {
            "filters": (_KERNEL * _EMBEDDING, _FILTERS),
            "hidden": (_FILTERS, _HIDDEN),
            "output": (_HIDDEN, 1),
        }
        return cls(
            {
                "characters": init_normal(_INSIDE_SPAN_FLAG, _EMBEDDING, 0.3),
                "roles": init_normal(2, _EMBEDDING, 0.3),
            }
            | {
                name: init_normal(*shape, shape[0] ** -0.5)
                for name, shape in shapes.items()
            }
            | {
                f"{name}_bias": init_normal(1, shape[1], 0)
                for name, shape in shapes.items()
            }
        )

    @classmethod
    def fit(
        cls,
        excerpts: Sequence[Excerpt],
        labels: Sequence[bool],
        epochs: int = 5,
        seed: int = 0,
    ) -> CharCnn:
        """Train on the first window of each span, minimising logistic loss with Adam and linear learning rate decay."""
        rng = np.random.default_rng(seed)
        model = cls.untrained(rng)
        symbols = np.stack([windows(excerpt)[0] for excerpt in excerpts])
        targets = np.asarray(labels, np.float32)
        order = np.concatenate([rng.permutation(len(targets)) for _ in range(epochs)])
        batches = np.array_split(order, -(-len(order) // _BATCH))
        exp_avg, exp_avg_sq = (
            {name: np.zeros_like(value) for name, value in model.weights.items()}
            for _ in range(2)
        )
        for step, indices in enumerate(batches):
            bias_correction = (1 - 0.99 ** (step + 1)) ** 0.5 / (1 - 0.9 ** (step + 1))
            step_size = _LEARNING_RATE * (1 - step / len(batches)) * bias_correction
            for name, gradient in model.gradients(
                symbols[indices], targets[indices]
            ).items():
                exp_avg[name] += 0.1 * (gradient - exp_avg[name])
                exp_avg_sq[name] += 0.01 * (gradient**2 - exp_avg_sq[name])
                model.weights[name] -= (
                    step_size * exp_avg[name] / (np.sqrt(exp_avg_sq[name]) + 1e-7)
                )
        return model

    def logits(self, excerpts: Sequence[Excerpt]) -> np.ndarray:
        """Return the maximum logit over each span's windows."""
        if not excerpts:
            return np.empty(0)
        span_windows = [windows(excerpt) for excerpt in excerpts]
        symbols = np.concatenate(span_windows)
        span_offsets = np.cumsum([0, *map(len, span_windows[:-1])])
        scores = [
            self.forward(symbols[start : start + _BATCH])["logits"]
            for start in range(0, len(symbols), _BATCH)
        ]
        return np.maximum.reduceat(np.concatenate(scores), span_offsets)

    def forward(self, symbols: np.ndarray) -> dict[str, np.ndarray]:
        """Run the forward pass and return each layer's activations."""
        w = self.weights
        embedded = (
            w["characters"][symbols % _INSIDE_SPAN_FLAG]
            + w["roles"][symbols // _INSIDE_SPAN_FLAG]
        )
        patches = sliding_window_view(embedded, (_KERNEL, _EMBEDDING), (1, 2)).reshape(
            -1, _KERNEL * _EMBEDDING
        )
        responses = (patches @ w["filters"]).reshape(len(symbols), -1, _FILTERS)
        pooled = np.maximum(responses.max(axis=1) + w["filters_bias"], 0)
        hidden = np.maximum(pooled @ w["hidden"] + w["hidden_bias"], 0)
        logits = (hidden @ w["output"] + w["output_bias"])[:, 0]
        return {
            "patches": patches,
            "responses": responses,
            "pooled": pooled,
            "hidden": hidden,
            "logits": logits,
        }

    def gradients(
        self, symbols: np.ndarray, targets: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Backpropagate the mean logistic loss and return the gradient for each weight."""
        w, outputs = self.weights, self.forward(symbols)
        d_logits = ((sigmoid(outputs["logits"]) - targets) / len(targets))[:, None]
        d_hidden = d_logits @ w["output"].T * (outputs["hidden"] > 0)
        d_pooled = d_hidden @ w["hidden"].T * (outputs["pooled"] > 0)
        d_responses = np.zeros_like(outputs["responses"])
        np.put_along_axis(
            d_responses,
            outputs["responses"].argmax(axis=1)[:, None],
            d_pooled[:, None],
            axis=1,
        )
        d_responses = d_responses.reshape(-1, _FILTERS)
        d_patches = (d_responses @ w["filters"].T).reshape(
            len(symbols), -1, _KERNEL, _EMBEDDING
        )
        d_embedded = np.zeros((*symbols.shape, _EMBEDDING), d_patches.dtype)
        for shift in range(_KERNEL):
            d_embedded[:, shift : shift + d_patches.shape[1]] += d_patches[:, :, shift]
        columns = d_embedded.reshape(-1, _EMBEDDING).T
        d_symbols = np.stack(
            [
                np.bincount(symbols.ravel(), col, 2 * _INSIDE_SPAN_FLAG)
                for col in columns
            ],
            axis=1,
        )
        d_symbols_by_role = d_symbols.reshape(2, _INSIDE_SPAN_FLAG, _EMBEDDING)
        return {
            "characters": d_symbols_by_role.sum(axis=0),
            "roles": d_symbols_by_role.sum(axis=1),
            "filters": outputs["patches"].T @ d_responses,
            "filters_bias": d_pooled.sum(axis=0, keepdims=True),
            "hidden": outputs["pooled"].T @ d_hidden,
            "hidden_bias": d_hidden.sum(axis=0, keepdims=True),
            "output": outputs["hidden"].T @ d_logits,
            "output_bias": d_logits.sum(axis=0, keepdims=True),
        }

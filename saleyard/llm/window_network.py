"""A small neural network that predicts each symbol from a bidirectional context window.

The context embeddings, excluding the target symbol, feed a single ReLU layer. The output is a
two-level hierarchical softmax: first over equal-sized classes, then over the symbols in the class.
"""

from dataclasses import dataclass
from math import prod

import numpy as np

PAD_ID = 0


@dataclass(frozen=True)
class Network:
    """Network layer sizes. Weights are stored in one flat array to make averaging easy."""

    reach: int = 2
    embedding: int = 16
    hidden: int = 32
    n_classes: int = 48
    class_size: int = 48

    @property
    def n_symbols(self) -> int:
        """The number of symbols, including ``PAD_ID``."""
        return self.n_classes * self.class_size

    def initial_weights(self, counts: np.ndarray, seed: int) -> np.ndarray:
        """Initialize weights to predict the unigram distribution. ``counts`` must be positive."""
        weights = np.zeros(sum(map(prod, self._shapes)), np.float32)
        embeddings, w_hidden, w_class, w_symbol = self._layers(weights)
        rng = np.random.default_rng(seed)
        embeddings[:] = rng.normal(0, 0.3, embeddings.shape)
        w_hidden[:] = rng.normal(0, len(w_hidden) ** -0.5, w_hidden.shape)
        counts_by_class = counts.reshape(self.n_classes, self.class_size)
        w_class[:, -1] = np.log(counts_by_class.sum(axis=1) / counts.sum())
        w_symbol[:, :, -1] = np.log(
            counts_by_class / counts_by_class.sum(axis=1, keepdims=True)
        )
        return weights

    def log_probabilities(
        self,
        weights: np.ndarray,
        symbols: np.ndarray,
        gradient: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the log-probability of each symbol given its context.

        The first and last ``reach`` symbols are used only as context. If provided, ``gradient`` is
        overwritten with the gradient of the negative log-likelihood, ignoring ``PAD_ID`` targets.
        """
        embeddings, w_hidden, w_class, w_symbol = self._layers(weights)
        n = len(symbols) - 2 * self.reach
        offsets = [
            offset for offset in range(2 * self.reach + 1) if offset != self.reach
        ]
        embedded = embeddings.take(symbols, axis=0)
        context = np.hstack([embedded[offset : offset + n] for offset in offsets])

        # Sort by target so that each class's rows are contiguous and need only one matmul.
        order = np.argsort(symbols[self.reach : self.reach + n], kind="stable")
        targets = symbols[order + self.reach]
        columns = np.arange(n)
        classes, members = np.divmod(targets, self.class_size)
        bounds = np.searchsorted(classes, np.arange(self.n_classes + 1)).tolist()
        class_slices = [
            (k, slice(a, b))
            for k, (a, b) in enumerate(zip(bounds, bounds[1:]))
            if a < b
        ]
        hidden = np.maximum(context @ w_hidden, 0).take(order, axis=0)
        hidden[:, -1] = 1
        class_scores = w_class @ hidden.T
        member_scores = np.empty((self.class_size, n), weights.dtype)
        for k, rows in class_slices:
            np.matmul(w_symbol[k], hidden[rows].T, out=member_scores[:, rows])
        log_probs = np.empty(n, weights.dtype)
        log_probs[order] = _softmax(class_scores, classes, columns) + _softmax(
            member_scores, members, columns
        )
        if gradient is None:
            return log_probs

        gradient[:] = 0
        d_embeddings, d_w_hidden, d_w_class, d_w_symbol = self._layers(gradient)
        for d_logits, labels in ((class_scores, classes), (member_scores, members)):
            d_logits[labels, columns] -= 1
            d_logits[:, : np.searchsorted(targets, PAD_ID, "right")] = 0
        d_w_class[:], d_hidden_sorted = class_scores @ hidden, class_scores.T @ w_class
        for k, rows in class_slices:
            np.matmul(member_scores[:, rows], hidden[rows], out=d_w_symbol[k])
            d_hidden_sorted[rows] += member_scores[:, rows].T @ w_symbol[k]
        d_hidden_sorted *= hidden > 0
        d_hidden_sorted[:, -1] = 0
        d_hidden = np.empty_like(d_hidden_sorted)
        d_hidden[order] = d_hidden_sorted
        d_w_hidden[:], d_embedded = context.T @ d_hidden, np.zeros_like(
            embedded.T, order="C"
        )
        for offset, d_context in zip(
            offsets, np.split(w_hidden @ d_hidden.T, len(offsets))
        ):
            d_embedded[:, offset : offset + n] += d_context
        symbol_indices = symbols.astype(np.intp)
        for dim, values in enumerate(d_embedded):
            d_embeddings[:, dim] = np.bincount(symbol_indices, values, self.n_symbols)
        return log_probs

    @property
    def _shapes(self) -> list[tuple[int, ...]]:
        """Layer shapes. The last hidden unit is fixed at 1, so its outgoing weights act as biases."""
        return [
            (self.n_symbols, self.embedding),
            (2 * self.reach * self.embedding, self.hidden),
            (self.n_classes, self.hidden),
            (self.n_classes, self.class_size, self.hidden),
        ]

    def _layers(self, weights: np.ndarray) -> list[np.ndarray]:
        parts = np.split(
            weights, np.cumsum([prod(shape) for shape in self._shapes[:-1]])
        )
        return [part.reshape(shape) for part, shape in zip(parts, self._shapes)]


def _softmax(
    logits: np.ndarray, targets: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Apply softmax to each column in place and return the log-probabilities of ``targets``."""
    logits -= logits.max(axis=0)
    target_logits = logits[targets, columns]
    sum_exp = np.exp(logits, out=logits).sum(axis=0)
    logits *= 1 / sum_exp
    return target_logits - np.log(sum_exp)

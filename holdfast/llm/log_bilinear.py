"""A log-bilinear language model in NumPy, trained by noise-contrastive estimation (NCE).

The predicted vector is the sum of the context embeddings, each multiplied by a position matrix. A
symbol's score is the dot product of that vector with its output vector, plus its log frequency
(Mnih and Teh, 2012). The softmax is factored into a class and a symbol within that class, so exact
normalization takes two small matrix products instead of one over the whole vocabulary.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from holdfast.llm.batches import sizes_to_offsets
from holdfast.llm.words import lag_within_text

_ROWS_PER_BATCH = 1024
# Scores are clipped so that the sum of their exponentials does not overflow float32.
_MAX_SCORE = np.float32(60)


@dataclass(frozen=True)
class Architecture:
    """Model dimensions and training hyperparameters."""

    classes: int = 128
    class_size: int = 128
    context: int = 2
    dimensions: int = 16
    noise_samples: int = 1
    minibatch: int = 1024


class LogBilinear:
    """A model over zero-based symbol ids, grouped into consecutive classes of `class_size`.

    All parameters are rows of `weights`: an embedding per symbol, a start-of-text embedding, an
    output vector per symbol and per class, and the position matrices. Output vectors are
    initialized to zero, so an untrained model predicts the unigram distribution.
    """

    def __init__(
        self, frequencies: np.ndarray, architecture: Architecture, seed: int = 0
    ) -> None:
        self.shape = architecture
        freqs_by_class = np.pad(
            frequencies, (0, -len(frequencies) % architecture.class_size)
        )
        freqs_by_class = freqs_by_class.reshape(-1, architecture.class_size)
        self._class_shares = freqs_by_class.sum(axis=1) / freqs_by_class.sum()
        self._shares_in_class = freqs_by_class / freqs_by_class.sum(
            axis=1, keepdims=True
        )

        self._text_start = freqs_by_class.size
        self._symbol_rows = self._text_start + 1
        self._class_rows = self._symbol_rows + freqs_by_class.size
        self._position_rows = self._class_rows + len(freqs_by_class)
        rng = np.random.default_rng(seed)
        embeddings = rng.normal(0, 0.1, (self._symbol_rows, architecture.dimensions))
        output_vectors = np.zeros(
            (freqs_by_class.size + len(freqs_by_class), architecture.dimensions)
        )
        position_matrices = np.tile(
            np.eye(architecture.dimensions), (architecture.context, 1)
        )
        self.weights = np.vstack(
            [embeddings, output_vectors, position_matrices]
        ).astype(np.float32)

    def __setstate__(self, state: dict) -> None:
        # An unpickled array has a copy of its dtype, which makes `np.add.at` 25 times slower.
        vars(self).update(state, weights=state["weights"].astype(np.float32))

    def contexts(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the symbols preceding each symbol within the same text, nearest first."""
        columns = [symbols]
        for _ in range(self.shape.context):
            columns.append(lag_within_text(columns[-1], offsets, self._text_start))
        return np.column_stack(columns[1:])

    def log_probabilities(
        self, contexts: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Return each symbol's natural log probability, normalized over all symbols."""
        class_size = self.shape.class_size
        order = np.argsort((symbols // class_size).astype(np.uint16), kind="stable")
        classes, indices_in_class = np.divmod(symbols[order], class_size)
        _, predicted = self._predict(contexts[order])
        log_probs = self._log_softmax(
            predicted, self._class_rows, self._class_shares, classes
        )
        offsets = sizes_to_offsets(np.bincount(classes))
        for class_id, rows in enumerate(map(slice, offsets, offsets[1:])):
            first_row = self._symbol_rows + class_id * class_size
            priors = self._shares_in_class[class_id]
            log_probs[rows] += self._log_softmax(
                predicted[rows], first_row, priors, indices_in_class[rows]
            )
        result = np.empty(len(symbols))
        result[order] = log_probs
        return result

    def learn(
        self,
        contexts: np.ndarray,
        symbols: np.ndarray,
        optimizer: RowAdagrad,
        rng: np.random.Generator,
    ) -> None:
        """Run one shuffled NCE pass, training to distinguish each symbol and its class from noise.

        Noise is sampled from the unigram frequencies, so they cancel out of the log odds.
        """
        order = rng.permutation(len(symbols))
        contexts = contexts[order]
        candidate_rows = self._with_noise(symbols[order])
        labels = np.tile(np.arange(1 + self.shape.noise_samples) == 0, 2).astype(
            np.float32
        )
        noise_log_odds = np.float32(np.log(self.shape.noise_samples))
        position_rows = np.arange(self._position_rows, len(self.weights))
        for start in range(0, len(symbols), self.shape.minibatch):
            batch = slice(start, start + self.shape.minibatch)
            embeddings, predicted = self._predict(contexts[batch])
            output_vectors = self.weights.take(candidate_rows[batch], axis=0)
            log_odds = (
                np.einsum("brd,bd->br", output_vectors, predicted) - noise_log_odds
            )
            errors = labels - (1 + np.tanh(log_odds / 2)) / 2
            grad_predicted = np.einsum("br,brd->bd", errors, output_vectors)
            grad_context = grad_predicted @ self.weights[self._position_rows :].T
            optimizer.climb(
                contexts[batch], grad_context.reshape(-1, self.shape.dimensions)
            )
            optimizer.climb(candidate_rows[batch], predicted, errors)
            optimizer.climb(
                position_rows, embeddings.T @ grad_predicted / len(grad_predicted)
            )

    def _predict(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        embeddings = self.weights.take(contexts, axis=0).reshape(len(contexts), -1)
        return embeddings, embeddings @ self.weights[self._position_rows :]

    def _log_softmax(
        self,
        predicted: np.ndarray,
        first_row: int,
        priors: np.ndarray,
        targets: np.ndarray,
    ) -> np.ndarray:
        output_vectors = np.ascontiguousarray(
            self.weights[first_row : first_row + len(priors)].T
        )
        log_probs = np.log(priors[targets])
        priors = priors.astype(np.float32)
        for start in range(0, len(targets), _ROWS_PER_BATCH):
            rows = slice(start, start + _ROWS_PER_BATCH)
            scores = predicted[rows] @ output_vectors
            if scores.max() > _MAX_SCORE:
                np.minimum(scores, _MAX_SCORE, out=scores)
            log_probs[rows] += scores[np.arange(len(scores)), targets[rows]]
            log_probs[rows] -= np.log(np.exp(scores, out=scores) @ priors)
        return log_probs

    def _with_noise(self, shuffled_symbols: np.ndarray) -> np.ndarray:
        """Return output row indices for each symbol, in-class noise, its class, and class noise.

        The symbols are shuffled, so a symbol's neighbours are frequency-weighted samples.
        """
        classes = shuffled_symbols // self.shape.class_size
        order = np.argsort(classes.astype(np.uint16), kind="stable")
        symbols_by_class = np.split(
            shuffled_symbols[order], np.cumsum(np.bincount(classes))
        )
        shifts = range(1 + self.shape.noise_samples)
        symbol_samples = np.empty((len(shuffled_symbols), len(shifts)), np.intp)
        for shift in shifts:
            symbol_samples[order, shift] = np.concatenate(
                [np.roll(group, shift) for group in symbols_by_class]
            )
        class_samples = np.column_stack([np.roll(classes, shift) for shift in shifts])
        return np.hstack(
            [self._symbol_rows + symbol_samples, self._class_rows + class_samples]
        )


class RowAdagrad:
    """Row-wise Adagrad optimizer that performs gradient ascent on a matrix in place."""

    def __init__(self, weights: np.ndarray, learning_rate: float) -> None:
        self._cells = weights.reshape(-1)
        self._cells_of_row = np.arange(weights.size).reshape(weights.shape)
        self._rate = np.float32(learning_rate)
        self._gathered = np.ones(len(weights), np.float32)

    def climb(
        self, rows: np.ndarray, directions: np.ndarray, scales: np.ndarray | int = 1
    ) -> None:
        """Apply the gradient `scales[i, j] * directions[i]` to `rows[i, j]`. Rows may repeat."""
        rows = rows.reshape(len(directions), -1)
        squared_norms = (
            np.einsum("nd,nd->n", directions, directions)[:, None] * scales**2
        )
        np.add.at(self._gathered, rows.ravel(), squared_norms.ravel())
        step_sizes = scales * self._rate / np.sqrt(self._gathered.take(rows))
        updates = np.einsum("nr,nd->nrd", step_sizes, directions)
        np.add.at(
            self._cells, self._cells_of_row.take(rows, axis=0).ravel(), updates.ravel()
        )

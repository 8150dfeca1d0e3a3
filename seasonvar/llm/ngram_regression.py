"""One-vs-rest logistic regression on binary word n-gram features."""

from __future__ import annotations

from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from seasonvar.llm.texts import concat_ranges
from seasonvar.llm.words import TokenizedTexts

_MAX_NGRAM_SIZE = 3
_BATCH_SIZE = 64
_LEARNING_RATE = 0.3


class NGramVocabulary:
    """Maps the n-grams of a corpus, up to trigrams, to feature ids. Unseen n-grams are ignored.

    Words outside ``vocabulary`` share one out-of-vocabulary (OOV) id, which only counts next to a
    known word.
    """

    def __init__(self, vocabulary: pa.Array, words: TokenizedTexts) -> None:
        self._vocabulary = vocabulary
        self._keys = []
        self.size = len(vocabulary)
        for _ in range(_MAX_NGRAM_SIZE - 1):
            *_, keys = self._matched(words)
            self._keys.append(np.unique(keys))
            self.size += len(self._keys[-1])

    def _matched(self, words: TokenizedTexts) -> tuple[list[np.ndarray], np.ndarray]:
        """Return flat feature matrix indices of known n-grams, and keys for the next n-gram size."""
        oov_id = len(self._vocabulary)
        text_ids = np.append(words.owners, -1)
        vocab_ids = pc.index_in(words.vocabulary, value_set=self._vocabulary).fill_null(
            oov_id
        )
        token_ids = np.append(
            vocab_ids.to_numpy().astype(np.int64).take(words.codes), oov_id
        )
        positions = np.flatnonzero(token_ids != oov_id)
        flat_indices = [text_ids[positions] * self.size + token_ids[positions]]
        feature_offset = oov_id
        positions = np.flatnonzero(
            (token_ids[:-1] != oov_id) | (token_ids[1:] != oov_id)
        )
        ngram_ids = token_ids[positions]
        for known_keys in (*self._keys, None):
            has_next = text_ids[positions + 1] == text_ids[positions]
            positions = positions[has_next] + 1
            keys = ngram_ids[has_next] * (oov_id + 1) + token_ids[positions]
            if known_keys is not None:
                ngram_ids = (
                    pc.index_in(keys, value_set=pa.array(known_keys))
                    .fill_null(-1)
                    .to_numpy()
                )
                positions = positions[ngram_ids >= 0]
                ngram_ids = ngram_ids[ngram_ids >= 0].astype(np.int64)
                flat_indices.append(
                    text_ids[positions] * self.size + feature_offset + ngram_ids
                )
                feature_offset += len(known_keys)
        return flat_indices, keys

    def present(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct feature ids in CSR form: column indices and row offsets."""
        flat_indices = np.sort(np.concatenate(self._matched(words)[0]))
        rows, columns = np.divmod(
            flat_indices[np.diff(flat_indices, prepend=-1) > 0], self.size
        )
        return columns, np.searchsorted(rows, np.arange(len(words.offsets)))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


class LogisticRegression(NamedTuple):
    """A linear model with ``weights`` of shape (n-grams, classes) and one ``bias`` per class."""

    ngrams: NGramVocabulary
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        ngrams: NGramVocabulary,
        words: TokenizedTexts,
        targets: np.ndarray,
        epochs: int,
        seed: int,
    ) -> LogisticRegression:
        """Minimize the log loss with mini-batch AdaGrad (Duchi et al., 2011)."""
        (columns, offsets), rng = ngrams.present(words), np.random.default_rng(seed)
        # The last row is the bias, treated as a feature present in every text.
        weights = np.zeros((ngrams.size + 1, targets.shape[1]), np.float32)
        weights[-1] = np.log(targets.mean(axis=0) / 10)
        grad_sq_sums = np.ones_like(weights)
        for _ in range(epochs):
            for batch in np.array_split(
                rng.permutation(len(targets)), len(targets) // _BATCH_SIZE
            ):
                sizes = offsets[batch + 1] - offsets[batch]
                active_ids, inverse = np.unique(
                    columns[concat_ranges(offsets[batch], sizes)], return_inverse=True
                )
                active_ids, features = np.append(active_ids, -1), np.zeros(
                    (len(batch), len(active_ids) + 1), np.float32
                )
                features[np.repeat(np.arange(len(batch)), sizes), inverse] = features[
                    :, -1
                ] = 1
                gradient = features.T @ (
                    sigmoid(features @ weights[active_ids]) - targets[batch]
                )
                grad_sq_sums[active_ids] += gradient**2
                weights[active_ids] -= (
                    _LEARNING_RATE * gradient / np.sqrt(grad_sq_sums[active_ids])
                )
        return cls(ngrams, weights[:-1], weights[-1])

    def logits(self, words: TokenizedTexts) -> np.ndarray:
        """Return logits of shape (texts, classes)."""
        columns, offsets = self.ngrams.present(words)
        sums = np.zeros((len(words.counts), len(self.bias)))
        has_features = np.diff(offsets) > 0
        sums[has_features] = np.add.reduceat(
            self.weights.take(columns, axis=0), offsets[:-1][has_features]
        )
        return sums + self.bias

    def calibrated(
        self, words: TokenizedTexts, targets: np.ndarray, class_mask: np.ndarray
    ) -> LogisticRegression:
        """Return a model with the selected classes calibrated on held-out texts by Platt scaling."""
        logits = self.logits(words)[:, class_mask]
        labels = targets[:, class_mask]
        # Platt's soft targets keep perfectly separable examples from inflating the scale.
        soft_targets = np.where(
            labels, 1 - 1 / (labels.sum() + 2), 1 / ((~labels).sum() + 2)
        )

        def log_loss(params: tuple[float, float]) -> float:
            scaled = logits * params[0] + params[1]
            return (np.logaddexp(0, scaled) - soft_targets * scaled).sum()

        scale, shift = min(
            product(np.geomspace(0.5, 4, 10), np.linspace(-2, 2, 9)), key=log_loss
        )
        scales = np.where(class_mask, scale, 1).astype(np.float32)
        return LogisticRegression(
            self.ngrams, self.weights * scales, self.bias * scales + shift * class_mask
        )

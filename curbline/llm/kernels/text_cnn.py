"""A convolutional text classifier over hashed word embeddings, trained and applied in NumPy.

A word's embedding is the sum of the table rows that the word and its prefixes hash to. The model
applies convolution filters of several widths, global max pooling and a logistic output layer. With
max pooling, a discriminative phrase contributes equally regardless of document length.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from io import BytesIO
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from curbline.llm.kernels.words import hash_words, splitmix64_finalize, split_words

PREFIX_LENGTHS = (3, 4, 5, 6, 7)

_PUNCTUATION = string.punctuation.encode()
_NORMALIZATION_TABLE = bytes.maketrans(_PUNCTUATION, b" " * len(_PUNCTUATION)).lower()
_UNICODE_PUNCTUATION = "«»‹›„“”‚‘’¿¡…–—"
_WINDOWS_PER_BATCH = 8192
_LEARNED_PARAMS = ("owners", "table", "filters", "offsets", "head", "intercept")
_MIN_OCCURRENCES = 3
# Assumed fraction of occurrences in label 0 texts for a marker (a word that indicates label 1).
_MARKER_LEAK = 0.02
# Given n hashes, the prior odds of a hash being a marker are about n ** -_MARKER_RARITY.
_MARKER_RARITY = 0.6


@dataclass(frozen=True)
class NetworkConfig:
    """Model architecture and training hyperparameters."""

    slots: int = 2**18
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    epochs: int = 3
    min_steps: int = 6000
    learning_rate: float = 0.02
    seed: int = 0


@dataclass(frozen=True)
class HashedTexts:
    """Texts as sequences of word ids (``numbers``), with word and prefix hashes for each id."""

    features: np.ndarray
    numbers: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "HashedTexts":
        """Lowercase, split on whitespace and punctuation, and hash. Nulls are treated as empty."""
        words = split_words(_strip_punctuation(texts))
        vocabulary = pc.utf8_lower(pc.utf8_trim(words.vocabulary, _UNICODE_PUNCTUATION))
        prefixes = pc.utf8_slice_codeunits(vocabulary, 0, PREFIX_LENGTHS[-1])
        codepoints = (
            np.asarray(prefixes).astype(f"U{PREFIX_LENGTHS[-1]}").view(np.uint32)
        )
        features = [hash_words(vocabulary)]
        prefix_hashes = np.zeros(len(vocabulary), np.uint64)
        for length, codepoint in enumerate(
            codepoints.reshape(-1, PREFIX_LENGTHS[-1]).T, start=1
        ):
            prefix_hashes = splitmix64_finalize(prefix_hashes + codepoint)
            if length in PREFIX_LENGTHS:
                features.append(np.where(codepoint > 0, prefix_hashes, 0))
        return cls(np.column_stack(features), words.numbers, words.bounds)

    def distinct_uses(self, mask: np.ndarray) -> np.ndarray:
        """Count each word's distinct (previous, next) contexts, so duplicated text counts once."""
        ids = self.numbers[mask].astype(np.uint64)
        context_hashes = splitmix64_finalize(
            np.roll(ids, 1) << np.uint64(32) | np.roll(ids, -1)
        )
        keys = np.sort(ids << np.uint64(32) | context_hashes >> np.uint64(32))
        context_word_ids = keys[np.diff(keys, prepend=~keys[:1]) != 0] >> np.uint64(32)
        return np.bincount(
            context_word_ids.astype(np.intp), minlength=len(self.features)
        )

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.numbers[start:end] for start, end in pairwise(self.bounds.tolist())
        )


class TextCnn:
    """Binary CNN text classifier.

    Each embedding slot stores the hash it was trained for and ignores all others. Otherwise, the
    long-tail vocabulary of a large corpus would collide with the few informative words.
    """

    def __init__(self, network: NetworkConfig):
        self.network = network
        self._random = np.random.default_rng(network.seed)
        widths = np.repeat(network.widths, network.filters_per_width)
        self._span = widths.max()
        # Filters are padded to the maximum width; the mask zeroes out the padding.
        self._mask = (np.arange(self._span) < widths[:, None]).repeat(
            network.dimensions, axis=1
        )
        self.owners = np.zeros(network.slots, np.uint64)
        # The extra last row stays zero and is used for out-of-vocabulary hashes.
        self.table = np.zeros((network.slots + 1, network.dimensions), np.float32)
        self.filters = self._noise(self._mask.shape, 0.1) * self._mask
        self.offsets = np.zeros(len(widths), np.float32)
        self.head = self._noise(len(widths), 0.1)
        self.intercept = 0.0

    @classmethod
    def restore(cls, network: NetworkConfig, weights: bytes) -> "TextCnn":
        """Load a classifier from serialized ``weights``."""
        model = cls(network)
        with np.load(BytesIO(weights)) as arrays:
            vars(model).update(arrays)
        return model

    def weights(self) -> bytes:
        """Serialize the learned parameters as a compressed NumPy archive."""
        archive = BytesIO()
        np.savez_compressed(
            archive, **{name: getattr(self, name) for name in _LEARNED_PARAMS}
        )
        return archive.getvalue()

    def logits(self, texts: HashedTexts) -> np.ndarray:
        """Return the log odds of label 1 for each text, without truncation."""
        vectors = self.table[self._rows(texts.features).T].sum(axis=0)
        return np.array(
            [self._logit(self._pool(vectors[ids])[0]) for ids in texts], np.float64
        )

    def fit(
        self, texts: HashedTexts, labels: np.ndarray, prior: float | None = None
    ) -> "TextCnn":
        """Minimize logistic loss with SGD, weighting label 1 by its corpus frequency ``prior``."""
        by_label = [np.flatnonzero(labels == label) for label in (0, 1)]
        if not all(map(len, by_label)):
            self.intercept = np.log((len(by_label[1]) + 0.5) / (len(by_label[0]) + 1))
            return self
        self._seed_table(texts, labels)
        rows = self._rows(texts.features)
        examples = list(texts)
        steps = max(self.network.epochs * len(labels), self.network.min_steps)
        resampled = [
            np.resize(self._random.permutation(idx), steps // 2) for idx in by_label
        ]
        prior = prior or labels.mean()
        class_weights = 2 * (1 - prior), 2 * prior
        for step, i in enumerate(np.column_stack(resampled).ravel()):
            lr = (
                self.network.learning_rate
                * (1 - step / steps)
                * class_weights[labels[i]]
            )
            self._descend(rows[examples[i]], labels[i], lr)
        return self

    def _seed_table(self, texts: HashedTexts, labels: np.ndarray) -> None:
        """Assign slots to recurring hashes and initialize dimension 0 to their marker probability.

        With random initialization, max pooling would seldom select a rare marker, so the model
        would seldom learn it.
        """
        hashes, inverse = np.unique(texts.features, return_inverse=True)
        word_labels = np.repeat(labels.astype(np.int8), np.diff(texts.bounds))
        n_neg, n_pos = (
            np.bincount(
                inverse.ravel(), np.repeat(counts, inverse.shape[1]), len(hashes)
            )
            for counts in (
                texts.distinct_uses(word_labels == label) for label in (0, 1)
            )
        )
        positive_rate = (n_pos.sum() + 1) / (n_pos.sum() + n_neg.sum() + 2)
        log_odds = n_pos * np.log((1 - _MARKER_LEAK) / positive_rate)
        log_odds += n_neg * np.log(_MARKER_LEAK / (1 - positive_rate))
        log_odds -= _MARKER_RARITY * np.log(len(hashes) + 1)

        recurring = np.flatnonzero((n_neg + n_pos >= _MIN_OCCURRENCES) & (hashes != 0))
        ranked = recurring[
            np.lexsort((-(n_neg + n_pos)[recurring], log_odds[recurring] < -2))
        ]
        slots, first_idx = np.unique(
            hashes[ranked] % self.network.slots, return_index=True
        )
        self.owners[slots] = hashes[ranked[first_idx]]
        self.table[slots] = self._noise((len(slots), self.network.dimensions), 0.01)
        self.table[slots, 0] = sigmoid(log_odds[ranked[first_idx]])
        self.filters[:, 0] += 0.5
        self.head += 0.1

    def _rows(self, features: np.ndarray) -> np.ndarray:
        slots = (features % self.network.slots).astype(np.int32)
        is_owner = (self.owners[slots] == features) & (features != 0)
        return np.where(is_owner, slots, self.network.slots)

    def _pool(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's max-pooled ReLU activation and the start index of that window."""
        padded = np.concatenate(
            [vectors, np.zeros((self._span, vectors.shape[1]), np.float32)]
        )
        pooled = np.full(len(self.filters), -np.inf, np.float32)
        argmax = np.zeros(len(self.filters), np.intp)
        for start in range(0, len(vectors) + 1, _WINDOWS_PER_BATCH):
            end = min(start + _WINDOWS_PER_BATCH, len(vectors) + 1)
            windows = np.hstack(
                [padded[start + n : end + n] for n in range(self._span)]
            )
            responses = self.filters @ windows.T
            idx = responses.argmax(axis=1)
            peak = responses[np.arange(len(idx)), idx]
            argmax = np.where(peak > pooled, start + idx, argmax)
            pooled = np.maximum(pooled, peak)
        return np.maximum(pooled + self.offsets, 0), argmax

    def _logit(self, pooled: np.ndarray) -> float:
        return float(self.head @ pooled + self.intercept)

    def _descend(self, rows: np.ndarray, label: int, lr: float) -> None:
        """Run one SGD step. Gradients flow only through the windows selected by max pooling."""
        rows = np.concatenate(
            [rows, np.full((self._span, rows.shape[1]), self.network.slots)]
        )
        vectors = self.table[rows.T].sum(axis=0)
        pooled, argmax = self._pool(vectors[: -self._span])
        logit_delta = np.float32(lr * (label - sigmoid(self._logit(pooled))))
        conv_delta = logit_delta * self.head * (pooled > 0)
        indices = argmax[:, None] + np.arange(self._span)
        embedding_delta = (conv_delta[:, None] * self.filters).reshape(
            *indices.shape, 1, -1
        )
        np.add.at(self.table, rows[indices], embedding_delta)
        self.table[-1] = 0
        self.filters += (
            conv_delta[:, None]
            * vectors[indices].reshape(len(indices), -1)
            * self._mask
        )
        self.offsets += conv_delta
        self.head += logit_delta * pooled
        self.intercept += float(logit_delta)

    def _noise(self, shape: int | tuple[int, ...], scale: float) -> np.ndarray:
        return self._random.standard_normal(shape, np.float32) * np.float32(scale)


def sigmoid(logits: np.ndarray | float) -> np.ndarray:
    """Convert log odds to probabilities."""
    return (1 + np.tanh(np.divide(logits, 2))) / 2


def _strip_punctuation(texts: pa.Array) -> pa.Array:
    encoded = texts.fill_null("").cast(pa.large_binary())
    return pa.array(
        (text.as_py().translate(_NORMALIZATION_TABLE) for text in encoded), pa.string()
    )

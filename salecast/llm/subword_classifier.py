"""Text classifier using mean-pooled hashed subword embeddings, a linear softmax layer and temperature scaling."""

from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import pairwise, product

import numpy as np
import pyarrow as pa

from salecast.llm.arrays import mix, concat_ranges, row_sums, text_slices
from salecast.llm.words import LETTERS, SPACE, Words, split_words

LONGEST_SUBWORD = 4
# Confidence grows with the subword count up to this cap, roughly the count in the longest calibration passages.
EVIDENCE_CAP = 1000
SHARPNESS_GRID = 2 ** np.arange(-2, 4.1, 0.25)
GROWTH_GRID = (0.0, 0.125, 0.25, 0.375, 0.5, 0.75)


@dataclass(frozen=True)
class SgdSettings:
    """Embedding table size and SGD hyperparameters. The learning rate decays linearly to zero."""

    buckets: int = 1 << 17
    dimensions: int = 16
    rate: float = 0.5
    epochs: int = 2
    min_steps: int = 10_000
    seed: int = 0


@dataclass(frozen=True)
class Subwords:
    """Hashed character n-grams of the distinct words in a batch of texts, with each word padded by a space per side.

    ``buckets`` has a row per n-gram length and a column per character; bucket 0 means that there is no such n-gram.
    """

    words: Words
    buckets: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, n_buckets: int) -> Subwords:
        """Extract subwords from lowercased words, splitting on whitespace, ASCII digits and punctuation."""
        words = split_words(texts, LETTERS, drop_symbols=True)
        vocab_text = (
            b" ".join([b"", *words.vocabulary.to_numpy(zero_copy_only=False)])
            .decode(errors="replace")
            .lower()
        )
        code_points = np.frombuffer(
            (vocab_text + " " * LONGEST_SUBWORD).encode("utf-32-le"), np.uint32
        )
        n_chars = len(vocab_text)
        in_word = code_points != SPACE
        buckets = np.empty((LONGEST_SUBWORD, n_chars), np.int64)
        hashes = np.zeros(n_chars, np.uint64)
        is_valid = np.ones(n_chars, bool)
        for offset in range(LONGEST_SUBWORD):
            hashes = mix(hashes + code_points[offset : offset + n_chars])
            if offset > 1:
                is_valid &= in_word[offset - 1 : offset - 1 + n_chars]
            buckets[offset] = (((hashes >> 32) * (n_buckets - 1) >> 32) + 1) * (
                is_valid if offset else in_word[:n_chars]
            )
        return cls(words, buckets, np.flatnonzero(~in_word[: n_chars + 1]))

    def text_sums(self, char_values: np.ndarray) -> np.ndarray:
        """Sum ``char_values``, which has one value per vocabulary character, over all words of each text."""
        return row_sums(
            row_sums(char_values, self.bounds)[self.words.codes], self.words.bounds
        )

    def bags(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each text's distinct subword buckets and their relative frequencies."""
        bags, lengths = [], np.diff(self.bounds)
        for start, stop in pairwise(self.words.bounds):
            codes = self.words.codes[start:stop]
            text_buckets = self.buckets[
                :, concat_ranges(self.bounds[codes], lengths[codes])
            ]
            buckets, counts = np.unique(
                text_buckets[text_buckets > 0], return_counts=True
            )
            bags.append(
                (
                    buckets.astype(np.int32),
                    (counts / max(1, counts.sum())).astype(np.float32),
                )
            )
        return bags


@dataclass(frozen=True)
class SubwordClassifier:
    """Linear classifier over mean-pooled subword embeddings.

    ``embeddings`` has a row per dimension and ``weights`` a column per class. Unseen subwords have zero embeddings.
    """

    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    growth: float = 0.0

    @classmethod
    def fit(
        cls, texts: pa.Array, labels: np.ndarray, n_classes: int, settings: SgdSettings
    ) -> SubwordClassifier:
        """Minimise cross-entropy loss by stochastic gradient descent, sampling one example per step."""
        rng = np.random.default_rng(settings.seed)
        bags = [
            bag
            for rows in text_slices(texts)
            for bag in Subwords.of(texts[rows], settings.buckets).bags()
        ]
        embeddings = np.zeros((settings.buckets, settings.dimensions), np.float32)
        weights = rng.standard_normal((settings.dimensions, n_classes), np.float32)
        n_steps = max(settings.min_steps, settings.epochs * len(bags)) if bags else 0
        for step, example in enumerate(
            rng.integers(max(1, len(bags)), size=n_steps).tolist()
        ):
            buckets, frequencies = bags[example]
            bag_embeddings = embeddings[buckets]
            mean_embedding = frequencies @ bag_embeddings
            gradient = _softmax(mean_embedding @ weights)
            gradient[labels[example]] -= 1
            gradient *= settings.rate * (1 - step / n_steps)
            embeddings[buckets] = bag_embeddings - frequencies[:, None] * (
                weights @ gradient
            )
            weights -= mean_embedding[:, None] * gradient
        return cls(np.ascontiguousarray(embeddings.T), weights)

    def calibrated(self, texts: pa.Array, labels: np.ndarray) -> SubwordClassifier:
        """Return the model whose temperature, a power law in the subword count, minimises log loss on held-out data."""
        if not len(texts):
            return self
        logits, counts = self._logits(texts)

        def log_loss(model: SubwordClassifier) -> float:
            return -np.log(
                model._tempered(logits, counts)[np.arange(len(labels)), labels] + 1e-4
            ).sum()

        return min(
            (
                replace(self, sharpness=s, growth=g)
                for s, g in product(SHARPNESS_GRID, GROWTH_GRID)
            ),
            key=log_loss,
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return class probabilities with shape ``(n_texts, n_classes)``. ``texts`` must not be empty."""
        return self._tempered(*self._logits(texts))

    def _logits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        sums, counts = [], []
        for rows in text_slices(texts):
            subwords = Subwords.of(texts[rows], self.embeddings.shape[1])
            counts.append(subwords.text_sums((subwords.buckets > 0).sum(axis=0)))
            sums.append(
                [
                    subwords.text_sums(row.take(subwords.buckets).sum(axis=0))
                    for row in self.embeddings
                ]
            )
        counts = np.concatenate(counts)
        return (np.hstack(sums) / np.maximum(counts, 1)).T @ self.weights, counts

    def _tempered(self, logits: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return _softmax(
            logits
            * self.sharpness
            * np.minimum(counts[:, None] / EVIDENCE_CAP, 1) ** self.growth
        )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)

"""A fastText-style binary text classifier (Joulin et al., 2017) that runs on the texts within a single task.

A word is a bag of subwords: the word itself and its character n-grams, each hashed to a row of an embedding
table. A word vector is the mean of its subword embeddings, a text vector is the mean of its word vectors, and
a linear softmax layer maps that to class probabilities. An out-of-vocabulary misspelling still shares
many n-grams with the correct word, so it gets a similar vector.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    segment_sums,
)
from tillhouse.llm.batches import WordCharacters, TokenizedTexts, string_hashes
from tillhouse.llm.logistic import SparseRows, sigmoid

GRAM_SIZES = (3, 4, 5, 6)
BUCKET_BITS = 22
# Leading and trailing punctuation and symbols are stripped. Those inside a word are kept, as in "id!ot".
WORD_STRIP_CHARS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~«»‘’“”„…¡¿"

# A two-class softmax depends only on the difference of the logits, which these signs compute.
_CLASS_SIGNS = np.array([-1.0, 1.0])
# First- and second-moment decay rates (beta1, beta2) of the Adam optimiser (Kingma and Ba, 2015).
_MOMENTUM, _MEMORY = 0.9, 0.99
# Smoothing count: below roughly this many occurrences, rarity no longer increases a subword's learning rate.
_RARE_COUNT = 20
_EPSILON = 1e-12
# Fixed-point unit for prefix sums of log odds. Integer sums keep each text's score independent of preceding texts.
_ODDS_UNIT = 2.0**-24


@dataclass(frozen=True)
class SubwordBags:
    """Sparse averaging matrices: `texts` averages over words, and the distinct `words` over subword buckets."""

    texts: SparseRows
    words: SparseRows

    @classmethod
    def of(cls, texts: pa.Array) -> SubwordBags:
        """Tokenize texts on whitespace, lower-case and trim the words, and hash their subwords into buckets."""
        words = TokenizedTexts.of(texts)
        normalized = pc.utf8_trim(
            pc.utf8_lower(words.vocabulary), WORD_STRIP_CHARS
        ).dictionary_encode()
        word_features = string_hashes(normalized.dictionary), np.ones(
            len(normalized.dictionary), np.int64
        )
        feature_groups = [
            word_features,
            *map(WordCharacters(normalized.dictionary).grams, GRAM_SIZES),
        ]
        bag_sizes = sum(counts for _, counts in feature_groups)
        buckets = np.empty(bag_sizes.sum(), np.int32)
        write_offsets = lengths_to_offsets(bag_sizes)[:-1]
        for hashes, counts in feature_groups:
            buckets[concat_ranges(write_offsets, counts)] = hashes >> np.uint64(
                64 - BUCKET_BITS
            )
            write_offsets += counts
        return cls(
            _build_averaging_matrix(
                normalized.indices.to_numpy()[words.ids], words.counts
            ),
            _build_averaging_matrix(buckets, bag_sizes),
        )

    def average(self, bucket_values: np.ndarray) -> np.ndarray:
        """Mean-pool per-bucket values into one value per text."""
        return self.texts.dot(self.words.dot(bucket_values))

    def spread(self, text_values: np.ndarray, n_buckets: int) -> np.ndarray:
        """Apply the transpose of `average`, distributing each text's value across its buckets."""
        return self.words.transposed_dot(
            self.texts.transposed_dot(text_values, len(self.words.lengths)), n_buckets
        )

    def occurrences(self, text_weights: np.ndarray, n_buckets: int) -> np.ndarray:
        """Count the occurrences of each bucket, weighting each text by `text_weights`."""
        word_counts = self.texts.transposed_dot(
            text_weights * self.texts.lengths, len(self.words.lengths)
        )
        return np.bincount(
            self.words.slots,
            np.repeat(word_counts.round(), self.words.lengths),
            n_buckets,
        )

    def without_rare_buckets(self, min_count: int) -> tuple[np.ndarray, SubwordBags]:
        """Return the buckets that occur at least `min_count` times, and the bags filtered to them, reindexed from 0."""
        is_frequent = (
            self.occurrences(np.ones(len(self.texts.lengths)), 1 << BUCKET_BITS)
            >= min_count
        )
        keep_mask = is_frequent[self.words.slots]
        new_indices = (np.cumsum(is_frequent) - 1)[self.words.slots[keep_mask]]
        lengths = segment_sums(
            keep_mask, lengths_to_offsets(self.words.lengths)
        ).astype(np.int64)
        return np.flatnonzero(is_frequent), SubwordBags(
            self.texts, SparseRows(new_indices, self.words.values[keep_mask], lengths)
        )


@dataclass(frozen=True)
class ScoredPassages:
    """Scored word spans, sorted by text and start. Every text has at least one span, which may be empty."""

    owners: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    probabilities: np.ndarray

    def highest(self) -> np.ndarray:
        """Return the maximum passage probability for each text."""
        return np.maximum.reduceat(self.probabilities, np.flatnonzero(self.starts == 0))


@dataclass(frozen=True)
class SubwordClassifier:
    """A model with `embeddings` for the sorted `buckets` (zero for all others) and softmax `weights` and `biases`."""

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def undecided(cls) -> SubwordClassifier:
        """Return a model that predicts probability 0.5 for every text."""
        return cls(
            np.empty(0, np.int64),
            np.empty((0, 1), np.float32),
            np.zeros((1, 2)),
            np.zeros(2),
        )

    @classmethod
    def mean_of(cls, models: Sequence[SubwordClassifier]) -> SubwordClassifier:
        """Ensemble models into one by concatenating their embeddings and averaging their logits."""
        buckets = np.unique(np.concatenate([model.buckets for model in models]))
        tables = [
            np.zeros((len(buckets), len(model.weights)), np.float32) for model in models
        ]
        for table, model in zip(tables, models):
            table[np.searchsorted(buckets, model.buckets)] = model.embeddings
        weights = np.vstack([model.weights for model in models]) / len(models)
        return cls(
            buckets,
            np.hstack(tables),
            weights,
            np.mean([model.biases for model in models], axis=0),
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability of class 1 for each text. A text without words is embedded as the zero vector."""
        return sigmoid(
            SubwordBags.of(texts).average(self._bucket_odds)
            + self.biases @ _CLASS_SIGNS
        )

    def passages(self, texts: pa.Array, width: int) -> ScoredPassages:
        """Score every sliding window of `width` words. A shorter text is scored as one passage."""
        bags = SubwordBags.of(texts)
        word_log_odds = np.rint(bags.words.dot(self._bucket_odds) / _ODDS_UNIT).astype(
            np.int64
        )
        prefix_sums = lengths_to_offsets(word_log_odds[bags.texts.slots])
        n_words = bags.texts.lengths
        n_passages = np.maximum(n_words - width + 1, 1)
        text_ids = lengths_to_segment_ids(n_passages)
        starts = concat_ranges(np.zeros_like(n_words), n_passages)
        flat_starts = lengths_to_offsets(n_words)[text_ids] + starts
        sizes = np.minimum(n_words, width)[text_ids]
        mean_log_odds = (
            (prefix_sums[flat_starts + sizes] - prefix_sums[flat_starts])
            * _ODDS_UNIT
            / np.maximum(sizes, 1)
        )
        return ScoredPassages(
            text_ids,
            starts,
            starts + sizes,
            sigmoid(mean_log_odds + self.biases @ _CLASS_SIGNS),
        )

    @cached_property
    def _bucket_odds(self) -> np.ndarray:
        """Log odds per bucket. Averaging commutes with the linear layer, so it is applied per row, not per occurrence."""
        log_odds = np.zeros(1 << BUCKET_BITS)
        log_odds[self.buckets] = self.embeddings @ (self.weights @ _CLASS_SIGNS)
        return log_odds


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for jointly training the embeddings and softmax with `steps` of full-batch gradient descent.

    Rarer and more discriminative subwords get higher learning rates. This prevents the few informative
    subwords from being outweighed by thousands that happen to occur in one example. A subword that
    occurs fewer than `min_count` times keeps a zero embedding.
    """

    dimensions: int = 4
    steps: int = 40
    rate: float = 0.5
    min_count: int = 5
    seed: int = 0

    def fit(self, texts: pa.Array, labels: np.ndarray) -> SubwordClassifier:
        """Fit a model on labels 0 and 1, using balanced class weights."""
        buckets, bags = SubwordBags.of(texts).without_rare_buckets(self.min_count)
        sample_weights = 1 / (2 * np.bincount(labels)[labels])
        bucket_rates = _compute_bucket_learning_rates(bags, labels, len(buckets))
        # Normalize so that the first step separates the two classes by the same margin on any corpus.
        bucket_rates /= (
            np.linalg.norm(
                bucket_rates
                * bags.spread(2 * sample_weights * _CLASS_SIGNS[labels], len(buckets))
            )
            + _EPSILON
        )
        embeddings = np.zeros((len(buckets), self.dimensions))
        biases = np.zeros(2)
        weights = np.random.default_rng(self.seed).normal(
            0, self.dimensions**-0.5, (self.dimensions, 2)
        )
        optimisers = [
            _Adam(parameter, self.rate) for parameter in (embeddings, weights, biases)
        ]
        for _ in range(self.steps):
            logit_weights = weights @ _CLASS_SIGNS
            errors = (
                sigmoid(
                    bags.average(bucket_rates * (embeddings @ logit_weights))
                    + biases @ _CLASS_SIGNS
                )
                - labels
            ) * sample_weights
            bucket_gradients = bucket_rates * bags.spread(errors, len(buckets))
            gradients = (
                np.outer(bucket_gradients, logit_weights),
                np.outer(bucket_gradients @ embeddings, _CLASS_SIGNS),
                errors.sum() * _CLASS_SIGNS,
            )
            for optimiser, gradient in zip(optimisers, gradients):
                optimiser.step(gradient)
        return SubwordClassifier(
            buckets,
            (bucket_rates[:, None] * embeddings).astype(np.float32),
            weights,
            biases,
        )


class _Adam:
    """Adam variant with one step size per array, which preserves the relative magnitudes within the gradient."""

    def __init__(self, parameter: np.ndarray, learning_rate: float) -> None:
        self._parameter = parameter
        self._rate = learning_rate
        self._velocity = np.zeros_like(parameter)
        self._energy = 0.0
        self._steps = 0

    def step(self, gradient: np.ndarray) -> None:
        self._steps += 1
        self._velocity += (1 - _MOMENTUM) * (gradient - self._velocity)
        self._energy += (1 - _MEMORY) * (np.vdot(gradient, gradient) - self._energy)
        rms_norm = np.sqrt(self._energy / (1 - _MEMORY**self._steps)) + _EPSILON
        self._parameter -= (
            self._rate / (1 - _MOMENTUM**self._steps) / rms_norm * self._velocity
        )


def _compute_bucket_learning_rates(
    bags: SubwordBags, labels: np.ndarray, n_buckets: int
) -> np.ndarray:
    """Compute each bucket's learning rate from its class log-count ratio (Wang and Manning, 2012) and its rarity."""
    counts = np.array(
        [bags.occurrences(labels == label, n_buckets) for label in (0, 1)]
    )
    class_totals = counts.sum(axis=1, keepdims=True) + 1
    log_count_ratio = _CLASS_SIGNS @ np.log(
        counts / class_totals + 1 / class_totals.min()
    )
    return log_count_ratio**2 / np.sqrt(counts.sum(axis=0) + _RARE_COUNT)


def _build_averaging_matrix(indices: np.ndarray, row_lengths: np.ndarray) -> SparseRows:
    return SparseRows(
        indices,
        np.repeat(1 / np.maximum(row_lengths, 1), row_lengths).astype(np.float32),
        row_lengths,
    )

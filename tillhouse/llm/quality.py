"""Quality filtering with two heuristic rules and a calibrated logistic regression on hashed n-grams.

The rules reject texts that are too short or mostly repetitive. The model's features are counts of
words, word bigrams and character n-grams, normalized by word count. Because the model is linear,
scoring evaluates each distinct word in a batch once and never materializes feature vectors.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    range_coverage_mask,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    segment_sums,
    window_hashes,
)
from tillhouse.llm.batches import (
    SMALL_SLICE_BYTES,
    WordCharacters,
    TokenizedTexts,
    add_package_to_worker_path,
    release_memory,
    text_slices,
    with_text_metrics,
)
from tillhouse.llm.corpus import doc_id_as_long, sanitized_text
from tillhouse.llm.logistic import SparseRows, fit_logistic, platt_scaling, sigmoid
from tillhouse.operators.sampling import seeded_hash
from tillhouse.sources.files import ScratchSpace

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = "#*$%&|<>"

_REPEAT_WINDOW = 3
_GRAM_SIZES = (2, 3)
_FEATURE_BITS = 16
_NUM_FEATURES = 1 << _FEATURE_BITS
_EXAMPLES_PER_SHARD = 2000
_NUM_FOLDS = 4
_FIT_SCHEMA = "weights array<double>, margins array<double>, labels array<double>"
_QUALITY_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, kept boolean, quality double"
)


@dataclass(frozen=True)
class QualityModel:
    """A linear model of the log odds of high quality, with one weight per hashed feature and an intercept."""

    weights: np.ndarray
    intercept: float

    def probabilities(self, words: TokenizedTexts) -> np.ndarray:
        """Return the probability that each text is high quality."""
        return sigmoid(_HashedFeatures(words).dot(self.weights) + self.intercept)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 12_000,
    penalty: float = 1e-4,
    seed: int = 0,
) -> QualityModel:
    """Fit the model on the documents whose `quality` in `labels` is 0 or 1.

    Up to `max_training_rows` labelled ids are sampled by seeded hash and split into shards. Each
    task fits its shard once per cross-validation fold. The weights are averaged across all fits and
    calibrated on the out-of-fold margins. The result does not depend on cluster size.

    Null ids, null labels and ids with conflicting labels are ignored. Duplicate ids use the
    lexicographically smallest text. If the labels do not include both classes, the returned model
    classifies every text as high quality.
    """
    add_package_to_worker_path(docs.sparkSession)
    quality = F.col("quality").cast("double")
    sample_hash = seeded_hash("doc_id", seed, "quality")
    valid_labels_df = labels.where(F.isnotnull("doc_id") & quality.isin(0, 1))
    # Only the lowest hashes can be sampled, so prefilter to about twice the sample size to avoid shuffling every id.
    sample_fraction = (
        2
        * max_training_rows
        / max(valid_labels_df.agg(F.approx_count_distinct("doc_id")).first()[0], 1)
    )
    sample_df = (
        valid_labels_df.where(sample_hash / 2.0**64 + 0.5 <= sample_fraction)
        .groupBy(doc_id_as_long())
        .agg(F.avg(quality).alias("label"))
        .where(F.col("label").isin(0, 1))
        .orderBy(sample_hash, "doc_id")
        .limit(max_training_rows)
    )

    def fit_group(examples):
        result = _fit_shard(examples, penalty)
        release_memory()
        return result

    with ScratchSpace() as scratch:
        stored_sample_df = scratch.store(sample_df)
        n_shards = max(math.ceil(stored_sample_df.count() / _EXAMPLES_PER_SHARD), 1)
        shard_fits = (
            docs.select(doc_id_as_long(), "text")
            .join(F.broadcast(stored_sample_df), "doc_id")
            .groupBy("doc_id", "label")
            .agg(F.min(sanitized_text()).alias("text"))
            .withColumn("shard", F.pmod(sample_hash, F.lit(n_shards)).cast("int"))
            .repartitionById(n_shards, "shard")
            .groupBy("shard")
            .applyInArrow(fit_group, _FIT_SCHEMA)
            .toArrow()
        )
    weights, margins, true_labels = (
        pc.list_flatten(shard_fits[name]).to_numpy()
        for name in ("weights", "margins", "labels")
    )
    if len(np.unique(true_labels)) < 2:
        return QualityModel(np.zeros(_NUM_FEATURES), np.inf)
    slope, bias = platt_scaling(margins, true_labels)
    mean_weights = weights.reshape(len(shard_fits), -1).mean(axis=0)
    return QualityModel(slope * mean_weights[:-1], slope * mean_weights[-1] + bias)


def with_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add full-text metrics, the predicted probability of high quality (`quality`) and the filter result (`kept`).

    The metrics are `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (non-blank lines that duplicate
    an earlier line) and `n_repeat_words` (words in a three-word window that occurs at least twice).
    `base_failed` flags texts rejected by a rule. All others are kept if `quality` is at least `threshold`.

    A null or empty text has all metrics 0 and is rejected as too short; there is no maximum length.
    Rows are scored independently, so ids and duplicates have no effect, and empty input gives empty
    output. Existing columns are preserved unless an added column has the same name.
    """
    return with_text_metrics(
        docs, partial(_score_quality, model, threshold), _QUALITY_SCHEMA
    )


class _HashedFeatures:
    """The hashed features of a batch: character n-grams per distinct word, and words and bigrams per position."""

    def __init__(self, words: TokenizedTexts) -> None:
        word_chars = WordCharacters(words.vocabulary)
        self._words = words
        self._grams = [
            (_to_feature_indices(hashes), lengths_to_offsets(counts))
            for hashes, counts in map(word_chars.grams, _GRAM_SIZES)
        ]
        bigram_hashes = window_hashes(words.hashes, 2)[words.window_starts(2)]
        self._phrases = [
            (_to_feature_indices(words.hashes), words.offsets),
            (
                _to_feature_indices(bigram_hashes),
                lengths_to_offsets(np.maximum(words.counts - 1, 0)),
            ),
        ]

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each text's feature vector with `weights`."""
        word_scores = sum(
            segment_sums(weights[indices], offsets) for indices, offsets in self._grams
        )
        totals = segment_sums(word_scores[self._words.ids], self._words.offsets)
        totals += sum(
            segment_sums(weights[indices], offsets)
            for indices, offsets in self._phrases
        )
        return totals / self._lengths()

    def vectors(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices and values of each text's sparse feature vector."""
        for i, ((start, stop), length) in enumerate(
            zip(pairwise(self._words.offsets), self._lengths())
        ):
            word_ids = self._words.ids[start:stop]
            index_chunks = [
                indices[
                    concat_ranges(
                        offsets[word_ids], offsets[word_ids + 1] - offsets[word_ids]
                    )
                ]
                for indices, offsets in self._grams
            ]
            index_chunks += [
                indices[offsets[i] : offsets[i + 1]]
                for indices, offsets in self._phrases
            ]
            distinct_indices, counts = np.unique(
                np.concatenate(index_chunks), return_counts=True
            )
            yield distinct_indices, counts / length

    def _lengths(self) -> np.ndarray:
        return np.maximum(self._words.counts, MIN_WORDS)


def _to_feature_indices(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _FEATURE_BITS)).astype(np.int32)


def _fit_shard(examples: pa.Table, penalty: float) -> pa.Table:
    """Cross-validate one shard, returning the mean weights and each example's label and out-of-fold margin."""
    examples = examples.sort_by([("label", "ascending"), ("doc_id", "ascending")])
    texts = examples["text"].combine_chunks()
    labels = examples["label"].to_numpy()
    slices = text_slices(texts, SMALL_SLICE_BYTES)
    indices, values = zip(
        *(
            row
            for text_slice in slices
            for row in _HashedFeatures(TokenizedTexts.of(texts[text_slice])).vectors()
        )
    )
    features = SparseRows(
        np.concatenate(indices),
        np.concatenate(values),
        np.array(list(map(len, indices))),
    )
    folds = np.arange(len(labels)) % _NUM_FOLDS
    margins = np.zeros(len(labels))
    weights = np.zeros(_NUM_FEATURES + 1)
    for fold in range(_NUM_FOLDS if len(labels) > 1 else 0):
        fold_weights = fit_logistic(
            features.where(folds != fold), labels[folds != fold], _NUM_FEATURES, penalty
        )
        margins[folds == fold] = (
            features.where(folds == fold).dot(fold_weights) + fold_weights[-1]
        )
        weights += fold_weights / _NUM_FOLDS
    return pa.table({"weights": [weights], "margins": [margins], "labels": [labels]})


def _score_quality(model: QualityModel, threshold: float, texts: pa.Array) -> dict:
    words = TokenizedTexts.of(texts)

    def sum_per_text(word_values: pa.Array) -> np.ndarray:
        return segment_sums(word_values.to_numpy()[words.ids], words.offsets)

    n_repeat_words = _count_repeated_words(words)
    quality = model.probabilities(words)
    fails_rules = (words.counts < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * words.counts
    )
    return {
        "n_words": words.counts,
        "word_chars": sum_per_text(pc.utf8_length(words.vocabulary)),
        "n_symbols": sum_per_text(
            pc.count_substring_regex(words.vocabulary, f"[{SYMBOLS}]")
        ),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": n_repeat_words,
        "base_failed": fails_rules,
        "kept": ~fails_rules & (quality >= threshold),
        "quality": quality,
    }


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    starts = words.window_starts(_REPEAT_WINDOW)
    window_keys = window_hashes(words.hashes, _REPEAT_WINDOW)[starts] + mix64(
        words.owners[starts]
    )
    order = np.argsort(window_keys)
    duplicate_indices = np.flatnonzero(np.diff(window_keys[order]) == 0)
    repeat_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    is_repeated = range_coverage_mask(
        len(words.ids), repeat_starts, repeat_starts + _REPEAT_WINDOW
    )
    return np.bincount(words.owners[is_repeated], minlength=len(words.counts))


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    line_lists = pc.split_pattern(texts, "\n")
    lines = pa.table(
        {"text": pc.list_parent_indices(line_lists), "line": line_lists.flatten()}
    )
    non_blank_lines = lines.filter(
        pc.not_equal(pc.ascii_trim_whitespace(lines["line"]), "")
    )
    distinct_lines = non_blank_lines.group_by(
        ["text", "line"], use_threads=False
    ).aggregate([])
    n_total, n_distinct = (
        np.bincount(table["text"].to_numpy(), minlength=len(texts))
        for table in (non_blank_lines, distinct_lines)
    )
    return n_total - n_distinct

"""Language identification by word frequencies, backing off to character n-grams (Jauhiainen et al., 2016).

A word seen in any training language is scored by its log frequency in each language. An out-of-vocabulary
word gets the mean score of its longest known n-grams. The predicted language is the one with the highest
total score over the text's words. Words are lowercased and stripped of non-letter characters.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import lengths_to_segment_ids, segment_sums
from tillhouse.llm.batches import (
    SLICE_BYTES,
    WordCharacters,
    TokenizedTexts,
    add_package_to_worker_path,
    slice_batches,
    string_hashes,
    with_text_metrics,
)
from tillhouse.llm.corpus import UNDETERMINED_LANGUAGE, sanitized_text
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import top_n_per_group
from tillhouse.sources.files import ScratchSpace

# Sentinel n-gram size for whole-word features.
_WORD_FEATURE = 0
# Smoothing: an unseen feature gets this fraction of the lowest frequency possible in any language.
_UNSEEN_FACTOR = 0.1


@dataclass
class LanguageModel:
    """Sparse per-language feature weights: `gains` holds log frequencies relative to an unseen feature."""

    languages: list[str]
    longest_gram: int
    features: np.ndarray
    entry_features: list[np.ndarray]
    gains: list[np.ndarray]

    def identify(self, texts: pa.Array) -> dict:
        """Return the predicted language (`lang_pred`) and confidence (`score`) for each text."""
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED_LANGUAGE] * len(texts),
                "score": np.zeros(len(texts)),
            }
        words = TokenizedTexts.of(texts)
        normalized = _letters_only(words.vocabulary).dictionary_encode()
        token_ids = normalized.indices.to_numpy()[words.ids]
        word_ids, feature_ids, weights = self._evidence(normalized.dictionary)
        scores = np.empty((len(texts), len(self.languages)))
        for lang_idx, (lang_features, gains) in enumerate(
            zip(self.entry_features, self.gains)
        ):
            dense_gains = np.bincount(lang_features, gains, len(self.features))
            word_scores = np.bincount(
                word_ids, dense_gains[feature_ids] * weights, len(normalized.dictionary)
            )
            scores[:, lang_idx] = segment_sums(word_scores[token_ids], words.offsets)
        # Words in a text are not independent, so scale the scores by the square root of the word count.
        logits = (scores - scores.max(axis=1, keepdims=True)) / np.sqrt(
            np.maximum(words.counts, 1)
        )[:, None]
        has_letter = pc.match_substring_regex(texts, r"\pL")
        return {
            "lang_pred": pc.if_else(
                has_letter,
                pa.array(self.languages).take(scores.argmax(axis=1)),
                UNDETERMINED_LANGUAGE,
            ),
            "score": pc.if_else(has_letter, 1 / np.exp(logits).sum(axis=1), 0.0),
        }

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.features)

    def _evidence(self, words: pa.Array) -> list[np.ndarray]:
        """Match words to known features; return parallel arrays of word index, feature index and weight in the word."""
        word_feature_ids = self._index.get_indexer(string_hashes(words))
        known = np.flatnonzero(word_feature_ids >= 0)
        matches = [(known, word_feature_ids[known], np.ones(len(known)))]
        unknown = np.flatnonzero(
            (word_feature_ids < 0) & (pc.binary_length(words).to_numpy() > 0)
        )
        for size in range(self.longest_gram, 0, -1):
            hashes, counts = WordCharacters(words.take(unknown)).grams(size)
            feature_ids = self._index.get_indexer(hashes)
            word_ids = lengths_to_segment_ids(counts)[feature_ids >= 0]
            hits = np.bincount(word_ids, minlength=len(unknown))
            matches.append(
                (unknown[word_ids], feature_ids[feature_ids >= 0], 1 / hits[word_ids])
            )
            unknown = unknown[hits == 0]
        return [np.concatenate(column) for column in zip(*matches)]


def train_language_model(
    docs: DataFrame, longest_gram: int = 4, max_training_rows: int = 40_000
) -> LanguageModel:
    """Train a model from the word and n-gram counts of documents that have a `lang`, without pruning features.

    The model is broadcast to all tasks, so training uses at most `max_training_rows` distinct, untruncated texts.
    They are sampled by hash with an equal quota per language, so a rare language keeps all its texts.
    Rows with a null language or no letters contribute nothing, and empty input gives an empty model.
    Duplicate rows are each counted. Only the `text` and `lang` columns are read.
    """
    add_package_to_worker_path(docs.sparkSession)
    labelled = docs.select(
        F.col("lang").cast("string"), sanitized_text().alias("text")
    ).where(F.isnotnull("lang"))
    total_count = F.sum("n").alias("n")
    with ScratchSpace() as scratch:
        sampled = _sample_per_language(labelled, max_training_rows, scratch)
        word_counts = (
            sampled.mapInArrow(_count_words, "lang string, word string, n bigint")
            .groupBy("lang", "word")
            .agg(total_count)
        )
        partial_counts = word_counts.mapInArrow(
            partial(_count_features, longest_gram),
            "lang string, feature bigint, n bigint, size int",
        )
        feature_counts = scratch.store(
            partial_counts.groupBy("lang", "size", "feature").agg(total_count)
        )
        totals = scratch.store(
            feature_counts.groupBy("lang", "size").agg(F.sum("n").alias("total"))
        )
        unseen_freqs = totals.groupBy("size").agg(
            (_UNSEEN_FACTOR / F.max("total")).alias("unseen")
        )
        entries = (
            lookup_join(
                feature_counts,
                scratch.store(totals.join(unseen_freqs, "size")),
                ["lang", "size"],
            )
            .select(
                "lang",
                "feature",
                F.ln(F.col("n") / F.col("total") / F.col("unseen")).alias("gain"),
            )
            .toArrow()
            .to_pandas()
        )
    feature_hashes, entries["feature"] = np.unique(
        entries["feature"].to_numpy().view(np.uint64), return_inverse=True
    )
    by_language = {language: group for language, group in entries.groupby("lang")}
    columns = (
        [group[column].to_numpy() for group in by_language.values()]
        for column in ("feature", "gain")
    )
    return LanguageModel(list(by_language), longest_gram, feature_hashes, *columns)


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, predicted from the full text only, and its confidence `score`, from 0 to 1.

    Null, empty and letterless texts get `und` with score 0, as do all texts if the model has no
    languages. Ties go to the language that sorts first. Rows are scored independently, so ids,
    duplicates and length need no special handling, and empty input gives empty output. Other columns
    are preserved unless they share a name with an added column.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return with_text_metrics(
        docs,
        lambda texts: broadcast_model.value.identify(texts),
        "lang_pred string, score double",
    )


def _sample_per_language(
    labelled: DataFrame, max_rows: int, scratch: ScratchSpace
) -> DataFrame:
    """Sample the rows with the lowest text hashes in each language. Only the hashes are shuffled."""
    text_hash = F.xxhash64("text").alias("draw")
    hashes = scratch.store(labelled.select("lang", text_hash).distinct())
    lang_counts = scratch.store(hashes.groupBy("lang").count())
    if not (quota := max_rows // max(lang_counts.count(), 1)):
        raise ValueError(
            f"There are more languages than the {max_rows} rows to learn them from"
        )
    # Only the lowest hashes can be sampled, so prefilter to about twice the quota instead of ranking them all.
    expected_rank = (F.col("draw") / 2.0**64 + 0.5) * F.col("count")
    candidates = lookup_join(hashes, lang_counts, "lang").where(
        expected_rank < 2 * quota + 50
    )
    cutoffs = (
        top_n_per_group(candidates, ["lang"], ["draw"], quota)
        .groupBy("lang")
        .agg(F.max("draw").alias("last"))
    )
    return (
        labelled.join(F.broadcast(cutoffs), "lang")
        .where(text_hash <= F.col("last"))
        .drop("last")
    )


def _letters_only(words: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pM]+", "")


def _sum_by_key(columns: dict) -> pa.Table:
    """Sum the last column, `n`, grouped by all the other columns."""
    keys = list(columns)[:-1]
    grouped = (
        pa.table(columns).group_by(keys, use_threads=False).aggregate([("n", "sum")])
    )
    return grouped.select([*keys, "n_sum"]).rename_columns(list(columns))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = TokenizedTexts.of(batch["text"])
        langs = batch["lang"].dictionary_encode()
        n_langs = len(langs.dictionary)
        pair_ids = (
            words.ids.astype(np.int64) * n_langs
            + langs.indices.to_numpy()[words.owners]
        )
        unique_pairs, counts = np.unique(pair_ids, return_counts=True)
        normalized = _letters_only(words.vocabulary).take(unique_pairs // n_langs)
        word_counts = _sum_by_key(
            {
                "lang": langs.dictionary.take(unique_pairs % n_langs),
                "word": normalized,
                "n": counts,
            }
        )
        yield from word_counts.filter(
            pc.not_equal(word_counts["word"], "")
        ).to_batches()


def _count_features(
    longest_gram: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _coalesce_batches(batches):
        characters = WordCharacters(batch["word"])
        word_features = string_hashes(batch["word"]), np.ones(len(batch), int)
        for size in range(_WORD_FEATURE, longest_gram + 1):
            hashes, counts = (
                word_features if size == _WORD_FEATURE else characters.grams(size)
            )
            exploded = batch.select(["lang", "n"]).take(lengths_to_segment_ids(counts))
            feature_counts = _sum_by_key(
                {
                    "lang": exploded["lang"],
                    "feature": hashes.view(np.int64),
                    "n": exploded["n"],
                }
            )
            yield from feature_counts.append_column(
                "size", [np.full(len(feature_counts), size, np.int32)]
            ).to_batches()


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches so that more n-grams are pre-aggregated before leaving the Python worker."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(part.nbytes for part in buffer) >= SLICE_BYTES:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)

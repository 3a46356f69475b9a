"""Extract collocations per language: phrases whose words occur together far more often than separately.

Candidates from `phrase_candidates` are split into size-bounded shards, and tasks build a double-array
trie for each shard. The tries are broadcast. Each task starts a trie traversal at every word of its texts,
advances all traversals in lockstep one word at a time, and counts the visits to each accepting state.
Summing over all tasks and shards gives exact frequencies, which Spark then scores.
Shards are ordered by language, so each pass only scans texts in the language range of its shards.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillhouse.llm.arrays import lengths_to_offsets
from tillhouse.llm.batches import add_package_to_worker_path, slice_batches, split_words
from tillhouse.llm.corpus import UNDETERMINED_LANGUAGE, sanitized_text
from tillhouse.llm.double_array import ROOT, DoubleArrayTrie
from tillhouse.llm.packets import PACKET_SCHEMA, merge_tables, table_to_packets
from tillhouse.llm.phrase_candidates import Positions, find_candidate_phrases
from tillhouse.operators.joins import lookup_join, get_shuffle_partitions
from tillhouse.operators.ranking import top_n_per_group, with_exclusive_cumsum
from tillhouse.sources.files import ScratchSpace

# Per-phrase overhead for trie slots, added to the text size when sizing shards.
_BYTES_PER_PHRASE = 32
# Scaled so that a phrase whose parts never occur outside it scores 1,000,000.
_SCORE_SCALE = 2_000_000
_TRIES_SCHEMA = "shard bigint, first_lang string, last_lang string, trie binary"


def phrase_counts(
    docs_df: DataFrame,
    min_count: int = 30,
    max_words: int = 4,
    shard_bytes: int = 4 << 20,
    shards_per_pass: int = 32,
) -> DataFrame:
    """Return the `frequency` of each `phrase` of up to `max_words` words with at least `min_count` occurrences in a `lang`.

    A-Z are lowercased, texts are split into segments on `.,;:!?` and line breaks, and segments into words on
    spaces and tabs. Overlapping occurrences are counted. The empty phrase holds the total word count.
    Each trie holds `shard_bytes` of phrases, and each pass over the texts uses `shards_per_pass` tries.
    These two parameters bound the broadcast size and do not affect the result.

    Null and empty texts contribute nothing, and long texts are not truncated. A null language becomes `und`.
    Duplicate rows are counted each time, only `text` and `lang` are read, and empty input gives empty output.
    """
    if min(min_count, max_words, shard_bytes, shards_per_pass) < 1:
        raise ValueError(
            "The least count, the phrase length and the shard sizes must be positive"
        )
    add_package_to_worker_path(docs_df.sparkSession)
    lang = F.coalesce(
        F.make_valid_utf8(F.col("lang").cast("string")), F.lit(UNDETERMINED_LANGUAGE)
    )
    texts_df = docs_df.select(
        lang.alias("lang"), F.concat(sanitized_text(), F.lit("\n")).alias("text")
    )
    with ScratchSpace() as scratch:
        weight = F.octet_length("lang") + F.octet_length("phrase") + _BYTES_PER_PHRASE
        weighted_df = find_candidate_phrases(
            texts_df, min_count, max_words, scratch
        ).withColumn("weight", weight)
        # Sorting puts phrases with common prefixes in the same shard. A phrase's byte offset serves as its ID.
        candidates_df = scratch.store(
            with_exclusive_cumsum(weighted_df, "id", "weight", ["lang", "phrase"]).drop(
                "weight"
            )
        )
        sharded_df = candidates_df.withColumn(
            "shard", F.call_function("div", F.col("id"), F.lit(shard_bytes))
        )
        tries_df = scratch.store(
            sharded_df.groupBy("shard").applyInArrow(_build_trie, _TRIES_SCHEMA)
        )
        shards = sorted(tries_df.drop("trie").collect())
        shard_groups = [
            shards[start : start + shards_per_pass]
            for start in range(0, max(len(shards), 1), shards_per_pass)
        ]
        frequent_df = reduce(
            DataFrame.union,
            [
                _count_pass(texts_df, tries_df, group, min_count, scratch)
                for group in shard_groups
            ],
        )
        return scratch.keep(
            scratch.store(candidates_df.join(frequent_df, "id").drop("id"))
        )


def score_collocations(counts: DataFrame, nested_percent: int = 80) -> DataFrame:
    """Score the phrases of two or more words in a materialized `phrase_counts` result.

    `a` is the phrase frequency and `n` the total word count of its language. Each two-way split gives parts
    with frequencies `l` and `r` and a `score` of floor(2,000,000 a / (l + r)), computed in exact arithmetic.
    The lowest-scoring split is used, with ties going to the earliest. A phrase is dropped if it is nested in a
    longer phrase that has at least `nested_percent` percent of its frequency.
    """
    words = F.col("words")
    n_words = F.size("words")
    split_pos = F.col("cut")
    phrases_df = (
        counts.toDF("lang", "phrase", "a")
        .withColumn("words", F.split("phrase", " "))
        .where(n_words > 1)
    )

    def slice_phrase(start: Column | int, length: Column) -> Column:
        return F.array_join(F.slice(words, start, length), " ")

    nested_df = (
        phrases_df.where(n_words > 2)
        .withColumn("length", F.explode(F.sequence(F.lit(2), n_words - 1)))
        .withColumn(
            "first", F.explode(F.sequence(F.lit(1), n_words - F.col("length") + 1))
        )
        .groupBy("lang", slice_phrase(F.col("first"), F.col("length")).alias("phrase"))
        .agg(F.max("a").alias("around"))
    )
    is_standalone = (
        _to_decimal(F.zeroifnull("around")) * 100
        < _to_decimal(F.col("a")) * nested_percent
    )
    splits_df = (
        phrases_df.join(nested_df, ["lang", "phrase"], "left")
        .where(F.isnull("around") | is_standalone)
        .withColumn("cut", F.explode(F.sequence(F.lit(1), n_words - 1)))
    )
    sides = F.posexplode(
        F.array(
            slice_phrase(1, split_pos), slice_phrase(split_pos + 1, n_words), F.lit("")
        )
    ).alias("side", "part")
    with ScratchSpace() as scratch:
        parts_df = scratch.store(
            splits_df.select("lang", "phrase", "a", split_pos, sides)
        )
        part_counts_df = lookup_join(
            parts_df, counts.withColumnRenamed("phrase", "part"), ["lang", "part"]
        )
        side_frequencies = (
            F.max(F.when(F.col("side") == side, F.col("frequency")))
            for side in range(3)
        )
        score = F.call_function(
            "div",
            _to_decimal(F.col("a")) * _SCORE_SCALE,
            _to_decimal(F.col("l")) + F.col("r"),
        )
        min_score_df = (
            part_counts_df.groupBy("lang", "phrase", "a", split_pos)
            .agg(
                *(
                    frequency.alias(name)
                    for frequency, name in zip(side_frequencies, "lrn")
                )
            )
            .groupBy("lang", "phrase", "a")
            .agg(
                F.min(F.struct(score.alias("score"), split_pos, "l", "r", "n")).alias(
                    "weakest"
                )
            )
            .select(
                "lang",
                "phrase",
                "a",
                "weakest.l",
                "weakest.r",
                "weakest.n",
                "weakest.score",
            )
        )
        return scratch.keep(scratch.store(min_score_df))


def top_collocations(scored_df: DataFrame, places: int = 2000) -> DataFrame:
    """Return the top `places` rows of `score_collocations` per language, with a `rank` by score, frequency, then phrase."""
    order_by = [F.desc("score"), F.desc("a"), "phrase"]
    # One language may hold most of the phrases, so take the top N per salt bucket first to mitigate skew.
    salted_df = scored_df.withColumn(
        "heat", F.pmod(F.xxhash64("phrase"), F.lit(get_shuffle_partitions(scored_df)))
    )
    bucket_top_df = top_n_per_group(salted_df, ["lang", "heat"], order_by, places)
    rank = F.col("place").cast("bigint").alias("rank")
    return top_n_per_group(bucket_top_df, ["lang"], order_by, places).select(
        "lang", rank, *scored_df.columns[1:]
    )


@dataclass(frozen=True)
class PhraseTrie:
    """Trie over one shard of candidates. Each path is a language followed by words, encoded as `vocabulary` indices."""

    vocabulary: pa.Array
    paths: DoubleArrayTrie
    accepting: np.ndarray
    ids: np.ndarray

    @classmethod
    def of(cls, candidates: pa.Table) -> PhraseTrie:
        """Build a trie from a table with `lang`, `phrase` and `id` columns."""
        langs, phrases = (
            candidates[name].combine_chunks().cast(pa.large_string())
            for name in ("lang", "phrase")
        )
        words = split_words(phrases)
        n_words = pc.list_value_length(words).fill_null(0).to_numpy()
        encoded = pa.concat_arrays([langs, words.flatten()]).dictionary_encode()
        # The most frequent words get adjacent IDs, which keeps the children of a node close together.
        frequency_order = np.argsort(
            -np.bincount(encoded.indices.to_numpy()), kind="stable"
        )
        lang_ids, word_ids = np.split(
            np.argsort(frequency_order)[encoded.indices.to_numpy()], [len(langs)]
        )
        token_ids = np.insert(word_ids, lengths_to_offsets(n_words)[:-1], lang_ids)
        paths, accepting = DoubleArrayTrie.of(
            token_ids, n_words + 1, largest=len(frequency_order)
        )
        return cls(
            encoded.dictionary.take(frequency_order),
            paths,
            accepting,
            candidates["id"].to_numpy(),
        )

    def count(self, positions: Positions) -> np.ndarray:
        """Count the occurrences of each of the shard's phrases that start at the given positions."""
        lang_states = np.full(len(positions.languages), ROOT, np.int32)
        matched_langs, next_states = self.paths.advance(
            lang_states, self._numbers(positions.languages)
        )
        lang_states[matched_langs] = next_states
        starts = np.flatnonzero((lang_states != ROOT).take(positions.language_ids))
        visited = [lang_states.take(positions.language_ids.take(starts))]
        word_ids = self._numbers(positions.vocabulary)
        while len(starts):
            depth = len(visited) - 1
            has_word = np.flatnonzero(positions.room.take(starts) > depth)
            starts = starts.take(has_word)
            states = visited[-1].take(has_word)
            matched, states = self.paths.advance(
                states, word_ids.take(positions.ids.take(starts + depth))
            )
            starts = starts.take(matched)
            visited.append(states)
        return np.bincount(np.concatenate(visited), minlength=len(self.paths)).take(
            self.accepting
        )

    def _numbers(self, words: pa.Array) -> np.ndarray:
        """Map words to vocabulary IDs. Out-of-vocabulary words get an ID that appears in no path."""
        return (
            pc.index_in(words, self.vocabulary)
            .fill_null(len(self.vocabulary))
            .to_numpy()
        )


def _build_trie(candidates):
    lang_range = {
        "first_lang": [pc.min(candidates["lang"])],
        "last_lang": [pc.max(candidates["lang"])],
    }
    return pa.table(
        {
            "shard": candidates["shard"][:1],
            **lang_range,
            "trie": [pickle.dumps(PhraseTrie.of(candidates))],
        }
    )


def _count_pass(
    texts_df: DataFrame,
    tries_df: DataFrame,
    shards: Sequence[Row],
    min_count: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the `id` and `frequency` of the frequent phrases in `shards`, in one pass over their languages' texts."""
    broadcast = texts_df.sparkSession.sparkContext.broadcast
    broadcast_tries = [
        broadcast(
            pickle.loads(tries_df.where(F.col("shard") == row.shard).collect()[0].trie)
        )
        for row in shards
    ]
    if shards:
        texts_df = texts_df.where(
            F.col("lang").between(shards[0].first_lang, shards[-1].last_lang)
        )
    partial_counts_df = texts_df.mapInArrow(
        partial(_walk_texts, broadcast_tries, get_shuffle_partitions(texts_df)),
        PACKET_SCHEMA,
    )
    totals_df = merge_tables(
        partial_counts_df, _sum_frequencies, "id bigint, frequency bigint"
    )
    frequent_df = scratch.store(totals_df.where(F.col("frequency") >= min_count))
    for trie in broadcast_tries:
        trie.destroy()
    return frequent_df


def _walk_texts(
    shared: Sequence[Broadcast], partitions: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = [np.zeros(len(trie.value.ids), np.int64) for trie in shared]
    for positions in map(Positions.of, slice_batches(batches)):
        for trie, total in zip(shared, totals):
            total += trie.value.count(positions)
    if shared:
        ids = np.concatenate([trie.value.ids for trie in shared])
        counts = np.concatenate(totals)
        nonzero = np.flatnonzero(counts)
        yield table_to_packets(
            pa.table({"id": ids[nonzero], "frequency": counts[nonzero]}),
            nonzero * partitions // len(ids),
        )


def _sum_frequencies(counts: pa.Table) -> pa.Table:
    sums = counts.group_by("id", use_threads=False).aggregate([("frequency", "sum")])
    return pa.table({"id": sums["id"], "frequency": sums["frequency_sum"]})


def _to_decimal(count: Column) -> Column:
    return count.cast("decimal(19,0)")

"""Generate frequent-phrase candidates by direct hashing and pruning (Park, Chen and Yu, 1995).

Phrase occurrences are first counted in a hash sketch, where several phrases share a cell. A cell's count
is an upper bound for each of its phrases, so a phrase can be frequent only if its cell is heavy (reaches
`min_count`) and, by the Apriori property, its prefix and suffix one word shorter are also candidates.
The filter has no false negatives. Only observed phrases are tested, so common words generate no extra pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    mix64,
)
from tillhouse.llm.batches import slice_batches, string_hashes, text_bytes
from tillhouse.llm.packets import (
    PACKET_SCHEMA,
    RecordShuffle,
    choose_bucket_count,
    merge_tables,
    table_to_packets,
)
from tillhouse.sources.files import ScratchSpace

# Phrases never span these characters.
PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"

_SPACE, _END = ord(" "), ord("\n")
_NORMALIZATION_TABLE = bytes.maketrans(
    PHRASE_DELIMITERS + b"\t", b"\n" * len(PHRASE_DELIMITERS) + b" "
).lower()
_CELL_COUNT_DTYPE = np.dtype([("bucket", "<u4"), ("cell", "<u4"), ("n", "<u4")])
# Prose averages about six bytes per word. A poor estimate affects the candidate count, never the result.
_BYTES_PER_WORD = 6
# Size the sketch so that the average cell count stays below `min_count` by this factor.
_HEADROOM = 6
# Heavy cells are broadcast as an 8 MB folded bitmap, built from the 4 KB blocks that Spark aggregates.
_BLOCK_BITS, _FILTER_BITS = 1 << 15, 1 << 26
_MAX_CACHED_PHRASES = 1 << 20


@dataclass
class Positions:
    """Tokenized texts with A-Z lowercased: each word's id, language and `room` (words left until a delimiter)."""

    vocabulary: pa.Array
    languages: pa.Array
    ids: np.ndarray
    language_ids: np.ndarray
    room: np.ndarray

    @classmethod
    def of(cls, docs: pa.RecordBatch) -> Positions:
        """Tokenize the `text` of documents that have a `lang`. Every text must end in one of `PHRASE_DELIMITERS`."""
        raw_bytes, text_starts = text_bytes(docs["text"])
        normalized = np.frombuffer(
            raw_bytes.tobytes().translate(_NORMALIZATION_TABLE), np.uint8
        )
        is_delimiter = normalized == _END
        in_word = ~is_delimiter & (normalized != _SPACE)
        starts, stops = (
            np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
        )
        buffers = map(
            pa.py_buffer, (lengths_to_offsets(stops - starts), normalized[in_word])
        )
        words = pa.LargeStringArray.from_buffers(
            len(starts), *buffers
        ).dictionary_encode()
        segment_ends = np.searchsorted(starts, np.flatnonzero(is_delimiter))
        words_remaining = np.repeat(
            segment_ends, np.diff(segment_ends, prepend=0)
        ) - np.arange(len(starts))
        langs = docs["lang"].cast(pa.large_string()).dictionary_encode()
        language_ids = langs.indices.to_numpy()[
            lengths_to_segment_ids(np.diff(np.searchsorted(starts, text_starts)))
        ]
        return cls(
            words.dictionary,
            langs.dictionary,
            words.indices.to_numpy(),
            language_ids,
            words_remaining,
        )

    def phrase_hashes(self, max_words: int) -> Iterator[np.ndarray]:
        """For n from 1 to `max_words`, yield the (language, n-gram) hash at each position with n words left."""
        hashes = string_hashes(self.languages)[self.language_ids]
        word_hashes = string_hashes(self.vocabulary)[self.ids]
        for offset in range(max_words):
            hashes = (
                hashes[: len(word_hashes[offset:])] * GOLDEN_RATIO_64
                + word_hashes[offset:]
            )
            yield hashes

    def spelled(self, starts: np.ndarray, n_words: int) -> tuple[pa.Array, pa.Array]:
        """Return the language and the space-joined phrase of `n_words` words at each start position."""
        words = self.vocabulary.take(
            self.ids[np.add.outer(starts, np.arange(n_words)).ravel()]
        )
        word_lists = pa.LargeListArray.from_arrays(
            np.arange(len(starts) + 1) * n_words, words
        )
        phrases = pc.binary_join(word_lists, pa.scalar(" ", words.type))
        return self.languages.take(self.language_ids[starts]).cast(
            pa.string()
        ), phrases.cast(pa.string())


def find_candidate_phrases(
    texts_df: DataFrame, min_count: int, max_words: int, scratch: ScratchSpace
) -> DataFrame:
    """Return a materialized superset of the (`lang`, `phrase`) pairs that occur at least `min_count` times.

    The empty phrase, which precedes every word, is included for each language that has a candidate.
    """
    n_bytes = texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    estimated_occurrences = n_bytes * max_words // _BYTES_PER_WORD
    shuffle = RecordShuffle(
        _CELL_COUNT_DTYPE, choose_bucket_count(texts_df, estimated_occurrences)
    )
    sketch = _CountSketch(
        shuffle,
        per_bucket=_HEADROOM * estimated_occurrences // (min_count * shuffle.buckets)
        + 1,
    )
    count_packets_df = texts_df.mapInArrow(
        partial(sketch.tally, max_words), PACKET_SCHEMA
    )
    heavy_cells_df = scratch.store(
        shuffle.receive(
            count_packets_df, partial(sketch.heavy, min_count), "cell bigint"
        )
    )

    bitmap = texts_df.sparkSession.sparkContext.broadcast(
        _build_folded_bitmap(heavy_cells_df)
    )
    phrase_packets_df = texts_df.mapInArrow(
        partial(_emit_candidates, sketch, bitmap, max_words), PACKET_SCHEMA
    )
    distinct_df = merge_tables(
        phrase_packets_df, _deduplicate_rows, "lang string, phrase string, cell bigint"
    )
    candidates_df = scratch.store(distinct_df.join(heavy_cells_df, "cell").drop("cell"))
    bitmap.destroy()
    return candidates_df.union(candidates_df.select("lang", F.lit("")).distinct())


@dataclass(frozen=True)
class _CountSketch:
    """Hashed counter cells, range-partitioned across the buckets of a shuffle."""

    route: RecordShuffle
    per_bucket: int

    def of(self, hashes: np.ndarray) -> np.ndarray:
        return (mix64(hashes) % np.uint64(self.route.buckets * self.per_bucket)).view(
            np.int64
        )

    def tally(
        self, max_words: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for positions in map(Positions.of, slice_batches(batches)):
            hashes_by_length = enumerate(positions.phrase_hashes(max_words), start=1)
            cell_ids = [
                self.of(hashes[positions.room[: len(hashes)] >= n_words])
                for n_words, hashes in hashes_by_length
            ]
            distinct_cells, counts = np.unique(
                np.concatenate(cell_ids), return_counts=True
            )
            records = np.empty(len(distinct_cells), _CELL_COUNT_DTYPE)
            records["bucket"], records["cell"] = np.divmod(
                distinct_cells, self.per_bucket
            )
            records["n"] = counts
            yield self.route.send(records)

    def heavy(self, min_count: int, records: np.ndarray) -> pa.RecordBatch:
        local_cells = np.flatnonzero(
            np.bincount(records["cell"], records["n"]) >= min_count
        )
        return pa.record_batch(
            {"cell": local_cells + int(records["bucket"][0]) * self.per_bucket}
        )


def _build_folded_bitmap(heavy_cells_df: DataFrame) -> np.ndarray:
    bit_index = F.col("cell") % _FILTER_BITS
    blocks_df = heavy_cells_df.groupBy(F.floor(bit_index / _BLOCK_BITS)).agg(
        F.bitmap_construct_agg(bit_index % _BLOCK_BITS)
    )
    bitmap = np.zeros((_FILTER_BITS // _BLOCK_BITS, _BLOCK_BITS // 8), np.uint8)
    for block, bits in blocks_df.collect():
        bitmap[block] = np.frombuffer(bits, np.uint8)
    return bitmap.ravel()


def _emit_candidates(
    cells: _CountSketch,
    bitmap: Broadcast,
    max_words: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit packets of the phrases that pass the filter, deduplicated per task up to the cache limit."""

    def to_packets(tables: list[pa.Table]) -> pa.RecordBatch:
        phrases = pa.concat_tables(tables)
        return table_to_packets(phrases, phrases["cell"].to_numpy() // cells.per_bucket)

    seen_hashes = np.empty(0, np.uint64)
    pending_tables = []
    for positions in map(Positions.of, slice_batches(batches)):
        hash_chunks = [seen_hashes]
        for n_words, starts, hashes in _filter_frequent_phrases(
            positions, cells, bitmap.value, max_words
        ):
            is_new = np.searchsorted(seen_hashes, hashes) == np.searchsorted(
                seen_hashes, hashes, "right"
            )
            hash_chunks.append(hashes[is_new])
            langs, phrases = positions.spelled(starts[is_new], n_words)
            pending_tables.append(
                pa.table(
                    {
                        "lang": langs,
                        "phrase": phrases,
                        "cell": cells.of(hash_chunks[-1]),
                    }
                )
            )
        seen_hashes = np.sort(np.concatenate(hash_chunks))
        if len(seen_hashes) > _MAX_CACHED_PHRASES:
            yield to_packets(pending_tables)
            seen_hashes, pending_tables = seen_hashes[:0], []
    if pending_tables:
        yield to_packets(pending_tables)


def _filter_frequent_phrases(
    positions: Positions, cells: _CountSketch, bitmap: np.ndarray, max_words: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each phrase length with one start position and the hash of each distinct candidate, sorted by hash."""
    starts = np.arange(len(positions.ids))
    for n_words, hashes in enumerate(positions.phrase_hashes(max_words), start=1):
        bit_indices = cells.of(hashes[starts]) & (_FILTER_BITS - 1)
        starts = starts[
            (bitmap[bit_indices >> 3] >> (bit_indices & 7).astype(np.uint8)) & 1 > 0
        ]
        encoded = pa.array(hashes[starts]).dictionary_encode()
        distinct_starts = np.empty(len(encoded.dictionary), np.int64)
        distinct_starts[encoded.indices.to_numpy()] = starts
        distinct_starts = distinct_starts[np.argsort(encoded.dictionary.to_numpy())]
        yield n_words, distinct_starts, hashes[distinct_starts]
        starts = starts[:-1][
            (np.diff(starts) == 1) & (positions.room[starts[:-1]] > n_words)
        ]


def _deduplicate_rows(rows: pa.Table) -> pa.Table:
    return rows.group_by(rows.column_names, use_threads=False).aggregate([])

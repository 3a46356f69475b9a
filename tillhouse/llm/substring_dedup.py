"""Substring deduplication: use recompression to remove passages that also occur in an earlier document.

The first shuffle carries only the hashes of the window cores, and finds candidates: runs of windows whose
high-level symbols also occur in another document. The second verifies each candidate window with a 128-bit
hash of all its words, and finds the earliest document that contains it. Equal hashes within a batch
are resolved map-side and only one representative is shuffled by hash, so a passage shared by a third of
the corpus adds just one record per batch to its bucket.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    lengths_to_segment_ids,
    concat_ranges,
    run_start_mask,
    mix64,
    window_hashes,
)
from tillhouse.llm.batches import (
    TokenizedTexts,
    add_package_to_worker_path,
    slice_batches,
    string_digests,
    with_text_metrics,
)
from tillhouse.llm.corpus import (
    unique_column_name,
    doc_id_as_long,
    sanitized_text,
    join_findings,
)
from tillhouse.llm.packets import PACKET_SCHEMA, RecordShuffle, choose_bucket_count
from tillhouse.llm.recompression import compute_window_cores
from tillhouse.llm.spans import (
    SPAN_LIST_TYPE,
    flatten_spans,
    build_span_lists,
    remove_span_words,
)
from tillhouse.operators.joins import KeySketch
from tillhouse.sources.files import ScratchSpace

# A run ("stretch") of `count` consecutive windows in one document that have the same hash, stored in `name`.
# The second half of a 128-bit hash is stored in `name_rest`.
_WINDOW_RUN_DTYPE = np.dtype(
    [
        ("name", "<u8"),
        ("name_rest", "<u8"),
        ("doc", "<i8"),
        ("version", "<i8"),
        ("start", "<i4"),
        ("count", "<i4"),
        ("bucket", "<i4"),
        ("decided", "?"),
    ]
)
_SPANS_SCHEMA = f"doc bigint, version bigint, spans {SPAN_LIST_TYPE}"
_MAX_DOC_ID = 2**63 - 1
# Conservative estimate: few texts average fewer bytes per word.
_BYTES_PER_WORD = 5
# Bits of `name` to shuffle. A collision between cores only costs an extra verification, so 32 bits suffice there.
_CORE_NAME_BITS, _WINDOW_NAME_BITS = 32, 64

# Maps a batch and its words to the two hash halves, start position and length of each window run.
WindowHasher = Callable[[pa.RecordBatch, TokenizedTexts], list[np.ndarray]]
# Decides whether each run matches, given its document id and the min and max document ids with the same hash.
MatchPredicate = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def drop_repeated_passages(docs: DataFrame, window_words: int = 13) -> DataFrame:
    """Remove from each `text` the words of every window that also occurs in a document with a smaller id.

    A window is `window_words` consecutive words, matched exactly against the original input.
    Whitespace after a removed word is also removed; the rest of the text is unchanged. Adds `n_words`,
    `n_removed` and the `removed` spans (`start` and `stop` as zero-based word offsets).

    Every row is returned. Null texts stay null, and texts shorter than a window are unchanged.
    Repeats within one document are kept, regardless of its length. Rows with the same id, identical or not,
    are not deduplicated against each other, and null ids sort last. Other columns are preserved
    unless they share a name with an added column. Empty input produces empty output.
    """
    if window_words < 1:
        raise ValueError(f"A window must hold at least one word, not {window_words}")
    add_package_to_worker_path(docs.sparkSession)
    doc_id = F.coalesce(doc_id_as_long(), F.lit(_MAX_DOC_ID))
    n_rows, n_distinct_ids, total_bytes = docs.agg(
        F.count("*"), F.count_distinct(doc_id), F.sum(F.octet_length("text"))
    ).first()
    # Unique ids already identify each row, and a constant version adds no shuffle cost.
    join_keys = {
        "doc": doc_id,
        "version": (
            F.xxhash64("text") if n_distinct_ids < n_rows else F.lit(0).cast("bigint")
        ),
    }
    input_cols = [
        *(key.alias(name) for name, key in join_keys.items()),
        sanitized_text().alias("text"),
    ]
    matches_col = unique_column_name(docs, "found")
    was_null_col = unique_column_name(docs, "was_null")
    key_sketch = KeySketch(docs.select(input_cols), list(join_keys))
    shuffle = RecordShuffle(
        _WINDOW_RUN_DTYPE,
        choose_bucket_count(docs, (total_bytes or 0) // _BYTES_PER_WORD),
    )
    with ScratchSpace() as scratch:
        core_matches = _find_matching_spans(
            docs.select(input_cols),
            partial(_hash_window_cores, window_words),
            _occurs_in_other_doc,
            shuffle,
            _CORE_NAME_BITS,
        )
        candidate_spans = scratch.keep(scratch.store(core_matches))

    # Keep both joins in one query plan so that they can reuse a single shuffle of the texts.
    candidates_df = join_findings(
        docs, candidate_spans, join_keys, matches_col, key_sketch
    ).select(*input_cols, F.col(matches_col)["spans"].alias("spans"))
    duplicate_spans = _find_matching_spans(
        candidates_df.dropna(),
        partial(_hash_full_windows, window_words),
        _occurs_in_earlier_doc,
        shuffle,
        _WINDOW_NAME_BITS,
    )
    annotated_df = join_findings(
        docs, duplicate_spans, join_keys, matches_col, key_sketch
    ).withColumn(was_null_col, F.isnull("text"))
    result_schema = (
        f"text string, n_words bigint, n_removed bigint, removed {SPAN_LIST_TYPE}"
    )
    deduplicated_df = with_text_metrics(
        annotated_df,
        partial(_remove_windows, window_words),
        result_schema,
        F.col(matches_col)["spans"],
    )
    return deduplicated_df.withColumn(
        "text", F.when(~F.col(was_null_col), F.col("text"))
    ).drop(matches_col, was_null_col)


def _hash_window_cores(
    width: int, docs: pa.RecordBatch, words: TokenizedTexts
) -> list[np.ndarray]:
    hashes, positions, counts = compute_window_cores(
        words.hashes, words.window_starts(width), width
    )
    return [hashes, np.zeros_like(hashes), positions, counts]


def _hash_full_windows(
    width: int, docs: pa.RecordBatch, words: TokenizedTexts
) -> list[np.ndarray]:
    """Compute a 128-bit hash over all words of each candidate window."""
    text_ids, starts, stops = flatten_spans(docs["spans"])
    positions = concat_ranges(words.offsets[text_ids] + starts, stops - starts)
    first_halves, second_halves = (
        window_hashes(half[words.ids], width)[positions]
        for half in string_digests(words.vocabulary).T
    )
    run_starts = np.flatnonzero(
        run_start_mask(
            first_halves, second_halves, lengths_to_segment_ids(stops - starts)
        )
    )
    return [
        first_halves[run_starts],
        second_halves[run_starts],
        positions[run_starts],
        np.diff(run_starts, append=len(first_halves)),
    ]


def _occurs_in_other_doc(
    docs: np.ndarray, earliest: np.ndarray, latest: np.ndarray
) -> np.ndarray:
    return earliest != latest


def _occurs_in_earlier_doc(
    docs: np.ndarray, earliest: np.ndarray, latest: np.ndarray
) -> np.ndarray:
    return earliest < docs


def _find_matching_spans(
    texts: DataFrame,
    hasher: WindowHasher,
    predicate: MatchPredicate,
    shuffle: RecordShuffle,
    hash_bits: int,
) -> DataFrame:
    """Return each document's `spans` of window starts that satisfy `predicate`, given the documents sharing their hash.

    Window runs are first shuffled by hash. The matching runs are then shuffled by document.
    """

    def route_by_doc(stretches: np.ndarray) -> np.ndarray:
        stretches["bucket"] = shuffle.bucket_of(
            mix64(stretches["doc"] ^ stretches["version"])
        )
        stretches["name"], stretches["decided"] = 0, True
        return stretches

    def emit_window_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            docs = batch.filter(
                run_start_mask(batch["doc"].to_numpy(), batch["version"].to_numpy())
            )
            stretches = _build_window_runs(docs, hasher)
            is_match, is_representative = _evaluate_window_runs(stretches, predicate)
            unresolved = stretches.compress(~is_match | is_representative)
            unresolved["bucket"] = shuffle.bucket_of(unresolved["name"])
            unresolved["name"] &= np.uint64(2**hash_bits - 1)
            yield shuffle.send(unresolved)
            yield shuffle.send(route_by_doc(stretches.compress(is_match)))

    def resolve_matches(stretches: np.ndarray) -> pa.RecordBatch:
        is_match = stretches["decided"].copy()
        is_match[~is_match] = _evaluate_window_runs(
            stretches.compress(~is_match), predicate
        )[0]
        return shuffle.send(route_by_doc(stretches.compress(is_match)))

    # Sort so that a retried task forms the same batches, since they determine how each record is routed.
    packets = texts.sortWithinPartitions("doc", "version").mapInArrow(
        emit_window_runs, PACKET_SCHEMA
    )
    return shuffle.receive(
        shuffle.receive(packets, resolve_matches, PACKET_SCHEMA),
        _merge_spans,
        _SPANS_SCHEMA,
    )


def _build_window_runs(docs: pa.RecordBatch, hasher: WindowHasher) -> np.ndarray:
    """Build the window run records for a batch, in text order because their positions compress best that way."""
    words = TokenizedTexts.of(docs["text"])
    first_halves, second_halves, positions, counts = hasher(docs, words)
    order = np.argsort(positions, kind="stable")
    text_ids = words.owners[positions[order]]
    stretches = np.zeros(len(first_halves), _WINDOW_RUN_DTYPE)
    stretches["name"], stretches["name_rest"], stretches["count"] = (
        first_halves[order],
        second_halves[order],
        counts[order],
    )
    stretches["start"] = positions[order] - words.offsets[text_ids]
    stretches["doc"], stretches["version"] = (
        docs["doc"].to_numpy()[text_ids],
        docs["version"].to_numpy()[text_ids],
    )
    return stretches


def _evaluate_window_runs(
    stretches: np.ndarray, predicate: MatchPredicate
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for the runs that satisfy `predicate`, and for one representative per hash whose runs all do."""
    order, group_starts = _group_by_hash(stretches)
    doc_ids = stretches["doc"][order]
    group_sizes = np.diff(group_starts, append=len(doc_ids))
    sorted_matches = predicate(
        doc_ids,
        *(
            np.repeat(ufunc.reduceat(doc_ids, group_starts), group_sizes)
            for ufunc in (np.minimum, np.maximum)
        ),
    )
    is_match, is_representative = np.zeros((2, len(doc_ids)), bool)
    is_match[order] = sorted_matches
    is_representative[order[group_starts]] = np.logical_and.reduceat(
        sorted_matches, group_starts
    )
    return is_match, is_representative


def _group_by_hash(stretches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a sort order that groups equal hashes, and the start index of each group in that order."""
    first_halves, second_halves = (
        np.ascontiguousarray(stretches[field]) for field in ("name", "name_rest")
    )
    order = np.argsort(first_halves)
    is_group_start = run_start_mask(first_halves[order])
    # Sorting by both halves is much slower, and only needed when distinct hashes collide on the first half.
    if np.any(run_start_mask(second_halves[order]) & ~is_group_start):
        order = np.lexsort((second_halves, first_halves))
        is_group_start = run_start_mask(first_halves[order], second_halves[order])
    return order, np.flatnonzero(is_group_start)


def _merge_spans(stretches: np.ndarray) -> pa.RecordBatch:
    """Merge window runs into one `_SPANS_SCHEMA` row per document."""
    stretches = stretches.take(
        np.lexsort((stretches["start"], stretches["version"], stretches["doc"]))
    )
    is_doc_start = run_start_mask(stretches["doc"], stretches["version"])
    starts = stretches["start"]
    first_runs = stretches.compress(is_doc_start)
    spans = build_span_lists(
        np.cumsum(is_doc_start) - 1,
        starts,
        starts + stretches["count"],
        len(first_runs),
    )
    return pa.record_batch(
        {
            "doc": first_runs["doc"].copy(),
            "version": first_runs["version"].copy(),
            "spans": spans,
        }
    )


def _remove_windows(width: int, texts: pa.Array, windows: pa.Array) -> dict:
    """Remove the words covered by `windows`, which holds spans of window start positions."""
    text_ids, starts, stops = flatten_spans(windows)
    removed_spans = build_span_lists(text_ids, starts, stops + width - 1, len(texts))
    text_ids, starts, stops = flatten_spans(removed_spans)
    cleaned_texts, n_words = remove_span_words(texts, removed_spans)
    n_removed = np.bincount(text_ids, stops - starts, len(texts)).astype(np.int64)
    return {
        "text": cleaned_texts,
        "n_words": n_words,
        "n_removed": n_removed,
        "removed": removed_spans,
    }

"""Word spans for a batch of texts, stored as one list per text of zero-based `start` and `stop` word offsets."""

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import lengths_to_offsets, lengths_to_segment_ids
from tillhouse.llm.batches import text_bytes

SPAN_LIST_TYPE = "array<struct<start int, stop int>>"


def build_span_lists(
    text_ids: np.ndarray, starts: np.ndarray, stops: np.ndarray, n_texts: int
) -> pa.Array:
    """Build one span list per text, merging adjacent or overlapping spans. Input must be sorted by text and start."""
    base = text_ids.astype(np.int64) << 32
    running_max_stop = np.maximum.accumulate(base + stops)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = (base + starts)[1:] > running_max_stop[:-1]
    bounds = [
        starts[is_new_span].astype(np.int32),
        (running_max_stop - base)[np.roll(is_new_span, -1)].astype(np.int32),
    ]
    offsets = lengths_to_offsets(
        np.bincount(text_ids[is_new_span], minlength=n_texts)
    ).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(bounds, ["start", "stop"])
    )


def flatten_spans(span_lists: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start and stop of every span. Null lists are treated as empty."""
    starts, stops = span_lists.flatten().flatten()
    return (
        lengths_to_segment_ids(span_lists.value_lengths().fill_null(0).to_numpy()),
        starts.to_numpy(),
        stops.to_numpy(),
    )


def remove_span_words(
    texts: pa.Array, span_lists: pa.Array
) -> tuple[pa.Array, np.ndarray]:
    """Remove each span's words and trailing whitespace. Return the cleaned texts and their original word counts."""
    data, text_offsets = text_bytes(texts)
    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    after_space = np.append(True, is_space)
    after_space[text_offsets] = True
    word_starts = np.append(np.flatnonzero(after_space[:-1] & ~is_space), len(data))
    word_offsets = np.searchsorted(word_starts, text_offsets)

    text_ids, starts, stops = flatten_spans(span_lists)
    byte_starts = word_starts[word_offsets[text_ids] + starts]
    byte_stops = np.minimum(
        word_starts[word_offsets[text_ids] + stops], text_offsets[text_ids + 1]
    )
    # The byte ranges between these boundaries alternate between kept and removed.
    boundaries = np.concatenate(
        [[0], np.column_stack([byte_starts, byte_stops]).ravel(), [len(data)]]
    )
    cleaned_bytes = data[
        np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    ]
    cleaned_offsets = text_offsets - lengths_to_offsets(
        np.bincount(text_ids, byte_stops - byte_starts, len(texts)).astype(np.int64)
    )
    cleaned_texts = pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(cleaned_offsets), pa.py_buffer(cleaned_bytes)
    )
    return cleaned_texts, np.diff(word_offsets)

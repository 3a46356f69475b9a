"""Process Arrow batches of text in Python, in slices small enough to bound worker memory."""

from __future__ import annotations

import ctypes
import os
import sys
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_start_mask,
    window_hashes,
)
from tillhouse.llm.corpus import unique_column_name, sanitized_text

# The arrays built from a slice use roughly 30 times as much memory as its text.
SLICE_BYTES = 3 << 20
# Per-document operations do not benefit from larger slices.
SMALL_SLICE_BYTES = 1 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add the directory the driver imported this package from to the Python workers' PYTHONPATH."""
    environment = spark.sparkContext.environment
    import_root = str(Path(__file__).parents[2])
    existing_paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if import_root not in existing_paths:
        environment["PYTHONPATH"] = os.pathsep.join([*existing_paths, import_root])


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about one slice, unless the session already configures a size.

    The JVM and the Python worker hold several off-heap copies of each batch.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, SLICE_BYTES)


def release_memory() -> None:
    """Return freed memory to the OS from within a task. Reused workers would otherwise retain it while idle."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of whole texts, each at most `slice_bytes` excluding its last text."""
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    boundaries = np.flatnonzero(run_start_mask(starts // slice_bytes)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*boundaries, len(texts)]))


def slice_batches(
    batches: Iterator[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch according to the `text_slices` of its `text` column."""
    return (
        batch[rows]
        for batch in batches
        for rows in text_slices(batch["text"], slice_bytes)
    )


def with_text_metrics(
    docs_df: DataFrame,
    metrics_fn: Callable[..., Mapping],
    schema: str,
    *extra_cols: Column,
) -> DataFrame:
    """Add the columns in `schema`, computed by `metrics_fn` on each slice of the texts and any `extra_cols`.

    No other columns are serialized from the JVM to Python.
    """
    add_package_to_worker_path(docs_df.sparkSession)
    limit_arrow_batch_size(docs_df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_metrics(*columns):
        results = (
            metrics_fn(*(column[rows] for column in columns))
            for rows in text_slices(columns[0], SMALL_SLICE_BYTES)
        )
        return pa.concat_batches(
            [pa.record_batch(result, schema=arrow_schema) for result in results]
        ).to_struct_array()

    # Mark the UDF nondeterministic so the optimizer does not evaluate it again for a filter on its result.
    metrics_udf = F.arrow_udf(compute_metrics, spark_schema).asNondeterministic()
    temp_col = unique_column_name(docs_df, "measures")
    metric_cols = {field: F.col(temp_col)[field] for field in spark_schema.names}
    return (
        docs_df.withColumn(temp_col, metrics_udf(sanitized_text(), *extra_cols))
        .withColumns(metric_cols)
        .drop(temp_col)
    )


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of `texts` and their offsets. The input must not contain nulls."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, stable across processes."""
    as_bytes = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, as_bytes), np.uint64, len(strings))


def string_digests(strings: pa.Array) -> np.ndarray:
    """Return a 128-bit hash of each string as a row of two 64-bit integers."""
    as_bytes = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, as_bytes)), "<u8"
    ).reshape(-1, 2)


@dataclass
class TokenizedTexts:
    """Texts tokenized on ASCII whitespace, with the words dictionary-encoded."""

    vocabulary: pa.Array
    ids: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize texts. `ids` holds all word IDs in order, and `counts` the number of words per text."""
        word_lists = split_words(texts)
        encoded = word_lists.flatten().dictionary_encode()
        counts = (
            pc.list_value_length(word_lists).fill_null(0).to_numpy().astype(np.int64)
        )
        return cls(encoded.dictionary, encoded.indices.to_numpy(), counts)

    @cached_property
    def offsets(self) -> np.ndarray:
        """The offset of each text's first word, followed by the end offset of the last text."""
        return lengths_to_offsets(self.counts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word position."""
        return lengths_to_segment_ids(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of the word at each position."""
        return string_hashes(self.vocabulary)[self.ids]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start position of every `width`-word window that fits within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text on ASCII whitespace; null for a text with no words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    return pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))


class WordCharacters:
    """The code points of an array of words, each word padded with a leading and a trailing space."""

    def __init__(self, words: pa.Array) -> None:
        space = pa.scalar(" ", words.type)
        separator = pa.scalar("", words.type)
        padded = pc.binary_join_element_wise(space, words, space, separator)
        joined = text_bytes(padded)[0].tobytes().decode()
        self._code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        self._lengths = pc.utf8_length(padded).to_numpy()

    def grams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all character n-grams of length `size` in word order, and the count per word."""
        counts = np.maximum(self._lengths - size + 1, 0)
        starts = concat_ranges(lengths_to_offsets(self._lengths)[:-1], counts)
        return window_hashes(self._code_points, size)[starts], counts

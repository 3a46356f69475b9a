"""Parallel reading of arbitrarily large text files whose record boundaries depend on all preceding text.

Spark breaks the file into *chunks* at every separator, whether or not it ends a record, and each task
reads the chunks of one byte range, its *split*. A format reader aggregates each split, for example by
counting quotes or brackets. A prefix scan over these aggregates gives each split's initial state, from
which a task can tell which separators end a record. Only records that span splits are shuffled again.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.sources.files import HadoopPath, ScratchSpace

SPLIT_KEY = ["file", "split"]


def read_text_chunks(source: HadoopPath, separator: str) -> DataFrame:
    """Read a file, or a folder recursively, as one `value` per chunk with its `SPLIT_KEY` and position (`place`).

    Split sizes depend on the cores available at execution time, so materialise the result before reusing it.
    """
    return source.spark.read.text(
        source.path, lineSep=separator, recursiveFileLookup=True
    ).select(
        F.xxhash64("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),
        "value",
    )


def limit_split_size(pieces: DataFrame, max_chunks: int) -> DataFrame:
    """Subdivide `read_text_chunks` splits to at most `max_chunks` each. `split` is then only a sort key."""
    # The low 33 bits of `place` hold the chunk's row number within its partition.
    subsplit = F.floor(F.col("place") % (1 << 33) / max_chunks)
    return pieces.withColumn(
        "split", F.col("split") * ((1 << 33) // max_chunks + 1) + subsplit
    )


def running_chunk_window() -> WindowSpec:
    """Return a window over the current chunk and all preceding chunks in its split."""
    return (
        Window.partitionBy(*SPLIT_KEY)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def preceding_splits_window() -> WindowSpec:
    """Return a window over the preceding splits of the same file. Expects one row per split."""
    return (
        Window.partitionBy("file")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def join_pieces(pieces: DataFrame, separator: str) -> DataFrame:
    """Concatenate chunks through each `is_end` chunk into a record `value`, with its `file` and `record_no`.

    `record_no` is zero-based and `n_records` is the file's record count. Text after the last record
    has `record_no == n_records`. Its size is unbounded, so it is returned as one fragment per split.
    """
    is_end = F.col("is_end")
    index_in_split = F.col("in_split")
    numbered = pieces.withColumn(
        "in_split", F.count_if(is_end).over(running_chunk_window()) - is_end.cast("int")
    )
    with ScratchSpace() as scratch:
        fragments = numbered.groupBy(*SPLIT_KEY, index_in_split).agg(
            _concat_ordered("place", separator), F.max(is_end).alias("is_end")
        )
        fragments = scratch.keep(scratch.store(fragments))
        end_counts = fragments.groupBy(*SPLIT_KEY).agg(F.count_if(is_end).alias("ends"))
        count_columns = {
            "earlier_ends": F.zeroifnull(F.sum("ends").over(preceding_splits_window())),
            "n_records": F.sum("ends").over(Window.partitionBy("file")),
        }
        split_offsets = scratch.keep(
            scratch.store(end_counts.withColumns(count_columns))
        )
    record_key = ["file", "record_no", "n_records"]
    indexed = fragments.join(split_offsets, SPLIT_KEY).withColumn(
        "record_no", F.col("earlier_ends") + index_in_split
    )
    may_span_splits = ((index_in_split == 0) | ~is_end) & (
        F.col("record_no") < F.col("n_records")
    )
    boundary_records = (
        indexed.where(may_span_splits)
        .groupBy(*record_key)
        .agg(_concat_ordered("split", separator))
    )
    return (
        indexed.where(~may_span_splits)
        .select(*record_key, "value")
        .union(boundary_records)
    )


def count_char(character: str, text: Column) -> Column:
    """Count the occurrences of an ASCII character in a string column."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(character)))


def _concat_ordered(order_by: str, separator: str) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(order_by, "value")))["value"], separator
    ).alias("value")

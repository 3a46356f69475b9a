"""Lossless reading and writing of UTF-8 CSV files with a header row.

Spark's CSV reader uses a single line separator per scan and reads each multiline file in one task.
This module reads files line by line (see `pieces`) and treats each line ending as a record boundary
unless it is inside a quoted field. LF and CRLF can therefore be mixed, both are preserved inside
quotes, and files of any size are read in parallel.
"""

import csv

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.functions.csvtext import ends_in_quotes, split_raw_cells, unquote
from tillhouse.functions.text import null_if_missing
from tillhouse.operators.columns import quoted_col, with_computed_once
from tillhouse.sources.files import HadoopPath, ScratchSpace
from tillhouse.sources.pieces import (
    SPLIT_KEY,
    limit_split_size,
    join_pieces,
    running_chunk_window,
    read_text_chunks,
)

# Most other readers cannot split a file with quoted line breaks, so files are kept small enough for one task.
RECORDS_PER_FILE = 1_000_000
# Cap the split size: each split is sorted in one task, and a byte range can hold millions of short lines.
LINES_PER_SPLIT = 1 << 18

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_FAST_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
OVERLONG_COLUMN = "_overlong_record"


def write_csv(rows: DataFrame, target: HadoopPath, gzip: bool = False) -> None:
    """Write rows to a new CSV folder, optionally gzipped. Nulls become empty fields and empty strings `""`."""
    # Quote single-column output: an unquoted empty field would be a blank line, which readers skip.
    writer = rows.write.options(
        quoteAll=len(rows.columns) == 1,
        maxRecordsPerFile=RECORDS_PER_FILE,
        **_CSV_OPTIONS,
    )
    (writer.options(**_FAST_GZIP_OPTIONS) if gzip else writer).csv(target.path)


def copy_csv(source: HadoopPath, target: HadoopPath) -> None:
    """Copy RFC 4180 files to a new folder, preserving line endings and splitting large files into parts with headers.

    Each split that starts outside a quoted field begins a new part. There are as many tasks as splits,
    so task memory is independent of both file size and the session's partition count.
    """
    split = F.col("split")
    header = F.lit(_read_header_line(source)).alias("value")
    start = F.when(~F.col("starts_in_quotes"), split)
    file_window = Window.partitionBy("file").orderBy("split")
    part_id = F.xxhash64("file", F.max(start).over(file_window))
    needs_header = start > F.min(split).over(file_window)
    with ScratchSpace() as scratch:
        lines, splits = _scan_lines_and_splits(read_text_chunks(source, "\n"), scratch)
        splits = scratch.store(
            splits.withColumns({"piece": part_id, "lacks_header": needs_header})
        )
        headers = splits.where("lacks_header").select(
            "piece", split, F.lit(-1).alias("place"), header
        )
        parts = lines.join(splits, SPLIT_KEY).select(*headers.columns).union(headers)
        sorted_df = parts.repartition(
            max(splits.count(), 1), "piece"
        ).sortWithinPartitions("piece", split, "place")
        sorted_df.select("piece", "value").write.partitionBy("piece").text(
            target.path, lineSep="\n"
        )


def read_csv(source: HadoopPath) -> DataFrame:
    """Read CSV like `scan_csv`, but fail on malformed records, such as those with more fields than the header."""
    records = scan_csv(source)
    error_message = F.concat(
        F.lit(f"{source.name}: too many cells in record "), OVERLONG_COLUMN
    )
    return records.where(
        F.when(F.isnotnull(OVERLONG_COLUMN), F.raise_error(error_message)).otherwise(
            True
        )
    ).drop(OVERLONG_COLUMN)


def scan_csv(source: HadoopPath) -> DataFrame:
    """Read a CSV file, or a folder of files with the same header, as untrimmed string columns.

    Header names are trimmed, and the first of any duplicate names is used. Empty fields become null
    and short records are padded with nulls. A record with more fields than the header is ambiguous, so
    its raw text goes in `OVERLONG_COLUMN`, as does the rest of a file after an unterminated quote.
    Blank lines are skipped. An empty file returns an empty DataFrame with only that column.
    """
    header_line = _read_header_line(source).removesuffix("\r")
    if not header_line:
        return source.spark.range(0).select(F.lit("").alias(OVERLONG_COLUMN))
    header = [name.strip() for name in next(csv.reader([header_line]))]
    record, cells = F.col("record"), F.col("cells")
    value_cols = (
        F.nullif(unquote(F.get(cells, header.index(name))), F.lit("")).alias(name)
        for name in dict.fromkeys(header)
        if name
    )
    overlong = F.when(
        (F.size(cells) > len(header)) | ~F.col("is_closed"), record
    ).alias(OVERLONG_COLUMN)
    return with_computed_once(
        _records(source, header_line), "cells", split_raw_cells(record)
    ).select(*value_cols, overlong)


def drop_overlong_records(records: DataFrame) -> DataFrame:
    """Drop the records that `scan_csv` flagged as malformed, along with `OVERLONG_COLUMN`."""
    return records.where(F.isnull(OVERLONG_COLUMN)).drop(OVERLONG_COLUMN)


def nullify_missing_values(rows: DataFrame) -> DataFrame:
    """Replace empty strings and missing-value markers with null in every column of an all-string DataFrame."""
    return rows.select(
        *(null_if_missing(quoted_col(name)).alias(name) for name in rows.columns)
    )


def _records(source: HadoopPath, header: str) -> DataFrame:
    """Return each data `record` without its line ending; `is_closed` is false for an unterminated quote.

    A file is *plain* if no line ends inside a quoted field and exactly one line matches the header.
    Plain files have one record per line, so only the other files need a shuffle.
    """
    value = F.col("value")
    record = (
        F.when(value.endswith("\r"), F.left(value, F.length(value) - 1))
        .otherwise(value)
        .alias("record")
    )
    lines = read_text_chunks(source, "\n")
    has_open_quote = ends_in_quotes(value, False)
    by_file = lines.where((record == header) | has_open_quote).groupBy("file")
    plain_files = (
        by_file.agg(((F.count("*") == 1) & ~F.max(has_open_quote)).alias("is_plain"))
        .where("is_plain")
        .collect()
    )
    single_line_df = lines.where(~record.isin("", header)).select(
        "file", record, F.lit(True).alias("is_closed")
    )
    if len(plain_files) == len(lines.inputFiles()):
        return single_line_df.drop("file")

    is_plain = (
        F.expr(f"file IN ({', '.join(str(row.file) for row in plain_files)})")
        if plain_files
        else F.lit(False)
    )
    with ScratchSpace() as scratch:
        lines, splits = _scan_lines_and_splits(lines.where(~is_plain), scratch)
        line_states = _with_quote_state(
            lines.join(splits, SPLIT_KEY),
            running_chunk_window(),
            F.col("starts_in_quotes"),
        )
        content_lines = line_states.where(F.col("in_quotes") | (record != ""))
        multiline_df = join_pieces(
            content_lines.withColumn("is_end", ~F.col("in_quotes")), "\n"
        ).where("record_no > 0")
    is_closed = F.col("record_no") < F.col("n_records")
    return (
        single_line_df.where(is_plain)
        .drop("file")
        .union(multiline_df.select(record, is_closed))
    )


def _scan_lines_and_splits(
    chunks: DataFrame, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Return the materialized lines and a DataFrame with the `starts_in_quotes` flag of each split.

    A line either sets the quote state to a fixed value (`settles`), toggles it (`flips`) or leaves it unchanged.
    A split's transition follows from the last line that sets the state and the parity of the toggles after it.
    """
    from_unquoted, from_quoted = (
        ends_in_quotes(F.col("value"), in_quotes) for in_quotes in (False, True)
    )
    transitions = {
        "settles": F.when(from_unquoted == from_quoted, from_unquoted),
        "flips": from_unquoted & ~from_quoted,
    }
    lines = scratch.store(
        limit_split_size(chunks, LINES_PER_SPLIT).withColumns(transitions)
    )
    split_stats = lines.groupBy(*SPLIT_KEY).agg(
        F.max(
            F.when(
                F.isnotnull("settles"),
                2 * F.col("place") + F.col("settles").cast("int"),
            )
        ).alias("last"),
        F.collect_list(F.when(F.col("flips"), 2 * F.col("place"))).alias("flipping"),
    )
    is_flipped = (
        F.size(
            F.filter(
                "flipping", lambda position: position > F.coalesce("last", F.lit(-1))
            )
        )
        % 2
        == 1
    )
    split_transitions = split_stats.withColumns(
        {
            "settles": (F.col("last") % 2 == 1) != is_flipped,
            "flips": F.isnull("last") & is_flipped,
        }
    )
    file_window = Window.partitionBy("file").orderBy("split")
    split_states = _with_quote_state(
        split_transitions.select(*SPLIT_KEY, *transitions), file_window, F.lit(False)
    )
    starts_in_quotes = (
        F.lag("in_quotes", default=False).over(file_window).alias("starts_in_quotes")
    )
    return lines, scratch.store(split_states.select(*SPLIT_KEY, starts_in_quotes))


def _with_quote_state(
    steps: DataFrame, running_window: WindowSpec, initial_state: Column
) -> DataFrame:
    """Add `in_quotes`, the quote state after applying each step's `settles` or `flips` transition, if any."""
    is_flipped = F.col("flipped")
    base_state = F.last(F.col("settles") != is_flipped, ignorenulls=True).over(
        running_window
    )
    parity_df = steps.withColumn(
        "flipped", F.count_if("flips").over(running_window) % 2 == 1
    )
    return parity_df.withColumn(
        "in_quotes", F.coalesce(base_state, initial_state) != is_flipped
    )


def _read_header_line(source: HadoopPath) -> str:
    """Return the raw header line, removing any byte order mark but keeping a trailing carriage return."""
    lines = source.spark.read.text(source.path, lineSep="\n", recursiveFileLookup=True)
    first_row = (
        lines.where("_metadata.file_block_start = 0")
        .where(F.col("value").rlike("[^\ufeff\r]"))
        .first()
    )
    return first_row.value.removeprefix("\ufeff") if first_row else ""

"""Read the resellers' drop folders as a DataFrame with one row per file.

The folders hold many small files whose headers may differ, so files are selected and
parsed with Spark expressions over `(folder, file_name, modified_at, file_text)`.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import csvtext, jsontext
from tillhouse.functions.text import null_if_missing, strip
from tillhouse.operators.columns import with_computed_once
from tillhouse.sources.files import HadoopPath

FILE_KEY = ("folder", "file_name")

# Expected CSV header for each feed.
FEED_HEADERS = {
    "sales": ("sale_id", "sale_date", "store_id", "product_id", "quantity"),
    "warranty": ("claim_id", "claim_date", "sale_id", "repair_status"),
    "stores": ("Store_ID", "Store_Name", "City", "Country"),
    "products": (
        "Product_ID",
        "Product_Name",
        "Category_ID",
        "Launch_Date",
        "Price",
        "spec_key",
    ),
}


def scan_drop_folders(root: HadoopPath) -> DataFrame:
    """Recursively read the UTF-8 files under `root` into a DataFrame with one row per file."""
    files = root.spark.read.format("binaryFile").load(
        root.path, recursiveFileLookup=True
    )
    path_parts = F.split("path", "/")
    return files.select(
        F.element_at(path_parts, -1).alias("file_name"),
        F.element_at(path_parts, -2).alias("folder"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        F.col("content").cast("string").alias("file_text"),
    )


def is_feed_file(feed: str, suffix: str) -> Column:
    """Return a predicate matching file names that start with `feed` and end with `suffix`."""
    name = F.col("file_name")
    return name.startswith(feed) & name.endswith(suffix)


def select_latest_files(
    files: DataFrame, feed_filters: Mapping[str, Sequence[Column]]
) -> DataFrame:
    """Return the candidate count and the latest file by name and by modification time, per folder and feed.

    `feed_filters` lists each feed's file filters in priority order. A later filter is a fallback,
    used only in folders where no file matches an earlier one.
    """
    name = F.col("file_name")

    def summarize_candidates(is_candidate: Column) -> Column:
        return F.struct(
            F.count_if(is_candidate).cast("int").alias("candidates"),
            F.max(F.when(is_candidate, name)).alias("by_name"),
            F.max(F.when(is_candidate, F.struct("modified_at", name)))[
                "file_name"
            ].alias("by_time"),
        )

    def select_by_priority(filters: Sequence[Column]) -> Column:
        *preferred, fallback = map(summarize_candidates, filters)
        return F.coalesce(
            *(F.when(summary["candidates"] > 0, summary) for summary in preferred),
            fallback,
        )

    choices = [
        F.struct(F.lit(feed).alias("feed"), select_by_priority(filters).alias("choice"))
        for feed, filters in feed_filters.items()
    ]
    folder_choices = files.groupBy("folder").agg(F.array(*choices).alias("choices"))
    return folder_choices.select("folder", F.inline("choices")).select(
        "folder", "feed", "choice.*"
    )


def attach_file_text(selected_files: DataFrame, files: DataFrame) -> DataFrame:
    """Look up `file_text` for the selected files, deduplicating on `FILE_KEY`."""
    matched_files = files.join(selected_files.select(*FILE_KEY), list(FILE_KEY))
    return matched_files.groupBy(*FILE_KEY).agg(F.max("file_text").alias("file_text"))


def split_csv_files(files: DataFrame) -> DataFrame:
    """Replace `file_text` with the trimmed `header` names and the unparsed data `records`."""
    lines = F.col("_lines")
    header_names = F.transform(
        csvtext.split_raw_cells(F.get(lines, 0)), lambda c: strip(csvtext.unquote(c))
    )
    return (
        with_computed_once(files, "_lines", csvtext.split_records(F.col("file_text")))
        .transform(with_computed_once, "header", F.coalesce(header_names, F.array()))
        .withColumn("records", F.slice(lines, 2, F.size(lines)))
        .drop("file_text", "_lines")
    )


def parse_csv_files(
    files: DataFrame, column_mapping: Mapping[str, str], required: str
) -> DataFrame:
    """Parse each file using its own header and apply `column_mapping`, returning one row per record.

    Values remain untrimmed strings; empty fields, missing-value markers and absent fields become null.
    A record with more fields than its header has `problem` set and its raw text in `detail`. Each file
    also gets a file-level row with a null `record_no`. If the header lacks the `required` column, that
    row has `problem` set and the file's records are skipped. Split the result with
    `filter_valid_records` and `rejections`.
    """
    header = F.col("header")
    has_required_column = F.array_contains(header, required)
    positions = F.array(
        *(F.array_position(header, name).cast("int") - 1 for name in column_mapping)
    )
    body = F.when(has_required_column, F.col("records")).otherwise(F.array())
    lines = split_csv_files(files).select(
        *FILE_KEY,
        positions.alias("positions"),
        F.size(header).alias("width"),
        F.when(~has_required_column, F.array_join(header, ",")).alias("refused_header"),
        F.array_prepend(body, F.lit(None).cast("string")).alias("lines"),
    )
    records = lines.select("*", F.posexplode("lines").alias("line_no", "record")).drop(
        "lines"
    )
    cells = F.col("cells")
    is_overlong = F.size(cells) > F.col("width")
    rejection_reason = F.when(
        F.isnotnull("refused_header"), f"no {required} column"
    ).when(is_overlong, "more cells than the header")
    value_cols = [
        csvtext.unquote(F.get(cells, F.col("positions")[index])).alias(target)
        for index, target in enumerate(column_mapping.values())
    ]
    return (
        with_computed_once(records, "cells", csvtext.split_raw_cells(F.col("record")))
        .select(
            *FILE_KEY,
            F.nullifzero("line_no").alias("record_no"),
            *value_cols,
            rejection_reason.alias("problem"),
            F.coalesce("refused_header", F.when(is_overlong, F.col("record"))).alias(
                "detail"
            ),
        )
        .withColumns(
            {
                target: null_if_missing(F.col(target))
                for target in column_mapping.values()
            }
        )
    )


def filter_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the valid records from the output of `parse_csv_files`."""
    return parsed_df.where(F.isnotnull("record_no") & F.isnull("problem")).drop(
        "problem", "detail"
    )


def rejections(parsed_df: DataFrame) -> DataFrame:
    """Return rejected files with their headers and rejected records with their raw text."""
    return parsed_df.where(F.isnotnull("problem")).select(
        *FILE_KEY, "record_no", "problem", "detail"
    )


def parse_json_files(files: DataFrame) -> DataFrame:
    """Explode each JSON array file into one row per element, with `element_no` and `value`.

    A file that is not a JSON array produces a single row in which both are null.
    """
    parsed_df = with_computed_once(
        files, "elements", jsontext.elements(F.col("file_text"))
    )
    return (
        parsed_df.where(F.isnull("elements") | (F.size("elements") > 0))
        .select(*FILE_KEY, F.posexplode_outer("elements").alias("element_no", "value"))
        .withColumn("element_no", F.col("element_no") + 1)
    )

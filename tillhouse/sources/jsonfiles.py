"""Read and write files holding a single JSON array or object without loading one into a single row or process.

The reader splits the file into chunks at every comma (see `pieces`). Two prefix scans over the splits,
first of quotes and then of unquoted brackets, identify the commas that separate top-level items.
Spark then parses each item independently.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import MalformedFileError, MissingInputError
from tillhouse.functions.jsontext import (
    STRING_PATTERN,
    minify_json,
    elements,
    member_list,
)
from tillhouse.functions.numbers import total
from tillhouse.operators.columns import with_computed_once
from tillhouse.operators.skew import repartition_small_scan
from tillhouse.sources.files import HadoopPath, ScratchSpace, get_shared_folder
from tillhouse.sources.pieces import (
    SPLIT_KEY,
    count_char,
    preceding_splits_window,
    join_pieces,
    running_chunk_window,
    read_text_chunks,
)

ARRAY, OBJECT = "[]", "{}"

_JSON_TYPE_NAMES = {ARRAY: "array", OBJECT: "object"}
_ITEM_SEPARATOR = ",\n"
_BYTE_ORDER_MARK_BYTES = 3


def read_json_array(file: HadoopPath) -> DataFrame:
    """Read a JSON array file as one row per element, with a 1-based `item_no` and minified `json`.

    Number and string literals are preserved verbatim. Raises if the file is missing or is not a JSON array.
    """
    return _read_json_items(file, ARRAY).drop("key")


def read_json_object(file: HadoopPath) -> DataFrame:
    """Read a JSON object's members like `read_json_array`, adding `key`. Duplicate keys produce separate rows."""
    return _read_json_items(file, OBJECT)


def write_container(
    rows: DataFrame,
    item: Column,
    order_by: Sequence[str],
    target: HadoopPath,
    brackets: str,
) -> None:
    """Write materialized rows to a new file as one JSON `ARRAY` or `OBJECT`, with `item` as each row's JSON text.

    Executors sort and write the items. The part files are then streamed into a single file.
    """
    staging_folder = get_shared_folder(rows.sparkSession).new_temporary_child("scratch")
    rows.orderBy(*order_by).select(item).write.mode("append").text(
        staging_folder.path, lineSep=_ITEM_SEPARATOR
    )
    non_empty_parts = [
        (part, size) for part in staging_folder.written_parts() if (size := part.size())
    ]
    if non_empty_parts:
        last_part, size = non_empty_parts.pop()
        non_empty_parts.append((last_part, size - len(_ITEM_SEPARATOR)))
    target.assemble(f"{brackets[0]}\n", non_empty_parts, f"\n{brackets[1]}\n")


def _read_json_items(file: HadoopPath, brackets: str) -> DataFrame:
    if not file.exists():
        raise MissingInputError(f"There is no file {file.path}")
    malformed_error = MalformedFileError(
        f"{file.name} is not a JSON {_JSON_TYPE_NAMES[brackets]}"
    )
    item_no = F.col("record_no") + 1
    item_count = F.col("n_records")
    parsed = F.col("parsed")
    # Wrap each item in brackets to parse it. The first already has the opening bracket, the last the closing one.
    opening_bracket = F.when(item_no > 1, brackets[0]).otherwise("")
    wrapped_item = F.concat(
        opening_bracket,
        "value",
        F.when(item_no < item_count, brackets[1]).otherwise(""),
    )
    parse, prefix_pattern = (
        (elements, r"\[")
        if brackets == ARRAY
        else (member_list, rf"\{{{STRING_PATTERN}:")
    )
    with ScratchSpace() as scratch:
        chunks = _mark_item_ends(file, scratch)
        if chunks is None:
            raise malformed_error
        records = repartition_small_scan(scratch.store(join_pieces(chunks, ",")))
        items = scratch.store(
            with_computed_once(records, "parsed", parse(wrapped_item))
            .where(~((item_count == 1) & F.array_size(parsed).eqNullSafe(0)))
            .select(
                item_no.alias("item_no"),
                (F.get(parsed, 0)["key"] if brackets == OBJECT else F.lit("")).alias(
                    "key"
                ),
                F.when(
                    F.array_size(parsed) == 1,
                    F.regexp_replace(
                        minify_json(wrapped_item), rf"\A{prefix_pattern}|.\z", ""
                    ),
                ).alias("json"),
            )
        )
        if not items.where(F.isnull("json")).isEmpty():
            raise malformed_error
        return scratch.keep(items)


def _mark_item_ends(file: HadoopPath, scratch: ScratchSpace) -> DataFrame | None:
    """Return the file's chunks with `is_end`, or None if it has unbalanced quotes or brackets or ends in a comma."""
    outline = F.col("outline")
    quote_count = count_char('"', F.col("outline"))
    # `outline` keeps only quotes and brackets. Splitting on commas never breaks a valid escape, as `\,` is invalid.
    structural_chars = F.regexp_replace("value", r'(?s)\\.?|[^"\[\]{}\\]++', "")
    chunks = scratch.store(
        read_text_chunks(file, ",").withColumn(
            "outline", F.replace(structural_chars, F.lit('""'))
        )
    )

    def with_depth_delta(df: DataFrame, splits: DataFrame) -> DataFrame:
        """Add `in_string` (whether the chunk ends inside a string) and `rise` (its net change in nesting depth)."""
        in_string = (
            F.col("earlier_quotes") + F.sum(quote_count).over(running_chunk_window())
        ) % 2 == 1
        opening_quote = F.when(
            F.col("in_string") != (quote_count % 2 == 1), '"'
        ).otherwise("")
        brackets = F.regexp_replace(F.concat(opening_quote, outline), r'"[^"]*+"?', "")
        depth_delta = 2 * (
            count_char("[", brackets) + count_char("{", brackets)
        ) - F.length(brackets)
        return (
            df.join(splits, SPLIT_KEY)
            .withColumn("in_string", in_string)
            .withColumn("rise", depth_delta)
        )

    def sum_preceding_splits(column: str) -> Column:
        return F.zeroifnull(F.sum(column).over(preceding_splits_window()))

    split_stats = chunks.groupBy(*SPLIT_KEY).agg(
        F.sum(quote_count).alias("quotes"),
        F.sum(F.octet_length("value") + 1).alias("bytes"),
    )
    quote_totals = scratch.store(
        split_stats.withColumn("earlier_quotes", sum_preceding_splits("quotes"))
    )
    depth_deltas = (
        with_depth_delta(chunks.where(outline != ""), quote_totals)
        .groupBy(*SPLIT_KEY)
        .agg(F.sum("rise").alias("split_rise"))
    )
    splits = scratch.store(
        quote_totals.join(depth_deltas, SPLIT_KEY, "left").withColumn(
            "earlier_rise", sum_preceding_splits("split_rise")
        )
    )
    n_quotes, final_depth, n_bytes = splits.agg(
        total("quotes"), total("split_rise"), total("bytes")
    ).first()
    # The reader emits no empty chunk after a trailing comma, so detect that case from the file size.
    has_trailing_comma = file.size() - n_bytes in (0, _BYTE_ORDER_MARK_BYTES)
    if n_quotes % 2 or final_depth or has_trailing_comma:
        return None
    depth = F.col("earlier_rise") + F.sum("rise").over(running_chunk_window())
    return with_depth_delta(chunks, splits).withColumn(
        "is_end", ~F.col("in_string") & (depth <= 1)
    )

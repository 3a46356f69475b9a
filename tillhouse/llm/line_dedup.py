"""Fuzzy line-level deduplication by edit distance, using native Spark expressions.

Exact duplicates are first reduced to their earliest occurrence. The distinct lines then go through a
deletion-neighbourhood join (`deletion_join`), which keeps the earliest of any near-duplicates.
A line emits its deletion variants only if it shares one of its k + 1 segments with another line.
This filter has no false negatives, since k edits cannot change every segment.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import (
    WORD_PATTERN,
    bind_once,
    fetch,
    unique_column_name,
    row_key,
    sanitized_text,
    join_findings,
)
from tillhouse.llm.deletion_join import find_near_duplicate_lines
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import add_row_numbers
from tillhouse.sources.files import ScratchSpace


def drop_repeated_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Remove from each `text` the lines within `max_edits` character edits of an earlier line.

    Lines are split on `\\n` and compared without normalization, across and within documents. They are
    ordered by `doc_id`, then line number, and an earlier line counts even if it is itself removed. The
    threshold applies to lines of any length, but lines without a word are always kept. Adds `n_lines`
    and `n_removed_lines`. The cost grows with line length to the power `max_edits`.

    Every input row is returned regardless of text length, so empty input gives empty output.
    A null text stays null, and null and empty texts have no lines. Null ids sort last,
    different texts with the same id are ordered by hash, and duplicate rows count as one document,
    so each keeps the same lines. Other columns are preserved unless they share a name with an added column.
    """
    if max_edits < 0:
        raise ValueError(f"The number of edits must not be negative, as {max_edits} is")
    keyed_docs = docs.select(row_key(), "text")
    lines = keyed_docs.select(
        "*", F.posexplode(_lines()).alias("line_no", "line")
    ).where(F.col("line").rlike(WORD_PATTERN))
    hashed = lines.withColumn("length", F.length("line")).select(
        F.unhex(F.md5("line")).alias("line_id"),
        F.struct("key", "line_no").alias("place"),
        _segment_keys(max_edits).alias("segments"),
    )
    with ScratchSpace() as scratch:
        distinct_lines = hashed.groupBy("line_id").agg(
            F.min("place").alias("place"), F.first("segments").alias("segments")
        )
        first_occurrences = scratch.store(
            distinct_lines.select("place.key", "place.line_no", "segments")
        )
        line_flags, kept_line_nos = first_occurrences.select(
            "key", F.col("line_no").alias("first")
        ), F.collect_list("first")
        if max_edits:
            near_duplicates = find_near_duplicate_lines(
                _find_candidate_lines(keyed_docs, first_occurrences, scratch),
                max_edits,
                scratch,
            )
            duplicate_flags = near_duplicates.select(
                "key", F.col("line_no").alias("near")
            )
            line_flags = line_flags.unionByName(
                duplicate_flags, allowMissingColumns=True
            )
            kept_line_nos = F.array_except(kept_line_nos, F.collect_list("near"))
        kept_lines = scratch.keep(
            scratch.store(
                line_flags.groupBy("key").agg(kept_line_nos.alias("line_nos"))
            )
        )
    return _rebuild_texts(docs, kept_lines)


def _lines() -> Column:
    return F.split(F.nullif(sanitized_text(), F.lit("")), "\n")


def _segment_keys(max_edits: int) -> Column:
    """Build blocking keys. Lines within `max_edits` share one: a segment of the shorter, at any shift in the longer."""
    keys, n_segments = [], max_edits + 1
    for length_diff in range(n_segments):
        shorter_length = F.greatest(F.col("length") - length_diff, F.lit(0)).cast(
            "bigint"
        )
        bounds = [
            F.floor(shorter_length * i / n_segments).cast("int")
            for i in range(n_segments + 1)
        ]
        for i in range(n_segments):
            segments_after = max_edits - i
            for shift in range(
                max(-i, length_diff - segments_after),
                min(i, length_diff + segments_after) + 1,
            ):
                segment = F.substring(
                    "line", bounds[i] + shift + 1, bounds[i + 1] - bounds[i]
                )
                keys.append(F.xxhash64(shorter_length, F.lit(i), segment))
    return F.array(*keys)


def _find_candidate_lines(
    keyed_docs: DataFrame, first_occurrences: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return the distinct lines that share a segment, with their text and their `rank` in order of occurrence."""
    segments = first_occurrences.select(
        "key", "line_no", F.explode(F.array_distinct("segments")).alias("segment")
    )
    shared_segments = scratch.store(
        segments.groupBy("segment").count().where("count > 1").select("segment")
    )
    candidates = lookup_join(segments, shared_segments, "segment", "semi")
    candidates_by_doc = scratch.store(
        candidates.groupBy("key").agg(F.collect_set("line_no").alias("line_nos"))
    )

    def select_lines(lines: Column) -> Column:
        return F.transform(
            "line_nos",
            lambda line_no: F.struct(
                line_no.alias("line_no"), F.get(lines, line_no).alias("line")
            ),
        )

    lines = fetch(keyed_docs, candidates_by_doc, ["key"]).select(
        "key", F.inline(bind_once(_lines(), select_lines))
    )
    distinct_lines = scratch.store(lines.distinct())
    return add_row_numbers(distinct_lines, "rank", ["key", "line_no"])


def _rebuild_texts(docs: DataFrame, kept_lines: DataFrame) -> DataFrame:
    """Rebuild each document's text from its blank lines and its retained `line_nos`."""
    temp_col = unique_column_name(docs, "kept")

    def filter_lines(lines: Column) -> Column:
        blank_line_nos = F.array_compact(
            F.transform(
                lines, lambda line, line_no: F.when(~line.rlike(WORD_PATTERN), line_no)
            )
        )
        kept_line_nos = F.sort_array(
            F.coalesce(
                F.concat(blank_line_nos, F.col(temp_col)["line_nos"]), blank_line_nos
            )
        )
        remaining_lines = F.transform(
            kept_line_nos, lambda line_no: F.get(lines, line_no)
        )
        return F.struct(F.size(lines).alias("n_lines"), remaining_lines.alias("lines"))

    joined = join_findings(docs, kept_lines, {"key": row_key()}, temp_col).withColumn(
        temp_col, bind_once(_lines(), filter_lines)
    )
    n_lines = F.col(temp_col)["n_lines"]
    lines = F.col(temp_col)["lines"]
    has_lines = F.isnotnull(lines)
    return joined.withColumns(
        {
            "text": F.when(has_lines, F.array_join(lines, "\n")).otherwise(
                F.col("text").cast("string")
            ),
            "n_lines": F.when(has_lines, n_lines).otherwise(0).cast("bigint"),
            "n_removed_lines": F.when(has_lines, n_lines - F.size(lines))
            .otherwise(0)
            .cast("bigint"),
        }
    ).drop(temp_col)

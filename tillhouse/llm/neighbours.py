"""Pair each document with the next one by id, using a single shuffle and no global window."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.corpus import doc_id_as_long, sanitized_text
from tillhouse.operators.joins import get_shuffle_partitions

# Approximate quantile accuracy: the rank error of a block boundary is at most 1 / this value of a block.
_BOUND_PRECISION = 100


def with_next_document(
    docs: DataFrame, add_features: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return `doc_id`, `text`, the columns from `add_features`, and a `next` struct with the next document's values.

    The next document has the next greater id, wrapping around from the last to the first. Documents are
    range-partitioned into blocks of roughly equal row count regardless of id skew, and each block gets a copy
    of the following block's first document. `add_features` runs after the shuffle, once per document.

    A null text is treated as empty, and long texts are not truncated. Rows that share an id, duplicates or not,
    are represented by their minimum text, and a row with a null id is paired with itself. Other columns are
    dropped, and empty input gives empty output.
    """
    with_features = add_features(
        _partition_with_overlap(
            docs.select(doc_id_as_long(), sanitized_text().alias("text"))
        )
    )
    desc_window = Window.partitionBy("block").orderBy(
        F.desc("borrowed"), F.desc("doc_id"), F.desc("text")
    )
    running_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    current_doc = F.struct(*with_features.drop("block", "borrowed", "doc_id").columns)
    is_new_id = (F.lag("doc_id").over(desc_window) != F.col("doc_id")) | F.lag(
        "borrowed"
    ).over(desc_window)
    return (
        with_features.withColumn(
            "next",
            F.when(
                is_new_id & F.isnotnull("doc_id"), F.lag(current_doc).over(desc_window)
            ),
        )
        .withColumn(
            "next",
            F.when(
                F.isnotnull("doc_id"), F.last("next", True).over(running_window)
            ).otherwise(current_doc),
        )
        .where(~F.col("borrowed"))
        .drop("block", "borrowed")
    )


def _partition_with_overlap(docs: DataFrame) -> DataFrame:
    """Range-partition by id, one `block` per partition, each with a `borrowed` copy of the next block's first row."""
    n_partitions = get_shuffle_partitions(docs)
    doc_id = F.col("doc_id")
    block = F.col("block")
    quantiles = [i / n_partitions for i in range(n_partitions)]
    approx_bounds = (
        docs.agg(
            F.percentile_approx(doc_id, quantiles, _BOUND_PRECISION * n_partitions)
        ).first()[0]
        or []
    )
    # With large ids, a quantile may not be an actual id, so round each bound up to the next existing id.
    block_min_ids = (
        docs.dropna(subset="doc_id")
        .groupBy(_count_bounds_at_most(doc_id, approx_bounds))
        .agg(F.min(doc_id))
        .collect()
    )
    bounds = sorted(min_id for _, min_id in block_min_ids)

    null_id_block = -1 - F.pmod(F.hash("text"), F.lit(n_partitions))
    with_blocks = docs.withColumn(
        "block",
        F.when(F.isnull(doc_id), null_id_block).otherwise(
            _count_bounds_at_most(doc_id, bounds) - 1
        ),
    )
    overlap_rows = (
        with_blocks.where(doc_id == F.get(_array_literal(bounds), block))
        .groupBy(doc_id, F.pmod(block - 1, F.lit(max(len(bounds), 1))).alias("block"))
        .agg(F.min("text").alias("text"))
    )
    combined = with_blocks.withColumn("borrowed", F.lit(False)).unionByName(
        overlap_rows.withColumn("borrowed", F.lit(True))
    )
    return combined.repartitionById(n_partitions, "block")


def _count_bounds_at_most(value: Column, bounds: Sequence[int]) -> Column:
    """Count the sorted `bounds` that are less than or equal to `value`, using binary search."""

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            F.get(_array_literal(bounds), count + step - 1) <= value, count + step
        ).otherwise(count)

    return F.aggregate(
        F.lit([1 << bit for bit in range(len(bounds).bit_length(), -1, -1)]),
        F.lit(0),
        advance,
    )


def _array_literal(numbers: Sequence[int]) -> Column:
    """Build an array from one string literal that the optimizer constant-folds, avoiding a literal per element."""
    return F.split(F.lit(",".join(map(str, numbers))), ",").try_cast("array<bigint>")

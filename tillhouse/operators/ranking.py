"""Global row numbers and running totals without a single-partition window.

Both split the table into ordered slices, materialize it, and offset each slice by the total of the
preceding slices. Only one value per slice is collected to the driver.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import is_broadcastable
from tillhouse.sources.files import materialize

# `monotonically_increasing_id` stores the row position in the lower bits and the partition ID in the upper bits.
_POSITION_BITS = 33


def sum_preceding_slices(
    materialized: DataFrame, slice_id: Column, slice_total: Column
) -> Column:
    """Sum the aggregate `slice_total` over all preceding slices of a table materialized with one slice per task."""
    return _lookup_slice_offset(
        slice_id, _compute_slice_offsets(materialized, slice_id, slice_total)
    )


def _compute_slice_offsets(
    materialized: DataFrame, slice_id: Column, slice_total: Column, start: int = 0
) -> list[int]:
    # A single file means a single slice. Skip this check for large tables, where listing files is expensive.
    if is_broadcastable(materialized) and len(materialized.inputFiles()) <= 1:
        return [start]
    totals = dict(materialized.groupBy(slice_id).agg(slice_total).collect())
    return list(
        accumulate(
            (totals.get(index, 0) for index in range(max(totals, default=0))),
            initial=start,
        )
    )


def _lookup_slice_offset(slice_id: Column, offsets: Sequence[int]) -> Column:
    if len(offsets) == 1:
        return F.lit(offsets[0])
    # Use one literal that is constant-folded into an array, rather than one literal per slice.
    return F.get(
        F.split(F.lit(",".join(map(str, offsets))), ",").cast("array<bigint>"), slice_id
    )


def _slice_id_from_serial() -> Column:
    return F.shiftright("_serial", _POSITION_BITS).cast("int")


def with_serial(df: DataFrame) -> DataFrame:
    """Add `_serial`, which encodes each row's slice and position. The result must be materialized before use."""
    return df.withColumn("_serial", F.monotonically_increasing_id())


def get_slice_start_numbers(materialized: DataFrame, start: int) -> list[int]:
    """Return the first row number of each slice in a materialized `with_serial` result."""
    return _compute_slice_offsets(
        materialized, _slice_id_from_serial(), F.count("*"), start
    )


def with_dense_key(
    materialized: DataFrame, key: str, start_numbers: Sequence[int]
) -> DataFrame:
    """Replace `_serial` with a leading gap-free `key` column, using the result of `get_slice_start_numbers`."""
    row_number = _lookup_slice_offset(_slice_id_from_serial(), start_numbers) + F.col(
        "_serial"
    ) % (1 << _POSITION_BITS)
    return materialized.select(row_number.alias(key), "*").drop("_serial")


def add_row_numbers(
    df: DataFrame, key: str, order_by: Sequence[str] = (), start: int = 1
) -> DataFrame:
    """Prepend a bigint column `key` that numbers the rows from `start`, without gaps or duplicates.

    With `order_by`, rows are numbered by those columns, nulls first, regardless of the input layout.
    Otherwise they are numbered in input order without a shuffle. The result is materialized, so
    the keys are stable across repeated reads and executor loss.
    """
    if order_by:
        # The tie-breaker lets a large group of equal rows span several slices.
        with_partition_id = df.withColumn("_origin", F.spark_partition_id())
        df = with_partition_id.orderBy(*order_by, "_origin").drop("_origin")
    materialized = materialize(with_serial(df))
    return with_dense_key(
        materialized, key, get_slice_start_numbers(materialized, start)
    )


def with_exclusive_cumsum(
    df: DataFrame, output_col: str, count_col: str, order_by: Sequence[str | Column]
) -> DataFrame:
    """Add `output_col`, the cumulative sum of the integer column `count_col`, excluding the current row.

    The input must have one row per distinct value of `order_by`, as in a histogram.
    """
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "_slice", F.spark_partition_id()
    )
    materialized = materialize(partitioned)
    slice_offset = sum_preceding_slices(materialized, F.col("_slice"), F.sum(count_col))
    running_total = F.sum(count_col).over(
        Window.partitionBy("_slice").orderBy(*order_by)
    )
    return materialized.withColumn(
        output_col, slice_offset + running_total - F.col(count_col)
    ).drop("_slice")


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str | Column], n: int
) -> DataFrame:
    """Return the top `n` rows of each group, ranked from 1 in a `place` column.

    Spark limits each partition to `n` rows per group before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).where(F.col("place") <= n)

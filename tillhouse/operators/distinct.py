"""Exact distinct counts with a bounded number of values per task."""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.session import run_concurrently

VALUES_PER_TASK = 500_000


def get_distinct_values(
    materialized_df: DataFrame,
    column: str,
    approx_count: int,
    values_per_task: int = VALUES_PER_TASK,
) -> DataFrame:
    """Return the distinct non-null values of a column whose estimated cardinality is `approx_count`.

    Spark's partial aggregation makes each scan task hold every distinct value it reads, which for an id is
    its whole input split. High-cardinality columns are therefore repartitioned first, across enough tasks.
    """
    values_df = materialized_df.select(column).where(F.isnotnull(column))
    num_partitions = math.ceil(approx_count / values_per_task)
    return (
        values_df.repartition(num_partitions, column)
        if num_partitions > 1
        else values_df
    ).distinct()


def count_distinct_values(
    materialized_df: DataFrame,
    columns: Sequence[str],
    values_per_task: int = VALUES_PER_TASK,
) -> list[int]:
    """Return the exact number of distinct non-null values in each column."""

    def count_column(column: str, approx_count: int) -> int:
        return get_distinct_values(
            materialized_df, column, approx_count, values_per_task
        ).count()

    approx_counts = materialized_df.agg(*map(F.approx_count_distinct, columns)).first()
    return run_concurrently(
        materialized_df.sparkSession,
        *(partial(count_column, *args) for args in zip(columns, approx_counts)),
    )

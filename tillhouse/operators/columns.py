"""Helpers for adding and renaming columns and aligning them to a schema."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType

from tillhouse.errors import ColumnMismatchError

Transform = Callable[[DataFrame], DataFrame]


def quoted_col(name: str) -> Column:
    """Return the column with exactly this name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def with_computed_once(rows: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add a column whose expensive expression, such as text parsing, is evaluated only once.

    With `withColumn`, the optimizer inlines the expression into every downstream filter on the column,
    and each copy is evaluated separately. A generator acts as an optimization barrier.
    """
    return rows.select("*", F.explode(F.array(expression)).alias(name))


def require_columns(rows: DataFrame, *names: str) -> None:
    """Raise `ColumnMismatchError` if any of the columns is missing."""
    missing_cols = [name for name in names if name not in rows.columns]
    if missing_cols:
        raise ColumnMismatchError(
            f"Missing columns {missing_cols}; the table has {rows.columns}"
        )


def map_columns(
    rows: DataFrame, mapping: Mapping[str, str], transform: Transform | None = None
) -> DataFrame:
    """Rename columns by `mapping` and drop all others, preserving the source column order.

    `transform` runs first, on the source names. Mapped columns that are absent are ignored,
    so a mapping may list several aliases for one column; the first in source order is used.
    """
    if transform is not None:
        rows = rows.transform(transform)
    source_by_target: dict[str, str] = {}
    for name in rows.columns:
        if name in mapping:
            source_by_target.setdefault(mapping[name], name)
    return rows.select(
        *(
            quoted_col(source).alias(target)
            for target, source in source_by_target.items()
        )
    )


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Align and cast columns to a schema by name. Missing columns become null; unknown ones raise an error."""
    unknown_cols = [name for name in rows.columns if name not in schema.names]
    if unknown_cols:
        raise ColumnMismatchError(
            f"Unknown columns {unknown_cols}; the table has {schema.names}"
        )
    cols_by_name = {name: quoted_col(name) for name in rows.columns}
    return rows.select(
        *(
            cols_by_name.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema
        )
    )


def cast_decimals_to_double(rows: DataFrame) -> DataFrame:
    """Cast decimal columns to double for output. Apply only after all sums and comparisons are done."""
    decimal_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, DecimalType)
    ]
    return rows.withColumns(
        {name: quoted_col(name).cast("double") for name in decimal_cols}
    )

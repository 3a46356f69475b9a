"""One-hot encoding of categorical string columns, dropping each column's first level."""

from collections.abc import Sequence

from pyspark.ml import Transformer
from pyspark.ml.feature import CountVectorizerModel, SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import TrainingDataError
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import add_row_numbers

# Indicator names are stored in the model, so very high-cardinality columns must be rejected.
MAX_MODEL_INDICATORS = 1 << 18


def _build_indicators(materialized_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's distinct levels except the first, with the indicator name in `feature`."""
    first_levels = F.lit(list(materialized_df.agg(*map(F.min, columns)).first())).cast(
        "array<string>"
    )
    levels = materialized_df.select(
        F.posexplode(F.array(*columns)).alias("column_no", "level")
    ).distinct()
    column_index = F.col("column_no")
    return (
        levels.where(F.col("level") > first_levels[column_index])
        .withColumn("column_name", F.lit(list(columns))[column_index])
        .withColumn("feature", F.concat_ws("_", "column_name", "level"))
    )


def build_indicator_table(
    materialized_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Build the indicator lookup table, with a zero-based `slot` index ordered by column and then level."""
    indexed = add_row_numbers(
        _build_indicators(materialized_df, columns),
        "slot",
        ["column_no", "level"],
        start=0,
    )
    return indexed.select(F.col("slot").cast("int"), "feature", "column_name", "level")


def get_indicator_names(
    materialized_df: DataFrame, columns: Sequence[str]
) -> list[str]:
    """Collect the indicator names in slot order, for use as a model's vocabulary."""
    sorted_indicators = _build_indicators(materialized_df, columns).orderBy(
        "column_no", "level"
    )
    names = [row.feature for row in sorted_indicators.take(MAX_MODEL_INDICATORS + 1)]
    if len(names) > MAX_MODEL_INDICATORS:
        raise TrainingDataError(
            f"{list(columns)} have over {MAX_MODEL_INDICATORS} levels"
        )
    return names


def with_indicator_slots(
    materialized_df: DataFrame, indicators: DataFrame, slot_columns: dict[str, str]
) -> DataFrame:
    """Add the slot index of each column's level, or null if it has none, under the name given in `slot_columns`."""
    result = materialized_df
    for column, slot_column in slot_columns.items():
        lookup_df = indicators.where(F.col("column_name") == column).select(
            "level", "slot"
        )
        result = lookup_join(
            result,
            lookup_df.toDF(column, slot_column),
            column,
            "left",
            origin=materialized_df,
        )
    return result


def build_encoder_stages(
    columns: Sequence[str], indicator_names: Sequence[str]
) -> list[Transformer]:
    """Build pipeline stages that encode the columns as a `features` vector with one slot per indicator name.

    First levels and unseen levels are encoded as all zeros.
    """
    levels_sql = ", ".join(f"concat('{column}_', {column})" for column in columns)
    # A vector cannot be empty, so use a placeholder slot that is never set when there are no indicators.
    vocabulary = list(indicator_names) or ["none"]
    return [
        SQLTransformer(
            statement=f"SELECT *, array({levels_sql}) AS levels FROM __THIS__"
        ),
        CountVectorizerModel.from_vocabulary(
            vocabulary, "levels", "features", binary=True
        ),
    ]

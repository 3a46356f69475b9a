"""Class distribution and class weights for binary (0/1) labels."""

import logging
from collections.abc import Container

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import TrainingDataError
from tillhouse.functions.numbers import ratio, total

log = logging.getLogger(__name__)


def compute_label_balance(
    df: DataFrame, label_col: str, copies: Column | None = None
) -> DataFrame:
    """Return the row count, share, rank (`place`) and two class weights for each label present.

    `balanced_weight` gives every class the same total weight. `scaled_weight` keeps negatives at 1
    and scales positives to the same total. Each row is counted `copies` times, by default once.
    """
    copies = F.lit(1) if copies is None else copies
    negatives = F.col("negatives")
    positives = F.col("positives")
    counts = df.agg(
        total(copies, where=F.col(label_col) == 0).alias("negatives"),
        total(copies, where=F.col(label_col) == 1).alias("positives"),
    )
    n_rows = negatives + positives
    n_classes = F.sign(negatives) + F.sign(positives)

    def build_class_stats(
        value: int, count: Column, is_majority: Column, scaled_weight: Column
    ) -> Column:
        return F.struct(
            F.lit(value).alias(label_col),
            count.alias("row_count"),
            ratio(count, n_rows).alias("share"),
            F.when(is_majority, 1).otherwise(2).alias("place"),
            ratio(n_rows, n_classes * count).alias("balanced_weight"),
            scaled_weight.alias("scaled_weight"),
        )

    class_stats = F.array(
        build_class_stats(0, negatives, negatives >= positives, F.lit(1.0)),
        build_class_stats(
            1, positives, positives > negatives, ratio(negatives, positives)
        ),
    )
    return counts.select(F.inline(class_stats)).where("row_count > 0")


def compute_class_weights(
    df: DataFrame, label_col: str, scheme: str, copies: Column | None = None
) -> dict[int, float]:
    """Return the 'balanced' or 'scaled' weight of each label. Raise `TrainingDataError` if a class is missing."""
    weights = dict(
        compute_label_balance(df, label_col, copies)
        .select(label_col, f"{scheme}_weight")
        .collect()
    )
    require_both_classes(weights, label_col)
    return weights


def require_both_classes(observed_labels: Container[int], label_col: str) -> None:
    """Raise `TrainingDataError` unless `observed_labels` contains both 0 and 1."""
    for value in (0, 1):
        if value not in observed_labels:
            raise TrainingDataError(
                f"No training row has {label_col} = {value}; both classes are needed"
            )


def log_label_counts(
    name: str, df: DataFrame, label_col: str, copies: Column | None = None
) -> dict[int, int]:
    """Log and return the number of rows per label."""
    counts = dict(
        sorted(
            df.groupBy(label_col)
            .agg(F.sum(F.lit(1) if copies is None else copies))
            .collect()
        )
    )
    log.info("%s: %d rows; by %s: %s", name, sum(counts.values()), label_col, counts)
    return counts

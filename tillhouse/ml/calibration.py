"""Probability calibration for the warranty forest, whose class-balanced scores are only useful for ranking.

Isotonic regression learns a non-decreasing mapping from the forest's probability to the observed claim
rate. A forest is overconfident on its own training data, so the calibrator is fitted on out-of-fold
predictions, with folds grouped by sale. The calibrator is the last stage of the saved model.
"""

import logging
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.numbers import ratio, total
from tillhouse.ml.training import SEED, SUBSET_RULE_CANDIDATES
from tillhouse.ml.warranty_models import (
    MAX_TRAINING_ROWS,
    MAX_TRIAL_ROWS,
    TrainingSet,
    choose_split_rule,
    grow_forest,
    score_inputs,
    with_input_scores,
)
from tillhouse.ml.warranty_table import (
    INPUT_COLUMNS,
    LABEL,
    build_weighted_training_rows,
    build_product_profiles,
)
from tillhouse.operators.sampling import seeded_randint
from tillhouse.operators.skew import repeat_rows
from tillhouse.session import run_concurrently
from tillhouse.sources.feeds import SourceTables
from tillhouse.sources.files import materialize
from tillhouse.sources.tables import TableStore

log = logging.getLogger(__name__)

CALIBRATED_MODEL_NAME = "warranty_rates"

# Rounding probabilities to this precision bounds the number of calibration points regardless of row count.
_DECIMAL_PLACES = 4
_ERROR_COLUMNS = {"probability": "error_before", "claim_rate": "error_after"}


def fit_calibrator(scored_df: DataFrame) -> IsotonicRegressionModel:
    """Fit the stage that adds `claim_rate`, using rows with a `probability`, a label and a `copies` count."""
    points = scored_df.groupBy(
        F.round("probability", _DECIMAL_PLACES).alias("probability")
    ).agg(
        ratio(total("copies", where=F.col(LABEL) == 1), total("copies")).alias("rate"),
        total("copies").alias("rows"),
    )
    isotonic = IsotonicRegression(
        featuresCol="probability", labelCol="rate", weightCol="rows", featureIndex=1
    )
    return isotonic.setPredictionCol("claim_rate").fit(materialize(points))


def fit_calibrated_forest(
    data: TrainingSet,
    folds: int = 3,
    max_training_rows: int = MAX_TRAINING_ROWS,
    candidates: Sequence[str] = SUBSET_RULE_CANDIDATES,
) -> PipelineModel:
    """Fit the encoder, forest and calibrator on the train split, calibrating with `folds` folds grouped by sale id."""
    if folds < 2:
        raise ValueError(
            f"Scoring rows by a forest that has not seen them takes at least two folds, not {folds}"
        )
    subset_strategy = choose_split_rule(
        data, candidates, min(MAX_TRIAL_ROWS, max_training_rows)
    )
    cv_data = data.divided(
        seeded_randint("sale_id", folds, SEED, "fold").cast("string")
    )
    fold_ids = [str(fold + 1) for fold in range(folds)]

    def score_out_of_fold(holdout: str) -> DataFrame:
        forest = grow_forest(
            cv_data,
            [fold_id for fold_id in fold_ids if fold_id != holdout],
            subset_strategy,
            max_training_rows,
        )
        return with_input_scores(
            cv_data.side(holdout), score_inputs(forest, cv_data.side(holdout))
        )

    forest, *scored_folds = run_concurrently(
        data.rows.sparkSession,
        partial(grow_forest, data, ["train"], subset_strategy, max_training_rows),
        *(partial(score_out_of_fold, fold_id) for fold_id in fold_ids),
    )
    return PipelineModel(
        [*forest.stages, fit_calibrator(reduce(DataFrame.union, scored_folds))]
    )


def score_distinct_inputs(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Compute and materialize `probability` and `claim_rate` for each distinct combination of inputs."""
    scored_df = model.transform(df.select(*INPUT_COLUMNS).distinct())
    return materialize(
        scored_df.select(
            *INPUT_COLUMNS,
            vector_to_array("probability")[1].alias("probability"),
            "claim_rate",
        )
    )


def build_calibration_report(scored_df: DataFrame) -> DataFrame:
    """Report expected and observed claims and the Brier score before and after calibration, weighted by `copies`."""
    row_count = total("copies")
    errors = (
        ratio(
            total((F.col(score_col) - F.col(LABEL)) ** 2 * F.col("copies")), row_count
        )
        for score_col in _ERROR_COLUMNS
    )
    return scored_df.agg(
        row_count.alias("row_count"),
        total(F.col("claim_rate") * F.col("copies")).alias("expected_claims"),
        total("copies", where=F.col(LABEL) == 1).alias("observed_claims"),
        *(error.alias(name) for error, name in zip(errors, _ERROR_COLUMNS.values())),
    )


def train_claim_rates(data: TrainingSet, store: TableStore, **fit_kwargs) -> DataFrame:
    """Fit the calibrated forest, save it with its test-split report, and return all rows with their claim rates."""
    model = fit_calibrated_forest(data, **fit_kwargs)

    def evaluate() -> DataFrame:
        rates = score_distinct_inputs(model, data.cells)
        report = release.write(
            f"{CALIBRATED_MODEL_NAME}_report",
            build_calibration_report(with_input_scores(data.side("test"), rates)),
        )
        log.info(
            "%s on the test rows: %s", CALIBRATED_MODEL_NAME, report.first().asDict()
        )
        return rates

    with store.release() as release:
        rates, _ = run_concurrently(
            store.root.spark,
            evaluate,
            partial(release.save_model, CALIBRATED_MODEL_NAME, model),
        )
    return repeat_rows(with_input_scores(data.rows, rates), "copies")


def warranty_calibrated_rates(
    spark: SparkSession, source: str, output: str | None = None, folds: int = 3
) -> DataFrame:
    """Train and save the forest with a calibrator, whose claim rates can be summed to estimate claim counts."""
    data = TrainingSet.of(build_weighted_training_rows(SourceTables(spark, source)))
    return train_claim_rates(data, TableStore.at(spark, output), folds=folds)


def run_claim_rating(spark: SparkSession, source: str, models: str) -> DataFrame:
    """Predict each product's claim rate with the calibrated model saved in `models`, without retraining."""
    model = TableStore.at(spark, models).load_model(CALIBRATED_MODEL_NAME)
    profiles = build_product_profiles(SourceTables(spark, source))
    return with_input_scores(
        profiles.select("product_id", "doc_id", *INPUT_COLUMNS),
        score_distinct_inputs(model, profiles),
    )

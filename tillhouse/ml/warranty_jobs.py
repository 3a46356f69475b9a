"""Warranty risk jobs: feature encoding, train/test splitting, training, model comparison and scoring."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.numbers import ratio, total
from tillhouse.ml.encoding import build_indicator_table, with_indicator_slots
from tillhouse.ml.metrics import (
    compute_classification_metrics,
    compare_models,
    build_importance_table,
)
from tillhouse.ml.training import (
    SEED,
    SUBSET_RULE_CANDIDATES,
    TEST_FRACTION,
    with_scores,
    with_train_test_split,
)
from tillhouse.ml.warranty_models import (
    BOOSTED,
    FOREST,
    MAX_TRAINING_ROWS,
    TrainingSet,
    Trials,
    fit_boosted,
    fit_forest,
    grow_forest,
    publish_model,
    score_inputs,
    with_input_scores,
)
from tillhouse.ml.warranty_table import (
    INPUT_COLUMNS,
    LABEL,
    TRAINING_TABLE,
    build_weighted_training_rows,
    build_product_profiles,
    read_export,
    aggregate_training_counts,
    warranty_features,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import with_exclusive_cumsum
from tillhouse.operators.skew import repeat_rows
from tillhouse.session import run_concurrently
from tillhouse.sources.feeds import SourceTables
from tillhouse.sources.files import HadoopPath, materialize
from tillhouse.sources.tables import TableStore

_SLOT_COLUMNS = (
    "chipset_slot",
    "ram_slot",
    "storage_slot",
    "battery_slot",
    "category_slot",
)


def one_hot_drop_first(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return each training row's one-hot index per input column, and write the indicator table."""
    training_df = materialize(build_weighted_training_rows(SourceTables(spark, source)))
    combinations_df = materialize(training_df.select(*INPUT_COLUMNS).distinct())
    store = TableStore.at(spark, output)
    indicators_df = store.replace(
        "warranty_indicators", build_indicator_table(combinations_df, INPUT_COLUMNS)
    )
    slots_df = materialize(
        with_indicator_slots(
            combinations_df, indicators_df, dict(zip(INPUT_COLUMNS, _SLOT_COLUMNS))
        )
    )
    encoded_df = repeat_rows(
        lookup_join(training_df, slots_df, INPUT_COLUMNS), "copies"
    )
    return encoded_df.select(
        "sale_id", LABEL, F.lit(indicators_df.count()).alias("width"), *_SLOT_COLUMNS
    )


def train_test_split(
    spark: SparkSession,
    source: str,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Return the train/test assignment of each sale id, with its row and claim counts."""
    per_sale_df = (
        build_weighted_training_rows(SourceTables(spark, source))
        .groupBy("sale_id")
        .agg(
            total("copies").alias("row_count"),
            total("copies", where=F.col(LABEL) == 1).alias("claim_rows"),
        )
    )
    return with_train_test_split(
        materialize(per_sale_df), "sale_id", test_share, seed, repeats=False
    )


def chipset_baseline_report(spark: SparkSession, source: str) -> DataFrame:
    """Evaluate a baseline that predicts a claim for chipsets with an above-average claim rate."""
    counts_df = aggregate_training_counts(SourceTables(spark, source))
    row_count, claim_count = (
        count.cast("decimal(18,0)")
        for count in (total("copies"), total("copies", where=F.col(LABEL) == 1))
    )
    total_rows, total_claims = counts_df.agg(row_count, claim_count).first()
    # Cross-multiply so that rounding cannot push a rate equal to the average above it.
    is_risky = claim_count * F.lit(total_rows) > F.lit(total_claims) * row_count
    baseline_df = counts_df.groupBy("spec_chipset").agg(
        is_risky.cast("int").alias("prediction")
    )
    predictions_df = lookup_join(counts_df, baseline_df, "spec_chipset")
    return compute_classification_metrics(predictions_df, LABEL, copies=F.col("copies"))


def _publish_and_score(
    model: PipelineModel, dataset: TrainingSet, store: TableStore, model_name: str
) -> DataFrame:
    """Evaluate and save a model; return every training row with its split and scores."""
    return repeat_rows(
        with_input_scores(
            dataset.rows, publish_model(model, dataset, store, model_name)
        ),
        "copies",
    )


def run_warranty_training(
    spark: SparkSession,
    training: str,
    output: str,
    boosted: bool = False,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Train the random forest or the boosted trees on a stored training table; return the test metrics."""
    dataset = TrainingSet.of(TableStore.at(spark, training).read(TRAINING_TABLE))
    model_name = BOOSTED if boosted else FOREST
    store = TableStore.at(spark, output)
    publish_model(
        fit_boosted(dataset) if boosted else fit_forest(dataset, max_training_rows),
        dataset,
        store,
        model_name,
    )
    return store.read(f"{model_name}_scores")


def run_export_training(
    spark: SparkSession,
    export: str,
    output: str | None = None,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Train, evaluate and save the forest using only a CSV export; return each record with its scores."""
    dataset = TrainingSet.of(read_export(HadoopPath(spark, export)), "product_name")
    return _publish_and_score(
        fit_forest(dataset, max_training_rows),
        dataset,
        TableStore.at(spark, output),
        FOREST,
    )


def warranty_training_from_export(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export the training table as CSV, then train the forest from that export as a separate step."""
    store = TableStore.at(spark, output)
    warranty_features(spark, source, store.root.path)
    return run_export_training(
        spark, store.locate(f"{TRAINING_TABLE}.csv").path, store.root.path
    )


def warranty_forest(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    max_training_rows: int = MAX_TRAINING_ROWS,
    candidates: Sequence[str] = SUBSET_RULE_CANDIDATES,
) -> DataFrame:
    """Build the training table, then train, evaluate and save the balanced random forest.

    The forest trains on at most `max_training_rows` rows but scores every row. Validation selects the
    feature subset rule from `candidates`; passing just one, such as the best from an earlier run, skips tuning.
    """
    dataset = TrainingSet.of(build_weighted_training_rows(SourceTables(spark, source)))
    return _publish_and_score(
        fit_forest(dataset, max_training_rows, candidates),
        dataset,
        TableStore.at(spark, output),
        FOREST,
    )


def tune_forest(
    dataset: TrainingSet,
    store: TableStore,
    candidates: Sequence[str] = SUBSET_RULE_CANDIDATES,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Try each feature subset rule, refit and save the best with the trial results, and score all rows per rule.

    `split` is 'fit', 'validation' or 'test'. Each `score_<rule>` column comes from that rule's forest trained on
    the fit rows. `probability` comes from the `chosen` rule's forest trained on the fit and validation rows.
    """
    trials = Trials.of(dataset, candidates, max_training_rows)
    best_model = grow_forest(dataset, ["train"], trials.chosen, max_training_rows)
    best_scores_df = publish_model(best_model, dataset, store, FOREST, trials.describe)
    scores_df = best_scores_df.select(
        *INPUT_COLUMNS, F.lit(trials.chosen).alias("chosen")
    )
    for score_col, model_scores_df in [
        *((f"score_{rule}", trial_df) for rule, trial_df in trials.scores.items()),
        ("probability", best_scores_df),
    ]:
        scores_df = with_input_scores(
            scores_df,
            model_scores_df.select(
                *INPUT_COLUMNS, F.col("probability").alias(score_col)
            ),
        )
    return repeat_rows(
        with_input_scores(trials.data.rows, materialize(scores_df)), "copies"
    )


def warranty_forest_tuning(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    candidates: Sequence[str] = SUBSET_RULE_CANDIDATES,
) -> DataFrame:
    """Tune the forest's feature subset size on the validation split and return every candidate's scores."""
    dataset = TrainingSet.of(build_weighted_training_rows(SourceTables(spark, source)))
    return tune_forest(dataset, TableStore.at(spark, output), candidates)


def warranty_boosted(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build the training table, then train, evaluate and save the boosted trees."""
    dataset = TrainingSet.of(build_weighted_training_rows(SourceTables(spark, source)))
    return _publish_and_score(
        fit_boosted(dataset), dataset, TableStore.at(spark, output), BOOSTED
    )


def compute_risk_deciles(scored_df: DataFrame) -> DataFrame:
    """Bucket weighted, scored rows into deciles by descending probability, then sale id, and summarize each decile."""
    probability = F.col("probability")
    copies = F.col("copies")
    offset = F.col("before")
    grouped_df = scored_df.groupBy(probability, "sale_id", LABEL).agg(
        F.sum(copies).alias("copies")
    )
    # All rows of a sale have the same label, so the label is not needed as a tie-breaker.
    cumsum_df = with_exclusive_cumsum(
        grouped_df, "before", "copies", [probability.desc(), "sale_id"]
    )
    total_rows, total_claims = cumsum_df.agg(
        total(copies), total(copies, where=F.col(LABEL) == 1)
    ).first()
    boundaries = F.lit([-(-index * total_rows // 10) for index in range(11)])
    decile = F.col("decile")
    overlap_rows = F.col("rows")
    decile_range = (
        F.call_function("div", 10 * position, F.lit(max(total_rows, 1))) + 1
        for position in (offset, offset + copies - 1)
    )
    bucketed_df = cumsum_df.withColumn(
        "decile", F.explode(F.sequence(*decile_range).cast("array<int>"))
    ).withColumn(
        "rows",
        F.least(offset + copies, boundaries[decile])
        - F.greatest(offset, boundaries[decile - 1]),
    )
    claim_rows = total(overlap_rows, where=F.col(LABEL) == 1)
    mean_probability = F.sum(probability * overlap_rows) / F.sum(overlap_rows)
    return bucketed_df.groupBy(decile).agg(
        total(overlap_rows).alias("row_count"),
        claim_rows.alias("claim_rows"),
        F.min(probability).alias("min_probability"),
        F.least(
            F.greatest(mean_probability, F.min(probability)), F.max(probability)
        ).alias("mean_probability"),
        F.max(probability).alias("max_probability"),
        ratio(claim_rows, total(overlap_rows)).alias("claim_rate"),
        ratio(
            ratio(claim_rows, total(overlap_rows)),
            ratio(F.lit(total_claims), F.lit(total_rows)),
        ).alias("lift"),
    )


def warranty_risk_deciles(spark: SparkSession, source: str) -> DataFrame:
    """Compare the forest's probabilities with the observed claim rate in each decile of the test set.

    The forest uses balanced class weights, so its probabilities rank sales but are not calibrated claim rates.
    """
    dataset = TrainingSet.of(build_weighted_training_rows(SourceTables(spark, source)))
    test_df = dataset.rows.where(F.col("split") == "test")
    deciles_df = compute_risk_deciles(
        with_input_scores(
            test_df, score_inputs(fit_forest(dataset), dataset.side("test"))
        )
    )
    return deciles_df.select(
        "*",
        dataset.cells.agg(total("copies")).scalar().alias("table_rows"),
        test_df.agg(F.count_distinct("sale_id")).scalar().alias("test_sales"),
    )


def warranty_top_factors(spark: SparkSession, source: str) -> DataFrame:
    """Rank the spec and category levels by their feature importance in the forest."""
    dataset = TrainingSet.of(build_weighted_training_rows(SourceTables(spark, source)))
    return build_importance_table(spark, fit_forest(dataset), dataset.indicators)


def warranty_model_comparison(spark: SparkSession, source: str) -> DataFrame:
    """Evaluate the forest, the boosted trees and an always-negative baseline on the same test set."""
    dataset = TrainingSet.of(build_weighted_training_rows(SourceTables(spark, source)))
    forest_model, boosted_model = run_concurrently(
        spark, partial(fit_forest, dataset), partial(fit_boosted, dataset)
    )
    test_df = dataset.side("test")
    predictions_by_model = {
        "forest": with_scores(forest_model, test_df),
        "boosted": with_scores(boosted_model, test_df),
        "never": test_df.withColumns(
            {"probability": F.lit(0.0), "prediction": F.lit(0)}
        ),
    }
    predictions_df = reduce(
        DataFrame.unionByName,
        (
            df.withColumn("model", F.lit(name))
            for name, df in predictions_by_model.items()
        ),
    )
    metrics_df = compare_models(predictions_df, LABEL, F.col("copies"))
    test_sale_count_df = dataset.rows.where(F.col("split") == "test").agg(
        F.count_distinct("sale_id")
    )
    return metrics_df.select(
        "model",
        dataset.cells.agg(total("copies")).scalar().alias("table_rows"),
        test_sale_count_df.scalar().alias("test_sales"),
        *metrics_df.columns[1:],
    )


def score_products(model: PipelineModel, profiles_df: DataFrame) -> DataFrame:
    """Add the claim `probability` and `prediction` to the materialized output of `build_product_profiles`."""
    return with_input_scores(
        profiles_df.select("product_id", "doc_id", *INPUT_COLUMNS),
        score_inputs(model, profiles_df),
    )


def run_product_scoring(spark: SparkSession, source: str, models: str) -> DataFrame:
    """Score every product with the forest saved in `models`; no training data is needed."""
    model = TableStore.at(spark, models).load_model(FOREST)
    return score_products(model, build_product_profiles(SourceTables(spark, source)))


def product_risk_scoring(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Train, save and reload the forest, then score all products, including unsold ones.

    `probability_before` is the score before saving. `is_novel` flags products with a categorical level
    not seen in the training table; the model treats it as the column's first (reference) level.
    """
    tables = SourceTables(spark, source)
    store = TableStore.at(spark, output)
    profiles_df = build_product_profiles(tables)
    dataset = TrainingSet.of(build_weighted_training_rows(tables, profiles_df))
    model = fit_forest(dataset)
    publish_model(model, dataset, store, FOREST)

    combinations_df = profiles_df.select(*INPUT_COLUMNS).distinct()
    for column in INPUT_COLUMNS:
        seen_levels_df = dataset.cells.select(
            column, F.lit(True).alias(f"seen_{column}")
        ).distinct()
        combinations_df = lookup_join(
            combinations_df, seen_levels_df, column, "left", origin=profiles_df
        )
    is_novel = F.greatest(*(F.isnull(f"seen_{column}") for column in INPUT_COLUMNS))
    pre_save_scores_df = with_scores(model, combinations_df).select(
        *INPUT_COLUMNS,
        is_novel.alias("is_novel"),
        F.col("probability").alias("probability_before"),
    )
    return (
        score_products(store.load_model(FOREST), profiles_df)
        .transform(lookup_join, pre_save_scores_df, INPUT_COLUMNS, origin=profiles_df)
        .select(
            "product_id",
            "doc_id",
            *INPUT_COLUMNS,
            "is_novel",
            "probability",
            "probability_before",
            "prediction",
        )
    )

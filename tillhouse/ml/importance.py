"""Permutation importance (Breiman, 2001): the drop in a model's ROC AUC when one feature is permuted.

A forest's built-in importances are based on splits on individual indicators, so they favour high-cardinality
features, even pure noise. Permuting a whole column of held-out data shows what the model actually depends on.
"""

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.numbers import ratio, total
from tillhouse.ml.metrics import roc_auc
from tillhouse.ml.training import SEED, with_scores
from tillhouse.ml.warranty_models import FOREST, TrainingSet, fit_forest, publish_model
from tillhouse.ml.warranty_table import (
    INPUT_COLUMNS,
    LABEL,
    build_weighted_training_rows,
)
from tillhouse.operators.columns import require_columns
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import add_row_numbers
from tillhouse.operators.skew import repeat_rows
from tillhouse.session import run_concurrently, create_small_df
from tillhouse.sources.feeds import SourceTables
from tillhouse.sources.files import materialize
from tillhouse.sources.tables import TableStore

_BASELINE_FEATURE = ""


def permute_features(counts_df: DataFrame, shuffles: int, seed: int) -> DataFrame:
    """Permute each `feature` once per `shuffle` and return the row counts per combination of inputs and label.

    The materialized `counts_df` is expanded by `copies`. Each row gets a row number and, per shuffle, a seeded
    random position, then takes its value from the row whose number equals that position. This permutes the
    whole table with one sort and one join, regardless of partitioning. All features share the permutation.
    """
    columns = [*INPUT_COLUMNS, LABEL]
    indexed = add_row_numbers(
        repeat_rows(counts_df.select(*columns, "copies"), "copies"),
        "row_no",
        columns,
        start=0,
    )
    replicated = indexed.withColumn(
        "shuffle", F.explode(F.sequence(F.lit(1), F.lit(shuffles)))
    )
    replicated = replicated.withColumn(
        "draw", F.xxhash64(F.lit(seed), "shuffle", "row_no")
    )
    reordered = add_row_numbers(
        replicated, "place", ["shuffle", "draw", "row_no"], start=0
    )
    donors = indexed.select(
        F.col("row_no").alias("donor_no"), F.struct(*INPUT_COLUMNS).alias("donor")
    )
    joined = reordered.withColumn(
        "donor_no", F.col("place") % max(indexed.count(), 1)
    ).join(donors, "donor_no")
    inputs = (
        F.when(F.col("feature") == name, F.col("donor")[name]).otherwise(F.col(name))
        for name in INPUT_COLUMNS
    )
    return (
        joined.withColumn("feature", F.explode(F.lit(list(INPUT_COLUMNS))))
        .groupBy(
            "feature",
            "shuffle",
            *(value.alias(name) for value, name in zip(inputs, INPUT_COLUMNS)),
            LABEL,
        )
        .agg(F.count("*").alias("copies"))
    )


def score_permutations(model: PipelineModel, permuted_df: DataFrame) -> DataFrame:
    """Score the output of `permute_features`, replacing the input columns with the model's `probability`.

    Permuting produces nearly as many input combinations as there are rows. Each combination is scored once with
    its few count records nested in an array, which avoids materializing counts and scores and joining them.
    """
    nested_counts = F.collect_list(
        F.struct("feature", "shuffle", LABEL, "copies")
    ).alias("cells")
    return with_scores(
        model, permuted_df.groupBy(*INPUT_COLUMNS).agg(nested_counts)
    ).select("probability", F.inline("cells"))


def permutation_importance(
    model: PipelineModel, labelled: DataFrame, shuffles: int = 5, seed: int = SEED
) -> DataFrame:
    """Return each `feature`'s unpermuted ROC AUC, mean permuted AUC, their difference and its rank (`place`).

    Rows are weighted by `copies` if that column exists. If a class is missing, the AUCs and importance are null.
    """
    if shuffles < 1:
        raise ValueError(f"At least one shuffle is needed, not {shuffles}")
    require_columns(labelled, *INPUT_COLUMNS, LABEL)
    copies = F.sum("copies" if "copies" in labelled.columns else F.lit(1)).alias(
        "copies"
    )
    counts_df = materialize(labelled.groupBy(*INPUT_COLUMNS, LABEL).agg(copies))
    unpermuted_df = counts_df.withColumns(
        {"feature": F.lit(_BASELINE_FEATURE), "shuffle": F.lit(0)}
    )
    scored_df = score_permutations(
        model, permute_features(counts_df, shuffles, seed).unionByName(unpermuted_df)
    )
    aucs = {
        (feature, shuffle): auc
        for feature, shuffle, auc in roc_auc(
            scored_df, LABEL, "feature", "shuffle"
        ).collect()
    }

    if (test_auc := aucs.get((_BASELINE_FEATURE, 0))) is None:
        rows = [(feature, None, None, None) for feature in sorted(INPUT_COLUMNS)]
    else:
        auc_drop = {
            name: sum(test_auc - aucs[name, n + 1] for n in range(shuffles)) / shuffles
            for name in INPUT_COLUMNS
        }
        ranked = sorted(
            INPUT_COLUMNS, key=lambda feature: (-auc_drop[feature], feature)
        )
        rows = [
            (feature, test_auc, test_auc - auc_drop[feature], auc_drop[feature])
            for feature in ranked
        ]
    return create_small_df(
        labelled.sparkSession,
        [(*row, rank) for rank, row in enumerate(rows, start=1)],
        "feature string, test_auc double, shuffled_auc double, importance double, place int",
    )


def chipset_baseline_auc(data: TrainingSet) -> float | None:
    """Return the test ROC AUC of predicting each chipset's training claim rate, falling back to the overall rate."""
    claim_rate = ratio(total("copies", where=F.col(LABEL) == 1), total("copies"))
    train_df = data.side("train")
    chipset_rates = train_df.groupBy("spec_chipset").agg(
        claim_rate.alias("probability")
    )
    scored_df = lookup_join(data.side("test"), chipset_rates, "spec_chipset", "left")
    return (
        roc_auc(
            scored_df.fillna(
                {"probability": train_df.agg(claim_rate).first()[0] or 0.0}
            ),
            LABEL,
        )
        .first()
        .auc
    )


def run_input_importance(
    spark: SparkSession, models: str, labelled: str, shuffles: int = 5, seed: int = SEED
) -> DataFrame:
    """Compute permutation importance for the forest saved in `models` on a Parquet table of inputs and labels."""
    forest = TableStore.at(spark, models).load_model(FOREST)
    return permutation_importance(forest, spark.read.parquet(labelled), shuffles, seed)


def warranty_input_importance(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    shuffles: int = 5,
    seed: int = SEED,
) -> DataFrame:
    """Train and save the forest, then rank its five features by permutation importance on the test split."""
    data = TrainingSet.of(build_weighted_training_rows(SourceTables(spark, source)))
    forest = fit_forest(data)
    test_ids = data.rows.where(F.col("split") == "test").select("sale_id").distinct()
    importance_df, baseline_auc, test_sale_count, (row_count, *cardinalities), _ = (
        run_concurrently(
            spark,
            partial(permutation_importance, forest, data.side("test"), shuffles, seed),
            partial(chipset_baseline_auc, data),
            test_ids.count,
            data.cells.agg(
                total("copies"), *map(F.count_distinct, INPUT_COLUMNS)
            ).first,
            partial(publish_model, forest, data, TableStore.at(spark, output), FOREST),
        )
    )
    return importance_df.select(
        "feature",
        F.map_from_arrays(F.lit(list(INPUT_COLUMNS)), F.lit(cardinalities))[
            F.col("feature")
        ]
        .cast("bigint")
        .alias("levels"),
        "test_auc",
        F.lit(baseline_auc).cast("double").alias("baseline_auc"),
        "shuffled_auc",
        "importance",
        "place",
        F.lit(row_count).cast("bigint").alias("table_rows"),
        F.lit(test_sale_count).cast("bigint").alias("test_sales"),
    )

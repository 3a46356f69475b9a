"""Test metrics against brute-force results, and model training, scoring and input validation."""

import inspect
import itertools
import random
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import awkward
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    grow_source,
    read_source_rows,
    to_sorted_tuples,
    write_source,
)
from tillhouse.errors import MissingInputError
from tillhouse.ml import calibration, importance, warranty_jobs
from tillhouse.ml.churn_table import churn_features
from tillhouse.ml.labels import compute_class_weights
from tillhouse.ml.metrics import compute_classification_metrics, compare_models
from tillhouse.ml.training import sample_weighted_rows, with_train_test_split
from tillhouse.ml.warranty_table import INPUT_COLUMNS, warranty_features
from tillhouse.session import run_concurrently, create_small_df
from tillhouse.sources.csvfiles import read_csv, write_csv
from tillhouse.sources.feeds import SOURCE_SCHEMAS
from tillhouse.sources.tables import TableStore
from tillhouse.streaming.scoring import stream_risk_scoring

TRAINING_SCHEMA = (
    "sale_id string, "
    + "".join(f"{name} string, " for name in INPUT_COLUMNS)
    + "is_claim int"
)


def auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels == 1].mean() - (positives + 1) / 2) / (
        len(labels) - positives
    )


@pytest.fixture(scope="module")
def planted(tmp_path_factory) -> str:
    """Write a synthetic source where a sale has claims if and only if its chipset is `Hot`. `P-new` has no sales."""
    specs = dict(
        enumerate(itertools.product(["Calm", "Hot", "Mild"], ["4GB", "8GB"]))
    ) | {"new": ("New", "4GB")}
    landed_at = datetime(2024, 1, 1)
    sales = [
        (f"SL-{n}", "2024-01-01", "ST-1", f"P-{n % 6}", "1", None, None, landed_at)
        for n in range(300)
    ]
    return write_source(
        tmp_path_factory.mktemp("planted"),
        feed_category=awkward.CATEGORIES,
        feed_stores=awkward.STORES,
        feed_products=[
            (f"P-{n}", f"Device {n}", "CAT-1", None, "10", None) for n in specs
        ],
        spec_documents=[
            (
                doc_id,
                awkward.KEYED_FILE,
                f'{{"csv_product_name": "Device {n}", "chipset": "{chip}", "ram": "{ram}"}}',
            )
            for doc_id, (n, (chip, ram)) in enumerate(specs.items())
        ],
        feed_sales=sales,
        feed_warranty=[
            ("CL-1", None, sale[0], None, landed_at)
            for sale in sales
            if sale[3] in ("P-2", "P-3")
        ]
        * 2,
    )


def test_class_weights_balance_imbalanced_labels(spark):
    df = create_small_df(spark, [(0,)] * 8 + [(1,)] * 2, "label int")
    assert compute_class_weights(df, "label", "balanced") == {0: 0.625, 1: 2.5}
    assert compute_class_weights(df, "label", "scaled") == {0: 1.0, 1: 4.0}


def test_classification_metrics_handle_multiclass_labels_and_unpredicted_class(spark):
    df = create_small_df(
        spark, ["aa", "aa", "ab", "bb", "ca"], "label string, prediction string"
    )
    assert_same_rows(
        compute_classification_metrics(df, "label", classes="abc"),
        [
            ("a", 2 / 3, 2 / 3, 2 / 3, 3, 0.6),
            ("b", 0.5, 1.0, 2 / 3, 1, 0.6),
            ("c", 0.0, 0.0, 0.0, 1, 0.6),
            ("macro", 7 / 18, 5 / 9, 4 / 9, 5, 0.6),
            ("weighted", 0.5, 0.6, 8 / 15, 5, 0.6),
        ],
    )


def test_auc_counts_ties_as_half_and_is_null_for_single_class(shuffling_spark):
    rng = random.Random(9)
    samples = [
        (model, rng.randrange(30) / 30, rng.randrange(2), rng.randint(1, 3))
        for model in "ab" * 100
    ]
    schema = "model string, probability double, label int, n int"
    df = create_small_df(shuffling_spark, [*samples, ("c", 0.9, 1, 1)], schema)
    scored_df = df.withColumn("prediction", (F.col("probability") > 0.5).cast("int"))
    metrics = {
        row.model: row
        for row in compare_models(scored_df, "label", F.col("n")).collect()
    }
    assert metrics["c"].auc is None
    for model in "ab":
        expanded_rows = [
            (p, y) for name, p, y, n in samples if name == model for _ in range(n)
        ]
        expanded_pdf = pd.DataFrame(expanded_rows, columns=["p", "y"])
        assert metrics[model].auc == pytest.approx(auc(expanded_pdf.p, expanded_pdf.y))
        assert metrics[model].false_pos == len(expanded_pdf.query("p > 0.5 and y == 0"))
        assert metrics[model].accuracy == pytest.approx(
            ((expanded_pdf.p > 0.5) == expanded_pdf.y).mean()
        )


def test_train_test_split_groups_by_id_regardless_of_duplicates(spark):
    ids = create_small_df(
        spark, [(f"SL-{number}",) for number in range(10)] + [(None,)], "sale_id string"
    )
    splits = to_sorted_tuples(with_train_test_split(ids, "sale_id", repeats=False))
    assert [split for _, split in splits].count("test") == 3
    assert (
        to_sorted_tuples(
            with_train_test_split(
                ids.union(ids).union(ids.limit(4)), "sale_id"
            ).distinct()
        )
        == splits
    )


def test_weighted_sample_respects_limit_and_preserves_proportions(spark):
    rows = [("many", 9000), *((f"one {n}", 1) for n in range(1000))]
    weighted_df = create_small_df(spark, rows, "name string, copies bigint")
    assert sample_weighted_rows(weighted_df, 10_000).distinct().count() == 10_000
    sample_df = sample_weighted_rows(weighted_df, 500)
    assert (sample_df.count(), sample_df.where("name = 'many'").count()) == (500, 450)
    assert_same_rows(sample_weighted_rows(weighted_df.repartition(5), 500), sample_df)


def test_predictive_feature_ranks_first_by_importance(spark, planted):
    factors_df = warranty_jobs.warranty_top_factors(spark, planted).orderBy("place")
    assert_same_rows(
        factors_df.select("slot", "feature"),
        run_sql_definition(planted, "warranty_indicators"),
    )
    assert factors_df.first().feature == "spec_chipset_Hot"
    assert sum(row.importance for row in factors_df.collect()) == pytest.approx(1)


def test_both_models_beat_baseline_on_same_test_set(spark, planted):
    metrics = {
        row.model: row
        for row in warranty_jobs.warranty_model_comparison(spark, planted).collect()
    }
    assert {name: (row.auc, row.f1_score) for name, row in metrics.items()} == {
        "forest": (1.0, 1.0),
        "boosted": (1.0, 1.0),
        "never": (0.5, 0.0),
    }
    assert {(row.table_rows, row.test_sales) for row in metrics.values()} == {(400, 60)}
    assert (
        len(
            {
                (row.true_pos + row.false_neg, row.false_pos + row.true_neg)
                for row in metrics.values()
            }
        )
        == 1
    )


def test_random_forest_jobs_recover_synthetic_signal_end_to_end(spark, planted, folder):
    tuned, calibrated, importances, deciles, from_export = run_concurrently(
        spark,
        lambda: warranty_jobs.warranty_forest_tuning(
            spark, planted, candidates=["all"]
        ).collect(),
        lambda: calibration.warranty_calibrated_rates(
            spark, planted, folder.path, folds=2
        ).collect(),
        lambda: importance.warranty_input_importance(spark, planted, shuffles=2)
        .orderBy("place")
        .collect(),
        lambda: warranty_jobs.warranty_risk_deciles(spark, planted)
        .orderBy("decile")
        .collect(),
        lambda: warranty_jobs.warranty_training_from_export(spark, planted).collect(),
    )
    assert len(tuned) == len(calibrated) == len(from_export) == 400
    assert all(
        row.chosen == "all" and row.score_all == row.probability == row.is_claim
        for row in tuned
    )
    assert all(abs(row.claim_rate - row.is_claim) < 0.2 for row in calibrated)
    assert all(row.prediction == row.is_claim for row in from_export)
    assert importances[0][:4] + importances[0][-3:] == (
        "spec_chipset",
        3,
        1.0,
        1.0,
        1,
        400,
        60,
    )
    assert [
        (row.claim_rate, row.table_rows, row.test_sales) for row in deciles[::9]
    ] == [(1, 400, 60), (0, 400, 60)]
    high_risk_df = calibration.run_claim_rating(spark, planted, folder.path).where(
        "claim_rate > 0.5"
    )
    assert to_sorted_tuples(high_risk_df.select("product_id")) == [("P-2",), ("P-3",)]


def test_streaming_risk_scoring_picks_up_new_source_rows(
    spark, planted, tmp_path, folder
):
    tables = {
        table: [tuple(row.values()) for row in read_source_rows(planted, table)]
        for table in SOURCE_SCHEMAS
    }
    for source in grow_source(tmp_path / "source", tables, "feed_sales"):
        streamed_df = stream_risk_scoring(spark, source, folder.path, batches=2).drop(
            "probability", "prediction"
        )
        assert_same_rows(streamed_df, run_sql_definition(source, "stream_risk_scoring"))


def test_stored_training_table_is_exported_and_usable_for_training(
    spark, planted, folder
):
    features_df = warranty_features(spark, planted, folder.path)
    assert features_df.select("sales_key", "sale_id").distinct().count() == 300
    assert features_df.select("sales_key").distinct().count() == 300
    assert (
        read_csv(TableStore(folder).locate("warranty_training.csv")).columns
        == features_df.columns
    )
    metrics_df = warranty_jobs.run_warranty_training(spark, folder.path, folder.path)
    assert to_sorted_tuples(metrics_df.select("accuracy").distinct()) == [(1.0,)]
    assert warranty_jobs.run_product_scoring(spark, planted, folder.path).count() == 7


def test_export_training_needs_only_the_csv_and_treats_na_markers_as_null(
    spark, folder
):
    names = ["", ' a,"\r\n']
    chipsets = ["N/A", "Hot", "Calm"]
    rows = [
        (str(n), names[n % 2], chipsets[n % 3], "", *"xyz", int(n % 3 == 1))
        for n in range(90)
    ]
    with pytest.raises(MissingInputError, match="no export"):
        warranty_jobs.run_export_training(spark, folder.path)
    write_csv(
        create_small_df(
            spark, rows, TRAINING_SCHEMA.replace(",", ", product_name string,", 1)
        ),
        folder,
    )
    scored_df = warranty_jobs.run_export_training(spark, folder.path)
    expected = [
        (*row[:2], None if row[2] == "N/A" else row[2], None, *row[4:], row[-1])
        for row in rows
    ]
    assert_same_rows(scored_df.drop("split", "probability"), expected)


def test_decile_boundaries_split_tied_probabilities_and_duplicate_sales(
    shuffling_spark,
):
    rng = random.Random(4)
    rows = [
        (f"S{n}", rng.randrange(5) / 4, n % 3 // 2, rng.choice([1, 1, 2, 40]))
        for n in range(23)
    ]
    expanded_pdf = pd.DataFrame(
        [row[:3] for row in rows for _ in range(row[3])], columns=["id", "p", "y"]
    )
    sorted_pdf = expanded_pdf.sort_values(
        ["p", "id"], ascending=[False, True], ignore_index=True
    )
    expected = [
        (
            decile,
            len(group),
            group.y.sum(),
            *group.p.agg(["min", "mean", "max"]),
            *group.y.mean() / [1, sorted_pdf.y.mean()],
        )
        for decile, group in sorted_pdf.groupby(
            10 * sorted_pdf.index // len(sorted_pdf) + 1
        )
    ]
    scored_df = create_small_df(
        shuffling_spark,
        rows,
        "sale_id string, probability double, is_claim int, copies bigint",
    )
    assert np.allclose(
        warranty_jobs.compute_risk_deciles(scored_df).orderBy("decile").toPandas(),
        expected,
    )


def test_churn_threshold_is_configurable(spark, sources, folder):
    features_pdf = churn_features(
        spark, sources["generated"], folder.path, threshold=90
    ).toPandas()
    assert features_pdf.is_churn.tolist() == (features_pdf.recency_days > 90).tolist()
    assert read_csv(TableStore(folder).locate("churn_training.csv")).count() == len(
        features_pdf
    )

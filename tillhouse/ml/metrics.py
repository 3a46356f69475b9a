"""Evaluation metrics for any DataFrame of labels and predictions, computed with aggregations."""

import json
import logging
from collections.abc import Sequence

from pyspark import SparkContext
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.numbers import ratio, ratio_or_zero, total
from tillhouse.operators.ranking import with_exclusive_cumsum
from tillhouse.session import create_small_df
from tillhouse.sources.files import materialize
from tillhouse.sources.tables import Release

log = logging.getLogger(__name__)

NUM_TOP_FEATURES = 5
_SCORE_COLUMNS = ("precision_score", "recall_score", "f1_score")


def compute_classification_metrics(
    predictions_df: DataFrame,
    label_col: str,
    prediction_col: str = "prediction",
    copies: Column | None = None,
    classes: Sequence = (0, 1),
) -> DataFrame:
    """Compute precision, recall, F1 and support per class, their 'macro' and 'weighted' averages, and accuracy.

    Each row is weighted by `copies`, which defaults to 1. A ratio with a zero denominator is 0.
    """
    copies = F.lit(1) if copies is None else copies
    actual = F.col(label_col)
    predicted = F.col(prediction_col)
    per_class = [
        F.struct(
            total(copies, where=actual == value).alias("support"),
            total(copies, where=predicted == value).alias("predicted"),
            total(copies, where=(actual == value) & (predicted == value)).alias("hits"),
        )
        for value in classes
    ]
    counts_df = predictions_df.agg(
        F.array(*per_class).alias("classes"),
        total(copies).alias("rows"),
        ratio_or_zero(total(copies, where=actual == predicted), total(copies)).alias(
            "accuracy"
        ),
    )

    def build_report_row(
        name: str, metrics: Sequence[Column], support: Column
    ) -> Column:
        aliased = (
            metric.alias(column) for metric, column in zip(metrics, _SCORE_COLUMNS)
        )
        return F.struct(F.lit(name).alias("line"), *aliased, support.alias("support"))

    class_counts = [F.col("classes")[index] for index in range(len(classes))]
    total_rows = F.col("rows")
    supports = [counts["support"] for counts in class_counts]
    class_metrics = [
        (
            ratio_or_zero(counts["hits"], counts["predicted"]),
            ratio_or_zero(counts["hits"], counts["support"]),
            ratio_or_zero(2 * counts["hits"], counts["predicted"] + counts["support"]),
        )
        for counts in class_counts
    ]
    macro_avg = [
        sum(metric_values) / len(classes) for metric_values in zip(*class_metrics)
    ]
    weighted_avg = [
        ratio_or_zero(
            sum(metric * support for metric, support in zip(metric_values, supports)),
            total_rows,
        )
        for metric_values in zip(*class_metrics)
    ]
    report_rows = [*map(build_report_row, map(str, classes), class_metrics, supports)]
    report_rows += [
        build_report_row("macro", macro_avg, total_rows),
        build_report_row("weighted", weighted_avg, total_rows),
    ]
    return counts_df.select(F.inline(F.array(*report_rows)), "accuracy")


def compare_models(
    predictions_df: DataFrame, label_col: str, copies: Column
) -> DataFrame:
    """Compute the confusion matrix, accuracy and F1 of `prediction`, and the exact ROC AUC, for each `model`.

    The AUC is the fraction of positive-negative pairs that `probability` ranks correctly, with
    ties counting as half. It is computed from cumulative sums over the distinct probabilities.
    """
    is_positive = F.col(label_col) == 1
    is_predicted_positive = F.col("prediction") == 1
    histogram_df = predictions_df.groupBy("model", "probability").agg(
        total(copies, where=is_positive).alias("positives"),
        total(copies, where=~is_positive).alias("negatives"),
        total(copies, where=is_positive & is_predicted_positive).alias("true_pos"),
        total(copies, where=~is_positive & is_predicted_positive).alias("false_pos"),
    )
    cumsum_df = with_exclusive_cumsum(
        histogram_df, "before", "negatives", order_by=["model", "probability"]
    )
    positives = total("positives")
    negatives = total("negatives")
    true_pos = total("true_pos")
    false_pos = total("false_pos")
    false_neg = positives - true_pos
    true_neg = negatives - false_pos
    # The cumulative sum does not reset between models, so subtract each model's minimum as its offset.
    rank_sum = F.sum(F.col("positives") * (F.col("before") + F.col("negatives") / 2))
    mean_negatives_below = ratio(rank_sum, positives) - F.min("before")
    return cumsum_df.groupBy("model").agg(
        true_pos.alias("true_pos"),
        false_pos.alias("false_pos"),
        false_neg.alias("false_neg"),
        true_neg.alias("true_neg"),
        ratio_or_zero(true_pos + true_neg, positives + negatives).alias("accuracy"),
        ratio_or_zero(2 * true_pos, 2 * true_pos + false_pos + false_neg).alias(
            "f1_score"
        ),
        ratio(mean_negatives_below, negatives).alias("auc"),
    )


def roc_auc(predictions_df: DataFrame, label_col: str, *group_cols: str) -> DataFrame:
    """Compute the exact ROC `auc` of `probability`, per group or overall, weighting rows by `copies`.

    Pairs are counted as integers, so identical rankings get identical AUCs. The AUC is null if a class is absent.
    """
    is_positive = F.col(label_col) == 1
    histogram_df = predictions_df.groupBy(*group_cols, "probability").agg(
        total("copies", where=is_positive).alias("positives"),
        total("copies", where=~is_positive).alias("negatives"),
    )
    cumsum_df = with_exclusive_cumsum(
        materialize(histogram_df),
        "before",
        "negatives",
        order_by=[*group_cols, "probability"],
    )

    def to_decimal(count: Column) -> Column:
        return count.cast("decimal(18,0)")

    # The cumulative sum does not reset between groups, so subtract each group's minimum as its offset.
    positives = to_decimal(total("positives"))
    doubled_offset = to_decimal(2 * F.min("before"))
    doubled_rank_sum = F.sum(
        to_decimal(F.col("positives"))
        * to_decimal(2 * F.col("before") + F.col("negatives"))
    )
    auc = ratio(
        doubled_rank_sum - positives * doubled_offset,
        positives * to_decimal(2 * total("negatives")),
    )
    return cumsum_df.groupBy(*group_cols).agg(auc.alias("auc"))


def rank_feature_importances(
    model: PipelineModel, feature_names: Sequence[str]
) -> list[tuple[int, str, float]]:
    """Return each feature's index, name and share of the total impurity decrease across all trees, highest first.

    A forest's built-in `featureImportances` normalizes per tree, weighting all trees equally. With many
    features, the numerous trees with little or no gain then outweigh those that split on predictive features.
    """
    ensemble = model.stages[-1]
    sc = SparkContext.getOrCreate()
    jvm_package = sc._jvm.org.apache.spark.ml.tree
    fitted_trees = ensemble._java_obj.trees()
    tree_array = sc._gateway.new_array(jvm_package.DecisionTreeModel, len(fitted_trees))
    for index, tree in enumerate(fitted_trees):
        tree_array[index] = tree
    importance_vector = jvm_package.TreeEnsembleModel.featureImportances(
        tree_array, ensemble.numFeatures, False
    )
    importances = json.loads(importance_vector.toDense().toString())
    features = [
        (index, name, importance)
        for index, (name, importance) in enumerate(zip(feature_names, importances))
    ]
    return sorted(features, key=lambda feature: -feature[2])


def build_importance_table(
    spark: SparkSession, model: PipelineModel, feature_names: Sequence[str]
) -> DataFrame:
    """Return `rank_feature_importances` as a DataFrame, with each feature's rank (`place`) and an `is_top` flag."""
    ranked_features = enumerate(rank_feature_importances(model, feature_names), start=1)
    rows = [
        (*feature, rank, rank <= NUM_TOP_FEATURES) for rank, feature in ranked_features
    ]
    return create_small_df(
        spark,
        rows,
        "slot int, feature string, importance double, place int, is_top boolean",
    )


def report_model(
    release: Release,
    model_name: str,
    model: PipelineModel,
    feature_names: Sequence[str],
    metrics_df: DataFrame,
) -> None:
    """Write and log a model's metrics from `compute_classification_metrics` and its feature importances."""
    report_rows = release.write(f"{model_name}_scores", metrics_df).collect()
    log.info("%s: test accuracy %.3f", model_name, report_rows[0].accuracy)
    for row in report_rows:
        log.info(
            "%s, %s: precision %.3f, recall %.3f, F1 %.3f, support %d",
            model_name,
            *row[:5],
        )
    release.write(
        f"{model_name}_factors",
        build_importance_table(metrics_df.sparkSession, model, feature_names),
    )
    for _, feature, importance in rank_feature_importances(model, feature_names)[
        :NUM_TOP_FEATURES
    ]:
        log.info("%s: %s has importance %.3f", model_name, feature, importance)

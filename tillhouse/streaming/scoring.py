"""Streaming job that scores the warranty risk of incoming sales with the saved random forest model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.ml.warranty_jobs import score_products
from tillhouse.ml.warranty_models import FOREST, TrainingSet, fit_forest, publish_model
from tillhouse.ml.warranty_table import (
    INPUT_COLUMNS,
    build_weighted_training_rows,
    build_product_profiles,
)
from tillhouse.operators.joins import pair_join
from tillhouse.plans.pricing import join_known_stores
from tillhouse.sources.feeds import SourceTables
from tillhouse.sources.files import HadoopPath, resolve_output_folder
from tillhouse.sources.tables import AppendTable, TableStore
from tillhouse.streaming.arrivals import (
    BACKFILL_BATCHES,
    read_backfill_stream,
    start_foreach_batch,
)

_FEATURE_TABLE_COLUMNS = ("sale_id", "product_id", *INPUT_COLUMNS)


def get_scored_sales_table(root: HadoopPath) -> AppendTable:
    """Return the table of scored sales written by `start_risk_scoring`."""
    feature_schema = ", ".join(f"{name} string" for name in _FEATURE_TABLE_COLUMNS)
    return AppendTable(
        root / "scored_sales", f"{feature_schema}, probability double, prediction int"
    )


def start_risk_scoring(
    sales: DataFrame,
    tables: SourceTables,
    model_store: TableStore,
    root: HadoopPath,
    interval: str | None = None,
) -> StreamingQuery:
    """Score each accepted sale of a categorised product and append it to the `scored_sales` table.

    All model features are product attributes, so products are scored once when the query
    starts and each sale is joined to its product's score.
    """
    product_scores = score_products(
        model_store.load_model(FOREST), build_product_profiles(tables)
    )
    scored_table = get_scored_sales_table(root)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        scored = pair_join(
            join_known_stores(batch, tables["feed_stores"]),
            product_scores,
            "product_id",
            origin=batch,
        )
        scored_table.append(
            scored.select(*_FEATURE_TABLE_COLUMNS, "probability", "prediction"),
            batch_id,
        )

    return start_foreach_batch(sales, process_batch, root, interval)


def stream_risk_scoring(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Score the sales stream with the warranty random forest, training and saving it first if none exists."""
    tables = SourceTables(spark, source)
    root = resolve_output_folder(spark, output)
    model_store = TableStore(root / "models")
    if not model_store.has(FOREST):
        training_set = TrainingSet.of(build_weighted_training_rows(tables))
        publish_model(fit_forest(training_set), training_set, model_store, FOREST)
    sales = read_backfill_stream(tables, "feed_sales", root, batches)
    start_risk_scoring(sales, tables, model_store, root).awaitTermination()
    return get_scored_sales_table(root).read()

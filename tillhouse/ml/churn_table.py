"""Churn training table: recency, frequency and monetary (RFM) features and a label per purchasing customer."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.numbers import ratio
from tillhouse.ml.labels import log_label_counts
from tillhouse.operators.columns import cast_decimals_to_double
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.dimensions import with_document_count
from tillhouse.plans.pricing import get_dated_sales
from tillhouse.plans.staging import STAGED_FEEDS, build_staged_specs
from tillhouse.sources.feeds import SourceTables
from tillhouse.sources.files import materialize
from tillhouse.sources.tables import TableStore

log = logging.getLogger(__name__)

TRAINING_TABLE = "churn_training"
LABEL = "is_churn"

# A customer is considered churned after more than this many days without a purchase.
CHURN_THRESHOLD_DAYS = 7


def with_churn_label(
    materialized_df: DataFrame, threshold: int = CHURN_THRESHOLD_DAYS
) -> DataFrame:
    """Add `recency_days` and `is_churn` to a materialized table with a `last_purchase_date` column.

    Recency is measured from the latest purchase in the table rather than the current date, so that
    historical data does not label every customer as churned.
    """
    as_of = materialized_df.agg(F.max("last_purchase_date")).first()[0]
    log.info("Recency is measured up to %s", as_of)
    recency = F.datediff(F.lit(as_of), "last_purchase_date")
    return materialized_df.withColumns(
        {"recency_days": recency, LABEL: (recency > threshold).cast("int")}
    )


def _aggregate_per_customer(
    purchases: DataFrame, customers: DataFrame, join_key: str, threshold: int
) -> DataFrame:
    """Build the churn table from purchases with `sale_day`, `amount` and `copies` columns."""
    totals = purchases.groupBy(join_key).agg(
        F.max("sale_day").alias("last_purchase_date"),
        F.sum("copies").alias("frequency"),
        F.sum(F.col("amount") * F.col("copies")).alias("monetary"),
    )
    features_df = totals.join(customers, join_key).select(
        "customer_id",
        "age_group",
        "membership_status",
        "last_purchase_date",
        "frequency",
        "monetary",
        ratio(F.col("monetary"), F.col("frequency")).alias("avg_spend"),
    )
    return with_churn_label(materialize(features_df), threshold)


def build_churn_table(
    tables: SourceTables, threshold: int = CHURN_THRESHOLD_DAYS
) -> DataFrame:
    """Build the churn table from the source tables, weighting each sale by its row count in the warehouse."""
    products = with_document_count(tables["feed_products"], build_staged_specs(tables))
    purchases = get_dated_sales(tables, products).withColumnRenamed(
        "dimension_rows", "copies"
    )
    customers = STAGED_FEEDS["customers"].rename(tables["feed_customers"])
    return _aggregate_per_customer(purchases, customers, "customer_id", threshold)


def _publish(churn_df: DataFrame, store: TableStore) -> DataFrame:
    with store.release() as release:
        table = release.write(TRAINING_TABLE, churn_df)
        release.export_csv(TRAINING_TABLE, table)
    log_label_counts(TRAINING_TABLE, table, LABEL)
    return cast_decimals_to_double(table)


def run_churn_features(
    spark: SparkSession,
    warehouse: str,
    output: str | None = None,
    threshold: int = CHURN_THRESHOLD_DAYS,
) -> DataFrame:
    """Build the churn table from an existing warehouse, save it and export it as CSV."""
    read_table = TableStore.at(spark, warehouse).read
    purchases = (
        lookup_join(read_table("fact_sales"), read_table("dim_date"), "date_key")
        .withColumnsRenamed({"full_date": "sale_day", "total_amount": "amount"})
        .withColumn("copies", F.lit(1))
    )
    churn_df = _aggregate_per_customer(
        purchases, read_table("dim_customer"), "customer_key", threshold
    )
    return _publish(churn_df, TableStore.at(spark, output))


def churn_features(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    threshold: int = CHURN_THRESHOLD_DAYS,
) -> DataFrame:
    """Build the churn table directly from the source tables, save it and export it as CSV."""
    return _publish(
        build_churn_table(SourceTables(spark, source), threshold),
        TableStore.at(spark, output),
    )

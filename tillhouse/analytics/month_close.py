"""Month-end close report that scans only the requested month of warehouse sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.columns import cast_decimals_to_double
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.dimensions import look_up
from tillhouse.plans.sales_months import read_sales_for_period, get_stored_sales_totals
from tillhouse.plans.staging import build_staging_from_source
from tillhouse.plans.warehouse import load_warehouse
from tillhouse.sources.feeds import SourceTables
from tillhouse.sources.tables import TableStore


def run_month_close(
    spark: SparkSession, warehouse: str, year: int, month_name: str
) -> DataFrame:
    """Aggregate one calendar month of sales from an existing warehouse by day, store and category.

    Sales are selected by sale date, not ingestion time. Products without a category form one group.
    `stored_rows` and `max_sales_key` cover the whole fact table and are equal if its keys have no gaps.
    """
    table_store = TableStore.at(spark, warehouse)
    sales_df = read_sales_for_period(
        table_store, (F.col("year") == year) & (F.col("month_name") == month_name)
    )
    stored_rows, max_sales_key = get_stored_sales_totals(table_store)
    totals_df = (
        look_up(
            sales_df, table_store.read("dim_product"), "product_key", "category_key"
        )
        .groupBy("full_date", "day_name", "store_key", "category_key")
        .agg(
            F.count("*").alias("sale_rows"),
            F.sum("quantity").alias("units"),
            F.sum("total_amount").alias("revenue"),
            F.count_distinct("customer_key").alias("buyers"),
        )
    )
    enriched_df = lookup_join(totals_df, table_store.read("dim_store"), "store_key")
    return cast_decimals_to_double(
        lookup_join(
            enriched_df, table_store.read("dim_category"), "category_key", "left"
        )
    ).select(
        "full_date",
        "store_id",
        "category_id",
        "day_name",
        "country",
        "category_name",
        "sale_rows",
        "units",
        "revenue",
        "buyers",
        F.lit(stored_rows).cast("bigint").alias("stored_rows"),
        F.lit(max_sales_key).cast("bigint").alias("max_sales_key"),
    )


def month_close_report(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    year: int = 2024,
    month_name: str = "November",
) -> DataFrame:
    """Rebuild the warehouse with sales partitioned by month, then report on one month's partition."""
    table_store = TableStore.at(spark, output)
    load_warehouse(
        build_staging_from_source(SourceTables(spark, source)),
        table_store,
        by_month=True,
    )
    return run_month_close(spark, table_store.root.path, year, month_name)

"""Revenue reports over all accepted rows of the sales feed, including duplicates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import is_weekend
from tillhouse.functions.numbers import ratio
from tillhouse.functions.text import unknown_if_null
from tillhouse.operators.columns import cast_decimals_to_double
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import top_n_per_group, with_exclusive_cumsum
from tillhouse.operators.skew import repartition_small_scan
from tillhouse.operators.versions import as_of_join
from tillhouse.plans.pricing import (
    accepted_sales,
    get_dated_sales,
    join_known_stores,
    filter_dated_sales,
    build_price_list,
    aggregate_product_totals,
    with_numeric_quantity,
)
from tillhouse.sources.feeds import SourceTables
from tillhouse.sources.files import materialize


def revenue_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Roll up sales by year, quarter, category and country; `depth` is the number of grouping columns set."""
    tables = SourceTables(spark, source)
    sales = filter_dated_sales(
        join_known_stores(tables["feed_sales"], tables["feed_stores"])
    )
    period_cols = F.year("sale_day").alias("year"), F.quarter("sale_day").alias(
        "quarter"
    )
    dimensions = ("year", "quarter", "category_name", "country")
    measures = ("sale_rows", "units", "revenue")
    sum_exprs = [F.sum(measure).alias(measure) for measure in measures]
    # Pre-aggregate to the finest grain, because rollup replicates its input once per grouping level.
    base_totals = (
        aggregate_product_totals(
            sales, tables["feed_products"], *period_cols, "country"
        )
        .groupBy("year", "quarter", "category_id", "country")
        .agg(*sum_exprs)
        .join(tables["feed_category"], "category_id", "left")
        .withColumn("category_name", unknown_if_null("category_name"))
    )
    depth = len(dimensions) - F.bit_count(F.grouping_id())
    rolled_up = base_totals.rollup(*dimensions).agg(depth.alias("depth"), *sum_exprs)
    return cast_decimals_to_double(rolled_up.select("depth", *dimensions, *measures))


def store_year_growth(spark: SparkSession, source: str) -> DataFrame:
    """Compute each store's year-over-year revenue growth and weekend share of sales."""
    previous_year_window = (
        Window.partitionBy("store_id").orderBy("year").rangeBetween(-1, -1)
    )
    prev_revenue = F.col("previous_revenue")
    return cast_decimals_to_double(
        get_dated_sales(SourceTables(spark, source))
        .groupBy("store_id", F.year("sale_day").alias("year"))
        .agg(
            F.sum("amount").alias("revenue"),
            ratio(F.count_if(is_weekend(F.col("sale_day"))), F.count("*")).alias(
                "weekend_share"
            ),
        )
        .withColumn("previous_revenue", F.max("revenue").over(previous_year_window))
        .withColumn(
            "growth",
            F.when(
                prev_revenue > 0, ratio(F.col("revenue") - prev_revenue, prev_revenue)
            ),
        )
    )


def store_rolling_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Compute daily revenue and rolling 7- and 28-calendar-day totals for each store and day with sales."""
    store_window = Window.partitionBy("store_id").orderBy(F.unix_date("sale_day"))
    window_7d = store_window.rangeBetween(-6, 0)
    window_28d = store_window.rangeBetween(-27, 0)
    rolling_metrics = {
        "revenue_7d": F.sum("revenue").over(window_7d),
        "revenue_28d": F.sum("revenue").over(window_28d),
        "active_days_28d": F.count("*").over(window_28d).cast("int"),
    }
    return cast_decimals_to_double(
        get_dated_sales(SourceTables(spark, source))
        .groupBy("store_id", "sale_day")
        .agg(F.sum("amount").alias("revenue"))
        .withColumns(rolling_metrics)
    )


def top_products_by_country(
    spark: SparkSession, source: str, places: int = 5
) -> DataFrame:
    """Return the top products by revenue per country and year, breaking ties by lowest product id."""
    tables = SourceTables(spark, source)
    sales = filter_dated_sales(
        join_known_stores(tables["feed_sales"], tables["feed_stores"])
    )
    totals = aggregate_product_totals(
        sales, tables["feed_products"], "country", F.year("sale_day").alias("year")
    )
    top_products = top_n_per_group(
        totals, ["country", "year"], [F.desc("revenue"), "product_id"], places
    )
    return cast_decimals_to_double(
        top_products.select(
            "country", "year", "place", "product_id", "product_name", "units", "revenue"
        )
    )


def salesperson_ranking(spark: SparkSession, source: str) -> DataFrame:
    """Rank all employees by revenue, including undated sales. Ties share a rank."""
    tables = SourceTables(spark, source)
    salesperson_totals = (
        accepted_sales(tables["feed_sales"], tables)
        .groupBy("salesperson_id")
        .agg(
            F.count("*").alias("sale_rows"),
            F.count_distinct("customer_id").alias("customers"),
            F.sum("amount").alias("revenue"),
        )
    )
    employees = materialize(
        tables["feed_employees"]
        .select(F.col("employee_index").alias("salesperson_id"))
        .join(salesperson_totals, "salesperson_id", "left")
        .withColumns(
            {name: F.zeroifnull(name) for name in ("sale_rows", "customers", "revenue")}
        )
    )
    revenue_counts = employees.groupBy("revenue").count()
    rank_offsets = with_exclusive_cumsum(
        revenue_counts, "ahead", "count", order_by=[F.desc("revenue")]
    )
    ranked = lookup_join(employees, rank_offsets, "revenue")
    return cast_decimals_to_double(
        ranked.select(*employees.columns, (F.col("ahead") + 1).alias("place"))
    )


def sales_at_historic_price(spark: SparkSession, source: str) -> DataFrame:
    """Compare each sale's current price with the latest snapshot price as of the sale day.

    The warehouse always uses the current price; `overstatement` is the amount that adds to the sale.
    """
    tables = SourceTables(spark, source)
    current = F.col("current_price")
    historic = F.col("historic_price")
    current_prices = build_price_list(tables["feed_products"]).select(
        "product_id", F.col("unit_price").alias("current_price")
    )
    snapshot_prices = build_price_list(tables["product_snapshots"]).select(
        "product_id",
        F.col("snapshot_ts").alias("priced_at"),
        F.col("unit_price").alias("historic_price"),
    )
    # Seed each known product's history with its current price, so the sales need one join instead of two.
    history = snapshot_prices.join(current_prices, "product_id").unionByName(
        current_prices.withColumn("historic_price", current), allowMissingColumns=True
    )
    sales = filter_dated_sales(
        join_known_stores(
            repartition_small_scan(tables["feed_sales"]), tables["feed_stores"]
        )
    )
    priced = as_of_join(
        sales,
        materialize(history),
        "product_id",
        "sale_day",
        "priced_at",
        origin=tables["feed_sales"],
    )
    overstatement = (F.col("quantity") * (current - historic)).alias("overstatement")
    return cast_decimals_to_double(
        with_numeric_quantity(priced.where(current.isNotNull())).select(
            "sale_id",
            "product_id",
            "sale_day",
            "priced_at",
            "quantity",
            current,
            historic,
            overstatement,
        )
    )

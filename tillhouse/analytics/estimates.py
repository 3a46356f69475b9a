"""Approximate reports that shuffle sketches instead of rows, at the cost of a small, bounded error."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.numbers import ratio
from tillhouse.plans.pricing import (
    accepted_sales,
    join_known_stores,
    filter_dated_sales,
)
from tillhouse.sources.feeds import SourceTables

# 2^14 HyperLogLog registers give a standard error of 0.8% in about 8 KB.
_REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
_PERCENTILES = (25, 50, 75, 90, 99)
# Tracking this many items keeps the count error below 0.05% of the total row count.
_TRACKED_IDS = 5_000


def approx_distinct_buyers(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct buyers per country and month, per country, and overall.

    One HyperLogLog sketch is built per country and month, then merged for the coarser grains.
    """
    tables = SourceTables(spark, source)
    purchases_df = tables["feed_sales"].where(F.isnotnull("customer_id"))
    grain = F.when(F.grouping("country") == 1, "all").when(
        F.grouping("sale_month") == 1, "country"
    )
    return (
        filter_dated_sales(join_known_stores(purchases_df, tables["feed_stores"]))
        .groupBy("country", F.trunc("sale_day", "month").alias("sale_month"))
        .agg(
            F.count("*").alias("sale_rows"),
            F.hll_sketch_agg("customer_id", _REGISTER_BITS).alias("sketch"),
        )
        .rollup("country", "sale_month")
        .agg(
            grain.otherwise("month").alias("grain"),
            F.sum("sale_rows").alias("sale_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("buyers"),
        )
        .select("grain", "country", "sale_month", "sale_rows", "buyers")
    )


def approx_amount_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the quartiles and the 90th and 99th percentiles of sale amounts per known category."""
    tables = SourceTables(spark, source)
    probabilities = [pct / 100 for pct in _PERCENTILES]
    amount_quantiles = F.percentile_approx(
        F.col("amount").cast("double"), probabilities, _QUANTILE_ACCURACY
    )
    return (
        accepted_sales(tables["feed_sales"], tables)
        .groupBy("category_id")
        .agg(F.count("*").alias("sale_rows"), amount_quantiles.alias("amount"))
        .join(tables["feed_category"], "category_id", "semi")
        .withColumn("pct", F.lit(list(_PERCENTILES)))
        .select("category_id", "sale_rows", F.inline(F.arrays_zip("pct", "amount")))
        .select("category_id", "pct", "sale_rows", "amount")
    )


def frequent_sales_keys(
    spark: SparkSession, source: str, min_share: float = 0.003
) -> DataFrame:
    """Find product, store and customer IDs whose estimated share of sales rows is at least `min_share`.

    These are the hot keys that skew joins on the sales feed. A single scan builds a frequent-items
    sketch for each of the three columns.
    """
    top_k = math.ceil(2 / min_share)
    sketch_args = F.lit(top_k), F.lit(max(top_k, _TRACKED_IDS))

    def build_top_k_struct(column: str) -> Column:
        top_items = F.transform(
            F.call_function("approx_top_k", F.col(column), *sketch_args),
            lambda entry: F.struct(
                entry["item"].cast("string").alias("key_value"),
                entry["count"].alias("estimated_rows"),
            ),
        )
        return F.struct(
            F.lit(column).alias("column_name"),
            F.count(column).alias("rows"),
            top_items.alias("leaders"),
        )

    top_k_by_column = F.array(
        *map(build_top_k_struct, ("product_id", "store_id", "customer_id"))
    )
    return (
        SourceTables(spark, source)["feed_sales"]
        .agg(top_k_by_column.alias("columns"))
        .select(F.inline("columns"))
        .select("column_name", "rows", F.inline("leaders"))
        .withColumn("share", ratio(F.col("estimated_rows"), F.col("rows")))
        .where(F.isnotnull("key_value") & (F.col("share") >= min_share))
        .drop("rows")
    )

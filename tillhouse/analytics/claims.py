"""Warranty reports on claim rates, time from sale to claim, and repair status."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_number, month_start, parse_date
from tillhouse.functions.numbers import ratio, total
from tillhouse.functions.text import unknown_if_null
from tillhouse.ml.warranty_table import INPUT_COLUMNS, aggregate_training_counts
from tillhouse.operators.columns import with_computed_once
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.versions import latest_row
from tillhouse.plans.pricing import (
    accepted_sales,
    get_claimed_sales,
    get_dated_sales,
    filter_dated_sales,
)
from tillhouse.sources.feeds import SourceTables
from tillhouse.sources.files import materialize


def claim_rate_by_spec(spark: SparkSession, source: str) -> DataFrame:
    """Compute the claim rate and lift over the overall rate for each level of each warranty model feature."""
    counts_df = aggregate_training_counts(SourceTables(spark, source))
    row_count = total("copies")
    claim_count = total("copies", where=F.col("is_claim") == 1)
    overall_rate = counts_df.agg(ratio(claim_count, row_count)).scalar()
    return (
        counts_df.unpivot(
            ["is_claim", "copies"], list(INPUT_COLUMNS), "feature", "feature_level"
        )
        .groupBy("feature", "feature_level")
        .agg(
            row_count.alias("row_count"),
            claim_count.alias("claim_rows"),
            ratio(claim_count, row_count).alias("claim_rate"),
        )
        .withColumn("lift", ratio(F.col("claim_rate"), overall_rate))
    )


def days_to_claim(spark: SparkSession, source: str) -> DataFrame:
    """Summarize days from sale to claim per category, counting claims dated before the sale separately.

    Duplicate records count once. Quantiles are exact: they are computed from a histogram of lags,
    whose size is bounded by the date range.
    """
    tables = SourceTables(spark, source)
    sales_df = (
        filter_dated_sales(accepted_sales(get_claimed_sales(tables), tables))
        .groupBy("sale_id", "category_id", "sale_day")
        .agg(F.count_distinct("product_id").alias("products"))
    )
    claims_df = (
        with_computed_once(
            tables["feed_warranty"], "claim_day", parse_date(F.col("claim_date"))
        )
        .where(F.isnotnull("claim_day"))
        .groupBy("sale_id", "claim_day")
        .agg(F.count_distinct("claim_id").alias("claims"))
    )
    histogram_df = (
        sales_df.join(claims_df, "sale_id")
        .groupBy("category_id", F.datediff("claim_day", "sale_day").alias("lag"))
        .agg(F.sum(F.col("products") * F.col("claims")).alias("weight"))
        .join(tables["feed_category"], "category_id", "semi")
    )
    lag = F.when(F.col("lag") >= 0, F.col("lag"))
    weight = F.col("weight")
    valid_pair_count = total(weight, where=lag.isNotNull())
    return histogram_df.groupBy("category_id").agg(
        total(weight).alias("pairs"),
        total(weight, where=lag.isNull()).alias("early_pairs"),
        ratio(F.sum(lag * weight), valid_pair_count).alias("mean_days"),
        F.percentile(lag, 0.5, weight).alias("median_days"),
        F.percentile(lag, 0.9, weight).alias("p90_days"),
        ratio(total(weight, where=lag <= 365), valid_pair_count).alias("within_year"),
    )


def claim_vintages(spark: SparkSession, source: str) -> DataFrame:
    """Compute the cumulative claim rate by sale quarter and months since sale.

    Recent sales have had less time to fail, so each age includes only the `sales` that have reached it
    by the latest sale month. Every such age gets a row, even with no claims. Each sale ID counts once,
    using its earliest sale date and earliest claim. Claims dated before the sale fall in month 0.
    """
    tables = SourceTables(spark, source)
    sales_df = (
        get_dated_sales(tables)
        .groupBy("sale_id")
        .agg(month_number(F.min("sale_day")).alias("month"))
    )
    first_claim_month = month_number(F.min(parse_date(F.col("claim_date")))).alias(
        "claim_month"
    )
    claims_df = tables["feed_warranty"].groupBy("sale_id").agg(first_claim_month)
    lag = F.col("claim_month") - F.col("month")
    claim_age = F.col("claim_age")
    age = F.col("months_since")
    histogram_df = materialize(
        sales_df.join(claims_df, "sale_id", "left")
        .groupBy("month", F.when(lag < 0, 0).otherwise(lag).alias("claim_age"))
        .count()
    )
    last_month = histogram_df.agg(F.max("month")).first()[0] or 0
    return (
        histogram_df.withColumn(
            "months_since", F.explode(F.sequence(F.lit(0), last_month - F.col("month")))
        )
        .groupBy(
            F.trunc(month_start(F.col("month")), "quarter").alias("sale_quarter"), age
        )
        .agg(
            total("count", where=claim_age == age).alias("first_claims"),
            total("count").alias("sales"),
            ratio(total("count", where=claim_age <= age), total("count")).alias(
                "claimed_share"
            ),
        )
    )


def repair_status_by_country(spark: SparkSession, source: str) -> DataFrame:
    """Count claims by latest repair status and country of sale, once for each country the sale appears in."""
    tables = SourceTables(spark, source)
    latest_claims_df = latest_row(
        tables["feed_warranty"], ["claim_id"], ["landed_at", "repair_status", "sale_id"]
    )
    sale_countries_df = (
        accepted_sales(get_claimed_sales(tables), tables)
        .select("sale_id", "country")
        .distinct()
    )
    counts_df = materialize(
        lookup_join(
            latest_claims_df,
            sale_countries_df,
            "sale_id",
            origin=tables["feed_warranty"],
        )
        .groupBy("country", unknown_if_null("repair_status").alias("repair_status"))
        .agg(F.count("*").alias("claims"))
    )
    # Use a join rather than a window: statuses are free text, so a country's partition could be too large.
    country_totals_df = counts_df.groupBy("country").agg(
        F.sum("claims").alias("all_claims")
    )
    return (
        lookup_join(counts_df, country_totals_df, "country")
        .withColumn("share", ratio(F.col("claims"), F.col("all_claims")))
        .drop("all_claims")
    )

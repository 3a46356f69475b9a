"""Warranty reserve: the expected number and cost of future claims on sales to date.

Recent sales have had little time to fail, so their observed claims are a weak signal. The additive
reserving method uses older sales to estimate first claims per unit of *risk* (exposure) for each month
after the sale, then sums over each sale's remaining warranty months. A sale's risk is either 1 or its
product's calibrated claim rate. The latter matters when the sales mix shifts towards less reliable products.

Sales are pre-aggregated by category, month and claim age, so the date range bounds the rows per category.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_number, month_start, parse_date
from tillhouse.functions.numbers import ratio_or_zero, total
from tillhouse.functions.text import unknown_if_null
from tillhouse.ml.calibration import run_claim_rating
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.pricing import WARRANTY_MONTHS, get_dated_sales
from tillhouse.sources.feeds import SourceTables
from tillhouse.sources.files import materialize


def risk_cells(tables: SourceTables, rates_df: DataFrame | None = None) -> DataFrame:
    """Aggregate and materialize `sales`, `risk` and `priced_risk` by category, sale `month` and `claim_age`.

    Sales are deduplicated by ID, keeping the earliest accepted row. `claim_age` is the number of months to
    the earliest claim: 0 if it predates the sale, null if there is none. If `rates_df` is given, risk is the
    mean `claim_rate` per `product_id`. Products without a rate fall back to their category's mean risk, then to 1.
    """
    products_df = tables["feed_products"].withColumn(
        "category_id", unknown_if_null("category_id")
    )
    products_df = (
        products_df.withColumn("risk", F.lit(1.0))
        if rates_df is None
        else _with_risk(products_df, rates_df)
    )
    earliest_sale = F.min(
        F.struct("sale_day", "product_id", "category_id", "unit_price", "risk")
    ).alias("earliest")
    sales_df = (
        get_dated_sales(tables, products_df)
        .groupBy("sale_id")
        .agg(earliest_sale)
        .select("sale_id", "earliest.*")
    )
    claims_df = (
        tables["feed_warranty"]
        .groupBy("sale_id")
        .agg(F.min(parse_date(F.col("claim_date"))).alias("claim_day"))
    )
    month = month_number(F.col("sale_day"))
    price = F.greatest(F.col("unit_price").cast("double"), F.lit(0.0))
    lag = month_number(F.col("claim_day")) - month
    risk = F.col("risk")
    return materialize(
        sales_df.join(claims_df, "sale_id", "left")
        .groupBy(
            "category_id",
            month.alias("month"),
            F.when(lag < 0, 0).otherwise(lag).alias("claim_age"),
        )
        .agg(
            F.count("*").alias("sales"),
            F.sum(risk).alias("risk"),
            F.sum(price * risk).alias("priced_risk"),
        )
    )


def project_claims(
    exposure_df: DataFrame,
    as_of: datetime | None = None,
    warranty_months: int = WARRANTY_MONTHS,
) -> DataFrame:
    """Project claims from `risk_cells` output at the end of the `as_of` month (default: the latest sale month).

    For each category and sale quarter, return `sales`, in-warranty first claims to date (`claims_so_far`),
    future `expected_claims`, and the `reserve` needed to replace those devices at list price.
    The estimate uses no data after the valuation month, so the observed `later_claims` can be used to
    backtest it. No claims are projected for ages that no sale in the category has reached.
    """
    if warranty_months < 1:
        raise ValueError(
            f"A warranty must last at least one month, not {warranty_months}"
        )
    valuation_month = (
        month_number(F.lit(as_of.date()))
        if as_of
        else F.lit(exposure_df.agg(F.max("month")).first()[0])
    )
    month = F.col("month")
    age = F.col("age")
    claims = F.col("claims")
    development_df = (
        exposure_df.where(month <= valuation_month)
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(warranty_months - 1))))
        .groupBy("category_id", month, age)
        .agg(
            *(total(name).alias(name) for name in ("sales", "risk", "priced_risk")),
            total("sales", where=F.col("claim_age") == age).alias("claims"),
        )
    )
    is_observed = month + age <= valuation_month
    age_window = Window.partitionBy("category_id", age)
    observed_claims, observed_risk = (
        F.sum(F.when(is_observed, F.col(name))).over(age_window)
        for name in ("claims", "risk")
    )
    return (
        development_df.withColumn("rate", ratio_or_zero(observed_claims, observed_risk))
        .groupBy(
            "category_id", F.trunc(month_start(month), "quarter").alias("sale_quarter")
        )
        .agg(
            total("sales", where=age == 0).alias("sales"),
            total(claims, where=is_observed).alias("claims_so_far"),
            total(F.col("rate") * F.col("risk"), where=~is_observed).alias(
                "expected_claims"
            ),
            total(F.col("rate") * F.col("priced_risk"), where=~is_observed).alias(
                "reserve"
            ),
            total(claims, where=~is_observed).alias("later_claims"),
        )
    )


def warranty_claim_reserve(
    spark: SparkSession,
    source: str,
    models: str | None = None,
    as_of: datetime | None = None,
    warranty_months: int = WARRANTY_MONTHS,
) -> DataFrame:
    """Estimate future warranty claims and the required reserve per category and sale quarter.

    If `models` is set, each sale is weighted by its product's claim rate from the calibrated model saved there.
    """
    rates_df = run_claim_rating(spark, source, models) if models else None
    return project_claims(
        risk_cells(SourceTables(spark, source), rates_df), as_of, warranty_months
    )


def _with_risk(products_df: DataFrame, rates_df: DataFrame) -> DataFrame:
    product_risk_df = rates_df.groupBy("product_id").agg(
        F.avg("claim_rate").alias("risk")
    )
    rated_products_df = materialize(
        products_df.join(product_risk_df, "product_id", "left")
    )
    category_risk_df = rated_products_df.groupBy("category_id").agg(
        F.avg("risk").alias("usual_risk")
    )
    risk = F.coalesce("risk", "usual_risk", F.lit(1.0))
    return materialize(
        lookup_join(rated_products_df, category_risk_df, "category_id")
        .withColumn("risk", risk)
        .drop("usual_risk")
    )

"""Sales validation and pricing rules shared by the warehouse, reports and streaming jobs.

A sale is accepted if its product and store are known. Its amount is its quantity times the
product's current price, with non-numeric values treated as 0.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import parse_date
from tillhouse.functions.numbers import number_or_zero
from tillhouse.functions.text import unknown_if_null
from tillhouse.operators.columns import with_computed_once
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.feeds import SourceTables
from tillhouse.sources.files import materialize

# Default warranty period; jobs can override it.
WARRANTY_MONTHS = 24


def line_amount(quantity_column: str = "quantity") -> Column:
    """Return the exact line amount: `quantity_column` times `unit_price`."""
    return F.col(quantity_column) * F.col("unit_price")


def build_price_list(products: DataFrame) -> DataFrame:
    """Replace the product feed's `price` string with a numeric `unit_price`."""
    return products.withColumn("unit_price", number_or_zero(F.col("price"))).drop(
        "price"
    )


def with_numeric_quantity(sales: DataFrame) -> DataFrame:
    """Parse `quantity` as a number, defaulting to 0."""
    return sales.withColumn("quantity", number_or_zero(F.col("quantity")))


def filter_dated_sales(sales: DataFrame) -> DataFrame:
    """Keep sales with a valid date, adding the parsed date as `sale_day`."""
    parsed_sales = with_computed_once(sales, "sale_day", parse_date(F.col("sale_date")))
    return parsed_sales.where(F.isnotnull("sale_day"))


def join_known_stores(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Keep sales from known stores, adding the store's `country` ('Unknown' if null)."""
    countries = stores.select("store_id", unknown_if_null("country").alias("country"))
    return lookup_join(sales, countries, "store_id")


def accepted_sales(
    sales: DataFrame, tables: SourceTables, products: DataFrame | None = None
) -> DataFrame:
    """Return accepted sales with their `country`, product columns and `amount`.

    Pass an enriched product feed as `products` to include its extra columns.
    """
    prices = build_price_list(tables["feed_products"] if products is None else products)
    priced_sales = lookup_join(
        join_known_stores(sales, tables["feed_stores"]),
        prices,
        "product_id",
        origin=sales,
    )
    return with_numeric_quantity(priced_sales).withColumn("amount", line_amount())


def get_dated_sales(
    tables: SourceTables, products: DataFrame | None = None
) -> DataFrame:
    """Apply `accepted_sales` to the whole sales feed and keep rows with a valid `sale_day`."""
    return filter_dated_sales(accepted_sales(tables["feed_sales"], tables, products))


def get_claimed_sales(tables: SourceTables) -> DataFrame:
    """Materialize the sales referenced by a claim. This subset is small, so downstream steps are cheap."""
    sales = tables["feed_sales"].select(
        "sale_id", "sale_date", "store_id", "product_id", "quantity"
    )
    claimed_ids = tables["feed_warranty"].select("sale_id").distinct()
    return materialize(lookup_join(sales, claimed_ids, "sale_id", "semi"))


def aggregate_product_totals(
    sales: DataFrame, products: DataFrame, *grain: str | Column
) -> DataFrame:
    """Aggregate `sale_rows`, `units` and `revenue` by known product and `grain`.

    Each product has a single price, so quantities are summed before the price is applied.
    Only the aggregates are shuffled for the product join, so best sellers do not become hot keys.
    """
    return (
        with_numeric_quantity(sales)
        .groupBy("product_id", *grain)
        .agg(F.count("*").alias("sale_rows"), F.sum("quantity").alias("units"))
        .join(build_price_list(products), "product_id")
        .withColumn("revenue", line_amount("units"))
    )


def with_rejection_reason(
    sales: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Add `unit_price` and a rejection `reason` to every sale. The reason is null for accepted sales."""
    prices = build_price_list(products).select("product_id", "unit_price")
    known_stores = stores.select("store_id", F.lit(True).alias("_known_store"))
    reason = F.when(F.isnull("unit_price"), "unknown_product").when(
        F.isnull("_known_store"), "unknown_store"
    )
    return (
        lookup_join(sales, known_stores, "store_id", "left")
        .transform(lookup_join, prices, "product_id", "left", origin=sales)
        .select(*sales.columns, "unit_price", reason.alias("reason"))
    )

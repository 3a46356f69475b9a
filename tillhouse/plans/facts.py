"""Build the sales and warranty fact tables from staging tables and dimensions.

Contiguous surrogate keys are assigned on write, in load order, so each fact is written once without a sort.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_key, parse_date
from tillhouse.functions.numbers import zero_if_null
from tillhouse.operators.joins import KeySketch, lookup_join, pair_join
from tillhouse.operators.sampling import seeded_randint
from tillhouse.plans.dimensions import add_surrogate_key, resolve_foreign_key
from tillhouse.plans.pricing import line_amount, with_numeric_quantity
from tillhouse.sources.feeds import SourceTables
from tillhouse.sources.links import awaited, get_pending_foreign_keys


def with_random_party_keys(
    sales: DataFrame, dim_customer: DataFrame, dim_employee: DataFrame, seed: int
) -> DataFrame:
    """Add a `customer_key` and an `employee_key`, sampled uniformly and independently per `sale_id`.

    Intended for feeds that provide neither. Dimension keys are contiguous, so sampling needs no join, and
    assignments do not change when other sales are added. Both keys are null if either dimension is empty.
    """
    row_counts = {
        "customer_key": dim_customer.count(),
        "employee_key": dim_employee.count(),
    }
    if not all(row_counts.values()):
        return sales.withColumns(dict.fromkeys(row_counts, F.lit(None).cast("bigint")))
    return sales.withColumns(
        {
            key: seeded_randint("sale_id", row_count, seed, purpose=key)
            for key, row_count in row_counts.items()
        }
    )


def build_sales_fact(
    sales: DataFrame,
    dim_product: DataFrame,
    dim_store: DataFrame,
    dim_customer: DataFrame,
    dim_employee: DataFrame,
    strict_dates: bool = False,
    party_seed: int | None = None,
) -> DataFrame:
    """Build one priced row per sale and matching product row, dropping sales with an unknown product or store.

    Undated sales get date key 0, and an unknown customer or salesperson gets a null foreign key.
    If `party_seed` is set, customer and employee keys are randomly assigned instead of looked up.
    """
    prices = dim_product.select(
        "product_id", "product_key", zero_if_null("price").alias("unit_price")
    )
    key_sketch = KeySketch(
        sales, "store_id", "product_id", "customer_id", "salesperson_id"
    )
    accepted_sales = (
        with_numeric_quantity(sales)
        .withColumn("date_key", date_key(parse_date(F.col("sale_date"), strict_dates)))
        .transform(
            lookup_join,
            dim_store.select("store_id", "store_key"),
            "store_id",
            origin=key_sketch,
        )
        .transform(pair_join, prices, "product_id", origin=key_sketch)
    )
    if party_seed is None:
        sales_with_customer = resolve_foreign_key(
            accepted_sales,
            dim_customer,
            "customer_id",
            "customer_key",
            origin=key_sketch,
        )
        resolved_sales = resolve_foreign_key(
            sales_with_customer,
            dim_employee,
            "salesperson_id",
            "employee_key",
            origin=key_sketch,
        )
    else:
        resolved_sales = with_random_party_keys(
            accepted_sales, dim_customer, dim_employee, party_seed
        )
    return resolved_sales.select(
        "sale_id",
        "date_key",
        "product_key",
        "store_key",
        "customer_key",
        "employee_key",
        "quantity",
        "unit_price",
        line_amount().alias("total_amount"),
        *map(awaited, get_pending_foreign_keys(resolved_sales)),
    )


def with_claim_date_key(claims: DataFrame, strict_dates: bool = False) -> DataFrame:
    """Replace the raw date string of staged claims with a `date_key`."""
    claim_date_key = date_key(parse_date(F.col("claim_date"), strict_dates))
    return claims.select(
        "claim_id", claim_date_key.alias("date_key"), "sale_id", "repair_status"
    )


def build_warranty_fact(claims: DataFrame, fact_sales: DataFrame) -> DataFrame:
    """Join claims from `with_claim_date_key` to every matching sales fact row, regardless of status or date.

    The sale's ID and date are denormalized so that most queries avoid a fact-to-fact join.
    """
    sales = fact_sales.select(
        "sale_id", "sales_key", F.col("date_key").alias("sale_date_key")
    )
    columns = (
        "claim_id",
        "date_key",
        "sales_key",
        "sale_id",
        "sale_date_key",
        "repair_status",
    )
    return pair_join(claims, sales, "sale_id").select(*columns)


def surrogate_keys(spark: SparkSession, source: str) -> DataFrame:
    """Assign surrogate keys to the sales feed in raw string order, independent of its physical layout."""
    columns = ("sale_id", "sale_date", "store_id", "product_id", "quantity")
    return add_surrogate_key(
        SourceTables(spark, source)["feed_sales"].select(*columns), "sales_key"
    )


def assign_dimension_keys(
    spark: SparkSession, source: str, seed: int = 42
) -> DataFrame:
    """Assign each sale ID a known customer and employee using seeded uniform sampling."""
    tables = SourceTables(spark, source)
    customers = add_surrogate_key(
        tables["feed_customers"].select("customer_id"), "customer_key"
    )
    employee_ids = tables["feed_employees"].select(
        F.col("employee_index").alias("salesperson_id")
    )
    employees = add_surrogate_key(employee_ids, "employee_key")
    sales = tables["feed_sales"].select("sale_id").distinct()
    return (
        with_random_party_keys(sales, customers, employees, seed)
        .join(customers, "customer_key", "left")
        .join(employees, "employee_key", "left")
        .select("sale_id", "customer_id", "salesperson_id")
    )

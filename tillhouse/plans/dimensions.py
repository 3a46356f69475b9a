"""Build the six dimension tables from staging tables.

Surrogate keys start at 1 and follow business key order, so the same input always gets the same keys.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.enrichment.documents import SPEC_COLUMNS, with_specs
from tillhouse.functions.dates import calendar_attributes, date_key, parse_date
from tillhouse.functions.numbers import parse_number
from tillhouse.operators.columns import with_computed_once
from tillhouse.operators.joins import (
    SketchSource,
    dimension_join,
    left_pair_join,
    lookup_join,
)
from tillhouse.operators.ranking import add_row_numbers
from tillhouse.sources.files import materialize
from tillhouse.sources.links import awaited


def add_surrogate_key(rows: DataFrame, key_col: str, start: int = 1) -> DataFrame:
    """Add a sequential surrogate key. The first column of `rows` must be the business key."""
    return add_row_numbers(rows, key_col, rows.columns, start)


def look_up(
    rows: DataFrame,
    dimension: DataFrame,
    by: str,
    wanted: str,
    origin: SketchSource = None,
) -> DataFrame:
    """Replace a business key with its surrogate key, or vice versa. Null and unmatched keys yield null."""
    joined_df = dimension_join(rows, dimension.select(by, wanted), by, "left", origin)
    return joined_df.select(*(wanted if name == by else name for name in rows.columns))


def resolve_foreign_key(
    rows: DataFrame,
    dimension: DataFrame,
    by: str,
    key_col: str,
    origin: SketchSource = None,
) -> DataFrame:
    """Like `look_up`, for rows to be persisted: retain unmatched IDs to resolve late-arriving members."""
    joined_df = dimension_join(rows, dimension.select(by, key_col), by, "left", origin)
    pending_id = F.when(F.isnull(key_col), F.col(by).cast("string")).alias(
        awaited(key_col)
    )
    return joined_df.select(
        *(key_col if name == by else name for name in rows.columns), pending_id
    )


def build_employee_dimension(
    employees: DataFrame, dim_store: DataFrame, first_key: int = 1
) -> DataFrame:
    """Build the employee dimension with a store foreign key, which is null for unknown stores."""
    return resolve_foreign_key(
        add_surrogate_key(employees, "employee_key", first_key),
        dim_store,
        "store_id",
        "store_key",
    )


def union_raw_dates(sales: DataFrame, claims: DataFrame) -> DataFrame:
    """Union the unparsed, non-null sale and claim dates into a single `raw_date` column."""
    return (
        sales.select("sale_date")
        .union(claims.select("claim_date"))
        .toDF("raw_date")
        .dropna()
    )


def build_date_dimension(
    sales: DataFrame, claims: DataFrame, strict_dates: bool = False
) -> DataFrame:
    """Build one row per sale or claim date, including dates of rows the facts drop. Gaps are not filled."""
    full_date = F.col("full_date")
    raw_dates = union_raw_dates(sales, claims).distinct()
    parsed_dates = with_computed_once(
        raw_dates, "full_date", parse_date(F.col("raw_date"), strict_dates)
    )
    distinct_dates = parsed_dates.select(full_date).dropna().distinct()
    return distinct_dates.select(
        date_key(full_date).alias("date_key"),
        full_date,
        *calendar_attributes(full_date),
    )


def join_product_specs(
    products: DataFrame, staged_specs: DataFrame, carried: Sequence[str] = ()
) -> DataFrame:
    """Left join products to spec documents on product name; unmatched products get null specs.

    Multiple documents for a name fan out the product, and therefore its sales. The price is
    parsed as a number, or null if invalid. `carried` lists extra product columns to pass through.
    """
    specs = with_specs(staged_specs).withColumnRenamed(
        "csv_product_name", "product_name"
    )
    return _select_product_columns(
        left_pair_join(products, specs, "product_name"), carried
    )


def build_products_from_pairs(
    products: DataFrame, product_spec_pairs: DataFrame
) -> DataFrame:
    """Build the `join_product_specs` result from stored product-document pairs already joined by a database."""
    unmatched_df = lookup_join(
        products,
        product_spec_pairs.select("product_name").distinct(),
        "product_name",
        "anti",
    )
    return _select_product_columns(
        with_specs(product_spec_pairs).unionByName(
            unmatched_df, allowMissingColumns=True
        )
    )


def _select_product_columns(
    joined_df: DataFrame, carried: Sequence[str] = ()
) -> DataFrame:
    return joined_df.select(
        "product_id",
        "doc_id",
        "product_name",
        parse_number(F.col("price")).alias("price"),
        *SPEC_COLUMNS,
        "category_id",
        *carried,
    )


def with_document_count(products: DataFrame, staged_specs: DataFrame) -> DataFrame:
    """Add each product's spec count as `documents` and its fan-out factor (at least 1) as `dimension_rows`.

    Multiplying by `dimension_rows` reproduces the warehouse totals without building the warehouse rows.
    """
    document_counts = staged_specs.groupBy(
        F.col("csv_product_name").alias("product_name")
    ).count()
    return materialize(
        lookup_join(products, document_counts, "product_name", "left")
        .withColumns(
            {
                "documents": F.zeroifnull("count"),
                "dimension_rows": F.coalesce("count", F.lit(1)),
            }
        )
        .drop("count")
    )


def build_product_dimension(
    products: DataFrame,
    staged_specs: DataFrame,
    dim_category: DataFrame,
    first_key: int = 1,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Build the product dimension from `join_product_specs`. Unknown categories get a null foreign key."""
    return keyed_products(
        join_product_specs(products, staged_specs, carried),
        dim_category,
        first_key,
        products,
    )


def keyed_products(
    rows: DataFrame,
    dim_category: DataFrame,
    first_key: int = 1,
    origin: SketchSource = None,
) -> DataFrame:
    """Like `build_product_dimension`, for products that are already joined to their specs."""
    return add_surrogate_key(
        resolve_foreign_key(rows, dim_category, "category_id", "category_key", origin),
        "product_key",
        first_key,
    )

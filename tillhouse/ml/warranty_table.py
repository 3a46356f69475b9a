"""The warranty training table: each sale with its product's specs and a claim label.

A sale with k claims has k rows. Until they must be expanded, they are stored as one row with a
`copies` weight, so that a sale with many claims does not cause data skew.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.errors import MissingInputError
from tillhouse.functions.numbers import zero_if_null
from tillhouse.functions.text import UNKNOWN, null_if_missing
from tillhouse.ml.labels import compute_label_balance, log_label_counts
from tillhouse.operators.columns import cast_decimals_to_double, require_columns
from tillhouse.operators.joins import (
    is_broadcastable,
    lookup_join,
    pair_join,
    split_by_possible_match,
)
from tillhouse.operators.skew import repartition_small_scan, repeat_rows
from tillhouse.plans.dimensions import join_product_specs
from tillhouse.plans.pricing import with_numeric_quantity
from tillhouse.plans.staging import build_staged_specs
from tillhouse.sources.csvfiles import read_csv
from tillhouse.sources.feeds import SourceTables
from tillhouse.sources.files import HadoopPath, materialize
from tillhouse.sources.tables import Release, TableStore

TRAINING_TABLE = "warranty_training"
LABEL = "is_claim"

# The models use only hardware specs and category as features: no ids, names, quantities or prices.
INPUT_COLUMNS = (
    "spec_chipset",
    "spec_ram",
    "spec_storage",
    "spec_battery",
    "category_name",
)

_COLUMNS = ("sale_id", "quantity", "unit_price", "product_name", *INPUT_COLUMNS, LABEL)


def with_category(
    products_df: DataFrame, categories_df: DataFrame, join_key: str
) -> DataFrame:
    """Inner-join products to their categories, filling null names and input columns with 'Unknown'."""
    return materialize(
        lookup_join(products_df, categories_df, join_key).fillna(
            UNKNOWN, ["product_name", *INPUT_COLUMNS]
        )
    )


def build_product_profiles(tables: SourceTables) -> DataFrame:
    """Build the `INPUT_COLUMNS` for every product dimension row that has a known category."""
    products_df = join_product_specs(
        tables["feed_products"], build_staged_specs(tables)
    )
    return with_category(products_df, tables["feed_category"], "category_id")


def with_claim_label(
    sales_df: DataFrame, claims_df: DataFrame, join_key: str
) -> DataFrame:
    """Add `is_claim` and `copies`, which is the sale's number of claim rows, or 1 if it has none.

    Few sales have claims, so when neither side can be broadcast, only sales that may match a claim are shuffled.
    """
    claim_counts_df = claims_df.groupBy(join_key).agg(F.count("*").alias("copies"))
    label_exprs = {
        LABEL: F.isnotnull("copies").cast("int"),
        "copies": F.coalesce("copies", F.lit(1)),
    }
    if is_broadcastable(claim_counts_df) or is_broadcastable(sales_df):
        return lookup_join(sales_df, claim_counts_df, join_key, "left").withColumns(
            label_exprs
        )
    candidates_df, unclaimed_df = split_by_possible_match(
        sales_df, claims_df, [join_key]
    )
    joined_df = lookup_join(
        candidates_df, claim_counts_df, join_key, "left", origin=sales_df
    )
    return joined_df.unionByName(unclaimed_df, allowMissingColumns=True).withColumns(
        label_exprs
    )


def build_labelled_sales(tables: SourceTables) -> DataFrame:
    """Apply `with_claim_label` to sales from known stores; join to `build_product_profiles` to add features."""
    sales_df = lookup_join(
        repartition_small_scan(tables["feed_sales"]),
        tables["feed_stores"],
        "store_id",
        "semi",
    )
    return with_claim_label(sales_df, tables["feed_warranty"], "sale_id")


def build_weighted_training_rows(
    tables: SourceTables, profiles_df: DataFrame | None = None
) -> DataFrame:
    """Build the training table's sale ids, inputs and labels, with a `copies` weight instead of duplicate rows."""
    profiles_df = build_product_profiles(tables) if profiles_df is None else profiles_df
    joined_df = pair_join(
        build_labelled_sales(tables),
        profiles_df,
        "product_id",
        origin=tables["feed_sales"],
    )
    return joined_df.select("sale_id", *INPUT_COLUMNS, LABEL, "copies")


def aggregate_training_counts(tables: SourceTables) -> DataFrame:
    """Count the training rows, as `copies`, for each combination of input values and label."""
    sum_copies = F.sum("copies").alias("copies")
    per_product_df = (
        build_labelled_sales(tables).groupBy("product_id", LABEL).agg(sum_copies)
    )
    profile_counts_df = (
        build_product_profiles(tables).groupBy("product_id", *INPUT_COLUMNS).count()
    )
    joined_df = per_product_df.join(profile_counts_df, "product_id").withColumn(
        "copies", F.col("copies") * F.col("count")
    )
    return materialize(joined_df.groupBy(*INPUT_COLUMNS, LABEL).agg(sum_copies))


def _export(weighted_df: DataFrame, release: Release, gzip: bool = False) -> DataFrame:
    """Expand the materialized `weighted_df` by `copies`, export it as CSV and return the expanded rows."""
    expanded_df = repeat_rows(weighted_df, "copies")
    release.export_csv(TRAINING_TABLE, expanded_df, gzip)
    log_label_counts(TRAINING_TABLE, weighted_df, LABEL, F.col("copies"))
    return cast_decimals_to_double(expanded_df)


def run_warranty_features(
    spark: SparkSession, warehouse: str, output: str | None = None, gzip: bool = False
) -> DataFrame:
    """Build the training table from a stored warehouse; write the weighted rows and export them expanded as CSV."""
    read_table = TableStore.at(spark, warehouse).read
    profiles_df = with_category(
        read_table("dim_product"), read_table("dim_category"), "category_key"
    )
    sales_df = read_table("fact_sales")
    labelled_df = with_claim_label(sales_df, read_table("fact_warranty"), "sales_key")
    joined_df = pair_join(
        labelled_df,
        profiles_df.select("product_key", "product_name", *INPUT_COLUMNS),
        "product_key",
        origin=sales_df,
    )
    with TableStore.at(spark, output).release() as release:
        return _export(
            release.write(
                TRAINING_TABLE, joined_df.select("sales_key", *_COLUMNS, "copies")
            ),
            release,
            gzip,
        )


def warranty_features(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build the training table directly from the source tables and export it as CSV."""
    tables = SourceTables(spark, source)
    profiles_df = build_product_profiles(tables).withColumn(
        "unit_price", zero_if_null("price")
    )
    joined_df = pair_join(
        build_labelled_sales(tables),
        profiles_df,
        "product_id",
        origin=tables["feed_sales"],
    )
    weighted_df = with_numeric_quantity(joined_df).select(*_COLUMNS, "copies")
    with TableStore.at(spark, output).release() as release:
        return _export(
            release.write_numbered(TRAINING_TABLE, weighted_df, "sales_key"), release
        )


def read_export(export_path: HadoopPath) -> DataFrame:
    """Read ids, names, inputs and labels from a CSV export. Empty or placeholder inputs become null, not a level."""
    if not export_path.exists():
        raise MissingInputError(
            f"There is no export of the training table at {export_path.path}"
        )
    raw_df = read_csv(export_path)
    require_columns(raw_df, "sale_id", "product_name", *INPUT_COLUMNS, LABEL)
    input_exprs = (null_if_missing(F.col(name)).alias(name) for name in INPUT_COLUMNS)
    # The training table has no null ids or names, so an empty field in those columns is an empty string.
    filled_df = raw_df.fillna("", ["sale_id", "product_name"])
    return filled_df.select(
        "sale_id", "product_name", *input_exprs, F.col(LABEL).cast("int")
    )


def claim_label_balance(spark: SparkSession, source: str) -> DataFrame:
    """Count the training rows per label and compute balanced class weights."""
    return compute_label_balance(
        aggregate_training_counts(SourceTables(spark, source)), LABEL, F.col("copies")
    )

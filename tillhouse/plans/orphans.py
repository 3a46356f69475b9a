"""Orphaned sales and claims from incremental warehouse loads, held in append-only bucketed tables.

A pending sale is keyed by one of its missing dimension members. Each member arrives only once: the load that
adds it retries those sales, after which their entries are obsolete. A sale whose other member is also missing
is appended again under that member. Every claim is keyed by its sale id and is pending until that sale is loaded.
A load therefore reads only the files containing orphans it might resolve, and never rewrites a file.
"""

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.operators.joins import dimension_join, lookup_join
from tillhouse.plans.staging import get_staging_schema
from tillhouse.plans.warehouse import CLAIMS_BY_SALE, SALES_BY_ID, WAITING_SALES
from tillhouse.sources.buckets import write_bucketed
from tillhouse.sources.files import HadoopPath
from tillhouse.sources.tables import TableStore

AWAITS_COLUMN = "awaits"

# Dimensions required to load a sale, mapped to their join keys.
_REQUIRED_DIMENSIONS = {"dim_product": "product_id", "dim_store": "store_id"}

DimensionReader = Callable[[str], DataFrame]


class BucketedTableSpec(NamedTuple):
    """The schema and bucket key of a bucketed table."""

    schema: str
    key: str

    def write(self, stored_df: DataFrame, target: HadoopPath) -> None:
        """Select and cast the schema's columns from already stored rows and write them to a new folder."""
        columns = (
            F.col(field.name).cast(field.dataType)
            for field in StructType.fromDDL(self.schema)
        )
        write_bucketed(stored_df.select(*columns), target, self.key)


BUCKETED_TABLES = {
    SALES_BY_ID: BucketedTableSpec(
        "sale_id string, sales_key bigint, date_key int", "sale_id"
    ),
    CLAIMS_BY_SALE: BucketedTableSpec(
        "claim_id string, date_key int, sale_id string, repair_status string", "sale_id"
    ),
    WAITING_SALES: BucketedTableSpec(
        f"{get_staging_schema('stg_sales')}, {AWAITS_COLUMN} string", AWAITS_COLUMN
    ),
}


def build_member_labels(read_dimension: DimensionReader) -> DataFrame:
    """Return the distinct `awaits` labels of the products and stores supplied by `read_dimension`."""
    labels = (
        read_dimension(table).select(_member_label(id_column).alias(AWAITS_COLUMN))
        for table, id_column in _REQUIRED_DIMENSIONS.items()
    )
    return reduce(DataFrame.union, labels).distinct()


def find_orphaned_sales(sales: DataFrame, read_dimension: DimensionReader) -> DataFrame:
    """Return staged sales with an unknown product or store, with the first missing member in `awaits`."""
    flagged_sales = sales
    for table, id_column in _REQUIRED_DIMENSIONS.items():
        known_ids = (
            read_dimension(table)
            .select(id_column, F.lit(True).alias(f"has_{id_column}"))
            .distinct()
        )
        flagged_sales = dimension_join(
            flagged_sales, known_ids, id_column, "left", sales
        )
    is_product_missing = F.isnull("has_product_id")
    is_store_missing = F.isnull("has_store_id")
    missing_member = F.when(is_product_missing, _member_label("product_id")).otherwise(
        _member_label("store_id")
    )
    return flagged_sales.where(is_product_missing | is_store_missing).select(
        *sales.columns, missing_member.alias(AWAITS_COLUMN)
    )


def find_orphaned_claims(claims: DataFrame, sales: DataFrame) -> DataFrame:
    """Return claims whose `sale_id` has no match in `sales`."""
    return lookup_join(claims, sales.select("sale_id").distinct(), "sale_id", "anti")


def read_pending_sales(store: TableStore) -> DataFrame:
    """Read the warehouse's pending sales. `awaits` holds the missing member, or null if its id is null."""
    return lookup_join(
        store.read(WAITING_SALES),
        build_member_labels(store.read),
        AWAITS_COLUMN,
        "anti",
    )


def read_pending_claims(store: TableStore) -> DataFrame:
    """Read the warehouse's claims whose sale has not been loaded yet."""
    return find_orphaned_claims(store.read(CLAIMS_BY_SALE), store.read("fact_warranty"))


def _member_label(id_column: str) -> Column:
    return F.concat(F.lit(f"{id_column} "), F.col(id_column).cast("string"))

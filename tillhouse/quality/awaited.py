"""Reports of the dimension members still missing from a warehouse, so they can be requested from upstream."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import anti_join_aggregate
from tillhouse.plans.late_members import LATE_ARRIVING_DIMENSIONS, MEMBER_FEEDS
from tillhouse.plans.orphans import read_pending_sales
from tillhouse.plans.staging import build_staging_from_source
from tillhouse.plans.warehouse import SURROGATE_KEYS, OPEN_LINKS
from tillhouse.plans.warehouse_increments import load_warehouse_increment
from tillhouse.sources.feeds import SourceTables
from tillhouse.sources.links import awaited
from tillhouse.sources.tables import TableStore


def run_awaited_members(spark: SparkSession, warehouse: str) -> DataFrame:
    """List each member id missing from an incrementally loaded warehouse, with the number of affected rows.

    `awaited_by` is the table whose rows have a null foreign key for the member, or `waiting_sales` if sales
    cannot load without it. Reads only the auxiliary tables and two dimensions, never a fact table.
    """
    store = TableStore.at(spark, warehouse)
    unresolved_keys = store.read_as_stored(OPEN_LINKS)
    pending_sales = read_pending_sales(store)

    def count_unresolved_rows(dimension: str) -> DataFrame:
        id_column = awaited(SURROGATE_KEYS[dimension])
        return (
            unresolved_keys.dropna(subset=id_column)
            .groupBy(F.lit(dimension), id_column, "table_name")
            .agg(F.sum("rows"))
        )

    def count_pending_sales(dimension: str) -> DataFrame:
        _, id_column = MEMBER_FEEDS[dimension]
        missing_ids = anti_join_aggregate(
            pending_sales.dropna(subset=id_column).groupBy(id_column).count(),
            store.read(dimension),
            id_column,
        )
        return missing_ids.select(
            F.lit(dimension), id_column, F.lit("waiting_sales"), "count"
        )

    reports = [
        *map(count_unresolved_rows, LATE_ARRIVING_DIMENSIONS),
        *map(count_pending_sales, ("dim_store", "dim_product")),
    ]
    return reduce(DataFrame.union, reports).toDF(
        "dimension", "member_id", "awaited_by", "row_count"
    )


def awaited_members(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Run the first incremental load from the source tables and list the dimension members still missing."""
    store = TableStore.at(spark, output)
    load_warehouse_increment(
        build_staging_from_source(SourceTables(spark, source)), store, load_no=1
    )
    return run_awaited_members(spark, store.root.path)

"""Apply Type 1 updates to warehouse dimensions, preserving surrogate keys and logging the changed values.

Loads only insert members, so a renamed store or a new list price needs this job. It rewrites only the
dimensions that changed and never the facts. Reports then show all sales under the new names, while each sale
keeps the price at which it was loaded. A product's category and spec documents are not updated.
"""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.errors import MissingInputError
from tillhouse.functions.numbers import parse_number
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.late_members import MEMBER_FEEDS, cast_business_ids
from tillhouse.plans.staging import (
    STAGED_FEEDS,
    StagingReader,
    build_staging_from_source,
)
from tillhouse.plans.warehouse import load_warehouse
from tillhouse.plans.warehouse_increments import (
    delivered_or_empty,
    require_existing_folder,
)
from tillhouse.session import map_concurrently, create_small_df
from tillhouse.sources.feeds import SourceTables
from tillhouse.sources.files import ScratchSpace
from tillhouse.sources.tables import TableStore

log = logging.getLogger(__name__)

MEMBER_CHANGES = "member_changes"

# The updatable columns of each dimension.
ATTRIBUTES = {
    "dim_category": ("category_name",),
    "dim_store": ("store_name", "city", "country"),
    "dim_customer": ("customer_name", "age_group", "membership_status"),
    "dim_employee": ("employee_name",),
    "dim_product": ("product_name", "price"),
}
_CHANGE_LOG_SCHEMA = "correction_no int, dimension string, member_id string, attribute string, old string, new string"


def apply_member_corrections(staged: StagingReader, store: TableStore) -> DataFrame:
    """Update existing dimension members from staging and return one row per changed value.

    The rows are also appended to `member_changes` with the next `correction_no`. Comparisons are null-safe,
    and prices are compared numerically. Unknown IDs, null IDs and IDs with conflicting incoming values are
    skipped. Any table or column may be missing from the delivery.
    The update is atomic across dimensions and idempotent: replaying a delivery writes nothing.
    """
    spark = store.root.spark
    tables = list(filter(store.has, ATTRIBUTES))
    if not tables:
        raise MissingInputError(
            f"There is no dimension in {store.root.path} to correct"
        )
    with ScratchSpace() as scratch:
        diffs = zip(
            tables,
            map_concurrently(
                spark, partial(_find_changed_members, staged, store, scratch), tables
            ),
        )
        changed = {table: members for table, members in diffs if not members.isEmpty()}
        if not changed:
            return create_small_df(spark, [], _CHANGE_LOG_SCHEMA)
        last_correction_no = (
            store.read(MEMBER_CHANGES).agg(F.max("correction_no")).first()[0]
            if store.has(MEMBER_CHANGES)
            else 0
        )
        changes = reduce(
            DataFrame.union, map(_list_changed_values, changed, changed.values())
        )
        with store.release() as release:
            map_concurrently(
                spark,
                lambda table: release.write(
                    table, _build_corrected_dimension(store, table, changed[table])
                ),
                changed,
            )
            change_log = changes.select(
                F.lit(last_correction_no + 1).alias("correction_no"), "*"
            )
            return release.write(store.name_for_adding(MEMBER_CHANGES), change_log)


def run_member_corrections(
    spark: SparkSession, delivery: str, warehouse: str
) -> DataFrame:
    """Apply dimension attribute changes from a source folder to an existing warehouse, preserving all keys."""
    tables = SourceTables(spark, require_existing_folder(spark, delivery).path)
    return apply_member_corrections(
        build_staging_from_source(tables), TableStore.at(spark, warehouse)
    )


def product_corrections(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load the product dimension from the oldest snapshot, apply the current feed, and return the changes."""
    tables = SourceTables(spark, source)
    store = TableStore.at(spark, output)
    read_staged = build_staging_from_source(tables)
    snapshots = tables["product_snapshots"]
    oldest_snapshot = snapshots.join(
        snapshots.agg(F.min("snapshot_ts").alias("snapshot_ts")), "snapshot_ts", "semi"
    )
    initial_products = STAGED_FEEDS["products"].rename(oldest_snapshot)
    load_warehouse(
        lambda table: (
            initial_products if table == "stg_products" else read_staged(table)
        ),
        store,
        ["dim_product"],
    )
    return apply_member_corrections(read_staged, store)


def _find_changed_members(
    staged: StagingReader, store: TableStore, scratch: ScratchSpace, table: str
) -> DataFrame:
    """Return the IDs whose stored and incoming values differ, with those values as `old` and `new` structs."""
    (feed, business_key), existing_df = MEMBER_FEEDS[table], store.read_as_stored(table)
    incoming_df = cast_business_ids(
        delivered_or_empty(store.root.spark, staged, feed), existing_df
    ).dropna(subset=business_key)
    if "price" in incoming_df.columns:
        incoming_df = incoming_df.withColumn("price", parse_number(F.col("price")))
    fields = [
        existing_df.schema[name]
        for name in (business_key, *ATTRIBUTES[table])
        if name in incoming_df.columns
    ]
    values = F.struct(
        *(F.col(field.name).cast(field.dataType).alias(field.name) for field in fields)
    )
    candidates_df = scratch.store(
        incoming_df.groupBy(business_key).agg(
            F.min(values).alias("new"), F.max(values).alias("rival")
        )
    )
    if conflict_count := candidates_df.where("new != rival").count():
        log.warning(
            "%s: %d ids were delivered with different values, and stay as they are",
            table,
            conflict_count,
        )
    # A product has one row per spec document, all with the same name and price.
    current_df = existing_df.groupBy(business_key).agg(F.min(values).alias("old"))
    return scratch.store(
        candidates_df.join(current_df, business_key)
        .where("new = rival AND new != old")
        .drop("rival")
    )


def _get_attribute_names(changed: DataFrame) -> list[str]:
    return changed.schema["new"].dataType.names[1:]


def _list_changed_values(table: str, changed: DataFrame) -> DataFrame:
    versions = ("old", "new")
    value_pairs = (
        F.struct(
            F.lit(name).alias("attribute"),
            *(
                F.col(version)[name].cast("string").alias(version)
                for version in versions
            ),
        )
        for name in _get_attribute_names(changed)
    )
    member_id = F.col(MEMBER_FEEDS[table][1]).cast("string").alias("member_id")
    unpivoted_df = changed.select(
        F.lit(table).alias("dimension"), member_id, F.inline(F.array(*value_pairs))
    )
    return unpivoted_df.where("old IS DISTINCT FROM new")


def _build_corrected_dimension(
    store: TableStore, table: str, changed: DataFrame
) -> DataFrame:
    """Return the dimension as stored, including its pending ID columns, with the updates applied."""
    existing_df = store.read_as_stored(table)
    joined_df = lookup_join(
        existing_df, changed.drop("old"), MEMBER_FEEDS[table][1], "left"
    )
    updates = {
        name: F.when(F.isnull("new"), F.col(name)).otherwise(F.col("new")[name])
        for name in _get_attribute_names(changed)
    }
    return joined_df.withColumns(updates).select(*existing_df.columns)

"""Insert new dimension members and resolve pending foreign keys to late-arriving members.

The warehouse stores row counts per combination of pending IDs (`sources.links`). Each load reconciles
that small table with its new members, which avoids scanning a fact table to find the resolved rows.
"""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import total
from tillhouse.operators.joins import lookup_join
from tillhouse.plans import dimensions
from tillhouse.plans.staging import SPECS_TABLE, StagingReader
from tillhouse.plans.warehouse import SURROGATE_KEYS, OPEN_LINKS
from tillhouse.session import map_concurrently, create_small_df
from tillhouse.sources.files import ScratchSpace
from tillhouse.sources.links import (
    arrivals_table,
    awaited,
    get_pending_foreign_keys,
    has_pending_key,
    resolve_pending_keys,
    drop_pending_columns,
)
from tillhouse.sources.tables import ADDED, Release, TableStore

# The staging table and business key of each dimension that has a source feed.
MEMBER_FEEDS = {
    "dim_category": ("stg_category", "category_id"),
    "dim_store": ("stg_stores", "store_id"),
    "dim_customer": ("stg_customers", "customer_id"),
    "dim_employee": ("stg_employees", "salesperson_id"),
    "dim_product": ("stg_products", "product_id"),
}
# Tables that allow unresolved foreign keys, and the dimensions those keys reference.
_REFERENCING_TABLES = ("dim_employee", "dim_product", "fact_sales")
LATE_ARRIVING_DIMENSIONS = ("dim_category", "dim_store", "dim_customer", "dim_employee")


def add_members(
    staged: StagingReader,
    stored: Mapping[str, DataFrame],
    sizes: Mapping[str, int],
    release: Release,
) -> dict[str, DataFrame]:
    """Insert staged members with new IDs into the `stored` dimensions and return them with their surrogate keys.

    Existing members are not updated. Members with a null ID are dropped because they cannot be referenced.
    """
    new_members: dict[str, DataFrame] = {}

    def get_full_dimension(table: str) -> DataFrame:
        return stored[table].unionByName(drop_pending_columns(new_members[table]))

    def insert_new_members(table: str) -> None:
        (feed, business_key), first_key = MEMBER_FEEDS[table], sizes[table] + 1
        incoming_df = cast_business_ids(staged(feed), stored[table]).dropna(
            subset=business_key
        )
        unmatched_df = lookup_join(
            incoming_df,
            stored[table].select(business_key).distinct(),
            business_key,
            "anti",
        )
        if unmatched_df.isEmpty():
            new_members[table] = stored[table].limit(0)
            return
        if table == "dim_employee":
            inserts_df = dimensions.build_employee_dimension(
                unmatched_df, get_full_dimension("dim_store"), first_key
            )
        elif table == "dim_product":
            inserts_df = dimensions.build_product_dimension(
                unmatched_df,
                staged(SPECS_TABLE),
                get_full_dimension("dim_category"),
                first_key,
            )
        else:
            inserts_df = dimensions.add_surrogate_key(
                unmatched_df, SURROGATE_KEYS[table], first_key
            )
        new_members[table] = release.write(table + ADDED, inserts_df)

    map_concurrently(
        release.folder.spark,
        insert_new_members,
        ["dim_category", "dim_store", "dim_customer"],
    )
    map_concurrently(
        release.folder.spark, insert_new_members, ["dim_employee", "dim_product"]
    )
    return new_members


def cast_business_ids(df: DataFrame, *stored: DataFrame) -> DataFrame:
    """Cast business keys to their types in the stored dimensions, since CSV files supply numbers as strings."""
    id_columns = {business_key for _, business_key in MEMBER_FEEDS.values()} & set(
        df.columns
    )
    target_types = {
        name: dtype
        for dimension in stored
        for name, dtype in dimension.dtypes
        if name in id_columns
    }
    return df.withColumns(
        {name: F.col(name).try_cast(dtype) for name, dtype in target_types.items()}
    )


def reconcile_late_members(
    new_rows: Mapping[str, DataFrame], store: TableStore, release: Release
) -> dict[str, tuple[int, int]]:
    """Record which members in `new_rows` resolve pending foreign keys, and which new keys are still pending.

    Return, per table, the number of existing rows that gained a key in this load and the number still unresolved.
    """
    keys = [SURROGATE_KEYS[table] for table in LATE_ARRIVING_DIMENSIONS]
    schema_fields = (
        "table_name string",
        "rows bigint",
        *(f"{awaited(key)} string" for key in keys),
    )
    empty_df = create_small_df(store.root.spark, [], ", ".join(schema_fields))
    if store.has(OPEN_LINKS):
        pending_links = store.read_as_stored(OPEN_LINKS)
    elif store.has("fact_sales"):
        pending_links = _count_unresolved_links(
            {table: store.read_as_stored(table) for table in _REFERENCING_TABLES}
        )
    else:
        pending_links = empty_df

    def find_late_members(table: str) -> DataFrame:
        key = SURROGATE_KEYS[table]
        members = new_rows[table].select(
            F.col(MEMBER_FEEDS[table][1]).cast("string").alias("id"),
            F.col(key).alias("key"),
        )
        return scratch.store(
            members.join(
                pending_links.select(F.col(awaited(key)).alias("id")).distinct(), "id"
            )
        )

    with ScratchSpace() as scratch:
        pending_links = scratch.store(
            empty_df.unionByName(pending_links, allowMissingColumns=True)
        )
        matches = zip(
            keys,
            map_concurrently(
                store.root.spark, find_late_members, LATE_ARRIVING_DIMENSIONS
            ),
        )
        late_members = {
            key: members for key, members in matches if not members.isEmpty()
        }
        for key, members in late_members.items():
            release.write(store.name_for_adding(arrivals_table(key)), members)
        reconciled_links = resolve_pending_keys(
            pending_links.withColumns(dict.fromkeys(keys, F.lit(None).cast("bigint"))),
            late_members,
        )
        new_links = _count_unresolved_links(
            {table: new_rows[table] for table in _REFERENCING_TABLES}
        )
        links = scratch.store(
            reconciled_links.unionByName(new_links, allowMissingColumns=True)
        )
        release.write(
            OPEN_LINKS, _sum_link_counts(links.where(has_pending_key(keys)).drop(*keys))
        )
        counts = links.groupBy("table_name").agg(
            total("rows", where=F.coalesce(*keys).isNotNull()),
            total("rows", where=has_pending_key(keys)),
        )
        return {
            table: (resolved_count, pending_count)
            for table, resolved_count, pending_count in counts.collect()
        }


def _count_unresolved_links(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count unresolved rows per table and combination of pending IDs, in the `rows` column."""

    def select_pending_ids(table: str, df: DataFrame) -> DataFrame:
        keys = get_pending_foreign_keys(df)
        pending_ids = df.where(has_pending_key(keys)).select(*map(awaited, keys))
        return pending_ids.withColumns({"table_name": F.lit(table), "rows": F.lit(1)})

    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    return _sum_link_counts(
        reduce(union_by_name, map(select_pending_ids, tables, tables.values()))
    )


def _sum_link_counts(links: DataFrame) -> DataFrame:
    return links.groupBy(*links.drop("rows").columns).agg(F.sum("rows").alias("rows"))

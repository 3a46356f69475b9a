"""Incremental loads that append dimension members, sales and claims without changing existing surrogate keys.

Each load is a single release containing only the rows it adds. Orphans are not dropped: they stay pending
in auxiliary tables and load once their product, store or sale does. A row that references an unknown customer,
salesperson or category loads immediately, and its key is backfilled when that member arrives (`late_members`).

A load scans neither fact table. It uses three bucketed tables (`orphans`) to look up existing sales for its
claims, existing claims for its sales and pending sales for its members, so its cost scales with the batch size.
"""

import logging
from collections import Counter
from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.errors import MissingInputError
from tillhouse.operators.joins import lookup_join
from tillhouse.plans import dimensions, facts
from tillhouse.plans.late_members import (
    add_members,
    reconcile_late_members,
    cast_business_ids,
)
from tillhouse.plans.orphans import (
    AWAITS_COLUMN,
    BUCKETED_TABLES,
    DimensionReader,
    build_member_labels,
    find_orphaned_sales,
    find_orphaned_claims,
)
from tillhouse.plans.sales_months import SALES_MONTHS, write_by_month
from tillhouse.plans.staging import (
    DEFAULT_JOB_TITLE,
    DEFAULT_STORE_ID,
    StagingReader,
    build_staging_from_source,
    build_staged_feeds,
    get_staging_schema,
)
from tillhouse.plans.warehouse import (
    CLAIMS_BY_SALE,
    SURROGATE_KEYS,
    LOAD_HISTORY,
    SALES_BY_ID,
    WAITING_SALES,
    loading,
)
from tillhouse.session import run_concurrently, map_concurrently, create_small_df
from tillhouse.sources.buckets import read_matching_buckets
from tillhouse.sources.feeds import SourceTables
from tillhouse.sources.files import HadoopPath, ScratchSpace
from tillhouse.sources.links import drop_pending_columns
from tillhouse.sources.tables import ADDED, Release, TableStore

log = logging.getLogger(__name__)

_HISTORY_SCHEMA = (
    "load_no int, table_name string, rows_added bigint, rows_waiting bigint, "
    "rows_completed bigint, rows_incomplete bigint, rows_stored bigint"
)


def load_warehouse_increment(
    staged: StagingReader, store: TableStore, load_no: int, by_month: bool = False
) -> DataFrame:
    """Load a batch of newly staged rows and return load metrics for each warehouse table.

    The initial load into an empty store builds all eight tables, partitioning sales by month if `by_month`
    is set. Later loads may omit any staging table. They append members with new ids, sales, claims and
    their dates. Load numbers must increase; otherwise the load is treated as a replay and is a no-op.
    An interrupted load leaves the previous warehouse readable.

    The report counts new rows (`rows_added`), pending orphans (`rows_waiting`), existing rows backfilled
    with a new member's key (`rows_completed`), rows still missing such a key (`rows_incomplete`) and
    total rows (`rows_stored`).
    """
    spark = store.root.spark
    history = (
        store.read(LOAD_HISTORY)
        if store.has(LOAD_HISTORY)
        else create_small_df(spark, [], _HISTORY_SCHEMA)
    )
    if history.where(F.col("load_no") >= load_no).isEmpty():
        with store.release() as release, ScratchSpace() as scratch:
            load = _IncrementalLoad(store, release, scratch)
            if "fact_sales" in store.names(withdrawn=True):
                load.extend(cache(partial(delivered_or_empty, spark, staged)), history)
            else:
                load.build(staged, by_month)
            release.write(
                LOAD_HISTORY, history.unionByName(load.report(load_no)).coalesce(1)
            )
    return store.read(LOAD_HISTORY).where(F.col("load_no") == load_no)


def run_warehouse_increment(
    spark: SparkSession,
    staging: str,
    warehouse: str,
    load_no: int,
    by_month: bool = False,
) -> DataFrame:
    """Append the stored staging tables, which contain only new sales and claims, to the warehouse."""
    staged = TableStore(require_existing_folder(spark, staging)).read
    return load_warehouse_increment(
        staged, TableStore.at(spark, warehouse), load_no, by_month
    )


def run_late_members(
    spark: SparkSession,
    delivery: str,
    warehouse: str,
    job_title: str = DEFAULT_JOB_TITLE,
    store_id: str = DEFAULT_STORE_ID,
) -> DataFrame:
    """Load late-arriving stores, categories, customers, employees and products into an existing warehouse.

    Pending sales and claims that depend on them are loaded, and foreign keys to them are backfilled.
    Sales and claims in the `delivery` folder are ignored. Members are matched on their natural keys,
    so the load is idempotent and needs no load number.
    """
    store = TableStore.at(spark, warehouse)
    tables = SourceTables(spark, require_existing_folder(spark, delivery).path)
    if not store.has("fact_sales"):
        raise MissingInputError(
            f"There is no fact_sales in {warehouse} for late members to complete"
        )
    staged = build_staging_from_source(tables, build_staged_feeds(job_title, store_id))

    def read_dimensions_only(table: str) -> DataFrame:
        is_fact = table in ("stg_sales", "stg_warranty")
        return (
            create_small_df(spark, [], get_staging_schema(table))
            if is_fact
            else staged(table)
        )

    last_load_no = (
        store.read(LOAD_HISTORY).agg(F.max("load_no")).first()[0]
        if store.has(LOAD_HISTORY)
        else 0
    )
    return load_warehouse_increment(read_dimensions_only, store, last_load_no + 1)


class _IncrementalLoad:
    """Writes a single incremental load to its release and tracks the load's metrics."""

    def __init__(self, store: TableStore, release: Release, scratch: ScratchSpace):
        self._spark = store.root.spark
        self._store = store
        self._release = release
        self._scratch = scratch
        self._earlier_sizes = dict.fromkeys(SURROGATE_KEYS, 0)
        self._added: dict[str, DataFrame] = {}
        self._waiting: Counter[str] = Counter()

    def build(self, staged: StagingReader, by_month: bool) -> None:
        """Write all tables of a new warehouse."""
        with loading(
            staged, self._store, self._release, SURROGATE_KEYS, by_month=by_month
        ) as get_table:
            self._added = {table: get_table(table) for table in SURROGATE_KEYS}
        claims = self._scratch.store(facts.with_claim_date_key(staged("stg_warranty")))
        self._remember(staged("stg_sales"), claims, self._added.get)

    def extend(self, staged: StagingReader, history: DataFrame) -> None:
        """Append new rows from the staging tables to the existing warehouse."""
        existing = dict(
            zip(
                SURROGATE_KEYS,
                map_concurrently(self._spark, self._store.read, SURROGATE_KEYS),
            )
        )
        last_metrics = dict(
            history.groupBy("table_name")
            .agg(F.max_by(F.struct("*"), "load_no"))
            .collect()
        )
        self._earlier_sizes = {
            table: (
                last_metrics[table].rows_stored
                if last_metrics
                else existing[table].count()
            )
            for table in SURROGATE_KEYS
        }
        self._waiting.update(
            {table: metrics.rows_waiting for table, metrics in last_metrics.items()}
        )
        dates = dimensions.build_date_dimension(
            staged("stg_sales"), staged("stg_warranty")
        )
        new_members, self._added["dim_date"] = run_concurrently(
            self._spark,
            partial(add_members, staged, existing, self._earlier_sizes, self._release),
            partial(
                self._release.write,
                "dim_date" + ADDED,
                dates.join(existing["dim_date"], "date_key", "anti"),
            ),
        )
        self._added |= new_members
        updated_dims = {
            table: existing[table].unionByName(drop_pending_columns(df))
            for table, df in new_members.items()
        }
        lookups = [
            updated_dims[table]
            for table in ("dim_product", "dim_store", "dim_customer", "dim_employee")
        ]
        pending_sales = self._filed(
            WAITING_SALES, build_member_labels(new_members.get)
        ).drop(AWAITS_COLUMN)
        self._waiting["fact_sales"] -= pending_sales.count()
        sales = cast_business_ids(staged("stg_sales"), *lookups).unionByName(
            cast_business_ids(pending_sales, *lookups), allowMissingColumns=True
        )
        self._add_fact("fact_sales", facts.build_sales_fact(sales, *lookups))
        claims = self._scratch.store(facts.with_claim_date_key(staged("stg_warranty")))
        self._add_claims(claims, existing["fact_sales"], existing["fact_warranty"])
        self._remember(sales, claims, updated_dims.get)

    def report(self, load_no: int) -> DataFrame:
        """Reconcile foreign keys to late-arriving members and return load metrics for each table."""
        backfill_counts = reconcile_late_members(
            self._added, self._store, self._release
        )

        def collect_load_metrics(table: str) -> tuple:
            rows_added = self._added[table].count()
            counts = (
                rows_added,
                self._waiting[table],
                *backfill_counts.get(table, (0, 0)),
            )
            log.info(
                "Load %d, %s: %d rows added, %d waiting, %d completed, %d incomplete",
                load_no,
                table,
                *counts,
            )
            return load_no, table, *counts, self._earlier_sizes[table] + rows_added

        return create_small_df(
            self._spark,
            map_concurrently(self._spark, collect_load_metrics, SURROGATE_KEYS),
            _HISTORY_SCHEMA,
        )

    def _add_fact(self, table: str, df: DataFrame) -> None:
        first_key = self._earlier_sizes[table] + 1
        if table == "fact_sales" and self._store.has(SALES_MONTHS):
            self._added[table] = write_by_month(self._release, df, first_key, ADDED)
        else:
            self._added[table] = self._release.write_numbered(
                table + ADDED, df, SURROGATE_KEYS[table], first_key
            )

    def _add_claims(
        self, new_claims: DataFrame, fact_sales: DataFrame, fact_warranty: DataFrame
    ) -> None:
        """Append warranty facts by joining new claims to all matching sales, and existing claims to new sales."""
        new_sales = self._added["fact_sales"]
        existing_claims = self._filed(
            CLAIMS_BY_SALE, new_sales, partial(_deduplicate_claims, fact_warranty)
        )
        claims = new_claims.unionByName(existing_claims)
        existing_sales = self._filed(SALES_BY_ID, claims, lambda: fact_sales)
        self._waiting["fact_warranty"] -= find_orphaned_claims(
            existing_claims, existing_sales
        ).count()
        new_facts = facts.build_warranty_fact(new_claims, existing_sales).union(
            facts.build_warranty_fact(claims, new_sales)
        )
        self._add_fact("fact_warranty", new_facts)

    def _filed(
        self,
        table: str,
        lookup_keys: DataFrame,
        build_from_fact: Callable[[], DataFrame] | None = None,
    ) -> DataFrame:
        """Return the existing rows of a bucketed table that match `lookup_keys`, materialized in scratch space.

        A full refresh writes no bucketed tables, so the next load bootstraps the table with `build_from_fact`.
        """
        schema, key = BUCKETED_TABLES[table]
        if self._store.has(table):
            folders = self._store.parts(table)
        else:
            folders = [self._file(table, build_from_fact())] if build_from_fact else []
        candidates = self._scratch.store(
            read_matching_buckets(folders, schema, lookup_keys, key)
        )
        return self._scratch.store(
            lookup_join(candidates, lookup_keys.select(key).distinct(), key, "semi")
        )

    def _remember(
        self, sales: DataFrame, new_claims: DataFrame, get_dimension: DimensionReader
    ) -> None:
        """Write the loaded sales, orphaned sales and all new claims to the bucketed tables for later loads."""
        orphaned_sales = self._scratch.store(find_orphaned_sales(sales, get_dimension))
        orphaned_sale_count, orphaned_claim_count, *_ = run_concurrently(
            self._spark,
            orphaned_sales.count,
            find_orphaned_claims(new_claims, self._added["fact_warranty"]).count,
            partial(self._file, WAITING_SALES, orphaned_sales),
            partial(self._file, SALES_BY_ID, self._added["fact_sales"]),
            partial(self._file, CLAIMS_BY_SALE, new_claims),
        )
        self._waiting.update(
            fact_sales=orphaned_sale_count, fact_warranty=orphaned_claim_count
        )

    def _file(self, table: str, df: DataFrame) -> HadoopPath:
        table_exists = self._store.has(table) or (self._release.folder / table).exists()
        target_path = self._release.folder / (table + ADDED if table_exists else table)
        BUCKETED_TABLES[table].write(df, target_path)
        return target_path


def require_existing_folder(spark: SparkSession, path: str) -> HadoopPath:
    """Return the input folder, raising if it is missing so that a mistyped path is not treated as an empty batch."""
    if not (folder := HadoopPath(spark, path)).exists():
        raise MissingInputError(f"There is nothing to load at {path}")
    return folder


def delivered_or_empty(
    spark: SparkSession, staged: StagingReader, table: str
) -> DataFrame:
    """Read a staging table, or return an empty DataFrame with its schema if the batch omits it."""
    try:
        return staged(table)
    except MissingInputError:
        log.info("%s: not delivered", table)
        return create_small_df(spark, [], get_staging_schema(table))


def _deduplicate_claims(fact_warranty: DataFrame) -> DataFrame:
    """Undo join fan-out by keeping one `sales_key` per sale id, since a claim repeats for each row of its sale."""
    min_sales_keys = (
        fact_warranty.groupBy("sale_id")
        .agg(F.min("sales_key").alias("sales_key"))
        .select("sales_key")
    )
    return lookup_join(fact_warranty, min_sales_keys, "sales_key", "semi")

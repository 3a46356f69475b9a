"""Compact a warehouse's incremental loads into a single release, preserving all keys.

Each load adds a folder to every table, and each late-arriving dimension member adds a row that readers must join.
After a year of nightly loads, query planning and opening files cost more than reading the rows. Compaction rewrites
each table with late-arriving keys resolved and stale entries for loaded orphans removed. Readers see the same rows
before and after, later loads build on the compacted release, and earlier releases become `Store.superseded`.
"""

import logging
import math
from collections.abc import Sequence
from datetime import datetime
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.errors import MissingInputError
from tillhouse.operators.skew import estimated_bytes
from tillhouse.plans.corrections import MEMBER_CHANGES
from tillhouse.plans.incremental import filter_landed_between
from tillhouse.plans.orphans import (
    BUCKETED_TABLES,
    read_pending_claims,
    read_pending_sales,
)
from tillhouse.plans.sales_months import SALES_MONTHS
from tillhouse.plans.staging import STAGED_FEEDS, build_staging_from_source
from tillhouse.plans.warehouse import (
    SURROGATE_KEYS,
    LOAD_HISTORY,
    OPEN_LINKS,
    WAITING_SALES,
    summarize_warehouse,
)
from tillhouse.plans.warehouse_increments import load_warehouse_increment
from tillhouse.session import run_concurrently, map_concurrently, create_small_df
from tillhouse.sources.feeds import SourceTables
from tillhouse.sources.files import ScratchSpace
from tillhouse.sources.links import arrivals_table, get_pending_foreign_keys
from tillhouse.sources.tables import Release, TableStore

log = logging.getLogger(__name__)

_FACT_TABLES = ("fact_sales", "fact_warranty")
_METADATA_TABLES = (SALES_MONTHS, OPEN_LINKS, LOAD_HISTORY, MEMBER_CHANGES)
_YEAR_ENDS = (datetime(2023, 1, 1), datetime(2024, 1, 1))
_LEAST_FILE_BYTES = 4 << 20
_USUAL_FILE_BYTES = 64 << 20
_REPORT_SCHEMA = (
    "table_name string, parts_before int, files_before bigint, parts int, files bigint"
)


def compact_warehouse(store: TableStore, leave_facts: bool = False) -> DataFrame:
    """Rewrite each warehouse table as a single part, and report part and file counts before and after.

    With `leave_facts`, only the dimensions and narrow auxiliary tables are rewritten. Loads read only those
    tables, so this cheaper mode keeps the nightly job fast. An interrupted run leaves the warehouse unchanged.
    """
    if not store.has("fact_sales"):
        raise MissingInputError(
            f"There is no fact_sales in {store.root.path} to compact"
        )
    spark = store.root.spark
    excluded = _FACT_TABLES if leave_facts else ()
    tables = [
        table
        for table in (*SURROGATE_KEYS, *BUCKETED_TABLES, *_METADATA_TABLES)
        if table not in excluded and store.has(table)
    ]

    def count_parts_and_files(table: str) -> tuple[int, int]:
        return len(store.parts(table)), len(store.read_as_stored(table).inputFiles())

    counts_before = map_concurrently(spark, count_parts_and_files, tables)
    with store.release() as release, ScratchSpace() as scratch:
        map_concurrently(
            spark, partial(_rewrite_table, store, release, scratch), tables
        )
    report_rows = [
        (table, *old, *new)
        for table, old, new in zip(
            tables,
            counts_before,
            map_concurrently(spark, count_parts_and_files, tables),
        )
    ]
    for row in report_rows:
        log.info("%s: %d parts with %d files became %d with %d", *row)
    return create_small_df(spark, report_rows, _REPORT_SCHEMA)


def run_warehouse_compaction(
    spark: SparkSession, warehouse: str, leave_facts: bool = False
) -> DataFrame:
    """Compact all loads of an existing warehouse into one, without changing any rows or keys."""
    return compact_warehouse(TableStore.at(spark, warehouse), leave_facts)


def warehouse_backfill(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cutoffs: Sequence[datetime] = _YEAR_ENDS,
    by_month: bool = False,
) -> DataFrame:
    """Backfill the warehouse in landing-time periods, compact it, and report table checks and pending row counts.

    Unlike a full refresh, this retains orphan records for later loads. Rerunning an interrupted backfill with
    the same `output` and `cutoffs` resumes from the first period that has not been loaded.
    """
    tables = SourceTables(spark, source)
    store = TableStore.at(spark, output)
    read_full_staging = build_staging_from_source(tables)

    def read_period_staging(
        start: datetime | None, end: datetime | None, table: str
    ) -> DataFrame:
        feed = table.removeprefix("stg_")
        if feed not in ("sales", "warranty"):
            return read_full_staging(table)
        return STAGED_FEEDS[feed].rename(
            filter_landed_between(tables[f"feed_{feed}"], start, end)
        )

    for load_no, period in enumerate(pairwise([None, *sorted(cutoffs), None]), start=1):
        load_warehouse_increment(
            partial(read_period_staging, *period), store, load_no, by_month
        )
    part_counts = compact_warehouse(store).select("table_name", "parts")
    pending_counts = run_concurrently(
        spark, read_pending_sales(store).count, read_pending_claims(store).count
    )
    pending_by_table = create_small_df(
        spark,
        zip(_FACT_TABLES, pending_counts),
        "table_name string, rows_waiting bigint",
    )
    summary = (
        summarize_warehouse(store)
        .join(pending_by_table, "table_name", "left")
        .fillna(0, "rows_waiting")
    )
    return summary.join(part_counts, "table_name")


def _choose_file_count(df: DataFrame) -> int:
    """Choose how many files to coalesce a table into: one per core, unless they would be too small or too large."""
    size_bytes = estimated_bytes(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(
        math.ceil(size_bytes / _USUAL_FILE_BYTES),
        min(num_cores, size_bytes // _LEAST_FILE_BYTES),
        1,
    )


def _rewrite_table(
    store: TableStore, release: Release, scratch: ScratchSpace, table: str
) -> None:
    if table in BUCKETED_TABLES:
        active_rows = (
            scratch.store(read_pending_sales(store))
            if table == WAITING_SALES
            else store.read(table)
        )
        BUCKETED_TABLES[table].write(active_rows, release.folder / table)
    elif table in _METADATA_TABLES:
        release.write(table, store.read_as_stored(table).hint("rebalance"))
    else:
        df = store.read_with_awaited(table)
        if "month_key" in df.columns:
            release.write(table, df.hint("rebalance", "month_key"), "month_key")
        else:
            release.write(
                table, df.coalesce(_choose_file_count(store.read_as_stored(table)))
            )
        # No two tables have pending foreign keys to the same dimension, so these arrivals tables are safe to drop.
        for arrivals_name in filter(
            store.has, map(arrivals_table, get_pending_foreign_keys(df))
        ):
            release.withdraw(arrivals_name, f"its keys were written into {table}")

"""Staging: load each feed's latest snapshot into a string-typed table with the warehouse's column names."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.enrichment.documents import find_current_spec_file, with_product_name
from tillhouse.functions.numbers import total
from tillhouse.functions.text import full_name
from tillhouse.operators.columns import (
    Transform,
    conform_to_schema,
    map_columns,
    quoted_col,
    require_columns,
)
from tillhouse.operators.skew import repartition_small_scan
from tillhouse.plans.landing import (
    land_feeds,
    build_landing_report,
    raise_on_failed_landings,
)
from tillhouse.session import run_concurrently, map_concurrently, create_small_df
from tillhouse.sources.csvfiles import (
    OVERLONG_COLUMN,
    nullify_missing_values,
    scan_csv,
    drop_overlong_records,
)
from tillhouse.sources.feeds import SOURCE_SCHEMAS, SourceTables
from tillhouse.sources.files import resolve_output_folder
from tillhouse.sources.lake import (
    SPEC_FEEDS,
    SnapshotLake,
    read_documents,
    format_snapshot_timestamp,
)
from tillhouse.sources.tables import TableStore

log = logging.getLogger(__name__)

# The employee feed has no job title or store, so these defaults apply to every employee.
DEFAULT_JOB_TITLE = "Specialist"
DEFAULT_STORE_ID = "1001"
# Header of the product feed's spec key column. Senders often name it after the service the keys belong to.
DEFAULT_KEY_HEADER = "spec_key"

SPECS_TABLE = "stg_specs_raw"
SPECS_SCHEMA = "doc_id bigint, csv_product_name string, raw_content string"

# If these feeds are missing, a warehouse load drops no sales; the corresponding foreign keys are left null.
_OPTIONAL_FEEDS = ("category", "customers", "employees")

# Reads a staging table by name.
StagingReader = Callable[[str], DataFrame]


@dataclass(frozen=True)
class StagedFeed:
    """Staging configuration for a feed.

    `columns` maps each staging column, id first, to its alternative source headers.
    `transform` runs before renaming, so it operates on the source column names.
    """

    columns: Mapping[str, Sequence[str]]
    transform: Transform | None = None

    @property
    def schema(self) -> str:
        """The DDL schema of the staging table."""
        return ", ".join(f"{name} string" for name in self.columns)

    def rename(self, feed: DataFrame, *passthrough_columns: str) -> DataFrame:
        """Map available columns to staging names, keeping `passthrough_columns`. Raise if the id column is missing."""
        mapping = {
            header: staging_name
            for staging_name, aliases in self.columns.items()
            for header in (staging_name, *aliases)
        }
        renamed_df = map_columns(
            feed,
            mapping | dict(zip(passthrough_columns, passthrough_columns)),
            self.transform,
        )
        require_columns(renamed_df, next(iter(self.columns)))
        return renamed_df


def describe_employees(
    feed: DataFrame,
    job_title: str = DEFAULT_JOB_TITLE,
    store_id: str = DEFAULT_STORE_ID,
) -> DataFrame:
    """Add `employee_name`, `job_title` and `store_id` to the employee feed."""

    def coalesce_columns(*headers: str) -> Column:
        available_columns = [
            quoted_col(header) for header in headers if header in feed.columns
        ]
        return F.coalesce(*available_columns, F.lit(None).cast("string"))

    name = full_name(
        coalesce_columns("first_name", "First Name"),
        coalesce_columns("last_name", "Last Name"),
    )
    return feed.withColumns(
        {
            "employee_name": name,
            "job_title": F.lit(job_title),
            "store_id": F.lit(store_id),
        }
    )


STAGED_FEEDS = {
    "sales": StagedFeed(
        {
            "sale_id": (),
            "sale_date": (),
            "store_id": (),
            "product_id": (),
            "quantity": (),
            "customer_id": (),
            "salesperson_id": (),
        }
    ),
    "products": StagedFeed(
        {
            "product_id": ("Product_ID",),
            "product_name": ("Product_Name",),
            "category_id": ("Category_ID",),
            "price": ("Price",),
            "spec_key": (),
        }
    ),
    "warranty": StagedFeed(
        {"claim_id": (), "claim_date": (), "sale_id": (), "repair_status": ()}
    ),
    "customers": StagedFeed(
        {
            "customer_id": ("CustomerID",),
            "customer_name": ("full_name", "FullName"),
            "age_group": ("age", "Age"),
            "membership_status": ("credit_score", "CreditScore"),
        }
    ),
    "employees": StagedFeed(
        {
            "salesperson_id": ("employee_index", "Index"),
            "employee_name": (),
            "job_title": (),
            "store_id": (),
        },
        describe_employees,
    ),
    "stores": StagedFeed(
        {
            "store_id": ("Store_ID",),
            "store_name": ("Store_Name",),
            "city": ("City",),
            "country": ("Country",),
        }
    ),
    "category": StagedFeed({"category_id": (), "category_name": ()}),
}


def build_staged_feeds(
    job_title: str = DEFAULT_JOB_TITLE,
    store_id: str = DEFAULT_STORE_ID,
    key_header: str = DEFAULT_KEY_HEADER,
) -> dict[str, StagedFeed]:
    """Return a copy of `STAGED_FEEDS` with the given employee job title, store id and spec key header."""

    def with_spec_key(products: DataFrame) -> DataFrame:
        require_columns(products, key_header)
        return products.withColumn("spec_key", quoted_col(key_header))

    employee_transform = partial(
        describe_employees, job_title=job_title, store_id=store_id
    )
    feeds = {
        **STAGED_FEEDS,
        "employees": replace(STAGED_FEEDS["employees"], transform=employee_transform),
    }
    if key_header != DEFAULT_KEY_HEADER:
        feeds["products"] = replace(feeds["products"], transform=with_spec_key)
    return feeds


def get_current_spec_documents(documents: DataFrame) -> DataFrame | None:
    """Return the current spec file's documents with their product names, or None if there is no such file."""
    file_name = find_current_spec_file(documents)
    if file_name is None:
        return None
    current_documents = repartition_small_scan(
        documents.where(F.col("file_name") == file_name)
    )
    return with_product_name(current_documents).select(
        "doc_id", "csv_product_name", "raw_content"
    )


def build_staged_specs(tables: SourceTables) -> DataFrame:
    """Build the `stg_specs_raw` rows from a source's spec documents."""
    documents = get_current_spec_documents(tables["spec_documents"])
    return _default_to_empty(documents, tables.spark, SPECS_TABLE, SPECS_SCHEMA)


def build_staging_from_source(
    tables: SourceTables, feeds: Mapping[str, StagedFeed] = STAGED_FEEDS
) -> StagingReader:
    """Return a staging reader over the source tables that renames columns but keeps types and missing-value markers."""

    def read_table(table: str) -> DataFrame:
        if table == SPECS_TABLE:
            return build_staged_specs(tables)
        feed = table.removeprefix("stg_")
        source_table = f"feed_{feed}"
        is_missing = (
            feed in _OPTIONAL_FEEDS and not tables.location(source_table).exists()
        )
        source_df = _default_to_empty(
            None if is_missing else tables[source_table],
            tables.spark,
            table,
            SOURCE_SCHEMAS[source_table],
        )
        return feeds[feed].rename(source_df)

    return read_table


def refresh_staging(
    lake: SnapshotLake,
    store: TableStore,
    feeds: Mapping[str, StagedFeed] = STAGED_FEEDS,
    spec_documents: DataFrame | None = None,
    by_time: bool = False,
) -> DataFrame:
    """Atomically replace all staging tables and return each table's status, row count and rejected count.

    A feed without a snapshot produces an empty table. Records with more fields than the header are
    rejected and written to the `_reports` store. A failed load aborts the job and leaves the
    previous tables in place. Specs come from `spec_documents` if given, otherwise from the lake.
    """
    spark = lake.root.spark

    def write_table(table: str, df: DataFrame | None) -> tuple[str, str, int]:
        row_count = release.write(
            table, conform_to_staging_schema(spark, table, df, feeds)
        ).count()
        log.info("%s: %d rows loaded", table, row_count)
        return table, "skipped" if df is None else "loaded", row_count

    def load_feed(feed: str) -> tuple[str, str, int, int]:
        table = f"stg_{feed}"
        feed_config = feeds[feed]
        snapshot = lake.newest([feed], ".csv", by_time)
        if snapshot is None:
            return *write_table(table, None), 0
        records = scan_csv(snapshot)
        valid_records = feed_config.rename(
            nullify_missing_values(drop_overlong_records(records))
        )
        # An `Observation` would avoid the second scan, but in Spark 4.1 it breaks random forest scoring in the session.
        load_result, rejected_count = run_concurrently(
            spark,
            partial(write_table, table, valid_records),
            partial(report_rejections, records, store, table),
        )
        return *load_result, rejected_count

    def load_specs() -> tuple[str, str, int, int]:
        if spec_documents is not None:
            documents = get_current_spec_documents(spec_documents)
        else:
            snapshot = lake.newest(SPEC_FEEDS, ".json", by_time)
            documents = snapshot and with_product_name(read_documents(snapshot))
        return *write_table(SPECS_TABLE, documents), 0

    with store.release() as release:
        load_results = run_concurrently(
            spark, *(partial(load_feed, feed) for feed in feeds), load_specs
        )
    return create_small_df(
        spark,
        load_results,
        "table_name string, status string, row_count bigint, rejected bigint",
    )


def get_staging_schema(
    table: str, feeds: Mapping[str, StagedFeed] = STAGED_FEEDS
) -> str:
    """Return the DDL schema of a staging table."""
    return (
        SPECS_SCHEMA
        if table == SPECS_TABLE
        else feeds[table.removeprefix("stg_")].schema
    )


def conform_to_staging_schema(
    spark: SparkSession,
    table: str,
    df: DataFrame | None,
    feeds: Mapping[str, StagedFeed] = STAGED_FEEDS,
) -> DataFrame:
    """Conform `df` to a staging table's schema. If `df` is None, log the skip and return an empty DataFrame."""
    schema = get_staging_schema(table, feeds)
    return conform_to_schema(
        _default_to_empty(df, spark, table, schema), StructType.fromDDL(schema)
    )


def report_rejections(records: DataFrame, store: TableStore, table: str) -> int:
    """Write the `scan_csv` records that cannot be staged to the `_reports` store and return their count."""
    rejected_records = records.select(F.col(OVERLONG_COLUMN).alias("record")).dropna()
    if rejected_count := rejected_records.count():
        TableStore(store.root / "_reports").report(
            f"{table}_rejections", rejected_records
        )
    return rejected_count


def _default_to_empty(
    df: DataFrame | None, spark: SparkSession, table: str, schema: str
) -> DataFrame:
    if df is not None:
        return df
    log.warning("%s: skipped, as there is nothing to load", table)
    return create_small_df(spark, [], schema)


def summarize_staging(store: TableStore) -> DataFrame:
    """Return row, null and character counts per staged column, for reconciliation with the sender's totals."""

    def summarize_table(table: str) -> DataFrame:
        df = store.read(table).drop("doc_id", "raw_content")
        column_stats = [
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.count("*").alias("row_count"),
                F.count_if(F.isnull(column)).alias("null_count"),
                total(F.length(column)).alias("char_count"),
            )
            for column in df.columns
        ]
        return df.agg(F.array(*column_stats).alias("columns")).select(
            F.inline("columns")
        )

    tables = [*(f"stg_{feed}" for feed in STAGED_FEEDS), SPECS_TABLE]
    return reduce(
        DataFrame.unionByName,
        map_concurrently(store.root.spark, summarize_table, tables),
    )


def run_staging(
    spark: SparkSession,
    lake: str,
    staging: str,
    job_title: str = DEFAULT_JOB_TITLE,
    store_id: str = DEFAULT_STORE_ID,
    by_time: bool = False,
    key_header: str = DEFAULT_KEY_HEADER,
) -> DataFrame:
    """Rebuild the eight staging tables from the lake's latest snapshots, selected by file name or timestamp."""
    feeds = build_staged_feeds(job_title, store_id, key_header)
    return refresh_staging(
        SnapshotLake.at(spark, lake),
        TableStore.at(spark, staging),
        feeds,
        by_time=by_time,
    )


def run_file_staging(
    spark: SparkSession,
    source: str,
    lake: str,
    staging: str,
    run_time: datetime | None = None,
    key_header: str = DEFAULT_KEY_HEADER,
) -> DataFrame:
    """Land the source files unchanged, stage the latest, and report landed, loaded and rejected record counts."""
    snapshot_lake = SnapshotLake.at(spark, lake)
    landings = land_feeds(
        SourceTables(spark, source).delivered_feed,
        snapshot_lake,
        format_snapshot_timestamp(run_time),
    )
    raise_on_failed_landings(landings)
    landing_report = build_landing_report(spark, landings).select(
        F.concat(F.lit("stg_"), "feed").alias("table_name"),
        F.col("status").alias("landing"),
        F.col("row_count").alias("landed_records"),
    )
    load_report = refresh_staging(
        snapshot_lake,
        TableStore.at(spark, staging),
        build_staged_feeds(key_header=key_header),
    )
    return landing_report.join(load_report, "table_name")


def staging_refresh(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Land and stage a source's feeds and spec documents, and summarize the staged columns."""
    tables = SourceTables(spark, source)
    root = resolve_output_folder(spark, output)
    lake = SnapshotLake(root / "lake")
    store = TableStore(root / "staging")
    raise_on_failed_landings(
        land_feeds(tables.delivered_feed, lake, format_snapshot_timestamp())
    )
    refresh_staging(lake, store, spec_documents=tables["spec_documents"])
    return summarize_staging(store)


def stage_specs(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Overwrite `stg_specs_raw` with the current spec file's raw documents, keyed by product name."""
    return TableStore.at(spark, output).replace(
        SPECS_TABLE, build_staged_specs(SourceTables(spark, source))
    )


def stage_employees(spark: SparkSession, source: str) -> DataFrame:
    """Transform the employee feed into its staging columns, keeping `badge` if present."""
    mapping = {
        "employee_index": "salesperson_id",
        "employee_name": "employee_name",
        "job_title": "job_title",
        "store_id": "store_id",
        "badge": "badge",
    }
    feed = SourceTables(spark, source).as_delivered("feed_employees")
    return map_columns(feed, mapping, describe_employees)

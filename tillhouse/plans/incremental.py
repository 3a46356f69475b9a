"""Incremental loads that apply only changed data instead of running a full refresh."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.columns import cast_decimals_to_double
from tillhouse.operators.ranking import add_row_numbers
from tillhouse.operators.skew import repartition_small_scan
from tillhouse.operators.versions import filter_latest_version, latest_row
from tillhouse.plans.pricing import accepted_sales, filter_dated_sales
from tillhouse.session import create_small_df
from tillhouse.sources.feeds import SOURCE_SCHEMAS, SourceTables
from tillhouse.sources.files import HadoopPath, materialize, resolve_output_folder
from tillhouse.sources.tables import UpsertTable, TableStore

# Default batch boundaries for a feed's backlog: older history, last year, and recent rows.
BACKLOG_CUTOFFS = (datetime(2024, 1, 1), datetime(2024, 12, 1))

# Keep the most recently landed version of a sale. The other columns are deterministic tie-breakers.
_SALE_PRECEDENCE = (
    "landed_at",
    "quantity",
    "sale_date",
    "store_id",
    "product_id",
    "customer_id",
    "salesperson_id",
)

_DAILY_TOTALS_SCHEMA = (
    "sale_day date, store_id string, sale_rows bigint, revenue decimal(38,4), "
    "loaded_until timestamp_ntz"
)

PRODUCT_KEYS_TABLE = "dim_product_stable"
_PRODUCT_ATTRIBUTES = ("product_name", "category_id", "price")
_PRODUCT_KEYS_SCHEMA = (
    "product_id string, product_key bigint, product_name string, category_id string, price string, "
    "first_seen timestamp_ntz, last_seen timestamp_ntz, is_active boolean"
)

_ONE_MICROSECOND = timedelta(microseconds=1)


def _timestamp_ntz_literal(timestamp: datetime | None) -> Column:
    """Return a `timestamp_ntz` literal; a plain `lit` would interpret the value in the system time zone."""
    return F.lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")


def filter_landed_between(
    df: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Filter to rows with `start <= landed_at < end`; None leaves that side unbounded."""
    if start is not None:
        df = df.where(F.col("landed_at") >= _timestamp_ntz_literal(start))
    if end is not None:
        df = df.where(F.col("landed_at") < _timestamp_ntz_literal(end))
    return df


def get_current_sales_table(location: HadoopPath) -> UpsertTable:
    """Return the table of each sale's latest version. Upserts are idempotent and order-independent."""
    return UpsertTable(
        location,
        SOURCE_SCHEMAS["feed_sales"],
        ["sale_id"],
        lambda df: latest_row(df, ["sale_id"], _SALE_PRECEDENCE),
    )


def sales_upsert(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cutoffs: Sequence[datetime] = BACKLOG_CUTOFFS,
) -> DataFrame:
    """Upsert the sales feed into the current sales table, in batches split at `cutoffs`."""
    sales = SourceTables(spark, source)["feed_sales"]
    table = get_current_sales_table(
        resolve_output_folder(spark, output) / "current_sales"
    )
    for start, end in zip([None, *cutoffs], [*cutoffs, None]):
        table.upsert(repartition_small_scan(filter_landed_between(sales, start, end)))
    return table.read()


def get_daily_store_totals_table(location: HadoopPath) -> UpsertTable:
    """Return the table of totals per sale day and store. Each upsert replaces whole days."""
    return UpsertTable(
        location,
        _DAILY_TOTALS_SCHEMA,
        ["sale_day"],
        lambda df: filter_latest_version(df, "sale_day", "loaded_until"),
    )


def apply_landed_sales(
    totals_table: UpsertTable, tables: SourceTables, cutoff: datetime
) -> None:
    """Update the daily store totals with the sales that landed before `cutoff`.

    Only rows that landed since the previous load's watermark are read, and only the affected sale
    days are written. The batch ID is derived from `cutoff`, so rows are applied exactly once,
    even if the job is interrupted and restarted.
    """
    last_batch_id = totals_table.last_batch()
    watermark = (
        None
        if last_batch_id is None
        else datetime.min + last_batch_id * _ONE_MICROSECOND
    )
    new_sales = filter_landed_between(tables["feed_sales"], watermark, cutoff)
    batch_totals = materialize(
        filter_dated_sales(accepted_sales(new_sales, tables))
        .groupBy("sale_day", "store_id")
        .agg(F.count("*").alias("sale_rows"), F.sum("amount").alias("revenue"))
    )
    affected_totals = totals_table.read().join(
        batch_totals.select("sale_day").distinct(), "sale_day"
    )
    updated_totals = (
        batch_totals.unionByName(affected_totals.drop("loaded_until"))
        .groupBy("sale_day", "store_id")
        .agg(F.sum("sale_rows").alias("sale_rows"), F.sum("revenue").alias("revenue"))
        .withColumn("loaded_until", _timestamp_ntz_literal(cutoff))
    )
    totals_table.upsert(
        updated_totals,
        batch=(cutoff - datetime.min) // _ONE_MICROSECOND,
        is_merged=True,
    )


def late_rows_reload(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cutoff: datetime = BACKLOG_CUTOFFS[-1],
) -> DataFrame:
    """Load daily totals as of `cutoff`, apply late-arriving rows, and flag the rewritten days."""
    tables = SourceTables(spark, source)
    totals_table = get_daily_store_totals_table(
        resolve_output_folder(spark, output) / "daily_store_totals"
    )
    apply_landed_sales(totals_table, tables, cutoff)
    max_landed_at = tables["feed_sales"].agg(F.max("landed_at")).first()[0]
    if max_landed_at is not None:
        apply_landed_sales(totals_table, tables, max_landed_at + _ONE_MICROSECOND)
    is_rewritten = F.col("loaded_until") > _timestamp_ntz_literal(cutoff)
    return cast_decimals_to_double(
        totals_table.read().withColumn("rewritten", is_rewritten).drop("loaded_until")
    )


def merge_product_snapshots(store: TableStore, snapshots: DataFrame) -> DataFrame:
    """Upsert product snapshots into the stable-key product dimension and return it.

    New products get the next surrogate keys, ordered by first snapshot and ID, so merging several
    snapshots at once is equivalent to merging them sequentially. Products are never deleted.
    """
    if store.has(PRODUCT_KEYS_TABLE):
        existing_df = store.read(PRODUCT_KEYS_TABLE)
    else:
        existing_df = create_small_df(store.root.spark, [], _PRODUCT_KEYS_SCHEMA)
    snapshot_ts = F.col("snapshot_ts")
    incoming_df = snapshots.select(
        "product_id",
        *_PRODUCT_ATTRIBUTES,
        snapshot_ts.alias("first_seen"),
        snapshot_ts.alias("last_seen")
    )
    merged_df = materialize(
        latest_row(
            existing_df.unionByName(incoming_df, allowMissingColumns=True),
            ["product_id"],
            ["last_seen", *_PRODUCT_ATTRIBUTES],
            F.min("first_seen").alias("first_seen"),
            F.max("product_key").alias("product_key"),
        )
    )
    max_key, latest_ts = merged_df.agg(F.max("product_key"), F.max("last_seen")).first()
    is_new = F.isnull("product_key")
    new_products = add_row_numbers(
        merged_df.where(is_new).drop("product_key"),
        "product_key",
        order_by=["first_seen", "product_id"],
        start=(max_key or 0) + 1,
    )
    dimension = merged_df.where(~is_new).unionByName(new_products)
    flagged_df = dimension.withColumn(
        "is_active", F.col("last_seen") == _timestamp_ntz_literal(latest_ts)
    )
    return store.replace(PRODUCT_KEYS_TABLE, flagged_df.select(*existing_df.columns))


def stable_product_keys(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build the stable-key product dimension from historical snapshots, then merge the latest snapshot."""
    snapshots = SourceTables(spark, source)["product_snapshots"]
    latest_ts = _timestamp_ntz_literal(snapshots.agg(F.max("snapshot_ts")).first()[0])
    store = TableStore.at(spark, output)
    merge_product_snapshots(store, snapshots.where(F.col("snapshot_ts") < latest_ts))
    return merge_product_snapshots(
        store, snapshots.where(F.col("snapshot_ts") == latest_ts)
    )

"""Streaming jobs that load and deduplicate sales and maintain running totals."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import date_key, parse_date
from tillhouse.ml.churn_table import with_churn_label
from tillhouse.operators.columns import cast_decimals_to_double
from tillhouse.plans.pricing import (
    accepted_sales,
    line_amount,
    filter_dated_sales,
    with_numeric_quantity,
    with_rejection_reason,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.feeds import SOURCE_SCHEMAS, SourceTables
from tillhouse.sources.files import HadoopPath, resolve_output_folder
from tillhouse.sources.tables import AppendTable, UpsertTable
from tillhouse.streaming.arrivals import (
    BACKFILL_BATCHES,
    read_backfill_stream,
    on_disk_state,
    start,
    start_foreach_batch,
)

_DELIVERY_SCHEMA = SOURCE_SCHEMAS["feed_sales"].removesuffix(
    ", landed_at timestamp_ntz"
)


def get_loaded_sales_table(root: HadoopPath) -> AppendTable:
    """Return the table of accepted, priced sales written by `start_sales_load`."""
    schema = (
        "sale_id string, date_key int, product_id string, store_id string, "
        "quantity decimal(12,2), unit_price decimal(12,2), total_amount decimal(25,4)"
    )
    return AppendTable(root / "loaded_sales", schema)


def get_quarantined_sales_table(root: HadoopPath) -> AppendTable:
    """Return the table of rows rejected by `start_sales_load`, with all source columns and the reason."""
    return AppendTable(
        root / "quarantined_sales", f"{SOURCE_SCHEMAS['feed_sales']}, reason string"
    )


def start_sales_load(
    sales: DataFrame,
    tables: SourceTables,
    root: HadoopPath,
    interval: str | None = None,
) -> StreamingQuery:
    """Validate incoming sales and append each to the `loaded_sales` or `quarantined_sales` table."""
    fact_table = get_loaded_sales_table(root)
    quarantine_table = get_quarantined_sales_table(root)
    fact_columns = (
        "sale_id",
        date_key(parse_date(F.col("sale_date"))).alias("date_key"),
        "product_id",
        "store_id",
        "quantity",
        "unit_price",
        line_amount().alias("total_amount"),
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        validated = with_rejection_reason(
            batch, tables["feed_products"], tables["feed_stores"]
        )
        accepted = with_numeric_quantity(validated.where(F.isnull("reason"))).select(
            *fact_columns
        )
        rejected = validated.where(F.isnotnull("reason")).drop("unit_price")
        run_concurrently(
            root.spark,
            partial(fact_table.append, accepted, batch_id),
            partial(quarantine_table.append, rejected, batch_id),
        )

    return start_foreach_batch(sales, process_batch, root, interval)


def stream_sales_load(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Stream the sales feed into fact and quarantine tables, and return the fact table."""
    tables = SourceTables(spark, source)
    root = resolve_output_folder(spark, output)
    start_sales_load(
        read_backfill_stream(tables, "feed_sales", root, batches), tables, root
    ).awaitTermination()
    return cast_decimals_to_double(get_loaded_sales_table(root).read())


def get_deduplicated_sales_table(root: HadoopPath) -> AppendTable:
    """Return the table of deduplicated sales written by `start_sales_dedupe`."""
    return AppendTable(root / "distinct_deliveries", _DELIVERY_SCHEMA)


def start_sales_dedupe(
    sales: DataFrame, root: HadoopPath, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate sales on all columns except `landed_at` and append them to the `distinct_deliveries` table.

    A streaming `dropDuplicates` would shuffle all duplicates of a row to one task, whereas an aggregation
    combines them map-side first. A row is new if it was first and last seen in the same micro-batch.
    """
    deduplicated_table = get_deduplicated_sales_table(root)
    dedupe_columns = sales.drop("landed_at").columns
    first_occurrences = (
        sales.withColumn("batch_time", F.current_timestamp())
        .groupBy(*dedupe_columns)
        .agg(
            F.min("batch_time").alias("first_seen"),
            F.max("batch_time").alias("last_seen"),
        )
        .where(F.col("first_seen") == F.col("last_seen"))
        .select(*dedupe_columns)
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if not deduplicated_table.append(batch, batch_id):
            # State is only committed when the batch is evaluated, so force evaluation of a replayed batch too.
            batch.write.format("noop").mode("append").save()

    with on_disk_state(root.spark):
        return start(
            first_occurrences.writeStream.outputMode("update").foreachBatch(
                process_batch
            ),
            root,
            interval,
        )


def stream_sales_dedupe(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Stream the sales feed, dropping duplicate and redelivered rows but keeping corrections."""
    tables = SourceTables(spark, source)
    root = resolve_output_folder(spark, output)
    start_sales_dedupe(
        read_backfill_stream(tables, "feed_sales", root, batches), root
    ).awaitTermination()
    return get_deduplicated_sales_table(root).read()


def get_daily_revenue_table(root: HadoopPath) -> UpsertTable:
    """Return the table of totals per sale day and country written by `start_daily_revenue`."""
    sums = [F.sum(name).alias(name) for name in ("sale_rows", "late_rows", "revenue")]
    return UpsertTable(
        root / "daily_revenue",
        "sale_day date, country string, sale_rows bigint, late_rows bigint, revenue decimal(38,4)",
        ["sale_day", "country"],
        lambda df: df.groupBy("sale_day", "country").agg(*sums),
    )


def start_daily_revenue(
    sales: DataFrame,
    tables: SourceTables,
    root: HadoopPath,
    interval: str | None = None,
) -> StreamingQuery:
    """Aggregate sales by sale day into the `daily_revenue` table. A sale is late if it lands after the next day."""
    revenue_table = get_daily_revenue_table(root)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        increments = filter_dated_sales(accepted_sales(batch, tables)).select(
            "sale_day",
            "country",
            F.lit(1).alias("sale_rows"),
            (F.datediff("landed_at", "sale_day") > 1).cast("int").alias("late_rows"),
            F.col("amount").alias("revenue"),
        )
        revenue_table.upsert(increments, batch_id)

    return start_foreach_batch(sales, process_batch, root, interval)


def stream_daily_revenue(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Stream the sales feed and return revenue per sale day and country."""
    tables = SourceTables(spark, source)
    root = resolve_output_folder(spark, output)
    sales = read_backfill_stream(tables, "feed_sales", root, batches)
    start_daily_revenue(sales, tables, root).awaitTermination()
    return cast_decimals_to_double(get_daily_revenue_table(root).read())


def _aggregate_by_customer(totals: DataFrame) -> DataFrame:
    return totals.groupBy("customer_id").agg(
        F.max("last_purchase_date").alias("last_purchase_date"),
        F.sum("frequency").alias("frequency"),
        F.sum("monetary").alias("monetary"),
    )


def get_customer_totals_table(root: HadoopPath) -> UpsertTable:
    """Return the table of each customer's last purchase, frequency and spend, written by `start_customer_totals`."""
    return UpsertTable(
        root / "customer_totals",
        "customer_id bigint, last_purchase_date date, frequency bigint, monetary decimal(38,4)",
        ["customer_id"],
        _aggregate_by_customer,
    )


def start_customer_totals(
    sales: DataFrame,
    tables: SourceTables,
    root: HadoopPath,
    interval: str | None = None,
) -> StreamingQuery:
    """Aggregate incoming purchases from known customers into the `customer_totals` table."""
    totals_table = get_customer_totals_table(root)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        purchases = filter_dated_sales(accepted_sales(batch, tables)).select(
            "customer_id",
            F.col("sale_day").alias("last_purchase_date"),
            F.lit(1).alias("frequency"),
            F.col("amount").alias("monetary"),
        )
        customer_ids = tables["feed_customers"].select("customer_id")
        totals_table.upsert(
            _aggregate_by_customer(purchases).join(customer_ids, "customer_id"),
            batch_id,
            is_merged=True,
        )

    return start_foreach_batch(sales, process_batch, root, interval)


def stream_customer_rfm(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Stream the sales feed into per-customer totals and return them with a churn label.

    The label is computed at read time because it can change whenever another customer buys on a later day.
    """
    tables = SourceTables(spark, source)
    root = resolve_output_folder(spark, output)
    sales = read_backfill_stream(tables, "feed_sales", root, batches)
    start_customer_totals(sales, tables, root).awaitTermination()
    return cast_decimals_to_double(
        with_churn_label(get_customer_totals_table(root).read())
    )

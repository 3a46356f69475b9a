"""Monthly partitioning of the sales fact table, enabling partition pruning when reading a period.

The partition column `month_key` is yyyyMM, or 0 for undated sales. Surrogate keys are contiguous
across all partitions. The `SALES_MONTHS` table records each load's row count and maximum key per month.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import total
from tillhouse.sources.tables import Release, TableStore

log = logging.getLogger(__name__)

SALES_MONTHS = "sales_months"


def month_key() -> Column:
    """Derive the yyyyMM month key from the `date_key` column."""
    return (
        F.call_function("div", F.col("date_key"), F.lit(100))
        .cast("int")
        .alias("month_key")
    )


def write_by_month(
    release: Release, sales: DataFrame, first_key: int = 1, table_suffix: str = ""
) -> DataFrame:
    """Write sales facts and monthly totals to tables ending in `table_suffix`; return the sales with their keys.

    Rebalancing coalesces small months into one task and splits large ones, so each task writes to few partitions.
    """
    rebalanced_sales = sales.select("*", month_key()).hint("rebalance", "month_key")
    written_sales = release.write_numbered(
        "fact_sales" + table_suffix,
        rebalanced_sales,
        "sales_key",
        first_key,
        partition_by="month_key",
    )
    monthly_totals = written_sales.groupBy("month_key").agg(
        F.count("*").alias("row_count"), F.max("sales_key").alias("last_key")
    )
    release.write(SALES_MONTHS + table_suffix, monthly_totals)
    return written_sales


def read_sales_for_period(store: TableStore, date_filter: Column) -> DataFrame:
    """Read sales joined to the `dim_date` rows matching `date_filter`, including all date columns.

    Partitions for other months are pruned. An unpartitioned fact table returns the same rows via a full scan.
    """
    sales = store.read("fact_sales")
    dates = store.read("dim_date").where(date_filter)
    if "month_key" in sales.columns:
        sales = sales.where(
            F.col("month_key").isin(
                [key for (key,) in dates.select(month_key()).distinct().collect()]
            )
        )
    else:
        log.warning(
            "The sales in %s are not stored by month, so all of them are scanned",
            store.root.path,
        )
    # Dates span at most two centuries, which bounds the size of both the collect and the broadcast.
    return sales.join(F.broadcast(dates), "date_key")


def get_stored_sales_totals(store: TableStore) -> tuple[int, int | None]:
    """Return the row count and maximum key of the stored sales, using recorded load totals if available."""
    if store.has(SALES_MONTHS):
        return tuple(
            store.read(SALES_MONTHS).agg(total("row_count"), F.max("last_key")).first()
        )
    return tuple(store.read("fact_sales").agg(F.count("*"), F.max("sales_key")).first())

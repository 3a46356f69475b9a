"""Validate incoming warranty claims against the sales history without a full scan.

Each delivery's sales are stored in files bucketed by sale ID (`sources.buckets`). A nightly check reads only
the files that may contain the referenced sales, so its cost scales with the size of the claim batch.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.errors import MissingInputError
from tillhouse.functions.dates import parse_date
from tillhouse.functions.numbers import parse_number
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.versions import latest_row
from tillhouse.plans.pricing import WARRANTY_MONTHS
from tillhouse.session import create_small_df
from tillhouse.sources.feeds import SourceTables
from tillhouse.sources.files import (
    HadoopPath,
    ScratchSpace,
    materialize,
    resolve_output_folder,
)
from tillhouse.sources.tables import BucketedTable

log = logging.getLogger(__name__)

# The latest delivery takes precedence. The other columns are deterministic tie-breakers.
_SALE_PRECEDENCE = ("landed_at", "quantity", "sale_date", "store_id", "product_id")
_CLAIM_PRECEDENCE = ("landed_at", "repair_status", "sale_id", "claim_date")
_HISTORY_SCHEMA = "sale_id string, landed_at timestamp_ntz, quantity string, sale_date string, store_id string, product_id string"


class SalesHistory:
    """History of all delivered sales, stored under `root`. Deliveries may arrive out of order or be replayed."""

    def __init__(self, root: HadoopPath):
        self.table = BucketedTable(root / "sales_history", _HISTORY_SCHEMA, "sale_id")

    def add(self, sales: DataFrame, delivery_no: int | None = None) -> bool:
        """Append a delivery's latest row for each sale. Return False if `delivery_no` was already stored."""
        with ScratchSpace() as scratch:
            return self.table.append(
                scratch.store(_deduplicate_sales(sales)), delivery_no
            )

    def named_by(self, claims: DataFrame) -> DataFrame:
        """Return the latest version of each sale referenced by the materialized `claims`."""
        return _deduplicate_sales(self.table.matching(claims))

    def check(
        self, claims: DataFrame, warranty_months: int = WARRANTY_MONTHS
    ) -> DataFrame:
        """Return the latest version of each claim, with the latest version of its sale and a `verdict`.

        The first applicable verdict is used: 'unknown_sale', 'returned' (negative quantity),
        'undated' (missing sale or claim date), 'before_sale', 'expired' (after `covered_until`), 'covered'.
        """
        latest_claims = materialize(
            latest_row(claims, ["claim_id"], _CLAIM_PRECEDENCE).drop("landed_at")
        )
        sales = materialize(self.named_by(latest_claims))
        sale_day = F.col("sale_day")
        claim_day = F.col("claim_day")
        covered_until = F.add_months(sale_day, warranty_months)
        verdict = (
            F.when(F.isnull("is_sold"), "unknown_sale")
            .when(parse_number(F.col("quantity")) < 0, "returned")
            .when(sale_day.isNull() | claim_day.isNull(), "undated")
            .when(claim_day < sale_day, "before_sale")
            .when(claim_day > covered_until, "expired")
            .otherwise("covered")
        )
        parsed_dates = {
            "sale_day": parse_date(F.col("sale_date")),
            "claim_day": parse_date(F.col("claim_date")),
        }
        joined = lookup_join(
            latest_claims, sales.withColumn("is_sold", F.lit(True)), "sale_id", "left"
        )
        return joined.withColumns(parsed_dates).select(
            "claim_id",
            "sale_id",
            "repair_status",
            "product_id",
            "store_id",
            sale_day,
            claim_day,
            covered_until.alias("covered_until"),
            verdict.alias("verdict"),
        )


def run_sales_archiving(
    spark: SparkSession, delivery: str, history: str, delivery_no: int
) -> DataFrame:
    """Append a source folder's sales feed to the history used for claim checks."""
    is_new = SalesHistory(HadoopPath(spark, history)).add(
        SourceTables(spark, delivery)["feed_sales"], delivery_no
    )
    log.info(
        "Delivery %d %s", delivery_no, "is stored" if is_new else "was stored already"
    )
    return create_small_df(
        spark, [(delivery_no, is_new)], "delivery_no int, is_new boolean"
    )


def run_claim_check(
    spark: SparkSession,
    delivery: str,
    history: str,
    warranty_months: int = WARRANTY_MONTHS,
) -> DataFrame:
    """Check a source folder's claims against an existing sales history, reading only the relevant files."""
    sales_history = SalesHistory(HadoopPath(spark, history))
    if sales_history.table.last_batch() is None:
        raise MissingInputError(f"There is no sales history in {history}")
    return sales_history.check(
        SourceTables(spark, delivery)["feed_warranty"], warranty_months
    )


def claim_coverage_check(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    warranty_months: int = WARRANTY_MONTHS,
) -> DataFrame:
    """Append a source's sales to the history, then check each of its claims for warranty coverage."""
    tables = SourceTables(spark, source)
    history = SalesHistory(resolve_output_folder(spark, output))
    history.add(tables["feed_sales"])
    return history.check(tables["feed_warranty"], warranty_months)


def _deduplicate_sales(sales: DataFrame) -> DataFrame:
    return latest_row(sales, ["sale_id"], _SALE_PRECEDENCE)

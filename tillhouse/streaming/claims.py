"""Streaming jobs that track the status of warranty claims and join claims to their sales."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.joins import lookup_join, pair_join
from tillhouse.operators.versions import latest_row
from tillhouse.session import run_concurrently
from tillhouse.sources.feeds import SourceTables
from tillhouse.sources.files import HadoopPath, ScratchSpace, resolve_output_folder
from tillhouse.sources.tables import AppendTable, BucketedTable, UpsertTable
from tillhouse.streaming.arrivals import (
    BACKFILL_BATCHES,
    read_backfill_stream,
    start_foreach_batch,
)

_CLAIM_COLUMNS = ("claim_id", "sale_id", "repair_status")
_CLAIM_SCHEMA = "claim_id string, sale_id string, repair_status string"


def claim_status(root: HadoopPath) -> UpsertTable:
    """Return the table of each claim's latest record and delivery stats, written by `start_claim_status_upsert`."""
    return UpsertTable(
        root / "claim_status",
        "claim_id string, sale_id string, claim_date string, repair_status string, "
        "deliveries bigint, first_landed timestamp_ntz, last_landed timestamp_ntz",
        ["claim_id"],
        lambda df: latest_row(
            df,
            ["claim_id"],
            ["last_landed", "repair_status", "sale_id", "claim_date"],
            F.sum("deliveries").alias("deliveries"),
            F.min("first_landed").alias("first_landed"),
        ),
    )


def start_claim_status_upsert(
    claims: DataFrame, root: HadoopPath, interval: str | None = None
) -> StreamingQuery:
    """Upsert incoming claims into `claim_status`. An older record never overwrites a newer one."""
    updates = claims.withColumnRenamed("landed_at", "last_landed").withColumns(
        {"first_landed": F.col("last_landed"), "deliveries": F.lit(1)}
    )
    return start_foreach_batch(updates, claim_status(root).upsert, root, interval)


def stream_claim_status(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Stream the warranty feed into `claim_status` and return each claim's current repair status."""
    tables = SourceTables(spark, source)
    root = resolve_output_folder(spark, output)
    start_claim_status_upsert(
        read_backfill_stream(tables, "feed_warranty", root, batches), root
    ).awaitTermination()
    return claim_status(root).read()


class ClaimMatcher:
    """Joins claims to sales, regardless of arrival order or the delay between them.

    Both sides are persisted in tables. A stream-stream join would keep them in its state store,
    where all rows for a skewed `sale_id` land in one partition that cannot be split. The tables are
    bucketed by `sale_id`, so a micro-batch reads only the files that may contain its join keys.
    """

    def __init__(self, root: HadoopPath):
        self._root = root
        self._claims = BucketedTable(
            root / "seen_claims",
            f"{_CLAIM_SCHEMA}, claimed_at timestamp_ntz",
            "sale_id",
        )
        self._sales = BucketedTable(
            root / "seen_sales",
            "sale_id string, product_id string, sold_at timestamp_ntz",
            "sale_id",
        )
        self.matches = AppendTable(
            root / "matches", f"{_CLAIM_SCHEMA}, product_id string, claim_first boolean"
        )

    def start(
        self, claims: DataFrame, sales: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start a query that joins the two streams and appends the results to `matches`."""
        landed_at = F.col("landed_at")
        events = claims.select(
            *_CLAIM_COLUMNS, landed_at.alias("claimed_at")
        ).unionByName(
            sales.select("sale_id", "product_id", landed_at.alias("sold_at")),
            allowMissingColumns=True,
        )
        return start_foreach_batch(events, self._apply, self._root, interval)

    def waiting(self) -> DataFrame:
        """Return the claims that have no matching sale yet."""
        matched_sale_ids = self.matches.read().select("sale_id").distinct()
        return lookup_join(
            self._claims.read(), matched_sale_ids, "sale_id", "anti"
        ).select(*_CLAIM_COLUMNS)

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        spark = self._root.spark
        is_claim = F.isnotnull("claim_id")
        claims = batch.where(is_claim).select(*_CLAIM_COLUMNS, "claimed_at")
        sales = batch.where(~is_claim).select("sale_id", "product_id", "sold_at")
        with ScratchSpace() as scratch:
            candidate_sales, prior_claims = run_concurrently(
                spark,
                lambda: scratch.store(self._sales.matching(claims).union(sales)),
                lambda: scratch.store(self._claims.matching(sales)),
            )
            # Each pair is emitted exactly once, by the batch containing the later of its two rows.
            pairs = pair_join(claims, candidate_sales, "sale_id").unionByName(
                pair_join(sales, prior_claims, "sale_id")
            )
            claim_first = (F.col("claimed_at") < F.col("sold_at")).alias("claim_first")
            self.matches.append(
                pairs.select(*_CLAIM_COLUMNS, "product_id", claim_first), batch_id
            )
        # Persist the inputs last, so a replayed batch with uncommitted matches never sees its own rows as prior state.
        run_concurrently(
            spark,
            partial(self._claims.append, claims, batch_id),
            partial(self._sales.append, sales, batch_id),
        )


def stream_claims_match(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Join the claims and sales streams, and return both matched and unmatched claims."""
    tables = SourceTables(spark, source)
    root = resolve_output_folder(spark, output)
    claims, sales = (
        read_backfill_stream(tables, table, root, batches)
        for table in ("feed_warranty", "feed_sales")
    )
    matcher = ClaimMatcher(root)
    matcher.start(claims, sales).awaitTermination()
    matched = matcher.matches.read().withColumn("is_matched", F.lit(True))
    unmatched = matcher.waiting().withColumn("is_matched", F.lit(False))
    return matched.unionByName(unmatched, allowMissingColumns=True).select(
        *_CLAIM_COLUMNS, "is_matched", "product_id", "claim_first"
    )

"""Ingestion: land the feeds, then fetch specs for the latest product snapshot in the lake."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.enrichment.fetching import refresh_keyed_specs
from tillhouse.enrichment.service import Service, stored_service
from tillhouse.errors import MissingInputError
from tillhouse.plans.landing import LandingResult, land_feeds, build_landing_report
from tillhouse.plans.staging import DEFAULT_KEY_HEADER, build_staged_feeds
from tillhouse.sources.csvfiles import (
    nullify_missing_values,
    scan_csv,
    drop_overlong_records,
)
from tillhouse.sources.feeds import SourceTables
from tillhouse.sources.lake import SnapshotLake, format_snapshot_timestamp

log = logging.getLogger(__name__)

# Trial runs use a fixed timestamp so that their reports are comparable.
TRIAL_RUN_TIME = datetime(2025, 1, 2, 4)


def fetch_keyed_specs(
    lake: SnapshotLake,
    run_timestamp: str,
    service: Service,
    key_header: str = DEFAULT_KEY_HEADER,
) -> LandingResult:
    """Fetch and land spec documents for the latest product snapshot, using column `key_header` as the lookup key."""
    product_snapshot = lake.newest(["products"], ".csv")
    if product_snapshot is None:
        raise MissingInputError(
            f"There is no product list in {lake.root.path} to fetch specs for"
        )
    feed = build_staged_feeds(key_header=key_header)["products"]
    products = feed.rename(
        nullify_missing_values(drop_overlong_records(scan_csv(product_snapshot)))
    )
    refresh_keyed_specs(products, service, lake, run_timestamp)
    spec_snapshot = lake.newest([f"keyed_specs_{run_timestamp}"], ".json")
    return LandingResult(
        "keyed_specs",
        run_timestamp,
        "landed" if spec_snapshot else "skipped",
        spec_snapshot,
    )


def ingest(
    tables: SourceTables,
    lake: SnapshotLake,
    run_timestamp: str,
    service: Service | None = None,
    key_header: str = DEFAULT_KEY_HEADER,
) -> list[LandingResult]:
    """Land the seven feeds and then `keyed_specs`, using the source's stored responses if no service is given."""
    results = land_feeds(tables.delivered_feed, lake, run_timestamp)
    if service is None and not tables.location("spec_responses").exists():
        log.warning(
            "There is neither a spec service nor a table of its replies; specs are skipped"
        )
        return [*results, LandingResult("keyed_specs", run_timestamp, "skipped")]
    return [
        *results,
        fetch_keyed_specs(
            lake,
            run_timestamp,
            service or stored_service(tables["spec_responses"]),
            key_header,
        ),
    ]


def run_ingestion(
    spark: SparkSession,
    source: str,
    lake: str | None = None,
    run_time: datetime | None = None,
    service: Service | None = None,
    key_header: str = DEFAULT_KEY_HEADER,
) -> DataFrame:
    """Land all feeds, fetch and land the product specs, and report on the eight snapshots."""
    tables = SourceTables(spark, source)
    results = ingest(
        tables,
        SnapshotLake.at(spark, lake),
        format_snapshot_timestamp(run_time),
        service,
        key_header,
    )
    return build_landing_report(spark, results)


def trial_ingestion(spark: SparkSession, source: str) -> DataFrame:
    """Ingest a source into a new, empty lake to preview what a real run would land."""
    return run_ingestion(spark, source, run_time=TRIAL_RUN_TIME)

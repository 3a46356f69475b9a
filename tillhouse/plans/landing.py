"""Landing: write a full CSV snapshot of every source feed to the lake under the run timestamp."""

import logging
from collections.abc import Callable, Iterable
from datetime import datetime
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tillhouse.errors import MissingInputError
from tillhouse.operators.skew import repartition_small_scan
from tillhouse.session import map_concurrently, create_small_df
from tillhouse.sources.csvfiles import scan_csv
from tillhouse.sources.feeds import FEED_NAMES, SourceTables
from tillhouse.sources.files import HadoopPath
from tillhouse.sources.lake import (
    SnapshotLake,
    read_documents,
    format_snapshot_timestamp,
)

log = logging.getLogger(__name__)


class LandingResult(NamedTuple):
    """The result of landing one feed in one run, with status 'landed', 'skipped' or 'failed'."""

    feed: str
    stamp: str
    status: str
    snapshot: HadoopPath | None = None


def land_feeds(
    read_feed: Callable[[str], DataFrame | HadoopPath | None],
    lake: SnapshotLake,
    run_timestamp: str,
) -> list[LandingResult]:
    """Land each feed available from `read_feed`. A missing or failed feed does not block the others.

    Source CSV files land with all records unchanged; validation happens in staging.
    Earlier snapshots are retained, and a rerun writes only its missing snapshots.
    """

    def land_feed(feed: str) -> LandingResult:
        try:
            feed_data = read_feed(feed)
            if feed_data is None:
                log.warning("Feed %s is not in the source; skipped", feed)
                return LandingResult(feed, run_timestamp, "skipped")
            snapshot_data = (
                repartition_small_scan(feed_data)
                if isinstance(feed_data, DataFrame)
                else feed_data
            )
            return LandingResult(
                feed,
                run_timestamp,
                "landed",
                lake.land_csv(feed, run_timestamp, snapshot_data),
            )
        except (PySparkException, Py4JJavaError, OSError):
            log.exception("Feed %s could not be landed", feed)
            return LandingResult(feed, run_timestamp, "failed")

    return map_concurrently(lake.root.spark, land_feed, FEED_NAMES)


def raise_on_failed_landings(results: Iterable[LandingResult]) -> None:
    """Raise if any feed failed to land, so that the job does not continue with a stale snapshot."""
    failed_feeds = [result.feed for result in results if result.status == "failed"]
    if failed_feeds:
        raise MissingInputError(f"These feeds could not be landed: {failed_feeds}")


def build_landing_report(
    spark: SparkSession, results: Iterable[LandingResult]
) -> DataFrame:
    """Return one row per landing result, with the number of records read back from its snapshot."""

    def build_report_row(result: LandingResult) -> tuple:
        feed, run_timestamp, status, snapshot = result
        if snapshot is None:
            return feed, run_timestamp, status, 0
        read_snapshot = read_documents if snapshot.name.endswith(".json") else scan_csv
        return feed, run_timestamp, status, read_snapshot(snapshot).count()

    rows = map_concurrently(spark, build_report_row, results)
    return create_small_df(
        spark, rows, "feed string, stamp string, status string, row_count bigint"
    )


def run_landing(
    spark: SparkSession, source: str, lake: str, run_time: datetime | None = None
) -> DataFrame:
    """Land the seven feeds of a source folder in the lake and report on each."""
    read_feed = SourceTables(spark, source).delivered_feed
    results = land_feeds(
        read_feed, SnapshotLake.at(spark, lake), format_snapshot_timestamp(run_time)
    )
    return build_landing_report(spark, results)

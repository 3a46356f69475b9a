"""The nightly full refresh pipeline: ingestion, staging, warehouse and the warranty training table.

Each stage reads only the previous stage's output, stored under one root folder in `lake`, `staging`,
`warehouse` and `training`. A completed stage writes a success marker under the run timestamp.
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.enrichment.service import Service
from tillhouse.functions.numbers import total
from tillhouse.ml.warranty_table import TRAINING_TABLE, run_warranty_features
from tillhouse.plans.ingestion import TRIAL_RUN_TIME, ingest
from tillhouse.plans.landing import raise_on_failed_landings
from tillhouse.plans.staging import DEFAULT_KEY_HEADER, run_staging
from tillhouse.plans.warehouse import run_warehouse
from tillhouse.session import create_small_df
from tillhouse.sources.feeds import SourceTables
from tillhouse.sources.files import HadoopPath, resolve_output_folder
from tillhouse.sources.lake import SnapshotLake, format_snapshot_timestamp
from tillhouse.sources.tables import TableStore

log = logging.getLogger(__name__)


def run_full_refresh(
    spark: SparkSession,
    source: str,
    root: str,
    run_time: datetime,
    stop_after: str | None = None,
    strict_dates: bool = False,
    party_seed: int | None = None,
    service: Service | None = None,
    key_header: str = DEFAULT_KEY_HEADER,
    by_month: bool = False,
    plain_csv: bool = False,
) -> DataFrame:
    """Run all stages in order. To resume an interrupted run, call this again with the same `run_time`.

    A failed stage aborts the run. The result lists which stages ran in this call and which had
    already completed. CSV table snapshots and the export are gzipped unless `plain_csv` is set,
    because uncompressed they are larger than all other output of the run.
    """
    run_timestamp = format_snapshot_timestamp(run_time)
    root_path = HadoopPath(spark, root)
    lake_path, staging_path, warehouse_path, training_path = (
        (root_path / name).path for name in ("lake", "staging", "warehouse", "training")
    )
    tables = SourceTables(spark, source)
    lake = SnapshotLake(root_path / "lake", gzip=not plain_csv)
    stages = {
        "ingestion": lambda: raise_on_failed_landings(
            ingest(tables, lake, run_timestamp, service, key_header)
        ),
        "staging": lambda: run_staging(
            spark, lake_path, staging_path, key_header=key_header
        ),
        "warehouse": lambda: run_warehouse(
            spark, staging_path, warehouse_path, strict_dates, party_seed, by_month
        ),
        "features": lambda: run_warranty_features(
            spark, warehouse_path, training_path, gzip=not plain_csv
        ),
    }
    if stop_after not in (None, *stages):
        raise ValueError(
            f"There is no stage {stop_after}; the stages are {list(stages)}"
        )
    stage_statuses = []
    for stage, run_stage in stages.items():
        marker = root_path / "_progress" / run_timestamp / stage
        status = "finished earlier" if marker.exists() else "ran"
        if status == "ran":
            run_stage()
            marker.touch()
        log.info("Run %s: %s %s", run_timestamp, stage, status)
        stage_statuses.append((stage, status))
        if stage == stop_after:
            break
    return create_small_df(spark, stage_statuses, "stage string, status string")


def trial_full_refresh(spark: SparkSession, source: str) -> DataFrame:
    """Run a trial refresh in empty storage, stopping and resuming after staging, and aggregate its training table."""
    root = resolve_output_folder(spark, None)
    run_full_refresh(spark, source, root.path, TRIAL_RUN_TIME, stop_after="staging")
    run_full_refresh(spark, source, root.path, TRIAL_RUN_TIME)
    return (
        TableStore(root / "training")
        .read(TRAINING_TABLE)
        .groupBy("category_name", "spec_chipset")
        .agg(
            total("copies").alias("row_count"),
            total("copies", where=F.col("is_claim") == 1).alias("claim_rows"),
            total(F.col("quantity") * F.col("copies")).cast("double").alias("units"),
        )
    )

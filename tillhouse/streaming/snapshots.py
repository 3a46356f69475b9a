"""Streaming job that restages a reseller's warranty claims when a newer full snapshot lands in its folder."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.versions import filter_latest_version, latest_row
from tillhouse.session import run_concurrently
from tillhouse.sources import drops
from tillhouse.sources.feeds import SourceTables
from tillhouse.sources.files import HadoopPath, resolve_output_folder
from tillhouse.sources.tables import AppendTable, UpsertTable
from tillhouse.streaming.arrivals import (
    BACKFILL_BATCHES,
    read_backfill_stream,
    start_foreach_batch,
)

_CLAIM_COLUMNS = ("claim_id", "sale_id", "repair_status", "claim_date")
_FILE_SCHEMA = "folder string, file_name string"


class ResellerClaims:
    """Stages the claims from each folder's latest warranty file by name, regardless of arrival order."""

    def __init__(self, root: HadoopPath):
        self._root = root
        self._newest_files = UpsertTable(
            root / "newest_files",
            _FILE_SCHEMA,
            ["folder"],
            lambda df: latest_row(df, ["folder"], ["file_name"]),
        )
        # Each file also has a sentinel row with a null `record_no`, so an empty file still replaces the previous one.
        self._records = UpsertTable(
            root / "stg_reseller_warranty",
            f"{_FILE_SCHEMA}, record_no int, "
            + ", ".join(f"{name} string" for name in _CLAIM_COLUMNS),
            ["folder"],
            lambda df: filter_latest_version(df, "folder", "file_name"),
        )
        self.rejections = AppendTable(
            root / "rejections",
            f"{_FILE_SCHEMA}, record_no int, problem string, detail string",
        )

    def start(self, files: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start a query that replaces a folder's rows when it receives a warranty file whose name sorts later."""
        warranty_files = files.where(drops.is_feed_file("warranty", ".csv"))
        return start_foreach_batch(warranty_files, self._apply, self._root, interval)

    def read(self) -> DataFrame:
        """Return the staged claims with their source folder and file name."""
        return self._records.read().where(F.isnotnull("record_no")).drop("record_no")

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        staged_files = self._newest_files.read().withColumnRenamed(
            "file_name", "staged_name"
        )
        newer_files = (
            latest_row(batch, ["folder"], ["file_name"])
            .join(staged_files, "folder", "left")
            .where(
                F.isnull("staged_name") | (F.col("file_name") > F.col("staged_name"))
            )
        )
        column_mapping = {name: name for name in _CLAIM_COLUMNS}
        parsed = drops.parse_csv_files(
            drops.attach_file_text(newer_files, batch),
            column_mapping,
            required="claim_id",
        )
        to_stage = parsed.where(F.isnull("problem") | F.isnull("record_no")).drop(
            "problem", "detail"
        )
        run_concurrently(
            self._root.spark,
            partial(self._records.upsert, to_stage, batch_id, is_merged=True),
            partial(self.rejections.append, drops.rejections(parsed), batch_id),
        )
        # Advance the high-water mark last, so a batch replayed after a failure still treats its files as newer.
        self._newest_files.upsert(batch.select(*drops.FILE_KEY), batch_id)


def stream_snapshot_staging(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Stream files from the drop folders and return each reseller's current warranty claims."""
    tables = SourceTables(spark, source)
    root = resolve_output_folder(spark, output)
    claims = ResellerClaims(root)
    claims.start(
        read_backfill_stream(tables, "lake_files", root, batches)
    ).awaitTermination()
    return claims.read()

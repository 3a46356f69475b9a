"""The raw data lake: full, timestamped snapshots of every feed and of the fetched spec documents.

A snapshot is named `<feed>_<yyyyMMdd_HHmmss>` with the suffix `.csv` or `.json`. Most snapshots
are folders of CSV or JSON Lines files. A single CSV or JSON array file of any size is also
supported under the same naming convention.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.versions import latest_row
from tillhouse.sources.csvfiles import copy_csv, write_csv
from tillhouse.sources.files import HadoopPath, resolve_output_folder
from tillhouse.sources.jsonfiles import (
    ARRAY,
    read_json_array,
    read_json_object,
    write_container,
)

# Spec feeds in priority order: a keyed snapshot takes precedence even over a newer search snapshot.
SPEC_FEEDS = ("keyed_specs", "search_specs")
# Appended to the cascade snapshot's timestamp. The snapshot then sorts after the same run's keyed fetch,
# so staging prefers it, but before the keyed fetch of any later run.
CASCADE_MARKER = "_cascade"


def format_snapshot_timestamp(run_time: datetime | None = None) -> str:
    """Format `run_time` as a sortable timestamp, defaulting to the current UTC time."""
    return (run_time or datetime.now(timezone.utc)).strftime("%Y%m%d_%H%M%S")


class SnapshotLake:
    """A folder of immutable snapshots. Set `gzip` to compress DataFrames written as CSV."""

    def __init__(self, root: HadoopPath, gzip: bool = False):
        self.root = root
        self._gzip = gzip

    @classmethod
    def at(cls, spark: SparkSession, path: str | None) -> SnapshotLake:
        """Return the lake at `path`, or a new lake in the shared folder if no path is given."""
        return cls(resolve_output_folder(spark, path))

    def land_csv(
        self, feed: str, timestamp: str, source: DataFrame | HadoopPath
    ) -> HadoopPath:
        """Write a DataFrame as CSV with a header, or copy a source CSV as is, unless the snapshot already exists."""
        write = (
            copy_csv
            if isinstance(source, HadoopPath)
            else partial(write_csv, gzip=self._gzip)
        )
        return self._land(
            f"{feed}_{timestamp}.csv", lambda temp_path: write(source, temp_path)
        )

    def land_documents(
        self, feed: str, timestamp: str, documents: DataFrame
    ) -> HadoopPath | None:
        """Write the single-line JSON strings in `document` as JSON Lines, or return None if there are no rows."""
        lines = documents.select("document")
        if lines.isEmpty():
            return None
        return self._land(
            f"{feed}_{timestamp}.json",
            lambda temp_path: lines.write.text(temp_path.path),
        )

    def land_array(
        self,
        feed: str,
        timestamp: str,
        df: DataFrame,
        element: Column,
        order_by: Sequence[str],
    ) -> HadoopPath | None:
        """Write a JSON array file with one `element` per materialized row, or return None if there are no rows."""
        if df.isEmpty():
            return None
        return self._land(
            f"{feed}_{timestamp}.json",
            partial(write_container, df, element, order_by, brackets=ARRAY),
        )

    def newest(
        self, feeds: Sequence[str], suffix: str, by_time: bool = False
    ) -> HadoopPath | None:
        """Return the latest snapshot, by name or modification time, of the first feed in `feeds` that has one."""
        names = [name for name in self.root.names() if name.endswith(suffix)]
        for feed in feeds:
            snapshots = [self.root / name for name in names if name.startswith(feed)]
            if snapshots:
                return max(
                    snapshots, key=lambda s: (s.modified_at() if by_time else 0, s.name)
                )
        return None

    def _land(self, name: str, write: Callable[[HadoopPath], None]) -> HadoopPath:
        """Write to a hidden temporary path and then rename it, so readers never see a partial snapshot."""
        snapshot = self.root / name
        if not snapshot.exists():
            temp_path = (self.root / "_incoming").new_temporary_child("draft") / name
            write(temp_path)
            temp_path.rename_to(snapshot)
        return snapshot


def read_documents(snapshot: HadoopPath) -> DataFrame:
    """Read a JSON snapshot as one `raw_content` row per document.

    Raises if a single-file snapshot is not one valid JSON array.
    """
    if snapshot.is_folder():
        return snapshot.spark.read.text(snapshot.path, lineSep="\n").toDF("raw_content")
    return read_json_array(snapshot).select(F.col("json").alias("raw_content"))


def read_spec_catalogue(file: HadoopPath) -> DataFrame:
    """Read a JSON object that maps product names to spec documents into a DataFrame."""
    return build_spec_catalogue(read_json_object(file))


def build_spec_catalogue(entries: DataFrame) -> DataFrame:
    """Convert `read_json_object` output to `product_name` and `raw_content`, keeping the last entry per name."""
    return (
        latest_row(entries, ["key"], ["item_no", "json"])
        .drop("item_no")
        .toDF("product_name", "raw_content")
    )

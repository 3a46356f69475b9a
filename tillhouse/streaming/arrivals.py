"""Streaming sources and helpers for starting queries.

The `start_` functions in this package take any streaming DataFrame and a folder for their tables
and checkpoint. Restarting a query on the same folder resumes it: Spark replays at most the last
micro-batch, which the tables detect by its batch ID. Late data is always processed, so no query
sets a watermark.
"""

import json
import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillhouse.operators.skew import estimated_bytes
from tillhouse.sources.feeds import SOURCE_SCHEMAS, SourceTables
from tillhouse.sources.files import HadoopPath
from tillhouse.sources.tables import TableStore

BACKFILL_BATCHES = 3
_MIN_CHUNKS_PER_BATCH = 4
_CHUNK_BYTES = 128 << 20
_MAX_BATCH_BYTES = 64 << 30

_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_CONF = {
    f"{_STATE_STORE_CONF_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    # Otherwise each partition preallocates megabytes of local disk, however little state it has.
    f"{_STATE_STORE_CONF_PREFIX}.rocksdb.allowFAllocate": "false",
    f"{_STATE_STORE_CONF_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


def read_landing_stream(
    folder: HadoopPath, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from a landing folder using the source table's schema."""
    reader = folder.spark.readStream.schema(SOURCE_SCHEMAS[table])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(folder.path)


def stream_files_in_batches(
    location: HadoopPath, rows: DataFrame, batches: int
) -> DataFrame:
    """Stream the Parquet file or folder that `rows` was read from, in at most `batches` micro-batches."""
    files_per_batch = max(math.ceil(len(rows.inputFiles()) / batches), 1)
    # A glob pattern lets the path refer to a single file as well as a folder.
    path = location.path.rstrip("/")
    reader = location.spark.readStream.schema(rows.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def read_backfill_stream(
    tables: SourceTables, table: str, root: HadoopPath, batches: int
) -> DataFrame:
    """Stream a source table incrementally, so that each run on the same `root` processes only new files.

    Files are read in place, in about `batches` micro-batches of bounded size, and must be immutable.
    A file cannot span micro-batches, so if the first run finds fewer files than `batches`, whatever their
    size, it repartitions them into chunks staged under `root`, which are used instead from then on.
    `batches=1` disables this. Both locations are always read, so the query's sources never change.
    """
    source_df = tables[table]
    staging = TableStore(root / "_backlog" / table)
    relative_path = F.substring_index(
        "_metadata.file_path", f"/{tables.location(table).name}", -1
    )
    if not staging.has("pieces"):
        to_stage = source_df.where(F.lit(len(source_df.inputFiles()) < batches))
        num_chunks = batches * max(
            _MIN_CHUNKS_PER_BATCH, estimated_bytes(to_stage) // (batches * _CHUNK_BYTES)
        )
        with staging.release() as release:
            release.write(
                "pieces",
                to_stage.repartition(num_chunks, F.monotonically_increasing_id()),
            )
            staged_paths = [
                path for (path,) in to_stage.select(relative_path).distinct().collect()
            ]
            (release.folder / "files.json").write_text(json.dumps(staged_paths))

    is_staged = relative_path.isin(json.loads(staging.locate("files.json").read_text()))
    batches = max(batches, math.ceil(estimated_bytes(source_df) / _MAX_BATCH_BYTES))
    unstaged_stream = stream_files_in_batches(
        tables.location(table), source_df, batches
    ).where(~is_staged)
    return stream_files_in_batches(
        staging.locate("pieces"), staging.read("pieces"), batches
    ).union(unstaged_stream)


def start(
    writer: DataStreamWriter, root: HadoopPath, interval: str | None
) -> StreamingQuery:
    """Start a query that triggers every `interval` or, if unset, processes the available input and stops."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.trigger(**trigger)
        .option("checkpointLocation", (root / "_checkpoint").path)
        .start()
    )


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    root: HadoopPath,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls `process_batch` with each micro-batch and its batch ID (see `start`).

    Joins and aggregations in `process_batch` run as batch queries, where skewed keys can be split.
    """
    return start(stream.writeStream.foreachBatch(process_batch), root, interval)


@contextmanager
def on_disk_state(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this block, unless the session configures a provider.

    The default provider keeps all state on the executor heap, which state that never expires will outgrow.
    """
    unset_keys = [key for key in _ROCKSDB_CONF if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _ROCKSDB_CONF[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)

"""Hadoop file system paths and scratch storage. Rows are never collected to the driver."""

from __future__ import annotations

import logging
import tempfile
import threading
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.skew import estimated_bytes

log = logging.getLogger(__name__)

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Matches the minimum partition size that adaptive query execution coalesces to.
_TINY_TABLE_BYTES = 1 << 20

_shared_folder_lock = threading.Lock()


@dataclass(frozen=True)
class HadoopPath:
    """A file or folder path, resolved with the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rstrip("/").rpartition("/")[2]

    def uri(self) -> str:
        """Return the fully qualified URI, which tasks can open without Hadoop."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        fs, path = self._resolve()
        return fs.exists(path)

    def is_folder(self) -> bool:
        """Return whether this path is a folder."""
        fs, path = self._resolve()
        return fs.isDirectory(path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def written_parts(self) -> list[HadoopPath]:
        """Return the Spark part files in this folder, in partition order."""
        part_names = [name for name in self.names() if name.startswith("part-")]
        return [
            self / name
            for name in sorted(part_names, key=lambda name: int(name.split("-")[1]))
        ]

    def modified_at(self) -> int:
        """Return the modification time in milliseconds since the epoch."""
        fs, path = self._resolve()
        return fs.getFileStatus(path).getModificationTime()

    def size(self) -> int:
        """Return the file size in bytes."""
        fs, path = self._resolve()
        return fs.getFileStatus(path).getLen()

    def touch(self) -> None:
        """Create an empty file and its parent folders, unless the file already exists."""
        fs, path = self._resolve()
        fs.createNewFile(path)

    def write_text(self, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        fs, path = self._resolve()
        with closing(fs.create(path, False)) as output_stream:
            output_stream.write(text.encode())

    def assemble(
        self, header: str, parts: Iterable[tuple[HadoopPath, int]], footer: str
    ) -> None:
        """Create a file by concatenating `header`, the first `length` bytes of each `(path, length)` and `footer`.

        The parts are streamed, so they do not need to fit in memory.
        """
        fs, path = self._resolve()
        copy_large = getattr(self.spark._jvm, "org.apache.commons.io.IOUtils").copyLarge
        with closing(fs.create(path, False)) as output_stream:
            output_stream.write(header.encode())
            for part, length in parts:
                part_fs, part_path = part._resolve()
                with closing(part_fs.open(part_path)) as input_stream:
                    copy_large(input_stream, output_stream, 0, length)
            output_stream.write(footer.encode())

    def read_text(self) -> str:
        """Read a small file into a string."""
        fs, path = self._resolve()
        with closing(fs.open(path)) as input_stream:
            return input_stream.readAllBytes().decode()

    def rename_to(self, target: HadoopPath) -> None:
        """Rename this file or folder to `target`, which must not exist."""
        (fs, path), (_, target_path) = self._resolve(), target._resolve()
        fs.mkdirs(target_path.getParent())
        if target.exists() or not fs.rename(path, target_path):
            raise OSError(f"Cannot rename {self.path} to {target.path}")

    def new_child(self, prefix: str) -> HadoopPath:
        """Return a child path that is unique across calls and runs."""
        return self / f"{prefix}-{uuid.uuid4().hex}"

    def new_temporary_child(self, prefix: str) -> HadoopPath:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        child = self.new_child(prefix)
        fs, path = child._resolve()
        fs.mkdirs(path)
        fs.deleteOnExit(path)
        return child

    def _resolve(self) -> tuple[JavaObject, JavaObject]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def delete_owned_path(owned_path: HadoopPath) -> None:
    """Recursively delete a path that the caller created in this run using `HadoopPath.new_child`."""
    fs, path = owned_path._resolve()
    fs.delete(path, True)


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> HadoopPath:
    """Return the folder shared by all executors, as configured by `spark.checkpoint.dir`.

    Local mode falls back to a temporary folder. On a cluster the folder must be configured,
    because node-local storage is lost when the node fails.
    """
    sc = spark.sparkContext
    with _shared_folder_lock:
        path = spark.conf.get(SHARED_FOLDER_CONF_KEY, None) or sc.getCheckpointDir()
        if not (path or is_single_process(spark)):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_CONF_KEY} to a folder that all executors share"
            )
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(path or tempfile.mkdtemp(prefix="tillhouse-"))
        return HadoopPath(spark, path or sc.getCheckpointDir())


def resolve_output_folder(spark: SparkSession, path: str | None) -> HadoopPath:
    """Return a job's output folder: `path` if given, otherwise a new path under the shared folder."""
    if path:
        return HadoopPath(spark, path)
    folder = get_shared_folder(spark).new_child("output")
    log.info("No output location was given; storing in %s", folder.path)
    return folder


def write_parquet(
    rows: DataFrame, target: HadoopPath, partition_by: str | None = None
) -> DataFrame:
    """Write rows to a new Parquet folder and return a DataFrame that reads them back."""
    rows.write.parquet(target.path, partitionBy=partition_by, compression="zstd")
    return target.spark.read.schema(rows.schema).parquet(target.path)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize rows as a Parquet table in the shared folder, retained until the application exits.

    Unlike a cache, the table survives executor loss and never recomputes nondeterministic values.
    Downstream plans also get accurate size statistics and column pruning.
    """
    spark = rows.sparkSession
    folder = get_shared_folder(spark).new_temporary_child("scratch")
    rows.write.mode("append").parquet(folder.path)
    return spark.read.schema(rows.schema).parquet(folder.path)


class ScratchSpace:
    """Context manager that stores a multi-step job's intermediate tables and deletes them on exit.

    A table's shuffle files are released as soon as it is written, so peak disk usage is set by
    the largest step rather than the sum of all steps.
    """

    def __init__(self) -> None:
        self._tables: list[tuple[DataFrame, HadoopPath]] = []

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info) -> None:
        self.discard(*(table for table, _ in self._tables))

    def store(self, rows: DataFrame) -> DataFrame:
        """Store rows like `materialize`, but only until the context exits.

        Tiny tables are coalesced to one partition to avoid a shuffle when grouping or joining them.
        """
        spark = rows.sparkSession
        folder = get_shared_folder(spark).new_temporary_child("scratch")
        with releasing_shuffles(spark):
            rows.write.mode("append").parquet(folder.path, compression="zstd")
        table = spark.read.schema(rows.schema).parquet(folder.path)
        if estimated_bytes(table) <= _TINY_TABLE_BYTES:
            table = table.coalesce(1)
        self._tables.append((table, folder))
        return table

    def keep(self, table: DataFrame) -> DataFrame:
        """Exclude a table returned by `store` from cleanup, retaining it until the application exits."""
        self._tables = [entry for entry in self._tables if entry[0] is not table]
        return table

    def discard(self, *tables: DataFrame) -> None:
        """Delete tables returned by `store` without waiting for the context to exit."""
        for table, folder in self._tables:
            if any(table is to_delete for to_delete in tables):
                self.keep(table)
                delete_owned_path(folder)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle cleanup, so each write deletes its shuffle files when it finishes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF_KEY, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_CONF_KEY, previous_value)

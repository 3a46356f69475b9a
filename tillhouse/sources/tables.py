"""Table storage backed by plain Parquet folders.

Every write goes to a new numbered folder and becomes visible once its commit marker is created.
A job that fails midway therefore leaves the previous version readable, and a replayed batch is
detected by its batch ID. Data is never modified in place and is only deleted on request.
"""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from functools import partial, reduce
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.errors import MissingInputError
from tillhouse.operators.columns import conform_to_schema
from tillhouse.operators.joins import lookup_join, split_by_possible_match
from tillhouse.operators.ranking import (
    get_slice_start_numbers,
    with_dense_key,
    with_serial,
)
from tillhouse.session import create_small_df
from tillhouse.sources.buckets import read_matching_buckets, write_bucketed
from tillhouse.sources.csvfiles import write_csv
from tillhouse.sources.files import (
    HadoopPath,
    resolve_output_folder,
    delete_owned_path,
    write_parquet,
)
from tillhouse.sources.links import (
    arrivals_table,
    get_pending_foreign_keys,
    resolve_pending_keys,
    drop_pending_columns,
)

log = logging.getLogger(__name__)

# Suffixes of the release entries that append rows to a table or mark it as withdrawn (a tombstone).
ADDED, _WITHDRAWN = ".added", ".withdrawn"
_NUMBERING_FILE = "_numbering.json"


class _CommittedFolders:
    """Tracks the committed writes under a root folder."""

    def __init__(self, root: HadoopPath):
        self._root = root
        self._markers = root / "_finished"
        self._written: list[HadoopPath] = []

    def finished(self) -> list[tuple[int, HadoopPath]]:
        """Return the version and folder of each commit, oldest first."""
        commits = sorted(
            (int(name.partition("-")[0]), name) for name in self._markers.names()
        )
        return [(version, self._root / name) for version, name in commits]

    @contextmanager
    def writing(self, label: str, version: int | None = None) -> Iterator[HadoopPath]:
        """Yield a new folder and commit it if the block exits without an error."""
        if version is None:
            version = max(dict(self.finished()), default=0) + 1
        folder = self._root.new_child(f"{version:06d}-{label}")
        yield folder
        (self._markers / folder.name).touch()
        self._written.append(folder)

    def remove_written(self, candidates: Collection[HadoopPath]) -> list[HadoopPath]:
        """Delete and return the candidate folders written by this instance, removing each one's marker first."""
        removed = [folder for folder in self._written if folder in candidates]
        for folder in removed:
            for path in (
                self._markers / folder.name,
                self._root / "_retired" / folder.name,
                folder,
            ):
                delete_owned_path(path)
            self._written.remove(folder)
        return removed

    def retire(self, versions: range) -> None:
        """Move commits from `finished` to `retired` to keep the active list short. Their data is retained."""
        for version, folder in self.finished():
            if version in versions:
                (self._markers / folder.name).rename_to(
                    self._root / "_retired" / folder.name
                )

    def retired(self) -> list[HadoopPath]:
        """Return the folders of retired commits."""
        return [self._root / name for name in (self._root / "_retired").names()]


class Release:
    """A set of tables, exports and models that are published atomically."""

    def __init__(self, folder: HadoopPath):
        self.folder = folder

    def write(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write a table, optionally partitioned by a column, and return it read back from storage."""
        written_df = write_parquet(rows, self.folder / name, partition_by)
        if partition_by:
            (self.folder / name / _NUMBERING_FILE).write_text(
                json.dumps({"schema": written_df.schema.jsonValue()})
            )
        return written_df

    def write_numbered(
        self,
        name: str,
        rows: DataFrame,
        key: str,
        start: int = 1,
        partition_by: str | None = None,
    ) -> DataFrame:
        """Like `write`, but assign a dense surrogate `key` in the same pass.

        The data files hold each row's slice and position; a sidecar file holds the first key of each slice.
        """
        written_df = write_parquet(with_serial(rows), self.folder / name, partition_by)
        slice_starts = get_slice_start_numbers(written_df, start)
        metadata = {
            "key": key,
            "firsts": slice_starts,
            "schema": written_df.schema.jsonValue(),
        }
        (self.folder / name / _NUMBERING_FILE).write_text(json.dumps(metadata))
        return with_dense_key(written_df, key, slice_starts)

    def withdraw(self, name: str, reason: str) -> None:
        """Write a tombstone so that reading an earlier release's entry fails until a later release replaces it."""
        (self.folder / f"{name}{_WITHDRAWN}").write_text(reason)

    def export_csv(self, name: str, rows: DataFrame, gzip: bool = False) -> None:
        """Export a table to `<name>.csv` with a header row, optionally gzip-compressed."""
        write_csv(rows, self.folder / f"{name}.csv", gzip)

    def save_model(self, name: str, model: PipelineModel) -> None:
        """Save a fitted model together with its feature encoding."""
        model.write().save((self.folder / name).path)


class TableStore:
    """A store of named tables, exports and models that later releases can replace, append to or withdraw."""

    def __init__(self, root: HadoopPath):
        self.root = root
        self._releases = _CommittedFolders(root)

    @classmethod
    def at(cls, spark: SparkSession, path: str | None) -> TableStore:
        """Open the store at `path`, or create one in the shared folder if no path is given."""
        return cls(resolve_output_folder(spark, path))

    @contextmanager
    def release(self) -> Iterator[Release]:
        """Replace several entries atomically: readers see all of the changes or none."""
        with self._releases.writing("release") as folder:
            yield Release(folder)

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Replace one table and return it read back from storage. `rows` may derive from the old version."""
        with self.release() as release:
            return release.write(name, rows)

    def report(self, name: str, findings: DataFrame) -> DataFrame:
        """Write findings that may be too numerous to log, such as rejected rows, and log their count."""
        with self.release() as release:
            written_df = release.write(name, findings)
        count = written_df.count()
        level = logging.WARNING if count else logging.INFO
        log.log(
            level, "%s: %d, listed in %s", name, count, (release.folder / name).path
        )
        return written_df

    def names(self, withdrawn: bool = False) -> set[str]:
        """Return the names of all current entries, optionally including `withdrawn` ones."""
        all_names = {
            name.removesuffix(_WITHDRAWN)
            for _, folder in self._releases.finished()
            for name in folder.names()
        }
        return {
            name
            for name in all_names
            if not name.endswith(ADDED) and (withdrawn or self.has(name))
        }

    def has(self, name: str) -> bool:
        """Return True if a current entry with this name exists."""
        try:
            return bool(self.parts(name))
        except MissingInputError:
            return False

    def locate(self, name: str) -> HadoopPath:
        """Return the path of an entry's latest full snapshot."""
        return self.parts(name)[0]

    def name_for_adding(self, name: str) -> str:
        """Return the entry name a release should use to append to a table that may not exist yet."""
        return name + ADDED if self.has(name) else name

    def read(self, name: str) -> DataFrame:
        """Read the current table, resolving foreign keys to late-arriving dimension members (see `links`)."""
        return drop_pending_columns(self.read_with_awaited(name))

    def read_with_awaited(self, name: str) -> DataFrame:
        """Like `read`, but keep the hidden IDs of dimension members that are still pending."""
        df = self.read_as_stored(name)
        arrival_tables = {
            key: arrivals_table(key) for key in get_pending_foreign_keys(df)
        }
        late_arrivals = {
            key: self.read(table)
            for key, table in arrival_tables.items()
            if self.has(table)
        }
        return resolve_pending_keys(df, late_arrivals)

    def read_as_stored(self, name: str) -> DataFrame:
        """Read a table as it was written, without resolving pending foreign keys."""

        def read_part(part: HadoopPath) -> DataFrame:
            reader = self.root.spark.read
            if not (part / _NUMBERING_FILE).exists():
                return reader.parquet(part.path)
            metadata = json.loads((part / _NUMBERING_FILE).read_text())
            # An explicit schema skips inference, so Spark opens only the files the query needs.
            df = reader.schema(StructType.fromJson(metadata["schema"])).parquet(
                part.path
            )
            return (
                with_dense_key(df, metadata["key"], metadata["firsts"])
                if "key" in metadata
                else df
            )

        return reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True),
            map(read_part, self.parts(name)),
        )

    def load_model(self, name: str) -> PipelineModel:
        """Load the current version of a model."""
        return PipelineModel.load(self.locate(name).path)

    def superseded(self) -> list[HadoopPath]:
        """Return the releases with no current entries, which a retention job can delete."""
        seen: set[str] = set()
        outdated = []
        for _, folder in reversed(self._releases.finished()):
            names = {name.removesuffix(_WITHDRAWN) for name in folder.names()}
            if {name.removesuffix(ADDED) for name in names} <= seen:
                outdated.append(folder)
            seen |= names
        return outdated

    def clean_up(self) -> list[HadoopPath]:
        """Delete and return the `superseded` releases this instance wrote. Call only once they have no readers."""
        return self._releases.remove_written(set(self.superseded()))

    def parts(self, name: str) -> list[HadoopPath]:
        """Return the paths of an entry's latest full snapshot and all subsequent appends."""
        appends = []
        for _, folder in reversed(self._releases.finished()):
            if (folder / f"{name}{ADDED}").exists():
                appends.insert(0, folder / f"{name}{ADDED}")
            if (folder / name).exists():
                return [folder / name, *appends]
            if (tombstone := folder / f"{name}{_WITHDRAWN}").exists():
                raise MissingInputError(
                    f"{name} was withdrawn from {self.root.path}: {tombstone.read_text()}"
                )
        raise MissingInputError(f"Nothing named {name} is stored in {self.root.path}")


class _BatchRange(NamedTuple):
    """A folder holding batches `first` through `last` at a given compaction `level`."""

    first: int
    last: int
    level: int
    folder: HadoopPath


class _BatchTable:
    """A table with a declared schema, written in batches with tiered compaction.

    Once a level has `compact_every` folders, the next batch compacts them into its own folder one level up.
    After n batches there are about log n active folders, and each row has been rewritten about log n times.
    """

    def __init__(self, root: HadoopPath, schema: str, compact_every: int = 16):
        self._root = root
        self._schema = schema
        self._compact_every = compact_every
        self._batches = _CommittedFolders(root)

    def last_batch(self) -> int | None:
        """Return the highest committed batch ID, or None if there is none."""
        return max((segment.last for segment in self._live()), default=None)

    def superseded(self) -> list[HadoopPath]:
        """Return the folders replaced by compaction, which a retention job can delete."""
        return self._batches.retired()

    def clean_up(self) -> list[HadoopPath]:
        """Delete and return the `superseded` folders this instance wrote. Call only once they have no readers."""
        return self._batches.remove_written(set(self.superseded()))

    def _live(self) -> list[_BatchRange]:
        """Return the active segments, oldest first, covering each batch once even if it was committed twice."""
        active: list[_BatchRange] = []
        for batch_id, folder in reversed(self._batches.finished()):
            if not active or batch_id < active[0].first:
                level, first_batch_id = re.search(
                    r"-level(\d+)from(\d+)-", folder.name
                ).groups()
                active.insert(
                    0, _BatchRange(int(first_batch_id), batch_id, int(level), folder)
                )
        return active

    def _due(self, active: list[_BatchRange]) -> list[_BatchRange]:
        """Return the segments that the next batch should compact."""
        level = 0
        while sum(segment.level == level for segment in active) >= self._compact_every:
            level += 1
        return [segment for segment in active if segment.level < level]

    def _write(
        self,
        rows: DataFrame,
        batch: int,
        to_compact: list[_BatchRange],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        schema = StructType.fromDDL(self._schema)
        rows = (
            self._scan(to_compact).union(conform_to_schema(rows, schema))
            if to_compact
            else rows
        )
        label = (
            f"level{to_compact[0].level + 1}from{to_compact[0].first}"
            if to_compact
            else f"level0from{batch}"
        )
        with self._batches.writing(label, batch) as folder:
            self._save(conform_to_schema(transform(rows), schema), folder)
        if to_compact:
            self._batches.retire(range(to_compact[0].first, batch))

    def _save(self, rows: DataFrame, folder: HadoopPath) -> None:
        rows.write.parquet(folder.path)

    def _scan(self, segments: list[_BatchRange]) -> DataFrame:
        if not segments:
            return create_small_df(self._root.spark, [], self._schema)
        return self._root.spark.read.schema(self._schema).parquet(
            *(segment.folder.path for segment in segments)
        )


class AppendTable(_BatchTable):
    """An append-only table."""

    def append(self, rows: DataFrame, batch: int | None = None) -> bool:
        """Append rows, matching columns by name; return False if `batch` was already committed.

        Missing columns are filled with nulls; columns that are not in the table's schema are rejected.
        """
        batch = (self.last_batch() or 0) + 1 if batch is None else batch
        active = self._live()
        if any(segment.first <= batch <= segment.last for segment in active):
            return False
        to_compact = self._due(active)
        # A compacted range must not cover the ID of a batch that may still arrive.
        is_contiguous = all(
            segment.last + 1 == next_start
            for segment, next_start in zip(
                to_compact, [*(s.first for s in to_compact[1:]), batch]
            )
        )
        self._write(rows, batch, to_compact if is_contiguous else [], lambda df: df)
        return True

    def read(self) -> DataFrame:
        """Read all rows."""
        return self._scan(self._live())


class BucketedTable(AppendTable):
    """An append-only table bucketed by `key` for lookups (see `buckets`)."""

    def __init__(
        self, root: HadoopPath, schema: str, key: str, compact_every: int = 16
    ):
        super().__init__(root, schema, compact_every)
        self._key = key

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose key appears in `keys_df`, scanning only the matching buckets."""
        candidates = read_matching_buckets(
            [segment.folder for segment in self._live()],
            self._schema,
            keys_df,
            self._key,
        )
        return lookup_join(
            candidates, keys_df.select(self._key).distinct(), self._key, "semi"
        ).select(*candidates.columns)

    def _save(self, rows: DataFrame, folder: HadoopPath) -> None:
        write_bucketed(rows, folder, self._key)


class UpsertTable(_BatchTable):
    """A merge-on-read table that upserts rows by `key` using a caller-supplied `merge` function.

    `merge` reduces any rows with the table's schema to the current ones, and must be associative: the
    result is the same whether rows are merged at once or in parts. A batch writes only its own merged rows.
    Reads merge these with the base rows they may match; all other rows pass through without a shuffle.
    """

    def __init__(
        self,
        root: HadoopPath,
        schema: str,
        key: Sequence[str],
        merge: Callable[[DataFrame], DataFrame],
        compact_every: int = 16,
    ):
        super().__init__(root, schema, compact_every)
        self._key = key
        self._merge = merge

    def upsert(
        self, rows: DataFrame, batch: int | None = None, is_merged: bool = False
    ) -> None:
        """Insert or update rows. Batch IDs must increase; otherwise the batch is skipped as a replay.

        Set `is_merged` if applying `merge` to `rows` alone would be a no-op.
        """
        last_batch_id = self.last_batch()
        to_compact = self._due(self._live())
        batch = (last_batch_id or 0) + 1 if batch is None else batch
        if last_batch_id is None or batch > last_batch_id:
            self._write(
                rows,
                batch,
                to_compact,
                (lambda df: df) if is_merged and not to_compact else self._merge,
            )

    def read(self) -> DataFrame:
        """Read the current rows, with all upserts applied."""
        active = self._live()
        base = self._scan(active[:1])
        if len(active) <= 1:
            return base
        changes = self._scan(active[1:])
        candidates, unchanged = split_by_possible_match(base, changes, self._key)
        return unchanged.unionByName(self._merge(candidates.union(changes)))

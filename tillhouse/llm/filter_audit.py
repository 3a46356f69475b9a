"""A streaming audit of how five filters interact (`filter_masks`), updated as document files arrive.

Four filters evaluate each text independently. The fifth removes a text that also occurs under a smaller
id, so a document that passed it can fail later. The stream therefore keeps each text's *canonical* record
in keyed state: its smallest id so far, with the part and mask it is counted under. When a smaller id
arrives, the previous record's mask is retracted from its part's counters and recounted as a duplicate.

Each task deduplicates its own rows first, so a text with millions of duplicates sends only one row per
task to the stateful operator. State and counters are versioned by batch, so replaying a batch is idempotent.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tillhouse.llm.arrays import run_start_mask
from tillhouse.llm.batches import with_text_metrics
from tillhouse.llm.corpus import doc_id_as_long, sanitized_text
from tillhouse.llm.filter_masks import IS_COPY, build_order_report, compute_filter_masks
from tillhouse.operators.joins import get_shuffle_partitions
from tillhouse.sources.files import HadoopPath, materialize
from tillhouse.sources.tables import UpsertTable, TableStore
from tillhouse.streaming.arrivals import (
    stream_files_in_batches,
    on_disk_state,
    start_foreach_batch,
)

_COUNT_COLUMNS = ("documents", "good", "toxic")
_COUNTERS_SCHEMA = "part string, mask int, documents bigint, good bigint, toxic bigint"
# A candidate is a counter row that also proposes its `doc_id` as the canonical id for the text with this digest.
_CANDIDATES_SCHEMA = f"{_COUNTERS_SCHEMA}, digest binary, doc_id bigint, key bigint"
_CANDIDATES_ARROW_SCHEMA = pa.schema(
    {"part": pa.string(), "mask": pa.int32()}
    | dict.fromkeys(_COUNT_COLUMNS, pa.int64())
    | {"digest": pa.binary(), "doc_id": pa.int64(), "key": pa.int64()}
)
_DIGEST_BYTES = 16
_MAX_DOC_ID = 2**63 - 1
# Spark calls Python once per state key, so many texts are bucketed under each key.
_TEXTS_PER_KEY = 256
_CANDIDATES_PER_CHUNK = 1 << 18
_STATE_KEYS_FILE = "state_keys.txt"


class FilterAudit:
    """Manages the counters, state and checkpoint of one audit, stored under `root`.

    A document's part is its `source`, with null treated as an empty string. Null text is treated as empty,
    and long texts are not truncated. Texts are duplicates if 128 bits of their SHA-256 match. Null ids sort
    last. Rows tied for a text's smallest id, such as repeated rows, all pass the duplicate filter and are
    each counted. An id is good or toxic if any of its labels says so when its document arrives. Other
    columns are ignored, and empty input produces an empty report.
    """

    def __init__(self, root: HadoopPath):
        self._root = root
        self.counters = UpsertTable(
            root / "counters", _COUNTERS_SCHEMA, ["part", "mask"], _sum_counters
        )

    def start(
        self,
        docs: DataFrame,
        labels: DataFrame,
        expected_documents: int,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start updating the counters from a stream of documents, resuming from the last checkpoint.

        The number of state keys is derived from `expected_documents` on the first start and then stays fixed.
        """
        label_flags = labels.groupBy(doc_id_as_long()).agg(
            F.max(F.col("quality") == 1).alias("good"),
            F.max(F.col("toxic") == 1).alias("toxic"),
        )
        with_masks = with_text_metrics(
            docs.select("doc_id", "text", "source"),
            lambda texts: [compute_filter_masks(texts)],
            "mask int",
        )
        with_digests = with_masks.select(
            doc_id_as_long(),
            F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
            "mask",
            F.unhex(
                F.left(F.sha2(sanitized_text(), 256), F.lit(2 * _DIGEST_BYTES))
            ).alias("digest"),
        )
        n_state_keys = self._state_keys(
            max(
                math.ceil(expected_documents / _TEXTS_PER_KEY),
                4 * get_shuffle_partitions(labels),
            )
        )
        candidates = with_digests.join(
            materialize(label_flags.where("good OR toxic")), "doc_id", "left"
        ).select(
            "part",
            "mask",
            F.lit(1).cast("bigint").alias("documents"),
            *(
                F.zeroifnull(F.col(label).cast("bigint")).alias(label)
                for label in ("good", "toxic")
            ),
            "digest",
            F.coalesce("doc_id", F.lit(_MAX_DOC_ID)).alias("doc_id"),
            F.pmod(F.xxhash64("digest"), F.lit(n_state_keys)).alias("key"),
        )
        changes = (
            candidates.mapInArrow(_deduplicate_partition, _CANDIDATES_SCHEMA)
            .groupBy("key")
            .applyInPandasWithState(
                _update_dedup_state,
                _COUNTERS_SCHEMA,
                "holders binary",
                "append",
                GroupStateTimeout.NoTimeout,
            )
        )
        with on_disk_state(self._root.spark):
            return start_foreach_batch(changes, self._apply, self._root, interval)

    def catch_up(
        self, documents_path: HadoopPath, labels: DataFrame, batches: int = 4
    ) -> None:
        """Ingest all unprocessed Parquet files under `documents_path` in about `batches` micro-batches."""
        docs = documents_path.spark.read.parquet(documents_path.path)
        self.start(
            stream_files_in_batches(documents_path, docs, batches), labels, docs.count()
        ).awaitTermination()

    def report(self) -> DataFrame:
        """Return the `build_order_report` result for all documents processed so far."""
        return build_order_report(self.counters.read())

    def _apply(self, changes: DataFrame, batch_id: int) -> None:
        if self.counters.last_batch() == batch_id:
            # The counters already include this batch, but its rows must still be computed to rebuild the state.
            changes.write.format("noop").mode("append").save()
        else:
            self.counters.upsert(changes, batch_id)

    def _state_keys(self, default_count: int) -> int:
        settings = TableStore(self._root / "settings")
        if not settings.has(_STATE_KEYS_FILE):
            with settings.release() as release:
                (release.folder / _STATE_KEYS_FILE).write_text(str(default_count))
        return int(settings.locate(_STATE_KEYS_FILE).read_text())


def _sum_counters(changes: DataFrame) -> DataFrame:
    return changes.groupBy("part", "mask").agg(
        *(F.sum(column).alias(column) for column in _COUNT_COLUMNS)
    )


def _split_duplicates(claims: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Split candidates into canonical rows (those with the smallest id for their text) and duplicates."""
    claims = claims.sort_by([("digest", "ascending"), ("doc_id", "ascending")])
    ids = claims["doc_id"].to_numpy()
    is_first = run_start_mask(
        claims["digest"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    is_canonical = ids == ids[is_first][np.cumsum(is_first) - 1]
    return claims.filter(is_canonical), claims.filter(~is_canonical)


def _counter_deltas(claims: pa.Table, sign: int = 1, failing: int = 0) -> pa.Table:
    """Aggregate candidates into counter deltas, setting the `failing` bit in each mask. `sign=-1` retracts them."""
    sums = claims.group_by(["part", "mask"], use_threads=False).aggregate(
        [(column, "sum") for column in _COUNT_COLUMNS]
    )
    counts = {
        column: sign * sums[f"{column}_sum"].to_numpy() for column in _COUNT_COLUMNS
    }
    return pa.table(
        {"part": sums["part"], "mask": sums["mask"].to_numpy() | failing, **counts}
    )


def _chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffered, n_rows = [], 0
    for batch in batches:
        buffered.append(batch.cast(_CANDIDATES_ARROW_SCHEMA))
        n_rows += len(batch)
        if n_rows >= _CANDIDATES_PER_CHUNK:
            yield pa.Table.from_batches(buffered)
            buffered, n_rows = [], 0
    if buffered:
        yield pa.Table.from_batches(buffered)


def _deduplicate_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit the candidates that may still be canonical. Confirmed duplicates are pre-aggregated under a negative key."""
    for canonical, duplicates in map(_split_duplicates, _chunk_batches(batches)):
        grouped = canonical.group_by(
            [name for name in canonical.column_names if name not in _COUNT_COLUMNS],
            use_threads=False,
        )
        merged = grouped.aggregate([(column, "sum") for column in _COUNT_COLUMNS])
        merged = merged.rename_columns(
            {f"{column}_sum": column for column in _COUNT_COLUMNS}
        )
        duplicate_counts = _counter_deltas(duplicates, failing=IS_COPY)
        duplicate_counts = duplicate_counts.append_column(
            "key",
            pa.array(
                np.full(len(duplicate_counts), -1 - TaskContext.get().partitionId())
            ),
        )
        combined = pa.concat_tables(
            [merged, duplicate_counts], promote_options="default"
        )
        yield from combined.select(_CANDIDATES_ARROW_SCHEMA.names).to_batches()


def _update_dedup_state(
    key: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge a micro-batch's candidates into one key's state and yield the resulting counter deltas."""
    canonical = (
        pa.ipc.open_stream(state.get[0]).read_all()
        if state.exists
        else _CANDIDATES_ARROW_SCHEMA.empty_table()
    )
    for candidates in map(
        partial(pa.Table.from_pydict, schema=_CANDIDATES_ARROW_SCHEMA), arrivals
    ):
        deltas = [_counter_deltas(candidates)]
        if key[0] >= 0:
            canonical, duplicates = _split_duplicates(
                pa.concat_tables([canonical, candidates])
            )
            if len(duplicates):
                deltas += [
                    _counter_deltas(duplicates, sign=-1),
                    _counter_deltas(duplicates, failing=IS_COPY),
                ]
        yield pa.concat_tables(deltas).to_pandas(use_threads=False)
    if len(canonical):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, _CANDIDATES_ARROW_SCHEMA) as writer:
            writer.write_table(canonical)
        state.update((sink.getvalue().to_pybytes(),))

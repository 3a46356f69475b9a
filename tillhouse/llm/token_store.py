"""Binary storage for a tokenized corpus, with random access to individual tokens.

Each task writes one `.dac` file of segments. A segment holds whole documents in this little-endian layout:

    b"TILLDAC1", uint64 document count, uint64 end id
    per-document arrays: int64 doc_id, uint64 token end offset, one-byte flag (1 if doc_id is null)
    token ids, as directly addressable codes

The Parquet table `index` lists the segments and the position of each segment's first token. It is
written last and only references successful task attempts, so orphaned files from a lost
executor are never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import addressable_codes
from tillhouse.llm.batches import add_package_to_worker_path, slice_batches
from tillhouse.llm.corpus import doc_id_as_long, sanitized_text
from tillhouse.llm.pages import PagedBuffer
from tillhouse.llm.tokenizing import TokenLists, make_document_encoder
from tillhouse.operators.joins import lookup_join, get_shuffle_partitions
from tillhouse.operators.ranking import with_exclusive_cumsum
from tillhouse.sources.files import HadoopPath, ScratchSpace, write_parquet

_MAGIC = b"TILLDAC1"
_HEADER_BYTES = 24
_SEGMENT_INDEX_SCHEMA = "part bigint, file string, byte_offset bigint, n_bytes bigint, n_documents bigint, n_tokens bigint"
# The range join of positions to segments uses bins of 2**_CELL_BITS tokens, roughly the size of a segment.
_CELL_BITS = 20


def write_token_store(
    docs: DataFrame, target: HadoopPath, tokenizer_path: str, end_id: int
) -> DataFrame:
    """Tokenize all documents into a new store, in ascending `doc_id` order, and return its index.

    Every row, including duplicates, is stored and terminated with `end_id`; a null or empty text is
    stored as just `end_id`. Null ids sort last, and ties are broken by a hash of the text. Long texts
    are never split across segments. Other columns are ignored, and empty input produces an empty store.
    The target may be on any file system accessible to both Spark and PyArrow.
    """
    if (target / "index").exists():
        raise FileExistsError(f"There is a token store in {target.path} already")
    encode = make_document_encoder(docs.sparkSession, tokenizer_path, end_id)
    # Include the input partition id in the sort key so a large group of duplicates can span several files.
    sorted_docs = (
        docs.select(
            doc_id_as_long(),
            sanitized_text().alias("text"),
            F.spark_partition_id().alias("origin"),
        )
        .orderBy(F.asc_nulls_last("doc_id"), F.xxhash64("text"), "origin")
        .drop("origin")
    )
    with ScratchSpace() as scratch:
        segments = scratch.store(
            sorted_docs.mapInArrow(
                partial(_write_file, target.uri(), encode, end_id),
                _SEGMENT_INDEX_SCHEMA,
            )
        )
        index = with_exclusive_cumsum(
            segments, "start", "n_tokens", ["part", "byte_offset"]
        )
        return write_parquet(index.drop("part"), target / "index")


def read_token_store(store: HadoopPath) -> DataFrame:
    """Read all documents as `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    `ids` holds little-endian unsigned 32-bit integers and includes the end id.
    """
    index, folder = _index(store), store.uri()

    def read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            segment = Segment.open(
                f"{folder}/{entry['file']}", entry["byte_offset"], entry["n_bytes"]
            )
            yield pa.record_batch(
                {
                    "doc_id": segment.doc_ids,
                    "start": entry["start"] + segment.offsets[:-1],
                    "n_tokens": np.diff(segment.offsets),
                    "ids": TokenLists(
                        segment.codes.decode(), segment.offsets
                    ).as_binary(),
                }
            )

    repartitioned = index.repartition(get_shuffle_partitions(index), "start")
    return repartitioned.mapInArrow(
        read_segments, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def lookup_tokens(store: HadoopPath, positions: DataFrame) -> DataFrame:
    """Look up the `token_id` at each `position` without decoding neighbouring tokens.

    On any file system, only the pages containing a token's chunks, bits and ranks are read.
    Null and out-of-range positions are dropped; duplicate positions each produce a row.
    """
    index, folder = _index(store), store.uri()
    start = F.col("start")
    last = F.col("start") + F.col("n_tokens") - 1
    position = F.col("position")
    segment_bins = F.sequence(
        F.shiftright(start, _CELL_BITS), F.shiftright(last, _CELL_BITS)
    )
    binned_positions = positions.select(position.cast("bigint")).withColumn(
        "cell", F.shiftright(position, _CELL_BITS)
    )
    joined = lookup_join(
        binned_positions,
        index.withColumn("cell", F.explode(segment_bins)),
        "cell",
        condition=position.between(start, last),
    )

    def read_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            by_segment = batch.to_pandas().groupby(
                ["file", "byte_offset", "n_bytes", "start"]
            )["position"]
            for (
                filename,
                byte_offset,
                n_bytes,
                segment_start,
            ), segment_positions in by_segment:
                with filesystem.open_input_file(f"{path}/{filename}") as file:
                    codes = open_paged_codes(PagedBuffer(file, byte_offset, n_bytes))
                    ids = codes.take(
                        segment_positions.to_numpy() - segment_start
                    ).astype(np.int64)
                yield pa.record_batch(
                    {"position": segment_positions.to_numpy(), "token_id": ids}
                )

    return joined.sortWithinPartitions("position").mapInArrow(
        read_tokens, "position bigint, token_id bigint"
    )


class Segment:
    """A parsed segment with its `doc_ids`, per-document token `offsets` and encoded tokens (`codes`)."""

    def __init__(self, buffer: pa.Buffer) -> None:
        n_documents, end_id, codes_offset = _read_header(buffer)
        doc_ids, end_offsets = np.frombuffer(
            buffer, "<i8", 2 * n_documents, _HEADER_BYTES
        ).reshape(2, n_documents)
        null_flags_offset = _HEADER_BYTES + 16 * n_documents
        self.doc_ids = pa.array(
            doc_ids, mask=np.frombuffer(buffer, bool, n_documents, null_flags_offset)
        )
        self.offsets = np.concatenate([[0], end_offsets])
        self.codes = addressable_codes.AddressableCodes(buffer, codes_offset)
        if np.any(self.codes.take(end_offsets - 1) != end_id):
            raise ValueError("The segment is damaged: a document lacks its end id")

    @classmethod
    def open(cls, uri: str, byte_offset: int, n_bytes: int) -> Segment:
        """Open the segment at a byte range from the index. Local files are memory-mapped and read on demand."""
        filesystem, path = fs.FileSystem.from_uri(uri)
        with (
            pa.memory_map(path)
            if isinstance(filesystem, fs.LocalFileSystem)
            else filesystem.open_input_file(path)
        ) as file:
            file.seek(byte_offset)
            return cls(file.read_buffer(n_bytes))


def open_paged_codes(segment: PagedBuffer) -> addressable_codes.AddressableCodes:
    """Open a segment's codes lazily, so that `take` reads only the pages it needs."""
    segment.fetch(0, _HEADER_BYTES)
    *_, codes_offset = _read_header(segment.buffer)
    return addressable_codes.AddressableCodes(
        segment.buffer, codes_offset, segment.fetch
    )


def _read_header(segment: pa.Buffer | np.ndarray) -> tuple[int, int, int]:
    """Return a segment's document count, end id and the byte offset of its codes."""
    if bytes(segment[: len(_MAGIC)]) != _MAGIC:
        raise ValueError("These bytes are no segment of a token store")
    n_documents, end_id = np.frombuffer(segment, "<u8", 2, len(_MAGIC)).tolist()
    return n_documents, end_id, _HEADER_BYTES + 17 * n_documents + -n_documents % 8


def _index(store: HadoopPath) -> DataFrame:
    add_package_to_worker_path(store.spark)
    return store.spark.read.parquet((store / "index").path)


def _write_file(
    folder: str,
    encode: Callable[[pa.Array], TokenLists],
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write a partition to a single file and yield its index entries after the file is closed."""
    slices = slice_batches(batches)
    first_slice = next(slices, None)
    if first_slice is None:
        return
    partition_id = TaskContext.get().partitionId()
    filename = f"part-{partition_id:06d}-{uuid.uuid4().hex}.dac"
    filesystem, path = fs.FileSystem.from_uri(folder)
    filesystem.create_dir(path)
    entries = []
    with filesystem.open_output_stream(f"{path}/{filename}") as file:
        for docs in chain([first_slice], slices):
            tokens = encode(docs["text"])
            segment = _serialize_segment(docs["doc_id"], tokens, end_id)
            location = {
                "part": partition_id,
                "file": filename,
                "byte_offset": file.tell(),
                "n_bytes": len(segment),
            }
            entries.append(
                {**location, "n_documents": len(docs), "n_tokens": len(tokens.ids)}
            )
            file.write(segment)
    yield pa.RecordBatch.from_pylist(entries)


def _serialize_segment(doc_ids: pa.Array, tokens: TokenLists, end_id: int) -> bytes:
    metadata = np.concatenate(
        [[len(doc_ids), end_id], doc_ids.fill_null(0).to_numpy(), tokens.offsets[1:]]
    )
    null_flags = addressable_codes.pad_to_multiple(
        doc_ids.is_null().to_numpy(zero_copy_only=False).tobytes()
    )
    return b"".join(
        [
            _MAGIC,
            metadata.astype("<i8").tobytes(),
            null_flags,
            addressable_codes.encode(tokens.ids),
        ]
    )

"""Shuffle billions of small records as compressed packets, one Spark row per batch and bucket.

Stored as its own Spark row, a (hash, position) record takes several times its payload size. In a
packet it takes little more than the hash. If there are too many buckets for every batch to emit one
packet per bucket, the shuffle runs in multiple stages, each narrowing the destination range. Rows to
be summed or deduplicated, which may contain text, are shuffled as compressed Arrow tables instead.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData

from tillhouse.llm.arrays import run_start_mask
from tillhouse.llm.batches import release_memory
from tillhouse.operators.joins import get_shuffle_partitions

BucketConsumer = Callable[[np.ndarray], pa.RecordBatch]

PACKET_SCHEMA = "address int, n_records bigint, packet binary"

_RECORDS_PER_BUCKET = 1 << 20
_PACKET_ARROW_SCHEMA = pa.schema(
    {"address": pa.int32(), "n_records": pa.int64(), "packet": pa.binary()}
)


def choose_bucket_count(df: DataFrame, n_records: int) -> int:
    """Return a multiple of the shuffle partition count large enough for each bucket to fit in worker memory."""
    n_partitions = get_shuffle_partitions(df)
    return n_partitions * (n_records // (n_partitions * _RECORDS_PER_BUCKET) + 1)


@dataclass(frozen=True)
class RecordShuffle:
    """Shuffles NumPy records of a single dtype, partitioned by their `bucket` field."""

    record: np.dtype
    buckets: int
    fan_out: int = 1024

    def bucket_of(self, hashes: np.ndarray) -> np.ndarray:
        """Map each 64-bit hash to a bucket using its upper 32 bits."""
        return (hashes >> np.uint64(32)) * np.uint64(self.buckets) >> np.uint64(32)

    def send(self, records: np.ndarray) -> pa.RecordBatch:
        """Serialize records into `PACKET_SCHEMA` rows. Must be called inside a Spark task."""
        return self._pack(self._strides()[0], records)

    def receive(
        self, packets_df: DataFrame, consumer: BucketConsumer, schema: str
    ) -> DataFrame:
        """Call `consumer` once per non-empty bucket, passing all of its records in arbitrary order."""
        for stride in self._strides()[1:]:
            packets_df = self._per_address(
                packets_df, partial(self._pack, stride), PACKET_SCHEMA
            )
        return self._per_address(packets_df, consumer, schema)

    def _strides(self) -> list[int]:
        """Return the number of adjacent buckets grouped into one range at each shuffle stage."""
        strides = [1]
        while strides[0] * self.fan_out < self.buckets:
            strides.insert(0, strides[0] * self.fan_out)
        return strides

    def _pack(self, stride: int, records: np.ndarray) -> pa.RecordBatch:
        """Build one packet per bucket range, salting its address with the partition id to avoid skew."""
        range_ids = records["bucket"] // stride
        order = np.argsort((range_ids % self.fan_out).astype(np.uint16), kind="stable")
        record_bytes = (
            records.view(np.uint8).reshape(-1, self.record.itemsize).take(order, axis=0)
        )
        run_starts = np.flatnonzero(run_start_mask(range_ids[order]))
        counts = np.diff(run_starts, append=len(records))
        codec = pa.Codec("zstd", 1)
        # Transpose into byte planes so that fields with little variation compress to almost nothing.
        packets = [
            codec.compress(record_bytes[start : start + n].T.tobytes(), asbytes=True)
            for start, n in zip(run_starts, counts)
        ]
        addresses = (
            range_ids[order[run_starts]].astype(np.int64) * stride
            + TaskContext.get().partitionId() % stride
        )
        return pa.record_batch(
            [addresses, counts, packets], schema=_PACKET_ARROW_SCHEMA
        )

    def _per_address(
        self, packets_df: DataFrame, consumer: BucketConsumer, schema: str
    ) -> DataFrame:
        def unpack(group: pa.Table) -> np.ndarray:
            counts = group["n_records"].to_pylist()
            record_size = self.record.itemsize
            codec = pa.Codec("zstd")
            record_bytes = np.empty((sum(counts), record_size), np.uint8)
            offset = 0
            for count, packet in zip(counts, group["packet"]):
                byte_planes = np.frombuffer(
                    codec.decompress(packet.as_buffer(), count * record_size), np.uint8
                )
                record_bytes[offset : offset + count] = byte_planes.reshape(
                    record_size, count
                ).T
                offset += count
            return record_bytes.reshape(-1).view(self.record)

        def process_group(group):
            result = pa.Table.from_batches([consumer(unpack(group))])
            release_memory()
            return result

        return _group_by_address(packets_df).applyInArrow(process_group, schema)


def table_to_packets(table: pa.Table, addresses: np.ndarray) -> pa.RecordBatch:
    """Serialize a table inside a Spark task into one `PACKET_SCHEMA` row per address, for `merge_tables`."""
    order = np.argsort(addresses, kind="stable")
    sorted_table = table.take(order)
    run_starts = np.flatnonzero(run_start_mask(addresses[order]))
    counts = np.diff(run_starts, append=len(table))
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)

    def serialize_slice(start: int, count: int) -> bytes:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
            writer.write_table(sorted_table.slice(start, count))
        return sink.getvalue().to_pybytes()

    return pa.record_batch(
        [
            addresses[order[run_starts]],
            counts,
            list(map(serialize_slice, run_starts, counts)),
        ],
        schema=_PACKET_ARROW_SCHEMA,
    )


def merge_tables(
    packets_df: DataFrame, merge_fn: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Reduce each address's rows incrementally with `merge_fn`, keeping task memory close to the result size."""

    def merge_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = []
        n_unmerged = 0
        options = pa.ipc.IpcReadOptions(use_threads=False)
        for packet in (packet for batch in batches for packet in batch["packet"]):
            tables.append(
                pa.ipc.open_stream(packet.as_buffer(), options=options).read_all()
            )
            n_unmerged += len(tables[-1])
            if n_unmerged > _RECORDS_PER_BUCKET:
                tables = [merge_fn(pa.concat_tables(tables))]
                n_unmerged = 0
        yield from merge_fn(pa.concat_tables(tables)).to_batches()

    return _group_by_address(packets_df).applyInArrow(merge_group, schema)


def _group_by_address(packets_df: DataFrame) -> GroupedData:
    """Group by address, assigning addresses to partitions round-robin, which balances better than hashing."""
    return packets_df.repartitionById(
        get_shuffle_partitions(packets_df), "address"
    ).groupBy("address")

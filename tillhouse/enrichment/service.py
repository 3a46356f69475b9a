"""Spec service clients: rate-limited calls from the executors, or replay of stored responses.

A *service* is a function that takes a route and a DataFrame with a `request_key` column and returns
a DataFrame of responses. Responses are validated in Spark expressions, so the same logic applies to
both live and stored services.
"""

import logging
import math
import queue
import threading
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.functions.text import has_content
from tillhouse.operators.joins import anti_join_aggregate
from tillhouse.operators.ranking import add_row_numbers
from tillhouse.operators.skew import repartition_small_scan
from tillhouse.sources.files import HadoopPath, materialize
from tillhouse.sources.tables import AppendTable

log = logging.getLogger(__name__)

Lookup = Callable[[str], tuple[int, str | None]]
Service = Callable[[str, DataFrame], DataFrame]
Batches = Iterator[pa.RecordBatch]

REPLY_SCHEMA = (
    "request_key string, http_status int, response_body string, error_text string"
)


@dataclass(frozen=True)
class ThrottleConfig:
    """Rate limit, timeout and checkpoint settings for service calls.

    `pause` is the minimum interval in seconds between the starts of two calls, across the cluster.
    `callers` tasks share that rate, so a slow response does not block the others. Responses are
    checkpointed after `save_after_keys` calls or about `save_after_seconds`, whichever comes first,
    which limits the work lost when a job is interrupted.
    """

    pause: float = 2.0
    timeout: float = 15.0
    callers: int = 8
    save_after_keys: int = 100_000
    save_after_seconds: float = 300.0

    @property
    def keys_per_save(self) -> int:
        """The number of calls per checkpoint."""
        keys_per_interval = (
            math.ceil(self.save_after_seconds / self.pause) if self.pause else math.inf
        )
        return min(self.save_after_keys, keys_per_interval)


def stored_service(responses: DataFrame) -> Service:
    """Create a service backed by a table with one response per `route` and `request_key`."""
    return lambda route, _: repartition_small_scan(
        responses.where(F.col("route") == route)
    )


def live_service(
    lookups: Mapping[str, Lookup],
    root: HadoopPath,
    throttle: ThrottleConfig = ThrottleConfig(),
) -> Service:
    """Create a service that calls one lookup function per route and stores each run's responses under `root`."""
    return _LiveService(lookups, root, throttle)


def scope_to_run(service: Service, snapshot_ts: str) -> Service:
    """Scope a live service's response cache to one run: a new run refetches every key, a restart does not."""
    return (
        replace(service, root=service.root / snapshot_ts)
        if isinstance(service, _LiveService)
        else service
    )


@dataclass(frozen=True)
class _LiveService:
    lookups: Mapping[str, Lookup]
    root: HadoopPath
    pacing: ThrottleConfig

    def __call__(self, route: str, requests: DataFrame) -> DataFrame:
        return fetch_replies(
            requests, self.lookups[route], self.root / route, self.pacing
        )


def fetch_replies(
    requests: DataFrame,
    lookup: Lookup,
    location: HadoopPath,
    throttle: ThrottleConfig = ThrottleConfig(),
) -> DataFrame:
    """Call `lookup` once per distinct, non-blank `request_key` and return all stored responses.

    `lookup` runs on the executors and returns `(status, body)`. A call that raises or times out
    is also stored, with `failed` set to true. Keys that already have a response at `location` are
    skipped, so an interrupted job resumes from its last checkpoint. A retried task repeats its
    calls, so `lookup` must be free of side effects.
    """
    response_table = AppendTable(location, REPLY_SCHEMA)
    keys = (
        requests.select("request_key")
        .where(has_content(F.col("request_key")))
        .distinct()
    )
    pending = add_row_numbers(
        anti_join_aggregate(keys, response_table.read(), "request_key"),
        "call_no",
        start=0,
    )
    pending_count = pending.count()
    if pending_count > throttle.keys_per_save:
        # Materialize `call_no` so each chunk's filter can skip the files of other chunks.
        pending = materialize(pending)
    fetch_task = _make_fetch_task(lookup, throttle)
    for offset in range(0, pending_count, throttle.keys_per_save):
        chunk = pending.where(
            F.col("call_no").between(offset, offset + throttle.keys_per_save - 1)
        )
        assigned = chunk.withColumn(
            "caller", (F.col("call_no") % throttle.callers).cast("int")
        )
        response_table.append(
            assigned.repartitionById(throttle.callers, "caller").mapInArrow(
                fetch_task, REPLY_SCHEMA
            )
        )
    log.info("Asked for %d keys; the replies are in %s", pending_count, location.path)
    return response_table.read().withColumn("failed", F.isnotnull("error_text"))


def _make_fetch_task(
    lookup: Lookup, throttle: ThrottleConfig
) -> Callable[[Batches], Batches]:
    """Build the `mapInArrow` function. It is pickled by value, so executors need not import this package."""
    pause = throttle.pause
    timeout = throttle.timeout
    callers = throttle.callers
    schema = to_arrow_schema(StructType.fromDDL(REPLY_SCHEMA))

    def wait_for_slot(caller_id: int) -> None:
        """Sleep until the caller's wall-clock slot, so the rate limit holds whenever tasks start or restart."""
        if pause:
            time.sleep((caller_id * pause - time.time()) % (callers * pause))

    def try_lookup(key: str) -> dict:
        try:
            status, body = lookup(key)
            return {
                "http_status": int(status),
                "response_body": pa.scalar(body, pa.string()).as_py(),
            }
        except Exception as error:
            return {"error_text": repr(error)}

    def start_worker() -> tuple[queue.SimpleQueue, queue.SimpleQueue]:
        """Start a thread that looks up keys until it receives None, and return its key and result queues."""
        key_queue = queue.SimpleQueue()
        result_queue = queue.SimpleQueue()

        def run_worker() -> None:
            for key in iter(key_queue.get, None):
                result_queue.put(try_lookup(key))

        threading.Thread(target=run_worker, daemon=True).start()
        return key_queue, result_queue

    def iter_responses(requests: list[dict]) -> Iterator[dict]:
        key_queue, result_queue = start_worker()
        for request in requests:
            wait_for_slot(request["caller"])
            key_queue.put(request["request_key"])
            try:
                result = result_queue.get(timeout=timeout)
            except queue.Empty:
                result = {"error_text": f"no reply within {timeout} seconds"}
                # A hung call cannot be interrupted, so abandon its daemon thread and start a new worker.
                key_queue.put(None)
                key_queue, result_queue = start_worker()
            yield {"request_key": request["request_key"], **result}
        key_queue.put(None)

    def fetch_partition(batches: Batches) -> Batches:
        # Warm up PyArrow: the first conversion loads libraries, which must not count against the first call's timeout.
        pa.scalar("", pa.string())
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                list(iter_responses(batch.to_pylist())), schema
            )

    return fetch_partition

"""SparkSession setup with the jobs' default configuration, plus session helpers."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

# Joins salt their hottest keys explicitly; adaptive query execution handles the remaining skew.
DEFAULT_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Loads and streams reuse more plans than the default 100-entry codegen cache holds, forcing recompilation.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession; `extra_conf` extends or overrides `DEFAULT_SPARK_CONF`."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**DEFAULT_SPARK_CONF, **(extra_conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame through Arrow, so reading it does not need a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


@contextmanager
def side_by_side(spark: SparkSession, threads: int) -> Iterator[Callable[..., Future]]:
    """Yield a function that submits Spark jobs to a thread pool, so small tables do not queue behind large ones.

    On exit, waits for all submitted jobs to finish.
    """
    with ThreadPoolExecutor(max_workers=max(threads, 1)) as pool:
        yield lambda func, *args: pool.submit(
            inheritable_thread_target(spark)(func), *args
        )


def run_concurrently(spark: SparkSession, *funcs: Callable[[], Result]) -> list[Result]:
    """Run independent callables concurrently and return their results. If one fails, the others still finish."""
    with side_by_side(spark, len(funcs)) as submit:
        futures = [submit(func) for func in funcs]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `func` to each item using `run_concurrently`."""
    return run_concurrently(spark, *(partial(func, item) for item in items))

"""Skew mitigation for tables in which a single file or row accounts for much of the data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Minimum input size that justifies a separate task, and maximum number of partitions per input split.
_MIN_PIECE_BYTES = 16 << 10
_MAX_PIECES_PER_SPLIT = 4


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a table, which drives its broadcast decisions."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def repartition_small_scan(scan: DataFrame) -> DataFrame:
    """Repartition a file scan if it has too few splits to use half of the cores.

    Intended for scans followed by expensive per-row work. Large tables are returned unchanged.
    """
    num_cores = scan.sparkSession.sparkContext.defaultParallelism
    num_splits = scan.rdd.getNumPartitions()
    num_partitions = min(
        num_cores,
        _MAX_PIECES_PER_SPLIT * num_splits,
        estimated_bytes(scan) // _MIN_PIECE_BYTES,
    )
    if num_partitions <= 2 * num_splits:
        return scan
    # Scan order is deterministic across task retries, so row positions are safe to hash.
    return scan.repartition(num_partitions, F.monotonically_increasing_id())


def repeat_rows(df: DataFrame, count_col: str, chunk_size: int = 4096) -> DataFrame:
    """Repeat each row the number of times given in `count_col`, which must be at least 1.

    Rows with a count above `chunk_size` are split into chunks and exploded by different tasks. The
    input is scanned twice, so pass a materialized table: its statistics make the second scan cheap.
    """
    count = F.col(count_col)
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    chunks = (
        df.where(count > chunk_size)
        .withColumn("_left", F.explode(F.sequence(count, F.lit(1), F.lit(-chunk_size))))
        .repartition(num_partitions, *df.columns, "_left")
        .withColumn(count_col, F.least("_left", F.lit(chunk_size)))
        .drop("_left")
    )
    return (
        df.where(count <= chunk_size)
        .unionByName(chunks)
        .withColumn("_copy", F.explode(F.array_repeat(F.lit(True), count.cast("int"))))
        .drop(count_col, "_copy")
    )

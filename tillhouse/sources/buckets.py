"""Tables bucketed by key, so lookups can skip files that cannot contain the requested keys.

A table of n rows is sorted by bucket and written in files of O(sqrt(n)) rows, which balances file count
against file size. A sidecar index maps buckets to files. It has at most about a million rows
regardless of table size, and only file names are collected from it to the driver.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.operators.joins import split_by_possible_match
from tillhouse.session import create_small_df
from tillhouse.sources.files import HadoopPath

_NUM_BUCKETS = 1 << 20
_FILE_ROWS_PER_ROOT = 8
_INDEX = "_buckets/index"
_INDEX_SCHEMA = "bucket int, folder string, file string"


def bucket_of(key: str) -> Column:
    """Hash a key to its bucket, ignoring the key's last two characters.

    Sequential IDs issued together therefore share a bucket, so a day's new sales touch few existing files.
    """
    key_str = F.col(key).cast("string")
    return (
        F.pmod(F.xxhash64(F.left(key_str, F.length(key_str) - 2)), F.lit(_NUM_BUCKETS))
        .cast("int")
        .alias("bucket")
    )


def write_bucketed(df: DataFrame, target: HadoopPath, key: str) -> None:
    """Write materialized rows and their bucket index to a new Parquet folder. Spark splits skewed buckets."""
    rows_per_file = _FILE_ROWS_PER_ROOT * (math.isqrt(df.count()) + 1)
    clustered_df = df.withColumn("_bucket", bucket_of(key)).hint("rebalance", "_bucket")
    sorted_df = clustered_df.sortWithinPartitions("_bucket").drop("_bucket")
    sorted_df.write.option("maxRecordsPerFile", rows_per_file).parquet(
        target.path, compression="zstd"
    )
    written_df = target.spark.read.schema(df.schema).parquet(target.path)
    index_df = written_df.select(
        bucket_of(key), F.lit(_get_folder_id(target)), "_metadata.file_name"
    ).distinct()
    index_df.toDF("bucket", "folder", "file").write.parquet((target / _INDEX).path)


def read_matching_buckets(
    folders: Sequence[HadoopPath], schema: str, keys_df: DataFrame, key: str
) -> DataFrame:
    """Read the rows whose key is in `keys_df` from `write_bucketed` folders, possibly with false positives.

    Folders written without an index are scanned in full.
    """
    spark = keys_df.sparkSession
    indexed = {
        _get_folder_id(folder): folder
        for folder in folders
        if (folder / _INDEX).exists()
    }
    paths = [folder.path for folder in folders if _get_folder_id(folder) not in indexed]
    if indexed:
        index_df = spark.read.schema(_INDEX_SCHEMA).parquet(
            *((folder / _INDEX).path for folder in indexed.values())
        )
        hits = index_df.join(
            keys_df.dropna(subset=key).select(bucket_of(key)).distinct(), "bucket"
        )
        paths += [
            (indexed[folder] / file).path
            for folder, file in hits.select("folder", "file").distinct().collect()
        ]
    if not paths:
        return create_small_df(spark, [], schema)
    return split_by_possible_match(
        spark.read.schema(StructType.fromDDL(schema)).parquet(*paths), keys_df, [key]
    )[0]


def _get_folder_id(folder: HadoopPath) -> str:
    """Return the last two path components as a folder ID that stays stable if the store is moved."""
    return "/".join(folder.path.rstrip("/").split("/")[-2:])

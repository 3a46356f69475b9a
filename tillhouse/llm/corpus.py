"""Readers for the corpus tables, and conventions shared by all corpus operators.

A corpus is any table with an integer `doc_id` and a `text` column. Null text is treated as empty. An
operator that adds columns preserves the existing ones, overwriting any with the same name as a new one.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import SketchSource, lookup_join, split_by_possible_match
from tillhouse.operators.skew import estimated_bytes
from tillhouse.sources.feeds import SourceTables

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Language code used when the language is unknown.
UNDETERMINED_LANGUAGE = "und"

# A file up to this size is likely a single Parquet row group, which only one task would read.
_SMALL_FILE_BYTES = 64 << 20
_MIN_BYTES_PER_TASK = 256 << 10


def read_documents(spark: SparkSession, source: str) -> DataFrame:
    """Read a source folder's `documents` table. A single small file is repartitioned, preserving row order."""
    docs = SourceTables(spark, source).as_delivered("documents")
    size_bytes = estimated_bytes(docs)
    n_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // _MIN_BYTES_PER_TASK
    )
    if n_partitions < 2 or size_bytes > _SMALL_FILE_BYTES or len(docs.inputFiles()) > 1:
        return docs
    index_col = unique_column_name(docs, "place")
    rows_per_partition = docs.count() // n_partitions + 1
    indexed = docs.withColumn(index_col, docs.metadataColumn("_metadata")["row_index"])
    repartitioned = indexed.repartitionById(
        n_partitions, (F.col(index_col) / rows_per_partition).cast("int")
    )
    return repartitioned.sortWithinPartitions(index_col).drop(index_col)


def read_labels(spark: SparkSession, source: str) -> DataFrame:
    """Read a source folder's `labels` table: `quality` and `toxic` flags (0 or 1) for a subset of the documents."""
    return SourceTables(spark, source).as_delivered("labels")


def sanitized_text() -> Column:
    """Return the `text` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def doc_id_as_long() -> Column:
    """Return the `doc_id` column cast to bigint."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def row_key() -> Column:
    """Return a struct key that distinguishes documents even with null or equal ids. Duplicate rows share a key.

    The key defines document order, earliest first: by id with nulls last, then by text hash.
    """
    text_hash = F.xxhash64(F.col("text").cast("string")).alias("text_hash")
    return F.struct(
        F.isnull("doc_id").alias("lacks_id"), doc_id_as_long(), text_hash
    ).alias("key")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once no matter how often `body` references it.

    Spark does not eliminate common subexpressions across the lambda boundaries of array functions.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def fetch(texts: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join `texts` with the materialized `lookup_df`, first filtering out rows that cannot match."""
    return lookup_join(
        split_by_possible_match(texts, lookup_df, keys)[0],
        lookup_df,
        keys,
        origin=texts,
    )


def join_findings(
    docs: DataFrame,
    findings: DataFrame,
    keys: Mapping[str, Column],
    name: str,
    origin: SketchSource = None,
) -> DataFrame:
    """Left join `findings` to the documents, adding the matching row (or null) as the struct column `name`.

    `keys` maps each join key column of `findings` to an expression over `docs`. The document columns
    are packed into one struct to avoid name collisions in the join. Hot keys are salted; `origin`
    is a cheaper table to use for detecting them.
    """
    packed_docs = docs.select(
        *(key.alias(column) for column, key in keys.items()),
        F.struct("*").alias("document")
    )
    packed_findings = findings.select(*keys, F.struct("*").alias("found"))
    return lookup_join(packed_docs, packed_findings, list(keys), "left", origin).select(
        "document.*", F.col("found").alias(name)
    )

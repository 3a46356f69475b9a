"""Helpers for building source folders and comparing results."""

import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tillhouse.definitions import load_sql_definitions
from tillhouse.sources.feeds import SOURCE_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def generated_source(scale: str) -> str:
    """Return the path of the generated source folder for a scale factor, such as 'sf0.001'."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def write_table(path: Path, table: str, rows: Iterable[Sequence]) -> None:
    """Write rows as one Parquet file with a source table's schema."""
    fields = [column.split() for column in SOURCE_SCHEMAS[table].split(", ")]
    schema = pa.schema([(name, _ARROW_TYPES[type_name]) for name, type_name in fields])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_source(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write a source folder and return its path. Omitted tables are written empty."""
    for table in SOURCE_SCHEMAS:
        write_table(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def grow_source(
    folder: Path, tables: Mapping[str, Sequence], *incremental_tables: str
) -> Iterator[str]:
    """Yield the source folder after each of four batches, appending one file per batch to each incremental table."""
    for batch in range(4):
        for table in incremental_tables if batch else SOURCE_SCHEMAS:
            rows = (
                tables[table][batch::4]
                if table in incremental_tables
                else tables.get(table, [])
            )
            write_table(folder / f"{table}.parquet" / f"{batch}.parquet", table, rows)
        yield str(folder)


def corrupt_files(files) -> dict[Path, bytes]:
    """Overwrite files with invalid data so that reading them fails, and return their original contents."""
    contents = {file: file.read_bytes() for file in files}
    for file in contents:
        file.write_text("not to be read")
    assert contents
    return contents


def read_source_rows(source: str, table: str) -> list[dict]:
    """Read a source table as a list of dicts, without Spark."""
    return pq.read_table(Path(source) / f"{table}.parquet").to_pylist()


def run_sql(source: str, statement: str) -> pa.Table:
    """Run DuckDB SQL over a source folder."""
    with duckdb.connect() as connection:
        for table in Path(source).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table.stem} AS FROM '{table / '*.parquet' if table.is_dir() else table}'"
            )
        return pa.table(connection.sql(statement))


def run_sql_definition(source: str, name: str) -> pa.Table:
    """Run the SQL definition of a job or step over a source folder."""
    return run_sql(source, load_sql_definitions()[name])


def to_sorted_tuples(rows: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Return rows as plain tuples in a deterministic order, with decimals converted to floats."""
    if isinstance(rows, DataFrame):
        rows = rows.collect()
    elif isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    normalized = [
        tuple(float(v) if isinstance(v, Decimal) else v for v in row) for row in rows
    ]
    return sorted(
        normalized,
        key=lambda row: [
            f"{v + 0:.6g}" if isinstance(v, float) else repr(v) for v in row
        ],
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, including duplicates, within floating-point tolerance."""
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-12)
    return got == wanted

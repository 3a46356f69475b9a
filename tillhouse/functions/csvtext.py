"""Parse RFC 4180 CSV stored in a string column.

Spark's CSV reader applies one header to all files in a scan, and `from_csv` parses one record with
a fixed schema. These expressions handle files whose headers and column counts vary from file to file.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_RECORD_PATTERN = r'(?:[^"\r\n]++|"[^"]*+"|"|\r(?!\n))++'
_CELL_AND_COMMA_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'
_ENDS_IN_QUOTES_PATTERN = (
    r'\A(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'
)


def split_records(text: Column) -> Column:
    """Split file content into records, header first, dropping the byte order mark and empty lines."""
    return F.regexp_extract_all(
        F.regexp_replace(text, r"\A\uFEFF", ""), F.lit(_RECORD_PATTERN), 0
    )


def split_raw_cells(record: Column) -> Column:
    """Split a record into raw cells, preserving quotes."""
    matched_cells = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_CELL_AND_COMMA_PATTERN), 1
    )
    return F.when(record.contains('"'), matched_cells).otherwise(F.split(record, ","))


def ends_in_quotes(line: Column, starts_in_quotes: bool) -> Column:
    """Return true if the line ends inside a quoted cell. A mid-cell quote, as in 6" screen, does not open one."""
    record = F.concat(F.lit('"'), line) if starts_in_quotes else line
    return F.when(line.contains('"'), record.rlike(_ENDS_IN_QUOTES_PATTERN)).otherwise(
        starts_in_quotes
    )


def unquote(cell: Column) -> Column:
    """Strip a quoted cell's enclosing quotes and unescape its doubled quotes. Other cells are unchanged."""
    inner = F.substring(cell, 2, F.length(cell) - 2)
    return F.when(
        cell.like('"%"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(cell)

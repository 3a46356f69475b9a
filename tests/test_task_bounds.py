import csv
import io
from pathlib import Path

from pyspark.sql import functions as F

from tests.support import to_sorted_tuples
from tillhouse.operators.distinct import count_distinct_values, get_distinct_values
from tillhouse.sources import csvfiles


def test_copy_csv_splits_byte_range_into_bounded_files_with_headers(
    put, folder, monkeypatch
):
    monkeypatch.setattr(csvfiles, "LINES_PER_SPLIT", 50)
    rows = [(str(n), "two\r\nlines" if n % 48 == 0 else "one") for n in range(1, 400)]
    buffer = io.StringIO()
    csv.writer(buffer).writerows([("id", "note"), *rows])
    csvfiles.copy_csv(put("sent.csv", buffer.getvalue()), folder / "landed")
    lines_per_file = [
        part.read_text().splitlines()
        for part in Path(folder.path, "landed").rglob("part-*")
    ]
    assert all(lines[0] == "id,note" and len(lines) <= 101 for lines in lines_per_file)
    assert to_sorted_tuples(csvfiles.read_csv(folder / "landed")) == to_sorted_tuples(
        rows
    )


def test_distinct_counts_are_exact_with_bounded_partition_size(spark):
    column_exprs = "nullif(id % 1000, 0) AS many", "id % 3 AS few", "int(NULL) AS no"
    df = spark.range(3000, numPartitions=1).selectExpr(*column_exprs)
    assert count_distinct_values(df, df.columns, values_per_task=100) == [999, 3, 0]
    partition_sizes_df = (
        get_distinct_values(df, "many", 1000, values_per_task=100)
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert partition_sizes_df.agg(F.max("count")).first()[0] < 150

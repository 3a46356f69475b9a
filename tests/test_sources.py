"""Test file I/O, the data lake, stored tables and databases. Edge-case and malformed inputs are synthetic."""

import csv
import io
import random
from datetime import datetime
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import assert_same_rows, to_sorted_tuples
from tillhouse.errors import MalformedFileError, ColumnMismatchError, MissingInputError
from tillhouse.session import create_small_df
from tillhouse.sources.csvfiles import (
    OVERLONG_COLUMN,
    copy_csv,
    read_csv,
    scan_csv,
    drop_overlong_records,
    write_csv,
)
from tillhouse.sources.drops import scan_drop_folders
from tillhouse.sources.feeds import SourceTables
from tillhouse.sources.files import (
    HadoopPath,
    ScratchSpace,
    materialize,
    get_shared_folder,
)
from tillhouse.sources.lake import SnapshotLake, read_spec_catalogue, read_documents
from tillhouse.sources.tables import AppendTable, UpsertTable, TableStore


@pytest.fixture
def failing_rows(spark):
    """Return a DataFrame whose last task fails after other tasks have written their output."""
    return spark.range(0, 100, 1, 4).where(F.assert_true(F.col("id") < 99).isNull())


def summed(rows):
    return rows.groupBy("id").agg(F.sum("n").alias("n"))


def test_scratch_tables_are_deleted_on_context_exit_unless_kept(spark):
    with ScratchSpace() as scratch:
        temp_df = scratch.store(spark.range(3))
        retained_df = scratch.keep(scratch.store(spark.range(4)))
    assert not HadoopPath(spark, temp_df.inputFiles()[0]).exists()
    assert retained_df.count() == 4


def test_materialize_writes_to_shared_folder(spark):
    shared_path = get_shared_folder(spark).path.removeprefix("file:")
    assert all(shared_path in path for path in materialize(spark.range(3)).inputFiles())


def test_csv_round_trip_preserves_special_characters(spark, folder):
    rng, alphabet = random.Random(8), "a ,\"\r\n\\é\t\0#'\ufeff😀"
    rows = [
        tuple(
            "".join(rng.choices(alphabet, k=rng.randrange(5))) or None for _ in range(3)
        )
        for _ in range(3_000)
    ]
    write_csv(create_small_df(spark, rows, "a string, b string, c string"), folder)
    assert_same_rows(read_csv(folder), rows)


def test_single_column_csv_preserves_null_rows(spark, folder):
    write_csv(create_small_df(spark, [(1,), (None,), (None,)], "n int"), folder)
    assert_same_rows(read_csv(folder), [("1",), (None,), (None,)])


def test_csv_preserves_timestamp_microseconds(spark, folder):
    write_csv(
        create_small_df(
            spark, [(datetime(2024, 1, 2, 3, 4, 5, 6),)], "at timestamp_ntz"
        ),
        folder,
    )
    assert to_sorted_tuples(read_csv(folder)) == [("2024-01-02T03:04:05.000006",)]


def test_missing_source_table_error_includes_table_name(spark, folder):
    with pytest.raises(MissingInputError, match="feed_sales"):
        SourceTables(spark, folder.path)["feed_sales"]


def test_read_csv_strips_and_deduplicates_external_header_names(put):
    df = read_csv(
        put(
            "x.csv",
            '\ufeff name ,code,name,"a.b"\r\n"x, y",007,dropped, z\r\n\r\nshort\r\n',
        )
    )
    assert df.columns == ["name", "code", "a.b"]
    assert_same_rows(df, [("x, y", "007", " z"), ("short", None, None)])


def test_read_csv_fails_on_record_with_more_fields_than_header(put):
    with pytest.raises(PySparkException, match="too many cells in record SL-2"):
        read_csv(put("x.csv", "id,n\nSL-1,1\nSL-2,1,000\n")).count()


@pytest.mark.parametrize("line_end", ["\r\n", "\n"])
def test_copy_csv_splits_file_preserving_records_and_quoted_newlines(
    spark, folder, put, line_end
):
    rng, buffer = random.Random(3), io.StringIO()
    rows = [
        (str(number), "".join(rng.choices(["é", ",", '"', "\r\n", "\n"], k=12)))
        for number in range(2000)
    ]
    csv.writer(buffer, lineterminator=line_end).writerows(
        [("\ufeffid", "note"), *rows, "xyz"]
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "400")
    copy_csv(
        HadoopPath(session, put("sent.csv", buffer.getvalue()).path), folder / "landed"
    )
    records_df = scan_csv(folder / "landed")
    assert len(list(Path(folder.path).glob("landed/*/part-*"))) > 3
    assert_same_rows(drop_overlong_records(records_df), rows)
    assert [
        record.strip()
        for (record,) in records_df.select(OVERLONG_COLUMN).dropna().collect()
    ] == ["x,y,z"]


def test_latest_snapshot_uses_feed_priority_then_filename_or_modification_time(
    folder, put
):
    put("keyed_specs_20240102_000000.json", "[]", modified_at=100)
    put("keyed_specs_20240101_000000.json", "[]", modified_at=200)
    put("keyed_specs_20240103_000000.json.tmp", "[]", modified_at=300)
    put("search_specs_20250101_000000.json", "[]", modified_at=400)
    lake = SnapshotLake(folder)
    feeds = ["other", "keyed_specs", "search_specs"]
    assert lake.newest(feeds, ".json").name == "keyed_specs_20240102_000000.json"
    assert (
        lake.newest(feeds, ".json", by_time=True).name
        == "keyed_specs_20240101_000000.json"
    )
    assert lake.newest(feeds, ".csv") is None


def test_snapshots_are_atomic_and_immutable(spark, folder, failing_rows):
    lake = SnapshotLake(folder)
    with pytest.raises(PySparkException):
        lake.land_csv("sales", "20240101_000000", failing_rows)
    assert lake.newest(["sales"], ".csv") is None
    lake.land_csv("sales", "20240101_000000", spark.range(3))
    assert (
        read_csv(lake.land_csv("sales", "20240101_000000", spark.range(9))).count() == 3
    )


def test_land_documents_writes_nothing_for_empty_input(spark, folder):
    assert (
        SnapshotLake(folder).land_documents(
            "keyed_specs", "x", create_small_df(spark, [], "document string")
        )
        is None
    )
    assert folder.names() == []


def test_read_documents_accepts_json_array_and_rejects_object(put):
    documents_df = read_documents(
        put("a.json", '[\n  {"a": [1, 2]},\n  "text",\n  null\n]')
    )
    assert_same_rows(documents_df, [('{"a":[1,2]}',), ('"text"',), ("null",)])
    with pytest.raises(MalformedFileError, match="b.json is not a JSON array"):
        read_documents(put("b.json", '{"a": 1}')).collect()


def test_read_spec_catalogue_returns_one_row_per_name(put):
    catalogue_df = read_spec_catalogue(
        put("catalogue.json", '{"Arc": 1, "Arc": {"ram": "8GB"}, "arc": null}')
    )
    assert_same_rows(catalogue_df, [("Arc", '{"ram":"8GB"}'), ("arc", "null")])


def test_scan_drop_folders_returns_one_row_per_file(folder, put):
    put("r 1/sales_1.csv", "sale_id\né\n")
    put("r2/notes.txt", "x")
    files_df = scan_drop_folders(folder).select("folder", "file_name", "file_text")
    assert_same_rows(
        files_df, [("r 1", "sales_1.csv", "sale_id\né\n"), ("r2", "notes.txt", "x")]
    )


def test_release_replaces_tables_atomically(spark, folder, failing_rows):
    store = TableStore(folder)
    with pytest.raises(MissingInputError):
        store.read("a")
    store.replace("a", spark.range(1))
    store.replace("b", spark.range(2))
    with pytest.raises(PySparkException), store.release() as release:
        release.write("a", spark.range(10))
        release.write("b", failing_rows)
    assert (store.read("a").count(), store.read("b").count(), store.superseded()) == (
        1,
        2,
        [],
    )
    store.replace("a", store.read("a").union(store.read("b")))
    assert store.read("a").count() == 3
    assert [release.names() for release in store.superseded()] == [["a"]]


def test_clean_up_removes_only_superseded_releases_written_by_same_instance(
    spark, folder
):
    TableStore(folder).replace("a", spark.range(1))
    store = TableStore(folder)
    for size in (2, 3):
        store.replace("a", spark.range(size))
    store.replace("b", spark.range(1))
    with store.release() as release:
        release.write(store.name_for_adding("a"), spark.range(4))
        release.withdraw("b", "it is outdated")

    removed = store.clean_up()
    assert [release.name[:6] for release in removed] == ["000002", "000004"]
    assert not any(release.exists() for release in removed) and store.clean_up() == []
    assert [(release.name[:6], release.names()) for release in store.superseded()] == [
        ("000001", ["a"])
    ]
    assert (store.read("a").count(), store.names(), store.names(withdrawn=True)) == (
        7,
        {"a"},
        {"a", "b"},
    )


def test_append_matches_columns_by_name_and_skips_duplicate_batches(spark, folder):
    table = AppendTable(folder, "id string, status string")
    assert to_sorted_tuples(table.read()) == []
    table.append(create_small_df(spark, [("open", "1")], "status string, id string"))
    for _ in range(2):
        table.append(create_small_df(spark, [("2",)], "id string"), batch=7)
    with pytest.raises(ColumnMismatchError, match="note"):
        table.append(create_small_df(spark, [("3", "x")], "id string, note string"))
    assert_same_rows(table.read(), [("1", "open"), ("2", None)])


def test_append_compaction_reduces_folders_and_preserves_idempotency(spark, folder):
    table = AppendTable(folder, "id bigint", compact_every=2)
    for batch in [*range(10), 11, 12, 13, 10]:
        assert table.append(spark.range(batch, batch + 1, numPartitions=1), batch)
    assert not any(table.append(spark.range(99), batch) for batch in range(14))
    assert_same_rows(table.read(), spark.range(14))
    assert len({Path(path).parent for path in table.read().inputFiles()}) == 6


def test_upsert_stays_correct_across_replays_failures_and_compaction(
    spark, folder, failing_rows
):
    def with_unit_count(rows):
        return rows.withColumn("n", F.lit(1))

    table = UpsertTable(folder, "id bigint, n bigint", ["id"], summed, compact_every=2)
    for batch in range(4):
        with pytest.raises((PySparkException, Py4JJavaError)):
            table.upsert(with_unit_count(failing_rows), batch)
        table.upsert(with_unit_count(spark.range(batch + 1)), batch)
        table.upsert(with_unit_count(spark.range(batch + 1)), batch)
        assert_same_rows(
            table.read(), [(key, batch + 1 - key) for key in range(batch + 1)]
        )
    active_folders = {Path(path).parent.name for path in table.read().inputFiles()}
    assert len(active_folders) == len(table.superseded()) == 2
    assert active_folders.isdisjoint(
        stale_folder.name for stale_folder in table.superseded()
    )
    assert UpsertTable(folder, "id bigint, n bigint", ["id"], summed).clean_up() == []
    assert [removed.exists() for removed in table.clean_up()] == [
        False,
        False,
    ] and table.superseded() == []
    assert_same_rows(table.read(), [(key, 4 - key) for key in range(4)])

"""Tests for late-arriving dimensions, monthly partitions and bucketed history, covering results and file pruning."""

from datetime import datetime
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests import awkward
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    run_sql,
    corrupt_files,
    to_sorted_tuples,
    write_source,
    write_table,
)
from tillhouse.analytics.month_close import month_close_report, run_month_close
from tillhouse.definitions import load_sql_definitions
from tillhouse.errors import MissingInputError
from tillhouse.plans import warehouse
from tillhouse.plans.dimensions import look_up
from tillhouse.plans.staging import build_staging_from_source, build_staged_feeds
from tillhouse.plans.warehouse_increments import (
    load_warehouse_increment,
    run_late_members,
    run_warehouse_increment,
)
from tillhouse.quality.awaited import run_awaited_members
from tillhouse.session import create_small_df
from tillhouse.sources.buckets import read_matching_buckets
from tillhouse.sources.feeds import SourceTables
from tillhouse.sources.files import HadoopPath
from tillhouse.sources.tables import BucketedTable, TableStore

LATE_ARRIVING_ROWS = {
    "feed_stores": awkward.STORES[1:3],
    "feed_category": awkward.CATEGORIES[:1],
    "feed_customers": awkward.CUSTOMERS[1:3],
    "feed_employees": awkward.EMPLOYEES[:1],
}


def test_late_members_backfill_warehouse_without_reading_or_rewriting_facts(
    shuffling_spark, sources, tmp_path
):
    spark = shuffling_spark
    full_source = sources["awkward"]
    late_source = tmp_path / "delivery"
    on_time_rows = {
        table: [row for row in awkward.TABLES[table] if row not in late_rows]
        for table, late_rows in LATE_ARRIVING_ROWS.items()
    }
    initial_source = SourceTables(
        spark, write_source(tmp_path / "first", **awkward.TABLES | on_time_rows)
    )
    store = TableStore(HadoopPath(spark, str(tmp_path / "warehouse")))
    load_warehouse_increment(
        build_staging_from_source(initial_source, build_staged_feeds(store_id="ST-2")),
        store,
        1,
    )
    keys_before = {
        table: set(to_sorted_tuples(row[:2] for row in store.read(table).collect()))
        for table in warehouse.SURROGATE_KEYS
    }
    sales_before = set(to_sorted_tuples(store.read("fact_sales")))
    assert_same_rows(
        warehouse._read_sales_with_natural_keys(store).drop("sales_key"),
        run_sql_definition(initial_source.folder, "fact_sales"),
    )

    for table, late_rows in LATE_ARRIVING_ROWS.items():
        write_table(
            late_source / f"{table}.parquet", table, late_rows + on_time_rows[table][:1]
        )
    fact_backups = corrupt_files(tmp_path.glob("warehouse/*/fact_*/*.parquet"))
    report_df = run_late_members(
        spark, str(late_source), store.root.path, store_id="ST-2"
    )
    report = {row.table_name: row for row in report_df.collect()}
    for file, content in fact_backups.items():
        file.write_bytes(content)

    assert_same_rows(
        warehouse.summarize_warehouse(store),
        run_sql_definition(full_source, "warehouse_refresh"),
    )
    assert_same_rows(
        warehouse._read_sales_with_natural_keys(store).drop("sales_key"),
        run_sql_definition(full_source, "fact_sales"),
    )
    missing_members_sql = f"{load_sql_definitions()['awaited_members']} WHERE awaited_by <> 'dim_employee'"
    products = look_up(
        store.read("dim_product"),
        store.read("dim_category"),
        "category_key",
        "category_id",
    )
    assert_same_rows(products, run_sql_definition(full_source, "dim_product"))
    assert_same_rows(
        run_awaited_members(spark, store.root.path),
        run_sql(full_source, missing_members_sql),
    )
    assert store.read("dim_employee").where(F.isnull("store_key")).isEmpty()
    assert all(
        keys <= {row[:2] for row in store.read(table).collect()}
        for table, keys in keys_before.items()
    )

    store_ids, product_ids = (
        {row[0] for row in rows} for rows in (awkward.STORES, awkward.PRODUCTS)
    )
    orphans = [
        sale
        for sale in awkward.TABLES["feed_sales"]
        if sale[2] not in store_ids or sale[3] not in product_ids
    ]
    assert [
        report[f"dim_{name}"].rows_added
        for name in ("store", "category", "customer", "employee")
    ] == [2, 1, 2, 1]
    assert (
        report["fact_sales"].rows_completed
        == len(sales_before - set(to_sorted_tuples(store.read("fact_sales"))))
        > 0
    )
    assert report["fact_sales"].rows_waiting == len(orphans)
    assert (
        report["dim_employee"].rows_completed,
        report["dim_product"].rows_incomplete,
    ) == (4, 1)


def test_increments_with_string_ids_are_idempotent_after_month_partitioned_refresh(
    spark, tmp_path, folder
):
    landed_at = datetime(2024, 11, 1)
    tables = {
        "feed_sales": [("S1", "2024-11-05", "ST-1", "P-11", "1", 77, None, landed_at)],
        "feed_warranty": [("C1", None, "S1", None, landed_at)],
    }
    source = write_source(tmp_path / "source", **awkward.TABLES | tables)
    staging = TableStore(folder / "staging")
    store = TableStore(folder / "warehouse")
    with pytest.raises(MissingInputError, match="fact_sales"):
        run_late_members(spark, source, store.root.path)
    assert [
        row[6:] for row in month_close_report(spark, source, store.root.path).collect()
    ] == [(1, 1.0, 3.0, 0, 1, 1)]

    sales = [
        ("S1", "2024-11-05", "ST-1", "P-11", "2", "7", None),
        ("S2", "soon", "ST-1", "P-11", "1", None, None),
    ]
    rows_by_feed = {
        "customers": [("77", "Late", None, None)],
        "sales": sales,
        "warranty": [("C2", None, "S1", None)],
    }
    for feed, rows in rows_by_feed.items():
        staging.replace(
            f"stg_{feed}",
            create_small_df(spark, rows, build_staged_feeds()[feed].schema),
        )
    for _ in range(2):
        run_warehouse_increment(spark, staging.root.path, store.root.path, 2)
    noop_report = run_late_members(spark, source, store.root.path)
    assert (
        to_sorted_tuples(noop_report.select("rows_added", "rows_completed"))
        == [(0, 0)] * 8
    )
    november_report = run_month_close(spark, store.root.path, 2024, "November")
    assert [row[6:] for row in november_report.collect()] == [(2, 3.0, 9.0, 2, 3, 3)]
    assert to_sorted_tuples(
        store.read("fact_warranty")
        .groupBy("claim_id")
        .agg(F.count_distinct("sales_key"), F.count("*"))
    ) == [
        ("C1", 2, 2),
        ("C2", 2, 2),
    ]


def test_single_month_queries_prune_other_partitions(spark, sources, folder):
    source = sources["generated"]
    month_close_report(spark, source, folder.path)
    assert_same_rows(
        warehouse.summarize_warehouse(TableStore(folder)),
        run_sql_definition(source, "warehouse_refresh"),
    )
    corrupt_files(
        file
        for file in Path(folder.path).glob("*/fact_sales/*/*.parquet")
        if "=202411" not in file.parent.name
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        TableStore(folder).read("fact_sales").count()

    expected = run_sql_definition(source, "month_close_report")
    assert_same_rows(run_month_close(spark, folder.path, 2024, "November"), expected)
    assert run_month_close(spark, folder.path, 1999, "May").count() == 0
    date_join_sql = """SELECT /*+ BROADCAST(d) */ count(*) FROM fact_sales f JOIN dim_date d
        ON f.date_key = d.date_key AND f.month_key = int(d.date_key / 100)
        WHERE year = 2024 AND month_name = 'November'"""
    count_df = warehouse.run_warehouse_query(spark, folder.path, date_join_sql)
    assert count_df.collect() == [(sum(expected["sale_rows"].to_pylist()),)]


def test_lookup_scans_small_fraction_of_history_with_hot_key(spark, folder):
    def get_total_bytes(files) -> int:
        return sum(
            Path(str(file).removeprefix("file:")).stat().st_size for file in files
        )

    history = BucketedTable(
        folder, "sale_id string, note string", "sale_id", compact_every=4
    )
    sale_id = (
        F.when(F.col("id") % 3 == 0, "hot")
        .otherwise(F.concat(F.lit("SL-"), "id"))
        .alias("sale_id")
    )
    for batch in range(6):
        history.append(
            spark.range(60_000 * batch, 60_000 * (batch + 1)).select(
                sale_id, F.md5(sale_id).alias("note")
            )
        )
    lookup_keys = [
        ("SL-1",),
        ("SL-200000",),
        ("SL-359999",),
        (None,),
        *((f"SL-{n}",) for n in range(360_000, 366_000)),
    ]
    matched_df = history.matching(create_small_df(spark, lookup_keys, "sale_id string"))
    assert to_sorted_tuples(matched_df.select("sale_id")) == lookup_keys[:3]
    data_dirs = {
        Path(file.removeprefix("file:")).parent for file in history.read().inputFiles()
    }
    index_files = [
        index_file
        for data_dir in data_dirs
        for index_file in data_dir.glob("_buckets/*/part-*")
    ]
    assert get_total_bytes(
        [*matched_df.inputFiles(), *index_files]
    ) < 0.1 * get_total_bytes(history.read().inputFiles())
    assert (
        history.matching(create_small_df(spark, [("hot",)], "sale_id string")).count()
        == 120_000
    )


def test_lookup_falls_back_to_full_scan_without_index(spark, folder):
    spark.range(500).write.parquet(folder.path)
    assert to_sorted_tuples(
        read_matching_buckets([folder], "id bigint", spark.range(498, 600), "id")
    ) == [(498,), (499,)]

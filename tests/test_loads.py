"""Tests for landing, staging, warehouse and incremental loads, verified against their persisted output."""

import json
import math
from collections import Counter
from datetime import date, datetime
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests import awkward
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    generated_source,
    read_source_rows,
    to_sorted_tuples,
    write_source,
    write_table,
)
from tillhouse.errors import ColumnMismatchError, MissingInputError
from tillhouse.functions.text import MISSING_MARKERS
from tillhouse.ml.churn_table import run_churn_features
from tillhouse.operators.skew import repeat_rows
from tillhouse.plans import incremental, warehouse
from tillhouse.plans.facts import assign_dimension_keys
from tillhouse.plans.full_refresh import run_full_refresh, trial_full_refresh
from tillhouse.plans.ingestion import run_ingestion
from tillhouse.plans.landing import run_landing
from tillhouse.plans.staging import run_file_staging, run_staging
from tillhouse.plans.warehouse_increments import load_warehouse_increment
from tillhouse.sources.csvfiles import read_csv
from tillhouse.sources.feeds import SourceTables
from tillhouse.sources.tables import TableStore

MONDAY = datetime(2025, 1, 6, 4)
TUESDAY = datetime(2025, 1, 7, 4)

# Synthetic feeds in their raw upstream format: CSV files with source-specific headers, and no warranty feed.
CSV_FEEDS = {
    "sales": "sale_id,sale_date,store_id,product_id,quantity\nS1,18-01-2024,ST-1,P-1,2\nS2,soon,ST-1,P-1,NA\n",
    "products": "Product_ID,Product_Name,Category_ID,Launch_Date,Price\nP-1,Arc,CAT-1,01/31/2020,10.5\n",
    "customers": "CustomerID,FullName,Age,CreditScore\n007,Ann Aa,34,710\n",
    "employees": "Index,First Name,Last Name\n1,Di,Dee\n",
    "stores": "Country,Store_ID,Store_Name\nNorland,ST-1,North\n",
    "category": "category_id,category_name\nCAT-1,Phones\n",
}


def write_csv_source(folder: Path, **overrides: str) -> str:
    folder.mkdir()
    for feed, text in {**CSV_FEEDS, **overrides}.items():
        (folder / f"{feed}.csv").write_text(text)
    return str(folder)


@pytest.fixture(scope="module")
def as_staged(sources, tmp_path_factory) -> str:
    """Write the edge-case source as a full refresh stages it: missing-value markers nulled, spec documents refetched."""
    feeds = {
        table: [
            [None if value in ("", *MISSING_MARKERS) else value for value in row]
            for row in rows
        ]
        for table, rows in awkward.TABLES.items()
        if table.startswith("feed_")
    }
    resolved_ids = run_sql_definition(sources["awkward"], "fetch_specs_by_key")[
        "product_id"
    ].to_pylist()
    bodies = {
        key: body for key, route, _, body, _ in awkward.RESPONSES if route == "by_key"
    }
    documents = [
        (
            index,
            awkward.KEYED_FILE,
            json.dumps({**json.loads(bodies[key])["data"], "csv_product_name": name}),
        )
        for index, (product_id, name, *_, key) in enumerate(feeds["feed_products"])
        if key and product_id in resolved_ids
    ]
    return write_source(
        tmp_path_factory.mktemp("staged"), spec_documents=documents, **feeds
    )


def test_full_refresh_resumes_from_last_completed_stage(
    spark, sources, as_staged, folder
):
    run_full_refresh(
        spark, sources["awkward"], folder.path, MONDAY, stop_after="staging"
    )
    resumed = run_full_refresh(spark, "no longer needed", folder.path, MONDAY)
    assert [status for _, status in resumed.collect()] == ["finished earlier"] * 2 + [
        "ran"
    ] * 2

    training = TableStore(folder / "training")
    expected = run_sql_definition(as_staged, "warranty_features")
    assert_same_rows(
        repeat_rows(training.read("warranty_training"), "copies").drop("sales_key"),
        expected,
    )
    assert (
        read_csv(training.locate("warranty_training.csv")).count() == expected.num_rows
    )
    summary = warehouse.summarize_warehouse(TableStore(folder / "warehouse"))
    assert_same_rows(summary, run_sql_definition(as_staged, "warehouse_refresh"))
    churn = run_churn_features(spark, (folder / "warehouse").path)
    with_numeric_ids = churn.withColumn(
        "customer_id", F.col("customer_id").cast("bigint")
    )
    assert_same_rows(with_numeric_ids, run_sql_definition(as_staged, "churn_features"))


def test_trial_refresh_aggregates_training_table(spark, sources, as_staged):
    grouped = run_sql_definition(as_staged, "warranty_features").group_by(
        ["category_name", "spec_chipset"]
    )
    expected = grouped.aggregate(
        [("is_claim", "count"), ("is_claim", "sum"), ("quantity", "sum")]
    )
    assert_same_rows(trial_full_refresh(spark, sources["awkward"]), expected)


def test_failed_feed_blocks_downstream_stages_but_not_other_feeds(
    spark, tmp_path, folder
):
    source = write_csv_source(tmp_path / "source")
    # Simulate a corrupt file with content that is not valid Parquet.
    Path(source, "feed_stores.parquet").write_text("cut off in transit")
    status_by_feed = {
        row.feed: row.status
        for row in run_landing(spark, source, (folder / "lake").path, MONDAY).collect()
    }
    assert Counter(status_by_feed.values()) == {"landed": 5, "failed": 1, "skipped": 1}
    assert (status_by_feed["stores"], status_by_feed["warranty"]) == (
        "failed",
        "skipped",
    )
    with pytest.raises(MissingInputError, match="stores"):
        run_full_refresh(spark, source, folder.path, MONDAY)
    assert folder.names() == ["lake"]


def test_record_with_extra_fields_lands_but_is_rejected_in_staging(
    spark, tmp_path, folder
):
    stores = 'Store_ID,City\r\nST-1,"a\r\nb"\r\nST-2,one cell,too many\r\n'
    source = write_csv_source(tmp_path / "source", stores=stores)
    report = run_file_staging(
        spark, source, (folder / "lake").path, (folder / "staging").path, MONDAY
    )
    by_table = {row[0]: row[1:] for row in report.collect()}
    assert by_table["stg_stores"] == ("landed", 2, "loaded", 1, 1)
    assert by_table["stg_warranty"] == ("skipped", 0, "skipped", 0, 0)
    assert to_sorted_tuples(TableStore(folder / "staging").read("stg_stores")) == [
        ("ST-1", None, "a\r\nb", None)
    ]
    assert (
        "too many"
        in TableStore(folder / "staging" / "_reports")
        .read("stg_stores_rejections")
        .first()
        .record
    )


def test_ingestion_raises_when_products_lack_spec_key_column(spark, tmp_path):
    source = write_csv_source(tmp_path / "source")
    with pytest.raises(ColumnMismatchError, match="spec_key"):
        run_ingestion(
            spark,
            source,
            service=lambda route, requests: pytest.fail("nothing to ask for"),
        )


def test_missing_id_column_fails_staging_without_replacing_tables(
    spark, tmp_path, folder
):
    lake = write_csv_source(tmp_path / "lake", stores="City\nAby\n")
    with pytest.raises(ColumnMismatchError, match="store_id"):
        run_staging(spark, lake, folder.path)
    assert not TableStore(folder).has("stg_sales")


def test_warehouse_reload_overwrites_previous_load_and_reports_orphans(
    spark, sources, folder
):
    source = sources["awkward"]
    store = TableStore(folder)
    warehouse.warehouse_refresh(spark, sources["generated"], folder.path)
    report = warehouse.load_warehouse(
        warehouse.build_staging_from_source(SourceTables(spark, source)), store
    )
    audit = run_sql_definition(source, "load_audit").select(report.columns)
    assert_same_rows(report.where(F.col("table_name").startswith("fact")), audit)
    assert_same_rows(
        warehouse.summarize_warehouse(store),
        run_sql_definition(source, "warehouse_refresh"),
    )

    claims = store.read("fact_warranty")
    sales = store.read("fact_sales").withColumnRenamed("date_key", "sale_date_key")
    assert claims.join(
        sales, ["sales_key", "sale_id", "sale_date_key"], "anti"
    ).isEmpty()

    store.replace("dim_store", store.read("dim_store").where("store_key > 1"))
    dangling_counts = dict(
        warehouse.summarize_warehouse(store)
        .select("table_name", "dangling_rows")
        .collect()
    )
    assert dangling_counts["fact_sales"] == sales.where("store_key = 1").count() > 0


def test_single_table_reload_preserves_sale_to_store_mapping(
    spark, sources, tmp_path, folder
):
    def get_sale_store_pairs():
        return to_sorted_tuples(
            store.read("fact_sales")
            .join(store.read("dim_store"), "store_key")
            .select("sale_id", "store_id")
        )

    store = TableStore(folder)
    extended_stores = [("ST-0", "Sorts first", None, None), *awkward.STORES]
    extended_source = write_source(
        tmp_path / "grown", **{**awkward.TABLES, "feed_stores": extended_stores}
    )
    warehouse.warehouse_refresh(spark, sources["awkward"], folder.path)
    before = get_sale_store_pairs()

    warehouse.dim_employee(spark, extended_source, folder.path)
    assert store.read("dim_store").count() == len(awkward.STORES)
    with pytest.raises(MissingInputError, match="withdrawn.*dim_employee"):
        store.read("fact_sales")
    warehouse.dim_store(spark, extended_source, folder.path)
    assert set(warehouse.SURROGATE_KEYS) - store.names() == {
        "dim_employee",
        "fact_sales",
        "fact_warranty",
    }
    warehouse.fact_sales(spark, extended_source, folder.path)
    assert get_sale_store_pairs() == before


def test_increments_resolve_orphans_preserve_existing_rows_and_match_full_refresh(
    spark, sources, tmp_path, folder
):
    def build_staging(name, **overrides):
        source = write_source(tmp_path / name, **awkward.TABLES | overrides)
        return warehouse.build_staging_from_source(SourceTables(spark, source))

    def read_with_failing_claims(table):
        return (
            second_batch(table).where(F.raise_error("stopped").isNull())
            if table == "stg_warranty"
            else second_batch(table)
        )

    store = TableStore(folder)
    sales, claims, products = (
        awkward.TABLES[f"feed_{feed}"] for feed in ("sales", "warranty", "products")
    )
    first_batch = build_staging(
        "first",
        feed_sales=sales[::2],
        feed_warranty=claims[::2],
        feed_products=products[::2],
    )
    second_batch = build_staging(
        "second", feed_sales=sales[1::2], feed_warranty=claims[1::2]
    )
    load_warehouse_increment(first_batch, store, 1)
    before = {
        table: to_sorted_tuples(store.read(table)) for table in warehouse.SURROGATE_KEYS
    }
    with pytest.raises((PySparkException, Py4JJavaError), match="stopped"):
        load_warehouse_increment(read_with_failing_claims, store, 2)
    assert to_sorted_tuples(store.read("dim_product")) == before["dim_product"]

    report = load_warehouse_increment(second_batch, store, 2)
    assert_same_rows(load_warehouse_increment(second_batch, store, 2), report)
    assert all(
        set(rows) <= set(to_sorted_tuples(store.read(table)))
        for table, rows in before.items()
    )
    assert store.superseded() == []
    full_source = sources["awkward"]
    assert_same_rows(
        warehouse.summarize_warehouse(store),
        run_sql_definition(full_source, "warehouse_refresh"),
    )
    claims_df = store.read("fact_warranty").drop("warranty_key", "sales_key")
    assert_same_rows(claims_df, run_sql_definition(full_source, "fact_warranty"))
    pending_counts = report.where("table_name LIKE 'fact%'").select(
        "table_name", "rows_waiting"
    )
    assert_same_rows(
        pending_counts,
        run_sql_definition(full_source, "load_audit").select(
            ["table_name", "rows_dropped"]
        ),
    )


def test_sales_load_without_optional_feeds(spark, tmp_path, sources):
    for table in ("feed_sales", "feed_products", "feed_stores", "spec_documents"):
        write_table(tmp_path / f"{table}.parquet", table, awkward.TABLES[table])
    fact = warehouse.fact_sales(spark, str(tmp_path))
    expected_count = run_sql_definition(sources["awkward"], "fact_sales").num_rows
    assert to_sorted_tuples(fact.groupBy("customer_id", "salesperson_id").count()) == [
        (None, None, expected_count)
    ]


def test_customers_and_salespeople_are_assigned_uniformly_and_independently(spark):
    source = generated_source("sf0.01")

    def get_decile_by_id(table, column):
        ids = sorted(row[column] for row in read_source_rows(source, table))
        return {
            member_id: position * 10 // len(ids)
            for position, member_id in enumerate(ids)
        }

    customer_deciles = get_decile_by_id("feed_customers", "customer_id")
    employee_deciles = get_decile_by_id("feed_employees", "employee_index")
    assignments = assign_dimension_keys(spark, source).collect()
    assert sorted(row.sale_id for row in assignments) == sorted(
        {row["sale_id"] for row in read_source_rows(source, "feed_sales")}
    )
    pair_counts = Counter(
        (customer_deciles[row.customer_id], employee_deciles[row.salesperson_id])
        for row in assignments
    )
    expected = len(assignments) / 100
    assert len(pair_counts) == 100
    assert all(
        abs(count - expected) <= 5 * math.sqrt(expected)
        for count in pair_counts.values()
    )


def test_key_assignment_is_independent_of_other_sales_and_requires_both_dimensions(
    spark, sources, tmp_path
):
    subset_tables = {
        **awkward.TABLES,
        "feed_sales": awkward.TABLES["feed_sales"][40::-1],
    }
    assignments = set(
        to_sorted_tuples(
            assign_dimension_keys(
                spark, write_source(tmp_path / "fewer", **subset_tables)
            )
        )
    )
    assert assignments < set(
        to_sorted_tuples(assign_dimension_keys(spark, sources["awkward"]))
    )
    source_without_employees = write_source(
        tmp_path / "nobody", **{**subset_tables, "feed_employees": []}
    )
    assert {
        row[1:]
        for row in to_sorted_tuples(
            assign_dimension_keys(spark, source_without_employees)
        )
    } == {(None, None)}


def test_fact_with_assigned_parties_matches_standalone_key_assignment(spark, sources):
    assignment_columns = ["sale_id", "customer_id", "salesperson_id"]
    fact = warehouse.fact_sales_drawn_parties(spark, sources["awkward"])
    assert set(to_sorted_tuples(fact.select(assignment_columns))) < set(
        to_sorted_tuples(assign_dimension_keys(spark, sources["awkward"]))
    )
    expected = run_sql_definition(sources["awkward"], "fact_sales").drop_columns(
        assignment_columns
    )
    assert_same_rows(fact.drop("sales_key", *assignment_columns), expected)


def test_sales_upsert_is_order_independent_and_idempotent(spark, sources, folder):
    sales = SourceTables(spark, sources["awkward"])["feed_sales"]
    table = incremental.get_current_sales_table(folder)
    cutoff = datetime(2024, 1, 4)
    for start, end in [(cutoff, None), (None, cutoff), (None, cutoff)]:
        table.upsert(incremental.filter_landed_between(sales, start, end))
    assert_same_rows(
        table.read(), run_sql_definition(sources["awkward"], "sales_upsert")
    )


def test_late_rows_reload_rewrites_only_affected_days_and_is_idempotent(
    spark, tmp_path, folder
):
    sales = [
        ("S1", "2024-01-01", "ST-1", "P-11", "1", None, None, datetime(2024, 1, 2)),
        ("S2", "2024-01-02", "ST-1", "P-11", "1", None, None, datetime(2024, 1, 2)),
        ("S3", "2024-01-02", "ST-2", "P-11", "2", None, None, datetime(2024, 12, 1)),
    ]
    source = write_source(
        tmp_path / "source", **{**awkward.TABLES, "feed_sales": sales}
    )
    first_day = date(2024, 1, 1)
    second_day = date(2024, 1, 2)
    expected = [
        (first_day, "ST-1", 1, 3.0, False),
        (second_day, "ST-1", 1, 3.0, True),
        (second_day, "ST-2", 1, 6.0, True),
    ]
    for _ in range(2):
        assert_same_rows(
            incremental.late_rows_reload(spark, source, folder.path), expected
        )
    _, rewrite_dir = sorted(Path(folder.path).glob("daily_store_totals/[0-9]*"))
    assert to_sorted_tuples(
        spark.read.parquet(str(rewrite_dir)).select("sale_day").distinct()
    ) == [(second_day,)]


def test_product_keys_are_stable_across_missing_products_and_replayed_snapshots(
    spark, sources, folder
):
    snapshots = SourceTables(spark, sources["awkward"])["product_snapshots"]
    for condition in (
        "year(snapshot_ts) < 2024",
        "year(snapshot_ts) = 2024",
        "year(snapshot_ts) >= 2023",
    ):
        dimension = incremental.merge_product_snapshots(
            TableStore(folder), snapshots.where(condition)
        )
    assert_same_rows(
        dimension, run_sql_definition(sources["awkward"], "stable_product_keys")
    )

"""Tests for a warehouse across multiple loads: orphan handling, data skipping, corrections and compaction."""

from datetime import datetime
from pathlib import Path

import pytest

from tests import awkward
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    corrupt_files,
    to_sorted_tuples,
    write_source,
)
from tillhouse.analytics.month_close import run_month_close
from tillhouse.errors import MissingInputError
from tillhouse.plans import warehouse
from tillhouse.plans.compaction import compact_warehouse
from tillhouse.plans.corrections import MEMBER_CHANGES, run_member_corrections
from tillhouse.plans.orphans import (
    BucketedTableSpec,
    read_pending_claims,
    read_pending_sales,
)
from tillhouse.plans.staging import build_staging_from_source
from tillhouse.plans.warehouse_increments import load_warehouse_increment
from tillhouse.sources.feeds import SourceTables
from tillhouse.sources.tables import ADDED, TableStore

LANDED_AT = datetime(2024, 11, 1)
EMPTY_FACT_TABLES = {"feed_sales": [], "feed_warranty": []}


def make_sale(
    sale_id: str,
    store: str = "ST-1",
    product: str = "P-11",
    customer: int | None = None,
    month: int = 11,
):
    return sale_id, f"2024-{month}-05", store, product, "1", customer, None, LANDED_AT


def make_claim(claim_id: str, sale_id: str | None):
    return claim_id, None, sale_id, None, LANDED_AT


@pytest.fixture
def store(folder) -> TableStore:
    return TableStore(folder)


@pytest.fixture
def load(spark, store, tmp_path):
    """Return a function that loads source tables and returns the reported counts of pending sales and claims."""

    def run_load(load_no: int, by_month: bool = False, **tables) -> list[int]:
        staged = build_staging_from_source(
            SourceTables(spark, write_source(tmp_path / f"delivery{load_no}", **tables))
        )
        report = load_warehouse_increment(staged, store, load_no, by_month).where(
            "table_name LIKE 'fact%'"
        )
        return [
            pending_count
            for _, pending_count in to_sorted_tuples(
                report.select("table_name", "rows_waiting")
            )
        ]

    return run_load


def test_release_can_create_and_append_to_table(spark, store):
    with store.release() as release:
        release.write("numbers", spark.range(2))
        release.write("numbers" + ADDED, spark.range(2, 3))
    assert to_sorted_tuples(store.read("numbers")) == [(0,), (1,), (2,)]


def test_first_increment_after_full_refresh_is_visible_to_next_load(
    spark, store, load, tmp_path
):
    source = write_source(
        tmp_path / "source",
        **awkward.TABLES | EMPTY_FACT_TABLES | {"feed_sales": [make_sale("S1")]},
    )
    warehouse.load_warehouse(
        build_staging_from_source(SourceTables(spark, source)), store
    )
    assert load(
        2,
        feed_sales=[make_sale("S2")],
        feed_warranty=[make_claim("C1", "S1"), make_claim("C3", "S3")],
    ) == [0, 1]
    assert load(
        3,
        feed_sales=[make_sale("S1"), make_sale("S3")],
        feed_warranty=[make_claim("C2", "S2")],
    ) == [0, 0]
    assert to_sorted_tuples(store.read("fact_warranty").select("claim_id")) == [
        ("C1",),
        ("C1",),
        ("C2",),
        ("C3",),
    ]


def test_orphans_are_read_only_when_resolvable_and_loaded_once(store, load):
    sales = [make_sale("lacks both", "new store", "new product")] * 2 + [
        make_sale("lacks store", "new store"),
        make_sale("S", None),
    ]
    claims = [
        make_claim("C1", "lacks both"),
        make_claim("C2", "never sold"),
        make_claim("C3", None),
    ]
    assert load(
        1, **awkward.TABLES | {"feed_sales": sales, "feed_warranty": claims}
    ) == [4, 3]

    tables = (warehouse.WAITING_SALES, warehouse.CLAIMS_BY_SALE)
    orphan_backups = corrupt_files(
        [
            file
            for table in tables
            for file in Path(store.root.path).glob(f"*/{table}/*.parquet")
        ]
    )
    assert load(
        2,
        feed_sales=[make_sale("unrelated")],
        feed_stores=[("ST-900", None, None, None)],
    ) == [4, 3]
    for file, content in orphan_backups.items():
        file.write_bytes(content)

    product = ("new product", "Late", None, None, "5", None)
    new_store = ("new store", None, None, None)
    assert load(3, feed_products=[product]) == [4, 3]
    assert to_sorted_tuples(read_pending_sales(store).select("awaits")) == [
        ("store_id new store",)
    ] * 3 + [(None,)]
    assert load(4, feed_products=[product], feed_stores=[new_store]) == [1, 2]
    expected_sale_ids = [
        ("lacks both",),
        ("lacks both",),
        ("lacks store",),
        ("unrelated",),
    ]
    assert (
        to_sorted_tuples(store.read("fact_sales").select("sale_id"))
        == expected_sale_ids
    )
    assert (
        to_sorted_tuples(store.read("fact_warranty").select("claim_id"))
        == [("C1",)] * 2
    )
    assert to_sorted_tuples(read_pending_sales(store).select("sale_id")) == [("S",)]
    assert to_sorted_tuples(read_pending_claims(store).select("claim_id")) == [
        ("C2",),
        ("C3",),
    ]


def test_compaction_preserves_rows_and_supersedes_all_earlier_releases(
    spark, store, load, tmp_path, monkeypatch
):
    def snapshot_tables() -> dict[str, tuple]:
        return {
            table: ((df := store.read(table)).columns, to_sorted_tuples(df))
            for table in warehouse.SURROGATE_KEYS
        }

    def fail_write(*_):
        raise RuntimeError("stopped")

    with pytest.raises(MissingInputError, match="fact_sales"):
        compact_warehouse(store)
    sales = [
        make_sale("S1", customer=901),
        make_sale("S2", customer=902, month=10),
        make_sale("S3", "ST-901"),
        make_sale("S4", "ST-902"),
    ]
    stores, customers = (
        [(f"{prefix}{n}" if prefix else n, None, None, None) for n in (901, 902)]
        for prefix in ("ST-", "")
    )
    claims = [make_claim("C4", "S4"), make_claim("C3", "S3")]
    load(
        1,
        by_month=True,
        **awkward.TABLES | {"feed_sales": sales, "feed_warranty": claims[:1]},
    )
    load(2, feed_stores=stores[:1], feed_customers=customers[:1])
    before = snapshot_tables()
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(BucketedTableSpec, "write", fail_write)
        compact_warehouse(store)
    assert "fact_sales" not in {
        row.table_name for row in compact_warehouse(store, leave_facts=True).collect()
    }
    assert (
        len(store.parts("fact_sales")),
        len(store.parts("dim_store")),
        snapshot_tables(),
    ) == (2, 1, before)

    assert {row.parts for row in compact_warehouse(store).collect()} == {1}
    assert len(store.superseded()) == 3
    corrupt_files(
        [
            file
            for release in store.superseded()
            for file in Path(release.path).rglob("*.parquet")
        ]
    )
    assert snapshot_tables() == before
    assert store.read(warehouse.WAITING_SALES).count() == 1

    assert load(
        3, feed_stores=stores, feed_customers=customers, feed_warranty=claims[1:]
    ) == [0, 0]
    members = {
        "feed_stores": [*awkward.STORES, *stores],
        "feed_customers": [*awkward.CUSTOMERS, *customers],
    }
    full_source = write_source(
        tmp_path / "all",
        **awkward.TABLES | members | {"feed_sales": sales, "feed_warranty": claims},
    )
    assert_same_rows(
        warehouse.summarize_warehouse(store),
        run_sql_definition(full_source, "warehouse_refresh"),
    )
    assert_same_rows(
        warehouse._read_sales_with_natural_keys(store).drop("sales_key", "month_key"),
        run_sql_definition(full_source, "fact_sales"),
    )
    corrupt_files(
        Path(store.root.path).glob("*/fact_sales*/month_key=202410/*.parquet")
    )
    november_report = run_month_close(spark, store.root.path, 2024, "November")
    assert_same_rows(
        november_report, run_sql_definition(full_source, "month_close_report")
    )


def test_corrections_preserve_surrogate_keys_pending_ids_and_historical_prices(
    spark, store, load, tmp_path
):
    def apply_corrections(name: str, **tables) -> list[tuple]:
        return to_sorted_tuples(
            run_member_corrections(
                spark, write_source(tmp_path / name, **tables), store.root.path
            )
        )

    def make_products(*prices: str) -> list[tuple]:
        return [
            (f"P-{11 + index}", "Phone", "late", None, price, None)
            for index, price in enumerate(prices)
        ]

    with pytest.raises(MissingInputError, match="no dimension"):
        apply_corrections("too early")
    stores = [("ST-1", "Old", "Town", None), ("ST-2", "Same", None, None)]
    load(
        1,
        feed_stores=stores,
        feed_products=make_products("3", "849"),
        feed_sales=[make_sale("S1")],
    )

    ambiguous_stores = [
        ("ST-2", "One", None, None),
        ("ST-2", "Other", None, None),
        (None, "No id", None, None),
    ]
    store_updates = [
        *[("ST-1", "Old", None, "Land")] * 2,
        ("ST-3", "Unknown", None, None),
        *ambiguous_stores,
    ]
    first_changes = apply_corrections(
        "first",
        feed_stores=store_updates,
        feed_products=make_products("3.0", " 849.00"),
    )
    assert first_changes == [
        (1, "dim_store", "ST-1", "city", "Town", None),
        (1, "dim_store", "ST-1", "country", None, "Land"),
    ]
    assert to_sorted_tuples(store.read("dim_store")) == [
        (1, "ST-1", "Old", None, "Land"),
        (2, *stores[1]),
    ]
    second_changes = apply_corrections(
        "second", feed_stores=store_updates, feed_products=make_products("4.5")
    )
    assert second_changes == [(2, "dim_product", "P-11", "price", "3.00", "4.50")]
    assert (
        apply_corrections(
            "repeat", feed_stores=store_updates, feed_products=make_products("4.5")
        )
        == []
    )
    assert (
        to_sorted_tuples(store.read(MEMBER_CHANGES)) == first_changes + second_changes
    )

    load(2, feed_sales=[make_sale("S2")], feed_category=[("late", "Phones")])
    sale_prices = store.read("fact_sales").select(
        "sale_id", "product_key", "unit_price"
    )
    assert to_sorted_tuples(sale_prices) == [("S1", 1, 3.0), ("S2", 1, 4.5)]
    assert to_sorted_tuples(
        store.read("dim_product").select("product_key", "category_key")
    ) == [(1, 1), (2, 1)]

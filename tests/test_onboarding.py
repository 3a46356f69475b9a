"""Test landing and staging of a sender's product file and the catalogue file. All files are synthetic."""

import json
from datetime import datetime
from pathlib import Path

import pytest

from tests import awkward
from tests.support import to_sorted_tuples, write_source
from tillhouse.errors import MalformedFileError, ColumnMismatchError, MissingInputError
from tillhouse.plans.catalogue_staging import run_array_staging, run_catalogue_staging
from tillhouse.plans.onboarding import run_product_onboarding
from tillhouse.plans.staging import run_file_staging
from tillhouse.sources.tables import TableStore

MONDAY = datetime(2025, 1, 6, 4)
TUESDAY = datetime(2025, 1, 7, 4)

PRODUCT_FILE = (
    "Note,Product_ID,Product_Name,Category_ID,Price,spec_key,Device Key\r\n"
    '"a\r\nb",P-1,Arc,CAT-1,10.5,ignored,arc-1\n'
    ",P-2,Arc,CAT-X,junk,ignored,arc-2\r\n"
    ",P-3,Fir,CAT-2,3,arc-1,down\n"
    ",P-4,Elm,CAT-2,4,arc-1,NA\r\n"
    "one,cell,too,many,for,this,header,here\n"
)


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    bodies = {
        f"arc-{n}": json.dumps({"status": 200, "data": {"chipset": f"Zed {n}"}})
        for n in "12"
    }
    responses = [(key, "by_key", 200, body, None) for key, body in bodies.items()] + [
        ("down", "by_key", 503, "", None)
    ]
    return write_source(
        tmp_path_factory.mktemp("source"),
        feed_category=awkward.CATEGORIES,
        spec_responses=responses,
    )


@pytest.fixture
def storage(folder) -> list[str]:
    return [(folder / name).path for name in ("lake", "staging", "warehouse")]


def test_onboarding_loads_product_dimension_using_custom_key_header(
    spark, put, folder, source, storage
):
    TableStore(folder / "warehouse").replace("fact_sales", spark.range(1))
    result = run_product_onboarding(
        spark,
        put("sent.csv", PRODUCT_FILE).path,
        "Device Key",
        source,
        *storage,
        MONDAY,
    )
    actual_df = result.select(
        "product_id",
        "price",
        "category_id",
        "spec_chipset",
        "spec_key",
        "sender_record.Note",
    )
    assert to_sorted_tuples(actual_df) == [
        ("P-1", 10.5, "CAT-1", "Zed 1", "arc-1", "a\r\nb"),
        ("P-1", 10.5, "CAT-1", "Zed 2", "arc-1", "a\r\nb"),
        ("P-2", None, None, "Zed 1", "arc-2", None),
        ("P-2", None, None, "Zed 2", "arc-2", None),
        ("P-3", 3.0, "CAT-2", None, "down", None),
        ("P-4", 4.0, "CAT-2", None, None, None),
    ]
    keys = ["product_key", "product_id", "spec_chipset"]
    assert to_sorted_tuples(
        TableStore(folder / "warehouse").read("dim_product").select(keys)
    ) == to_sorted_tuples(result.select(keys))
    with pytest.raises(MissingInputError, match="withdrawn"):
        TableStore(folder / "warehouse").read("fact_sales")

    (landed_file,) = Path(folder.path).glob(
        "lake/products_20250106_040000.csv/*/part-*"
    )
    assert landed_file.read_bytes() == PRODUCT_FILE.encode()
    assert [
        TableStore(folder / "staging").read(table).count()
        for table in ("stg_products", "stg_specs_raw")
    ] == [4, 2]
    assert (
        TableStore(folder / "staging" / "_reports")
        .read("stg_products_rejections")
        .count()
        == 1
    )
    problems_df = (
        TableStore(folder / "lake" / "_reports")
        .read("keyed_specs_outcomes")
        .select("product_id", "problem")
        .dropna()
    )
    assert to_sorted_tuples(problems_df) == [
        ("P-3", "HTTP status 503"),
        ("P-4", "no spec key"),
    ]


def test_missing_key_header_raises_error_listing_available_columns(
    spark, put, folder, source, storage
):
    with pytest.raises(ColumnMismatchError, match="Vendor_Key.*Note.*Device Key"):
        run_product_onboarding(
            spark, put("sent.csv", PRODUCT_FILE).path, "Vendor_Key", source, *storage
        )
    assert folder.names() == ["lake", "sent.csv"]


def test_onboarding_without_documents_writes_no_spec_snapshot_and_ignores_stale_ones(
    spark, put, folder, source, storage
):
    put(
        "lake/keyed_specs_20200101_000000.json",
        '[{"csv_product_name": "Fir", "chipset": "old"}]',
    )
    file = put("sent.csv", "Product_ID,Product_Name,Key\nP-3,Fir,down\r\n")
    result = run_product_onboarding(spark, file.path, "Key", source, *storage, MONDAY)
    assert to_sorted_tuples(
        result.select("product_id", "price", "spec_chipset", "spec_key")
    ) == [("P-3", None, None, "down")]
    assert not (folder / "lake" / "keyed_specs_20250106_040000.json").exists()


def test_staging_keeps_all_rows_with_mixed_line_endings(spark, put, folder, storage):
    put("sent/stores.csv", 'Store_ID,City\r\nST-1,Aby\nST-2,"B\r\nby"\nST-3,Cby\n')
    put("sent/products.csv", "Product_ID,Vendor_Key\nP-1,k1\r\nP-2,k2\r\n")
    run_file_staging(
        spark, (folder / "sent").path, *storage[:2], MONDAY, key_header="Vendor_Key"
    )
    read_staged = TableStore(folder / "staging").read
    assert to_sorted_tuples(read_staged("stg_stores").select("city")) == [
        ("Aby",),
        ("B\r\nby",),
        ("Cby",),
    ]
    assert to_sorted_tuples(
        read_staged("stg_products").select("product_id", "spec_key")
    ) == [("P-1", "k1"), ("P-2", "k2")]


def test_catalogue_matches_are_landed_as_sorted_json_array_and_staged(
    spark, put, folder, storage
):
    products = put(
        "products.csv",
        "product_id,product_name\n1,Élm\n2,Fir\n3,Fir\n4,Arc\n5,Oak\n6,Yew\n",
    )
    entries = {
        "Élm": {"ram": "8GB RAM", "note": '"],['},
        "Arc": None,
        "Yew": [1],
        "Fir": {"specs": {"chipset": "Zed"}},
    }
    catalogue = put(
        "catalogue.json",
        '{"Fir": {"chipset": "replaced"}, ' + json.dumps(entries, indent=1)[1:],
    )
    result = run_catalogue_staging(
        spark, products.path, catalogue.path, *storage[:2], MONDAY
    )
    actual_df = result.select(*result.columns[:5], "catalogue_entries")
    assert to_sorted_tuples(actual_df) == [
        (1, "Fir", 3, "Zed", None, 5),
        (2, "Élm", 4, None, "8GB", 5),
    ]

    expected_docs = [
        entries[name] | {"csv_product_name": name, "source": "catalogue"}
        for name in ("Fir", "Élm")
    ]
    landed_json = Path(
        folder.path, "lake", "internal_specs_20250106_040000.json"
    ).read_text()
    assert json.loads(landed_json) == expected_docs and landed_json.startswith(
        '[\n  {\n    "specs"'
    )
    outcomes_df = TableStore(folder / "lake" / "_reports").read(
        "internal_specs_outcomes"
    )
    assert to_sorted_tuples(
        outcomes_df.where("problem IS NOT NULL").select("product_name")
    ) == [("Arc",), ("Oak",), ("Yew",)]

    with pytest.raises(MalformedFileError):
        run_array_staging(spark, put("cut_off.json", landed_json[:-9]).path, storage[1])
    assert [
        json.loads(row[-1])
        for row in to_sorted_tuples(
            TableStore(folder / "staging").read("stg_specs_raw")
        )
    ] == expected_docs


@pytest.mark.parametrize(
    ("name", "reason"),
    [("absent.json", "There is no file"), ("cut.json", "not a JSON object")],
)
def test_missing_or_malformed_catalogue_yields_no_matches(
    spark, put, folder, storage, name, reason
):
    put("cut.json", '{"Fir": {"ram": "8GB"}, "Elm": {')
    products = put("products.csv", "product_id,product_name\n1,Fir\n")
    assert (
        run_catalogue_staging(
            spark, products.path, (folder / name).path, *storage[:2], TUESDAY
        ).count()
        == 0
    )
    assert (folder / "lake").names() == ["_reports"]
    assert (
        reason
        in TableStore(folder / "lake" / "_reports")
        .read("internal_specs_outcomes")
        .first()
        .problem
    )

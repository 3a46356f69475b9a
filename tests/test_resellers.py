"""Test reseller consolidation using synthetic drop folders."""

from datetime import datetime

from tests import awkward
from tests.support import assert_same_rows, write_source
from tillhouse.plans.resellers import reseller_consolidation
from tillhouse.sources.tables import TableStore

OLD = datetime(2024, 1, 1)
NEW = datetime(2024, 2, 1)
SALES_HEADER = "sale_id,sale_date,store_id,product_id,quantity\n"
FILES = [
    ("products_2.csv", "a", OLD, "Product_ID,Price\nP-1,999\n"),
    (
        "products_1.csv",
        "a",
        NEW,
        "Product_ID,Product_Name,Price\nP-1,Arc,10\nP-2,Fir,junk\nP-2,NA,3\nNA,Elm,1\n",
    ),
    (
        "keyed_specs_1.json",
        "a",
        OLD,
        '[{"csv_product_name": "Arc", "chipset": "Zed"}, 5]',
    ),
    (
        "sales_1.csv",
        "a",
        OLD,
        SALES_HEADER
        + "S1,18/01/2024,ST-1,P-1,2\nS2,soon,ST-1,P-2,1\nS3,,gone,P-1,1\nS4,,ST-1,NA,1\n",
    ),
    (
        "warranty_1.csv",
        "a",
        OLD,
        "claim_id,sale_id\nC1,S2\nC1,S2\nC2,S3\nC3,S1,too long\n",
    ),
    ("products_1.csv", "b", OLD, "Product_ID,Product_Name,Price\nP-1,Arc,7\n"),
    ("keyed_specs_1.json", "b", OLD, '[{"cut off'),
    (
        "sales_1.csv",
        "b",
        OLD,
        SALES_HEADER + "S2,2024-03-01,ST-1,P-1,1\nS5,,ST-1,P-2,1\n",
    ),
]


def test_prices_and_claims_are_joined_within_each_reseller_folder(
    shuffling_spark, tmp_path, folder
):
    source = write_source(
        tmp_path / "source", lake_files=FILES, feed_stores=awkward.STORES
    )
    assert_same_rows(
        reseller_consolidation(shuffling_spark, source, folder.path),
        [
            ("a", "S1", 20240118, "P-1", "ST-1", 2.0, 10.0, 20.0, "Zed", 0),
            ("a", "S2", 0, "P-2", "ST-1", 1.0, 0.0, 0.0, None, 2),
            ("a", "S2", 0, "P-2", "ST-1", 1.0, 3.0, 3.0, None, 2),
            ("b", "S2", 20240301, "P-1", "ST-1", 1.0, 7.0, 7.0, None, 0),
        ],
    )
    assert_same_rows(
        TableStore(folder).read("reseller_rejections").select("folder", "problem"),
        [
            ("a", "more cells than the header"),
            ("b", "no warranty file"),
            ("b", "no JSON array"),
        ],
    )
    assert_same_rows(
        TableStore(folder).read("reseller_loads"),
        [
            ("a", "reseller_products", 4, 0),
            ("a", "reseller_sales", 3, 2),
            ("a", "reseller_warranty", 4, 1),
            ("b", "reseller_products", 1, 0),
            ("b", "reseller_sales", 1, 1),
        ],
    )


def test_returns_empty_result_without_drop_folders(spark, sources):
    assert reseller_consolidation(spark, sources["empty"]).count() == 0

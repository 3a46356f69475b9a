import csv
import gzip
from datetime import datetime
from pathlib import Path

from tests.support import assert_same_rows
from tillhouse.ml.warranty_table import TRAINING_TABLE, with_claim_label
from tillhouse.plans.full_refresh import run_full_refresh
from tillhouse.sources.tables import TableStore


def test_full_refresh_writes_gzipped_csv_with_headers(spark, sources, folder):
    run_full_refresh(spark, sources["generated"], folder.path, datetime(2025, 1, 6))
    assert {path.suffix for path in Path(folder.path).rglob("*.csv/part-*")} == {".gz"}
    store = TableStore(folder / "training")
    exported_keys = []
    for part in Path(store.locate(f"{TRAINING_TABLE}.csv").path).glob("part-*"):
        with gzip.open(part, "rt", encoding="utf-8", newline="") as csv_file:
            exported_keys += [
                int(record["sales_key"]) for record in csv.DictReader(csv_file)
            ]
    key_counts = store.read(TRAINING_TABLE).select("sales_key", "copies").collect()
    assert exported_keys and sorted(exported_keys) == sorted(
        key for key, copies in key_counts for _ in range(copies)
    )


def test_claim_labels_are_unchanged_when_unclaimed_sales_bypass_join(
    spark, shuffling_spark
):
    def build_labelled_sales(session):
        sales_df = session.range(300).selectExpr("id", "nullif(id % 200, 5) AS sale")
        return with_claim_label(
            sales_df,
            session.range(90).selectExpr("nullif(id % 50 * 5, 5) AS sale"),
            "sale",
        )

    assert_same_rows(build_labelled_sales(shuffling_spark), build_labelled_sales(spark))

"""Test reports against hand-calculated results. All sales data is synthetic."""

from datetime import date, datetime

from tests import awkward
from tests.support import assert_same_rows, write_source
from tillhouse.analytics.claims import claim_vintages
from tillhouse.analytics.customers import churn_threshold_sweep

LANDED_AT = datetime(2025, 1, 1)
MASTER_TABLES = {
    "feed_stores": awkward.STORES,
    "feed_products": [("P-1", "Device", None, None, "10", None)],
}


def make_sales(*sale_dates: str) -> list[tuple]:
    return [
        (f"S{i}", sale_date, "ST-1", "P-1", "1", i, None, LANDED_AT)
        for i, sale_date in enumerate(sale_dates)
    ]


def test_claim_vintages_count_only_sales_that_reached_each_age(spark, tmp_path):
    sales = make_sales(
        "2024-09-30", "2024-10-05", "2024-10-06", "2024-11-05", "2024-12-05"
    )
    claims = [
        ("C1", "2024-12-20", "S1", None, LANDED_AT),
        ("C2", "2024-01-01", "S4", None, LANDED_AT),
    ]
    q3_start = date(2024, 7, 1)
    q4_start = date(2024, 10, 1)
    assert_same_rows(
        claim_vintages(
            spark,
            write_source(
                tmp_path, **MASTER_TABLES, feed_sales=sales, feed_warranty=claims
            ),
        ),
        [
            *((q3_start, age, 0, 1, 0.0) for age in range(4)),
            (q4_start, 0, 1, 4, 0.25),
            (q4_start, 1, 0, 3, 0.0),
            (q4_start, 2, 1, 2, 0.5),
        ],
    )


def test_churn_sweep_includes_thresholds_matching_no_customer_recency(spark, tmp_path):
    customers = [(customer_id, None, None, None) for customer_id in range(4)]
    sales = make_sales("2024-04-10", "2024-04-03", "2024-04-03", "2024-01-01")
    sweep_df = churn_threshold_sweep(
        spark,
        write_source(
            tmp_path, **MASTER_TABLES, feed_sales=sales, feed_customers=customers
        ),
    )
    churned_counts = [3] * 7 + [1] * 93 + [0]
    assert_same_rows(
        sweep_df,
        [
            (threshold, count, count / 4)
            for threshold, count in enumerate(churned_counts)
        ],
    )

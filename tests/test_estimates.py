"""Check that the approximate reports stay within their documented error bounds."""

from collections import Counter, defaultdict

import pytest

from tests.support import run_sql_definition, generated_source, read_source_rows
from tillhouse.analytics import estimates


@pytest.fixture(params=["larger", "awkward", "empty"])
def source(request, sources):
    return {**sources, "larger": generated_source("sf0.01")}[request.param]


def test_approx_distinct_buyers_within_tolerance_at_every_grain(spark, source):
    parsed_dates = {
        row["raw"]: row["day"]
        for row in run_sql_definition(source, "date_readings").to_pylist()
    }
    stores = read_source_rows(source, "feed_stores")
    country_by_store = {
        row["store_id"]: "Unknown" if row["country"] is None else row["country"]
        for row in stores
    }
    buyers = defaultdict(list)
    for sale in read_source_rows(source, "feed_sales"):
        if (
            sale["customer_id"] is not None
            and sale["sale_date"] in parsed_dates
            and sale["store_id"] in country_by_store
        ):
            country = country_by_store[sale["store_id"]]
            month = parsed_dates[sale["sale_date"]].replace(day=1)
            for group in (
                ("month", country, month),
                ("country", country, None),
                ("all", None, None),
            ):
                buyers[group].append(sale["customer_id"])
    actual = {
        row[:3]: row
        for row in estimates.approx_distinct_buyers(spark, source).collect()
    }
    assert actual.keys() == buyers.keys()
    for group, ids in buyers.items():
        assert actual[group].sale_rows == len(ids)
        assert actual[group].buyers == pytest.approx(len(set(ids)), rel=0.03)


def test_approx_amount_quantiles_within_rank_error(spark, source):
    category_ids = {
        row["category_id"] for row in read_source_rows(source, "feed_category")
    }
    amounts = defaultdict(list)
    for sale in run_sql_definition(source, "accepted_sales").to_pylist():
        if sale["category_id"] in category_ids:
            amounts[sale["category_id"]].append(float(sale["amount"]))
    actual = estimates.approx_amount_quantiles(spark, source).collect()
    assert sorted(row[:2] for row in actual) == [
        (c, pct) for c in sorted(amounts) for pct in (25, 50, 75, 90, 99)
    ]
    for category, pct, row_count, amount in actual:
        assert row_count == len(amounts[category]) and amount in amounts[category]
        assert (
            sum(value < amount for value in amounts[category])
            <= (pct / 100 + 0.001) * row_count + 1
        )
        assert (
            sum(value <= amount for value in amounts[category])
            >= (pct / 100 - 0.001) * row_count - 1
        )


def test_finds_all_frequent_keys_with_bounded_count_error(spark, source):
    sales = read_source_rows(source, "feed_sales")
    actual = estimates.frequent_sales_keys(spark, source).collect()
    for column in ("product_id", "store_id", "customer_id"):
        counts = Counter(
            str(sale[column]) for sale in sales if sale[column] is not None
        )
        total, rows_by_key = counts.total(), {
            row.key_value: row for row in actual if row.column_name == column
        }
        assert {
            key for key, count in counts.items() if count >= 0.004 * total
        } <= rows_by_key.keys()
        for key, row in rows_by_key.items():
            assert counts[key] >= 0.002 * total
            assert abs(row.estimated_rows - counts[key]) <= 0.001 * total
            assert row.share == row.estimated_rows / total

"""Test claim checks and the warranty reserve on synthetic sales and claims with known results."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, to_sorted_tuples, write_source
from tillhouse.analytics.reserves import (
    project_claims,
    risk_cells,
    warranty_claim_reserve,
)
from tillhouse.errors import MissingInputError
from tillhouse.plans.claim_checks import (
    SalesHistory,
    run_claim_check,
    run_sales_archiving,
)
from tillhouse.session import create_small_df
from tillhouse.sources.feeds import SOURCE_SCHEMAS, SourceTables

EARLY = datetime(2024, 1, 1)
LATE = datetime(2024, 6, 1)
CLAIM_RATES = {"Calm": 0.1, "Hot": 0.5}
END_OF_JULY = datetime(2024, 7, 31)


def make_sale(
    sale_id: str,
    sale_date: str | None,
    quantity: str = "1",
    landed: datetime = EARLY,
    product: str = "Calm",
) -> tuple:
    return sale_id, sale_date, "ST-1", product, quantity, None, None, landed


def test_claim_verdict_uses_latest_sale_version(spark, tmp_path, folder):
    initial_sales = [
        make_sale("leap", "2020-02-29"),
        make_sale("back", "2023-01-01"),
        make_sale("mended", "soon"),
        make_sale("vague", None),
    ]
    corrections = [
        make_sale("back", "2023-01-01", "-1", LATE),
        make_sale("mended", "2023-05-01", landed=LATE),
    ]
    cases = [
        ("leap", "2020-02-29", "covered"),
        ("leap", "2022-02-28", "covered"),
        ("leap", "2022-03-01", "expired"),
        ("leap", "2020-02-28", "before_sale"),
        ("leap", "pending", "undated"),
        ("vague", "2023-06-01", "undated"),
        ("back", "2023-06-01", "returned"),
        ("mended", "2023-06-01", "covered"),
        ("LEAP", "2021-01-01", "unknown_sale"),
        (None, "2021-01-01", "unknown_sale"),
    ]
    claims = [
        (str(i), claim_date, sale_id, None, LATE)
        for i, (sale_id, claim_date, _) in enumerate(cases)
    ]
    stale_claim = ("0", "1999-01-01", "back", None, EARLY)
    nightly_source = write_source(
        tmp_path / "night",
        feed_sales=corrections,
        feed_warranty=[*claims, *claims, stale_claim],
    )
    with pytest.raises(MissingInputError, match="history"):
        run_claim_check(spark, nightly_source, folder.path)

    batches = [
        (nightly_source, 2),
        (write_source(tmp_path / "first", feed_sales=initial_sales), 1),
        (nightly_source, 2),
    ]
    reports = [
        run_sales_archiving(spark, source, folder.path, batch_id).first()
        for source, batch_id in batches
    ]
    assert [report.is_new for report in reports] == [True, True, False]
    verdicts_df = run_claim_check(spark, nightly_source, folder.path).select(
        "claim_id", "verdict"
    )
    assert to_sorted_tuples(verdicts_df) == [
        (str(i), case[-1]) for i, case in enumerate(cases)
    ]


def test_claim_check_skips_unneeded_history_files(spark, folder):
    history = SalesHistory(folder)
    template_df = create_small_df(
        spark, [make_sale("", "2024-01-01")], SOURCE_SCHEMAS["feed_sales"]
    )
    numbered_df = template_df.withColumn(
        "number", F.explode(F.sequence(F.lit(1), F.lit(100_000)))
    )
    history.add(numbered_df.withColumn("sale_id", F.concat(F.lit("SL-"), "number")))
    claim_rows = [
        (f"CL-{i}", "2024-02-01", f"SL-{i}", None, LATE)
        for i in (*range(500, 550), 77_777)
    ]
    claims_df = create_small_df(spark, claim_rows, SOURCE_SCHEMAS["feed_warranty"])

    all_files = set(history.table.read().inputFiles())
    required_files = set(history.named_by(claims_df).inputFiles())
    assert 0 < len(required_files) < 0.1 * len(all_files)
    for file in all_files - required_files:
        Path(file.removeprefix("file:")).write_text(
            "made-up bytes that are not to be read"
        )
    assert to_sorted_tuples(history.check(claims_df).groupBy("verdict").count()) == [
        ("covered", 51)
    ]


@pytest.fixture(scope="module")
def shifting_sales(tmp_path_factory) -> str:
    """Write a source where the high-risk product is 20% of sales through March and 80% in July. Claims span 4 months."""
    sales, claims = [], []
    for month, high_risk_count in ((1, 200), (2, 200), (3, 200), (7, 800), (9, 200)):
        for product, count in (
            ("Hot", high_risk_count),
            ("Calm", 1000 - high_risk_count),
        ):
            sale_ids = [f"{product}-{month}-{i}" for i in range(count)]
            sales += [
                make_sale(sale_id, f"2024-{month}-15", product=product)
                for sale_id in sale_ids
            ]
            claimed_sales = enumerate(sale_ids[: round(count * CLAIM_RATES[product])])
            claims += [
                (sale_id, f"2024-{month + i % 4}-20", sale_id, None, LATE)
                for i, sale_id in claimed_sales
            ]
    return write_source(
        tmp_path_factory.mktemp("shifting"),
        feed_sales=sales + sales[:50],
        feed_warranty=claims,
        feed_products=[
            ("Calm", "Calm", "CAT-1", None, "100", None),
            ("Hot", "Hot", "CAT-1", None, "300", None),
        ],
        feed_category=[("CAT-1", "Phones")],
        feed_stores=[("ST-1", None, None, None)],
        spec_documents=[
            (
                i,
                "keyed_specs_20240101_000000.json",
                f'{{"csv_product_name": "{name}", "chipset": "{name}"}}',
            )
            for i, name in enumerate(CLAIM_RATES)
        ],
    )


def test_true_rates_predict_later_claims_and_uniform_risk_underestimates(
    shuffling_spark, shifting_sales
):
    tables = SourceTables(shuffling_spark, shifting_sales)
    rates_df = create_small_df(
        shuffling_spark, CLAIM_RATES.items(), "product_id string, claim_rate double"
    )
    assert_same_rows(
        project_claims(risk_cells(tables, rates_df), END_OF_JULY, warranty_months=4),
        [
            ("CAT-1", date(2024, 1, 1), 3000, 540, 0.0, 0.0, 0),
            (
                "CAT-1",
                date(2024, 7, 1),
                1000,
                105,
                315.0,
                300 * 300.0 + 15 * 100.0,
                315,
            ),
        ],
    )
    unweighted_df = warranty_claim_reserve(
        shuffling_spark, shifting_sales, as_of=END_OF_JULY, warranty_months=4
    )
    assert unweighted_df.agg(F.sum("expected_claims")).first()[0] == pytest.approx(135)

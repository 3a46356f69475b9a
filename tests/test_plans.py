"""Check physical query plans for scalability regressions."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from tillhouse.jobs import JOBS

# Physical operators that compare all pairs of rows or run a row-at-a-time Python UDF.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture
def plan_of(shuffling_spark, sources, capsys):
    def explain(job):
        result = JOBS[job](shuffling_spark, sources["awkward"])
        capsys.readouterr()
        result.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def steps_of(shuffling_spark, sources, monkeypatch):
    """Return a function that runs a job and captures the plan of each write or collect, including intermediate tables."""
    captured_plans = []

    def patch_action(cls, action, get_df):
        original_method = getattr(cls, action)

        def wrapper(self, *args, **kwargs):
            if get_df(self).sparkSession is shuffling_spark:
                captured_plans.append(
                    (
                        action,
                        get_df(self)._jdf.queryExecution().executedPlan().toString(),
                    )
                )
            return original_method(self, *args, **kwargs)

        monkeypatch.setattr(cls, action, wrapper)

    patch_action(DataFrameWriter, "parquet", lambda writer: writer._df)
    patch_action(DataFrame, "collect", lambda df: df)
    return lambda job: (JOBS[job](shuffling_spark, sources["awkward"]), captured_plans)[
        1
    ]


@pytest.mark.parametrize(
    "job",
    [
        "revenue_rollup",
        "salesperson_ranking",
        "sales_at_historic_price",
        "surrogate_keys",
        "match_unlinked_products",
    ],
)
def test_plan_avoids_unscalable_operators_single_partitions_and_broadcasts(
    plan_of, job
):
    plan = plan_of(job)
    assert [
        node
        for node in (*UNSCALABLE_OPERATORS, "SinglePartition", "BroadcastExchange")
        if node in plan
    ] == []


def test_cohort_retention_prunes_columns_and_salts_hot_product_key(plan_of):
    plan = plan_of("customer_cohort_retention")
    assert set(re.findall("ReadSchema: struct<(.*)>", plan)) == {
        "sale_date:string,store_id:string,product_id:string,customer_id:bigint",
        "store_id:string",
        "product_id:string",
        "customer_id:bigint",
    }
    assert "SPARK_PARTITION_ID" in plan


def test_top_products_applies_partial_window_limit_before_final_shuffle(plan_of):
    assert re.search(r"row_number\(\), 5, Partial", plan_of("top_products_by_country"))


def test_fact_sales_scans_feed_for_one_sketch_and_one_write(steps_of):
    plans = steps_of("fact_sales")
    find_feed_scan = re.compile(
        r"FileScan parquet \[[^]]*store_id#\d+,product_id"
    ).search
    feed_actions = [action for action, plan in plans if find_feed_scan(plan)]
    assert feed_actions == ["collect", "parquet"]
    assert (
        sum(action == "parquet" and "total_amount" in plan for action, plan in plans)
        == 1
    )


def test_surrogate_keys_avoid_single_partition_exchange(steps_of):
    assert not any("SinglePartition" in plan for _, plan in steps_of("surrogate_keys"))


def test_historic_price_job_detects_hot_keys_before_joining(steps_of):
    sketch_plans = [
        plan
        for _, plan in steps_of("sales_at_historic_price")
        if "approx_top_k" in plan
    ]
    assert sketch_plans and not any("Join" in plan for plan in sketch_plans)


def test_upsert_reads_unchanged_sales_without_shuffle(plan_of):
    unchanged_plan = (
        plan_of("sales_upsert").partition("Union")[2].partition("Scan parquet")[0]
    )
    assert "BroadcastHashJoin" in unchanged_plan and "Exchange" not in unchanged_plan

import re

from tests.support import to_sorted_tuples
from tillhouse.plans.facts import build_warranty_fact
from tillhouse.sources.files import materialize


def test_sales_without_claims_are_filtered_before_shuffle(shuffling_spark):
    sales_df = shuffling_spark.range(100_000).selectExpr(
        "string(id) AS sale_id", "id AS sales_key", "1 AS date_key"
    )
    claim_columns = (
        "id AS claim_id",
        "2 AS date_key",
        "string(id * 1000) AS sale_id",
        "'Open' AS repair_status",
    )
    fact_df = build_warranty_fact(
        materialize(shuffling_spark.range(120).selectExpr(*claim_columns)),
        materialize(sales_df),
    )
    assert to_sorted_tuples(fact_df.collect()) == to_sorted_tuples(
        (n, 2, n * 1000, str(n * 1000), 1, "Open") for n in range(100)
    )
    executed_plan = fact_df._sc._jvm.PythonSQLUtils.explainString(
        fact_df._jdf.queryExecution(), "formatted"
    )
    assert (
        max(
            map(
                float,
                re.findall(r"ShuffleQueryStage.*rowCount=([\d.E+]+)", executed_plan),
            )
        )
        < 5000
    )

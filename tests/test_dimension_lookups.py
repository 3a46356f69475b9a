import pytest

from tillhouse.operators.skew import estimated_bytes
from tillhouse.plans.dimensions import look_up
from tillhouse.sources.files import materialize


@pytest.mark.parametrize(
    ("times_the_threshold", "is_shuffled"), [(1.1, False), (20, True), (-1, True)]
)
def test_fact_is_shuffled_only_when_dimension_cannot_be_broadcast(
    spark, times_the_threshold, is_shuffled
):
    session = spark.newSession()
    dim_df = materialize(
        session.range(5000).selectExpr("id AS member_id", "id + 7 AS member_key")
    )
    fact_df = materialize(
        session.range(200_000).selectExpr("id", "id % 6000 AS member_id")
    )
    session.conf.set(
        "spark.sql.autoBroadcastJoinThreshold",
        int(estimated_bytes(dim_df) / times_the_threshold),
    )
    joined_df = look_up(fact_df, dim_df, "member_id", "member_key")
    assert (
        "hashpartitioning" in joined_df._jdf.queryExecution().executedPlan().toString()
    ) == is_shuffled
    assert (
        joined_df.where(
            "member_key <=> if(id % 6000 < 5000, id % 6000 + 7, NULL)"
        ).count()
        == 200_000
    )

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier

from tests.support import assert_same_rows
from tillhouse.ml.encoding import build_encoder_stages
from tillhouse.ml.importance import score_permutations
from tillhouse.ml.training import with_scores
from tillhouse.ml.warranty_table import INPUT_COLUMNS, LABEL


def test_score_permutations_matches_direct_scoring_without_join(spark):
    feature_exprs = (
        f"string(nullif(id % {i + 2}, 2)) AS {name}"
        for i, name in enumerate(INPUT_COLUMNS)
    )
    trial_exprs = (
        "string(id % 7) AS feature",
        "id % 11 AS shuffle",
        f"int(id % 2) AS {LABEL}",
        "id + 1 AS copies",
    )
    trials_df = spark.range(200, numPartitions=2).selectExpr(
        *trial_exprs, *feature_exprs
    )
    stages = [
        *build_encoder_stages(INPUT_COLUMNS, ["spec_chipset_1"]),
        DecisionTreeClassifier(labelCol=LABEL),
    ]
    model = Pipeline(stages=stages).fit(trials_df)
    scored_df = score_permutations(model, trials_df)
    assert "Join" not in scored_df._jdf.queryExecution().optimizedPlan().toString()
    assert_same_rows(scored_df, with_scores(model, trials_df).select(scored_df.columns))

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler

from tests.support import assert_same_rows
from tillhouse.ml.training import fit_in_subforests, build_random_forest, with_scores


def test_subforests_merge_into_one_forest_that_can_be_saved_and_loaded(spark, folder):
    df = spark.range(60).selectExpr(
        "id", "id % 6 AS a", "id % 5 AS b", "int(id % 6 > 2) AS label"
    )
    assembler = VectorAssembler(inputCols=["a", "b"], outputCol="features")
    model = fit_in_subforests(
        build_random_forest("label", 2), assembler, df, rows_per_task=30
    )
    model.save(folder.path)
    loaded_model = PipelineModel.load(folder.path)

    forest = loaded_model.stages[-1]
    assert (
        len(forest.trees),
        forest.getNumTrees,
        forest.getMaxDepth(),
        forest.getSeed(),
    ) == (100, 100, 30, 42)
    assert with_scores(loaded_model, df).where("prediction = label").count() == 60
    assert_same_rows(with_scores(loaded_model, df), with_scores(model, df))
    features = assembler.transform(df).first().features
    raw_predictions = [tuple(tree.predictRaw(features)) for tree in forest.trees]
    assert (
        len({tuple(raw_predictions[start : start + 10]) for start in range(0, 100, 10)})
        == 10
    )

"""Shared classifier utilities: the train/test split, random forest configuration and scoring."""

import math
from collections.abc import Sequence

from pyspark import SparkContext
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.ranking import with_exclusive_cumsum
from tillhouse.operators.sampling import exact_sample_condition
from tillhouse.session import side_by_side

SEED = 42
TEST_FRACTION = 0.2
_TREES, _DEPTH = 100, 30

# Rules for how many of the n features each tree split considers, and the candidates tried during validation.
FEATURE_SUBSET_RULES = {
    "two": lambda n: 2,
    "log2": math.log2,
    "sqrt": math.sqrt,
    "third": lambda n: n / 3,
    "all": lambda n: n,
}
DEFAULT_SUBSET_RULE = "sqrt"
SUBSET_RULE_CANDIDATES = ("two", "log2", DEFAULT_SUBSET_RULE)

# MLlib draws each tree's bootstrap sample per partition, so the count is fixed regardless of cluster size.
FOREST_PARTITIONS = 8

# Above this per-task row limit, a forest is trained as subforests of a few trees each.
_SUBFOREST_ROWS_PER_TASK = 25_000
_GROVE_TREES, _GROVES_AT_ONCE = 10, 4


def with_train_test_split(
    materialized_df: DataFrame,
    id_col: str,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
    repeats: bool = True,
) -> DataFrame:
    """Add `split`: 'test' for exactly `test_fraction` of the distinct ids, rounded up, otherwise 'train'.

    All rows with the same id get the same split, which depends only on the ids and the seed. Pass
    `repeats=False` when ids are unique to avoid a shuffle.
    """
    ids_df = materialized_df.select(id_col).distinct() if repeats else materialized_df
    is_test = exact_sample_condition(ids_df, id_col, test_fraction, seed)
    return materialized_df.withColumn(
        "split", F.when(is_test, "test").otherwise("train")
    )


def get_feature_subset_size(rule: str, n_features: int) -> int:
    """Return the subset size for a rule in `FEATURE_SUBSET_RULES`, rounded up and clamped to [1, n_features]."""
    if rule not in FEATURE_SUBSET_RULES:
        raise ValueError(
            f"There is no split rule {rule}; the rules are {list(FEATURE_SUBSET_RULES)}"
        )
    max_size = max(n_features, 1)
    return min(max(math.ceil(FEATURE_SUBSET_RULES[rule](max_size)), 1), max_size)


def build_random_forest(
    label_col: str, n_features: int, rule: str = DEFAULT_SUBSET_RULE
) -> RandomForestClassifier:
    """Build a 100-tree forest at Spark's maximum depth that considers `get_feature_subset_size` features per split."""
    return RandomForestClassifier(
        labelCol=label_col,
        numTrees=_TREES,
        maxDepth=_DEPTH,
        featureSubsetStrategy=str(get_feature_subset_size(rule, n_features)),
        cacheNodeIds=True,
        seed=SEED,
    )


def sample_weighted_rows(weighted_df: DataFrame, max_rows: int) -> DataFrame:
    """Expand each distinct row `copies` times, downsampling to `max_rows` if the total exceeds it.

    Sampling is systematic: rows are ordered by a seeded hash, and copies are selected at equal intervals.
    `copy_no` distinguishes the copies of a row.
    """
    value_cols = weighted_df.drop("copies").columns
    total_rows = weighted_df.agg(F.sum("copies")).first()[0] or 0
    num_copies = F.col("copies")
    if total_rows > max_rows:
        weighted_df = with_exclusive_cumsum(
            weighted_df,
            "before",
            "copies",
            [F.xxhash64(F.lit(SEED), *value_cols), *value_cols],
        )
        scaled_bounds = (
            position.cast("decimal(19,0)") * max_rows
            for position in (F.col("before"), F.col("before") + num_copies)
        )
        sample_start, sample_end = (
            F.call_function("div", bound, F.lit(total_rows)) for bound in scaled_bounds
        )
        num_copies = sample_end - sample_start
    return weighted_df.where(num_copies > 0).select(
        *value_cols, F.explode(F.sequence(F.lit(1), num_copies)).alias("copy_no")
    )


def repartition_deterministically(
    df: DataFrame, num_partitions: int = FOREST_PARTITIONS
) -> DataFrame:
    """Hash-partition by all columns and sort within each partition.

    MLlib's random draws depend on partition and row position. Fixing both makes training
    reproducible, and a partition that is recomputed after a failure gets the same draws.
    """
    return df.repartition(num_partitions, *df.columns).sortWithinPartitions(*df.columns)


def fit_in_subforests(
    forest: RandomForestClassifier,
    encoder: Transformer,
    materialized_df: DataFrame,
    rows_per_task: int = _SUBFOREST_ROWS_PER_TASK,
) -> PipelineModel:
    """Fit a forest whose tree size grows with the row count, on a materialized DataFrame encoded by `encoder`.

    In MLlib every partition sends a histogram for every active node, and one process holds all active nodes.
    Above `rows_per_task` rows, training is therefore parallelized by tree before it is parallelized by row:
    separately seeded subforests are trained concurrently on few partitions, then merged into one forest.
    """
    num_partitions = math.ceil(materialized_df.count() / rows_per_task)
    num_trees = forest.getNumTrees()
    if num_partitions <= 1:
        return PipelineModel(
            [
                encoder,
                forest.fit(
                    encoder.transform(repartition_deterministically(materialized_df))
                ),
            ]
        )
    params = {param.name: value for param, value in forest.extractParamMap().items()}

    def fit_subforest(tree_offset: int) -> RandomForestClassificationModel:
        overrides = {
            "numTrees": min(_GROVE_TREES, num_trees - tree_offset),
            "seed": forest.getSeed() + tree_offset * num_partitions,
        }
        return RandomForestClassifier(**params | overrides).fit(
            encoder.transform(
                repartition_deterministically(materialized_df, num_partitions)
            )
        )

    with side_by_side(materialized_df.sparkSession, _GROVES_AT_ONCE) as submit:
        futures = [
            submit(fit_subforest, tree_offset)
            for tree_offset in range(0, num_trees, _GROVE_TREES)
        ]
    merged_model = _merge_forests(forest.uid, [future.result() for future in futures])
    return PipelineModel(
        [
            encoder,
            merged_model.copy(
                {merged_model.getParam(name): value for name, value in params.items()}
            ),
        ]
    )


def _merge_forests(
    uid: str, subforests: Sequence[RandomForestClassificationModel]
) -> RandomForestClassificationModel:
    """Merge the trees of all subforests into one model. MLlib exposes this constructor only in the JVM."""
    sc = SparkContext.getOrCreate()
    jvm_package = sc._jvm.org.apache.spark.ml.classification
    fitted_trees = [
        tree for subforest in subforests for tree in subforest._java_obj.trees()
    ]
    tree_array = sc._gateway.new_array(
        jvm_package.DecisionTreeClassificationModel, len(fitted_trees)
    )
    for index, tree in enumerate(fitted_trees):
        tree_array[index] = tree
    shape = subforests[0].numFeatures, subforests[0].numClasses
    return RandomForestClassificationModel(
        jvm_package.RandomForestClassificationModel(uid, tree_array, *shape)
    )


def with_scores(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the `probability` of label 1, and a `prediction` that is 1 where it exceeds 0.5."""
    probability = F.col("probability")
    return (
        model.transform(df)
        .select(*df.columns, vector_to_array(probability)[1].alias("probability"))
        .withColumn("prediction", (probability > 0.5).cast("int"))
    )

"""Test DataFrame operators against brute-force results, using many tasks and no broadcast joins."""

import random
from collections import Counter
from datetime import date, datetime, timedelta
from fractions import Fraction
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, to_sorted_tuples
from tillhouse.errors import ColumnMismatchError
from tillhouse.operators.columns import map_columns
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import (
    left_pair_join,
    lookup_join,
    split_by_possible_match,
)
from tillhouse.operators.ranking import add_row_numbers, with_exclusive_cumsum
from tillhouse.operators.sampling import exact_sample_condition
from tillhouse.operators.similarity import find_best_matches
from tillhouse.operators.skew import repeat_rows
from tillhouse.operators.versions import as_of_join
from tillhouse.session import create_small_df


@pytest.fixture
def table(shuffling_spark):
    return lambda rows, schema: create_small_df(shuffling_spark, rows, schema)


@pytest.fixture
def skewed(shuffling_spark):
    """Return 30,000 rows, half of which have key 0."""
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id"))
    return shuffling_spark.range(0, 30_000, 1, 8).select(key.alias("key"), "id")


def max_partition_size(df) -> int:
    return max(
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    )


def test_map_columns_transforms_before_renaming_and_ignores_missing_columns(table):
    feed_df = table(
        [("x", "y", "z")], "`First Name` string, `a.b` string, unmapped string"
    )
    mapping = {"added": "c", "a.b": "b", "absent": "d", "First Name": "a"}
    assert map_columns(feed_df, mapping).first().asDict() == {"a": "x", "b": "y"}
    transformed_df = map_columns(
        feed_df, mapping, lambda df: df.withColumn("added", F.upper("First Name"))
    )
    assert transformed_df.first().asDict() == {"a": "x", "b": "y", "c": "X"}


@pytest.mark.parametrize("partitions", [1, 7])
def test_ordered_row_numbers_follow_code_point_order_regardless_of_partitioning(
    table, partitions
):
    ids = [f"SL-{number % 150}" for number in range(400)] + ["😀", "\uffff", "", "sl-1"]
    df = table([(value,) for value in [*ids, None]], "id string").repartition(
        partitions
    )
    assert_same_rows(
        add_row_numbers(df, "key", ["id"], start=5),
        enumerate([None, *sorted(ids)], start=5),
    )


def test_unordered_row_numbers_are_consecutive_and_stable(skewed):
    numbered_df = add_row_numbers(skewed.where("id < 9000 or id > 20000"), "number")
    ids_by_number = dict(numbered_df.select("number", "id").collect())
    assert sorted(ids_by_number) == list(range(1, 19_000))
    assert (
        dict(numbered_df.repartition(3).select("number", "id").collect())
        == ids_by_number
    )


def test_row_numbering_spreads_hot_key_across_partitions(skewed):
    numbered_df = add_row_numbers(skewed.select("key"), "number", ["key"])
    assert (
        max(
            count
            for _, count in numbered_df.groupBy(F.input_file_name()).count().collect()
        )
        < 8_000
    )
    assert tuple(
        numbered_df.where("key = 0")
        .agg(F.count_distinct("number"), F.max("number"))
        .first()
    ) == (15_000, 15_000)


def test_exclusive_cumsum_carries_across_partitions(table):
    counts = [value % 7 for value in range(200)]
    df = table(enumerate(counts), "value int, n int")
    totals_df = with_exclusive_cumsum(df, "before", "n", [F.desc("value")]).select(
        "value", "before"
    )
    assert_same_rows(
        totals_df, zip(range(199, -1, -1), accumulate(counts[::-1], initial=0))
    )


@pytest.mark.parametrize(
    "size, share, chosen",
    [(0, 0.2, 0), (11, 0.2, 3), (100, 0.07, 7), (20_000, 0.2, 4_000)],
)
def test_sample_has_exact_size_regardless_of_partitioning_and_collect_limit(
    shuffling_spark, size, share, chosen
):
    ids = shuffling_spark.range(size).select(F.concat(F.lit("SL-"), "id").alias("id"))
    sample = to_sorted_tuples(
        ids.where(exact_sample_condition(ids, "id", share, seed=42))
    )
    assert len(sample) == chosen
    assert (
        to_sorted_tuples(
            ids.where(
                exact_sample_condition(
                    ids.repartition(3), "id", share, seed=42, max_collected=1
                )
            )
        )
        == sample
    )


def test_different_seeds_give_different_samples(shuffling_spark):
    ids = shuffling_spark.range(100)
    first, second = (
        to_sorted_tuples(ids.where(exact_sample_condition(ids, "id", 0.5, seed)))
        for seed in (1, 2)
    )
    assert first != second


def test_repeat_rows_splits_large_counts_across_tasks(table):
    repeated_df = repeat_rows(
        table([("a", 1), ("b", 10), ("c", 1_001)], "id string, n bigint"),
        "n",
        chunk_size=10,
    )
    assert Counter(row.id for row in repeated_df.collect()) == {
        "a": 1,
        "b": 10,
        "c": 1_001,
    }
    assert max_partition_size(repeated_df) < 700


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_spreads_hot_key_across_partitions(skewed, table, how):
    df = skewed.select("key").union(table([(None,)] * 500, "key bigint"))
    lookup_df = (
        skewed.where("key % 3 = 1" if how == "anti" else "key % 3 = 0")
        .groupBy("key")
        .count()
    )
    joined_df = lookup_join(df, lookup_df, "key", how)
    assert_same_rows(joined_df, df.join(lookup_df, "key", how))
    assert max_partition_size(joined_df) < 10_000


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
def test_pair_join_parallelizes_many_to_many_hot_key_from_single_partition(
    request, session
):
    df = request.getfixturevalue(session).range(0, 2000, 1, 1)
    left = df.select(
        F.when(F.col("id") < 1500, 0)
        .otherwise(F.nullif("id", F.lit(1999)))
        .alias("key")
    )
    right = left.where("key IS NULL OR key < 1800").withColumn(
        "same", F.lit("in every row")
    )
    joined_df = left_pair_join(left, right, "key")
    assert_same_rows(
        *(
            pairs.groupBy("key", "same").count()
            for pairs in (joined_df, left.join(right, "key", "left"))
        )
    )
    assert max_partition_size(joined_df) < 1500**2 / 3


def test_split_by_possible_match_separates_unmatched_rows(skewed, table):
    candidate_df, unmatched_df = split_by_possible_match(
        skewed, table([(0,), (7,), (None,)], "key bigint"), ["key"]
    )
    assert to_sorted_tuples(candidate_df.groupBy("key").count()) == [
        (0, 15_000),
        (7, 1),
    ]
    assert unmatched_df.count() == 14_999


def test_pair_join_handles_hot_keys_on_either_side(skewed):
    shifted_df = skewed.select(
        (F.col("key") + 1).alias("key"), F.col("id").alias("other_id")
    )
    left = shifted_df.union(skewed.where("id = 0"))
    joined_df = left_pair_join(left, skewed, "key")
    assert_same_rows(joined_df, left.join(skewed, "key", "left"))
    assert max_partition_size(joined_df) < 12_000


def test_salted_join_is_deterministic_after_shuffle_output_loss(
    shuffling_spark, skewed
):
    partitions = lookup_join(skewed, skewed.groupBy("key").count(), "key").rdd.glom()
    before = [sorted(rows) for rows in partitions.collect()]
    spark_env = shuffling_spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert [sorted(rows) for rows in partitions.collect()] == before


def test_lookup_join_rejects_mismatched_key_types(skewed, table):
    with pytest.raises(ColumnMismatchError, match="bigint"):
        lookup_join(skewed, table([(0,)], "key int"), "key")


def test_as_of_join_returns_latest_version_by_end_of_day(table):
    rng = random.Random(5)
    timestamps = [
        datetime(2024, 1, 1) + timedelta(hours=hours)
        for hours in rng.sample(range(2_000), 90)
    ]
    history = [
        (rng.choice("ab"), timestamp, rng.choice([None, 1, 2, 3]))
        for timestamp in timestamps
    ]
    events = [
        (key, date(2023, 12, 1) + timedelta(days))
        for key in ("a", "b", "c", None)
        for days in range(150)
    ]

    def get_version_as_of(key, day):
        return max(
            ((ts, v) for k, ts, v in history if k == key and ts.date() <= day),
            default=(None, None),
        )

    joined_df = as_of_join(
        table([*events, ("a", None)], "key string, day date"),
        table(history, "key string, stamp timestamp_ntz, value int"),
        "key",
        "day",
        "stamp",
        period_days=7,
    )
    assert_same_rows(
        joined_df,
        [
            *((*event, *get_version_as_of(*event)) for event in events),
            ("a", None, None, None),
        ],
    )


def test_connected_components_handles_long_chains_hubs_and_cycles(table):
    chain = random.Random(6).sample(range(100, 164), 64)
    hub_edges = [(999, spoke) for spoke in range(200, 260)]
    edges = [*zip(chain, chain[1:]), *hub_edges, (1, 2), (2, 3), (3, 1), (2, 1), (7, 7)]
    expected = [(node, 100) for node in range(101, 164)] + [
        (node, 200) for node in (*range(201, 260), 999)
    ]
    assert_same_rows(
        connected_components(table(edges, "a int, b int")), [*expected, (2, 1), (3, 1)]
    )


@pytest.mark.parametrize("threshold", [0.3, 0.65, 1.0])
def test_best_matches_agree_with_brute_force_jaccard_similarity(table, threshold):
    rng = random.Random(7)

    def generate_token_sets(prefix):
        sizes = [rng.choice([0, 1, 2, 3, 4, 5, 13, 17, 20, 26]) for _ in range(150)]
        return {
            f"{prefix}{number}": rng.sample(
                [f"{prefix}{number}", *map(str, range(size + 3))], size
            )
            for number, size in enumerate(sizes)
        }

    queries = generate_token_sets("q")
    targets = generate_token_sets("t")
    expected = []
    for name, tokens in queries.items():
        scores = [
            (
                Fraction(
                    len({*tokens} & {*target_tokens}),
                    len({*tokens, *target_tokens}) or 1,
                ),
                target,
            )
            for target, target_tokens in targets.items()
        ]
        candidates = sorted(
            (-score, target)
            for score, target in scores
            if score >= Fraction(str(threshold))
        )
        if candidates:
            expected.append(
                (name, candidates[0][1], float(-candidates[0][0]), len(candidates))
            )
    schema = "name string, words array<string>"
    matches_df = find_best_matches(
        table(queries.items(), schema),
        table(targets.items(), schema),
        threshold,
        block_side=3,
    )
    assert_same_rows(matches_df, expected)

"""Tests for tuning, calibration and permutation importance, using synthetic sales with known ground truth."""

import math
import random
from collections import Counter

import pandas as pd
import pytest

from tests.support import to_sorted_tuples
from tests.test_models import TRAINING_SCHEMA, auc
from tillhouse.ml import calibration, importance
from tillhouse.ml.metrics import roc_auc
from tillhouse.ml.training import SUBSET_RULE_CANDIDATES, get_feature_subset_size
from tillhouse.session import create_small_df

CLAIM_RATES = {"Calm": 0.02, "Mild": 0.1, "Hot": 0.3}


def test_feature_subset_size_rounds_up_and_stays_within_bounds():
    assert [
        [get_feature_subset_size(rule, n) for rule in SUBSET_RULE_CANDIDATES]
        for n in (0, 1, 5, 7806)
    ] == [[1, 1, 1], [1, 1, 1], [2, 3, 3], [2, 13, 89]]
    with pytest.raises(ValueError, match="half"):
        get_feature_subset_size("half", 9)


def test_weighted_auc_per_group_matches_auc_of_expanded_rows(shuffling_spark):
    rng = random.Random(1)
    rows = [
        (group, rng.randrange(20) / 20, rng.randrange(2), rng.randint(1, 3))
        for group in "ab" * 90
    ]
    edge_case_rows = [
        ("c", 0.1, 0, 10**15),
        ("c", 0.2, 1, 3 * 10**15),
        ("c", 0.1, 1, 10**15),
        ("d", 0.5, 1, 1),
    ]
    scored_df = create_small_df(
        shuffling_spark,
        rows + edge_case_rows,
        "group string, probability double, y int, copies bigint",
    )
    expanded_pdf = pd.DataFrame(
        [row[:3] for row in rows for _ in range(row[3])], columns=["group", "p", "y"]
    )
    expected = {
        group: pytest.approx(auc(group_pdf.p, group_pdf.y))
        for group, group_pdf in expanded_pdf.groupby("group")
    }
    assert dict(roc_auc(scored_df, "y", "group").collect()) == expected | {
        "c": 0.875,
        "d": None,
    }


def test_permutes_one_column_across_all_copies_regardless_of_partitioning(
    shuffling_spark,
):
    weighted_rows = [
        ("A", "4", *"xxx", 1, 5000),
        ("B", "8", *"xxx", 0, 2999),
        (None, "8", *"xxx", 0, 1),
    ]
    df = create_small_df(
        shuffling_spark,
        weighted_rows,
        TRAINING_SCHEMA.partition(", ")[2] + ", copies bigint",
    )
    permuted_rows = to_sorted_tuples(
        importance.permute_features(df, shuffles=2, seed=1)
    )
    assert (
        to_sorted_tuples(
            importance.permute_features(df.repartition(2), shuffles=2, seed=1)
        )
        == permuted_rows
    )
    chipset_a_claim_counts = set()
    for permutation_no in (1, 2):
        rows = [
            row[2:-1]
            for row in permuted_rows
            if row[:2] == ("spec_chipset", permutation_no)
            for _ in range(row[-1])
        ]
        assert Counter(row[0] for row in rows) == {"A": 5000, "B": 2999, None: 1}
        assert Counter(row[1:] for row in rows) == {
            ("4", *"xxx", 1): 5000,
            ("8", *"xxx", 0): 3000,
        }
        chipset_a_claim_counts.add(rows.count(("A", "4", *"xxx", 1)))
    assert len(chipset_a_claim_counts) == 2 and all(
        abs(count - 3125) < 5 * math.sqrt(3125) for count in chipset_a_claim_counts
    )

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_corpus,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import generated_source, read_source_rows, to_sorted_tuples
from tillhouse.llm.corpus import row_key
from tillhouse.llm.mixing import cyclic_weights, sampling_stats, mix_documents, plan_mix
from tillhouse.llm.queries import source_mix
from tillhouse.session import create_small_df


def reference_targets(sizes: dict) -> dict:
    """Compute source targets for cyclic weights 1, 2, 3, redistributing the excess until none exceeds three epochs."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: rank % 3 + 1 for rank, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        remaining_budget = sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        over_limit = [
            source for source in targets if targets[source] > 3 * sizes[source]
        ]
        if not over_limit:
            return targets | capped
        for source in over_limit:
            capped[source] = 3 * sizes[source]
            del weights[source]


def assert_matches_targets(plan: list, rows: list[tuple]) -> None:
    sizes, by_source = Counter(), defaultdict(list)
    for _, text, source in rows:
        sizes[source] += len(words_of(text))
    assert to_sorted_tuples((row.doc_id, row.size) for row in plan) == to_sorted_tuples(
        (row[0], len(words_of(row[1]))) for row in rows
    )
    for row in plan:
        by_source[row.source].append(row)
    for source, target in reference_targets(sizes).items():
        source_rows = by_source[source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )
        assert all(
            0 <= row.repeats - source_rows[0].target // sizes[source] <= 1
            for row in source_rows
            if row.size
        )
        assert all(
            row.taken == row.size * row.repeats <= 3 * row.size for row in source_rows
        )


def test_generated_corpus_meets_source_targets(spark):
    source = generated_source("sf0.01")
    rows = [
        (doc["doc_id"], doc["text"], doc["source"])
        for doc in read_source_rows(source, "documents")
    ]
    assert_matches_targets(source_mix(spark, source).collect(), rows)


def test_small_sources_are_capped_at_three_epochs_and_plan_is_deterministic(
    shuffling_spark,
):
    rng = random.Random(0)
    sources = ["hot"] * 600 + ["é"] * 3 + ["Z"] * 80 + [""] * 30 + [None] * 120
    rows = [
        (doc_id, random_text(rng, rng.randint(1, 40)), source)
        for doc_id, source in enumerate(sources)
    ]
    rows.append((-1, None, "silent"))
    docs = make_corpus(shuffling_spark, rows, "source string")
    weights = cyclic_weights(docs)
    plan = plan_mix(docs, weights).collect()
    assert_matches_targets(plan, rows)
    assert {row.repeats for row in plan if row.source == "é"} == {3}
    assert to_sorted_tuples(plan_mix(docs.repartition(7), weights)) == to_sorted_tuples(
        plan
    )


def test_partial_epoch_selects_documents_with_smallest_sampling_keys(spark):
    rng = random.Random(1)
    rows = [
        (i, random_text(rng, rng.randint(1, 60), "abc"), rng.choice("aaabbc"))
        for i in range(500)
    ]
    docs = make_corpus(spark, rows, "source string")
    sizes = Counter()
    sampling_keys = defaultdict(list)
    hashes = dict(docs.select("doc_id", F.xxhash64(F.lit(0), row_key())).collect())
    for doc_id, text, source in rows:
        words = words_of(text)
        uniform = (hashes[doc_id] % 2**64 + 0.5) / 2**64
        sizes[source] += len(words)
        lexical_diversity = math.log1p(len(set(words))) / math.log1p(len(words))
        sampling_keys[source].append(
            (-math.log(uniform) / lexical_diversity, doc_id, len(words))
        )
    expected = {}
    for source, target in reference_targets(sizes).items():
        epochs, budget = divmod(target, sizes[source])
        for _, doc_id, size in sorted(sampling_keys[source]):
            expected[doc_id] = epochs + (size / 2 < budget)
            budget -= size
    assert len(set(expected.values())) >= 3
    assert (
        dict(plan_mix(docs, cyclic_weights(docs)).select("doc_id", "repeats").collect())
        == expected
    )


def test_documents_are_sampled_in_proportion_to_quality(spark):
    docs = spark.range(20_000).select(
        F.col("id").alias("doc_id"),
        F.lit("x").alias("text"),
        F.lit("a").alias("source"),
    )
    quality = F.get(
        F.array(F.lit(1.0), F.lit(4.0), F.lit(0.0), F.lit(None)),
        (F.col("doc_id") % 4).cast("int"),
    )
    plan = plan_mix(
        docs, cyclic_weights(docs), sampling_stats(F.lit(1), quality), share=0.05
    )
    sample_counts = Counter(
        row.doc_id % 4 for row in plan.where("repeats = 1").collect()
    )
    assert sample_counts.total() == 1000 and sample_counts.keys() == {0, 1}
    assert 3.2 < sample_counts[1] / sample_counts[0] < 4.5


def test_source_without_weight_is_not_sampled(spark):
    docs = make_corpus(
        spark, [(1, "a b", "wanted"), (2, "c d e f g h i j", "other")], "source string"
    )
    plan = plan_mix(
        docs, create_small_df(spark, [("wanted", 1.0)], "source string, weight double")
    )
    assert to_sorted_tuples(plan.select("doc_id", "target", "taken")) == [
        (1, 6.0, 6),
        (2, 0.0, 0),
    ]


def test_edge_case_rows_are_repeated_as_planned(shuffling_spark):
    rows = [(*row, ["a", None, "b"][len(row[1] or "") % 3]) for row in edge_case_rows()]
    docs = with_conflicting_columns(make_corpus(shuffling_spark, rows, "source string"))
    weights = cyclic_weights(docs)
    plan = plan_mix(docs, weights).collect()
    mixed = mix_documents(docs, weights)
    assert len(plan) == len(rows) and mixed.columns == docs.columns
    assert all(row.repeats == 0 for row in plan if row.size == 0)
    assert len({row.repeats for row in plan if row.doc_id == 3}) == 1
    assert to_sorted_tuples(
        (row.doc_id, len(words_of(row.text))) for row in mixed.collect()
    ) == to_sorted_tuples(
        (row.doc_id, row.size) for row in plan for _ in range(row.repeats)
    )
    assert_conflicting_columns_preserved(mixed)


def test_empty_input_returns_no_rows(spark):
    docs = make_corpus(spark, [], "source string")
    assert (
        plan_mix(docs, cyclic_weights(docs)).count()
        == mix_documents(docs, cyclic_weights(docs)).count()
        == 0
    )

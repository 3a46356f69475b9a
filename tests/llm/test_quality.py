import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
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
from tests.support import assert_same_rows, run_sql_definition, generated_source
from tillhouse.llm import quality
from tillhouse.llm.arrays import window_hashes
from tillhouse.llm.batches import TokenizedTexts, string_hashes
from tillhouse.llm.corpus import read_documents, read_labels
from tillhouse.llm.logistic import platt_scaling
from tillhouse.llm.quality import fit_quality_model, with_quality
from tillhouse.llm.queries import quality_verdicts
from tillhouse.session import create_small_df

LABELS_SCHEMA = "doc_id bigint, quality int"


def reference_quality_metrics(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_edge_case_metrics_match_reference_and_only_rules_apply_without_usable_labels(
    spark,
):
    unique_words = [f"w{i}" for i in range(60)]
    boundary_cases = [
        unique_words[:49],
        unique_words[:50],
        unique_words[:45] + unique_words[:15],
        unique_words[:44] + unique_words[:15],
    ]
    rows = [*edge_case_rows(), (8, "a a a a"), (9, "x <b>\n \n \nx <b>\nx <b>\r")]
    rows += [(10, " ".join(words)) for words in boundary_cases]
    docs = with_conflicting_columns(make_corpus(spark, rows))
    model = fit_quality_model(
        docs,
        create_small_df(
            spark, [(3, 1), (None, 0), (2, None), (4, 0), (4, 1)], LABELS_SCHEMA
        ),
    )
    result = with_quality(docs, model)
    columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    scored = result.select("text", "kept", *columns).collect()
    assert [row[2:] for row in scored] == [
        reference_quality_metrics(text) for _, text in rows
    ]
    assert all(row.kept != row.base_failed for row in scored)
    assert [row.kept for row in scored[-4:]] == [False, True, True, False]
    assert_conflicting_columns_preserved(result, replaced=["kept", "n_words"])


def test_empty_input_returns_no_rows(spark):
    docs = make_corpus(spark, [])
    assert (
        with_quality(
            docs, fit_quality_model(docs, create_small_df(spark, [], LABELS_SCHEMA))
        ).count()
        == 0
    )


def test_scoring_matches_dot_product_with_training_vectors():
    rng = random.Random(0)
    features = quality._HashedFeatures(
        TokenizedTexts.of(
            pa.array([random_text(rng, n_words) for n_words in (0, 1, 2, 80, 0)])
        )
    )
    weights = np.random.default_rng(0).normal(size=quality._NUM_FEATURES)
    dot_products = [weights[indices] @ values for indices, values in features.vectors()]
    assert features.dot(weights) == pytest.approx(dot_products)


def test_score_matches_logistic_reference_over_words_bigrams_and_character_ngrams(
    spark,
):
    rng = random.Random(1)
    weights = np.random.default_rng(1).normal(size=quality._NUM_FEATURES)

    def reference_score(text: str) -> float:
        words = words_of(text)
        hashes = [string_hashes(pa.array([word]))[0] for word in words]
        char_ngrams = [
            [*map(ord, f" {w} "[i : i + n])]
            for w in words
            for n in (2, 3)
            for i in range(len(w) + 3 - n)
        ]
        hashes += [
            window_hashes(np.array(ngram, np.uint64), len(ngram))[0]
            for ngram in [*pairwise(hashes), *char_ngrams]
        ]
        return 1 / (
            1
            + np.exp(
                -0.25
                - sum(weights[int(feature_hash) >> 48] for feature_hash in hashes)
                / max(len(words), 50)
            )
        )

    texts = ["", "é", "😀 Aa aa", random_text(rng, 30), random_text(rng, 300)]
    scored = with_quality(
        make_corpus(spark, enumerate(texts)), quality.QualityModel(weights, 0.25)
    ).collect()
    assert {row.text: row.quality for row in scored} == pytest.approx(
        {text: reference_score(text) for text in texts}
    )


def test_platt_scaling_recovers_true_slope_and_intercept():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 6, 20_000)
    labels = rng.random(len(margins)) < 1 / (1 + np.exp(-(0.25 * margins + 1)))
    assert platt_scaling(margins, labels.astype(float)) == pytest.approx(
        (0.25, 1), abs=0.05
    )


def test_model_trained_on_capped_sample_predicts_held_out_labels(spark):
    source = generated_source("sf0.01")
    docs = read_documents(spark, source)
    labels = read_labels(spark, source)
    is_held_out = F.col("doc_id") % 3 == 0
    model = fit_quality_model(docs, labels.where(~is_held_out), max_training_rows=200)
    held_out_labels = labels.where(is_held_out).select(
        "doc_id", (F.col("quality") == 1).alias("good")
    )
    scored = (
        with_quality(docs, model)
        .where("NOT base_failed")
        .join(held_out_labels, "doc_id")
        .collect()
    )
    assert sum(not row.good for row in scored) >= 5
    assert sum(row.kept == row.good for row in scored) >= 0.98 * len(scored)
    assert np.mean([(row.quality - row.good) ** 2 for row in scored]) < 0.02


def test_quality_metrics_match_sql_definition(spark):
    source = generated_source("sf0.001")
    expected = run_sql_definition(source, "quality_measures")
    assert_same_rows(
        quality_verdicts(spark, source).select(*expected.column_names), expected
    )

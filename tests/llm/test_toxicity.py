"""Tests for the toxicity classifier. All insults here are made-up words."""

import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_corpus,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import generated_source, read_source_rows, to_sorted_tuples
from tillhouse.llm import toxicity
from tillhouse.llm.arrays import window_hashes
from tillhouse.llm.batches import string_hashes
from tillhouse.llm.queries import toxicity_scores
from tillhouse.llm.subword_classifier import (
    WORD_STRIP_CHARS,
    BUCKET_BITS,
    GRAM_SIZES,
    TrainingConfig,
)
from tillhouse.llm.toxicity import fit_toxicity_model, with_toxicity
from tillhouse.session import create_small_df

INSULTS = ("grumbleworth", "snarkwhistle", "blargnoggin")
LABELS_SCHEMA = "doc_id bigint, toxic int"


def make_toxic_text(rng: random.Random, insults: tuple = INSULTS) -> str:
    return " ".join(f"{random_text(rng, 25)} {rng.choice(insults)}" for _ in range(4))


def make_labeled_examples(count: int) -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(0)
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(count)]
    return [
        (doc_id, make_toxic_text(rng) if label else random_text(rng, 100))
        for doc_id, label in labels
    ], labels


@pytest.fixture(scope="module")
def model(shuffling_spark):
    """Fit a multi-shard model on data that includes edge-case rows and null, conflicting and unmatched labels."""
    rows, labels = make_labeled_examples(300)
    rows += [
        (None if doc_id is None else doc_id + 1000, text)
        for doc_id, text in edge_case_rows()[:-1]
    ]
    labels += [
        (995, 0),
        (1000, 0),
        (1003, 0),
        (1003, 0),
        (1004, 0),
        (1004, 1),
        (None, 1),
        (1007, None),
        (5000, 1),
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(toxicity, "_EXAMPLES_PER_SHARD", 150)
        docs_df = with_conflicting_columns(make_corpus(shuffling_spark, rows))
        return fit_toxicity_model(
            docs_df, create_small_df(shuffling_spark, labels, LABELS_SCHEMA)
        )


def reference_score(model, text: str | None) -> float:
    embedding_by_bucket = dict(
        zip(model.buckets.tolist(), model.embeddings.astype(float))
    )
    zero_vector = np.zeros(len(model.weights))

    def embed_word(word: str) -> np.ndarray:
        padded = np.array([*map(ord, f" {word} ")], np.uint32)
        hashes = [
            *string_hashes(pa.array([word])),
            *(h for size in GRAM_SIZES for h in window_hashes(padded, size)),
        ]
        return np.mean(
            [
                embedding_by_bucket.get(
                    int(hash_value) >> 64 - BUCKET_BITS, zero_vector
                )
                for hash_value in hashes
            ],
            axis=0,
        )

    vectors = [
        embed_word(word.lower().strip(WORD_STRIP_CHARS)) for word in words_of(text)
    ]
    logits = np.mean(vectors or [zero_vector], axis=0) @ model.weights + model.biases
    exp_logits = [math.exp(logit - max(logits)) for logit in logits]
    return exp_logits[1] / sum(exp_logits)


def split_passages(text: str | None, window_size: int) -> list[str]:
    words = words_of(text)
    return [
        " ".join(words[start : start + window_size])
        for start in range(max(len(words) - window_size + 1, 1))
    ]


def test_score_is_softmax_of_mean_subword_embeddings(spark, model):
    rng = random.Random(1)
    texts = [
        None,
        "",
        "...",
        make_toxic_text(rng),
        f"{random_text(rng, 400)} «Snarkwhistle!» 😀",
        random_text(rng, 30),
    ]
    assert len(model.weights) > TrainingConfig().dimensions
    for row in with_toxicity(make_corpus(spark, enumerate(texts)), model).collect():
        max_score = max(
            reference_score(model, passage) for passage in split_passages(row.text, 400)
        )
        assert row.score == pytest.approx(max_score, rel=1e-4, abs=1e-12)
        assert row.predicted == (row.score >= 0.7)


def test_spans_cover_exactly_the_toxic_passages(spark, model):
    rng = random.Random(3)
    texts = [
        None,
        INSULTS[0],
        random_text(rng, 90),
        f"{INSULTS[1]} {random_text(rng, 150)} {make_toxic_text(rng)}",
    ]
    rows = with_toxicity(
        make_corpus(spark, enumerate(texts)), model, passage_words=20
    ).collect()
    for row in rows:
        toxic_starts = np.flatnonzero(
            model.probabilities(pa.array(split_passages(row.text, 20))) >= 0.7
        )
        expected = {
            pos
            for start in toxic_starts
            for pos in range(start, min(start + 20, len(words_of(row.text))))
        }
        assert [
            pos for start, stop in row.toxic_spans for pos in range(start, stop)
        ] == sorted(expected)
    assert [bool(row.toxic_spans) for row in rows] == [False, True, False, True]


def test_detects_toxic_passage_in_long_text_and_scores_duplicates_equally(spark, model):
    rng = random.Random(4)
    long_text = " ".join(
        [
            random_text(rng, 20_000),
            *(make_toxic_text(rng) for _ in range(4)),
            random_text(rng, 20_000),
        ]
    )
    assert model.probabilities(pa.array([long_text]))[0] < 0.3
    first, second = with_toxicity(
        make_corpus(spark, [(1, long_text), (2, long_text)]).coalesce(1), model
    ).collect()
    assert first.predicted == 1 and first.score == second.score
    assert (
        19_600 < first.toxic_spans[0].start <= 20_000
        and 20_416 <= first.toxic_spans[-1].stop < 20_816
    )


def test_flags_unseen_misspellings_but_not_other_unseen_words(model):
    rng = random.Random(2)
    misspelled = [
        make_toxic_text(rng, (word,))
        for word in ("grumbleworht", "SNARKWHISTL3", "blargnogggin", "snarkwhistles")
    ]
    harmless = [
        make_toxic_text(rng, (word,)) for word in ("quizzically", "jukebox", "puffy")
    ]
    assert (
        model.probabilities(pa.array(misspelled)).min()
        >= 0.7
        > 0.3
        > model.probabilities(pa.array(harmless)).max()
    )


def test_embeddings_and_softmax_are_both_trained():
    rows, labels = make_labeled_examples(50)
    texts = pa.array([text for _, text in rows])
    y_true = np.array([label for _, label in labels])
    untrained, trained = (
        TrainingConfig(steps=steps).fit(texts, y_true) for steps in (0, 20)
    )
    assert not untrained.embeddings.any() and trained.embeddings.any()
    assert not np.allclose(untrained.weights, trained.weights)
    assert np.array_equal(trained.probabilities(texts) > 0.5, y_true)


def test_training_on_blank_texts_gives_neutral_probability():
    assert TrainingConfig().fit(pa.array(["", " "]), np.array([0, 1])).probabilities(
        pa.array(["word"])
    ) == [0.5]


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    rows, labels = make_labeled_examples(100)
    docs_df = make_corpus(spark, rows)
    labels_df = create_small_df(spark, labels, LABELS_SCHEMA)
    model_a, model_b = (
        fit_toxicity_model(docs_df.repartition(n), labels_df, max_training_rows=10)
        for n in (1, 5)
    )
    assert np.array_equal(model_a.embeddings, model_b.embeddings)
    assert (
        len(model_a.buckets) < len(fit_toxicity_model(docs_df, labels_df).buckets) / 3
    )


def test_scores_all_edge_case_rows(spark, model):
    result = with_toxicity(
        with_conflicting_columns(make_corpus(spark, edge_case_rows())), model
    )
    assert [(0 <= row.score < 0.7, row.predicted) for row in result.collect()] == [
        (True, 0)
    ] * len(edge_case_rows())
    assert_conflicting_columns_preserved(result, replaced=["score"])
    assert with_toxicity(make_corpus(spark, []), model).count() == 0


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 1)]])
def test_flags_nothing_when_training_data_lacks_a_class(spark, labels):
    docs_df = make_corpus(spark, [(1, "word")])
    neutral_model = fit_toxicity_model(
        docs_df, create_small_df(spark, labels, LABELS_SCHEMA)
    )
    assert to_sorted_tuples(with_toxicity(docs_df, neutral_model)) == [
        (1, "word", 0.5, 0, [])
    ]


def test_held_out_set_has_high_recall_and_low_false_positive_rate(spark):
    source = generated_source("sf0.1")
    rows = {row.doc_id: row for row in toxicity_scores(spark, source).collect()}
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in rows.items()
    )
    labeled_rows = [
        (label["toxic"], rows[label["doc_id"]])
        for label in read_source_rows(source, "labels")
    ]
    clean_preds, toxic_preds = (
        [
            row.predicted
            for label, row in labeled_rows
            if row.held_out and label == target
        ]
        for target in (0, 1)
    )
    assert len(rows) == len(read_source_rows(source, "documents"))
    assert np.mean(toxic_preds) > 0.85 and np.mean(clean_preds) < 0.02

import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import make_corpus, edge_case_rows, with_conflicting_columns
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    generated_source,
    to_sorted_tuples,
)
from tillhouse.llm import collocations, phrase_candidates
from tillhouse.llm.collocations import (
    phrase_counts,
    score_collocations,
    top_collocations,
)
from tillhouse.llm.double_array import ROOT, DoubleArrayTrie
from tillhouse.llm.queries import top_phrases
from tillhouse.session import create_small_df

COUNTS_SCHEMA = "lang string, phrase string, frequency bigint"


def reference_phrase_counts(rows: list[tuple], min_count: int) -> list[tuple]:
    counts = Counter()
    for _, text, lang in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^ \t]+", segment)
            for start in range(len(words)):
                for size in range(min(4, len(words) - start) + 1):
                    counts[
                        "und" if lang is None else lang,
                        " ".join(words[start : start + size]),
                    ] += 1
    return [(*key, count) for key, count in counts.items() if count >= min_count]


def make_small_vocabulary_rows(seed: int) -> list[tuple]:
    """Generate rows from a small vocabulary in which one word is also a language code."""
    rng = random.Random(seed)
    words = ["a", "A", "en", "É", "é", "b c", "😀", "\x00", *map(str, range(30))]
    weights = [1 / rank for rank in range(1, len(words) + 1)]
    separators = [*"     \t", "  ", ". ", ",", "\r\n", "\x0b"]
    texts = (
        "".join(
            word + rng.choice(separators) for word in rng.choices(words, weights, k=150)
        )
        for _ in range(60)
    )
    return [
        (doc_id, text, rng.choice(["en", "en", "", "und", None]))
        for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize("largest", [1, 255, 256, 70_000])
def test_double_array_trie_accepts_only_stored_sequences(largest):
    rng = random.Random(largest)
    symbols = [0, largest, *(rng.randint(0, largest) for _ in range(40))]
    stored, probes = (
        {tuple(rng.choices(symbols, k=3)) for _ in range(size)}
        for size in (min(3000, 4 * largest), 9000)
    )
    trie, accepting_states = DoubleArrayTrie.of(
        np.array([*stored]).ravel(), np.full(len(stored), 3), largest
    )
    sequences = np.array([*stored | probes])
    states = np.full(len(sequences), ROOT)
    for level in range(3):
        matched, states = trie.advance(states, sequences[:, level])
        sequences = sequences[matched]
    assert dict(zip(map(tuple, sequences.tolist()), states)) == dict(
        zip(stored, accepting_states)
    )
    assert len(set(accepting_states)) == len(stored) and len(trie) < 1000 + 30 * len(
        stored
    )


def test_counts_match_reference_with_multiple_shards_and_passes(shuffling_spark):
    rows = make_small_vocabulary_rows(0)
    docs = make_corpus(shuffling_spark, rows, "lang string")
    counts = phrase_counts(docs, min_count=3, shard_bytes=6000, shards_per_pass=3)
    assert to_sorted_tuples(counts) == to_sorted_tuples(
        reference_phrase_counts(rows, 3)
    )


def test_each_pass_scans_only_texts_in_its_languages(spark, monkeypatch):
    scanned_rows = spark.sparkContext.accumulator(0)
    original_walk = collocations._walk_texts

    def walk_and_count(shared, partitions, batches):
        batches = list(batches)
        scanned_rows.add(sum(map(len, batches)))
        return original_walk(shared, partitions, iter(batches))

    monkeypatch.setattr(collocations, "_walk_texts", walk_and_count)
    rows = [
        (doc_id, "to be. to be", lang)
        for doc_id, lang in enumerate(["", "de", "en", "\uffff", "😀", None])
    ]
    counts = phrase_counts(
        make_corpus(spark, rows, "lang string"),
        min_count=2,
        shard_bytes=220,
        shards_per_pass=1,
    )
    assert to_sorted_tuples(counts) == to_sorted_tuples(
        reference_phrase_counts(rows, 2)
    )
    # Each of the four passes shares at most one language with the next.
    assert len(rows) <= scanned_rows.value <= len(rows) + 3


def test_trie_counts_are_exact_when_all_hash_buckets_are_frequent(spark, monkeypatch):
    monkeypatch.setattr(phrase_candidates, "_HEADROOM", 0)
    rows = make_small_vocabulary_rows(1)
    assert to_sorted_tuples(
        phrase_counts(make_corpus(spark, rows, "lang string"), 4)
    ) == to_sorted_tuples(reference_phrase_counts(rows, 4))


def test_counts_match_reference_for_edge_case_rows(spark):
    rows = [(*row, None if i % 3 else "xx") for i, row in enumerate(edge_case_rows())]
    docs = with_conflicting_columns(make_corpus(spark, rows, "lang string"))
    assert to_sorted_tuples(phrase_counts(docs, min_count=2)) == to_sorted_tuples(
        reference_phrase_counts(rows, 2)
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None), (2, " .", "en"), (3, "rare", "en")]]
)
def test_result_is_empty_without_frequent_phrases(spark, rows):
    assert (
        top_collocations(
            score_collocations(phrase_counts(make_corpus(spark, rows, "lang string")))
        ).count()
        == 0
    )


def test_scores_by_weakest_split_and_drops_nested_phrases(shuffling_spark):
    large_count = 2**62
    tied_split_counts = {
        "": 999,
        "x": 100,
        "y": 90,
        "z": 101,
        "x y": 50,
        "y z": 51,
        "x y z": 40,
    }
    overflow_counts = {
        "": 2 * large_count - 1,
        "p": large_count,
        "q": large_count,
        "p q": large_count - 1,
    }
    rows = [
        (lang, *entry)
        for lang, counts in (("a", tied_split_counts), ("b", overflow_counts))
        for entry in counts.items()
    ]
    assert to_sorted_tuples(
        top_collocations(
            score_collocations(create_small_df(shuffling_spark, rows, COUNTS_SCHEMA))
        )
    ) == [
        ("a", 1, "y z", 51, 90, 101, 999, 534_031),
        ("a", 2, "x y z", 40, 100, 51, 999, 529_801),
        (
            "b",
            1,
            "p q",
            large_count - 1,
            large_count,
            large_count,
            2 * large_count - 1,
            999_999,
        ),
    ]


def test_breaks_score_ties_by_frequency_then_byte_order(spark):
    rows = [
        ("en", phrase, frequency, 7)
        for phrase, frequency in [
            ("😀 a", 1),
            ("\uffff a", 1),
            ("z a", 1),
            ("é é", 2),
            ("a a", 0),
        ]
    ]
    ranked = top_collocations(
        create_small_df(
            spark, rows, "lang string, phrase string, a bigint, score bigint"
        ),
        places=4,
    )
    assert to_sorted_tuples(ranked.select("rank", "phrase")) == [
        (1, "é é"),
        (2, "z a"),
        (3, "\uffff a"),
        (4, "😀 a"),
    ]


def test_top_phrases_matches_sql_definition(spark):
    source = generated_source("sf0.01")
    actual = top_phrases(spark, source).toArrow()
    expected = run_sql_definition(source, "top_phrases")
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert len(expected) > 100
    assert_same_rows(actual, expected)

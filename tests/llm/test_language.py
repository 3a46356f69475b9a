import math
import random
from collections import Counter, defaultdict
from itertools import product
from statistics import fmean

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
from tillhouse.llm.language import train_language_model, with_language
from tillhouse.llm.queries import predicted_languages


@pytest.fixture(scope="module")
def model(shuffling_spark):
    """Train on two synthetic languages with disjoint alphabets, except for one word in the second that uses the first's."""
    rng = random.Random(0)
    rows = [
        (1, random_text(rng, 3000, "abcde"), "ab"),
        (1, random_text(rng, 3000, "vwxyz") + " abcdeabcde" * 20, "vw"),
    ]
    rows += [
        (None, None, "ab"),
        (3, "12 34", "digits"),
        (4, random_text(rng, 500, "klm"), None),
    ]
    return train_language_model(
        with_conflicting_columns(make_corpus(shuffling_spark, rows, "lang string"))
    )


def predicted(model, *texts: str) -> list[tuple]:
    result = model.identify(pa.array(texts))
    return list(zip(result["lang_pred"].to_pylist(), result["score"].to_pylist()))


def test_scores_known_words_directly_and_backs_off_to_ngrams_for_unseen_words(model):
    predictions = predicted(model, "Abcdeabcde!", "abcdeabcdd", "qqzqq", "qqaqq")
    assert model.languages == ["ab", "vw"]
    assert [language for language, _ in predictions] == ["vw", "ab", "vw", "ab"]


def test_unknown_language_gets_low_score(model):
    (_, known_score), (_, unknown_score) = predicted(model, "abc dea bed", "klm mlk")
    assert known_score > 0.99 and 0.5 <= unknown_score < 0.55


def test_ties_resolve_to_first_language_alphabetically(spark):
    tied_model = train_language_model(
        make_corpus(
            spark, [(1, "same words", "b"), (2, "same words", "a")], "lang string"
        )
    )
    assert predicted(tied_model, "same") == [("a", 0.5)]


def test_feature_count_and_scores_match_python_reference(spark):
    def normalize_words(text: str) -> list[str]:
        return [
            word
            for raw in words_of(text)
            if (word := "".join(filter(str.isalpha, raw.lower())))
        ]

    def extract_features(word: str, size: int) -> list[str]:
        return (
            [f" {word} "[i : i + size] for i in range(len(word) + 3 - size)]
            if size
            else [word]
        )

    docs = read_source_rows(generated_source("sf0.001"), "documents")
    langs = sorted({doc["lang"] for doc in docs[:40]})
    counts = defaultdict(Counter)
    for doc, size in product(docs[:40], range(5)):
        counts[doc["lang"], size].update(
            feature
            for word in normalize_words(doc["text"])
            for feature in extract_features(word, size)
        )
    totals = {key: counter.total() for key, counter in counts.items()}

    def log_frequency(word: str, lang: str) -> float:
        for size in (0, 4, 3, 2, 1):
            if known := [
                feature
                for feature in extract_features(word, size)
                if any(feature in counts[other, size] for other in langs)
            ]:
                unseen_frequency = 0.1 / max(totals[other, size] for other in langs)
                return fmean(
                    math.log(
                        counts[lang, size][feature] / totals[lang, size]
                        or unseen_frequency
                    )
                    for feature in known
                )
        return 0

    model = train_language_model(
        make_corpus(
            spark, [(0, doc["text"], doc["lang"]) for doc in docs[:40]], "lang string"
        )
    )
    assert sum(map(len, model.gains)) == sum(map(len, counts.values()))
    texts = [
        text
        for doc in docs[40:]
        if normalize_words(text := " ".join(words_of(doc["text"])[:3]))
    ]
    for text, (lang, score) in zip(texts, predicted(model, *texts), strict=True):
        temperature = math.sqrt(len(words_of(text)))
        logits = [
            sum(log_frequency(word, candidate) for word in normalize_words(text))
            / temperature
            for candidate in langs
        ]
        assert lang == langs[logits.index(max(logits))]
        assert score == pytest.approx(
            1 / sum(math.exp(logit - max(logits)) for logit in logits)
        )


def test_training_sample_is_capped_and_keeps_all_rare_language_rows(shuffling_spark):
    words = ["".join(letters) for letters in product("abcdefgh", repeat=3)]
    docs = make_corpus(
        shuffling_spark,
        [(0, word, "rare" if word < "aad" else "common") for word in words],
        "lang string",
    )
    assert list(
        map(len, train_language_model(docs, longest_gram=0, max_training_rows=20).gains)
    ) == [10, 3]


def test_edge_case_rows_are_undetermined_only_without_letters(spark, model):
    result = with_language(
        with_conflicting_columns(
            make_corpus(spark, [*edge_case_rows(), (9, "12 + 3 = \u0301😀")])
        ),
        model,
    )
    for row in result.collect():
        assert (
            (row.lang_pred == "und")
            == (row.score == 0)
            == (not any(map(str.isalpha, row.text or "")))
        )
        assert 0 <= row.score <= 1
    assert_conflicting_columns_preserved(result, replaced=["score"])


def test_model_trained_on_empty_corpus_predicts_undetermined(spark):
    empty_model = train_language_model(make_corpus(spark, [], "lang string"))
    assert to_sorted_tuples(
        with_language(make_corpus(spark, [(1, "word")]), empty_model)
    ) == [(1, "word", "und", 0.0)]
    assert with_language(make_corpus(spark, []), empty_model).count() == 0


def test_held_out_documents_are_identified(spark):
    source = generated_source("sf0.01")
    true_langs = {
        doc["doc_id"]: doc["lang"] for doc in read_source_rows(source, "documents")
    }
    rows = predicted_languages(spark, source).collect()
    match_counts = Counter(
        row.lang_pred == true_langs[row.doc_id] for row in rows if row.held_out
    )
    assert len(rows) == len(true_langs) and 0.2 < match_counts.total() / len(rows) < 0.3
    assert match_counts[True] >= 0.98 * match_counts.total()

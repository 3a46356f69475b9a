import random
import re
from collections import Counter
from itertools import permutations

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException

from tests.llm.corpora import (
    make_corpus,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    generated_source,
    to_sorted_tuples,
)
from tillhouse.llm.filter_audit import FilterAudit
from tillhouse.llm.filter_masks import (
    HAS_SYMBOL,
    IS_COPY,
    REPETITIVE,
    SHOUTING,
    TOO_SHORT,
    compute_filter_masks,
)
from tillhouse.llm.queries import filter_interactions
from tillhouse.session import create_small_df

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def reference_order_report(rows: list[tuple], labels: list[tuple]) -> list[tuple]:
    rows = [
        (2**63 if doc_id is None else doc_id, text or "", source or "")
        for doc_id, text, source in rows
    ]
    min_id_by_text = {text: doc_id for doc_id, text, _ in sorted(rows, reverse=True)}
    good_ids, toxic_ids = (
        {label[0] for label in labels if label[column] == 1} for column in (1, 2)
    )

    def get_failed_filters(doc_id: int, text: str) -> set[str]:
        words = words_of(text)
        failure_flags = (
            len(words) < 50,
            100 * len(set(words)) < 65 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            re.search("[#$%&*|]", text),
            doc_id > min_id_by_text[text],
        )
        return {
            filter_id for filter_id, failed in zip("ABCDE", failure_flags) if failed
        }

    report_rows, shapley = [], Counter()
    for source in {source for _, _, source in rows}:
        docs = [
            (doc_id, get_failed_filters(doc_id, text))
            for doc_id, text, doc_source in rows
            if doc_source == source
        ]
        for order in map("".join, permutations("ABCDE")):
            remaining = docs
            for step, filter_id in enumerate(order, start=1):
                removed_ids = [
                    doc_id
                    for doc_id, failed_filters in remaining
                    if filter_id in failed_filters
                ]
                remaining = [doc for doc in remaining if filter_id not in doc[1]]
                failures = [
                    failed_filters
                    for _, failed_filters in docs
                    if filter_id in failed_filters
                ]
                removed_by_label = (
                    sum(doc_id in labelled_ids for doc_id in removed_ids)
                    for labelled_ids in (good_ids, toxic_ids)
                )
                counts = (
                    len(remaining),
                    len(removed_ids),
                    len(failures) - len(removed_ids),
                    failures.count({filter_id}),
                    *removed_by_label,
                )
                report_rows.append((source, order, step, *counts))
                shapley[source, filter_id] += len(removed_ids)
    return [(*row, shapley[row[0], row[1][row[2] - 1]]) for row in report_rows]


def append_documents(spark, folder, rows: list[tuple]) -> None:
    docs = with_conflicting_columns(make_corpus(spark, rows, "source string"))
    docs.coalesce(1).write.mode("append").parquet((folder / "documents").path)


def test_filter_masks_at_threshold_boundaries():
    words = [f"w{i}" for i in range(100)]
    cases = {
        " ".join(words[:50]): 0,
        " ".join(words[:49]): TOO_SHORT,
        " ".join(words[:65] + words[:35]): 0,
        " ".join(words[:64] + words[:36]): REPETITIVE,
        "A" + "É" * 19: TOO_SHORT,
        "Z" + "😀" * 18: TOO_SHORT | SHOUTING,
        "a|b": TOO_SHORT | HAS_SYMBOL,
        "": TOO_SHORT,
    }
    assert compute_filter_masks(pa.array(cases)).tolist() == list(cases.values())


def test_smaller_id_retracts_previous_mask_exactly_once_on_batch_replay(
    spark, folder, monkeypatch
):
    audit = FilterAudit(folder / "audit")
    labels = create_small_df(spark, [(9, 1, 0), (5, 0, 1)], LABELS_SCHEMA)
    append_documents(spark, folder, [(9, "same", "news")])
    audit.catch_up(folder / "documents", labels)
    assert to_sorted_tuples(audit.counters.read()) == [("news", TOO_SHORT, 1, 1, 0)]

    def upsert_then_fail(changes, batch, original_upsert=audit.counters.upsert):
        original_upsert(changes, batch)
        raise RuntimeError("stopped")

    append_documents(spark, folder, [(5, "same", "web")])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(audit.counters, "upsert", upsert_then_fail)
        audit.catch_up(folder / "documents", labels)
    append_documents(spark, folder, [(1, "same", "books")])
    FilterAudit(folder / "audit").catch_up(folder / "documents", labels)
    assert set(to_sorted_tuples(audit.counters.read().where("documents != 0"))) == {
        ("books", TOO_SHORT, 1, 0, 0),
        ("news", TOO_SHORT | IS_COPY, 1, 1, 0),
        ("web", TOO_SHORT | IS_COPY, 1, 0, 1),
    }


def test_report_matches_reference_for_shuffled_and_edge_case_rows_across_batches(
    shuffling_spark, folder
):
    rng = random.Random(0)
    folder = type(folder)(shuffling_spark, folder.path)
    base_texts = [
        random_text(rng, size, alphabet)
        for size in (10, 80, 80, 200)
        for alphabet in ("ab", "abcdefgh", "abcdefgH")
    ]
    texts = [
        base_text + suffix for base_text in base_texts for suffix in ("", " ", " 100%")
    ]
    rows = [
        (doc_id, texts[0] if doc_id % 3 == 0 else rng.choice(texts))
        for doc_id in range(10, 400)
    ] + edge_case_rows()
    rows = [
        (*row, rng.choice(["web", "web", "news", "", None]))
        for row in rng.sample(rows, len(rows))
    ]
    labels = [
        (rng.randrange(400), rng.choice([0, 1, None]), rng.choice([0, 1, None]))
        for _ in range(300)
    ]
    for batch in range(3):
        append_documents(shuffling_spark, folder, rows[batch::3])
    audit = FilterAudit(folder / "audit")
    audit.catch_up(
        folder / "documents",
        create_small_df(shuffling_spark, [*labels, (None, 1, 1)], LABELS_SCHEMA),
        batches=3,
    )
    assert audit.counters.last_batch() == 2
    assert to_sorted_tuples(audit.report()) == to_sorted_tuples(
        reference_order_report(rows, labels)
    )


def test_report_is_empty_for_empty_input(spark, folder):
    append_documents(spark, folder, [])
    audit = FilterAudit(folder / "audit")
    audit.catch_up(folder / "documents", create_small_df(spark, [], LABELS_SCHEMA))
    assert audit.report().count() == 0


def test_filter_interactions_matches_sql_definition(spark):
    source = generated_source("sf0.01")
    actual = filter_interactions(spark, source).toArrow()
    expected = run_sql_definition(source, "filter_interactions")
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)

import random

import pytest

from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_corpus,
    edge_case_rows,
    with_conflicting_columns,
    words_of,
)
from tests.support import generated_source, read_source_rows, to_sorted_tuples
from tillhouse.llm.line_dedup import drop_repeated_lines
from tillhouse.llm.queries import deduplicated_lines


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    if left == right or max_edits == 0 or abs(len(left) - len(right)) > max_edits:
        return left == right
    prefix_len = next(
        (i for i, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )
    return any(
        is_within_edit_distance(
            left[prefix_len + a :], right[prefix_len + b :], max_edits - 1
        )
        for a, b in ((1, 1), (1, 0), (0, 1))
    )


def reference_line_dedup(rows: list[tuple], max_edits: int) -> list[tuple]:
    seen, result = [], []
    for doc_id, text in sorted(rows):
        lines = text.split("\n") if text else []
        kept_lines = []
        for line in lines:
            if not words_of(line) or not any(
                is_within_edit_distance(line, seen_line, max_edits)
                for seen_line in seen
            ):
                kept_lines.append(line)
            seen += [line] if words_of(line) else []
        result.append(
            (doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines))
        )
    return result


def add_typos(rng: random.Random, line: str, n_typos: int) -> str:
    for _ in range(n_typos):
        position = rng.choice(
            [
                0,
                len(line),
                255,
                256,
                rng.randint(0, len(line)),
                rng.randint(0, len(line)),
            ]
        )
        line = (
            line[:position]
            + rng.choice(["", "a", "😀"])
            + line[position + rng.randint(0, 1) :]
        )
    return line


@pytest.mark.parametrize(
    ("edits", "lengths"),
    [(0, [9]), (1, [*range(9, 21), 255, 256, 257, 513]), (2, [30, 257])],
)
def test_matches_brute_force_reference(shuffling_spark, edits, lengths):
    rng = random.Random(edits)
    base_lines = [
        "".join(rng.choices("ab é", k=length))
        for length in [*range(9), *range(9), *lengths]
    ]
    lines = [
        add_typos(rng, rng.choice(base_lines), rng.randint(0, 3)) for _ in range(400)
    ]
    rows = [(100 - i, "\n".join(lines[4 * i :][:4])) for i in range(100)]
    result = drop_repeated_lines(make_corpus(shuffling_spark, rows), edits)
    assert to_sorted_tuples(result) == to_sorted_tuples(
        reference_line_dedup(rows, edits)
    )


def test_short_lines_use_same_edit_distance_threshold(spark):
    rows = [
        (1, "Share this page!\nRead more"),
        (2, "Share this page?\nShare this page\nRead more.\nRead on"),
    ]
    assert to_sorted_tuples(
        drop_repeated_lines(make_corpus(spark, rows)).select("doc_id", "text")
    ) == [rows[0], (2, "Read on")]


def test_keeps_first_line_of_large_near_duplicate_cluster_and_long_character_runs(
    spark,
):
    rows = [
        (doc_id, f"This is page {chr(0x4E00 + doc_id)} of the handbook")
        for doc_id in range(3000)
    ]
    rows += [(5000, "=" * 50_000), (5001, "=" * 50_001), (5002, "=" * 50_003)]
    unchanged_df = drop_repeated_lines(make_corpus(spark, rows)).where(
        "n_removed_lines = 0"
    )
    assert to_sorted_tuples(unchanged_df.select("doc_id")) == [(0,), (5000,), (5002,)]


def test_handles_edge_case_rows(spark):
    rows = edge_case_rows()
    (_, common_text), (_, other_text), (_, long_text) = rows[4], rows[8], rows[-1]
    rows.append((2**41, long_text[:300_000] + "#" + long_text[300_000:]))
    result = drop_repeated_lines(with_conflicting_columns(make_corpus(spark, rows)))
    changes = {
        (4, f"{common_text}\n{other_text}"): other_text,
        (None, other_text): "",
        rows[-1]: "",
    }
    expected = [(row[0], changes.get(row, row[1]), int(row in changes)) for row in rows]
    assert to_sorted_tuples(
        result.select("doc_id", "text", "n_removed_lines")
    ) == to_sorted_tuples(expected)
    assert_conflicting_columns_preserved(result, replaced=["n_lines"])


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(make_corpus(spark, [])).count() == 0


def test_generated_corpus_matches_brute_force_reference(spark):
    source = generated_source("sf0.001")
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_source_rows(source, "documents")
    ]
    assert to_sorted_tuples(deduplicated_lines(spark, source)) == to_sorted_tuples(
        reference_line_dedup(rows, 1)
    )

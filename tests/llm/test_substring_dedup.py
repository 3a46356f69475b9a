import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_corpus,
    apply_random_edits,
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
from tillhouse.llm import substring_dedup
from tillhouse.llm.arrays import concat_ranges, mix64
from tillhouse.llm.batches import add_package_to_worker_path
from tillhouse.llm.packets import PACKET_SCHEMA, RecordShuffle
from tillhouse.llm.queries import deduplicated_passages
from tillhouse.llm.recompression import compute_window_cores
from tillhouse.llm.substring_dedup import drop_repeated_passages


def reference_substring_dedup(rows: list[tuple], width: int) -> list[tuple]:
    first_rank_by_window, result = {}, []
    ranked_docs = sorted(
        (
            (float("inf") if doc_id is None else doc_id, words_of(text))
            for doc_id, text in rows
        )
    )
    for rank, words in ranked_docs:
        starts = range(len(words) - width + 1)
        duplicate_starts = [
            start
            for start in starts
            if first_rank_by_window.setdefault(
                tuple(words[start : start + width]), rank
            )
            < rank
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(width)
        }
        kept_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        result.append(
            (
                None if rank == float("inf") else rank,
                kept_words,
                len(words),
                len(removed_positions),
            )
        )
    return result


def summarize_result(result) -> list[tuple]:
    return to_sorted_tuples(
        (row.doc_id, words_of(row.text), row.n_words, row.n_removed)
        for row in result.collect()
    )


@pytest.mark.parametrize("width", [1, 5, 13, 50])
@pytest.mark.parametrize("vocabulary", [1, 2, 3, 1000])
def test_each_window_has_one_core_and_identical_windows_share_it(width, vocabulary):
    rng = np.random.default_rng(width)
    phrases = [
        np.tile(rng.integers(vocabulary, size=rng.integers(1, 30)), rng.integers(1, 6))
        for _ in range(12)
    ]
    words = np.concatenate(
        [phrases[i][rng.integers(3) :] for i in rng.integers(12, size=400)]
    )
    starts = np.flatnonzero(rng.random(len(words) - width + 1) < 0.95)
    core_hashes, first_starts, counts = compute_window_cores(
        mix64(words + 1), starts, width
    )
    assert sorted(concat_ranges(first_starts, counts)) == starts.tolist()
    cores_by_window = defaultdict(set)
    for start, core_hash in zip(
        concat_ranges(first_starts, counts), np.repeat(core_hashes, counts)
    ):
        cores_by_window[words[start : start + width].tobytes()].add(core_hash)
    assert len(cores_by_window) < len(starts) and all(
        len(cores) == 1 for cores in cores_by_window.values()
    )


def test_longer_windows_need_fewer_cores():
    words = mix64(np.arange(1, 50_001))
    short_window_cores, long_window_cores = (
        compute_window_cores(words, np.arange(len(words) - width + 1), width)[0]
        for width in (13, 50)
    )
    assert len(short_window_cores) < 0.6 * len(words) and len(
        long_window_cores
    ) < 0.2 * len(words)


@pytest.mark.parametrize("width", [3, 13, 50])
def test_matches_brute_force_reference(shuffling_spark, width):
    rng = random.Random(width)
    passages = [
        random_text(rng, n_words) for n_words in (width - 1, width, width + 1, 200)
    ] + ["la " * 70, "a b " * 40]

    def random_segment() -> str:
        return (
            apply_random_edits(rng, rng.choice(passages), rng.choice([0, 0, 1]))
            + "\n"
            + random_text(rng, rng.randint(0, 9))
        )

    rows = [
        (doc_id, "\t".join(random_segment() for _ in range(rng.randint(0, 3))))
        for doc_id in rng.sample(range(999), 200)
    ]
    assert summarize_result(
        drop_repeated_passages(make_corpus(shuffling_spark, rows), width)
    ) == to_sorted_tuples(reference_substring_dedup(rows, width))


def test_distinguishes_windows_with_colliding_hash_prefixes(
    shuffling_spark, monkeypatch
):
    monkeypatch.setattr(substring_dedup, "_CORE_NAME_BITS", 1)
    monkeypatch.setattr(substring_dedup, "_WINDOW_NAME_BITS", 1)
    rng = random.Random(0)
    passages = [random_text(rng, 30) for _ in range(5)]
    rows = [
        (doc_id, f"{random_text(rng, 40)} {rng.choice(passages)}")
        for doc_id in range(60)
    ]
    docs = make_corpus(shuffling_spark, rows).repartition(4, "doc_id")
    assert summarize_result(drop_repeated_passages(docs)) == to_sorted_tuples(
        reference_substring_dedup(rows, 13)
    )


def test_preserves_whitespace_in_remaining_text(spark):
    docs = make_corpus(spark, [(1, "a b c"), (2, " x\n\na  b\tc y\r\nz a b c ")])
    row = drop_repeated_passages(docs, 3).where("doc_id = 2").first()
    assert (row.text, row.removed) == (" x\n\ny\r\nz ", [(1, 4), (6, 9)])


def test_handles_edge_case_rows(shuffling_spark):
    rows = edge_case_rows()
    rows.append((2**41, rows[-1][1][100_000:]))
    result = drop_repeated_passages(
        with_conflicting_columns(make_corpus(shuffling_spark, rows))
    )
    assert summarize_result(result) == to_sorted_tuples(
        reference_substring_dedup(rows, 13)
    )
    assert result.where("text IS NULL").count() == 2
    assert_conflicting_columns_preserved(result, replaced=["n_words"])


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "too short")]])
def test_corpus_without_windows_is_unchanged(spark, rows):
    assert (
        to_sorted_tuples(
            drop_repeated_passages(make_corpus(spark, rows)).select("doc_id", "text")
        )
        == rows
    )


def test_multi_hop_shuffle_routes_records_to_their_buckets(spark):
    add_package_to_worker_path(spark)
    shuffle = RecordShuffle(
        np.dtype([("value", "<i8"), ("bucket", "<i4")]), buckets=50, fan_out=4
    )

    def send_records(batches):
        for batch in batches:
            records = np.zeros(len(batch), shuffle.record)
            records["value"], records["bucket"] = (
                batch["id"],
                batch["id"].to_numpy() % 50,
            )
            yield shuffle.send(records)

    def summarize_bucket(records):
        return pa.record_batch(
            {"low": [records["value"].min()], "n": [len(np.unique(records["value"]))]}
        )

    packets = spark.range(5000, numPartitions=6).mapInArrow(send_records, PACKET_SCHEMA)
    assert to_sorted_tuples(
        shuffle.receive(packets, summarize_bucket, "low bigint, n bigint")
    ) == to_sorted_tuples((min_value, 100) for min_value in range(50))


def test_generated_corpus_matches_sql_definition(spark):
    source = generated_source("sf0.01")
    assert_same_rows(
        deduplicated_passages(spark, source),
        run_sql_definition(source, "deduplicated_passages"),
    )

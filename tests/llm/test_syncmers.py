import random
from itertools import pairwise

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_corpus,
    apply_random_edits,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
    words_of,
)
from tillhouse.llm.syncmers import (
    CHARACTER_PATTERN,
    WORD_PATTERN,
    align_anchors,
    closed_syncmers,
    anchor_similarity,
    with_fingerprints,
)
from tillhouse.session import create_small_df


def spark_hash(symbols: list[str]) -> int:
    value = 42
    for symbol in symbols:
        value = xxhash.xxh64_intdigest(symbol.encode(), value)
    return value - (value >> 63 << 64)


def closed_syncmer_positions(symbols: list[str], k: int, s: int) -> list[int]:
    smer_hashes = [spark_hash(symbols[i : i + s]) for i in range(len(symbols) - s + 1)]
    windows = (smer_hashes[i : i + k - s + 1] for i in range(len(symbols) - k + 1))
    return [
        i for i, window in enumerate(windows) if min(window) in (window[0], window[-1])
    ]


def syncmer_similarity(left: str | None, right: str | None) -> float:
    """Return the Jaccard similarity of two texts' closed syncmer sets, comparing words rather than hashes."""

    def extract_syncmers(words: list[str]) -> set:
        return {
            tuple(words[i : i + 6]) for i in closed_syncmer_positions(words, 6, 2)
        } or {" ".join(words)} - {""}

    left_syncmers = extract_syncmers(words_of(left))
    right_syncmers = extract_syncmers(words_of(right))
    return (
        len(left_syncmers & right_syncmers) / len(left_syncmers | right_syncmers)
        if left_syncmers or right_syncmers
        else 1.0
    )


def test_anchor_similarity_matches_jaccard_of_closed_syncmers(spark):
    rng = random.Random(1)
    pairs = [
        (
            text := random_text(rng, 4 + 9 * i, "ab"),
            apply_random_edits(rng, text, i % 7),
        )
        for i in range(40)
    ]
    pairs_df = create_small_df(
        spark, [*pairs, (None, ""), ("a", None)], "one string, other string"
    )
    for left, right, similarity in pairs_df.select(
        "*", anchor_similarity(*map(closed_syncmers, (pairs_df.one, pairs_df.other)))
    ).collect():
        assert similarity == pytest.approx(syncmer_similarity(left, right))


@pytest.mark.parametrize(
    ("k", "s", "symbol", "split"),
    [(6, 2, WORD_PATTERN, words_of), (15, 4, CHARACTER_PATTERN, list)],
)
def test_anchors_are_kmers_with_minimum_smer_at_either_end(spark, k, s, symbol, split):
    rng = random.Random(0)
    texts = [random_text(rng, n_words) for n_words in [*range(12), 300]] + [
        "a " * 40,
        "😀\n" * 30,
    ]
    for row in with_fingerprints(
        make_corpus(spark, enumerate(texts)), k, s, symbol
    ).collect():
        symbols, positions = split(row.text), [
            anchor.position for anchor in row.anchors
        ]
        assert positions == (
            closed_syncmer_positions(symbols, k, s) or [0] * bool(symbols)
        )
        assert all(later - earlier <= k - s for earlier, later in pairwise(positions))
        hashed_kmers = {
            (anchor.hash, tuple(symbols[anchor.position :][:k]))
            for anchor in row.anchors
        }
        assert (
            len(hashed_kmers)
            == len({kmer_hash for kmer_hash, _ in hashed_kmers})
            == len({kmer for _, kmer in hashed_kmers})
        )


def test_aligns_shared_passage_regardless_of_surrounding_text(spark):
    rng = random.Random(0)
    passage = random_text(rng, 100)
    base_text = f"{random_text(rng, 20)} {passage} {random_text(rng, 80)}"
    candidates = [
        base_text,
        f"{random_text(rng, 57)}\n{passage}\t{random_text(rng, 43)}",
        random_text(rng, 200),
        None,
    ]
    pairs_df = create_small_df(
        spark,
        [*((base_text, candidate) for candidate in candidates), ("", None)],
        "one string, other string",
    )
    anchors_df = pairs_df.select(
        *(closed_syncmers(F.col(name)).alias(name) for name in pairs_df.columns)
    )
    left, right = F.col("one"), F.col("other")
    identical, shifted, *unrelated, empty = anchors_df.select(
        anchor_similarity(left, right), align_anchors(left, right)
    ).collect()
    assert (identical[0], identical[1].shift) == (1.0, 0)
    assert (
        0.2 < shifted[0] < 0.45
        and shifted[1].shift == 37
        and 20 <= shifted[1].first < 24
        and 110 < shifted[1].last <= 114
    )
    assert unrelated == [(0.0, None)] * 2 and empty == (1.0, None)


def test_text_without_spaces_has_anchors_throughout(spark):
    text = "".join(
        chr(0x4E00 + offset) for offset in random.Random(0).sample(range(5000), 200)
    )
    assert len(with_fingerprints(make_corpus(spark, [(1, text)])).first().anchors) > 50


def test_edge_case_rows_with_same_words_share_fingerprint_without_python_udfs(spark):
    result = with_fingerprints(
        with_conflicting_columns(make_corpus(spark, edge_case_rows()))
    )
    fingerprints = {
        (row.fingerprint, tuple(words_of(row.text)))
        for row in result.select("fingerprint", "text").collect()
    }
    assert (
        len(fingerprints)
        == len({digest for digest, _ in fingerprints})
        == len({words for _, words in fingerprints})
        == 9
    )
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()
    assert_conflicting_columns_preserved(result, replaced=["anchors"])
    assert with_fingerprints(make_corpus(spark, [])).count() == 0

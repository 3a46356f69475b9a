import random
from fractions import Fraction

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
from tillhouse.llm import regions
from tillhouse.llm.jaccard_join import drop_near_duplicates, jaccard_components
from tillhouse.llm.queries import similar_document_groups
from tillhouse.sources import files


def reference_jaccard_components(
    rows: list[tuple], width: int, similarity: float
) -> list[tuple]:
    threshold = Fraction(str(similarity))
    shingle_sets = []
    for _, text in rows:
        words = words_of((text or "").encode().lower().decode())
        shingle_sets.append(
            {
                " ".join(words[start : start + width])
                for start in range(max(len(words) - width + 1, bool(words)))
            }
        )

    def is_similar(left: set, right: set) -> bool:
        overlap = len(left & right)
        return (
            overlap > 0
            and overlap * threshold.denominator
            >= threshold.numerator * (len(left) + len(right) - overlap)
        )

    indices = range(len(rows))
    neighbors = [
        [j for j in indices if j != i and is_similar(shingle_sets[i], shingle_sets[j])]
        for i in indices
    ]
    result = []
    for i, (doc_id, _) in enumerate(rows):
        visited, frontier = {i}, {i}
        while frontier:
            frontier = {
                neighbor for node in frontier for neighbor in neighbors[node]
            } - visited
            visited |= frontier
        ids = [rows[node][0] for node in visited if rows[node][0] is not None]
        result.append(
            (doc_id, len(shingle_sets[i]), min(ids, default=None), len(neighbors[i]))
        )
    return result


def make_similarity_rows(rng: random.Random) -> list[tuple]:
    """Generate sliding-window chains, a near-duplicate cluster, texts with shared boilerplate, and very short texts."""
    source_words = random_text(rng, 900).split()
    base_text = random_text(rng, 150)
    boilerplate = random_text(rng, 90)
    texts = [
        " ".join(source_words[start : start + 70])
        for start in range(0, 830, 3)
        if start % 200 > 9
    ]
    texts += [
        apply_random_edits(rng, base_text, rng.choice([0, 1, 1, 2, 4]))
        for _ in range(120)
    ]
    texts += [
        f"{boilerplate} {random_text(rng, rng.randint(1, 30))}" for _ in range(80)
    ]
    texts += [random_text(rng, rng.randint(0, 3), "aA") for _ in range(40)]
    return list(zip(rng.sample(range(10_000), len(texts)), texts))


@pytest.mark.parametrize(
    ("width", "similarity"), [(3, 0.9), (5, 0.8), (1, 0.5), (2, 1.0)]
)
def test_components_match_all_pairs_reference(spark, width, similarity):
    rows = make_similarity_rows(random.Random(width))
    assert_same_rows(
        jaccard_components(make_corpus(spark, rows), width, similarity),
        reference_jaccard_components(rows, width, similarity),
    )


def test_components_match_reference_when_regions_are_split_and_tiled(
    shuffling_spark, monkeypatch
):
    rows = make_similarity_rows(random.Random(0))
    split_levels = []
    original_cells = regions._cells
    monkeypatch.setattr(
        regions,
        "_cells",
        lambda df, level: split_levels.append(level) or original_cells(df, level),
    )
    monkeypatch.setattr(files, "_TINY_TABLE_BYTES", -1)
    result = jaccard_components(
        make_corpus(shuffling_spark, rows), 3, 0.9, task_members=24
    )
    assert split_levels
    assert to_sorted_tuples(result) == to_sorted_tuples(
        reference_jaccard_components(rows, 3, 0.9)
    )


def test_similarity_threshold_is_inclusive_for_all_set_sizes(spark):
    sizes = [*range(10, 200, 10), 1000]
    words = {size: [f"w{size}x{i}" for i in range(size)] for size in sizes}
    rows = [
        (10 * size + truncated, " ".join(words[size][: size - truncated * size // 10]))
        for size in sizes
        for truncated in (0, 1)
    ]
    rows += [(10 * size + 2, " ".join(words[size][size // 10 + 1 :])) for size in sizes]
    result = jaccard_components(make_corpus(spark, rows), 1, 0.9).select(
        "doc_id", "component_id"
    )
    assert to_sorted_tuples(result) == to_sorted_tuples(
        (doc_id, doc_id - (doc_id % 10 == 1)) for doc_id, _ in rows
    )


def test_counts_links_in_large_cluster_without_pairwise_comparison(spark):
    base_text = random_text(random.Random(0), 100)
    rows = [(doc_id, f"{base_text} visitor{doc_id % 6000}") for doc_id in range(9000)]
    result = jaccard_components(make_corpus(spark, rows), task_members=500)
    assert to_sorted_tuples(result.groupBy("component_id", "n_links").count()) == [
        (0, 8999, 9000)
    ]


def fill_template(rng: random.Random, template: str, doc_id: int, n_fields: int) -> str:
    """Replace `n_fields` template words with words unique to this document, at most one per shingle."""
    words = template.split()
    for pos in rng.sample(range(5, len(words) - 5, 5), n_fields):
        words[pos] = f"field{doc_id}x{pos}"
    return " ".join(words)


@pytest.fixture
def tiled_rows(monkeypatch) -> list[int]:
    """Record the number of rows assigned to tiles at each level of the join."""
    counts, original_tile = [], regions._tile

    def tile_and_count(*args):
        tiles, cores = original_tile(*args)
        counts.append(tiles.count())
        return tiles, cores

    monkeypatch.setattr(regions, "_tile", tile_and_count)
    return counts


def test_deduplicates_star_shaped_cluster_without_pairwise_comparison(
    spark, tiled_rows
):
    rng = random.Random(0)
    template = random_text(rng, 200)
    rows = [
        (doc_id, fill_template(rng, template, doc_id, 4)) for doc_id in range(3000)
    ] + [(3000, template)]
    deduplicated = drop_near_duplicates(make_corpus(spark, rows), task_members=200)
    assert to_sorted_tuples(deduplicated.select("doc_id")) == [(0,)]
    assert tiled_rows == [0]


def test_prunes_outliers_from_cluster_without_pairwise_comparison(spark, tiled_rows):
    rng = random.Random(0)
    template = random_text(rng, 200)
    rows = [
        (doc_id, fill_template(rng, template, doc_id, 5 if doc_id % 2 else 2))
        for doc_id in range(3000)
    ]
    result = jaccard_components(make_corpus(spark, rows), task_members=200).drop(
        "n_shingles"
    )
    assert to_sorted_tuples(result) == to_sorted_tuples(
        (doc_id, doc_id, 0) if doc_id % 2 else (doc_id, 0, 1499) for doc_id, _ in rows
    )
    assert tiled_rows == [0]


def test_components_match_reference_when_link_counting_is_disabled(spark, tiled_rows):
    rng = random.Random(1)
    source_words = random_text(rng, 135).split()
    # These excerpts overlap too much to be partitioned by pivots, but too little to all link to a single hub.
    excerpts = (
        " ".join(source_words[start : start + 100])
        for start in rng.choices(range(36), k=300)
    )
    rows = list(
        enumerate(
            apply_random_edits(rng, excerpt, rng.randint(0, 4)) for excerpt in excerpts
        )
    )
    result = jaccard_components(
        make_corpus(spark, rows), task_members=60, count_links=False
    )
    assert any(tiled_rows)
    assert to_sorted_tuples(result) == to_sorted_tuples(
        row[:3] for row in reference_jaccard_components(rows, 5, 0.8)
    )


def test_chains_hubs_when_no_single_hub_covers_cluster(spark, tiled_rows):
    source_words = random_text(random.Random(2), 135).split()
    rows = [
        (doc_id, " ".join([*source_words[doc_id % 36 :][:100], f"visitor{doc_id}"]))
        for doc_id in range(2000)
    ]
    result = jaccard_components(
        make_corpus(spark, rows), task_members=200, count_links=False
    )
    assert to_sorted_tuples(result.groupBy("component_id").count()) == [(0, 2000)]
    assert tiled_rows and not any(tiled_rows)


def test_clusters_and_deduplicates_edge_case_rows(spark):
    rows = edge_case_rows()
    rows += [
        (2**41, rows[-1][1][20_000:]),
        (None, rows[4][1]),
        (None, rows[9][1] + " more"),
    ]
    docs = with_conflicting_columns(make_corpus(spark, rows))
    assert to_sorted_tuples(jaccard_components(docs)) == to_sorted_tuples(
        reference_jaccard_components(rows, 5, 0.8)
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated.select("doc_id"),
        zip([-5, 0, 1, 2, 3, 4, 4, 7, 2**40, None, None, None]),
    )
    assert_conflicting_columns_preserved(deduplicated)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_corpus_without_words_has_no_links(spark, rows):
    assert to_sorted_tuples(jaccard_components(make_corpus(spark, rows))) == [
        (doc_id, 0, doc_id, 0) for doc_id, _ in rows
    ]


def test_similar_document_groups_matches_sql_definition(spark):
    source = generated_source("sf0.01")
    assert_same_rows(
        similar_document_groups(spark, source),
        run_sql_definition(source, "similar_document_groups"),
    )

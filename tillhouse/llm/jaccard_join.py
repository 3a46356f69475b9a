"""An exact Jaccard similarity self-join of documents on word shingles, implemented as a metric-space join.

Documents with identical shingle sets collapse into one node. Nodes are grouped into blocks that no link
crosses (`islands`), and each block is an initial region. Regions are recursively partitioned into Voronoi
cells around pivots, with boundary nodes replicated using the triangle inequality (`regions`, `pivots`),
and all links are found within them. Tasks emit counts and spanning links, never the full set of pairs.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import with_text_metrics
from tillhouse.llm.corpus import fetch, row_key, sanitized_text
from tillhouse.llm.islands import block_by_parts, block_by_rare_shingles
from tillhouse.llm.regions import MEMBER_COLUMNS, split_by_region_size, cluster_regions
from tillhouse.llm.shingles import ShingleSets, Threshold
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup_join, anti_join_aggregate
from tillhouse.sources.files import ScratchSpace

# Two shingle sets are treated as identical if both columns match.
_SET_COLUMNS = ["digest", "n_shingles"]


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    task_members: int = 1024,
    count_links: bool = True,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` and, if `count_links` is set, `n_links`.

    A document is represented by its distinct shingles of `shingle_words` words, with A-Z lower-cased and
    compared by 64-bit hash; a shorter text is a single shingle. Two rows are linked if their Jaccard
    similarity is at least `similarity`. `component_id` is the smallest id in the connected component, and
    `n_links` counts the other rows linked directly. `task_members` limits task size without affecting the
    result. Disabling `count_links` gives the same components and is cheaper on large near-duplicate clusters.

    A null or empty text has no links and forms its own component. Long texts are not truncated.
    Duplicate rows link to each other; rows that only share an id do not. A null id is handled like any
    other, but becomes the `component_id` only if no member has an id. Other columns are ignored, and
    empty input produces empty output.
    """
    components = _assign_components(
        docs, shingle_words, Threshold.of(similarity), task_members, count_links
    )
    count_columns = ["n_links"] if count_links else []
    return components.select(
        "key.doc_id",
        "n_shingles",
        F.col("leader.doc_id").alias("component_id"),
        *count_columns
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    task_members: int = 1024,
) -> DataFrame:
    """Keep the row with the smallest id in each of the `jaccard_components`, preserving all its columns.

    Among rows with the same id and text, an arbitrary one is kept.
    """
    components = _assign_components(
        docs, shingle_words, Threshold.of(similarity), task_members, count_links=False
    )
    duplicate_keys = (
        components.where(F.col("key") != F.col("leader")).select("key").distinct()
    )
    distinct_docs = docs.select(
        row_key(), F.struct("*").alias("document")
    ).dropDuplicates(["key"])
    return anti_join_aggregate(distinct_docs, duplicate_keys, "key").select(
        "document.*"
    )


def _assign_components(
    docs: DataFrame,
    shingle_words: int,
    threshold: Threshold,
    task_members: int,
    count_links: bool,
) -> DataFrame:
    """Return each row's `key`, component representative (`leader`), `n_shingles` and, with `count_links`, `n_links`."""
    if shingle_words < 1 or task_members < 2:
        raise ValueError(
            "A shingle needs at least one word, and a task at least two members"
        )
    texts = docs.select(row_key(), sanitized_text().alias("text"))
    with ScratchSpace() as scratch:
        with_digests = with_text_metrics(
            texts,
            partial(_summarize_shingle_sets, shingle_words),
            "digest bigint, n_shingles bigint",
        )
        doc_digests = scratch.store(with_digests.drop("text"))
        set_aggs = F.min("key").alias("first"), F.count("*").alias("copies")
        distinct_sets = (
            doc_digests.where("n_shingles > 0").groupBy(*_SET_COLUMNS).agg(*set_aggs)
        )
        nodes = scratch.store(
            distinct_sets.withColumn("node", F.monotonically_increasing_id())
        )
        n_shingles = nodes.agg(F.sum("n_shingles")).first()[0] or 0

        blocks = block_by_parts(texts, shingle_words, threshold, n_shingles).toDF(
            "digest", "region"
        )
        members = scratch.store(
            _get_block_members(
                texts, scratch.store(nodes.join(blocks, "digest")), shingle_words
            )
        )
        small_regions, large_regions = split_by_region_size(
            members, task_members, scratch
        )
        if large_regions is not None:
            with_sub_blocks = large_regions.join(
                block_by_rare_shingles(large_regions, threshold, scratch), "node"
            )
            regrouped = with_sub_blocks.withColumn(
                "region", F.xxhash64("region", "island")
            )
            members = scratch.store(
                small_regions.union(regrouped.select(*MEMBER_COLUMNS))
            )
        links = cluster_regions(members, threshold, task_members, count_links, scratch)

        components = lookup_join(
            doc_digests,
            scratch.store(_with_representatives(nodes, links, scratch)),
            _SET_COLUMNS,
            "left",
        ).select(
            "key",
            F.coalesce("leader", "key").alias("leader"),
            "n_shingles",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
        )
        return scratch.keep(
            scratch.store(components if count_links else components.drop("n_links"))
        )


def _summarize_shingle_sets(shingle_words: int, texts: pa.Array) -> dict:
    sets = ShingleSets.of(texts, shingle_words)
    return {"digest": sets.digests().view(np.int64), "n_shingles": sets.sizes}


def _get_block_members(
    keyed_texts: DataFrame, block_nodes: DataFrame, shingle_words: int
) -> DataFrame:
    """Return the nodes that belong to a block, each with the shingles of its first document."""
    lookup_df = block_nodes.select(
        F.col("first").alias("key"), "region", "node", "n_shingles", "copies"
    )
    texts = fetch(keyed_texts, lookup_df, ["key"]).dropDuplicates(["key"])
    shingled = with_text_metrics(
        texts,
        lambda batch: {"shingles": ShingleSets.of(batch, shingle_words).as_lists()},
        "shingles array<bigint>",
    )
    return shingled.withColumn("mask", F.lit(0).cast("bigint")).select(*MEMBER_COLUMNS)


def _with_representatives(
    nodes: DataFrame, links: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return, for each shingle set, the key of its component's earliest document and its number of linked rows."""
    link_counts = links.groupBy("node").agg(F.sum("linked").alias("linked"))
    with_roots = link_counts.join(
        connected_components(links.select("node", "root")), "node", "left"
    )
    root = F.coalesce("root", "node").alias("root")
    linked_nodes = scratch.store(
        nodes.join(with_roots, "node").select("node", "first", "linked", root)
    )
    node_representatives = lookup_join(
        linked_nodes.drop("first"),
        linked_nodes.groupBy("root").agg(F.min("first").alias("leader")),
        "root",
    )
    n_links = F.coalesce("linked", F.lit(0)) + F.col("copies") - 1
    representative = F.coalesce("leader", "first")
    return nodes.join(node_representatives, "node", "left").select(
        *_SET_COLUMNS, representative.alias("leader"), n_links.alias("n_links")
    )

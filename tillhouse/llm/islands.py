"""Blocking for the Jaccard join: group shingle sets into blocks (`island`) so that no link crosses blocks.

Nearly all document pairs are at Jaccard distance 1, so a pivot cannot separate documents unrelated
to it, and pivots alone would leave almost the whole corpus in one region. Pivot partitioning
therefore starts from these blocks. They are built from blocking keys, at least one of which linked sets
are guaranteed to share. No pairs are enumerated or verified here, and a set that shares no key is in no block.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    label_connected_components,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_start_mask,
    mix64,
)
from tillhouse.llm.batches import SMALL_SLICE_BYTES, slice_batches
from tillhouse.llm.packets import PACKET_SCHEMA, RecordShuffle, choose_bucket_count
from tillhouse.llm.shingles import ShingleSets, Threshold
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.files import ScratchSpace

_POSTING_DTYPE = np.dtype([("key", "<u8"), ("digest", "<i8"), ("bucket", "<i4")])
_MIN_SIZE_CLASS_RATIO = 1.25
# Extra parts let each set skip its smallest ones, on which unrelated sets could match.
_PARTS_PER_KEY = 1.5


def block_by_parts(
    texts: DataFrame, shingle_words: int, threshold: Threshold, n_shingles: int
) -> DataFrame:
    """Return the block (`island`) of each `node`, a shingle set digest, given a table of `text` and row `key`.

    Linked sets differ in at most d shingles. If the shingles are hash-partitioned into more than d
    parts, the two sets must therefore match on at least one whole part (Arasu, Ganti and Kaushik, 2006).
    """
    keys_per_shingle = 3 * threshold.radius / (1 - threshold.radius)
    shuffle = RecordShuffle(
        _POSTING_DTYPE,
        choose_bucket_count(texts, int(n_shingles * max(keys_per_shingle, 0.1))),
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs in slice_batches(batches, SMALL_SLICE_BYTES):
            sets = ShingleSets.of(docs["text"], shingle_words)
            keys, set_indices = _part_keys(sets, threshold)
            keys, digests, children, roots = _link_sets_by_key(
                keys, sets.digests().view(np.int64)[set_indices]
            )
            # Emit each key once per batch. A link found locally is encoded as a synthetic key shared by both endpoints.
            postings = np.empty(len(keys) + 2 * len(children), _POSTING_DTYPE)
            postings["key"] = np.concatenate([keys, mix64(children), mix64(children)])
            postings["digest"] = np.concatenate([digests, children, roots])
            postings["bucket"] = shuffle.bucket_of(postings["key"])
            yield shuffle.send(postings)

    def build_links(postings: np.ndarray) -> pa.RecordBatch:
        _, _, children, roots = _link_sets_by_key(
            postings["key"].copy(), postings["digest"]
        )
        return pa.record_batch({"follower": children, "leader": roots})

    # Sort so that a retried task forms the same batches, since they determine which records it emits.
    packets = texts.sortWithinPartitions("key").mapInArrow(emit_postings, PACKET_SCHEMA)
    return _links_to_blocks(
        shuffle.receive(packets, build_links, "follower bigint, leader bigint")
    )


def block_by_rare_shingles(
    members: DataFrame, threshold: Threshold, scratch: ScratchSpace
) -> DataFrame:
    """Split large regions connected only by common passages, returning the new block (`island`) of each `node`.

    This is prefix filtering: with a region's shingles ordered from rare to common, linked sets share
    one within their prefixes. It is more selective than `block_by_parts`, but needs one row per shingle.
    Shingles found in most of a region's sets sort last anyway, so they are only counted and share a single
    key. A set with too few shared shingles to link with even the region's smallest set is in no block.
    """
    size_columns = ("n_shingles", "least_size")
    region_shingles = members.select(
        "region", "n_members", F.explode("shingles").alias("shingle")
    )
    shingle_counts = scratch.store(
        region_shingles.groupBy(*region_shingles.columns).count().where("count > 1")
    )
    frequent = (
        shingle_counts.where("2 * count > n_members")
        .groupBy("region")
        .agg(F.collect_list("shingle").alias("usual"))
    )
    infrequent_shingles = F.coalesce(
        F.array_except("shingles", "usual"), "shingles"
    ).alias("shingles")
    with_frequent = lookup_join(members, scratch.store(frequent), "region", "left")
    pruned = scratch.store(
        with_frequent.select("region", "node", *size_columns, infrequent_shingles)
    )

    n_frequent = F.col("n_shingles") - F.size("shingles")
    exploded = pruned.select(
        "region",
        "node",
        *size_columns,
        n_frequent.alias("n_usual"),
        F.explode("shingles").alias("shingle")
    )
    # Shingles unique to one set have no count row, so ranks start from the most frequent shingle.
    frequency_rank = F.col("n_usual") + F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
    )
    ranked = lookup_join(exploded, shingle_counts, ["region", "shingle"]).withColumn(
        "is_rare", _can_reach_threshold(frequency_rank, threshold)
    )
    region_keys = pruned.where(_can_reach_threshold(n_frequent, threshold)).select(
        "node", F.col("region").alias("key")
    )
    blocking_keys = scratch.store(
        region_keys.union(
            ranked.where("is_rare").select("node", F.xxhash64("region", "shingle"))
        )
    )
    representatives = blocking_keys.groupBy("key").agg(F.min("node").alias("leader"))
    return _links_to_blocks(
        lookup_join(blocking_keys, representatives, "key").select("node", "leader")
    )


def _can_reach_threshold(overlap: Column, threshold: Threshold) -> Column:
    """Check whether a set would link with the smallest possible set that shares `overlap` of its shingles."""
    total_size = F.col("n_shingles") + F.greatest("least_size", overlap)
    return threshold.allows(total_size - 2 * overlap, total_size)


def _links_to_blocks(links: DataFrame) -> DataFrame:
    components = connected_components(links)
    return components.union(components.select("root", "root").distinct()).toDF(
        "node", "island"
    )


def _assign_size_classes(
    sizes: np.ndarray, threshold: Threshold
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the sets to partition (some appear twice) and the upper bound of each one's size class.

    The number of parts depends on the size class of the smaller set in a pair. Each set is therefore
    assigned to its own class and to that of its smallest possible match, which is at most one class lower.
    """
    upper_bounds = [1]
    while upper_bounds[-1] < sizes.max():
        upper_bounds.append(
            max(
                int(upper_bounds[-1] * _MIN_SIZE_CLASS_RATIO),
                upper_bounds[-1] * threshold.whole // threshold.shared,
            )
            + 1
        )
    min_match_sizes = -(-sizes * threshold.shared // threshold.whole)
    own_class, lower_class = (
        np.array(upper_bounds)[np.searchsorted(upper_bounds, size)]
        for size in (sizes, min_match_sizes)
    )
    non_empty = np.flatnonzero(sizes)
    in_two_classes = np.flatnonzero(lower_class < own_class)
    return np.concatenate([non_empty, in_two_classes]), np.concatenate(
        [own_class[non_empty], lower_class[in_two_classes]]
    )


def _part_keys(
    sets: ShingleSets, threshold: Threshold
) -> tuple[np.ndarray, np.ndarray]:
    """Return the blocking keys of each set's largest parts, and the set index for each key.

    Two linked sets differ in at most d parts, so their largest matching part is among the
    d + 1 largest of each.
    """
    set_indices, upper_bounds = _assign_size_classes(sets.sizes, threshold)
    n_keys = upper_bounds * (threshold.whole - threshold.shared) // threshold.shared + 1
    n_parts = (n_keys * _PARTS_PER_KEY).astype(np.int64)
    sizes = sets.sizes[set_indices]
    part_offsets = lengths_to_offsets(n_parts)
    segment_ids = lengths_to_segment_ids(n_parts)

    # A shingle's high bits select its part. A part's key hashes its size class, its index and its shingles.
    shingles = sets.hashes[
        concat_ranges(lengths_to_offsets(sets.sizes)[set_indices], sizes)
    ]
    local_part_ids = (shingles >> np.uint64(33)).view(np.int64) * np.repeat(
        n_parts, sizes
    ) >> 31
    part_ids = np.repeat(part_offsets[:-1], sizes) + local_part_ids
    part_hashes = (
        (upper_bounds[segment_ids] << 32)
        + np.arange(len(segment_ids))
        - part_offsets[segment_ids]
    ).view(np.uint64) * GOLDEN_RATIO_64
    np.add.at(part_hashes, part_ids, shingles)

    inverted_sizes = 255 - np.minimum(
        np.bincount(part_ids, minlength=len(segment_ids)), 255
    )
    largest_parts = np.argsort(segment_ids << 8 | inverted_sizes, kind="stable")[
        concat_ranges(part_offsets[:-1], n_keys)
    ]
    return mix64(part_hashes[largest_parts]), set_indices[segment_ids[largest_parts]]


def _link_sets_by_key(keys: np.ndarray, digests: np.ndarray) -> tuple[np.ndarray, ...]:
    """Group sets that share a key into connected components.

    Returns the distinct keys, one set digest per key, the non-root digests, and the root of each
    of those. A root is the smallest digest in its component.
    """
    order = np.argsort(keys)
    keys, digests = keys[order], digests[order]
    is_first = run_start_mask(keys)
    edge_indices = np.flatnonzero(~is_first & run_start_mask(digests))
    nodes, endpoints = np.unique(
        np.concatenate([digests[edge_indices], digests[edge_indices - 1]]),
        return_inverse=True,
    )
    roots = nodes[
        label_connected_components(
            len(nodes), endpoints[: len(edge_indices)], endpoints[len(edge_indices) :]
        )
    ]
    return (
        keys[is_first],
        digests[is_first],
        nodes[roots != nodes],
        roots[roots != nodes],
    )

"""Voronoi partitioning under Jaccard distance for the members of a region held by a single task.

Each member's home cell is that of its nearest pivot. If two linked members have different home cells,
the triangle inequality bounds each one's extra distance to the other's pivot by twice the link radius.
Members within that window are replicated into the lower-numbered cell. A member's `mask` has one bit
for each level at which it became a replica, and members that share a bit are not compared, so every
link is found exactly once.

The `shingles` of a region's members may be delta-encoded as their symmetric difference from a common
reference set. This preserves all pairwise differences and makes near-duplicates very compact.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import (
    label_connected_components,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_start_mask,
    mix64,
)
from tillhouse.llm.shingles import Threshold

PIVOT_CANDIDATES = 16
# Split only if the resulting cells leave at most this fraction of the pairs to compare.
MAX_SPLIT_PAIR_RATIO = 0.7

# Cell 0 belongs to a virtual pivot at this distance from every member. It collects outliers that are
# far from all pivots and would otherwise fall in every window.
_OUTER_DISTANCE = 0.75
# Pivots closer than this would have most of their members in each other's windows.
_MIN_PIVOT_DISTANCE = 0.5
_MASK_BITS = 63
_SHINGLES_PER_PRODUCT = 2048


def assign_member_cells(threshold: Threshold, members: pa.Table) -> pa.Table:
    """Assign `home` and `cells` to a slice of a region, choosing pivots from the rows with a non-null `candidate`.

    Shingles are returned as their symmetric difference from the shingles shared by a majority of candidates.
    """
    members = members.sort_by("candidate")
    n_candidates = len(members) - members["candidate"].null_count
    shingle_sets = members["shingles"].combine_chunks()
    home_cells, membership = _cells(
        shingle_sets,
        members["n_shingles"].to_numpy(),
        np.arange(n_candidates),
        threshold,
    )
    cells = pa.ListArray.from_arrays(
        lengths_to_offsets(membership.sum(axis=1)).astype(np.int32),
        np.nonzero(membership)[1].copy(),
    )
    shingles, counts = np.unique(
        shingle_sets[:n_candidates].flatten().to_numpy(), return_counts=True
    )
    reference_set = shingles[2 * counts > n_candidates]
    deltas = [
        np.setxor1d(shingle_set.values.to_numpy(), reference_set, assume_unique=True)
        for shingle_set in shingle_sets
    ]
    passthrough_columns = {
        name: members[name]
        for name in ("region", "node", "n_shingles", "copies", "mask")
    }
    return pa.table(
        {
            **passthrough_columns,
            "shingles": pa.array(deltas, shingle_sets.type),
            "home": home_cells,
            "cells": cells,
        }
    )[n_candidates:]


def cluster_members(threshold: Threshold, members: pa.Table) -> pa.Table:
    """Return each linked `node` of a region, its component's lowest node (`root`) and its neighbours' total copies (`linked`)."""
    members = members.sort_by("node")
    nodes, sizes, copies, masks = (
        members[name].to_numpy() for name in ("node", "n_shingles", "copies", "mask")
    )
    level = int(masks.max()).bit_length()
    links = _find_links(
        np.arange(len(nodes)),
        members["shingles"].combine_chunks(),
        sizes,
        masks,
        level,
        threshold,
    )
    src, dst = (np.concatenate(endpoints) for endpoints in zip(*links))
    linked_copies = np.zeros(len(nodes), np.int64)
    np.add.at(linked_copies, src, copies[dst])
    np.add.at(linked_copies, dst, copies[src])
    roots = nodes[label_connected_components(len(nodes), src, dst)]
    return pa.table({"node": nodes, "root": roots, "linked": linked_copies}).filter(
        linked_copies > 0
    )


def _find_links(
    indices: np.ndarray,
    shingle_sets: pa.Array,
    sizes: np.ndarray,
    masks: np.ndarray,
    level: int,
    threshold: Threshold,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the endpoints of all links, recursively partitioning around pivots while that prunes enough pairs."""
    if len(indices) > PIVOT_CANDIDATES and level < _MASK_BITS:
        candidates = np.argsort(mix64(indices + (level << 32)))[:PIVOT_CANDIDATES]
        home_cells, membership = _cells(shingle_sets, sizes, candidates, threshold)
        if (
            np.sum(membership.sum(axis=0) ** 2)
            <= MAX_SPLIT_PAIR_RATIO * len(indices) ** 2
        ):
            for cell, in_cell in enumerate(membership.T):
                replica_bits = (home_cells[in_cell] != cell).astype(np.int64) << level
                cell_members = (
                    indices[in_cell],
                    shingle_sets.filter(in_cell),
                    sizes[in_cell],
                    masks[in_cell] | replica_bits,
                )
                yield from _find_links(*cell_members, level + 1, threshold)
            return
    is_similar = threshold.allows(
        _symmetric_difference_sizes(shingle_sets, np.arange(len(indices))),
        sizes[:, None] + sizes,
    )
    src, dst = np.nonzero(np.triu(is_similar & (masks[:, None] & masks == 0), 1))
    yield indices[src], indices[dst]


def _cells(
    shingle_sets: pa.Array,
    sizes: np.ndarray,
    candidates: np.ndarray,
    threshold: Threshold,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's home cell and a set-by-cell membership matrix that includes replicas."""
    difference_sizes = _symmetric_difference_sizes(shingle_sets, candidates)
    distances = (
        2 * difference_sizes / (sizes[:, None] + sizes[candidates] + difference_sizes)
    )
    pivots: list[int] = []
    for i, candidate in enumerate(candidates):
        if np.all(distances[candidate, pivots] > _MIN_PIVOT_DISTANCE):
            pivots.append(i)
    distances = np.column_stack(
        [np.full(len(sizes), _OUTER_DISTANCE), distances[:, pivots]]
    )
    home_cells = distances.argmin(axis=1)
    in_window = (
        distances - distances.min(axis=1, keepdims=True) <= 2 * threshold.radius + 1e-9
    )
    return home_cells, in_window & (
        np.arange(distances.shape[1]) <= home_cells[:, None]
    )


def _symmetric_difference_sizes(
    shingle_sets: pa.Array, targets: np.ndarray
) -> np.ndarray:
    """Return the size of the symmetric difference between every set and each set indexed by `targets`."""
    lengths = shingle_sets.value_lengths().to_numpy().astype(np.int64)
    shingles = shingle_sets.flatten().to_numpy()
    target_columns = np.full(len(lengths), -1)
    target_columns[targets] = np.arange(len(targets))
    order = np.argsort(shingles, kind="stable")
    set_ids = lengths_to_segment_ids(lengths)[order]
    run_starts = np.flatnonzero(run_start_mask(shingles[order]))
    counts = np.diff(run_starts, append=len(set_ids))
    shared_shingles = np.flatnonzero(
        (counts > 1) & np.logical_or.reduceat(target_columns[set_ids] >= 0, run_starts)
    )
    # Sort shingles by the first set that contains them, so each matrix product involves few sets.
    shared_shingles = shared_shingles[
        np.argsort(set_ids[run_starts[shared_shingles]], kind="stable")
    ]

    intersection_sizes = np.zeros((len(lengths), len(targets)), np.int64)
    for start in range(0, len(shared_shingles), _SHINGLES_PER_PRODUCT):
        chunk = shared_shingles[start : start + _SHINGLES_PER_PRODUCT]
        rows, local_rows = np.unique(
            set_ids[concat_ranges(run_starts[chunk], counts[chunk])],
            return_inverse=True,
        )
        incidence = np.zeros((len(rows), len(chunk)), np.float32)
        incidence[local_rows, lengths_to_segment_ids(counts[chunk])] = 1
        is_target = target_columns[rows] >= 0
        intersection_sizes[np.ix_(rows, target_columns[rows[is_target]])] += (
            incidence @ incidence[is_target].T
        ).astype(np.int64)
    intersection_sizes[targets, np.arange(len(targets))] = lengths[targets]
    return lengths[:, None] + lengths[targets] - 2 * intersection_sizes

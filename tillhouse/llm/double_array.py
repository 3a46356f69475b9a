"""A double-array trie (Aoe, 1989) over integer sequences, with vectorized construction and traversal.

State s has a child for byte c if `check[base[s] + c] == s`, and that slot is the child. A transition
is therefore two array lookups, which NumPy performs for all cursors at once. An integer takes one
transition per byte, so no node spans more than 256 slots regardless of the number of distinct values.
"""

from __future__ import annotations

import numpy as np

from tillhouse.llm.arrays import lengths_to_offsets, run_start_mask

ROOT = 0

_FREE, _NO_PARENT = -1, -2
_BYTE_VALUES = 256
# A node with more children than this would rarely fit in the free slots between other nodes' children.
_FEW_CHILDREN = 6


class DoubleArrayTrie:
    """A trie over sequences of integers from 0 to `largest`."""

    def __init__(self, largest: int) -> None:
        self._shifts = range(8 * (max(largest.bit_length() - 1, 0) // 8), -1, -8)
        self._base = np.zeros(1, np.int32)
        self._check = np.full(1, _NO_PARENT, np.int32)

    def __len__(self) -> int:
        return len(self._check)

    @classmethod
    def of(
        cls, values: np.ndarray, lengths: np.ndarray, largest: int
    ) -> tuple[DoubleArrayTrie, np.ndarray]:
        """Build a trie from the sequences concatenated in `values`. Return it and each sequence's accepting state."""
        trie = cls(largest)
        offsets = lengths_to_offsets(lengths)[:-1]
        states = np.full(len(lengths), ROOT, np.int64)
        for level in range(lengths.max(initial=0)):
            active = np.flatnonzero(lengths > level)
            for shift in trie._shifts:
                transitions = (
                    states[active] * _BYTE_VALUES
                    + (values[offsets[active] + level] >> shift) % _BYTE_VALUES
                )
                edges, edge_indices = np.unique(transitions, return_inverse=True)
                states[active] = trie._add_edges(*np.divmod(edges, _BYTE_VALUES))[
                    edge_indices
                ]
        return trie, states.astype(np.int32)

    def advance(
        self, states: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each cursor by one value. Return the indices of cursors that still match, and their new states."""
        active = np.arange(len(states))
        for shift in self._shifts:
            slots = self._base.take(states) + (
                (values.take(active) >> shift) & (_BYTE_VALUES - 1)
            )
            # The first and last slots have no parent, so a clipped out-of-bounds lookup correctly fails to match.
            matched = np.flatnonzero(self._check.take(slots, mode="clip") == states)
            active = active.take(matched)
            states = slots.take(matched)
        return active, states

    def _add_edges(self, parents: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Allocate slots for all children of the given leaf nodes. Edges must be sorted by parent and symbol."""
        child_counts = np.diff(
            np.flatnonzero(run_start_mask(parents)), append=len(parents)
        )
        is_wide = np.repeat(child_counts > _FEW_CHILDREN, child_counts)
        self._append_nodes(parents[is_wide], symbols[is_wide])
        self._fill_gaps(parents[~is_wide], symbols[~is_wide])
        self._grow(1)
        return self._base[parents] + symbols

    def _append_nodes(self, parents: np.ndarray, symbols: np.ndarray) -> None:
        """Append the nodes' children to the end of the arrays, one node after another."""
        first_edges = np.flatnonzero(run_start_mask(parents))
        starts = len(self) + lengths_to_offsets(
            np.roll(symbols[first_edges - 1], -1) - symbols[first_edges] + 1
        )
        self._grow(starts[-1] - len(self))
        self._base[parents[first_edges]] = starts[:-1] - symbols[first_edges]
        self._check[self._base[parents] + symbols] = parents

    def _fill_gaps(self, parents: np.ndarray, symbols: np.ndarray) -> None:
        """Try a random free slot for each node's first child, retrying any node whose children collide."""
        rng = np.random.default_rng(0)
        while len(parents):
            self._grow(
                max(2 * len(parents) - np.count_nonzero(self._check == _FREE), 0)
                + _FEW_CHILDREN
            )
            is_first_edge = run_start_mask(parents)
            candidate_slots = rng.choice(
                np.flatnonzero(self._check == _FREE),
                np.count_nonzero(is_first_edge),
                replace=False,
            )
            self._base[parents[is_first_edge]] = (
                candidate_slots - symbols[is_first_edge]
            )
            slots = self._base[parents] + symbols
            self._grow(max(slots.max() + 1 - len(self), 0))
            was_free = self._check[slots] == _FREE
            self._check[slots[was_free]] = parents[was_free]
            is_allocated = self._check[slots] == parents
            must_retry = np.isin(parents, parents[~is_allocated])
            self._check[slots[must_retry & is_allocated]] = _FREE
            parents = parents[must_retry]
            symbols = symbols[must_retry]

    def _grow(self, n_slots: int) -> None:
        self._base = np.pad(self._base, (0, n_slots))
        self._check = np.pad(self._check, (0, n_slots), constant_values=_FREE)

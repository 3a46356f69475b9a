"""Recompression (Jeż, 2016): a locally consistent parsing of words into progressively longer symbols.

Two kinds of rounds alternate. Block compression merges each run of equal symbols. Pair compression
partitions the symbols into left and right sets, and merges each left symbol that is followed by a
right one. Symbol IDs and sides are derived from content hashes, so all tasks agree on them without
a shared dictionary.

Only the symbols at the two ends of a window can merge with symbols outside it. Excluding those
in every round leaves an interior that is parsed identically in every occurrence of the window. The
last interior that meets the minimum length is the window's core: equal windows have equal cores,
and adjacent windows often share one.
"""

import math

import numpy as np

from tillhouse.llm.arrays import GOLDEN_RATIO_64, run_start_mask, mix64

# Masks per symbol: starts a merged symbol, may merge with an unknown left neighbour, may merge with an unknown right one.
MergeRound = tuple[np.ndarray, np.ndarray, np.ndarray]

# Factor by which one round of pair compression increases the average symbol length.
_GROWTH_FACTOR = 4 / 3


def compute_window_cores(
    word_hashes: np.ndarray, window_starts: np.ndarray, width: int
) -> list[np.ndarray]:
    """Compute the core of each window of `width` words. `window_starts` must be in ascending order.

    Returns three arrays, with one entry per run of consecutive windows that share a core:
    the core's hash, the start of the first window, and the number of windows.
    """
    min_core_words = max(width // 3, 1)
    # `word_offsets` holds each symbol's first word. Windows in [run_start, run_stop) share the interior [low, high].
    symbols, word_offsets = word_hashes, np.arange(len(word_hashes) + 1, dtype=np.int32)
    run_start = window_starts.astype(np.int32)
    run_stop, low, high = run_start + 1, run_start, run_start + width - 1
    cores = []

    def emit_cores(selected: np.ndarray | slice) -> None:
        """Hash the current interior of the selected windows and record it as their core."""
        prefix_sums = np.cumsum(symbols)
        core_hashes = mix64(
            prefix_sums[high[selected]]
            - prefix_sums[low[selected]]
            + symbols[low[selected]] * GOLDEN_RATIO_64
        )
        cores.append(
            (core_hashes, run_start[selected], run_stop[selected] - run_start[selected])
        )

    # Run enough rounds for the average symbol to reach the minimum core length.
    for round_index in range(2 * math.ceil(math.log(min_core_words, _GROWTH_FACTOR))):
        if round_index % 2:
            is_start, may_merge_left, may_merge_right = _merge_pairs(
                symbols, round_index
            )
        else:
            is_start, may_merge_left, may_merge_right = _merge_runs(
                symbols, word_hashes if round_index else None, word_offsets
            )
        merged_index = np.cumsum(is_start, dtype=np.int32) - 1
        new_low, new_high = (
            merged_index[low] + may_merge_left[low],
            merged_index[high] - may_merge_right[high],
        )
        word_offsets = word_offsets[np.append(is_start, True)]
        long_enough = (
            word_offsets[new_high + 1] - word_offsets[new_low] >= min_core_words
        )
        emit_cores(np.flatnonzero(~long_enough))

        # Coalesce adjacent windows that now have the same interior into one run.
        run_start, run_stop, low, high = (
            column[long_enough] for column in (run_start, run_stop, new_low, new_high)
        )
        is_new_run = run_start_mask(low, high)
        is_new_run[1:] |= run_start[1:] != run_stop[:-1]
        run_start, run_stop, low, high = (
            run_start[is_new_run],
            run_stop[np.roll(is_new_run, -1)],
            low[is_new_run],
            high[is_new_run],
        )
        symbols = _hash_merged_symbols(symbols, is_start)
    emit_cores(slice(None))
    return [np.concatenate(column) for column in zip(*cores)]


def _merge_pairs(symbols: np.ndarray, round_index: int) -> MergeRound:
    """Compute the masks that merge each left symbol with a following right one. One hash bit determines the side."""
    is_left = (symbols >> np.uint64(round_index // 2)) & np.uint64(1) == 1
    is_start = np.ones(len(symbols), bool)
    is_start[1:] = is_left[1:] | ~is_left[:-1]
    return is_start, ~is_left, is_left


def _merge_runs(
    symbols: np.ndarray, word_hashes: np.ndarray | None, word_offsets: np.ndarray
) -> MergeRound:
    """Compute the masks that merge each run of equal symbols.

    In the first round a window's neighbours are unknown. In later rounds the words just outside its
    interior belong to the window itself, so `word_hashes` can usually rule out an equal adjacent symbol.
    """
    if word_hashes is None:
        may_merge = np.ones(len(symbols), bool)
        return run_start_mask(symbols), may_merge, may_merge
    first_words = word_hashes[word_offsets[:-1]]
    last_words = word_hashes[word_offsets[1:] - 1]
    return (
        run_start_mask(symbols),
        last_words == np.roll(last_words, 1),
        first_words == np.roll(first_words, -1),
    )


def _hash_merged_symbols(symbols: np.ndarray, is_start: np.ndarray) -> np.ndarray:
    """Return the next round's symbols, hashing each run or pair from its first symbol, last symbol and length."""
    starts = np.flatnonzero(is_start)
    lengths = np.diff(starts, append=len(symbols))
    hashes = symbols[starts]
    merged = np.flatnonzero(lengths > 1)
    last_symbols = symbols[starts[merged] + lengths[merged] - 1]
    hashes[merged] = mix64(
        (hashes[merged] * GOLDEN_RATIO_64 + last_symbols) * GOLDEN_RATIO_64
        + lengths[merged].astype(np.uint64)
    )
    return hashes

"""Hashed word-shingle sets for documents, and exact Jaccard similarity threshold checks."""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_start_mask,
    mix64,
    segment_sums,
    window_hashes,
)
from tillhouse.llm.batches import TokenizedTexts


@dataclass(frozen=True)
class Threshold:
    """The minimum Jaccard similarity for two sets to be linked, as the exact fraction `shared / whole`."""

    shared: int
    whole: int

    @classmethod
    def of(cls, similarity: float) -> "Threshold":
        """Create a threshold from a similarity with up to six decimal places."""
        fraction = Fraction(similarity).limit_denominator(10**6)
        if not 0 < fraction <= 1:
            raise ValueError(
                f"The similarity must be above 0 and at most 1, not {similarity}"
            )
        return cls(fraction.numerator, fraction.denominator)

    @property
    def radius(self) -> float:
        """The maximum Jaccard distance between linked sets."""
        return 1 - self.shared / self.whole

    def allows(self, symmetric_diff_size, total_size):
        """Check whether two sets meet the threshold, given their symmetric difference and total size as arrays or columns."""
        return symmetric_diff_size * (self.whole + self.shared) <= total_size * (
            self.whole - self.shared
        )


@dataclass(frozen=True)
class ShingleSets:
    """Each text's sorted, distinct shingle hashes, concatenated into one array, and the size of each set."""

    hashes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Build shingles of `width` words after ASCII lower-casing. A shorter text yields one, or none if it has no words."""
        words = TokenizedTexts.of(pc.ascii_lower(texts))
        shingle_counts = np.maximum(words.counts - width + 1, words.counts > 0)
        offsets = lengths_to_offsets(shingle_counts)
        hashes = np.empty(offsets[-1], np.uint64)
        full_width_hashes = window_hashes(words.hashes, width)[
            words.window_starts(width)
        ]
        hashes[np.repeat(words.counts >= width, shingle_counts)] = full_width_hashes
        for length in range(1, width):
            short_text_ids = np.flatnonzero(words.counts == length)
            word_hashes = words.hashes[
                concat_ranges(
                    words.offsets[short_text_ids], words.counts[short_text_ids]
                )
            ]
            hashes[offsets[short_text_ids]] = window_hashes(word_hashes, length)[
                ::length
            ]
        for start, stop in pairwise(offsets.tolist()):
            hashes[start:stop].sort()
        text_ids = lengths_to_segment_ids(shingle_counts)
        is_distinct = run_start_mask(hashes, text_ids)
        return cls(
            hashes[is_distinct],
            np.bincount(text_ids[is_distinct], minlength=len(texts)),
        )

    def digests(self) -> np.ndarray:
        """Return one hash per shingle set."""
        return mix64(segment_sums(self.hashes, lengths_to_offsets(self.sizes)))

    def as_lists(self) -> pa.Array:
        """Return each set as an Arrow list of bigints."""
        return pa.ListArray.from_arrays(
            lengths_to_offsets(self.sizes).astype(np.int32), self.hashes.view(np.int64)
        )

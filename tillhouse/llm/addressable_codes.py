"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013) for unsigned 32-bit integers.

Each value is split into chunks, least significant bits first. Level k stores the k-th chunk of every
value that has one, plus a continuation bitmap marking the values with further chunks. The rank of a
set bit is the value's index in the next level, and a rank directory provides it in constant time.
This allows random access to any value without decoding the others.

The layout is little-endian, and each section is padded to a multiple of eight bytes:

    uint64 number of levels, then uint64 width and uint64 count for each level
    for each level: the chunks, `width` bits each, and eight padding bytes
                    except for the last level: the bitmap, then a uint32 rank per 256 bitmap bits
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

from tillhouse.llm.arrays import lengths_to_offsets

_WORDS_PER_RANK_BLOCK = 4
_BITS_PER_RANK_BLOCK = 64 * _WORDS_PER_RANK_BLOCK
_BITMAP_COST = 1 + 32 / _BITS_PER_RANK_BLOCK

# Callback `(offsets, length)` that ensures `length` bytes are loaded into the buffer at each offset.
Fetch = Callable[[np.ndarray | int, int], None]


def optimal_chunk_widths(values: np.ndarray) -> list[int]:
    """Return the chunk widths that minimize the encoded size of `values`."""
    bit_length_counts = np.bincount(np.frexp(values | 1)[1], minlength=2)
    max_bits = len(bit_length_counts) - 1
    n_longer_than = len(values) - np.cumsum(bit_length_counts)
    best: dict[int, tuple[float, list[int]]] = {}
    for low in reversed(range(max_bits)):
        candidates = [
            (
                n_longer_than[low] * (high - low + _BITMAP_COST) + best[high][0],
                [high - low, *best[high][1]],
            )
            for high in range(low + 1, max_bits)
        ]
        best[low] = min(
            [(n_longer_than[low] * (max_bits - low), [max_bits - low]), *candidates]
        )
    return best[0][1]


def encode(values: np.ndarray) -> bytes:
    """Encode an array of fewer than 2**32 values as directly addressable codes."""
    remaining = values.astype("<u4")
    widths = optimal_chunk_widths(remaining)
    header, sections = [len(widths)], []
    for level, width in enumerate(widths, 1):
        header += [width, len(remaining)]
        bits = np.unpackbits(
            remaining.view(np.uint8).reshape(-1, 4),
            axis=1,
            count=width,
            bitorder="little",
        )
        sections.append(
            pad_to_multiple(np.packbits(bits, bitorder="little").tobytes()) + bytes(8)
        )
        if level < len(widths):
            remaining = remaining >> width
            has_next = remaining > 0
            bitmap = pad_to_multiple(
                np.packbits(has_next, bitorder="little").tobytes(),
                _BITS_PER_RANK_BLOCK // 8,
            )
            popcounts = np.bitwise_count(np.frombuffer(bitmap, "<u8"))
            sections += [
                bitmap,
                pad_to_multiple(
                    lengths_to_offsets(popcounts)[:-1:_WORDS_PER_RANK_BLOCK]
                    .astype("<u4")
                    .tobytes()
                ),
            ]
            remaining = remaining[has_next]
    return b"".join([np.array(header, "<u8").tobytes(), *sections])


def pad_to_multiple(data: bytes, multiple: int = 8) -> bytes:
    """Right-pad `data` with zeros to a multiple of the given length."""
    return data + bytes(-len(data) % multiple)


@dataclass(frozen=True)
class _Level:
    width: int
    count: int
    offset: int
    word_at_byte: np.ndarray
    bitmap: np.ndarray
    ranks: np.ndarray

    def byte_ranges(self, indices: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
        """Yield `(offsets, length)` for the chunks, bitmap blocks and ranks needed to read `indices`."""
        yield self.offset + (indices * self.width >> 3), 8
        if len(self.bitmap):
            bitmap_offset = self.offset + len(self.word_at_byte) + 8
            blocks = indices // _BITS_PER_RANK_BLOCK
            yield bitmap_offset + 8 * _WORDS_PER_RANK_BLOCK * blocks, 8 * _WORDS_PER_RANK_BLOCK
            yield bitmap_offset + self.bitmap.nbytes + 4 * blocks, 4

    def chunks(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self.width
        return (self.word_at_byte[bit_offsets >> 3] >> (bit_offsets & 7)).astype(
            np.uint32
        ) & np.uint32((1 << self.width) - 1)

    def goes_on(self, indices: np.ndarray) -> np.ndarray:
        return (self.bitmap[indices >> 6] >> (indices & 63).astype(np.uint64)) & 1 == 1

    def rank(self, indices: np.ndarray) -> np.ndarray:
        """Count the set bits before each index."""
        block = indices // _BITS_PER_RANK_BLOCK
        word = indices >> 6
        low_bits_mask = (np.uint64(1) << (indices & 63).astype(np.uint64)) - np.uint64(
            1
        )
        rank = self.ranks[block].astype(np.int64) + np.bitwise_count(
            self.bitmap[word] & low_bits_mask
        )
        for i in range(_WORDS_PER_RANK_BLOCK - 1):
            block_word = block * _WORDS_PER_RANK_BLOCK + i
            rank += np.bitwise_count(self.bitmap[block_word]) * (block_word < word)
        return rank


class AddressableCodes:
    """Zero-copy reader over a buffer of encoded values. `take` only needs the byte ranges requested via `fetch`."""

    def __init__(
        self, buffer, offset: int = 0, fetch: Fetch = lambda offsets, length: None
    ) -> None:
        self._fetch = fetch
        fetch(offset, 8)
        n_levels = int(np.frombuffer(buffer, "<u8", 1, offset)[0])
        fetch(offset + 8, 16 * n_levels)
        level_headers = (
            np.frombuffer(buffer, "<u8", 2 * n_levels, offset + 8)
            .reshape(n_levels, 2)
            .tolist()
        )
        offset += 8 + 16 * n_levels
        self._levels: list[_Level] = []
        for level, (width, count) in enumerate(level_headers, 1):
            chunk_bytes = 8 * -(-width * count // 64)
            n_blocks = -(-count // _BITS_PER_RANK_BLOCK) if level < n_levels else 0
            word_at_byte = np.ndarray(chunk_bytes, "<i8", buffer, offset, strides=(1,))
            bitmap_offset = offset + chunk_bytes + 8
            bitmap = np.frombuffer(
                buffer, "<u8", n_blocks * _WORDS_PER_RANK_BLOCK, bitmap_offset
            )
            ranks = np.frombuffer(
                buffer, "<u4", n_blocks + n_blocks % 2, bitmap_offset + bitmap.nbytes
            )
            self._levels.append(
                _Level(width, count, offset, word_at_byte, bitmap, ranks)
            )
            offset = bitmap_offset + bitmap.nbytes + ranks.nbytes

    def __len__(self) -> int:
        return self._levels[0].count

    def take(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at the given positions, in constant time per value."""
        indices = np.asarray(positions, np.int64)
        if len(indices) and not 0 <= indices.min() <= indices.max() < len(self):
            raise IndexError(f"Positions must lie between 0 and {len(self) - 1}")
        values = np.zeros(len(indices), np.uint32)
        pending = np.arange(len(indices))
        shift = 0
        for level in self._levels:
            for offsets, length in level.byte_ranges(indices):
                self._fetch(offsets, length)
            values[pending] |= level.chunks(indices) << shift
            if len(level.bitmap):
                has_next = level.goes_on(indices)
                pending = pending[has_next]
                indices = level.rank(indices[has_next])
                shift = shift + level.width
        return values

    def decode(self) -> np.ndarray:
        """Decode all values. Sequential decoding needs no rank lookups."""
        high_bits = None
        for level in reversed(self._levels):
            values = level.chunks(np.arange(level.count))
            if high_bits is not None:
                has_next = np.unpackbits(
                    level.bitmap.view(np.uint8), count=level.count, bitorder="little"
                )
                values[np.flatnonzero(has_next.view(bool))] |= high_bits << level.width
            high_bits = values
        return high_bits

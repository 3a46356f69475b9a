"""Random access to a byte range of a file on any file system, including those without memory mapping."""

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import range_coverage_mask


class PagedBuffer:
    """Exposes `n_bytes` of a file from offset `start` as a `buffer` whose pages are loaded on demand."""

    def __init__(
        self, file: pa.NativeFile, start: int, n_bytes: int, page_bytes: int = 4096
    ) -> None:
        self._file = file
        self._start = start
        self._page_bytes = page_bytes
        self._is_filled = np.zeros(-(-n_bytes // page_bytes), bool)
        self.buffer = np.zeros(n_bytes, np.uint8)

    def fetch(self, offsets: np.ndarray | int, length: int) -> None:
        """Load `length` bytes at each offset, skipping cached pages and coalescing adjacent ones into one read."""
        offsets = np.atleast_1d(offsets)
        page_bytes = self._page_bytes
        is_missing = (
            range_coverage_mask(
                len(self._is_filled),
                offsets // page_bytes,
                (offsets + length - 1) // page_bytes + 1,
            )
            & ~self._is_filled
        )
        for start_page, stop_page in (
            np.flatnonzero(np.diff(is_missing, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        ):
            chunk = self.buffer[start_page * page_bytes : stop_page * page_bytes]
            chunk[:] = np.frombuffer(
                self._file.read_at(len(chunk), self._start + start_page * page_bytes),
                np.uint8,
            )
        self._is_filled |= is_missing

"""Arrow text columns as flat NumPy byte arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def utf8_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column as one byte array, and where each begins (one entry more than texts).

    A null text counts as empty.
    """
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    flat = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = flat.buffers()
    starts = np.frombuffer(offsets, np.int64)[flat.offset : flat.offset + len(flat) + 1]
    if data is None or starts[-1] == starts[0]:
        return np.zeros(0, np.uint8), starts - starts[0]
    return np.frombuffer(data, np.uint8)[starts[0] : starts[-1]], starts - starts[0]


def blocks(starts: np.ndarray, size: int, overlap: int = 0) -> Iterator[tuple[int, int]]:
    """Byte ranges of about ``size`` bytes that bound the memory of array work.

    Short texts share a range; a text longer than ``size`` is cut into ranges of its own,
    each reaching ``overlap`` bytes into the next.
    """
    i, n = 0, len(starts) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(starts, starts[i] + size, "right")) - 1)
        begin, end = int(starts[i]), int(starts[j])
        if end - begin <= size + overlap:
            yield begin, end
        else:
            for at in range(begin, max(end - overlap, begin + 1), size):
                yield at, min(at + size + overlap, end)
        i = j

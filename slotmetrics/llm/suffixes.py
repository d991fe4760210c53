"""Suffix arrays in NumPy: ordering by Larsson-Sadakane refinement, common prefixes by Kasai."""

from __future__ import annotations

import numpy as np

_LANE = 64
LONGEST_TEXT = 1 << 21
_POSITION = LONGEST_TEXT - 1


def _words(text: np.ndarray, pad: int) -> np.ndarray:
    """The eight bytes from each position on, as one little-endian number."""
    padded = np.concatenate([text, np.zeros(pad + 8, np.uint8)])
    return np.ndarray((len(text) + pad,), "<u8", padded, strides=(1,))


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in lexicographic order; the text has under 2**21 bytes.

    The first five bytes give the first order. Each further pass ranks a suffix by its own rank
    and that of the suffix where its sorted part ends, which doubles the sorted length, and
    touches only groups that are still tied (Larsson and Sadakane's refinement). Ranks and
    position share one 63-bit number, so a plain sort of numbers does each pass.
    """
    n = len(text)
    if n >= LONGEST_TEXT:
        raise ValueError(f"a text of {n} bytes is too long for one suffix array")
    every = np.arange(n)
    key = (_words(text, 0).byteswap() >> np.uint64(24)).astype(np.int64) << 21 | every
    key.sort()
    order = key & _POSITION
    first = np.ones(n + 1, bool)
    key >>= 21
    first[1:n] = key[1:] != key[:-1]
    rank = np.zeros(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(first[:n], every + 1, 0))
    tied = np.flatnonzero(~(first[:n] & first[1:]))
    reach = 5
    while len(tied):
        member = order[tied]
        then = member + reach
        key = rank[member] << 42 | np.where(then < n, rank[np.minimum(then, n - 1)], 0) << 21 | member
        key.sort()
        member = key & _POSITION
        key >>= 21
        order[tied] = member
        first[tied[1:]] |= key[1:] != key[:-1]
        rank[member] = np.maximum.accumulate(np.where(first[tied], tied + 1, 0))
        tied = tied[~(first[tied] & first[tied + 1])]
        reach *= 2
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray, longest: int) -> np.ndarray:
    """Length of the prefix each suffix shares with the one before it in ``order``.

    Lengths of ``longest`` or more are only known to reach ``longest``. Kasai's walk through the
    text: from one position to the next the shared prefix shrinks by one byte at most, so each
    comparison goes on from there. Many stretches of the text are walked side by side.
    """
    n = len(text)
    words = _words(text, longest + 8)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    shared = np.zeros(n, np.int64)
    lanes = np.arange(0, n, _LANE)
    length = np.zeros(len(lanes), np.int64)
    for step in range(min(_LANE, n)):
        here = lanes + step
        if here[-1] >= n:
            here = here[:-1]
        length = np.maximum(length[: len(here)] - 1, 0)
        there = before[here]
        length[there < 0] = 0
        active = np.flatnonzero((there >= 0) & (length < longest))
        while len(active):
            at = length[active]
            unlike = words[here[active] + at] ^ words[there[active] + at]
            equal = unlike == 0
            low = np.bitwise_count((unlike & (~unlike + np.uint64(1))) - np.uint64(1)) >> 3
            length[active] = at + np.where(equal, 8, low)
            active = active[equal & (at + 8 < longest)]
        shared[here] = length
    return shared[order]

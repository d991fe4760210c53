"""Runs: stretches of a text that say the same few words over and over.

A run with period q ends where its last square, two equal stretches of q words, can no longer be
moved on by a word. The suffixes at both halves of that square share exactly q words. So each run is
found once, between two branches of a common-prefix interval of depth q, and then followed back to
its start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BLOCK_BYTES = 1 << 23
_PAIRS = 1 << 21
_FAR = np.iinfo(np.int64).max


class _Numbers(dict):
    """Numbers for words, given in the order in which the words are first met."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


def suffix_ranks(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes of an array of numbers in order, and the place of each in that order.

    Each pass sorts the suffixes that are still tied by the rank of the suffix behind their sorted
    part, which doubles that part.
    """
    n, reach = len(words), 1
    order = np.argsort(words, kind="stable")
    first = np.append(True, words[order[1:]] != words[order[:-1]])
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(first, np.arange(n), 0))
    tied = np.flatnonzero(~(first & np.append(first[1:], True)))
    while len(tied):
        member = order[tied]
        then = member + reach
        key = rank[member] * (n + 1) + np.where(then < n, rank[np.minimum(then, n - 1)] + 1, 0)
        by_key = np.argsort(key, kind="stable")
        member, key = member[by_key], key[by_key]
        order[tied] = member
        first[tied[1:]] |= key[1:] != key[:-1]
        rank[member] = np.maximum.accumulate(np.where(first[tied], tied, 0))
        tied = tied[~(first[tied] & np.append(first, True)[tied + 1])]
        reach *= 2
    return order, rank


def shared_prefixes(words: np.ndarray, order: np.ndarray, rank: np.ndarray) -> list[int]:
    """How many words each suffix shares with the one before it in order, by Kasai's walk.

    The last word must occur once. A last entry of -1 is added, and the first one is -1 as well.
    """
    text, before = words.tolist(), np.append(-1, order[:-1])[rank].tolist()
    shared, length = [0] * len(text), 0
    for i, j in enumerate(before):
        if j < 0:
            shared[i], length = -1, 0
            continue
        while text[i + length] == text[j + length]:
            length += 1
        shared[i] = length
        length -= length > 0
    return np.array(shared, np.int64)[order].tolist() + [-1]


def branches(shared: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """For each border between two suffixes in order, how far the branches on both sides reach.

    They share as many words as the suffixes at the border. The branch before it is one child of
    the common-prefix interval, the one behind it all later children, so that two suffixes from
    different children meet at one border only.
    """
    n = len(shared) - 1
    left, right, held = [0] * n, [n] * n, [0]
    for k in range(1, n + 1):
        depth = shared[k]
        while shared[held[-1]] > depth:
            right[held.pop()] = k
        if k < n:
            left[k] = held[-1]
            held.append(k)
    return np.array(left), np.array(right)


def last_squares(words: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and half-length, at most ``longest``, of all squares that cannot move on by a word.

    At each border only the smaller branch is walked: does the suffix that lies the shared length
    before or behind belong to the other branch?
    """
    order, rank = suffix_ranks(words)
    shared = shared_prefixes(words, order, rank)
    left, right = branches(shared)
    depth = np.array(shared[:-1])
    border = np.flatnonzero((depth > 0) & (depth <= longest))
    left, right, depth = left[border], right[border], depth[border]
    small_left = border - left <= right - border
    begin, size = np.where(small_left, left, border), np.where(small_left, border - left, right - border)
    other, other_end = np.where(small_left, border, left), np.where(small_left, right, border)
    starts, halves = [], []
    upto = np.cumsum(size)
    at = 0
    while at < len(size):
        end = max(at + 1, int(np.searchsorted(upto, (upto[at - 1] if at else 0) + _PAIRS, "right")))
        which = np.repeat(np.arange(at, end), size[at:end])
        within = np.arange(len(which)) - np.repeat(upto[at:end] - size[at:end] - (upto[at - 1] if at else 0), size[at:end])
        one = order[begin[which] + within]
        for way in (1, -1):
            two = one + way * depth[which]
            inside = (two >= 0) & (two < len(words))
            place = rank[np.where(inside, two, 0)]
            square = inside & (place >= other[which]) & (place < other_end[which])
            starts.append(np.minimum(one, two)[square])
            halves.append(depth[which][square])
        at = end
    return (np.concatenate(starts), np.concatenate(halves)) if starts else (np.zeros(0, np.int64),) * 2


def _run_start(words: np.ndarray, start: int, period: int) -> int:
    """Move a square back word by word, in growing strides, as long as it stays one."""
    stride = 4 * period
    while start:
        low = max(0, start - stride)
        unlike = np.flatnonzero(words[low:start] != words[low + period : start + period])
        if len(unlike):
            return low + int(unlike[-1]) + 1
        start, stride = low, 2 * stride
    return start


def find_runs(words: np.ndarray, least_length: int = 6, least_periods: int = 4) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of all runs of that length and that many periods.

    The last word must occur once.
    """
    start, period = last_squares(words, len(words) // least_periods)
    end = start + 2 * period
    # Any other such run repeats its last period once more, just before the square.
    early = end - least_periods * period
    whole = early >= 0
    for back in range(3, least_periods + 1):
        whole &= words[np.maximum(end - back * period, 0)] == words[start]
    end, period = end[whole], period[whole]
    by_end = np.lexsort((period, end))
    found, last_end, last_start = [], -1, 0
    for e, p in zip(end[by_end].tolist(), period[by_end].tolist()):
        # A longer square inside a run with the same end only repeats that run's period.
        if e == last_end and e - 2 * p >= last_start:
            continue
        begin = _run_start(words, e - 2 * p, p)
        last_end, last_start = e, begin
        if e - begin >= max(least_length, least_periods * p):
            found.append((begin, e - begin, p))
    return found


def repeating_stretches(words: np.ndarray, text: np.ndarray, least_length: int = 6, least_periods: int = 4) -> list[tuple[int, int]]:
    """Stretches of ``words`` that hold all runs; most texts have none.

    ``text`` numbers the text each word belongs to. In a run every three words in a row occur again
    within one period, which is a fraction of its length. What does not is left out, twice, as
    stretches get shorter.
    """
    if len(words) < least_length:
        return []
    mixed = words.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    three = (mixed[:-2] ^ mixed[1:-1] >> np.uint64(7)) * np.uint64(0xBF58476D1CE4E5B9) + (mixed[2:] ^ text[2:].astype(np.uint64) << np.uint64(40))
    order = np.argsort(three, kind="stable")
    same = (three[order[1:]] == three[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
    gap = np.where(same, np.diff(order), _FAR)
    near = np.full(len(three), _FAR)
    near[order[1:]] = gap
    near[order[:-1]] = np.minimum(near[order[:-1]], gap)
    near[text[2:] != text[:-2]] = _FAR
    for _ in range(3):
        edges = np.flatnonzero(np.diff(np.concatenate([[False], near < _FAR, [False]]).astype(np.int8)))
        begin, end = edges[::2], edges[1::2]
        length = end - begin + 2
        reach = np.zeros(len(near), np.int64)
        held = np.repeat(np.where(length >= least_length, length // least_periods, 0), end - begin)
        reach[near < _FAR] = held
        near[near > reach] = _FAR
    edges = np.flatnonzero(np.diff(np.concatenate([[False], near < _FAR, [False]]).astype(np.int8)))
    return [(b, e + 2) for b, e in zip(edges[::2].tolist(), edges[1::2].tolist()) if e + 2 - b >= least_length]


def _runs_of_texts(texts: list[list[bytes]], least_length: int, least_periods: int) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, by start and period."""
    sizes = np.array([len(words) for words in texts])
    numbers = _Numbers()
    words = np.concatenate([np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)) for words in texts])
    text = np.repeat(np.arange(len(texts)), sizes)
    first_word = np.cumsum(sizes) - sizes
    parts = repeating_stretches(words, text, least_length, least_periods)
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    if not parts:
        return found
    # Each stretch ends with a number of its own, so nothing repeats across it.
    joined = np.concatenate([np.append(words[b:e], len(numbers) + i) for i, (b, e) in enumerate(parts)])
    ends = np.cumsum([e - b + 1 for b, e in parts])
    for start, length, period in find_runs(joined, least_length, least_periods):
        part = int(np.searchsorted(ends, start, "right"))
        begin, end = parts[part]
        at = begin + start - (int(ends[part]) - (end - begin + 1))
        found[text[at]].append((at - int(first_word[text[at]]), length, period))
    return [sorted(runs, key=lambda run: (run[0], run[2])) for runs in found]


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words, each run cut down to its first period."""
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(kept).tolist()]
    return b" ".join(words)


def _with_runs(batches: Iterator[pa.RecordBatch], least_length: int, least_periods: int) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
    for batch in batches:
        held, size, begin = [], 0, 0
        for i, text in enumerate(batch["text"]):
            raw = text.as_buffer().to_pybytes() if text.is_valid else b""
            held.append(raw.split())
            size += len(raw)
            if size >= _BLOCK_BYTES or i + 1 == batch.num_rows:
                runs = _runs_of_texts(held, least_length, least_periods)
                columns = [batch["id"].slice(begin, len(held)), pa.array([[dict(zip(("start", "length", "period"), run)) for run in one] for one in runs], kind)]
                columns.append(pa.array(map(_collapsed, held, runs), pa.binary()).cast(pa.string()))
                yield pa.RecordBatch.from_arrays(columns, ["id", "runs", "collapsed"])
                held, size, begin = [], 0, i + 1


def collapse_runs(docs: DataFrame, key: str, text: str = "text", least_length: int = 6, least_periods: int = 4) -> DataFrame:
    """``id``, ``runs`` and ``collapsed`` for every row: what repeats in a text, and the text without it.

    Words are parted by ASCII white space. A run is a stretch of at least ``least_length`` words and
    ``least_periods`` periods in which words ``period`` apart are equal; it is as long and its period
    as short as possible. ``runs`` is an array of ``start`` (a word's number, from 0), ``length`` and
    ``period``, by start and period. ``collapsed`` has one space between words and keeps each run's
    first period only. A null text is empty. ``id`` is taken as it is, also if null or repeated.
    """
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return rows.mapInArrow(lambda b: _with_runs(b, least_length, least_periods), schema)


def strongest_run(runs: str) -> Column:
    """The run with the most periods, compared exactly; the first of those that tie."""
    more = lambda best, run: best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
    none = F.lit(None).cast("struct<start: long, length: long, period: long>")
    return F.aggregate(runs, none, lambda best, run: F.when(more(best, run), run).otherwise(best))

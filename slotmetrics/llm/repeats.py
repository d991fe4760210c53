"""Removing long passages that occur more than once in a corpus (exact substring deduplication).

Every string of ``length`` bytes that also starts somewhere else is a repeat, in the same text or
in another. Strings are compared where they can meet:

1. Each string is represented by its *anchor*, the shorter piece in it with the least hash. Equal
   strings have equal anchors, so a string whose anchor occurs once is no repeat. Strings in a row
   with one anchor form a *stretch*.
2. Stretches of one anchor meet in one shard, equal ones once with their count. A suffix array
   over the shard, with its common prefixes, shows which strings occur twice.
3. An anchor with very many different stretches takes several shards. Each sends its strings'
   fingerprints, sorted and cut by binary search into value ranges, and the ranges are merged by
   binary search, so no shard or range grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotmetrics.llm.buffers import blocks, utf8_bytes
from slotmetrics.llm.suffixes import common_prefixes, suffix_array
from slotmetrics.session import cut_lineage

_BLOCK_BYTES = 1 << 20
_SHARD_BYTES = 700_000
_ODD = 0x9E3779B97F4A7C15
_LOW = np.uint64(0xFFFFFFFF)
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)


def _powers(base: int, count: int) -> np.ndarray:
    """Powers of a number modulo 2**64, from the zeroth on."""
    powers = np.full(count, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


@cache
def _scales() -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse. Built where texts are hashed, as they take 32 MB."""
    return _powers(_ODD, 2 << 20), _powers(pow(_ODD, -1, 1 << 64), 2 << 20)


def _rolling_hashes(text: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes from each position on."""
    n = len(text)
    up, down = _scales()
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_CODES[text] * up[:n], out=sums[1:])
    hashes = (sums[length:] - sums[:-length]) * down[: n - length + 1]
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    return hashes


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and one past last position of each run of true flags."""
    edges = np.flatnonzero(np.diff(flags.astype(np.int8), prepend=0, append=0))
    return edges[::2], edges[1::2]


def text_stretches(data: np.ndarray, starts: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of strings with one anchor: first position, number of strings, anchor and content hash.

    ``data`` holds texts that begin at ``starts``; no string crosses from one text to the next.
    """
    gram = max(1, length // 4)
    width = length - gram + 1
    for begin, end in blocks(starts, _BLOCK_BYTES, length - 1):
        text = data[begin:end]
        if len(text) < length:
            continue
        strings = len(text) - length + 1
        grams = _rolling_hashes(text, gram)
        least = (grams & ~_LOW) | np.arange(len(grams), dtype=np.uint64)
        reach = 1
        while 2 * reach <= width:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        anchor = (np.minimum(least[:strings], least[width - reach :][:strings]) & _LOW).astype(np.int64)
        inner = starts[np.searchsorted(starts, begin, "right") - 1 : np.searchsorted(starts, end) + 1]
        bounds = np.clip(inner, begin, end) - begin
        long = np.diff(bounds) >= length
        change = np.zeros(strings + 1, np.int8)
        change[bounds[:-1][long]] += 1
        change[bounds[1:][long] - length + 1] -= 1
        inside = np.cumsum(change[:-1], dtype=np.int8) > 0
        fresh = inside.copy()
        fresh[1:] &= (anchor[1:] != anchor[:-1]) | ~inside[:-1]
        first = np.flatnonzero(fresh)
        ends = np.flatnonzero(np.append(fresh | ~inside, True))
        after = ends[np.searchsorted(ends, first, "right")]
        raw = text.tobytes()
        digest = xxhash.xxh3_64_intdigest
        content = [digest(raw[a : b + length - 1]) for a, b in zip(first.tolist(), after.tolist())]
        yield first + begin, after - first, grams[anchor[first]].view(np.int64), np.array(content, np.uint64).view(np.int64)


def _find_stretches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, starts = utf8_bytes(batch["text"])
        rows = batch["row"].to_numpy()
        for first, strings, anchor, content in text_stretches(data, starts, length):
            text = np.searchsorted(starts, first, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows[text]), pa.array(first - starts[text]), pa.array(strings.astype(np.int32)), pa.array(anchor), pa.array(content)],
                ["row", "start", "strings", "anchor", "content"],
            )


def _cut_stretches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The bytes of the wanted stretches of each text."""
    for batch in batches:
        data, starts = utf8_bytes(batch["text"])
        wanted = batch["wanted"]
        text = np.repeat(np.arange(len(batch)), wanted.value_lengths().to_numpy())
        columns = dict(zip((f.name for f in wanted.type.value_type), wanted.flatten().flatten()))
        first = starts[text] + columns.pop("start").to_numpy()
        after = first + columns["strings"].to_numpy() + length - 1
        for at in range(0, len(text), 4096):
            part = slice(at, at + 4096)
            pieces = pa.array([data[a:b].tobytes() for a, b in zip(first[part], after[part])], pa.binary())
            yield pa.RecordBatch.from_arrays([*(c[part] for c in columns.values()), pieces], [*columns, "piece"])


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by anchor and shard, regrouped into tables that keep each shard whole."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch["piece"].nbytes
        if size >= 16 * _SHARD_BYTES:
            table = pa.Table.from_batches(held).combine_chunks()
            *full, rest = _pools(table)
            yield from full
            held, size = rest.to_batches(), rest["piece"].nbytes
    if held:
        yield from _pools(pa.Table.from_batches(held).combine_chunks())


def _pools(table: pa.Table) -> Iterator[pa.Table]:
    anchor, shard = table["anchor"].to_numpy(), table["shard"].to_numpy()
    begins = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (shard[1:] != shard[:-1])))
    sizes = np.diff(np.append(0, np.cumsum(table["piece"].combine_chunks().cast(pa.large_binary()).to_pandas().str.len().to_numpy()))[np.append(begins, len(table))])
    at, size = 0, 0
    for begin, more in zip(begins.tolist(), sizes.tolist()):
        if size and size + more > _SHARD_BYTES:
            yield table.slice(at, begin - at)
            at, size = begin, 0
        size += more
    yield table.slice(at)


_FOUND = "anchor long, content long, first int, after int, range int, prints binary, contents binary, offsets binary"
_FOUND_NAMES = [column.split()[0] for column in _FOUND.split(", ")]


def _search_shards(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Repeats within each shard, and the fingerprints that shards of one anchor must compare."""
    empty = pa.array([], pa.binary())
    for table in _shards(batches):
        data, starts = utf8_bytes(table["piece"].combine_chunks())
        anchor, content, strings, copies, shard, shards = (table[c].to_numpy() for c in ("anchor", "content", "strings", "copies", "shard", "shards"))
        order = suffix_array(data)
        alike = np.cumsum(common_prefixes(data, order, length) < length)
        piece = np.repeat(np.arange(len(table)), np.diff(starts))
        own = np.arange(len(data)) - starts[piece] < strings[piece]
        alike, order = alike[own[order]], order[own[order]]
        total = np.bincount(alike, copies[piece[order]])
        repeated = np.zeros(len(data), bool)
        repeated[order] = total[alike] >= 2
        first, after = _runs(repeated)
        of = piece[first]
        none = pa.nulls(len(first), pa.binary())
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchor[of]), pa.array(content[of]), pa.array((first - starts[of]).astype(np.int32)), pa.array((after - starts[of]).astype(np.int32)), pa.nulls(len(first), pa.int32()), none, none, none],
            _FOUND_NAMES,
        )
        if shards.max() == 1:
            continue
        one_each = order[np.append(True, alike[1:] != alike[:-1])]
        one_each = one_each[shards[piece[one_each]] > 1]
        prints = _rolling_hashes(data, length)[one_each]
        for group in np.unique(np.stack([anchor, shard, shards], 1)[shards > 1], axis=0):
            here = np.flatnonzero((anchor[piece[one_each]] == group[0]) & (shard[piece[one_each]] == group[1]))
            here = here[np.argsort(prints[here])]
            cuts = np.arange(1, group[2], dtype=np.uint64) * np.uint64((1 << 64) // int(group[2]))
            for number, part in enumerate(np.split(here, np.searchsorted(prints[here], cuts))):
                if len(part):
                    at = one_each[part]
                    packed = [prints[part], content[piece[at]], np.where(repeated[at], -1, at - starts[piece[at]]).astype(np.int32)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([group[0]]), *(pa.nulls(1, t) for t in (pa.int64(), pa.int32(), pa.int32())), pa.array([number], pa.int32()), *(pa.array([x.tobytes()], empty.type) for x in packed)],
                        _FOUND_NAMES,
                    )


def _merge_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeats within shards as they come, and those found by merging each range of fingerprints."""
    kept = ["anchor", "content", "first", "after"]
    held: list[dict] = []
    for batch in batches:
        within = batch.filter(batch["range"].is_null())
        yield within.select(kept)
        for row in batch.filter(batch["range"].is_valid()).to_pylist():
            if held and (row["anchor"], row["range"]) != (held[0]["anchor"], held[0]["range"]):
                yield _shared_strings(held)
                held = []
            held.append(row)
    if held:
        yield _shared_strings(held)


def _shared_strings(runs: list[dict]) -> pa.RecordBatch:
    """Strings that were alone in their shard and occur in another one."""
    prints, contents, offsets = ([np.frombuffer(run[c], kind) for run in runs] for c, kind in (("prints", np.uint64), ("contents", np.int64), ("offsets", np.int32)))
    every = np.sort(np.concatenate(prints))
    found = [np.searchsorted(every, p, "right") - np.searchsorted(every, p) > 1 for p in prints]
    content, offset = (np.concatenate([x[f] for x, f in zip(column, found)]) for column in (contents, offsets))
    content, offset = content[offset >= 0], offset[offset >= 0]
    anchor = np.full(len(offset), runs[0]["anchor"], np.int64)
    return pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(content), pa.array(offset), pa.array(offset + 1, pa.int32())], ["anchor", "content", "first", "after"])


def _cut_repeats(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        data, starts = utf8_bytes(batch["text"])
        kept, spans = [], []
        for begin, end, found in zip(starts[:-1], starts[1:], batch["found"]):
            covered, text = [], data[begin:end]
            if found.is_valid:
                first, after = (c.to_numpy() for c in found.values.flatten())
                order = np.argsort(first)
                first, after = first[order], np.maximum.accumulate(after[order]) + length - 1
                new = np.append(True, first[1:] > after[:-1])
                covered = list(zip(first[new].tolist(), after[np.append(new[1:], True)].tolist()))
                keep = np.ones(len(text), bool)
                for a, b in covered:
                    keep[a:b] = False
                text = text[keep]
            kept.append(text.tobytes())
            spans.append([{"start": a, "end": b} for a, b in covered])
        yield pa.RecordBatch.from_arrays([batch["text"], batch["doc"], pa.array(spans, span), pa.array(kept, pa.binary())], ["text", "doc", "repeats", "kept"])


def remove_repeats(docs: DataFrame, text: str = "text", length: int = 400, row: str | None = None) -> DataFrame:
    """``docs`` with ``repeats``, the byte ranges to remove, and ``kept``, the remaining bytes.

    A byte goes if a string of ``length`` bytes that covers it also starts elsewhere in the
    corpus. All copies are removed. Texts are compared as UTF-8 bytes, whole and as given; a null
    text counts as empty and has no repeats. Repeated rows are copies of each other. Columns named
    ``repeats`` or ``kept`` are replaced, all others stay.

    ``docs`` is read more than once. ``row`` names a column of whole numbers that tells its rows
    apart; without it rows are numbered as they come, so they must come in the same order and
    partitions each time.
    """
    others = [c for c in docs.columns if c not in ("repeats", "kept", text)]
    number = F.monotonically_increasing_id() if row is None else F.col(row).cast("long")
    rows = docs.select(number.alias("row"), F.col(text).alias("text"), F.struct(F.lit(0).alias("_"), *others).alias("doc"))
    key = ["anchor", "content"]
    stretches = cut_lineage(
        rows.select("row", "text").mapInArrow(lambda b: _find_stretches(b, length), "row long, start long, strings int, anchor long, content long")
    )
    distinct = stretches.groupBy(*key).agg(F.count("*").alias("copies"), F.min(F.struct("row", "start", "strings")).alias("at"))
    anchors = distinct.groupBy("anchor").agg(F.sum("copies").alias("occurs"), F.count("*").alias("variants")).where("occurs > 1")
    room = max(1, _SHARD_BYTES // (2 * length))
    shards = F.ceil(F.col("variants") / room).cast("int")
    wanted = (
        distinct.join(anchors, "anchor")
        .withColumns({"shards": shards, "shard": F.pmod(F.xxhash64("content"), shards).cast("int")})
        .groupBy(F.col("at.row").alias("row"))
        .agg(F.collect_list(F.struct("at.start", "at.strings", *key, "copies", "shard", "shards")).alias("wanted"))
    )
    # Both joins with the texts take all columns of ``rows``, so that Spark shuffles the texts once.
    pieces = rows.join(wanted, "row").mapInArrow(
        lambda b: _cut_stretches(b, length), "strings int, anchor long, content long, copies long, shard int, shards int, piece binary"
    )
    found = pieces.repartition("anchor", "shard").sortWithinPartitions("anchor", "shard").mapInArrow(lambda b: _search_shards(b, length), _FOUND)
    ranges = found.repartition("anchor", "range", "content").sortWithinPartitions("anchor", "range")
    repeats = ranges.mapInArrow(_merge_ranges, "anchor long, content long, first int, after int")
    by_row = (
        stretches.join(repeats, key)
        .groupBy("row")
        .agg(F.collect_list(F.struct((F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("after")).alias("after"))).alias("found"))
    )
    result = T.StructType([*rows.schema.fields[1:], *T.StructType.fromDDL("repeats array<struct<start: long, end: long>>, kept binary")])
    cut = rows.join(by_row, "row", "left").mapInArrow(lambda b: _cut_repeats(b, length), result)
    return cut.select(*(F.col("text" if c == text else f"doc.`{c}`").alias(c) for c in docs.columns if c in (text, *others)), "repeats", "kept")

"""Near-duplicate texts by SimHash fingerprints, linked through pigeonring filtering."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from slotmetrics.llm.buffers import utf8_bytes
from slotmetrics.operators.graph import connected_components
from slotmetrics.session import cut_lineage

BITS = 64
_CROWDED = 32


def text_fingerprint(text: bytes, words: int) -> int:
    """A bit is set if it is set in over half of the hashes of the text's word shingles."""
    tokens = text.lower().split()
    if not tokens:
        return 0
    shingles = zip(*(tokens[i:] for i in range(words))) if len(tokens) >= words else [tokens]
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, shingles), repeat(42)), "<u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 255):
        part = hashes[at : at + 255].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.uint8)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, starts = utf8_bytes(batch["text"])
        found = [text_fingerprint(data[a:b].tobytes(), words) for a, b in zip(starts[:-1], starts[1:])]
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array(found, pa.int64())], ["id", "fingerprint"])


def fingerprints(docs: DataFrame, key: str, text: str = "text", words: int = 3) -> DataFrame:
    """``id`` and its 64-bit ``fingerprint`` for every row.

    Texts are taken whole, with A-Z in lower case, and split at ASCII white space. A text with
    fewer than ``words`` words is one shingle; a null text, or one without words, has fingerprint 0.
    """
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(lambda b: _fingerprints(b, words), f"id {kind}, fingerprint long")


def _segments(print_: Column, count: int) -> list[Column]:
    """The bits of a fingerprint cut into ``count`` parts of about equal length."""
    cuts = [BITS * i // count for i in range(count + 1)]
    return [F.shiftrightunsigned(print_, a).bitwiseAND((1 << (b - a)) - 1) for a, b in zip(cuts, cuts[1:])]


def _chain_keys(print_: Column, most: int) -> Column:
    """Keys of which two fingerprints share one if a chain of segments can stay within budget.

    With ``most`` + 1 segments on a ring, some start has every chain of l segments from it within
    l * most / (most + 1) differing bits: its first segment is equal and the next differs in one
    bit at most, so one half of that is equal as well.
    """
    ring = _segments(print_, most + 1)
    width = BITS // (most + 1) + 1
    keys = []
    for i, segment in enumerate(ring):
        after = ring[(i + 1) % len(ring)]
        halves = after.bitwiseAND((1 << width // 2) - 1), F.shiftrightunsigned(after, width // 2)
        keys += [F.struct(F.lit(2 * i + j).alias("part"), segment.alias("segment"), half.alias("half")) for j, half in enumerate(halves)]
    return F.array(*keys)


def _chain_fits(a: Column, b: Column, most: int) -> Column:
    """Whether from some start on the ring every chain of segments stays within its budget."""
    apart = [F.bit_count(s) for s in _segments(a.bitwiseXOR(b), most + 1)]
    count = len(apart)
    fits = F.lit(False)
    for start in range(count):
        total, whole = F.lit(0), F.lit(True)
        for length in range(1, count + 1):
            total = total + apart[(start + length - 1) % count]
            whole = whole & (total * count <= length * most)
        fits = fits | whole
    return fits


def _star_links(prints: DataFrame, most: int) -> DataFrame:
    """Links among fingerprints so alike that their pairs would be too many to list.

    Every fingerprint is filed under each value within half the distance. Of those filed under one
    value, all that are near enough to each other are near enough to the one closest to it, so
    linking to that one loses no connection.
    """
    reach = (most + 1) // 2
    masks = [sum(1 << bit for bit in bits) for size in range(reach + 1) for bits in combinations(range(BITS), size)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    near = F.explode(F.transform(F.lit(signed), lambda m: F.struct(F.bit_count(m).alias("apart"), F.col("print").bitwiseXOR(m).alias("value"))))
    filed = prints.select("print", near.alias("near")).select("print", "near.*")
    hubs = filed.groupBy("value").agg(F.min(F.struct("apart", "print")).alias("hub"), F.count("*").alias("members")).where("members > 1")
    linked = filed.join(hubs, "value").where((F.col("apart") + F.col("hub.apart") <= most) & (F.col("print") != F.col("hub.print")))
    return linked.select(F.col("hub.print").alias("a"), F.col("print").alias("b"))


def fingerprint_links(prints: DataFrame, most: int) -> DataFrame:
    """Pairs ``a``, ``b`` that connect all distinct values of ``print`` up to ``most`` bits apart.

    Pigeonring filtering: candidates share a chain key; those whose chains fit their budgets get
    the full comparison. Values under a key that very many share are linked as stars instead of
    pairs, which gives the same connections.
    """
    if not most:
        return prints.select(F.col("print").alias("a"), F.col("print").alias("b")).limit(0)
    keyed = prints.select("print", F.explode(_chain_keys(F.col("print"), most)).alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    keyed = cut_lineage(keyed.join(shared, "key").select("print", "key", (F.col("members") > _CROWDED).alias("crowded")))
    few = keyed.where("not crowded")
    a, b = few.select("key", F.col("print").alias("a")), few.select("key", F.col("print").alias("b"))
    pairs = a.join(b, "key").where("a < b").where(_chain_fits(F.col("a"), F.col("b"), most))
    pairs = pairs.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= most).select("a", "b")
    return pairs.unionByName(_star_links(keyed.where("crowded").select("print").distinct(), most)).distinct()


def near_duplicates(docs: DataFrame, key: str, text: str = "text", words: int = 3, most: int = 2) -> DataFrame:
    """``id``, ``fingerprint`` and ``component``, the least id reachable over linked fingerprints.

    Fingerprints link at ``most`` or fewer differing bits. One row returns per row of ``docs``;
    repeated rows and texts without words, whose fingerprint is 0, group like any others. A null
    id is never a component's least unless the whole group has none.
    """
    found = cut_lineage(fingerprints(docs, key, text, words))
    prints = found.select(F.col("fingerprint").alias("print")).distinct()
    groups = connected_components(prints.withColumnRenamed("print", "node"), fingerprint_links(prints, most))
    named = groups.withColumnRenamed("node", "fingerprint").join(found.groupBy("fingerprint").agg(F.min("id").alias("id")), "fingerprint")
    least = named.groupBy("component").agg(F.min("id").alias("least"))
    names = named.join(least, "component").select("fingerprint", F.col("least").alias("component"))
    return found.join(names, "fingerprint").select("id", "fingerprint", "component")

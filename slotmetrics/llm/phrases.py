"""Phrases of two to four words that occur together more than apart, mined per language.

Two passes over the texts, as most phrases are rare and too many to shuffle as text:

1. Each phrase is a hash. Its leading bits choose a partition, where Misra-Gries summaries of all
   blocks of text are merged. A summary forgets rare phrases when it is full, but never one that
   reaches the wanted count. The survivors set bits in a filter of fixed size.
2. Phrases that pass the filter are counted exactly, by their words. The filter lets some rare ones
   through, never loses a frequent one, and those below the wanted count go after counting.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

LONGEST = 4
_BREAK = b"."
_AS_BREAK = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", _BREAK * 10)
_GAP = re.compile(rb"[ \t.]")
_PART_BYTES = 1 << 22
_BLOCK_WORDS = 1_500_000
_FILTER_BITS = 27
_SCALE = np.uint64(0x9E3779B97F4A7C15)


class _Numbers(dict):
    """Numbers for words, given in the order in which the words are first met."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


class Block:
    """Words of many texts by language, as numbers; zero stands between phrases that may not join."""

    def __init__(self) -> None:
        self.numbers = _Numbers({_BREAK: 0})
        self.held: dict[str, list[np.ndarray]] = defaultdict(list)
        self.again: dict[str, list[np.ndarray]] = defaultdict(list)
        self.size = 0

    def add(self, lang: str, words: list[bytes], again: int) -> None:
        """Add a stretch of text, whose first ``again`` words were counted with the one before."""
        found = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        self.held[lang] += [found, np.zeros(1, np.int64)]
        self.again[lang].append(np.arange(len(words) + 1) < again)
        self.size += len(words)

    def phrases(self) -> Iterator[tuple[str, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]]:
        """Per language its words, and for each phrase length the starts and hashes of all phrases."""
        of_word = np.fromiter(map(xxh64_intdigest, self.numbers), np.uint64, len(self.numbers))
        for lang, held in self.held.items():
            words, fresh = np.concatenate(held), ~np.concatenate(self.again[lang])
            own = of_word[words]
            whole, joined = words > 0, own ^ np.uint64(xxh64_intdigest(lang, 1))
            found = []
            for length in range(1, LONGEST + 1):
                if length > 1:
                    whole = whole[:-1] & (words[length - 1 :] > 0)
                    joined = joined[:-1] * _SCALE + own[length - 1 :]
                starts = np.flatnonzero(whole & fresh[length - 1 :])
                hashes = joined[starts]
                hashes ^= hashes >> np.uint64(31)
                hashes *= np.uint64(0xBF58476D1CE4E5B9)
                found.append((starts, hashes ^ (hashes >> np.uint64(29))))
            yield lang, words, found


def blocks_of_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    """The words of all texts, in blocks of bounded size.

    A very long text is taken in parts; each starts with the last words of the part before, so that
    no phrase is lost where it was cut.
    """
    block = Block()
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            raw = (text.as_buffer().to_pybytes() if text.is_valid else b"").lower().translate(_AS_BREAK)
            at, before = 0, []
            while at < len(raw):
                gap = _GAP.search(raw, at + _PART_BYTES)
                end = gap.start() if gap else len(raw)
                words = before + raw[at:end].replace(_BREAK, b" . ").split()
                block.add(lang, words, len(before))
                at, before = end, words[1 - LONGEST :]
                if block.size >= _BLOCK_WORDS:
                    yield block
                    block = Block()
    yield block


class Summary:
    """A Misra-Gries summary that others can be merged into.

    Counts are short by at most ``error``, which stays below ``least``, so every key that occurs
    ``least`` times is there in the end. With room for more keys than the number of occurrences
    divided by ``least`` that bound holds by itself; should one hot partition pass it, the summary
    grows rather than lose a key.
    """

    def __init__(self, room: int, least: int) -> None:
        self.room, self.least, self.error = room, least, 0
        self.keys, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self.wait = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((keys, counts))
        self.wait += len(keys)
        if self.wait > 2 * self.room:
            self.merge()

    def merge(self) -> None:
        keys = np.concatenate([self.keys, *(k for k, _ in self.waiting)])
        counts = np.concatenate([self.counts, *(c for _, c in self.waiting)])
        self.waiting, self.wait = [], 0
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
        self.keys, self.counts = keys[first], np.add.reduceat(counts[order], first) if len(first) else counts
        while len(self.keys) > self.room and self.error < self.least - 1:
            next_largest = np.partition(self.counts, len(self.counts) - self.room - 1)[len(self.counts) - self.room - 1]
            cut = min(int(next_largest), self.least - 1 - self.error)
            self.error += cut
            stay = self.counts > cut
            self.keys, self.counts = self.keys[stay], self.counts[stay] - cut

    def frequent(self) -> np.ndarray:
        """Keys that may occur ``least`` times: all that do, and some that do not."""
        self.merge()
        return self.keys[self.counts + self.error >= self.least]


def _summed(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """Per block and partition the phrases' hashes, less their leading ``bits``, and their counts."""
    for block in blocks_of_words(batches):
        found = [hashes for _, _, lengths in block.phrases() for _, hashes in lengths]
        every = np.sort(np.concatenate(found) >> np.uint64(32 - bits)) if found else np.zeros(0, np.uint64)
        first = np.flatnonzero(np.append(True, every[1:] != every[:-1])[: len(every)])
        counts, every = np.diff(np.append(first, len(every))).astype("<u4"), every[first]
        part, keys = (every >> np.uint64(32)).astype(np.int32), every.astype("<u4")
        cuts = np.flatnonzero(np.append(True, part[1:] != part[:-1])[: len(part)])
        ends = np.append(cuts, len(part))[1:]
        packed = [pa.array([x[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary()) for x in (keys, counts)]
        yield pa.RecordBatch.from_arrays([pa.array(part[cuts]), *packed], ["part", "keys", "counts"])


def _merged(batches: Iterator[pa.RecordBatch], bits: int, room: int, least: int) -> Iterator[pa.RecordBatch]:
    """Each partition's stretch of the filter; rows come sorted by partition."""
    width = 1 << _FILTER_BITS - bits

    def stretch(part: int, summary: Summary) -> pa.RecordBatch:
        bit = np.zeros(width, bool)
        bit[summary.frequent() >> np.uint32(32 - _FILTER_BITS + bits)] = True
        return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([np.packbits(bit).tobytes()], pa.binary())], ["part", "filter"])

    part, summary = None, None
    for batch in batches:
        for number, keys, counts in zip(batch["part"].to_pylist(), batch["keys"], batch["counts"]):
            if number != part:
                if summary is not None:
                    yield stretch(part, summary)
                part, summary = number, Summary(room, least)
            summary.add(np.frombuffer(keys.as_buffer(), "<u4"), np.frombuffer(counts.as_buffer(), "<u4").astype(np.int64))
    if summary is not None:
        yield stretch(part, summary)


def _counted(batches: Iterator[pa.RecordBatch], passes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Exact counts within each block of the phrases that pass; the empty phrase counts all words."""
    for block in blocks_of_words(batches):
        names = list(block.numbers)
        for lang, words, lengths in block.phrases():
            yield pa.RecordBatch.from_arrays([pa.array([lang]), pa.array([b""]), pa.array([len(lengths[0][0])])], ["lang", "phrase", "a"])
            same = np.zeros(len(words), np.int64)
            for length, (starts, hashes) in enumerate(lengths, 1):
                at = (hashes >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)
                starts = starts[(passes[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).astype(bool)]
                # ``same`` numbers the phrases one word shorter, or is -1 where that one did not pass.
                starts = starts[same[starts] >= 0]
                _, first, number, counts = np.unique(same[starts] * len(names) + words[starts + length - 1], return_index=True, return_inverse=True, return_counts=True)
                same = np.full(len(words), -1, np.int64)
                same[starts] = number
                columns = [[names[w] for w in words[starts[first] + i].tolist()] for i in range(length)]
                phrases = pa.array(map(b" ".join, zip(*columns)), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(first), pa.string()), phrases, pa.array(counts)], ["lang", "phrase", "a"])


def frequent_phrases(docs: DataFrame, lang: str = "lang", text: str = "text", least: int = 30, room: int = 1 << 20) -> DataFrame:
    """``lang``, ``phrase`` and ``a``, how often it occurs, for all phrases of one to four words with ``least`` or more.

    A-Z count as a-z, words are parted by spaces and tabs, and no phrase reaches over ``.,;:!?`` or
    a line end. Occurrences may overlap. Null languages are ``und``; null texts have no words. The
    empty phrase gives the number of all words of a language. ``room`` is the number of phrases that
    a summary may hold; the number of partitions follows from it and the size of the texts.
    """
    rows = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    most_phrases = LONGEST * (size // 2 + 1)
    bits = min(_FILTER_BITS, max(3, (most_phrases // (room * least)).bit_length()))
    summed = rows.mapInArrow(lambda b: _summed(b, bits), "part int, keys binary, counts binary")
    by_part = summed.repartition("part").sortWithinPartitions("part")
    passes = np.zeros(1 << _FILTER_BITS - 3, np.uint8)
    width = len(passes) >> bits
    for part, stretch in by_part.mapInArrow(lambda b: _merged(b, bits, room, least), "part int, filter binary").toLocalIterator():
        passes[part * width : (part + 1) * width] = np.frombuffer(stretch, np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(passes)
    counted = rows.mapInArrow(lambda b: _counted(b, shared.value), "lang string, phrase binary, a long")
    total = counted.groupBy("lang", F.col("phrase").cast("string").alias("phrase")).agg(F.sum("a").alias("a"))
    return total.where((F.col("a") >= least) | (F.col("phrase") == ""))


def collocations(counted: DataFrame, most: int = 2000) -> DataFrame:
    """The phrases of two to four words that belong together most, ``most`` per language.

    ``counted`` comes from :func:`frequent_phrases` and must give the same rows whenever it is read.
    A phrase that occurs ``a`` times is cut in two at the place where its parts, which occur ``l``
    and ``r`` times, explain it best: ``score`` is 2,000,000 a / (l + r) at the lowest-scoring cut.
    A phrase is left out when a longer one around it has 80% of its occurrences. Ties go to the more
    frequent, then to the lesser phrase. ``n`` is the number of the language's words.
    """
    phrases = counted.where("phrase != ''")
    longer = phrases.select("lang", "phrase", "a", F.split("phrase", " ").alias("words")).where(F.size("words") > 1)
    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")

    cuts = longer.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, F.size("words") - F.col("k")).alias("rest"))
    for name, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(name), F.col("a").alias(count)), ["lang", name])
    # Decimals, as the product may pass 64 bits.
    score = F.expr("cast(a as decimal(20,0)) * 2000000 div cast(l + r as decimal(20,0))").alias("score")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score, "k", "l", "r")).alias("cut"))

    inner = longer.select("lang", "a", "words", F.explode(F.sequence(F.lit(2), F.size("words") - 1)).alias("size")).where(F.size("words") > 2)
    inner = inner.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)).alias("start"))
    around = inner.groupBy("lang", part(F.col("start"), F.col("size")).alias("phrase")).agg(F.max("a").alias("around"))
    alone = scored.join(around, ["lang", "phrase"], "left").where("around is null or 100 * around < 80 * a")

    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = alone.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= most)
    words = counted.where("phrase = ''").select("lang", F.col("a").alias("n"))
    return ranked.join(F.broadcast(words), "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")

"""Packing token sequences of documents into training windows of one length."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from slotmetrics.llm.buffers import utf8_bytes

_BYTES_HELD = 48 << 20
_BYTES_OF_ENTRY = 150
_LONGEST_HELD = 64

Piece = tuple[tuple[object, int], int, bytes]
"""A document's id and number of tokens, the ids before the piece, and its own ids."""


def _as_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordIds(dict):
    """Token ids of each word, as little-endian 32-bit numbers, encoded when first met.

    For tokenizers that never join text across white space. Where a trial shows that letters go to
    the model in lower case and apart from punctuation, plain words skip the other steps. When it
    has grown to a fixed number of bytes it starts afresh, but takes over the words that are met
    again. Very long words are not kept.
    """

    def __init__(self, tokenizer_file: str) -> None:
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model
        self.before: dict[bytes, bytes] = {}
        self.size = 0
        self.plain = self._encoded(b"Ab.,") == self._of_model(b"ab") + self._encoded(b".,")

    def _of_model(self, letters: bytes) -> bytes:
        return _as_bytes([token.id for token in self.model.tokenize(letters.decode())])

    def _encoded(self, word: bytes) -> bytes:
        return _as_bytes(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids)

    def __missing__(self, word: bytes) -> bytes:
        found = self.before.get(word)
        if found is None:
            letters = word.rstrip(b".,")
            if not (self.plain and letters.isalpha()):
                found = self._encoded(word)
            elif word.islower() and letters == word:
                found = self._of_model(word)
            else:
                found = self[letters.lower()] + (self[word[len(letters) :]] if letters != word else b"")
        if len(word) <= _LONGEST_HELD:
            if self.size >= _BYTES_HELD:
                self.before, self.size = dict(self), 0
                self.clear()
            self[word] = found
            self.size += len(word) + len(found) + _BYTES_OF_ENTRY
        return found


class Packer:
    """Sum-of-squares online packing.

    ``counts`` is the level array: how many partly filled windows hold that many tokens. A new
    piece goes to the fill level (zero for a new window) that leaves the least sum of squared
    counts, which keeps the levels varied, so that later pieces find a window they fill exactly.
    More than ``open_windows`` partly filled ones are not held; they then fill each other up.
    """

    def __init__(self, window: int, open_windows: int = 2_000) -> None:
        self.window, self.open_windows = window, open_windows
        self.counts = np.zeros(window + 1, np.int64)
        self.windows: dict[int, list[list[Piece]]] = {}

    def add(self, piece: Piece) -> list[list[Piece]]:
        """Place a piece shorter than a window; the windows that this completes."""
        tokens = len(piece[2]) // 4
        levels = np.flatnonzero(self.counts[: self.window - tokens + 1])
        after = self.counts[levels + tokens]
        growth = np.where(levels + tokens < self.window, 2 * after + 1, 0) - 2 * self.counts[levels] + 1
        level, filled = 0, [piece]
        if len(levels) and growth.min() <= 2 * self.counts[tokens] + 1:
            level = int(levels[len(levels) - 1 - np.argmin(growth[::-1])])
            filled = [*self.windows[level].pop(), piece]
            self.counts[level] -= 1
        if level + tokens == self.window:
            return [filled]
        self.windows.setdefault(level + tokens, []).append(filled)
        self.counts[level + tokens] += 1
        return self.close() if self.counts.sum() > self.open_windows else []

    def close(self) -> list[list[Piece]]:
        """Fill up the partly filled windows with each other's pieces, cut where a window ends.

        What is left at the very end goes to windows of powers of two, which need no padding.
        """
        pieces = [piece for level in sorted(self.windows, reverse=True) for filled in self.windows[level] for piece in filled]
        left = sum(len(piece[2]) // 4 for piece in pieces)
        self.counts[:] = 0
        self.windows.clear()
        done, filled, room = [], [], min(self.window, 1 << left.bit_length() - 1) if left else 0
        for row, start, ids in pieces:
            while ids:
                part = ids[: 4 * room]
                filled.append((row, start, part))
                ids, start = ids[len(part) :], start + len(part) // 4
                room, left = room - len(part) // 4, left - len(part) // 4
                if not room:
                    done.append(filled)
                    filled, room = [], min(self.window, 1 << left.bit_length() - 1) if left else 0
        return done


@lru_cache(1)
def _shared_words(tokenizer_file: str) -> WordIds:
    """One for all tasks of a worker, as each would otherwise read the vocabulary and meet all words anew."""
    return WordIds(tokenizer_file)


def _pack(batches: Iterator[pa.RecordBatch], tokenizer_file: str, end_id: int, window: int, open_windows: int) -> Iterator[pa.RecordBatch]:
    words = _shared_words(tokenizer_file)
    end = np.array([end_id], "<u4").tobytes()
    packer, number = Packer(window, open_windows), TaskContext.get().partitionId() << 40
    kind = None

    def rows(done: list[list[Piece]]) -> pa.RecordBatch:
        nonlocal number
        row, start, ids, sequence, offset = [], [], [], [], []
        for filled in done:
            at = 0
            for one, begin, part in filled:
                row.append(one)
                start.append(begin)
                ids.append(part)
                sequence.append(number)
                offset.append(at)
                at += len(part) // 4
            number += 1
        columns = [pa.array([r[0] for r in row], kind), start, [len(x) // 4 for x in ids], pa.array(ids, pa.binary()), [r[1] for r in row], sequence, offset]
        return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, pa.int64()) for c in columns], ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    for batch in batches:
        data, starts = utf8_bytes(batch["text"])
        kind = batch["id"].type
        done, held = [], 0
        for key, a, b in zip(batch["id"].to_pylist(), starts[:-1], starts[1:]):
            tokens = b"".join(map(words.__getitem__, data[a:b].tobytes().split())) + end
            row = key, len(tokens) // 4
            whole = len(tokens) // (4 * window) * window
            done += [[(row, at, tokens[4 * at : 4 * (at + window)])] for at in range(0, whole, window)]
            if 4 * whole < len(tokens):
                done += packer.add((row, whole, tokens[4 * whole :]))
            held += len(tokens)
            if held > 1 << 24:
                yield rows(done)
                done, held = [], 0
        yield rows(done)
    if kind is not None:
        yield rows(packer.close())


def pack_documents(docs: DataFrame, key: str, tokenizer_file: str, text: str = "text", end_id: int = 2, window: int = 4096, open_windows: int = 2_000) -> DataFrame:
    """Pieces of documents, placed in sequences of at most ``window`` tokens without gaps.

    A document is its text's token ids (a null text has none) and ``end_id``. Full windows are cut
    from long documents; the rest is packed by sum of squares within each partition, so documents
    are cut only there and where open windows fill each other up: the last ones, and all of them
    when a partition holds more than ``open_windows``, which bounds its memory. Each id lies in
    exactly one piece. ``ids`` holds a piece's ids as little-endian 32-bit numbers, ``start`` counts its
    document's ids before it, ``offset`` those before it in sequence ``sequence_id``. ``id`` is
    taken as it is, also if null or repeated: each row is a document of its own. The tokenizer must
    not join text across white space, and be readable under its path on every executor.
    """
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return rows.mapInArrow(lambda b: _pack(b, tokenizer_file, end_id, window, open_windows), schema)

"""Counting the tokens of each section of a document that is encoded as a whole."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"""
"""How byte-level vocabularies of this family part a text before merging."""

_LONG_GAP = re.compile(r"[^\S\x1c-\x1f]{10000,}")


@cache
def _encoding(ranks_file: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoding, and how many bytes each token id stands for."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    lengths[list(ranks.values())] = [len(token) for token in ranks]
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}), lengths


def _encoded(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """The token ids of a text.

    The last character of a gap goes with the next word. Very long gaps are cut there beforehand,
    because the pattern would have to step back to that place, for which it has limited room.
    """
    cuts = [0, *(gap.end() - 1 for gap in _LONG_GAP.finditer(text) if gap.end() < len(text)), len(text)]
    return np.concatenate([encoding.encode_to_numpy(text[a:b], disallowed_special=()) for a, b in zip(cuts[:-1], cuts[1:])])


def _counted(batches: Iterator[pa.RecordBatch], ranks_file: str) -> Iterator[pa.RecordBatch]:
    encoding, lengths = _encoding(ranks_file)
    for batch in batches:
        counts, crossing = [], []
        for sections in batch["sections"].to_pylist():
            parts = [section or "" for section in sections or []]
            ends = np.cumsum([len(part.encode()) for part in parts])
            token_ends = np.cumsum(lengths[_encoded(encoding, "".join(parts))])
            token_starts = np.append(0, token_ends[:-1])[: len(token_ends)]
            first = np.searchsorted(ends, token_starts, "right")
            counts.append(np.bincount(first, minlength=len(parts)).tolist())
            crossing.append(int((token_ends > ends[first]).sum()) if parts else 0)
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array(counts, pa.list_(pa.int64())), pa.array(crossing, pa.int64())], ["id", "section_tokens", "crossing_tokens"])


def section_token_counts(docs: DataFrame, key: str, sections: str, ranks_file: str) -> DataFrame:
    """``id``, ``n_tokens``, ``section_tokens`` and ``crossing_tokens`` for every row.

    ``sections`` is an array of texts that follow one another, such as title and body, or lines with
    their line ends. The document is encoded once, as a whole, so counts add up to its true length.
    Each token's span is then matched with the sections' spans: a token that reaches over a boundary
    belongs to the section where it starts, and ``crossing_tokens`` counts those. Null sections and
    documents are empty. ``ranks_file`` holds a byte-level vocabulary, one token and rank a line.
    """
    rows = docs.select(F.col(key).alias("id"), F.col(sections).alias("sections"))
    kind = rows.schema["id"].dataType.simpleString()
    counted = rows.mapInArrow(lambda b: _counted(b, ranks_file), f"id {kind}, section_tokens array<long>, crossing_tokens long")
    total = F.aggregate("section_tokens", F.lit(0).cast("long"), lambda a, b: a + b)
    return counted.select("id", total.alias("n_tokens"), "section_tokens", "crossing_tokens")

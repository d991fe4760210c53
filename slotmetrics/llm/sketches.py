"""Document fingerprints: threshold-scaled sketches of word shingles, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sketch(text: Column, fraction: float = 0.25, words: int = 5) -> Column:
    """The hashes of a text's word shingles that lie in the lowest ``fraction`` of all hash values.

    The limit is the same for every text, so a sketch grows with its text: sketches of very unequal
    texts compare fairly, and the sketch of two texts together is the union of theirs. Words are
    split at white space. A text with fewer than ``words`` words is one shingle. Where no hash is
    low enough the least one stays, so every text has a fingerprint; a null text counts as empty.
    """
    tokens = F.transform(F.split(F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"\s+", " ")), " "), lambda w: F.xxhash64(w))
    limit = -(1 << 63) + int(fraction * (1 << 64))

    def low_shingles(token: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(token) - words + 1, F.lit(1)))
        shingle = lambda i: F.xxhash64(*(F.get(token, i + (k - 1)) for k in range(words)))
        hashes = F.transform(starts, shingle)
        return F.transform(F.array(hashes), lambda h: F.when(F.exists(h, lambda x: x < limit), F.filter(h, lambda x: x < limit)).otherwise(F.array(F.array_min(h))))[0]

    return F.array_sort(F.array_distinct(F.transform(F.array(tokens), low_shingles)[0]))


def fingerprint(hashes: Column) -> Column:
    """A sketch as text: its hashes in order, 16 hexadecimal digits each."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the smaller document's shingles that the larger one holds too."""
    return F.size(F.array_intersect(a, b)) / F.least(F.size(a), F.size(b))

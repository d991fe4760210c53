"""SimHash fingerprints and groups against plain comparisons of all pairs."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from slotmetrics.llm import simhash


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))


def groups(values: list[int], most: int) -> list[int]:
    least = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if (a ^ b).bit_count() <= most and least[i] != least[j]:
                    least[i] = least[j] = min(least[i], least[j])
                    changed = True
    return least


def test_texts_group_as_by_all_pairs(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdÉé", k=4)) for _ in range(200)]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 60))) for _ in range(50)]
    texts += [texts[3].upper(), texts[3] + " more", None, "", "one", "One", "one two", "a b c\x0bd", "x " * 700]
    texts += [" ".join([*rng.sample(words, 2), *words[:150]]) for _ in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = {r.id: r for r in simhash.near_duplicates(docs, "doc_id").collect()}
    plain = [plain_fingerprint(t) for t in texts]
    assert [found[i].fingerprint % (1 << 64) for i in range(len(texts))] == plain
    assert [found[i].component for i in range(len(texts))] == groups(plain, 2)


@pytest.mark.parametrize("most", [1, 2, 3])
@pytest.mark.parametrize("crowded", [1, 1000])
def test_links_connect_what_all_pairs_connect(spark, monkeypatch, most, crowded):
    monkeypatch.setattr(simhash, "_CROWDED", crowded)
    rng = random.Random(most)
    values = [rng.getrandbits(64) for _ in range(5)]
    for _ in range(200):
        flips = sum(1 << b for b in rng.sample(range(64), rng.randint(1, most + 1)))
        values.append(rng.choice(values) ^ flips)
    values = sorted(set(values))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "print long"), most).collect()
    place = {v: i for i, v in enumerate(signed)}
    least = list(range(len(values)))
    for _ in range(len(values)):
        for a, b in links:
            assert (a ^ b).bit_count() <= most if a ^ b >= 0 else ((a ^ b) % (1 << 64)).bit_count() <= most
            least[place[a]] = least[place[b]] = min(least[place[a]], least[place[b]])
    assert least == groups(values, most)


def test_empty_table_and_null_ids(spark):
    schema = "doc_id long, text string"
    assert simhash.near_duplicates(spark.createDataFrame([], schema), "doc_id").collect() == []
    rows = simhash.near_duplicates(spark.createDataFrame([(None, "a b"), (4, "a b"), (None, "c")], schema), "doc_id").collect()
    assert sorted((r.id is None, r.component or -1) for r in rows) == [(False, 4), (True, -1), (True, 4)]

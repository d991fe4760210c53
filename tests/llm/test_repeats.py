"""Long repeated passages against a search of every string."""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from slotmetrics.llm import repeats
from slotmetrics.llm.corpus import numbered_table, repeated_passages_removed
from slotmetrics.llm.repeats import remove_repeats
from slotmetrics.llm.suffixes import common_prefixes, suffix_array

LENGTH = 40


def expected(texts: list[str | None]) -> list[tuple[list[tuple[int, int]], bytes]]:
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + LENGTH] for t in raw for i in range(len(t) - LENGTH + 1))
    out = []
    for t in raw:
        keep = [True] * len(t)
        for i in range(len(t) - LENGTH + 1):
            if seen[t[i : i + LENGTH]] > 1:
                keep[i : i + LENGTH] = [False] * LENGTH
        spans = []
        for i, k in enumerate(keep):
            if not k and (i == 0 or keep[i - 1]):
                spans.append([i, i])
            if not k:
                spans[-1][1] = i + 1
        out.append(([tuple(s) for s in spans], bytes(b for b, k in zip(t, keep) if k)))
    return out


def invented_texts() -> list[str | None]:
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    passage = prose(30)
    texts = [prose(rng.randint(0, 120)) for _ in range(40)]
    texts += [prose(20) + passage[rng.randint(0, 50) :] + prose(9) for _ in range(60)]
    near = prose(150)
    texts += [near[:a] + "x" + near[a + 1 :] for a in rng.sample(range(800), 30)]
    return [*texts, texts[3], texts[3], None, "", "a" * 500, "ab" * 90, passage + passage, "é" * 30]


@pytest.mark.parametrize("shard_bytes", [700_000, 1_500])
def test_repeats_match_a_search_of_every_string(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(repeats, "_SHARD_BYTES", shard_bytes)
    texts = invented_texts()
    docs = spark.createDataFrame([(i, t, "x", i) for i, t in enumerate(texts)], "doc_id int, text string, kept string, row int").repartition(3, "doc_id")
    docs = docs.checkpoint()
    got = {r.doc_id: ([(s.start, s.end) for s in r.repeats], bytes(r.kept)) for r in remove_repeats(docs, length=LENGTH).collect()}
    assert [got[i] for i in range(len(texts))] == expected(texts)


def test_long_text_is_searched_in_blocks(monkeypatch):
    monkeypatch.setattr(repeats, "_BLOCK_BYTES", 100)
    rng = np.random.default_rng(1)
    data = rng.integers(97, 123, 1000).astype(np.uint8)
    strings = [(f + k) for first, count, *_ in repeats.text_stretches(data, np.array([0, 30, 950, 1000]), LENGTH) for f, n in zip(first, count) for k in range(n)]
    assert sorted(strings) == [*range(30, 950 - LENGTH + 1), *range(950, 1000 - LENGTH + 1)]


def test_suffixes_are_sorted_and_prefixes_counted():
    rng = np.random.default_rng(2)
    for text in (rng.integers(97, 99, 700), np.full(300, 97), np.tile(rng.integers(97, 123, 150), 3), np.zeros(1)):
        raw = text.astype(np.uint8).tobytes()
        order = suffix_array(text.astype(np.uint8))
        assert order.tolist() == sorted(range(len(raw)), key=lambda i: raw[i:])
        shared = common_prefixes(text.astype(np.uint8), order, 64)
        for k in range(1, len(raw)):
            a, b = raw[order[k - 1] :], raw[order[k] :]
            true = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
            assert min(shared[k], 64) == min(true, 64)


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id int, text string")).collect() == []


def test_rows_keep_their_numbers_when_files_are_split_anew(spark, scratch):
    spark.range(1000).selectExpr("id as doc_id", "repeat(cast(id as string), 300) as text").repartition(5).write.option("parquet.block.size", 50_000).parquet(f"{scratch}/documents.parquet")
    numbers = []
    for size in ("128m", "20k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            numbers.append({r.doc_id: r.row for r in numbered_table(spark, scratch, "documents").select("doc_id", "row").collect()})
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert numbers[0] == numbers[1]
    assert len(set(numbers[0].values())) == 1000


def test_stored_documents_lose_every_repeated_string(spark, scratch):
    rng = random.Random(7)
    # Made-up texts: passages of about 400 bytes, with two-byte letters, shared by chance.
    passage = lambda size: "".join(rng.choices("abcdefghé \n", k=size))
    shared = [passage(size) for size in (330, 370, 390, 400, 450, 700)]
    texts = ["".join(rng.choice([passage(rng.randint(0, 60)), rng.choice(shared)]) for _ in range(rng.randint(0, 5))) for _ in range(60)]
    texts += [None, "", "x" * 399, "y" * 400, "z" * 401, passage(900)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    raw = [(t or "").encode() for t in texts]
    starts = Counter(t[i : i + 400] for t in raw for i in range(len(t) - 399))
    found = {r.doc_id: r for r in repeated_passages_removed(spark, scratch).collect()}
    for i, text in enumerate(raw):
        gone = bytearray(len(text))
        for at in range(len(text) - 399):
            if starts[text[at : at + 400]] > 1:
                gone[at : at + 400] = b"\1" * 400
        kept = bytes(b for b, out in zip(text, gone) if not out)
        spans = sum(out and not before for before, out in zip(b"\0" + gone, gone))
        r = found[i]
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == (len(text), sum(gone), spans, sha256(kept).hexdigest())
        assert r.text == kept.decode(errors="replace")
    assert sum(r.n_removed > 0 for r in found.values()) > 20


def test_empty_stored_table(spark, scratch):
    spark.createDataFrame([], "doc_id int, text string").write.parquet(f"{scratch}/documents.parquet")
    assert repeated_passages_removed(spark, scratch).collect() == []

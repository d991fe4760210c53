"""Packed sequences give every document's token ids back exactly."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from slotmetrics.llm import packing


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


TEXTS = [
    None, "", "one", "Hello,  wörld's <|endoftext|>end it's DON'T 'S a​b İI ΑΣ ΑΣΑ.", "a b　c d ́e x\x85y\x1cz\x0bq", "H̱ ẖ., A.,B", "12 3,4 ... --",
    "word " * 9000,
]


def test_ids_come_back_whole(spark, tokenizer_file, monkeypatch):
    monkeypatch.setattr(packing, "_BYTES_HELD", 9_000)
    rng = random.Random(1)
    texts = TEXTS + [" ".join("".join(rng.choices("abcdefgh", k=rng.randint(1, 9))) for _ in range(rng.randint(0, 400))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id int, text string, start int").repartition(3)
    rows = packing.pack_documents(docs, "doc_id", tokenizer_file, window=256).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length > 0
        pieces[r.id].append((r.start, ids, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    tokenizer = Tokenizer.from_file(tokenizer_file)
    for i, text in enumerate(texts):
        parts = sorted(pieces[i])
        assert [s for s, _, _ in parts] == [sum(len(ids) for _, ids, _ in parts[:k]) for k in range(len(parts))]
        whole = [x for _, ids, _ in parts for x in ids]
        assert whole == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert {n for _, _, n in parts} == {len(whole)}
    for placed in sequences.values():
        ends = np.cumsum([n for _, n in sorted(placed)])
        assert [o for o, _ in sorted(placed)] == [0, *ends[:-1]]
        assert ends[-1] <= 256 and int(ends[-1]).bit_count() == 1


def test_piece_goes_where_squared_counts_stay_least():
    packer = packing.Packer(10)
    piece = lambda n: ((0, n), 0, b"\0" * 4 * n)
    for n in (6, 6):
        assert packer.add(piece(n)) == []
    assert packer.counts[6] == 2
    packer.add(piece(3))
    assert (packer.counts[6], packer.counts[9]) == (1, 1)
    assert len(packer.add(piece(4))) == 1
    assert packer.counts.sum() == 1


def test_open_windows_are_bounded():
    packer = packing.Packer(100, open_windows=3)
    done = [w for _ in range(50) for w in packer.add(((0, 60), 0, b"\0" * 240))] + packer.close()
    assert sum(len(ids) // 4 for w in done for _, _, ids in w) == 3000


def test_words_held_stay_within_their_bytes(tokenizer_file, monkeypatch):
    monkeypatch.setattr(packing, "_BYTES_HELD", 20_000)
    words, rng = packing.WordIds(tokenizer_file), random.Random(2)
    # Made-up text: long stretches without a space, as in Chinese, among short words.
    for i in range(2_000):
        long = "".join(rng.choices("天地玄黄宇宙洪荒", k=300)).encode()
        assert words[long] == words._encoded(long) and long not in words
        assert words[b"w%d" % i] == words._encoded(b"w%d" % i)
    held = sum(len(word) + len(ids) for word, ids in [*words.items(), *words.before.items()])
    assert 0 < held + 150 * (len(words) + len(words.before)) < 3 * 20_000


def test_empty_table(spark, tokenizer_file):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id int, text string"), "doc_id", tokenizer_file).collect() == []

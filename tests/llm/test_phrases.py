"""Collocations compared with counting every phrase, and the bounds of mergeable summaries."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from slotmetrics.llm import phrases


def _texts():
    """Made-up texts of few words, with set phrases, odd white space, nulls and breaks."""
    rng = random.Random(7)
    rows = []
    for _ in range(400):
        words = []
        for _ in range(rng.randrange(40)):
            words += rng.choice([["New", "york"], ["as", "well", "as"], ["to", "be", "or", "not"], [rng.choice("abcdefgh")], ["é x"], ["ha"] * 5])
        text = "".join(w + rng.choice([" ", " ", " ", "\t", ", ", ".", "\n", "  "]) for w in words)
        rows.append((rng.choice(["en", "de", None]), text))
    return rows + [("en", None), ("xx", ""), ("xx", " .. "), ("yy", "one"), (None, "NEW YORK " * 50)]


def _expected(rows, least, most):
    counts, words_of = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text or ""):
            words = re.findall(r"[^\x20\x09]+", re.sub("[A-Z]", lambda m: m[0].lower(), piece))
            words_of[lang] += len(words)
            for size in range(1, 5):
                counts.setdefault(lang, Counter()).update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, found in counts.items():
        ranked = []
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        for phrase, a in frequent.items():
            inside = lambda other: len(other) > len(phrase) and any(other[i : i + len(phrase)] == phrase for i in range(len(other)))
            if any(100 * b >= 80 * a for other, b in frequent.items() if inside(other)):
                continue
            cuts = [(2_000_000 * a // (found[phrase[:k]] + found[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            ranked.append((-score, -a, " ".join(phrase).encode(), found[phrase[:k]], found[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:most], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, words_of[lang], -score))
    return result


def test_collocations_match_counting_every_phrase(spark, monkeypatch):
    rows = _texts()
    docs = spark.createDataFrame(rows, "lang string, text string").withColumn("phrase", F.lit("a column of that name"))
    docs = docs.repartition(5).checkpoint()
    found = phrases.collocations(phrases.frequent_phrases(docs, room=64).checkpoint(), most=40)
    assert sorted(tuple(r) for r in found.collect()) == sorted(_expected(rows, 30, 40))
    assert phrases.collocations(phrases.frequent_phrases(docs.limit(0))).count() == 0


def test_a_text_taken_in_parts_keeps_its_phrases(monkeypatch):
    import pyarrow as pa

    text = " ".join(random.Random(1).choices(["a", "b", "c.", "dd"], k=3000))
    batch = pa.RecordBatch.from_pydict({"lang": ["en"], "text": [text]})

    def counted():
        total = Counter()
        for block in phrases.blocks_of_words([batch]):
            for _, _, lengths in block.phrases():
                for _, hashes in lengths:
                    total.update(hashes.tolist())
        return total

    whole = counted()
    monkeypatch.setattr(phrases, "_PART_BYTES", 50)
    monkeypatch.setattr(phrases, "_BLOCK_WORDS", 200)
    assert counted() == whole


def test_merged_summaries_keep_every_frequent_key():
    rng = np.random.default_rng(3)
    summary, total = phrases.Summary(room=400, least=30), Counter()
    for _ in range(40):
        keys, counts = np.unique(np.concatenate([rng.integers(0, 1 << 30, 200), rng.zipf(1.5, 80) % 999]).astype(np.uint32), return_counts=True)
        total.update(dict(zip(keys.tolist(), counts.tolist())))
        summary.add(keys, counts)
    kept = set(summary.frequent().tolist())
    assert {k for k, n in total.items() if n >= 30} <= kept and len(summary.keys) <= 400

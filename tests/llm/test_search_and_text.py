"""Nearest vectors, sketches, token counts and languages on small invented tables."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from slotmetrics.llm import nearest
from slotmetrics.llm.language import fit_text_model, identify_languages
from slotmetrics.llm.sketches import containment, fingerprint, sketch
from slotmetrics.llm.token_counts import SPLIT_PATTERN, _encoded, _encoding, section_token_counts


@pytest.mark.parametrize("shard_points", [100, 8192])
def test_nearest_match_a_full_comparison(spark, monkeypatch, shard_points):
    monkeypatch.setattr(nearest, "_SHARD_POINTS", shard_points)
    monkeypatch.setattr(nearest, "_BLOCK_QUERIES", 10)
    monkeypatch.setattr(nearest, "_LEAF_POINTS", 8)
    rng = np.random.default_rng(1)
    vectors = [(i, v.tolist()) for i, v in enumerate(rng.integers(-5, 6, (600, 4)))]
    vectors += [(i, [3, 3, -3, 3]) for i in range(600, 900)] + [(900, [1, 2]), (901, [2, 1])]
    odd = [(902, None), (None, [1, 1, 1, 1]), (903, [1, None, 1, 1]), (904, [])]
    frame = spark.createDataFrame([*vectors, *odd], "id long, vector array<long>").repartition(3)
    found = nearest.largest_inner_products(frame, frame.where("id % 20 = 0 or id is null")).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    expected = {}
    for q, a in vectors:
        if q % 20 == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in vectors if i != q and len(a) == len(b))
            expected[q] = [(k + 1, i, -s) for k, (s, i) in enumerate(scores[:10])]
    assert got == expected
    assert nearest.largest_inner_products(frame.limit(0), frame.limit(0)).collect() == []


def test_most_regions_of_clustered_vectors_are_skipped(spark, monkeypatch):
    monkeypatch.setattr(nearest, "_SHARD_POINTS", 50)
    rng = np.random.default_rng(3)
    centres = rng.integers(-1000, 1000, (32, 8))
    vectors = np.repeat(centres, 100, axis=0) + rng.integers(-20, 21, (3200, 8))
    frame = spark.createDataFrame(list(enumerate(vectors.tolist())), "id long, vector array<long>")
    searched = spark.sparkContext.accumulator(0)
    search = nearest._search

    def counted(k):
        inner = search(k)

        def count(points, queries):
            searched.add(len(points) * len(queries))
            return inner(points, queries)

        return count

    monkeypatch.setattr(nearest, "_search", counted)
    found = nearest.largest_inner_products(frame, frame.where("id % 50 = 0")).collect()
    assert searched.value < 64 * 3200 / 4
    scores = vectors @ vectors.T
    for query in range(0, 3200, 50):
        expected = sorted((-score, i) for i, score in enumerate(scores[query].tolist()) if i != query)[:10]
        assert sorted((-r.score, r.vec_id) for r in found if r.query_id == query) == expected


def test_sketches_estimate_containment(spark):
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdeé", k=5)) for _ in range(5000)]
    long = rng.choices(words, k=3000)
    pairs = [(" ".join(long), " ".join(long[:1500]), 1.0), (" ".join(long), " ".join(long[:750] + rng.choices(words, k=750)), 0.5), (" ".join(long), " ".join(rng.choices(words, k=900)), 0.0)]
    pairs += [("a  b\n", "a b", 1.0), (None, "", 1.0), ("a", "b", 0.0), ("", "b", 0.0)]
    a, b = sketch(F.col("a")), sketch(F.col("b"))
    rows = spark.createDataFrame(pairs, "a string, b string, share double").select("share", containment(a, b).alias("found"), fingerprint(a).alias("x"), fingerprint(b).alias("y"), a.alias("sketch")).collect()
    for r in rows:
        assert r.found == pytest.approx(r.share, abs=0.08)
        assert (r.x == r.y) == (sorted([r.x, r.y])[0] == sorted([r.x, r.y])[1])
    assert rows[3].x == rows[3].y and rows[4].x == rows[4].y and rows[5].x != rows[5].y
    assert len(rows[0].sketch) == pytest.approx(750, rel=0.15)


def test_tokens_are_counted_by_section(spark):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    documents = [["Title", " and bödy\n", "", "more   \n", "\n\n", "x"], ["a", None, "b"], [], None, ["", ""], ["🙂"[:1] * 3, "🙂"], ["word " * 3000, "end"]]
    frame = spark.createDataFrame([(i, d) for i, d in enumerate(documents)], "doc_id int, parts array<string>")
    encoding: tiktoken.Encoding = _encoding(ranks)[0]
    for r in section_token_counts(frame, "doc_id", "parts", ranks).collect():
        parts = [p or "" for p in documents[r.id] or []]
        expected, ends, at, crossing = [0] * len(parts), np.cumsum([len(p.encode()) for p in parts]).tolist(), 0, 0
        for token in encoding.encode_ordinary("".join(parts)):
            size = len(encoding.decode_single_token_bytes(token))
            section = next(k for k, end in enumerate(ends) if at < end)
            expected[section] += 1
            crossing += at + size > ends[section]
            at += size
        assert (r.section_tokens, r.crossing_tokens, r.n_tokens) == (expected, crossing, sum(expected))
    assert section_token_counts(frame.limit(0), "doc_id", "parts", ranks).collect() == []


def test_gaps_of_any_length_keep_their_tokens(spark):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoding = _encoding(ranks)[0]
    plain = SPLIT_PATTERN.replace(r"\s++$|", "")
    assert plain != SPLIT_PATTERN
    stepping = tiktoken.Encoding("stepping", pat_str=plain, mergeable_ranks=encoding._mergeable_ranks, special_tokens={})
    gaps = [" " * 10_001, "\n" * 20_000, " \n\t" * 5_000, "\n" * 9_999 + " ", "\u3000" * 12_000, " " * 10_000 + "\x1c"]
    texts = ["a" + gap + rest for gap in gaps for rest in ("", "b c", "!", "9" + gap, "\x1fx", "'s")] + ["a \n b  ", "  ", "\n"]
    for text in texts:
        assert _encoded(encoding, text).tolist() == stepping.encode_ordinary(text)
    frame = spark.createDataFrame([(1, ["a", "\n" * 3_000_000 + "b"]), (2, [" " * 1_500_000])], "id int, parts array<string>")
    found = {r.id: r.section_tokens for r in section_token_counts(frame, "id", "parts", ranks).collect()}
    assert found[1][0] == 1 and found[1][1] >= 1_000_000 and found[2][0] > 0


def test_languages_fuse_evidence(spark):
    rng = random.Random(2)
    words = {"aa": ["the", "and", "of", "thing"], "bb": ["der", "und", "schon", "ein"], "cc": ["les", "eau", "que", "oui"]}
    text = lambda l, n: " ".join(rng.choices(words[l], k=n))
    docs = spark.createDataFrame([(i, text(l, 50), l) for i, l in enumerate(rng.choices(list(words), k=90))] + [(None, "x", "aa"), (99, None, None)], "id int, text string, lang string")
    model = fit_text_model(docs, "id", "text", "lang")
    assert model.languages == ["aa", "bb", "cc"]
    rows = []
    for i in range(400):
        true = rng.choice("abc") * 2
        rows.append((i, text(true, 30), true if rng.random() < 0.9 else "aa", true[0], f"{true}{i % 3}.x", f"{true}.x", true, 1.0))
    rows += [(400, "", None, None, "bb1.x", "bb.x", "bb", 1.0), (401, None, "cc", "c", None, None, "cc", 1.0), (402, text("aa", 40), "bb", None, "new.y", "new.y", "aa", 1.0), (403, None, None, None, None, None, None, 1.0)]
    pages = spark.createDataFrame(rows, "id int, text string, declared string, suffix string, host string, domain string, true string, own double")
    found = identify_languages(pages, model, "text", "declared", "suffix", "host", "domain").collect()
    assert len(found) == 404
    assert all(r.language == r.true for r in found if r.true)
    assert all(1 / 3 - 1e-9 <= r.probability <= 1 + 1e-9 for r in found)
    unknown = fit_text_model(docs.limit(0), "id", "text", "lang")
    assert {(r.language, r.probability) for r in identify_languages(pages, unknown, "text", "declared", "suffix", "host", "domain").collect()} == {(None, None)}
    assert identify_languages(pages.limit(0), model, "text", "declared", "suffix", "host", "domain").collect() == []

"""Boilerplate lines, quality scores and mixing on small invented tables."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from slotmetrics.llm.corpus import page_lines_removed
from slotmetrics.llm.lines import drop_boilerplate_lines
from slotmetrics.llm.mixing import mix_documents, rake
from slotmetrics.llm.quality import features, fit_pairs, fit_quality, score_quality
from slotmetrics.llm.shares import large_groups


def test_lines_drop_by_share_of_site(spark):
    rng = random.Random(2)
    rows = []
    for i in range(200):
        site = rng.choice(["a", "a", "a", "b", None])
        lines = [f"own {i}", *(rng.choice(["menu", " menu ", "terms", "", f"rare {rng.randrange(60)}"]) for _ in range(rng.randint(0, 5)))]
        rows.append((i, site, "\n".join(lines), 7))
    rows += [(200, "a", None, 1), (201, "a", "", 1), (202, "a", "menu\nterms", 1), (203, "tiny", "menu", 1), (203, "tiny", "menu", 1)]
    pages = {s: [set(filter(None, (x.strip() for x in (t or "").split("\n")))) for _, q, t, _ in rows if q == s] for s in ("a", "b", "tiny")}
    common = {s: {x for x, n in Counter(x for p in of for x in p).items() if n >= 5 and n > 0.1 * len(of)} for s, of in pages.items()}
    expected = []
    for i, site, text, _ in rows:
        kept = text
        if text and site:
            left = [x for x in text.split("\n") if x.strip() not in common[site]]
            kept = "\n".join(left) if any(x.strip() for x in left) else text
        expected.append((i, kept))
    assert common["a"] == {"menu", "terms"}
    found = drop_boilerplate_lines(spark.createDataFrame(rows, "id int, host string, text string, lines int"), "host")
    assert sorted(((r.id, r.text) for r in found.collect()), key=str) == sorted(expected, key=str)
    assert found.columns == ["id", "host", "text", "lines", "dropped_lines"]
    assert drop_boilerplate_lines(spark.createDataFrame([], "id int, host string, text string"), "host").collect() == []


def test_lines_of_one_section_go(spark):
    # Made-up pages: a notice on 2% and a phrase on 0.3% of a large site, and a small site.
    rows = [(i, "large", f"own {i}" + "\nnotice" * (i % 50 == 0) + "\nphrase" * (i % 333 == 1)) for i in range(2000)]
    rows += [(2000 + i, "small", f"own {i}" + "\nnotice" * (i < 4)) for i in range(20)]
    found = drop_boilerplate_lines(spark.createDataFrame(rows, "id int, host string, text string"), "host").collect()
    left = Counter((r.host, line) for r in found for line in r.text.split("\n") if not line.startswith("own"))
    assert left == {("large", "phrase"): 7, ("small", "notice"): 4}
    assert sum(r.dropped_lines for r in found) == 40


def test_large_groups_are_shared_out_and_keep_their_rows(spark):
    groups = spark.createDataFrame([("a", 25_000), ("b", 10_000), (None, 10_001), ("c", 1)], "site string, rows long")
    assert {(r.site, r.shares) for r in large_groups(groups).collect()} == {("a", 3), (None, 2)}
    assert large_groups(groups.limit(0)).collect() == []
    # Made-up pages: a site of 25,000, one of 200 and pages without a site, a menu on every tenth.
    pages = spark.range(40_200).select("id", F.expr("case when id < 25000 then 'large' when id < 25200 then 'small' end").alias("host"))
    pages = pages.withColumn("text", F.expr("concat('own ', id, if(id % 10 = 0, '\nmenu', ''))"))
    found = drop_boilerplate_lines(pages, "host")
    counts = {r.host: (r.n, r.own, r.menus, r.dropped) for r in found.groupBy("host").agg(F.count("*").alias("n"), F.countDistinct("id").alias("own"), F.count_if(F.col("text").contains("menu")).alias("menus"), F.sum("dropped_lines").alias("dropped")).collect()}
    assert counts == {"large": (25_000, 25_000, 0, 2500), "small": (200, 200, 0, 20), None: (15_000, 15_000, 1500, 0)}
    even = {"host": pages.select(F.col("host").alias("value")).distinct().withColumn("share", F.lit(1.0))}
    mixed = {r.host: r["count"] for r in mix_documents(pages, "id", F.lit(10), even, budget=402_000).groupBy("host").count().collect()}
    assert len(mixed) == 3 and all(n == pytest.approx(13_400, rel=0.03) for n in mixed.values())


def test_page_lines_go_by_host(spark, scratch):
    # Made-up pages: one menu on every page of a host, and once on another host.
    page = "<html><style>p{}</style><body><ul><li><a href='/'>Home</a></li></ul><!-- x --><p>Own <b>text</b> %d</p></body></html>"
    rows = [(i, f"https://{'A' if i % 2 else 'a'}.example.com:80/{i}", page % i) for i in range(8)]
    rows += [(8, "http://b.example.com/", page % 8), (9, None, page % 9), (10, "http://b.example.com/", None)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    found = {r.page_id: (r.host, r.text) for r in page_lines_removed(spark, scratch).collect()}
    assert found == {i: ("a.example.com", f"Own text {i}") for i in range(8)} | {8: ("b.example.com", "Home\nOwn text 8"), 9: (None, "Home\nOwn text 9"), 10: ("b.example.com", None)}


def test_quality_learns_from_pairs(spark):
    rng = random.Random(3)
    prose = lambda: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(rng.randint(5, 90)))
    rows = [(i, prose() if i % 3 else rng.choice([str.upper, lambda t: t.replace(" ", "$$ "), lambda t: (t[:9] + " ") * 30])(prose()), 5) for i in range(900)]
    docs = spark.createDataFrame([*rows, (900, None, 1), (901, "", 1), (None, "x " * 5000, 1), (3, rows[3][1], 1)], "id int, text string, doc int")
    labels = docs.where("id < 600").select("id", F.when(F.col("id") % 3 == 0, 0).otherwise(1).alias("quality")).union(spark.createDataFrame([(None, 1), (4, None)], "id int, quality int"))
    model = fit_quality(docs, labels, "id", sample=150)
    found = score_quality(docs, model)
    assert found.columns == ["id", "text", "doc", "quality_score"]
    scores = [(r.id, r.quality_score) for r in found.collect()]
    assert len(scores) == 904 and all(0 <= s <= 1 for _, s in scores)
    right = [(s >= 0.3) == (i % 3 > 0) for i, s in scores if i is not None and 600 <= i < 900]
    assert sum(right) > 0.97 * len(right)
    assert score_quality(docs.limit(0), model).collect() == []
    untaught = fit_quality(docs.limit(0), labels, "id")
    assert all(0.3 <= r.quality_score < 0.301 for r in score_quality(docs, untaught).collect())
    assert score_quality(docs.limit(0), fit_quality(docs, labels.where("quality = 1"), "id")).collect() == []


def test_pair_model_prefers_the_better_side():
    rng = np.random.default_rng(1)
    good, bad = rng.normal(1, 1, (400, 3)), rng.normal(-1, 1, (100, 3))
    model = fit_pairs(good, bad)
    assert (model.scores(good) >= 0.3).mean() > 0.9 and (model.scores(bad) < 0.3).mean() > 0.9
    assert len(features(b"")) == len(features("é b\nc".encode()))


def test_raking_meets_every_target(spark):
    cells = [(s, l, 10 * (i + 1) * (j + 2)) for i, s in enumerate(["x", "y", None]) for j, l in enumerate(["en", "de"])]
    targets = {"s": [("x", 2.0), ("y", 1.0), (None, 1.0), ("gone", 9.0)], "l": [("en", 3.0), ("de", 1.0)]}
    frames = {c: spark.createDataFrame(t, "value string, share double") for c, t in targets.items()}
    found = rake(spark.createDataFrame(cells, "s string, l string, tokens long"), frames, tolerance=1e-6).collect()
    for value, share in (("x", 0.5), ("y", 0.25), (None, 0.25)):
        assert sum(r.weight for r in found if r.s == value) == pytest.approx(share, abs=1e-5)
    assert sum(r.weight for r in found if r.l == "en") == pytest.approx(0.75, abs=1e-5)


def test_sample_follows_targets(spark):
    rows = [(i, "big" if i % 10 else "small", "en" if i % 3 else None, 10) for i in range(6000)]
    docs = spark.createDataFrame([*rows, (1, "big", "en", None), (2, "big", "en", 0)], "id int, source string, lang string, tokens int")
    even = {c: docs.select(F.col(c).alias("value")).distinct().withColumn("share", F.lit(1.0)) for c in ("source", "lang")}
    found = mix_documents(docs, "id", F.col("tokens"), even).collect()
    assert sum(r.source == "small" for r in found) / len(found) == pytest.approx(0.5, abs=0.05)
    assert sum(r.lang is None for r in found) / len(found) == pytest.approx(0.5, abs=0.05)
    assert len({r.id for r in found}) == len(found) and max(r.mix_probability for r in found) == 1
    assert mix_documents(docs.limit(0), "id", F.col("tokens"), even).collect() == []


def test_rare_source_takes_nothing_from_others(spark):
    rows = [(i, "big" if i % 4 else "mid", 10) for i in range(4000)] + [(4000, "rare", 10)]
    docs = spark.createDataFrame(rows, "id int, source string, tokens int")
    shares = spark.createDataFrame([("big", 0.72), ("mid", 0.279375), ("rare", 0.000625)], "value string, share double")
    found = mix_documents(docs, "id", F.col("tokens"), {"source": shares}, budget=40_000).collect()
    kept = Counter(r.source for r in found)
    assert kept["big"] == pytest.approx(0.72 * 4000, rel=0.03)
    assert kept["mid"] == pytest.approx(0.279375 * 4000, rel=0.03)
    assert kept["rare"] in (2, 3)
    assert len({(r.id, r.mix_copy) for r in found}) == len(found)
    assert {r.id for r in found if r.source == "mid"} == set(range(0, 4000, 4))
    assert all(r.mix_probability == 1 for r in found if r.source != "big" and r.mix_copy == 0)

"""Runs compared with trying every period at every place."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from slotmetrics.llm import runs


def _every_run(words, least_length=6, least_periods=4):
    found = {}
    for period in range(1, len(words) // least_periods + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least_length, least_periods * period):
                found.setdefault((start, end), period)
            start = max(start + 1, end - period + 1)
    return sorted((start, end - start, period) for (start, end), period in found.items())


def _texts():
    rng = random.Random(5)
    for size in range(120):
        words = [rng.choice("ab" if size % 3 else "abcdefgh") for _ in range(size)]
        if size % 4 == 0 and size:
            unit = [rng.choice("abc") for _ in range(rng.randrange(1, 12))]
            at = rng.randrange(size)
            words[at:at] = (unit * 9)[: rng.randrange(4, 9 * len(unit) + 1)]
        yield words
    yield ["a"] * 500
    yield list("ab" * 3 + "c") * 6
    yield []


@pytest.fixture(scope="module")
def texts():
    return list(_texts())


def test_runs_match_trying_every_period(texts):
    for words in texts:
        numbers = np.array([ord(w) for w in words] + [999])
        assert runs.find_runs(numbers) and sorted(runs.find_runs(numbers)) == _every_run(words) or not _every_run(words) and not runs.find_runs(numbers)


def test_collapsed_texts(spark, texts):
    rows = [(i, "\n ".join(words) + "\t") for i, words in enumerate(texts)] + [(None, None), (7, "é é " * 6)]
    docs = spark.createDataFrame(rows, "key int, text string").withColumn("runs", F.lit("a column of that name"))
    found = runs.collapse_runs(docs.repartition(3), "key").withColumn("best", runs.strongest_run("runs")).collect()
    assert len(found) == len(rows)
    for row in found:
        if row.id is None:
            assert (row.runs, row.collapsed, row.best) == ([], "", None)
        elif row.collapsed != "é é":
            words = texts[row.id]
            want = sorted(_every_run(words), key=lambda r: (r[0], r[2]))
            assert [tuple(r) for r in row.runs] == want
            dropped = {i for start, length, period in want for i in range(start + period, start + length)}
            assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
            assert (tuple(row.best) if row.best else None) == max(want, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=None)
    assert runs.collapse_runs(docs.limit(0), "key").count() == 0

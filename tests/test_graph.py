"""Connected components of long chains, stars and single nodes."""

from __future__ import annotations

import random

from slotmetrics.operators import graph


def test_long_descending_chain_is_one_group_in_few_rounds(spark, monkeypatch):
    rounds = []
    one_round = graph._large_star
    monkeypatch.setattr(graph, "_large_star", lambda edges: rounds.append(1) or one_round(edges))
    chain = spark.createDataFrame([(f"h{i:04}", f"h{i + 1:04}") for i in reversed(range(999))], "a string, b string")
    nodes = spark.createDataFrame([(f"h{i:04}",) for i in range(1000)] + [("alone",)], "node string")
    found = graph.connected_components(nodes, chain).collect()
    assert len(found) == 1001
    assert {r.component for r in found if r.node != "alone"} == {"h0000"}
    assert len(rounds) <= 24


def test_random_graph(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(180)]
    least = list(range(300))
    for _ in range(300):
        for a, b in edges:
            least[a] = least[b] = min(least[a], least[b])
    nodes = spark.range(300).withColumnRenamed("id", "node")
    found = graph.connected_components(nodes, spark.createDataFrame(edges, "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == dict(enumerate(least))

"""Distributed algorithms checked against brute force on small random inputs:
double bookings, exact medians, sketch quantiles and connected components."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest

from slotmetrics.operators.graph import connected_components, star_edges
from slotmetrics.operators.organizers import organizer_overlaps
from slotmetrics.operators.quantiles import approx_quantiles, exact_median

T0 = dt.datetime(2025, 3, 1, 20, 0)


def _meetings(seed: int):
    rnd = random.Random(seed)
    rows = []
    for i in range(300):
        org = rnd.choice(["a@x", "a@x", "a@x", "b@x", "c@x", None])
        start = T0 + dt.timedelta(minutes=15 * rnd.randrange(0, 400))
        length = dt.timedelta(minutes=rnd.choice([0, 15, 30, 45, 60, 240, -30]))
        rows.append((f"m{i}", org, start, start + length))
    # Touching meetings do not overlap; one meeting crosses several midnights.
    rows.append(("touch1", "d@x", T0, T0 + dt.timedelta(minutes=30)))
    rows.append(("touch2", "d@x", T0 + dt.timedelta(minutes=30), T0 + dt.timedelta(hours=1)))
    rows.append(("long", "e@x", T0, T0 + dt.timedelta(days=3)))
    rows.append(("inside", "e@x", T0 + dt.timedelta(days=2), T0 + dt.timedelta(days=2, hours=1)))
    return rows


def _brute_overlaps(rows):
    valid = [r for r in rows if r[1] is not None and r[3] > r[2]]
    out = {}
    for org in {r[1] for r in valid}:
        mine = [r for r in valid if r[1] == org]
        overlapping = sum(
            1 for a in mine if any(b[0] != a[0] and a[2] < b[3] and b[2] < a[3] for b in mine)
        )
        peak = max(sum(1 for b in mine if b[2] <= a[2] < b[3]) for a in mine)
        out[org] = (len(mine), overlapping, peak)
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_overlaps_match_brute_force(spark, seed):
    rows = _meetings(seed)
    fact = spark.createDataFrame(rows, "event_id string, organizer_email string, start_time timestamp, end_time timestamp")
    got = {r.organizer_email: (r.meetings, r.overlapping_meetings, r.max_concurrent) for r in organizer_overlaps(fact).collect()}
    want = _brute_overlaps(rows)
    assert got == want
    assert got["d@x"] == (2, 0, 1)
    assert got["e@x"] == (2, 2, 2)


def test_a_meeting_that_never_ends_is_two_rows(spark):
    # Made-up end times centuries ahead, as a wrong entry would have.
    rows = [("m1", "a@x", dt.datetime(2025, 3, 1, 9), dt.datetime(9999, 1, 1)), ("m2", "a@x", dt.datetime(2025, 3, 2, 9), dt.datetime(2025, 3, 2, 10)),
            ("m3", "b@x", dt.datetime(1960, 3, 1, 9), dt.datetime(2900, 1, 1)), ("m4", "b@x", dt.datetime(2900, 1, 1), dt.datetime(2900, 1, 2))]
    fact = spark.createDataFrame(rows, "event_id string, organizer_email string, start_time timestamp, end_time timestamp")
    got = {tuple(r) for r in organizer_overlaps(fact).collect()}
    assert got == {("a@x", 2, 2, 2), ("b@x", 2, 0, 1)}


def test_exact_median_matches_numpy(spark):
    rnd = random.Random(7)
    rows = [("hot", rnd.gauss(0, 50)) for _ in range(5000)]
    rows += [("tie", float(v)) for v in [1, 1, 2, 2, 2, 3, 9, 9]]
    rows += [("one", 4.5), ("even", 1.0), ("even", 2.0), ("null", None)]
    rows += [(f"g{k}", rnd.random() * 100) for k in range(40) for _ in range(rnd.randrange(1, 30))]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.median for r in exact_median(df, "g", "v").collect()}
    groups: dict[str, list[float]] = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, values in groups.items():
        assert math.isclose(got[g], float(np.median(values)), rel_tol=1e-12, abs_tol=1e-12), g


def test_exact_median_narrowing_rounds_match_numpy(spark):
    # Tiny bins and rank limit force several histogram rounds on every group.
    rnd = random.Random(11)
    rows = [("hot", rnd.expovariate(0.01)) for _ in range(3000)]
    rows += [("ties", float(v)) for v in [5.0] * 400 + [1.0] * 10 + [7.0] * 390]
    rows += [("spread", v) for v in [1e-300, 1e300, -1e300, 0.0, 1e-12, 2e-12] * 7]
    rows += [(None, float(v)) for v in range(51)]
    rows += [("two", 1.0), ("two", 1.0 + 2**-40)]
    # Middle ranks on two values with many copies each; a range whose width overflows.
    rows += [("straddle", 0.0)] * 20 + [("straddle", 1.0)] * 20
    rows += [("huge", v) for v in [1.7e308, -1.7e308, 0.0, 1.0, 2.0, 3.0] * 5]
    rows += [("infs", v) for v in [-math.inf] * 3 + [2.0, 3.0] * 6 + [math.inf] * 4]
    rows += [("inf_end", v) for v in [1.0, math.inf, math.inf]]
    rows += [("low_end", v) for v in [-math.inf] * 15 + [4.0, 8.0] * 8]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.median for r in exact_median(df, "g", "v", bins=4, rank_limit=10).collect()}
    groups: dict[str | None, list[float]] = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, values in groups.items():
        assert got[g] == float(np.median(values)), g


def test_exact_median_orders_nan_last(spark):
    rows = [("a", 1.0), ("a", 2.0), ("a", math.nan), ("b", math.nan), ("c", -math.inf), ("c", math.inf)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.median for r in exact_median(df, "g", "v").collect()}
    assert got["a"] == 2.0
    assert math.isnan(got["b"]) and math.isnan(got["c"])


def test_sketch_quantiles_within_one_percent_of_rank(spark):
    rnd = random.Random(3)
    rows = [("a", rnd.expovariate(0.1)) for _ in range(20000)] + [("b", float(rnd.randrange(0, 5))) for _ in range(500)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r for r in approx_quantiles(df, "g", "v", {"p50": 0.5, "p90": 0.9}, "n").collect()}
    for g in ("a", "b"):
        values = sorted(v for k, v in rows if k == g)
        n = len(values)
        assert got[g].n == n
        for name, q in (("p50", 0.5), ("p90", 0.9)):
            lo = values[min(max(math.floor((q - 0.01) * n), 1), n) - 1]
            hi = values[min(max(math.ceil((q + 0.01) * n), 1), n) - 1]
            assert lo <= getattr(got[g], name) <= hi


def test_components_match_union_find(spark):
    rnd = random.Random(11)
    people = [f"p{i:02d}" for i in range(60)]
    groups = []
    for e in range(45):
        size = rnd.choice([1, 1, 2, 2, 3])
        groups.extend((f"ev{e}", person) for person in rnd.sample(people[:50], size))
    groups.append(("ev-null", None))
    members = spark.createDataFrame(groups, "event string, user_email string")
    nodes = members.where("user_email IS NOT NULL").selectExpr("user_email AS node").distinct()
    got = {r.node: r.component for r in connected_components(nodes, star_edges(members, ["event"], "user_email")).collect()}

    parent = {p: p for _, p in groups if p is not None}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_event: dict[str, list[str]] = {}
    for e, p in groups:
        if p is not None:
            by_event.setdefault(e, []).append(p)
    for ps in by_event.values():
        for p in ps[1:]:
            ra, rb = find(ps[0]), find(p)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    want = {}
    for p in parent:
        root = find(p)
        want[p] = min(q for q in parent if find(q) == root)
    assert got == want

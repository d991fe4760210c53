"""Versions of events and the incrementally kept bookings fact, against plain Python and full rebuilds."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from slotmetrics.operators.history import merge_event_rows, read_current_events, version_history
from slotmetrics.operators.silver import event_pages_to_silver
from slotmetrics.operators.star import event_type_dim, scheduled_events_fact
from slotmetrics.plans.history import merge_event_pages, read_bookings_fact
from slotmetrics.plans.refresh import FACT_COLUMNS
from slotmetrics.schemas import EVENT_PAGE_DDL, EVENT_TYPE_MAP_DDL


def _pages(rng: random.Random, count: int) -> list[tuple]:
    """Made-up pages over a few days, in which events come again with another state."""
    pages = []
    for n in range(count):
        day = rng.randrange(6)
        folder = f"raw/2025/0{3 + day // 3}/0{1 + day}/run=1" if day < 5 else "raw/unknown"
        events = [
            {"uri": rng.choice([None, *(f"e{i}" for i in range(24))]), "status": rng.choice(["active", "active", "canceled", None]),
             "event_type": rng.choice(["t1", "t1", "t2", "gone"]), "created_at": "2025-03-01T06:00:00Z", "name": f"{n}"}
            for _ in range(rng.randrange(4))
        ]
        pages.append((f"{folder}/page_{n}.json", events or None, None))
    return pages


def test_fact_stays_equal_to_a_rebuild(spark, scratch):
    rng = random.Random(5)
    pages = spark.createDataFrame(_pages(rng, 40), f"source_file string, {EVENT_PAGE_DDL}").withColumn("batch", F.pmod(F.xxhash64("source_file"), F.lit(5))).cache()
    dim = event_type_dim(spark.createDataFrame([("t1", "fb", "c"), ("t2", None, None)], EVENT_TYPE_MAP_DDL))
    merged = set()
    for batch in (3, 0, 3, 4, 1, 2, 0):
        path = f"{scratch}/fact"
        days = merge_event_pages(pages.where(F.col("batch") == batch).drop("batch"), dim, path)
        assert days == 0 or batch not in merged
        merged.add(batch)
        found = read_bookings_fact(spark, path)
        whole = scheduled_events_fact(event_pages_to_silver(pages.where(F.col("batch").isin(merged))), dim).select(*FACT_COLUMNS)
        assert sorted(map(str, found.collect())) == sorted(map(str, whole.collect()))
    assert whole.count() > 3


def test_a_merge_that_broke_off_is_made_good(spark, scratch):
    row = lambda day, name: ("e", dt.date(2025, 3, day), "f", 0, name)
    schema = "event_id string, ingestion_date date, source_file string, pos int, name string"
    path = f"{scratch}/rows"
    merge_event_rows(spark.createDataFrame([row(1, "old")], schema), path)
    # As if only the new day had been replaced, and the old one had kept its mark.
    spark.createDataFrame([(*row(2, "new"), True)], f"{schema}, current boolean").write.mode("append").partitionBy("ingestion_date").parquet(path)
    assert read_current_events(spark, path).count() == 2
    merge_event_rows(spark.createDataFrame([row(2, "new")], schema), path)
    assert [r.name for r in read_current_events(spark, path).collect()] == ["new"]


def test_versions_follow_the_days(spark):
    rng = random.Random(6)
    states = ["active", "canceled", None]
    rows = [(f"e{rng.randrange(9)}", dt.date(2025, 3, 1 + rng.randrange(12)), f"f{rng.randrange(3)}", i, rng.choice(states)) for i in range(160)]
    rows += [(None, dt.date(2025, 3, 1), "f", 0, "active"), ("e1", None, "f", 0, "active")]
    frame = spark.createDataFrame(rows, "event_id string, ingestion_date date, source_file string, pos int, status string")
    frame = frame.select("*", *[F.lit(None).cast("timestamp").alias(c) for c in ("start_time", "end_time")], *[F.lit("x").alias(c) for c in ("event_type_uri", "organizer_email")])
    expected = []
    for event in sorted({r[0] for r in rows if r[0]}):
        own = [r for r in rows if r[0] == event and r[1]]
        changes = []
        for day in sorted({r[1] for r in own}):
            state = max((r for r in own if r[1] == day), key=lambda r: r[2:4])[4]
            if not changes or changes[-1][1] != state:
                changes.append((day, state))
        ends = [day for day, _ in changes[1:]] + [None]
        expected += [(event, n, day, end, state) for n, ((day, state), end) in enumerate(zip(changes, ends), 1)]
    found = version_history(frame).select("event_id", "version", "valid_from", "valid_to", "status").collect()
    assert sorted(map(tuple, found), key=lambda r: r[:2]) == expected

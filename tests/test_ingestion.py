"""Cursor runs over a hand-built listing: one run, a series of runs, and the
backfill of many runs checked against making each run by itself."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from slotmetrics.operators import ingestion
from slotmetrics.schemas import EVENT_DETAIL_DDL, EVENT_PAGE_DDL

UTC = dt.timezone.utc
DAY = dt.datetime(2025, 3, 1, tzinfo=UTC)


def _event(i: int, created: str | None, status: str = "active"):
    return (f"ev{i}", f"Call {i}", status, "2025-03-10T10:00:00Z", "2025-03-10T10:30:00Z", "type/a", created,
            None, [(f"host{i % 2}@x", "Host")], None)


def _fixture(spark):
    created = {}
    for i in range(24):
        created[i] = (DAY + dt.timedelta(hours=2 * i, minutes=7 * i)).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    created[5] = "not a time"
    created[9] = None
    events = [_event(i, created[i]) for i in range(24)]
    listing = spark.createDataFrame(
        [(1, events[:12], (None,)), (2, events[12:], (None,))], f"page bigint, {EVENT_PAGE_DDL}"
    )
    # ev7 has no detail row at all and ev15 only an empty one; the rest have details.
    details = [(f"ev{i}", _event(i, created[i], "canceled" if i % 4 == 0 else "active")) for i in range(24) if i not in (7, 15)]
    details.append(("ev15", None))
    return listing, spark.createDataFrame(details, EVENT_DETAIL_DDL)


def test_single_run_stops_at_the_first_missing_detail(spark, scratch):
    listing, details = _fixture(spark)
    run = ingestion.ingest_events_incrementally(listing, details, f"{scratch}/pages", f"{scratch}/state", DAY + dt.timedelta(days=3))
    landed = {r.uri for r in run.landed.collect()}
    assert "ev7" not in landed and "ev15" not in landed and "ev5" not in landed and "ev9" not in landed
    assert len(landed) == 20
    assert run.missing == 2
    ev6 = run.landed.where("uri = 'ev6'").select("listed_created_at").first()[0]
    assert ingestion.read_cursor(spark, f"{scratch}/state") == ingestion.as_utc(ev6)
    reasons = {r.uri: r.reason for r in ingestion.missing_details(ingestion.listed_events(listing), details, None).collect()}
    assert reasons == {"ev7": "absent", "ev15": "empty"}
    pages = spark.read.json(f"{scratch}/pages")
    assert pages.select(F.sum("event_count")).first()[0] == 20


def test_second_run_lands_only_after_the_cursor(spark, scratch):
    listing, details = _fixture(spark)
    first = ingestion.ingest_events_incrementally(listing, details, f"{scratch}/pages", f"{scratch}/state", DAY + dt.timedelta(days=3))
    second = ingestion.ingest_events_incrementally(listing, details, f"{scratch}/pages", f"{scratch}/state", DAY + dt.timedelta(days=3, hours=4))
    assert second.cursor_before == first.cursor_after
    again = {r.uri for r in second.landed.collect()}
    assert all(int(u[2:]) > 7 for u in again)


def test_each_run_reports_what_lacks_detail(spark, scratch):
    listing, details = _fixture(spark)
    for hours in (0, 4):
        ingestion.ingest_events_incrementally(listing, details, f"{scratch}/pages", f"{scratch}/state", DAY + dt.timedelta(days=3, hours=hours), reports=f"{scratch}/runs")
    reports = spark.read.parquet(f"{scratch}/runs").orderBy("run_id").collect()
    assert [(r.landed, r.missing_detail) for r in reports] == [(20, 2), (14, 2)]
    assert reports[0].cursor_before is None and reports[0].cursor_after == reports[1].cursor_before
    assert not ingestion.ingest_events_incrementally(listing.limit(0), details, f"{scratch}/pages", f"{scratch}/state", DAY, reports=f"{scratch}/runs").missing
    assert spark.read.parquet(f"{scratch}/runs").count() == 2


def test_nothing_new_writes_nothing(spark, scratch):
    listing, details = _fixture(spark)
    empty_details = details.where("uri = 'none'")
    ingestion.store_cursor(spark, f"{scratch}/state", DAY + dt.timedelta(days=30))
    run = ingestion.ingest_events_incrementally(listing, empty_details, f"{scratch}/pages", f"{scratch}/state", DAY + dt.timedelta(days=31))
    assert run.pages_path is None
    assert run.landed.count() == 0


def test_a_backfill_stopped_halfway_equals_running_every_run(spark, scratch):
    listing, details = _fixture(spark)
    first_run = DAY + dt.timedelta(hours=4)
    last_run = DAY + dt.timedelta(days=3)
    every = dt.timedelta(hours=4)
    expected: dict[tuple, list] = {}
    reports = []
    t = first_run
    while t <= last_run:
        run = ingestion.ingest_events_incrementally(listing, details, f"{scratch}/pages", f"{scratch}/state", t, visible_until=t)
        landed = run.landed.collect()
        for r in landed:
            expected.setdefault((r.page, r.pos), []).append(t)
        reports.append((t, run.cursor_before, len(landed) + run.missing, len(landed), run.missing, run.cursor_after))
        t += every

    once, stopped = f"{scratch}/once", f"{scratch}/stopped"
    ingestion.run_backfill(listing, details, once, first_run, last_run, every)
    ingestion.run_backfill(listing, details, stopped, first_run, DAY + dt.timedelta(hours=20), every, runs_at_once=3)
    assert spark.read.parquet(f"{stopped}/runs").count() == 5
    # It was stopped while it landed the next runs: their pages are there, but not their reports.
    ingestion.run_backfill(listing, details, f"{scratch}/other", DAY + dt.timedelta(hours=24), last_run, every, runs_at_once=99)
    spark.read.parquet(f"{scratch}/other/landings").drop("from_run").write.parquet(f"{stopped}/landings/from_run=20250302T000000Z")
    ingestion.run_backfill(listing, details, stopped, first_run, last_run, every, runs_at_once=99)
    for out in (once, stopped):
        got = {(r.page, r.pos): (ingestion.as_utc(r.first_run_at), r.times_landed) for r in ingestion.backfill_landings(spark, out).collect()}
        assert got == {k: (v[0], len(v)) for k, v in expected.items()}
        runs = spark.read.parquet(f"{out}/runs").orderBy("run_at").collect()
        as_run = [(ingestion.as_utc(r.run_at), ingestion.as_utc(r.cursor_before), r.qualifying, r.landed, r.missing, ingestion.as_utc(r.cursor_after)) for r in runs]
        assert as_run == reports
        gaps = {ingestion.as_utc(r.oldest_missing_at) for r in runs}
        ev7 = listing.selectExpr("explode(collection) e").where("e.uri = 'ev7'").selectExpr("to_timestamp(e.created_at)").first()[0]
        assert gaps == {None, ingestion.as_utc(ev7)}
    pages = spark.read.json(f"{once}/pages")
    assert pages.agg(F.sum("event_count")).first()[0] == len(expected)
    assert pages.select("run_id").distinct().count() == len({runs[0] for runs in expected.values()})

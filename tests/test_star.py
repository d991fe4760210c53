"""Clean events, the dimension and the facts on a hand-built set of pages."""

from __future__ import annotations

import datetime as dt

import pytest

from slotmetrics.operators import kpis, organizers
from slotmetrics.operators.silver import event_pages_to_silver
from slotmetrics.operators.star import DuplicateKeyError, event_type_dim, scheduled_events_fact
from slotmetrics.schemas import EVENT_PAGE_DDL

DIM = [("fb", "facebook", "fb_a"), ("yt", "youtube", "yt_a"), ("tt", "tiktok", "tt_a")]
MAP_DDL = "event_type_uri string, channel string, campaign string"


def event(uri, status, typ, created, start, end, hosts):
    members = None if hosts is None else [(h + "@x", h.title()) for h in hosts]
    return (uri, f"Call {uri}", status, start, end, typ, created, ("zoom", "z"), members, ("cal",))


EVENTS = [
    event("e1", "active", "fb", "2024-03-04T09:00:00Z", "2024-03-05T10:00:00Z", "2024-03-05T10:30:00Z", ["ana", "bo"]),
    event("e2", "active", "fb", "2024-03-04T23:30:00-05:00", "2024-03-06T10:00:50Z", "2024-03-06T10:30:10Z", ["ana"]),
    event("e3", "canceled", "yt", "2024-03-04T12:00:00Z", "2024-03-07T15:00:00Z", "2024-03-07T16:00:00Z", ["bo"]),
    event("e4", "active", "yt", "2024-03-07T08:00:00Z", "2024-03-10T15:00:00Z", "2024-03-10T15:45:00Z", []),
    event("e5", "active", "other", "2024-03-07T09:00:00Z", "2024-03-11T09:00:00Z", "2024-03-11T09:15:00Z", ["bo"]),
    event("e6", "active", "fb", "2024-03-07T10:00:00Z", "2024-03-12T10:00:00Z", "2024-03-12T11:00:00Z", ["bo"]),
]

# e6 lands again in a later run, canceled: its newest state is canceled.
E6_CANCELED = event("e6", "canceled", "fb", "2024-03-07T10:00:00Z", "2024-03-12T10:00:00Z", "2024-03-12T11:00:00Z", ["bo"])


@pytest.fixture()
def pages(spark):
    rows = [
        ("raw/historical/2024/03/07/run=20240307T120000Z/page_1.json", EVENTS, (None,)),
        ("raw/historical/2024/03/08/run=20240308T000000Z/page_1.json", [E6_CANCELED], (None,)),
        ("raw/historical/2024/03/08/run=20240308T040000Z/page_1.json", [], (None,)),
        ("raw/historical/2024/03/08/run=20240308T080000Z/page_1.json", None, (None,)),
    ]
    return spark.createDataFrame(rows, f"source_file string, {EVENT_PAGE_DDL}")


def test_flattening(spark, pages):
    silver = {(r.event_id, r.source_file.split("run=")[1][:9]): r for r in event_pages_to_silver(pages).collect()}
    assert len(silver) == 7
    e2 = silver[("e2", "20240307T")]
    assert e2.duration_minutes == 29
    assert e2.event_created_at == dt.datetime(2024, 3, 5, 4, 30)
    assert silver[("e4", "20240307T")].organizer_email is None
    assert silver[("e1", "20240307T")].organizer_email == "ana@x"
    assert silver[("e1", "20240307T")].ingestion_date == dt.date(2024, 3, 7)


def test_fact_dedups_before_filtering(spark, pages):
    dim = event_type_dim(spark.createDataFrame(DIM, MAP_DDL))
    fact = scheduled_events_fact(event_pages_to_silver(pages), dim)
    rows = {r.event_id: r for r in fact.collect()}
    assert sorted(rows) == ["e1", "e2", "e4"]
    assert rows["e2"].booking_date == dt.date(2024, 3, 5)
    assert rows["e1"].channel == "facebook" and rows["e1"].campaign == "fb_a"


def test_kpis_on_the_fact(spark, pages):
    dim = event_type_dim(spark.createDataFrame(DIM, MAP_DDL))
    fact = scheduled_events_fact(event_pages_to_silver(pages), dim)
    heat = {(r.day_of_week, r.hour): r.bookings for r in kpis.booking_heatmap(fact).collect()}
    assert heat == {(2, 10): 1, (3, 10): 1, (7, 15): 1}
    load = {r.organizer_email: (r.meetings, r.total_minutes) for r in organizers.organizer_load(fact).collect()}
    assert load == {"ana@x": (2, 59), None: (1, 45)}


def test_repeated_event_type_is_refused(spark):
    with pytest.raises(DuplicateKeyError):
        event_type_dim(spark.createDataFrame(DIM + [("fb", "google", None)], MAP_DDL))


def test_cost_per_booking_aggregates_before_joining(spark, pages):
    dim = event_type_dim(spark.createDataFrame(DIM, MAP_DDL))
    fact = scheduled_events_fact(event_pages_to_silver(pages), dim)
    spend = spark.createDataFrame(
        [(dt.date(2024, 3, 4), "facebook", 90.0), (dt.date(2024, 3, 5), "facebook", 60.0),
         (dt.date(2024, 3, 4), "youtube", 40.5), (dt.date(2024, 3, 4), "tiktok", 25.0)],
        "spend_date date, channel string, spend double",
    ).selectExpr("spend_date", "channel", "CAST(spend AS DECIMAL(18,2)) AS spend")
    got = {r.channel: (float(r.total_spend), r.bookings, r.cost_per_booking) for r in kpis.cost_per_booking(spend, fact).collect()}
    assert got == {"facebook": (150.0, 2, 75.0), "youtube": (40.5, 1, 40.5), "tiktok": (25.0, 0, None)}

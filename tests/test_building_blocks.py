"""The small named operators the jobs are built from, on hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from slotmetrics.functions import first_organizer, nested_field, parse_json_body, truncate_to_day
from slotmetrics.operators.ingestion import filter_after_cursor, filter_valid_created_at
from slotmetrics.operators.kpis import slice_bookings
from slotmetrics.operators.spend import SchemaMismatchError, union_with_existing
from slotmetrics.operators.quantiles import exact_median
from slotmetrics.operators.star import filter_active_attributed

UTC = dt.timezone.utc


def test_nested_field_and_first_organizer(spark):
    rows = [
        (("zoom", None), [("a@x", "Ana"), ("b@x", "Bo")]),
        (None, []),
        (("phone", "+1"), None),
    ]
    df = spark.createDataFrame(
        rows, "location struct<type:string,location:string>, members array<struct<user_email:string,user_name:string>>"
    )
    got = df.select(
        nested_field("location", "type").alias("t"),
        nested_field(F.col("location"), "location").alias("l"),
        first_organizer("members").alias("o"),
    ).collect()
    assert [(r.t, r.l, r.o.email, r.o.name) for r in got] == [
        ("zoom", None, "a@x", "Ana"),
        (None, None, None, None),
        ("phone", "+1", None, None),
    ]


def test_truncate_to_day_and_json_body(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2025, 3, 1, 23, 59, 59, tzinfo=UTC), '{"a": 1, "b": "x"}'), (None, "{not json")],
        "t timestamp, body string",
    )
    got = df.select(truncate_to_day("t").alias("d"), parse_json_body("body", "a int, b string").alias("j")).collect()
    assert got[0].d == dt.date(2025, 3, 1) and (got[0].j.a, got[0].j.b) == (1, "x")
    assert got[1].d is None and (got[1].j is None or (got[1].j.a, got[1].j.b) == (None, None))


def test_cursor_filters_are_strict(spark):
    cursor = dt.datetime(2025, 3, 1, 12, tzinfo=UTC)
    df = spark.createDataFrame(
        [("a", cursor), ("b", cursor + dt.timedelta(microseconds=1)), ("c", None), ("d", cursor - dt.timedelta(days=1))],
        "uri string, listed_created_at timestamp",
    )
    valid = filter_valid_created_at(df)
    assert sorted(r.uri for r in valid.collect()) == ["a", "b", "d"]
    assert sorted(r.uri for r in filter_after_cursor(valid, None).collect()) == ["a", "b", "d"]
    assert [r.uri for r in filter_after_cursor(valid, cursor).collect()] == ["b"]


def test_slice_bookings_is_inclusive_and_anded(spark):
    rows = [
        (dt.date(2025, 3, 1), "fb", "fb_a", "ana@x"),
        (dt.date(2025, 3, 3), "fb", "fb_b", "bo@x"),
        (dt.date(2025, 3, 4), "yt", "yt_a", "ana@x"),
        (dt.date(2025, 2, 28), "fb", "fb_a", "ana@x"),
        (None, "fb", "fb_a", None),
    ]
    fact = spark.createDataFrame(rows, "booking_date date, channel string, campaign string, organizer_email string")
    assert slice_bookings(fact).count() == 5
    days = ("2025-03-01", "2025-03-04")
    assert slice_bookings(fact, days).count() == 3
    assert slice_bookings(fact, days, channels=["fb"]).count() == 2
    assert slice_bookings(fact, days, channels=["fb"], organizers=["ana@x"]).count() == 1
    assert slice_bookings(fact, days, campaigns=["yt_a", "fb_b"]).count() == 2


def test_union_with_existing_keeps_duplicates_and_checks_columns(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x")], "k int, v string")
    b = spark.createDataFrame([("x", 1)], "v string, k int")
    assert sorted(union_with_existing(a, b).collect()) == [(1, "x")] * 3
    with pytest.raises(SchemaMismatchError):
        union_with_existing(a, spark.createDataFrame([(1,)], "k int"))


def test_filter_active_attributed(spark):
    df = spark.createDataFrame(
        [("e1", "active", "fb"), ("e2", "canceled", "fb"), ("e3", "active", None), ("e4", None, "yt")],
        "event_id string, status string, channel string",
    )
    assert [r.event_id for r in filter_active_attributed(df).collect()] == ["e1"]


def test_median_leaves_the_choice_of_join_to_spark(spark):
    values = spark.createDataFrame([("a", float(i)) for i in range(10)] + [("b", 3.0)], "g string, v double")
    found = exact_median(values, "g", "v")
    assert "broadcast" not in found._jdf.queryExecution().optimizedPlan().toString().lower()
    assert {r.g: r.median for r in found.collect()} == {"a": 4.5, "b": 3.0}


def test_exploded_pages_read_only_used_fields(spark, scratch):
    from slotmetrics.operators.silver import explode_event_pages
    from slotmetrics.schemas import EVENT_PAGE_DDL

    event = ("u1", "Call", "active", None, None, "fb", "2025-03-01T10:00:00Z", ("zoom", "z"), [("a@x", "Ana")], ("cal",))
    rows = [("2025/03/01/page_1.json", [event, None, event], (None,)), ("2025/03/02/page_1.json", [], (None,))]
    spark.createDataFrame(rows, f"source_file string, {EVENT_PAGE_DDL}").write.parquet(f"{scratch}/pages")
    pages = spark.read.parquet(f"{scratch}/pages")
    used = explode_event_pages(pages).select("pos", F.col("event").getField("status").alias("status"))
    plan = spark._jvm.PythonSQLUtils.explainString(used._jdf.queryExecution(), "formatted")
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schemas == ["ReadSchema: struct<collection:array<struct<uri:string,status:string>>>"]
    assert sorted((r.pos, r.status) for r in used.collect()) == [(0, "active"), (1, None), (2, "active")]


def test_cancellation_notice_takes_first_cancellation_per_invitee(spark):
    from slotmetrics.operators.invitees import cancellation_notice_by_channel

    t = dt.datetime
    rows = [
        # Two copies of one cancellation: the earlier one counts (48 h of notice).
        ("ads", "e1", "a@x", "invitee.canceled", t(2025, 1, 1, 0), t(2025, 1, 3, 0)),
        ("ads", "e1", "a@x", "invitee.canceled", t(2025, 1, 2, 12), t(2025, 1, 3, 0)),
        # Canceled an hour after the meeting began: negative notice, late.
        ("ads", "e2", "b@x", "invitee.canceled", t(2025, 1, 5, 11), t(2025, 1, 5, 10)),
        # No start time: counted, but the notice is unknown.
        ("ads", "e3", "c@x", "invitee.canceled", t(2025, 1, 5, 11), None),
        # Creations are not cancellations.
        ("ads", "e4", "d@x", "invitee.created", t(2025, 1, 5, 11), t(2025, 1, 5, 12)),
        (None, "e5", "e@x", "invitee.canceled", t(2025, 1, 5, 0), t(2025, 1, 5, 6)),
    ]
    fact = spark.createDataFrame(
        rows,
        "channel string, event_id string, invitee_email string, webhook_event string,"
        " webhook_created_at timestamp, start_time timestamp",
    )
    got = {r.channel: r for r in cancellation_notice_by_channel(fact).collect()}
    ads = got["ads"]
    assert (ads.cancellations, ads.known_notice, ads.late_cancellations) == (3, 2, 1)
    assert ads.late_share == pytest.approx(0.5)
    assert ads.avg_notice_hours == pytest.approx((48.0 - 1.0) / 2)
    assert (got[None].cancellations, got[None].late_cancellations) == (1, 1)
    assert got[None].avg_notice_hours == pytest.approx(6.0)


def test_cancellation_rate_by_lead_time_band_edges(spark):
    from slotmetrics.operators.organizers import cancellation_rate_by_lead_time

    t = dt.datetime
    booked = t(2025, 3, 1, 9)
    rows = [
        ("ads", "active", booked, t(2025, 3, 1, 8)),  # starts before booking: first band
        ("ads", "canceled", booked, t(2025, 3, 2, 8, 59)),  # just under a day
        ("ads", "active", booked, t(2025, 3, 2, 9)),  # exactly one day: second band
        ("ads", "canceled", booked, t(2025, 5, 1, 9)),  # two months ahead: open band
        ("ads", "canceled", booked, None),  # no start: left out
        ("ads", "deleted", booked, t(2025, 3, 2, 9)),  # neither kept nor canceled
    ]
    events = spark.createDataFrame(
        rows, "channel string, status string, event_created_at timestamp, start_time timestamp"
    )
    got = {
        (r.band, r.lead_time_band): (r.scheduled, r.canceled, r.cancel_rate)
        for r in cancellation_rate_by_lead_time(events).collect()
    }
    assert got == {
        (1, "under 1 day"): (2, 1, 0.5),
        (2, "1-2 days"): (1, 0, 0.0),
        (7, "30 days or more"): (1, 1, 1.0),
    }

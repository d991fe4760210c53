"""Cover for meetings outside working hours, compared with a search of every quarter of an hour."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from slotmetrics.operators.cover import assign_cover, meetings_needing_cover
from slotmetrics.plans.capacity import meeting_cover_plan

START = dt.datetime(2025, 3, 7, 12)
QUARTER = dt.timedelta(minutes=15)


def _quarters(start, end):
    return {start + i * QUARTER for i in range((end - start) // QUARTER)}


@pytest.mark.parametrize("pool_rows", [5, 200_000])
def test_no_chance_of_cover_is_missed(spark, pool_rows):
    rng = random.Random(pool_rows)
    # Invented shifts and meetings: they overlap, touch, repeat, cross midnight, and some have no length.
    at = lambda most: START + rng.randrange(most) * QUARTER
    shifts = [(rng.choice("abcdef"), begin, begin + rng.randrange(-1, 60) * QUARTER) for begin in (at(300) for _ in range(30))]
    shifts += shifts[:4] + [(None, START, START + QUARTER), ("a", START, None)]
    meetings = [(f"m{i}", begin, begin + rng.randrange(0, 9) * QUARTER, rng.choices(["a", "b", "c", "z", None], k=rng.randrange(3))) for i, begin in enumerate(at(340) for _ in range(150))]
    meetings += [("none", None, START, ["a"]), ("nobody", START, START + QUARTER, None)]
    shift_rows = spark.createDataFrame(shifts, "organizer_email string, starts_at timestamp, ends_at timestamp")
    meeting_rows = spark.createDataFrame(meetings, "event_id string, start_time timestamp, end_time timestamp, hosts array<string>")

    working, busy = {}, {}
    for who, start, end in shifts:
        if who and end and end > start:
            working.setdefault(who, set()).update(_quarters(start, end))
    lasting = {event: (_quarters(start, end), hosts or []) for event, start, end, hosts in meetings if start and end > start}
    for when, hosts in lasting.values():
        for host in hosts:
            busy.setdefault(host, set()).update(when)
    expected = {event for event, (when, hosts) in lasting.items() if working.keys() & set(hosts) and not any(when <= working.get(h, set()) for h in hosts)}

    needing = meetings_needing_cover(meeting_rows, shift_rows)
    assert sorted(r.event_id for r in needing.collect()) == sorted(expected)
    hosted = meeting_rows.select(F.explode("hosts").alias("organizer_email"), "start_time", "end_time")
    found = assign_cover(needing, shift_rows, hosted, pool_rows).collect()
    covers = {r.event_id: r.cover_email for r in found}
    assert len(covers) == len(found) and covers.keys() <= expected
    taken = {}
    for event, who in covers.items():
        when = lasting[event][0]
        assert when <= working[who] - busy.get(who, set()) and not when & taken.get(who, set())
        taken.setdefault(who, set()).update(when)
    left = expected - covers.keys()
    assert covers and left
    for event in left:
        when = lasting[event][0]
        assert all(when & taken.get(who, set()) for who in working if when <= working[who] - busy.get(who, set()))


def test_empty_tables_need_no_cover(spark, data_dir):
    plan = meeting_cover_plan(spark, f"{data_dir}/odd")
    assert plan.columns == ["event_id", "organizer_email", "start_time", "end_time", "cover_email"]
    rows = plan.collect()
    assert len({r.event_id for r in rows}) == len(rows) > 0
    shifts = spark.createDataFrame([], "organizer_email string, starts_at timestamp, ends_at timestamp")
    meetings = spark.createDataFrame([("m", START, START + QUARTER, ["a"])], "event_id string, start_time timestamp, end_time timestamp, hosts array<string>")
    assert meetings_needing_cover(meetings, shifts).collect() == []
    busy = meetings.select(F.explode("hosts").alias("organizer_email"), "start_time", "end_time")
    assert assign_cover(meetings, shifts, busy).collect() == []

"""Working hours against meetings, compared with a search of every quarter of an hour."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from slotmetrics.operators.intervals import organizer_open_slots, organizer_utilization

START = dt.datetime(2025, 3, 7, 12)
QUARTER = dt.timedelta(minutes=15)
SHIFTS = "organizer_email string, starts_at timestamp, ends_at timestamp"
MEETINGS = "organizer_email string, start_time timestamp, end_time timestamp"


def _intervals(rng, most, longest):
    """Invented intervals that overlap, touch, repeat, cross midnight and a week's end, or are faulty."""
    rows = []
    for _ in range(most):
        begin = rng.randrange(400)
        rows.append((rng.choice("abc"), START + begin * QUARTER, START + (begin + rng.randrange(-1, longest)) * QUARTER))
    return rows + rows[:5] + [(None, START, START + QUARTER), ("a", START, None), ("a", None, START)]


def _quarters(rows):
    """Each quarter of an hour inside an interval, by email."""
    return {(who, begin + i * QUARTER) for who, begin, end in rows if who and begin and end for i in range((end - begin) // QUARTER)}


def test_matches_a_search_of_every_quarter(spark):
    rng = random.Random(4)
    shifts, meetings = _intervals(rng, 30, 40), _intervals(rng, 60, 6) + [("d", START, START + QUARTER)]
    working, booked = _quarters(shifts), _quarters(meetings)
    tables = spark.createDataFrame(shifts, SHIFTS), spark.createDataFrame(meetings, MEETINGS)

    def hours(quarters):
        return Counter((who, (t - dt.timedelta(days=t.weekday())).date()) for who, t in quarters)

    total, busy = hours(working), hours(working & booked)
    found = {(r.organizer_email, r.week_start): r for r in organizer_utilization(*tables).collect()}
    assert found.keys() == total.keys() and len({week for _, week in found}) == 2
    for key, row in found.items():
        assert (row.working_hours, row.booked_hours, row.utilization) == (total[key] / 4, busy[key] / 4, busy[key] / total[key])

    free, slots = working - booked, set()
    for who, t in free:
        if (who, t - QUARTER) not in free:
            end = t
            while (who, end) in free:
                end += QUARTER
            if end - t >= 2 * QUARTER:
                slots.add((who, t, end, (end - t) // dt.timedelta(minutes=1)))
    rows = [tuple(r) for r in organizer_open_slots(*tables).collect()]
    assert len(rows) == len(slots) and set(rows) == slots


def test_a_slot_is_as_long_as_the_shifts_that_touch(spark):
    day = dt.datetime(2025, 3, 3)
    at = lambda hour, minute=0, second=0: day + dt.timedelta(hours=hour, minutes=minute, seconds=second)
    shifts = spark.createDataFrame([("a", at(20), at(24)), ("a", at(24), at(28)), ("b", at(9), at(9, 29, 59)), ("c", at(9), at(10))], SHIFTS)
    meetings = spark.createDataFrame([("a", at(21), at(21, 15)), ("c", at(9, 29), at(9, 29, 1))], MEETINGS)
    rows = {tuple(r) for r in organizer_open_slots(shifts, meetings).collect()}
    assert rows == {("a", at(20), at(21), 60), ("a", at(21, 15), at(28), 405), ("c", at(9, 29, 1), at(10), 30)}
    assert not organizer_open_slots(shifts.limit(0), meetings).count() and organizer_utilization(shifts, meetings.limit(0)).count() == 3

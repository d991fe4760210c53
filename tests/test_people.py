"""People by any spelling of their email, and revenue shared over their bookings."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from slotmetrics.operators.people import invitee_profiles, multi_touch_revenue, person_events

FACT = (
    "delivery_id string, webhook_event string, webhook_created_at timestamp, invitee_email string, invitee_created_at timestamp,"
    " invitee_status string, event_id string, channel string"
)


def _at(hour: int) -> dt.datetime:
    return dt.datetime(2025, 3, 1) + dt.timedelta(hours=hour)


def test_spellings_are_one_person(spark):
    # Made-up deliveries of one person, one with only a cancellation, and one without an email.
    rows = [
        ("1", "invitee.created", _at(1), " Ana@X.com", _at(1), "active", "e1", "fb"),
        ("2", "invitee.created", _at(2), "ana@x.com ", _at(0), "active", "e2", "yt"),
        ("3", "invitee.canceled", _at(3), "ANA@x.com", _at(0), "canceled", "e2", "yt"),
        ("4", "invitee.canceled", _at(3), "bo@x.com", _at(3), "canceled", "e1", "fb"),
        ("5", "invitee.created", _at(3), None, _at(3), "active", "e1", "fb"),
        ("6", "invitee.created", _at(4), "École@x.com", None, "active", "e3", None),
    ]
    marks = spark.createDataFrame([("e1", "ana@x.com", "attended"), ("e2", "ana@x.com", "no_show"), ("e9", "ana@x.com", "attended")], "event_id string, person string, outcome string")
    found = {r.person_email: tuple(r)[1:] for r in invitee_profiles(person_events(spark.createDataFrame(rows, FACT)), marks).collect()}
    assert found == {"ana@x.com": (2, 1, 1, 1, _at(0), _at(1), "yt"), "École@x.com": (1, 1, 0, 0, None, None, None)}


def test_revenue_is_shared_over_earlier_bookings(spark):
    rng = random.Random(3)
    # One address books a third of everything, often several times at one instant.
    rows = [(str(i), "invitee.created", _at(1), rng.choice(["hot", f"p{rng.randrange(20)}", f"p{rng.randrange(20)}"]), _at(rng.randrange(60)), "active", f"e{i // 2}", rng.choice(["fb", "yt", None])) for i in range(300)]
    revenue = {f"e{n}": Decimal(rng.randrange(-50, 500)) for n in range(0, 150, 2)} | {"elsewhere": Decimal(9)}
    touches = {}
    for key, _, _, person, at, _, event, channel in rows:
        touches[person, event] = min(touches.get((person, event), (at, key, channel)), (at, key, channel))
    people = defaultdict(int)
    for _, event in touches:
        people[event] += 1
    own, credited = defaultdict(float), defaultdict(float)
    for (person, event), (at, _, channel) in touches.items():
        part = float(revenue.get(event, 0)) / people[event]
        own[channel] += part
        earlier = [c for (p, _), (t, _, c) in touches.items() if p == person and t <= at]
        for c in earlier:
            credited[c] += part / len(earlier)
    found = multi_touch_revenue(person_events(spark.createDataFrame(rows, FACT)), spark.createDataFrame(list(revenue.items()), "event_id string, revenue decimal(12,2)"))
    found = {r.channel: r for r in found.collect()}
    assert set(found) == {"fb", "yt", None}
    assert sum(r.touches for r in found.values()) == len(touches)
    for channel, r in found.items():
        assert (r.own_revenue, r.credited_revenue) == (pytest.approx(own[channel]), pytest.approx(credited[channel]))

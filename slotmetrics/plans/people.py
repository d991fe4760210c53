"""Jobs about the people who book: their profiles, and the channels that led to their revenue."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotmetrics.operators import people
from slotmetrics.plans.inputs import INVITEE_FACT_CTES, invitee_fact
from slotmetrics.plans.outcomes import marks_in_force, revenue_by_event
from slotmetrics.sources.tables import read_table


def invitee_profiles(spark: SparkSession, root: str) -> DataFrame:
    """One profile per person who booked: bookings, attendance, period and first channel."""
    marks = read_table(spark, root, "meeting_outcomes").where(F.col("invitee_email").isNotNull())
    return people.invitee_profiles(people.person_events(invitee_fact(spark, root)), marks_in_force(marks, people.person_email(F.col("invitee_email"))))


def multi_touch_revenue_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Revenue credited to all channels a customer had booked through by then."""
    return people.multi_touch_revenue(people.person_events(invitee_fact(spark, root)), revenue_by_event(read_table(spark, root, "booking_values")))


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB dialect) over views named after the raw tables.

_PERSON = f"translate(trim(invitee_email, ' '), '{ascii_uppercase}', '{ascii_lowercase}')"

_PERSON_CTES = INVITEE_FACT_CTES + f""",
of_person AS (SELECT *, {_PERSON} AS person_email FROM invitee_fact WHERE invitee_email IS NOT NULL AND event_id IS NOT NULL),
bookings AS (SELECT * FROM of_person WHERE webhook_event = 'invitee.created'),
touches AS (
  SELECT person_email, event_id, invitee_created_at AS t, channel FROM bookings WHERE invitee_created_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY person_email, event_id ORDER BY invitee_created_at, webhook_created_at NULLS LAST, delivery_id) = 1
)"""

INVITEE_PROFILES_SQL = "WITH " + _PERSON_CTES + f""",
state AS (
  SELECT person_email, event_id, invitee_status FROM of_person
  QUALIFY row_number() OVER (PARTITION BY person_email, event_id ORDER BY webhook_created_at DESC NULLS LAST,
    coalesce(webhook_event = 'invitee.canceled', false) DESC, delivery_id DESC) = 1
),
marks AS (
  SELECT {_PERSON} AS person_email, event_uri AS event_id, outcome FROM meeting_outcomes
  WHERE outcome IN ('attended', 'no_show') AND invitee_email IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY {_PERSON}, event_uri ORDER BY recorded_at DESC NULLS LAST, outcome_id DESC) = 1
),
first AS (
  SELECT person_email, channel FROM bookings WHERE invitee_created_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY person_email ORDER BY invitee_created_at, webhook_created_at NULLS LAST, delivery_id) = 1
),
events AS (SELECT person_email, event_id, min(invitee_created_at) AS lo, max(invitee_created_at) AS hi FROM bookings GROUP BY ALL)
SELECT e.person_email, count(*) AS bookings, count(*) FILTER (WHERE s.invitee_status = 'active') AS live_bookings,
       count(*) FILTER (WHERE m.outcome = 'attended') AS attended, count(*) FILTER (WHERE m.outcome = 'no_show') AS no_shows,
       min(e.lo) AS first_booked_at, max(e.hi) AS last_booked_at, any_value(f.channel) AS first_channel
FROM events e JOIN state s USING (person_email, event_id) LEFT JOIN marks m USING (person_email, event_id) LEFT JOIN first f USING (person_email)
GROUP BY e.person_email
"""

MULTI_TOUCH_REVENUE_BY_CHANNEL_SQL = "WITH " + _PERSON_CTES + """,
revenue AS (SELECT event_uri AS event_id, CAST(sum(amount) AS DOUBLE) AS revenue FROM booking_values GROUP BY event_uri),
parts AS (
  SELECT t.*, coalesce(r.revenue, 0) / count(*) OVER (PARTITION BY t.event_id) AS part
  FROM touches t LEFT JOIN revenue r USING (event_id)
),
credits AS (
  SELECT b.channel, sum(a.part / a.upto) AS credit
  FROM (SELECT *, count(*) OVER (PARTITION BY person_email ORDER BY t) AS upto FROM parts) a
  JOIN parts b ON a.person_email = b.person_email AND b.t <= a.t GROUP BY b.channel
)
SELECT p.channel, count(*) AS touches, sum(p.part) AS own_revenue, any_value(c.credit) AS credited_revenue
FROM parts p JOIN credits c ON c.channel IS NOT DISTINCT FROM p.channel GROUP BY p.channel
"""

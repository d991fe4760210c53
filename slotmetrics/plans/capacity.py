"""Staff capacity: how much of the working hours is booked, and where there is room."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotmetrics.operators import cover, intervals
from slotmetrics.plans.inputs import BOOKING_FACT_CTES, hosted_events, newest_events
from slotmetrics.session import cut_lineage
from slotmetrics.sources.tables import read_table


def organizer_utilization(spark: SparkSession, root: str) -> DataFrame:
    """Share of each organizer's working hours that are booked, per week.

    Only meetings they organize count, not those they co-host."""
    meetings = newest_events(spark, root).where("status = 'active'")
    return intervals.organizer_utilization(read_table(spark, root, "staff_hours"), meetings)


def organizer_open_slots(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of at least 30 minutes in working hours without a meeting they host or co-host."""
    meetings = hosted_events(spark, root).where("status = 'active'")
    busy = meetings.select(F.explode("hosts").alias("organizer_email"), "start_time", "end_time")
    return intervals.organizer_open_slots(read_table(spark, root, "staff_hours"), busy)


def meeting_cover_plan(spark: SparkSession, root: str) -> DataFrame:
    """A free colleague for each meeting outside its hosts' working hours, such as during leave.

    Staff stay busy with meetings they host, even with those that someone else covers.  Where
    nobody is free ``cover_email`` is NULL.
    """
    shifts = read_table(spark, root, "staff_hours")
    active = hosted_events(spark, root).where("status = 'active'")
    meetings = cut_lineage(active.select("event_id", "organizer_email", "start_time", "end_time", "hosts"))
    needing = cut_lineage(cover.meetings_needing_cover(meetings, shifts).drop("hosts"))
    busy = meetings.select(F.explode("hosts").alias("organizer_email"), "start_time", "end_time")
    return needing.join(cover.assign_cover(needing, shifts, busy), "event_id", "left")


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB dialect) over views named after the raw tables.

# Every stretch between two instants of an organizer, with the shifts and meetings in progress.
_STRETCHES_CTES = """
marks AS (
  SELECT organizer_email, timezone('UTC', starts_at) AS s, timezone('UTC', ends_at) AS e, 1 AS shift, 0 AS meeting FROM staff_hours
  UNION ALL SELECT organizer_email, start_time, end_time, 0, 1 FROM busy
),
steps AS (
  SELECT organizer_email, s AS t, shift, meeting FROM marks WHERE organizer_email IS NOT NULL AND e > s
  UNION ALL SELECT organizer_email, e, -shift, -meeting FROM marks WHERE organizer_email IS NOT NULL AND e > s
),
stretches AS (
  SELECT organizer_email, t, lead(t) OVER w AS until, sum(sum(shift)) OVER w > 0 AS working, sum(sum(meeting)) OVER w > 0 AS booked
  FROM steps GROUP BY organizer_email, t WINDOW w AS (PARTITION BY organizer_email ORDER BY t)
)"""

ORGANIZER_UTILIZATION_SQL = "WITH " + BOOKING_FACT_CTES + """,
busy AS (SELECT organizer_email, start_time, end_time FROM newest_events WHERE status = 'active'),
""" + _STRETCHES_CTES + """,
weekly AS (
  SELECT *, unnest(generate_series(date_trunc('week', t), until - INTERVAL 1 MICROSECOND, INTERVAL 7 DAY)) AS week
  FROM stretches WHERE working
),
cut AS (SELECT *, epoch_us(least(until, week + INTERVAL 7 DAY)) - epoch_us(greatest(t, week)) AS us FROM weekly)
SELECT CAST(week AS DATE) AS week_start, organizer_email, sum(us) / 3.6e9 AS working_hours,
       coalesce(sum(us) FILTER (WHERE booked), 0) / 3.6e9 AS booked_hours,
       coalesce(sum(us) FILTER (WHERE booked), 0) / sum(us) AS utilization
FROM cut GROUP BY ALL
"""

ORGANIZER_OPEN_SLOTS_SQL = "WITH " + BOOKING_FACT_CTES + """,
busy AS (
  SELECT unnest(e.event_memberships).user_email AS organizer_email, start_time, end_time
  FROM newest_events n JOIN page_elements p ON p.source_file = n.source_file AND p.pos = n.pos
  WHERE n.status = 'active'
),
""" + _STRETCHES_CTES + """,
breaks AS (
  SELECT *, coalesce(lag(until) OVER (PARTITION BY organizer_email ORDER BY t) <> t, true) AS breaks
  FROM stretches WHERE working AND NOT booked
),
numbered AS (SELECT *, count(*) FILTER (WHERE breaks) OVER (PARTITION BY organizer_email ORDER BY t) AS slot FROM breaks)
SELECT organizer_email, min(t) AS slot_start, max(until) AS slot_end, CAST(date_sub('minute', min(t), max(until)) AS BIGINT) AS slot_minutes
FROM numbered GROUP BY organizer_email, slot HAVING max(until) - min(t) >= INTERVAL 30 MINUTE
"""

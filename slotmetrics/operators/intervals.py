"""Intervals of time per key, swept in time order: shifts, meetings, and what they leave free.

Intervals are half open, [start, end), and times are whole microseconds.  Each interval adds one
at its start and takes one away at its end, so the running sum over a key's instants is the number
in progress, however long an interval lasts and however many overlap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MINUTE_US = 60_000_000
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US
WEEK_US = 7 * DAY_US


def floor_to(t: Column, unit: int) -> Column:
    """The last whole multiple of ``unit`` at or before ``t``, also for times before 1970."""
    return t - F.pmod(t, F.lit(unit))


def monday(t: Column) -> Column:
    """The start of the UTC week of ``t``; 1970 began on a Thursday."""
    return floor_to(t + 3 * DAY_US, WEEK_US) - 3 * DAY_US


def in_time_order(instants: DataFrame, key: str, counts: Sequence[str] = ()) -> DataFrame:
    """``instants`` with ``next_t``, the key's next instant, and a running sum per column of ``counts``.

    ``instants`` has one row per ``key`` and ``t``.  The sum of ``name`` up to and with ``t`` is
    ``name_now``.  Both are taken in two levels, so that no task sorts a key's whole history: within
    an hour over its instants, and over the hours' totals, of which a key has no more than the
    calendar.
    """
    timed = instants.withColumn("_hour", floor_to(F.col("t"), HOUR_US))
    by_hour = Window.partitionBy(key).orderBy("_hour")
    earlier = by_hour.rowsBetween(Window.unboundedPreceding, -1)
    hours = timed.groupBy(key, "_hour").agg(F.min("t").alias("_first"), *[F.sum(c).alias(f"_{c}") for c in counts])
    hours = hours.select(
        key,
        "_hour",
        F.lead("_first").over(by_hour).alias("_later"),
        *[F.coalesce(F.sum(f"_{c}").over(earlier), F.lit(0)).alias(f"_{c}") for c in counts],
    )
    within = Window.partitionBy(key, "_hour").orderBy("t")
    so_far = within.rowsBetween(Window.unboundedPreceding, 0)
    return timed.join(hours, [key, "_hour"]).select(
        *instants.columns,
        F.coalesce(F.lead("t").over(within), "_later").alias("next_t"),
        *[(F.col(f"_{c}") + F.sum(c).over(so_far)).alias(f"{c}_now") for c in counts],
    )


def changes(intervals: DataFrame, key: str, start: str, end: str, kind: str, kinds: Sequence[str]) -> DataFrame:
    """Two rows per interval: +1 at its start and -1 at its end in column ``kind``, 0 in the other ``kinds``.

    Intervals without a key or an end, or that do not end after they start, are left out.
    """
    whole = intervals.select(F.col(key), F.unix_micros(start).alias("_s"), F.unix_micros(end).alias("_e"))
    whole = whole.where(F.col(key).isNotNull() & (F.col("_e") > F.col("_s")))
    steps = [F.struct(F.col(t).alias("t"), *[F.lit(step if k == kind else 0).alias(k) for k in kinds]) for t, step in (("_s", 1), ("_e", -1))]
    return whole.select(key, F.inline(F.array(*steps)))


def staff_time(shifts: DataFrame, meetings: DataFrame) -> DataFrame:
    """Each organizer's time, cut wherever a shift or a meeting starts or ends.

    ``shifts`` has organizer_email, starts_at and ends_at, ``meetings`` organizer_email, start_time
    and end_time.  One row per instant ``t`` and the stretch up to ``next_t``, with the shifts and
    meetings in progress (``shifts_now``, ``meetings_now``) and their changes at ``t``.
    """
    kinds = ["shifts", "meetings"]
    both = changes(shifts, "organizer_email", "starts_at", "ends_at", "shifts", kinds).unionByName(
        changes(meetings, "organizer_email", "start_time", "end_time", "meetings", kinds)
    )
    instants = both.groupBy("organizer_email", "t").agg(*[F.sum(k).alias(k) for k in kinds])
    return in_time_order(instants, "organizer_email", kinds)


def organizer_utilization(shifts: DataFrame, meetings: DataFrame) -> DataFrame:
    """Working and booked hours per organizer and Monday-based UTC week, and their ratio.

    Time counts once however many shifts or meetings cover it, and as booked only within a shift.
    """
    working = staff_time(shifts, meetings).where("shifts_now > 0")
    last_week = monday(F.col("next_t") - 1)
    weekly = working.select("*", F.explode(F.sequence(monday(F.col("t")), last_week, F.lit(WEEK_US))).alias("week"))
    length = F.least("next_t", F.col("week") + WEEK_US) - F.greatest("t", "week")
    total = weekly.groupBy(F.to_date(F.timestamp_micros("week")).alias("week_start"), "organizer_email").agg(
        F.sum(length).alias("_working"), F.sum(F.when(F.col("meetings_now") > 0, length).otherwise(0)).alias("_booked")
    )
    return total.select(
        "week_start",
        "organizer_email",
        (F.col("_working") / HOUR_US).alias("working_hours"),
        (F.col("_booked") / HOUR_US).alias("booked_hours"),
        (F.col("_booked") / F.col("_working")).alias("utilization"),
    )


def organizer_open_slots(shifts: DataFrame, meetings: DataFrame, least_minutes: int = 30) -> DataFrame:
    """Stretches inside a shift and outside all meetings, each as long as possible.

    Shifts that touch or overlap form one stretch.  Stretches under ``least_minutes`` are left out.
    """
    open_after = (F.col("shifts_now") > 0) & (F.col("meetings_now") == 0)
    open_before = (F.col("shifts_now") > F.col("shifts")) & (F.col("meetings_now") == F.col("meetings"))
    borders = staff_time(shifts, meetings).where(open_after != open_before).select("organizer_email", "t", open_after.alias("opens"))
    length = F.col("next_t") - F.col("t")
    slots = in_time_order(borders, "organizer_email").where(F.col("opens") & (length >= least_minutes * MINUTE_US))
    return slots.select(
        "organizer_email",
        F.timestamp_micros("t").alias("slot_start"),
        F.timestamp_micros("next_t").alias("slot_end"),
        F.expr(f"(next_t - t) div {MINUTE_US}").alias("slot_minutes"),
    )

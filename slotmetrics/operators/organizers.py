"""Staff workload: meetings, minutes, cancellations and double bookings per organizer.

One organizer may host a large share of all meetings, so every per-organizer
result is an aggregation with a map-side partial step.  Where an ordered scan per
organizer is unavoidable (double bookings), the organizer's meetings are further
split by hour so that no task has to hold one organizer's whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotmetrics.functions import week_start
from slotmetrics.operators.intervals import DAY_US, in_time_order
from slotmetrics.operators.kpis import ratio

# The channels given a column of their own in the organizer matrix, in column order.
MAIN_CHANNELS = ["facebook", "youtube", "tiktok", "google", "linkedin"]


def organizer_load(fact: DataFrame) -> DataFrame:
    """Meetings, total and average booked minutes per organizer email."""
    return fact.groupBy("organizer_email").agg(
        F.max("organizer_name").alias("organizer_name"),
        F.count(F.lit(1)).alias("meetings"),
        F.sum("duration_minutes").alias("total_minutes"),
        F.avg(F.col("duration_minutes").cast("double")).alias("avg_minutes"),
    )


def organizer_leaderboard(load: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest organizers; ties at the cut go by email, equal counts share a rank.

    The top k are taken with a distributed top-k; ranks computed among them equal
    the global ranks, because every organizer with more meetings is among them.
    """
    ordering = [F.col("meetings").desc(), F.col("organizer_email").asc()]
    top = load.where(F.col("organizer_email").isNotNull()).orderBy(*ordering).limit(k)
    return top.select(
        F.rank().over(Window.orderBy(F.col("meetings").desc())).cast("int").alias("rank"),
        "organizer_email",
        "organizer_name",
        "meetings",
        "total_minutes",
    )


def organizer_daily_minutes(fact: DataFrame) -> DataFrame:
    """Meetings and booked minutes per organizer and UTC day of the meeting."""
    timed = fact.where(F.col("organizer_email").isNotNull() & F.col("start_time").isNotNull())
    return timed.groupBy("organizer_email", F.to_date("start_time").alias("meeting_date")).agg(
        F.count(F.lit(1)).alias("meetings"),
        F.coalesce(F.sum("duration_minutes"), F.lit(0)).cast("bigint").alias("booked_minutes"),
        F.min("start_time").alias("first_start"),
        F.max("end_time").alias("last_end"),
    )


def organizer_channel_matrix(fact: DataFrame, channels: list[str] = MAIN_CHANNELS) -> DataFrame:
    """Bookings per organizer, one column per main channel and one for the rest."""
    bucket = F.when(F.col("channel").isin(channels), F.col("channel")).otherwise(F.lit("other"))
    values = [*channels, "other"]
    wide = fact.withColumn("_bucket", bucket).groupBy("organizer_email").pivot("_bucket", values).count()
    return wide.select(
        "organizer_email",
        *[F.coalesce(F.col(v), F.lit(0)).cast("bigint").alias(v) for v in values],
    )


def workload_imbalance(fact: DataFrame) -> DataFrame:
    """Per Monday-based week of meeting start: each organizer's meetings, share of the
    week and ratio to the week's mean organizer."""
    timed = fact.where(F.col("organizer_email").isNotNull() & F.col("start_time").isNotNull())
    weekly = timed.groupBy(week_start("start_time").alias("week_start"), "organizer_email").agg(
        F.count(F.lit(1)).alias("meetings")
    )
    week = Window.partitionBy("week_start")
    return weekly.select(
        "week_start",
        "organizer_email",
        "meetings",
        ratio("meetings", F.sum("meetings").over(week)).alias("share"),
        ratio("meetings", F.avg("meetings").over(week)).alias("ratio_to_mean"),
    )


def cancellation_counts(events: DataFrame, by: str | list[str]) -> DataFrame:
    """Scheduled (active or canceled) and canceled events per ``by`` with the rate."""
    scheduled = events.where(F.col("status").isin("active", "canceled"))
    return scheduled.groupBy(by).agg(
        F.count(F.lit(1)).alias("scheduled"),
        F.count_if(F.col("status") == "canceled").alias("canceled"),
    ).withColumn("cancel_rate", ratio("canceled", "scheduled"))


# Booking lead-time bands: (order, label, upper bound in days, exclusive); the last is open.
LEAD_TIME_BANDS = [
    (1, "under 1 day", 1),
    (2, "1-2 days", 2),
    (3, "2-4 days", 4),
    (4, "4-7 days", 7),
    (5, "7-14 days", 14),
    (6, "14-30 days", 30),
    (7, "30 days or more", None),
]


def cancellation_rate_by_lead_time(events: DataFrame) -> DataFrame:
    """Cancellation rate per channel and band of booking lead time.

    Lead time is the span from booking (``event_created_at``) to the meeting's
    start; a start before the booking time falls in the first band, and events
    missing either time are left out.  Bookings made far ahead cancel more often,
    so this shows where reminders or confirmations pay off.
    """
    lead_us = F.unix_micros("start_time") - F.unix_micros("event_created_at")
    order = label = None
    for band, name, upper in LEAD_TIME_BANDS:
        test = F.lit(True) if upper is None else lead_us < F.lit(upper * DAY_US)
        order = F.when(test, F.lit(band)) if order is None else order.when(test, F.lit(band))
        label = F.when(test, F.lit(name)) if label is None else label.when(test, F.lit(name))
    timed = events.where(lead_us.isNotNull()).select(
        "channel", "status", order.alias("band"), label.alias("lead_time_band")
    )
    return cancellation_counts(timed, ["channel", "band", "lead_time_band"])


def organizer_overlaps(fact: DataFrame) -> DataFrame:
    """Double bookings per organizer: meetings, how many overlap another of the
    organizer's meetings, and the most meetings in progress at one instant.

    Meetings occupy [start, end).  Each adds one at its start and takes one away at
    its end; the running sum over an organizer's instants is the number in progress.
    A meeting is alone exactly when it is the only one in progress at its start and
    the organizer's next instant is its own end.
    A meeting takes two rows however long it lasts.
    """
    meetings = fact.select(
        "organizer_email", F.unix_micros("start_time").alias("_s"), F.unix_micros("end_time").alias("_e")
    ).where("organizer_email IS NOT NULL AND _e > _s")
    ends = meetings.select(
        "organizer_email",
        F.inline(
            F.array(
                F.expr("named_struct('t', _s, 'change', 1, '_starts', 1, '_end', _e)"),
                F.expr("named_struct('t', _e, 'change', -1, '_starts', 0, '_end', CAST(NULL AS BIGINT))"),
            )
        ),
    )
    instants = ends.groupBy("organizer_email", "t").agg(
        F.sum("change").alias("change"), F.sum("_starts").alias("_starts"), F.max("_end").alias("_end")
    )
    swept = in_time_order(instants, "organizer_email", ["change"])
    alone = (F.col("_starts") > 0) & (F.col("change_now") == 1) & (F.col("next_t") == F.col("_end"))
    return swept.groupBy("organizer_email").agg(
        F.sum("_starts").alias("meetings"),
        (F.sum("_starts") - F.count_if(alone)).alias("overlapping_meetings"),
        F.max("change_now").alias("max_concurrent"),
    )

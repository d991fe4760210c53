"""People behind the bookings, whatever the spelling of their email, and what led to their revenue."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotmetrics.operators.intervals import in_time_order
from slotmetrics.operators.invitees import CREATED, delivery_order


def person_email(email: Column) -> Column:
    """An email without spaces at its ends and with A-Z in lower case; nothing else is folded."""
    return F.translate(F.trim(email), ascii_uppercase, ascii_lowercase)


def person_events(invitee_fact: DataFrame) -> DataFrame:
    """One row per person and event: whether it is live, and how it was booked.

    ``live`` comes from the latest delivery of either kind. The booking rows give ``first`` and
    ``last_booked_at`` and ``touch``, the earliest of them with a known booking time. Events that
    a person never booked are left out.
    """
    known = invitee_fact.where(F.col("invitee_email").isNotNull() & F.col("event_id").isNotNull())
    booked_at = F.when(F.col("webhook_event") == CREATED, F.col("invitee_created_at"))
    touch = F.struct(
        booked_at.alias("booked_at"), F.col("webhook_created_at").isNull().alias("untimed"), "webhook_created_at", "delivery_id", "channel"
    )
    events = known.groupBy(person_email(F.col("invitee_email")).alias("person_email"), "event_id").agg(
        F.coalesce(F.max_by("invitee_status", delivery_order()) == "active", F.lit(False)).alias("live"),
        F.coalesce(F.bool_or(F.col("webhook_event") == CREATED), F.lit(False)).alias("_booked"),
        F.min(booked_at).alias("first_booked_at"),
        F.max(booked_at).alias("last_booked_at"),
        F.min(F.when(booked_at.isNotNull(), touch)).alias("touch"),
    )
    return events.where("_booked").drop("_booked")


def invitee_profiles(events: DataFrame, marks: DataFrame) -> DataFrame:
    """One row per person of :func:`person_events`, with the marks in force (``event_id, person, outcome``)."""
    marked = events.join(marks.withColumnRenamed("person", "person_email"), ["person_email", "event_id"], "left")
    return marked.groupBy("person_email").agg(
        F.count("*").alias("bookings"),
        F.count_if("live").alias("live_bookings"),
        F.count_if(F.col("outcome") == "attended").alias("attended"),
        F.count_if(F.col("outcome") == "no_show").alias("no_shows"),
        F.min("first_booked_at").alias("first_booked_at"),
        F.max("last_booked_at").alias("last_booked_at"),
        F.min("touch").getField("channel").alias("first_channel"),
    )


def multi_touch_revenue(events: DataFrame, revenue: DataFrame) -> DataFrame:
    """Revenue per channel: where it was booked, and spread over all that its customers booked by then.

    ``revenue`` has event_id and revenue. An event's revenue is split equally among the people who
    booked it, and each part equally among that person's bookings up to then. A booking thus gets a
    part of every later one: a sum over the person's bookings, backwards in time. The sums run over
    hours and within them, so that no task holds everything one address ever booked.
    """
    touches = events.where("touch is not null").select("person_email", "event_id", F.unix_micros("touch.booked_at").alias("t"), "touch.channel")
    parts = touches.groupBy("event_id").agg(F.count("*").alias("people")).join(revenue, "event_id")
    parts = parts.select("event_id", (F.col("revenue").cast("double") / F.col("people")).alias("part"))
    earned = touches.join(parts, "event_id", "left").groupBy("person_email", "t", "channel").agg(
        F.count("*").alias("touches"), F.coalesce(F.sum("part"), F.lit(0.0)).alias("own")
    )
    instants = earned.groupBy("person_email", "t").agg(F.sum("touches").alias("touches"), F.sum("own").alias("own"))
    shared = in_time_order(instants, "person_email", ["touches"]).withColumn("share", F.col("own") / F.col("touches_now"))
    backwards = in_time_order(shared.select("person_email", (-F.col("t")).alias("t"), "share"), "person_email", ["share"])
    credit = backwards.select("person_email", (-F.col("t")).alias("t"), F.col("share_now").alias("credit"))
    return earned.join(credit, ["person_email", "t"]).groupBy("channel").agg(
        F.sum("touches").alias("touches"),
        F.sum("own").alias("own_revenue"),
        F.sum(F.col("touches") * F.col("credit")).alias("credited_revenue"),
    )

"""Real-time feed analytics: invitee state, leads, reschedules and delivery quality.

The webhook feed is a change log: a person's booking can be created, redelivered
and canceled, and deliveries arrive out of order.  The latest state of each
(event, invitee) pair is chosen by the sender's timestamp, never by arrival, with
one aggregation per pair (``max_by`` over a total order), which is combined
map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotmetrics.operators.kpis import ratio
from slotmetrics.operators.star import attribute_channel

CREATED = "invitee.created"
CANCELED = "invitee.canceled"

STATE_COLUMNS = [
    "event_id", "invitee_email", "invitee_status", "rescheduled", "live", "first_booked_at", "deliveries",
]


def delivery_order() -> Column:
    """Total order of deliveries of a pair: sender time (NULL earliest), then a
    cancellation before any other event at the same time, then delivery id."""
    return F.struct(
        F.col("webhook_created_at"),
        F.coalesce(F.col("webhook_event") == CANCELED, F.lit(False)),
        F.col("delivery_id"),
    )


def invitee_latest_state(invitees: DataFrame, keep_event_type: bool = False) -> DataFrame:
    """One row per (event_id, invitee_email), NULLs as values: the latest state.

    ``live`` is true when the latest status is exactly 'active'.  With
    ``keep_event_type`` the event type of the deciding delivery is kept too.
    """
    latest = F.max_by(
        F.struct("invitee_status", "rescheduled", "event_type_uri"), delivery_order()
    )
    state = invitees.groupBy("event_id", "invitee_email").agg(
        latest.alias("_latest"),
        F.min("invitee_created_at").alias("first_booked_at"),
        F.count(F.lit(1)).alias("deliveries"),
    )
    status = F.col("_latest.invitee_status")
    columns = [
        "event_id",
        "invitee_email",
        status.alias("invitee_status"),
        F.col("_latest.rescheduled").alias("rescheduled"),
        F.coalesce(status == "active", F.lit(False)).alias("live"),
        "first_booked_at",
        "deliveries",
    ]
    if keep_event_type:
        columns.append(F.col("_latest.event_type_uri").alias("event_type_uri"))
    return state.select(*columns)


def live_leads(state_with_type: DataFrame, dim: DataFrame) -> DataFrame:
    """Live pairs with the channel of the delivery that decided their state."""
    attributed = attribute_channel(state_with_type, dim, how="left")
    return attributed.where(F.col("live") & F.col("channel").isNotNull())


def leads_by_channel(state_with_type: DataFrame, dim: DataFrame, spend_per_channel: DataFrame) -> DataFrame:
    """Distinct live invitee emails (leads) and events (meetings) per channel, with
    the channel's spend per lead."""
    counted = live_leads(state_with_type, dim).groupBy("channel").agg(
        F.count_distinct("invitee_email").alias("leads"),
        F.count_distinct("event_id").alias("meetings"),
    )
    with_spend = counted.join(spend_per_channel, "channel", "left")
    return with_spend.select(
        "channel",
        "leads",
        "meetings",
        ratio(F.coalesce("total_spend", F.lit(0)), "leads").alias("cost_per_lead"),
    )


def leads_by_campaign(state_with_type: DataFrame, dim: DataFrame, campaign_spend: DataFrame) -> DataFrame:
    """Leads and meetings per channel and campaign, with the campaign's share of spend
    per lead.  ``campaign_spend`` has ``channel, campaign, allocated_spend``."""
    attributed = attribute_channel(state_with_type, dim, how="left").where(
        F.col("live") & F.col("channel").isNotNull()
    )
    counted = attributed.groupBy("channel", "campaign").agg(
        F.count_distinct("invitee_email").alias("leads"),
        F.count_distinct("event_id").alias("meetings"),
    )
    joined = counted.alias("l").join(
        campaign_spend.alias("s"),
        (F.col("l.channel") == F.col("s.channel")) & F.col("l.campaign").eqNullSafe(F.col("s.campaign")),
        "left",
    )
    return joined.select(
        F.col("l.channel").alias("channel"),
        F.col("l.campaign").alias("campaign"),
        "leads",
        "meetings",
        F.coalesce(F.col("s.allocated_spend"), F.lit(0.0)).alias("allocated_spend"),
        ratio(F.coalesce(F.col("s.allocated_spend"), F.lit(0.0)), "leads").alias("cost_per_lead"),
    )


def approx_leads_by_channel(state_with_type: DataFrame, dim: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct live invitee emails per channel (HyperLogLog++ sketch).

    The sketches are merged map-side, so the cost per channel is a few kilobytes
    however many leads it has.
    """
    leads = live_leads(state_with_type, dim)
    return leads.groupBy("channel").agg(
        F.approx_count_distinct("invitee_email", rsd).cast("double").alias("approx_leads")
    )


def reschedules_by_channel(invitee_fact: DataFrame) -> DataFrame:
    """Canceled (event, invitee) pairs per channel and how many were reschedules."""
    canceled = invitee_fact.where(F.col("webhook_event") == CANCELED)
    pairs = canceled.groupBy("channel", "event_id", "invitee_email").agg(
        F.coalesce(F.bool_or(F.col("rescheduled")), F.lit(False)).alias("_moved")
    )
    counts = pairs.groupBy("channel").agg(
        F.count(F.lit(1)).alias("cancellations"),
        F.count_if("_moved").alias("reschedules"),
    )
    return counts.withColumn("reschedule_share", ratio("reschedules", "cancellations"))


LATE_NOTICE_HOURS = 24.0


def cancellation_notice_by_channel(invitee_fact: DataFrame, late_hours: float = LATE_NOTICE_HOURS) -> DataFrame:
    """How much notice each channel's cancellations give before the meeting starts.

    A canceled (event, invitee) pair is canceled at its first cancellation
    delivery's creation time; its notice is the time from then to the meeting's
    start, negative when the meeting had already begun.  Per channel: canceled
    pairs, pairs whose notice is known, late ones (under ``late_hours``), their
    share of the known ones and the mean notice in hours.
    """
    canceled = invitee_fact.where(F.col("webhook_event") == CANCELED)
    pairs = canceled.groupBy("channel", "event_id", "invitee_email").agg(
        F.min("webhook_created_at").alias("_canceled_at"), F.min("start_time").alias("_start")
    )
    notice = (F.unix_micros("_start") - F.unix_micros("_canceled_at")) / F.lit(3_600_000_000.0)
    counts = pairs.withColumn("_notice", notice).groupBy("channel").agg(
        F.count(F.lit(1)).alias("cancellations"),
        F.count("_notice").alias("known_notice"),
        F.count_if(F.col("_notice") < F.lit(late_hours)).alias("late_cancellations"),
        F.avg("_notice").alias("avg_notice_hours"),
    )
    return counts.select(
        "channel",
        "cancellations",
        "known_notice",
        "late_cancellations",
        ratio("late_cancellations", "known_notice").alias("late_share"),
        "avg_notice_hours",
    )


def repeat_bookers(invitee_fact: DataFrame) -> DataFrame:
    """Invitee emails that booked two or more distinct events."""
    created = invitee_fact.where(
        (F.col("webhook_event") == CREATED)
        & F.col("invitee_email").isNotNull()
        & F.col("event_id").isNotNull()
    )
    per_email = created.groupBy("invitee_email").agg(
        F.count_distinct("event_id").alias("bookings"),
        F.count_distinct("channel").alias("channels"),
        F.min("invitee_created_at").alias("first_booked_at"),
        F.max("invitee_created_at").alias("last_booked_at"),
    )
    return per_email.where(F.col("bookings") >= 2)


def first_touch_leads_by_channel(invitee_fact: DataFrame) -> DataFrame:
    """Invitee emails credited to the channel of their first booking."""
    created = invitee_fact.where(
        (F.col("webhook_event") == CREATED)
        & F.col("invitee_email").isNotNull()
        & F.col("invitee_created_at").isNotNull()
    )
    first = F.min_by(
        F.struct("channel"),
        F.struct(
            F.col("invitee_created_at"),
            F.col("webhook_created_at").isNull(),
            F.col("webhook_created_at"),
            F.col("delivery_id"),
        ),
    )
    per_email = created.groupBy("invitee_email").agg(first.getField("channel").alias("channel"))
    return per_email.groupBy("channel").agg(F.count(F.lit(1)).alias("first_touch_leads"))


def invitee_timezone_mix(invitee_fact: DataFrame) -> DataFrame:
    """Distinct (event, invitee) pairs of bookings per channel and time zone."""
    created = invitee_fact.where(F.col("webhook_event") == CREATED)
    pairs = created.select("channel", "timezone", "event_id", "invitee_email").distinct()
    counts = pairs.groupBy("channel", "timezone").agg(F.count(F.lit(1)).alias("invitees"))
    return counts.withColumn(
        "share", ratio("invitees", F.sum("invitees").over(Window.partitionBy("channel")))
    )


def webhook_arrival_lag(invitees: DataFrame) -> DataFrame:
    """Deliveries per landing day with mean and worst lag behind the sender."""
    lag = (F.unix_micros("received_at") - F.unix_micros("webhook_created_at")) / F.lit(1_000_000.0)
    with_lag = invitees.select("ingestion_date", lag.alias("_lag"))
    return with_lag.groupBy("ingestion_date").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count("_lag").alias("timed"),
        F.avg("_lag").alias("avg_lag_seconds"),
        F.max("_lag").alias("max_lag_seconds"),
        F.count_if(F.col("_lag") > 3600).alias("late_deliveries"),
    )


def duplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Groups of two or more deliveries equal in event, created_at and payload.

    Grouping is on the documents themselves (NULL equal to NULL), so there is no
    hash collision to worry about; the first copy to land is the one to keep.
    """
    groups = deliveries.groupBy("event", "created_at", "payload").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min_by("delivery_id", F.struct("received_at", "delivery_id")).alias("kept_delivery_id"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )
    return groups.where(F.col("copies") >= 2).select(
        "kept_delivery_id", "copies", "first_received_at", "last_received_at"
    )


def event_webhook_status(state: DataFrame) -> DataFrame:
    """Per event of the real-time feed: live invitees and the status they imply."""
    per_event = state.where(F.col("event_id").isNotNull()).groupBy("event_id").agg(
        F.count_if("live").alias("live_invitees")
    )
    return per_event.withColumn(
        "webhook_status", F.when(F.col("live_invitees") > 0, "active").otherwise("canceled")
    )


def feed_status_mismatches(newest: DataFrame, state: DataFrame) -> DataFrame:
    """Events whose historical status disagrees with what their invitees imply."""
    history = newest.where(F.col("event_id").isNotNull()).select(
        "event_id",
        F.col("status").alias("history_status"),
        F.col("ingestion_date").alias("history_ingestion_date"),
    )
    joined = history.join(event_webhook_status(state), "event_id")
    return joined.where(
        F.col("history_status").isNull() | (F.col("history_status") != F.col("webhook_status"))
    ).select("event_id", "history_status", "webhook_status", "history_ingestion_date", "live_invitees")


def unify_bookings(newest: DataFrame, invitees: DataFrame, state: DataFrame) -> DataFrame:
    """One row per event across the historical and real-time feeds.

    The event is canceled when history says so or when none of its invitees is
    live; otherwise history's status wins, and a webhook-only event is active.
    """
    history = newest.where(F.col("event_id").isNotNull()).select(
        "event_id",
        F.col("status").alias("_h_status"),
        F.col("event_created_at").alias("_h_created"),
        F.col("event_type_uri").alias("_h_type"),
        F.lit(True).alias("_in_history"),
    )
    deliveries = invitees.where(F.col("event_id").isNotNull()).groupBy("event_id").agg(
        F.min("invitee_created_at").alias("_w_created"),
        F.max("event_type_uri").alias("_w_type"),
    )
    webhook = deliveries.join(event_webhook_status(state), "event_id", "left").select(
        "event_id", "_w_created", "_w_type", F.col("webhook_status").alias("_w_status"),
        F.lit(True).alias("_in_webhook"),
    )
    both = history.join(webhook, "event_id", "full")
    in_h = F.coalesce("_in_history", F.lit(False))
    in_w = F.coalesce("_in_webhook", F.lit(False))
    origin = F.when(in_h & in_w, "both").when(in_h, "history").otherwise("webhook")
    status = (
        F.when(F.col("_h_status") == "canceled", "canceled")
        .when(in_w & (F.col("_w_status") == "canceled"), "canceled")
        .when(in_h, F.col("_h_status"))
        .otherwise("active")
    )
    return both.select(
        "event_id",
        origin.alias("origin"),
        status.alias("status"),
        F.when(in_h, F.col("_h_created")).otherwise(F.col("_w_created")).alias("event_created_at"),
        F.when(in_h, F.col("_h_type")).otherwise(F.col("_w_type")).alias("event_type_uri"),
    )


def unmapped_event_types(newest: DataFrame, invitees: DataFrame, dim: DataFrame) -> DataFrame:
    """Event types in use that are absent from the dimension or map to no channel."""
    used = (
        newest.select("event_type_uri", F.lit(1).alias("_h"), F.lit(0).alias("_w"))
        .unionByName(invitees.select("event_type_uri", F.lit(0).alias("_h"), F.lit(1).alias("_w")))
        .where(F.col("event_type_uri").isNotNull())
        .groupBy("event_type_uri")
        .agg(F.sum("_h").alias("history_events"), F.sum("_w").alias("deliveries"))
    )
    known = dim.select("event_type_uri", "channel", F.lit(True).alias("_known"))
    joined = used.join(known, "event_type_uri", "left")
    reason = F.when(F.col("_known").isNull(), "absent").when(F.col("channel").isNull(), "no_channel")
    return joined.select(
        "event_type_uri",
        reason.alias("reason"),
        F.col("history_events").cast("bigint").alias("history_events"),
        F.col("deliveries").cast("bigint").alias("deliveries"),
    ).where(F.col("reason").isNotNull())

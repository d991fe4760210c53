"""The star schema: event-type dimension and the three facts.

The dimension is small next to the facts, but it grows with the number of event
types, so the joins leave it to Spark to broadcast it by its measured size; beyond
the session's limit both sides shuffle, and adaptive execution splits hot event
types.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotmetrics.functions import spend_as_decimal, truncate_to_day
from slotmetrics.operators.silver import newest_event_rows

class DuplicateKeyError(ValueError):
    """A dimension key occurs more than once and would multiply fact rows."""


def event_type_dim(mapping: DataFrame) -> DataFrame:
    """The event-type dimension: event_type_uri, channel, campaign, unchanged.

    Fails when an event_type_uri repeats, since every booking of that type would
    then be counted once per repeat.
    """
    dim = mapping.select("event_type_uri", "channel", "campaign")
    repeated = dim.groupBy("event_type_uri").count().where("count > 1").limit(1).collect()
    if repeated:
        raise DuplicateKeyError(
            f"event_type_uri {repeated[0]['event_type_uri']!r} occurs more than once"
        )
    return dim


def filter_active_attributed(events: DataFrame) -> DataFrame:
    """Active events that carry a channel."""
    return events.where((F.col("status") == "active") & F.col("channel").isNotNull())


def attribute_channel(df: DataFrame, dim: DataFrame, how: str = "left") -> DataFrame:
    """Add ``channel`` and ``campaign`` by exact event_type_uri; unmapped rows get NULL."""
    lookup = dim.select("event_type_uri", "channel", "campaign")
    return df.join(lookup, on="event_type_uri", how=how)


def scheduled_events_fact(silver_events: DataFrame, dim: DataFrame) -> DataFrame:
    """Bookings: the newest state per event, kept when active and attributed.

    Deduplication runs before the status filter, so an event whose newest row is
    canceled is not a booking.  ``booking_date`` is the UTC day of creation.
    """
    newest = newest_event_rows(silver_events).drop("pos")
    fact = filter_active_attributed(attribute_channel(newest, dim, how="left"))
    return fact.select(
        "event_id", "event_name", "status", "start_time", "end_time", "duration_minutes",
        "event_type_uri", "event_created_at", "location_type", "location_detail",
        "organizer_email", "organizer_name", "calendar_event_id", "ingestion_date",
        "source_file", "channel", "campaign",
        truncate_to_day("event_created_at").alias("booking_date"),
    )


def webhook_invitee_fact(silver_invitees: DataFrame, dim: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every delivery with its channel and campaign; nothing is dropped.

    The real-time ingestion timestamp is the landing time carried by the data,
    never the clock, so that reruns agree.
    """
    fact = attribute_channel(silver_invitees, dim, how="left")
    return fact.select(
        "delivery_id",
        F.col("received_at").alias("real_time_ingestion_timestamp"),
        "ingestion_date", "webhook_event", "webhook_created_at", "invitee_email",
        "invitee_name", "invitee_created_at", "invitee_status", "rescheduled", "timezone",
        "event_id", "event_name", "start_time", "end_time", "event_type_uri",
        "organizer_email", "organizer_name", "channel", "campaign", *keep,
    )


def marketing_spend_fact(silver_spend: DataFrame) -> DataFrame:
    """Daily spend per channel as exact money; rows without a day or channel left out."""
    return silver_spend.where(
        F.col("spend_date").isNotNull() & F.col("channel").isNotNull()
    ).select("spend_date", "channel", spend_as_decimal("spend").alias("spend"))

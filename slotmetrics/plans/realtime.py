"""Jobs over the real-time webhook feed: invitee state, leads and feed quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotmetrics.operators import invitees as ops
from slotmetrics.operators.kpis import spend_by_channel, top_channels
from slotmetrics.plans.inputs import (
    BOOKING_FACT_CTES,
    INVITEE_FACT_CTES,
    SPEND_FACT_CTES,
    dimension,
    invitee_fact,
    newest_events,
    silver_invitees,
    spend_fact,
)
from slotmetrics.session import ensure_utc
from slotmetrics.sources.tables import read_table


def invitee_latest_state(spark: SparkSession, root: str) -> DataFrame:
    """Latest state per (event, invitee) from the webhook feed."""
    return ops.invitee_latest_state(silver_invitees(spark, root))


def _state_with_type(spark: SparkSession, root: str) -> DataFrame:
    return ops.invitee_latest_state(silver_invitees(spark, root), keep_event_type=True)


def leads_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Qualified leads, meetings and cost per lead per channel."""
    return ops.leads_by_channel(
        _state_with_type(spark, root), dimension(spark, root), spend_by_channel(spend_fact(spark, root))
    )


def leads_by_campaign(spark: SparkSession, root: str) -> DataFrame:
    """Qualified leads, meetings and cost per lead per channel and campaign, each
    channel's spend split evenly over its campaigns as for bookings."""
    from slotmetrics.operators.kpis import cost_per_booking_by_campaign
    from slotmetrics.plans.inputs import booking_fact

    dim = dimension(spark, root)
    shares = cost_per_booking_by_campaign(spend_fact(spark, root), booking_fact(spark, root), dim).select(
        "channel", "campaign", "allocated_spend"
    )
    return ops.leads_by_campaign(_state_with_type(spark, root), dim, shares)


def top_channels_by_leads(spark: SparkSession, root: str) -> DataFrame:
    """The three channels with the most qualified leads."""
    return top_channels(leads_by_channel(spark, root), "leads", 3, ["channel", "leads", "meetings"])


def approx_leads_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based estimate of distinct qualified leads per channel."""
    return ops.approx_leads_by_channel(_state_with_type(spark, root), dimension(spark, root), 0.01)


def reschedules_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Canceled invitees per channel and the share that rescheduled."""
    return ops.reschedules_by_channel(invitee_fact(spark, root))


def cancellation_notice_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Canceled invitees per channel, how many canceled under a day ahead, mean notice."""
    return ops.cancellation_notice_by_channel(invitee_fact(spark, root))


def repeat_bookers(spark: SparkSession, root: str) -> DataFrame:
    """Invitees who booked more than one meeting."""
    return ops.repeat_bookers(invitee_fact(spark, root))


def first_touch_leads_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Leads credited to the channel of each person's first booking."""
    return ops.first_touch_leads_by_channel(invitee_fact(spark, root))


def invitee_timezone_mix(spark: SparkSession, root: str) -> DataFrame:
    """Invitees per time zone and channel with their share of the channel."""
    return ops.invitee_timezone_mix(invitee_fact(spark, root))


def webhook_arrival_lag(spark: SparkSession, root: str) -> DataFrame:
    """Daily delivery volume and lag of the webhook feed."""
    return ops.webhook_arrival_lag(silver_invitees(spark, root))


def webhook_duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Groups of redelivered webhooks with the copy to keep."""
    ensure_utc(spark)
    return ops.duplicate_deliveries(read_table(spark, root, "webhook_deliveries"))


def feed_status_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Events whose historical status disagrees with the real-time feed."""
    return ops.feed_status_mismatches(
        newest_events(spark, root), ops.invitee_latest_state(silver_invitees(spark, root))
    )


def unify_bookings(spark: SparkSession, root: str) -> DataFrame:
    """One row per event across both feeds with a reconciled status and origin."""
    invitees = silver_invitees(spark, root)
    return ops.unify_bookings(newest_events(spark, root), invitees, ops.invitee_latest_state(invitees))


def unmapped_event_types(spark: SparkSession, root: str) -> DataFrame:
    """Event types in use that attribute to no channel."""
    return ops.unmapped_event_types(newest_events(spark, root), silver_invitees(spark, root), dimension(spark, root))


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB dialect) over views named after the raw tables.

INVITEE_LATEST_STATE_SQL = "WITH " + INVITEE_FACT_CTES + """
SELECT event_id, invitee_email, invitee_status, rescheduled, live, first_booked_at, deliveries FROM invitee_state
"""

_LEADS_CTE = """
live_pairs AS (SELECT s.event_id, s.invitee_email, m.channel FROM invitee_state s
               JOIN event_type_map m ON s.event_type_uri = m.event_type_uri
               WHERE s.live AND m.channel IS NOT NULL),
ch_spend AS (SELECT channel, sum(spend) AS total_spend FROM spend_fact GROUP BY channel),
leads AS (
  SELECT l.channel, count(DISTINCT l.invitee_email) AS leads, count(DISTINCT l.event_id) AS meetings
  FROM live_pairs l GROUP BY l.channel
)"""

LEADS_BY_CHANNEL_SQL = "WITH " + INVITEE_FACT_CTES + "," + SPEND_FACT_CTES + "," + _LEADS_CTE + """
SELECT l.channel, l.leads, l.meetings,
       CAST(coalesce(s.total_spend, 0) AS DOUBLE) / nullif(l.leads, 0) AS cost_per_lead
FROM leads l LEFT JOIN ch_spend s ON s.channel = l.channel
"""

LEADS_BY_CAMPAIGN_SQL = "WITH " + INVITEE_FACT_CTES + "," + SPEND_FACT_CTES + "," + BOOKING_FACT_CTES + """,
cpb_spend AS (SELECT channel, sum(spend) AS total_spend FROM spend_fact GROUP BY channel),
cpb_channels AS (SELECT channel FROM cpb_spend UNION SELECT channel FROM booking_fact),
campaigns AS (SELECT DISTINCT channel, campaign FROM event_type_map WHERE channel IS NOT NULL),
campaign_counts AS (SELECT channel, count(*) AS n FROM campaigns GROUP BY channel),
shares AS (
  SELECT c.channel, k.campaign,
         CAST(coalesce(s.total_spend, 0) AS DOUBLE) / coalesce(n.n, 1) AS allocated_spend
  FROM cpb_channels c LEFT JOIN cpb_spend s ON s.channel = c.channel
  LEFT JOIN campaigns k ON k.channel = c.channel LEFT JOIN campaign_counts n ON n.channel = c.channel
),
live AS (SELECT s.event_id, s.invitee_email, m.channel, m.campaign FROM invitee_state s
         JOIN event_type_map m ON s.event_type_uri = m.event_type_uri WHERE s.live AND m.channel IS NOT NULL),
counted AS (SELECT channel, campaign, count(DISTINCT invitee_email) AS leads, count(DISTINCT event_id) AS meetings
            FROM live GROUP BY ALL)
SELECT c.channel, c.campaign, c.leads, c.meetings, coalesce(s.allocated_spend, 0.0) AS allocated_spend,
       coalesce(s.allocated_spend, 0.0) / nullif(c.leads, 0) AS cost_per_lead
FROM counted c LEFT JOIN shares s ON s.channel = c.channel AND s.campaign IS NOT DISTINCT FROM c.campaign
"""

TOP_CHANNELS_BY_LEADS_SQL = "WITH " + INVITEE_FACT_CTES + "," + SPEND_FACT_CTES + "," + _LEADS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY leads DESC, channel) AS INTEGER) AS rank, channel, leads, meetings
FROM leads ORDER BY leads DESC, channel LIMIT 3
"""

RESCHEDULES_BY_CHANNEL_SQL = "WITH " + INVITEE_FACT_CTES + """,
pairs AS (SELECT channel, event_id, invitee_email, coalesce(bool_or(rescheduled), false) AS moved
          FROM invitee_fact WHERE webhook_event = 'invitee.canceled' GROUP BY ALL)
SELECT channel, count(*) AS cancellations, count(*) FILTER (WHERE moved) AS reschedules,
       CAST(count(*) FILTER (WHERE moved) AS DOUBLE) / count(*) AS reschedule_share
FROM pairs GROUP BY channel
"""

CANCELLATION_NOTICE_BY_CHANNEL_SQL = "WITH " + INVITEE_FACT_CTES + """,
pairs AS (SELECT channel, event_id, invitee_email,
                 (epoch_us(min(start_time)) - epoch_us(min(webhook_created_at))) / 3600000000.0 AS notice
          FROM invitee_fact WHERE webhook_event = 'invitee.canceled' GROUP BY ALL)
SELECT channel, count(*) AS cancellations, count(notice) AS known_notice,
       count(*) FILTER (WHERE notice < 24) AS late_cancellations,
       CAST(count(*) FILTER (WHERE notice < 24) AS DOUBLE) / nullif(count(notice), 0) AS late_share,
       avg(notice) AS avg_notice_hours
FROM pairs GROUP BY channel
"""

REPEAT_BOOKERS_SQL = "WITH " + INVITEE_FACT_CTES + """
SELECT invitee_email, count(DISTINCT event_id) AS bookings, count(DISTINCT channel) AS channels,
       min(invitee_created_at) AS first_booked_at, max(invitee_created_at) AS last_booked_at
FROM invitee_fact
WHERE webhook_event = 'invitee.created' AND invitee_email IS NOT NULL AND event_id IS NOT NULL
GROUP BY invitee_email HAVING count(DISTINCT event_id) >= 2
"""

FIRST_TOUCH_LEADS_BY_CHANNEL_SQL = "WITH " + INVITEE_FACT_CTES + """,
firsts AS (
  SELECT invitee_email, channel, row_number() OVER (
    PARTITION BY invitee_email ORDER BY invitee_created_at, webhook_created_at NULLS LAST, delivery_id) AS rn
  FROM invitee_fact
  WHERE webhook_event = 'invitee.created' AND invitee_email IS NOT NULL AND invitee_created_at IS NOT NULL
)
SELECT channel, count(*) AS first_touch_leads FROM firsts WHERE rn = 1 GROUP BY channel
"""

INVITEE_TIMEZONE_MIX_SQL = "WITH " + INVITEE_FACT_CTES + """,
pairs AS (SELECT DISTINCT channel, timezone, event_id, invitee_email FROM invitee_fact WHERE webhook_event = 'invitee.created'),
c AS (SELECT channel, timezone, count(*) AS invitees FROM pairs GROUP BY ALL)
SELECT channel, timezone, invitees, invitees / sum(invitees) OVER (PARTITION BY channel) AS share FROM c
"""

WEBHOOK_ARRIVAL_LAG_SQL = "WITH " + INVITEE_FACT_CTES + """,
l AS (SELECT ingestion_date, (epoch_us(received_at) - epoch_us(webhook_created_at)) / 1000000.0 AS lag FROM silver_invitees)
SELECT ingestion_date, count(*) AS deliveries, count(lag) AS timed, avg(lag) AS avg_lag_seconds,
       max(lag) AS max_lag_seconds, count(*) FILTER (WHERE lag > 3600) AS late_deliveries
FROM l GROUP BY ingestion_date
"""

WEBHOOK_DUPLICATE_DELIVERIES_SQL = """
SELECT arg_min(delivery_id, (received_at, delivery_id)) AS kept_delivery_id, count(*) AS copies,
       timezone('UTC', min(received_at)) AS first_received_at, timezone('UTC', max(received_at)) AS last_received_at
FROM webhook_deliveries
GROUP BY event, created_at, payload HAVING count(*) >= 2
"""

_STATUS_CTE = """
ev AS (SELECT event_id, count(*) FILTER (WHERE live) AS live_invitees,
              CASE WHEN count(*) FILTER (WHERE live) > 0 THEN 'active' ELSE 'canceled' END AS webhook_status
       FROM invitee_state WHERE event_id IS NOT NULL GROUP BY event_id)"""

FEED_STATUS_MISMATCHES_SQL = "WITH " + BOOKING_FACT_CTES + "," + INVITEE_FACT_CTES + "," + _STATUS_CTE + """
SELECT n.event_id, n.status AS history_status, ev.webhook_status, n.ingestion_date AS history_ingestion_date, ev.live_invitees
FROM newest_events n JOIN ev ON ev.event_id = n.event_id
WHERE n.status IS NULL OR n.status <> ev.webhook_status
"""

UNIFY_BOOKINGS_SQL = "WITH " + BOOKING_FACT_CTES + "," + INVITEE_FACT_CTES + "," + _STATUS_CTE + """,
w AS (SELECT event_id, min(invitee_created_at) AS created, max(event_type_uri) AS t
      FROM silver_invitees WHERE event_id IS NOT NULL GROUP BY event_id),
h AS (SELECT event_id, status, event_created_at, event_type_uri FROM newest_events WHERE event_id IS NOT NULL)
SELECT coalesce(h.event_id, w.event_id) AS event_id,
       CASE WHEN h.event_id IS NOT NULL AND w.event_id IS NOT NULL THEN 'both'
            WHEN h.event_id IS NOT NULL THEN 'history' ELSE 'webhook' END AS origin,
       CASE WHEN h.status = 'canceled' THEN 'canceled'
            WHEN w.event_id IS NOT NULL AND ev.webhook_status = 'canceled' THEN 'canceled'
            WHEN h.event_id IS NOT NULL THEN h.status ELSE 'active' END AS status,
       CASE WHEN h.event_id IS NOT NULL THEN h.event_created_at ELSE w.created END AS event_created_at,
       CASE WHEN h.event_id IS NOT NULL THEN h.event_type_uri ELSE w.t END AS event_type_uri
FROM h FULL JOIN w ON h.event_id = w.event_id LEFT JOIN ev ON ev.event_id = w.event_id
"""

UNMAPPED_EVENT_TYPES_SQL = "WITH " + BOOKING_FACT_CTES + "," + INVITEE_FACT_CTES + """,
used AS (
  SELECT event_type_uri, sum(h) AS history_events, sum(w) AS deliveries FROM (
    SELECT event_type_uri, 1 AS h, 0 AS w FROM newest_events
    UNION ALL SELECT event_type_uri, 0, 1 FROM silver_invitees)
  WHERE event_type_uri IS NOT NULL GROUP BY event_type_uri
)
SELECT u.event_type_uri, CASE WHEN m.event_type_uri IS NULL THEN 'absent' ELSE 'no_channel' END AS reason,
       CAST(u.history_events AS BIGINT) AS history_events, CAST(u.deliveries AS BIGINT) AS deliveries
FROM used u LEFT JOIN event_type_map m ON m.event_type_uri = u.event_type_uri
WHERE m.event_type_uri IS NULL OR m.channel IS NULL
"""

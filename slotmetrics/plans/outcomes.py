"""What became of bookings: who turned up, and what each month's spend earned."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotmetrics.operators.star import attribute_channel
from slotmetrics.plans.inputs import BOOKING_FACT_CTES, SPEND_FACT_CTES, booking_fact, dimension, newest_events, spend_fact
from slotmetrics.sources.tables import read_table


def marks_in_force(marks: DataFrame, person: str | Column = "invitee_email") -> DataFrame:
    """``event_id``, ``person`` and ``outcome``: the latest mark of each event and person.

    Only marks that say whether someone came count; one without an event marks nothing.
    """
    known = marks.where(F.col("outcome").isin("attended", "no_show") & F.col("event_uri").isNotNull())
    who = F.col(person) if isinstance(person, str) else person
    last = F.max_by("outcome", F.struct("recorded_at", "outcome_id")).alias("outcome")
    return known.groupBy(F.col("event_uri").alias("event_id"), who.alias("person")).agg(last)


def revenue_by_event(values: DataFrame) -> DataFrame:
    """``event_id`` and ``revenue``, the sum of all amounts booked for it, refunds included."""
    return values.where(F.col("event_uri").isNotNull()).groupBy(F.col("event_uri").alias("event_id")).agg(F.sum("amount").alias("revenue"))


def no_show_rate_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Share of held meetings whose invitee did not attend, per channel.

    The latest mark of each event and invitee is in force; a meeting without one is not held.
    """
    held = marks_in_force(read_table(spark, root, "meeting_outcomes"))
    counted = held.join(booking_fact(spark, root).select("event_id", "channel"), "event_id").groupBy("channel").agg(
        F.count("*").alias("held"), F.count_if(F.col("outcome") == "no_show").alias("no_shows")
    )
    return counted.withColumn("no_show_rate", F.col("no_shows") / F.col("held"))


def campaign_funnel(spark: SparkSession, root: str) -> DataFrame:
    """How each campaign's meetings go on: scheduled, kept, attended and paying, with their revenue.

    Marks and amounts are summed up per event before they meet it, so an event counts once a stage.
    """
    events = attribute_channel(newest_events(spark, root), dimension(spark, root)).where(F.col("channel").isNotNull() & F.col("status").isin("active", "canceled"))
    marks = marks_in_force(read_table(spark, root, "meeting_outcomes"))
    attended = marks.groupBy("event_id").agg(F.some(F.col("outcome") == "attended").alias("attended"))
    known = events.select("event_id", "channel", "campaign", (F.col("status") == "active").alias("kept"))
    known = known.join(attended, "event_id", "left").join(revenue_by_event(read_table(spark, root, "booking_values")), "event_id", "left")
    revenue = F.sum(F.when(F.col("kept"), F.col("revenue")))
    return known.groupBy("channel", "campaign").agg(
        F.count("*").alias("scheduled"),
        F.count_if("kept").alias("kept"),
        F.count_if(F.col("kept") & F.col("attended")).alias("attended"),
        F.count_if(F.col("kept") & (F.col("revenue") > 0)).alias("paying"),
        F.coalesce(revenue, F.lit(0)).cast("decimal(28,2)").alias("revenue"),
    )


def return_on_spend_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Spend, bookings and their whole revenue per month of booking and channel."""
    money = "decimal(28,2)"
    values = revenue_by_event(read_table(spark, root, "booking_values"))
    month = lambda day: F.trunc(day, "month").alias("month")
    booked = booking_fact(spark, root).where("booking_date is not null").select("event_id", "channel", month("booking_date")).join(values, "event_id", "left")
    booked = booked.groupBy("month", "channel").agg(
        F.count("*").alias("bookings"), F.count_if(F.col("revenue") > 0).alias("paying_bookings"), F.sum("revenue").alias("revenue")
    )
    spent = spend_fact(spark, root).groupBy(month("spend_date"), "channel").agg(F.sum("spend").alias("total_spend"))
    both = spent.join(booked, ["month", "channel"], "full")
    spend, revenue = (F.coalesce(c, F.lit(0)).cast(money) for c in ("total_spend", "revenue"))
    return both.select(
        "month",
        "channel",
        spend.alias("total_spend"),
        *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("bookings", "paying_bookings")),
        revenue.alias("revenue"),
        F.when(spend != 0, (revenue - spend).cast("double") / spend.cast("double")).alias("return_on_spend"),
    )


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB dialect).

NO_SHOW_RATE_BY_CHANNEL_SQL = "WITH " + BOOKING_FACT_CTES + """,
marks AS (
  SELECT *, row_number() OVER (PARTITION BY event_uri, invitee_email ORDER BY recorded_at DESC NULLS LAST, outcome_id DESC) AS n
  FROM meeting_outcomes WHERE outcome IN ('attended', 'no_show')
)
SELECT b.channel, count(*) AS held, count(*) FILTER (WHERE m.outcome = 'no_show') AS no_shows,
       CAST(count(*) FILTER (WHERE m.outcome = 'no_show') AS DOUBLE) / count(*) AS no_show_rate
FROM marks m JOIN booking_fact b ON b.event_id = m.event_uri WHERE m.n = 1 GROUP BY b.channel
"""

CAMPAIGN_FUNNEL_SQL = "WITH " + BOOKING_FACT_CTES + """,
marks AS (
  SELECT *, row_number() OVER (PARTITION BY event_uri, invitee_email ORDER BY recorded_at DESC NULLS LAST, outcome_id DESC) AS n
  FROM meeting_outcomes WHERE outcome IN ('attended', 'no_show')
),
attended AS (SELECT DISTINCT event_uri FROM marks WHERE n = 1 AND outcome = 'attended' AND event_uri IS NOT NULL),
revenue AS (SELECT event_uri, sum(amount) AS revenue FROM booking_values GROUP BY event_uri)
SELECT m.channel, m.campaign, count(*) AS scheduled, count(*) FILTER (WHERE n.status = 'active') AS kept,
       count(*) FILTER (WHERE n.status = 'active' AND a.event_uri IS NOT NULL) AS attended,
       count(*) FILTER (WHERE n.status = 'active' AND r.revenue > 0) AS paying,
       CAST(coalesce(sum(r.revenue) FILTER (WHERE n.status = 'active'), 0) AS DECIMAL(28,2)) AS revenue
FROM newest_events n JOIN event_type_map m ON n.event_type_uri = m.event_type_uri
LEFT JOIN attended a ON a.event_uri = n.event_id LEFT JOIN revenue r ON r.event_uri = n.event_id
WHERE n.status IN ('active', 'canceled') AND m.channel IS NOT NULL GROUP BY m.channel, m.campaign
"""

RETURN_ON_SPEND_BY_MONTH_SQL = "WITH " + SPEND_FACT_CTES + "," + BOOKING_FACT_CTES + """,
revenue AS (SELECT event_uri, sum(amount) AS revenue FROM booking_values GROUP BY event_uri),
booked AS (
  SELECT CAST(date_trunc('month', b.booking_date) AS DATE) AS month, b.channel, count(*) AS bookings,
         count(*) FILTER (WHERE r.revenue > 0) AS paying_bookings, sum(r.revenue) AS revenue
  FROM booking_fact b LEFT JOIN revenue r ON r.event_uri = b.event_id WHERE b.booking_date IS NOT NULL GROUP BY ALL
),
spent AS (SELECT CAST(date_trunc('month', spend_date) AS DATE) AS month, channel, sum(spend) AS spend FROM spend_fact GROUP BY ALL)
SELECT month, channel, CAST(coalesce(s.spend, 0) AS DECIMAL(28,2)) AS total_spend, coalesce(b.bookings, 0) AS bookings,
       coalesce(b.paying_bookings, 0) AS paying_bookings, CAST(coalesce(b.revenue, 0) AS DECIMAL(28,2)) AS revenue,
       CAST(coalesce(b.revenue, 0) - s.spend AS DOUBLE) / nullif(CAST(s.spend AS DOUBLE), 0) AS return_on_spend
FROM spent s FULL JOIN booked b USING (month, channel)
"""

"""Staff workload jobs: load, leaderboard, daily minutes, double bookings, teams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotmetrics.operators import organizers, quantiles
from slotmetrics.operators.star import attribute_channel
from slotmetrics.plans.inputs import BOOKING_FACT_CTES, booking_fact, dimension, newest_events


def organizer_load(spark: SparkSession, root: str) -> DataFrame:
    """Meetings, total and average minutes per organizer."""
    return organizers.organizer_load(booking_fact(spark, root))


def organizer_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """The ten busiest organizers by meetings."""
    return organizers.organizer_leaderboard(organizers.organizer_load(booking_fact(spark, root)), 10)


def organizer_daily_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Meetings and booked minutes per organizer per day of meeting."""
    return organizers.organizer_daily_minutes(booking_fact(spark, root))


def organizer_channel_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Meetings per organizer, one column per main channel plus the rest."""
    return organizers.organizer_channel_matrix(booking_fact(spark, root))


def workload_imbalance(spark: SparkSession, root: str) -> DataFrame:
    """Weekly meetings per organizer with share of the week and ratio to the mean."""
    return organizers.workload_imbalance(booking_fact(spark, root))


def organizer_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Double-booked organizers: overlapping meetings and peak concurrency."""
    return organizers.organizer_overlaps(booking_fact(spark, root))


def organizer_cancellations(spark: SparkSession, root: str) -> DataFrame:
    """Scheduled and canceled meetings per organizer, from each event's newest state."""
    return organizers.cancellation_counts(newest_events(spark, root), "organizer_email")


def cancellation_rate_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Share of scheduled meetings per channel whose newest state is canceled."""
    attributed = attribute_channel(newest_events(spark, root), dimension(spark, root), how="left")
    return organizers.cancellation_counts(attributed.where(F.col("channel").isNotNull()), "channel")


def cancellation_rate_by_lead_time(spark: SparkSession, root: str) -> DataFrame:
    """Cancellation rate per channel and band of booking lead time."""
    attributed = attribute_channel(newest_events(spark, root), dimension(spark, root), how="left")
    return organizers.cancellation_rate_by_lead_time(attributed.where(F.col("channel").isNotNull()))


def _lead_hours(fact: DataFrame) -> DataFrame:
    hours = (F.unix_micros("start_time") - F.unix_micros("event_created_at")) / F.lit(3_600_000_000.0)
    return fact.select("channel", hours.alias("lead_hours")).where(F.col("lead_hours").isNotNull())


def booking_lead_time_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, exact median and maximum booking lead time per channel (hours)."""
    leads = _lead_hours(booking_fact(spark, root))
    summary = leads.groupBy("channel").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.avg("lead_hours").alias("avg_lead_hours"),
        F.max("lead_hours").alias("max_lead_hours"),
    )
    median = quantiles.exact_median(leads, "channel", "lead_hours").withColumnRenamed(
        "median", "median_lead_hours"
    )
    return summary.join(median, "channel").select(
        "channel", "bookings", "avg_lead_hours", "median_lead_hours", "max_lead_hours"
    )


def approx_lead_time_quantiles_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of lead time per channel."""
    return quantiles.approx_quantiles(
        _lead_hours(booking_fact(spark, root)),
        "channel",
        "lead_hours",
        {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99},
        "bookings",
    )


def approx_duration_quantiles_by_organizer(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median and 90th percentile meeting length per organizer."""
    fact = booking_fact(spark, root).where(F.col("organizer_email").isNotNull())
    return quantiles.approx_quantiles(
        fact, "organizer_email", "duration_minutes", {"p50_minutes": 0.5, "p90_minutes": 0.9}, "meetings"
    )


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB dialect) over views named after the raw tables.

ORGANIZER_LOAD_SQL = "WITH " + BOOKING_FACT_CTES + """
SELECT organizer_email, max(organizer_name) AS organizer_name, count(*) AS meetings,
       CAST(sum(duration_minutes) AS BIGINT) AS total_minutes, avg(duration_minutes) AS avg_minutes
FROM booking_fact GROUP BY organizer_email
"""

ORGANIZER_LEADERBOARD_SQL = "WITH " + BOOKING_FACT_CTES + """,
load AS (SELECT organizer_email, max(organizer_name) AS organizer_name, count(*) AS meetings,
                CAST(sum(duration_minutes) AS BIGINT) AS total_minutes
         FROM booking_fact WHERE organizer_email IS NOT NULL GROUP BY organizer_email)
SELECT CAST(rank() OVER (ORDER BY meetings DESC) AS INTEGER) AS rank, organizer_email, organizer_name, meetings, total_minutes
FROM load ORDER BY meetings DESC, organizer_email LIMIT 10
"""

ORGANIZER_DAILY_MINUTES_SQL = "WITH " + BOOKING_FACT_CTES + """
SELECT organizer_email, CAST(start_time AS DATE) AS meeting_date, count(*) AS meetings,
       CAST(coalesce(sum(duration_minutes), 0) AS BIGINT) AS booked_minutes,
       min(start_time) AS first_start, max(end_time) AS last_end
FROM booking_fact WHERE organizer_email IS NOT NULL AND start_time IS NOT NULL GROUP BY 1, 2
"""

ORGANIZER_CHANNEL_MATRIX_SQL = "WITH " + BOOKING_FACT_CTES + """
SELECT organizer_email,
       count(*) FILTER (WHERE channel = 'facebook') AS facebook,
       count(*) FILTER (WHERE channel = 'youtube') AS youtube,
       count(*) FILTER (WHERE channel = 'tiktok') AS tiktok,
       count(*) FILTER (WHERE channel = 'google') AS google,
       count(*) FILTER (WHERE channel = 'linkedin') AS linkedin,
       count(*) FILTER (WHERE channel IS NULL OR channel NOT IN ('facebook', 'youtube', 'tiktok', 'google', 'linkedin')) AS other
FROM booking_fact GROUP BY organizer_email
"""

WORKLOAD_IMBALANCE_SQL = "WITH " + BOOKING_FACT_CTES + """,
wk AS (SELECT CAST(date_trunc('week', CAST(start_time AS DATE)) AS DATE) AS week_start, organizer_email, count(*) AS meetings
       FROM booking_fact WHERE organizer_email IS NOT NULL AND start_time IS NOT NULL GROUP BY 1, 2)
SELECT week_start, organizer_email, meetings,
       meetings / sum(meetings) OVER (PARTITION BY week_start) AS share,
       meetings / avg(meetings) OVER (PARTITION BY week_start) AS ratio_to_mean
FROM wk
"""

ORGANIZER_OVERLAPS_SQL = "WITH " + BOOKING_FACT_CTES + """,
m AS (SELECT organizer_email, event_id, start_time AS s, end_time AS e FROM booking_fact
      WHERE organizer_email IS NOT NULL AND start_time IS NOT NULL AND end_time IS NOT NULL AND end_time > start_time),
flags AS (
  SELECT a.organizer_email, a.event_id,
         bool_or(b.event_id IS NOT NULL) AS hit
  FROM m a LEFT JOIN m b ON a.organizer_email = b.organizer_email AND a.event_id IS DISTINCT FROM b.event_id
       AND a.s < b.e AND b.s < a.e
  GROUP BY 1, 2
),
pts AS (SELECT organizer_email, s AS t, 1 AS d FROM m UNION ALL SELECT organizer_email, e, -1 FROM m),
running AS (SELECT organizer_email, sum(d) OVER (PARTITION BY organizer_email ORDER BY t, d ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c FROM pts),
peak AS (SELECT organizer_email, max(c) AS max_concurrent FROM running GROUP BY 1)
SELECT f.organizer_email, count(*) AS meetings, count(*) FILTER (WHERE hit) AS overlapping_meetings,
       CAST(any_value(p.max_concurrent) AS BIGINT) AS max_concurrent
FROM flags f JOIN peak p ON p.organizer_email = f.organizer_email
GROUP BY f.organizer_email
"""

ORGANIZER_CANCELLATIONS_SQL = "WITH " + BOOKING_FACT_CTES + """
SELECT organizer_email, count(*) AS scheduled, count(*) FILTER (WHERE status = 'canceled') AS canceled,
       CAST(count(*) FILTER (WHERE status = 'canceled') AS DOUBLE) / count(*) AS cancel_rate
FROM newest_events WHERE status IN ('active', 'canceled') GROUP BY organizer_email
"""

CANCELLATION_RATE_BY_CHANNEL_SQL = "WITH " + BOOKING_FACT_CTES + """
SELECT m.channel, count(*) AS scheduled, count(*) FILTER (WHERE n.status = 'canceled') AS canceled,
       CAST(count(*) FILTER (WHERE n.status = 'canceled') AS DOUBLE) / count(*) AS cancel_rate
FROM newest_events n JOIN event_type_map m ON n.event_type_uri = m.event_type_uri
WHERE n.status IN ('active', 'canceled') AND m.channel IS NOT NULL GROUP BY m.channel
"""

CANCELLATION_RATE_BY_LEAD_TIME_SQL = "WITH " + BOOKING_FACT_CTES + """,
timed AS (
  SELECT m.channel, n.status, epoch_us(n.start_time) - epoch_us(n.event_created_at) AS lead_us
  FROM newest_events n JOIN event_type_map m ON n.event_type_uri = m.event_type_uri
  WHERE n.status IN ('active', 'canceled') AND m.channel IS NOT NULL
    AND n.start_time IS NOT NULL AND n.event_created_at IS NOT NULL),
banded AS (
  SELECT channel, status,
         CASE WHEN lead_us < 1 * 86400000000 THEN 1 WHEN lead_us < 2 * 86400000000 THEN 2
              WHEN lead_us < 4 * 86400000000 THEN 3 WHEN lead_us < 7 * 86400000000 THEN 4
              WHEN lead_us < 14 * 86400000000 THEN 5 WHEN lead_us < 30 * 86400000000 THEN 6 ELSE 7 END AS band
  FROM timed)
SELECT channel, band,
       ['under 1 day', '1-2 days', '2-4 days', '4-7 days', '7-14 days', '14-30 days', '30 days or more'][band]
         AS lead_time_band,
       count(*) AS scheduled, count(*) FILTER (WHERE status = 'canceled') AS canceled,
       CAST(count(*) FILTER (WHERE status = 'canceled') AS DOUBLE) / count(*) AS cancel_rate
FROM banded GROUP BY channel, band
"""

BOOKING_LEAD_TIME_BY_CHANNEL_SQL = "WITH " + BOOKING_FACT_CTES + """,
lt AS (SELECT channel, (epoch_us(start_time) - epoch_us(event_created_at)) / 3600000000.0 AS h
       FROM booking_fact WHERE start_time IS NOT NULL AND event_created_at IS NOT NULL)
SELECT channel, count(*) AS bookings, avg(h) AS avg_lead_hours, median(h) AS median_lead_hours, max(h) AS max_lead_hours
FROM lt GROUP BY channel
"""

"""Booking and spend KPI jobs over a folder of raw tables.

Each job takes the session and the folder holding the raw tables, builds the facts
it needs and returns its result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotmetrics.operators import kpis, trends
from slotmetrics.plans.inputs import (
    BOOKING_FACT_CTES,
    SPEND_FACT_CTES,
    booking_fact,
    dimension,
    spend_fact,
)

# The booking value used for return on spend.
VALUE_PER_BOOKING = 150.00

# The dashboard slice: inclusive dates and the main paid channels.
SLICE_FIRST_DAY = "2025-05-01"
SLICE_LAST_DAY = "2025-06-30"
SLICE_CHANNELS = ["facebook", "youtube", "tiktok"]


def cost_per_booking(spark: SparkSession, root: str) -> DataFrame:
    """What a booking costs on each channel: total spend over all days / bookings."""
    return kpis.cost_per_booking(spend_fact(spark, root), booking_fact(spark, root))


def daily_bookings_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Bookings per channel per UTC day of booking."""
    return kpis.daily_bookings_by_channel(booking_fact(spark, root))


def cost_per_booking_by_campaign(spark: SparkSession, root: str) -> DataFrame:
    """Cost per booking per channel and campaign, spend split evenly over campaigns."""
    return kpis.cost_per_booking_by_campaign(
        spend_fact(spark, root), booking_fact(spark, root), dimension(spark, root)
    )


def channel_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Spend, bookings, their shares, cost per booking and ROI per channel."""
    return kpis.channel_attribution(cost_per_booking(spark, root), VALUE_PER_BOOKING)


def kpi_totals(spark: SparkSession, root: str) -> DataFrame:
    """Headline figures: total spend, total bookings, overall cost per booking."""
    return kpis.kpi_totals(spend_fact(spark, root), booking_fact(spark, root))


def daily_spend_and_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Spend and bookings per day and channel with the day's cost per booking."""
    return kpis.daily_spend_and_bookings(spend_fact(spark, root), booking_fact(spark, root))


def cumulative_spend_and_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Spend, bookings and cost per booking to date per channel, every day."""
    return kpis.cumulative_spend_and_bookings(daily_spend_and_bookings(spark, root))


def monthly_channel_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Monthly spend and bookings per channel with monthly subtotals and a total."""
    return kpis.monthly_channel_rollup(daily_spend_and_bookings(spark, root))


def rolling_cost_per_booking_7d(spark: SparkSession, root: str) -> DataFrame:
    """Cost per booking over trailing seven days per channel."""
    return kpis.rolling_cost_per_booking(daily_spend_and_bookings(spark, root), 7)


def sliced_cost_per_booking(spark: SparkSession, root: str) -> DataFrame:
    """Cost per booking for the dashboard slice, filters applied before aggregation."""
    return kpis.sliced_cost_per_booking(
        spend_fact(spark, root),
        booking_fact(spark, root),
        SLICE_FIRST_DAY,
        SLICE_LAST_DAY,
        channels=SLICE_CHANNELS,
    )


def spend_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Booking days of a channel without usable spend."""
    return kpis.spend_coverage_gaps(
        kpis.daily_bookings_by_channel(booking_fact(spark, root)), spend_fact(spark, root)
    )


def location_type_mix(spark: SparkSession, root: str) -> DataFrame:
    """Bookings per location type and channel with their share of the channel."""
    return kpis.location_type_mix(booking_fact(spark, root))


def meeting_duration_by_event_type(spark: SparkSession, root: str) -> DataFrame:
    """Bookings and their length per event type."""
    return kpis.meeting_duration_by_event_type(booking_fact(spark, root))


def meetings_by_start_date(spark: SparkSession, root: str) -> DataFrame:
    """Booked meetings per day of meeting and channel."""
    return kpis.meetings_by_start_date(booking_fact(spark, root))


def booking_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """Bookings by weekday and hour of the meeting's start (UTC)."""
    return kpis.booking_heatmap(booking_fact(spark, root), "UTC")


def weekly_booking_trend(spark: SparkSession, root: str) -> DataFrame:
    """Bookings per channel per Monday-based week."""
    return kpis.weekly_booking_trend(booking_fact(spark, root))


def weekly_bookings_change(spark: SparkSession, root: str) -> DataFrame:
    """Week-over-week change in bookings per channel."""
    return kpis.weekly_bookings_change(weekly_booking_trend(spark, root))


def rolling_bookings_7d(spark: SparkSession, root: str) -> DataFrame:
    """Daily bookings per channel with their trailing seven-day sum."""
    return trends.rolling_bookings(trends.booking_spine(booking_fact(spark, root)), 7)


def moving_average_bookings_7d(spark: SparkSession, root: str) -> DataFrame:
    """Seven-day moving average of daily bookings per channel."""
    return trends.moving_average_bookings(trends.booking_spine(booking_fact(spark, root)), 7)


def booking_seasonality_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Average daily bookings per channel and weekday and its seasonal index."""
    return trends.booking_seasonality(trends.booking_spine(booking_fact(spark, root)), "day_of_week")


def booking_seasonality_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Average daily bookings per channel and month number and its seasonal index."""
    return trends.booking_seasonality(trends.booking_spine(booking_fact(spark, root)), "month")


def daily_booking_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Channel-days more than three standard deviations off the previous 28 days."""
    return trends.daily_booking_anomalies(trends.booking_spine(booking_fact(spark, root)), 28, 3.0)


def spend_response_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares line of daily bookings on daily spend per channel."""
    return trends.spend_response(daily_spend_and_bookings(spark, root), 3)


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB dialect) for the jobs above, over views named after the
# raw tables.  Tests compare each job with its statement.

_CPB_CTE = """
cpb_spend AS (SELECT channel, sum(spend) AS total_spend FROM spend_fact GROUP BY channel),
cpb_bookings AS (SELECT channel, count(*) AS bookings FROM booking_fact GROUP BY channel),
cpb AS (
  SELECT coalesce(s.channel, b.channel) AS channel,
         CAST(coalesce(s.total_spend, 0) AS DECIMAL(28,2)) AS total_spend,
         CAST(coalesce(b.bookings, 0) AS BIGINT) AS bookings,
         CAST(coalesce(s.total_spend, 0) AS DOUBLE) / nullif(coalesce(b.bookings, 0), 0) AS cost_per_booking
  FROM cpb_spend s FULL JOIN cpb_bookings b ON s.channel = b.channel
)"""

_DAILY_CTE = """
d_spend AS (SELECT spend_date AS day, channel, sum(spend) AS spend FROM spend_fact GROUP BY 1, 2),
d_bookings AS (SELECT booking_date AS day, channel, count(*) AS bookings FROM booking_fact
               WHERE booking_date IS NOT NULL GROUP BY 1, 2),
daily AS (
  SELECT coalesce(s.day, b.day) AS day, coalesce(s.channel, b.channel) AS channel,
         CAST(coalesce(s.spend, 0) AS DECIMAL(18,2)) AS spend,
         CAST(coalesce(b.bookings, 0) AS BIGINT) AS bookings
  FROM d_spend s FULL JOIN d_bookings b ON s.day = b.day AND s.channel = b.channel
)"""

_SPINE_CTE = """
sp_daily AS (SELECT channel, booking_date, count(*) AS bookings FROM booking_fact
             WHERE booking_date IS NOT NULL GROUP BY 1, 2),
sp_days AS (SELECT CAST(unnest(generate_series(min(booking_date), max(booking_date), INTERVAL 1 DAY)) AS DATE) AS booking_date
            FROM sp_daily),
spine AS (
  SELECT d.booking_date, c.channel, CAST(coalesce(x.bookings, 0) AS BIGINT) AS bookings
  FROM (SELECT DISTINCT channel FROM sp_daily) c CROSS JOIN sp_days d
  LEFT JOIN sp_daily x ON x.channel = c.channel AND x.booking_date = d.booking_date
)"""

_WITH_FACTS = "WITH " + SPEND_FACT_CTES + ",\n" + BOOKING_FACT_CTES

COST_PER_BOOKING_SQL = _WITH_FACTS + "," + _CPB_CTE + "\nSELECT * FROM cpb"

DAILY_BOOKINGS_BY_CHANNEL_SQL = (
    "WITH " + BOOKING_FACT_CTES
    + "\nSELECT booking_date, channel, count(*) AS bookings FROM booking_fact GROUP BY 1, 2"
)

COST_PER_BOOKING_BY_CAMPAIGN_SQL = _WITH_FACTS + "," + _CPB_CTE + """,
campaigns AS (SELECT DISTINCT channel, campaign FROM event_type_map WHERE channel IS NOT NULL),
campaign_counts AS (SELECT channel, count(*) AS n FROM campaigns GROUP BY channel),
slots AS (
  SELECT coalesce(c.channel, k.channel) AS channel, k.campaign, coalesce(c.total_spend, 0) AS total_spend, coalesce(n.n, 1) AS n
  FROM cpb c FULL JOIN campaigns k ON k.channel = c.channel
  LEFT JOIN campaign_counts n ON n.channel = coalesce(c.channel, k.channel)
),
booked AS (SELECT channel, campaign, count(*) AS bookings FROM booking_fact GROUP BY 1, 2)
SELECT s.channel, s.campaign,
       CAST(s.total_spend AS DOUBLE) / s.n AS allocated_spend,
       CAST(coalesce(b.bookings, 0) AS BIGINT) AS bookings,
       (CAST(s.total_spend AS DOUBLE) / s.n) / nullif(coalesce(b.bookings, 0), 0) AS cost_per_booking
FROM slots s LEFT JOIN booked b ON b.channel = s.channel AND b.campaign IS NOT DISTINCT FROM s.campaign
"""

CHANNEL_ATTRIBUTION_SQL = _WITH_FACTS + "," + _CPB_CTE + f"""
SELECT channel, total_spend, bookings, cost_per_booking,
       CAST(total_spend AS DOUBLE) / nullif(CAST(sum(total_spend) OVER () AS DOUBLE), 0) AS spend_share,
       CAST(bookings AS DOUBLE) / nullif(CAST(sum(bookings) OVER () AS DOUBLE), 0) AS booking_share,
       (bookings * {VALUE_PER_BOOKING} - CAST(total_spend AS DOUBLE)) / nullif(CAST(total_spend AS DOUBLE), 0) AS roi
FROM cpb
"""

KPI_TOTALS_SQL = _WITH_FACTS + """
SELECT CAST(coalesce((SELECT sum(spend) FROM spend_fact), 0) AS DECIMAL(28,2)) AS total_spend,
       CAST((SELECT count(*) FROM booking_fact) AS BIGINT) AS total_bookings,
       CAST(coalesce((SELECT sum(spend) FROM spend_fact), 0) AS DOUBLE)
         / nullif((SELECT count(*) FROM booking_fact), 0) AS cost_per_booking
"""

DAILY_SPEND_AND_BOOKINGS_SQL = _WITH_FACTS + "," + _DAILY_CTE + """
SELECT day, channel, spend, bookings, CAST(spend AS DOUBLE) / nullif(bookings, 0) AS cost_per_booking FROM daily
"""

_DAILY_FILLED_CTE = """
bounds AS (SELECT channel, min(day) AS f, max(day) AS l FROM daily GROUP BY channel),
grid AS (SELECT channel, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS day FROM bounds),
filled AS (
  SELECT g.day, g.channel, coalesce(d.spend, 0) AS spend, coalesce(d.bookings, 0) AS bookings
  FROM grid g LEFT JOIN daily d ON d.channel = g.channel AND d.day = g.day
)"""

CUMULATIVE_SPEND_AND_BOOKINGS_SQL = _WITH_FACTS + "," + _DAILY_CTE + "," + _DAILY_FILLED_CTE + """
SELECT day, channel,
       CAST(sum(spend) OVER w AS DECIMAL(28,2)) AS cumulative_spend,
       CAST(sum(bookings) OVER w AS BIGINT) AS cumulative_bookings,
       CAST(sum(spend) OVER w AS DOUBLE) / nullif(sum(bookings) OVER w, 0) AS cost_per_booking_to_date
FROM filled
WINDOW w AS (PARTITION BY channel ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

ROLLING_COST_PER_BOOKING_7D_SQL = _WITH_FACTS + "," + _DAILY_CTE + "," + _DAILY_FILLED_CTE + """
SELECT day, channel,
       CAST(sum(spend) OVER w AS DECIMAL(28,2)) AS spend_7d,
       CAST(sum(bookings) OVER w AS BIGINT) AS bookings_7d,
       CAST(sum(spend) OVER w AS DOUBLE) / nullif(sum(bookings) OVER w, 0) AS cost_per_booking_7d
FROM filled
WINDOW w AS (PARTITION BY channel ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

MONTHLY_CHANNEL_ROLLUP_SQL = _WITH_FACTS + "," + _DAILY_CTE + """,
m AS (SELECT date_trunc('month', day)::DATE AS month, channel, spend, bookings FROM daily),
levels AS (
  SELECT 'channel' AS level, month, channel, sum(spend) AS s, sum(bookings) AS b FROM m GROUP BY month, channel
  UNION ALL
  SELECT 'month', month, NULL, sum(spend), sum(bookings) FROM m GROUP BY month
  UNION ALL
  SELECT 'total', NULL, NULL, sum(spend), sum(bookings) FROM m
)
SELECT level, month, channel,
       CAST(coalesce(s, 0) AS DECIMAL(28,2)) AS total_spend,
       CAST(coalesce(b, 0) AS BIGINT) AS bookings,
       CAST(coalesce(s, 0) AS DOUBLE) / nullif(coalesce(b, 0), 0) AS cost_per_booking
FROM levels
"""

SLICED_COST_PER_BOOKING_SQL = (
    "WITH " + SPEND_FACT_CTES + ",\n" + BOOKING_FACT_CTES + """,
sliced_spend AS (SELECT channel, sum(spend) AS total_spend FROM spend_fact
  WHERE spend_date BETWEEN DATE '2025-05-01' AND DATE '2025-06-30' AND channel IN ('facebook', 'youtube', 'tiktok')
  GROUP BY channel),
sliced_bookings AS (SELECT channel, count(*) AS bookings FROM booking_fact
  WHERE booking_date BETWEEN DATE '2025-05-01' AND DATE '2025-06-30' AND channel IN ('facebook', 'youtube', 'tiktok')
  GROUP BY channel)
SELECT coalesce(s.channel, b.channel) AS channel,
       CAST(coalesce(s.total_spend, 0) AS DECIMAL(28,2)) AS total_spend,
       CAST(coalesce(b.bookings, 0) AS BIGINT) AS bookings,
       CAST(coalesce(s.total_spend, 0) AS DOUBLE) / nullif(coalesce(b.bookings, 0), 0) AS cost_per_booking
FROM sliced_spend s FULL JOIN sliced_bookings b ON s.channel = b.channel
"""
)

SPEND_COVERAGE_GAPS_SQL = _WITH_FACTS + """,
db AS (SELECT booking_date, channel, count(*) AS bookings FROM booking_fact WHERE booking_date IS NOT NULL GROUP BY 1, 2)
SELECT db.booking_date, db.channel, db.bookings,
       CASE WHEN s.channel IS NULL THEN 'no_spend' ELSE 'null_spend' END AS gap
FROM db LEFT JOIN spend_fact s ON s.spend_date = db.booking_date AND s.channel = db.channel
WHERE s.channel IS NULL OR s.spend IS NULL
"""

LOCATION_TYPE_MIX_SQL = "WITH " + BOOKING_FACT_CTES + """
SELECT channel, location_type, count(*) AS bookings,
       count(*) / sum(count(*)) OVER (PARTITION BY channel) AS share
FROM booking_fact GROUP BY channel, location_type
"""

MEETING_DURATION_BY_EVENT_TYPE_SQL = "WITH " + BOOKING_FACT_CTES + """
SELECT event_type_uri, any_value(channel) AS channel, any_value(campaign) AS campaign, count(*) AS meetings,
       avg(duration_minutes) AS avg_minutes, min(duration_minutes) AS min_minutes, max(duration_minutes) AS max_minutes
FROM booking_fact GROUP BY event_type_uri
"""

MEETINGS_BY_START_DATE_SQL = "WITH " + BOOKING_FACT_CTES + """
SELECT CAST(start_time AS DATE) AS meeting_date, channel, count(*) AS meetings,
       CAST(coalesce(sum(duration_minutes), 0) AS BIGINT) AS booked_minutes,
       count(DISTINCT organizer_email) AS organizers
FROM booking_fact WHERE start_time IS NOT NULL GROUP BY 1, 2
"""

BOOKING_HEATMAP_SQL = "WITH " + BOOKING_FACT_CTES + """
SELECT CAST(isodow(start_time) AS INTEGER) AS day_of_week, CAST(hour(start_time) AS INTEGER) AS hour,
       count(*) AS bookings
FROM booking_fact GROUP BY 1, 2
"""

WEEKLY_BOOKING_TREND_SQL = "WITH " + BOOKING_FACT_CTES + """
SELECT CAST(date_trunc('week', booking_date) AS DATE) AS week_start, channel, count(*) AS bookings
FROM booking_fact GROUP BY 1, 2
"""

WEEKLY_BOOKINGS_CHANGE_SQL = "WITH " + BOOKING_FACT_CTES + """,
wk AS (SELECT CAST(date_trunc('week', booking_date) AS DATE) AS week_start, channel, count(*) AS bookings
       FROM booking_fact WHERE booking_date IS NOT NULL GROUP BY 1, 2),
bounds AS (SELECT channel, min(week_start) AS f, max(week_start) AS l FROM wk GROUP BY channel),
grid AS (SELECT channel, CAST(unnest(generate_series(f, l, INTERVAL 7 DAY)) AS DATE) AS week_start FROM bounds),
filled AS (SELECT g.week_start, g.channel, CAST(coalesce(w.bookings, 0) AS BIGINT) AS bookings
           FROM grid g LEFT JOIN wk w ON w.channel = g.channel AND w.week_start = g.week_start),
lagged AS (SELECT *, lag(bookings) OVER (PARTITION BY channel ORDER BY week_start) AS previous_bookings FROM filled)
SELECT week_start, channel, bookings, previous_bookings, bookings - previous_bookings AS change,
       CAST(bookings - previous_bookings AS DOUBLE) / nullif(previous_bookings, 0) AS pct_change
FROM lagged
"""

ROLLING_BOOKINGS_7D_SQL = "WITH " + BOOKING_FACT_CTES + "," + _SPINE_CTE + """
SELECT booking_date, channel, bookings,
       CAST(sum(bookings) OVER (PARTITION BY channel ORDER BY booking_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling_bookings
FROM spine
"""

MOVING_AVERAGE_BOOKINGS_7D_SQL = "WITH " + BOOKING_FACT_CTES + "," + _SPINE_CTE + """
SELECT booking_date, channel, bookings,
       avg(bookings) OVER (PARTITION BY channel ORDER BY booking_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS moving_avg
FROM spine
"""

BOOKING_SEASONALITY_BY_WEEKDAY_SQL = "WITH " + BOOKING_FACT_CTES + "," + _SPINE_CTE + """,
b AS (SELECT channel, CAST(isodow(booking_date) AS INTEGER) AS day_of_week, sum(bookings) AS s, count(*) AS n
      FROM spine GROUP BY 1, 2)
SELECT channel, day_of_week, CAST(s AS DOUBLE) / n AS avg_daily_bookings,
       (CAST(s AS DOUBLE) / n) / nullif(CAST(sum(s) OVER (PARTITION BY channel) AS DOUBLE) / sum(n) OVER (PARTITION BY channel), 0) AS seasonal_index
FROM b
"""

BOOKING_SEASONALITY_BY_MONTH_SQL = "WITH " + BOOKING_FACT_CTES + "," + _SPINE_CTE + """,
b AS (SELECT channel, CAST(month(booking_date) AS INTEGER) AS month, sum(bookings) AS s, count(*) AS n
      FROM spine GROUP BY 1, 2)
SELECT channel, month, CAST(s AS DOUBLE) / n AS avg_daily_bookings,
       (CAST(s AS DOUBLE) / n) / nullif(CAST(sum(s) OVER (PARTITION BY channel) AS DOUBLE) / sum(n) OVER (PARTITION BY channel), 0) AS seasonal_index
FROM b
"""

DAILY_BOOKING_ANOMALIES_SQL = "WITH " + BOOKING_FACT_CTES + "," + _SPINE_CTE + """,
scored AS (
  SELECT booking_date, channel, bookings,
         row_number() OVER (PARTITION BY channel ORDER BY booking_date) AS n,
         avg(bookings) OVER w AS baseline_mean,
         stddev_pop(bookings) OVER w AS baseline_std
  FROM spine
  WINDOW w AS (PARTITION BY channel ORDER BY booking_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT booking_date, channel, bookings, baseline_mean, baseline_std,
       CASE WHEN baseline_std <> 0 THEN (bookings - baseline_mean) / baseline_std END AS z,
       coalesce(abs(CASE WHEN baseline_std <> 0 THEN (bookings - baseline_mean) / baseline_std END) > 3, false) AS anomaly
FROM scored WHERE n > 28
"""

SPEND_RESPONSE_BY_CHANNEL_SQL = _WITH_FACTS + "," + _DAILY_CTE + """,
pts AS (SELECT channel, CAST(spend AS DOUBLE) AS x, CAST(bookings AS DOUBLE) AS y FROM daily),
fit AS (SELECT channel, count(*) AS days, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
               regr_r2(y, x) AS r2raw, min(x) AS mnx, max(x) AS mxx, min(y) AS mny, max(y) AS mxy
        FROM pts GROUP BY channel)
SELECT channel, CAST(days AS BIGINT) AS days, slope, intercept,
       CASE WHEN mny = mxy THEN 0.0 ELSE r2raw END AS r2
FROM fit WHERE days >= 3 AND mnx <> mxx
"""

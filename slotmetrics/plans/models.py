"""Learned views: August bookings forecast and cancellation risk of new bookings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotmetrics.operators import models
from slotmetrics.operators.star import attribute_channel
from slotmetrics.operators.trends import booking_spine
from slotmetrics.plans.inputs import booking_fact, dimension, newest_events

UTC = dt.timezone.utc

# Forecast: train on days up to the end of July, forecast every day of August.
FORECAST_TRAIN_UNTIL = dt.date(2025, 7, 31)
FORECAST_FIRST_DAY = dt.date(2025, 8, 1)
FORECAST_LAST_DAY = dt.date(2025, 8, 31)

# Risk: learn from bookings made before July, score those made from July on.
RISK_SPLIT = dt.datetime(2025, 7, 1, tzinfo=UTC)


def daily_bookings_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecast daily bookings per channel for August from the days before it."""
    spine = booking_spine(booking_fact(spark, root))
    return models.forecast_daily_bookings(spine, FORECAST_TRAIN_UNTIL, FORECAST_FIRST_DAY, FORECAST_LAST_DAY)


def scheduled_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Newest state of each attributed event that was booked and then kept or canceled."""
    attributed = attribute_channel(newest_events(spark, root), dimension(spark, root), how="left")
    return attributed.where(
        F.col("status").isin("active", "canceled")
        & F.col("channel").isNotNull()
        & F.col("event_created_at").isNotNull()
    )


def cancellation_risk_scores(spark: SparkSession, root: str) -> DataFrame:
    """Cancellation probability for bookings made on or after the split date."""
    return models.cancellation_risk(scheduled_outcomes(spark, root), RISK_SPLIT)

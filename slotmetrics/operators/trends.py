"""Daily booking series per channel: zero-filled spine, rolling sums, seasonality,
anomalies and a least-squares spend response.

The fact is first reduced to one row per (channel, day) with a partial
aggregation, so the windows below run over a table whose size is channels x days,
independent of the number of bookings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotmetrics.operators.kpis import ratio


def booking_spine(fact: DataFrame) -> DataFrame:
    """(booking_date, channel, bookings) for every channel of the fact and every
    calendar day from the fact's earliest to its latest booking_date; 0 on empty days."""
    daily = fact.groupBy("channel", "booking_date").agg(F.count(F.lit(1)).alias("bookings"))
    everything = Window.partitionBy()
    channels = (
        daily.groupBy("channel")
        .agg(F.min("booking_date").alias("_first"), F.max("booking_date").alias("_last"))
        .select(
            "channel",
            F.min("_first").over(everything).alias("_first"),
            F.max("_last").over(everything).alias("_last"),
        )
    )
    grid = channels.select("channel", F.explode(F.sequence("_first", "_last")).alias("booking_date"))
    return grid.join(daily, ["channel", "booking_date"], "left").select(
        "booking_date", "channel", F.coalesce("bookings", F.lit(0)).cast("bigint").alias("bookings")
    )


def rolling_bookings(spine: DataFrame, days: int | None = 7) -> DataFrame:
    """Sum of bookings over the day and the ``days - 1`` days before it (None: to date)."""
    start = Window.unboundedPreceding if days is None else 1 - days
    frame = Window.partitionBy("channel").orderBy("booking_date").rowsBetween(start, 0)
    return spine.withColumn("rolling_bookings", F.sum("bookings").over(frame).cast("bigint"))


def moving_average_bookings(spine: DataFrame, days: int = 7) -> DataFrame:
    """Mean of bookings over the day and the ``days - 1`` days before it in range."""
    frame = Window.partitionBy("channel").orderBy("booking_date").rowsBetween(1 - days, 0)
    return spine.withColumn("moving_avg", F.avg(F.col("bookings").cast("double")).over(frame))


def booking_seasonality(spine: DataFrame, by: str) -> DataFrame:
    """Average daily bookings per channel and weekday (``by='day_of_week'``) or month
    number (``by='month'``), and its ratio to the channel's overall daily mean."""
    if by == "day_of_week":
        bucket = (F.weekday("booking_date") + 1).cast("int")
    elif by == "month":
        bucket = F.month("booking_date").cast("int")
    else:
        raise ValueError("by must be 'day_of_week' or 'month'")
    per_bucket = spine.groupBy("channel", bucket.alias(by)).agg(
        F.sum("bookings").alias("_bookings"), F.count(F.lit(1)).alias("_days")
    )
    per_channel = Window.partitionBy("channel")
    overall = F.sum("_bookings").over(per_channel) / F.sum("_days").over(per_channel)
    avg_daily = F.col("_bookings").cast("double") / F.col("_days")
    return per_bucket.select(
        "channel",
        by,
        avg_daily.alias("avg_daily_bookings"),
        F.try_divide(avg_daily, overall.cast("double")).alias("seasonal_index"),
    )


def daily_booking_anomalies(spine: DataFrame, baseline_days: int = 28, threshold: float = 3.0) -> DataFrame:
    """Flag days whose bookings are more than ``threshold`` population standard
    deviations from the mean of the previous ``baseline_days`` days."""
    ordered = Window.partitionBy("channel").orderBy("booking_date")
    before = ordered.rowsBetween(-baseline_days, -1)
    x = F.col("bookings").cast("double")
    scored = spine.select(
        "booking_date",
        "channel",
        "bookings",
        F.row_number().over(ordered).alias("_n"),
        F.avg(x).over(before).alias("baseline_mean"),
        F.stddev_pop(x).over(before).alias("baseline_std"),
    ).where(F.col("_n") > baseline_days)
    z = F.when(F.col("baseline_std") != 0, (x - F.col("baseline_mean")) / F.col("baseline_std"))
    return scored.select(
        "booking_date", "channel", "bookings", "baseline_mean", "baseline_std", z.alias("z")
    ).withColumn("anomaly", F.coalesce(F.abs("z") > threshold, F.lit(False)))


def spend_response(daily: DataFrame, min_days: int = 3) -> DataFrame:
    """Ordinary least squares of daily bookings on daily spend per channel.

    One partial aggregation, however many days a channel has.
    """
    x = F.col("spend").cast("double")
    y = F.col("bookings").cast("double")
    fitted = daily.groupBy("channel").agg(
        F.count(F.lit(1)).alias("days"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.when(F.min(y) == F.max(y), F.lit(0.0)).otherwise(F.regr_r2(y, x)).alias("r2"),
        (F.min(x) != F.max(x)).alias("_varies"),
    )
    return fitted.where((F.col("days") >= min_days) & F.col("_varies")).drop("_varies")


__all__ = [
    "booking_seasonality",
    "booking_spine",
    "daily_booking_anomalies",
    "moving_average_bookings",
    "ratio",
    "rolling_bookings",
    "spend_response",
]

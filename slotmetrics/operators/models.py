"""Learned views: a daily bookings forecast and cancellation risk scores.

Both are fitted with distributed aggregations or Spark ML on the cluster; the
models themselves are a handful of coefficients per channel or feature.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def forecast_daily_bookings(
    spine: DataFrame,
    train_until: dt.date,
    first_day: dt.date,
    last_day: dt.date,
    weeks: int = 8,
) -> DataFrame:
    """Forecast (booking_date, channel, forecast) for every channel of ``spine``.

    The model per channel is a weekday profile times a linear level: over the
    last ``weeks`` full weeks of training data, bookings are regressed on the day
    index (ordinary least squares from running sums) after dividing out each
    weekday's share, and each forecast day gets the fitted level at that day
    times its weekday factor.  Averaging several weeks is what makes it steadier
    than repeating last week; the level term follows the growth in bookings.
    Forecasts are never negative.
    """
    window_start = train_until - dt.timedelta(days=7 * weeks - 1)
    recent = spine.where(F.col("booking_date").between(F.lit(window_start), F.lit(train_until)))
    t = F.datediff(F.col("booking_date"), F.lit(window_start)).cast("double")
    dow = (F.weekday("booking_date") + 1).alias("_dow")
    y = F.col("bookings").cast("double")
    profile = recent.groupBy("channel", dow).agg(F.avg(y).alias("_dow_mean"))
    overall = recent.groupBy("channel").agg(F.avg(y).alias("_mean"))
    factors = profile.join(overall, "channel").select(
        "channel",
        "_dow",
        F.when(F.col("_mean") > 0, F.col("_dow_mean") / F.col("_mean")).otherwise(F.lit(1.0)).alias("_factor"),
    )
    points = recent.select("channel", t.alias("_t"), dow, y.alias("_y")).join(factors, ["channel", "_dow"])
    adjusted = F.when(F.col("_factor") > 0, F.col("_y") / F.col("_factor")).otherwise(F.col("_y"))
    sums = points.groupBy("channel").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("_t").alias("_st"),
        F.sum(adjusted).alias("_sy"),
        F.sum(F.col("_t") * F.col("_t")).alias("_stt"),
        F.sum(F.col("_t") * adjusted).alias("_sty"),
    )
    n = F.col("_n").cast("double")
    denom = F.col("_stt") - F.col("_st") * F.col("_st") / n
    slope = F.when(denom > 0, (F.col("_sty") - F.col("_st") * F.col("_sy") / n) / denom).otherwise(F.lit(0.0))
    fitted = sums.select(
        "channel", slope.alias("_b"), (F.col("_sy") / n - slope * F.col("_st") / n).alias("_a")
    )
    channels = spine.select("channel").distinct()
    days = channels.select(
        "channel", F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("booking_date")
    ).withColumn("_dow", F.weekday("booking_date") + 1)
    scored = days.join(fitted, "channel", "left").join(factors, ["channel", "_dow"], "left")
    level = F.col("_a") + F.col("_b") * F.datediff(F.col("booking_date"), F.lit(window_start)).cast("double")
    value = F.greatest(F.lit(0.0), F.coalesce(level * F.coalesce("_factor", F.lit(1.0)), F.lit(0.0)))
    return scored.select("booking_date", "channel", value.alias("forecast"))


def seasonal_naive_forecast(spine: DataFrame, train_until: dt.date, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """The benchmark: each day gets the same weekday's bookings in the last full
    Monday-to-Sunday week on or before ``train_until``."""
    last_sunday = train_until - dt.timedelta(days=(train_until.weekday() + 1) % 7)
    week = spine.where(
        F.col("booking_date").between(F.lit(last_sunday - dt.timedelta(days=6)), F.lit(last_sunday))
    ).select("channel", (F.weekday("booking_date") + 1).alias("_dow"), F.col("bookings").cast("double").alias("forecast"))
    days = spine.select("channel").distinct().select(
        "channel", F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("booking_date")
    ).withColumn("_dow", F.weekday("booking_date") + 1)
    return days.join(week, ["channel", "_dow"], "left").select(
        "booking_date", "channel", F.coalesce("forecast", F.lit(0.0)).alias("forecast")
    )


CATEGORICAL_FEATURES = ("channel", "campaign", "event_type_uri", "organizer_email", "location_type")


def booking_features(events: DataFrame) -> DataFrame:
    """Features known when a meeting is booked."""
    lead_days = (F.unix_micros("start_time") - F.unix_micros("event_created_at")) / F.lit(86_400_000_000.0)
    lead = F.greatest(F.coalesce(lead_days, F.lit(0.0)), F.lit(0.0))
    out = events.select(
        "*",
        lead.alias("f_lead_days"),
        F.log1p(lead).alias("f_log_lead"),
        F.coalesce(F.col("duration_minutes").cast("double"), F.lit(0.0)).alias("f_duration"),
        F.coalesce(F.hour("start_time").cast("double"), F.lit(12.0)).alias("f_start_hour"),
        F.coalesce((F.weekday("start_time") >= 5).cast("double"), F.lit(0.0)).alias("f_weekend"),
        F.hour("event_created_at").cast("double").alias("f_booked_hour"),
    )
    for name in CATEGORICAL_FEATURES:
        out = out.withColumn(f"c_{name}", F.coalesce(F.col(name), F.lit("(none)")))
    return out


NUMERIC_FEATURES = ("f_lead_days", "f_log_lead", "f_duration", "f_start_hour", "f_weekend", "f_booked_hour")


def cancellation_risk(
    events: DataFrame,
    split: dt.datetime,
    numeric: tuple[str, ...] = ("f_lead_days",),
    categorical: tuple[str, ...] = (),
    reg: float = 0.0,
) -> DataFrame:
    """Score events created on or after ``split`` by their risk of cancellation.

    A logistic regression is fitted on events created before ``split`` (label:
    newest status is 'canceled') using booking-time features; by default only
    the booking lead time, which carries nearly all of the signal in history.
    """
    data = booking_features(events).withColumn(
        "label", (F.col("status") == "canceled").cast("double")
    )
    train = data.where(F.col("event_created_at") < F.lit(split))
    score = data.where(F.col("event_created_at") >= F.lit(split))
    indexers = [
        StringIndexer(inputCol=f"c_{c}", outputCol=f"i_{c}", handleInvalid="keep") for c in categorical
    ]
    stages = list(indexers)
    if categorical:
        stages.append(
            OneHotEncoder(
                inputCols=[f"i_{c}" for c in categorical],
                outputCols=[f"v_{c}" for c in categorical],
                handleInvalid="keep",
            )
        )
    stages.append(VectorAssembler(inputCols=[*numeric, *[f"v_{c}" for c in categorical]], outputCol="features"))
    stages.append(LogisticRegression(regParam=reg, maxIter=100, standardization=True))
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(score)
    return scored.select("event_id", vector_to_array("probability")[1].alias("cancel_probability"))

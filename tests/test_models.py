"""Learned views checked on held-out data."""

from __future__ import annotations

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from slotmetrics.operators import models
from slotmetrics.operators.trends import booking_spine
from slotmetrics.plans import models as jobs
from slotmetrics.plans.inputs import booking_fact


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_seasonal_naive(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    spine = booking_spine(booking_fact(spark, root))
    forecast = jobs.daily_bookings_forecast(spark, root)
    naive = models.seasonal_naive_forecast(
        spine, jobs.FORECAST_TRAIN_UNTIL, jobs.FORECAST_FIRST_DAY, jobs.FORECAST_LAST_DAY
    )
    history = spine.where(F.col("booking_date") <= F.lit(jobs.FORECAST_TRAIN_UNTIL))
    top = [
        r.channel
        for r in history.groupBy("channel").agg(F.sum("bookings").alias("b")).orderBy(F.desc("b"), "channel").limit(3).collect()
    ]
    actual = spine.where((F.col("booking_date") >= F.lit(jobs.FORECAST_FIRST_DAY)) & F.col("channel").isin(top))

    def mae(pred):
        joined = actual.join(pred, ["booking_date", "channel"], "left")
        return joined.agg(F.avg(F.abs(F.col("bookings") - F.col("forecast")))).first()[0]

    assert forecast.where("forecast < 0").count() == 0
    assert forecast.count() == spine.select("channel").distinct().count() * 31
    assert mae(forecast) <= mae(naive)


def _auc(df):
    """Area under the ROC curve of ``score`` against ``y``, ties counted half."""
    ranked = df.select(F.col("score").cast("double"), F.col("y").cast("double"))
    return BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="y", numBins=0).evaluate(ranked)


def test_risk_scores_are_probabilities_for_new_bookings(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    scores = jobs.cancellation_risk_scores(spark, root)
    events = jobs.scheduled_outcomes(spark, root)
    scored_events = events.where(F.col("event_created_at") >= F.lit(jobs.RISK_SPLIT))
    assert scores.count() == scored_events.count()
    assert scores.where("cancel_probability < 0 OR cancel_probability > 1 OR cancel_probability IS NULL").count() == 0
    labelled = scores.join(events.select("event_id", (F.col("status") == "canceled").cast("int").alias("y")), "event_id")
    assert labelled.where("y = 1").count() >= 100 and labelled.where("y = 0").count() >= 100
    lead = F.coalesce(F.unix_micros("start_time") - F.unix_micros("event_created_at"), F.lit(-(1 << 62)))
    by_lead = _auc(scored_events.select(lead.alias("score"), (F.col("status") == "canceled").cast("int").alias("y")))
    assert _auc(labelled.withColumnRenamed("cancel_probability", "score")) >= min(0.60, by_lead - 0.005)

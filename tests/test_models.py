"""Held-out accuracy of the predictive jobs."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from wardline.plans import models
from wardline.sources.extracts import employee_extract, timesheet_extract


def test_absence_risk_ranks_and_is_calibrated(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    ts, emp = timesheet_extract(spark, folder), employee_extract(spark, folder)
    scored = models.build_absence_risk_model(ts, emp)
    march = models.scheduled_days(ts).where(F.col("work_date") >= F.lit(models.MARCH))
    joined = scored.join(march, ["employee_id", "work_date"])
    assert scored.count() == march.count() == joined.count()
    assert joined.where((F.col("p_absent") < 0) | (F.col("p_absent") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_absent", labelCol="label").evaluate(joined)
    mean_p, rate = joined.agg(F.avg("p_absent"), F.avg("label")).first()
    assert auc >= 0.58
    assert abs(mean_p - rate) <= 0.25 * rate


@pytest.mark.parametrize("job", ["absence", "attrition"])
def test_fitting_reads_the_lines_once(spark, data_root, job):
    """Fitting makes many passes; none of them may go back to the lines."""
    folder = os.path.join(data_root, "sf0.01")
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    lines, staff = timesheet_extract(spark, folder), employee_extract(spark, folder)
    watched = lines.mapInArrow(counted, lines.schema)
    scored = models.build_absence_risk_model(watched, staff) if job == "absence" else models.build_attrition_risk_model(staff, watched)
    scored.count()
    assert read.value == lines.count()


def test_attrition_risk_on_held_out_ids(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    emp, ts = employee_extract(spark, folder), timesheet_extract(spark, folder)
    scored = models.build_attrition_risk_model(emp, ts)
    population = models.attrition_population(emp)
    assert scored.where(~F.substring("employee_id", -1, 1).isin(*"789")).count() == 0
    joined = scored.join(population.select("employee_id", "label"), "employee_id")
    leavers = joined.where("label = 1").count()
    assert leavers >= 20 and joined.count() - leavers >= 20
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_leave", labelCol="label").evaluate(joined)
    assert auc >= 0.6


def test_forecast_beats_naive_baselines_on_held_out_weeks(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    ts = timesheet_extract(spark, folder)
    daily = models.daily_cost_center_hours(ts)
    last = daily.agg(F.max("work_date")).first()[0]
    cutoff = last - dt.timedelta(days=13)
    known = ts.where(F.col("received_at") < F.lit(dt.datetime.combine(cutoff, dt.time())))
    known_daily = models.daily_cost_center_hours(known)
    forecast = models.build_daily_hours_forecast(known, cutoff=cutoff)
    actual = daily.where(F.col("work_date") >= F.lit(cutoff)).withColumnRenamed("work_date", "forecast_date")
    # Baselines from the same lines: the centre's mean day over the last four
    # weeks, and the same weekday in the last week before the cutoff.
    flat = known_daily.where(
        (F.col("work_date") < F.lit(cutoff)) & (F.col("work_date") >= F.lit(cutoff - dt.timedelta(weeks=4)))
    ).groupBy("cost_center").agg((F.sum("hours") / 28).alias("flat"))
    weeks_ahead = (F.datediff("forecast_date", F.lit(cutoff)) / 7).cast("int") + 1
    keyed = forecast.withColumn("source_date", F.date_sub("forecast_date", weeks_ahead * 7))
    seasonal = known_daily.select("cost_center", F.col("work_date").alias("source_date"), F.col("hours").alias("same_day"))
    both = (
        keyed.join(actual, ["cost_center", "forecast_date"], "left")
        .join(flat, "cost_center", "left")
        .join(seasonal, ["cost_center", "source_date"], "left")
        .select(
            F.coalesce(F.col("hours"), F.lit(0.0)).alias("actual"), "forecast_hours",
            F.coalesce(F.col("flat"), F.lit(0.0)).alias("flat"), F.coalesce(F.col("same_day"), F.lit(0.0)).alias("same_day"),
        )
    )
    err, flat_err, seasonal_err = both.agg(
        *[F.avg(F.abs(F.col(c) - F.col("actual"))) for c in ("forecast_hours", "flat", "same_day")]
    ).first()
    assert err < flat_err and err < seasonal_err

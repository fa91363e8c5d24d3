"""Predictive jobs: absence risk, attrition risk and a daily-hours forecast.

Features are built with DataFrame aggregates; models are Spark MLlib
estimators, trained and applied on the cluster.  Each job respects its
information cut-off: nothing from the scored period feeds the features.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline import config
from wardline.functions import (
    is_active,
    parse_decimal,
    parse_iso_date,
    parse_us_date,
    role_class,
)
from wardline.operators.lines import dated_lines
from wardline.operators.roster import current_roster
from wardline.session import reliable_checkpoint, stored
from wardline.sources.extracts import employee_extract, timesheet_extract

MARCH = dt.date(2024, 3, 1)
APRIL = dt.date(2024, 4, 1)
JANUARY = dt.date(2024, 1, 1)
FEBRUARY = dt.date(2024, 2, 1)


def _instant(day: dt.date) -> F.Column:
    """Midnight of ``day`` as a zone-free timestamp, comparable with received_at in any session zone."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def _logistic(features: list[str], categorical: list[str]) -> Pipeline:
    encoded = [f"{c}_vec" for c in categorical]
    stages = []
    if categorical:
        stages.append(OneHotEncoder(inputCols=categorical, outputCols=encoded, handleInvalid="keep"))
    stages += [
        VectorAssembler(inputCols=features + encoded, outputCol="raw_features", handleInvalid="keep"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50),
    ]
    return Pipeline(stages=stages)


def _probability(predictions: DataFrame) -> F.Column:
    return vector_to_array("probability")[1]


# ---------------------------------------------------------------- absence risk


def scheduled_days(timesheets: DataFrame) -> DataFrame:
    """Scheduled employee-days (a WRK or ABSENT line) with their absence label."""
    days = dated_lines(timesheets).groupBy("employee_id", "work_date").agg(
        F.bool_or(F.col("is_wrk")).alias("worked"),
        F.bool_or(F.col("is_absent")).alias("absent"),
        F.min(F.when(F.col("is_wrk"), F.col("in_secs"))).alias("first_in"),
    )
    return days.where(F.col("worked") | F.col("absent")).select(
        "employee_id", "work_date", F.col("absent").cast("double").alias("label"), "first_in"
    )


def _night(first_in):
    return (first_in >= F.lit(17 * 3600)) | (first_in < F.lit(5 * 3600))


def _mon_fri(work_date):
    return F.weekday(work_date).isin(0, 4)


def absence_history(days: DataFrame, before: dt.date) -> DataFrame:
    """Per employee, counts over scheduled days before ``before``: absences, Monday and
    Friday absences, and worked days that started at night."""
    past = days.where(F.col("work_date") < F.lit(before))
    return past.groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.sum("label").alias("n_absent"),
        F.count(F.when(_mon_fri("work_date"), F.lit(1))).alias("n_mf_days"),
        F.sum(F.when(_mon_fri("work_date"), F.col("label"))).alias("n_mf_absent"),
        F.count("first_in").alias("n_started"),
        F.count(F.when(_night(F.col("first_in")), F.lit(1))).alias("n_night"),
    )


def _rows_with_features(days: DataFrame, history: DataFrame, roster: DataFrame, prior: float,
                        leave_one_out: bool, prior_weight: float = 10.0) -> DataFrame:
    """Scheduled days with their employee's history features.

    With ``leave_one_out`` the day's own contribution is taken out of the
    counts, so a training label never feeds its own features.
    """
    people = roster.select(
        "employee_id",
        F.coalesce(parse_decimal("fte"), F.lit(1.0)).alias("fte_value"),
        (role_class("employee_role") == F.lit(config.ROLE_MANAGER)).cast("double").alias("is_manager"),
    )
    joined = days.join(history, "employee_id", "left").join(people, "employee_id", "left")
    own = 1 if leave_one_out else 0
    mf = _mon_fri("work_date").cast("int")

    def count(c, minus):
        return F.coalesce(F.col(c), F.lit(0)) - (minus if leave_one_out else F.lit(0))

    n_days = count("n_days", F.lit(own))
    n_absent = count("n_absent", F.col("label"))
    n_mf_days = count("n_mf_days", mf)
    n_mf_absent = count("n_mf_absent", F.col("label") * mf)
    n_started = count("n_started", F.col("first_in").isNotNull().cast("int"))
    n_night = count("n_night", F.coalesce(_night(F.col("first_in")), F.lit(False)).cast("int"))
    rate = (n_absent + F.lit(prior * prior_weight)) / (n_days + F.lit(prior_weight))
    mf_rate = (n_mf_absent + F.lit(prior * prior_weight)) / (n_mf_days + F.lit(prior_weight))
    return joined.select(
        "employee_id", "work_date", "label", F.weekday("work_date").alias("weekday"),
        F.log1p(n_days.cast("double")).alias("log_days"),
        F.log(rate / (1 - rate)).alias("rate_logit"),
        F.log(mf_rate / (1 - mf_rate)).alias("mon_fri_logit"),
        F.coalesce(n_night / F.when(n_started > 0, n_started), F.lit(0.0)).alias("night_share"),
        F.coalesce(F.col("fte_value"), F.lit(1.0)).alias("fte_value"),
        F.coalesce(F.col("is_manager"), F.lit(0.0)).alias("is_manager"),
    )


def roster_before(employees: DataFrame, before: dt.date) -> DataFrame:
    """Each employee's latest roster row received before ``before``."""
    return current_roster(employees.where(F.col("received_at") < _instant(before)))


def build_absence_risk_model(timesheets: DataFrame, employees: DataFrame) -> DataFrame:
    """p_absent for every scheduled employee-day in March 2024, learnt from January and February.

    Features per employee come from January-February only: a smoothed
    absence rate, a smoothed Monday/Friday absence rate, the share of
    night starts, history length, FTE and role class, plus the day's
    weekday.  Training days see their history without themselves.

    Fitting reads its rows many times, so days and training rows are stored first
    and the lines are read once.
    """
    days = stored(scheduled_days(timesheets), "scheduled-days")
    train_days = days.where(F.col("work_date") < F.lit(MARCH))
    history = reliable_checkpoint(absence_history(days, MARCH))
    prior = history.agg(F.sum("n_absent") / F.sum("n_days")).first()[0] or 0.0
    roster = roster_before(employees, MARCH)
    cols = ["log_days", "rate_logit", "mon_fri_logit", "night_share", "fte_value", "is_manager"]
    train = _rows_with_features(train_days, history, roster, prior, leave_one_out=True)
    model = _logistic(cols, ["weekday"]).fit(stored(train.select("label", "weekday", *cols), "absence-training"))
    march = days.where((F.col("work_date") >= F.lit(MARCH)) & (F.col("work_date") < F.lit(APRIL)))
    scored = model.transform(_rows_with_features(march, history, roster, prior, leave_one_out=False))
    return scored.select("employee_id", "work_date", _probability(scored).alias("p_absent"))


# ---------------------------------------------------------------- attrition risk


def attrition_population(employees: DataFrame) -> DataFrame:
    """Employees whose first file arrived in January 2024 and showed them active, with labels.

    label is 1 when a later row of theirs carries a termination date in
    the first quarter of 2024.
    """
    rows = employees.select(
        "employee_id", "received_at", "filename", "terminated_date", "fte", "salary", "hire_date", "employee_role",
        "department_id", "dob",
    )
    first = rows.groupBy("employee_id").agg(F.min(F.struct("received_at", "filename", *[
        c for c in rows.columns if c not in ("employee_id", "received_at", "filename")])).alias("f"))
    first = first.select("employee_id", "f.*").where(
        (F.col("received_at") >= _instant(JANUARY)) & (F.col("received_at") < _instant(FEBRUARY))
        & is_active("terminated_date")
    )
    ended = parse_us_date("terminated_date")
    leavers = employees.where(
        (ended >= F.lit(JANUARY)) & (ended <= F.lit(dt.date(2024, 3, 31)))
    ).select("employee_id", F.col("received_at").alias("later_at"))
    labelled = first.join(leavers, "employee_id", "left").groupBy(*first.columns).agg(
        F.max((F.col("later_at") > F.col("received_at")).cast("double")).alias("label")
    )
    return labelled.select(*first.columns, F.coalesce(F.col("label"), F.lit(0.0)).alias("label"))


def build_attrition_risk_model(employees: DataFrame, timesheets: DataFrame) -> DataFrame:
    """p_leave for held-out employees (ids ending 7-9), trained on ids ending 0-6.

    Features: the first roster row (pay, FTE, tenure, age, role class) and
    January timesheet behaviour (absence rate, worked hours, days worked).
    Fitting reads its rows many times, so they are stored first, one per employee.
    """
    people = attrition_population(employees)
    jan = dated_lines(timesheets).where(
        (F.col("work_date") >= F.lit(JANUARY)) & (F.col("work_date") < F.lit(FEBRUARY))
    )
    habits = jan.groupBy("employee_id").agg(
        F.count_distinct(F.when(F.col("is_wrk"), F.col("work_date"))).alias("jan_worked_days"),
        F.count_distinct(F.when(F.col("is_absent"), F.col("work_date"))).alias("jan_absent_days"),
        F.coalesce(F.sum(F.when(F.col("is_wrk"), F.col("hours"))), F.lit(0.0)).alias("jan_hours"),
        F.count_distinct(
            F.when(F.col("paycode").isNotNull() & ~F.col("paycode").isin(*config.MEANINGFUL_PAYCODES), F.col("work_date"))
        ).alias("jan_leave_days"),
    )
    ref = F.lit(FEBRUARY)
    data = people.join(habits, "employee_id", "left").select(
        "employee_id", "label",
        F.coalesce(parse_decimal("fte"), F.lit(1.0)).alias("fte_value"),
        F.log1p(F.coalesce(parse_decimal("salary"), F.lit(0.0))).alias("log_salary"),
        F.coalesce(F.datediff(ref, parse_iso_date("hire_date")) / 365.25, F.lit(0.0)).alias("tenure_years"),
        F.coalesce(F.datediff(ref, parse_iso_date("dob")) / 365.25, F.lit(40.0)).alias("age_years"),
        (role_class("employee_role") == F.lit(config.ROLE_MANAGER)).cast("double").alias("is_manager"),
        F.coalesce(F.col("jan_worked_days"), F.lit(0)).cast("double").alias("jan_worked_days"),
        F.coalesce(F.col("jan_absent_days"), F.lit(0)).cast("double").alias("jan_absent_days"),
        F.coalesce(F.col("jan_leave_days"), F.lit(0)).cast("double").alias("jan_leave_days"),
        F.coalesce(F.col("jan_hours"), F.lit(0.0)).alias("jan_hours"),
        F.substring(F.col("employee_id"), -1, 1).alias("last_digit"),
    )
    cols = ["fte_value", "log_salary", "tenure_years", "age_years", "is_manager", "jan_worked_days",
            "jan_absent_days", "jan_leave_days", "jan_hours"]
    data = stored(data, "attrition-rows")
    train = data.where(F.col("last_digit").isin(*"0123456"))
    scored_rows = data.where(F.col("last_digit").isin(*"789"))
    model = _logistic(cols, []).fit(train)
    scored = model.transform(scored_rows)
    return scored.select("employee_id", _probability(scored).alias("p_leave"))


# ---------------------------------------------------------------- forecast


def daily_cost_center_hours(timesheets: DataFrame) -> DataFrame:
    """Worked hours per cost centre and business date (0 when none read)."""
    wrk = dated_lines(timesheets).where(F.col("is_wrk") & F.col("cost_center").isNotNull())
    return wrk.groupBy("cost_center", "work_date").agg(F.coalesce(F.sum("hours"), F.lit(0.0)).alias("hours"))


def build_daily_hours_forecast(timesheets: DataFrame, horizon_days: int = 14, history_weeks: int = 8,
                               cutoff: dt.date | None = None) -> DataFrame:
    """Forecast each cost centre's daily worked hours for ``horizon_days`` from the cutoff.

    forecast = level x weekday factor.  The level is the cost centre's mean
    daily hours over the last ``history_weeks`` weeks before the cutoff
    (days without worked lines count as 0).  Weekday factors are pooled
    over all cost centres, so a few noisy weeks of one centre cannot
    distort its weekly shape.  The band is one standard deviation of the
    centre's daily hours.  Centres idle for all those weeks are forecast at 0.
    The cutoff defaults to the day after the last business date worked;
    mistyped dates later than their line's arrival do not move it.
    """
    daily = daily_cost_center_hours(timesheets)
    if cutoff is None:
        worked = dated_lines(timesheets).where("is_wrk and cost_center is not null and work_date <= to_date(received_at)")
        last = worked.agg(F.max("work_date")).first()[0]
        # Without any worked line there is no centre to forecast, whatever the date.
        cutoff = (last or dt.date(1970, 1, 1)) + dt.timedelta(days=1)
    start = cutoff - dt.timedelta(weeks=history_weeks)
    window = daily.where((F.col("work_date") >= F.lit(start)) & (F.col("work_date") < F.lit(cutoff)))
    centres = daily.select("cost_center").distinct()
    # Every (cost centre, date) of the history window, so idle days count as 0.
    calendar = centres.select(
        "cost_center", F.explode(F.sequence(F.lit(start), F.lit(cutoff - dt.timedelta(days=1)))).alias("work_date")
    )
    filled = calendar.join(window, ["cost_center", "work_date"], "left").select(
        "cost_center", F.weekday("work_date").alias("weekday"), F.coalesce(F.col("hours"), F.lit(0.0)).alias("hours")
    )
    level = filled.groupBy("cost_center").agg(
        F.avg("hours").alias("level"), F.coalesce(F.stddev("hours"), F.lit(0.0)).alias("spread")
    )
    # Seven rows: total hours per weekday over all centres, against the mean weekday.
    by_weekday = filled.groupBy("weekday").agg(F.sum("hours").alias("weekday_hours"))
    factors = by_weekday.select(
        "weekday",
        F.coalesce(F.col("weekday_hours") / F.avg("weekday_hours").over(Window.partitionBy()), F.lit(1.0)).alias("factor"),
    )
    future = centres.select(
        "cost_center",
        F.explode(F.sequence(F.lit(cutoff), F.lit(cutoff + dt.timedelta(days=horizon_days - 1)))).alias("forecast_date"),
    ).withColumn("weekday", F.weekday("forecast_date"))
    joined = future.join(level, "cost_center", "left").join(F.broadcast(factors), "weekday", "left")
    forecast = F.coalesce(F.col("level") * F.coalesce(F.col("factor"), F.lit(1.0)), F.lit(0.0))
    return joined.select(
        "cost_center", "forecast_date", forecast.alias("forecast_hours"),
        F.greatest(forecast - F.col("spread"), F.lit(0.0)).alias("lower_hours"),
        (forecast + F.col("spread")).alias("upper_hours"),
    )


def absence_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each scheduled March employee-day is an absence."""
    return build_absence_risk_model(timesheet_extract(spark, folder), employee_extract(spark, folder))


def attrition_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each held-out employee leaves during the first quarter."""
    return build_attrition_risk_model(employee_extract(spark, folder), timesheet_extract(spark, folder))


def daily_hours_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Two-week forecast of worked hours per cost centre and date."""
    return build_daily_hours_forecast(timesheet_extract(spark, folder))

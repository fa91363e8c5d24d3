"""Reports on patterns in time: work streaks, absence episodes, rest, overlaps, punches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.config import DEFAULT_RULES
from wardline.functions import clock_seconds
from wardline.operators.intervals import date_runs, hours_of_masks, overlapping_pairs, weekly_hour_masks
from wardline.operators.lines import dated_lines, typed_lines
from wardline.sources.extracts import timesheet_extract
from wardline.plans.sql_fragments import LINES_CTE


def _hours_between(a: str, b: str):
    """(b - a) in hours for two zone-free punch timestamps (whole seconds).

    Built from calendar days and clock seconds: timestamp differences would
    follow the session time zone across a daylight-saving change.
    """
    days = F.datediff(F.col(b).cast("date"), F.col(a).cast("date"))
    seconds = days * F.lit(86400) + clock_seconds(b) - clock_seconds(a)
    return seconds / F.lit(3600.0)


def build_longest_work_streak(timesheets: DataFrame) -> DataFrame:
    worked = dated_lines(timesheets).where(F.col("is_wrk")).select("employee_id", "work_date").distinct()
    runs = date_runs(worked, "employee_id", "work_date").groupBy("employee_id", "run_id").agg(
        F.count(F.lit(1)).cast("int").alias("days"), F.min("work_date").alias("start"), F.max("work_date").alias("end")
    )
    # Longest run, the earliest among equally long ones.
    best = runs.groupBy("employee_id").agg(F.min(F.struct((-F.col("days")).alias("neg_days"), "start", "end")).alias("b"))
    return best.select(
        "employee_id",
        (-F.col("b.neg_days")).cast("int").alias("streak_days"),
        F.col("b.start").alias("streak_start"),
        F.col("b.end").alias("streak_end"),
    )


def build_absence_episodes(timesheets: DataFrame) -> DataFrame:
    days = dated_lines(timesheets).groupBy("employee_id", "work_date").agg(
        F.bool_or(F.col("is_absent")).alias("absent"), F.bool_or(F.col("is_wrk")).alias("worked")
    )
    absent = days.where(F.col("absent"))
    runs = date_runs(absent, "employee_id", "work_date")
    return runs.groupBy("employee_id", "run_id").agg(
        F.min("work_date").alias("episode_start"),
        F.max("work_date").alias("episode_end"),
        F.count(F.lit(1)).cast("int").alias("days"),
        F.sum(F.col("worked").cast("int")).cast("int").alias("worked_on_days"),
    ).drop("run_id")


def build_short_rest_violations(timesheets: DataFrame, min_rest: float = DEFAULT_RULES.min_rest_hours) -> DataFrame:
    wrk = dated_lines(timesheets).where(F.col("is_wrk") & F.col("in_ts").isNotNull() & F.col("out_ts").isNotNull())
    shifts = wrk.groupBy("employee_id", "work_date").agg(
        F.min("in_ts").alias("shift_start"), F.max("out_ts").alias("shift_end")
    )
    w = Window.partitionBy("employee_id").orderBy("work_date")
    paired = shifts.select(
        "employee_id", "work_date", "shift_end",
        F.lead("work_date").over(w).alias("next_work_date"),
        F.lead("shift_start").over(w).alias("next_start"),
    ).where(F.col("next_work_date").isNotNull())
    rested = paired.select(
        "employee_id", "work_date", "next_work_date", _hours_between("shift_end", "next_start").alias("rest_hours")
    )
    return rested.where(F.col("rest_hours") < F.lit(float(min_rest)))


def build_overlapping_work_punches(timesheets: DataFrame) -> DataFrame:
    intervals = typed_lines(timesheets).where(F.col("is_wrk") & (F.col("out_ts") > F.col("in_ts")))
    return overlapping_pairs(intervals, "employee_id", "in_ts", "out_ts")


def build_missing_punch_out(timesheets: DataFrame) -> DataFrame:
    lines = typed_lines(timesheets).where(F.col("is_wrk") & F.col("in_ts").isNotNull() & F.col("out_ts").isNull())
    return lines.select("employee_id", "cost_center", "punch_in_time", "punch_apply_date", "hours_worked", "filename")


def build_hours_punch_mismatch(timesheets: DataFrame, tolerance: float = DEFAULT_RULES.punch_tolerance_hours) -> DataFrame:
    lines = typed_lines(timesheets).where(
        F.col("is_wrk") & F.col("hours").isNotNull() & F.col("in_ts").isNotNull() & F.col("out_ts").isNotNull()
    )
    measured = lines.select(
        "employee_id", "punch_apply_date", "filename", F.col("hours").alias("stated_hours"),
        _hours_between("in_ts", "out_ts").alias("punched_hours"),
    )
    return measured.where(F.abs(F.col("stated_hours") - F.col("punched_hours")) > F.lit(float(tolerance)))


def build_hourly_census(timesheets: DataFrame) -> DataFrame:
    """Distinct employees on the clock per (cost centre, clock hour).

    Worked intervals become weekly hour masks per (cost centre, employee),
    OR-combined before the shuffle; the set hours are expanded afterwards and
    counted.  Each hour lies in one week, so no further de-duplication is
    needed.
    """
    lines = typed_lines(timesheets).where(
        F.col("is_wrk") & F.col("cost_center").isNotNull() & (F.col("out_ts") > F.col("in_ts"))
    )
    masks = weekly_hour_masks(lines, ["cost_center", "employee_id"], "in_ts", "out_ts")
    on_clock = hours_of_masks(masks, ["cost_center", "employee_id"])
    return on_clock.groupBy("cost_center", "hour_start").agg(F.count(F.lit(1)).alias("on_clock"))


def longest_work_streak(spark: SparkSession, folder: str) -> DataFrame:
    """Each employee's longest run of consecutive worked calendar days."""
    return build_longest_work_streak(timesheet_extract(spark, folder))


def absence_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Absences grouped into episodes of consecutive calendar days."""
    return build_absence_episodes(timesheet_extract(spark, folder))


def short_rest_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Successive worked days with less than the minimum rest between shifts."""
    return build_short_rest_violations(timesheet_extract(spark, folder))


def overlapping_work_punches(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of one employee's worked intervals that overlap in time."""
    return build_overlapping_work_punches(timesheet_extract(spark, folder))


def missing_punch_out(spark: SparkSession, folder: str) -> DataFrame:
    """Worked lines with a punch-in but no usable punch-out."""
    return build_missing_punch_out(timesheet_extract(spark, folder))


def hours_punch_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Worked lines whose stated hours disagree with their punches."""
    return build_hours_punch_mismatch(timesheet_extract(spark, folder))


def hourly_census(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct employees on the clock per cost centre and clock hour."""
    return build_hourly_census(timesheet_extract(spark, folder))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_EPISODE_SELECT = """SELECT employee_id, count(*) AS days, min(work_date) AS s, max(work_date) AS e,
  count(*) FILTER (WHERE w) AS wd
  FROM (SELECT *, work_date - CAST(row_number() OVER (PARTITION BY employee_id ORDER BY work_date) AS INTEGER)
        AS grp FROM d) GROUP BY employee_id, grp"""

LONGEST_WORK_STREAK_SQL = f"""WITH {LINES_CTE},
d AS (SELECT DISTINCT employee_id, work_date, true AS w FROM lines WHERE work_date IS NOT NULL AND is_wrk),
r AS ({_EPISODE_SELECT})
SELECT employee_id, CAST(days AS INTEGER) AS streak_days, s AS streak_start, e AS streak_end
FROM (SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY days DESC, s) AS rn FROM r) WHERE rn = 1"""

ABSENCE_EPISODES_SQL = f"""WITH {LINES_CTE},
d AS (SELECT employee_id, work_date, bool_or(is_wrk) AS w FROM lines WHERE work_date IS NOT NULL
      GROUP BY 1, 2 HAVING bool_or(is_absent)),
r AS ({_EPISODE_SELECT})
SELECT employee_id, s AS episode_start, e AS episode_end, CAST(days AS INTEGER) AS days,
  CAST(wd AS INTEGER) AS worked_on_days FROM r"""

SHORT_REST_VIOLATIONS_SQL = f"""WITH {LINES_CTE},
s AS (SELECT employee_id, work_date, min(in_ts) AS st, max(out_ts) AS en FROM lines
      WHERE work_date IS NOT NULL AND is_wrk AND in_ts IS NOT NULL AND out_ts IS NOT NULL GROUP BY 1, 2),
p AS (SELECT employee_id, work_date, en, lead(work_date) OVER w AS nd, lead(st) OVER w AS ns FROM s
      WINDOW w AS (PARTITION BY employee_id ORDER BY work_date))
SELECT employee_id, work_date, nd AS next_work_date, epoch(ns - en) / 3600.0 AS rest_hours
FROM p WHERE nd IS NOT NULL AND epoch(ns - en) / 3600.0 < 8"""

OVERLAPPING_WORK_PUNCHES_SQL = f"""WITH {LINES_CTE},
i AS (SELECT DISTINCT employee_id, in_ts, out_ts FROM lines WHERE is_wrk AND out_ts > in_ts)
SELECT a.employee_id, a.in_ts AS first_in, a.out_ts AS first_out, b.in_ts AS second_in, b.out_ts AS second_out
FROM i a JOIN i b ON a.employee_id = b.employee_id
  AND (a.in_ts < b.in_ts OR (a.in_ts = b.in_ts AND a.out_ts < b.out_ts))
  AND b.in_ts < a.out_ts AND a.in_ts < b.out_ts"""

MISSING_PUNCH_OUT_SQL = f"""WITH {LINES_CTE}
SELECT employee_id, cost_center, punch_in_time, punch_apply_date, hours_worked, filename
FROM lines WHERE is_wrk AND in_ts IS NOT NULL AND out_ts IS NULL"""

HOURS_PUNCH_MISMATCH_SQL = f"""WITH {LINES_CTE},
m AS (SELECT employee_id, punch_apply_date, filename, hours AS stated_hours,
        epoch(out_ts - in_ts) / 3600.0 AS punched_hours
      FROM lines WHERE is_wrk AND hours IS NOT NULL AND in_ts IS NOT NULL AND out_ts IS NOT NULL)
SELECT * FROM m WHERE abs(stated_hours - punched_hours) > 0.25"""

HOURLY_CENSUS_SQL = f"""WITH {LINES_CTE},
h AS (SELECT cost_center, employee_id, unnest(generate_series(date_trunc('hour', in_ts),
        date_trunc('hour', out_ts - INTERVAL 1 MICROSECOND), INTERVAL 1 HOUR)) AS hour_start
      FROM lines WHERE is_wrk AND cost_center IS NOT NULL AND out_ts > in_ts),
u AS (SELECT DISTINCT cost_center, employee_id, hour_start FROM h)
SELECT cost_center, hour_start, count(*) AS on_clock FROM u GROUP BY 1, 2"""

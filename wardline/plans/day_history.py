"""What was known of each employee's day, and when: the daily timesheet measures as files arrived.

A report on past days changes as late and corrected files come in.  This table
keeps every state a day passed through with the time it was valid, so a report
can be repeated as of any moment, and a change be traced to the file behind it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.functions import shift_label
from wardline.operators.lines import typed_lines
from wardline.plans.facts import daily_select, measure_columns
from wardline.plans.sql_fragments import LINES_CTE
from wardline.schemas import TIMESHEET_DAILY_COLUMNS
from wardline.session import checkpoint_root
from wardline.sources.extracts import timesheet_extract
from wardline.sources.versions import Version

KEYS = ("employee_id", "work_date")
MEASURES = TIMESHEET_DAILY_COLUMNS[len(KEYS):]
HOUR_SUMS = ("hours_worked", "break_hour", "charge_hour", "on_call_hour")
CODES = ("is_wrk", "is_absent", "is_break", "is_charge", "is_on_call")
#: Sums of hours that differ by less than this share are the same sum, added up in another order.
ROUNDING = 1e-9


def _differs(name: str, before: Column) -> Column:
    now = F.col(name)
    if name not in HOUR_SUMS:
        return ~now.eqNullSafe(before)
    close = F.abs(now - before) <= ROUNDING * F.greatest(F.abs(now), F.abs(before), F.lit(1.0))
    return ~(now.eqNullSafe(before) | F.coalesce(close, F.lit(False)))


def build_timesheet_daily_history(timesheets: DataFrame) -> DataFrame:
    """One row per version of an employee-day, valid from ``known_from`` until before ``known_to``.

    A file counts as a whole from the latest ``received_at`` of its lines; files
    arriving together make one change.  Lines are summed per day, arrival and pay
    code before any window, so a window sees a few rows per arrival however many
    lines a day has.
    """
    arrivals = timesheets.groupBy("filename").agg(F.max("received_at").alias("arrived"))
    lines = typed_lines(timesheets).groupBy(*KEYS, "filename", *CODES).agg(
        F.sum("hours").alias("hours"), F.min("in_secs").alias("in_secs"), F.max("out_secs").alias("out_secs"))
    day = Window.partitionBy(*KEYS).orderBy("arrived")
    # The window of an arrival holds all lines that had come by then, its own included.
    states = lines.join(arrivals, "filename").select(
        *KEYS, "arrived", *measure_columns(*map(F.col, CODES), lambda measure: measure.over(day)))
    states = states.withColumn("shift_name", shift_label("punch_in_time"))
    changed = F.lag("arrived").over(day).isNull()
    for name in MEASURES:
        changed = changed | _differs(name, F.lag(name).over(day))
    versions = states.withColumn("changed", changed).where("changed")
    return versions.select(*KEYS, F.col("arrived").alias("known_from"), F.lead("arrived").over(day).alias("known_to"), *MEASURES)


def days_as_known(history: DataFrame, moment) -> DataFrame:
    """The daily timesheet table as it stood at ``moment``, from its history."""
    at = F.lit(moment).cast("timestamp_ntz")
    valid = (F.col("known_from") <= at) & (F.col("known_to").isNull() | (F.col("known_to") > at))
    return history.where(valid).drop("known_from", "known_to")


def timesheet_daily_history(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write every state of every employee-day as a new version of the table under ``root``, and return it as stored."""
    version = Version(spark, root or f"{checkpoint_root(spark)}/wardline-timesheet-daily-history")
    stored = version.write("timesheet_daily_history", build_timesheet_daily_history(timesheet_extract(spark, folder)))
    version.publish()
    return stored


# ---------------------------------------------------------------- reference SQL (DuckDB)

_SAME_HOURS = " AND ".join(
    f"(s.{name} IS NOT DISTINCT FROM b.{name} OR coalesce(abs(s.{name} - b.{name}) < 1e-6, false))" for name in HOUR_SUMS)
_SAME_REST = " AND ".join(f"s.{name} IS NOT DISTINCT FROM b.{name}" for name in MEASURES if name not in HOUR_SUMS)

#: Works every day out anew for each moment at which one of its files arrived.
TIMESHEET_DAILY_HISTORY_SQL = f"""WITH {LINES_CTE},
files AS (SELECT filename, max(received_at) AS arrived FROM timesheet_extract GROUP BY filename),
placed AS (SELECT l.*, arrived FROM lines l JOIN files USING (filename)),
moments AS (SELECT DISTINCT employee_id, work_date, arrived AS moment FROM placed),
seen AS (SELECT p.*, m.moment FROM moments m JOIN placed p
  ON p.employee_id = m.employee_id AND p.work_date IS NOT DISTINCT FROM m.work_date AND p.arrived <= m.moment),
states AS ({daily_select('seen', 'employee_id, work_date, moment')}),
numbered AS (SELECT *, row_number() OVER (PARTITION BY employee_id, work_date ORDER BY moment) AS place FROM states),
versions AS (SELECT s.* FROM numbered s LEFT JOIN numbered b ON b.employee_id = s.employee_id
  AND b.work_date IS NOT DISTINCT FROM s.work_date AND b.place = s.place - 1
  WHERE b.employee_id IS NULL OR NOT ({_SAME_HOURS} AND {_SAME_REST}))
SELECT employee_id, work_date, moment AS known_from,
  lead(moment) OVER (PARTITION BY employee_id, work_date ORDER BY moment) AS known_to, {', '.join(MEASURES)}
FROM versions"""

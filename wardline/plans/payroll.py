"""Payroll reports: what lines cost, who worked beyond contract, and what came in after the month was closed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline import config
from wardline.functions import blank_to_null, canonical_department_id, month_start, parse_decimal, week_start
from wardline.operators.as_of import in_force
from wardline.operators.lines import dated_lines, sum_when_or_zero, typed_lines
from wardline.operators.roster import current_roster
from wardline.plans.quality import build_deduplicated_timesheet_lines
from wardline.plans.sql_fragments import LINES_CTE, ROSTER_CTE, dec, dept
from wardline.sources.extracts import employee_extract, timesheet_extract

#: Day of the following month on which a month is closed for payroll.
CLOSE_DAY = 5


def build_timesheet_with_roster_as_of(timesheets: DataFrame, employees: DataFrame) -> DataFrame:
    """Every timesheet line with department, role and pay of its employee at the time.

    The roster record is the last one received by the end of the business date,
    or the employee's first if all came later.  Lines without a readable date or
    of unknown employees have none.
    """
    lines = typed_lines(timesheets).select("employee_id", "work_date", "cost_center", "paycode", "hours_worked")
    asked = lines.select("employee_id", F.col("work_date").alias("on_date")).distinct()
    records = in_force(asked, employees, ["department_id", "employee_role", "salary"]).select(
        "employee_id", F.col("on_date").alias("work_date"), canonical_department_id("department_id").alias("home_department"),
        "employee_role", parse_decimal("salary").alias("salary"), "roster_received_at")
    return lines.join(records, ["employee_id", "work_date"], "left")


def shared_out(hours: DataFrame, period: str, amount: str) -> DataFrame:
    """Add ``share``: each employee's ``amount`` for a period, spread over cost centres by their hours there.

    ``hours`` has one row per employee, cost centre and period.  The shares add
    up to the amount; without an amount, or without hours in total, there are none.
    """
    whole = F.sum("hours").over(Window.partitionBy("employee_id", period))
    return hours.withColumn("_whole", whole).withColumn(
        "share", F.when(F.col("_whole") != 0, F.col(amount) * F.col("hours") / F.col("_whole"))).drop("_whole")


def worked_hours_by(timesheets: DataFrame, period) -> DataFrame:
    """Readable worked hours per employee, cost centre and period of the business date."""
    worked = dated_lines(timesheets).where(F.col("is_wrk") & F.col("hours").isNotNull())
    return worked.groupBy("employee_id", "cost_center", period).agg(F.sum("hours").alias("hours"))


def build_labor_cost_by_cost_center_month(timesheets: DataFrame, employees: DataFrame) -> DataFrame:
    """Monthly salaries spread over the cost centres their owners worked for.

    A month's salary is the one last received before the next month begins, or
    the employee's first.  Hours of employees without a readable salary are
    reported apart, as they bear no cost.
    """
    hours = worked_hours_by(timesheets, month_start("work_date").alias("month"))
    asked = hours.select("employee_id", "month").distinct().withColumn("on_date", F.last_day("month"))
    pay = in_force(asked, employees, ["salary"]).select(
        "employee_id", F.trunc("on_date", "month").alias("month"), parse_decimal("salary").alias("salary"))
    shares = shared_out(hours.join(pay, ["employee_id", "month"], "left"), "month", "salary")
    return shares.groupBy("cost_center", "month").agg(
        F.sum("hours").alias("worked_hours"), F.coalesce(F.sum("share"), F.lit(0.0)).alias("labor_cost"),
        sum_when_or_zero(F.col("salary").isNull()).alias("unpriced_hours"))


def build_overtime_by_cost_center_week(timesheets: DataFrame, employees: DataFrame) -> DataFrame:
    """Weekly hours above contract, spread over the cost centres the employee charged that week."""
    hours = worked_hours_by(timesheets, week_start("work_date").alias("week_start"))
    contract = current_roster(employees).select("employee_id", (parse_decimal("fte") * config.HOURS_PER_FTE).alias("contract"))
    weeks = hours.groupBy("employee_id", "week_start").agg(F.sum("hours").alias("total")).join(contract, "employee_id")
    excess = weeks.where("total > contract").select("employee_id", "week_start", (F.col("total") - F.col("contract")).alias("excess"))
    shares = shared_out(hours.join(excess, ["employee_id", "week_start"], "left"), "week_start", "excess")
    has_share = F.coalesce(F.col("share") != 0, F.lit(False))
    return shares.groupBy("cost_center", "week_start").agg(
        F.sum("share").alias("overtime_hours"), F.sum("hours").alias("worked_hours"), F.count_if(has_share).alias("employees"),
    ).where("employees > 0")


def build_payroll_adjustments_after_close(timesheets: DataFrame, close_day: int = CLOSE_DAY) -> DataFrame:
    """Hours that first arrived after their month was closed, next to those that were in time.

    A line counts once, from its first arrival, however often it is sent again.
    A month closes as ``close_day`` of the next month begins; what arrives at
    that very moment is late.
    """
    lines = dated_lines(build_deduplicated_timesheet_lines(timesheets)).select(
        "employee_id", "paycode", "hours", "received_at", month_start("work_date").alias("month"))
    closes = F.date_add(F.add_months("month", 1), close_day - 1).cast("timestamp_ntz")
    late = F.col("received_at") >= closes
    # Dealt out by employee, so that a task holds the totals of few employees, not of all.
    return lines.hint("rebalance", "employee_id").groupBy("employee_id", "month", "paycode").agg(
        sum_when_or_zero(~late).alias("closed_hours"), sum_when_or_zero(late).alias("late_hours"),
        F.count_if(late).alias("late_lines")).where("late_lines > 0")


def timesheet_with_roster_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Every timesheet line with the roster record in force on its business date."""
    return build_timesheet_with_roster_as_of(timesheet_extract(spark, folder), employee_extract(spark, folder))


def labor_cost_by_cost_center_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly salaries spread over the cost centres worked for."""
    return build_labor_cost_by_cost_center_month(timesheet_extract(spark, folder), employee_extract(spark, folder))


def overtime_by_cost_center_week(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly hours above contract per charged cost centre."""
    return build_overtime_by_cost_center_week(timesheet_extract(spark, folder), employee_extract(spark, folder))


def payroll_adjustments_after_close(spark: SparkSession, folder: str) -> DataFrame:
    """Hours that first arrived after their month was closed for payroll."""
    return build_payroll_adjustments_after_close(timesheet_extract(spark, folder))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_RECORDS = """records AS (
  SELECT * EXCLUDE (place) FROM (
    SELECT *, row_number() OVER (PARTITION BY employee_id, received_at ORDER BY first_name DESC, last_name DESC,
      department_id DESC, department_name DESC, manager_employee_id DESC, employee_role DESC, salary DESC, hire_date DESC,
      terminated_date DESC, terminated_reason DESC, dob DESC, fte DESC, location DESC) AS place FROM emp) WHERE place = 1)"""

TIMESHEET_WITH_ROSTER_AS_OF_SQL = f"""WITH {LINES_CTE}, {ROSTER_CTE}, {_RECORDS},
asked AS (SELECT DISTINCT employee_id, work_date FROM lines WHERE work_date IS NOT NULL),
found AS (
  SELECT a.employee_id, a.work_date, r.department_id, r.employee_role, r.salary, r.received_at,
    row_number() OVER (PARTITION BY a.employee_id, a.work_date ORDER BY CAST(r.received_at AS DATE) <= a.work_date DESC,
      CASE WHEN CAST(r.received_at AS DATE) <= a.work_date THEN r.received_at END DESC, r.received_at) AS place
  FROM asked a JOIN records r USING (employee_id))
SELECT l.employee_id, l.work_date, l.cost_center, l.paycode, l.hours_worked, {dept('f.department_id')} AS home_department,
  f.employee_role, {dec('f.salary')} AS salary, f.received_at AS roster_received_at
FROM lines l LEFT JOIN (SELECT * FROM found WHERE place = 1) f ON f.employee_id = l.employee_id AND f.work_date = l.work_date"""

LABOR_COST_BY_COST_CENTER_MONTH_SQL = f"""WITH {LINES_CTE}, {ROSTER_CTE}, {_RECORDS},
spent AS (SELECT employee_id, cost_center, CAST(date_trunc('month', work_date) AS DATE) AS month, sum(hours) AS hours
          FROM lines WHERE is_wrk AND work_date IS NOT NULL AND hours IS NOT NULL GROUP BY ALL),
totals AS (SELECT employee_id, month, sum(hours) AS total FROM spent GROUP BY ALL),
pay AS (
  SELECT t.employee_id, t.month, t.total, {dec('r.salary')} AS salary,
    row_number() OVER (PARTITION BY t.employee_id, t.month ORDER BY r.received_at < t.month + INTERVAL 1 MONTH DESC,
      CASE WHEN r.received_at < t.month + INTERVAL 1 MONTH THEN r.received_at END DESC, r.received_at) AS place
  FROM totals t LEFT JOIN records r USING (employee_id))
SELECT s.cost_center, s.month, sum(s.hours) AS worked_hours,
  coalesce(sum(CASE WHEN total <> 0 THEN salary * s.hours / total END), 0) AS labor_cost,
  coalesce(sum(CASE WHEN salary IS NULL THEN s.hours END), 0) AS unpriced_hours
FROM spent s JOIN pay p ON p.employee_id = s.employee_id AND p.month = s.month AND p.place = 1 GROUP BY ALL"""

OVERTIME_BY_COST_CENTER_WEEK_SQL = f"""WITH {LINES_CTE}, {ROSTER_CTE},
spent AS (SELECT employee_id, cost_center, CAST(date_trunc('week', work_date) AS DATE) AS week_start, sum(hours) AS hours
          FROM lines WHERE is_wrk AND work_date IS NOT NULL AND hours IS NOT NULL GROUP BY ALL),
totals AS (SELECT employee_id, week_start, sum(hours) AS total FROM spent GROUP BY ALL),
shares AS (
  SELECT s.*, CASE WHEN total > {dec('fte')} * 40 THEN (total - {dec('fte')} * 40) * s.hours / total END AS share
  FROM spent s JOIN totals t USING (employee_id, week_start) LEFT JOIN roster r USING (employee_id))
SELECT cost_center, week_start, sum(share) AS overtime_hours, sum(hours) AS worked_hours,
  count(*) FILTER (share <> 0) AS employees
FROM shares GROUP BY ALL HAVING count(*) FILTER (share <> 0) > 0"""

PAYROLL_ADJUSTMENTS_AFTER_CLOSE_SQL = f"""WITH timesheet_extract AS (
  SELECT employee_id, cost_center, punch_in_time, punch_out_time, punch_apply_date, hours_worked, paycode,
    min(received_at) AS received_at FROM timesheet_extract GROUP BY ALL), {LINES_CTE},
months AS (SELECT *, CAST(date_trunc('month', work_date) AS DATE) AS month FROM lines WHERE work_date IS NOT NULL),
judged AS (SELECT *, received_at >= month + INTERVAL 1 MONTH + INTERVAL 4 DAY AS late FROM months)
SELECT employee_id, month, paycode, coalesce(sum(hours) FILTER (NOT late), 0) AS closed_hours,
  coalesce(sum(hours) FILTER (late), 0) AS late_hours, count(*) FILTER (late) AS late_lines
FROM judged GROUP BY ALL HAVING count(*) FILTER (late) > 0"""

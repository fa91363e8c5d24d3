"""Fact tables: employees, daily timesheet measures and timesheet lines.

Day measures are computed once per (employee, business date) in a single
conditional aggregate, never by joining separate per-code aggregates, and
joined back to the lines on employee and date.  Aggregates combine map-side
and joins are left to adaptive execution, so a hot employee, cost centre or
day is pre-aggregated or split rather than sent whole to one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline import config
from wardline.functions import (
    clock_text,
    is_code,
    is_weekend,
    parse_decimal,
    role_class,
    shift_label,
    status_label,
)
from wardline.operators.lines import typed_lines
from wardline.operators.roster import current_roster
from wardline.plans.dimensions import (
    build_dim_department,
    build_dim_role,
    build_dim_shift,
    build_dim_status,
    build_dim_period,
    numbered_roster,
)
from wardline.schemas import FACT_TIMESHEET_COLUMNS, TIMESHEET_DAILY_COLUMNS
from wardline.sources.extracts import employee_extract, timesheet_extract
from wardline.plans.sql_fragments import LINES_CTE, ROSTER_CTE, dec, dept, shift


def measure_columns(is_wrk, is_absent, is_break, is_charge, is_on_call, agg):
    """The day-measure expressions, applied through ``agg`` (identity or ``.over(w)``)."""
    hours = F.col("hours")
    return [
        agg(F.sum(F.when(is_wrk, hours))).alias("hours_worked"),
        clock_text(agg(F.min(F.when(is_wrk, F.col("in_secs"))))).alias("punch_in_time"),
        clock_text(agg(F.max(F.when(is_wrk, F.col("out_secs"))))).alias("punch_out_time"),
        (~agg(F.bool_or(is_absent))).alias("attendance"),
        agg(F.bool_or(is_break)).alias("has_taken_break"),
        F.coalesce(agg(F.sum(F.when(is_break, hours))), F.lit(0.0)).alias("break_hour"),
        agg(F.bool_or(is_charge)).alias("was_charge"),
        F.coalesce(agg(F.sum(F.when(is_charge, hours))), F.lit(0.0)).alias("charge_hour"),
        agg(F.bool_or(is_on_call)).alias("was_on_call"),
        F.coalesce(agg(F.sum(F.when(is_on_call, hours))), F.lit(0.0)).alias("on_call_hour"),
    ]


def build_timesheet_daily(timesheets: DataFrame) -> DataFrame:
    """One row per (employee_id, work_date): hours, punch bounds, shift, attendance, breaks.

    hours_worked sums stated WRK hours (NULL without a readable WRK line).
    Punch bounds compare clock times, so a 21:00 punch-out beats 02:00 the
    next morning.  An undated line forms its own NULL-date day.
    """
    t = typed_lines(timesheets)
    measures = measure_columns(
        F.col("is_wrk"), F.col("is_absent"), F.col("is_break"), F.col("is_charge"), F.col("is_on_call"),
        lambda e: e,
    )
    daily = t.groupBy("employee_id", "work_date").agg(*measures)
    return daily.select(
        *[
            shift_label("punch_in_time").alias("shift_name") if c == "shift_name" else F.col(c)
            for c in TIMESHEET_DAILY_COLUMNS
        ]
    )


def build_team_line_count(timesheets: DataFrame) -> DataFrame:
    """Lines per (cost_center, punch_apply_date) as raw text, both non-NULL."""
    return (
        timesheets.where(F.col("cost_center").isNotNull() & F.col("punch_apply_date").isNotNull())
        .groupBy("cost_center", "punch_apply_date")
        .agg(F.count(F.lit(1)).alias("line_count"))
    )


def build_fact_employee(numbered: DataFrame, dim_department: DataFrame, dim_role: DataFrame,
                        dim_status: DataFrame) -> DataFrame:
    """One typed row per roster employee with department, role and status keys.

    The department is looked up by its exact name.  Each spelling belongs to
    one id; should a name carry several, the smallest id is taken so the
    employee row is never duplicated (the key check reports the ambiguity).
    """
    by_name = (
        dim_department.where(F.col("name").isNotNull() & F.col("department_id").isNotNull())
        .groupBy("name")
        .agg(F.min("department_id").alias("dept_key"))
    )
    emp = numbered.select(
        "employee_key",
        "employee_id",
        "department_name",
        "manager_employee_id",
        role_class("employee_role").alias("role_name"),
        status_label("terminated_date").alias("status_name"),
        parse_decimal("salary").alias("salary_value"),
        (parse_decimal("fte") * F.lit(config.HOURS_PER_FTE)).alias("weekly_hours"),
    )
    # Role and status dimensions hold at most two labels each.
    roles = F.broadcast(dim_role.select(F.col("role_id"), F.col("name").alias("role_name")))
    statuses = F.broadcast(dim_status.select(F.col("status_id"), F.col("name").alias("status_name")))
    joined = (
        emp.join(by_name, emp["department_name"] == by_name["name"], "left")
        .join(roles, "role_name", "left")
        .join(statuses, "status_name", "left")
    )
    manager = F.col("manager_employee_id")
    return joined.select(
        F.col("employee_key").cast("int").alias("employee_id"),
        F.col("employee_id").alias("client_employee_id"),
        F.col("dept_key").alias("department_id"),
        F.when(manager != F.lit(config.NO_MANAGER), manager).alias("manager_id"),
        F.col("role_id").cast("int").alias("role_id"),
        F.col("salary_value").alias("salary"),
        F.col("status_id").cast("int").alias("active_status_id"),
        F.col("weekly_hours"),
    )


def day_measures(timesheets: DataFrame) -> DataFrame:
    """One row per (employee_id, work_date) with the day measures and shift.

    A single conditional aggregate, combined map-side before its shuffle,
    so a hot employee-day collapses to one row per task.  absent_centers
    lists the cost centres where the employee has an ABSENT line that day
    (a handful at most), for the teammate count.  Few lines are absences, so
    the lists are made from those alone: the measures of all lines then have a
    fixed size and are added up in place, without sorting.
    """
    t = typed_lines(timesheets)
    measures = measure_columns(
        F.col("is_wrk"), F.col("is_absent"), F.col("is_break"), F.col("is_charge"), F.col("is_on_call"),
        lambda e: e,
    )
    daily = t.groupBy("employee_id", "work_date").agg(*measures)
    centers = team_absences(timesheets).groupBy("employee_id", "work_date").agg(
        F.collect_set("cost_center").alias("absent_centers"))
    return daily.join(centers, ["employee_id", "work_date"], "left").withColumn("shift_name", shift_label("punch_in_time"))


def team_absences(timesheets: DataFrame) -> DataFrame:
    """ABSENT lines with both a cost centre and a date; the pay-code filter is pushed to the scan."""
    return typed_lines(timesheets).where(
        F.col("is_absent") & F.col("cost_center").isNotNull() & F.col("work_date").isNotNull()
    ).select("cost_center", "work_date", "employee_id")


def absent_team_counts(timesheets: DataFrame) -> DataFrame:
    """Distinct absent employees per (cost_center, work_date), both non-NULL, over all lines.

    Reads only the four columns it needs, with the pay-code filter pushed to
    the scan; the distinct step combines map-side and shuffles on (cost
    centre, date, employee), so the hot float-pool cost centre is spread out.
    """
    return (
        team_absences(timesheets)
        .distinct()
        .groupBy("cost_center", "work_date")
        .agg(F.count(F.lit(1)).alias("absent_employees"))
    )


def fact_from_days(timesheets: DataFrame, daily: DataFrame, team: DataFrame, fact_employee: DataFrame,
                   dim_shift: DataFrame, dim_period: DataFrame) -> DataFrame:
    """Fact rows: each line of a known employee joined to its day, keys and team count.

    The employee lookup is joined to the day table (one row per
    employee-day, far smaller than the lines), so its inner join drops
    unknown employees there.  The lines first look up their team count, while
    they hold only four narrow columns, and then join their day on (employee,
    date), NULL dates matching: once a line has its day's measures it is not
    shuffled again.  Hot employee-days are split by adaptive skew-join
    handling; no side that grows with the data is broadcast by hand.
    """
    people = fact_employee.select(
        F.col("client_employee_id").alias("employee_id"), F.col("employee_id").alias("employee_key")
    ).join(
        dim_period.select(F.col("client_employee_id").alias("employee_id"), F.col("id").alias("time_period_id")),
        "employee_id",
        "left",
    )
    known_days = daily.join(people, "employee_id", "inner").withColumnRenamed("work_date", "day")
    lines = typed_lines(timesheets).select(
        F.col("employee_id").alias("line_employee"), "work_date", "cost_center", "paycode"
    )
    with_team = lines.join(team, ["cost_center", "work_date"], "left")
    # Both sides grow with the data: a sort-merge join, whose hot partitions
    # adaptive execution splits, never a broadcast of either side.
    joined = with_team.join(
        known_days.hint("merge"),
        (with_team["line_employee"] == known_days["employee_id"]) & with_team["work_date"].eqNullSafe(known_days["day"]),
        "inner",
    )
    # The shift dimension holds at most three labels.
    shifts = F.broadcast(dim_shift.select(F.col("id").alias("shift_type_id"), F.col("name").alias("shift_name")))
    with_shift = joined.join(shifts, "shift_name", "left")
    self_absent = F.coalesce(F.array_contains("absent_centers", F.col("cost_center")), F.lit(False)).cast("int")
    return with_shift.select(
        F.col("employee_key").cast("int").alias("employee_id"),
        "work_date",
        F.col("cost_center").alias("department_id"),
        "hours_worked",
        F.col("shift_type_id").cast("int"),
        "punch_in_time",
        "punch_out_time",
        F.col("time_period_id").cast("int"),
        (~is_code("paycode", config.ABSENT)).alias("attendance"),
        F.col("paycode").alias("work_code"),
        "has_taken_break",
        "break_hour",
        "was_charge",
        "charge_hour",
        "was_on_call",
        "on_call_hour",
        is_weekend("work_date").alias("is_weekend"),
        F.coalesce(F.col("absent_employees") - self_absent, F.lit(0)).cast("int").alias("num_teammates_absent"),
    ).select(*FACT_TIMESHEET_COLUMNS)


def build_fact_timesheet(timesheets: DataFrame, fact_employee: DataFrame, dim_shift: DataFrame,
                         dim_period: DataFrame) -> DataFrame:
    """Each line of a known employee with its day's measures and keys."""
    return fact_from_days(timesheets, day_measures(timesheets), absent_team_counts(timesheets), fact_employee,
                          dim_shift, dim_period)


def build_star(employees: DataFrame, timesheets: DataFrame,
               store: Callable[[str, DataFrame], DataFrame] = lambda name, table: table) -> dict[str, DataFrame]:
    """All dimensions and both facts from the two extracts, with agreeing keys.

    ``store`` may write each table as soon as it is built and return it as
    stored; the facts then look their keys up in the stored dimensions.
    """
    numbered = numbered_roster(current_roster(employees))
    star = {
        "dim_department": build_dim_department(numbered),
        "dim_role": build_dim_role(numbered),
        "dim_status": build_dim_status(numbered),
        "dim_period": build_dim_period(numbered),
        "dim_shift": build_dim_shift(timesheets),
    }
    star = {name: store(name, table) for name, table in star.items()}
    star["fact_employee"] = store("fact_employee", build_fact_employee(
        numbered, star["dim_department"], star["dim_role"], star["dim_status"]))
    star["fact_timesheet"] = store("fact_timesheet", build_fact_timesheet(
        timesheets, star["fact_employee"], star["dim_shift"], star["dim_period"]))
    return star


def timesheet_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Hours, punches, shift, attendance and break/charge/on-call time per employee-day."""
    return build_timesheet_daily(timesheet_extract(spark, folder))


def team_line_count(spark: SparkSession, folder: str) -> DataFrame:
    """All timesheet lines per cost centre and raw business-date text."""
    return build_team_line_count(timesheet_extract(spark, folder))


def fact_employee(spark: SparkSession, folder: str) -> DataFrame:
    """The employee fact built from the current roster."""
    return build_star(employee_extract(spark, folder), timesheet_extract(spark, folder))["fact_employee"]


def fact_timesheet(spark: SparkSession, folder: str) -> DataFrame:
    """The timesheet fact: one row per line of a known employee."""
    return build_star(employee_extract(spark, folder), timesheet_extract(spark, folder))["fact_timesheet"]


# ---------------------------------------------------------------- reference SQL (DuckDB)


def daily_select(lines: str = "lines", keys: str = "employee_id, work_date") -> str:
    """SQL for the day measures of ``lines``, per ``keys``."""
    return f"""SELECT {keys},
    sum(CASE WHEN is_wrk THEN hours END) AS hours_worked,
    min(CASE WHEN is_wrk THEN in_time END) AS punch_in_time,
    max(CASE WHEN is_wrk THEN out_time END) AS punch_out_time,
    {shift('min(CASE WHEN is_wrk THEN in_time END)')} AS shift_name,
    NOT bool_or(is_absent) AS attendance,
    bool_or(is_break) AS has_taken_break,
    coalesce(sum(CASE WHEN is_break THEN hours END), 0) AS break_hour,
    bool_or(is_charge) AS was_charge,
    coalesce(sum(CASE WHEN is_charge THEN hours END), 0) AS charge_hour,
    bool_or(is_on_call) AS was_on_call,
    coalesce(sum(CASE WHEN is_on_call THEN hours END), 0) AS on_call_hour
  FROM {lines} GROUP BY {keys}"""


TIMESHEET_DAILY_SQL = f"WITH {LINES_CTE}\n{daily_select()}"

TEAM_LINE_COUNT_SQL = """SELECT cost_center, punch_apply_date, count(*) AS line_count
FROM timesheet_extract WHERE cost_center IS NOT NULL AND punch_apply_date IS NOT NULL
GROUP BY cost_center, punch_apply_date"""

_ROLE = "CASE WHEN coalesce(contains(employee_role, 'Mgr') OR contains(employee_role, 'Supv'), false) THEN 'Manager' ELSE 'Employee' END"
_STATUS = "CASE WHEN coalesce(terminated_date = '01-01-1700', false) THEN 'Active' ELSE 'Terminated' END"

_FACT_EMPLOYEE_CTES = f"""{ROSTER_CTE},
dd AS (SELECT DISTINCT {dept('department_id')} AS department_id, department_name AS name FROM roster),
byname AS (SELECT name, min(department_id) AS department_id FROM dd
           WHERE name IS NOT NULL AND department_id IS NOT NULL GROUP BY name),
r AS (SELECT *, {_ROLE} AS role_name, {_STATUS} AS status_name FROM roster),
roles AS (SELECT row_number() OVER (ORDER BY role_name) AS role_id, role_name FROM (SELECT DISTINCT role_name FROM r)),
statuses AS (SELECT row_number() OVER (ORDER BY status_name) AS status_id, status_name
             FROM (SELECT DISTINCT status_name FROM r)),
fe AS (
  SELECT CAST(row_number() OVER (ORDER BY r.employee_id) AS INTEGER) AS employee_id,
    r.employee_id AS client_employee_id, byname.department_id,
    CASE WHEN manager_employee_id <> '-' THEN manager_employee_id END AS manager_id,
    CAST(roles.role_id AS INTEGER) AS role_id, {dec('salary')} AS salary,
    CAST(statuses.status_id AS INTEGER) AS active_status_id, {dec('fte')} * 40 AS weekly_hours
  FROM r LEFT JOIN byname ON r.department_name = byname.name
  LEFT JOIN roles USING (role_name) LEFT JOIN statuses USING (status_name))"""

FACT_EMPLOYEE_SQL = f"WITH {_FACT_EMPLOYEE_CTES}\nSELECT * FROM fe"

FACT_TIMESHEET_SQL = f"""WITH {LINES_CTE}, {_FACT_EMPLOYEE_CTES},
daily AS ({daily_select()}),
shifts AS (SELECT CAST(row_number() OVER (ORDER BY name NULLS LAST) AS INTEGER) AS id, name FROM (
  SELECT DISTINCT {shift('t')} AS name FROM (
    SELECT employee_id, work_date, min(in_time) AS t FROM lines WHERE is_wrk GROUP BY 1, 2))),
absent AS (SELECT DISTINCT cost_center, work_date, employee_id FROM lines
           WHERE is_absent AND cost_center IS NOT NULL AND work_date IS NOT NULL),
team AS (SELECT cost_center, work_date, count(*) AS n FROM absent GROUP BY 1, 2)
SELECT fe.employee_id, l.work_date, l.cost_center AS department_id, d.hours_worked, s.id AS shift_type_id,
  d.punch_in_time, d.punch_out_time, fe.employee_id AS time_period_id, NOT l.is_absent AS attendance,
  l.paycode AS work_code, d.has_taken_break, d.break_hour, d.was_charge, d.charge_hour, d.was_on_call,
  d.on_call_hour, dayofweek(l.work_date) IN (0, 6) AS is_weekend,
  CAST(coalesce(t.n - CASE WHEN a.employee_id IS NOT NULL THEN 1 ELSE 0 END, 0) AS INTEGER) AS num_teammates_absent
FROM lines l JOIN fe ON l.employee_id = fe.client_employee_id
LEFT JOIN daily d ON d.employee_id = l.employee_id AND d.work_date IS NOT DISTINCT FROM l.work_date
LEFT JOIN shifts s ON s.name = d.shift_name
LEFT JOIN team t ON t.cost_center = l.cost_center AND t.work_date = l.work_date
LEFT JOIN absent a ON a.cost_center = l.cost_center AND a.work_date = l.work_date AND a.employee_id = l.employee_id"""

"""Reports over timesheet lines: hours, absence, staffing and pay-code totals.

Counts of distinct employee-days are taken in two stages: first one row per
(group, employee, date) with flags and sums, then a small aggregate of those
rows.  The first stage combines map-side and shuffles on keys that include
the employee, so the hot float-pool cost centre never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline import config
from wardline.config import DEFAULT_RULES
from wardline.functions import (
    clock_text,
    department_number,
    is_active,
    is_weekend,
    manager_reference,
    month_start,
    parse_decimal,
    parse_iso_date,
    parse_us_date,
    shift_label,
    week_start,
)
from wardline.operators.lines import dated_lines, sum_when, sum_when_or_zero, typed_lines
from wardline.operators.ranking import top_k
from wardline.operators.roster import current_roster
from wardline.sources.extracts import employee_extract, timesheet_extract
from wardline.plans.sql_fragments import LINES_CTE, ROSTER_CTE, dec, iso_date, shift, us_date

# ---------------------------------------------------------------- builders


def employee_days(lines: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per (extra keys, employee_id, work_date) with day flags and sums."""
    return lines.groupBy(*extra_keys, "employee_id", "work_date").agg(
        F.bool_or(F.col("is_wrk")).alias("worked"),
        F.bool_or(F.col("is_absent")).alias("absent"),
        F.bool_or(F.col("is_break")).alias("had_break"),
        F.bool_or(F.col("paycode").isNotNull() & ~F.col("paycode").isin(*config.MEANINGFUL_PAYCODES)).alias(
            "other_code"
        ),
        sum_when(F.col("is_wrk")).alias("wrk_hours"),
        sum_when(F.col("is_break")).alias("break_hours"),
        sum_when(F.col("is_charge")).alias("charge_hours"),
        sum_when(F.col("is_on_call")).alias("on_call_hours"),
        F.count(F.lit(1)).alias("line_count"),
    )


def _flag_sum(c: str):
    return F.sum(F.col(c).cast("long"))


def build_weekly_hours_by_cost_center(timesheets: DataFrame) -> DataFrame:
    days = employee_days(
        dated_lines(timesheets).withColumn("week_start", week_start("work_date")), ("cost_center", "week_start")
    )
    return days.groupBy("cost_center", "week_start").agg(
        F.coalesce(F.sum("wrk_hours"), F.lit(0.0)).alias("worked_hours"),
        F.coalesce(F.sum("break_hours"), F.lit(0.0)).alias("break_hours"),
        F.coalesce(F.sum("charge_hours"), F.lit(0.0)).alias("charge_hours"),
        F.coalesce(F.sum("on_call_hours"), F.lit(0.0)).alias("on_call_hours"),
        F.count_distinct(F.when(F.col("worked"), F.col("employee_id"))).alias("workers"),
    )


def build_employee_weekly_overtime(timesheets: DataFrame, roster: DataFrame) -> DataFrame:
    lines = dated_lines(timesheets).where(F.col("is_wrk") & F.col("hours").isNotNull())
    weekly = lines.groupBy("employee_id", week_start("work_date").alias("week_start")).agg(
        F.sum("hours").alias("worked_hours")
    )
    contracts = roster.select(
        "employee_id", (parse_decimal("fte") * F.lit(config.HOURS_PER_FTE)).alias("contracted_hours")
    ).where(F.col("contracted_hours").isNotNull())
    joined = weekly.join(contracts, "employee_id", "inner")
    return joined.select(
        "employee_id",
        "week_start",
        "worked_hours",
        "contracted_hours",
        F.greatest(F.col("worked_hours") - F.col("contracted_hours"), F.lit(0.0)).alias("overtime_hours"),
    )


def build_absence_rate_by_cost_center_month(timesheets: DataFrame) -> DataFrame:
    days = employee_days(dated_lines(timesheets), ("cost_center",))
    per_month = days.where(F.col("worked") | F.col("absent")).groupBy(
        "cost_center", month_start("work_date").alias("month")
    ).agg(F.count(F.lit(1)).alias("scheduled_days"), _flag_sum("absent").alias("absent_days"))
    return per_month.select(
        "cost_center", "month", "scheduled_days", "absent_days",
        (F.col("absent_days") / F.col("scheduled_days")).alias("absence_rate"),
    )


def build_employee_month_summary(timesheets: DataFrame) -> DataFrame:
    days = employee_days(dated_lines(timesheets))
    return days.groupBy("employee_id", month_start("work_date").alias("month")).agg(
        _flag_sum("worked").alias("worked_days"),
        F.coalesce(F.sum("wrk_hours"), F.lit(0.0)).alias("worked_hours"),
        F.coalesce(F.sum("break_hours"), F.lit(0.0)).alias("break_hours"),
        F.coalesce(F.sum("charge_hours"), F.lit(0.0)).alias("charge_hours"),
        F.coalesce(F.sum("on_call_hours"), F.lit(0.0)).alias("on_call_hours"),
        _flag_sum("absent").alias("absent_days"),
        _flag_sum("other_code").alias("other_days"),
    )


def build_cross_charged_hours(timesheets: DataFrame, roster: DataFrame) -> DataFrame:
    home = roster.select("employee_id", department_number("department_id").alias("home")).where(
        F.col("home").isNotNull()
    )
    lines = typed_lines(timesheets).where(F.col("is_wrk")).select(
        "employee_id", "hours", department_number("cost_center").alias("charged")
    ).where(F.col("charged").isNotNull())
    cross = lines.join(home, "employee_id", "inner").where(F.col("charged") != F.col("home"))
    return cross.groupBy(
        F.col("home").cast("string").alias("home_department"), F.col("charged").cast("string").alias("cost_center")
    ).agg(
        F.coalesce(F.sum("hours"), F.lit(0.0)).alias("hours"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("employee_id").alias("employees"),
    )


def build_shift_mix_by_cost_center(timesheets: DataFrame) -> DataFrame:
    """Employee-days per (cost centre, shift class) over WRK lines.

    The shift of an employee-day comes from its earliest WRK punch at any
    cost centre: a per-day aggregate (combined map-side) joined to the
    distinct (cost centre, employee, day) pairs, so no task ever holds all
    lines of one day.
    """
    wrk = dated_lines(timesheets).where(F.col("is_wrk"))
    day_shift = wrk.groupBy("employee_id", "work_date").agg(
        shift_label(clock_text(F.min("in_secs"))).alias("shift")
    )
    pairs = wrk.select("cost_center", "employee_id", "work_date").distinct()
    return (
        pairs.join(day_shift, ["employee_id", "work_date"], "inner")
        .groupBy("cost_center", "shift")
        .agg(F.count(F.lit(1)).alias("employee_days"))
    )


def build_weekend_hours_share(timesheets: DataFrame) -> DataFrame:
    wrk = dated_lines(timesheets).where(F.col("is_wrk") & F.col("hours").isNotNull())
    per_cc = wrk.groupBy("cost_center").agg(
        F.sum("hours").alias("total_hours"),
        sum_when_or_zero(is_weekend("work_date")).alias("weekend_hours"),
    )
    return per_cc.select(
        "cost_center", "total_hours", "weekend_hours",
        F.when(F.col("total_hours") != 0, F.col("weekend_hours") / F.col("total_hours")).alias("weekend_share"),
    )


def build_missing_break_days(timesheets: DataFrame, min_hours: float = DEFAULT_RULES.break_required_after_hours) -> DataFrame:
    days = employee_days(dated_lines(timesheets))
    return days.where((F.col("wrk_hours") > F.lit(float(min_hours))) & ~F.col("had_break")).select(
        "employee_id", "work_date", F.col("wrk_hours").alias("worked_hours")
    )


def build_top_on_call_employees(timesheets: DataFrame, k: int = 10) -> DataFrame:
    on_call = dated_lines(timesheets).where(F.col("is_on_call") & F.col("hours").isNotNull())
    per_emp = on_call.groupBy(month_start("work_date").alias("month"), "employee_id").agg(
        F.sum("hours").alias("on_call_hours")
    )
    ranked = top_k(per_emp, ["month"], [F.col("on_call_hours").desc(), F.col("employee_id").asc()], k)
    return ranked.select("month", "rank", "employee_id", "on_call_hours")


def build_top_worked_hours_employees(timesheets: DataFrame, k: int = 20) -> DataFrame:
    wrk = typed_lines(timesheets).where(F.col("is_wrk"))
    per_emp = wrk.groupBy("employee_id").agg(
        F.sum("hours").alias("worked_hours"), F.count_distinct("punch_apply_date").alias("worked_days")
    ).where(F.col("worked_hours").isNotNull())
    ranked = top_k(per_emp, [], [F.col("worked_hours").desc(), F.col("employee_id").asc()], k)
    return ranked.select("rank", "employee_id", "worked_hours", "worked_days")


def build_daily_staffing_by_cost_center(timesheets: DataFrame) -> DataFrame:
    days = employee_days(dated_lines(timesheets), ("cost_center",))
    return days.groupBy("cost_center", "work_date").agg(
        _flag_sum("worked").alias("workers"),
        _flag_sum("absent").alias("absentees"),
        F.coalesce(F.sum("wrk_hours"), F.lit(0.0)).alias("worked_hours"),
        F.sum("line_count").alias("lines"),
    )


def build_paycode_summary_by_month(timesheets: DataFrame) -> DataFrame:
    lines = dated_lines(timesheets)
    return lines.groupBy(month_start("work_date").alias("month"), "paycode").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("hours").alias("hours"),
        F.count_distinct("employee_id").alias("employees"),
    )


def build_absence_by_weekday(timesheets: DataFrame) -> DataFrame:
    days = employee_days(dated_lines(timesheets)).where(F.col("worked") | F.col("absent"))
    per_day = days.groupBy((F.weekday("work_date") + 1).cast("int").alias("weekday")).agg(
        F.count(F.lit(1)).alias("scheduled_days"), _flag_sum("absent").alias("absent_days")
    )
    return per_day.select(
        "weekday", "scheduled_days", "absent_days",
        (F.col("absent_days") / F.col("scheduled_days")).alias("absence_rate"),
    )


def build_manager_team_absence(timesheets: DataFrame, roster: DataFrame) -> DataFrame:
    managers = roster.select(
        "employee_id", manager_reference("manager_employee_id", "employee_id").alias("manager_id")
    ).where(F.col("manager_id").isNotNull())
    days = employee_days(dated_lines(timesheets)).where(F.col("worked") | F.col("absent"))
    team_days = days.join(managers, "employee_id", "inner")
    per_month = team_days.groupBy("manager_id", month_start("work_date").alias("month")).agg(
        F.count_distinct("employee_id").alias("team_size"),
        F.count(F.lit(1)).alias("scheduled_days"),
        _flag_sum("absent").alias("absent_days"),
    )
    return per_month.select(
        "manager_id", "month", "team_size", "scheduled_days", "absent_days",
        (F.col("absent_days") / F.col("scheduled_days")).alias("absence_rate"),
    )


def build_charge_coverage_gaps(timesheets: DataFrame) -> DataFrame:
    lines = dated_lines(timesheets).where(F.col("cost_center").isNotNull())
    per_emp = lines.groupBy("cost_center", "work_date", "employee_id").agg(
        F.bool_or(F.col("is_wrk")).alias("worked"), F.bool_or(F.col("is_charge")).alias("charged")
    )
    per_day = per_emp.groupBy("cost_center", "work_date").agg(
        _flag_sum("worked").alias("workers"), F.bool_or(F.col("charged")).alias("any_charge")
    )
    return per_day.where((F.col("workers") > 0) & ~F.col("any_charge")).select("cost_center", "work_date", "workers")


def build_late_arriving_lines(timesheets: DataFrame) -> DataFrame:
    lines = dated_lines(timesheets).select(
        "work_date", F.datediff(F.to_date("received_at"), F.col("work_date")).alias("lag_days")
    )
    return lines.groupBy("work_date").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count(F.when(F.col("lag_days") > 1, F.lit(1))).alias("late_count"),
        F.max("lag_days").cast("int").alias("max_lag_days"),
    )


def build_load_control_totals(timesheets: DataFrame) -> DataFrame:
    hours = parse_decimal("hours_worked")
    return timesheets.groupBy("filename", "paycode").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum(hours).alias("hours_total"),
        F.count(F.when(F.col("hours_worked").isNotNull() & hours.isNull(), F.lit(1))).alias("bad_hours"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )


def build_orphan_timesheet_lines(timesheets: DataFrame, employees: DataFrame) -> DataFrame:
    # Dealt out by employee first, so that a task holds the totals of few employees, not of all.
    lines = typed_lines(timesheets).select("employee_id", "hours", "work_date").hint("rebalance", "employee_id")
    per_id = lines.groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("hours").alias("hours_total"),
        F.min("work_date").alias("first_date"),
        F.max("work_date").alias("last_date"),
    )
    known = employees.select("employee_id").distinct()
    return per_id.join(known, "employee_id", "left_anti")


def build_employees_without_timesheets(roster: DataFrame, timesheets: DataFrame) -> DataFrame:
    active = roster.where(is_active("terminated_date")).select(
        "employee_id", "department_id", "department_name", "hire_date"
    )
    seen = timesheets.select("employee_id").distinct()
    return active.join(seen, "employee_id", "left_anti")


def build_lines_outside_employment(timesheets: DataFrame, roster: DataFrame) -> DataFrame:
    spans = roster.select(
        "employee_id",
        parse_iso_date("hire_date").alias("hire"),
        F.when(F.col("terminated_date") != F.lit(config.ACTIVE_SENTINEL), parse_us_date("terminated_date")).alias(
            "termination"
        ),
    ).where(F.col("hire").isNotNull())
    lines = dated_lines(timesheets).select("employee_id", "work_date", "paycode", "filename")
    joined = lines.join(spans, "employee_id", "inner")
    problem = F.when(F.col("work_date") < F.col("hire"), F.lit("before_hire")).when(
        F.col("work_date") > F.col("termination"), F.lit("after_termination")
    )
    return joined.select("employee_id", "work_date", "paycode", "filename", problem.alias("problem")).where(
        F.col("problem").isNotNull()
    )


def build_leave_days_by_code_month(timesheets: DataFrame) -> DataFrame:
    """Employee-days of each leave or other non-working pay code per cost centre and month.

    The five codes with their own meaning (WRK, BREAK, ABSENT, CHARGE, ON_CALL) are
    left out however they are spelt or padded, and so is NULL.
    """
    leave = dated_lines(timesheets).where(
        F.col("paycode").isNotNull() & ~F.upper(F.trim("paycode")).isin(*config.MEANINGFUL_PAYCODES)
    )
    days = leave.select("cost_center", "paycode", month_start("work_date").alias("month"), "employee_id",
                        "work_date").distinct()
    return days.groupBy("cost_center", "paycode", "month").agg(
        F.count(F.lit(1)).alias("leave_days"), F.count_distinct("employee_id").alias("employees")
    )


# ---------------------------------------------------------------- runners


def _ts(spark, folder):
    return timesheet_extract(spark, folder)


def _roster(spark, folder):
    return current_roster(employee_extract(spark, folder))


def weekly_hours_by_cost_center(spark: SparkSession, folder: str) -> DataFrame:
    """Worked, break, charge and on-call hours and workers per cost centre and week."""
    return build_weekly_hours_by_cost_center(_ts(spark, folder))


def employee_weekly_overtime(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly worked hours against contracted hours (FTE x 40) per employee."""
    return build_employee_weekly_overtime(_ts(spark, folder), _roster(spark, folder))


def absence_rate_by_cost_center_month(spark: SparkSession, folder: str) -> DataFrame:
    """Share of scheduled employee-days that were absences, per cost centre and month."""
    return build_absence_rate_by_cost_center_month(_ts(spark, folder))


def employee_month_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Worked days and hours, absences, leave and other time per employee and month."""
    return build_employee_month_summary(_ts(spark, folder))


def cross_charged_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Worked hours charged outside the home department, per home and charged cost centre."""
    return build_cross_charged_hours(_ts(spark, folder), _roster(spark, folder))


def shift_mix_by_cost_center(spark: SparkSession, folder: str) -> DataFrame:
    """Employee-days per cost centre and shift class."""
    return build_shift_mix_by_cost_center(_ts(spark, folder))


def weekend_hours_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each cost centre's worked hours on Saturdays and Sundays."""
    return build_weekend_hours_share(_ts(spark, folder))


def missing_break_days(spark: SparkSession, folder: str) -> DataFrame:
    """Employee-days with more than six worked hours and no break line."""
    return build_missing_break_days(_ts(spark, folder))


def top_on_call_employees(spark: SparkSession, folder: str) -> DataFrame:
    """The ten employees with most on-call hours per month."""
    return build_top_on_call_employees(_ts(spark, folder))


def top_worked_hours_employees(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty employees with most worked hours over the whole span."""
    return build_top_worked_hours_employees(_ts(spark, folder))


def daily_staffing_by_cost_center(spark: SparkSession, folder: str) -> DataFrame:
    """Workers, absentees, worked hours and lines per cost centre and business date."""
    return build_daily_staffing_by_cost_center(_ts(spark, folder))


def paycode_summary_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, hours and distinct employees per pay code and month."""
    return build_paycode_summary_by_month(_ts(spark, folder))


def absence_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Absence rate of scheduled employee-days by weekday (1 = Monday)."""
    return build_absence_by_weekday(_ts(spark, folder))


def manager_team_absence(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly absence rate of each manager's direct reports."""
    return build_manager_team_absence(_ts(spark, folder), _roster(spark, folder))


def charge_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Cost-centre days with worked time and nobody on charge duty."""
    return build_charge_coverage_gaps(_ts(spark, folder))


def late_arriving_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How late lines arrive after their business date, per business date."""
    return build_late_arriving_lines(_ts(spark, folder))


def load_control_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and stated hours per delivered file and pay code, for load reconciliation."""
    return build_load_control_totals(_ts(spark, folder))


def orphan_timesheet_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Timesheet employee ids found in no roster snapshot, with their volume."""
    return build_orphan_timesheet_lines(_ts(spark, folder), employee_extract(spark, folder))


def employees_without_timesheets(spark: SparkSession, folder: str) -> DataFrame:
    """Active roster employees with no timesheet line at all."""
    return build_employees_without_timesheets(_roster(spark, folder), _ts(spark, folder))


def leave_days_by_code_month(spark: SparkSession, folder: str) -> DataFrame:
    """Leave employee-days per cost centre, pay code and month."""
    return build_leave_days_by_code_month(_ts(spark, folder))


def lines_outside_employment(spark: SparkSession, folder: str) -> DataFrame:
    """Lines dated before the employee's hire or after their termination."""
    return build_lines_outside_employment(_ts(spark, folder), _roster(spark, folder))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_DAYS = """d AS (SELECT {keys} employee_id, work_date, bool_or(is_wrk) AS w, bool_or(is_absent) AS a
  FROM lines WHERE work_date IS NOT NULL GROUP BY ALL)"""

WEEKLY_HOURS_BY_COST_CENTER_SQL = f"""WITH {LINES_CTE}
SELECT cost_center, CAST(date_trunc('week', work_date) AS DATE) AS week_start,
  coalesce(sum(CASE WHEN is_wrk THEN hours END), 0) AS worked_hours,
  coalesce(sum(CASE WHEN is_break THEN hours END), 0) AS break_hours,
  coalesce(sum(CASE WHEN is_charge THEN hours END), 0) AS charge_hours,
  coalesce(sum(CASE WHEN is_on_call THEN hours END), 0) AS on_call_hours,
  count(DISTINCT CASE WHEN is_wrk THEN employee_id END) AS workers
FROM lines WHERE work_date IS NOT NULL GROUP BY 1, 2"""

EMPLOYEE_WEEKLY_OVERTIME_SQL = f"""WITH {LINES_CTE}, {ROSTER_CTE},
w AS (SELECT employee_id, CAST(date_trunc('week', work_date) AS DATE) AS week_start, sum(hours) AS worked_hours
      FROM lines WHERE work_date IS NOT NULL AND is_wrk AND hours IS NOT NULL GROUP BY 1, 2),
c AS (SELECT employee_id, {dec('fte')} * 40 AS contracted_hours FROM roster WHERE {dec('fte')} IS NOT NULL)
SELECT employee_id, week_start, worked_hours, contracted_hours,
  greatest(worked_hours - contracted_hours, 0) AS overtime_hours
FROM w JOIN c USING (employee_id)"""

ABSENCE_RATE_BY_COST_CENTER_MONTH_SQL = f"""WITH {LINES_CTE}, {_DAYS.format(keys="cost_center,")},
m AS (SELECT cost_center, CAST(date_trunc('month', work_date) AS DATE) AS month,
        count(*) FILTER (WHERE w OR a) AS scheduled_days, count(*) FILTER (WHERE a) AS absent_days
      FROM d GROUP BY 1, 2)
SELECT cost_center, month, scheduled_days, absent_days, absent_days / scheduled_days AS absence_rate
FROM m WHERE scheduled_days > 0"""

EMPLOYEE_MONTH_SUMMARY_SQL = f"""WITH {LINES_CTE},
d AS (SELECT employee_id, work_date, bool_or(is_wrk) AS w, bool_or(is_absent) AS a,
        bool_or(paycode IS NOT NULL AND paycode NOT IN ('WRK', 'BREAK', 'ABSENT', 'CHARGE', 'ON_CALL')) AS o,
        sum(CASE WHEN is_wrk THEN hours END) AS wh, sum(CASE WHEN is_break THEN hours END) AS bh,
        sum(CASE WHEN is_charge THEN hours END) AS ch, sum(CASE WHEN is_on_call THEN hours END) AS oh
      FROM lines WHERE work_date IS NOT NULL GROUP BY 1, 2)
SELECT employee_id, CAST(date_trunc('month', work_date) AS DATE) AS month,
  count(*) FILTER (WHERE w) AS worked_days, coalesce(sum(wh), 0) AS worked_hours,
  coalesce(sum(bh), 0) AS break_hours, coalesce(sum(ch), 0) AS charge_hours, coalesce(sum(oh), 0) AS on_call_hours,
  count(*) FILTER (WHERE a) AS absent_days, count(*) FILTER (WHERE o) AS other_days
FROM d GROUP BY 1, 2"""

CROSS_CHARGED_HOURS_SQL = f"""WITH {LINES_CTE}, {ROSTER_CTE},
h AS (SELECT employee_id, TRY_CAST(department_id AS INTEGER) AS home FROM roster),
x AS (SELECT l.employee_id, l.hours, TRY_CAST(l.cost_center AS INTEGER) AS cc, h.home
      FROM lines l JOIN h USING (employee_id) WHERE l.is_wrk)
SELECT CAST(home AS VARCHAR) AS home_department, CAST(cc AS VARCHAR) AS cost_center,
  coalesce(sum(hours), 0) AS hours, count(*) AS lines, count(DISTINCT employee_id) AS employees
FROM x WHERE cc IS NOT NULL AND home IS NOT NULL AND cc <> home GROUP BY 1, 2"""

SHIFT_MIX_BY_COST_CENTER_SQL = f"""WITH {LINES_CTE},
d AS (SELECT employee_id, work_date, min(in_time) AS t FROM lines WHERE work_date IS NOT NULL AND is_wrk GROUP BY 1, 2),
p AS (SELECT DISTINCT cost_center, employee_id, work_date FROM lines WHERE work_date IS NOT NULL AND is_wrk)
SELECT p.cost_center, {shift('d.t')} AS shift, count(*) AS employee_days
FROM p JOIN d USING (employee_id, work_date) GROUP BY 1, 2"""

WEEKEND_HOURS_SHARE_SQL = f"""WITH {LINES_CTE},
c AS (SELECT cost_center, sum(hours) AS total_hours,
        coalesce(sum(hours) FILTER (WHERE dayofweek(work_date) IN (0, 6)), 0) AS weekend_hours
      FROM lines WHERE work_date IS NOT NULL AND is_wrk AND hours IS NOT NULL GROUP BY 1)
SELECT cost_center, total_hours, weekend_hours,
  CASE WHEN total_hours <> 0 THEN weekend_hours / total_hours END AS weekend_share FROM c"""

MISSING_BREAK_DAYS_SQL = f"""WITH {LINES_CTE},
d AS (SELECT employee_id, work_date, sum(CASE WHEN is_wrk THEN hours END) AS worked_hours, bool_or(is_break) AS b
      FROM lines WHERE work_date IS NOT NULL GROUP BY 1, 2)
SELECT employee_id, work_date, worked_hours FROM d WHERE worked_hours > 6 AND NOT b"""

TOP_ON_CALL_EMPLOYEES_SQL = f"""WITH {LINES_CTE},
e AS (SELECT CAST(date_trunc('month', work_date) AS DATE) AS month, employee_id, sum(hours) AS on_call_hours
      FROM lines WHERE work_date IS NOT NULL AND is_on_call AND hours IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY on_call_hours DESC, employee_id) AS INTEGER) AS rank
      FROM e)
SELECT month, rank, employee_id, on_call_hours FROM r WHERE rank <= 10"""

TOP_WORKED_HOURS_EMPLOYEES_SQL = f"""WITH {LINES_CTE},
e AS (SELECT employee_id, sum(hours) AS worked_hours, count(DISTINCT punch_apply_date) AS worked_days
      FROM lines WHERE is_wrk GROUP BY 1 HAVING sum(hours) IS NOT NULL),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY worked_hours DESC, employee_id) AS INTEGER) AS rank FROM e)
SELECT rank, employee_id, worked_hours, worked_days FROM r WHERE rank <= 20"""

DAILY_STAFFING_BY_COST_CENTER_SQL = f"""WITH {LINES_CTE}
SELECT cost_center, work_date, count(DISTINCT CASE WHEN is_wrk THEN employee_id END) AS workers,
  count(DISTINCT CASE WHEN is_absent THEN employee_id END) AS absentees,
  coalesce(sum(CASE WHEN is_wrk THEN hours END), 0) AS worked_hours, count(*) AS lines
FROM lines WHERE work_date IS NOT NULL GROUP BY 1, 2"""

PAYCODE_SUMMARY_BY_MONTH_SQL = f"""WITH {LINES_CTE}
SELECT CAST(date_trunc('month', work_date) AS DATE) AS month, paycode, count(*) AS lines, sum(hours) AS hours,
  count(DISTINCT employee_id) AS employees
FROM lines WHERE work_date IS NOT NULL GROUP BY 1, 2"""

ABSENCE_BY_WEEKDAY_SQL = f"""WITH {LINES_CTE}, {_DAYS.format(keys="")},
k AS (SELECT CAST(isodow(work_date) AS INTEGER) AS weekday, count(*) AS scheduled_days,
        count(*) FILTER (WHERE a) AS absent_days FROM d WHERE w OR a GROUP BY 1)
SELECT weekday, scheduled_days, absent_days, absent_days / scheduled_days AS absence_rate FROM k"""

MANAGER_TEAM_ABSENCE_SQL = f"""WITH {LINES_CTE}, {ROSTER_CTE}, {_DAYS.format(keys="")},
m AS (SELECT employee_id, manager_employee_id AS manager_id FROM roster
      WHERE manager_employee_id IS NOT NULL AND manager_employee_id NOT IN ('', '-')
        AND manager_employee_id <> employee_id),
k AS (SELECT manager_id, CAST(date_trunc('month', work_date) AS DATE) AS month,
        count(DISTINCT employee_id) AS team_size, count(*) AS scheduled_days, count(*) FILTER (WHERE a) AS absent_days
      FROM d JOIN m USING (employee_id) WHERE w OR a GROUP BY 1, 2)
SELECT manager_id, month, team_size, scheduled_days, absent_days, absent_days / scheduled_days AS absence_rate FROM k"""

CHARGE_COVERAGE_GAPS_SQL = f"""WITH {LINES_CTE}
SELECT cost_center, work_date, count(DISTINCT CASE WHEN is_wrk THEN employee_id END) AS workers
FROM lines WHERE work_date IS NOT NULL AND cost_center IS NOT NULL
GROUP BY 1, 2 HAVING bool_or(is_wrk) AND NOT bool_or(is_charge)"""

LATE_ARRIVING_LINES_SQL = f"""WITH {LINES_CTE}
SELECT work_date, count(*) AS line_count,
  count(*) FILTER (WHERE CAST(received_at AS DATE) - work_date > 1) AS late_count,
  CAST(max(CAST(received_at AS DATE) - work_date) AS INTEGER) AS max_lag_days
FROM lines WHERE work_date IS NOT NULL GROUP BY 1"""

LOAD_CONTROL_TOTALS_SQL = f"""SELECT filename, paycode, count(*) AS line_count, sum({dec('hours_worked')}) AS hours_total,
  count(*) FILTER (WHERE hours_worked IS NOT NULL AND {dec('hours_worked')} IS NULL) AS bad_hours,
  min(received_at) AS first_received, max(received_at) AS last_received
FROM timesheet_extract GROUP BY 1, 2"""

ORPHAN_TIMESHEET_LINES_SQL = f"""WITH {LINES_CTE}
SELECT employee_id, count(*) AS line_count, sum(hours) AS hours_total, min(work_date) AS first_date,
  max(work_date) AS last_date
FROM lines WHERE employee_id NOT IN (SELECT employee_id FROM employee_extract WHERE employee_id IS NOT NULL)
GROUP BY 1"""

EMPLOYEES_WITHOUT_TIMESHEETS_SQL = f"""WITH {ROSTER_CTE}
SELECT employee_id, department_id, department_name, hire_date FROM roster
WHERE terminated_date = '01-01-1700'
  AND employee_id NOT IN (SELECT employee_id FROM timesheet_extract WHERE employee_id IS NOT NULL)"""

LINES_OUTSIDE_EMPLOYMENT_SQL = f"""WITH {LINES_CTE}, {ROSTER_CTE},
s AS (SELECT employee_id, {iso_date('hire_date')} AS hire,
        CASE WHEN terminated_date <> '01-01-1700' THEN {us_date('terminated_date')} END AS term FROM roster),
x AS (SELECT l.employee_id, l.work_date, l.paycode, l.filename,
        CASE WHEN l.work_date < s.hire THEN 'before_hire' WHEN l.work_date > s.term THEN 'after_termination' END
        AS problem
      FROM lines l JOIN s USING (employee_id) WHERE l.work_date IS NOT NULL AND s.hire IS NOT NULL)
SELECT * FROM x WHERE problem IS NOT NULL"""

LEAVE_DAYS_BY_CODE_MONTH_SQL = f"""WITH {LINES_CTE},
d AS (SELECT DISTINCT cost_center, paycode, CAST(date_trunc('month', work_date) AS DATE) AS month, employee_id, work_date
      FROM lines WHERE work_date IS NOT NULL AND paycode IS NOT NULL
        AND upper(trim(paycode)) NOT IN ('WRK', 'BREAK', 'ABSENT', 'CHARGE', 'ON_CALL'))
SELECT cost_center, paycode, month, count(*) AS leave_days, count(DISTINCT employee_id) AS employees FROM d GROUP BY 1, 2, 3"""

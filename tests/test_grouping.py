"""Reports over all lines group them where they are brought together, not before."""

from __future__ import annotations

from wardline.operators.roster import current_roster
from wardline.plans.payroll import build_payroll_adjustments_after_close
from wardline.plans.quality import build_deduplicated_timesheet_lines, build_duplicate_timesheet_lines
from wardline.plans.timesheet_reports import build_orphan_timesheet_lines
from wardline.schemas import EMPLOYEE_COLUMNS

LINES = """employee_id string, cost_center string, punch_in_time string, punch_out_time string, punch_apply_date string,
hours_worked string, paycode string, filename string, received_at timestamp_ntz"""


def timesheets(spark):
    """Made-up lines: one sent three times in two files, one sent twice in a file, one sent once."""
    again = ("e1", None, None, None, "2024-01-02", "8", "WRK")
    twice, once = ("e2", "7", None, None, "2024-01-03", "4", "WRK"), ("e3", "7", None, None, "2024-01-03", "4", "WRK")
    rows = [(*again, "b", "2024-02-07"), (*again, "a", "2024-02-06"), (*again, "b", "2024-02-08"),
            (*twice, "b", "2024-02-01"), (*twice, "b", "2024-02-01"), (*once, "a", "2024-02-09")]
    return spark.createDataFrame(rows, LINES.replace("timestamp_ntz", "string")).selectExpr(
        "* except (received_at)", "cast(received_at as timestamp_ntz) as received_at")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lines_with_copies_are_shuffled_once(spark):
    found = build_duplicate_timesheet_lines(timesheets(spark))
    rows = {(r.employee_id, r.copies, r.files, str(r.first_received)[:10]) for r in found.collect()}
    assert rows == {("e1", 3, 2, "2024-02-06"), ("e2", 2, 1, "2024-02-01")}
    assert plan(build_duplicate_timesheet_lines(timesheets(spark))).count("Exchange") == 1


def test_lines_are_not_grouped_before_copies_meet(spark):
    found = build_deduplicated_timesheet_lines(timesheets(spark))
    rows = {(r.employee_id, r.copies, r.filename, str(r.received_at)[:10]) for r in found.collect()}
    assert rows == {("e1", 3, "a", "2024-02-06"), ("e2", 2, "b", "2024-02-01"), ("e3", 1, "a", "2024-02-09")}
    below = plan(build_deduplicated_timesheet_lines(timesheets(spark))).rpartition("Exchange")[2]
    assert "Aggregate" not in below


def test_late_hours_are_not_grouped_before_copies_meet(spark):
    late = build_payroll_adjustments_after_close(timesheets(spark))
    assert {(r.employee_id, r.late_hours, r.late_lines) for r in late.collect()} == {("e1", 8.0, 1), ("e3", 4.0, 1)}
    below = plan(build_payroll_adjustments_after_close(timesheets(spark))).rpartition("Exchange")[2]
    assert "Aggregate" not in below


def test_lines_are_dealt_out_by_employee_before_orphans_are_counted(spark):
    known = spark.createDataFrame([("e1",), ("e3",)], "employee_id string")
    orphans = build_orphan_timesheet_lines(timesheets(spark), known)
    assert [(r.employee_id, r.line_count, r.hours_total) for r in orphans.collect()] == [("e2", 2, 8.0)]
    assert "REBALANCE_PARTITIONS_BY_COL" in plan(build_orphan_timesheet_lines(timesheets(spark), known))


def test_snapshot_rows_are_not_grouped_before_they_meet(spark):
    others = [f"'x' as {name}" for name in EMPLOYEE_COLUMNS if name not in ("employee_id", "salary")]
    rows = spark.createDataFrame([("e1", "10", "a", "2024-01-01"), ("e1", "20", "b", "2024-02-01"), ("e2", "5", "a", "2024-01-01")],
                                 "employee_id string, salary string, filename string, at string")
    snapshots = rows.selectExpr("*", *others, "cast(at as timestamp_ntz) as received_at")
    assert {(r.employee_id, r.salary) for r in current_roster(snapshots).collect()} == {("e1", "20"), ("e2", "5")}
    assert "Aggregate" not in plan(current_roster(snapshots)).rpartition("Exchange")[2]

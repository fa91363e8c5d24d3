"""Payroll reports on made-up lines, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from wardline.operators.as_of import in_force
from wardline.plans import payroll
from wardline.schemas import EMPLOYEE_COLUMNS, EMPLOYEE_EXTRACT, TIMESHEET_EXTRACT


def _records(spark, rows):
    """(employee, arrival, department, salary, fte) as roster rows."""
    def row(employee, at, department, salary, fte="1"):
        values = dict.fromkeys(EMPLOYEE_COLUMNS, "") | {
            "employee_id": employee, "department_id": department, "salary": salary, "fte": fte, "employee_role": "Clerk"}
        return (*values.values(), f"e{at}.csv", dt.datetime.fromisoformat(at))
    return spark.createDataFrame([row(*own) for own in rows], EMPLOYEE_EXTRACT)


def _lines(spark, rows):
    """(employee, cost centre, date, hours, pay code, arrival) as timesheet rows."""
    return spark.createDataFrame([(employee, centre, "", "", day, hours, code, "t.csv", dt.datetime.fromisoformat(at))
                                  for employee, centre, day, hours, code, at in rows], TIMESHEET_EXTRACT)


ROSTER = [("1", "2024-01-10 08:00", "010", "3000"), ("1", "2024-02-05 00:00", "20", " 4000 "), ("1", "2024-02-05 00:00", "20", ""),
          ("1", "2024-02-05 23:59", "30", "N/A"), ("2", "2024-02-01 00:00", "40", "1000", "0.5")]


def test_lines_get_the_record_of_their_day(spark):
    days = {"2024-01-01": "10", "2024-01-10": "10", "2024-02-04": "10", "02-05-2024": "30", "2024-03-01": "30"}
    lines = [("1", "c", day, "8", "WRK", "2024-04-01") for day in days] + [("1", "c", "soon", "8", "WRK", "2024-04-01")]
    lines += [("9", "c", "2024-03-01", "8", "WRK", "2024-04-01"), ("2", "c", "2024-01-31", "8", None, "2024-04-01")] + lines[:1]
    rows = payroll.build_timesheet_with_roster_as_of(_lines(spark, lines), _records(spark, ROSTER)).collect()
    found = sorted((r.employee_id, str(r.work_date), r.home_department, r.salary, str(r.roster_received_at)) for r in rows)
    first, last = "2024-01-10 08:00:00", "2024-02-05 23:59:00"
    assert found == sorted([
        ("1", "2024-01-01", "10", 3000.0, first), ("1", "2024-01-01", "10", 3000.0, first), ("1", "2024-01-10", "10", 3000.0, first),
        ("1", "2024-02-04", "10", 3000.0, first), ("1", "2024-02-05", "30", None, last), ("1", "2024-03-01", "30", None, last),
        ("1", "None", None, None, "None"), ("9", "2024-03-01", None, None, "None"), ("2", "2024-01-31", "40", 1000.0, "2024-02-01 00:00:00")])


def test_records_in_force_match_brute_force(spark):
    draw = random.Random(4)
    start = dt.datetime(2024, 1, 1)
    rows = [(str(draw.randrange(6)), str(start + dt.timedelta(hours=12 * draw.randrange(80)))[:16], str(draw.randrange(9)), "1")
            for _ in range(60)]
    asked = sorted({(str(draw.randrange(8)), start.date() + dt.timedelta(days=draw.randrange(-5, 50))) for _ in range(200)})
    expected = {}
    for employee, day in asked:
        own = [(at, department) for who, at, department, _ in rows if who == employee]
        early = [(at, department) for at, department in own if at[:10] <= str(day)]
        if own:
            expected[employee, day] = max(early)[1] if early else max(record for record in own if record[0] == min(own)[0])[1]
    found = in_force(spark.createDataFrame(asked, "employee_id string, on_date date"), _records(spark, rows), ["department_id"]).collect()
    assert {(r.employee_id, r.on_date): r.department_id for r in found} == expected and len(found) == len(expected)


def test_salaries_are_spread_by_hours(spark):
    lines = [("1", "a", "2024-01-03", "6", "WRK", "2024-04-01"), ("1", "a", "2024-01-30", "12", "WRK", "2024-04-01"),
             ("1", "b", "2024-01-04", "6", "WRK", "2024-04-01"), ("1", "b", "2024-02-04", "5", "WRK", "2024-04-01"),
             ("2", None, "2024-01-04", "0", "WRK", "2024-04-01"), ("2", "a", "2024-01-04", "x", "WRK", "2024-04-01"),
             ("2", "a", "2024-01-04", "7", "wrk", "2024-04-01"), ("9", "a", "2024-01-04", "7", "WRK", "2024-04-01")]
    rows = payroll.build_labor_cost_by_cost_center_month(_lines(spark, lines), _records(spark, ROSTER)).collect()
    assert {(r.cost_center, r.month.month): tuple(r)[2:] for r in rows} == {
        ("a", 1): (25.0, 2250.0, 7.0), ("b", 1): (6.0, 750.0, 0.0), ("b", 2): (5.0, 0.0, 5.0), (None, 1): (0.0, 0.0, 0.0)}


def test_weekly_excess_is_spread_by_hours(spark):
    """Employee 2 has 20 hours a week, works 25 and was at centre a for a fifth of them."""
    lines = [("2", "a", "2024-01-01", "5", "WRK", "2024-04-01"), ("2", "b", "2024-01-07", "20", "WRK", "2024-04-01"),
             ("2", "b", "2024-01-08", "20", "WRK", "2024-04-01"), ("1", "a", "2024-01-02", "40", "WRK", "2024-04-01"),
             ("2", "c", "2024-01-02", "0", "WRK", "2024-04-01"), ("9", "a", "2024-01-02", "99", "WRK", "2024-04-01")]
    rows = payroll.build_overtime_by_cost_center_week(_lines(spark, lines), _records(spark, ROSTER)).collect()
    assert {r.cost_center: (str(r.week_start), r.overtime_hours, r.worked_hours, r.employees) for r in rows} == {
        "a": ("2024-01-01", 1.0, 144.0, 1), "b": ("2024-01-01", 4.0, 20.0, 1)}


@pytest.mark.parametrize("close_day,late", [(5, 2), (6, 1)])
def test_lines_after_the_close(spark, close_day, late):
    lines = [("1", "a", "2024-01-31", "8", "WRK", "2024-02-04 23:59"), ("1", "a", "2024-01-31", "8", "WRK", "2024-03-01"),
             ("1", "a", "2024-01-30", "7", "WRK", "2024-02-05 00:00"), ("1", "a", "2024-01-29", "x", "WRK", "2024-02-06 00:00"),
             ("1", "a", "2024-02-01", "8", "WRK", "2024-02-06 00:00")]
    rows = payroll.build_payroll_adjustments_after_close(_lines(spark, lines), close_day).collect()
    closed, added = (8.0, 7.0) if close_day == 5 else (15.0, 0.0)
    assert [tuple(r)[2:] for r in rows] == [("WRK", closed, added, late)]

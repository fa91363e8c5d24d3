"""A five-employee, eleven-line fixture with hand-worked dimensions and facts."""

from __future__ import annotations

import datetime as dt

import pytest
from wardline.plans.facts import build_star, build_team_line_count, build_timesheet_daily
from wardline.schemas import EMPLOYEE_EXTRACT, TIMESHEET_EXTRACT

AT = dt.datetime(2021, 6, 7, 6, 0)

EMPLOYEES = [
    ("101", "Ana", "Reed", "010", "Ward A", "-", "Ward Mgr II", "9000", "2015-03-02", "01-01-1700", "", "1980-01-15", "1", "North"),
    ("102", "Bo", "Lind", "10", "Ward A", "101", "Nurse", "6000", "2018-07-09", "01-01-1700", "", "1990-05-20", "0.9", "North"),
    ("103", "Cy", "Moss", "10", "Ward A", "101", "Nurse", "5500", "2018-07-09", "01-01-1700", "", "1992-11-02", "0.6", "South"),
    ("104", "Di", "Park", "20", "Stores & Supply", "101", "Stores Supv", "7000", "2012-01-16", "06-07-2021", "Resigned", "1975-09-30", "1", "South"),
    ("105", "Ed", "Vale", "20", "Stores & Supply", "-", "mgr trainee", "3000", "2020-10-05", "01-01-1700", "", "2000-02-29", "0.5", "South"),
]

LINES = [
    ("101", "10", "2021-06-04 05:00:00", "2021-06-04 09:00:00", "2021-06-04", "4", "WRK"),
    ("101", "10", "2021-06-04 09:00:00", "2021-06-04 09:30:00", "2021-06-04", "0.5", "BREAK"),
    ("101", "10", "2021-06-04 09:30:00", "2021-06-04 13:30:00", "2021-06-04", "4", "WRK"),
    ("101", "10", "2021-06-04 09:30:00", "2021-06-04 11:30:00", "2021-06-04", "2", "CHARGE"),
    ("102", "10", "2021.06.04 12:00:00", "2021.06.04 20:00:00", "2021-06-04", "8", "WRK"),
    ("103", "10", "", "", "2021-06-04", "0", "ABSENT"),
    ("101", "10", "2021-06-05 17:00:00", "2021-06-05 21:00:00", "2021-06-05", "4", "WRK"),
    ("101", "10", "2021-06-05 22:00:00", "2021-06-06 02:00:00", "2021-06-05", "4", "WRK"),
    ("102", "10", "", "", "2021-06-05", "6", "ON_CALL"),
    ("104", "20", "2021-06-05 04:59:59", "2021-06-05 12:59:59", "2021-06-05", "8", "WRK"),
    ("999", "20", "2021-06-05 11:59:59", "2021-06-05 12:59:59", "2021-06-05", "1", "WRK"),
]

D4, D5 = dt.date(2021, 6, 4), dt.date(2021, 6, 5)


@pytest.fixture(scope="module")
def extracts(spark):
    emp = spark.createDataFrame([r + ("e.csv", AT) for r in EMPLOYEES], EMPLOYEE_EXTRACT)
    ts = spark.createDataFrame([r + ("t.csv", AT) for r in LINES], TIMESHEET_EXTRACT)
    return emp, ts


@pytest.fixture(scope="module")
def star(extracts):
    return build_star(*extracts)


def test_fact_employee(star):
    got = sorted(map(tuple, star["fact_employee"].collect()))
    assert got == [
        (1, "101", "10", None, 2, 9000.0, 1, 40.0),
        (2, "102", "10", "101", 1, 6000.0, 1, 36.0),
        (3, "103", "10", "101", 1, 5500.0, 1, 24.0),
        (4, "104", "20", "101", 2, 7000.0, 2, 40.0),
        (5, "105", "20", None, 1, 3000.0, 1, 20.0),
    ]


def test_timesheet_daily(extracts):
    rows = {(r.employee_id, r.work_date): r for r in build_timesheet_daily(extracts[1]).collect()}
    assert len(rows) == 7
    r = rows[("101", D4)]
    assert (r.hours_worked, r.punch_in_time, r.punch_out_time, r.shift_name, r.attendance) == (
        8.0, "05:00:00", "13:30:00", "Morning", True)
    assert (r.has_taken_break, r.break_hour, r.was_charge, r.charge_hour, r.on_call_hour) == (True, 0.5, True, 2.0, 0.0)
    assert rows[("102", D4)].shift_name == "Afternoon"
    r = rows[("103", D4)]
    assert (r.hours_worked, r.punch_in_time, r.shift_name, r.attendance) == (None, None, None, False)
    r = rows[("101", D5)]
    # Clock times compare as text, so 21:00 beats the 02:00 night punch-out.
    assert (r.hours_worked, r.punch_in_time, r.punch_out_time, r.shift_name) == (8.0, "17:00:00", "21:00:00", None)
    r = rows[("102", D5)]
    assert (r.hours_worked, r.was_on_call, r.on_call_hour, r.attendance) == (None, True, 6.0, True)
    assert rows[("104", D5)].shift_name is None
    assert rows[("999", D5)].shift_name == "Morning"


def test_fact_timesheet(star):
    rows = star["fact_timesheet"].collect()
    assert len(rows) == 10
    absent_by_line = {(r.employee_id, r.work_date, r.work_code): r.num_teammates_absent for r in rows}
    assert absent_by_line[(1, D4, "WRK")] == 1
    assert absent_by_line[(3, D4, "ABSENT")] == 0
    assert all(r.num_teammates_absent == 0 for r in rows if r.work_date == D5)
    assert all(r.is_weekend == (r.work_date == D5) for r in rows)
    assert all(r.time_period_id == r.employee_id for r in rows)
    shift_ids = {(r.employee_id, r.work_date): r.shift_type_id for r in rows}
    assert shift_ids[(1, D4)] == 2 and shift_ids[(2, D4)] == 1 and shift_ids[(1, D5)] is None


def test_team_line_count(extracts):
    got = {(r.cost_center, r.punch_apply_date): r.line_count for r in build_team_line_count(extracts[1]).collect()}
    assert got == {("10", "2021-06-04"): 6, ("10", "2021-06-05"): 3, ("20", "2021-06-05"): 2}


def test_null_keys_survive(spark):
    lines = [("1", None, "", "", "2021-06-04", "0", "ABSENT"), ("2", "10", "", "", None, "0", "ABSENT"),
             ("3", "10", None, None, "2021-06-04", None, None)]
    ts = spark.createDataFrame([r + ("t.csv", AT) for r in lines], TIMESHEET_EXTRACT)
    emp = spark.createDataFrame(
        [(e, "a", "b", "10", "W", "-", None, "1", "2020-01-01", None, "", "", "1", "x", "e.csv", AT) for e in "123"],
        EMPLOYEE_EXTRACT,
    )
    fact = build_star(emp, ts)["fact_timesheet"].collect()
    assert len(fact) == 3
    assert all(r.num_teammates_absent == 0 for r in fact)
    null_code = [r for r in fact if r.work_code is None][0]
    assert null_code.attendance is True and null_code.has_taken_break is False and null_code.was_charge is False


def test_teammate_absent_twice_counts_once(spark):
    lines = [("1", "10", "", "", "2021-06-04", "0", "ABSENT"), ("1", "10", "", "", "2021-06-04", "0", "ABSENT"),
             ("2", "10", "2021-06-04 08:00:00", "2021-06-04 16:00:00", "2021-06-04", "8", "WRK")]
    ts = spark.createDataFrame([r + ("t.csv", AT) for r in lines], TIMESHEET_EXTRACT)
    emp = spark.createDataFrame(
        [(e, "a", "b", "10", "W", "-", "Nurse", "1", "2020-01-01", "01-01-1700", "", "", "1", "x", "e.csv", AT)
         for e in "12"],
        EMPLOYEE_EXTRACT,
    )
    fact = build_star(emp, ts)["fact_timesheet"].collect()
    assert sorted(r.num_teammates_absent for r in fact) == [0, 0, 1]

"""Workforce reports, the history of days and the erasure on made-up rows, with results worked out by hand."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

from tests.compare import normalise, spark_rows
from wardline.plans import day_history, erasure, facts
from wardline.schemas import  EMPLOYEE_COLUMNS, EMPLOYEE_EXTRACT, TIMESHEET_EXTRACT

ACTIVE = "01-01-1700"


def _staff(spark, *people):
    """Roster rows from their named columns; the rest is empty."""
    rows = [(*(dict.fromkeys(EMPLOYEE_COLUMNS, "") | {"terminated_date": ACTIVE} | own).values(), "e.csv", dt.datetime(2024, 2, 1)) for own in people]
    return spark.createDataFrame(rows, EMPLOYEE_EXTRACT)


def _lines(spark, *lines):
    """(employee, cost centre, in, out, date, hours, pay code, file, arrival) as timesheet rows."""
    return spark.createDataFrame([(*line[:-1], dt.datetime.fromisoformat(line[-1])) for line in lines], TIMESHEET_EXTRACT)


def _work(employee, centre, start, end, day="2024-01-09"):
    return employee, centre, start, end, day, "1", "WRK", "t.csv", "2024-02-01"


def _sick(employee, day):
    return employee, None, None, None, day, "8", "SICK_PAID", "t.csv", "2024-02-01"


def test_a_day_keeps_its_states(spark):
    """The second file repeats a break of no hours, the third brings late work, the fourth takes nothing away."""
    def line(hours, code, file, at, start=""):
        return "1", "c", start, "", "2024-01-09", hours, code, file, at
    lines = _lines(
        spark, line("0.1", "WRK", "a", "2024-01-10 06:00"), line("0.2", "WRK", "a", "2024-01-10 07:00", "2024-01-09 08:00:00"),
        line("0", "WRK", "b", "2024-01-11"), line("3", "WRK", "c", "2024-01-12", "2024-01-09 06:00:00"), line("1", "BREAK", "d", "2024-01-12"),
        line("x", "PTO", "e", "2024-01-13"))
    history = day_history.build_timesheet_daily_history(lines).cache()
    found = [(str(r.known_from), str(r.known_to), round(r.hours_worked, 6), r.punch_in_time, r.break_hour) for r in history.sort("known_from").collect()]
    assert found == [("2024-01-10 07:00:00", "2024-01-12 00:00:00", 0.3, "08:00:00", 0.0), ("2024-01-12 00:00:00", "None", 3.3, "06:00:00", 1.0)]
    early = day_history.days_as_known(history, "2024-01-11 12:00:00")
    assert normalise(spark_rows(early)) == normalise(spark_rows(facts.build_timesheet_daily(lines.where("filename in ('a', 'b')"))))
    assert day_history.days_as_known(history, "2024-01-10 06:30:00").count() == 0

"""The refresh publishes only when every check passes, and a rerun changes nothing."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from wardline.plans.history import KeyViolation, build_employee_current_upsert
from wardline.plans.models import build_daily_hours_forecast
from wardline.schemas import EMPLOYEE_COLUMNS, EMPLOYEE_EXTRACT, TIMESHEET_EXTRACT

AT = dt.datetime(2024, 1, 2, 6, 0)


def _employees(spark, name_for_20="Stores"):
    rows = [
        ("101", "Ana", "Reed", "10", "Ward A", "-", "Ward Mgr", "9000", "2015-03-02", "01-01-1700", "", "1980-01-15", "1", "North"),
        ("102", "Bo", "Lind", "20", name_for_20, "101", "Clerk", "6000", "2018-07-09", "01-01-1700", "", "1990-05-20", "0.9", "North"),
        ("103", "Cy", "Moss", "20", "Stores", "101", "Clerk", "5500", "2018-07-09", "01-01-1700", "", "1992-11-02", "0.6", "South"),
    ]
    return spark.createDataFrame([r + ("e.csv", AT) for r in rows], EMPLOYEE_EXTRACT)


def _timesheets(spark):
    rows = [
        ("101", "10", "2024-01-01 07:00:00", "2024-01-01 15:00:00", "2024-01-01", "8", "WRK"),
        ("102", "20", "2024-01-01 07:00:00", "2024-01-01 15:00:00", "2024-01-01", "8", "WRK"),
        ("103", "20", "", "", "2024-01-01", "0", "ABSENT"),
    ]
    return spark.createDataFrame([r + ("t.csv", AT) for r in rows], TIMESHEET_EXTRACT)


def test_differing_rows_in_an_earlier_file_stop_the_current_table(spark):
    early = _employees(spark).where("employee_id = '101'")
    differing = early.withColumn("salary", F.lit("1"))
    later = early.withColumns({"filename": F.lit("f.csv"), "received_at": F.expr("received_at + interval 1 month")})
    with pytest.raises(KeyViolation):
        build_employee_current_upsert(early.union(differing).union(later))
    assert build_employee_current_upsert(early.union(early).union(later)).count() == 1


def test_forecast_ignores_a_mistyped_future_date_and_keeps_idle_centres(spark):
    lines = _timesheets(spark)
    idle = lines.where("employee_id = '101'").withColumns({"cost_center": F.lit("30"), "punch_apply_date": F.lit("2023-06-01")})
    mistyped = lines.where("employee_id = '101'").withColumn("punch_apply_date", F.lit("2042-01-01"))
    plain = build_daily_hours_forecast(lines.union(idle)).orderBy("cost_center", "forecast_date").collect()
    assert {r.cost_center for r in plain} == {"10", "20", "30"}
    assert min(r.forecast_date for r in plain) == dt.date(2024, 1, 2)
    assert build_daily_hours_forecast(lines.union(idle).union(mistyped)).orderBy("cost_center", "forecast_date").collect() == plain
    assert build_daily_hours_forecast(lines.limit(0)).count() == 0


def _documents(spark, timesheet_lines, salary="9000"):
    """Made-up deliveries: a roster in two pieces, and one timesheet file with a line cut short."""
    header = ",".join(EMPLOYEE_COLUMNS)
    pieces = [
        ("e.csv", "employees", "csv", f"{header}\n101,Ana,Reed,10,Ward A,-,Ward Mgr,{salary},2015-03-02,01-01-1700,,1980-01-15,1,North\n,No,Id,,,,,,,,,,,\n"),
        ("e.csv", "employees", "csv", f"{header}\n102,Bo,Lind,20,Stores,101,Clerk,6000,2018-07-09,01-01-1700,,1990-05-20,0.9,North\n102,Bo\n"),
        ("t.json", "timesheets", "json", "[" + ",".join(timesheet_lines) + "]"),
    ]
    return spark.createDataFrame([(name, feed, kind, AT, body) for name, feed, kind, body in pieces],
                                 "filename string, feed string, file_format string, received_at timestamp_ntz, body string")


def _line(employee, paycode="WRK"):
    return ('{"employee_id": "%s", "cost_center": "10", "punch_in_time": "2024-01-01 07:00:00", "punch_out_time": '
            '"2024-01-01 15:00:00", "punch_apply_date": "2024-01-01", "hours_worked": "8", "paycode": "%s"}' % (employee, paycode))

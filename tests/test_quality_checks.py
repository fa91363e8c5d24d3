"""Each planted fault is reported by its check; clean rows report nothing."""

from __future__ import annotations

import datetime as dt

from wardline.plans.facts import build_star
from wardline.plans.quality import (
    build_check_foreign_keys,
    build_check_primary_keys,
    build_check_values,
    build_quarantine_timesheet_lines,
)
from wardline.schemas import EMPLOYEE_EXTRACT, TIMESHEET_EXTRACT

AT = dt.datetime(2024, 1, 2, 6, 0)
CLEAN_EMP = ("101", "Ana", "Reed", "10", "Ward A", "-", "Ward Mgr", "9000", "2015-03-02", "01-01-1700", "",
             "1980-01-15", "1", "North")
CLEAN_LINE = ("101", "10", "2024-01-01 07:00:00", "2024.01.01 15:00:00", "2024-01-01", " 8", "WRK")


def _emp(spark, rows):
    return spark.createDataFrame([r + ("e.csv", AT) for r in rows], EMPLOYEE_EXTRACT)


def _ts(spark, rows):
    return spark.createDataFrame([r + ("t.csv", AT) for r in rows], TIMESHEET_EXTRACT)


def test_clean_rows_pass_every_check(spark):
    emp, ts = _emp(spark, [CLEAN_EMP]), _ts(spark, [CLEAN_LINE])
    star = build_star(emp, ts)
    assert build_check_values(emp, ts).count() == 0
    assert build_check_primary_keys(star).count() == 0
    assert build_check_foreign_keys(star).count() == 0


def test_value_faults(spark):
    bad_emp = list(CLEAN_EMP)
    bad_emp[4] = "W" * 256
    bad_emp[7] = "12,500"
    bad_emp[8] = "2015/03/02"
    bad_emp[9] = "2021-06-07"
    bad_line = ("101", "10", "2024-01-01T07:00", "", "02-30-2024", "8,5", "WRK")
    got = {(r.column_name, r.problem, r.value)
           for r in build_check_values(_emp(spark, [tuple(bad_emp)]), _ts(spark, [bad_line, CLEAN_LINE])).collect()}
    assert got == {
        ("department_name", "too_long", "W" * 256), ("salary", "bad_number", "12,500"),
        ("hire_date", "bad_date", "2015/03/02"), ("terminated_date", "bad_date", "2021-06-07"),
        ("punch_in_time", "bad_timestamp", "2024-01-01T07:00"), ("punch_apply_date", "bad_date", "02-30-2024"),
        ("hours_worked", "bad_number", "8,5"),
    }


def test_quarantine_takes_the_first_failing_rule(spark):
    lines = [("", "10", "x", "", "bad", "x", "WRK"), ("1", "10", "x", "", "bad", "x", "WRK"),
             ("1", "10", "x", "", "2024-01-01", "x", "WRK"), ("1", "10", "x", "", "2024-01-01", "8", "WRK"),
             ("1", "10", "", None, "01-01-2024", "", "odd code")]
    got = [r.reason for r in build_quarantine_timesheet_lines(_ts(spark, lines)).collect()]
    assert sorted(got, key=str) == sorted(["no_employee", "no_date", "bad_hours", "bad_punch", None], key=str)


def test_quarantine_split_tables_hold_the_input(spark, small_folder, scratch):
    import os

    from wardline.plans.quality import quarantine_timesheet_lines, write_quarantine_split

    classified = quarantine_timesheet_lines(spark, small_folder)
    loadable, held = os.path.join(scratch, "loadable"), os.path.join(scratch, "quarantined")
    write_quarantine_split(classified, loadable, held)
    good, bad = spark.read.parquet(loadable), spark.read.parquet(held)
    assert "reason" not in good.columns and bad.where("reason IS NULL").count() == 0
    assert good.count() + bad.count() == classified.count()
    assert bad.count() > 0

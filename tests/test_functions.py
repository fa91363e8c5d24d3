"""Parsing and labelling of single values, including malformed ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from wardline.functions import (
    canonical_department_id,
    is_weekend,
    manager_reference,
    parse_business_date,
    parse_decimal,
    parse_punch,
    punch_time_of_day,
    role_class,
    shift_label,
    status_label,
    week_start,
)


def _one(spark, value, expr, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first().r


def test_parse_decimal(spark):
    cases = {" 8": 8.0, "8.00": 8.0, "5200.00": 5200.0, "7.5": 7.5, "8,5": None, "12,500": None,
             "N/A": None, "": None, None: None, "1e5": None, "NaN": None, "-3": -3.0, ".5": 0.5}
    for text, want in cases.items():
        assert _one(spark, text, parse_decimal) == want, text


def test_parse_business_date(spark):
    cases = {"2024-01-05": dt.date(2024, 1, 5), "01-05-2024": dt.date(2024, 1, 5), "2024/01/05": None,
             "2024-02-30": None, "2024-1-5": None, "": None, None: None, "02-29-2024": dt.date(2024, 2, 29)}
    for text, want in cases.items():
        assert _one(spark, text, parse_business_date) == want, text


def test_parse_punch_and_time_of_day(spark):
    assert _one(spark, "2024.01.05 06:30:00", parse_punch) == dt.datetime(2024, 1, 5, 6, 30)
    assert _one(spark, "2024/01/05 23:59:59", punch_time_of_day) == "23:59:59"
    assert _one(spark, "2024-01-05 24:00:00", parse_punch) is None
    assert _one(spark, "2024-01-05", parse_punch) is None
    assert _one(spark, "2022", parse_punch) is None
    assert _one(spark, "", punch_time_of_day) is None


def test_punch_ignores_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert _one(spark, "2024-03-10 02:30:00", punch_time_of_day) == "02:30:00"
        assert _one(spark, "2024-03-10 02:30:00", parse_punch) == dt.datetime(2024, 3, 10, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_labels(spark):
    assert _one(spark, "Ward Mgr II", role_class) == "Manager"
    assert _one(spark, "Stores Supv", role_class) == "Manager"
    assert _one(spark, "mgr trainee", role_class) == "Employee"
    assert _one(spark, "Manager", role_class) == "Employee"
    assert _one(spark, None, role_class) == "Employee"
    assert _one(spark, "01-01-1700", status_label) == "Active"
    assert _one(spark, None, status_label) == "Terminated"
    assert _one(spark, "12-31-2099", status_label) == "Terminated"
    assert _one(spark, "04:59:59", shift_label) is None
    assert _one(spark, "05:00:00", shift_label) == "Morning"
    assert _one(spark, "11:59:59", shift_label) == "Morning"
    assert _one(spark, "12:00:00", shift_label) == "Afternoon"
    assert _one(spark, "17:00:00", shift_label) is None
    assert _one(spark, "044421", canonical_department_id) == "44421"
    assert _one(spark, "ICU", canonical_department_id) is None


def test_calendar_helpers(spark):
    saturday = dt.date(2021, 6, 5)
    assert _one(spark, saturday, is_weekend, "v date") is True
    assert _one(spark, dt.date(2021, 6, 4), is_weekend, "v date") is False
    assert _one(spark, saturday, week_start, "v date") == dt.date(2021, 5, 31)


def test_manager_reference(spark):
    df = spark.createDataFrame(
        [("1", "-"), ("2", ""), ("3", None), ("4", "4"), ("5", "9")], "e string, m string"
    )
    got = dict(df.select("e", manager_reference("m", "e").alias("r")).collect())
    assert got == {"1": None, "2": None, "3": None, "4": None, "5": "9"}

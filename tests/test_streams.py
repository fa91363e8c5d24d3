"""Streams over made-up files: files out of order, repeated work, a new hire between runs and stops midway."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from wardline.plans.history import merge_current_employees, read_current_employees
from wardline.schemas import EMPLOYEE_COLUMNS, EMPLOYEE_EXTRACT, TIMESHEET_EXTRACT
from wardline.sources.keyed import merge_keyed, read_keyed

AT = dt.datetime(2024, 3, 1)


def _land(spark, landing, number, lines):
    """(employee, cost centre, date, pay code, punch-in) as one file that arrived on day ``number``."""
    rows = [(employee, centre, start and f"{day} {start}", "", day, "8", code, f"{number}.csv", AT + dt.timedelta(days=number))
            for employee, centre, day, code, start in lines]
    spark.createDataFrame(rows, TIMESHEET_EXTRACT).coalesce(1).write.mode("append").parquet(landing)
    return rows


def _roster(spark, ids, at=AT):
    rows = [(own, *["x"] * (len(EMPLOYEE_COLUMNS) - 1), "e.csv", at) for own in ids]
    return spark.createDataFrame(rows, EMPLOYEE_EXTRACT)


def _absent(*employees, centre="a", day="2024-02-01"):
    return [(own, centre, day, "ABSENT", "") for own in employees]


def test_current_employees_merge_in_any_order(spark, scratch):
    later = AT + dt.timedelta(days=1)
    for ids, at in (("12", later), ("123", AT), ("12", later)):
        merge_current_employees(_roster(spark, ids, at), scratch)
    found = read_current_employees(spark, scratch).collect()
    assert sorted((r.employee_id, r.received_at) for r in found) == [("1", later), ("2", later), ("3", AT)]


def test_a_merge_touches_only_its_buckets(spark, scratch):
    total = lambda rows: rows.groupBy("name").agg(F.max("number").alias("number"))
    rows = spark.createDataFrame([(f"n{at}", at) for at in range(100)], "name string, number int")
    assert read_keyed(spark, scratch, rows.schema).count() == 0
    merge_keyed(rows, scratch, ["name"], total, buckets=16)
    files = set(read_keyed(spark, scratch, rows.schema).inputFiles())
    merge_keyed(rows.where("number = 7").withColumn("number", F.lit(700)), scratch, ["name"], total)
    merge_keyed(rows.limit(0), scratch, ["name"], total)
    after = read_keyed(spark, scratch, rows.schema)
    assert len(files - set(after.inputFiles())) == 1
    assert after.agg(F.count("name"), F.sum("number")).first() == (100, 4950 - 7 + 700)

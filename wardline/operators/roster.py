"""Resolution of employee snapshot rows into per-file and current rosters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions import null_blanks
from wardline.schemas import EMPLOYEE_ATTRIBUTES, EMPLOYEE_COLUMNS


def clean_snapshot_rows(employees: DataFrame) -> DataFrame:
    """Employee rows with '' read as NULL and exact repeats within a file removed.

    Exact repeats are rows equal in every delivered column; the file they came
    from (filename, received_at) is part of the comparison.
    """
    cols = list(EMPLOYEE_COLUMNS) + ["filename", "received_at"]
    return null_blanks(employees.select(*cols), EMPLOYEE_COLUMNS).distinct()


def current_roster(employees: DataFrame) -> DataFrame:
    """One row per employee_id: its row in the latest-received file holding it.

    '' reads as NULL.  The latest file is the one with the largest
    received_at; of differing rows received together the largest counts,
    compared column by column, NULL lowest.  Rows are dealt out by employee_id
    before they are grouped: an employee has one row per snapshot file, so grouping
    each task's input first would save little and sort all of it in memory.
    """
    cols = list(EMPLOYEE_COLUMNS) + ["filename", "received_at"]
    rows = null_blanks(employees.select(*cols), EMPLOYEE_COLUMNS)
    ordered = ["received_at", *EMPLOYEE_ATTRIBUTES, "filename"]
    latest = rows.hint("rebalance", "employee_id").groupBy("employee_id").agg(F.max(F.struct(*ordered)).alias("r"))
    return latest.select("employee_id", *[F.col(f"r.{c}").alias(c) for c in EMPLOYEE_ATTRIBUTES],
                         F.col("r.filename").alias("filename"),
                         F.col("r.received_at").alias("received_at"))


def conflicting_current_rows(employees: DataFrame) -> DataFrame:
    """Employee ids for which one file holds two or more differing rows.

    Every file counts, not only the latest, since each was current once.
    Exact repeats count once.  Any row returned is a key violation of the
    current-employee table.
    """
    per_file = clean_snapshot_rows(employees).groupBy("employee_id", "filename", "received_at").agg(
        F.count(F.lit(1)).alias("versions")
    )
    return per_file.where("versions > 1").select("employee_id", "filename", "versions")


def file_rows(employees: DataFrame) -> DataFrame:
    """One row per employee per snapshot file, '' read as NULL.

    Exact repeats collapse.  Should a file hold differing rows for one
    employee, the largest row is taken (the same rule the current roster
    uses), so every file contributes one state per employee.
    """
    cols = list(EMPLOYEE_COLUMNS) + ["filename", "received_at"]
    rows = null_blanks(employees.select(*cols), EMPLOYEE_COLUMNS)
    picked = rows.groupBy("employee_id", "filename", "received_at").agg(
        F.max(F.struct(*EMPLOYEE_ATTRIBUTES)).alias("r")
    )
    return picked.select("employee_id", *[F.col(f"r.{c}").alias(c) for c in EMPLOYEE_ATTRIBUTES],
                         "filename", "received_at")


def file_versions(employees: DataFrame) -> DataFrame:
    """Each employee's row per snapshot file, with the previous file's values.

    Adds ``file_seq``, ``prev_received_at`` and ``prev_*`` for every tracked
    attribute by a window over one employee's files, a handful of rows.
    """
    from pyspark.sql import Window

    rows = file_rows(employees)
    w = Window.partitionBy("employee_id").orderBy("received_at", "filename")
    return rows.select(
        "*",
        F.row_number().over(w).alias("file_seq"),
        F.lag("received_at").over(w).alias("prev_received_at"),
        *[F.lag(c).over(w).alias(f"prev_{c}") for c in EMPLOYEE_ATTRIBUTES],
    )

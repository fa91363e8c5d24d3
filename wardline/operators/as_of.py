"""As-of lookup: the record of each employee in force on a given date.

The dates asked for are far fewer than the lines that carry them, so only each
employee's distinct dates meet their records in a window.  The lines then join
their date on equal keys, where adaptive execution can split a hot employee-day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions import null_blanks
from wardline.schemas import EMPLOYEE_ATTRIBUTES, EMPLOYEE_COLUMNS


def received_records(employees: DataFrame) -> DataFrame:
    """One record per employee and arrival time, '' read as NULL.

    Of differing rows that arrived together the largest counts, compared column
    by column in table order, NULL lowest.
    """
    rows = null_blanks(employees.select(*EMPLOYEE_COLUMNS, "received_at"), EMPLOYEE_COLUMNS)
    picked = rows.where(F.col("employee_id").isNotNull()).groupBy("employee_id", "received_at").agg(
        F.max(F.struct(*EMPLOYEE_ATTRIBUTES)).alias("record"))
    return picked.select("employee_id", "received_at", "record.*")


def in_force(asked: DataFrame, employees: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``columns`` and ``roster_received_at`` of the record in force to ``asked``.

    ``asked`` has unique rows of employee_id and ``on_date``.  In force is the
    last record that arrived on or before that date, or the first one if all
    arrived later.  Employees without a record and rows without a date are left out.
    """
    record = F.struct("received_at", *columns)
    records = received_records(employees).select(
        "employee_id", F.to_date("received_at").alias("on_date"), F.col("received_at").alias("arrived"), record.alias("record"))
    events = records.unionByName(asked.where(F.col("on_date").isNotNull()).select("employee_id", "on_date"), allowMissingColumns=True)
    # On equal dates the records come first, the latest of them last; the question has no arrival time.
    order = Window.partitionBy("employee_id").orderBy("on_date", F.col("arrived").asc_nulls_last())
    everything = Window.partitionBy("employee_id")
    found = events.select(
        "employee_id", "on_date", "arrived",
        F.coalesce(F.last("record", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)),
                   F.min_by("record", "arrived").over(everything)).alias("record"))
    return found.where(F.col("arrived").isNull() & F.col("record").isNotNull()).select(
        "employee_id", "on_date", *[F.col(f"record.{c}").alias(c) for c in columns],
        F.col("record.received_at").alias("roster_received_at"))

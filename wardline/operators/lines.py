"""Typed views of timesheet lines shared by the timesheet jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline import config
from wardline.functions import (
    clock_seconds,
    is_code,
    parse_business_date,
    parse_decimal,
    parse_punch,
    time_of_day,
)
from wardline.schemas import TIMESHEET_COLUMNS


def typed_lines(timesheets: DataFrame) -> DataFrame:
    """Timesheet lines with parsed columns added next to the delivered text.

    work_date: business date (yyyy-MM-dd or MM-dd-yyyy), else NULL.
    hours: stated hours as a double when they read as a plain decimal.
    in_ts/out_ts: punch timestamps; in_time/out_time: their HH:mm:ss;
    in_secs/out_secs: the same clock times as seconds since midnight.
    is_wrk, is_break, is_absent, is_charge, is_on_call: exact pay code tests.
    Unused columns are pruned by the optimizer, so adding them is free.
    """
    pc = F.col("paycode")
    parsed = timesheets.select(
        "*",
        parse_business_date("punch_apply_date").alias("work_date"),
        parse_decimal("hours_worked").alias("hours"),
        parse_punch("punch_in_time").alias("in_ts"),
        parse_punch("punch_out_time").alias("out_ts"),
    )
    # A second projection derives from the parsed punches, so each punch is
    # parsed once (the optimizer keeps costly expressions from being copied).
    return parsed.select(
        "*",
        time_of_day("in_ts").alias("in_time"),
        time_of_day("out_ts").alias("out_time"),
        clock_seconds("in_ts").alias("in_secs"),
        clock_seconds("out_ts").alias("out_secs"),
        is_code(pc, config.WORK).alias("is_wrk"),
        is_code(pc, config.BREAK).alias("is_break"),
        is_code(pc, config.ABSENT).alias("is_absent"),
        is_code(pc, config.CHARGE).alias("is_charge"),
        is_code(pc, config.ON_CALL).alias("is_on_call"),
    )


def dated_lines(timesheets: DataFrame) -> DataFrame:
    """Typed lines whose business date reads; the others are left out."""
    return typed_lines(timesheets).where(F.col("work_date").isNotNull())


def by_content(timesheets: DataFrame) -> DataFrame:
    """Lines with all copies of a line in one task, to be grouped there without another shuffle.

    Nearly every line differs from all others, so grouping them before the shuffle
    would save nothing and hold each task's whole input in memory.
    """
    return timesheets.repartition(*TIMESHEET_COLUMNS)


def sum_when(cond, value="hours"):
    """Sum of ``value`` over rows where ``cond`` holds; NULL when none read."""
    return F.sum(F.when(cond, F.col(value)))


def sum_when_or_zero(cond, value="hours"):
    """Sum of ``value`` over rows where ``cond`` holds; 0 when none read."""
    return F.coalesce(sum_when(cond, value), F.lit(0.0))


def count_distinct_when(cond, value="employee_id"):
    """Distinct non-NULL ``value`` among rows where ``cond`` holds."""
    return F.count_distinct(F.when(cond, F.col(value)))

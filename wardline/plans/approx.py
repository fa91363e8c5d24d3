"""Approximate aggregates with bounded memory per group.

HyperLogLog++ sketches and Greenwald-Khanna quantile summaries are merged
map-side, so a hot cost centre never needs its raw values in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions import month_start
from wardline.operators.lines import dated_lines, typed_lines
from wardline.session import reliable_checkpoint
from wardline.sources.extracts import timesheet_extract

# Relative standard deviation of the distinct-count sketch: 1% keeps every
# estimate well inside a 5% error.
DISTINCT_RSD = 0.01

# Quantile summary accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000

# Heavy-hitter threshold: share of all worked lines.
HEAVY_HITTER_SHARE = 0.01


def build_approx_distinct_staff_by_cost_center(timesheets: DataFrame) -> DataFrame:
    lines = dated_lines(timesheets)
    return lines.groupBy("cost_center", month_start("work_date").alias("month")).agg(
        F.approx_count_distinct("employee_id", DISTINCT_RSD).cast("double").alias("approx_employees")
    )


def build_approx_hours_quantiles_by_cost_center(timesheets: DataFrame) -> DataFrame:
    wrk = typed_lines(timesheets).where(F.col("is_wrk") & F.col("hours").isNotNull())
    per_cc = wrk.groupBy("cost_center").agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx("hours", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("q"),
    )
    return per_cc.select(
        "cost_center", "lines",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    )


def build_approx_top_cost_centers(timesheets: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Cost centres with at least ``share`` of all worked lines.

    Counts per cost centre are exact (one partial aggregate per task, then a
    small final one).  They are stored once, so the total is their sum and the
    lines are scanned once.
    """
    wrk = typed_lines(timesheets).where(F.col("is_wrk") & F.col("cost_center").isNotNull())
    per_cc = reliable_checkpoint(wrk.groupBy("cost_center").agg(F.count(F.lit(1)).cast("double").alias("approx_lines")))
    total = F.lit(per_cc.agg(F.sum("approx_lines")).first()[0]).cast("double")
    return per_cc.select("cost_center", "approx_lines", (F.col("approx_lines") / total).alias("approx_share")).where(
        F.col("approx_share") >= F.lit(share))


def approx_distinct_staff_by_cost_center(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct employees per cost centre and month."""
    return build_approx_distinct_staff_by_cost_center(timesheet_extract(spark, folder))


def approx_hours_quantiles_by_cost_center(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, p90 and p99 of worked hours per line, per cost centre."""
    return build_approx_hours_quantiles_by_cost_center(timesheet_extract(spark, folder))


def approx_top_cost_centers(spark: SparkSession, folder: str) -> DataFrame:
    """Cost centres carrying at least one percent of all worked lines."""
    return build_approx_top_cost_centers(timesheet_extract(spark, folder))

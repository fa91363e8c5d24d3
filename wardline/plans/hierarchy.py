"""Reports on the management tree of the current roster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions import is_active
from wardline.operators.hierarchy import chain_tops, manager_links, totals_below
from wardline.operators.roster import current_roster
from wardline.sources.extracts import employee_extract


def build_reporting_chain_depth(roster: DataFrame) -> DataFrame:
    """Levels above each employee and the top of their chain; cycles are flagged."""
    return chain_tops(manager_links(roster))


def build_org_headcount_rollup(roster: DataFrame) -> DataFrame:
    """Direct, total and active reports below every manager at any depth."""
    links = manager_links(roster)
    members = roster.select("employee_id", F.lit(1).cast("long").alias("reports"), is_active("terminated_date").cast("long").alias("active"))
    direct = links.where(F.col("manager_id").isNotNull()).groupBy("manager_id").agg(F.count(F.lit(1)).alias("direct_reports"))
    below = totals_below(links, members, ["reports", "active"]).withColumnRenamed("employee_id", "manager_id")
    return direct.join(below, "manager_id").select(
        "manager_id", "direct_reports", F.col("below_reports").alias("total_reports"), F.col("below_active").alias("active_reports"))


def reporting_chain_depth(spark: SparkSession, folder: str) -> DataFrame:
    """For every roster employee: depth below the top, the top, and cycle flag."""
    return build_reporting_chain_depth(current_roster(employee_extract(spark, folder)))


def org_headcount_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """For every manager: employees below them at any level."""
    return build_org_headcount_rollup(current_roster(employee_extract(spark, folder)))

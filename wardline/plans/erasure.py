"""Erasure of former employees from the file archives, with an account of every row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions import is_active, parse_us_date
from wardline.operators.roster import current_roster
from wardline.plans.loads import archive_employee_loads, archive_timesheet_loads
from wardline.plans.sql_fragments import ROSTER_CTE, us_date
from wardline.schemas import ARCHIVE_EMPLOYEES, ARCHIVE_TIMESHEETS
from wardline.session import reliable_checkpoint, scratch_path
from wardline.sources.extracts import employee_extract
from wardline.sources.sinks import archive_load, read_archive
from wardline.sources.versions import Version

#: Employees who left before this date are erased.
LEFT_BEFORE = "2024-03-01"
ARCHIVES = {"archive_employees": ARCHIVE_EMPLOYEES, "archive_timesheets": ARCHIVE_TIMESHEETS}
#: Parts in which the rows of one file are written, so that a large file is not one task's work.
PARTS_PER_FILE = 8


def former_employees(employees: DataFrame, left_before: str = LEFT_BEFORE) -> DataFrame:
    """Ids of employees whose current roster row has a readable leaving date before ``left_before``."""
    left = parse_us_date("terminated_date") < F.lit(left_before).cast("date")
    return current_roster(employees).where(~is_active("terminated_date") & left).select("employee_id")


def _marked(archive: DataFrame, former: DataFrame) -> DataFrame:
    """Archive rows with ``erased``, and ``cleared`` where a row that stays names an erased manager."""
    gone = former.select(F.col("employee_id").alias("gone_id"))
    marked = archive.join(gone, F.col("employee_id") == F.col("gone_id"), "left")
    marked = marked.withColumn("erased", F.col("gone_id").isNotNull()).drop("gone_id")
    if "manager_employee_id" not in archive.columns:
        return marked.withColumn("cleared", F.lit(False))
    marked = marked.join(gone, F.col("manager_employee_id") == F.col("gone_id"), "left")
    return marked.withColumn("cleared", ~F.col("erased") & F.col("gone_id").isNotNull()).drop("gone_id")


def erase(archives: dict[str, DataFrame], former: DataFrame, root: str) -> DataFrame:
    """Write the archives without the rows of ``former`` employees and return what became of each file's rows.

    Both archives appear under ``root`` as one new version, so no reader finds an
    employee gone from one and present in the other.  The archives that were read
    stay as they are: dropping them, which completes the erasure, is up to their owner.
    ``rows_kept`` counts the rows that were stored.
    """
    version = Version(former.sparkSession, root)
    former = reliable_checkpoint(former)
    accounts = None
    for name, archive in archives.items():
        marked = _marked(archive, former)
        kept = marked.where("not erased")
        if "manager_employee_id" in archive.columns:
            kept = kept.withColumn("manager_employee_id", F.when(~F.col("cleared"), F.col("manager_employee_id")))
        path = f"{version.folder}/{name}"
        part = F.pmod(F.xxhash64("employee_id"), F.lit(PARTS_PER_FILE))
        archive_load(kept.select(*archive.columns).repartition("filename", part), path)
        stored = read_archive(former.sparkSession, path, ARCHIVES[name]).groupBy("filename").agg(F.count(F.lit(1)).alias("rows_kept"))
        account = marked.groupBy("filename").agg(
            F.count(F.lit(1)).alias("rows_before"), F.count_if("erased").alias("rows_erased"),
            F.count_if("cleared").alias("managers_cleared"),
        ).join(stored, "filename", "left").select(
            F.lit(name).alias("table_name"), "filename", "rows_before", "rows_erased",
            F.coalesce("rows_kept", F.lit(0)).alias("rows_kept"), "managers_cleared")
        accounts = account if accounts is None else accounts.unionByName(account)
    version.publish()
    return accounts


def erase_former_staff(spark: SparkSession, folder: str, left_before: str = LEFT_BEFORE, root: str | None = None) -> DataFrame:
    """Erase employees who left before a date from both archives; returns rows before, erased and kept per file."""
    archives = {"archive_employees": archive_employee_loads(spark, folder), "archive_timesheets": archive_timesheet_loads(spark, folder)}
    return erase(archives, former_employees(employee_extract(spark, folder), left_before), root or scratch_path(spark, "erased-archives"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

ERASE_FORMER_STAFF_SQL = f"""WITH {ROSTER_CTE},
gone AS (SELECT employee_id FROM roster WHERE terminated_date <> '01-01-1700' AND {us_date('terminated_date')} < DATE '2024-03-01'),
marked AS (
  SELECT 'archive_employees' AS table_name, filename, employee_id IN (FROM gone) AS erased,
    coalesce(manager_employee_id IN (FROM gone), false) AS boss_gone FROM employee_extract
  UNION ALL SELECT 'archive_timesheets', filename, employee_id IN (FROM gone), false FROM timesheet_extract)
SELECT table_name, filename, count(*) AS rows_before, count(*) FILTER (erased) AS rows_erased,
  count(*) FILTER (NOT erased) AS rows_kept, count(*) FILTER (NOT erased AND boss_gone) AS managers_cleared
FROM marked GROUP BY ALL"""

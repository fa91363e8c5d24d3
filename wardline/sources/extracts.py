"""Readers of the three extract tables stored as Parquet in one folder.

Only the columns a job selects are read: Parquet scans prune columns and
receive pushed-down filters, so nothing here selects eagerly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

EMPLOYEE_EXTRACT = "employee_extract"
TIMESHEET_EXTRACT = "timesheet_extract"
EXTRACT_FILES = "extract_files"
SNAPSHOT_FILES = "snapshot_files"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def employee_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Employee roster snapshot rows, one per employee per snapshot file."""
    return read_table(spark, folder, EMPLOYEE_EXTRACT)


def timesheet_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Timesheet lines from the daily files, all values as delivered text."""
    return read_table(spark, folder, TIMESHEET_EXTRACT)


def extract_files(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered extract files, one row per whole file body."""
    return read_table(spark, folder, EXTRACT_FILES)


def snapshot_files(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered roster snapshots, one row per piece; the pieces of a file share its name."""
    return read_table(spark, folder, SNAPSHOT_FILES)

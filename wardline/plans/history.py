"""Employee history across snapshot files: current table, versions and changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.functions import canonical_department_id
from wardline.operators.roster import (
    conflicting_current_rows,
    current_roster,
    file_rows,
    file_versions,
)
from wardline.schemas import EMPLOYEE_ATTRIBUTES, EMPLOYEE_COLUMNS, EMPLOYEE_EXTRACT
from wardline.session import scratch_path
from wardline.sources.extracts import employee_extract
from wardline.sources.keyed import merge_keyed, read_keyed
from wardline.plans.sql_fragments import ROSTER_CTE, dept


class KeyViolation(ValueError):
    """Raised when a table key would be ambiguous."""


def build_employee_current_upsert(employees: DataFrame, check: bool = True) -> DataFrame:
    """The current-employee table: each id's row from its latest-received file.

    Equivalent to upserting the files one by one in arrival order, and
    idempotent: applying a file again changes nothing.  Differing rows for
    one id within any file make the key ambiguous and stop the job.
    """
    if check:
        bad = conflicting_current_rows(employees).limit(5).collect()
        if bad:
            raise KeyViolation(f"differing rows for one employee_id within one file: {bad}")
    return current_roster(employees).select(*EMPLOYEE_COLUMNS, "filename", "received_at")


def merge_current_employees(changes: DataFrame, root: str) -> None:
    """Upsert roster rows into the stored current-employee table by employee_id; the latest delivery wins."""
    merge_keyed(current_roster(changes).select(*EMPLOYEE_COLUMNS, "filename", "received_at"), root, ["employee_id"], current_roster)


def read_current_employees(spark: SparkSession, root: str) -> DataFrame:
    """The stored current-employee table."""
    return read_keyed(spark, root, EMPLOYEE_EXTRACT)


def _differs(c: str):
    return ~F.col(c).eqNullSafe(F.col(f"prev_{c}"))


def build_employee_history_scd2(employees: DataFrame) -> DataFrame:
    """Versions of each employee's attributes, one per unbroken run of equal values.

    A version starts at the employee's first file and at every file whose
    tracked values differ from their previous file.  valid_to is the start
    of the next version; the last version is current.
    """
    versions = file_versions(employees)
    changed = F.lit(False)
    for c in EMPLOYEE_ATTRIBUTES:
        changed = changed | _differs(c)
    starts = versions.where((F.col("file_seq") == 1) | changed)
    w = Window.partitionBy("employee_id").orderBy("received_at", "filename")
    out = starts.select(
        "employee_id",
        *EMPLOYEE_ATTRIBUTES,
        F.col("received_at").alias("valid_from"),
        F.lead("received_at").over(w).alias("valid_to"),
    )
    return out.withColumn("is_current", F.col("valid_to").isNull())


def build_employee_snapshot_changes(employees: DataFrame) -> DataFrame:
    """One row per field that changed between an employee's consecutive files."""
    versions = file_versions(employees).where(F.col("file_seq") > 1)
    changes = F.array(
        *[
            F.when(_differs(c), F.struct(F.lit(c).alias("column_name"), F.col(f"prev_{c}").alias("old_value"),
                                         F.col(c).alias("new_value")))
            for c in EMPLOYEE_ATTRIBUTES
        ]
    )
    exploded = versions.select(
        "employee_id", F.col("received_at").alias("changed_at"),
        F.explode(F.filter(changes, lambda x: x.isNotNull())).alias("ch"),
    )
    return exploded.select("employee_id", "changed_at", "ch.column_name", "ch.old_value", "ch.new_value")


def build_department_transfers(employees: DataFrame) -> DataFrame:
    """Moves between home departments across an employee's consecutive files."""
    rows = file_rows(employees).select(
        "employee_id", "received_at", "filename", canonical_department_id("department_id").alias("dept")
    )
    w = Window.partitionBy("employee_id").orderBy("received_at", "filename")
    paired = rows.select("employee_id", F.lag("dept").over(w).alias("from_department"),
                         F.col("dept").alias("to_department"))
    moves = paired.where(
        F.col("from_department").isNotNull() & F.col("to_department").isNotNull()
        & (F.col("from_department") != F.col("to_department"))
    )
    return moves.groupBy("from_department", "to_department").agg(
        F.count(F.lit(1)).alias("transfers"), F.count_distinct("employee_id").alias("employees")
    )


def employee_current_upsert(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Merge the snapshot rows into the current-employee table at ``root`` and return the table."""
    root = root or scratch_path(spark, "current-employees")
    merge_current_employees(build_employee_current_upsert(employee_extract(spark, folder)), root)
    return read_current_employees(spark, root)


def employee_history_scd2(spark: SparkSession, folder: str) -> DataFrame:
    """Dated versions of each employee's attributes (slowly changing dimension type 2)."""
    return build_employee_history_scd2(employee_extract(spark, folder))


def employee_snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Field-level changes between an employee's consecutive snapshot files."""
    return build_employee_snapshot_changes(employee_extract(spark, folder))


def department_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of moves between home departments across snapshots."""
    return build_department_transfers(employee_extract(spark, folder))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_LAGS = ", ".join(f"lag({c}) OVER w AS prev_{c}" for c in EMPLOYEE_ATTRIBUTES)
_ATTR_DESC = ", ".join(f"{c} DESC" for c in EMPLOYEE_ATTRIBUTES)
_FILE_ROWS_CTE = f"""{ROSTER_CTE},
f AS (SELECT * EXCLUDE (fr) FROM (SELECT *, row_number() OVER (PARTITION BY employee_id, filename, received_at
        ORDER BY {_ATTR_DESC}) AS fr FROM emp) WHERE fr = 1)"""
_VERSIONS_CTE = f"""{_FILE_ROWS_CTE},
v AS (SELECT *, row_number() OVER w AS seq, {_LAGS} FROM f
      WINDOW w AS (PARTITION BY employee_id ORDER BY received_at, filename))"""

EMPLOYEE_CURRENT_UPSERT_SQL = f"WITH {ROSTER_CTE}\nSELECT * FROM roster"

_CHANGED = " OR ".join(f"{c} IS DISTINCT FROM prev_{c}" for c in EMPLOYEE_ATTRIBUTES)
EMPLOYEE_HISTORY_SCD2_SQL = f"""WITH {_VERSIONS_CTE},
s AS (SELECT * FROM v WHERE seq = 1 OR {_CHANGED}),
h AS (SELECT employee_id, {", ".join(EMPLOYEE_ATTRIBUTES)}, received_at AS valid_from,
        lead(received_at) OVER (PARTITION BY employee_id ORDER BY received_at, filename) AS valid_to FROM s)
SELECT *, valid_to IS NULL AS is_current FROM h"""

EMPLOYEE_SNAPSHOT_CHANGES_SQL = f"WITH {_VERSIONS_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT employee_id, received_at AS changed_at, '{c}' AS column_name, prev_{c} AS old_value, {c} AS new_value "
    f"FROM v WHERE seq > 1 AND {c} IS DISTINCT FROM prev_{c}"
    for c in EMPLOYEE_ATTRIBUTES
)

DEPARTMENT_TRANSFERS_SQL = f"""WITH {_FILE_ROWS_CTE},
p AS (SELECT employee_id, lag({dept('department_id')}) OVER (PARTITION BY employee_id ORDER BY received_at, filename)
        AS fr, {dept('department_id')} AS t FROM f)
SELECT fr AS from_department, t AS to_department, count(*) AS transfers, count(DISTINCT employee_id) AS employees
FROM p WHERE fr IS NOT NULL AND t IS NOT NULL AND fr <> t GROUP BY 1, 2"""

"""Data-quality jobs: value checks, quarantine, key checks, duplicates and profiles.

Every check returns the offending rows as a DataFrame; an empty result means
the data passes.  The warehouse refresh stops before publishing when any
check returns a row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline import config
from wardline.functions import (
    is_plain_decimal,
    parse_business_date,
    parse_punch,
    parse_us_date,
)
from wardline.operators.lines import by_content
from wardline.plans.facts import build_star
from wardline.schemas import EMPLOYEE_COLUMNS, TIMESHEET_COLUMNS
from wardline.session import scratch_path
from wardline.sources.extracts import employee_extract, timesheet_extract
from wardline.plans.sql_fragments import bdate, dec, punch, us_date, PLAIN_DECIMAL_RE


def _given(c: str):
    """Rules apply to values that are neither NULL nor ''."""
    return F.col(c).isNotNull() & (F.col(c) != F.lit(""))


# Per table: (column, problem, failing condition) for every value rule.
def _value_rules(table: str):
    rules = []
    columns = EMPLOYEE_COLUMNS if table == "employee_extract" else TIMESHEET_COLUMNS
    for c in columns:
        rules.append((c, "too_long", F.length(F.col(c)) > F.lit(config.MAX_TEXT_LENGTH)))
    if table == "employee_extract":
        for c in ("salary", "fte"):
            rules.append((c, "bad_number", _given(c) & ~is_plain_decimal(c)))
        for c in ("hire_date", "dob"):
            rules.append((c, "bad_date", _given(c) & parse_business_date(c).isNull()))
        rules.append(("terminated_date", "bad_date", _given("terminated_date") & parse_us_date("terminated_date").isNull()))
    else:
        rules.append(("hours_worked", "bad_number", _given("hours_worked") & ~is_plain_decimal("hours_worked")))
        rules.append(("punch_apply_date", "bad_date", _given("punch_apply_date") & parse_business_date("punch_apply_date").isNull()))
        for c in ("punch_in_time", "punch_out_time"):
            rules.append((c, "bad_timestamp", _given(c) & parse_punch(c).isNull()))
    return rules


def value_violations(rows: DataFrame, table: str) -> DataFrame:
    """One row per (input row, column, problem) that breaks a value rule.

    All rules run in a single pass without a shuffle.  Rows that break no
    rule (nearly all) are dropped by one generated predicate first; only
    the rest build and explode their array of violations.
    """
    rules = _value_rules(table)
    found = F.array(
        *[
            F.when(cond, F.struct(F.lit(c).alias("column_name"), F.lit(p).alias("problem"), F.col(c).alias("value")))
            for c, p, cond in rules
        ]
    )
    any_rule = reduce(lambda a, b: a | b, [F.coalesce(cond, F.lit(False)) for _, _, cond in rules])
    exploded = rows.where(any_rule).select(
        "employee_id", "filename", F.explode(F.filter(found, lambda v: v.isNotNull())).alias("v")
    )
    return exploded.select(
        F.lit(table).alias("table_name"), "v.column_name", "v.problem", "v.value", "employee_id", "filename"
    )


def build_check_values(employees: DataFrame, timesheets: DataFrame) -> DataFrame:
    return value_violations(employees, "employee_extract").unionByName(value_violations(timesheets, "timesheet_extract"))


def quarantine_reason():
    """The first rule a timesheet line fails, or NULL when it is loadable."""
    bad_punch = (_given("punch_in_time") & parse_punch("punch_in_time").isNull()) | (
        _given("punch_out_time") & parse_punch("punch_out_time").isNull()
    )
    return (
        F.when(~_given("employee_id"), F.lit("no_employee"))
        .when(parse_business_date("punch_apply_date").isNull(), F.lit("no_date"))
        .when(_given("hours_worked") & ~is_plain_decimal("hours_worked"), F.lit("bad_hours"))
        .when(bad_punch, F.lit("bad_punch"))
    )


def build_quarantine_timesheet_lines(timesheets: DataFrame) -> DataFrame:
    return timesheets.select(*TIMESHEET_COLUMNS, "filename", quarantine_reason().alias("reason"))


def write_quarantine_split(classified: DataFrame, loadable_path: str, quarantined_path: str) -> None:
    """Write loadable lines and quarantined lines (with reasons) as two tables."""
    classified.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(loadable_path)
    classified.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantined_path)


def key_violations(table: DataFrame, table_name: str, key: str) -> DataFrame:
    """Key values of ``table`` that are NULL or held by more than one row."""
    counts = table.groupBy(F.col(key).alias("k")).agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.where(F.col("k").isNull() | (F.col("occurrences") > 1)).select(
        F.lit(table_name).alias("table_name"), F.lit(key).alias("key_column"),
        F.col("k").cast("string").alias("key_value"), "occurrences",
    )


PRIMARY_KEYS = (
    ("dim_department", "department_id"),
    ("dim_role", "role_id"),
    ("dim_status", "status_id"),
    ("dim_period", "id"),
    ("dim_shift", "id"),
    ("fact_employee", "employee_id"),
    ("fact_employee", "client_employee_id"),
)

FOREIGN_KEYS = (
    ("fact_employee", "department_id", "dim_department", "department_id"),
    ("fact_employee", "role_id", "dim_role", "role_id"),
    ("fact_employee", "active_status_id", "dim_status", "status_id"),
    ("fact_timesheet", "employee_id", "fact_employee", "employee_id"),
    ("fact_timesheet", "department_id", "dim_department", "department_id"),
    ("fact_timesheet", "shift_type_id", "dim_shift", "id"),
    ("fact_timesheet", "time_period_id", "dim_period", "id"),
)


def build_check_primary_keys(star: dict[str, DataFrame]) -> DataFrame:
    parts = [key_violations(star[t], t, k) for t, k in PRIMARY_KEYS]
    return reduce(DataFrame.unionByName, parts)


def orphan_keys(child: DataFrame, child_keys: list[str], parents: list[tuple[DataFrame, str]],
                names: list[str]) -> DataFrame:
    """Non-NULL child keys without a parent row, with the child rows holding each.

    The child is read once: every row emits one (constraint, key) pair per
    foreign-key column, the pairs are counted with map-side combining, and a
    single anti-join against the parents' keys (tagged with the same
    constraint names) leaves the orphans.  Keys compare as exact text.
    """
    pairs = F.array(*[
        F.struct(F.lit(n).alias("constraint_name"), F.col(k).cast("string").alias("key_value"))
        for n, k in zip(names, child_keys)
    ])
    counts = (
        child.select(F.explode(pairs).alias("p"))
        .select("p.*")
        .where(F.col("key_value").isNotNull())
        .groupBy("constraint_name", "key_value")
        .agg(F.count(F.lit(1)).alias("child_rows"))
    )
    parent_keys = reduce(DataFrame.unionByName, [
        parent.select(F.lit(n).alias("constraint_name"), F.col(k).cast("string").alias("key_value"))
        for n, (parent, k) in zip(names, parents)
    ]).where(F.col("key_value").isNotNull()).distinct()
    return counts.join(parent_keys, ["constraint_name", "key_value"], "left_anti")


def build_check_foreign_keys(star: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for child in ("fact_employee", "fact_timesheet"):
        fks = [fk for fk in FOREIGN_KEYS if fk[0] == child]
        parts.append(orphan_keys(
            star[child], [ck for _, ck, _, _ in fks], [(star[pt], pk) for _, _, pt, pk in fks],
            [f"{ct}.{ck}" for ct, ck, _, _ in fks],
        ))
    return reduce(DataFrame.unionByName, parts).select("constraint_name", "key_value", "child_rows")


def build_duplicate_timesheet_lines(timesheets: DataFrame) -> DataFrame:
    """Groups of at least two lines equal in all seven content columns (NULL equal to NULL).

    Few lines have copies.  Lines are brought together by content once, and those that
    stand alone are left out before files are counted.
    """
    copies = F.count(F.lit(1)).over(Window.partitionBy(*TIMESHEET_COLUMNS))
    groups = timesheets.withColumn("copies", copies).where(F.col("copies") >= 2).groupBy(*TIMESHEET_COLUMNS, "copies")
    return groups.agg(F.count_distinct("filename").alias("files"), F.min("received_at").alias("first_received"))


def build_deduplicated_timesheet_lines(timesheets: DataFrame) -> DataFrame:
    groups = by_content(timesheets).groupBy(*TIMESHEET_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("received_at", "filename")).alias("first")
    )
    return groups.select(
        *TIMESHEET_COLUMNS, F.col("first.filename").alias("filename"), F.col("first.received_at").alias("received_at"),
        "copies",
    )


def column_profile(rows: DataFrame, table: str, columns) -> DataFrame:
    """Nulls, empty strings, distinct values and lengths of every column, in one pass.

    The table is unpivoted to (column, value) pairs so one grouped aggregate
    profiles all columns; the distinct count shuffles on (column, value).
    """
    pairs = rows.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                            for c in columns])).alias("p")
    ).select("p.column_name", "p.value")
    return pairs.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(F.col("value").isNull(), F.lit(1))).alias("null_count"),
        F.count(F.when(F.col("value") == F.lit(""), F.lit(1))).alias("empty_count"),
        F.count_distinct("value").alias("distinct_count"),
        F.min(F.length("value")).cast("int").alias("min_length"),
        F.max(F.length("value")).cast("int").alias("max_length"),
    ).select(F.lit(table).alias("table_name"), "*")


def build_extract_profile(employees: DataFrame, timesheets: DataFrame) -> DataFrame:
    emp_cols = [c for c in employees.columns if c != "received_at"]
    ts_cols = [c for c in timesheets.columns if c != "received_at"]
    return column_profile(employees, "employee_extract", emp_cols).unionByName(
        column_profile(timesheets, "timesheet_extract", ts_cols)
    )


def _star(spark, folder):
    return build_star(employee_extract(spark, folder), timesheet_extract(spark, folder))


def check_values(spark: SparkSession, folder: str) -> DataFrame:
    """Staged values that break the declared schema: length, numbers, dates, punches."""
    return build_check_values(employee_extract(spark, folder), timesheet_extract(spark, folder))


def quarantine_timesheet_lines(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Every timesheet line with the first rule it fails (NULL when loadable).

    Loadable and quarantined lines are stored as two tables under ``root``; the
    result is both together.
    """
    root = root or scratch_path(spark, "timesheet-lines")
    loadable, quarantined = f"{root}/loadable", f"{root}/quarantined"
    classified = build_quarantine_timesheet_lines(timesheet_extract(spark, folder))
    write_quarantine_split(classified, loadable, quarantined)
    return spark.read.schema(classified.schema).parquet(loadable, quarantined)


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """NULL or repeated keys in the dimensions and the employee fact."""
    return build_check_primary_keys(_star(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Fact keys without a parent row."""
    return build_check_foreign_keys(_star(spark, folder))


def duplicate_timesheet_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines delivered more than once, within a file or re-sent later."""
    return build_duplicate_timesheet_lines(timesheet_extract(spark, folder))


def deduplicated_timesheet_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One line per group of copies, keeping the first delivery."""
    return build_deduplicated_timesheet_lines(timesheet_extract(spark, folder))


def extract_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Column profile of both extracts."""
    return build_extract_profile(employee_extract(spark, folder), timesheet_extract(spark, folder))


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _given_sql(c):
    return f"{c} IS NOT NULL AND {c} <> ''"


def _check_values_selects():
    out = []
    for table, columns in (("employee_extract", EMPLOYEE_COLUMNS), ("timesheet_extract", TIMESHEET_COLUMNS)):
        rules = [(c, "too_long", f"length({c}) > 255") for c in columns]
        if table == "employee_extract":
            rules += [(c, "bad_number", f"{_given_sql(c)} AND NOT regexp_full_match(trim({c}), '{PLAIN_DECIMAL_RE}')")
                      for c in ("salary", "fte")]
            rules += [(c, "bad_date", f"{_given_sql(c)} AND {bdate(c)} IS NULL") for c in ("hire_date", "dob")]
            rules += [("terminated_date", "bad_date",
                       f"{_given_sql('terminated_date')} AND {us_date('terminated_date')} IS NULL")]
        else:
            rules += [("hours_worked", "bad_number",
                       f"{_given_sql('hours_worked')} AND NOT regexp_full_match(trim(hours_worked), '{PLAIN_DECIMAL_RE}')")]
            rules += [("punch_apply_date", "bad_date",
                       f"{_given_sql('punch_apply_date')} AND {bdate('punch_apply_date')} IS NULL")]
            rules += [(c, "bad_timestamp", f"{_given_sql(c)} AND {punch(c)} IS NULL")
                      for c in ("punch_in_time", "punch_out_time")]
        out += [
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, '{p}' AS problem, {c} AS value, employee_id, "
            f"filename FROM {table} WHERE {cond}"
            for c, p, cond in rules
        ]
    return "\nUNION ALL\n".join(out)


CHECK_VALUES_SQL = _check_values_selects()

_TS_COLS = ", ".join(TIMESHEET_COLUMNS)

QUARANTINE_TIMESHEET_LINES_SQL = f"""SELECT {_TS_COLS}, filename,
  CASE WHEN employee_id IS NULL OR employee_id = '' THEN 'no_employee'
       WHEN {bdate('punch_apply_date')} IS NULL THEN 'no_date'
       WHEN {_given_sql('hours_worked')} AND {dec('hours_worked')} IS NULL THEN 'bad_hours'
       WHEN ({_given_sql('punch_in_time')} AND {punch('punch_in_time')} IS NULL)
         OR ({_given_sql('punch_out_time')} AND {punch('punch_out_time')} IS NULL) THEN 'bad_punch' END AS reason
FROM timesheet_extract"""

DUPLICATE_TIMESHEET_LINES_SQL = f"""SELECT {_TS_COLS}, count(*) AS copies, count(DISTINCT filename) AS files,
  min(received_at) AS first_received
FROM timesheet_extract GROUP BY {_TS_COLS} HAVING count(*) >= 2"""

DEDUPLICATED_TIMESHEET_LINES_SQL = f"""SELECT {_TS_COLS}, first(filename ORDER BY received_at, filename) AS filename,
  min(received_at) AS received_at, count(*) AS copies
FROM timesheet_extract GROUP BY {_TS_COLS}"""

EXTRACT_PROFILE_SQL = """WITH e AS (SELECT * EXCLUDE (received_at) FROM employee_extract),
t AS (SELECT * EXCLUDE (received_at) FROM timesheet_extract),
u AS (
  SELECT 'employee_extract' AS table_name, column_name, value
  FROM e UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'timesheet_extract', column_name, value
  FROM t UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))))
SELECT table_name, column_name, count(*) AS row_count, count(*) FILTER (WHERE value IS NULL) AS null_count,
  count(*) FILTER (WHERE value = '') AS empty_count, count(DISTINCT value) AS distinct_count,
  CAST(min(length(value)) AS INTEGER) AS min_length, CAST(max(length(value)) AS INTEGER) AS max_length
FROM u GROUP BY 1, 2"""

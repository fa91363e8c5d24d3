"""DuckDB SQL fragments shared by the reference SQL of the reports.

The reference SQL states each report's result independently of Spark, over
the extract tables registered as views under their own names; tests compare
every report with it.  These helpers spell the parsing rules in DuckDB.
"""

from __future__ import annotations

PLAIN_DECIMAL_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
PUNCH_RE = r"[0-9]{4}[-./][0-9]{2}[-./][0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def dec(x: str) -> str:
    """Trimmed text read as a double when it is a plain decimal."""
    return f"(CASE WHEN regexp_full_match(trim({x}), '{PLAIN_DECIMAL_RE}') THEN CAST(trim({x}) AS DOUBLE) END)"


def iso_date(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({x} AS DATE) END)"


def us_date(x: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({x}, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}') "
        f"THEN CAST(try_strptime({x}, '%m-%d-%Y') AS DATE) END)"
    )


def bdate(x: str) -> str:
    return f"coalesce({iso_date(x)}, {us_date(x)})"


def punch(x: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({x}, '{PUNCH_RE}') THEN TRY_CAST(regexp_replace({x}, "
        f"'^([0-9]{{4}})[-./]([0-9]{{2}})[-./]([0-9]{{2}})', '\\1-\\2-\\3') AS TIMESTAMP) END)"
    )


def time_of_day(x: str) -> str:
    return f"(CASE WHEN {punch(x)} IS NOT NULL THEN substr({x}, 12, 8) END)"


def shift(t: str) -> str:
    return (
        f"(CASE WHEN {t} >= '05:00:00' AND {t} < '12:00:00' THEN 'Morning' "
        f"WHEN {t} >= '12:00:00' AND {t} < '17:00:00' THEN 'Afternoon' END)"
    )


def dept(x: str) -> str:
    """Department id read as an integer and written back as text."""
    return f"CAST(TRY_CAST({x} AS INTEGER) AS VARCHAR)"


EMPLOYEE_TEXT = (
    "employee_id, first_name, last_name, department_id, department_name, manager_employee_id, "
    "employee_role, salary, hire_date, terminated_date, terminated_reason, dob, fte, location"
)

LINES_CTE = f"""lines AS (
  SELECT *,
    {bdate('punch_apply_date')} AS work_date,
    {dec('hours_worked')} AS hours,
    {punch('punch_in_time')} AS in_ts,
    {punch('punch_out_time')} AS out_ts,
    {time_of_day('punch_in_time')} AS in_time,
    {time_of_day('punch_out_time')} AS out_time,
    coalesce(paycode = 'WRK', false) AS is_wrk,
    coalesce(paycode = 'BREAK', false) AS is_break,
    coalesce(paycode = 'ABSENT', false) AS is_absent,
    coalesce(paycode = 'CHARGE', false) AS is_charge,
    coalesce(paycode = 'ON_CALL', false) AS is_on_call
  FROM timesheet_extract)"""

_NULLED = ", ".join(
    f"NULLIF({c.strip()}, '') AS {c.strip()}" for c in EMPLOYEE_TEXT.split(",") if c.strip() != "employee_id"
)

ROSTER_CTE = f"""emp AS (
  SELECT employee_id, {_NULLED}, filename, received_at FROM employee_extract),
roster AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY received_at DESC,
      first_name DESC, last_name DESC, department_id DESC, department_name DESC, manager_employee_id DESC,
      employee_role DESC, salary DESC, hire_date DESC, terminated_date DESC, terminated_reason DESC,
      dob DESC, fte DESC, location DESC, filename DESC) AS rn
    FROM emp) WHERE rn = 1)"""

"""Column expressions: parsing of the all-text extracts and business labels.

Everything here returns a ``Column`` built from ``pyspark.sql.functions`` so
it stays inside whole-stage code generation; nothing calls back into Python.
"""

from wardline.functions.classify import (
    is_active,
    is_code,
    is_weekend,
    manager_reference,
    role_class,
    shift_label,
    status_label,
)
from wardline.functions.parsing import (
    blank_to_null,
    canonical_department_id,
    clock_seconds,
    clock_text,
    department_number,
    is_plain_decimal,
    is_punch_text,
    month_start,
    null_blanks,
    parse_business_date,
    parse_decimal,
    parse_iso_date,
    parse_punch,
    parse_us_date,
    punch_time_of_day,
    time_of_day,
    week_start,
)

__all__ = [
    "blank_to_null",
    "canonical_department_id",
    "clock_seconds",
    "clock_text",
    "department_number",
    "is_active",
    "is_code",
    "is_plain_decimal",
    "is_punch_text",
    "is_weekend",
    "manager_reference",
    "month_start",
    "null_blanks",
    "parse_business_date",
    "parse_decimal",
    "parse_iso_date",
    "parse_punch",
    "parse_us_date",
    "punch_time_of_day",
    "role_class",
    "shift_label",
    "status_label",
    "time_of_day",
    "week_start",
]

"""Column lists and Spark schemas of every table the warehouse reads or writes."""

from __future__ import annotations

from pyspark.sql import types as T

EMPLOYEE_COLUMNS = (
    "employee_id",
    "first_name",
    "last_name",
    "department_id",
    "department_name",
    "manager_employee_id",
    "employee_role",
    "salary",
    "hire_date",
    "terminated_date",
    "terminated_reason",
    "dob",
    "fte",
    "location",
)

# The attributes tracked for change history: everything after the id.
EMPLOYEE_ATTRIBUTES = EMPLOYEE_COLUMNS[1:]

TIMESHEET_COLUMNS = (
    "employee_id",
    "cost_center",
    "punch_in_time",
    "punch_out_time",
    "punch_apply_date",
    "hours_worked",
    "paycode",
)


def text_schema(columns) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


ARCHIVE_EMPLOYEES = text_schema(EMPLOYEE_COLUMNS + ("filename",))
ARCHIVE_TIMESHEETS = text_schema(TIMESHEET_COLUMNS + ("filename",))

EMPLOYEE_EXTRACT = T.StructType(
    ARCHIVE_EMPLOYEES.fields + [T.StructField("received_at", T.TimestampNTZType(), True)]
)
TIMESHEET_EXTRACT = T.StructType(
    ARCHIVE_TIMESHEETS.fields + [T.StructField("received_at", T.TimestampNTZType(), True)]
)

DIM_DEPARTMENT = T.StructType(
    [T.StructField("department_id", T.StringType()), T.StructField("name", T.StringType())]
)
DIM_ROLE = T.StructType(
    [T.StructField("role_id", T.IntegerType()), T.StructField("name", T.StringType())]
)
DIM_STATUS = T.StructType(
    [T.StructField("status_id", T.IntegerType()), T.StructField("name", T.StringType())]
)
DIM_PERIOD = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("client_employee_id", T.StringType()),
        T.StructField("start_date", T.TimestampNTZType()),
        T.StructField("end_date", T.TimestampNTZType()),
    ]
)
DIM_SHIFT = T.StructType(
    [T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType())]
)
FACT_EMPLOYEE = T.StructType(
    [
        T.StructField("employee_id", T.IntegerType()),
        T.StructField("client_employee_id", T.StringType()),
        T.StructField("department_id", T.StringType()),
        T.StructField("manager_id", T.StringType()),
        T.StructField("role_id", T.IntegerType()),
        T.StructField("salary", T.DoubleType()),
        T.StructField("active_status_id", T.IntegerType()),
        T.StructField("weekly_hours", T.DoubleType()),
    ]
)
FACT_TIMESHEET_COLUMNS = (
    "employee_id",
    "work_date",
    "department_id",
    "hours_worked",
    "shift_type_id",
    "punch_in_time",
    "punch_out_time",
    "time_period_id",
    "attendance",
    "work_code",
    "has_taken_break",
    "break_hour",
    "was_charge",
    "charge_hour",
    "was_on_call",
    "on_call_hour",
    "is_weekend",
    "num_teammates_absent",
)
TIMESHEET_DAILY_COLUMNS = (
    "employee_id",
    "work_date",
    "hours_worked",
    "punch_in_time",
    "punch_out_time",
    "shift_name",
    "attendance",
    "has_taken_break",
    "break_hour",
    "was_charge",
    "charge_hour",
    "was_on_call",
    "on_call_hour",
)

FACT_TIMESHEET = T.StructType(
    [
        T.StructField("employee_id", T.IntegerType()),
        T.StructField("work_date", T.DateType()),
        T.StructField("department_id", T.StringType()),
        T.StructField("hours_worked", T.DoubleType()),
        T.StructField("shift_type_id", T.IntegerType()),
        T.StructField("punch_in_time", T.StringType()),
        T.StructField("punch_out_time", T.StringType()),
        T.StructField("time_period_id", T.IntegerType()),
        T.StructField("attendance", T.BooleanType()),
        T.StructField("work_code", T.StringType()),
        T.StructField("has_taken_break", T.BooleanType()),
        T.StructField("break_hour", T.DoubleType()),
        T.StructField("was_charge", T.BooleanType()),
        T.StructField("charge_hour", T.DoubleType()),
        T.StructField("was_on_call", T.BooleanType()),
        T.StructField("on_call_hour", T.DoubleType()),
        T.StructField("is_weekend", T.BooleanType()),
        T.StructField("num_teammates_absent", T.IntegerType()),
    ]
)

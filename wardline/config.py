"""Business constants of the workforce warehouse, kept together in one place."""

from __future__ import annotations

from dataclasses import dataclass

# Termination date that marks an employee who is still employed.
ACTIVE_SENTINEL = "01-01-1700"

# Manager id that marks an employee with no manager.
NO_MANAGER = "-"

# Case-sensitive title fragments that mark a manager role.
MANAGER_TITLE_MARKERS = ("Mgr", "Supv")

# Role and status labels.
ROLE_MANAGER = "Manager"
ROLE_EMPLOYEE = "Employee"
STATUS_ACTIVE = "Active"
STATUS_TERMINATED = "Terminated"

# Pay codes that carry meaning; every other code passes through untouched.
WORK = "WRK"
BREAK = "BREAK"
ABSENT = "ABSENT"
CHARGE = "CHARGE"
ON_CALL = "ON_CALL"
SICK = "SICK_PAID"
MEANINGFUL_PAYCODES = (WORK, BREAK, ABSENT, CHARGE, ON_CALL)

# Shift classes by the time of day of the first worked punch: [start, end).
MORNING = "Morning"
AFTERNOON = "Afternoon"
SHIFT_WINDOWS = (
    (MORNING, "05:00:00", "12:00:00"),
    (AFTERNOON, "12:00:00", "17:00:00"),
)

# Contracted hours of one full-time equivalent per week.
HOURS_PER_FTE = 40.0

# Spark dayofweek numbers of the weekend: Sunday is 1, Saturday is 7.
WEEKEND_DAYS = (1, 7)

# Longest text the declared staging schema accepts.
MAX_TEXT_LENGTH = 255


@dataclass(frozen=True)
class Rules:
    """Tunable report parameters with their documented defaults."""

    min_rest_hours: float = 8.0
    break_required_after_hours: float = 6.0
    punch_tolerance_hours: float = 0.25
    absence_alert_threshold: int = 3
    late_acceptance_days: int = 7
    tenure_as_of: str = "2024-04-01"


DEFAULT_RULES = Rules()

"""Business labels computed from single rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardline import config


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_code(paycode, code: str) -> Column:
    """True when the pay code is exactly ``code``; NULL codes give false."""
    return _col(paycode).eqNullSafe(F.lit(code))


def role_class(title) -> Column:
    """'Manager' when the title holds a manager marker (case-sensitive), else 'Employee'.

    NULL titles are employees; reporting lines play no part.
    """
    title = _col(title)
    hit = F.lit(False)
    for marker in config.MANAGER_TITLE_MARKERS:
        hit = hit | F.coalesce(title.contains(marker), F.lit(False))
    return F.when(hit, F.lit(config.ROLE_MANAGER)).otherwise(F.lit(config.ROLE_EMPLOYEE))


def is_active(terminated_date) -> Column:
    """Still employed: the termination date is exactly the active sentinel."""
    return _col(terminated_date).eqNullSafe(F.lit(config.ACTIVE_SENTINEL))


def status_label(terminated_date) -> Column:
    """'Active' for the sentinel date, otherwise 'Terminated' (NULL and future dates too)."""
    return F.when(is_active(terminated_date), F.lit(config.STATUS_ACTIVE)).otherwise(
        F.lit(config.STATUS_TERMINATED)
    )


def shift_label(time_of_day) -> Column:
    """Shift class of an HH:mm:ss first punch; NULL outside the shift windows."""
    t = _col(time_of_day)
    label = None
    for name, start, end in config.SHIFT_WINDOWS:
        cond = (t >= F.lit(start)) & (t < F.lit(end))
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    return label


def is_weekend(d) -> Column:
    """True on Saturday and Sunday; NULL for a NULL date."""
    return F.dayofweek(_col(d)).isin(*config.WEEKEND_DAYS)


def manager_reference(manager_id, employee_id) -> Column:
    """The manager id when it is usable text: not NULL, '', '-' or the employee's own id."""
    m = _col(manager_id)
    usable = (
        m.isNotNull()
        & (m != F.lit(""))
        & (m != F.lit(config.NO_MANAGER))
        & ~m.eqNullSafe(_col(employee_id))
    )
    return F.when(usable, m)

"""Parsing of text values from the extracts into typed columns.

The extracts hold every value as delivered text.  These helpers never raise
on bad input (the session may run with ANSI mode on): a value that does not
read becomes NULL, and the data-quality jobs report it separately.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"



def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c) -> Column:
    """The value, or NULL when it is the empty string."""
    c = _col(c)
    return F.when(c != F.lit(""), c)


def null_blanks(df: DataFrame, columns) -> DataFrame:
    """Replace '' by NULL in the given text columns, keeping column order."""
    wanted = set(columns)
    return df.select(
        *[blank_to_null(F.col(c)).alias(c) if c in wanted else F.col(c) for c in df.columns]
    )


def is_plain_decimal(c) -> Column:
    """True when the text, trimmed of spaces, is a plain decimal number."""
    return F.trim(_col(c)).rlike(PLAIN_DECIMAL)


def parse_decimal(c) -> Column:
    """Trimmed text read as a double; NULL unless it is a plain decimal number.

    '12,500', 'N/A', '8,5', '1e5' and 'NaN' do not read; ' 8' and '5200.00' do.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def _is_digit(c, pos: int) -> Column:
    ch = F.substring(c, pos, 1)
    return (ch >= F.lit("0")) & (ch <= F.lit("9"))


def _has_date_layout(c, dashes: tuple[int, int]) -> Column:
    """Ten characters with '-' at the given positions and digits at both ends.

    Together with ``try_cast`` to date, which rejects anything else that is
    not a real date, this tests the layout without a regular expression.
    """
    return (
        (F.length(c) == 10)
        & (F.substring(c, dashes[0], 1) == F.lit("-"))
        & (F.substring(c, dashes[1], 1) == F.lit("-"))
        & _is_digit(c, 1)
        & _is_digit(c, 10)
    )


def parse_iso_date(c) -> Column:
    """A real calendar date written yyyy-MM-dd, else NULL."""
    c = _col(c)
    return F.when(_has_date_layout(c, (5, 8)) & _is_digit(c, 6) & _is_digit(c, 9), c.try_cast("date"))


def parse_us_date(c) -> Column:
    """A real calendar date written MM-dd-yyyy, else NULL."""
    c = _col(c)
    iso = F.concat(F.substring(c, 7, 4), F.lit("-"), F.substring(c, 1, 2), F.lit("-"), F.substring(c, 4, 2))
    return F.when(_has_date_layout(c, (3, 6)) & _is_digit(c, 4) & _is_digit(c, 7), iso.try_cast("date"))


def parse_business_date(c) -> Column:
    """A business date written yyyy-MM-dd or MM-dd-yyyy, else NULL."""
    return F.coalesce(parse_iso_date(c), parse_us_date(c))


# A punch: yyyy?MM?dd HH:mm:ss where each ? is one of '-', '.' or '/'.
PUNCH_TEXT = r"^[0-9]{4}[-./][0-9]{2}[-./][0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def is_punch_text(c) -> Column:
    """True when the text has the layout yyyy?MM?dd HH:mm:ss, ? one of '-', '.', '/'."""
    return _col(c).rlike(PUNCH_TEXT)


def parse_punch(c) -> Column:
    """A punch timestamp (without time zone) from yyyy?MM?dd HH:mm:ss text.

    Any of '-', '.' and '/' may separate the date parts.  Values of another
    shape, or that are not a real date and time, give NULL.  The value is a
    ``timestamp_ntz`` so the session time zone never shifts it.
    """
    c = _col(c)
    normalised = F.concat(F.substring(c, 1, 4), F.lit("-"), F.substring(c, 6, 2), F.lit("-"), F.substring(c, 9, 11))
    return F.when(is_punch_text(c), normalised.try_cast("timestamp_ntz"))


def time_of_day(ts) -> Column:
    """HH:mm:ss of a timestamp without time zone; zero-padded, so it sorts as a clock."""
    return F.substring(_col(ts).cast("string"), 12, 8)


def punch_time_of_day(c) -> Column:
    """The HH:mm:ss time of day of a punch that reads, else NULL."""
    return time_of_day(parse_punch(c))


def canonical_department_id(c) -> Column:
    """A department id read as an integer and written back as text ('044421' -> '44421')."""
    return department_number(c).cast("string")


def department_number(c) -> Column:
    """A department id or cost centre read as an integer, NULL if it does not read."""
    return _col(c).try_cast("int")


def month_start(d) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(d), "month")


def week_start(d) -> Column:
    """The Monday on or before a date."""
    return F.date_trunc("week", _col(d)).cast("date")


def clock_seconds(ts) -> Column:
    """Seconds since midnight of a timestamp, as an int.

    Clock times are aggregated as ints so min/max stay in hash aggregation;
    ``clock_text`` turns the result back into HH:mm:ss.
    """
    ts = _col(ts)
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def clock_text(seconds) -> Column:
    """HH:mm:ss text of a seconds-since-midnight int; NULL stays NULL."""
    s = _col(seconds)
    return F.when(
        s.isNotNull(),
        F.format_string("%02d:%02d:%02d", (s / 3600).cast("int"), ((s % 3600) / 60).cast("int"), s % 60),
    )

"""Time code parsing and calendar month helpers.

A monthly code is a year, ``00`` and the month written twice: ``2026000606`` is June 2026. Years
(``2025000000``) and quarters (``2025000709``) share the format but are not monthly.

Models index time by *month number*, ``year * 12 + month - 1``, so date offsets are integer
arithmetic. Expressions that are also used in views are available as SQL strings.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    expr,
    floor,
    lit,
    make_date,
    struct,
    substring,
    trunc,
    unix_seconds,
    when,
)

_YEAR = "^(?!0000)[0-9]{4}"
_MONTH = "(0[1-9]|1[0-2])"
_MONTHLY_CODE = rf"{_YEAR}00{_MONTH}\1\z"
_DATABLE_CODE = f"(?s){_YEAR}..{_MONTH}"
_SECONDS_PER_DAY = 86_400


def monthly_code(year: int, month: int) -> str:
    """Return the time code for a calendar month."""
    return f"{year:04d}00{month:02d}{month:02d}"


def is_monthly_sql(code_col: str = "time_code") -> str:
    """Build a SQL predicate that matches monthly codes."""
    return f"{code_col} RLIKE r'{_MONTHLY_CODE}'"


def is_monthly(code_col: str = "time_code") -> Column:
    """Return whether the time code is monthly."""
    return expr(is_monthly_sql(code_col))


def year_part(code_col: str = "time_code") -> Column:
    """Extract the year (characters 1-4) as an integer; null unless it is four ASCII digits."""
    return _extract_digits(code_col, start=1, length=4)


def month_part(code_col: str = "time_code") -> Column:
    """Extract the month (characters 7-8) as an integer; null unless it is two ASCII digits."""
    return _extract_digits(code_col, start=7, length=2)


def period_sql(code_col: str = "time_code") -> str:
    """Build SQL for the month start date of a monthly code; null for any other code."""
    return _first_day_sql(code_col, _MONTHLY_CODE)


def period(code_col: str = "time_code") -> Column:
    """Return the month start date of a monthly code, or null for any other code."""
    return expr(period_sql(code_col))


def staged_period_sql(code_col: str = "time_code") -> str:
    """Build SQL for a code's date in the staging layer; see :func:`staged_period`."""
    return _first_day_sql(code_col, _DATABLE_CODE)


def staged_period(code_col: str = "time_code") -> Column:
    """Return the month start date from characters 1-4 and 7-8, or null if they are invalid.

    All other characters are ignored, so a quarter maps to its first month.
    """
    return expr(staged_period_sql(code_col))


def month_number(code_col: str = "time_code") -> Column:
    """Convert a time code to a month number. Assumes the code is monthly."""
    year = substring(code_col, 1, 4).try_cast("int")
    return year * 12 + substring(code_col, 7, 2).try_cast("int") - 1


def month_span(code_col: str = "time_code") -> Column:
    """Return the ``first`` and ``last`` month numbers a code covers, or null if it is unsupported.

    Supports calendar years, fiscal years (starting in April) and month ranges within a year.
    """
    prev_december = year_part(code_col) * 12 - 1
    first = month_part(code_col)
    last = _extract_digits(code_col, start=9, length=2)

    def build_span(first: Column | int, last: Column | int) -> Column:
        return struct(
            (prev_december + first).alias("first"), (prev_december + last).alias("last")
        )

    def matches_suffix(pattern: str) -> Column:
        return col(code_col).rlike(rf"{_YEAR}{pattern}\z")

    return (
        when(matches_suffix("000000"), build_span(1, 12))
        .when(matches_suffix("100000"), build_span(4, 15))
        .when(
            matches_suffix(f"00{_MONTH}{_MONTH}") & (first <= last),
            build_span(first, last),
        )
    )


def calendar_year(month: Column) -> Column:
    """Return the calendar year of a month number."""
    return floor(month / 12).cast("int")


def month_start(month: Column) -> Column:
    """Convert a month number to the first day of that month."""
    return make_date(calendar_year(month), month % 12 + 1, lit(1))


def utc_date(timestamp: str | Column) -> Column:
    """Return a timestamp's UTC date, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: str | Column) -> Column:
    """Return the first day of a timestamp's month in UTC."""
    return trunc(utc_date(timestamp), "month")


def _extract_digits(code_col: str, start: int, length: int) -> Column:
    part = substring(code_col, start, length)
    return when(part.rlike(f"^[0-9]{{{length}}}"), part.try_cast("int"))


def _first_day_sql(code_col: str, pattern: str) -> str:
    year = f"int(substr({code_col}, 1, 4))"
    month = f"int(substr({code_col}, 7, 2))"
    return f"CASE WHEN {code_col} RLIKE r'{pattern}' THEN make_date({year}, {month}, 1) END"

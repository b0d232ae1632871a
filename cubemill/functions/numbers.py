"""Numeric parsing of cell values and arithmetic helpers shared by the models."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, try_divide, when

from cubemill.schemas import VALUE_TYPE

# Validate with a regex first, because Spark casts also accept "NaN", "1d" and full-width digits.
_DIGITS = r"^\s*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_PLAIN_NUMBER = _DIGITS + r"\s*\z"
_SCIENTIFIC_NUMBER = _DIGITS + r"[eE][+-]?[0-9]++\s*\z"
_SMALLEST_DECIMAL = 1e-39


def try_parse_decimal(text: Column, decimal_type: str = VALUE_TYPE) -> Column:
    """Parse ``text`` as a decimal, rounding half away from zero; return null if it is invalid.

    Accepts ASCII digits with an optional sign, decimal point and exponent, ignoring surrounding
    ASCII whitespace. Placeholders such as ``***`` and values that overflow the type return null.
    """
    number = text.try_cast(decimal_type)
    # A decimal cast rejects 0e99 and would expand every zero of 1e-999999999.
    rounds_to_zero = F.abs(text.try_cast("double")) < _SMALLEST_DECIMAL
    scientific = when(rounds_to_zero, lit(0).cast(decimal_type)).otherwise(number)
    return when(text.rlike(_PLAIN_NUMBER), number).when(
        text.rlike(_SCIENTIFIC_NUMBER), scientific
    )


def finite_or_null_sql(column: str) -> str:
    """Build SQL that replaces NaN and infinite values in a floating-point column with null."""
    return f"CASE WHEN abs({column}) < double('Infinity') THEN {column} END"


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values in a floating-point column with null."""
    return expr(finite_or_null_sql(column))


def percent_change(value: Column, base: Column) -> Column:
    """Return ``100 * (value - base) / base``, or null if either is null or the base is zero.

    The subtraction uses decimal arithmetic, so the difference is exact.
    """
    return try_divide((value - base).cast("double") * 100, base.cast("double"))


def exact_mean(column: str) -> Column:
    """Compute the mean of a decimal column as a double; ``avg`` would limit it to 12 places."""
    return try_divide(F.sum(column).cast("double"), count(column))

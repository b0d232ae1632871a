"""Render Python values as SQL literals."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def sql_literal(value: str | int) -> str:
    """Format a string or an integer as a SQL literal."""
    if isinstance(value, int):
        return str(value)
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def isin_sql(column: str, values: Iterable[str | int]) -> str:
    """Build a SQL ``IN`` predicate for ``column``, or ``false`` if ``values`` is empty."""
    in_list = ", ".join(map(sql_literal, values))
    return f"{column} IN ({in_list})" if in_list else "false"


def isin_literals(column: str, values: Iterable[str | int]) -> Column:
    """Build an ``isin`` predicate with one JVM call instead of several per value."""
    return expr(isin_sql(column, values))

"""Column comments for the catalog. A column has the same meaning in every table and view."""

from collections.abc import Iterable

from pyspark.sql.types import StructType

from cubemill.functions.literals import sql_literal

COLUMN_COMMENTS = {
    "dataset_id": "The published cube that the row belongs to",
    "run_at": "When the extract that delivered the row began",
    "tab_code": "The measure: 1 the index, 2 and 3 its change on the month and year, TEST a test",
    "area_code": "00000 is the nation, a figure of its own; any other code is a city",
    "category_code": "An expense group, a total or a finer item; leading zeros matter",
    "time_code": "The time as published: 2026000606 is June 2026; years and quarters occur too",
    "period": "The first day of the month that the row is about",
    "value": "The cell as a number; null if its text holds none",
    "index_value": "The published figure; null if it is missing or withheld",
    "value_raw": "The text of the cell exactly as it was sent",
    "unit": "The unit as it was sent; an index has none",
    "loaded_at": "The time of the last load that wrote this key",
    "feed_id": "The delivery that the row came from, if it came through the feed",
    "mom_pct": "Change in percent on the month before",
    "yoy_pct": "Change in percent on the same month a year before",
}


def column_definitions(schema: StructType) -> str:
    """Build the column list for a ``CREATE TABLE`` statement, including comments."""
    return ", ".join(
        f"{_quote_identifier(field.name)} {field.dataType.simpleString()}{_comment_clause(field.name)}"
        for field in schema
    )


def view_columns(column_names: Iterable[str]) -> str:
    """Build the column list for a ``CREATE VIEW`` statement, including comments."""
    return ", ".join(
        _quote_identifier(name) + _comment_clause(name) for name in column_names
    )


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def _comment_clause(name: str) -> str:
    return (
        f" COMMENT {sql_literal(COLUMN_COMMENTS[name])}"
        if name in COLUMN_COMMENTS
        else ""
    )

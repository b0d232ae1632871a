"""Price series in long format, the input to the models and the series audits.

A series is keyed by dataset, area and category. It has at most one row per calendar month, so a
window or an array over a series stays small however large the cube or its largest dataset grows.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lag, when

from cubemill.functions.literals import isin_literals
from cubemill.functions.numbers import percent_change
from cubemill.functions.timecodes import is_monthly, month_number, month_start
from cubemill.schemas import SERIES_KEY
from cubemill.scope import INDEX_MEASURE, MAJOR_GROUPS, NATIONAL_AREA_CODE


def get_index_rows(raw: DataFrame) -> DataFrame:
    """Return monthly index rows as series key, ``month`` number and ``value``, including nulls."""
    monthly = raw.filter((col("tab_code") == INDEX_MEASURE) & is_monthly())
    return monthly.select(*SERIES_KEY, month_number().alias("month"), "value")


def get_non_null_index_rows(raw: DataFrame) -> DataFrame:
    """Return the rows of :func:`get_index_rows` with a non-null value."""
    return get_index_rows(raw).filter(col("value").isNotNull())


def is_city() -> Column:
    """True for every area except the national one, which is reported separately."""
    return col("area_code") != NATIONAL_AREA_CODE


def is_major_group() -> Column:
    """True for the ten major expense groups."""
    return isin_literals("category_code", MAJOR_GROUPS)


def period_column() -> Column:
    """Convert ``month`` to a date column named ``period``."""
    return month_start(col("month")).alias("period")


def series_window() -> WindowSpec:
    """Return a window partitioned by series and ordered by month."""
    return Window.partitionBy(*SERIES_KEY).orderBy("month")


def aggregate_by_calendar_month(
    agg_func: Callable[[Column], Column], value: Column
) -> Column:
    """Aggregate the series' ``value`` per calendar month into an array, January first.

    Partitioning the window by calendar month would sort and buffer the cells a second time.
    """
    monthly_values = (
        when(col("month") % 12 == month_index, value) for month_index in range(12)
    )
    return array(
        *(
            agg_func(column).over(Window.partitionBy(*SERIES_KEY))
            for column in monthly_values
        )
    )


def lag_months(months: int, value_column: str = "value") -> Column:
    """Return the series' value exactly ``months`` months earlier. ``lag`` would ignore gaps."""
    return F.max(value_column).over(series_window().rangeBetween(-months, -months))


def with_monthly_change(cells: DataFrame, value_column: str = "value") -> DataFrame:
    """Add ``change``: the month-over-month difference, null if the previous month is missing."""
    is_consecutive = lag("month").over(series_window()) == col("month") - 1
    change = col(value_column) - lag(value_column).over(series_window())
    return cells.withColumn("change", when(is_consecutive, change))


def yearly_rates(cells: DataFrame) -> DataFrame:
    """Return each cell's year-over-year percent change as ``rate``, dropping null rates."""
    cells_with_base = cells.withColumn("base", lag_months(12))
    rate = percent_change(col("value"), col("base"))
    return cells_with_base.select(*SERIES_KEY, "month", rate.alias("rate")).filter(
        col("rate").isNotNull()
    )

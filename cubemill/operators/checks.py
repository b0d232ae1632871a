"""Data-quality checks.

A check returns a report with a ``passed`` column instead of raising, so one failure does not mask
the others. Use :func:`enforce` to raise on a failing report.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

from cubemill.functions.timecodes import is_monthly
from cubemill.operators.cells import is_test_row
from cubemill.scope import INDEX_MEASURE, MIN_ROWS, PRICE_INDEX, Scope

_MAX_REPORTED_FAILURES = 10


class CheckFailed(ValueError):
    """Raised when data fails a check or violates a table constraint."""


@dataclass(frozen=True)
class Expectation:
    """A row-level condition (``holds``), optionally limited to the rows matching ``applies``."""

    holds: Column
    applies: Column | bool = True


def enforce(report: DataFrame, error_class: type[CheckFailed] = CheckFailed) -> None:
    """Raise if any check in ``report`` failed, listing the first few failures."""
    failures = report.filter(~col("passed")).drop("passed").take(_MAX_REPORTED_FAILURES)
    if failures:
        messages = (
            ", ".join(f"{name}={value}" for name, value in failure.asDict().items())
            for failure in failures
        )
        raise error_class("failed checks: " + "; ".join(messages))


def min_rows(cells: DataFrame, threshold: int = MIN_ROWS) -> DataFrame:
    """Check for at least ``threshold`` cells, excluding test rows, and return a one-row report."""
    return _min_rows_report(
        cells.filter(~is_test_row()).agg(count("*").alias("observed")), threshold
    )


def check_not_null(df: DataFrame, columns: Sequence[str], table_name: str) -> DataFrame:
    """Return one row per column with its null count, computed in a single scan."""
    return _null_report(df.agg(*_null_counts(columns)), columns, table_name)


def check_min_rows_and_not_null(
    cells: DataFrame, threshold: int, columns: Sequence[str], table_name: str
) -> tuple[DataFrame, DataFrame]:
    """Eagerly compute the :func:`min_rows` and :func:`check_not_null` reports in a single scan."""
    observed = count_if(~is_test_row()).alias("observed")
    arrow_counts = cells.agg(observed, *_null_counts(columns)).toArrow()
    counts = cells.sparkSession.createDataFrame(arrow_counts)
    return _min_rows_report(counts, threshold), _null_report(
        counts, columns, table_name
    )


def _min_rows_report(counts: DataFrame, threshold: int) -> DataFrame:
    return counts.select(
        lit("min_rows").alias("check_name"),
        "observed",
        lit(threshold).cast("bigint").alias("threshold"),
        (col("observed") >= threshold).alias("passed"),
    )


def _null_counts(columns: Sequence[str]) -> list[Column]:
    null_counts = (count_if(col(name).isNull()).alias(name) for name in columns)
    return [count("*").alias("checked_rows"), *null_counts]


def _null_report(
    counts: DataFrame, columns: Sequence[str], table_name: str
) -> DataFrame:
    return counts.unpivot(
        "checked_rows", list(columns), "column_name", "null_rows"
    ).select(
        lit(table_name).alias("table_name"),
        "column_name",
        "checked_rows",
        "null_rows",
        (col("null_rows") == 0).alias("passed"),
    )


def check_unique_key(df: DataFrame, keys: Sequence[str], table_name: str) -> DataFrame:
    """Check that ``df`` is unique on ``keys`` and return a one-row report."""
    duplicate_key_count = count_if(col("count") > 1)
    key_counts = df.groupBy(*keys).count()
    return key_counts.agg(
        lit(table_name).alias("table_name"),
        duplicate_key_count.alias("repeated_keys"),
        (duplicate_key_count == 0).alias("passed"),
    )


def evaluate_expectations(
    df: DataFrame, expectations: Mapping[str, Expectation], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group and expectation from a single scan. Null conditions fail."""

    def build_result(name: str, expectation: Expectation) -> Column:
        applies = lit(expectation.applies)
        failed_count = count_if(applies & ~expectation.holds.eqNullSafe(True))
        return struct(
            lit(name).alias("check_name"),
            count_if(applies).alias("checked_rows"),
            failed_count.alias("failed_rows"),
            (failed_count == 0).alias("passed"),
        )

    results = array(
        *(build_result(name, expectation) for name, expectation in expectations.items())
    )
    return df.groupBy(*by).agg(results.alias("tallies")).select(*by, inline("tallies"))


def expectation_suite(
    cells: DataFrame, scope: Scope = PRICE_INDEX, max_index_value: int = 500
) -> DataFrame:
    """Check per dataset that codes are in ``scope``, periods monthly and index values in range."""
    value = col("value")
    expectations = {
        "accepted_measure": Expectation(Scope(measures=scope.measures).keeps()),
        "accepted_area": Expectation(Scope(areas=scope.areas).keeps()),
        "accepted_category": Expectation(Scope(categories=scope.categories).keeps()),
        "time_format": Expectation(is_monthly()),
        "value_range": Expectation(
            holds=(value > 0) & (value <= max_index_value),
            applies=(col("tab_code") == INDEX_MEASURE) & value.isNotNull(),
        ),
    }
    return evaluate_expectations(
        cells.filter(~is_test_row()), expectations, by=["dataset_id"]
    )

"""Helpers for small array columns, such as the monthly values of one series."""

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    get,
    lit,
    shiftright,
    sort_array,
    sqrt,
    transform,
    try_divide,
)


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating an expensive ``expr`` only once even if it is reused."""
    return transform(array(expr), func)[0]


def array_median(values: Column) -> Column:
    """Return the median of an array without nulls, or null if it is empty. Exact for decimals."""

    def median_of_sorted(sorted_values: Column) -> Column:
        size = F.size(sorted_values)
        lower, upper = (
            get(sorted_values, shiftright(position, 1)) for position in (size - 1, size)
        )
        return (lower + upper) * lit(Decimal("0.5"))

    return evaluate_once(sort_array(values), median_of_sorted)


def array_sum(values: Column) -> Column:
    """Return the sum of an array without nulls as a double."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def is_non_constant(values: Column) -> Column:
    """Return whether the array has more than one distinct value."""
    return array_min(values) < array_max(values)


def standardise(values: Column) -> Column:
    """Mean-centre an array and scale it to unit L2 norm. A constant array yields null elements."""

    def centre(arr: Column) -> Column:
        mean_expr = array_sum(arr) / F.size(arr)
        return evaluate_once(mean_expr, lambda mean: transform(arr, lambda x: x - mean))

    def normalise(arr: Column) -> Column:
        norm = sqrt(array_sum(transform(arr, lambda x: x * x)))
        scale = try_divide(lit(1.0), norm)
        return evaluate_once(scale, lambda factor: transform(arr, lambda x: x * factor))

    # Subtract the minimum before casting to preserve small differences between large decimals.
    shifted = evaluate_once(
        array_min(values), lambda minimum: transform(values, lambda x: x - minimum)
    )
    return evaluate_once(
        evaluate_once(shifted.cast("array<double>"), centre), normalise
    )

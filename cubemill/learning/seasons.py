"""Estimate the seasonal baseline of a series, which the other models use as a reference.

A series' *seasonal steps* are its median month-over-month changes for each calendar month. They
capture both seasonality and drift, and are robust to data entry errors and one-off level shifts.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    coalesce,
    col,
    collect_list,
    get,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from cubemill.functions.arrays import array_median, array_sum, evaluate_once
from cubemill.functions.timecodes import calendar_year
from cubemill.schemas import SERIES_KEY

SeasonalStepsFn = Callable[[Column], Column]


def collect_histories(df: DataFrame) -> DataFrame:
    """Return one row per series, with its non-key columns in a chronological ``history`` array."""
    value_cols = [name for name in df.columns if name not in (*SERIES_KEY, "month")]
    sorted_history = sort_array(collect_list(struct("month", *value_cols)))
    return df.groupBy(*SERIES_KEY).agg(sorted_history.alias("history"))


def monthly_changes(history: Column) -> Column:
    """Return each month-over-month ``change`` in a history with its calendar month, ``season``."""

    def compute_change(obs: Column, index: Column) -> Column:
        previous = get(history, index - 1)
        change = when(
            previous["month"] == obs["month"] - 1, obs["value"] - previous["value"]
        )
        season = obs["month"] % 12
        return when(
            change.isNotNull(), struct(season.alias("season"), change.alias("change"))
        )

    return array_compact(transform(history, compute_change))


def median_steps(history: Column) -> Column:
    """Return the twelve seasonal steps as exact decimals, January first; null where unobserved."""
    return evaluate_once(
        monthly_changes(history),
        lambda changes: _aggregate_by_season(changes, array_median),
    )


def cautious_steps(history: Column) -> Column:
    """Like :func:`median_steps`, but avoid mistaking level shifts for seasonality in short series.

    A calendar month observed at most once uses the series' overall median change. A month observed
    twice uses whichever of its changes is closer to that median.
    """

    def estimate_steps(changes: Column, overall_median: Column) -> Column:
        def estimate_step(samples: Column) -> Column:
            closest = array_min(
                transform(samples, lambda x: array(F.abs(x - overall_median), x))
            )
            num_years = size(samples)
            estimate = when(num_years > 2, array_median(samples)).when(
                num_years == 2, closest[1]
            )
            return coalesce(estimate, overall_median)

        return _aggregate_by_season(
            changes, lambda samples: evaluate_once(samples, estimate_step)
        )

    def estimate_with_fallback(changes: Column) -> Column:
        overall_median = zeroifnull(array_median(changes["change"]).cast("double"))
        return evaluate_once(
            overall_median, lambda median: estimate_steps(changes, median)
        )

    return evaluate_once(monthly_changes(history), estimate_with_fallback)


def _aggregate_by_season(changes: Column, agg_fn: Callable[[Column], Column]) -> Column:
    return transform(
        sequence(lit(0), lit(11)),
        lambda season: agg_fn(
            F.filter(changes, lambda x: x["season"] == season)["change"]
        ),
    )


def seasonal_baseline(
    history: Column, steps_fn: SeasonalStepsFn = median_steps
) -> Column:
    """Return the expected cumulative change since the previous December for each calendar month.

    Missing seasonal steps are filled with the median step.
    """

    def accumulate_steps(steps: Column) -> Column:
        median_step = zeroifnull(array_median(array_compact(steps)))
        return evaluate_once(
            transform(steps, lambda step: coalesce(step, median_step)),
            lambda filled: transform(
                filled, lambda _, i: array_sum(F.slice(filled, 1, i + 1))
            ),
        )

    return evaluate_once(steps_fn(history).cast("array<double>"), accumulate_steps)


def seasonal_change(baseline: Column, start_month: Column, end_month: Column) -> Column:
    """Return the expected change between two month numbers, given a :func:`seasonal_baseline`."""
    year_diff = calendar_year(end_month) - calendar_year(start_month)
    return (
        year_diff * baseline[11] + baseline[end_month % 12] - baseline[start_month % 12]
    )


def with_residuals(
    histories_df: DataFrame, steps_fn: SeasonalStepsFn = median_steps
) -> DataFrame:
    """Explode :func:`collect_histories` output, adding a baseline (``usual``) and ``residual``."""
    baselines_df = histories_df.select(
        *SERIES_KEY,
        "history",
        seasonal_baseline(col("history"), steps_fn).alias("year"),
        col("history")[0]["month"].alias("start"),
    )
    expected = seasonal_change(col("year"), col("start"), col("month"))
    return (
        baselines_df.select(*SERIES_KEY, "year", "start", inline("history"))
        .withColumns({"usual": expected, "residual": col("value") - expected})
        .drop("year", "start")
    )

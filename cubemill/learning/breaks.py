"""Detect structural breaks in the level or trend of each price series."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    exists,
    get,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    median,
    shiftright,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from cubemill.functions.arrays import array_median
from cubemill.learning.seasons import cautious_steps, collect_histories, with_residuals
from cubemill.operators.series import (
    series_window,
    get_non_null_index_rows,
    aggregate_by_calendar_month,
    period_column,
)
from cubemill.schemas import SERIES_KEY

# Converts a median absolute deviation (MAD) to a standard deviation for normally distributed data.
_MAD_SCALE_FACTOR = 1.4826
# Values are published to one decimal place, so smaller noise is indistinguishable from zero.
_MIN_NOISE = 0.1
# Minimum degrees of freedom left after the seasonal fit for a reliable noise estimate.
_MIN_FREE_DIFFS = 6
# Three of the five observations on each side must confirm a shift, or both if there are only two.
_LEVEL_CELLS = 5
_AGREEING_CELLS = 3
_FEWEST_CELLS = 2
_TREND_MONTHS = 18
_MIN_TREND_DIFFS = 12


def structural_breaks(
    raw_df: DataFrame, level_threshold: float = 8.0, trend_threshold: float = 5.0
) -> DataFrame:
    """Return one row per structural break, dated to the first month of the new level or trend.

    Breaks are detected in the residuals after removing seasonality and drift.

    * ``level``: a residual difference of at least ``level_threshold`` times the series' noise,
      confirmed by up to five observations on each side to exclude outliers. ``shift`` is in index
      points.
    * ``trend``: the month where the non-outlier differences of the 18 months before and after
      diverge most, by at least ``trend_threshold`` standard errors. ``shift`` is in points per month.

    Each series uses whatever observations it has. A level break needs two on each side. A trend
    break needs a year on each side, since a shorter trend is indistinguishable from seasonality.
    The seasonal effect is unknown for a calendar month observed only once, so a difference there
    must be large relative to all of the series' differences and must not reverse within a year.
    """
    diffs_df = _with_residual_diffs(
        with_residuals(
            collect_histories(get_non_null_index_rows(raw_df)), cautious_steps
        )
    )
    inlier_slope = when(col("size") < level_threshold, col("move") / col("months"))
    level, trend = col("level"), col("trend")
    candidates_df = (
        _with_window_stats(diffs_df.withColumn("ordinary", inlier_slope))
        .withColumns(
            {
                "level": _detect_level_break(level_threshold),
                "trend": _detect_trend_break(trend_threshold),
            }
        )
        .filter(level.isNotNull() | trend.isNotNull())
    )
    rank_key = struct(trend["score"], col("month"))
    max_rank_key = F.max(rank_key).over(
        series_window().rangeBetween(-_TREND_MONTHS, _TREND_MONTHS)
    )
    peaks_df = candidates_df.withColumn("trend", when(rank_key == max_rank_key, trend))
    return peaks_df.select(
        *SERIES_KEY, period_column(), inline(array_compact(array(level, trend)))
    )


def _with_residual_diffs(df: DataFrame) -> DataFrame:
    """Add the residual's first difference (``move``) and its noise-scaled magnitude (``size``)."""

    def lag_diff(column: str) -> Column:
        return col(column) - lag(column).over(series_window())

    full_window = Window.partitionBy(*SERIES_KEY)
    diffs_df = df.withColumns(
        {
            "months": lag_diff("month"),
            "move": lag_diff("residual"),
            "change": lag_diff("value").cast("double"),
            "season": col("month") % 12,
        }
    ).withColumns(
        {
            "years_seen": aggregate_by_calendar_month(count_if, col("months") == 1)[
                col("season")
            ],
            "drift": median(col("change") / col("months")).over(full_window),
        }
    )

    # The standard deviation of a random walk grows with the square root of elapsed time.
    deviation = F.abs("move") / sqrt("months")
    unadjusted_deviation = F.abs(col("change") - col("drift") * col("months")) / sqrt(
        "months"
    )
    # Each calendar month's seasonal step was fitted to one difference, biasing that one towards zero.
    sorted_deviations = sort_array(
        collect_list(when(_has_seasonal_history(), deviation)).over(full_window)
    )
    fitted_count = size(
        collect_set(when(_has_seasonal_history(), col("season"))).over(full_window)
    )
    deviations_df = diffs_df.withColumns(
        {
            "strays": sorted_deviations,
            "fitted": fitted_count,
            "with_season": median(unadjusted_deviation).over(full_window),
        }
    )
    degrees_of_freedom = size("strays") - col("fitted")
    adjusted_mad = get("strays", col("fitted") + shiftright(degrees_of_freedom, 1))
    mad = least(
        when(
            _has_seasonal_history() & (degrees_of_freedom >= _MIN_FREE_DIFFS),
            adjusted_mad,
        ),
        "with_season",
    )
    noise = greatest(mad * _MAD_SCALE_FACTOR, lit(_MIN_NOISE))
    return deviations_df.withColumn("size", deviation / noise).drop("strays")


def _has_seasonal_history() -> Column:
    return col("years_seen") > 1


def _with_window_stats(df: DataFrame) -> DataFrame:
    """Add the residuals and aggregates of non-outlier differences before and after each row."""

    def collect_residuals(offsets: range) -> Column:
        neighbours = (
            lead("residual", offset).over(series_window()) for offset in offsets
        )
        return array_compact(array(*neighbours))

    def aggregate_diffs(start: int, end: int) -> Column:
        window = series_window().rangeBetween(start, end)
        diff = col("ordinary")
        aggs = {"count": count(diff), "sum": F.sum(diff), "squares": F.sum(diff * diff)}
        return struct(*(agg.over(window).alias(name) for name, agg in aggs.items()))

    within_year_window = series_window().rangeBetween(-11, 11)
    return df.withColumns(
        {
            "moves_nearby": collect_list("move").over(within_year_window),
            "residuals_before": collect_residuals(range(-_LEVEL_CELLS, 0)),
            "residuals_after": collect_residuals(range(_LEVEL_CELLS)),
            "moves_before": aggregate_diffs(-_TREND_MONTHS, -1),
            "moves_after": aggregate_diffs(0, _TREND_MONTHS - 1),
        }
    )


def _detect_level_break(min_score: float) -> Column:
    before = col("residuals_before")
    after = col("residuals_after")
    diff = col("move")
    shift = array_median(after) - array_median(before)
    midpoint = col("residual") - diff / 2

    def confirms_shift(residuals: Column, direction: int) -> Column:
        support_count = size(
            F.filter(
                residuals, lambda residual: (residual - midpoint) * diff * direction > 0
            )
        )
        has_full_support = (support_count == size(residuals)) & (
            support_count >= _FEWEST_CELLS
        )
        return (support_count >= _AGREEING_CELLS) | has_full_support

    def is_similar_to_diff(other: Column) -> Column:
        return try_divide(other, diff).between(0.5, 2)

    is_persistent = (
        confirms_shift(before, -1)
        & confirms_shift(after, 1)
        & is_similar_to_diff(shift)
    )
    may_be_seasonal = ~_has_seasonal_history() & exists(
        "moves_nearby", lambda other: is_similar_to_diff(-other)
    )
    confirmed_break = when(
        is_persistent & ~may_be_seasonal, _break_struct("level", shift, col("size"))
    )
    return when(col("size") >= min_score, confirmed_break)


def _detect_trend_break(min_score: float) -> Column:
    def estimate_slope_and_variance(stats: Column) -> tuple[Column, Column]:
        diff_count = when(stats["count"] >= _MIN_TREND_DIFFS, stats["count"])
        slope = stats["sum"] / diff_count
        variance = stats["squares"] / diff_count - F.pow(slope, 2)
        return slope, greatest(variance, lit(_MIN_NOISE**2)) / (diff_count - 1)

    slope_before, variance_before = estimate_slope_and_variance(col("moves_before"))
    slope_after, variance_after = estimate_slope_and_variance(col("moves_after"))
    score = F.abs(slope_after - slope_before) / sqrt(variance_before + variance_after)
    return when(
        score >= min_score, _break_struct("trend", slope_after - slope_before, score)
    )


def _break_struct(kind: str, shift: Column, score: Column) -> Column:
    return struct(
        lit(kind).alias("break_kind"), shift.alias("shift"), score.alias("score")
    )

"""Impute suppressed values from a series' own history and the same category in other areas."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    regexp_extract_all,
    size,
    struct,
    when,
    zeroifnull,
)

from cubemill.functions.arrays import array_median
from cubemill.learning.seasons import collect_histories, with_residuals
from cubemill.operators.series import series_window, get_index_rows, period_column
from cubemill.schemas import SERIES_KEY

_HOLD_OUT_EVERY = 11
# A value that deviates from its neighbours by more than this fraction of itself is treated as a
# data entry error.
_OUTLIER_THRESHOLD = 0.25
# Shrinks the peer adjustment towards zero unless the number of peer areas is well above this.
_PEER_SHRINKAGE = 2


def held_out() -> Column:
    """Flag every eleventh month of each series as holdout, offset by the area code's digit sum."""
    digits = regexp_extract_all("area_code", lit("[0-9]"), 0).cast("array<int>")
    offset = aggregate(digits, lit(0), lambda acc, digit: acc + digit)
    return (col("month") + 1 + offset) % _HOLD_OUT_EVERY == 0


def impute(
    raw_df: DataFrame, hide: Column | bool = False, min_observations: int = 24
) -> DataFrame:
    """Impute null index values in series with at least ``min_observations`` unmasked values.

    Values for which ``hide`` is true are masked from the model and imputed too, for evaluation;
    the originals are returned as ``actual_value``. Each estimate is the sum of the seasonal
    baseline, a linear interpolation of the nearest residuals, and a peer adjustment based on the
    interpolation errors of other areas in the same dataset, category and month.
    """
    is_masked = lit(hide)
    masked_df = get_index_rows(raw_df).withColumns(
        {
            "actual_value": when(is_masked, col("value")),
            "value": when(~is_masked, col("value")),
        }
    )
    num_observed = size(array_compact("history.value"))
    interpolated_df = _with_interpolated_residual(
        with_residuals(
            collect_histories(masked_df).filter(num_observed >= min_observations)
        )
    )

    peer_window = Window.partitionBy("dataset_id", "category_code", "month")
    peer_errors = collect_list(col("anchor") - col("between")).over(peer_window)
    num_peers = size("surprises")
    peer_adjustment = (
        zeroifnull(array_median(col("surprises")))
        * num_peers
        / (num_peers + _PEER_SHRINKAGE)
    )
    missing_df = interpolated_df.withColumn("surprises", peer_errors).filter(
        col("value").isNull()
    )
    return missing_df.select(
        *SERIES_KEY,
        period_column(),
        "actual_value",
        "previous_value",
        (col("usual") + col("between") + peer_adjustment).alias("imputed_value"),
    )


def _with_interpolated_residual(df: DataFrame) -> DataFrame:
    """Add ``between``, each month's residual interpolated from the neighbouring observations."""

    def get_neighbours(column: str) -> dict[str, Column]:
        return {
            side: expr(f"{function}({column}) IGNORE NULLS").over(series_window())
            for side, function in (("before", "lag"), ("after", "lead"))
        }

    residual = col("residual")
    before = col("before")
    after = col("after")
    local_median = array_median(array_compact(array(before, residual, after)))
    is_outlier = F.abs(residual - local_median) > F.abs("value") * _OUTLIER_THRESHOLD
    point = when(residual.isNotNull(), struct("month", "anchor", "value"))
    slope = (after["anchor"] - before["anchor"]) / (after["month"] - before["month"])
    interpolated = before["anchor"] + slope * (col("month") - before["month"])
    return (
        df.withColumns(get_neighbours("residual"))
        .withColumn("anchor", when(is_outlier, local_median).otherwise(residual))
        .withColumn("point", point)
        .withColumns(get_neighbours("point"))
        .withColumns(
            {
                "between": coalesce(interpolated, before["anchor"], after["anchor"]),
                "previous_value": before["value"],
            }
        )
    )

"""Forecast each price series as a random walk with seasonal drift."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    get,
    lit,
    reverse,
    sequence,
    size,
    transform,
    try_element_at,
)

from cubemill.functions.arrays import array_median
from cubemill.learning.seasons import (
    collect_histories,
    seasonal_change,
    seasonal_baseline,
)
from cubemill.operators.series import get_non_null_index_rows, period_column
from cubemill.schemas import SERIES_KEY

_ANCHORS = 3


def forecast(
    raw_df: DataFrame, origin: date, horizon: int = 6, min_observations: int = 36
) -> DataFrame:
    """Forecast the ``horizon`` months after ``origin`` from the observations up to it.

    A series needs at least ``min_observations`` of these, including one in the origin month. Its
    level is the median of the last three observations, each projected to the origin, so a single
    data entry error does not skew the forecast. ``actual_value`` is the value observed in the
    forecast month, if available.
    """
    origin_month = lit(origin.year * 12 + origin.month - 1)
    index_df = get_non_null_index_rows(raw_df).filter(
        col("month") <= origin_month + horizon
    )
    train_history = col("known")
    baseline = col("year")
    last_obs = try_element_at(train_history, lit(-1))
    projected_values = transform(
        F.slice(reverse(train_history), 1, _ANCHORS),
        lambda obs: obs["value"]
        + seasonal_change(baseline, obs["month"], origin_month),
    )
    fitted_df = (
        collect_histories(index_df)
        .withColumn(
            "known", F.filter("history", lambda obs: obs["month"] <= origin_month)
        )
        .filter(
            (size(train_history) >= min_observations)
            & (last_obs["month"] == origin_month)
        )
        .withColumn("year", seasonal_baseline(train_history))
        .withColumns(
            {"level": array_median(projected_values), "last_value": last_obs["value"]}
        )
    )
    actual = get(F.filter("history", lambda obs: obs["month"] == col("month")), 0)[
        "value"
    ]
    forecast_month = explode(sequence(origin_month + 1, origin_month + horizon))
    return fitted_df.withColumn("month", forecast_month).select(
        *SERIES_KEY,
        period_column(),
        "last_value",
        actual.alias("actual_value"),
        (col("level") + seasonal_change(baseline, origin_month, col("month"))).alias(
            "forecast_value"
        ),
    )

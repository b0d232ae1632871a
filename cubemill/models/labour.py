"""Models that relate prices to monthly labour statistics for the same area."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    explode,
    greatest,
    lead,
    lit,
    sequence,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from cubemill.functions.numbers import finite_or_null
from cubemill.functions.timecodes import is_monthly, month_number, month_start
from cubemill.operators.joins import join_lookup
from cubemill.operators.series import (
    get_non_null_index_rows,
    period_column,
    yearly_rates,
)
from cubemill.schemas import SERIES_KEY

# Measure codes and the all-ages category code in the labour source.
EMPLOYMENT_MEASURE = "1"
UNEMPLOYMENT_MEASURE = "2"
TOTAL_CATEGORY = "000"

MIN_PAIRS = 12


def get_unemployment_rates(labour: DataFrame) -> DataFrame:
    """Return one row per area and ``month`` with a finite ``unemployment_pct``."""
    is_headline = (col("tab_code") == UNEMPLOYMENT_MEASURE) & (
        col("category_code") == TOTAL_CATEGORY
    )
    rates = labour.filter(is_headline & is_monthly()).select(
        "area_code",
        month_number().alias("month"),
        finite_or_null("value").alias("unemployment_pct"),
    )
    return rates.dropna().distinct()


def with_latest_unemployment(raw: DataFrame, labour: DataFrame) -> DataFrame:
    """Join each price observation to its area's latest unemployment rate as of that month.

    Rates are forward-filled until the area's next rate or the last month with prices. This turns
    the as-of join into an equi-join and avoids sorting or grouping the prices by area.
    """
    cells = get_non_null_index_rows(raw)
    last_price_month = cells.agg(F.max("month")).first()[0]
    next_rate_month = lead("month").over(
        Window.partitionBy("area_code").orderBy("month")
    )
    end_month = coalesce(next_rate_month - 1, greatest("month", lit(last_price_month)))
    forward_filled = (
        get_unemployment_rates(labour)
        .withColumns({"labour_period": month_start(col("month")), "until": end_month})
        .withColumn("month", explode(sequence("month", "until")))
        .drop("until")
    )
    return join_lookup(cells, forward_filled, ["area_code", "month"], "left").select(
        *SERIES_KEY,
        period_column(),
        col("value").alias("index_value"),
        "labour_period",
        "unemployment_pct",
    )


def compute_lag_correlations(
    raw: DataFrame, labour: DataFrame, lags: Sequence[int] = (0, 3, 6, 12)
) -> DataFrame:
    """Correlate year-over-year inflation with lagged unemployment for each series and lag."""
    correlation = when(
        _has_variance("rate") & _has_variance("unemployment"), _correlation()
    )
    return _compute_moments(raw, labour, lags).select(
        *SERIES_KEY, "lag_months", "pairs", correlation.alias("correlation")
    )


def fit_price_regressions(raw: DataFrame, labour: DataFrame) -> DataFrame:
    """Fit an OLS regression of year-over-year inflation on same-month unemployment per series."""
    slope = try_divide("covariance", "unemployment_variance")
    moments = _compute_moments(raw, labour, [0]).filter(
        "min_unemployment < max_unemployment"
    )
    return moments.select(
        *SERIES_KEY,
        "pairs",
        slope.alias("slope"),
        (col("mean_rate") - slope * col("mean_unemployment")).alias("intercept"),
        when(_has_variance("rate"), F.pow(_correlation(), 2)).alias("r_squared"),
    )


def _compute_moments(
    raw: DataFrame, labour: DataFrame, lags: Sequence[int]
) -> DataFrame:
    """Compute means, variances, covariance and ranges of the paired rates per series and lag."""
    lagged_unemployment = (
        get_unemployment_rates(labour)
        .withColumn("lag_months", explode(lit(list(lags))))
        .withColumn("month", col("month") + col("lag_months"))
    )
    inflation_rates = yearly_rates(get_non_null_index_rows(raw))
    pairs = join_lookup(inflation_rates, lagged_unemployment, ["area_code", "month"])
    moments = pairs.groupBy(*SERIES_KEY, "lag_months").agg(
        count("*").cast("int").alias("pairs"),
        avg("rate").alias("mean_rate"),
        avg("unemployment_pct").alias("mean_unemployment"),
        var_pop("rate").alias("rate_variance"),
        var_pop("unemployment_pct").alias("unemployment_variance"),
        covar_pop("rate", "unemployment_pct").alias("covariance"),
        F.min("rate").alias("min_rate"),
        F.max("rate").alias("max_rate"),
        F.min("unemployment_pct").alias("min_unemployment"),
        F.max("unemployment_pct").alias("max_unemployment"),
    )
    return moments.filter(col("pairs") >= MIN_PAIRS)


def _has_variance(variable: str) -> Column:
    """Check that the variable is not constant when rounded to nine decimal places."""
    return F.round(f"min_{variable}", 9) < F.round(f"max_{variable}", 9)


def _correlation() -> Column:
    stddev_product = sqrt(col("rate_variance") * col("unemployment_variance"))
    return try_divide("covariance", stddev_product)

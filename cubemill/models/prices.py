"""Per-series price models. Each shuffles the cells once, by series key."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    lead,
    lit,
    max_by,
    sequence,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from cubemill.functions.numbers import exact_mean, percent_change
from cubemill.functions.timecodes import calendar_year, month_start
from cubemill.operators.joins import sort_merge_join, join_lookup
from cubemill.operators.series import (
    series_window,
    get_non_null_index_rows,
    get_index_rows,
    lag_months,
    aggregate_by_calendar_month,
    period_column,
)
from cubemill.schemas import DIMENSIONS, SERIES_KEY

CHANGE_LAGS = {"mom_pct": 1, "yoy_pct": 12}


def change_rates(raw: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year percent changes for each monthly index row."""
    bases = {name: lag_months(lag) for name, lag in CHANGE_LAGS.items()}
    rates = (percent_change(col("value"), col(name)).alias(name) for name in bases)
    value = col("value").alias("index_value")
    return (
        get_index_rows(raw)
        .withColumns(bases)
        .select(*SERIES_KEY, period_column(), value, *rates)
    )


def annual_summary(raw: DataFrame) -> DataFrame:
    """Compute the mean, min and max per series and calendar year, including partial years."""
    year = calendar_year(col("month")).alias("calendar_year")
    return (
        get_index_rows(raw)
        .groupBy(*SERIES_KEY, year)
        .agg(
            count("value").cast("int").alias("months_observed"),
            exact_mean("value").alias("mean_index"),
            F.min("value").alias("min_index"),
            F.max("value").alias("max_index"),
        )
    )


def compute_moving_averages(raw: DataFrame) -> DataFrame:
    """Compute trailing averages over 3 and 12 calendar months. Missing months reduce the count."""
    window_3m = series_window().rangeBetween(-2, 0)
    window_12m = series_window().rangeBetween(-11, 0)
    value = col("value").cast("double")
    return get_non_null_index_rows(raw).select(
        *SERIES_KEY,
        period_column(),
        col("value").alias("index_value"),
        count("*").over(window_3m).cast("int").alias("months_3"),
        avg(value).over(window_3m).alias("mean_3"),
        count("*").over(window_12m).cast("int").alias("months_12"),
        avg(value).over(window_12m).alias("mean_12"),
        F.min("value").over(window_12m).alias("min_12"),
        F.max("value").over(window_12m).alias("max_12"),
    )


def rebase(raw: DataFrame, base_year: int) -> DataFrame:
    """Rebase each series to average 100 in ``base_year``, or null if that year is incomplete."""
    window = Window.partitionBy(*SERIES_KEY)
    base_year_value = when(calendar_year(col("month")) == base_year, col("value"))
    base_mean = when(
        count(base_year_value).over(window) == 12,
        F.sum(base_year_value).over(window).cast("double") / 12,
    )
    rebased = try_divide(col("value").cast("double") * 100, base_mean)
    return get_non_null_index_rows(raw).select(
        *SERIES_KEY,
        period_column(),
        base_mean.alias("base_value"),
        rebased.alias("rebased_value"),
    )


def fill_gaps(raw: DataFrame) -> DataFrame:
    """Linearly interpolate missing months between each series' first and last observations."""
    months_to_next = lead("month").over(series_window()) - col("month")
    delta = (lead("value").over(series_window()) - col("value")).cast("double")
    segments = get_non_null_index_rows(raw).withColumns(
        {"length": coalesce(months_to_next, lit(1)), "rise": coalesce(delta, lit(0.0))}
    )
    step = col("step")
    interpolated = col("value").cast("double") + col("rise") * step / col("length")
    steps = sequence(lit(0), col("length") - 1)
    return segments.withColumn("step", explode(steps)).select(
        *SERIES_KEY,
        month_start(col("month") + step).alias("period"),
        interpolated.alias("filled_value"),
        (step > 0).alias("is_filled"),
    )


def adjust_seasonally(raw: DataFrame) -> DataFrame:
    """Seasonally adjust each series' positive values by classical multiplicative decomposition.

    The trend is a centred 13-month moving average with half-weighted endpoints. Each calendar
    month's seasonal factor is its mean ratio to the trend, normalized so the twelve factors
    average 1. Series without a ratio for all twelve calendar months are excluded.
    """
    window_13m = series_window().rangeBetween(-6, 6)
    window_11m = series_window().rangeBetween(-5, 5)
    centred_mean = (
        F.sum("value").over(window_13m) + F.sum("value").over(window_11m)
    ) / 24
    # Null unless all twelve months have a ratio.
    mean_ratio = sum(col("ratios")[month_index] for month_index in range(12)) / 12
    cells = (
        get_non_null_index_rows(raw)
        .filter(col("value") > 0)
        .withColumn("value", col("value").cast("double"))
        .withColumn("trend", when(count("*").over(window_13m) == 13, centred_mean))
        .withColumn("ratio", col("value") / col("trend"))
        .withColumn("ratios", aggregate_by_calendar_month(avg, col("ratio")))
        .withColumn("seasonal_factor", col("ratios")[col("month") % 12] / mean_ratio)
    )
    adjusted = (col("value") / col("seasonal_factor")).alias("adjusted_value")
    return cells.filter(mean_ratio.isNotNull()).select(
        *SERIES_KEY, period_column(), "trend", "seasonal_factor", adjusted
    )


def build_series_dimension(
    raw: DataFrame, catalog: DataFrame, areas: DataFrame
) -> DataFrame:
    """Build one row per price series with its labels, coverage, longest gap and latest value."""
    observed_month = when(col("value").isNotNull(), col("month"))
    summaries = (
        get_index_rows(raw)
        .groupBy(*SERIES_KEY)
        .agg(
            sort_array(collect_list(observed_month)).alias("months"),
            max_by("value", observed_month).alias("latest_value"),
        )
    )
    category_names = (
        catalog.filter(col("dimension_id") == DIMENSIONS["category_code"])
        .select("dataset_id", col("code").alias("category_code"), "member_name")
        .distinct()
    )
    with_names = sort_merge_join(
        summaries, category_names, ["dataset_id", "category_code"], "left"
    )
    enriched = join_lookup(with_names, areas, ["area_code"], "left")

    months = col("months")
    gaps = transform(
        months, lambda month, i: zeroifnull(get(months, i + 1) - month - 1)
    )
    return enriched.select(
        *SERIES_KEY,
        col("member_name").alias("category_name"),
        "area_name",
        "region_code",
        size(months).alias("months_observed"),
        month_start(array_min(months)).alias("first_period"),
        month_start(array_max(months)).alias("last_period"),
        "latest_value",
        array_max(gaps).alias("longest_gap"),
    )

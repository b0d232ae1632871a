"""Models that aggregate categories within an area: headline index, contributions and breadth."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    median,
    try_divide,
)

from cubemill.cluster import truncate_lineage
from cubemill.operators.joins import sort_merge_join, join_lookup
from cubemill.operators.medians import distributed_median
from cubemill.operators.series import (
    get_non_null_index_rows,
    is_major_group,
    lag_months,
    period_column,
    yearly_rates,
)
from cubemill.schemas import SERIES_KEY

_BASKET_KEY = ("dataset_id", "area_code", "month")
_UNITS_PER_POINT = 10**8


def get_positive_weights(weights: DataFrame) -> DataFrame:
    """Return the deduplicated ``weight`` of each series with a positive expenditure weight."""
    return weights.filter(col("weight") > 0).select(*SERIES_KEY, "weight").distinct()


def weighted_mean() -> Column:
    """Return an aggregate for the mean of ``value`` weighted by ``weight``, using exact sums."""
    return (
        F.sum(_weighted_units(col("value"))).cast("double")
        / F.sum("weight")
        / _UNITS_PER_POINT
    )


def composite_index(raw: DataFrame, weights: DataFrame) -> DataFrame:
    """Compute the headline index per area and month: the major groups' spending-weighted mean."""
    baskets = (
        _join_group_weights(raw, weights)
        .groupBy(*_BASKET_KEY)
        .agg(
            count("*").cast("int").alias("group_count"),
            F.sum("weight").alias("weight_sum"),
            weighted_mean().alias("composite_index"),
        )
    )
    return _with_period(baskets)


def compute_contributions(raw: DataFrame, weights: DataFrame) -> DataFrame:
    """Compute each major group's percentage-point contribution to its area's annual inflation."""
    # With only ten series per dataset and area, the series and basket windows can share a shuffle.
    groups = _join_group_weights(raw, weights).repartition("dataset_id", "area_code")
    with_base = groups.withColumn("base", lag_months(12)).dropna(subset=["base"])
    basket_window = Window.partitionBy(*_BASKET_KEY)
    delta = _weighted_units(col("value") - col("base"))
    units_per_pct = (
        F.sum(_weighted_units(col("base"))).over(basket_window).cast("double") / 100
    )
    return with_base.select(
        *SERIES_KEY,
        period_column(),
        try_divide(delta, units_per_pct).alias("contribution_pts"),
        try_divide(F.sum(delta).over(basket_window), units_per_pct).alias(
            "headline_yoy_pct"
        ),
    )


def inflation_breadth(raw: DataFrame, in_task_categories: int = 1_000_000) -> DataFrame:
    """Count rising and falling categories per area and month, with the exact median annual rate.

    Falls back to a distributed median if any dataset has over ``in_task_categories`` categories.
    """
    cells = get_non_null_index_rows(raw)
    rates = yearly_rates(cells)
    counts = (
        count("*").cast("int").alias("categories"),
        count_if(col("rate") > 0).cast("int").alias("rising"),
        count_if(col("rate") < 0).cast("int").alias("falling"),
    )
    if _get_max_category_count(raw) <= in_task_categories:
        baskets = rates.groupBy(*_BASKET_KEY).agg(
            *counts, median("rate").alias("median")
        )
    else:
        medians = distributed_median(rates, _BASKET_KEY, "rate")
        baskets = sort_merge_join(
            rates.groupBy(*_BASKET_KEY).agg(*counts), medians, _BASKET_KEY
        )
    return _with_period(baskets.withColumnRenamed("median", "median_yoy_pct"))


def _weighted_units(points: Column) -> Column:
    """Return ``weight * points`` as a scaled integer; a decimal product keeps only six places."""
    return col("weight") * (points * _UNITS_PER_POINT).cast("decimal(38,0)")


def _join_group_weights(raw: DataFrame, weights: DataFrame) -> DataFrame:
    groups = get_non_null_index_rows(raw).filter(is_major_group())
    group_weights = truncate_lineage(
        get_positive_weights(weights.filter(is_major_group()))
    )
    return join_lookup(groups, group_weights, SERIES_KEY, salt=False)


def _get_max_category_count(raw: DataFrame) -> int:
    counts = raw.groupBy("dataset_id").agg(
        count_distinct("category_code").alias("categories")
    )
    return counts.agg(F.max("categories")).first()[0] or 0


def _with_period(baskets: DataFrame) -> DataFrame:
    return baskets.withColumn("month", period_column()).withColumnRenamed(
        "month", "period"
    )

"""Cross-area comparison models. Cubes grow by dataset and category, so area cardinality is low."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, row_number, when

from cubemill.functions.numbers import exact_mean, percent_change
from cubemill.operators.joins import join_lookup
from cubemill.operators.series import (
    get_non_null_index_rows,
    is_city,
    period_column,
    yearly_rates,
)
from cubemill.schemas import DIFFERENCE_TYPE, SERIES_KEY

_CROSS_AREA_KEYS = ("dataset_id", "category_code", "month")


def national_gap(raw: DataFrame) -> DataFrame:
    """Compare each city's index with the national index for the same category and month."""
    value = col("value")
    national_value = col("national_value")
    national_expr = F.max(when(~is_city(), value)).over(
        Window.partitionBy(*_CROSS_AREA_KEYS)
    )
    cities = (
        get_non_null_index_rows(raw)
        .withColumn("national_value", national_expr)
        .filter(is_city())
    )
    return cities.select(
        *SERIES_KEY,
        period_column(),
        value.alias("index_value"),
        national_value,
        (value - national_value).cast(DIFFERENCE_TYPE).alias("gap_points"),
        percent_change(value, national_value).alias("gap_pct"),
    )


def rank_cities_by_inflation(raw: DataFrame, top: int = 5) -> DataFrame:
    """Return the ``top`` cities by year-over-year inflation per dataset, category and month.

    Rates are compared at nine decimal places, with ties broken by ascending area code.
    """
    # Repartition once so the per-series and cross-city windows share a single shuffle.
    cities = (
        get_non_null_index_rows(raw)
        .filter(is_city())
        .repartition("dataset_id", "category_code")
    )
    window = Window.partitionBy(*_CROSS_AREA_KEYS).orderBy(
        F.round("rate", 9).desc(), "area_code"
    )
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = yearly_rates(cities).select(
        "dataset_id",
        "category_code",
        period_column(),
        row_number().over(window).alias("city_rank"),
        "area_code",
        col("rate").alias("yoy_pct"),
        count("*").over(unbounded_window).cast("int").alias("ranked_cities"),
    )
    return ranked.filter(col("city_rank") <= top)


def aggregate_by_region(raw: DataFrame, areas: DataFrame) -> DataFrame:
    """Compute the count, mean, min and max of city indexes per region and across all cities."""
    regions = areas.select("area_code", "region_code")
    cities = join_lookup(
        get_non_null_index_rows(raw).filter(is_city()), regions, ["area_code"], "left"
    )
    cities = cities.fillna("unknown", ["region_code"])
    region_keys = [*_CROSS_AREA_KEYS, "region_code"]
    aggregated = cities.groupingSets(
        [region_keys, list(_CROSS_AREA_KEYS)], *region_keys
    ).agg(
        count("*").cast("int").alias("cities"),
        exact_mean("value").alias("mean_index"),
        F.min("value").alias("min_index"),
        F.max("value").alias("max_index"),
    )
    return aggregated.select(
        "dataset_id",
        "category_code",
        period_column(),
        when(col("region_code").isNull(), "all").otherwise("region").alias("grain"),
        coalesce("region_code", lit("all")).alias("region_code"),
        "cities",
        "mean_index",
        "min_index",
        "max_index",
    )

"""Price index calculations over time, across areas and across categories."""

from pyspark.sql import DataFrame, SparkSession

from cubemill.models import areas, baskets, hierarchy, prices
from cubemill.sources.inputs import read_input


def moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' trailing moving averages over 3 and 12 calendar months."""
    return prices.compute_moving_averages(read_input(spark, data_dir, "raw_cells"))


def rebase_index(
    spark: SparkSession, data_dir: str, base_year: int = 2023
) -> DataFrame:
    """Rebase all series to a common base year so they can be compared."""
    return prices.rebase(read_input(spark, data_dir, "raw_cells"), base_year)


def gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill each series' missing months by linear interpolation and flag the filled rows."""
    return prices.fill_gaps(read_input(spark, data_dir, "raw_cells"))


def seasonal_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide each series by its seasonal factors."""
    return prices.adjust_seasonally(read_input(spark, data_dir, "raw_cells"))


def national_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gap between each city's index and the national index."""
    return areas.national_gap(read_input(spark, data_dir, "raw_cells"))


def city_inflation_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five cities by year-over-year inflation for each category."""
    return areas.rank_cities_by_inflation(read_input(spark, data_dir, "raw_cells"))


def composite_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a weighted headline index from the ten major groups per area and month."""
    raw = read_input(spark, data_dir, "raw_cells")
    return baskets.composite_index(raw, read_input(spark, data_dir, "basket_weights"))


def category_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each major group's percentage-point contribution to an area's yearly inflation."""
    raw = read_input(spark, data_dir, "raw_cells")
    return baskets.compute_contributions(
        raw, read_input(spark, data_dir, "basket_weights")
    )


def inflation_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rising and falling categories and compute their median rate per area and month."""
    return baskets.inflation_breadth(read_input(spark, data_dir, "raw_cells"))


def category_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a closure table of category-ancestor pairs for drill-downs and rollups."""
    return hierarchy.build_category_closure(
        read_input(spark, data_dir, "catalog_members")
    )


def hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each parent category from its leaf items and compare with the published value."""
    return hierarchy.roll_up(
        read_input(spark, data_dir, "raw_cells"),
        read_input(spark, data_dir, "catalog_members"),
        read_input(spark, data_dir, "basket_weights"),
    )

"""Published models: staging and intermediate views, and mart tables."""

from pyspark.sql import DataFrame, SparkSession

from cubemill.models import areas, prices, views
from cubemill.plans import builds, loads
from cubemill.queries.scratch import (
    create_input_backed_warehouse,
    create_scratch_warehouse,
)
from cubemill.sources.inputs import read_input
from cubemill.warehouse import Warehouse


def staging_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging view, which adds a parsed date to every raw row."""
    return views.stage_cells(create_input_backed_warehouse(spark, data_dir))


def category_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a pivoted view with one row per area and month and one column per major group."""
    warehouse = create_input_backed_warehouse(spark, data_dir)
    views.stage_cells(warehouse)
    return views.category_pivot(warehouse)


def layered_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all layers from both sources, ending with the annual price and unemployment mart."""
    warehouse = create_input_backed_warehouse(spark, data_dir, labour=True)
    return builds.build_layers(warehouse, read_input(spark, data_dir, "survey_areas"))


def change_rate_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table of index values with monthly and yearly change rates."""
    fact_df = prices.change_rates(read_input(spark, data_dir, "raw_cells"))
    return Warehouse.scratch(spark).publish_table(builds.CHANGE_RATES, fact_df)


def incremental_change_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the change-rate fact table, upsert the feed, and rebuild only the affected months."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    mart = builds.change_rate_mart()
    mart.update(warehouse)
    loads.upsert_cells(warehouse, read_input(spark, data_dir, "cell_feed"))
    mart.update(warehouse)
    return mart.read(warehouse)


def annual_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of annual mean, minimum and maximum values per series."""
    summary_df = prices.annual_summary(read_input(spark, data_dir, "raw_cells"))
    return Warehouse.scratch(spark).publish_table(builds.ANNUAL_INDEX, summary_df)


def series_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the price series dimension table for dashboards."""
    dimension_df = prices.build_series_dimension(
        read_input(spark, data_dir, "raw_cells"),
        read_input(spark, data_dir, "catalog_members"),
        read_input(spark, data_dir, "survey_areas"),
    )
    return Warehouse.scratch(spark).publish_table("marts.series", dimension_df)


def regional_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of city prices aggregated by region and across all cities."""
    raw_df = read_input(spark, data_dir, "raw_cells")
    regions_df = areas.aggregate_by_region(
        raw_df, read_input(spark, data_dir, "survey_areas")
    )
    return Warehouse.scratch(spark).publish_table("marts.regions", regions_df)

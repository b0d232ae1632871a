"""Queries that load monthly labour statistics and relate them to prices."""

from pyspark.sql import DataFrame, SparkSession

from cubemill.models import labour, views
from cubemill.plans.loads import load_labour
from cubemill.queries.scratch import create_input_backed_warehouse
from cubemill.sources.inputs import read_input
from cubemill.warehouse import Warehouse


def labour_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load labour data into a separate raw table and return its staging view."""
    warehouse = Warehouse.scratch(spark)
    load_labour(warehouse, read_input(spark, data_dir, "labour_cells"))
    return views.stage_labour(warehouse)


def indicator_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all price rows joined to the labour indicators on area and month."""
    warehouse = create_input_backed_warehouse(spark, data_dir, labour=True)
    views.stage_cells(warehouse)
    views.stage_labour(warehouse)
    views.labour_indicators(warehouse)
    return views.prices_with_labour(warehouse)


def labour_asof_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each price observation to its area's latest unemployment rate as of that month."""
    raw_df = read_input(spark, data_dir, "raw_cells")
    return labour.with_latest_unemployment(
        raw_df, read_input(spark, data_dir, "labour_cells")
    )


def labour_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each series' yearly inflation with unemployment lagged 0, 3, 6 and 12 months."""
    raw_df = read_input(spark, data_dir, "raw_cells")
    return labour.compute_lag_correlations(
        raw_df, read_input(spark, data_dir, "labour_cells")
    )


def labour_price_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of yearly inflation on area unemployment for each series."""
    raw_df = read_input(spark, data_dir, "raw_cells")
    return labour.fit_price_regressions(
        raw_df, read_input(spark, data_dir, "labour_cells")
    )

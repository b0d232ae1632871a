"""Queries for the rolling window of recent months and for cell lookups."""

from pyspark.sql import DataFrame, SparkSession

from cubemill.operators import rolling
from cubemill.scope import INDEX_MEASURE, Scope
from cubemill.sources.inputs import read_input


def latest_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the latest 60 months in each dataset's code lists."""
    return rolling.get_latest_months(read_input(spark, data_dir, "catalog_members"))


def window_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each dataset's window to detect incomplete windows and non-monthly periods."""
    return rolling.summarize_windows(read_input(spark, data_dir, "catalog_members"))


def request_code_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the code lists to request for each dataset in the next extract."""
    return rolling.build_request_code_lists(
        read_input(spark, data_dir, "catalog_members")
    )


def rolling_window_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price index by area and major group for each dataset's latest 60 months."""
    feed_df = read_input(spark, data_dir, "cell_feed")
    return rolling.get_latest_cells_in_window(
        feed_df, read_input(spark, data_dir, "catalog_members")
    )


def cell_lookup(
    spark: SparkSession,
    data_dir: str,
    tab_code: str = INDEX_MEASURE,
    category_code: str = "0002",
    time_code: str = "2025001212",
) -> DataFrame:
    """Look up one measure, category and month across all datasets and areas."""
    scope = Scope(measures=[tab_code], categories=[category_code], months=[time_code])
    cells_df = read_input(spark, data_dir, "raw_cells").filter(scope.keeps())
    return cells_df.select("dataset_id", "area_code", "value", "value_raw", "loaded_at")

"""Data quality checks. Use ``checks.enforce`` on results with ``passed`` to raise on failure."""

from pyspark.sql import DataFrame, SparkSession

from cubemill.operators import checks, feed_audits, table_audits
from cubemill.schemas import CODES
from cubemill.scope import MIN_ROWS
from cubemill.sources.inputs import read_input


def min_rows_gate(
    spark: SparkSession, data_dir: str, threshold: int = MIN_ROWS
) -> DataFrame:
    """Check that the raw table has enough non-test rows to build the models."""
    return checks.min_rows(read_input(spark, data_dir, "raw_cells"), threshold)


def not_null_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the code and timestamp columns for nulls in the raw table and the feed."""
    raw_results_df, feed_results_df = (
        checks.check_not_null(
            read_input(spark, data_dir, table), [*CODES, timestamp_column], table
        )
        for table, timestamp_column in (
            ("raw_cells", "loaded_at"),
            ("cell_feed", "run_at"),
        )
    )
    return raw_results_df.unionByName(feed_results_df)


def expectation_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each dataset's codes, time format and value range."""
    return checks.expectation_suite(read_input(spark, data_dir, "raw_cells"))


def required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which runs the raw table would reject and which required code is missing."""
    return feed_audits.audit_required_columns(read_input(spark, data_dir, "cell_feed"))


def unique_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate cell keys within each run and flag conflicting duplicates."""
    return feed_audits.repeated_keys(read_input(spark, data_dir, "cell_feed"))


def load_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per run and flag low-volume runs that a table-level check would miss."""
    return feed_audits.load_row_counts(read_input(spark, data_dir, "cell_feed"))


def orphan_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed codes that are missing from their dataset's code lists."""
    feed_df = read_input(spark, data_dir, "cell_feed")
    return feed_audits.find_orphan_codes(
        feed_df, read_input(spark, data_dir, "catalog_members")
    )


def time_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which feed time codes would be staged with a misleading or null date."""
    return feed_audits.audit_time_codes(read_input(spark, data_dir, "cell_feed"))


def missing_value_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values by dataset and placeholder string."""
    return table_audits.missing_values(read_input(spark, data_dir, "raw_cells"))


def load_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report freshness per dataset and measure, flagging those that missed the latest load."""
    return table_audits.audit_load_freshness(read_input(spark, data_dir, "raw_cells"))


def cube_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing combinations of area, category and month in each dataset."""
    return table_audits.cube_gaps(read_input(spark, data_dir, "raw_cells"))


def value_text_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored values that do not match their raw value strings."""
    return table_audits.find_value_text_mismatches(
        read_input(spark, data_dir, "raw_cells")
    )


def published_rate_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the published change rates from the index and flag mismatches."""
    return table_audits.reconcile_published_rates(
        read_input(spark, data_dir, "raw_cells")
    )


def jump_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag monthly changes that are unusually large for their series."""
    return table_audits.jump_outliers(read_input(spark, data_dir, "raw_cells"))


def frozen_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods where a series is constant for at least 12 consecutive observations."""
    return table_audits.find_stale_periods(read_input(spark, data_dir, "raw_cells"))


def period_mean_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile published annual, fiscal and quarterly indices with their monthly means."""
    return table_audits.reconcile_period_means(read_input(spark, data_dir, "raw_cells"))


def unit_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs where a measure's unit changed since the previous run."""
    return feed_audits.detect_unit_changes(read_input(spark, data_dir, "cell_feed"))


def code_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest catalog codes for feed codes with incorrect case, dropped zeros or extra padding."""
    feed_df = read_input(spark, data_dir, "cell_feed")
    return feed_audits.suggest_code_repairs(
        feed_df, read_input(spark, data_dir, "catalog_members")
    )

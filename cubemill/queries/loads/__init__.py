"""Batch loads and table maintenance jobs, each run in its own scratch warehouse."""

import logging
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cubemill.models import views
from cubemill.plans import loads, refresh, upkeep
from cubemill.plans.verdict import refresh_and_validate
from cubemill.queries.scratch import create_scratch_warehouse
from cubemill.sources.inputs import read_input
from cubemill.warehouse import Warehouse
from cubemill.warehouse.dictionary import describe_table
from cubemill.warehouse.layers import CELLS

log = logging.getLogger(__name__)


def warehouse_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a warehouse from existing rows, running twice to demonstrate idempotency."""
    warehouse = Warehouse.scratch(spark)
    existing_df = read_input(spark, data_dir, "raw_cells")
    loads.bootstrap(warehouse, existing_df)
    return loads.bootstrap(warehouse, existing_df).read()


def data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List column types, descriptions and nulls for the raw table and the staging view.

    Both are documented in the catalog while still empty, then read back after the import.
    """
    warehouse = Warehouse.scratch(spark)
    internal_columns = warehouse.raw_cells().layout.bookkeeping
    views.stage_cells(warehouse)
    loads.bootstrap(warehouse, read_input(spark, data_dir, "raw_cells"))
    return describe_table(warehouse, CELLS, internal_columns).union(
        describe_table(warehouse, views.STAGED_CELLS)
    )


def rolling_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monthly load for each dataset's latest landed run and return the raw table."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    refresh.refresh(warehouse, read_input(spark, data_dir, "api_responses"))
    return warehouse.raw_cells().read()


def gated_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, validate, publish and test the staging view; return no rows if the quality gate fails."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    try:
        return refresh.refresh_and_publish(
            warehouse, read_input(spark, data_dir, "api_responses")
        )
    except refresh.QualityGateFailed as exc:
        log.error("nothing was published: %s", exc)
        return spark.sql(views.staged_cells_sql(warehouse)).filter(lit(False))


def refresh_verdict(
    spark: SparkSession,
    data_dir: str,
    load_time: datetime = datetime(2026, 9, 1, tzinfo=timezone.utc),
    retry_after: timedelta = timedelta(minutes=5),
) -> DataFrame:
    """Run the monthly load, retry it, and report which datasets remain stale and why."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    responses_df = read_input(spark, data_dir, "api_responses")
    refresh.refresh(warehouse, responses_df, load_time=load_time)
    return refresh_and_validate(
        warehouse, responses_df, load_time + retry_after
    ).datasets


def keyed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's runs, skipping those with a missing key, and return the raw table."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    loads.load_runs(warehouse, read_input(spark, data_dir, "cell_feed"))
    return warehouse.raw_cells().read()


def range_backfill(
    spark: SparkSession,
    data_dir: str,
    start_month: date = date(2019, 1, 1),
    end_month: date = date(2020, 12, 1),
) -> DataFrame:
    """Backfill a range of months preceding the rolling window and return the raw table."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    loads.backfill(
        warehouse, read_input(spark, data_dir, "cell_feed"), start_month, end_month
    )
    return warehouse.raw_cells().read()


def quarantine_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid feed rows into a new raw table and return the quarantined rows."""
    warehouse = Warehouse.scratch(spark)
    feed_df = read_input(spark, data_dir, "cell_feed")
    loads.load_with_quarantine(
        warehouse, feed_df, read_input(spark, data_dir, "survey_areas")
    )
    return loads.quarantine(warehouse).read()


def sentinel_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the test rows and return the raw table."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    upkeep.purge_test_rows(warehouse)
    return warehouse.raw_cells().read()


def window_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all but each dataset's latest 60 months and return the live and archive tiers."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    upkeep.archive_old_months(warehouse)
    live_df = warehouse.raw_cells().read().withColumn("tier", lit("live"))
    archived_df = (
        warehouse.raw_cells(upkeep.ARCHIVED_CELLS)
        .read()
        .withColumn("tier", lit("archive"))
    )
    return live_df.unionByName(archived_df)

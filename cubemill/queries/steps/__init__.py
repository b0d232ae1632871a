"""Queries that run individual pipeline steps so their output can be inspected."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, count_if, expr, inline

from cubemill.functions import bodies, timecodes
from cubemill.models import labour, views
from cubemill.operators import metadata, responses, rolling, runs, series
from cubemill.operators.cells import (
    to_raw_rows,
    parse_cell_value,
    is_test_row,
    get_latest_cells,
)
from cubemill.operators.joins import join_lookup
from cubemill.plans import builds, loads
from cubemill.queries.scratch import (
    create_input_backed_warehouse,
    create_scratch_warehouse,
)
from cubemill.schemas import CELL_KEY, CODES, RUN_CELL_KEY, RUN_KEY, SERIES_KEY
from cubemill.scope import INDEX_MEASURE, PRICE_INDEX, Scope
from cubemill.sources.inputs import read_input
from cubemill.warehouse import Warehouse
from cubemill.warehouse.layers import CELLS
from cubemill.warehouse.layouts import YEAR_ID


def envelope_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count JSON responses by endpoint and envelope status."""
    classified_df = responses.triage(read_input(spark, data_dir, "api_responses"))
    by_status = classified_df.filter(col("reason") == "status").groupBy(
        "endpoint", "body_status"
    )
    return by_status.agg(count("*").alias("responses"))


def json_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's cursor, reported total and actual cell count."""
    return responses.summarize_pages(read_input(spark, data_dir, "api_responses"))


def empty_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """List runs that load no rows because all of their pages are empty."""
    pages_df = responses.summarize_pages(read_input(spark, data_dir, "api_responses"))
    run_counts_df = pages_df.groupBy(*RUN_KEY).agg(
        count("*").alias("pages"), F.sum("cell_count").alias("cells")
    )
    return run_counts_df.filter(col("cells") == 0).drop("cells")


def object_or_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each dimension's members and flag whether the JSON is a single object or an array."""
    metadata_df = metadata.get_run_metadata(
        read_input(spark, data_dir, "api_responses")
    )
    dimension = col("dimension")
    return metadata.explode_dimensions(metadata_df).select(
        *RUN_KEY,
        "dimension_no",
        "dimension_id",
        dimension["CLASS"].startswith("{").alias("is_lone_object"),
        array_size(bodies.members(dimension)).alias("members"),
    )


def time_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the time members in each run's metadata, from which its window is selected."""
    metadata_df = metadata.get_run_metadata(
        read_input(spark, data_dir, "api_responses")
    )
    time_members_df = metadata_df.select(
        *RUN_KEY, inline(metadata.time_members(col("body")))
    )
    return time_members_df.drop("parent_code")


def monthly_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List catalog time members labelled as months, which are eligible for the rolling window."""
    months_df = rolling.get_monthly_members(
        read_input(spark, data_dir, "catalog_members")
    )
    return months_df.select("dataset_id", "code", "member_name")


def page_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total cells and distinct cell keys across each run's pages."""
    cells_df = responses.flatten_pages(read_input(spark, data_dir, "api_responses"))
    key_counts_df = cells_df.groupBy(*RUN_CELL_KEY).count()
    return key_counts_df.groupBy(*RUN_KEY).agg(
        F.sum("count").alias("cells"), count("*").alias("cell_keys")
    )


def optional_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count landed cells by dataset, measure and unit, keeping null and empty units distinct."""
    cells_df = responses.flatten_pages(read_input(spark, data_dir, "api_responses"))
    return cells_df.groupBy("dataset_id", "tab_code", "unit").agg(
        count("*").alias("cells")
    )


def observation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed, in-scope cells that each valid run supplies to the raw table."""
    responses_df = read_input(spark, data_dir, "api_responses")
    cells_df = runs.get_loadable_cells(
        responses_df, runs.audit_runs(runs.with_headers(responses_df)), PRICE_INDEX
    )
    return cells_df.select(
        *RUN_KEY,
        "cell_no",
        *CODES,
        parse_cell_value().alias("value"),
        "value_raw",
        "unit",
    )


def measure_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the feed to the index measure, excluding published change rates."""
    return _read_feed_in_scope(Scope(measures=PRICE_INDEX.measures), spark, data_dir)


def category_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the feed to the ten major groups, excluding totals and subcategories."""
    return _read_feed_in_scope(
        Scope(categories=PRICE_INDEX.categories), spark, data_dir
    )


def area_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the feed to the national aggregate and the 47 prefectural capitals."""
    return _read_feed_in_scope(Scope(areas=PRICE_INDEX.areas), spark, data_dir)


def lenient_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw value in the feed with its row count and parsed value."""
    feed_df = read_input(spark, data_dir, "cell_feed")
    value_counts_df = feed_df.groupBy("value_raw").agg(
        count("*").alias("delivered_rows")
    )
    return value_counts_df.withColumn("value", parse_cell_value())


def nan_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join monthly unemployment rates to price rows, with NaN and infinity mapped to null."""
    rates_df = labour.get_unemployment_rates(
        read_input(spark, data_dir, "labour_cells")
    )
    prices_df = series.get_index_rows(read_input(spark, data_dir, "raw_cells"))
    joined_df = join_lookup(prices_df, rates_df, ["area_code", "month"], "left")
    return joined_df.select(*SERIES_KEY, series.period_column(), "unemployment_pct")


def load_stamp(
    spark: SparkSession,
    data_dir: str,
    load_time: datetime = datetime(2026, 9, 1, tzinfo=timezone.utc),
) -> DataFrame:
    """Deduplicate the feed into one batch with ``loaded_at`` set to ``load_time`` on every row."""
    batch_df = to_raw_rows(
        get_latest_cells(read_input(spark, data_dir, "cell_feed")), load_time
    )
    return batch_df.select(*CELL_KEY, "value", "value_raw", "unit", "loaded_at")


def layered_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap the warehouse layers and raw table, then count rows per year partition."""
    warehouse = Warehouse.scratch(spark)
    loads.bootstrap(warehouse, read_input(spark, data_dir, "raw_cells"))
    return warehouse.read(CELLS).groupBy(YEAR_ID).agg(count("*").alias("row_count"))


def raw_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the ``raw_cells`` input as the raw table and read it by name."""
    return create_input_backed_warehouse(spark, data_dir).read(CELLS)


def exclude_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table without test rows, as counted by the quality gate."""
    return read_input(spark, data_dir, "raw_cells").filter(~is_test_row())


def delete_where(
    spark: SparkSession, data_dir: str, condition: str = "value > 500"
) -> DataFrame:
    """Delete raw rows matching the SQL ``condition``; rows where it evaluates to null are kept."""
    table = create_scratch_warehouse(spark, data_dir).raw_cells()
    table.delete(expr(condition))
    return table.read()


def time_code_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each dataset's raw rows by the year and month extracted from the time code."""
    date_parts = timecodes.year_part().alias("year_part"), timecodes.month_part().alias(
        "month_part"
    )
    raw_df = read_input(spark, data_dir, "raw_cells")
    return raw_df.groupBy("dataset_id", *date_parts).agg(count("*").alias("row_count"))


def month_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and non-monthly raw rows by dataset and staged period."""
    raw_df = read_input(spark, data_dir, "raw_cells")
    return raw_df.groupBy("dataset_id", timecodes.staged_period().alias("period")).agg(
        count("*").alias("row_count"),
        count_if(~timecodes.is_monthly()).alias("not_monthly"),
    )


def view_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging view, upsert the feed, and return the view, which reflects the upsert."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    views.stage_cells(warehouse)
    loads.upsert_cells(warehouse, read_input(spark, data_dir, "cell_feed"))
    return warehouse.read(views.STAGED_CELLS)


def table_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize a SQL model of each series' latest monthly value as a mart table."""
    warehouse = create_input_backed_warehouse(spark, data_dir)
    views.stage_cells(warehouse)
    model_sql = f"""
        SELECT dataset_id, area_code, category_code,
               max(period) AS period, max_by(index_value, period) AS index_value
        FROM {warehouse.name(views.STAGED_CELLS)}
        WHERE tab_code = '{INDEX_MEASURE}' AND index_value IS NOT NULL AND {timecodes.is_monthly_sql()}
        GROUP BY dataset_id, area_code, category_code
    """
    return warehouse.publish_table("marts.latest_figures", spark.sql(model_sql))


def incremental_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the annual mart, upsert the feed, and rebuild only the affected years."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    mart = builds.annual_mart()
    mart.update(warehouse)
    loads.upsert_cells(warehouse, read_input(spark, data_dir, "cell_feed"))
    mart.update(warehouse)
    return mart.read(warehouse)


def _read_feed_in_scope(scope: Scope, spark: SparkSession, data_dir: str) -> DataFrame:
    feed_df = read_input(spark, data_dir, "cell_feed")
    return feed_df.filter(scope.keeps()).select(
        "feed_id", *RUN_CELL_KEY, "value_raw", "unit"
    )

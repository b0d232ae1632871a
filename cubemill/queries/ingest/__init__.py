"""Ingestion queries that parse landed API responses into cells."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import octet_length, sha2

from cubemill.functions.timecodes import utc_month
from cubemill.operators import metadata, responses
from cubemill.operators.cells import parse_cell_value
from cubemill.plans.upkeep import archive_responses
from cubemill.schemas import CELL_KEY, RESPONSE_KEY
from cubemill.sources.inputs import read_input
from cubemill.sources.landed import LandedResponseReader
from cubemill.warehouse import Warehouse

log = logging.getLogger(__name__)


def response_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each landed response as ok, retryable or fatal, with a reason."""
    return responses.triage(read_input(spark, data_dir, "api_responses"))


def request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's final outcome and elapsed time over at most five attempts."""
    return responses.request_outcomes(read_input(spark, data_dir, "api_responses"))


def dimension_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the members of every dimension in every run's metadata."""
    responses_df = read_input(spark, data_dir, "api_responses")
    return metadata.explode_members(metadata.get_run_metadata(responses_df))


def catalog_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect members added, removed or changed between runs, to keep static code lists current."""
    return metadata.catalog_drift(read_input(spark, data_dir, "api_responses"))


def page_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each data page into typed cells, preserving the raw value strings."""
    return responses.flatten_pages(read_input(spark, data_dir, "api_responses"))


def page_chain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each run's pagination completed and, if not, where it stopped."""
    return LandedResponseReader(read_input(spark, data_dir, "api_responses")).chains()


def paged_source_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cells of all complete runs into one DataFrame and report failed runs."""
    reader = LandedResponseReader(read_input(spark, data_dir, "api_responses"))
    warehouse = Warehouse.scratch(spark)
    report_table = "raw.failed_runs"
    if failed_count := warehouse.publish_table(
        report_table, reader.failed_runs()
    ).count():
        log.warning(
            "%d runs could not be read; see %s",
            failed_count,
            warehouse.name(report_table),
        )
    return reader.read()


def typed_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each feed value as an exact decimal; invalid values become null instead of raising."""
    feed_df = read_input(spark, data_dir, "cell_feed")
    return feed_df.select(
        "feed_id", *CELL_KEY, parse_cell_value().alias("value"), "value_raw", "unit"
    )


def response_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive responses as JSON by month and return each archived body's size and checksum."""
    responses_df = read_input(spark, data_dir, "api_responses")
    archived_df = archive_responses(Warehouse.scratch(spark), responses_df).read()
    return archived_df.select(
        *RESPONSE_KEY,
        utc_month("run_at").alias("run_month"),
        "http_status",
        "received_at",
        octet_length("body").cast("bigint").alias("body_bytes"),
        sha2("body", 256).alias("body_sha256"),
    )

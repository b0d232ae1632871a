"""Command-line interface with one subcommand per job, for schedulers or ``spark-submit``."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from cubemill import schemas
from cubemill.cluster import session_builder, configure_task_size
from cubemill.operators.checks import CheckFailed
from cubemill.operators.rolling import build_request_code_lists
from cubemill.plans import builds, loads, refresh, upkeep, verdict
from cubemill.queries import all_queries
from cubemill.scope import MIN_ROWS, PRICE_INDEX, WINDOW_MONTHS
from cubemill.sources.client import Client, HttpTransport
from cubemill.sources.extract import extract, plan_for_scope
from cubemill.sources.inputs import size_tasks_for
from cubemill.streaming.loads import apply_releases
from cubemill.streaming.runner import read_landing_stream
from cubemill.warehouse import Warehouse

log = logging.getLogger(__name__)

Options = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. Return exit code 1 on a failed data quality check or a failed run."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cubemill").setLevel(logging.INFO)
    spark = session_builder(f"cubemill {options.command}").getOrCreate()
    configure_task_size(spark)
    try:
        options.run(spark, options)
    except CheckFailed as exc:
        log.error("%s", exc)
        return 1
    return 0


def _run_extract(spark: SparkSession, options: Options) -> None:
    """Fetch a run of each dataset from the live service and land every response."""
    if options.catalog:
        plan_df = build_request_code_lists(
            _read_parquet(spark, options.catalog, schemas.CATALOG_MEMBERS_SCHEMA)
        )
    else:
        ids_df = spark.createDataFrame(
            [(dataset_id,) for dataset_id in options.datasets], "dataset_id bigint"
        )
        plan_df = plan_for_scope(ids_df, PRICE_INDEX)
    client = Client(HttpTransport(options.url))
    now = datetime.now(timezone.utc)
    responses_df = extract(
        plan_df, client, options.landing, now, options.months, options.connections
    )
    log.info("landed %d responses under %s", responses_df.count(), options.landing)
    refresh.require_loadable(responses_df, options.max_failed_runs)


def _run_refresh(spark: SparkSession, options: Options) -> None:
    """Load each dataset's newest landed run, gate, publish the staging view and test."""
    responses_df = _read_parquet(spark, options.landing, schemas.API_RESPONSES_SCHEMA)
    refresh.refresh_and_publish(
        _init_warehouse(spark, options),
        responses_df,
        window_months=options.months,
        min_rows=options.min_rows,
        load_time=options.load_time,
        max_failed_runs=options.max_failed_runs,
    )


def _run_staleness_report(spark: SparkSession, options: Options) -> None:
    """Load each dataset's newest landed run, and report which datasets stay stale and why."""
    warehouse = _init_warehouse(spark, options)
    result = verdict.refresh_and_validate(
        warehouse,
        _read_parquet(spark, options.landing, schemas.API_RESPONSES_SCHEMA),
        options.load_time,
        window_months=options.months,
        min_rows=options.min_rows,
    )
    log.info("%s; see %s", result.job_state, warehouse.name(verdict.REFRESH_RESULT))
    result.enforce()


def _run_backlog(spark: SparkSession, options: Options) -> None:
    """Load every landed run that the ledger does not hold yet."""
    responses_df = _read_parquet(spark, options.landing, schemas.API_RESPONSES_SCHEMA)
    refresh.process_backlog(
        _init_warehouse(spark, options), responses_df, window_months=options.months
    )


def _run_stream(spark: SparkSession, options: Options) -> None:
    """Apply the releases that have landed since the last call, as a stream."""
    stream_df = read_landing_stream(
        spark, options.landing, schemas.API_RESPONSES_SCHEMA, options.files_per_batch
    )
    apply_releases(
        _init_warehouse(spark, options), stream_df, window_months=options.months
    )


def _run_import(spark: SparkSession, options: Options) -> None:
    """Set up the warehouse and import existing raw rows."""
    loads.bootstrap(
        _init_warehouse(spark, options),
        _read_parquet(spark, options.cells, schemas.RAW_CELLS_SCHEMA),
    )


def _run_load(spark: SparkSession, options: Options) -> None:
    """Upsert the runs of a feed of cells."""
    feed_df = _read_parquet(spark, options.feed, schemas.CELL_FEED_SCHEMA)
    loads.load_runs(_init_warehouse(spark, options), feed_df, options.load_time)


def _run_backfill(spark: SparkSession, options: Options) -> None:
    """Load a range of months from a feed of cells."""
    warehouse = _init_warehouse(spark, options)
    feed_df = _read_parquet(spark, options.feed, schemas.CELL_FEED_SCHEMA)
    loads.backfill(
        warehouse, feed_df, options.first, options.last, load_time=options.load_time
    )


def _run_marts(spark: SparkSession, options: Options) -> None:
    """Bring the change-rate and yearly marts up to date with the raw table."""
    warehouse = _init_warehouse(spark, options)
    for mart in (builds.change_rate_mart(), builds.annual_mart()):
        mart.update(warehouse)


def _run_purge(spark: SparkSession, options: Options) -> None:
    """Delete the test rows from the raw table."""
    upkeep.purge_test_rows(_init_warehouse(spark, options))


def _run_archive(spark: SparkSession, options: Options) -> None:
    """Move all but each dataset's latest months to the archive."""
    upkeep.archive_old_months(_init_warehouse(spark, options), options.months)


def _run_query(spark: SparkSession, options: Options) -> None:
    """Run a ready-made query, and show its first rows or write them all to a new folder."""
    result_df = all_queries()[options.name](spark, options.data)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cubemill", description="Jobs on statistical cubes."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *path_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for path_option in path_options:
            subparser.add_argument(f"--{path_option}", required=True, metavar="PATH")
        if "warehouse" in path_options:
            subparser.add_argument(
                "--prefix", default="", help="put before each layer's name"
            )
            subparser.add_argument(
                "--buckets", type=int, help="its number of dataset buckets"
            )
        return subparser

    extract_parser = add_command("extract", _run_extract, "landing")
    extract_parser.add_argument(
        "--url", required=True, help="base address of the JSON interface"
    )
    extract_parser.add_argument("--connections", type=int, default=8)
    source_group = extract_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--datasets", type=int, nargs="+", metavar="ID")
    source_group.add_argument("--catalog", metavar="PATH")

    refresh_parser = add_command("refresh", _run_refresh, "warehouse", "landing")
    verdict_parser = add_command(
        "verdict", _run_staleness_report, "warehouse", "landing"
    )
    for command_parser in (refresh_parser, verdict_parser):
        command_parser.add_argument("--min-rows", type=int, default=MIN_ROWS)
    backlog_parser = add_command("backlog", _run_backlog, "warehouse", "landing")
    stream_parser = add_command("stream", _run_stream, "warehouse", "landing")
    stream_parser.add_argument("--files-per-batch", type=int)

    add_command("import", _run_import, "warehouse", "cells")
    load_parser = add_command("load", _run_load, "warehouse", "feed")
    backfill_parser = add_command("backfill", _run_backfill, "warehouse", "feed")
    for flag in ("--first", "--last"):
        backfill_parser.add_argument(
            flag, required=True, type=_parse_month, metavar="YYYY-MM"
        )

    add_command("marts", _run_marts, "warehouse")
    add_command("purge", _run_purge, "warehouse")
    retire_parser = add_command("retire", _run_archive, "warehouse")
    for windowed_parser in (
        extract_parser,
        refresh_parser,
        verdict_parser,
        backlog_parser,
        stream_parser,
        retire_parser,
    ):
        windowed_parser.add_argument(
            "--months", type=int, default=WINDOW_MONTHS, help="window length"
        )
    for failure_limit_parser in (extract_parser, refresh_parser):
        failure_limit_parser.add_argument(
            "--max-failed-runs", type=int, default=0, help="more fail the job"
        )
    for load_time_parser in (
        refresh_parser,
        verdict_parser,
        load_parser,
        backfill_parser,
    ):
        load_time_parser.add_argument(
            "--load-time", type=_parse_timestamp, help='"now" or an ISO time to stamp'
        )
    verdict_parser.set_defaults(load_time="now")

    query_parser = add_command("query", _run_query, "data")
    query_parser.add_argument("name", choices=sorted(all_queries()), metavar="NAME")
    query_parser.add_argument("--output", metavar="PATH")
    return parser


def _parse_month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _parse_timestamp(text: str) -> datetime:
    return datetime.now(timezone.utc) if text == "now" else datetime.fromisoformat(text)


def _read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    size_tasks_for(spark, path)
    return spark.read.schema(schema).parquet(path, recursiveFileLookup=True)


def _init_warehouse(spark: SparkSession, options: Options) -> Warehouse:
    return Warehouse(
        spark, options.warehouse, options.prefix, options.buckets
    ).create_layers()

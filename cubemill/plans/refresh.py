"""Load landed runs into the raw table: monthly refresh, quality gate and backlog processing."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count_if, lit, when, zeroifnull

from cubemill.cluster import cached, truncate_lineage
from cubemill.functions.timecodes import utc_date
from cubemill.models.views import stage_cells
from cubemill.operators import checks
from cubemill.operators.cells import to_raw_rows, last_per_key
from cubemill.operators.joins import sort_merge_join, join_lookup
from cubemill.operators.runs import (
    LOADED,
    audit_runs,
    get_loadable_cells,
    filter_latest_runs,
    with_headers,
)
from cubemill.schemas import CELL_KEY, CODES, RUN_CELL_KEY, RUN_KEY
from cubemill.scope import MIN_ROWS, PRICE_INDEX, WINDOW_MONTHS, Scope
from cubemill.warehouse import KeyedTable, Layout, Warehouse, by_month

log = logging.getLogger(__name__)

REFRESH_PROBLEMS = "raw.refresh_problems"


class QualityGateFailed(checks.CheckFailed):
    """Raised when the raw table has too few rows to be published."""


class RunsFailed(checks.CheckFailed):
    """Raised when some runs could not be fetched or loaded. Other runs are unaffected."""


@dataclass(frozen=True)
class RefreshReport:
    """Refresh metrics. Failed runs and short windows are listed in ``raw.refresh_problems``."""

    loaded_runs: int
    failed_runs: int
    short_windows: int
    fetched_cells: int
    written_rows: int
    missing_values: int


def refresh(
    warehouse: Warehouse,
    responses: DataFrame,
    scope: Scope = PRICE_INDEX,
    window_months: int = WINDOW_MONTHS,
    load_time: datetime | None = None,
) -> RefreshReport:
    """Upsert in-scope cells from the last ``window_months`` of each dataset's latest run.

    Each run is all-or-nothing, and one dataset's failure does not block the others. Cells are
    deduplicated within a run, keeping the last. Rows are timestamped with ``load_time``
    (default: their run time), so reruns are idempotent.
    """
    latest_runs = filter_latest_runs(responses)
    audit = audit_runs(with_headers(latest_runs, window_months))
    cells = last_per_key(
        get_loadable_cells(latest_runs, audit, scope), CELL_KEY, ["cell_no"]
    )
    write_result = warehouse.raw_cells().upsert(
        to_raw_rows(cells, load_time), is_grouped=True
    )

    is_loaded = col("outcome") == LOADED
    has_short_window = is_loaded & (col("months") < window_months)
    runs = audit.runs.withColumn("months", array_size("window")).drop("window")
    warehouse.publish_table(
        REFRESH_PROBLEMS, runs.filter(~is_loaded | has_short_window)
    )
    counts = runs.agg(
        count_if(is_loaded).alias("loaded_runs"),
        count_if(~is_loaded).alias("failed_runs"),
        count_if(has_short_window).alias("short_windows"),
        zeroifnull(F.sum(when(is_loaded, col("chain_cells")))).alias("fetched_cells"),
    ).first()
    report = RefreshReport(
        **counts.asDict(),
        written_rows=write_result.rows,
        missing_values=write_result.nulls["value"],
    )
    log.info("%s", report)
    if report.failed_runs or report.short_windows:
        log.warning(
            "%d runs failed and %d offer fewer than %d months; see %s",
            report.failed_runs,
            report.short_windows,
            window_months,
            warehouse.name(REFRESH_PROBLEMS),
        )
    return report


def refresh_and_publish(
    warehouse: Warehouse,
    responses: DataFrame,
    scope: Scope = PRICE_INDEX,
    window_months: int = WINDOW_MONTHS,
    min_rows: int = MIN_ROWS,
    load_time: datetime | None = None,
    max_failed_runs: int | None = None,
) -> DataFrame:
    """Run the scheduled job: load, check row count, publish the staging view, check for nulls.

    Too few rows raise :class:`QualityGateFailed`; the load is not rolled back, but later steps are
    skipped. A failed null check raises :class:`~cubemill.operators.checks.CheckFailed`. Stale data
    passes both checks, so the job also raises :class:`RunsFailed` at the end if
    ``max_failed_runs`` is set and exceeded. Returns the staging view.
    """
    table = warehouse.create_layers().raw_cells()
    failed_runs = refresh(
        warehouse, responses, scope, window_months, load_time
    ).failed_runs
    required = [*CODES, "loaded_at"]
    count_check, null_checks = checks.check_min_rows_and_not_null(
        table.read(), min_rows, required, table.name
    )
    checks.enforce(count_check, QualityGateFailed)
    staging_view = stage_cells(warehouse)
    checks.enforce(null_checks)
    if max_failed_runs is not None and failed_runs > max_failed_runs:
        require_loaded(warehouse.read(REFRESH_PROBLEMS))
    return staging_view


def require_loadable(responses: DataFrame, max_failed_runs: int = 0) -> None:
    """Raise :class:`RunsFailed` if more than ``max_failed_runs`` landed runs cannot be loaded."""
    require_loaded(audit_runs(with_headers(responses)).runs, max_failed_runs)


def require_loaded(runs: DataFrame, max_failed_runs: int = 0) -> None:
    """Raise :class:`RunsFailed` with each cause if more than ``max_failed_runs`` runs failed."""
    failed = runs.filter(col("outcome") != LOADED)
    causes = sorted(
        failed.groupBy("outcome").agg(F.count("*"), F.min("dataset_id")).collect()
    )
    if sum(count for _, count, _ in causes) > max_failed_runs:
        messages = (
            f"{count} with {cause}, such as dataset {dataset_id}"
            for cause, count, dataset_id in causes
        )
        raise RunsFailed(f"runs failed: {'; '.join(messages)}")


def load_ledger(warehouse: Warehouse) -> KeyedTable:
    """Return the raw-layer audit table that records the outcome of every backlog run."""
    layout = Layout(
        columns="dataset_id bigint, run_at timestamp, outcome string, fetched_cells bigint, "
        "written_rows bigint, missing_values bigint",
        key=RUN_KEY,
        period=by_month(utc_date("run_at")),
        description="How the load of each run ended, and how much it wrote",
    )
    return warehouse.table("raw.load_ledger", layout)


def process_backlog(
    warehouse: Warehouse,
    responses: DataFrame,
    until: datetime | None = None,
    scope: Scope = PRICE_INDEX,
    window_months: int = WINDOW_MONTHS,
) -> DataFrame:
    """Load runs up to ``until`` that are not yet in the ledger, and return the ledger.

    The result matches loading each dataset's runs sequentially, but the table is rewritten only
    once. The ledger is written after the table, so a job that fails between the two writes
    reprocesses those runs idempotently.
    """
    table = warehouse.raw_cells()
    ledger = load_ledger(warehouse)
    if until is not None:
        responses = responses.filter(col("run_at") <= lit(until))
    processed = ledger.read().select(*RUN_KEY)
    pending = join_lookup(responses, processed, RUN_KEY, "left_anti")
    audit = audit_runs(with_headers(pending, window_months))
    cells = last_per_key(
        get_loadable_cells(pending, audit, scope), RUN_CELL_KEY, ["cell_no"]
    )

    with cached(to_raw_rows(cells)) as rows:
        latest = last_per_key(rows, CELL_KEY, ["run_at"])
        table.upsert(
            _drop_superseded_cells(latest, audit.runs, table, processed),
            is_grouped=True,
        )
        counts = rows.groupBy(*RUN_KEY).agg(
            F.count("*").alias("written_rows"),
            count_if(col("value").isNull()).alias("missing_values"),
        )
        runs = audit.runs.withColumnRenamed("chain_cells", "fetched_cells")
        metrics = {
            name: when(col("outcome") == LOADED, zeroifnull(name))
            for name in ("fetched_cells", "written_rows", "missing_values")
        }
        ledger.append(
            sort_merge_join(runs, counts, RUN_KEY, "left").withColumns(metrics)
        )
    return ledger.read()


def _drop_superseded_cells(
    rows: DataFrame, runs: DataFrame, table: KeyedTable, processed_runs: DataFrame
) -> DataFrame:
    """Drop late-arriving cells that a newer run in the ledger has already written."""
    earliest_runs = runs.groupBy("dataset_id").agg(F.min("run_at").alias("earliest"))
    newer_runs = truncate_lineage(
        sort_merge_join(processed_runs, earliest_runs, ["dataset_id"])
        .filter(col("run_at") > col("earliest"))
        .select("dataset_id", col("run_at").alias("loaded_at"))
    )
    if newer_runs.isEmpty():
        return rows
    late_rows = join_lookup(rows, newer_runs, ["dataset_id"], "left_semi")
    join_key = ["dataset_id", "loaded_at"]
    stored_rows = join_lookup(
        table.read_beside(late_rows), newer_runs, join_key, "left_semi"
    )
    stored_versions = stored_rows.select(
        *CELL_KEY, col("loaded_at").alias("overtaken_at")
    )
    is_superseded = (col("overtaken_at") > col("run_at")).eqNullSafe(True)
    return sort_merge_join(rows, stored_versions, CELL_KEY, "left").filter(
        ~is_superseded
    )

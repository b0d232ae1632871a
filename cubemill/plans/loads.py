"""Load jobs for already decoded cells: the feed, existing rows and the labour source."""

import logging
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from cubemill.cluster import cached
from cubemill.functions.numbers import finite_or_null
from cubemill.functions.timecodes import (
    is_monthly,
    monthly_code,
    staged_period,
    utc_date,
)
from cubemill.models.views import LABOUR
from cubemill.operators.cells import (
    to_raw_rows,
    repartition_by_series,
    has_codes,
    get_latest_cells,
)
from cubemill.operators.feed_audits import (
    count_cells,
    get_rejected_cells,
    with_validation_error,
)
from cubemill.operators.joins import join_lookup
from cubemill.schemas import CODE_COLUMNS_DDL, CODES, RUN_CELL_KEY, RUN_KEY, VALUE_TYPE
from cubemill.scope import PRICE_INDEX, Scope
from cubemill.warehouse import KeyedTable, Layout, Warehouse, by_month, by_year

log = logging.getLogger(__name__)

REJECTED_RUNS = "raw.rejected_runs"


@dataclass(frozen=True)
class RunsReport:
    """Metrics from :func:`load_runs`. Rejected runs are listed in ``raw.rejected_runs``."""

    written_rows: int
    rejected_runs: int


@dataclass(frozen=True)
class QuarantineReport:
    """Metrics from :func:`load_with_quarantine`. Every input cell is accepted or rejected."""

    accepted_cells: int
    rejected_cells: int
    written_rows: int


def bootstrap(warehouse: Warehouse, existing: DataFrame) -> KeyedTable:
    """Create the layers and the raw table if missing, and import ``existing`` raw rows.

    Only new keys are inserted, so a rerun never overwrites loaded data.
    """
    table = warehouse.create_layers().raw_cells()
    log.info(
        "%s holds all %d existing rows", table.name, table.insert_new(existing).rows
    )
    return table


def upsert_cells(
    warehouse: Warehouse, feed: DataFrame, load_time: datetime | None = None
) -> int:
    """Upsert the latest record for each cell key and return the number of rows written.

    Every row written, changed or not, is timestamped with ``load_time`` (default: its run time).
    """
    table = warehouse.raw_cells()
    latest_cells = get_latest_cells(repartition_by_series(feed))
    write_result = table.upsert(to_raw_rows(latest_cells, load_time), is_grouped=True)
    log.info("wrote %d rows to %s", write_result.rows, table.name)
    return write_result.rows


def load_runs(
    warehouse: Warehouse, feed: DataFrame, load_time: datetime | None = None
) -> RunsReport:
    """Load the feed's runs, rejecting an entire run if any of its cells is missing a code.

    Applying runs in order leaves the latest record for each key, so a single upsert is enough.
    """
    invalid = (
        feed.filter(~has_codes())
        .groupBy(*RUN_KEY)
        .agg(count("*").alias("rows_without_code"))
    )
    rejected = warehouse.publish_table(REJECTED_RUNS, invalid).select(*RUN_KEY)
    accepted = join_lookup(feed.filter(has_codes()), rejected, RUN_KEY, "left_anti")
    report = RunsReport(upsert_cells(warehouse, accepted, load_time), rejected.count())
    if report.rejected_runs:
        log.warning(
            "rejected %d runs; see %s",
            report.rejected_runs,
            warehouse.name(REJECTED_RUNS),
        )
    return report


def backfill(
    warehouse: Warehouse,
    feed: DataFrame,
    start: date,
    end: date,
    scope: Scope = PRICE_INDEX,
    load_time: datetime | None = None,
) -> int:
    """Load the months from ``start`` to ``end`` inclusive and return the number of rows written.

    Only the year partitions containing those months are read and written.
    """
    if (start.year, start.month) > (end.year, end.month):
        raise ValueError(
            f"the first month, {start:%Y-%m}, is after the last, {end:%Y-%m}"
        )
    in_range = col("time_code").between(
        monthly_code(start.year, start.month), monthly_code(end.year, end.month)
    )
    return upsert_cells(
        warehouse, feed.filter(scope.keeps() & in_range & is_monthly()), load_time
    )


def quarantine(warehouse: Warehouse) -> KeyedTable:
    """Return the quarantine table, which stores rejected cells with their rejection reason."""
    layout = Layout(
        columns=f"feed_id bigint, dataset_id bigint, run_at timestamp, {CODE_COLUMNS_DDL}, "
        "value_raw string, reason string",
        key=["feed_id"],
        period=by_month(utc_date("run_at")),
        description="Delivered cells that were not loaded, each with the reason",
    )
    return warehouse.table("raw.quarantine", layout)


def quarantine_cells(warehouse: Warehouse, rejected: DataFrame) -> int:
    """Deduplicate and quarantine rejected cells with their ``reason``, and return their count."""
    with cached(
        rejected.select("feed_id", *RUN_CELL_KEY, "value_raw", "reason").distinct()
    ) as cells:
        return quarantine(warehouse).insert_new(cells).rows


def load_with_quarantine(
    warehouse: Warehouse, feed: DataFrame, areas: DataFrame
) -> QuarantineReport:
    """Load valid cells and quarantine invalid ones instead of rejecting entire runs."""
    cells = with_validation_error(feed, areas)
    rejected_count = quarantine_cells(warehouse, get_rejected_cells(cells))
    written_count = upsert_cells(warehouse, cells.filter(col("fault").isNull()))
    report = QuarantineReport(
        count_cells(feed) - rejected_count, rejected_count, written_count
    )
    log.info("%s", report)
    return report


def load_labour(warehouse: Warehouse, labour: DataFrame) -> int:
    """Upsert a labour extract into its raw table, with NaN as null, and return the row count."""
    layout = Layout(
        columns=f"{CODE_COLUMNS_DDL}, value {VALUE_TYPE}, value_raw string, unit string",
        key=CODES,
        period=by_year(staged_period()),
        description="Monthly labour figures by measure, area and age group",
    )
    cleaned = labour.withColumn(
        "value", finite_or_null("value").try_cast(VALUE_TYPE)
    ).distinct()
    return warehouse.table(LABOUR, layout).upsert(cleaned).rows

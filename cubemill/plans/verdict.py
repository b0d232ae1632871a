"""Monthly refresh that reports per-dataset results and an overall job status.

Old rows pass every check on the raw table, so a table that looks healthy can still be stale. The
result lists the datasets whose extract failed and when their rows were last loaded.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, nullif, zeroifnull

from cubemill.cluster import truncate_lineage
from cubemill.operators.cells import is_test_row
from cubemill.operators.joins import sort_merge_join
from cubemill.operators.runs import LOADED
from cubemill.plans.refresh import (
    REFRESH_PROBLEMS,
    QualityGateFailed,
    refresh,
    require_loaded,
)
from cubemill.scope import MIN_ROWS, PRICE_INDEX, WINDOW_MONTHS, Scope
from cubemill.warehouse import Warehouse

REFRESH_RESULT = "raw.refresh_verdict"
SUCCEEDED = "succeeded"
EXTRACT_FAILED = "extract_failed"
GATE_FAILED = "gate_failed"


@dataclass(frozen=True)
class RefreshResult:
    """The outcome of a refresh. All counts exclude test rows.

    ``datasets`` has one row per landed dataset: its latest ``run_at``, that run's ``failure`` or
    null, ``stored_rows``, ``refreshed_rows`` (rows with this load's timestamp),
    ``last_loaded_at`` and ``job_state``.
    """

    job_state: str
    table_rows: int
    datasets: DataFrame

    def enforce(self) -> None:
        """Raise an error describing the cause if the job failed."""
        if self.job_state == EXTRACT_FAILED:
            require_loaded(self.datasets.withColumnRenamed("failure", "outcome"))
        if self.job_state == GATE_FAILED:
            raise QualityGateFailed(f"the raw table holds only {self.table_rows} rows")


def refresh_and_validate(
    warehouse: Warehouse,
    responses: DataFrame,
    load_time: datetime,
    scope: Scope = PRICE_INDEX,
    window_months: int = WINDOW_MONTHS,
    min_rows: int = MIN_ROWS,
) -> RefreshResult:
    """Load each dataset's latest run at ``load_time``, then read back and validate the table.

    Valid runs are loaded even if others failed. The job fails if any run failed, or else if the
    table has fewer than ``min_rows`` rows. The report is always published as
    ``raw.refresh_verdict``, and failures are only raised by :meth:`RefreshResult.enforce`.
    """
    failed_runs = refresh(
        warehouse, responses, scope, window_months, load_time
    ).failed_runs
    row_counts = truncate_lineage(
        _count_rows_by_dataset(warehouse.raw_cells().read(), load_time)
    )
    table_rows = row_counts.agg(F.sum("stored_rows")).first()[0] or 0
    state = (
        EXTRACT_FAILED
        if failed_runs
        else GATE_FAILED if table_rows < min_rows else SUCCEEDED
    )

    latest_runs = responses.groupBy("dataset_id").agg(F.max("run_at").alias("run_at"))
    problems = warehouse.read(REFRESH_PROBLEMS).select("dataset_id", "outcome")
    run_outcomes = sort_merge_join(latest_runs, problems, ["dataset_id"], "left")
    datasets = sort_merge_join(run_outcomes, row_counts, ["dataset_id"], "left").select(
        "dataset_id",
        "run_at",
        nullif("outcome", lit(LOADED)).alias("failure"),
        *(zeroifnull(name).alias(name) for name in ("stored_rows", "refreshed_rows")),
        "last_loaded_at",
        lit(state).alias("job_state"),
    )
    return RefreshResult(
        state, table_rows, warehouse.publish_table(REFRESH_RESULT, datasets)
    )


def _count_rows_by_dataset(cells: DataFrame, load_time: datetime) -> DataFrame:
    return (
        cells.filter(~is_test_row())
        .groupBy("dataset_id")
        .agg(
            count("*").alias("stored_rows"),
            count_if(col("loaded_at") == lit(load_time)).alias("refreshed_rows"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )

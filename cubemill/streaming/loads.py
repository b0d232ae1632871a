"""Streaming table loads. Each call processes all available input and returns the updated table.

No watermark is used because historical months are intentionally revised and releases arrive weeks
late. Results are unaffected by duplicates, arrival order, batch boundaries and restarts.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    array_min,
    col,
    lit,
    size,
    struct,
    try_divide,
    when,
)

from cubemill.cluster import truncate_lineage
from cubemill.functions.timecodes import is_monthly, month_part, utc_date, year_part
from cubemill.operators.cells import (
    to_raw_rows,
    parse_cell_value,
    has_codes,
    last_per_key,
    get_latest_cells,
)
from cubemill.operators.joins import join_lookup
from cubemill.operators.runs import (
    HEADER_TYPE,
    audit_runs,
    get_loadable_cells,
    with_headers,
)
from cubemill.plans.builds import annual_mart
from cubemill.plans.loads import quarantine_cells
from cubemill.schemas import (
    API_RESPONSES_SCHEMA,
    CELL_KEY,
    RESPONSE_KEY,
    RUN_KEY,
    SERIES_KEY,
)
from cubemill.scope import INDEX_MEASURE, PRICE_INDEX, WINDOW_MONTHS, Scope
from cubemill.streaming.runner import process_available_batches
from cubemill.warehouse import Layout, Warehouse, by_month

# Enough precision to sum twelve values exactly.
_TOTAL_TYPE = "decimal(30,8)"


def upsert_cells(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Upsert a stream of cells into the raw table, keeping the latest release for each key.

    Cells with a null code are quarantined. The table is the only state: each row stores the run
    and feed ID of its source cell.
    """
    table = warehouse.raw_cells()

    def upsert_batch(batch: DataFrame) -> None:
        quarantine_cells(
            warehouse, batch.filter(~has_codes()).withColumn("reason", lit("null_code"))
        )
        latest_rows = to_raw_rows(get_latest_cells(batch))
        table.upsert(latest_rows, newest_by=["loaded_at", "feed_id"], is_grouped=True)

    process_available_batches(
        feed.drop("footnote", "received_at"), warehouse, "cell_upsert", upsert_batch
    )
    return table.read()


def apply_releases(
    warehouse: Warehouse,
    responses: DataFrame,
    scope: Scope = PRICE_INDEX,
    window_months: int = WINDOW_MONTHS,
) -> DataFrame:
    """Load each run from a response stream into the raw table as soon as the run is complete.

    Responses are buffered in an inbox table with their headers. Each micro-batch re-audits only the
    runs it affects, using headers alone. A run's bodies are decoded once it is complete.
    """
    inbox_layout = Layout(
        columns=f"{API_RESPONSES_SCHEMA}, outcome string, header {HEADER_TYPE}",
        key=RESPONSE_KEY,
        period=by_month(utc_date("run_at")),
        dataset_buckets=warehouse.dataset_buckets,
        description="Streamed responses with their headers, from which runs are judged",
    )
    table = warehouse.raw_cells()
    inbox = warehouse.table("raw.response_inbox", inbox_layout)

    def load_complete_runs(batch: DataFrame) -> None:
        # Replaying a batch is safe: it only appends duplicates, which are deduplicated downstream.
        inbox.append(with_headers(batch, window_months))
        run_keys = truncate_lineage(batch.select(*RUN_KEY).distinct())
        run_responses = join_lookup(
            inbox.read_beside(run_keys), run_keys, RUN_KEY, "left_semi"
        )
        cells = get_loadable_cells(run_responses, audit_runs(run_responses), scope)
        latest_cells = last_per_key(cells, CELL_KEY, ["run_at", "cell_no"])
        table.upsert(
            to_raw_rows(latest_cells), newest_by=["loaded_at"], is_grouped=True
        )

    process_available_batches(responses, warehouse, "releases", load_complete_runs)
    return table.read()


def maintain_annual_mart(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Incrementally update the annual mean, min and max, retracting values that are revised.

    The state for each series and year holds the latest record for each of its twelve months. Each
    micro-batch emits the affected years, which are upserted into the mart.
    """
    mart = annual_mart().table(warehouse, "marts.streamed_annual_index")
    cells = feed.filter(
        has_codes() & (col("tab_code") == INDEX_MEASURE) & is_monthly()
    ).select(
        *SERIES_KEY,
        year_part().alias("calendar_year"),
        month_part().alias("month"),
        struct("run_at", "feed_id", parse_cell_value().alias("value")).alias(
            "delivery"
        ),
    )

    def get_latest_value(month: int) -> Column:
        return F.max(when(col("month") == month, col("delivery")))["value"]

    monthly_values = array_compact(
        array(*(get_latest_value(month) for month in range(1, 13)))
    )
    total = aggregate(
        "figures", lit(0).cast(_TOTAL_TYPE), lambda acc, x: (acc + x).cast(_TOTAL_TYPE)
    )
    values_by_year = cells.groupBy(*mart.layout.key).agg(
        monthly_values.alias("figures")
    )
    annual_stats = values_by_year.withColumns(
        {
            "months_observed": size("figures"),
            "mean_index": try_divide(total.cast("double"), size("figures")),
            "min_index": array_min("figures"),
            "max_index": array_max("figures"),
        }
    )
    process_available_batches(
        annual_stats, warehouse, "annual_mart", partial(mart.upsert, is_grouped=True)
    )
    return mart.read()

"""Validate landed runs and read the cells of the valid ones.

Response bodies are large, so they are read in two passes. The first reduces each response to a
small header during the scan; requests, page chains and runs are validated on headers alone. The
second parses only the pages that are needed.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    exists,
    lit,
    size,
    struct,
    when,
)

from cubemill.cluster import truncate_lineage
from cubemill.functions import bodies
from cubemill.functions.arrays import evaluate_once
from cubemill.operators.chains import traverse_page_chains
from cubemill.operators.joins import sort_merge_join, join_lookup
from cubemill.operators.metadata import metadata_window
from cubemill.operators.responses import classify, resolve_requests, explode_cells
from cubemill.protocol import (
    DATA_ENDPOINT,
    FIRST_POSITION,
    HTTP_OK,
    METADATA_ENDPOINT,
    STATUS_NO_DATA,
    OK,
)
from cubemill.schemas import CODES, RUN_KEY
from cubemill.scope import WINDOW_MONTHS, Scope

COMPLETE = "complete"
LOADED = "loaded"
HEADER_TYPE = (
    "struct<window: array<string>, "
    "page: struct<next_position: bigint, ending: string, cell_count: int, lacks_code: boolean>>"
)
_PAGE_KEY = (*RUN_KEY, "start_position", "attempt")


@dataclass(frozen=True)
class RunAudit:
    """Audit results for a set of runs, derived from their headers.

    ``runs`` has one row per run:

    * ``window``: the time codes to load, null without metadata;
    * ``chain_state``: complete, missing_page, no_values or bad_cursor, with ``stop_position``;
    * ``data_requests``, ``chain_pages``, ``chain_cells`` and ``stray_pages``;
    * ``outcome``: no_metadata, no_months, incomplete_chain, null_code or loaded.

    ``pages`` has one row per reachable page, with its ``attempt`` and ``cells_before``.
    """

    runs: DataFrame
    pages: DataFrame


def filter_latest_runs(df: DataFrame) -> DataFrame:
    """Return the rows of each dataset's latest run."""
    latest_runs = truncate_lineage(
        df.groupBy("dataset_id").agg(F.max("run_at").alias("run_at"))
    )
    return join_lookup(df, latest_runs, RUN_KEY, "left_semi")


def with_headers(responses: DataFrame, window_months: int = WINDOW_MONTHS) -> DataFrame:
    """Add each response's ``outcome`` and the ``header`` used by :func:`audit_runs`."""
    body = col("body")
    endpoint = col("endpoint")
    is_ok = col("outcome") == OK
    is_metadata = (endpoint == METADATA_ENDPOINT) & (
        col("start_position") == FIRST_POSITION
    )
    page_header = evaluate_once(bodies.page(body, CODES), _page_header)
    header = struct(
        when(is_ok & is_metadata, metadata_window(body, window_months)).alias("window"),
        when(is_ok & (endpoint == DATA_ENDPOINT), page_header).alias("page"),
    )
    return classify(responses).withColumn("header", header).drop("result")


def audit_runs(headers: DataFrame) -> RunAudit:
    """Resolve requests, traverse page chains and determine each run's outcome."""
    requests = truncate_lineage(resolve_requests(headers, "header"))
    pages = requests.filter(col("header.page").isNotNull()).select(
        *_PAGE_KEY, "header.page.*"
    )
    reachable_pages = truncate_lineage(traverse_page_chains(pages))

    link = struct(
        "start_position", "next_position", "ending", "cell_count", "lacks_code"
    )
    requests_and_links = requests.select(*RUN_KEY, "endpoint", "header").unionByName(
        reachable_pages.select(*RUN_KEY, link.alias("link")), allowMissingColumns=True
    )
    last_link = F.max("link")
    runs = requests_and_links.groupBy(*RUN_KEY).agg(
        F.max("header.window").alias("window"),
        coalesce(last_link["ending"], lit("missing_page")).alias("chain_state"),
        coalesce(
            last_link["next_position"], last_link["start_position"], lit(FIRST_POSITION)
        ).alias("stop_position"),
        count_if(col("endpoint") == DATA_ENDPOINT).alias("data_requests"),
        count("link").cast("int").alias("chain_pages"),
        coalesce(F.sum("link.cell_count"), lit(0)).alias("chain_cells"),
        (count("header.page") - count("link")).cast("int").alias("stray_pages"),
        bool_or("link.lacks_code").alias("lacks_code"),
    )
    outcome = (
        when(col("window").isNull(), "no_metadata")
        .when(size("window") == 0, "no_months")
        .when(col("chain_state") != COMPLETE, "incomplete_chain")
        .when(col("lacks_code"), "null_code")
        .otherwise(LOADED)
    )
    return RunAudit(
        runs=truncate_lineage(runs.withColumn("outcome", outcome).drop("lacks_code")),
        pages=reachable_pages.select(*_PAGE_KEY, "cells_before"),
    )


def chain_cells(responses: DataFrame, pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the cells in the page chains of ``runs``, with a 1-based ``cell_no`` in chain order.

    Extra columns of ``runs`` are repeated on each cell. Responses are filtered to the required
    pages during the scan, so no other body is sorted or shuffled.
    """
    required_pages = truncate_lineage(sort_merge_join(pages, runs, RUN_KEY))
    data_responses = responses.filter(
        (col("endpoint") == DATA_ENDPOINT) & (col("http_status") == HTTP_OK)
    ).select(*_PAGE_KEY, "body")
    matched = join_lookup(
        data_responses,
        required_pages.select(*_PAGE_KEY),
        _PAGE_KEY,
        "left_semi",
        salt=False,
    )
    cells = explode_cells(
        sort_merge_join(
            matched.dropDuplicates(list(_PAGE_KEY)), required_pages, _PAGE_KEY
        )
    )
    numbered = cells.withColumn("cell_no", col("cells_before") + col("cell_no"))
    return numbered.drop("start_position", "attempt", "cells_before")


def get_loadable_cells(
    responses: DataFrame, audit: RunAudit, scope: Scope
) -> DataFrame:
    """Return the cells of valid runs that are in ``scope`` and in their run's window."""
    valid_runs = audit.runs.filter(col("outcome") == LOADED).select(*RUN_KEY, "window")
    cells = chain_cells(responses, audit.pages, valid_runs)
    in_window = array_contains("window", col("time_code"))
    return cells.filter(scope.keeps() & in_window).drop("window")


def _page_header(page: Column) -> Column:
    cells, next_key = page["cells"], page["next_key"]
    stop_reason = (
        when(cells.isNull() & (col("result.STATUS") != STATUS_NO_DATA), "no_values")
        .when(next_key == 0, COMPLETE)
        .when(next_key <= col("start_position"), "bad_cursor")
    )
    has_null_code = exists(
        cells, lambda cell: reduce(or_, (cell[code].isNull() for code in CODES))
    )
    return struct(
        when(stop_reason.isNull(), next_key).alias("next_position"),
        stop_reason.alias("ending"),
        coalesce(array_size(cells), lit(0)).alias("cell_count"),
        has_null_code.alias("lacks_code"),
    )

"""Maintenance jobs that purge test rows and archive old months and API responses."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, get, lit, sort_array

from cubemill.cluster import truncate_lineage
from cubemill.functions.timecodes import is_monthly, utc_date
from cubemill.operators.cells import is_test_row
from cubemill.operators.joins import join_lookup
from cubemill.schemas import API_RESPONSES_SCHEMA, RESPONSE_KEY
from cubemill.scope import WINDOW_MONTHS
from cubemill.warehouse import KeyedTable, Layout, Warehouse, by_month

log = logging.getLogger(__name__)

ARCHIVED_CELLS = "raw.archived_cells"


def purge_test_rows(warehouse: Warehouse) -> int:
    """Delete test rows from the raw table and return the number deleted."""
    table = warehouse.raw_cells()
    deleted_count = table.delete(is_test_row())
    log.info("deleted %d test rows from %s", deleted_count, table.name)
    return deleted_count


def archive_old_months(warehouse: Warehouse, months: int = WINDOW_MONTHS) -> int:
    """Archive all but each dataset's latest ``months`` and return the number of rows moved.

    Test rows and non-monthly rows are retained. Rows are upserted into the archive first, so
    rerunning an interrupted job neither loses nor duplicates data.
    """
    live = warehouse.raw_cells()
    archive = warehouse.raw_cells(ARCHIVED_CELLS)
    can_expire = ~is_test_row() & is_monthly()
    time_codes_desc = sort_array(collect_set("time_code"), asc=False)
    cutoffs = truncate_lineage(
        live.read()
        .filter(can_expire)
        .groupBy("dataset_id")
        .agg(get(time_codes_desc, months).alias("newest_expired"))
        .dropna()
    )
    is_expired = (can_expire & (col("time_code") <= col("newest_expired"))).eqNullSafe(
        True
    )

    def with_cutoff(rows: DataFrame) -> DataFrame:
        return join_lookup(rows, cutoffs, ["dataset_id"], "left")

    max_cutoff = cutoffs.agg(F.max("newest_expired")).first()[0]
    candidates = live.read().filter(col("time_code") <= lit(max_cutoff))
    write_result = archive.upsert(with_cutoff(candidates).filter(is_expired))
    retained_rows = with_cutoff(live.whole_rows(write_result.partitions)).filter(
        ~is_expired
    )
    live.replace(write_result.partitions, retained_rows)
    log.info("moved %d rows to %s", write_result.rows, archive.name)
    return write_result.rows


def archive_responses(warehouse: Warehouse, responses: DataFrame) -> KeyedTable:
    """Archive deduplicated responses as JSON Lines, partitioned by run month, for later replay.

    The archive is append-only. Its ``read()`` has the same schema as landed responses, so any
    load can be replayed from it.
    """
    layout = Layout(
        columns=API_RESPONSES_SCHEMA,
        key=RESPONSE_KEY,
        period=by_month(utc_date("run_at")),
        description="Every landed response once, for replaying loads",
        file_format="json",
        options={
            "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
            "timeZone": "UTC",
        },
    )
    archive = warehouse.table("raw.archived_responses", layout)
    archive.insert_new(responses.dropDuplicates(list(RESPONSE_KEY)))
    return archive

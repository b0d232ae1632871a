"""Extracting many datasets from the live service, landing every response.

Requests are rows. Tasks make them in waves, each wave is landed, and Spark works out the next wave
from what was landed: metadata first, then each first page, then all the pages that a first page
announces at once. So a large dataset is fetched by many tasks, and no body passes through the
application that submits the job.
"""

import logging
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    explode,
    greatest,
    lit,
    sequence,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cubemill.cluster import truncate_lineage, register_pickle_by_value
from cubemill.operators.joins import sort_merge_join, join_lookup, anti_join
from cubemill.operators.metadata import metadata_window, get_run_metadata
from cubemill.operators.responses import summarize_pages
from cubemill.protocol import DATA_ENDPOINT, FIRST_POSITION, METADATA_ENDPOINT
from cubemill.schemas import API_RESPONSES_SCHEMA, DIMENSIONS
from cubemill.scope import WINDOW_MONTHS, Scope
from cubemill.sources.client import Client

log = logging.getLogger(__name__)

_PAGE_KEY = ("dataset_id", "start_position")


def plan_for_scope(datasets: DataFrame, scope: Scope) -> DataFrame:
    """Build a plan requesting all of ``scope`` for each ``dataset_id``, without a catalogue."""
    code_filters = {
        column: ",".join(codes) for column, codes in scope.code_lists().items()
    }
    filter_columns = {
        f"cd_{dimension}": lit(code_filters.get(column)).cast("string")
        for column, dimension in DIMENSIONS.items()
    }
    return datasets.select("dataset_id").distinct().withColumns(filter_columns)


def extract(
    plan: DataFrame,
    client: Client,
    landing_dir: str,
    run_at: datetime,
    window_months: int = WINDOW_MONTHS,
    max_connections: int = 8,
) -> DataFrame:
    """Extract one run of every dataset in ``plan`` and return the landed responses.

    Responses are written to a new directory under ``landing_dir``. ``plan`` contains code lists
    from :func:`plan_for_scope` or ``rolling.build_request_code_lists``. A null list requests all
    codes. A dataset with an empty list has no codes in scope and is skipped with a warning.

    The months to request come from each dataset's freshly fetched metadata; datasets with no months
    get no data requests. At most ``max_connections`` requests run concurrently, and each connection
    sends its requests ordered by dataset and position. Failed responses are landed like any other;
    runs are validated at load time.
    """
    spark = plan.sparkSession
    plan = _drop_empty_requests(plan)
    run_dir = f"{landing_dir.rstrip('/')}/{run_at:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    round_paths = (f"{run_dir}/wave-{index}" for index in count())

    def read_responses(path: str) -> DataFrame:
        return spark.read.schema(API_RESPONSES_SCHEMA).parquet(
            path, recursiveFileLookup=True
        )

    def fetch_and_land(requests: DataFrame, endpoint: str) -> DataFrame:
        round_path = next(round_paths)
        ordered = requests.repartition(
            max_connections, *_PAGE_KEY
        ).sortWithinPartitions(*_PAGE_KEY)
        _fetch(ordered, client, endpoint, run_at).write.parquet(round_path)
        return read_responses(round_path)

    first_position = lit(FIRST_POSITION).cast("bigint").alias("start_position")
    metadata = get_run_metadata(
        fetch_and_land(plan.select("*", first_position), METADATA_ENDPOINT)
    )
    months = array_join(metadata_window(col("body"), window_months), ",").alias(
        "cd_time"
    )
    joined = sort_merge_join(
        plan.drop("cd_time"), metadata.select("dataset_id", months), ["dataset_id"]
    )
    plan = truncate_lineage(joined).where(col("cd_time") != "")

    pending_pages = plan.select("dataset_id", first_position)
    while not pending_pages.isEmpty():
        requests = join_lookup(pending_pages, plan, ["dataset_id"])
        next_pages = _infer_page_positions(fetch_and_land(requests, DATA_ENDPOINT))
        pending_pages = truncate_lineage(
            anti_join(next_pages, read_responses(run_dir), _PAGE_KEY)
        )
    return read_responses(run_dir)


def _drop_empty_requests(plan: DataFrame) -> DataFrame:
    plan = truncate_lineage(plan)
    is_empty = (
        lit("").isin(col("cd_tab"), col("cd_cat01"), col("cd_area")).eqNullSafe(True)
    )
    num_skipped, example_id = (
        plan.where(is_empty).agg(F.count("*"), F.min("dataset_id")).first()
    )
    if num_skipped:
        log.warning(
            "skipped %d datasets, such as %d, that list no code in scope",
            num_skipped,
            example_id,
        )
    return plan.where(~is_empty)


def _infer_page_positions(responses: DataFrame) -> DataFrame:
    """Return the start positions of subsequent pages.

    A first page yields all remaining positions from its size and total; others yield their cursor.
    """
    pages = summarize_pages(responses)
    position = col("start_position")
    cursor = col("next_key")
    stop = when(position == FIRST_POSITION, greatest(cursor, "total_cells")).otherwise(
        cursor
    )
    next_positions = explode(sequence(cursor, stop, cursor - position)).alias(
        "start_position"
    )
    return (
        pages.where(cursor > position).select("dataset_id", next_positions).distinct()
    )


def _fetch(
    requests: DataFrame, client: Client, endpoint: str, run_at: datetime
) -> DataFrame:
    """Return one row per request attempt. Each task buffers one request's responses at a time."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(API_RESPONSES_SCHEMA))

    def send_request(request: dict) -> Iterator[dict]:
        dataset_id, position = (request[name] for name in _PAGE_KEY)
        code_lists = {
            column: request[f"cd_{dim}"] for column, dim in DIMENSIONS.items()
        }
        code_filters = {
            column: codes for column, codes in code_lists.items() if codes is not None
        }
        for attempt in client.attempts(endpoint, dataset_id, position, code_filters):
            yield {
                **request,
                **attempt._asdict(),
                "run_at": run_at,
                "endpoint": endpoint,
                "attempt": attempt.number,
                "received_at": datetime.now(timezone.utc),
            }

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for request in batch.to_pylist():
                yield pa.RecordBatch.from_pylist(
                    list(send_request(request)), arrow_schema
                )

    register_pickle_by_value()
    return requests.mapInArrow(fetch_partition, API_RESPONSES_SCHEMA)

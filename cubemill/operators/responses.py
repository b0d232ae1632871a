"""Classify landed responses and resolve each request within the retry limit."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_position,
    array_size,
    bit_or,
    coalesce,
    col,
    collect_set,
    expr,
    get,
    inline,
    lit,
    map_from_entries,
    min_by,
    posexplode,
    size,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
)

from cubemill import protocol
from cubemill.functions import bodies
from cubemill.operators.cells import parse_cell_value
from cubemill.protocol import FATAL, MAX_ATTEMPTS, OK, RETRYABLE
from cubemill.schemas import CODES, REQUEST_KEY, RESPONSE_KEY, RUN_KEY

_DETAIL_CHARACTERS = 200


def classify(responses: DataFrame) -> DataFrame:
    """Add ``outcome`` (ok, retryable or fatal) and the body's ``result`` to each response."""
    http_status = col("http_status")
    body_status = col("result.STATUS")
    server_errors = protocol.HTTP_SERVER_ERRORS
    is_retryable = (
        http_status.isNull()
        | (http_status == protocol.HTTP_TOO_MANY_REQUESTS)
        | http_status.between(server_errors[0], server_errors[-1])
        | body_status.isin(*protocol.RETRYABLE_STATUSES)
    )
    result = when(
        http_status == protocol.HTTP_OK, bodies.parse_envelope_result(col("body"))
    )
    outcome = when(is_retryable, RETRYABLE).when(
        body_status.isin(*protocol.OK_STATUSES), OK
    )
    return responses.withColumn("result", result).withColumn(
        "outcome", outcome.otherwise(FATAL)
    )


def triage(responses: DataFrame) -> DataFrame:
    """Return one row per response with its outcome, reason and, if fatal, error detail."""
    reason = (
        when(col("http_status").isNull(), "network")
        .when(col("http_status") != protocol.HTTP_OK, "http")
        .when(col("result").isNull(), "not_json")
        .otherwise("status")
    )
    excerpt = substring("body", 1, _DETAIL_CHARACTERS)
    detail = when(reason == "status", col("result.ERROR_MSG")).otherwise(excerpt)
    classified = classify(responses).select(
        *RESPONSE_KEY,
        "outcome",
        reason.alias("reason"),
        col("result.STATUS").alias("body_status"),
        when(col("outcome") == FATAL, detail).alias("detail"),
    )
    return classified.distinct()


def request_outcomes(responses: DataFrame) -> DataFrame:
    """Return each request's outcome (answered, fatal, lost or exhausted), attempts and timings."""
    attempt_result = struct(
        "outcome", coalesce("elapsed_ms", lit(0)).alias("elapsed_ms")
    )
    landed_attempts = collect_set(
        when(_within_attempt_limit(), struct("attempt", attempt_result))
    )
    requests = (
        classify(responses)
        .groupBy(*REQUEST_KEY)
        .agg(map_from_entries(landed_attempts).alias("landed"))
    )

    ordered_attempts = array(
        *(col("landed")[attempt_no] for attempt_no in range(1, MAX_ATTEMPTS + 2))
    )
    retryable_flags = transform(
        ordered_attempts, lambda attempt: attempt["outcome"].eqNullSafe(RETRYABLE)
    )
    retries = col("retries")
    final_outcome = get(ordered_attempts, retries)["outcome"]
    used_attempts = array_compact(F.slice(ordered_attempts, 1, retries + 1))
    cumulative_backoff = lit(
        [
            sum(protocol.RETRY_BACKOFF_SECONDS[:count])
            for count in range(MAX_ATTEMPTS + 1)
        ]
    )
    request_outcome = (
        when(retries == MAX_ATTEMPTS, "exhausted")
        .when(final_outcome == OK, "answered")
        .when(final_outcome == FATAL, "fatal")
        .otherwise("lost")
    )
    total_elapsed_ms = aggregate(
        used_attempts, lit(0).cast("bigint"), lambda acc, x: acc + x["elapsed_ms"]
    )
    return requests.withColumn(
        "retries", array_position(retryable_flags, False).cast("int") - 1
    ).select(
        *REQUEST_KEY,
        request_outcome.alias("outcome"),
        size(used_attempts).alias("attempts_used"),
        get(cumulative_backoff, retries).alias("backoff_seconds"),
        total_elapsed_ms.alias("total_elapsed_ms"),
    )


def resolve_requests(classified: DataFrame, payload_column: str) -> DataFrame:
    """Return one row per request with its successful ``attempt`` and that attempt's payload.

    The successful attempt is the first ok one, provided that every earlier attempt landed and was
    retryable. Both ``attempt`` and ``payload_column`` are null if there is no such attempt.
    """
    ok_attempt = when(_within_attempt_limit() & (col("outcome") == OK), col("attempt"))
    attempt_bit = expr("shiftleft(1, attempt - 1)")
    retryable_bit = when(
        _within_attempt_limit() & (col("outcome") == RETRYABLE), attempt_bit
    ).otherwise(0)
    requests = classified.groupBy(*REQUEST_KEY).agg(
        bit_or(retryable_bit).alias("retried"),
        F.min(ok_attempt).alias("attempt"),
        min_by(payload_column, ok_attempt).alias(payload_column),
    )
    prior_attempts_mask = attempt_bit - 1
    is_successful = (
        col("retried").bitwiseAND(prior_attempts_mask) == prior_attempts_mask
    )
    return requests.select(
        *REQUEST_KEY,
        *(
            when(is_successful, col(name)).alias(name)
            for name in ("attempt", payload_column)
        ),
    )


def get_successful_responses(responses: DataFrame, endpoint: str) -> DataFrame:
    """Return the response ``body`` of each successful request to ``endpoint``."""
    classified = classify(responses.filter(col("endpoint") == endpoint))
    return resolve_requests(classified, "body").filter(col("attempt").isNotNull())


def summarize_pages(responses: DataFrame) -> DataFrame:
    """Return each page's cursor (0 on the last page), reported total and cell count."""
    page = inline(array(bodies.page(col("body"), ["tab_code"])))
    pages = get_successful_responses(responses, protocol.DATA_ENDPOINT).select(
        *RUN_KEY, "start_position", page
    )
    return pages.withColumn("cell_count", zeroifnull(array_size("cells"))).drop("cells")


def explode_cells(pages: DataFrame) -> DataFrame:
    """Explode each page's ``body`` into one row per cell, with a 1-based ``cell_no`` per page."""
    page_columns = [name for name in pages.columns if name != "body"]
    cells = posexplode(bodies.page(col("body"))["cells"]).alias("place", "cell")
    return pages.select(*page_columns, cells).select(
        *page_columns, (col("place") + 1).alias("cell_no"), "cell.*"
    )


def flatten_pages(responses: DataFrame) -> DataFrame:
    """Return the typed cells of every successful data request, even if its run is incomplete."""
    cells = explode_cells(get_successful_responses(responses, protocol.DATA_ENDPOINT))
    return cells.select(
        *RUN_KEY,
        "start_position",
        "cell_no",
        *CODES,
        parse_cell_value().alias("value"),
        "value_raw",
        "unit",
    )


def _within_attempt_limit() -> Column:
    return col("attempt").between(1, MAX_ATTEMPTS)

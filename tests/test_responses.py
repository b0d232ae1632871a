"""Tests for response classification, request outcomes and parsing. Malformed bodies are synthetic."""

from decimal import Decimal

from cubemill.operators import metadata
from cubemill.operators.responses import flatten_pages, request_outcomes, triage
from cubemill.sources.client import classify_response
from tests.builders import (
    APRIL,
    JULY,
    JUNE,
    MAY,
    cell,
    make_metadata_body,
    make_page_body,
    response,
    responses,
    make_status_body,
    values,
)

SUCCESS_BODY = make_status_body(0)
MALFORMED_JSON_SUFFIXES = [
    '],"x":[1',
    '],"ended":true} <html>',
    ',{"x":null}]} <html>',
    ',{}],"x":[1',
]
CLASSIFICATION_CASES = [
    (None, None, "retryable", "network"),
    (429, "slow down", "retryable", "http"),
    (500, SUCCESS_BODY, "retryable", "http"),
    (599, "", "retryable", "http"),
    (403, SUCCESS_BODY, "fatal", "http"),
    (204, "", "fatal", "http"),
    (600, "", "fatal", "http"),
    *((200, make_status_body(status), "ok", "status") for status in (0, 1, 2)),
    *(
        (200, make_status_body(status), "retryable", "status")
        for status in (200, 203, 299)
    ),
    *(
        (200, make_status_body(status), "fatal", "status")
        for status in (100, 204, 300, -1, 2**40)
    ),
    *(
        (200, make_status_body(status), "fatal", "status")
        for status in ("0", 0.0, True, None, [0])
    ),
    (200, make_status_body(0, key="ANYTHING"), "ok", "status"),
    (200, f"\n {SUCCESS_BODY}\n", "ok", "status"),
    (
        200,
        '{"Z": {"RESULT": {"STATUS": 0}}, "A": {"RESULT": {"STATUS": 100}}}',
        "ok",
        "status",
    ),
    (200, '{"A": {"RESULT": {"STATUS": 0}}, "note": "text"}', "ok", "status"),
    (200, '{"note": "text", "A": {"RESULT": {"STATUS": 0}}}', "fatal", "status"),
    *(
        (200, body, "fatal", "status")
        for body in ("{}", "[]", f"[{SUCCESS_BODY}]", "5", "null", '""')
    ),
    *(
        (200, body, "fatal", "not_json")
        for body in (None, "", " ", "<html>", SUCCESS_BODY[:-1])
    ),
    *(
        (200, SUCCESS_BODY + suffix, "fatal", "not_json")
        for suffix in ("}", "]", " x", SUCCESS_BODY, f",{SUCCESS_BODY}")
    ),
    *(
        (200, SUCCESS_BODY + suffix, "fatal", "not_json")
        for suffix in MALFORMED_JSON_SUFFIXES
    ),
    (200, SUCCESS_BODY.replace('"', "'"), "fatal", "not_json"),
]


def test_triage_deduplicates_and_classifies_responses(spark):
    landed = [
        response(body, http_status=http_status, start_position=position)
        for position, (http_status, body, *_) in enumerate(CLASSIFICATION_CASES)
    ]
    classified_df = triage(responses(spark, *landed, *landed))
    actual = values(classified_df, "start_position", "outcome", "reason")
    assert [
        (*CLASSIFICATION_CASES[position][:2], *result) for position, *result in actual
    ] == CLASSIFICATION_CASES


def test_client_classification_matches_triage():
    assert [
        classify_response(http_status, body)
        for http_status, body, *_ in CLASSIFICATION_CASES
    ] == [row[2] for row in CLASSIFICATION_CASES]


def test_fatal_responses_include_error_details(spark):
    landed = responses(
        spark,
        response("é" * 300, attempt=1),
        response(make_status_body(100), attempt=2),
    )
    details = values(triage(landed), "body_status", "detail")
    assert details == [(None, "é" * 200), (100, "as it went")]


def test_request_outcomes_are_resolved_within_five_attempts(spark):
    retryable = (502, "")
    fatal = (200, make_status_body(100))
    success = (200, make_page_body([cell("1")]))
    histories = [
        {1: retryable, 2: retryable, 3: success},
        {1: fatal, 2: success},
        {
            1: (None, None),
            2: (429, ""),
            3: retryable,
            4: (200, make_status_body(203)),
            5: retryable,
            6: success,
        },
        {1: retryable, 3: success},
        {0: success, 2: success},
        {1: success, 2: fatal},
    ]
    landed = [
        response(
            body,
            dataset_id=dataset_id,
            attempt=attempt,
            http_status=http_status,
            elapsed_ms=http_status and 10,
        )
        for dataset_id, attempts in enumerate(histories)
        for attempt, (http_status, body) in attempts.items()
    ]
    landed = responses(spark, *landed, *landed)
    columns = [
        "dataset_id",
        "outcome",
        "attempts_used",
        "backoff_seconds",
        "total_elapsed_ms",
    ]
    assert values(request_outcomes(landed), *columns) == [
        (0, "answered", 3, 3, 30),
        (1, "fatal", 1, 0, 10),
        (2, "exhausted", 5, 15, 40),
        (3, "lost", 1, 1, 10),
        (4, "lost", 0, 0, 0),
        (5, "answered", 1, 0, 10),
    ]
    assert values(flatten_pages(landed), "dataset_id") == [0, 5]


def test_flatten_pages_casts_values_and_preserves_raw_text(spark):
    cells = [
        cell("128.2", area="13A01", unit=""),
        cell("***", note="x"),
        cell("1", area=None),
    ]
    landed = responses(
        spark,
        response(make_page_body(cells)),
        response(make_page_body(cell("2.50")), start_position=4),
    )
    columns = ["start_position", "cell_no", "area_code", "value", "value_raw", "unit"]
    assert values(flatten_pages(landed), *columns) == [
        (1, 1, "13A01", Decimal("128.2"), "128.2", ""),
        (1, 2, "00000", None, "***", None),
        (1, 3, None, Decimal(1), "1", None),
        (4, 1, "00000", Decimal("2.5"), "2.50", None),
    ]


def test_empty_pages_return_no_rows_and_preserve_schema(spark):
    bodies = [make_page_body([]), make_page_body(None), make_status_body(1)]
    landed = [
        response(body, dataset_id=dataset_id) for dataset_id, body in enumerate(bodies)
    ]
    cells = flatten_pages(responses(spark, *landed))
    assert cells.count() == 0
    assert cells.columns[-4:] == ["time_code", "value", "value_raw", "unit"]


def make_metadata_response(dimensions, run_at):
    return response(make_metadata_body(dimensions), run_at, endpoint="getMetaInfo")


def test_single_dimension_or_member_is_parsed_as_array(spark):
    dimension = {"@id": "time", "CLASS": {"@code": " 01", "@name": "1月\n"}}
    landed = responses(
        spark,
        make_metadata_response(dimension, MAY),
        make_metadata_response([{"@id": "tab"}, dimension], JUNE),
    )
    members = metadata.explode_members(metadata.get_run_metadata(landed))
    assert values(
        members, "run_at", "dimension_no", "member_no", "code", "member_name"
    ) == [
        (MAY, 1, 1, " 01", "1月\n"),
        (JUNE, 2, 1, " 01", "1月\n"),
    ]


def test_drift_skips_runs_without_metadata(spark):
    def make_dimension(*members):
        keys = ("@code", "@name", "@parentCode")
        return {
            "@id": "cat01",
            "CLASS": [dict(zip(keys, member)) for member in members],
        }

    landed = responses(
        spark,
        make_metadata_response(
            make_dimension(("a", "A"), ("b", "B"), ("c",), ("d", "D")), APRIL
        ),
        response("<html>", MAY, endpoint="getMetaInfo"),
        make_metadata_response(
            make_dimension(
                ("d", "D", "a"), ("c", ""), ("a", "A"), ("a", "X"), ("e", "E")
            ),
            JUNE,
        ),
        make_metadata_response(
            make_dimension(("e", "E"), ("a", "A"), ("c", ""), ("d", "D", "a")), JULY
        ),
    )
    assert values(metadata.catalog_drift(landed), "run_at", "code", "change_kind") == [
        (JUNE, "b", "removed"),
        (JUNE, "c", "changed"),
        (JUNE, "d", "changed"),
        (JUNE, "e", "added"),
    ]

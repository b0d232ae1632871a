"""Tests for the API client, extract and data source, using offline fake transports."""

import io
import json
from dataclasses import dataclass
from datetime import timezone
from pathlib import Path
from urllib.error import HTTPError, URLError
from urllib.parse import parse_qsl, urlparse

import pytest
from pyspark.sql.functions import col

from cubemill.cluster import register_pickle_by_value
from cubemill.functions.timecodes import monthly_code
from cubemill.operators.rolling import build_request_code_lists
from cubemill.schemas import CATALOG_MEMBERS_SCHEMA
from cubemill.scope import PRICE_INDEX, Scope
from cubemill.sources import client as client_module
from cubemill.sources.client import APP_ID_ENV_VAR, Client, HttpTransport
from cubemill.sources.datasource import register_service
from cubemill.sources.extract import extract, plan_for_scope
from cubemill.sources.landed import LandedResponseReader
from tests.builders import (
    MAY,
    cell,
    frame,
    make_monthly_metadata_body,
    make_page_body,
    make_status_body,
    values,
)

MONTHS = [monthly_code(year, month) for year in (2024, 2025) for month in range(1, 13)]
FORBIDDEN, WITHOUT_TOTALS, LOOPING = 403, 7, 8


@dataclass
class FakeService:
    """Fake API serving one cell per month, five per page. The first attempt at page 2 gets a 503."""

    log: Path

    def __call__(self, endpoint, parameters):
        is_retry = parameters in self.calls()
        with self.log.open("a") as log:
            log.write(json.dumps(parameters) + "\n")
        dataset = int(parameters["statsDataId"])
        if dataset == FORBIDDEN:
            return 403, "<html>"
        if endpoint == "getMetaInfo":
            return 200, make_monthly_metadata_body(*MONTHS)
        start = int(parameters["startPosition"])
        if start == 6 and not is_retry:
            return 503, ""
        months = parameters["cdTime"].split(",") if "cdTime" in parameters else MONTHS
        cells = [cell("1", time=month) for month in months[start - 1 : start + 4]]
        next_key = (
            start + 5 if start + 4 < len(months) else (None, "", False)[dataset % 3]
        )
        return 200, make_page_body(
            cells if len(cells) > 1 else cells[0],
            next_key=1 if dataset == LOOPING else next_key,
            total=None if dataset == WITHOUT_TOTALS else len(months),
        )

    def calls(self):
        return [json.loads(line) for line in self.log.read_text().split("\n")[:-1]]


@pytest.fixture
def service(tmp_path):
    register_pickle_by_value("tests")
    (tmp_path / "calls").touch()
    return FakeService(tmp_path / "calls")


@pytest.mark.parametrize(
    "replies, outcome, waits",
    [
        ([(502, ""), (502, ""), (200, make_status_body(0))], "ok", [1, 2]),
        ([(200, make_status_body(100, key="GET_STATS_LIST"))], "fatal", []),
        ([(429, ""), (200, "<html>")], "fatal", [1]),
        (
            [
                (None, None),
                (429, ""),
                (599, ""),
                (200, make_status_body(203)),
                (200, make_status_body(299)),
            ],
            "retryable",
            [1, 2, 4, 8],
        ),
    ],
)
def test_retries_only_transient_failures_with_exponential_backoff(
    monkeypatch, replies, outcome, waits
):
    sleep_calls, reply_iter = [], iter(replies)
    monkeypatch.setattr(client_module.time, "sleep", sleep_calls.append)
    attempts = list(
        Client(lambda *_: next(reply_iter)).attempts("getStatsData", 1, 1, {})
    )
    assert (len(attempts), attempts[-1].outcome) == (len(replies), outcome)
    assert [seconds for seconds in sleep_calls if seconds] == waits


def test_http_transport_sends_app_id_and_redacts_it_from_responses(monkeypatch):
    # Dummy application ID, not a real credential.
    app_id, sent_requests = "made-up-id", []

    def raise_http_error(request, timeout):
        sent_requests.append((request, timeout))
        raise HTTPError(
            request.full_url, 403, "no", {}, io.BytesIO(f"bad {app_id}".encode())
        )

    def raise_url_error(request, timeout):
        raise URLError(request.full_url)

    transport = HttpTransport("https://statistics.example/json/")
    monkeypatch.delenv(APP_ID_ENV_VAR, raising=False)
    with pytest.raises(RuntimeError, match=APP_ID_ENV_VAR):
        transport("getMetaInfo", {})

    monkeypatch.setenv(APP_ID_ENV_VAR, app_id)
    monkeypatch.setattr(client_module, "urlopen", raise_http_error)
    (attempt,) = Client(transport).attempts("getMetaInfo", 42, 1, {})
    assert (attempt.http_status, attempt.body) == (403, "bad REDACTED")
    ((request, timeout),) = sent_requests
    url = urlparse(request.full_url)
    assert (url.path, timeout) == ("/json/getMetaInfo", 30)
    assert dict(parse_qsl(url.query)) == {"statsDataId": "0000000042", "appId": app_id}
    assert request.get_header("User-agent").startswith("cubemill/")

    monkeypatch.setattr(client_module, "urlopen", raise_url_error)
    assert transport("getMetaInfo", {}) == (None, None)


def test_extract_persists_every_attempt_and_round_trips_cells(spark, service, tmp_path):
    datasets = frame(
        spark, "dataset_id bigint", [(1,), (1,), (WITHOUT_TOTALS,), (FORBIDDEN,)]
    )
    landed = extract(
        plan_for_scope(datasets, PRICE_INDEX),
        Client(service, waits=[0] * 4),
        str(tmp_path / "landing"),
        MAY.replace(tzinfo=timezone.utc),
        window_months=11,
    )
    assert landed.count() == len(service.calls())
    assert values(landed, "http_status") == [200] * 8 + [403] + [503] * 2
    assert values(LandedResponseReader(landed).read(), "dataset_id", "time_code") == [
        (dataset, month) for dataset in (1, WITHOUT_TOTALS) for month in MONTHS[-11:]
    ]
    assert service.calls()[-1]["cdArea"] == ",".join(PRICE_INDEX.areas)


def test_extract_skips_out_of_scope_datasets(spark, service, tmp_path, caplog):
    members = [(1, "area", "00000"), (2, "area", "elsewhere")]
    plan = build_request_code_lists(
        frame(spark, CATALOG_MEMBERS_SCHEMA, members), Scope(areas=["00000"])
    )
    extract(
        plan,
        Client(service),
        str(tmp_path / "landing"),
        MAY.replace(tzinfo=timezone.utc),
        3,
    )
    metadata_call, data_call = service.calls()
    assert metadata_call["statsDataId"] == data_call["statsDataId"] == "0000000001"
    assert data_call["cdArea"] == "00000" and "cdTab" not in data_call
    assert "skipped 1 datasets, such as 2" in caplog.text


@pytest.fixture
def read_cubes(spark, service):
    register_service(spark, Client(service, waits=[0] * 4))
    return (
        lambda datasets: spark.read.format("paged_cube")
        .option("datasets", datasets)
        .load()
    )


def test_data_source_paginates_and_retries(read_cubes):
    cells = values(read_cubes("1,2"), "dataset_id", "time_code")
    assert cells == [(dataset, month) for dataset in (1, 2) for month in MONTHS]


def test_filters_are_pushed_down_as_request_parameters(read_cubes, service):
    predicate = (col("tab_code") == "1") & col("time_code").isin(MONTHS[:13])
    assert values(read_cubes("1").filter(predicate), "time_code") == MONTHS[:13]
    assert {(call["cdTab"], call["cdTime"]) for call in service.calls()} == {
        ("1", ",".join(MONTHS[:12])),
        ("1", MONTHS[12]),
    }


@pytest.mark.parametrize(
    "dataset, message", [(FORBIDDEN, "HTTP 403"), (LOOPING, "leads back")]
)
def test_read_fails_on_fatal_response_or_pagination_loop(read_cubes, dataset, message):
    with pytest.raises(Exception, match=message):
        read_cubes(dataset).collect()

"""HTTP client for the statistics API. Requests run inside Spark tasks."""

import json
import os
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from http.client import HTTPException
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

from cubemill import __version__, protocol

APP_ID_ENV_VAR = "CUBEMILL_APP_ID"

# An HTTP status and a body; both are None after a network error.
HttpResponse = tuple[int | None, str | None]
# Takes an endpoint and its query parameters.
Transport = Callable[[str, Mapping[str, str]], HttpResponse]


@dataclass(frozen=True)
class HttpTransport:
    """HTTP transport for the API at ``base_url``.

    The application ID is read from the executor's environment to keep it out of query plans,
    options and logs. It is also redacted from response bodies that echo it.
    """

    base_url: str
    timeout_seconds: float = protocol.TIMEOUT_SECONDS
    app_id_variable: str = APP_ID_ENV_VAR

    def __call__(self, endpoint: str, parameters: Mapping[str, str]) -> HttpResponse:
        app_id = os.environ.get(self.app_id_variable)
        if not app_id:
            raise RuntimeError(
                f"set {self.app_id_variable} in the environment of the executors"
            )
        request = Request(
            f"{self.base_url.rstrip('/')}/{endpoint}?{urlencode({**parameters, 'appId': app_id})}",
            headers={"User-Agent": f"cubemill/{__version__}"},
        )
        try:
            status, content = self._send(request)
        except (OSError, HTTPException):
            return None, None
        return status, content.decode("utf-8", errors="replace").replace(
            app_id, "REDACTED"
        )

    def _send(self, request: Request) -> tuple[int, bytes]:
        try:
            response = urlopen(request, timeout=self.timeout_seconds)
        except HTTPError as exc:
            response = exc
        with response:
            return response.status, response.read()


class Attempt(NamedTuple):
    """The result of a single request attempt."""

    number: int
    http_status: int | None
    elapsed_ms: int
    body: str | None
    outcome: str


@dataclass(frozen=True)
class Client:
    """API client that wraps a transport and retries transient failures with backoff."""

    transport: Transport
    waits: Sequence[float] = protocol.RETRY_BACKOFF_SECONDS

    def attempts(
        self,
        endpoint: str,
        dataset_id: int,
        position: int,
        code_lists: Mapping[str, str],
    ) -> Iterator[Attempt]:
        """Send a request with retries and yield each attempt; the last is the final outcome.

        ``code_lists`` maps columns such as ``area_code`` to comma-separated codes.
        """
        parameters = {"statsDataId": f"{dataset_id:010d}"}
        if endpoint == protocol.DATA_ENDPOINT:
            parameters |= {"metaGetFlg": "N", "startPosition": str(position)}
            parameters |= {
                protocol.CODE_PARAMETERS[column]: code_lists[column]
                for column in code_lists
            }
        for attempt_number, delay_seconds in enumerate([0, *self.waits], start=1):
            time.sleep(delay_seconds)
            start_time = time.monotonic()
            status, body = self.transport(endpoint, parameters)
            elapsed_ms = int((time.monotonic() - start_time) * 1000)
            attempt = Attempt(
                attempt_number,
                status,
                elapsed_ms,
                body,
                classify_response(status, body),
            )
            yield attempt
            if attempt.outcome != protocol.RETRYABLE:
                return


def classify_response(http_status: int | None, body: str | None) -> str:
    """Classify a response using the same rules as :func:`cubemill.operators.responses.classify`."""
    if http_status in (
        None,
        protocol.HTTP_TOO_MANY_REQUESTS,
        *protocol.HTTP_SERVER_ERRORS,
    ):
        return protocol.RETRYABLE
    status = body_status(body) if http_status == protocol.HTTP_OK else None
    if status in protocol.RETRYABLE_STATUSES:
        return protocol.RETRYABLE
    return protocol.OK if status in protocol.OK_STATUSES else protocol.FATAL


def body_status(body: str | None) -> int | None:
    """Return ``RESULT.STATUS`` under the body's first key if it is a JSON integer, else None."""
    try:
        envelope, *_ = json.loads(body).values()
        status = envelope["RESULT"]["STATUS"]
    except (AttributeError, KeyError, TypeError, ValueError):
        return None
    return status if type(status) is int else None

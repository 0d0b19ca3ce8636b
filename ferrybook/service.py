"""Transport interface for remote services.

The library has no HTTP client. Fetch and delivery jobs take a *transport*: any picklable function
from a ``Request`` to a ``Response``. It runs on the executors, one copy per task.
"""

import json
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from typing import Any

NO_RESPONSE = 0
UNAUTHORIZED = 401
TRANSIENT_STATUSES = frozenset({NO_RESPONSE, 429, 502, 503, 504})


@dataclass
class Request:
    """An HTTP request. ``path`` is relative to the service's base URL and ``body`` is JSON text."""

    method: str
    path: str
    body: str | None = None
    params: Mapping[str, Any] = field(default_factory=dict)
    idempotency_key: str | None = None
    access_token: str | None = None


@dataclass
class Response:
    """An HTTP status and the raw body."""

    status: int
    body: str | None = None

    @property
    def ok(self) -> bool:
        return 200 <= self.status < 300

    def json(self, expected_type: type = dict) -> Any:
        """Return the parsed body, or an empty ``expected_type`` if the body is not JSON of that type."""
        try:
            document = json.loads(self.body or "")
        except ValueError:
            return expected_type()
        return document if isinstance(document, expected_type) else expected_type()

    def describe(self) -> str:
        """Format the response as an error message."""
        body = self.body or ""
        return (
            body
            if self.status == NO_RESPONSE
            else f"HTTP {self.status} {body}".rstrip()
        )


Transport = Callable[[Request], Response]


class FatalTransportError(RuntimeError):
    """A transport failure that prevents any request from succeeding. Raising this fails the job."""


def send_request(transport: Transport, request: Request) -> Response:
    """Send one request, converting any exception other than ``FatalTransportError`` to an error response."""
    try:
        return transport(request)
    except FatalTransportError:
        raise
    except Exception as error:
        return Response(NO_RESPONSE, f"{type(error).__name__}: {error}")


def with_retries(
    transport: Transport, attempts: int = 4, first_pause: float = 1.0
) -> Transport:
    """Wrap a transport to retry on rate limits, gateway errors and non-fatal exceptions with exponential backoff."""

    def send_with_retries(request: Request) -> Response:
        response = send_request(transport, request)
        for retry in range(attempts - 1):
            if response.status not in TRANSIENT_STATUSES:
                break
            time.sleep(first_pause * 2**retry)
            response = send_request(transport, request)
        return response

    return send_with_retries


def with_access_token(
    transport: Transport, fetch_token: Callable[[], str]
) -> Transport:
    """Add an access token to every request. Each task caches one from ``fetch_token`` and refreshes it on HTTP 401."""
    token = None

    def send_with_token(request: Request) -> Response:
        nonlocal token
        token = token or fetch_token()
        response = transport(replace(request, access_token=token))
        if response.status == UNAUTHORIZED:
            token = fetch_token()
            response = transport(replace(request, access_token=token))
        return response

    return send_with_token

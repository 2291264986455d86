"""Fetch a single URL with a timeout and retries. Runs on executors."""

import http.client
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Collection
from datetime import UTC, datetime

_RETRYABLE_STATUSES = (429, 500, 502, 503, 504)
_FIRST_BACKOFF_SECONDS = 0.5
_CHUNK_BYTES = 1 << 16


class _SchemeGuard(urllib.request.BaseHandler):
    """Validate every request's URL scheme so that redirects cannot bypass the allowlist."""

    def __init__(self, schemes: Collection[str]):
        self.schemes = schemes

    def default_open(self, request: urllib.request.Request) -> None:
        scheme = urllib.parse.urlsplit(request.full_url).scheme
        if scheme not in self.schemes:
            raise ValueError(f"the scheme {scheme!r} is not allowed")


def build_opener(schemes: Collection[str]) -> urllib.request.OpenerDirector:
    """Build an opener that allows only the given URL schemes."""
    return urllib.request.build_opener(_SchemeGuard(schemes))


def download(
    opener: urllib.request.OpenerDirector, url: str | None, timeout: float, retries: int
) -> dict:
    """GET a URL and return `fetched_at`, `http_status`, `content_type`, `content` and `error`.

    Timeouts, connection errors and transient HTTP errors are retried with exponential backoff.
    Failures are reported in `error`; the body of an HTTP error response is also returned.
    """
    for attempt in range(retries + 1):
        if attempt:
            time.sleep(_FIRST_BACKOFF_SECONDS * 2 ** (attempt - 1))
        status = content_type = content = error = None
        try:
            status, content_type, content = _get(opener, url or "", timeout)
            error = f"HTTP status {status}" if status and status >= 300 else None
            is_retryable = status in _RETRYABLE_STATUSES
        except (OSError, ValueError, http.client.HTTPException) as exc:
            error = f"{type(exc).__name__}: {exc}"
            cause = getattr(exc, "reason", exc)
            is_retryable = isinstance(cause, TimeoutError | ConnectionError)
        if not is_retryable:
            break
    return {
        "fetched_at": datetime.now(UTC),
        "http_status": status,
        "content_type": content_type,
        "content": content,
        "error": error,
    }


def _get(
    opener: urllib.request.OpenerDirector, url: str, timeout: float
) -> tuple[int | None, str | None, bytes]:
    deadline = time.monotonic() + timeout
    try:
        response = opener.open(url, timeout=timeout)
    except urllib.error.HTTPError as http_error:
        response = http_error
    with response:
        content = bytearray()
        # The socket timeout resets whenever data arrives, so slow responses need a total deadline.
        while chunk := response.read1(_CHUNK_BYTES):
            content += chunk
            if time.monotonic() > deadline:
                raise TimeoutError(f"the body took over {timeout} seconds")
        if getattr(response, "length", None):
            raise ConnectionError(f"the body ended {response.length} bytes early")
        return response.status, response.headers["Content-Type"], bytes(content)

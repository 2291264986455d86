"""Tests for fetching and landing data. HTTP responses are stubbed, so no socket is opened."""

import hashlib
import http.client
import io
import urllib.request
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows
from tidemill.plans.landing import land_fetched, land_responses, build_user_api_requests
from tidemill.plans.users.responses import decode_users
from tidemill.sources import FetchPolicy, fetch_urls, load_table, store_responses
from tidemill.sources.charset_rules import decode
from tidemill.sources.download import build_opener, download

FILE_ONLY_POLICY = FetchPolicy(schemes=("file",))


class StubServer(urllib.request.HTTPHandler):
    """HTTP handler that returns the next queued raw response, or raises it if it is an exception."""

    handler_order = 100

    def __init__(self, responses):
        super().__init__()
        self.answers = list(responses)

    def http_open(self, request):
        raw_response = self.answers.pop(0)
        if isinstance(raw_response, Exception):
            raise raw_response
        socket = SimpleNamespace(
            makefile=lambda _: io.BytesIO(b"HTTP/1.1 " + raw_response)
        )
        response = http.client.HTTPResponse(socket)
        response.begin()
        return response


@pytest.fixture
def get(monkeypatch):
    monkeypatch.setattr("time.sleep", lambda _: None)

    def download_from_stub(*responses, timeout=5.0):
        opener = build_opener(["http"])
        server = StubServer(responses)
        opener.add_handler(server)
        result = download(opener, "http://source.test/", timeout, retries=2)
        assert not server.answers
        return result["http_status"], result["content"], result["error"]

    return download_from_stub


def test_transient_failures_are_retried(get):
    assert get(TimeoutError(), b"503 Busy\r\n\r\n", b"200 OK\r\n\r\nbody") == (
        200,
        b"body",
        None,
    )


def test_client_error_preserves_body_and_is_not_retried(get):
    assert get(b"404 Gone\r\n\r\nsorry") == (404, b"sorry", "HTTP status 404")


def test_redirects_are_restricted_to_allowed_schemes(get):
    assert (
        get(b"302 Found\r\nLocation: /next\r\n\r\n", b"200 OK\r\n\r\nthere")[1]
        == b"there"
    )
    assert (
        "'ftp' is not allowed"
        in get(b"302 Found\r\nLocation: ftp://source.test/\r\n\r\n")[2]
    )


def test_truncated_bodies_and_read_timeouts_are_errors(get):
    assert "early" in get(*[b"200 OK\r\nContent-Length: 9\r\n\r\ncut"] * 3)[2]
    assert "TimeoutError" in get(*[b"200 OK\r\n\r\nslow"] * 3, timeout=0)[2]


def test_failed_request_does_not_abort_batch(spark, tmp_path, output):
    content = "é\r\n".encode() + b"\xff"
    (tmp_path / "a b").write_bytes(content)
    (tmp_path / "empty").write_bytes(b"")
    urls = [(tmp_path / name).as_uri() for name in ("a b", "empty", "absent")] + [
        "junk",
        None,
    ]
    urls_df = spark.createDataFrame(list(enumerate(urls)), "id int, url string")
    responses_df = store_responses(urls_df, "url", output, FILE_ONLY_POLICY)
    (tmp_path / "a b").write_bytes(b"changed afterwards")
    assert collect_sorted_rows(
        responses_df.select("id", "ok", "content", "body_sha256")
    ) == [
        (0, True, content, hashlib.sha256(content).hexdigest()),
        (1, True, b"", hashlib.sha256().hexdigest()),
        *((row_id, False, None, None) for row_id in (2, 3, 4)),
    ]
    assert (
        "'file' is not allowed"
        in fetch_urls(urls_df.filter("id = 0"), "url").first().error
    )


def test_polls_append_to_readable_landing_table(spark, tmp_path, output):
    (tmp_path / "answer").write_text('{"results": [{"user": {"username": "u"}}]}')
    urls = [((tmp_path / name).as_uri(),) for name in ("answer", "answer", "outage")]
    urls_df = spark.createDataFrame(urls, "url string")
    land_responses(urls_df, output, "user_payloads", FILE_ONLY_POLICY)
    second_poll_df = land_responses(urls_df, output, "user_payloads", FILE_ONLY_POLICY)
    assert collect_sorted_rows(
        second_poll_df.selectExpr("payload_id", "body IS NULL")
    ) == [
        (4, False),
        (5, False),
        (6, True),
    ]
    assert decode_users(load_table(spark, output, "user_payloads")).count() == 4


def test_large_poll_is_fully_decoded_in_bounded_arrow_batches(
    spark, monkeypatch, tmp_path, output
):
    original_arrow_udf = F.arrow_udf
    batch_sizes_path = tmp_path / "batch_sizes"

    def make_instrumented_udf(function, return_type):
        def wrapper(contents: pa.Array, content_types: pa.Array) -> pa.Array:
            with open(batch_sizes_path, "a") as log:
                log.write(f"{contents[:-1].nbytes} ")
            return function(contents, content_types)

        return original_arrow_udf(wrapper, return_type)

    monkeypatch.setattr(
        F,
        "arrow_udf",
        lambda return_type: lambda function: make_instrumented_udf(
            function, return_type
        ),
    )
    responses_df = spark.range(200, numPartitions=1).selectExpr(
        *(
            "id AS page_id",
            "'u' AS url",
            "now() AS fetched_at",
            "'text/html' AS content_type",
        ),
        "binary(repeat('é', if(id = 7, 3000000, 50000))) AS content",
    )
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_limit = spark.conf.get(conf_key)
    landed_df = land_fetched(responses_df, output, "bank_pages", "first")
    assert collect_sorted_rows(landed_df.groupBy(F.length("html")).count()) == [
        (50_000, 199),
        (3_000_000, 1),
    ]
    assert max(map(int, batch_sizes_path.read_text().split())) < 3_000_000
    assert spark.conf.get(conf_key) == original_limit


def test_user_api_requests_default_to_1000_results(spark):
    requests_df = build_user_api_requests(spark, "https://users.test/api?v=1", 2)
    assert (
        collect_sorted_rows(requests_df)
        == [("https://users.test/api?v=1&results=1000",)] * 2
    )


@pytest.mark.parametrize(
    ("content", "content_type", "expected"),
    [
        (
            b"\xff\xfe\xe9\x00",
            "text/html; charset=latin1",
            ("é", "utf-16le", "bom", None),
        ),
        (
            b"\xe9",
            'text/html; Charset="ISO-8859-1"',
            ("é", "iso-8859-1", "header", None),
        ),
        (
            b"<META charset=koi8-r>\xc1",
            None,
            ("<META charset=koi8-r>а", "koi8-r", "meta", None),
        ),
        (
            b"<!--<meta charset=x>",
            "",
            ("<!--<meta charset=x>", "utf-8", "default", None),
        ),
        (
            b"a",
            "x; charset=base64",
            ("a", "utf-8", "default", "unknown charset base64"),
        ),
        (b"\xe9", None, ("\ufffd", "utf-8", "default", "bytes that are not utf-8")),
    ],
)
def test_charset_detection_precedence(content, content_type, expected):
    text, *charset_info = decode(content, content_type, is_html=True)
    assert (text.decode(), *charset_info) == expected


def test_landing_decodes_latin_1_and_preserves_raw_bytes(spark, tmp_path, output):
    page = (
        '<meta http-equiv="Content-Type" content="text/html; charset=ISO-8859-1">Crédit'
    )
    contents = {"a.html": page.encode("latin-1"), "b.html": b"\xff"}
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    urls_df = spark.createDataFrame(
        [((tmp_path / name).as_uri(),) for name in contents], "url string"
    )
    land_responses(urls_df, output, "bank_pages", FILE_ONLY_POLICY)
    landed_df = load_table(spark, output, "bank_pages")
    assert collect_sorted_rows(landed_df.select("page_id", "html")) == [
        (1, page),
        (2, "\ufffd"),
    ]
    raw_df = spark.read.parquet(f"{output}/responses/bank_pages").select(
        "content", "content_type"
    )
    assert collect_sorted_rows(raw_df) == [
        (content, "text/html") for content in contents.values()
    ]
    decoding_errors_df = spark.read.parquet(f"{output}/decoding_problems/bank_pages")
    assert collect_sorted_rows(decoding_errors_df.select("page_id")) == [(2,)]

"""Write fetched pages to WARC files with deduplicated payloads, and read them back."""

import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.llm.frames import bloom_filter_join, settle, materializes
from tidemill.llm.tasks import map_rows
from tidemill.llm.warc.files import list_archives, resolve, write_index
from tidemill.llm.warc.records import format_record
from tidemill.llm.warc.source import read_warc
from tidemill.llm.words import utf8
from tidemill.operators.columns import require_columns, select_columns

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

# Non-alphanumeric characters allowed in a URI without percent-encoding.
_URI_PUNCTUATION = "!#$%&'()*+,-./:;=?@[]_~"


@materializes("archive-names")
def archive_pages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    file_bytes: int = 1 << 30,
    level: int | None = 1,
    as_of: datetime | None = None,
    stretch_bytes: int = 16 << 20,
) -> DataFrame:
    """Write one record per page (`page_id`, `url`, `html`) to a folder with no existing archives.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the lowest `page_id` is
    written as a response record and the rest as revisit records. Files are gzipped per record at
    `level` (uncompressed if None) and roll over at `file_bytes`. An index provides split points
    about every `stretch_bytes`. Records are dated `as_of`, which defaults to now. Tasks write
    temporary files, and only those from successful task attempts are committed by renaming.
    Returns the `path` of each file.

    Null HTML is written as an empty payload. A null URL omits the target URI; other URLs are
    percent-encoded as needed. Pages with a null ID and all rows tied for the lowest ID are written
    as responses. Empty input produces an empty folder. Other columns are ignored.
    """
    filesystem, root = resolve(folder)
    filesystem.create_dir(root)
    if list_archives(folder):
        raise FileExistsError(f"{folder} already holds archives")
    date = (as_of or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    suffix = ".warc" if level is None else ".warc.gz"
    run_id = uuid.uuid4()

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        records = (format_record(*_record(run_id, date, *row), level) for row in rows)
        for first in records:
            path = f"{root}/pages-{uuid.uuid4().hex}{suffix}"
            _write_temp_archive(
                filesystem, path, chain([first], records), file_bytes, stretch_bytes
            )
            yield (path,)

    def commit_files(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (path,) in rows:
            # On a task retry, some files may already be committed.
            if not filesystem.get_file_info(path).is_file:
                filesystem.move(f"{path}.draft", path)
            yield (path,)

    staged_files = map_rows(
        _with_originals(pages, min_revisit_bytes), write_partition, "path string"
    )
    return map_rows(settle(staged_files, "drafts"), commit_files, "path string")


def _write_temp_archive(
    filesystem: fs.FileSystem,
    path: str,
    records: Iterable[bytes],
    file_bytes: int,
    stretch_bytes: int,
) -> None:
    """Write records until the file reaches `file_bytes`, and index it if it has multiple splits."""
    split_points, n_bytes, n_records = [(0, 0)], 0, 0
    with filesystem.open_output_stream(f"{path}.draft", buffer_size=1 << 20) as file:
        for record in records:
            if n_bytes - split_points[-1][0] >= stretch_bytes:
                split_points.append((n_bytes, n_records))
            n_bytes, n_records = n_bytes + file.write(record), n_records + 1
            if n_bytes >= file_bytes:
                break
    if len(split_points) > 1:
        write_index(filesystem, path, [*split_points, (n_bytes, n_records)])


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read pages written by `archive_pages`, resolving each revisit to its original response.

    Returns `page_id`, `url`, `record_type`, `refers_to` (the response's `page_id` for a revisit),
    the full `payload`, and its `payload_bytes` and hex SHA-256 `payload_digest`, both computed from
    the bytes read. The last four columns are null for a revisit whose response is missing.

    Revisited responses are flagged by a header, so only those are decoded twice or shuffled.
    """
    page_id = F.col("header_tidemill_page_id").try_cast("bigint").alias("page_id")
    page_cols = [page_id, F.col("target_uri").alias("url"), "record_type"]
    payload_cols = [
        "payload",
        F.length("payload").cast("bigint").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
    ]

    def read_records(filter_col: str, value: str, *extra_cols: str) -> DataFrame:
        columns = [filter_col, "header_tidemill_page_id", *extra_cols]
        return read_warc(spark, folder, columns, where=F.col(filter_col) == value)

    responses = read_records("record_type", "response", "target_uri", "payload")
    revisited = read_records(
        "header_tidemill_revisited", "true", "record_id", "payload"
    )
    originals = revisited.select("record_id", page_id.alias("refers_to"), *payload_cols)
    revisit_records = read_records("record_type", "revisit", "target_uri", "refers_to")
    revisits = revisit_records.select(*page_cols, F.col("refers_to").alias("record_id"))
    # Rows archived twice share a record ID. Deduplicate them to avoid join fan-out.
    unique_originals = originals.dropDuplicates(["record_id", "refers_to"])
    resolved = revisits.join(unique_originals, "record_id", "left").drop("record_id")
    return resolved.unionByName(
        responses.select(*page_cols, *payload_cols), allowMissingColumns=True
    )


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return all pages, with the `original` page's ID and URL where multiple IDs share a payload.

    Duplicates are grouped by digest without shuffling payloads. The join key includes the page ID
    to avoid skew when a large share of pages has the same payload.
    """
    payload = utf8("html")
    pages_df = select_columns(
        require_columns(pages, ["page_id", "url", "html"]),
        F.col("page_id").cast("bigint"),
        "url",
        digest=F.sha2(payload, 256),
        payload=payload,
    )
    eligible_df = pages_df.filter(F.length("payload") >= min_revisit_bytes).dropna(
        subset="page_id"
    )
    digests = settle(eligible_df.drop("payload"), "digests")
    id_ranges = digests.groupBy("digest").agg(
        F.min(F.struct("page_id", "url")).alias("original"),
        F.max("page_id").alias("last"),
    )
    originals = settle(
        id_ranges.filter("original.page_id < last").drop("last"), "originals"
    )
    duplicates = settle(
        digests.drop("url").join(originals, "digest").distinct(), "shared-payloads"
    )
    joined_df = bloom_filter_join(pages_df, duplicates, ["page_id", "digest"], "left")
    return joined_df.select(*pages_df.columns, "original")


def _record(
    run_id: uuid.UUID,
    date: str,
    page_id: int | None,
    url: str | None,
    digest: str,
    payload: bytes,
    original: dict | None,
) -> tuple[dict, bytes]:
    """Build a page's headers and block, with a deterministic record ID for revisits to reference."""

    def make_record_id(target_id: int | None, target_url: str | None) -> str:
        return (
            f"<urn:uuid:{uuid.uuid5(run_id, ascii((target_id, target_url, digest)))}>"
        )

    is_revisit = original is not None and original["page_id"] < page_id
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page_id, url),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_url(url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Tidemill-Page-ID": page_id,
        "Tidemill-Revisited": "true" if original and not is_revisit else None,
    }
    if not is_revisit:
        return headers, _HTTP_HEAD % len(payload) + payload
    headers |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(original["page_id"], original["url"]),
        "WARC-Refers-To-Target-URI": _escape_url(original["url"]),
        "WARC-Refers-To-Date": date,
    }
    return headers, _HTTP_HEAD % len(payload)


def _escape_url(url: str | None) -> str | None:
    return url and quote(url, _URI_PUNCTUATION)

"""Tests for reading and writing WARC files. Records are synthetic, some deliberately corrupt."""

import gzip
import hashlib
import io

import pytest
from pyspark.sql import datasource as ds
from pyspark.sql.types import StructType

from tests.llm.corpora import EDGE_CASE_TEXTS, random_text, table
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows
from tidemill.llm.warc import archive_pages, read_pages, read_warc
from tidemill.llm.warc.records import format_record, scan_records, split_http
from tidemill.llm.warc.source import SCHEMA, WarcReader

PAGES_SCHEMA = "page_id bigint, url string, html string, digest string, payload int"
BLOCKS = {
    "warcinfo": b"about",
    "resource": b"\r\n\r\nWARC/1.1\r\n" * 500,
    "metadata": b"",
}
PLAIN_RECORDS = [
    format_record({"WARC-Type": record_type}, block, None)
    for record_type, block in BLOCKS.items()
]
SIZED_GZIP_RECORDS = [
    format_record({"WARC-Type": record_type}, block, 6)
    for record_type, block in BLOCKS.items()
]
LAYOUTS = {
    "plain": b"".join(PLAIN_RECORDS),
    "sized members": b"".join(SIZED_GZIP_RECORDS),
    "bare members": b"".join(map(gzip.compress, PLAIN_RECORDS)),
    "one member": gzip.compress(b"".join(PLAIN_RECORDS)),
    "mixed members": SIZED_GZIP_RECORDS[0]
    + gzip.compress(PLAIN_RECORDS[1])
    + SIZED_GZIP_RECORDS[2],
}


def read_rows(directory, *filters: ds.Filter, **options: str) -> list[dict]:
    reader = WarcReader(StructType.fromDDL(SCHEMA), {"path": str(directory), **options})
    assert not reader.pushFilters(list(filters))
    batches = (
        batch for partition in reader.partitions() for batch in reader.read(partition)
    )
    return [row for batch in batches for row in batch.to_pylist()]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_reads_selected_record_and_skips_others(layout):
    for record_type, block in BLOCKS.items():
        records = scan_records(io.BytesIO(LAYOUTS[layout]))
        assert [
            read() for headers, read in records if headers["warc-type"] == record_type
        ] == [block]


def test_sized_members_are_valid_gzip():
    assert gzip.decompress(LAYOUTS["sized members"]) == LAYOUTS["plain"]


def test_split_http_unfolds_headers_and_decodes_chunked_body():
    head = (
        b"HTTP/1.1 404 No\r\nTransfer-Encoding: chunked\r\nX: a\r\n b\r\nx: c\r\n\r\n"
    )
    headers = {"transfer-encoding": "chunked", "x": "a b, c"}
    assert split_http(head + b"2\r\nab\r\n1;x\r\nc\r\n0\r\n\r\n") == (
        404,
        headers,
        b"abc",
    )
    assert split_http(head + b"<html>")[2] == b"<html>"


def test_filtered_out_record_is_not_decompressed(spark, tmp_path):
    corrupt_record = bytearray(
        format_record({"WARC-Type": "resource"}, random_text(1, 9000).encode(), 6)
    )
    corrupt_record[-100] ^= 0xFF
    (tmp_path / "a.warc.gz").write_bytes(corrupt_record + SIZED_GZIP_RECORDS[0])
    type_filter = ds.Not(ds.In(("record_type",), ("resource", "request")))
    assert [row["payload"] for row in read_rows(tmp_path, type_filter)] == [b"about"]
    assert (
        read_rows(tmp_path, ds.Not(ds.EqualTo(("target_uri",), "unknown if null")))
        == []
    )
    with pytest.raises(ValueError, match="a.warc.gz, record 0"):
        read_rows(tmp_path)


@pytest.mark.parametrize("layout", ["plain", "sized members", "bare members"])
def test_truncated_file_yields_error_row_in_report_mode(spark, tmp_path, layout):
    (tmp_path / "a.warc").write_bytes(LAYOUTS[layout][: len(LAYOUTS[layout]) // 2])
    valid_row, error_row = read_rows(tmp_path, onError="report")
    assert (
        valid_row["payload"] == b"about"
        and error_row["record_no"] == 1
        and error_row["problem"]
    )


def test_spark_pushes_down_header_filters_and_applies_residual_filters(spark, tmp_path):
    for i, content in enumerate(LAYOUTS.values()):
        (tmp_path / f"{i}.warc.gz").write_bytes(content)
    predicate = "record_type <> 'resource' AND length(payload) > 0"
    filtered_df = read_warc(spark, tmp_path.as_uri(), where=predicate)
    (spark_filter,) = [
        line
        for line in get_physical_plan(filtered_df).splitlines()
        if " Filter " in line
    ]
    assert "payload" in spark_filter and "record_type" not in spark_filter
    assert collect_sorted_rows(filtered_df.select("payload")) == [(b"about",)] * len(
        LAYOUTS
    )


def test_arbitrary_header_column_supports_filter_pushdown(spark, tmp_path):
    records = [
        format_record({"WARC-IP-Address": ip}, b"x", 6)
        for ip in ("192.0.2.1", "::1", None)
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(records))
    columns = ["record_no", "header_warc_ip_address"]
    predicate = "header_warc_ip_address LIKE '::%'"
    filtered_df = read_warc(spark, str(tmp_path), columns, predicate)
    assert " Filter " not in get_physical_plan(filtered_df)
    assert collect_sorted_rows(filtered_df) == [(1, "::1")]


@pytest.mark.parametrize("level", [None, 1])
def test_large_archive_is_split_into_partitions_unless_index_is_stale(
    spark, tmp_path, level
):
    pages = [
        (i, None, f"{random_text(i, 100)}\r\n\r\n{PLAIN_RECORDS[0].decode()}")
        for i in range(100)
    ]
    single_partition_df = table(spark, pages, PAGES_SCHEMA).coalesce(1)
    ((path,),) = collect_sorted_rows(
        archive_pages(
            single_partition_df, str(tmp_path), level=level, stretch_bytes=5000
        )
    )
    options = {"path": path, "maxPartitionBytes": "12000"}
    assert len(WarcReader(StructType.fromDDL(SCHEMA), options).partitions()) > 5
    unsplit_rows = read_rows(tmp_path)
    assert [row["record_no"] for row in unsplit_rows] == list(range(100))
    assert read_rows(tmp_path, maxPartitionBytes="12000") == unsplit_rows

    with open(path, "ab") as archive:
        archive.write(format_record({"WARC-Type": "metadata"}, b"", level))
    assert len(read_rows(tmp_path, maxPartitionBytes="12000")) == 101


def test_filters_do_not_leak_between_queries(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(LAYOUTS["plain"])
    records_df = read_warc(spark, str(tmp_path), ["record_type"])
    metadata_df, warcinfo_df = (
        records_df.filter(f"record_type = '{record_type}'")
        for record_type in ("metadata", "warcinfo")
    )
    assert collect_sorted_rows(metadata_df.union(warcinfo_df)) == [
        ("metadata",),
        ("warcinfo",),
    ]
    assert records_df.count() == len(BLOCKS)


def test_pages_round_trip_with_duplicate_payloads_as_revisits(spark, tmp_path):
    large_html, small_html = "é" * 50, "x" * 99
    pages = [
        *((i, f"http://a.example/{i}", text) for i, text in enumerate(EDGE_CASE_TEXTS)),
        *((-5, None, large_html), (-5, None, large_html), (None, "", large_html)),
        *(
            (i, "http://a.example/ é\r\nWARC-Type: x", large_html)
            for i in range(100, 140)
        ),
        *(
            (200, None, small_html),
            (201, None, small_html),
            (202, None, random_text(1, 500_000)),
        ),
    ]
    archive_pages(table(spark, pages, PAGES_SCHEMA), str(tmp_path), file_bytes=2000)
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        type_and_original_id = (
            ("revisit", -5) if page_id in range(100, 140) else ("response", None)
        )
        digest = hashlib.sha256(payload).hexdigest()
        expected.append((page_id, *type_and_original_id, payload, len(payload), digest))
    restored_df = read_pages(spark, str(tmp_path))
    assert_same_rows(restored_df.drop("url"), expected)
    header_columns = ["header_tidemill_page_id", "header_tidemill_revisited"]
    assert (
        collect_sorted_rows(read_warc(spark, str(tmp_path), header_columns).dropna())
        == [("-5", "true")] * 2
    )
    urls = dict(restored_df.select("page_id", "url").collect())
    assert urls[3] == "http://a.example/3" and urls[-5] is None
    assert urls[100] == "http://a.example/%20%C3%A9%0D%0AWARC-Type:%20x"
    assert len(list(tmp_path.iterdir())) == len(list(tmp_path.glob("*.warc.gz"))) > 3
    with pytest.raises(FileExistsError):
        archive_pages(table(spark, pages, PAGES_SCHEMA), str(tmp_path))


def test_empty_input_yields_no_records_and_failed_task_temp_files_are_ignored(
    spark, tmp_path
):
    (tmp_path / "pages-lost.warc.gz.draft").write_bytes(SIZED_GZIP_RECORDS[1][:30])
    archive_pages(table(spark, [], PAGES_SCHEMA), str(tmp_path))
    assert read_warc(spark, str(tmp_path)).count() == 0

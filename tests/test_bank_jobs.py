"""Tests for the bank page jobs, compared against a pure-Python reference parser."""

import itertools
from collections import defaultdict
from datetime import datetime

import pytest

from tests import plain_html
from tests.support import (
    assert_same_rows,
    utc_datetime,
    list_data_files,
    make_landing_df,
    make_bank_page,
    read_raw_rows,
    collect_sorted_rows,
    run_sql,
)
from tidemill.plans.banks import queries, queries_sql
from tidemill.plans.banks.pages import BANK_HEADERS, validate_pages
from tidemill.plans.banks.report import (
    BANK_COLUMNS,
    DISPLAY_COLUMNS,
    ReportOptions,
    publish_bank_report,
)
from tidemill.sources import UnusableInputError, load_table
from tidemill.streaming.queries import stream_new_bank_closures

STYLES = ("background-color:#ccc", "background-color:#fff")


def read_parsed_pages(data_dir: str, *sort_keys: str) -> list[dict]:
    pages = sorted(
        read_raw_rows(data_dir, "bank_pages"),
        key=lambda page: [page[key] for key in sort_keys],
    )
    return [page | {"banks": plain_html.parse_banks(page["html"])} for page in pages]


def get_reported_banks(page: dict) -> list[dict]:
    return [
        bank for bank in page["banks"] or [] if bank["state"] not in ("NE", "KS", "FL")
    ]


def test_html_table_cells(spark, data_dir):
    expected = [
        (page["page_id"], table_index, *position, *content)
        for page in read_raw_rows(data_dir, "bank_pages")
        for table_index, grid in enumerate(plain_html.parse_table_grids(page["html"]))
        for position, content in grid.items()
    ]
    assert_same_rows(queries.html_table_cells(spark, data_dir), expected)


def test_bank_page_rows(spark, data_dir):
    expected = [
        (page["page_id"], position, *bank.values())
        for page in read_parsed_pages(data_dir)
        for position, bank in enumerate(page["banks"] or [])
    ]
    assert_same_rows(queries.bank_page_rows(spark, data_dir), expected)


def test_bank_report(spark, data_dir):
    banks = [
        bank
        for page in read_parsed_pages(data_dir, "page_id")
        for bank in get_reported_banks(page)
    ]
    expected = [
        (
            index,
            *map(bank.get, BANK_COLUMNS),
            datetime(2021, 3, 11, 11, 14, 39),
            STYLES[index % 2],
        )
        for index, bank in enumerate(banks)
    ]
    assert_same_rows(queries.bank_report(spark, data_dir), expected)


def test_bank_report_latest(spark, data_dir):
    latest_by_url = {
        page["url"]: page
        for page in read_parsed_pages(data_dir, "fetched_at", "page_id")
    }
    sorted_pages = sorted(latest_by_url.values(), key=lambda page: page["page_id"])
    banks = [bank for page in sorted_pages for bank in get_reported_banks(page)]
    expected = [
        (index, *map(bank.get, BANK_COLUMNS)) for index, bank in enumerate(banks)
    ]
    report_df = queries.bank_report_latest(spark, data_dir)
    assert_same_rows(report_df.select("row_idx", *BANK_COLUMNS), expected)


def test_bank_page_validation(spark, data_dir):
    expected = []
    for page in read_parsed_pages(data_dir):
        n_tables = len(plain_html.parse_table_grids(page["html"]))
        missing_headers = sorted(
            set(BANK_HEADERS) - set(plain_html.header_columns(page["html"]))
        )
        failures = {
            "no_html": not page["html"],
            "no_table": not n_tables,
            "bad_header": missing_headers,
            "no_rows": not page["banks"],
        }
        verdict = next((name for name, failed in failures.items() if failed), "ok")
        missing_text = "|".join(missing_headers) if verdict == "bad_header" else None
        expected.append(
            (page["page_id"], verdict, n_tables, missing_text, len(page["banks"] or []))
        )
    assert_same_rows(queries.bank_page_validation(spark, data_dir), expected)


def test_bank_list_changes(spark, data_dir):
    valid_pages = [
        page
        for page in read_parsed_pages(data_dir, "url", "fetched_at", "page_id")
        if page["banks"] is not None
    ]
    expected = []
    for prev_page, page in itertools.pairwise(valid_pages):
        old, new = (
            {bank["cert"]: bank for bank in reversed(snapshot["banks"])}
            for snapshot in (prev_page, page)
        )
        for cert in (old.keys() | new.keys()) - {None}:
            if prev_page["url"] != page["url"] or old.get(cert) == new.get(cert):
                continue
            if cert in old and cert in new:
                change = "changed", ",".join(
                    col for col in new[cert] if old[cert][col] != new[cert][col]
                )
            else:
                change = "added" if cert in new else "removed", None
            expected.append(
                (page["page_id"], cert, page["url"], prev_page["page_id"], *change)
            )
    assert expected
    assert_same_rows(queries.bank_list_changes(spark, data_dir), expected)


def test_bank_html_pages(spark, data_dir):
    report_rows = collect_sorted_rows(run_sql(data_dir, queries_sql.BANK_REPORT_SORTED))
    chunks = [
        report_rows[start : start + 100] for start in range(0, len(report_rows), 100)
    ]
    pages = collect_sorted_rows(queries.bank_html_pages(spark, data_dir))
    for page_index, (rows, (*metadata, html)) in enumerate(
        zip(chunks, pages, strict=True)
    ):
        assert metadata == [page_index, len(rows), rows[0][1], rows[-1][1]]
        (table,) = plain_html.parse_raw_tables(html)
        expected_cells = [
            [str(row[0]), *(str(value or "") for value in row[2:7])] for row in rows
        ]
        assert [[cell["text"] for cell in row] for row in table] == [
            ["", *DISPLAY_COLUMNS],
            *expected_cells,
        ]
        assert all(f'<tr style="{row[7]}"><th>{row[0]}<' in html for row in rows)


def test_stream_new_bank_closures(spark, data_dir):
    records_by_cert = defaultdict(list)
    for page in read_parsed_pages(data_dir, "fetched_at", "page_id"):
        for bank in get_reported_banks(page):
            records_by_cert[bank["cert"]].append(page | bank)
    expected = [
        (
            cert,
            *map(records[-1].get, BANK_COLUMNS),
            records[0]["fetched_at"],
            records[-1]["fetched_at"],
            len({record["page_id"] for record in records}),
        )
        for cert, records in records_by_cert.items()
        if cert is not None
    ]
    assert_same_rows(stream_new_bank_closures(spark, data_dir), expected)


def test_report_options(spark, output):
    pages_df = make_landing_df(
        spark,
        "bank_pages",
        [make_bank_page(1, "a,Ada,TX", "b,Ada,NE", "c,Zoe,NE", "d,Ada,GA")],
    )
    options = ReportOptions(
        utc_datetime(2020, 1, 1, 0, 0, 0, 500),
        "Asia/Tokyo",
        ["GA"],
        sort=True,
        rows_per_page=2,
    )
    report_df = publish_bank_report(pages_df, output, options)
    assert collect_sorted_rows(report_df.select("row_idx", "bank_nm")) == [
        (0, "c"),
        (1, "b"),
        (2, "a"),
    ]
    timestamp_counts = [
        page.count(">2020-01-01 09:00:00<")
        for file in list_data_files(f"{output}/bank_report")
        for page in file.read_text().splitlines()
    ]
    assert timestamp_counts == [2, 1]


def test_strict_mode_fails_before_overwriting_previous_report(spark, output, caplog):
    pages_df = make_landing_df(
        spark,
        "bank_pages",
        [make_bank_page(1, "a,Ada,TX"), {"page_id": 2, "html": "down"}],
    )
    assert publish_bank_report(pages_df, output).count() == 1
    assert "1 unusable" in caplog.text
    assert collect_sorted_rows(spark.read.parquet(f"{output}/unusable_pages")) == [
        (2, "no_table")
    ]
    published_files = list_data_files(f"{output}/bank_report")
    with pytest.raises(UnusableInputError, match="'page_id': 2"):
        publish_bank_report(pages_df, output, strict=True)
    assert list_data_files(f"{output}/bank_report") == published_files


def test_unusable_pages_are_quarantined_unchanged(spark, odd_dir, output):
    unusable_pages = [
        page
        for page in read_parsed_pages(odd_dir, "page_id")
        if page.pop("banks") is None
    ]
    with pytest.raises(UnusableInputError, match=str(unusable_pages[0]["page_id"])):
        validate_pages(load_table(spark, odd_dir, "bank_pages"), output, strict=True)
    quarantined_df = spark.read.parquet(f"{output}/page_quarantine").drop("verdict")
    assert_same_rows(quarantined_df, [tuple(page.values()) for page in unusable_pages])


@pytest.mark.parametrize(
    "query",
    [
        queries.bank_report,
        queries.bank_html_pages,
        queries.bank_list_changes,
        stream_new_bank_closures,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()


def test_report_and_validation_tolerate_malformed_html(spark, output):
    # The pathological markup is synthetic test data.
    wide_cell = '<td colspan="99999999999999">'
    suffixes = [
        f"<tr>{wide_cell}wide",
        f"</table><table><tr>{wide_cell}footer",
        f"<tr><td>&#{'9' * 5000};",
    ]
    valid_html = make_bank_page(0, "a,Ada,TX")["html"]
    rows = [
        {"page_id": page_id, "html": valid_html + suffix}
        for page_id, suffix in enumerate(suffixes)
    ]
    pages_df = make_landing_df(spark, "bank_pages", rows)
    bank_names = [
        row[1] for row in collect_sorted_rows(publish_bank_report(pages_df, output))
    ]
    assert bank_names == ["a", "wide", "a", "a", chr(0xFFFD)]
    validation_df = validate_pages(pages_df, output).select(
        "page_id", "verdict", "n_rows"
    )
    assert collect_sorted_rows(validation_df) == [
        (0, "ok", 2),
        (1, "ok", 1),
        (2, "ok", 2),
    ]

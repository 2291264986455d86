"""Tests for the CLI and the job runner."""

from datetime import datetime

import pytest

from tests import plain_html
from tests.support import (
    assert_same_rows,
    utc_datetime,
    list_data_files,
    make_bank_page,
    read_raw_rows,
    collect_sorted_rows,
    run_sql,
    write_tables,
)
from tidemill import cli
from tidemill.plans.all_jobs import all_jobs_resume, run_jobs
from tidemill.plans.orders import queries_sql as orders_sql
from tidemill.plans.orders.cleaning import CLEAN_SCHEMA
from tidemill.plans.users import publish
from tidemill.plans.users import queries_sql as users_sql
from tidemill.sinks import read_json_records


@pytest.fixture
def run(spark, monkeypatch, output):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main([*map(str, args), "--output", output])


def test_all_jobs_resume(spark, sample_dir):
    banks = [
        bank
        for page in read_raw_rows(sample_dir, "bank_pages")
        for bank in plain_html.parse_banks(page["html"]) or []
    ]
    assert collect_sorted_rows(all_jobs_resume(spark, sample_dir)) == [
        (
            "bank_report",
            1,
            sum(bank["state"] not in ("NE", "KS", "FL") for bank in banks),
        ),
        ("clean_orders", 2, len(run_sql(sample_dir, orders_sql.CLEAN_ORDERS))),
        ("user_export", 2, len(run_sql(sample_dir, users_sql.USER_EXPORT))),
        (
            "user_provider_counts",
            1,
            len(run_sql(sample_dir, users_sql.USER_PROVIDER_COUNTS)),
        ),
    ]


def test_resume_reruns_only_incomplete_jobs(
    spark, sample_dir, output, stop_before_record
):
    with stop_before_record("finished-user_export"):
        list(run_jobs(spark, sample_dir, output, utc_datetime(2021, 1, 1)))
    completed_job_files = list_data_files(f"{output}/bank_report") + list_data_files(
        f"{output}/user_provider_counts"
    )
    incomplete_job_files = list_data_files(f"{output}/user_export")

    assert list(run_jobs(spark, sample_dir, output, utc_datetime(2022, 2, 2))) == [
        "user_export",
        "clean_orders",
    ]
    assert completed_job_files and all(file.exists() for file in completed_job_files)
    assert incomplete_job_files and not any(
        file.exists() for file in incomplete_job_files
    )
    timestamps_df = publish.read_export(spark, output).select("current_time").distinct()
    assert collect_sorted_rows(timestamps_df) == [(datetime(2021, 1, 1, 8),)]
    assert list(run_jobs(spark, sample_dir, output)) == []


def test_clean_orders_text_input_matches_table_input(
    spark, run, sample_dir, tmp_path, output
):
    lines = [row["line"] or "" for row in read_raw_rows(sample_dir, "order_lines")]
    (tmp_path / "export.tsv").write_text("\n".join(lines), encoding="utf-8")
    assert (
        run(
            "clean-orders", "--input", tmp_path / "export.tsv", "--input-format", "text"
        )
        == 0
    )
    published_df = read_json_records(spark, f"{output}/clean_orders", CLEAN_SCHEMA)
    assert_same_rows(published_df, run_sql(sample_dir, orders_sql.CLEAN_ORDERS))


def test_raw_files_support_array_output_and_multiline_input(run, tmp_path, output):
    (tmp_path / "export.tsv").write_text("\t" * 8 + '"A-\nB"\n' + "\t" * 8 + "C-D\n")
    run("order-files", "--input", tmp_path / "export.tsv")
    run(
        "clean-orders",
        "--input",
        tmp_path / "export.tsv",
        "--input-format",
        "multiline",
    )
    arrays, records = (
        "".join(file.read_text() for file in list_data_files(f"{output}/{folder}"))
        for folder in ("order_arrays", "clean_orders")
    )
    assert '"C-D"' in arrays and "A-" not in arrays
    assert '"C-D"' in records and r'"A-\nB"' in records


def test_combined_cleaning_flags_match_strict_cleaning(spark, run, sample_dir, output):
    flags = [
        "--input-format",
        "feed",
        "--drop-junk",
        "--upper-codes",
        "--all-return-dates",
    ]
    run("clean-orders", "--input", f"{sample_dir}/flight_orders.parquet", *flags)
    published_df = read_json_records(
        spark, f"{output}/clean_orders", f"order_id bigint, {CLEAN_SCHEMA}"
    )
    assert_same_rows(published_df, run_sql(sample_dir, orders_sql.CLEAN_ORDERS_STRICT))


@pytest.mark.parametrize(
    ("command", "table", "folder"),
    [
        (
            "bank-report --sort --as-of 2021-01-01 --exclude-states",
            "bank_pages",
            "bank_report",
        ),
        ("provider-counts --single-file", "user_payloads", "user_provider_counts"),
        ("user-export --many-files", "user_payloads", "user_export"),
        ("users --as-of 2021-01-01T08:00+08:00", "user_payloads", "user_export"),
        ("order-arrays --array-size 50", "order_lines", "order_arrays"),
        ("packed-bookings", "packed_bookings", "packed_bookings"),
        ("validate-responses", "user_payloads", "response_quarantine"),
        ("quarantine-lines", "order_lines", "line_quarantine"),
        ("repair-orders --batch first", "order_lines", "repairable_orders"),
        ("clean-orders --rescue-dates", "order_lines", "clean_orders"),
        ("store-sightings", "user_records", "retained_sightings"),
        ("load-orders --run 1", "order_lines", "orders"),
        (
            "monthly-orders --redo 2020-06-01 2020-06-30",
            "order_lines",
            "orders_by_month",
        ),
        ("update-counts --load-date 2021-01-01", "user_records", "account_counts"),
        ("train-models --train-before 2020-10-01", "flight_orders", "route_segments"),
        ("merge-bookings --batch first", "flight_orders", "bookings"),
        ("merge-users --batch first", "user_records", "stored_users"),
    ],
)
def test_command_writes_output(run, sample_dir, output, command, table, folder):
    assert run(*command.split(), "--input", f"{sample_dir}/{table}.parquet") == 0
    assert list_data_files(f"{output}/{folder}")


def test_query_command_writes_result(spark, run, sample_dir, output):
    run("query", "leg_traffic", "--input", sample_dir)
    result_df = spark.read.parquet(f"{output}/queries/leg_traffic")
    assert_same_rows(result_df, run_sql(sample_dir, orders_sql.LEG_TRAFFIC))


def test_bank_report_reads_fetched_pages(run, tmp_path, output):
    (tmp_path / "list.html").write_text(make_bank_page(1, "Ada Bank,Ada,TX")["html"])
    run("fetch", "--bank-lists", (tmp_path / "list.html").as_uri(), "--schemes", "file")
    run(
        "bank-report",
        "--input",
        f"{output}/bank_pages.parquet",
        "--strict",
        "--latest",
        "--pdf",
    )
    assert (
        "<td>Ada Bank</td>" in list_data_files(f"{output}/bank_report")[0].read_text()
    )
    assert [file.suffix for file in list_data_files(f"{output}/bank_report_pdf")] == [
        ".pdf"
    ]


def test_strict_validation_fails_and_logs_quarantine_path(run, odd_dir, caplog):
    assert (
        run("validate-pages", "--strict", "--input", f"{odd_dir}/bank_pages.parquet")
        == 1
    )
    assert "page_quarantine" in caplog.text


def test_stream_catch_up_processes_available_files(
    spark, run, sample_dir, tmp_path, output
):
    write_tables(
        tmp_path / "inbox/order_lines",
        {"order_lines": read_raw_rows(sample_dir, "order_lines")},
    )
    run("stream", "clean-orders", "--catch-up", "--input", tmp_path / "inbox")
    published_df = read_json_records(spark, f"{output}/live_clean_orders", CLEAN_SCHEMA)
    assert_same_rows(published_df, run_sql(sample_dir, orders_sql.CLEAN_ORDERS))

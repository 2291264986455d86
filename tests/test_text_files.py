"""Tests for reading text files as numbered lines and records. The malformed files are synthetic."""

import csv
import io
import json
import random

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    list_data_files,
    file_scans,
    collect_sorted_rows,
)
from tidemill.plans.orders.files import publish_order_files, read_multiline_records
from tidemill.session import ROWS_PER_TASK_KEY, session_settings
from tidemill.sources import (
    LineFormat,
    UnusableInputError,
    join_quoted_lines,
    load_table,
    read_numbered_lines,
    split_lines,
)
from tidemill.storage.scratch import stage

SMALL_SPLIT_CONF = {
    "spark.sql.files.maxPartitionBytes": 500,
    "spark.sql.files.openCostInBytes": 0,
}


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.mark.parametrize("settings", [{}, SMALL_SPLIT_CONF])
def test_line_numbers_are_independent_of_input_splits(spark, inbox, settings):
    long_file = [f"é {'x' * (n % 50)}" for n in range(300)]
    files = {"a b+é%41.tsv": long_file, "b": ["", "a\rb", "", " c "]}
    for name, lines in files.items():
        (inbox / name).write_bytes("\r\n".join(lines).encode("utf-8-sig"))
    (inbox / "empty").touch()
    with session_settings(spark, settings):
        actual = collect_sorted_rows(
            read_numbered_lines(spark, str(inbox)).drop("received_at")
        )
    expected = [
        (name, *line) for name, lines in files.items() for line in enumerate(lines, 1)
    ]
    assert actual == [(line_id, *line) for line_id, line in enumerate(expected, 1)]


def test_records_match_python_csv_reader(spark, inbox, tiny_tasks):
    rng, expected = random.Random(0), []
    tokens = ['"', '"', '""', "\t", "\t", "\n", "\r\n", "a"]
    for name in ("a", "b"):
        # The suffix closes any open quote and is otherwise parsed as plain text.
        text = "".join(rng.choices(tokens, k=1500)) + 'x"\n'
        (inbox / name).write_bytes(text.encode())
        reader, line_no, records = (
            csv.reader(io.StringIO(text, newline=""), delimiter="\t"),
            1,
            [],
        )
        for fields in reader:
            records += [(line_no, fields)] * bool(fields)
            line_no = reader.line_num + 1
        expected += [
            (name, record_no, *record) for record_no, record in enumerate(records, 1)
        ]
    line_format = LineFormat(width=1000)
    with session_settings(spark, SMALL_SPLIT_CONF):
        lines_df = read_numbered_lines(spark, str(inbox), keep_returns=True)
    actual_df = split_lines(
        join_quoted_lines(lines_df, line_format), "line", line_format
    )
    assert_same_rows(actual_df.drop("line", "defect"), expected)


def test_unclosed_quote_is_reported_without_consuming_later_lines(spark, inbox, output):
    (inbox / "a.tsv").write_text('"one\nrecord"\nx\t"never closed\nlater\nlast\n')
    records_df = read_multiline_records(spark, str(inbox), output).drop("file_name")
    assert collect_sorted_rows(records_df) == [
        *((1, 1, '"one\nrecord"'), (2, 3, 'x\t"never closed')),
        *((3, 4, "later"), (4, 5, "last")),
    ]
    with pytest.raises(
        UnusableInputError, match="'a.tsv', 'line_no': 3, 'defect': 'open_quote'"
    ):
        read_multiline_records(spark, str(inbox), output, strict=True)


def test_large_file_is_distributed_across_tasks(spark, monkeypatch):
    n_lines, max_partition_sizes = 120_000, []

    def measure_and_stage(df, label):
        partition_sizes = df.groupBy(F.spark_partition_id()).count()
        max_partition_sizes.append(partition_sizes.agg(F.max("count")).first()[0] or 0)
        return stage(df, label)

    monkeypatch.setattr("tidemill.sources.text_files.stage", measure_and_stage)
    lines_df = spark.range(n_lines).selectExpr(
        "'a' AS file_name",
        "id + 1 AS line_no",
        """array('"x', 'y', 'z"')[int(id % 3)] AS line""",
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        records_df = join_quoted_lines(lines_df, LineFormat(width=1))
    offsets_df = records_df.groupBy(
        3 * F.col("record_no") - F.col("line_no"), "line"
    ).count()
    assert collect_sorted_rows(offsets_df) == [(2, '"x\ny\nz"', n_lines // 3)]
    assert max(max_partition_sizes) <= n_lines // 2


def test_unclosed_quote_is_detected_far_from_end_of_file(spark, tiny_tasks):
    files = {
        "first": ['"open', *"abcdefghijk"],
        "later": ["x", *[""] * 6, '"open', *"abcdefghijk"],
    }
    rows = [
        (name, *line) for name, lines in files.items() for line in enumerate(lines, 1)
    ]
    lines_df = spark.createDataFrame(
        rows, "file_name string, line_no bigint, line string"
    )
    expected = [
        (name, record_no, *line)
        for name, texts in files.items()
        for record_no, line in enumerate(
            (line for line in enumerate(texts, 1) if line[1]), 1
        )
    ]
    assert_same_rows(join_quoted_lines(lines_df, LineFormat(width=1)), expected)


def test_detecting_large_files_and_unclosed_quotes_does_not_rescan_lines(
    spark, inbox, output
):
    (inbox / "a.tsv").write_text('"one\nrecord"\n"never closed\nlast\n')
    with file_scans(spark) as scans:
        read_multiline_records(spark, str(inbox), output)
    # Each staged table of lines is scanned once for its aggregates and once for its text.
    assert sum("/lines-" in scan for scan in scans) == 2
    assert sum("/line-blocks-" in scan for scan in scans) == 2
    (defect_scan,) = [scan for scan in scans if "/order-records-" in scan]
    assert "EqualTo(is_suspect,true)" in defect_scan


def test_reports_exactly_the_unparseable_records(spark, inbox, output):
    full_width_line = "é\t" * 30
    texts = [
        full_width_line,
        full_width_line + "\t",
        full_width_line + '"\t\n\t"',
        full_width_line + '"a"\t',
        'a"b',
        '"open',
        'x""',
        "",
        " ",
    ]
    (inbox / "a.tsv").write_bytes("\r\n".join(texts).encode())
    read_multiline_records(spark, str(inbox), output)
    unusable_df = spark.read.parquet(f"{output}/unusable_records")
    assert unusable_df.columns == [
        "file_name",
        "record_no",
        "line_no",
        "line",
        "defect",
    ]
    assert collect_sorted_rows(unusable_df.select("line_no", "defect")) == [
        *((2, "too_many_fields"), (5, "too_many_fields")),
        *((7, "open_quote"), (9, "blank"), (10, "blank")),
    ]


def test_join_quoted_lines_handles_nulls_duplicates_and_empty_input(spark, tiny_tasks):
    rows = [
        (None, 1, '"a'),
        (None, 2, None),
        (None, 3, 'b"'),
        (None, 4, '"c'),
        (None, 5, "d"),
    ]
    rows += [
        ("f", 1, "x"),
        ("f", 1, "x"),
        ("f", 2, None),
        ("f", 3, '"open'),
        ("f", 7, None),
    ]
    lines_df = spark.createDataFrame(
        rows, "file_name string, line_no bigint, line string"
    )
    assert collect_sorted_rows(join_quoted_lines(lines_df, LineFormat(width=1))) == [
        *(("f", 1, 1, "x"), ("f", 2, 1, "x"), ("f", 3, 3, '"open'), ("f", 7, 7, "")),
        *((None, 1, 1, '"a\nb"'), (None, 2, 4, '"c\nd')),
    ]
    assert (
        collect_sorted_rows(join_quoted_lines(lines_df.limit(0), LineFormat(width=1)))
        == []
    )
    assert (
        collect_sorted_rows(
            join_quoted_lines(lines_df.filter("line_no > 7"), LineFormat(width=1))
        )
        == []
    )


def test_audit_covers_every_line_and_rerun_overwrites_all_outputs(spark, inbox, output):
    order_line = "\t" * 8 + "A-B"
    for text in (
        f"{order_line}\n" * 9,
        f"{order_line}\n\n{order_line}\nremark\n{order_line}",
    ):
        (inbox / "a.tsv").write_text(text)
        audit_df = publish_order_files(spark, str(inbox), output, size=2)
    assert collect_sorted_rows(audit_df.drop("file_name", "line")) == [
        (1, None, 0, 0),
        (2, "blank", None, None),
        (3, None, 0, 1),
        (4, "no_route", None, None),
        (5, None, 1, 0),
    ]
    (arrays_file,) = list_data_files(f"{output}/order_arrays")
    assert [len(json.loads(line)) for line in arrays_file.read_text().splitlines()] == [
        2,
        1,
    ]
    assert load_table(spark, output, "order_lines").count() == 5
    assert spark.read.parquet(f"{output}/line_quarantine").count() == 2


@pytest.mark.parametrize(("names", "n_probes"), [("ab", 0), ("aa", 1)])
def test_skew_probe_runs_only_if_file_name_exceeds_rows_per_task(
    spark, inbox, output, names, n_probes
):
    for i, name in enumerate(names):
        (inbox / str(i)).mkdir()
        (inbox / str(i) / name).write_text(("\t" * 8 + "A-B\n") * 4)
    with session_settings(spark, {ROWS_PER_TASK_KEY: 5}), file_scans(spark) as scans:
        audit_df = publish_order_files(spark, f"{inbox}/*", output)
    assert (
        sum("ReadSchema: struct<file_name:string>" in scan for scan in scans)
        == n_probes
    )
    expected = [
        (name, pos) for name in set(names) for pos in range(4 * names.count(name))
    ]
    assert_same_rows(audit_df.select("file_name", "record_pos"), expected)


def test_empty_input_produces_empty_audit(spark, inbox, output):
    (inbox / "empty").touch()
    assert collect_sorted_rows(publish_order_files(spark, str(inbox), output)) == []

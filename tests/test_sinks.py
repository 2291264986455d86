"""Tests for the CSV, Parquet, JSON and HTML sinks."""

import csv
import json
from collections import Counter

from pyspark.sql import functions as F

from tests import plain_html
from tests.support import (
    UNSAFE_PARTITION_VALUES,
    assert_same_rows,
    list_data_files,
    read_raw_rows,
    collect_sorted_rows,
)
from tidemill import sinks
from tidemill.operators import stripe_rows
from tidemill.plans.steps import queries as steps
from tidemill.session import session_settings

EDGE_CASE_TEXTS = [
    None,
    "",
    " padded ",
    'say "hi", \\ twice',
    "two\nlines",
    "a\rb",
    "c\r\n",
    "tab\there",
    "#é😀",
    "<&>",
]


def count_files_per_partition(path: str) -> dict[str, int]:
    return Counter(file.parent.name for file in list_data_files(path))


def test_csv_is_standard_and_distinguishes_null_from_empty(spark, output):
    df = spark.createDataFrame(
        [(text, 1) for text in EDGE_CASE_TEXTS], "text string, n int"
    )
    sinks.write_csv(spark.range(50), output)
    sinks.write_csv(df, output, single_file=True)
    (file,) = list_data_files(output)
    with file.open(newline="", encoding="utf-8") as lines:
        header, *records = csv.reader(lines)
    assert header == ["text", "n"]
    assert sorted(records) == sorted([text or "", "1"] for text in EDGE_CASE_TEXTS)
    assert_same_rows(sinks.read_csv(spark, output, df.schema), df)


def test_single_file_write_evaluates_input_once(spark, output):
    udf_calls = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(
        lambda value: udf_calls.add(1) or value, "bigint"
    ).asNondeterministic()
    sinks.write_csv(
        spark.range(11).filter(counting_udf("id") >= 0), output, single_file=True
    )
    assert len(list_data_files(output)) == 1 and udf_calls.value == 11


def test_one_file_option_controls_files_per_partition(spark, output):
    states = ["big"] * 2000 + ["07", "07", "", None, None]
    df = spark.createDataFrame(
        list(enumerate(states)), "id int, state string"
    ).repartition(4)
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"}
    ):
        sinks.write_partitioned_parquet(df, output, ["state"], one_file=True)
        assert list(count_files_per_partition(output).values()) == [1, 1, 1]
        sinks.write_partitioned_parquet(df, output, ["state"])
    assert count_files_per_partition(output)["state=big"] > 1
    stored_df = sinks.read_parquet(spark, output, df.schema)
    assert collect_sorted_rows(stored_df) == [
        (row_id, state or None) for row_id, state in enumerate(states)
    ]


def test_unsafe_partition_values_round_trip_and_are_filterable(spark, output):
    rows = list(enumerate([*UNSAFE_PARTITION_VALUES, "%" * 72, "..", " "]))
    df = spark.createDataFrame(rows, "id int, state string")
    sinks.write_partitioned_parquet(df, output, ["state"])
    assert (
        collect_sorted_rows(sinks.read_parquet(spark, output, df.schema, ["state"]))
        == rows
    )
    for row in rows:
        partition_filter = {"state": row[1]}
        assert collect_sorted_rows(
            sinks.read_parquet(spark, output, df.schema, ["state"], partition_filter)
        ) == [row]


def test_html_pages_are_written_to_one_file_in_order(spark, output):
    pages = sinks.render_html_pages(
        stripe_rows(spark.range(300).toDF("row_idx")), ["row_idx"], 2
    )
    sinks.write_html_pages(pages, output)
    (file,) = list_data_files(output)
    assert file.read_text().splitlines() == [
        html for *_, html in collect_sorted_rows(pages)
    ]


def test_rerun_drops_stale_partitions_despite_dynamic_overwrite_mode(spark, output):
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        for state in ("old", "new"):
            sinks.write_partitioned_parquet(
                spark.range(3).withColumn("state", F.lit(state)), output, ["state"]
            )
    assert count_files_per_partition(output) == {"state=new": 1}


def test_json_records_keep_null_fields_and_write_nan_as_null(spark, output):
    rows = [(1, float("nan"), "NaN"), (2, None, ""), (3, float("-inf"), None)]
    df = spark.createDataFrame(rows, "id int, value double, note string")
    sinks.write_json_records(df, output)
    records = [
        json.loads(line)
        for file in list_data_files(output)
        for line in file.read_text().splitlines()
    ]
    assert records[:2] == [
        {"id": 1, "value": None, "note": "NaN"},
        {"id": 2, "value": None, "note": ""},
    ]
    assert collect_sorted_rows(sinks.read_json_records(spark, output, df.schema)) == [
        (1, None, "NaN"),
        *rows[1:],
    ]


def test_html_files_contain_only_pages_from_latest_run(spark, output):
    df = stripe_rows(
        spark.createDataFrame(list(enumerate(EDGE_CASE_TEXTS)), ["row_idx", "a<b"])
    )
    sinks.write_html_pages(sinks.render_html_pages(df, ["a<b"], 1), output)
    pages = sinks.render_html_pages(df, ["a<b"], 5, title="Two\tlines\n")
    sinks.write_html_pages(pages, output, file_each=True)

    files = list_data_files(output)
    assert [(file.parent.name, file.suffix) for file in files] == [
        ("page_no=0", ".htm"),
        ("page_no=1", ".htm"),
    ]
    file_contents = [file.read_text(encoding="utf-8") for file in files]
    assert file_contents == [html + "\n" for *_, html in collect_sorted_rows(pages)]
    rendered_rows = [
        [cell["text"] for cell in row]
        for html in file_contents
        for row in plain_html.parse_raw_tables(html)[0]
    ]
    body = [[str(index), text or ""] for index, text in enumerate(EDGE_CASE_TEXTS)]
    assert rendered_rows == [["", "a<b"], *body[:5], ["", "a<b"], *body[5:]]


def test_render_html_pages_query(spark, data_dir):
    pages = collect_sorted_rows(steps.render_html_pages(spark, data_dir))
    rendered_rows = [
        [cell["text"] for cell in row[1:]]
        for *_, html in pages
        for row in plain_html.parse_raw_tables(html)[0][1:]
    ]
    entries = sorted(
        read_raw_rows(data_dir, "bank_closures"), key=lambda entry: entry["entry_id"]
    )
    assert rendered_rows == [
        [entry["bank_name"] or "", entry["acquirer"] or ""] for entry in entries
    ]

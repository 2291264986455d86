"""Test HTML table parsing. The malformed markup is synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from tests import plain_html
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    read_raw_rows,
    collect_sorted_rows,
)
from tidemill.plans.steps import queries as steps
from tidemill.sources import html_tables, table_cells
from tidemill.sources.html_grid import parse_tables

HTML_FRAGMENTS = [
    *("<table>", "</table>", "<TABLE a='>'>", "<caption>", "</caption>", "<tbody>"),
    *("<tr>", "</tr>", "<td>", "<td>", "</td>", "<TH>", "</th>"),
    *("<td rowspan=2>", '<td colspan="2">', "<td ROWSPAN='3' colspan=2>"),
    *(
        "<td colspan=0 rowspan=x>",
        '<td title="colspan=3">',
        "<track>",
        "<br>",
        "<b>",
        "</b>",
    ),
    *(
        "<!-- <td> -->",
        "<script>'<td>'</script>",
        "<style>td>a{}</style>",
        "<!DOCTYPE html>",
    ),
    *("a", "b", " c\n", "&amp;", "&nbsp;", "&lt;td&gt;", "1 < 2"),
]


def extract_cell_texts(html: str) -> list:
    def expand_spans(spans: list) -> list:
        by_column = {
            col: text for start, stop, text, _ in spans for col in range(start, stop)
        }
        return [by_column.get(col) for col in range(max(by_column, default=-1) + 1)]

    return [[expand_spans(spans) for spans in table] for table in parse_tables(html)]


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), min_size=5, max_size=40))
def test_parse_tables_matches_reference_parser(fragments):
    html = "<table>" + "".join(fragments)
    grids = [
        {
            (row, column): (is_header, text or None)
            for row, spans in enumerate(grid)
            for start, stop, text, is_header in spans
            for column in range(start, stop)
        }
        for grid in parse_tables(html)
    ]
    assert grids == plain_html.parse_table_grids(html)


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<td>stray<table><td>a<td>b<tr><td>cut o", [[["a", "b"], ["cut o"]]]),
        ('<table><tr><td>a<a title="x > y', [[["a"]]]),
        ("<table><tr><td>a<!-- never closed <td>b", [[["a"]]]),
        ("<table><tr><td>a<table><tr><td>b<td>c</table>d</table>", [[["abcd"]]]),
        ("<table><tr><td>&am<b></b>p; &#x27;</table>", [[["&amp; '"]]]),
        ("<table><tr><td>a<td rowspan=9>b<tr></table>", [[["a", "b"], [None, "b"]]]),
        (
            "<table><tr><td>a<td rowspan=2>b<tr><td colspan=3>c<td>d",
            [[["a", "b"], ["c", "b", "c", "d"]]],
        ),
    ],
)
def test_parses_malformed_tables(html, expected):
    assert extract_cell_texts(html) == expected


def test_selected_table_is_read_by_header_and_parsed_once(spark):
    first = "<table><td>x</table>"
    second = "<table><tr><th>B<th>No.<th>B<tr><td>1<td>NA<td>3<tr><tr><td>4</table>"
    pages = spark.createDataFrame(
        [(1, first + second), (2, first)], "id int, html string"
    )
    rows = html_tables(pages, "html", ["No.", "B"], table=1, on_error="skip")
    assert get_physical_plan(rows).count("ArrowEvalPython") == 1
    assert collect_sorted_rows(rows) == [(1, 0, None, "1"), (1, 1, None, "4")]
    with pytest.raises(SparkRuntimeException, match='"id":2,"problem":"no_table"'):
        html_tables(pages, "html", ["B"], table=1).collect()


def test_handles_oversized_spans_and_character_references(spark):
    colspan = "colspan=" + "9" * 5000
    oversized_cell = f"<td {colspan} rowspan=99999999999>&#{'1' * 5000};"
    first = f"<table><th {colspan}>A<th>B<tr>{oversized_cell}<td>x<tr><td>y"
    pages = spark.createDataFrame(
        [(f"{first}</table><table><td {colspan}>",)], "html string"
    )
    rows = html_tables(pages, "html", ["A", "B"])
    assert collect_sorted_rows(rows) == [(0, "\ufffd", "x"), (1, "\ufffd", "y")]


def test_large_colspans_are_expanded_in_spark(spark):
    pages = spark.createDataFrame(
        [("<table><td colspan=200000>a<td>b",)], "html string"
    )
    agg_exprs = "count(DISTINCT col_idx)", "count(*)", "max(col_idx)"
    cell_stats = table_cells(pages, "html").selectExpr(*agg_exprs)
    assert collect_sorted_rows(cell_stats) == [(200_001, 200_001, 200_000)]


def test_html_tables_query(spark, data_dir):
    expected = []
    for page in read_raw_rows(data_dir, "bank_pages"):
        columns = plain_html.header_columns(page["html"])
        if {"CityCity", "StateSt"} <= set(columns):
            grid = plain_html.parse_table_grids(page["html"])[0]
            for position, row in enumerate(sorted({row for row, _ in grid} - {0})):
                cells = (
                    grid.get((row, columns[text]), (False, None))
                    for text in ("CityCity", "StateSt")
                )
                expected.append(
                    (page["page_id"], position, *(text for _, text in cells))
                )
    assert_same_rows(steps.html_tables(spark, data_dir), expected)

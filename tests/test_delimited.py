"""Tests for parsing delimited text with varying field counts. Malformed lines are synthetic."""

import itertools

import pytest

from tests.support import assert_same_rows, collect_sorted_rows
from tidemill.sources import LineFormat, parse_delimited, read_delimited, split_lines


def reference_parse_line(line: str, sep: str) -> list[str] | None:
    """Split a line into fields character by character. Return None if a quote is unclosed."""
    fields, state = [""], "start"
    for character in line:
        if character == '"' and state != "plain":
            fields[-1] += '"' * (state == "closed")
            state = "closed" if state == "quoted" else "quoted"
        elif character == sep and state != "quoted":
            fields.append("")
            state = "start"
        else:
            fields[-1] += character
            state = "quoted" if state == "quoted" else "plain"
    return None if state == "quoted" else fields


@pytest.mark.parametrize("sep", ["\t", "|", "^"])
def test_all_short_lines_match_reference_parser(spark, sep):
    lines = [
        "".join(chars)
        for n in range(1, 9)
        for chars in itertools.product(f'a"{sep}', repeat=n)
    ]
    expected = [
        (line, *(field or None for field in (fields + [""] * 3)[:3]))
        for line in lines
        if (fields := reference_parse_line(line, sep)) and len(fields) <= 3
    ]
    lines_df = spark.createDataFrame(
        [(line, line) for line in lines], "original string, line string"
    )
    assert_same_rows(parse_delimited(lines_df, "line", LineFormat(3, sep)), expected)


def test_defects_are_classified_in_order_of_precedence(spark):
    cases = {
        None: "blank",
        "  ": "blank",
        "\t": None,
        'a\tb\t"c': "open_quote",
        "a\tb\t": "too_many_fields",
    }
    lines_df = spark.createDataFrame([(line,) for line in cases], "line string")
    defects_df = split_lines(lines_df, "line", LineFormat(2)).select("line", "defect")
    assert dict(collect_sorted_rows(defects_df)) == cases


def test_large_quoted_field_is_not_truncated(spark):
    text = 'say "a"\t' * 50_000
    line = '"' + text.replace('"', '""') + '"\tend'
    lines_df = spark.createDataFrame([(line,)], "line string")
    assert collect_sorted_rows(parse_delimited(lines_df, "line", LineFormat(2))) == [
        (text, "end")
    ]


def test_read_delimited_rows_are_unaffected_by_column_pruning(spark, tmp_path):
    (tmp_path / "export.tsv").write_bytes(
        b"NA\t1\tx\r\nshort\n\ntoo\tlong\tby\tone\n?\ttwo\ty"
    )
    line_format = LineFormat(3, missing=["?"])
    parsed_df = read_delimited(spark, str(tmp_path), line_format, types={1: "int"})
    assert collect_sorted_rows(parsed_df) == [
        ("NA", 1, "x"),
        ("short", None, None),
        (None, None, "y"),
    ]
    assert parsed_df.count() == len(parsed_df.select("_c0").collect()) == 3


def test_rejects_multi_character_separator():
    with pytest.raises(ValueError, match="one character"):
        LineFormat(2, "||")

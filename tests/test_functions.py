"""Table-driven tests for the column functions. Email addresses and codes are synthetic."""

import html
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.support import utc_datetime, evaluate_column_function, collect_sorted_rows
from tidemill import functions as fn

CASES = {
    fn.email_provider: {
        "a@example.com": "example.com",
        "a@b@Example.ORG": "Example.ORG",
        "nobody": "nobody",
        "a@": "",
    },
    fn.route_legs: {
        "AAA-BBB": 1,
        "AAA-BBB-CCC-AAA": 3,
        "AAA": 0,
        "AAA–BBB": 0,
        "": 0,
        "--": 2,
    },
    fn.route_stops: {
        "aaa-BBB": ["AAA", "BBB"],
        "AAA": None,
        "AAA-BBB\n": None,
        "AAA--BBB": None,
    },
    fn.booking_code: {
        "ab12cd": "AB12CD",
        "PENDING": None,
        "AB12C\n": None,
        "ÄB12CD": None,
    },
    fn.ticket_type_code: {
        "Multi-City": 1,
        "multi return": 1,
        "ONE WAY": 2,
        "return one stop": 2,
        "None": 2,
        "Return": 3,
        "Round trip": None,
        "6ab": None,
    },
    fn.promo_flag: {
        **dict.fromkeys(
            ["SAVE10", "123", "", "FLY15\n", "my-special", "skywards-x"], 1
        ),
        **dict.fromkeys(
            ["Special", "SAVE-10", "save10", "ÉTÉ20", "FLY15\r", "FLY15\n\n", "a\nB"], 0
        ),
    },
    fn.ticket_class_code: {
        **dict.fromkeys(["FF", "first", "Flex Economy", "Suite (FIRST)"], 1),
        **dict.fromkeys(["JY", "Business", "Economy/Business"], 2),
        "W": 3,
        **dict.fromkeys(["YY", "economy", "Premium Economy"], 4),
        **dict.fromkeys(["yy", " Y", "C", "", "x\nY"]),
    },
    fn.acquisition_channel: {
        **dict.fromkeys(
            ["(none)", "(not set)", "email_notification", "12345", "¾", "٤٢"]
        ),
        "None": "none",
        "E-Mail": "email",
        "social mail": "email",
        "PaidSocial": "social_media",
        "1.5": "1.5",
        "CPC": "cpc",
        "": "",
    },
    fn.is_numeric: {
        "12": True,
        "٢٠": True,
        "½": True,
        "": False,
        "1.5": False,
        "1\n": False,
    },
    fn.fold_digits: {"٢٠:٠٨": "20:08", "۵۱": "51", "20": "20", "é٣": "é3"},
    fn.lower_text: {"ÉIRE ": "éire ", "ΟΔΟΣ": "οδος"},
    fn.upper_text: {"straße": "STRASSE"},
    fn.whole_number: {
        "03": 3,
        "9" * 9: 999_999_999,
        **dict.fromkeys(["1" * 10, "-1", " 2", "٢", ""]),
    },
    fn.null_if_missing: {
        "NA": None,
        "": None,
        "#N/A N/A": None,
        "na": "na",
        " NA": " NA",
    },
    fn.normalize_time: {
        "20:08:51": "20:08:51",
        "8:5:3": "08:05:03",
        "0:00:0": "00:00:00",
        "٢٠:۰8:٥": "20:08:05",
        **dict.fromkeys(
            ["24:00:00", "1:60:00", "8:08:51 PM", " 20:08:51", "20:08", "1:2:3\n", ""]
        ),
    },
    fn.normalize_date: {
        **dict.fromkeys(
            [
                "9/1/2015",
                "2015/9/1",
                "9/1/15",
                "2015-9-01",
                "20150901",
                "01SEP15",
                "september 1, 2015",
            ],
            date(2015, 9, 1),
        ),
        **dict.fromkeys(
            ["13/9/2015", "13/9/15", "٢٠١٥-٠٩-١٣", "۹/۱۳/۲۰۱۵"], date(2015, 9, 13)
        ),
        "1/1/99": date(2099, 1, 1),
        "0001-01-01": date(1, 1, 1),
        "1582-10-10": date(1582, 10, 10),
        **dict.fromkeys(
            ["2/30/2015", "2/29/1900", "0000-01-01", "0/1/2015", "13/13/2015", "junk"]
        ),
        **dict.fromkeys(
            [" 2015-09-01", "2015-09-01\n", "1Sep15", "Sep 1, 2015", "2015-09", ""]
        ),
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_column_function_returns_expected_values(spark, function):
    cases = CASES[function] | {None: None}
    assert (
        dict(zip(cases, evaluate_column_function(spark, function, list(cases))))
        == cases
    )


def test_normalize_date_round_trips_unambiguous_formats(spark):
    days_df = spark.range(36_525).select(
        F.date_add(F.lit("2000-01-01"), F.col("id").cast("int")).alias("day")
    )
    for date_format in (
        "yyyy-M-d",
        "M/d/yyyy",
        "yyyy/MM/dd",
        "M/d/yy",
        "yyyyMMdd",
        "ddMMMyy",
        "MMMM d, yyyy",
    ):
        parsed_date = fn.normalize_date(F.date_format("day", date_format))
        assert days_df.filter(
            ~parsed_date.eqNullSafe(F.col("day"))
        ).isEmpty(), date_format


def test_normalize_date_accepts_custom_formats(spark):
    day_first = evaluate_column_function(
        spark,
        lambda col: fn.normalize_date(col, ["d.M.yyyy"]),
        ["1.2.2020", "1x2x2020"],
    )
    assert day_first == [date(2020, 2, 1), None]
    with pytest.raises(ValueError, match="HH"):
        fn.normalize_date("value", ["yyyy HH"])


def test_only_null_ticket_types_are_filled(spark):
    rows = [
        (None, "A-B"),
        (None, "A-B-A"),
        (None, "A-B-C-A"),
        (None, "A"),
        ("", "A-B"),
        ("x", None),
    ]
    orders_df = spark.createDataFrame(rows, "type string, route string")
    filled = [
        row[0]
        for row in orders_df.select(fn.filled_ticket_type("type", "route")).collect()
    ]
    assert filled == ["one way", "return", "multicity", None, "", "x"]


def test_escape_html_is_single_line_and_round_trips(spark):
    texts = ["<a href='x'>&amp;\"", "tab\tline\r\n", "é😀"]
    escaped = evaluate_column_function(spark, fn.escape_html, texts)
    assert [html.unescape(text) for text in escaped] == texts
    assert not set("".join(escaped)) & set("<>\"'\t\r\n")


def test_timestamp_functions_ignore_session_time_zone(spark):
    # The first two instants have the same local time in the session time zone because DST ends.
    instants = [
        utc_datetime(2020, 11, 1, 4),
        utc_datetime(2020, 11, 1, 5),
        utc_datetime(1969, 12, 31, 23, 59, 59, 999_999),
    ]
    assert evaluate_column_function(spark, fn.to_local_time, instants, "timestamp") == [
        datetime(2020, 11, 1, 12),
        datetime(2020, 11, 1, 13),
        datetime(1970, 1, 1, 7, 29, 59, 999_999),
    ]
    boundaries = [utc_datetime(2020, 7, 1), instants[2]]
    assert evaluate_column_function(spark, fn.utc_day, boundaries, "timestamp") == [
        date(2020, 7, 1),
        date(1969, 12, 31),
    ]
    assert evaluate_column_function(spark, fn.utc_month, boundaries, "timestamp") == [
        date(2020, 7, 1),
        date(1969, 12, 1),
    ]
    assert evaluate_column_function(spark, fn.utc_quarter, boundaries, "timestamp") == [
        date(2020, 7, 1),
        date(1969, 10, 1),
    ]


def test_load_timestamp_is_constant_across_partitions(spark):
    assert (
        spark.range(1000, numPartitions=4)
        .select(fn.load_timestamp())
        .distinct()
        .count()
        == 1
    )
    with pytest.raises(ValueError, match="time zone"):
        fn.load_timestamp(datetime(2021, 1, 1))


def test_udfs_skip_nulls_and_preserve_bigint_precision(spark):
    numbers_df = spark.createDataFrame([(2**60 + 1,), (None,)], "n bigint")
    assert collect_sorted_rows(
        fn.map_column(numbers_df, "n", lambda n: n + 2, "bigint")
    ) == [
        (2**60 + 3,),
        (None,),
    ]
    split_udf = fn.scalar_udf(str.split, "array<string>")
    assert evaluate_column_function(spark, split_udf, ["a b", None]) == [
        ["a", "b"],
        None,
    ]

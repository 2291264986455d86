"""Test strict JSON decoding and schema inference. The malformed documents are synthetic."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows
from tidemill.sources import infer_records, json_envelope, open_envelope
from tidemill.sources.json_documents import parse_json


def make_bodies_df(spark, bodies):
    return spark.createDataFrame(list(enumerate(bodies)), "id int, body string")


def test_open_envelope_requires_single_complete_json_value(spark):
    valid = '{"results": [1]}'
    trailing = [
        valid + " x",
        valid + valid,
        valid + ",",
        valid + ",0",
        valid + "]",
        valid + ",1] x",
    ]
    invalid = [
        valid[:-1],
        " ",
        "[1",
        "{'results': []}",
        '{"results": [NaN]}',
        '{"results": [1,]}',
    ]
    cases = {
        **dict.fromkeys([valid, f"\r\n\t {valid}\n", '{"results": 1, "results": []}']),
        **dict.fromkeys([None, ""], "no_body"),
        **dict.fromkeys(
            [*trailing, *invalid, '{"results": [01]}', '{"results": ["\t"]}'],
            "not_json",
        ),
        **dict.fromkeys(
            ["null", "7", f"[{valid}]", json.dumps(valid), '{"Results": []}'],
            "no_results",
        ),
        **dict.fromkeys(
            ['{"results": "[]"}', '{"results": [], "results": null}'], "no_results"
        ),
    }
    problems = open_envelope(make_bodies_df(spark, cases), "body").select(
        "body", "problem"
    )
    assert dict(collect_sorted_rows(problems)) == cases


def test_type_mismatch_nulls_only_affected_field(spark):
    cases = {
        '{"n": 1, "s": "\\u00e9\\n", "in": {"f": 2, "b": true}}': (1, "é\n", 2.0, True),
        '{"n": "1", "s": 1, "in": {"f": "2", "b": 1}}': (None, None, None, None),
        '{"n": 1.0, "s": {}, "in": "text"}': (None, None, None, None),
        '{"n": 9223372036854775808, "S": "x", "in": {"f": 1e2}}': (
            None,
            None,
            100.0,
            None,
        ),
        '{"n": 1, "n": -9223372036854775808, "s": "", "in": [{"f": 1}]}': (
            -(2**63),
            "",
            None,
            None,
        ),
    }
    body = '{"items": [' + ",".join(cases) + "]}"
    schema = "n bigint, s string, `in` struct<f: double, b: boolean>"
    records = json_envelope(make_bodies_df(spark, [body]), "body", schema, key="items")
    flat = records.select("result_pos", "record.n", "record.s", "record.in.*")
    assert collect_sorted_rows(flat) == [
        (pos, *values) for pos, values in enumerate(cases.values())
    ]


def test_error_policies(spark):
    bodies = [
        '{"results": [{"user": 1}, {"user": {"a": ["x", 1]}}]}',
        "oops",
        '{"results": []}',
    ]

    def decode(on_error):
        schema = "a array<string>"
        return json_envelope(
            make_bodies_df(spark, bodies),
            "body",
            schema,
            member="user",
            on_error=on_error,
        )

    assert collect_sorted_rows(
        decode("skip").select("id", "result_pos", "record.a")
    ) == [(0, 1, ["x", None])]
    assert collect_sorted_rows(decode("keep").drop("record")) == [
        (0, 0, "no_record"),
        (0, 1, None),
        (1, None, "not_json"),
        (2, None, None),
    ]
    with pytest.raises(SparkRuntimeException, match='unusable input: {"id":'):
        decode("raise").collect()
    with pytest.raises(ValueError, match="on_error"):
        decode("ignore")


def test_schema_inference_preserves_all_values(spark, tmp_path):
    records = [
        {
            "n": 1,
            "x": 1,
            "mixed": {"a": 1},
            "blank": 5,
            "in": {"ok": True},
            "hollow": {},
        },
        {
            "n": None,
            "x": 2**70,
            "mixed": "text",
            "blank": "",
            "in": None,
            "list": [1, "a"],
        },
    ]
    (tmp_path / "records.json").write_text("\n".join(map(json.dumps, records)))
    loaded, paths = infer_records(spark, str(tmp_path))
    assert {
        path: (data_type, n) for path, data_type, n in collect_sorted_rows(paths)
    } == {
        "blank": ("string", 2),
        "hollow": ("struct", 1),
        "in": ("struct", 1),
        "in.ok": ("boolean", 1),
        "list": ("array", 1),
        "mixed": ("string", 2),
        "n": ("bigint", 1),
        "x": ("double", 2),
    }
    assert collect_sorted_rows(
        loaded.select("blank", "in.ok", "list", "mixed", "x")
    ) == [
        ("", None, ["1", "a"], "text", float(2**70)),
        ("5", True, None, '{"a":1}', 1.0),
    ]


def test_schema_inference_reports_and_preserves_fields_beyond_max_columns(
    spark, tmp_path
):
    wide_record = {f"m{i}": i for i in range(10_001)}
    (tmp_path / "records.json").write_text(f'{json.dumps(wide_record)}\n{{"m77": 1}}')
    loaded, paths = infer_records(spark, str(tmp_path), max_columns=2)
    assert paths.count() == len(wide_record) and loaded.columns == [
        "m0",
        "m77",
        "_record",
    ]
    assert [json.loads(record) for *_, record in collect_sorted_rows(loaded)] == [
        wide_record,
        {"m77": 1},
    ]


def test_inferred_schema_is_consistent_with_parsed_values(spark, tmp_path):
    users = [
        '{"n": "x", "n": 1, "huge": 1e400}',
        '{"a.b": 1, "a": {"b": "x"}, "huge": 4.0}',
    ]
    lines = ['{"results": [{"user": %s}]}' % user for user in users]
    (tmp_path / "responses.json").write_text("\n".join(lines))
    loaded, paths = infer_records(spark, str(tmp_path), envelope=("results", "user"))
    assert collect_sorted_rows(paths) == [
        *(("a", "struct", 1), ("a.b", "string", 1)),
        *(("huge", "double", 2), ("n", "bigint", 1)),
    ]
    actual = loaded.select("huge", "n", "`a.b`", "a.b")
    assert collect_sorted_rows(actual) == [
        (4.0, None, 1, "x"),
        (float("inf"), 1, None, None),
    ]


def test_decodes_valid_bodies_exceeding_fast_parser_limits(spark):
    oversized_fields = [
        '"x": "%s"' % ("a" * 20_000_001),
        '"x": ' + "7" * 5000,
        '"%s": 1' % ("a" * 50_001),
        '"x": ' + '[{"]":' * 20_000 + "1" + "}]" * 20_000,
    ]
    valid = [
        '{"results": [{"user": {"n": 5, %s}}]}' % field for field in oversized_fields
    ]
    invalid = [
        valid[1] + "]",
        valid[1].replace("5", "NaN"),
        valid[3].replace(":1}", ":1,}"),
    ]
    df = make_bodies_df(spark, valid + invalid)
    users = json_envelope(
        df, "body", "n bigint, x string", member="user", on_error="keep"
    )
    assert collect_sorted_rows(
        users.selectExpr("id", "record.n", "length(record.x)", "problem")
    ) == [
        (0, 5, 20_000_001, None),
        *((row_id, 5, None, None) for row_id in (1, 2, 3)),
        *((row_id, None, None, "not_json") for row_id in (4, 5, 6)),
    ]


def test_fast_and_fallback_parsers_produce_same_types(spark):
    user = '{"price": 1.50, "n": 7, "none": null, "tags": ["%s", {}]}' % ("t" * 2000)
    bodies = ['{"user": %s, "x": %s}' % (user, number) for number in ("7", "7" * 5000)]
    parsed = parse_json(make_bodies_df(spark, bodies), "body", "whole")
    users = parsed.selectExpr("variant_get(whole, '$.user') AS found")
    first, second = collect_sorted_rows(
        users.selectExpr("schema_of_variant(found)", "to_json(found)")
    )
    assert first == second


@settings(deadline=None)
@given(
    st.recursive(
        st.none()
        | st.booleans()
        | st.integers(-(2**63), 2**63 - 1)
        | st.floats(-9, 9)
        | st.text(),
        lambda values: st.lists(values) | st.dictionaries(st.text(), values),
    )
)
def test_fallback_parser_round_trips_any_value(spark, value):
    long_text = "é" * 1000
    document = {
        "n" * 50_001: value,
        "in": [[long_text, value], value, {"a": value, long_text: [long_text]}, None],
    }
    df = spark.range(1, numPartitions=1).withColumn("body", F.lit(json.dumps(document)))
    (row,) = parse_json(df, "body", "whole").select(F.to_json("whole")).collect()
    assert json.loads(row[0]) == document

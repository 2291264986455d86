"""Test DataFrame operators, comparing the skew-aware ones with their native Spark equivalents."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows
from tidemill import operators as op
from tidemill.session import ROWS_PER_TASK_KEY, session_settings

NAN = float("nan")


@pytest.fixture
def events(spark):
    """Return skewed events: 50% on one hot key, 20% on the null key, the rest on many rare keys."""
    rng = random.Random(1)
    keys = ["hot"] * 150 + [None] * 60 + [f"k{n % 40}" for n in range(90)]
    rng.shuffle(keys)
    rows = [(key, n, rng.choice([None, 1, 2, 3])) for n, key in enumerate(keys)]
    return spark.createDataFrame(
        rng.sample(rows, len(rows)), "key string, id bigint, value int"
    )


def test_raises_on_unknown_columns(spark):
    df = spark.range(1)
    for operation in (
        lambda: op.drop_columns(df, ["nope"]),
        lambda: op.rename_columns(df, {"nope": "x"}),
        lambda: op.name_positions(df, {3: "x"}),
        lambda: op.unwrap_struct(df, "nope"),
    ):
        with pytest.raises(ValueError, match="lacks the columns"):
            operation()


def test_column_positions_refer_to_source_file(spark):
    df = spark.createDataFrame([(0, 1, 2, 3)], [f"_c{n}" for n in range(4)])
    renamed = op.name_positions(
        op.drop_positions(op.first_columns(df, 3), [1]), {2: "third"}
    )
    assert renamed.first().asDict() == {"_c0": 0, "third": 2}


def test_column_names_can_be_swapped_and_contain_dots(spark):
    df = spark.createDataFrame([(1, 2)], ["a.b", "c"])
    assert op.rename_columns(df, {"a.b": "c", "c": "a.b"}).first().asDict() == {
        "c": 1,
        "a.b": 2,
    }
    assert op.first_columns(df, 1).columns == ["a.b"]


def test_select_nested_supports_structs_and_maps(spark):
    rows = [(("x",), {"city": "y"}), (None, {})]
    df = spark.createDataFrame(
        rows, "name struct<last: string>, home map<string, string>"
    )
    flat = op.select_nested(df, ["name.last", "home.city"])
    assert flat.columns == ["last", "city"]
    assert collect_sorted_rows(flat) == [("x", "y"), (None, None)]


def test_filters_keep_nulls(spark):
    states = spark.createDataFrame([("NE",), ("ne",), (None,)], "state string")
    assert collect_sorted_rows(op.exclude_values(states, "state", ["NE", "KS"])) == [
        ("ne",),
        (None,),
    ]
    assert op.exclude_values(states, "state", []).count() == 3
    assert collect_sorted_rows(op.drop_where_equal(states, "state", "ne")) == [
        ("NE",),
        (None,),
    ]


def test_nan_becomes_null_at_any_depth(spark):
    schema = (
        "x float, a array<double>, m map<string, double>, s struct<y: double>, t string"
    )
    rows = [
        (NAN, [NAN, 1.0], {"k": NAN}, (NAN,), "NaN"),
        (float("inf"), None, None, None, ""),
    ]
    cleaned = op.nan_to_null(spark.createDataFrame(rows, schema))
    assert [tuple(row) for row in cleaned.collect()] == [
        (None, [None, 1.0], {"k": None}, (None,), "NaN"),
        (float("inf"), None, None, None, ""),
    ]


def test_select_once_prevents_reevaluation_in_filter(spark):
    derived = op.select_once(
        spark.range(9), "id", digest=F.md5(F.col("id").cast("string"))
    )
    assert (
        get_physical_plan(derived.filter("digest > '5' AND digest < 'f'")).count("md5")
        == 1
    )


def test_latest_per_key_returns_entire_row_including_nulls(spark):
    rows = [
        ("a", None, 9, "oldest"),
        ("a", 5, 1, "older"),
        ("a", 5, 2, None),
        (None, 1, 3, "x"),
    ]
    df = spark.createDataFrame(rows, "key string, time int, id int, note string")
    latest = op.latest_per_key(df, ["key"], ["time", "id"], n=F.count("*"))
    assert collect_sorted_rows(latest) == [("a", 5, 2, None, 3), (None, 1, 3, "x", 1)]


def test_top_per_group_limits_before_shuffle(spark):
    rows = [(None, "b", 2), (None, "a", 2), (None, "c", 4), ("g", "z", 1)]
    counts = spark.createDataFrame(rows, "group string, item string, n bigint")
    top = op.top_per_group(counts, "group", "item", "n", 2, "rank", "share")
    assert "Partial" in next(
        line
        for line in reversed(get_physical_plan(top).splitlines())
        if "WindowGroupLimit" in line
    )
    assert collect_sorted_rows(top) == [
        ("g", "z", 1, 1, 1.0),
        (None, "a", 2, 2, 0.25),
        (None, "c", 4, 1, 0.5),
    ]


def test_measure_skew_detects_hot_keys_from_small_sample(spark):
    df = spark.range(300_000).select(
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    )
    assert not op.measure_skew(df, ["key"]).hot_hashes
    with session_settings(spark, {ROWS_PER_TASK_KEY: 10_000}):
        skew = op.measure_skew(df, ["key"])
    assert collect_sorted_rows(df.filter(skew.is_hot).distinct()) == [(0,)]
    assert 9 <= skew.fan_out <= 12


@pytest.mark.parametrize("partitions", [1, 3, 50])
def test_row_index_is_contiguous_and_follows_sort_order(
    spark, tiny_tasks, events, partitions
):
    order = op.sort_order(["key", "-value", "id"])
    expected = events.select(F.row_number().over(Window.orderBy(*order)) - 1, "*")
    with session_settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        assert_same_rows(op.with_row_index(events, order), expected)


def test_sorted_rows_have_nulls_last_in_both_directions(spark):
    rows = [("a", "z"), ("a", "b"), ("a", None), ("b", "c"), (None, "x")]
    df = spark.createDataFrame(rows[::-1], "state string, city string")
    assert [
        tuple(row) for row in op.sort_rows(df, ["state", "-city"]).collect()
    ] == rows


@pytest.mark.parametrize("direction", [F.asc, F.desc])
def test_lag_and_running_total_on_hot_keys_match_native_window(
    tiny_tasks, events, direction
):
    skew = op.measure_skew(events, ["key"])
    order = [direction("id")]
    assert len(skew.hot_hashes) == 2
    window = Window.partitionBy("key").orderBy(*order)
    previous = op.with_previous(events, skew, order, "value", "previous")
    assert_same_rows(previous, events.select("*", F.lag("value").over(window)))
    total = op.with_running_total(events, skew, order, F.col("id"), "total")
    assert_same_rows(total, events.select("*", F.sum("id").over(window)))


def test_hot_key_is_split_across_partitions(spark, tiny_tasks, events):
    skew = op.measure_skew(events, ["key"])
    labels = events.select("key", F.upper("key").alias("label")).distinct()
    with session_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 16,
        },
    ):
        for result in (
            op.with_previous(events, skew, ["id"], "value", "label"),
            op.lookup_join(events, labels, skew, "id"),
        ):
            partition_ids = [
                row.task
                for row in result.withColumn("task", F.spark_partition_id()).collect()
                if row.key == "hot"
            ]
            assert max(map(partition_ids.count, partition_ids)) < len(partition_ids) / 2


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_native_join(tiny_tasks, events, how):
    labels = (
        events.select("key", F.upper("key").alias("label"))
        .distinct()
        .filter("key < 'k3'")
    )
    salted = op.lookup_join(events, labels, op.measure_skew(events, ["key"]), "id", how)
    assert_same_rows(salted, events.join(labels, "key", how))


def test_deduplicates_within_partitions(spark):
    df = spark.range(1000, numPartitions=2).withColumn(
        "key", F.greatest("id", F.lit(997))
    )
    assert collect_sorted_rows(op.thin_out_copies(df, "key")) == [
        (0, 997),
        (500, 997),
        (998, 998),
        (999, 999),
    ]

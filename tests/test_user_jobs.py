"""Tests for the user jobs: outputs, failure recovery and invalid input handling.

The users and malformed responses are synthetic.
"""

import json
from collections import Counter
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    UNSAFE_PARTITION_VALUES,
    assert_same_rows,
    utc_datetime,
    list_data_files,
    make_landing_df,
    read_raw_rows,
    collect_sorted_rows,
    write_tables,
)
from tidemill.plans.users import checks, maintenance, publish, queries, responses
from tidemill.plans.users.retention import RetainedSightings
from tidemill.sinks import read_csv
from tidemill.sources import UnusableInputError, load_table
from tidemill.streaming.queries import stream_user_export


def make_response(payload_id: int, *users: dict | None) -> dict:
    body = json.dumps({"results": [{"user": user} for user in users]})
    return {
        "payload_id": payload_id,
        "url": "api",
        "fetched_at": utc_datetime(2020, 1, 1),
        "body": body,
    }


def make_user(gender: str, state: str) -> dict:
    return {
        "gender": gender,
        "location": {"state": state, "city": "x"},
        "email": "a@mail.test",
    }


def test_publish_users_reads_input_once_and_overwrites_both_outputs(spark, output):
    publish.publish_users(
        make_landing_df(
            spark, "user_payloads", [make_response(1, make_user("male", "old"))]
        ),
        output,
    )

    udf_calls = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counting_udf(body):
        udf_calls.add(1)
        return body

    rows = [
        make_response(payload_id, make_user("female", "07")) for payload_id in range(6)
    ]
    payloads_df = make_landing_df(spark, "user_payloads", rows).withColumn(
        "body", counting_udf.asNondeterministic()("body")
    )
    published = publish.publish_users(
        payloads_df, output, utc_datetime(2021, 1, 1), single_file=True
    )

    assert collect_sorted_rows(published.counts) == [("female", "mail.test", 6)]
    export_rows = collect_sorted_rows(published.export.select("state", "current_time"))
    assert export_rows == [("07", datetime(2021, 1, 1, 8))] * 6
    assert udf_calls.value == 6
    (export_file,) = list_data_files(f"{output}/user_export")
    assert export_file.parts[-3:-1] == ("gender=female", "state=07")
    (counts_file,) = list_data_files(f"{output}/user_provider_counts")
    assert (
        counts_file.read_text() == "gender,email_provider,count\nfemale,mail.test,6\n"
    )


@pytest.mark.parametrize(
    "job", [publish.publish_provider_counts, publish.publish_user_export]
)
def test_unusable_input_is_reported_and_raises_in_strict_mode(spark, output, job):
    rows = [
        make_response(1, make_user("male", "a"), None),
        make_response(2) | {"body": "{"},
        make_response(3),
    ]
    payloads_df = make_landing_df(spark, "user_payloads", rows)
    with pytest.raises(UnusableInputError, match="'payload_id': 1, 'result_pos': 1"):
        job(payloads_df, output, strict=True)
    assert list_data_files(output) == list_data_files(f"{output}/unusable_responses")
    assert job(payloads_df, output).count() == 1
    unusable_df = spark.read.parquet(f"{output}/unusable_responses")
    assert collect_sorted_rows(unusable_df) == [
        (1, 1, "no_record"),
        (2, None, "not_json"),
    ]


def test_validation_quarantines_malformed_responses_and_reports_partial_ones(
    spark, output
):
    malformed_response = make_response(7) | {"http_status": 502, "body": "<html>"}
    with pytest.raises(UnusableInputError, match="'payload_id': 7"):
        responses.validate_responses(
            make_landing_df(spark, "user_payloads", [malformed_response]),
            output,
            strict=True,
        )
    quarantined_df = spark.read.parquet(f"{output}/response_quarantine")
    assert collect_sorted_rows(quarantined_df) == [
        (7, "api", datetime(2020, 1, 1), 502, "<html>", "not_json")
    ]
    partial_df = make_landing_df(spark, "user_payloads", [make_response(8, {}, None)])
    with pytest.raises(UnusableInputError, match="'payload_id': 8"):
        responses.validate_responses(partial_df, output, strict=True)


def test_all_users_are_stored_with_inferred_schema(spark, output):
    rows = [
        make_response(1, {"dob": 1, "in": {"zip": 2}}, None),
        make_response(2, {"in": {"zip": "03"}, "rare": 0.5}),
    ]
    responses.store_with_inferred_schema(
        make_landing_df(spark, "user_payloads", rows), output
    )
    stored_df = spark.read.parquet(f"{output}/users")
    assert stored_df.dtypes == [
        ("dob", "bigint"),
        ("in", "struct<zip:string>"),
        ("rare", "double"),
    ]
    assert collect_sorted_rows(stored_df.select("dob", "in.zip", "rare")) == [
        (1, "2", None),
        (None, "03", 0.5),
    ]


def test_gender_filter_prunes_other_partitions(spark, output):
    payloads_df = make_landing_df(
        spark,
        "user_payloads",
        [make_response(1, make_user("female", "a"), make_user("male", "a"))],
    )
    publish.publish_user_export(payloads_df, output)
    for file in list_data_files(f"{output}/user_export/gender=male"):
        file.write_text("corrupted on purpose, so that opening it would fail")
    city_totals_df = publish.city_totals(
        publish.read_export(spark, output, gender="female")
    )
    assert collect_sorted_rows(city_totals_df) == [("a", "x", 1, None, None)]


def test_each_record_is_written_unchanged_to_one_status_partition(
    spark, odd_dir, output
):
    records_df = load_table(spark, odd_dir, "user_records")
    failures_df = checks.partition_by_validity(records_df, output)
    valid_df, invalid_df = (
        spark.read.parquet(f"{output}/checked_records/status={s}")
        for s in ("sound", "failing")
    )
    assert_same_rows(
        invalid_df.select("record_id"), failures_df.select("record_id").distinct()
    )
    assert_same_rows(valid_df.union(invalid_df).drop("failed_checks"), records_df)


def test_load_that_fails_between_table_commits_must_be_retried(
    spark, output, stop_before_record
):
    def make_load_args(month: int, provider: str):
        row = {
            "record_id": month,
            "fetched_at": utc_datetime(2020, month, 1),
            "username": "u",
            "email": f"@{provider}",
        }
        return date(2020, month, 1), make_landing_df(spark, "user_records", [row])

    counts = maintenance.ProviderCounts(spark, output)
    counts.load(*make_load_args(1, "old"))
    with stop_before_record("counted_accounts"):
        counts.load(*make_load_args(2, "new"))
    with pytest.raises(RuntimeError, match="2020-02-01 stopped halfway"):
        counts.load(*make_load_args(3, "newer"))
    counts.load(*make_load_args(2, "new"))
    counts.publish()
    assert collect_sorted_rows(counts.history.read().drop("gender")) == [
        (date(2020, 1, 1), "old", 1, 1),
        (date(2020, 2, 1), "new", 1, 1),
        (date(2020, 2, 1), "old", 0, -1),
    ]
    published_df = read_csv(spark, f"{output}/account_counts", publish.COUNTS_SCHEMA)
    assert collect_sorted_rows(published_df) == [(None, "new", 1)]


def test_approx_rolling_reach_is_close_to_exact_count(spark, data_dir):
    observations = [
        (
            (record["location"] or {}).get("state"),
            record["fetched_at"].date(),
            record["username"],
        )
        for record in read_raw_rows(data_dir, "user_records")
        if record["username"]
    ]
    reach = collect_sorted_rows(queries.approx_rolling_user_reach(spark, data_dir))
    assert Counter(row[:2] for row in reach) == Counter(
        {observation[:2] for observation in observations}
    )
    for state, day, n_observations, estimate in reach:
        usernames = [
            name
            for s, d, name in observations
            if s == state and day - timedelta(27) <= d <= day
        ]
        assert n_observations == len(usernames)
        assert estimate == pytest.approx(len(set(usernames)), rel=0.05, abs=3)


@pytest.mark.parametrize(
    "query",
    [
        queries.user_export,
        queries.user_export_upsert,
        queries.user_export_compaction,
        queries.user_export_erasure,
        stream_user_export,
    ],
)
def test_exports_preserve_unsafe_partition_values(spark, tmp_path, query):
    users = [
        make_user(text, text) | {"username": text} for text in UNSAFE_PARTITION_VALUES
    ]
    records = [
        user | {"record_id": n, "fetched_at": utc_datetime(2020, 6, 1)}
        for n, user in enumerate(users)
    ]
    landing_tables = {
        "user_payloads": [make_response(1, *users)],
        "user_records": records,
    }
    data_dir = write_tables(tmp_path, landing_tables)
    stored_df = query(spark, data_dir).select("gender", "state")
    assert_same_rows(stored_df, [(text, text) for text in UNSAFE_PARTITION_VALUES])


def test_reloading_records_under_new_date_leaves_counts_unchanged(
    spark, odd_dir, output
):
    counts = maintenance.ProviderCounts(spark, output)
    records_df = load_table(spark, odd_dir, "user_records")
    counts.load(date(2021, 1, 1), records_df)
    before = collect_sorted_rows(counts.latest())
    counts.load(date(2021, 1, 2), records_df.filter("record_id % 2 = 0"))
    assert before and collect_sorted_rows(counts.latest()) == before


def test_erasure_removes_all_copies_after_interrupted_runs(
    spark, output, stop_before_record, monkeypatch
):
    observations = [
        ("moved", "a", 1),
        ("moved", "b", 4),
        ("lapsed", "a", 1),
        ("lapsed", "c", 3),
    ]
    observations += [(None, "a", 1), (None, "a", 5), ("", "a", 2)]
    records = [
        make_user("male", state)
        | {"record_id": n, "username": name, "fetched_at": utc_datetime(2020, month, 1)}
        for n, (name, state, month) in enumerate(observations)
    ]
    export = RetainedSightings(spark, output)
    cutoff = utc_datetime(2020, 4, 1)
    export.store(make_landing_df(spark, "user_records", records))
    with stop_before_record():
        export.erase_lapsed(cutoff)
    assert export.read().count() == len(records)
    with monkeypatch.context() as skip_cleanup_patch:
        skip_cleanup_patch.setattr(
            RetainedSightings, "_empty_old_copies", lambda _: None
        )
        export.erase_lapsed(cutoff)

    export.erase_lapsed(cutoff)
    ids_on_disk = [
        n
        for file in list_data_files(output)
        for n in pq.ParquetFile(file).read()["record_id"]
    ]
    assert sorted(n.as_py() for n in ids_on_disk) == [0, 1, 5]
    assert collect_sorted_rows(export.read().select("record_id")) == [(0,), (1,), (5,)]

"""Tests for incremental processing and failure recovery in the streaming jobs."""

import json
from datetime import timedelta
from pathlib import Path

import pytest

from tests.support import (
    assert_same_rows,
    utc_datetime,
    file_scans,
    make_bank_page,
    read_raw_rows,
    collect_sorted_rows,
    write_tables,
)
from tidemill.plans.orders.cleaning import ORDER_COLUMNS
from tidemill.session import ROWS_PER_TASK_KEY, session_settings
from tidemill.streaming import banks, matching, orders, queries, users
from tidemill.streaming.runtime import BatchLog, StreamJob, await_termination

NOON = utc_datetime(2020, 6, 1, 12)


@pytest.fixture
def job(spark, tmp_path) -> StreamJob:
    folders = str(tmp_path / "inbox"), str(tmp_path / "output")
    return StreamJob(spark, *folders, catch_up=True, state_partitions=2)


def write_to_inbox(job: StreamJob, table: str, *rows: dict) -> None:
    inbox = Path(job.inbox) / table
    write_tables(inbox / f"delivery-{len(list(inbox.glob('*')))}", {table: list(rows)})


def test_stream_order_dedup(spark, data_dir):
    orders_by_id = {
        row["order_id"]: row for row in read_raw_rows(data_dir, "flight_orders")
    }
    dedup_keys = {
        order_id: tuple(map(row.get, ("ordered_at", *ORDER_COLUMNS)))
        for order_id, row in orders_by_id.items()
    }
    result = queries.stream_order_dedup(spark, data_dir)
    emitted_ids = [row[0] for row in collect_sorted_rows(result)]
    assert_same_rows(
        [dedup_keys[order_id] for order_id in emitted_ids],
        list(set(dedup_keys.values())),
    )
    assert_same_rows(
        result,
        [
            tuple(map(orders_by_id[order_id].get, result.columns))
            for order_id in emitted_ids
        ],
    )


def test_order_is_emitted_immediately_and_exactly_once(spark, job):
    order = {"ordered_at": NOON, "received_at": NOON, "no_pax": "1"}
    variants = [
        order | {"country_code": ""},
        order | {"ordered_at": NOON + timedelta(microseconds=1)},
    ]
    for first_id, batch, expected in (
        (0, [order], [0]),
        (1, [order, *variants], [0, 2, 3]),
    ):
        write_to_inbox(
            job,
            "flight_orders",
            *(row | {"order_id": n} for n, row in enumerate(batch, first_id)),
        )
        await_termination(orders.start_order_dedup(job))
        stored_df = spark.read.parquet(f"{job.output}/{orders.DISTINCT_ORDERS_FOLDER}")
        assert [row[0] for row in collect_sorted_rows(stored_df)] == expected


def test_late_and_undated_rows_go_to_the_side_output(spark, job):
    day = timedelta(hours=24)
    order_times = [NOON - day, NOON - day - timedelta(microseconds=1), None]
    rows = [
        {"order_id": n, "ordered_at": time, "received_at": NOON}
        for n, time in enumerate(order_times)
    ]
    write_to_inbox(job, "flight_orders", *rows)
    await_termination(orders.start_hourly_counts(job))
    side_output_df = spark.read.parquet(f"{job.output}/{orders.SIDE_OUTPUT_FOLDER}")
    assert collect_sorted_rows(side_output_df.select("order_id", "reason")) == [
        (1, "late"),
        (2, "undated"),
    ]


def test_batch_retried_after_partial_failure_is_counted_once(
    spark, job, stop_before_record
):
    base_record = {"username": "u", "fetched_at": NOON}
    write_to_inbox(
        job,
        "user_records",
        base_record | {"record_id": 1, "phone": "new"},
        base_record | {"record_id": 2, "username": "v"},
    )
    await_termination(users.start_current_users(job))
    write_to_inbox(
        job,
        "user_records",
        base_record
        | {"record_id": 3, "phone": "old", "fetched_at": utc_datetime(2020, 1, 1)},
    )
    with stop_before_record():
        await_termination(users.start_current_users(job))

    def read_changes() -> list[tuple]:
        changes_df = users.ACCOUNT_CHANGES.read(spark, job.output)
        return collect_sorted_rows(
            changes_df.select("batch_id", "username", "phone", "n_sightings")
        )

    assert read_changes() == [(0, "u", "new", 1), (0, "v", None, 1)]
    await_termination(users.start_current_users(job))
    assert read_changes() == [(0, "u", "new", 1), (0, "v", None, 1), (1, "u", "new", 2)]


def test_state_is_preserved_when_batch_fails_after_writing_output(
    spark, job, monkeypatch
):
    original_write = BatchLog.write

    def write_then_fail(*args, **kwargs):
        original_write(*args, **kwargs)
        raise RuntimeError("stopped on purpose")

    write_to_inbox(
        job, "user_records", {"record_id": 1, "username": "u", "fetched_at": NOON}
    )
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(BatchLog, "write", write_then_fail)
        await_termination(users.start_current_users(job))
    write_to_inbox(
        job, "user_records", {"record_id": 2, "username": "u", "fetched_at": NOON}
    )
    await_termination(users.start_current_users(job))
    changes_df = users.ACCOUNT_CHANGES.read(spark, job.output)
    assert collect_sorted_rows(changes_df.select("batch_id", "n_sightings")) == [
        (0, 1),
        (1, 2),
    ]


def test_closure_is_announced_once_despite_batch_failure(
    spark, job, stop_before_record
):
    write_to_inbox(
        job,
        "bank_pages",
        make_bank_page(1, "a,x,GA,1", "a,x,GA,1") | {"fetched_at": NOON},
    )
    await_termination(banks.start_closure_register(job))
    write_to_inbox(
        job,
        "bank_pages",
        make_bank_page(2, "renamed,x,GA,1", "b,y,TX,2") | {"fetched_at": NOON},
    )
    with stop_before_record("closure_register"):
        await_termination(banks.start_closure_register(job))
    await_termination(banks.start_closure_register(job))
    announcements_df = banks.read_announcements(job)
    assert collect_sorted_rows(
        announcements_df.select("cert", "bank_nm", "batch_id")
    ) == [(1, "a", 0), (2, "b", 1)]
    register_df = banks.read_register(job).select("cert", "bank_nm", "n_pages")
    assert collect_sorted_rows(register_df) == [(1, "renamed", 2), (2, "b", 1)]


def make_message(message_id: int, flight_code: str) -> dict:
    return {
        "message_id": message_id,
        "received_at": NOON,
        "packed": f"||||{flight_code}" + "|" * 20,
    }


def catch_up_and_read_matches(job: StreamJob) -> list[tuple]:
    await_termination(matching.start_booking_matches(job))
    return collect_sorted_rows(matching.read_matches(job))


def test_message_matches_order_from_later_batch(job):
    write_to_inbox(
        job, "packed_bookings", make_message(1, "abc123"), make_message(2, "LONELY")
    )
    matching.send_heartbeat(job, NOON)
    assert catch_up_and_read_matches(job) == []
    order = {
        "order_id": 9,
        "flight_code": "ABC123",
        "received_at": NOON + timedelta(hours=1),
    }
    write_to_inbox(job, "flight_orders", order, order)
    write_to_inbox(job, "packed_bookings", make_message(1, "abc123"))
    matching.send_heartbeat(job, NOON + timedelta(days=1))
    assert catch_up_and_read_matches(job) == [
        (1, 9, "ABC123", -3600),
        (2, None, "LONELY", None),
    ]


def test_late_arriving_rows_are_still_matched(job, stop_before_record):
    write_to_inbox(job, "packed_bookings", make_message(1, "AAAAAA"))
    write_to_inbox(
        job,
        "flight_orders",
        {"order_id": 8, "flight_code": "BBBBBB", "received_at": NOON},
    )
    matching.send_heartbeat(job, NOON + timedelta(days=30))
    assert catch_up_and_read_matches(job) == [(1, None, "AAAAAA", None)]
    write_to_inbox(
        job, "packed_bookings", make_message(2, "BBBBBB"), make_message(3, "LONELY")
    )
    write_to_inbox(
        job,
        "flight_orders",
        {"order_id": 9, "flight_code": "AAAAAA", "received_at": NOON},
    )
    with stop_before_record("booking_matches"):
        catch_up_and_read_matches(job)
    expected = [(1, 9, "AAAAAA", 0), (2, 8, "BBBBBB", 0), (3, None, "LONELY", None)]
    assert catch_up_and_read_matches(job) == expected


def test_batch_scans_stored_messages_and_orders_once(spark, job):
    write_to_inbox(
        job, "packed_bookings", make_message(1, "AAAAAA"), make_message(2, "LONELY")
    )
    write_to_inbox(
        job,
        "flight_orders",
        {"order_id": 9, "flight_code": "AAAAAA", "received_at": NOON},
    )
    matching.send_heartbeat(job, NOON + timedelta(days=1))
    with file_scans(spark) as scans:
        matches = catch_up_and_read_matches(job)
    assert matches == [(1, 9, "AAAAAA", 0), (2, None, "LONELY", None)]
    # Exclude the scan for null IDs, which is resolved from file statistics.
    assert (
        sum("/booking_events" in scan and "IsNull(id)" not in scan for scan in scans)
        == 2
    )


@pytest.mark.parametrize("rows_per_task", [5, 1000])
def test_skewed_keys_duplicates_and_null_ids_are_written_once(
    spark, job, rows_per_task
):
    def make_order(order_id: int | None, flight_code: str | None) -> dict:
        return {"order_id": order_id, "flight_code": flight_code, "received_at": NOON}

    late_message = make_message(20, "BUSY00") | {
        "received_at": NOON + timedelta(hours=2)
    }
    messages = [
        *(make_message(n, "BUSY00") for n in range(12)),
        late_message,
        late_message,
    ]
    messages += [
        make_message(21, "LONELY"),
        make_message(None, "NO0ID0"),
        make_message(22, "NO0ID1"),
    ]
    messages += [
        make_message(23, "BUSY00") | {name: None} for name in ("packed", "received_at")
    ]
    order_rows = [
        make_order(1, "BUSY00"),
        make_order(1, "BUSY00"),
        make_order(2, "NO0ID0"),
    ]
    order_rows += [make_order(None, "NO0ID1"), make_order(3, None)]
    matching.send_heartbeat(job, NOON + timedelta(days=1))
    # The second batch duplicates the first, and the third is empty.
    for n_copies in (1, 1, 0):
        write_to_inbox(job, "packed_bookings", *messages * n_copies)
        write_to_inbox(job, "flight_orders", *order_rows * n_copies)
        with session_settings(spark, {ROWS_PER_TASK_KEY: rows_per_task}):
            await_termination(matching.start_booking_matches(job))
    assert collect_sorted_rows(
        matching.MATCHES.read(spark, job.output).drop("batch_id")
    ) == [
        *((n, 1, "BUSY00", 0) for n in range(12)),
        *(
            (20, None, "BUSY00", None),
            (21, None, "LONELY", None),
            (22, None, "NO0ID1", 0),
        ),
        *((None, 2, "NO0ID0", 0), (None, None, "NO0ID0", None)),
    ]


def test_duplicate_message_id_is_matched_if_any_row_matches(job):
    write_to_inbox(
        job, "packed_bookings", make_message(1, "AAAAAA"), make_message(1, "LONELY")
    )
    write_to_inbox(
        job,
        "flight_orders",
        {"order_id": 9, "flight_code": "AAAAAA", "received_at": NOON},
    )
    matching.send_heartbeat(job, NOON + timedelta(days=1))
    assert catch_up_and_read_matches(job) == [(1, 9, "AAAAAA", 0)]


def test_read_current_uses_latest_snapshot_and_subsequent_batches(spark, output):
    log = BatchLog("changes", "key bigint, value int", keys=("key",), snapshot_every=3)
    for batch_id in range(7):
        batch_df = spark.range(batch_id, batch_id + 2, numPartitions=1)
        log.write(
            batch_df.selectExpr("id AS key", f"{batch_id} AS value"), batch_id, output
        )
    current_df = log.read_current(spark, output)
    assert collect_sorted_rows(current_df) == [(key, min(key, 6)) for key in range(8)]
    assert {Path(file).parent.name for file in current_df.inputFiles()} == {
        "after-5",
        "batch_id=6",
    }


def test_provider_counts_stay_readable_after_batch_failure(job, stop_before_record):
    body = json.dumps({"results": [{"user": {"gender": "female"}}]})
    write_to_inbox(job, "user_payloads", {"fetched_at": NOON, "body": body})
    await_termination(users.start_provider_counts(job))
    write_to_inbox(job, "user_payloads", {"fetched_at": NOON, "body": body})
    with stop_before_record():
        await_termination(users.start_provider_counts(job))
    assert collect_sorted_rows(users.read_provider_counts(job).select("count")) == [
        (1,)
    ]
    await_termination(users.start_provider_counts(job))
    assert collect_sorted_rows(users.read_provider_counts(job).select("count")) == [
        (2,)
    ]

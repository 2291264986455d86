"""Test the output, options and failure recovery of the order jobs.

The malformed lines and messages are synthetic.
"""

import json
from collections import defaultdict
from datetime import date

import pytest

from tests.support import (
    assert_same_rows,
    utc_datetime,
    list_data_files,
    make_landing_df,
    collect_sorted_rows,
    run_sql,
)
from tidemill.plans.orders import (
    audit,
    cleaning,
    discovery,
    loading,
    packed,
    queries,
    queries_sql,
)
from tidemill.plans.orders.bookings import BookingStore
from tidemill.plans.orders.cleaning import (
    ORDER_COLUMNS,
    ORDER_POSITIONS,
    CleaningOptions,
)
from tidemill.sources import load_table


def make_export_line(line_id: int, file_name: str = "a.tsv", **fields: str) -> dict:
    fields = {"destination_route": "AAA-BBB"} | fields
    line = "\t".join(
        fields.get(ORDER_POSITIONS.get(position), "") for position in range(31)
    )
    return {
        "line_id": line_id,
        "file_name": file_name,
        "line_no": line_id,
        "line": line,
    }


def test_published_records_have_sixteen_typed_fields(spark, output):
    lines = [
        make_export_line(
            1,
            departure_date="13/9/15",
            no_pax="02",
            has_promo="FLY5",
            country_code="NA",
        )
    ]
    for count in (3, 1):
        df = make_landing_df(spark, "order_lines", lines * count).select("line")
        cleaning.publish_orders(cleaning.clean_lines(df), output)
    text = "".join(file.read_text() for file in list_data_files(output))
    string_fields = {"departure_date": "2015-09-13", "destination_route": "AAA-BBB"}
    int_fields = {"no_pax": 2, "ticket_type": 2, "has_promo": 1}
    expected = dict.fromkeys(ORDER_COLUMNS) | string_fields | int_fields
    assert text == json.dumps(expected, separators=(",", ":")) + "\n"


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        (CleaningOptions(), [("a-b", None)]),
        (CleaningOptions(drop_ticket_types=["6ab"]), []),
        (CleaningOptions(upper_codes=True), [("A-B", None)]),
        (CleaningOptions(return_date_gate=None), [("a-b", date(2014, 12, 12))]),
    ],
)
def test_cleaning_options_apply_independently(spark, options, expected):
    order = {
        "destination_route": "a-b",
        "ticket_type": "6ab",
        "return_date": "2014-12-12",
    }
    cleaned = cleaning.clean_fields(
        make_landing_df(spark, "flight_orders", [order]), options
    )
    assert (
        collect_sorted_rows(cleaned.select("destination_route", "return_date"))
        == expected
    )


def test_feed_missing_required_column_raises(spark, output):
    invalid_feed = make_landing_df(spark, "flight_orders", []).drop("no_pax")
    with pytest.raises(ValueError, match="no_pax"):
        cleaning.clean_fields(invalid_feed)
    invalid_feed.write.parquet(f"{output}/flight_orders.parquet")
    with pytest.raises(ValueError, match="no_pax"):
        queries.clean_orders_strict(spark, output)


def test_order_json_arrays(spark, data_dir):
    sorted_orders_sql = f"""WITH {queries_sql.CLEAN_LINES}
        SELECT file_name, clean.* REPLACE (
            departure_date::TEXT AS departure_date, return_date::TEXT AS return_date)
        FROM clean JOIN order_lines USING (line_id) ORDER BY line_no, line_id"""
    orders_by_file = defaultdict(list)
    for order in run_sql(data_dir, sorted_orders_sql).to_pylist():
        orders_by_file[order.pop("file_name")].append(
            (order.pop("line_id"), list(order.items()))
        )
    expected = []
    for file_name, orders in sorted(orders_by_file.items()):
        for chunk_index, start in enumerate(range(0, len(orders), 200)):
            ids, records = zip(*orders[start : start + 200])
            expected.append(
                (file_name, chunk_index, len(ids), ids[0], ids[-1], list(records))
            )
    documents = collect_sorted_rows(queries.order_json_arrays(spark, data_dir))
    assert [
        (*metadata, json.loads(text, object_pairs_hook=list))
        for *metadata, text in documents
    ] == expected


@pytest.mark.parametrize("file_each", [False, True])
def test_arrays_are_optionally_split_and_rerun_removes_stale_files(
    spark, output, file_each
):
    lines = make_landing_df(
        spark, "order_lines", [make_export_line(n, no_pax=str(n)) for n in range(5)]
    )
    for size in (1, 3):
        cleaning.publish_order_arrays(lines, output, size, file_each)
    files = list_data_files(output)
    assert len(files) == (2 if file_each else 1)
    arrays = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    assert [[order["no_pax"] for order in array] for array in arrays] == [
        [0, 1, 2],
        [3, 4],
    ]


def test_every_line_is_either_cleaned_or_quarantined(spark, odd_dir, output):
    lines = load_table(spark, odd_dir, "order_lines")
    quarantined = audit.quarantine_lines(lines, output).select("line_id")
    assert_same_rows(
        quarantined.union(cleaning.clean_lines(lines).select("line_id")),
        lines.select("line_id"),
    )
    reasons = {
        file.parent.name.removeprefix("reason=") for file in list_data_files(output)
    }
    assert reasons == {"blank", "open_quote", "too_many_fields", "no_route"}


def test_malformed_messages_are_quarantined_with_raw_payload(spark, output):
    payloads = ["|" * 24, "cut|short", None]
    rows = [{"message_id": n, "packed": payload} for n, payload in enumerate(payloads)]
    messages = make_landing_df(spark, "packed_bookings", rows * 2)
    assert packed.publish_messages(messages, output).count() == 1
    quarantined = spark.read.parquet(f"{output}/malformed_messages").drop("received_at")
    assert collect_sorted_rows(quarantined) == [(1, "cut|short"), (2, None)]


def test_uncommitted_load_is_not_visible_and_next_run_recovers(
    spark, output, stop_before_record
):
    initial_lines = make_landing_df(spark, "order_lines", [make_export_line(1)])
    all_lines = make_landing_df(
        spark, "order_lines", [make_export_line(1), make_export_line(2, "b.tsv")]
    )
    loader = loading.OrderLoader(spark, output)
    loader.load(1, initial_lines)
    with pytest.raises(ValueError, match="new run number"):
        loader.load(1, all_lines)
    with stop_before_record():
        loader.load(2, all_lines)
    assert collect_sorted_rows(loader.orders().select("line_id", "load_run")) == [
        (1, 1)
    ]

    loader = loading.OrderLoader(spark, output)
    loader.load(3, all_lines)
    assert collect_sorted_rows(loader.orders().select("line_id", "load_run")) == [
        (1, 1),
        (2, 3),
    ]
    files_before = list_data_files(output)
    loader.load(4, all_lines)
    assert list_data_files(output) == files_before


def test_backfill_overwrites_only_target_month_partition(spark, output):
    days = ["5/31/2020", "6/1/2020", "junk"]
    rows = [
        make_export_line(n, departure_date=day, return_date="2020-07-01")
        for n, day in enumerate(days)
    ]
    lines = make_landing_df(spark, "order_lines", rows)
    table = loading.MonthlyOrders(spark, output)
    table.store(lines)
    files_before = set(list_data_files(output))
    for _ in range(2):
        table.backfill(
            lines,
            date(2020, 6, 15),
            date(2020, 6, 15),
            CleaningOptions(return_date_gate=None),
        )
    assert [
        file.parent.name for file in files_before - set(list_data_files(output))
    ] == ["departure_month=2020-06-01"]
    assert collect_sorted_rows(table.month_totals()) == [
        (date(2020, 5, 1), 1, 0),
        (date(2020, 6, 1), 1, 1),
        (None, 1, 0),
    ]


def test_booking_upsert_is_idempotent_and_independent_of_batch_order(
    spark, odd_dir, output
):
    feed = load_table(spark, odd_dir, "flight_orders")
    store = BookingStore(spark, output)
    late_batch, early_batch = (
        feed.filter((feed.received_at > utc_datetime(2020, 8, 1)) == is_late)
        for is_late in (True, False)
    )
    store.merge("late", late_batch)
    store.merge("early", early_batch)
    unbooked_sql = (
        "SELECT order_id FROM flight_orders WHERE coalesce(length(flight_code), 0) <> 6"
    )
    quarantined = spark.read.parquet(f"{output}/unbooked_orders")
    assert_same_rows(quarantined.select("order_id"), run_sql(odd_dir, unbooked_sql))
    store.merge("late, under another name", late_batch)
    assert_same_rows(store.read(), run_sql(odd_dir, queries_sql.BOOKING_UPSERT))


def test_recovers_dates_in_nonstandard_formats(spark):
    july_4 = date(2020, 7, 4)
    cases = {
        " 2020-07-04 ": ("ymd", july_4, False),
        "2020-07-04T10:30:00+02:00": ("ymd", july_4, False),
        "٢٠٢٠.٧.٤": ("ymd", july_4, False),
        "Saturday, July 4th, 2020": ("mdy", july_4, False),
        "4th of July 2020 at 9:15 pm": ("dmy", july_4, False),
        "4-Jul-20": ("dmy", july_4, False),
        "28.7.2020": ("dmy", date(2020, 7, 28), False),
        "04.07.2020": ("dmy", july_4, True),
        "7-28-2020": ("mdy", date(2020, 7, 28), False),
        "07-04-2020": ("mdy", july_4, True),
        **dict.fromkeys(["2/30/2020", "NaN/NaN/NaN", "open", ""], (None, None, False)),
    }
    rows = [
        {"order_id": n, "departure_date": text}
        for n, text in enumerate([*cases, "7/4/2020"])
    ]
    recovered = discovery.rescue_dates(
        make_landing_df(spark, "flight_orders", rows * 2)
    )
    assert_same_rows(
        recovered.drop("order_id", "column_name"),
        [(text, *expected) for text, expected in cases.items()],
    )


def test_recovered_departure_dates_have_plausible_lead_times(spark, larger_dir):
    recovered = queries.order_dates_free_form(spark, larger_dir)
    departures = recovered.filter(
        "column_name = 'departure_date' AND rescued_date IS NOT NULL"
    )
    lead_time_checks = departures.join(
        load_table(spark, larger_dir, "flight_orders"), "order_id"
    ).selectExpr("datediff(rescued_date, ordered_at) BETWEEN 0 AND 365")
    results = [
        in_range
        for (in_range,) in collect_sorted_rows(lead_time_checks)
        if in_range is not None
    ]
    assert len(results) > 30 and sum(results) > 0.95 * len(results)


def test_discovery_finds_known_layouts(spark, larger_dir):
    layout = queries.order_layout_discovery(spark, larger_dir)
    proposed = defaultdict(dict)
    for source, position, name in collect_sorted_rows(
        layout.select("source", "field_pos", "proposed_name").dropna()
    ):
        proposed[source][position] = name
    assert proposed["order_lines"] == ORDER_POSITIONS
    message_positions = {
        position - 1: name
        for position, name in ORDER_POSITIONS.items()
        if 1 <= position <= 25
    }
    assert proposed["packed_bookings"] == message_positions | {19: "departure_date"}

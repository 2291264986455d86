"""Tests for reconciling bank list pages with the bank register."""

from operator import itemgetter

from tests import plain_html
from tests.support import (
    assert_same_rows,
    utc_datetime,
    evaluate_column_function,
    make_landing_df,
    make_bank_page,
    read_raw_rows,
    collect_sorted_rows,
)
from tidemill.functions import normalize_date
from tidemill.plans.banks import queries
from tidemill.plans.banks.register import COMPARED_COLUMNS, reconcile_register


def test_reconciliation_normalizes_values_and_uses_latest_records(spark):
    pages = [
        make_bank_page(9, "Old,Ada,TX,1", "Gone,Ada,TX,2")
        | {"fetched_at": utc_datetime(2020, 1, 1)},
        make_bank_page(
            1, "Ébène Bank,Ada,TX,1,,3/6/09", "Lower,,,1", "No cert", "A,B,C,3,D,,4"
        )
        | {"fetched_at": utc_datetime(2020, 2, 1)},
    ]
    equivalent_fields = {
        "bank_name": " ÉBÈNE\xa0 bank\t",
        "city": "ada",
        "state": "tx",
        "acquirer": " ",
    }
    entries = [
        {"entry_id": 1, "cert": 1, "bank_name": "Superseded"},
        {
            "entry_id": 2,
            "cert": 1,
            "closing_date": "March 6, 2009",
            **equivalent_fields,
        },
        {
            "entry_id": 3,
            "cert": 3,
            "bank_name": "a",
            "state": "c",
            "acquirer": "d",
            "fund": 5,
        },
        {"entry_id": 4, "cert": 4},
        {"entry_id": 5},
    ]
    register_df = make_landing_df(spark, "bank_register", entries)
    assert collect_sorted_rows(
        reconcile_register(make_landing_df(spark, "bank_pages", pages), register_df)
    ) == [
        (1, 1, 2, "same", ""),
        (2, 9, None, "only_pages", None),
        (3, 1, 3, "different", "city,fund"),
        (4, None, 4, "only_register", None),
    ]


def test_reconciliation_matches_reference_implementation(spark, larger_dir):
    banks_by_cert, entries_by_cert = {}, {}
    for page in sorted(
        read_raw_rows(larger_dir, "bank_pages"), key=itemgetter("fetched_at", "page_id")
    ):
        for bank in reversed(plain_html.parse_banks(page["html"]) or []):
            aliased_fields = {
                "bank_name": bank["bank_nm"],
                "closing_date": bank["close_dt"],
            }
            banks_by_cert[bank["cert"]] = (
                bank | aliased_fields | {"id": page["page_id"]}
            )
    entries = read_raw_rows(larger_dir, "bank_register")
    for entry in sorted(entries, key=itemgetter("listed_at", "entry_id")):
        entries_by_cert[entry["cert"]] = entry | {"id": entry["entry_id"]}
    raw_dates = list(
        {
            bank["closing_date"]
            for bank in [*banks_by_cert.values(), *entries_by_cert.values()]
        }
    )
    parsed_dates = dict(
        zip(raw_dates, evaluate_column_function(spark, normalize_date, raw_dates))
    )

    def normalize_field(bank: dict, col: str):
        if col == "closing_date":
            return parsed_dates[bank[col]]
        return bank[col] if col == "fund" else (bank[col] or "").lower().split()

    expected = []
    for cert in (banks_by_cert.keys() | entries_by_cert.keys()) - {None}:
        row, entry = banks_by_cert.get(cert), entries_by_cert.get(cert)
        result = ("only_pages" if row else "only_register", None)
        if row and entry:
            mismatched_cols = [
                col
                for col in COMPARED_COLUMNS
                if normalize_field(row, col) != normalize_field(entry, col)
            ]
            result = (
                "different" if mismatched_cols else "same",
                ",".join(mismatched_cols),
            )
        expected.append((cert, row and row["id"], entry and entry["id"], *result))
    assert_same_rows(queries.bank_register_reconciliation(spark, larger_dir), expected)

"""Finding personal data. All addresses, numbers and credentials here are made up for the tests."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import expected_pii_spans
from tests.llm.corpora import EDGE_CASE_TEXTS, table
from tests.support import collect_sorted_rows
from tidemill.llm.pii import (
    build_anchor_automaton,
    find_personal_data,
    find_spans,
    mask_spans,
)

ANCHORS = build_anchor_automaton()
FRAGMENTS = [
    *"@.+- ()_%a1\n😀٣\x00",
    *("0", "25", "255", "256", "007", "1.2.", "10.0.0.1", "b.c", "x@y", "+1", "555"),
    *("4111", "1111", "4111 1111 1111 1111", "+44 20 7946"),
]


@settings(max_examples=3000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_parsers_match_reference_regexes(text):
    assert find_spans(text, ANCHORS) == expected_pii_spans(text)


@pytest.mark.parametrize(
    ("text", "masked"),
    [
        ("Write to jo.doe+x@mail.example.com.", "Write to <EMAIL>."),
        (
            "10.0.0.255, not 10.0.0.256 or 999.1.2.3.4",
            "<IP>, not 10.0.0.256 or 999.1.2.3.4",
        ),
        ("4111-1111-1111-1111 / 4111111111111112", "<CARD> / 4111111111111112"),
        ("+1 (555) 555-0100. tel:555-0100", "<PHONE>. tel:<PHONE_LINK>"),
        ("see ftp://jo:pw@files.example.com/a.", "see <LOGIN_URL>."),
        ("IBAN: GB82 WEST 1234 5698 7654 32 BIC X", "IBAN: <IBAN> BIC X"),
        ("Account no. 12345678, SSN 123-45-6789", "Account no. <ACCOUNT>, SSN <SSN>"),
        ('db_password = "not-a-real-1"', 'db_password = "<SECRET>"'),
        ("key AKIA" + "X" * 16, "key <KEY>"),
    ],
)
def test_masks_each_pii_type(text, masked):
    assert mask_spans(text, find_spans(text, ANCHORS)) == masked


@pytest.mark.parametrize(
    "text",
    [
        "The secret: patience. A token of thanks, on account of version 3.1.4.",
        "See https://example.com/a?b=1 or ask @someone, for 1,000,000 reasons.",
        "IBAN GB00 WEST 1234 5698 7654 32, Caliban 12345678, SSN 000-12-3456",
    ],
)
def test_no_false_positives_in_text_without_pii(text):
    assert find_spans(text, ANCHORS) == []


@pytest.mark.parametrize(
    "unit", ["1", "1.", "a@", "+1", "a", "1 ", "://", "IBAN ", "token=", "acct "]
)
def test_scans_repeated_anchors_in_linear_time(unit):
    start = time.process_time()
    find_spans(unit * 100_000, ANCHORS)
    assert time.process_time() - start < 5


def test_spans_use_code_point_offsets_and_nulls_are_preserved(spark):
    texts = [*EDGE_CASE_TEXTS, "😀 a@b.example", "😀 a@b.example"]
    actual = collect_sorted_rows(find_personal_data(table(spark, enumerate(texts))))
    assert actual[:-2] == [
        (i, text, [], text) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    span = {"kind": "email", "start": 2, "end": 13}
    assert [row[2:] for row in actual[-2:]] == [([span], "😀 <EMAIL>")] * 2

"""Tests for line-level deduplication."""

import random

import pytest

from tests.llm.brute_force import expected_line_dedup, expected_passage_dedup
from tests.llm.corpora import EDGE_CASE_TEXTS, random_text, assign_random_ids, table
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows
from tidemill.llm import line_dedup, queries
from tidemill.llm.line_dedup import remove_repeated_lines


@pytest.mark.parametrize("min_lines", [1, 2, 3, 5])
def test_line_dedup_matches_brute_force(spark, min_lines):
    rng = random.Random(min_lines)
    lines = ["a", "b", "c", "d", "a ", "a\r", "", " \t"]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(30))) for _ in range(60)]
    edge_case_rows = [(None, texts[0]), (5, texts[1]), (5, texts[1]), (5, texts[2])]
    rows = [*assign_random_ids([*texts, *texts[:5], *EDGE_CASE_TEXTS]), *edge_case_rows]
    deduped_df = remove_repeated_lines(table(spark, rows), min_lines)
    assert_same_rows(
        deduped_df.select("doc_id", "text", "removed_lines"),
        expected_line_dedup(rows, min_lines),
    )


@pytest.mark.parametrize("limits", [(3, 7, 4), (5, 10, 6)])
def test_short_passage_dedup_matches_brute_force(spark, limits):
    rng = random.Random(limits[0])
    lines = [random_text(seed, rng.randrange(9)) for seed in range(90)]
    starts = rng.choices(range(len(lines)), k=70)
    texts = [
        "\n".join([*lines[i : i + rng.randrange(6)], rng.choice(lines)]) for i in starts
    ]
    edge_case_rows = [(None, texts[0]), (5, texts[1]), (5, texts[1]), (5, texts[2])]
    rows = [*assign_random_ids([*texts, *EDGE_CASE_TEXTS]), *edge_case_rows]
    deduped_df = remove_repeated_lines(table(spark, rows), *limits)
    assert_same_rows(
        deduped_df.select("doc_id", "text", "removed_lines"),
        expected_passage_dedup(rows, *limits),
    )


def test_deduplicates_long_or_frequent_passages_of_one_or_two_lines(spark, output):
    long_line = random_text(1, 51)
    long_pair = f"{random_text(2, 25)}\n{random_text(3, 26)}"
    line_50_words = random_text(4, 50)
    pair_50_words = f"{random_text(5, 25)}\n{random_text(6, 25)}"
    unchanged_texts = [
        f"{long_line}\ncaption",
        long_pair,
        "notice",
        *[line_50_words, pair_50_words] * 4,
    ]
    cases = [
        *((text, text) for text in unchanged_texts),
        (long_line, ""),
        (long_pair, ""),
        (f"a\n{long_line}\ncaption\nb", "a\nb"),
        (f"c\n{long_pair}\nd", "c\nd"),
        (f"{random_text(7, 60)}\ne\n{random_text(7, 60)}", f"{random_text(7, 60)}\ne"),
        *((f"own {i}\nnotice", f"own {i}") for i in range(4)),
    ]
    table(spark, enumerate(text for text, _ in cases)).write.parquet(
        f"{output}/documents.parquet"
    )
    deduped_df = queries.line_dedup(spark, output)
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        list(enumerate(expected for _, expected in cases)),
    )


def test_detects_duplicate_passage_whose_lines_first_occur_separately(spark):
    rows = [
        (1, "a\nx\ny\nb\nx\nz\nc"),
        (2, "a\nb\nc"),
        (3, "top\na\n\nb\nc\nend"),
        (4, "a\nb\nq"),
    ]
    actual = collect_sorted_rows(remove_repeated_lines(table(spark, rows)))
    assert [row[1] for row in actual] == [
        rows[0][1],
        "a\nb\nc",
        "top\n\nend",
        "a\nb\nq",
    ]
    assert actual[2][2:] == (5, 3, [1, 3, 4])


def test_document_with_many_lines_takes_linear_time(spark):
    text = "\n".join(f"line {i % 50_000}" for i in range(100_000))
    deduped_df = remove_repeated_lines(table(spark, [(1, text)]))
    assert collect_sorted_rows(deduped_df.select("n_lines", "n_removed_lines")) == [
        (100_000, 50_000)
    ]


def test_plan_has_no_python_udfs(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "settle", lambda df, label: df)
    plan = get_physical_plan(
        remove_repeated_lines(spark.range(3).selectExpr("id AS doc_id", "hex(id) text"))
    )
    assert not any(
        name in plan for name in ("Python", "Arrow", "Pandas", "RDD", "NestedLoop")
    )

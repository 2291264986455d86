"""Tests for the quality rules and the suffix array they use."""

import os.path

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.brute_force import expected_quality_metrics
from tests.llm.corpora import EDGE_CASE_TEXTS, random_text, table
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows
from tidemill.llm.quality import judge_quality
from tidemill.llm.suffix_array import suffix_array


@given(st.lists(st.integers(1, 3), max_size=40))
def test_suffix_array_matches_naive_sort(symbols):
    symbols = [*symbols, 0]
    suffix_starts, lcp = suffix_array(np.array(symbols))
    suffixes = sorted(symbols[i:] for i in range(len(symbols)))
    assert [symbols[i:] for i in suffix_starts] == suffixes
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])
    ]
    assert lcp.tolist() == [*expected_lcp, 0]


def test_metrics_match_brute_force(spark):
    repetitive_texts = [
        random_text(seed, 5 * seed, vocabulary=2 + seed % 3) for seed in range(60)
    ]
    line_and_symbol_texts = ["a b\n\n \na b\na b \n\n \na b\r", "# * $ % & | < > é"]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        *repetitive_texts[:9],
        *line_and_symbol_texts,
        "one two " * 150_000,
    ]
    quality_df = judge_quality(table(spark, enumerate(texts)))
    metrics_df = quality_df.drop("text", "longest_repeat", "failed_rules", "kept")
    assert_same_rows(
        metrics_df,
        [(i, *expected_quality_metrics(text)) for i, text in enumerate(texts)],
    )


def test_each_rule_rejects_violating_text(spark):
    long_words = " ".join(letter * 40 for letter in "abcde")
    cases = [
        (random_text(1, 10), 0, []),
        (f"a b c d e {random_text(1, 40)} a b c d e", 5, []),
        (random_text(1, 9), 0, ["too_short"]),
        (None, 0, ["too_short"]),
        (f"a b c d e {random_text(1, 39)} a b c d e", 5, ["repeated_words"]),
        (f"{long_words} {random_text(1, 60)} {long_words}", 5, ["repeated_chars"]),
        (
            f"{random_text(2, 201)} {random_text(1, 3000)} {random_text(2, 201)}",
            201,
            ["long_repeat"],
        ),
        (random_text(1, 50).replace(" ", "### "), 0, ["symbols"]),
    ]
    quality_df = judge_quality(table(spark, enumerate(text for text, _, _ in cases)))
    actual = collect_sorted_rows(
        quality_df.select("doc_id", "longest_repeat", "failed_rules", "kept")
    )
    assert actual == [(i, n, rules, not rules) for i, (_, n, rules) in enumerate(cases)]


def test_rejects_symbol_ratio_above_ten_percent(spark):
    # Synthetic text: 90 word characters, with 10, 11 or 29 pipe symbols inserted.
    words = " ".join(f"w{i:02d}" for i in range(30))
    texts = [words.replace(" ", " | ", n_pipes) for n_pipes in (10, 11, 29)]
    quality_df = judge_quality(table(spark, enumerate(texts)))
    actual = collect_sorted_rows(quality_df.select("n_symbols", "failed_rules"))
    assert actual == [(10, []), (11, ["symbols"]), (29, ["symbols"])]


def test_filter_evaluates_udf_once_without_shuffle(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    plan = get_physical_plan(judge_quality(docs).filter("kept"))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan

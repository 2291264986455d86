"""Tests for mixing sources to target weights."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.brute_force import expected_mix_targets
from tests.llm.corpora import EDGE_CASE_TEXTS, random_text, table
from tests.support import collect_sorted_rows
from tidemill.llm.mixing import cyclic_weights, fit_budget, mix_sources, repeat_rows
from tidemill.llm.queries import BYTE_TOKENIZER
from tidemill.llm.token_counts import make_token_count_udf
from tidemill.llm.vocabularies import resolve_tokenizer_path

SCHEMA = "doc_id bigint, source string, text string"


@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 5), min_size=1, max_size=4),
    st.data(),
)
def test_fit_budget_finds_closest_subset_sum(histogram, data):
    lengths, counts = np.array(sorted(histogram.items())).T
    budget = data.draw(st.integers(0, min(1024, int(lengths @ counts) - 1)))
    subset_sums = {0}
    for length in np.repeat(lengths, counts):
        subset_sums |= {total + length for total in subset_sums}
    selected_counts = fit_budget(lengths, counts, budget, seed=0)
    assert (0 <= selected_counts).all() and (selected_counts <= counts).all()
    assert abs(lengths @ selected_counts - budget) == min(
        abs(total - budget) for total in subset_sums
    )


def test_fit_budget_is_exact_and_preserves_length_distribution_for_large_source():
    lengths = np.arange(5000)
    counts = 10**10 // (lengths + 1)
    budget = int(lengths @ counts) // 3 + 1
    selected_counts = fit_budget(lengths, counts, budget, seed=0)
    assert lengths @ selected_counts == budget
    assert np.allclose(selected_counts[1:] / counts[1:], 1 / 3, atol=1e-4)


def test_mix_meets_source_targets_and_is_deterministic(spark):
    doc_counts = {
        "B": 400,
        "a": 150,
        "é": 3,
        "\uffff": 100,
        "😀": 90,
        "": 120,
        None: 80,
    }
    pairs = [
        (source, random_text(i, 1 + i % 37))
        for source, n in doc_counts.items()
        for i in range(n)
    ]
    pairs += [("B", "same length here")] * 300 + [
        ("a", text) for text in EDGE_CASE_TEXTS
    ]
    pairs += [("wordless", None)]
    docs = table(spark, [(i, *pair) for i, pair in enumerate(pairs)], SCHEMA)
    weights_df = cyclic_weights(docs)
    mixed_df = mix_sources(docs, weights_df)

    totals_df = mixed_df.groupBy("source", "target").agg(
        F.sum("taken"), F.min("copies"), F.max("copies")
    )
    targets = expected_mix_targets(pairs)
    assert totals_df.count() == len(targets) and mixed_df.count() == len(pairs)
    for source, target, sampled_words, min_copies, max_copies in totals_df.collect():
        assert target == pytest.approx(targets[source])
        assert (
            abs(sampled_words - target) <= 0.5
            and max_copies - min_copies <= 1
            and max_copies <= 3
        )
    assert collect_sorted_rows(
        mix_sources(docs.repartition(7), weights_df)
    ) == collect_sorted_rows(mixed_df)
    assert collect_sorted_rows(
        mix_sources(docs, weights_df, seed=1)
    ) != collect_sorted_rows(mixed_df)
    assert repeat_rows(mixed_df).count() == mixed_df.agg(F.sum("copies")).first()[0]


def test_mix_supports_token_budgets(spark):
    rows = [(i, "ab"[i % 3 > 0], random_text(i, 1 + i % 23)) for i in range(300)]
    weights_df = table(spark, [("a", 3.0), ("b", 1.0)], "source string, weight double")
    path = resolve_tokenizer_path(BYTE_TOKENIZER)
    mixed_df = mix_sources(
        table(spark, rows, SCHEMA),
        weights_df,
        size_of=make_token_count_udf(spark, path),
    )
    encode = Tokenizer.from_file(path).encode
    total_tokens = sum(len(encode(text)) for *_, text in rows)
    sampled_tokens = {"a": 0, "b": 0}
    for source, text in repeat_rows(mixed_df).select("source", "text").collect():
        sampled_tokens[source] += len(encode(text))
    assert sampled_tokens == pytest.approx(
        {"a": 0.75 * total_tokens, "b": 0.25 * total_tokens}, abs=0.5
    )


def test_handles_duplicate_rows_null_ids_and_unweighted_sources(spark):
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (None, "a", "x"),
        (2, "b", "x " * 100_000),
    ]
    weights_df = table(
        spark, [("a", 1.0), ("absent", 5.0)], "source string, weight double"
    )
    mixed_df = mix_sources(table(spark, rows, SCHEMA), weights_df, max_passes=2)
    actual = collect_sorted_rows(
        mixed_df.select("doc_id", "source_size", "target", "taken")
    )
    assert actual == [
        (1, 5, 10.0, 4),
        (1, 5, 10.0, 4),
        (2, 100_000, 0.0, 0),
        (None, 5, 10.0, 2),
    ]

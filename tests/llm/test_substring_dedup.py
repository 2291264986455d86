"""Tests for substring deduplication."""

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.brute_force import ngrams, expected_substring_dedup
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    random_text,
    assign_random_ids,
    table,
)
from tests.support import assert_same_rows, collect_sorted_rows
from tidemill.llm.automaton import build_automaton, matching_statistics
from tidemill.llm.frames import select_valid_texts
from tidemill.llm.passage_routing import route_passages
from tidemill.llm.substring_dedup import remove_repeated_substrings
from tidemill.llm.words import normalize_whitespace

DOC_IDS = st.integers(-2, 3)
SEQUENCES = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=14)


@given(st.lists(st.tuples(DOC_IDS, SEQUENCES), max_size=5), SEQUENCES, DOC_IDS)
def test_matching_statistics_return_longest_suffix_match_in_earlier_documents(
    passages, query, doc_id
):
    automaton = build_automaton(
        (source_id, b" ".join(passage)) for source_id, passage in passages
    )
    earlier_passages = [
        passage for source_id, passage in passages if source_id < doc_id
    ]
    seen_ngrams = {()} | {
        ngram
        for passage in earlier_passages
        for n in range(15)
        for ngram in ngrams(passage, n)
    }
    expected = [
        max(
            end - start
            for start in range(end + 1)
            if tuple(query[start:end]) in seen_ngrams
        )
        for end in range(1, len(query) + 1)
    ]
    assert list(matching_statistics(automaton, query, doc_id)) == expected


def make_overlapping_corpus() -> list[tuple]:
    article = random_text(1, 120)
    boilerplate = random_text(2, 20)
    phrase = random_text(3, 8)
    book = random_text(4, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *[article] * 40,
        *(replace_random_words(article, 2, seed) for seed in range(40)),
        *(
            f"{random_text(100 + seed, 15)} {boilerplate}\n{random_text(200 + seed, 15)}"
            for seed in range(50)
        ),
        # A frequent phrase, with each surrounding context shared by only two documents.
        *(
            f"{random_text(300 + n // 2, 4)} {phrase} {random_text(400 + n // 2, 4)} u{n}"
            for n in range(90)
        ),
        *(random_text(500 + seed, 150, vocabulary=2) for seed in range(20)),
        *["again " * 3000, f"{random_text(5, 20)} " * 100] * 2,
        book,
        replace_random_words(book, 300, 1),
    ]
    edge_case_id_rows = [
        (None, article),
        (7, boilerplate),
        (7, boilerplate),
        (8, random_text(9, 30)),
        (8, random_text(9, 40)),
    ]
    return [*assign_random_ids(texts), *edge_case_id_rows, (9, random_text(9, 35))]


@pytest.mark.parametrize(
    ("min_words", "settings"),
    [
        (13, {}),
        (13, {"broadcast_words": 0, "lane_passages": 8}),
        (2, {"broadcast_words": 500}),
    ],
)
def test_dedup_matches_brute_force_regardless_of_partitioning(
    spark, min_words, settings
):
    rows = make_overlapping_corpus()
    deduped_df = remove_repeated_substrings(table(spark, rows), min_words, **settings)
    result_df = deduped_df.select(
        "doc_id", "n_words", "n_removed", normalize_whitespace("text")
    )
    assert_same_rows(result_df, expected_substring_dedup(rows, min_words))


def test_removes_maximal_spans_and_preserves_remaining_whitespace(spark):
    rows = [
        (1, "a b c d"),
        (2, "c d e f"),
        (3, " x\n\na  b c d e f\ny\ta b z"),
        (4, None),
    ]
    deduped_rows = collect_sorted_rows(
        remove_repeated_substrings(table(spark, rows), min_words=3)
    )
    assert deduped_rows[2] == (3, " x\n\ny\ta b z", 11, 6, [{"start": 1, "end": 7}])
    assert deduped_rows[3] == (4, None, 0, 0, [])


def test_reference_shard_size_is_bounded_for_near_duplicates_and_repetitive_text(spark):
    article = random_text(1, 100)
    rows = [
        (
            doc_id,
            f"{replace_random_words(article, 1, doc_id)} {random_text(doc_id + 2, 50)}",
        )
        for doc_id in range(600)
    ]
    rows += enumerate(["again " * 20_000, f"{random_text(0, 20)} " * 1000] * 2, 1000)
    passages_df = route_passages(
        select_valid_texts(table(spark, rows)), 13, lane_passages=100
    )
    shard_sizes_df = (
        passages_df.filter("is_reference")
        .groupBy("shard")
        .agg(F.sum("n_words").alias("size"))
    )
    assert shard_sizes_df.agg(F.max("size")).first()[0] <= 32 * 100
    assert passages_df.agg(F.max("n_lanes")).first()[0] >= 5

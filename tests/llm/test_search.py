"""Tests for exact top-k search."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import table
from tests.support import assert_same_rows, evaluate_column_function
from tidemill.llm import search
from tidemill.llm.search import (
    quantize,
    search_tile,
    segment_statistics,
    top_inner_products,
)

SCHEMA = "vec_id bigint, vector array<bigint>, score string, row string"


def brute_force_top_k(queries: list[tuple], rows: list[tuple], k: int) -> list[tuple]:
    def filter_valid(records: list[tuple]) -> list[tuple]:
        return [row for row in records if None not in row and None not in row[1]]

    def score(left: list[int], right: list[int]) -> int:
        return min(max(sum(a * b for a, b in zip(left, right)), -(2**63)), 2**63 - 1)

    results = []
    for query_id, query in filter_valid(queries):
        ranked = sorted(
            (-score(query, vector), vec_id)
            for vec_id, vector in filter_valid(rows)
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return results


@pytest.mark.parametrize("blocks", [{}, {"query_block": 7, "candidate_block": 300}])
def test_top_k_matches_brute_force(spark, blocks):
    rng = np.random.default_rng(0)
    vectors = [
        *(
            None,
            [],
            [1, None],
            [0] * 20,
            [5],
            [2**31] * 20,
            [-(2**62)] * 3,
            [2**53 + 1, 1],
        ),
        *[[3] * 20] * 700,
        *rng.integers(-2, 3, (700, 20)).tolist(),
        *rng.integers(-1000, 1000, (700, 19)).tolist(),
    ]
    rows = [*zip(rng.permutation(len(vectors)).tolist(), vectors), (None, [9] * 20)]
    queries = rows[:9] + rows[100::100]
    result_df = top_inner_products(
        table(spark, queries, SCHEMA), table(spark, rows, SCHEMA), **blocks
    )
    assert_same_rows(result_df, brute_force_top_k(queries, rows, 10))


@pytest.mark.parametrize("rows", [[], [(1, [1])], [(1, [1]), (2, [2]), (2, [2])]])
def test_handles_fewer_than_k_candidates(spark, rows):
    result_df = top_inner_products(
        table(spark, rows[:1], SCHEMA), table(spark, rows, SCHEMA)
    )
    assert_same_rows(result_df, brute_force_top_k(rows[:1], rows, 10))


def test_keeps_duplicate_candidates_and_deduplicates_queries(spark):
    rows = [(1, [1, 0]), *[(2, [5, 5])] * 3000, (3, [6, 0]), (4, [4, 9])]
    vectors_df = table(spark, rows, SCHEMA)
    result_df = top_inner_products(vectors_df, vectors_df, k=4, candidate_block=4)
    assert_same_rows(result_df, brute_force_top_k([rows[0], *rows[-3:]], rows, 4))


@pytest.mark.parametrize(
    ("n_rows", "n_columns"), [(1, 1), (1, 1000), (490, 12_200), (50, 3)]
)
def test_waves_cover_each_block_once_and_bound_shuffle_size(n_rows, n_columns):
    waves = list(search.plan_waves(n_rows, n_columns))
    assert [block for wave in waves for block in wave] == list(range(n_columns))
    assert all(len(wave) == 1 or len(wave) * n_rows <= 2 * n_columns for wave in waves)


def test_search_tile_returns_only_scores_at_or_above_threshold():
    query = pa.table({"vec_id": [0], "vector": [[1, 1]]})
    candidates = pa.table({"vec_id": [1, 2, 3], "vector": [[1, 1], [1, 2], [2, 2]]})
    _, ids, scores = search_tile(query, candidates, 10, np.array([3.0]))
    assert (ids.tolist(), scores.tolist()) == ([3, 2], [4, 3])


def test_upper_bounds_tighten_with_finer_segments_and_never_underestimate():
    vectors = np.random.default_rng(0).integers(-1000, 1000, (50, 32))
    stats_by_level = [
        segment_statistics(vectors, length) for length in search.SEGMENT_LENGTHS
    ]
    upper_bounds = [stats @ stats.T for stats in stats_by_level]
    assert all(
        (coarse >= fine - 1e-6).all()
        for coarse, fine in zip(upper_bounds, upper_bounds[1:])
    )
    assert all((bound >= vectors @ vectors.T).all() for bound in upper_bounds)


def test_prunes_most_pairs_of_clustered_vectors(monkeypatch):
    rng = np.random.default_rng(0)
    centroids = rng.normal(0, 100, (20, 64))
    vectors = centroids[np.arange(10_000) % 20] + rng.normal(0, 20, (10_000, 64))
    rows = pa.table({"vec_id": range(10_000), "vector": list(vectors.astype(np.int64))})
    scored_pair_counts = []
    exact_scores = search._exact_scores

    def exact_scores_spy(left, right, query_rows, columns):
        scored_pair_counts.append(len(columns))
        return exact_scores(left, right, query_rows, columns)

    monkeypatch.setattr(search, "_exact_scores", exact_scores_spy)
    search_tile(rows[:50], rows, 10)
    assert sum(scored_pair_counts) < 0.15 * 50 * 10_000


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    vectors = [[0.5, -0.0001, 1e38], [], None, [1.0, None], [math.nan], [-math.inf]]
    expected = [[512, -1, 2**63 - 1], [], *[None] * 4]
    assert (
        evaluate_column_function(spark, quantize, vectors, "array<float>") == expected
    )

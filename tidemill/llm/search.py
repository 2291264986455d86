"""Exact top-k search over integer vectors, pruned by segment statistics.

Split two vectors into the same segments. Within a segment of n components, their squared distance
is at least n times the sum of the squared differences of their means and standard deviations
(Hwang, Han and Ahn, "A Fast Nearest Neighbor Search Algorithm by Nonlinear Embedding", 2012). Since
the norms are known, this lower bound on the distance gives an upper bound on the inner product.
Shorter segments tighten the bound, so pairs are pruned from coarse to fine, and only the remaining
pairs are scored exactly.

Candidates are searched in waves of increasing size. A query's current k-th best score is its
threshold for the next wave, so pruning improves as the search progresses. Each wave's result is
materialized, which bounds both shuffle disk usage and recomputation after an executor is lost.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tidemill.functions.base import ColumnOrName
from tidemill.llm.frames import settle, materialize_steps, materializes
from tidemill.operators.columns import select_columns

SEGMENT_LENGTHS = (16, 4, 2)

# Maximum size of a wave, as a multiple of the candidates in all previous waves.
_WAVE_GROWTH = 15

# Below this fraction of remaining pairs, checking each pair is cheaper than a matrix product.
_SPARSE_SHARE = 1 / 32

# A tile scores candidates in batches that double up to this size, raising thresholds after each.
_STEP_ROWS = 512
_COMPONENTS_AT_A_TIME = 1 << 16
_BIGINT = np.iinfo(np.int64)


def quantize(vector: ColumnOrName, scale: int = 1024) -> Column:
    """Quantize each component x to floor(scale * x); return null if any is null, NaN or infinite."""
    is_finite = F.forall(vector, lambda x: ~F.isnan(x) & (F.abs(x) != math.inf))
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


@materializes("neighbours")
def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    query_block: int = 2048,
    candidate_block: int = 8192,
) -> DataFrame:
    """Return each query's top `k` candidates by inner product, excluding the query's own id.

    Both inputs need a `vec_id` and an integer `vector`; other columns are ignored. The result has
    `query_id`, a 1-based `rank`, `vec_id` and `score`. Ties go to the smaller `vec_id`. Each (query
    block, candidate block) pair is processed as a separate tile, so neither input has to be small.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded. Scores
    are clamped to the int64 range. Duplicate candidate rows are ranked separately. Duplicate query
    rows count once, and different vectors with the same query id share one ranking. If either
    input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError(f"at least one result per query is needed, not {k}")
    queries, n_query_blocks = _split_into_blocks(
        queries, "row", query_block, max_copies=1
    )
    candidates, n_candidate_blocks = _split_into_blocks(
        candidates, "column", candidate_block, max_copies=k
    )

    def search(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        min_scores = query_rows["floor"].fill_null(-math.inf).to_numpy()
        matches = search_tile(query_rows, candidate_rows, k, min_scores)
        return pa.table(matches, ["query_id", "vec_id", "score"])

    def update_top_k(top_k: DataFrame, columns: range) -> DataFrame:
        kth_best = top_k.filter(F.col("rank") == k)
        min_scores = select_columns(
            kth_best, vec_id=F.col("query_id"), floor=F.col("score").cast("double")
        )
        wave_queries = queries.join(min_scores.hint("merge"), "vec_id", "left")
        wave_candidates = candidates.filter(
            F.col("column").between(columns[0], columns[-1])
        )
        matches = (
            _replicate_to_tiles(wave_queries, "column", columns)
            .cogroup(_replicate_to_tiles(wave_candidates, "row", range(n_query_blocks)))
            .applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
        )
        return _rank_top_k(matches.unionByName(top_k.drop("rank")), k)

    empty_top_k = _rank_top_k(
        queries.limit(0).selectExpr("vec_id AS query_id", "vec_id", "0L AS score"), k
    )
    steps = (
        ("best", partial(update_top_k, columns=wave))
        for wave in plan_waves(n_query_blocks, n_candidate_blocks)
    )
    return materialize_steps(empty_top_k, steps)


def plan_waves(n_query_blocks: int, n_candidate_blocks: int) -> Iterator[range]:
    """Yield each wave's candidate blocks. Waves grow until one shuffles twice the candidate count."""
    max_width = max(1, 2 * n_candidate_blocks // n_query_blocks)
    start = 0
    while start < n_candidate_blocks:
        width = min(max(1, _WAVE_GROWTH * start), max_width, n_candidate_blocks - start)
        yield range(start, start + width)
        start += width


def _split_into_blocks(
    rows: DataFrame, block: str, size: int, max_copies: int
) -> tuple[DataFrame, int]:
    """Hash valid rows into blocks of about `size` rows; return the rows and the block count.

    Duplicates beyond `max_copies` are dropped: they cannot reach the top k and would skew their block.
    """
    typed_rows = rows.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    valid_rows = typed_rows.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", F.isnotnull)
    )
    copies = F.array_repeat("vector", F.least("count", F.lit(max_copies)).cast("int"))
    row_counts = valid_rows.groupBy("vec_id", "vector").count()
    materialized = settle(
        row_counts.select("vec_id", F.explode(copies).alias("vector")), "vectors"
    )
    n_blocks = max(1, math.ceil(materialized.count() / size))
    block_id = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n_blocks)).cast("int")
    return materialized.withColumn(block, block_id), n_blocks


def _replicate_to_tiles(
    rows: DataFrame, other_block_col: str, block_ids: range
) -> GroupedData:
    """Replicate each row for each of the other table's `block_ids`, and group by tile."""
    block_id = F.explode(F.sequence(F.lit(block_ids[0]), F.lit(block_ids[-1])))
    return rows.withColumn(other_block_col, block_id).groupBy("row", "column")


def _rank_top_k(found: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def search_tile(
    queries: pa.Table,
    candidates: pa.Table,
    k: int,
    min_scores: np.ndarray | float = -math.inf,
) -> list[np.ndarray]:
    """Return query ids, candidate ids and scores for each query's top `k` meeting `min_scores`."""
    top_k = np.zeros((3, 0), np.int64)
    if not len(queries) or not len(candidates):
        return list(top_k)
    max_lengths = (
        pc.max(pc.list_value_length(table["vector"])) for table in (queries, candidates)
    )
    width = max(1, *(length.as_py() for length in max_lengths))
    width += -width % SEGMENT_LENGTHS[0]
    query_ids = queries["vec_id"].to_numpy()
    query_vectors = _to_matrix(queries["vector"], width)
    query_stats = {n: segment_statistics(query_vectors, n) for n in SEGMENT_LENGTHS}

    thresholds = np.full(len(queries), min_scores, np.float64)
    start = 0
    while len(batch := candidates[start : start + min(start + k, _STEP_ROWS)]):
        start += len(batch)
        ids = batch["vec_id"].to_numpy()
        vectors = _to_matrix(batch["vector"], width)
        rows, columns = _prune_pairs(
            query_ids[:, None] != ids, query_stats, vectors, thresholds
        )
        scores = _exact_scores(query_vectors, vectors, rows, columns)

        matches = np.stack([rows, ids[columns], scores])[:, scores >= thresholds[rows]]
        top_k = np.hstack([top_k, matches])
        top_k = top_k[:, np.lexsort((top_k[1], ~top_k[2], top_k[0]))]
        rank = np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0])
        thresholds[top_k[0, rank == k - 1]] = top_k[2, rank == k - 1]
        top_k = top_k[:, rank < k]
    return [query_ids[top_k[0]], *np.ascontiguousarray(top_k[1:])]


def _prune_pairs(
    pair_mask: np.ndarray,
    query_stats_by_length: dict,
    vectors: np.ndarray,
    thresholds: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return row and column indices of pairs whose upper bounds all reach the query's threshold."""
    # Clamped scores tie at the int64 minimum however low their upper bound, so don't prune there.
    cutoffs = np.where(thresholds > _BIGINT.min, thresholds, -math.inf)
    for segment_length, query_stats in query_stats_by_length.items():
        candidate_stats = segment_statistics(vectors, segment_length)
        if np.count_nonzero(pair_mask) > _SPARSE_SHARE * pair_mask.size:
            pair_mask &= query_stats @ candidate_stats.T >= cutoffs[:, None]
        else:
            rows, columns = np.nonzero(pair_mask)
            pair_mask[rows, columns] = (
                _paired_dot_products(query_stats, candidate_stats, rows, columns)
                >= cutoffs[rows]
            )
    return np.nonzero(pair_mask)


def segment_statistics(vectors: np.ndarray, segment_length: int) -> np.ndarray:
    """Return rows of segment statistics whose dot products are upper bounds on those of `vectors`.

    Each row holds the segment means and standard deviations, scaled by sqrt(`segment_length`). A
    final entry adds 1e-9 times the product of the norms, a margin well above any rounding error.
    """
    vectors = vectors.astype(np.float64)
    segments = vectors.reshape(
        len(vectors), vectors.shape[1] // segment_length, segment_length
    )
    stats = math.sqrt(segment_length) * np.hstack(
        [segments.mean(axis=2), segments.std(axis=2)]
    )
    return np.hstack(
        [stats, math.sqrt(1e-9) * np.linalg.norm(vectors, axis=1, keepdims=True)]
    )


def _to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _paired_dot_products(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray
):
    products = np.empty(len(rows), left.dtype)
    batch_size = max(1, _COMPONENTS_AT_A_TIME // left.shape[1])
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        products[batch] = np.einsum(
            "ij,ij->i", left[rows[batch]], right[columns[batch]]
        )
    return products


def _exact_scores(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray
):
    """Return paired inner products clamped to int64, using Python ints where overflow is possible."""
    norms = [
        np.linalg.norm(matrix.astype(np.float64), axis=1) for matrix in (left, right)
    ]
    scores = _paired_dot_products(left, right, rows, columns)
    for i in np.flatnonzero(norms[0][rows] * norms[1][columns] >= _BIGINT.max / 2):
        score = left[rows[i]].astype(object) @ right[columns[i]].astype(object)
        scores[i] = min(max(score, _BIGINT.min), _BIGINT.max)
    return scores

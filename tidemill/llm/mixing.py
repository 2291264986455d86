"""Weighted source mixing that samples whole documents to fit an exact word or token budget.

A source's target is first filled with full passes over it. The remainder is a subset-sum problem,
solved on the source's histogram of document lengths, which stays small regardless of the number of
documents. A seeded ordering then determines which documents of each length are sampled.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemill.llm.frames import reads_columns, settle, materializes
from tidemill.llm.tasks import map_groups
from tidemill.llm.words import word_count
from tidemill.operators.columns import select_columns
from tidemill.operators.joins import null_safe_join
from tidemill.operators.ordering import sort_order, with_row_index

# Rows with the same key are sampled as one item and get the same number of copies.
_ITEM_KEY = ["doc_id", "source", "text_hash"]
_LENGTH_CLASS_KEY = ["source", "length"]

# Minimum budget reserved for the knapsack solver, so it has enough slack to find an exact fit.
_MIN_RESERVE = 1024


def cyclic_weights(docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `cycle`, in code point order, nulls last."""
    sources = with_row_index(
        docs.select("source").distinct(), sort_order(["source"]), "place"
    )
    weight = F.lit([float(weight) for weight in cycle])[F.col("place") % len(cycle)]
    return select_columns(sources, "source", weight=weight)


@reads_columns("doc_id", "source", "text")
def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_passes: int = 3,
    seed: int = 0,
    size_of: Callable[[str], Column] = word_count,
) -> DataFrame:
    """Compute the `copies` of each document needed to match every `source`'s weight by word count.

    The total budget is `share` of all words, split across sources according to `weights` (`source`,
    `weight`). Each target is capped at `max_passes` times the source's size, and the excess is
    redistributed to the other sources by weight. Adds `size` (the document's word count),
    `source_size`, the source's `target`, `copies` and `taken` (the words sampled). The result is
    deterministic for a given `seed`, regardless of input partitioning. To count tokens instead of
    words, pass the result of `token_counts.make_token_count_udf` as `size_of`.

    Null is treated as its own source. Sources without a positive weight are not sampled. A null
    text has size 0 and is only included in full passes. Null ids are allowed. Duplicate rows are
    each counted and get the same number of copies. Empty input produces empty output. Other columns
    pass through unless an output column has the same name.
    """
    if share < 0 or max_passes < 1:
        raise ValueError(
            "the share must not be negative, and at least one pass must be allowed"
        )
    rows = docs.withColumn("text_hash", F.xxhash64("text"))
    sized = select_columns(rows, *_ITEM_KEY, size=size_of("text").cast("bigint"))
    sampling_plan = _build_sampling_plan(sized, weights, share, max_passes, seed)
    return null_safe_join(rows, sampling_plan, _ITEM_KEY).drop("text_hash")


@materializes("mix")
def _build_sampling_plan(
    sized: DataFrame, weights: DataFrame, share: float, max_passes: int, seed: int
) -> DataFrame:
    """Compute the output columns of `mix_sources`, with one row per item."""
    items = settle(
        sized.groupBy(*_ITEM_KEY, "size").agg(F.sum("size").alias("length")), "sizes"
    )
    histogram = settle(
        items.groupBy(*_LENGTH_CLASS_KEY).agg(F.count("*").alias("n_items")), "lengths"
    )
    targets = _compute_targets(histogram, weights, share, max_passes)
    quotas = settle(
        _compute_quotas(null_safe_join(histogram, targets, ["source"]), seed), "quotas"
    )

    ranked = _with_seeded_rank(null_safe_join(items, quotas, _LENGTH_CLASS_KEY), seed)
    copies = F.col("passes") + (F.col("rank") <= F.col("quota")).cast("bigint")
    output_columns = {"copies": copies, "taken": copies * F.col("size")}
    return select_columns(
        ranked, *_ITEM_KEY, "size", "source_size", "target", **output_columns
    )


def repeat_rows(rows: DataFrame, copies_col: str = "copies") -> DataFrame:
    """Replicate each row by the count in `copies_col`, dropping rows with a count of 0."""
    return rows.filter(F.col(copies_col) > 0).select(
        F.inline(F.array_repeat(F.struct("*"), F.col(copies_col).cast("int")))
    )


def _compute_targets(
    histogram: DataFrame, weights: DataFrame, share: float, max_passes: int
) -> DataFrame:
    """Compute each source's `source_size` and `target`, rescaling until no more hit their cap."""
    source_size = F.sum(F.col("length") * F.col("n_items")).alias("source_size")
    source_weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = null_safe_join(
        histogram.groupBy("source").agg(source_size), source_weights, ["source"], "left"
    )
    sources = settle(
        sources.withColumn("weight", F.greatest("weight", F.lit(0.0))), "sources"
    )
    weight = F.col("weight")
    cap = max_passes * F.col("source_size")

    def sum_if(value: Column, condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, value)))

    scale, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * scale > cap
        # Decimal sums are order-independent, so the scale is deterministic across reruns.
        n_capped, capped_size, uncapped_weight, total_size = sources.agg(
            F.count_if(is_capped),
            sum_if(cap, is_capped),
            sum_if(weight.cast("decimal(38, 18)"), ~is_capped),
            F.zeroifnull(F.sum("source_size")),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            target = F.least(weight * scale, cap.cast("double"))
            return select_columns(sources, "source", "source_size", target=target)
        scale = (share * total_size - capped_size) / float(uncapped_weight)
        prev_n_capped = n_capped


def _compute_quotas(histogram: DataFrame, seed: int) -> DataFrame:
    """Compute each length class's full `passes` and its `quota` of items that get an extra copy."""

    def allocate_quotas(key: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
        _, source_size, target = key
        lengths, counts = np.array(list(rows)).T
        passes, budget = divmod(round(target), source_size) if source_size else (0, 0)
        quotas = fit_budget(lengths, counts, budget, seed)
        for length, count, quota in zip(
            lengths.tolist(), counts.tolist(), quotas.tolist()
        ):
            yield *key, length, count, passes, quota

    schema = f"""
        source {histogram.schema["source"].dataType.simpleString()}, source_size bigint,
        target double, length bigint, n_items bigint, passes bigint, quota bigint"""
    return map_groups(
        histogram,
        ["source", "source_size", "target"],
        ["length"],
        allocate_quotas,
        schema,
    )


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return how many items of each length to sample to get as close to `budget` as possible.

    Apart from a reserve, the budget is allocated proportionally across lengths. This preserves the
    source's length distribution and keeps the knapsack table's size independent of the source's.
    """
    quotas = np.zeros_like(counts)
    if not budget:
        return quotas
    rng = np.random.default_rng(seed)
    order = rng.permutation(np.flatnonzero(lengths)).tolist()
    proportional_budget = max(0, budget - max(2 * int(lengths.max()), _MIN_RESERVE))
    expected_counts = counts * (proportional_budget / int(lengths @ counts))
    quotas[order] = expected_counts[order]
    remaining = proportional_budget - int(lengths @ quotas)
    for i, random_value in zip(order, rng.random(len(order))):
        if random_value < expected_counts[i] % 1 and lengths[i] <= remaining:
            quotas[i] += 1
            remaining -= lengths[i]
    return quotas + _solve_knapsack(
        lengths, counts - quotas, budget - int(lengths @ quotas), order
    )


def _solve_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int, order: list[int]
) -> np.ndarray:
    """Solve bounded subset sum by splitting each length's items into bundles of 1, 2, 4, ...

    For each sum, the dynamic programming table stores the bundle that first reached it.
    """
    unreached = -1
    backpointers = np.full(
        budget + min(budget, int(lengths.max())) + 1, unreached, np.int32
    )
    backpointers[0] = 0
    bundles = []
    available = counts.tolist()
    bundle_size = 1
    while (order := [i for i in order if available[i]]) and backpointers[
        budget
    ] == unreached:
        for i in order:
            n_items = min(bundle_size, available[i])
            available[i] -= n_items
            weight = n_items * int(lengths[i])
            is_new = (backpointers[:-weight] != unreached) & (
                backpointers[weight:] == unreached
            )
            backpointers[weight:][is_new] = len(bundles)
            bundles.append((i, n_items, weight))
            if backpointers[budget] != unreached:
                break
        bundle_size *= 2

    reachable_sums = np.flatnonzero(backpointers != unreached)
    remaining = reachable_sums[np.argmin(np.abs(reachable_sums - budget))]
    quotas = np.zeros_like(counts)
    while remaining:
        i, n_items, weight = bundles[backpointers[remaining]]
        quotas[i] += n_items
        remaining -= weight
    return quotas


def _with_seeded_rank(items: DataFrame, seed: int) -> DataFrame:
    """Add each item's one-based `rank` within its length class, deterministic for a given `seed`.

    To avoid skew, a class of n items is salted into sqrt(n) buckets (`lane`). The window within a
    bucket and the window across a class's buckets then each see at most about sqrt(n) rows.
    """
    item_hash = F.xxhash64(F.lit(seed), *_ITEM_KEY)
    bucket_key = [*_LENGTH_CLASS_KEY, "lane"]
    salted = items.withColumn("lane", F.pmod(item_hash, F.ceil(F.sqrt("n_items"))))
    cumulative_window = Window.partitionBy(*_LENGTH_CLASS_KEY).orderBy("lane")
    bucket_offset = F.sum(F.count("*")).over(cumulative_window) - F.count("*")
    offsets = salted.groupBy(*bucket_key).agg(bucket_offset.alias("before"))
    local_rank = F.row_number().over(
        Window.partitionBy(*bucket_key).orderBy(item_hash, *_ITEM_KEY)
    )
    with_offsets = null_safe_join(
        salted.withColumn("rank", local_rank), offsets, bucket_key
    )
    return with_offsets.withColumn("rank", F.col("before") + F.col("rank"))

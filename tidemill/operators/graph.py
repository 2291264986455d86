"""Graph algorithms implemented as joins and aggregations over edge tables.

Each algorithm runs to convergence regardless of graph depth. Lineage is truncated by checkpointing
to shared storage, and only counts and sums are collected to the driver.
"""

import itertools
from contextlib import AbstractContextManager
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.operators.columns import select_columns
from tidemill.operators.joins import lookup_join
from tidemill.operators.skew import KeySkew, measure_skew
from tidemill.session import session_settings, shuffle_partitions
from tidemill.storage.scratch import ScratchTable, cut_lineage, stage

# Number of iterations that run as a single query between checkpoints.
_RANK_STEPS = 8
_SEARCH_STEPS = 4


def _iteration_settings(spark: SparkSession, n_rows: int) -> AbstractContextManager:
    """Temporarily configure Spark for iterations with a known row count and salted hot keys.

    Adaptive query execution offers no benefit here. Disabling it preserves checkpoint partitioning,
    so a table joined in every iteration is shuffled only once, and avoids repeated replanning.
    """
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": shuffle_partitions(spark, n_rows),
        # Let identical stages reuse cached generated code.
        "spark.sql.codegen.useIdInClassName": "false",
    }
    return session_settings(spark, settings)


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the weighted PageRank `score` of each `node` from edges (`src`, `dst`, `weight`).

    Scores sum to 1, with an L1 error of at most `tolerance`. Dangling nodes teleport uniformly.
    This scales all scores by the same factor, so the final normalization accounts for it.
    """
    if not 0 < damping < 1:
        raise ValueError(f"the damping must lie between 0 and 1, not {damping}")
    edges = cut_lineage(edges.select("src", "dst", "weight"))
    n_edges = edges.count()
    skew = measure_skew(edges, ["src"], n_edges)
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("total"))
    transitions = lookup_join(edges, out_weights, skew, "dst").select(
        "src", "dst", (F.col("weight") / F.col("total")).alias("share")
    )
    with _iteration_settings(edges.sparkSession, n_edges):
        links = _with_self_loops(transitions, _endpoints(edges), skew)
        scores = select_columns(links.filter("stay"), "src", score=F.lit(1.0))
        residual, extrapolate = float("inf"), True
        while True:
            history = cut_lineage(_run_power_iterations(links, skew, scores, damping))
            prev_residual = residual
            total, residual, gram = _summarize_score_history(history)
            if 2 * residual * damping / (1 - damping) <= tolerance * total:
                return history.select("src", F.element_at("trail", -1) / total).toDF(
                    "node", "score"
                )
            # Fall back to power iteration if extrapolation converges slower than its guaranteed rate.
            extrapolate &= residual <= prev_residual * damping**_RANK_STEPS
            weights = (
                _extrapolation_weights(gram) if extrapolate else np.eye(_RANK_STEPS)[-1]
            )
            estimate = sum(
                F.col("trail")[i] * float(weight) for i, weight in enumerate(weights, 1)
            )
            scores = select_columns(history, "src", score=estimate)


def _run_power_iterations(
    links: DataFrame, skew: KeySkew, scores: DataFrame, damping: float
) -> DataFrame:
    """Run `_RANK_STEPS` power iterations, recording each node's score history in `trail`."""
    prev_scores = [
        F.expr(f"sum(trail[{i + 1}]) FILTER (WHERE stay)") for i in range(_RANK_STEPS)
    ]
    incoming = F.expr(f"coalesce(sum(share * trail[{_RANK_STEPS}]), 0)")
    next_history = F.array(*prev_scores, 1 - damping + damping * incoming).alias(
        "trail"
    )
    history = select_columns(
        scores, "src", trail=F.array_repeat("score", _RANK_STEPS + 1)
    )
    for _ in range(_RANK_STEPS):
        contributions = lookup_join(links, history, skew, "dst", "inner")
        history = contributions.groupBy(F.col("dst").alias("src")).agg(next_history)
    return history


def _summarize_score_history(history: DataFrame) -> tuple[float, float, np.ndarray]:
    """Return the latest score total, the last delta's L1 norm, and the deltas' Gram matrix."""
    deltas = [f"(trail[{i + 1}] - trail[{i}])" for i in range(_RANK_STEPS)]
    upper_indices = np.triu_indices(_RANK_STEPS)
    sums = history.selectExpr(
        f"sum(trail[{_RANK_STEPS}])",
        f"sum(abs({deltas[-1]}))",
        *(f"sum({deltas[i]} * {deltas[j]})" for i, j in zip(*upper_indices)),
    ).first()
    total, residual, *dot_products = (value or 0.0 for value in sums)
    gram = np.zeros((_RANK_STEPS, _RANK_STEPS))
    gram[upper_indices] = gram.T[upper_indices] = dot_products
    return total, residual, gram


def _extrapolation_weights(gram: np.ndarray) -> np.ndarray:
    """Compute reduced rank extrapolation weights, which sum to 1 and minimize the combined delta.

    Restarting from the weighted scores takes about a third as many steps as plain power iteration.
    """
    norms = np.sqrt(np.diag(gram))
    cosines = gram / np.outer(norms, norms) + 1e-13 * np.eye(len(norms))
    weights = np.linalg.solve(cosines, 1 / norms) / norms
    return weights / weights.sum()


def shortest_paths(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Run a breadth-first search over the edges (`src`, `dst`) from every `origin` in parallel.

    Returns `origin`, each reachable `node`, the number of `hops`, and the smallest predecessor on
    a shortest path as `previous`, which is null for the origin itself.
    """
    origins = cut_lineage(origins.select("origin").distinct())
    edges = cut_lineage(edges.select("src", "dst"))
    n_edges = edges.count()
    skew = measure_skew(edges, ["src"], n_edges)
    origin = F.col("origin")
    null_node = F.lit(None).cast(origins.schema["origin"].dataType)
    visited = select_columns(
        origins, origin, src=origin, hops=F.lit(0), previous=null_node
    )
    hops = F.col("hops")
    with _iteration_settings(edges.sparkSession, n_edges * origins.count()):
        links = _prepare_for_joins(edges, skew)
        for depth in itertools.count():
            frontier_edges = lookup_join(
                links, visited.filter(hops == depth), skew, "dst", "inner"
            )
            visited = (
                visited.union(frontier_edges.select("origin", "dst", hops + 1, "src"))
                .groupBy("origin", "src")
                .agg(F.min(F.struct("hops", "previous")).alias("way"))
                .select("origin", "src", "way.*")
            )
            if (depth + 1) % _SEARCH_STEPS == 0:
                visited = cut_lineage(visited)
                if visited.filter(hops > depth).isEmpty():
                    return visited.withColumnRenamed("src", "node")


def _endpoints(edges: DataFrame) -> DataFrame:
    return edges.select(F.explode(F.array("src", "dst")).alias("node"))


def _with_self_loops(edges: DataFrame, nodes: DataFrame, skew: KeySkew) -> DataFrame:
    """Add a self-loop per node, flagged `stay`, and prepare the edges for repeated joins on `src`.

    The self-loop carries the node's own state through each join. An iteration then references the
    previous one only once, so iterations can be chained without the query plan doubling each time.
    """
    node = F.col("node")
    loops = select_columns(nodes.distinct(), src=node, dst=node, stay=F.lit(True))
    links = edges.withColumn("stay", F.lit(False)).unionByName(
        loops, allowMissingColumns=True
    )
    return _prepare_for_joins(links, skew)


def _prepare_for_joins(links: DataFrame, skew: KeySkew) -> DataFrame:
    if not skew.hot_hashes:
        links = links.repartition("src").sortWithinPartitions("src")
    return cut_lineage(links)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated `node` of the undirected edges (`src`, `dst`) with its `component`.

    Uses randomized contraction: each iteration rehashes the nodes and merges each one into the
    lowest-hash node among itself and its neighbours. This removes a constant fraction of the nodes,
    so even long chains take logarithmically many iterations over a shrinking edge set. Each
    iteration deletes the previous edge table. The label is an arbitrary node of the component.
    """
    src, dst = F.col("src"), F.col("dst")
    symmetric = F.inline(
        F.array(F.struct(src, dst), F.struct(dst.alias("src"), src.alias("dst")))
    )

    def stage_symmetric_edges(pairs: DataFrame) -> ScratchTable:
        return ScratchTable(
            pairs.filter(src != dst).select(symmetric).distinct(), "edges"
        )

    edge_table = stage_symmetric_edges(edges)
    merges = []
    while n_edges := edge_table.rows.count():
        edges = edge_table.rows
        skew, seed = measure_skew(edges, ["src"], n_edges), F.lit(len(merges))
        src_key, dst_key = (
            F.struct(F.xxhash64(seed, v), v.alias("node")) for v in (src, dst)
        )
        parent = F.min(F.least(src_key, dst_key))["node"].alias("into")
        parents = stage(edges.groupBy("src").agg(parent), "merges")
        # Each join relabels one endpoint and reverses the edges.
        for _ in range(2):
            relabelled = lookup_join(edges, parents, skew, "dst", "inner")
            edges = relabelled.select("dst", "into").toDF("src", "dst")
        prev_edge_table = edge_table
        edge_table = stage_symmetric_edges(edges)
        prev_edge_table.discard()
        merges.append((parents, skew))

    labels = edge_table.rows.toDF("src", "component")
    for parents, skew in reversed(merges):
        labelled = lookup_join(parents.toDF("node", "src"), labels, skew, "node")
        labels = labelled.select("node", F.coalesce("component", "src")).toDF(
            "src", "component"
        )
    return labels.toDF("node", "component")


def resolve_chains(links: DataFrame) -> DataFrame:
    """Follow `next` pointers to the end of each chain, returning `node`, `last` and `n_steps`.

    Each node must have at most one row, and a node without a row is terminal. Pointer jumping
    doubles the distance covered in each iteration and skips nodes that are already resolved.
    Raises a ValueError if the links contain a cycle.
    """
    pointers = select_columns(
        links, "node", last=F.col("next"), n_steps=F.lit(1).cast("bigint")
    )
    active = cut_lineage(
        pointers.filter(F.col("last").isNotNull()).withColumn("done", F.lit(False))
    )
    n_links = n_active = active.count()
    resolved, jump_size = [], 1
    while n_active:
        if jump_size > n_links:
            raise ValueError("the links form a cycle")
        all_nodes = reduce(DataFrame.unionByName, resolved, active)
        lookup = all_nodes.select("node", F.struct("last", "n_steps", "done")).toDF(
            "last", "onward"
        )
        updated = select_columns(
            lookup_join(
                active, lookup, measure_skew(active, ["last"], n_active), "node"
            ),
            "node",
            last=F.coalesce("onward.last", "last"),
            n_steps=F.col("n_steps") + F.coalesce("onward.n_steps", F.lit(0)),
            done=F.coalesce("onward.done", F.lit(True)),
        )
        with _iteration_settings(links.sparkSession, n_links):
            updated = stage(updated, "pointers")
        resolved.append(updated.filter("done"))
        active = updated.filter("NOT done")
        n_active = active.count()
        jump_size = 2 * jump_size
    return reduce(DataFrame.unionByName, resolved, active).drop("done")

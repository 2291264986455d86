"""Test graph and similarity operators against brute-force reference implementations."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    new_scratch_labels,
    collect_sorted_rows,
    run_sql,
)
from tidemill.operators import tiled_join
from tidemill.operators.graph import (
    connected_components,
    shortest_paths,
    resolve_chains,
    page_rank,
)
from tidemill.operators.similarity import find_similar_pairs
from tidemill.plans.orders import queries, queries_sql


def solve_exact_page_rank(edges: list[tuple], damping: float = 0.85) -> dict:
    nodes = sorted({node for src, dst, _ in edges for node in (src, dst)})
    node_index = {node: index for index, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        weights[node_index[src], node_index[dst]] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transitions = weights / weights.sum(axis=1, keepdims=True)
    teleport = np.full(len(nodes), (1 - damping) / len(nodes))
    return dict(
        zip(
            nodes,
            np.linalg.solve(np.eye(len(nodes)) - damping * transitions.T, teleport),
        )
    )


@pytest.mark.parametrize(
    "edges",
    [
        [(0, 1, 1)],
        [(0, 1, 5), (1, 0, 1), (1, 1, 2), (2, 0, 1), (2, 0, 3)],
        [(n, (n + 1) % 12, 1) for n in range(12)] + [(20, 0, 1)],
    ],
    ids=["dead end", "loops and parallel edges", "long cycle"],
)
def test_page_rank_matches_exact_solution(spark, edges):
    ranks = dict(
        collect_sorted_rows(
            page_rank(spark.createDataFrame(edges, "src int, dst int, weight int"), 0.6)
        )
    )
    assert ranks == pytest.approx(solve_exact_page_rank(edges, 0.6), abs=1e-9)


def test_airport_rank(spark, data_dir):
    legs = [
        leg[:3]
        for leg in collect_sorted_rows(run_sql(data_dir, queries_sql.LEG_TRAFFIC))
    ]
    ranked = collect_sorted_rows(queries.airport_rank(spark, data_dir))
    assert {airport: score for airport, score, _ in ranked} == pytest.approx(
        solve_exact_page_rank(legs), abs=1e-9
    )
    assert all(n == sum(leg[0] == airport for leg in legs) for airport, _, n in ranked)


def test_shortest_paths_has_no_depth_limit_and_breaks_ties_by_node(spark):
    edges = [(n, n + 1) for n in range(17)] + [(0, -1), (-1, 2), (5, 0)]
    origins = spark.createDataFrame([(0,), (17,), (99,)], "origin int")
    paths = shortest_paths(spark.createDataFrame(edges, "src int, dst int"), origins)
    chain_paths = [(0, n, n, -1 if n == 2 else n - 1) for n in range(1, 18)]
    assert_same_rows(
        paths, [(n, n, 0, None) for n in (0, 17, 99)] + [(0, -1, 1, 0), *chain_paths]
    )


def test_connected_components_on_long_path_star_and_pairs(spark, tiny_tasks):
    path = random.Random(2).sample(range(300), 300)
    edges = [
        *itertools.pairwise(path),
        *((1000, n) for n in range(1001, 1100)),
        (-1, -2),
        (-2, -1),
        (-5, -5),
    ]
    members = {}
    for node, component in collect_sorted_rows(
        connected_components(spark.createDataFrame(edges, "src int, dst int"))
    ):
        members.setdefault(component, []).append(node)
    assert sorted(members.values()) == [
        [-2, -1],
        list(range(300)),
        list(range(1000, 1100)),
    ]


def test_many_iterations_do_not_stall_query_planner(spark):
    path = spark.range(150_000).selectExpr("id AS src", "id + 1 AS dst")
    sizes = connected_components(path).groupBy("component").count()
    assert collect_sorted_rows(sizes.select("count")) == [(150_001,)]


def test_resolve_chains_finds_terminal_nodes(spark, tiny_tasks):
    links = (
        [(n, n + 1) for n in range(32)]
        + [(n, 30) for n in range(100, 120)]
        + [(200, None)]
    )
    resolved = resolve_chains(spark.createDataFrame(links, "node int, next int"))
    assert_same_rows(
        resolved,
        [(n, 32, 32 - n) for n in range(32)] + [(n, 32, 3) for n in range(100, 120)],
    )


@pytest.mark.parametrize("length", [1, 2, 4])
def test_resolve_chains_does_not_flag_single_chain_as_cycle(spark, length):
    links = spark.range(length).select(
        F.col("id").alias("node"), (F.col("id") + 1).alias("next")
    )
    assert collect_sorted_rows(resolve_chains(links))[0] == (0, length, length)


def test_resolve_chains_raises_on_cycle(spark):
    with pytest.raises(ValueError, match="cycle"):
        resolve_chains(spark.createDataFrame([(1, 2), (2, 1)], "node int, next int"))


@pytest.mark.parametrize(
    ("max_edits", "bucket_size"), [(1, 4), (2, 1_000_000), (2, 30), (3, 200)]
)
def test_similar_pairs_match_brute_force(spark, max_edits, bucket_size):
    rng = random.Random(3)
    stems = {"".join(rng.choices("abé😀", k=rng.randrange(8))) for _ in range(150)}
    texts = [
        *stems,
        *(f"first {stem} national bank" for stem in stems),
        "x" * 900,
        "y" + "x" * 899,
    ]
    df = spark.createDataFrame(
        [(len(text) % 7 == 0, text) for text in texts], "g boolean, a string"
    )
    expected = (
        df.join(df.withColumnRenamed("a", "b"), "g")
        .select("g", "a", "b", F.levenshtein("a", "b").alias("distance"))
        .filter(f"a < b AND distance <= {max_edits}")
    )
    assert_same_rows(find_similar_pairs(df, "g", "a", max_edits, bucket_size), expected)


def test_similar_pairs_scale_to_long_common_prefix_and_suffix(spark):
    stems = spark.range(150).selectExpr("0 AS g", "string(id * 7919) AS a")
    padded = stems.selectExpr("g", "concat(repeat('x', 500), a, repeat('y', 500)) AS a")
    expected = stems.join(stems.toDF("g", "b"), "g").filter(
        "a < b AND levenshtein(a, b) <= 2"
    )
    assert find_similar_pairs(padded, "g", "a", 2).count() == expected.count() > 0


def test_similar_pairs_scale_to_very_long_near_duplicates(spark):
    name = "".join(random.Random(0).choices("abcdefgh", k=6000))
    names = [(0, f"{name[:pos]}é{name[pos + 1 :]}") for pos in range(0, 6000, 40)]
    pairs = find_similar_pairs(
        spark.createDataFrame(names, "g int, a string"), "g", "a", 2
    )
    assert pairs.filter("distance = 2").count() == 150 * 149 // 2


def test_long_string_edit_distance_matches_spark_levenshtein(spark):
    rng, texts = random.Random(1), set()
    for _ in range(60):
        text = "ab" * 127 + "😀"
        for pos in (rng.randrange(256) for _ in range(rng.randrange(3))):
            text = (
                text[:pos]
                + rng.choice(["", "a", "bb"])
                + text[pos + rng.randrange(2) :]
            )
        texts.add((0, text))
    df = spark.createDataFrame(sorted(texts), "g int, a string")
    all_pairs = df.join(df.toDF("g", "b"), "g").withColumn(
        "distance", F.levenshtein("a", "b")
    )
    assert_same_rows(
        find_similar_pairs(df, "g", "a", 2), all_pairs.filter("a < b AND distance <= 2")
    )


def test_tiled_join_splits_one_key_across_partitions(spark, tiny_tasks):
    left, right = (
        spark.range(60).selectExpr("id DIV 100 key", f"id {side}") for side in "ab"
    )
    pairs = tiled_join(left.hint("merge"), right, ["key"], F.lit(4), ("a", "b"))
    partition_sizes = [
        n for _, n in pairs.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == pairs.distinct().count() == 3600
        and max(partition_sizes) < 2400
    )


def test_connected_components_cleans_up_intermediate_edges(spark):
    chain = spark.range(40).selectExpr("id AS src", "id + 1 AS dst")
    with new_scratch_labels(spark) as labels:
        components = connected_components(chain)
    assert labels.count("edges") == 1 < labels.count("merges")
    assert [
        size for _, size in collect_sorted_rows(components.groupBy("component").count())
    ] == [41]

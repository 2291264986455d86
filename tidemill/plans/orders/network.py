"""Graph analytics on the airport network built from order routes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemill.functions import route_stops
from tidemill.operators import select_columns, select_once, sum_or_zero
from tidemill.operators.graph import shortest_paths, page_rank
from tidemill.plans.orders.feed import deduplicate_orders
from tidemill.storage.scratch import cut_lineage


def aggregate_legs(feed: DataFrame) -> DataFrame:
    """Aggregate `n_legs` and `passengers` by `from_airport` and `to_airport`, excluding self-loops.

    Orders are pre-aggregated by route, so each distinct route is split only once.
    """
    routes = (
        deduplicate_orders(feed, "no_pax", route=F.col("destination_route"))
        .groupBy("route")
        .agg(F.count("*").alias("n_orders"), sum_or_zero("no_pax").alias("passengers"))
    )
    n_legs = F.array_size("stops") - 1
    legs = F.arrays_zip(F.slice("stops", 1, n_legs), F.slice("stops", 2, n_legs))
    return (
        select_once(routes, "n_orders", "passengers", stops=route_stops("route"))
        .select(
            "n_orders", "passengers", F.inline(legs).alias("from_airport", "to_airport")
        )
        .filter(F.col("from_airport") != F.col("to_airport"))
        .groupBy("from_airport", "to_airport")
        .agg(F.sum("n_orders").alias("n_legs"), F.sum("passengers").alias("passengers"))
    )


def leg_traffic(feed: DataFrame) -> DataFrame:
    """Return traffic per directed airport pair, with `n_legs_back` for the reverse direction."""
    endpoints = ("from_airport", "to_airport")
    pair_total = F.sum("n_legs").over(
        Window.partitionBy(F.least(*endpoints), F.greatest(*endpoints))
    )
    return aggregate_legs(feed).withColumn("n_legs_back", pair_total - F.col("n_legs"))


def rank_airports(feed: DataFrame) -> DataFrame:
    """Compute each airport's PageRank, weighted by leg count, and its out-degree."""
    edges = _build_edges(feed)
    out_degrees = edges.groupBy(F.col("src").alias("node")).count()
    ranked = page_rank(edges).join(out_degrees, "node", "left").fillna({"count": 0})
    return ranked.toDF("airport", "score", "n_destinations")


def find_shortest_paths(feed: DataFrame, n_hubs: int = 10) -> DataFrame:
    """Find the shortest paths, in legs, from the `n_hubs` busiest airports to all reachable ones."""
    edges = _build_edges(feed)
    departures = edges.groupBy("src").agg(F.sum("weight").alias("n_legs"))
    hubs = departures.orderBy(F.desc("n_legs"), "src").limit(n_hubs)
    paths = shortest_paths(edges, select_columns(hubs, origin=F.col("src")))
    return paths.toDF("hub", "airport", "fewest_legs", "previous_airport")


def _build_edges(feed: DataFrame) -> DataFrame:
    return cut_lineage(
        aggregate_legs(feed).drop("passengers").toDF("src", "dst", "weight")
    )

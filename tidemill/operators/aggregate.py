"""Aggregations that reduce each group on the map side, so hot keys cannot overload a task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemill.functions.base import ColumnOrName, as_column
from tidemill.operators.joins import null_safe_join
from tidemill.storage.scratch import cut_lineage

# 2**14 registers give a standard error of 0.8% in at most 16 kB.
_SKETCH_PRECISION = 14


def count_by(
    df: DataFrame, keys: Sequence[ColumnOrName], name: str = "count"
) -> DataFrame:
    """Count the rows for each combination of keys, including null keys."""
    return df.groupBy(*keys).agg(F.count("*").alias(name))


def sum_or_zero(col: ColumnOrName) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return F.coalesce(F.sum(col), F.lit(0))


def most_frequent(value: ColumnOrName, count: ColumnOrName) -> Column:
    """Return a group's non-null value with the highest `count`, choosing the smallest on ties."""
    value = as_column(value)
    sort_key = F.struct((-as_column(count)).alias("rank"), value.alias("value"))
    return F.min(F.when(value.isNotNull(), sort_key))["value"]


def distinct_sketch(col: ColumnOrName) -> Column:
    """Aggregate the distinct non-null values into a mergeable HyperLogLog sketch."""
    # Hash the values first because the sketch ignores empty strings.
    value = as_column(col)
    return F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), _SKETCH_PRECISION
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row per key by `order_by`, preserving its null fields. Nulls sort first.

    Named `aggregates` are computed over all rows of a key and added as columns, replacing any
    with the same name. Supports streaming DataFrames.
    """
    value_cols = [
        name for name in df.columns if name not in {*keys, *order_by, *aggregates}
    ]
    latest = F.max(F.struct(*order_by, *value_cols)).alias("_latest")
    return (
        df.groupBy(*keys)
        .agg(latest, *(value.alias(name) for name, value in aggregates.items()))
        .select(*keys, "_latest.*", *aggregates)
        .select(*dict.fromkeys([*df.columns, *aggregates]))
    )


def top_per_group(
    counts: DataFrame, group: str, item: str, weight: str, k: int, rank: str, share: str
) -> DataFrame:
    """Return each group's top `k` items by weight, with 1-based `rank` and `share` of its weight.

    `counts` must have one row per group and item. Ties go to the smaller item. Spark also applies
    the rank limit on the map side, so the window receives at most `k` rows per group and task.
    """
    counts = cut_lineage(counts)
    window = Window.partitionBy(group).orderBy(F.desc(weight), item)
    top_items = counts.withColumn(rank, F.row_number().over(window)).filter(
        F.col(rank) <= k
    )
    totals = counts.groupBy(group).agg(F.sum(weight).alias("_total"))
    return (
        null_safe_join(top_items, totals, [group])
        .withColumn(share, F.col(weight) / F.col("_total"))
        .drop("_total")
    )

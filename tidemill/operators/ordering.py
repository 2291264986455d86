"""Sorting, row numbering, running aggregates and lag for groups too large for one task.

A standard window sends all rows of a group to one task. These operators range-partition large
groups and process the partitions in parallel, passing each one a carry value that summarizes the
preceding partitions.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidemill.functions.base import ColumnOrName, as_column, named
from tidemill.operators.joins import null_safe_join
from tidemill.operators.skew import KeySkew
from tidemill.storage.scratch import cut_lineage

# Alternating row backgrounds for reports. The first row has index 0, so it is even.
EVEN_ROW_STYLE = "background-color:#ccc"
ODD_ROW_STYLE = "background-color:#fff"

# `monotonically_increasing_id` stores the row number within a partition in its lower 33 bits.
_ROWS_PER_RANGE = 2**33


def sort_order(keys: Sequence[str]) -> list[Column]:
    """Build sort expressions with nulls last. Prefix a key with '-' to sort descending."""
    return [
        (
            named(key[1:]).desc_nulls_last()
            if key.startswith("-")
            else named(key).asc_nulls_last()
        )
        for key in keys
    ]


def sort_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort a DataFrame by `keys`, using the `sort_order` syntax."""
    return df.orderBy(*sort_order(keys))


def stripe_rows(
    df: DataFrame,
    index: str = "row_idx",
    even: str = EVEN_ROW_STYLE,
    odd: str = ODD_ROW_STYLE,
) -> DataFrame:
    """Add a `row_style` column that alternates with the row index."""
    return df.withColumn(
        "row_style", F.when(named(index) % 2 == 0, even).otherwise(odd)
    )


def with_row_index(
    df: DataFrame, order_by: Sequence[ColumnOrName], name: str = "row_idx"
) -> DataFrame:
    """Prepend a consecutive 0-based index column. `order_by` should have no ties."""
    partitioned = _sort_into_ranges(df, order_by)
    # Only one count per shuffle partition is collected to the driver.
    sizes = dict(partitioned.groupBy("_range").count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    offset_array = F.split(F.lit(",".join(map(str, offsets))), ",").cast(
        "array<bigint>"
    )
    index = offset_array[F.col("_range")] + F.col("_place")
    return partitioned.select(index.alias(name), *map(named, df.columns))


def with_running_total(
    df: DataFrame,
    skew: KeySkew,
    order_by: Sequence[ColumnOrName],
    value: Column,
    name: str,
) -> DataFrame:
    """Add the running sum of a non-null `value` per key, including the current row."""

    def running_sum(col: Column, window: WindowSpec, frame_end: int) -> Column:
        return F.sum(col).over(window.rowsBetween(Window.unboundedPreceding, frame_end))

    return _scan_groups(
        df,
        skew,
        order_by,
        name,
        within=lambda window: running_sum(value, window, Window.currentRow),
        carried=lambda window: running_sum(F.sum(value), window, -1),
        combine=lambda local_sum, carry: local_sum + F.coalesce(carry, F.lit(0)),
    )


def with_running_maximum(
    df: DataFrame,
    skew: KeySkew,
    order_by: Sequence[ColumnOrName],
    value: Column,
    name: str,
) -> DataFrame:
    """Add the running maximum of `value` per key, including the current row and ignoring nulls."""

    def running_max(col: Column, window: WindowSpec, frame_end: int) -> Column:
        return F.max(col).over(window.rowsBetween(Window.unboundedPreceding, frame_end))

    return _scan_groups(
        df,
        skew,
        order_by,
        name,
        within=lambda window: running_max(value, window, Window.currentRow),
        carried=lambda window: running_max(F.max(value), window, -1),
        combine=F.greatest,
    )


def with_previous(
    df: DataFrame,
    skew: KeySkew,
    order_by: Sequence[ColumnOrName],
    value: ColumnOrName,
    name: str,
) -> DataFrame:
    """Add the previous row's `value` within each key, or null for the key's first row."""
    # Wrap the value in a struct to distinguish "no previous row" from a null previous value.
    wrapped = F.struct(as_column(value).alias("value"))
    lagged = _scan_groups(
        df,
        skew,
        order_by,
        name,
        within=lambda window: F.lag(wrapped).over(window),
        carried=lambda window: F.lag(F.max_by(wrapped, "_place")).over(window),
        combine=F.coalesce,
    )
    return lagged.withColumn(name, named(name)["value"])


def _sort_into_ranges(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Range-partition and sort, adding the partition ID (`_range`) and position in it (`_place`).

    Spark resamples range boundaries on every evaluation, so the result is checkpointed.
    """
    df_sorted = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    position = F.monotonically_increasing_id() % _ROWS_PER_RANGE
    return cut_lineage(
        df_sorted.withColumns({"_range": F.spark_partition_id(), "_place": position})
    )


def _scan_groups(
    df: DataFrame,
    skew: KeySkew,
    order_by: Sequence[ColumnOrName],
    name: str,
    within: Callable[[WindowSpec], Column],
    carried: Callable[[WindowSpec], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Evaluate a backward-looking window function per key, range-partitioning hot keys.

    `within` computes the result within a partition, `carried` aggregates each partition and
    derives a carry value from the preceding aggregates, and `combine` merges the two.
    """
    window_expr = within(Window.partitionBy(*skew.keys).orderBy(*order_by))
    if not skew.hot_hashes:
        return df.withColumn(name, window_expr)

    partition_keys = [*skew.keys, "_range"]
    partitioned = _sort_into_ranges(df.filter(skew.is_hot), [*skew.keys, *order_by])
    # At most one row per shuffle partition plus one per hot key.
    carries = partitioned.groupBy(*partition_keys).agg(
        carried(Window.partitionBy(*skew.keys).orderBy("_range")).alias("_carry")
    )
    local_expr = within(Window.partitionBy(*partition_keys).orderBy("_place"))
    hot_rows = (
        null_safe_join(partitioned, F.broadcast(carries), partition_keys)
        .withColumn(name, combine(local_expr, F.col("_carry")))
        .drop("_range", "_place", "_carry")
    )
    return df.filter(~skew.is_hot).withColumn(name, window_expr).unionByName(hot_rows)

"""Data quality checks for the live order feed, and repairs inferred from the feed itself."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemill.functions import (
    first_true,
    names_that_hold,
    route_stops,
    utc_day,
    utc_month,
)
from tidemill.functions.travel import RETURN
from tidemill.operators import (
    count_by,
    lookup_join,
    measure_skew,
    most_frequent,
    select_columns,
    select_once,
    sum_or_zero,
)
from tidemill.plans.orders.cleaning import STANDARD, cleaned
from tidemill.plans.orders.feed import deduplicate_orders
from tidemill.storage.scratch import cut_lineage, stage

# Columns in which cleaning can convert a non-null value to null.
LOSSY_COLUMNS = (
    "departure_date",
    "return_date",
    "departure_time",
    "ticket_type",
    "ticket_class",
    "acquisition_type",
    "no_pax",
)
CATEGORY_COLUMNS = (
    "country_code",
    "ticket_class",
    "ticket_type",
    "has_promo",
    "acquisition_type",
    "acquisition_source",
)


def count_raw_values(feed: DataFrame, column: str) -> DataFrame:
    """Return each distinct `raw_value` of a column with its cleaned value and count (`n_rows`)."""
    counts = count_by(feed, [column], "n_rows")
    return counts.select(F.col(column).alias("raw_value"), cleaned(column), "n_rows")


def measure_cleaning_losses(feed: DataFrame) -> DataFrame:
    """Count values nulled by standard cleaning and find the most frequent, per month and column."""
    raw = F.col("raw_value")
    is_nulled = raw.isNotNull() & first_true(
        [
            (F.col("column_name") == c, cleaned(c, STANDARD).isNull())
            for c in LOSSY_COLUMNS
        ]
    )
    # Alias each distinct value to the column name its cleaning rule expects. A placeholder route
    # is enough, because the route is only used to fill nulls.
    rule_inputs = dict.fromkeys(LOSSY_COLUMNS, raw) | {"destination_route": F.lit("")}
    counts = _count_monthly_values(
        feed.withColumn("month", utc_month("received_at")), LOSSY_COLUMNS
    )
    return (
        select_once(
            counts.withColumns(rule_inputs),
            *counts.columns,
            lost=F.when(is_nulled, raw),
        )
        .groupBy(F.col("month").alias("received_month"), "column_name")
        .agg(
            sum_or_zero(F.when(raw.isNotNull(), F.col("n"))).alias("n_given"),
            sum_or_zero(F.when(F.col("lost").isNotNull(), F.col("n"))).alias("n_lost"),
            most_frequent("lost", "n").alias("top_lost_value"),
        )
    )


def measure_value_drift(
    feed: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Measure raw value distribution drift and count new values, per month and column.

    `distance` is the total variation distance from the previous month with orders. It equals the
    sum of the increases in share, so values absent from the current month need no rows.
    """
    orders = feed.select(
        "order_id", utc_month("received_at").alias("month"), *columns
    ).distinct()
    counts = cut_lineage(_count_monthly_values(orders, columns))
    # The number of months bounds the size of the broadcast and of both windows' partitions.
    monthly_totals = counts.groupBy("column_name", "month").agg(
        F.sum("n").alias("n_orders"),
        F.lag("month")
        .over(Window.partitionBy("column_name").orderBy("month"))
        .alias("last_month"),
    )
    value_window = Window.partitionBy("column_name", "raw_value").orderBy("month")
    in_previous_month = F.col("last.month") == F.col("last_month")
    previous_share = F.when(in_previous_month, F.col("last.share")).otherwise(0)
    is_new = F.col("last").isNull()
    total_increase = F.sum(F.greatest(F.col("share") - previous_share, F.lit(0.0)))
    return (
        counts.join(F.broadcast(monthly_totals), ["column_name", "month"])
        .withColumn("share", F.col("n") / F.col("n_orders"))
        .withColumn("last", F.lag(F.struct("month", "share")).over(value_window))
        .filter(F.col("last_month").isNotNull())
        .groupBy(F.col("month").alias("received_month"), "column_name")
        .agg(
            F.least(total_increase, F.lit(1.0)).alias("distance"),
            F.count_if(is_new).alias("n_new_values"),
            sum_or_zero(F.when(is_new, F.col("n"))).alias("n_new_orders"),
        )
    )


def _count_monthly_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    unpivoted = df.unpivot("month", list(columns), "column_name", "raw_value")
    return count_by(unpivoted, unpivoted.columns, "n")


def check_consistency(feed: DataFrame) -> DataFrame:
    """Return one row per order and failed check on its route, airports, ticket type and dates."""
    fields = (
        "departure_loc_code",
        "origin_loc_code",
        "ticket_type",
        "departure_date",
        "return_date",
    )
    orders = select_columns(
        feed,
        "order_id",
        order_day=utc_day("ordered_at"),
        stops=route_stops("destination_route"),
        **{name: cleaned(name) for name in fields},
    )
    stops = F.col("stops")
    first_stop = stops[0]
    last_stop = F.element_at(stops, -1)
    later_stops = F.slice(stops, 2, F.array_size(stops))
    violations = {
        "route_shape": stops.isNull(),
        "start_mismatch": F.col("departure_loc_code") != first_stop,
        "arrival_off_route": ~F.array_contains(later_stops, F.col("origin_loc_code")),
        "return_not_closed": (F.col("ticket_type") == RETURN)
        & (last_stop != first_stop),
        "returns_before_departure": F.col("return_date") < F.col("departure_date"),
        "departs_before_order": F.col("departure_date") < F.col("order_day"),
    }
    failures = orders.select(
        "order_id", F.explode(names_that_hold(violations)).alias("failed_check")
    )
    return failures.distinct()


def repair_country_names(feed: DataFrame) -> DataFrame:
    """Set each order's country name to the most frequent one for its code, recording the action."""
    orders = deduplicate_orders(feed, "country_code", "country_name")
    # Staging gives Spark size statistics, so orders are reshuffled only if the lookup is large.
    name_lookup = (
        count_by(orders, ["country_code", "country_name"])
        .groupBy("country_code")
        .agg(most_frequent("country_name", "count").alias("usual"))
        .transform(stage, "usual-names")
    )
    skew = measure_skew(feed.select(cleaned("country_code")), ["country_code"])
    original = F.col("country_name")
    canonical = F.when(F.col("country_code") != "", F.col("usual"))
    repair_cases = [
        (original.isNull() & canonical.isNotNull(), "filled"),
        (original != canonical, "replaced"),
    ]
    return select_columns(
        lookup_join(orders, name_lookup, skew, "order_id"),
        "order_id",
        "country_code",
        country_name=F.coalesce(canonical, original),
        repair=first_true(repair_cases, otherwise="kept"),
    )

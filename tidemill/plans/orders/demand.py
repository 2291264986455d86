"""Demand reports.

Orders are pre-aggregated by day, month or length of stay. Windows run over those aggregates, so
partition size is bounded by the date range, regardless of skew in routes, markets or airports.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemill.functions import utc_day
from tidemill.functions.travel import BUSINESS, ECONOMY, FIRST, PREMIUM_ECONOMY
from tidemill.operators import (
    count_by,
    require_non_null,
    select_columns,
    sum_or_zero,
    top_per_group,
)
from tidemill.plans.orders.cleaning import cleaned
from tidemill.plans.orders.feed import get_current_orders, deduplicate_orders
from tidemill.storage.scratch import cut_lineage

CABIN_COLUMNS = {
    "n_first": FIRST,
    "n_business": BUSINESS,
    "n_premium": PREMIUM_ECONOMY,
    "n_economy": ECONOMY,
    "n_unknown": None,
}


def top_routes(orders: DataFrame, k: int = 5) -> DataFrame:
    """Return the top `k` routes per country by order count. Expects cleaned orders."""
    country = "country_name"
    route = "destination_route"
    route_totals = orders.groupBy(country, route).agg(
        F.count("*").alias("n_orders"), sum_or_zero("no_pax").alias("passengers")
    )
    ranked = top_per_group(
        route_totals, country, route, "n_orders", k, "route_rank", "country_share"
    )
    return ranked.select(
        country, "route_rank", route, "n_orders", "passengers", "country_share"
    )


def route_monthly_demand(feed: DataFrame) -> DataFrame:
    """Return bookings, passengers and month-over-month change per route and departure month."""
    route = "destination_route"
    month = "departure_month"
    demand = (
        get_current_orders(feed, route, "departure_date", "no_pax")
        .transform(require_non_null, [route, "departure_date"])
        .groupBy(route, F.trunc("departure_date", "month").alias(month))
        .agg(
            F.count("*").alias("n_bookings"), sum_or_zero("no_pax").alias("passengers")
        )
        .transform(cut_lineage)
    )
    # Small enough to broadcast: one row per calendar month.
    monthly_totals = demand.groupBy(month).agg(F.sum("n_bookings").alias("n_in_month"))
    route_window = Window.partitionBy(route).orderBy(month)
    is_consecutive = F.lag(month).over(route_window) == F.add_months(month, -1)
    prev_passengers = F.when(
        is_consecutive, F.lag("passengers").over(route_window)
    ).otherwise(0)
    return select_columns(
        demand.join(F.broadcast(monthly_totals), month),
        *demand.columns,
        passenger_change=F.col("passengers") - prev_passengers,
        month_share=F.col("n_bookings") / F.col("n_in_month"),
    )


def channel_promo_cube(feed: DataFrame) -> DataFrame:
    """Build a cube of order count, distinct codes and promotion rate by channel, cabin and type.

    `rolled_up` is the grouping ID: 4, 2 and 1 are added when the respective dimension is rolled up.
    A plain cube would shuffle every code eight times. Most codes occur in a single cell, so their
    counts are additive and are pre-aggregated; only multi-cell codes need a distinct count.
    """
    dimensions = ["channel", "ticket_class", "ticket_type"]
    orders = deduplicate_orders(
        require_non_null(feed, ["destination_route"]),
        "ticket_class",
        "ticket_type",
        "has_promo",
        channel=cleaned("acquisition_type"),
        code=F.col("flight_code"),
    )
    # Each window partition has at most one row per cell, however many orders a code has.
    code_totals = orders.groupBy(*dimensions, "code").agg(
        F.count("*").alias("n_orders"),
        F.count("has_promo").alias("n_flags"),
        F.sum("has_promo").alias("n_promos"),
        (F.count("*").over(Window.partitionBy("code")) == 1).alias("in_one_cell"),
    )
    multi_cell_code = F.when(~F.col("in_one_cell"), F.col("code")).alias("spread_code")
    return (
        code_totals.groupBy(*dimensions, multi_cell_code)
        .agg(
            *(F.sum(name).alias(name) for name in ("n_orders", "n_flags", "n_promos")),
            F.count(F.when(F.col("in_one_cell"), F.col("code"))).alias("n_own_codes"),
        )
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("n_orders").alias("n_orders"),
            (F.sum("n_own_codes") + F.count_distinct("spread_code")).alias("n_codes"),
            F.try_divide(F.sum("n_promos"), F.sum("n_flags")).alias("promo_rate"),
        )
        .select("rolled_up", *dimensions, "n_orders", "n_codes", "promo_rate")
    )


def cabin_mix(feed: DataFrame) -> DataFrame:
    """Pivot order counts by cabin per market and site language, with the first/business share."""
    group_keys = ["country_code", "lanaguage_code"]
    cabin = F.col("ticket_class")
    orders = deduplicate_orders(
        require_non_null(feed, ["destination_route"]), *group_keys, "ticket_class"
    )
    return orders.groupBy(*group_keys).agg(
        *(
            F.count_if(cabin.eqNullSafe(code)).alias(name)
            for name, code in CABIN_COLUMNS.items()
        ),
        F.avg(cabin.isin(FIRST, BUSINESS).cast("int")).alias("front_share"),
    )


def count_daily_orders(feed: DataFrame) -> DataFrame:
    """Return `n_orders` per `country_code` and UTC `order_day`, omitting days without orders."""
    timestamped_rows = require_non_null(feed, ["ordered_at"])
    orders = deduplicate_orders(
        timestamped_rows, "country_code", order_day=utc_day("ordered_at")
    )
    return count_by(orders, ["country_code", "order_day"], "n_orders")


def detect_daily_spikes(
    feed: DataFrame, baseline_days: int = 28, factor: float = 2.0, min_orders: int = 5
) -> DataFrame:
    """Return gap-filled daily order counts per country, flagging days far above the rolling mean."""
    country_window = Window.partitionBy("country_code").orderBy("order_day")
    daily_counts = (
        count_daily_orders(feed)
        .withColumn("next_day", F.lead("order_day").over(country_window))
        .select(
            "*",
            F.posexplode(_days_until("order_day", "next_day")).alias(
                "n_skipped", "day"
            ),
        )
        .select("country_code", "day", F.expr("if(n_skipped = 0, n_orders, 0)"))
        .toDF("country_code", "order_day", "n_orders")
    )
    rolling_mean = F.avg("n_orders").over(
        country_window.rowsBetween(-baseline_days, -1)
    )
    baseline = F.when(F.row_number().over(country_window) > baseline_days, rolling_mean)
    is_spike = (F.col("n_orders") >= min_orders) & (
        F.col("n_orders") > factor * F.col("baseline")
    )
    return daily_counts.withColumn("baseline", baseline).withColumn(
        "is_spike", is_spike.eqNullSafe(True)
    )


def stay_percentiles(feed: DataFrame) -> DataFrame:
    """Compute the exact median and 90th percentile of trip length per arrival airport and cabin."""
    group_keys = ["arrival_airport", "ticket_class"]
    stays = deduplicate_orders(
        feed,
        "ticket_class",
        arrival_airport=cleaned("origin_loc_code"),
        days=F.datediff(cleaned("return_date"), cleaned("departure_date")),
    )
    histogram = count_by(
        stays.filter(F.col("days") >= 0), [*group_keys, "days"], "n"
    ).withColumns(
        {
            "n_up_to": F.sum("n").over(Window.partitionBy(*group_keys).orderBy("days")),
            "n_orders": F.sum("n").over(Window.partitionBy(*group_keys)),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(100 * F.col("n_up_to") >= percent * F.col("n_orders"), F.col("days"))
        )

    return histogram.groupBy(*group_keys, "n_orders").agg(
        (F.sum(F.col("days") * F.col("n")) / F.sum("n")).alias("mean_days"),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
    )


def passengers_away(feed: DataFrame, max_stay_days: int = 365) -> DataFrame:
    """Count bookings and passengers between outbound and return flights, per airport and day.

    Uses a running sum of +1 departure and -1 return events, so each stay produces two rows
    regardless of its length. Stays longer than `max_stay_days` are excluded as data errors.
    """
    stays = (
        get_current_orders(
            feed, "origin_loc_code", "departure_date", "return_date", "no_pax"
        )
        .withColumnRenamed("origin_loc_code", "arrival_airport")
        .filter(F.col("arrival_airport").isNotNull())
        .filter(F.datediff("return_date", "departure_date").between(1, max_stay_days))
    )
    events = F.stack(F.lit(2), "departure_date", F.lit(1), "return_date", F.lit(-1))
    airport_window = Window.partitionBy("arrival_airport").orderBy("day")
    running_totals = (
        stays.select("arrival_airport", "no_pax", events.alias("day", "sign"))
        .groupBy("arrival_airport", "day")
        .agg(
            F.sum(F.sum("sign")).over(airport_window).alias("n_bookings"),
            F.sum(sum_or_zero(F.col("sign") * F.col("no_pax")))
            .over(airport_window)
            .alias("passengers"),
            F.lead("day").over(airport_window).alias("next_day"),
        )
    )
    away_day = F.explode(_days_until("day", "next_day")).alias("away_day")
    active_intervals = running_totals.filter(F.col("n_bookings") > 0)
    return active_intervals.select(
        "arrival_airport", away_day, "n_bookings", "passengers"
    )


def lead_curve(feed: DataFrame) -> DataFrame:
    """Compute cumulative orders by descending lead time, per departure month and cabin."""
    group_keys = ["departure_month", "ticket_class"]
    orders = select_columns(
        deduplicate_orders(
            feed, "departure_date", "ticket_class", order_day=utc_day("ordered_at")
        ),
        "ticket_class",
        departure_month=F.trunc("departure_date", "month"),
        lead_days=F.datediff("departure_date", "order_day"),
    )
    group_window = Window.partitionBy(*group_keys)
    return (
        count_by(
            orders.filter(F.col("lead_days") >= 0),
            [*group_keys, "lead_days"],
            "n_orders",
        )
        .withColumn(
            "n_so_far",
            F.sum("n_orders").over(group_window.orderBy(F.desc("lead_days"))),
        )
        .withColumn(
            "share_so_far", F.col("n_so_far") / F.sum("n_orders").over(group_window)
        )
    )


def _days_until(start_col: str, end_col: str) -> Column:
    """Return the dates in [`start_col`, `end_col`), or only the start date if the end is null."""
    offsets = F.sequence(
        F.lit(0), F.coalesce(F.datediff(end_col, start_col) - 1, F.lit(0))
    )
    return F.transform(offsets, lambda offset: F.date_add(start_col, offset))

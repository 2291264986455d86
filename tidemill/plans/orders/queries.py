"""Order jobs that read a directory of landing tables and write their output to scratch folders."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions import filled_ticket_type, map_column, route_legs
from tidemill.operators import null_safe_join, select_columns
from tidemill.plans.batches import split_by_quarter
from tidemill.plans.orders import (
    audit,
    bookings,
    cleaning,
    demand,
    discovery,
    estimates,
    forecast,
    loading,
    models,
    network,
    packed,
    quality,
    repair,
)
from tidemill.plans.orders.cleaning import STANDARD, STRICT, CleaningOptions, cleaned
from tidemill.sources import load_table
from tidemill.storage.scratch import cut_lineage, create_scratch_folder

# Models are trained on orders placed before these cutoffs and evaluated on later orders.
TRAINING_END = datetime(2020, 10, 1, tzinfo=UTC)
FIRST_FORECAST_DAY = date(2020, 12, 4)


def _load_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "flight_orders")


def _load_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "order_lines")


def _load_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "packed_bookings")


def order_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the 16 raw order fields from each parseable export line."""
    return cleaning.extract_order_fields(
        _load_lines(spark, data_dir).select("line_id", "line")
    )


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise export lines into 16 columns, write them as JSON and read them back."""
    orders = cleaning.clean_lines(_load_lines(spark, data_dir).select("line"))
    return cleaning.publish_orders(orders, create_scratch_folder(spark, "clean-orders"))


def clean_orders_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the live feed in strict mode and publish it as JSON.

    Invalid values are dropped, codes are upper-cased and all parseable return dates are kept.
    """
    orders = cleaning.clean_fields(
        _load_feed(spark, data_dir).drop("ordered_at", "received_at"), STRICT
    )
    return cleaning.publish_orders(
        orders, create_scratch_folder(spark, "strict-orders")
    )


def clean_orders_date_rescue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish export lines as JSON, recovering and counting dotted, padded and timestamped dates."""
    lines = _load_lines(spark, data_dir).select("line_id", "line")
    orders = cleaning.clean_lines(lines, CleaningOptions(rescue_dates=True))
    return cleaning.publish_orders(
        orders, create_scratch_folder(spark, "rescued-orders")
    )


def order_json_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each file's cleaned orders as JSON arrays of 200 records."""
    return cleaning.publish_order_arrays(
        _load_lines(spark, data_dir), create_scratch_folder(spark, "arrays")
    )


def packed_bookings_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse tracking messages into typed columns, write them as JSON and read them back."""
    return packed.publish_messages(
        _load_messages(spark, data_dir), create_scratch_folder(spark, "packed")
    )


def order_ticket_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's ticket type code, imputing missing values from the leg count."""
    imputed_type = filled_ticket_type("ticket_type", "destination_route")
    return select_columns(
        _load_feed(spark, data_dir),
        "order_id",
        legs=route_legs("destination_route"),
        was_filled=F.col("ticket_type").isNull() & imputed_type.isNotNull(),
        ticket_type=cleaned("ticket_type"),
    )


def order_ticket_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw cabin value with its code and row count."""
    return quality.count_raw_values(_load_feed(spark, data_dir), "ticket_class")


def order_promo_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw promotion value with its `has_promo` flag and row count."""
    return quality.count_raw_values(_load_feed(spark, data_dir), "has_promo")


def order_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each marketing medium with its acquisition channel and row count."""
    medium_counts = quality.count_raw_values(
        _load_feed(spark, data_dir), "acquisition_type"
    )
    return medium_counts.withColumnRenamed("acquisition_type", "channel")


def order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's cleaned dates, both with and without the `return_date_gate` filter."""
    return select_columns(
        _load_feed(spark, data_dir),
        "order_id",
        cleaned("departure_date"),
        return_date=cleaned("return_date", STANDARD),
        return_date_ungated=cleaned("return_date", STRICT),
    )


def order_dates_free_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates that match no known format, with a best-effort parse of each."""
    return discovery.rescue_dates(_load_feed(spark, data_dir))


def order_day_month_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's dates, correcting swapped day and month in day-first markets."""
    return repair.repair_day_month(_load_feed(spark, data_dir))


def order_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's departure time as a zero-padded 24-hour string."""
    return _load_feed(spark, data_dir).select("order_id", cleaned("departure_time"))


def custom_function_route_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and routes by number of legs, computed with a Python UDF.

    The UDF runs once per distinct route to avoid Python overhead on every input row.
    """
    routes = _load_feed(spark, data_dir).groupBy("destination_route").count()
    return (
        map_column(
            routes,
            "destination_route",
            lambda route: route.count("-"),
            "int",
            into="legs",
        )
        .groupBy("legs")
        .agg(
            F.sum("count").alias("n_rows"),
            F.count("destination_route").alias("n_routes"),
        )
    )


def order_country_name_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with the most frequent name for its country code."""
    return quality.repair_country_names(_load_feed(spark, data_dir))


def order_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the lines rejected by cleaning and return them with the rejection reason."""
    return audit.quarantine_lines(
        _load_lines(spark, data_dir), create_scratch_folder(spark, "quarantine")
    )


def order_quarantine_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored orders after repairing and reloading quarantined lines."""
    table = repair.RepairableOrders(spark, create_scratch_folder(spark, "order-reload"))
    table.load("all lines", _load_lines(spark, data_dir))
    table.reload()
    # Reloading must be idempotent: a second run finds nothing left to repair.
    table.reload()
    return table.orders.read()


def order_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the lines of each delivered file and detect duplicate deliveries."""
    return audit.audit_files(_load_lines(spark, data_dir))


def order_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each field position in the export and infer its type."""
    return audit.profile_columns(_load_lines(spark, data_dir))


def order_layout_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a column name for each field position in the export and the packed messages."""
    unlabelled = _load_lines(spark, data_dir), _load_messages(spark, data_dir)
    return discovery.discover_layout(*unlabelled, _load_feed(spark, data_dir))


def order_cleaning_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-null values that cleaning converts to null, per column and month."""
    return quality.measure_cleaning_losses(_load_feed(spark, data_dir))


def order_consistency_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failed cross-field consistency checks for each order."""
    return quality.check_consistency(_load_feed(spark, data_dir))


def order_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly drift in raw values, which can indicate outdated cleaning rules."""
    return quality.measure_value_drift(_load_feed(spark, data_dir))


def order_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-file totals after three loads, retrying the second after a partial write."""
    lines = _load_lines(spark, data_dir)
    first_cutoff = datetime(2020, 7, 1, tzinfo=UTC)
    second_cutoff = datetime(2021, 1, 1, tzinfo=UTC)
    loader = loading.OrderLoader(spark, create_scratch_folder(spark, "order-loads"))
    loader.load(1, lines, first_cutoff)
    loader.write_orders(2, lines, loader.new_files(lines, second_cutoff))
    loader.load(2, lines, second_cutoff)
    loader.load(3, lines)
    # Another run finds no new files and must be a no-op.
    loader.load(4, lines)
    return loader.file_totals()


def order_month_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count return dates per month before and after backfilling June to August 2020.

    The backfill reruns cleaning with the `return_date_gate` filter disabled.
    """
    lines = _load_lines(spark, data_dir)
    table = loading.MonthlyOrders(spark, create_scratch_folder(spark, "order-backfill"))
    table.store(lines)
    totals_before = cut_lineage(table.month_totals().drop("n_orders"))
    backfill_options = CleaningOptions(return_date_gate=None)
    table.backfill(lines, date(2020, 6, 1), date(2020, 8, 31), backfill_options)
    return null_safe_join(
        table.month_totals().withColumnRenamed("n_returns", "n_returns_after"),
        totals_before.withColumnRenamed("n_returns", "n_returns_before"),
        ["departure_month"],
    ).select("departure_month", "n_orders", "n_returns_before", "n_returns_after")


def booking_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed in quarterly batches and return the current order for each booking."""
    store = bookings.BookingStore(spark, create_scratch_folder(spark, "bookings"))
    batches = split_by_quarter(_load_feed(spark, data_dir), "received_at")
    for quarter, orders in batches:
        store.merge(quarter.isoformat(), orders)
    # Replaying the first batch under a new batch ID must be a no-op.
    for quarter, orders in batches[:1]:
        store.merge(f"{quarter} again", orders)
    return store.read()


def booking_amendments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the substantive changes between consecutive orders of each booking."""
    return bookings.find_amendments(_load_feed(spark, data_dir))


def booking_feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the order feed with the tracking messages for each booking."""
    return bookings.reconcile(
        _load_feed(spark, data_dir), _load_messages(spark, data_dir)
    )


def route_monthly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bookings and passengers per route and departure month."""
    return demand.route_monthly_demand(_load_feed(spark, data_dir))


def top_routes_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's top five routes by order count, computed from the export lines."""
    return demand.top_routes(
        cleaning.clean_lines(_load_lines(spark, data_dir).select("line"))
    )


def channel_promo_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders and promotion use by channel, cabin and ticket type, with all subtotals."""
    return demand.channel_promo_cube(_load_feed(spark, data_dir))


def cabin_mix_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate orders by country and cabin."""
    return demand.cabin_mix(_load_feed(spark, data_dir))


def daily_order_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily orders per country and flag spikes relative to the previous four weeks."""
    return demand.detect_daily_spikes(_load_feed(spark, data_dir))


def stay_length_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of trip length per arrival airport and cabin."""
    return demand.stay_percentiles(_load_feed(spark, data_dir))


def passengers_away_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the passengers staying at each destination on each day."""
    return demand.passengers_away(_load_feed(spark, data_dir))


def booking_lead_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative orders by lead time before departure."""
    return demand.lead_curve(_load_feed(spark, data_dir))


def leg_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the traffic for each airport pair in both directions."""
    return network.leg_traffic(_load_feed(spark, data_dir))


def airport_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score airports by PageRank on the graph of flight legs."""
    return network.rank_airports(_load_feed(spark, data_dir))


def airport_fewest_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimum leg count from each of the ten busiest airports to all reachable ones."""
    return network.find_shortest_paths(_load_feed(spark, data_dir))


def approx_bookings_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of booking codes, routes and sources per country and month."""
    return estimates.distinct_by_country(_load_feed(spark, data_dir))


def approx_lead_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of booking lead time per channel."""
    return estimates.lead_time_quantiles(_load_feed(spark, data_dir))


def approx_frequent_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sources, routes and promotion values that appear in at least 1% of rows."""
    return estimates.frequent_values(_load_feed(spark, data_dir))


def promo_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of promotion use for each order after the training period."""
    output = create_scratch_folder(spark, "promo-model")
    return models.promo_propensity(_load_feed(spark, data_dir), TRAINING_END, output)


def ticket_class_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the cabin for each order outside the training set."""
    output = create_scratch_folder(spark, "cabin-model")
    return models.impute_cabins(_load_feed(spark, data_dir), TRAINING_END, output)


def order_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a four-week forecast of daily orders per country, alongside the actuals."""
    return forecast.forecast_volume(_load_feed(spark, data_dir), FIRST_FORECAST_DAY)


def route_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster routes into five segments by cabin mix and promotion use."""
    return models.segment_routes(
        _load_feed(spark, data_dir), create_scratch_folder(spark, "route-segments")
    )

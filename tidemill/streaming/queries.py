"""Queries that replay landing tables through a streaming job and return its final output."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tidemill.plans.orders.cleaning import CLEAN_SCHEMA
from tidemill.sinks import read_json_records, read_parquet
from tidemill.sources import SCHEMAS, load_table
from tidemill.streaming import banks, matching, orders, users
from tidemill.streaming.replay import replay


def _load_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    return {name: load_table(spark, data_dir, name) for name in names}


def stream_clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned JSON records written from the stream of export lines."""
    job = replay(
        orders.start_clean_orders,
        _load_tables(spark, data_dir, "order_lines"),
        "received_at",
    )
    schema = f"line_id bigint, {CLEAN_SCHEMA}"
    return read_json_records(spark, f"{job.output}/{orders.LIVE_ORDERS_FOLDER}", schema)


def stream_order_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated orders from a feed with repeated rows and orders resent under new IDs."""
    job = replay(
        orders.start_order_dedup,
        _load_tables(spark, data_dir, "flight_orders"),
        "received_at",
    )
    path = f"{job.output}/{orders.DISTINCT_ORDERS_FOLDER}"
    return read_parquet(spark, path, SCHEMAS["flight_orders"]).select(
        "order_id",
        "ordered_at",
        "flight_code",
        "destination_route",
        "departure_date",
        "no_pax",
    )


def stream_hourly_channel_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order, passenger and late-row counts per hour and acquisition channel."""
    tables = _load_tables(spark, data_dir, "flight_orders")
    job = replay(orders.start_hourly_counts, tables, "received_at")
    return orders.HOURLY_CHANGES.read_current(spark, job.output)


def stream_booking_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tracking messages left-joined to matching orders received within an hour."""
    tables = _load_tables(spark, data_dir, "packed_bookings", "flight_orders")
    end_of_stream = datetime(9999, 1, 1, tzinfo=UTC)
    job = replay(
        matching.start_booking_matches,
        tables,
        "received_at",
        finish=lambda job: matching.send_heartbeat(job, end_of_stream),
    )
    return matching.read_matches(job)


def stream_provider_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final counts per gender and email provider from the CSV output."""
    tables = _load_tables(spark, data_dir, "user_payloads")
    job = replay(users.start_provider_counts, tables, "fetched_at")
    return users.read_provider_counts(job)


def stream_user_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partitioned user export written from the stream of responses."""
    job = replay(
        users.start_user_export,
        _load_tables(spark, data_dir, "user_payloads"),
        "fetched_at",
    )
    return users.read_user_export(job)


def stream_current_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's latest contact details after replaying records in ingestion order."""
    job = replay(
        users.start_current_users,
        _load_tables(spark, data_dir, "user_records"),
        "record_id",
    )
    return users.ACCOUNT_CHANGES.read_current(spark, job.output)


def stream_new_bank_closures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the register of closed banks after replaying pages in ingestion order."""
    job = replay(
        banks.start_closure_register,
        _load_tables(spark, data_dir, "bank_pages"),
        "page_id",
    )
    return banks.read_register(job)

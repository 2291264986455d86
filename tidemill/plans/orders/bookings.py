"""Store current booking state, detect amendments and reconcile orders with tracking messages."""

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions import differing_fields, first_true, utc_month
from tidemill.operators import (
    latest_per_key,
    measure_skew,
    select_columns,
    with_previous,
)
from tidemill.plans.orders.cleaning import cleaned
from tidemill.plans.orders.feed import (
    ORDER_RECENCY,
    booked_orders,
    get_current_orders,
    unbooked_orders,
)
from tidemill.plans.orders.packed import unpack_messages
from tidemill.storage.keyed import KeyedTable

# The booking's business terms. A difference in any of these is a real change, not just formatting.
BOOKING_TERM_COLUMNS = ("departure_date", "destination_route", "no_pax", "ticket_class")


class BookingStore:
    """Stores the latest order for each booking in `<output>/bookings`.

    The table is partitioned by the month a booking was first received. Amendments become rarer
    over time, so compaction skips the older partitions.
    """

    _SCHEMA = """
        flight_code string, order_id bigint, ordered_at timestamp, destination_route string,
        departure_date date, ticket_class int, no_pax int, first_received_at timestamp,
        first_month date"""

    def __init__(self, spark: SparkSession, output: str):
        self.output = output
        self.table = KeyedTable(
            spark,
            f"{output}/bookings",
            self._SCHEMA,
            "flight_code",
            ["first_month"],
            self._current,
        )

    def merge(self, batch_id: str, feed: DataFrame) -> None:
        """Upsert a batch of new, amended, resent or late orders. Batches may arrive out of order.

        Rows without a valid booking code are written to `<output>/unbooked_orders/batch=<batch_id>`.
        """
        if batch_id in self.table.changes():
            return
        quarantine_path = (
            f"{self.output}/unbooked_orders/batch={quote(batch_id, safe='')}"
        )
        unbooked_orders(feed).hint("rebalance").write.parquet(
            quarantine_path, mode="overwrite"
        )
        orders = select_columns(
            booked_orders(feed),
            "flight_code",
            *ORDER_RECENCY,
            *map(cleaned, BOOKING_TERM_COLUMNS),
            first_received_at=F.col("received_at"),
            first_month=utc_month("received_at"),
        )
        self.table.merge(batch_id, orders)

    def read(self) -> DataFrame:
        """Return the current state, with one row per booking."""
        return self.table.read().drop("first_month")

    @staticmethod
    def _current(orders: DataFrame) -> DataFrame:
        first_seen_aggs = {
            name: F.min(name) for name in ("first_received_at", "first_month")
        }
        return latest_per_key(orders, ["flight_code"], ORDER_RECENCY, **first_seen_aggs)


def find_amendments(feed: DataFrame) -> DataFrame:
    """Return one row per order and term column that changed from the booking's previous order."""
    booked = booked_orders(feed)
    orders = booked.select(
        "flight_code", *ORDER_RECENCY, *map(cleaned, BOOKING_TERM_COLUMNS)
    ).distinct()
    skew = measure_skew(booked, ["flight_code"])
    paired = with_previous(
        orders,
        skew,
        ORDER_RECENCY,
        F.struct("order_id", *BOOKING_TERM_COLUMNS),
        "previous",
    )
    comparisons = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col("previous")[name].cast("string").alias("old_value"),
            F.col(name).cast("string").alias("new_value"),
        )
        for name in BOOKING_TERM_COLUMNS
    ]
    return (
        paired.filter(F.col("previous").isNotNull())
        .select("*", F.inline(F.array(*comparisons)))
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
        .select(
            "order_id",
            "column_name",
            "flight_code",
            F.col("previous.order_id").alias("previous_order_id"),
            "old_value",
            "new_value",
        )
    )


def reconcile(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Compare each booking's current order with its latest tracking message."""
    terms = F.struct(*BOOKING_TERM_COLUMNS)
    order_terms = select_columns(
        get_current_orders(feed, *BOOKING_TERM_COLUMNS),
        "flight_code",
        "order_id",
        ordered=terms,
    )
    recency_columns = ["received_at", "message_id"]
    unpacked = booked_orders(unpack_messages(messages))
    message_terms = select_columns(
        unpacked, "flight_code", *recency_columns, told=terms
    )
    joined = order_terms.join(
        latest_per_key(message_terms, ["flight_code"], recency_columns),
        "flight_code",
        "full",
    )

    no_order = F.col("order_id").isNull()
    no_message = F.col("message_id").isNull()
    differences = F.array_join(
        differing_fields("ordered", "told", BOOKING_TERM_COLUMNS), ","
    )
    outcomes = [
        (no_message, "only_orders"),
        (no_order, "only_packed"),
        (differences == "", "same"),
    ]
    return select_columns(
        joined,
        "flight_code",
        "order_id",
        "message_id",
        outcome=first_true(outcomes, otherwise="different"),
        differences=F.when(~no_order & ~no_message, differences),
    )

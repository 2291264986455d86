"""Two views of the live order feed: one row per order, and one row per booking.

The feed contains duplicates, and rows with the same `order_id` are identical. Amendments and
resends reuse a booking's `flight_code` under a new `order_id`.
"""

from pyspark.sql import Column, DataFrame

from tidemill.functions import booking_code
from tidemill.functions.travel import BOOKING_CODE_PATTERN
from tidemill.operators import latest_per_key, select_once
from tidemill.plans.orders.cleaning import cleaned

# Sort keys for selecting a booking's latest order. Null timestamps sort as oldest.
ORDER_RECENCY = ("ordered_at", "order_id")


def deduplicate_orders(feed: DataFrame, *columns: str, **derived: Column) -> DataFrame:
    """Return one row per `order_id`, with strictly cleaned `columns` and `derived` columns.

    `derived` expressions are evaluated on the raw feed. Only this projection is shuffled, and
    filters on it apply before the shuffle.
    """
    projection = {name: cleaned(name) for name in columns} | derived
    return select_once(feed, "order_id", **projection).distinct()


def booked_orders(feed: DataFrame) -> DataFrame:
    """Return the raw rows with a valid booking code, with `flight_code` upper-cased."""
    booked = feed.filter(feed["flight_code"].rlike(BOOKING_CODE_PATTERN))
    return booked.withColumn("flight_code", cleaned("flight_code"))


def unbooked_orders(feed: DataFrame) -> DataFrame:
    """Return the raw rows without a valid booking code."""
    return feed.filter(booking_code("flight_code").isNull())


def get_current_orders(feed: DataFrame, *columns: str) -> DataFrame:
    """Return the latest order per `flight_code`, with its ID and strictly cleaned `columns`."""
    orders = booked_orders(feed).select(
        "flight_code", *ORDER_RECENCY, *map(cleaned, columns)
    )
    return latest_per_key(orders, ["flight_code"], ORDER_RECENCY)

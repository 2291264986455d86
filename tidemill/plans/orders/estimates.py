"""Approximate aggregates of the order feed using mergeable sketches, in one pass and bounded memory."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.functions import utc_month
from tidemill.functions.clock import MICROS_PER_SECOND, SECONDS_PER_DAY
from tidemill.operators import distinct_sketch, select_columns, select_once
from tidemill.plans.orders.cleaning import cleaned

LONG_TAILED_COLUMNS = ("acquisition_source", "destination_route", "has_promo")

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def distinct_by_country(feed: DataFrame) -> DataFrame:
    """Estimate distinct booking codes, routes and sources per country and month received."""
    columns = {
        "approx_codes": "flight_code",
        "approx_routes": "destination_route",
        "approx_sources": "acquisition_source",
    }
    month = utc_month("received_at").alias("received_month")
    return feed.groupBy(cleaned("country_code"), month).agg(
        F.count("*").alias("n_rows"),
        *(
            F.hll_sketch_estimate(distinct_sketch(raw)).alias(name)
            for name, raw in columns.items()
        ),
    )


def lead_time_quantiles(
    feed: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of order-to-departure lead time per channel, in whole seconds."""
    day = cleaned("departure_date")
    time = cleaned("departure_time")
    departures = select_once(feed, "acquisition_type", "ordered_at", day=day, time=time)
    hours, minutes, seconds = (
        F.substring("time", pos, 2).cast("int") for pos in (1, 4, 7)
    )
    midnight_epoch = F.unix_date("day").cast("bigint") * SECONDS_PER_DAY
    departure_epoch = midnight_epoch + 3600 * hours + 60 * minutes + seconds
    has_subseconds = F.unix_micros("ordered_at") % MICROS_PER_SECOND != 0
    lead_seconds = (
        departure_epoch - F.unix_seconds("ordered_at") - has_subseconds.cast("int")
    )
    probabilities = [percent / 100 for percent in percentiles]
    estimates = (
        select_once(departures, "acquisition_type", lead=lead_seconds)
        .filter(F.col("lead") >= 0)
        .groupBy(cleaned("acquisition_type").alias("channel"))
        .agg(
            F.count("*").alias("n_rows"),
            F.percentile_approx("lead", probabilities, _QUANTILE_ACCURACY).alias(
                "leads"
            ),
        )
    )
    percentile_columns = {
        f"p{percent}_seconds": F.col("leads")[i]
        for i, percent in enumerate(percentiles)
    }
    return select_columns(estimates, "channel", "n_rows", **percentile_columns)


def frequent_values(
    feed: DataFrame, columns: Sequence[str] = LONG_TAILED_COLUMNS, support: float = 0.01
) -> DataFrame:
    """Return all raw values with frequency at least `support` in their column, none below half that.

    The frequent-items sketch has an error of at most 3.5 / max_tracked of the rows, in any row
    order. That is under a fifth of `support` here, so a threshold of 0.75 * `support` meets both
    bounds.
    """
    k = math.ceil(2 / support)
    max_tracked = math.ceil(20 / support)
    top_values = F.call_function(
        "approx_top_k", F.col("raw_value"), F.lit(k), F.lit(max_tracked)
    )
    return (
        feed.unpivot([], list(columns), "column_name", "raw_value")
        .dropna()
        .groupBy("column_name")
        .agg(top_values.alias("leaders"), F.count("*").alias("n_rows"))
        .select(
            "column_name",
            F.inline("leaders").alias("raw_value", "approx_count"),
            "n_rows",
        )
        .filter(F.col("approx_count") >= 0.75 * support * F.col("n_rows"))
    )

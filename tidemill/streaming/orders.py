"""Streaming order jobs."""

from functools import partial

from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemill.functions import fingerprint
from tidemill.functions.clock import MICROS_PER_SECOND, SECONDS_PER_DAY
from tidemill.operators import require_non_null, sum_or_zero, thin_out_copies
from tidemill.plans.orders.cleaning import ORDER_COLUMNS, clean_lines, cleaned
from tidemill.sinks import JSON_OPTIONS
from tidemill.streaming.runtime import BatchLog, StreamJob

LIVE_ORDERS_FOLDER = "live_clean_orders"
DISTINCT_ORDERS_FOLDER = "distinct_orders"
SIDE_OUTPUT_FOLDER = "late_and_undated_orders"
HOURLY_CHANGES = BatchLog(
    "hourly_channel_orders",
    "hour_start timestamp, channel string, n_orders bigint, passengers bigint, n_late bigint",
    keys=("hour_start", "channel"),
)


def start_clean_orders(job: StreamJob) -> list[StreamingQuery]:
    """Clean incoming export lines and append them, with their `line_id`, as JSON records."""
    orders = clean_lines(job.read("order_lines").select("line_id", "line"))
    writer = orders.writeStream.format("json").options(**JSON_OPTIONS)
    return [job.start(LIVE_ORDERS_FOLDER, writer)]


def start_order_dedup(job: StreamJob) -> list[StreamingQuery]:
    """Deduplicate orders by content, ignoring IDs, and append each first occurrence in full.

    Duplicates can arrive months later, so there is no watermark; state takes 32 bytes per order.
    """
    content = F.struct(F.unix_micros("ordered_at").alias("ordered_at"), *ORDER_COLUMNS)
    orders = (
        job.read("flight_orders")
        .withColumn("content_print", fingerprint(F.to_json(content)))
        .transform(thin_out_copies, "content_print")
        .dropDuplicates(["content_print"])
        .drop("content_print")
    )
    return [job.start(DISTINCT_ORDERS_FOLDER, orders.writeStream.format("parquet"))]


def start_hourly_counts(job: StreamJob) -> list[StreamingQuery]:
    """Count orders per hour and channel, and copy late and undated rows to a side output.

    An order is late if it was received over a day after it was placed. It must still be counted as
    late in its original window, so there is no watermark. State grows with hours, not rows.
    """
    orders = job.read("flight_orders")
    delay_micros = F.unix_micros("received_at") - F.unix_micros("ordered_at")
    is_late = delay_micros > SECONDS_PER_DAY * MICROS_PER_SECOND
    counts = (
        orders.groupBy(
            F.window("ordered_at", "1 hour"),
            cleaned("acquisition_type").alias("channel"),
        )
        .agg(
            F.count_if(~is_late).alias("n_orders"),
            sum_or_zero(F.when(~is_late, cleaned("no_pax"))).alias("passengers"),
            F.count_if(is_late).alias("n_late"),
        )
        .select(F.col("window.start").alias("hour_start"), "*")
        .drop("window")
    )
    writer = counts.writeStream.foreachBatch(
        partial(HOURLY_CHANGES.write, output=job.output)
    )
    reason = F.when(F.col("ordered_at").isNull(), "undated").when(is_late, "late")
    side_output = require_non_null(orders.withColumn("reason", reason), ["reason"])
    return [
        job.start(HOURLY_CHANGES.name, writer.outputMode("update")),
        job.start(SIDE_OUTPUT_FOLDER, side_output.writeStream.format("parquet")),
    ]

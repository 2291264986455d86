"""Match streams of tracking messages and orders, regardless of how late either arrives.

A stream-stream join would drop rows behind its watermark and keep a hot booking code in a single
state partition. Instead, each micro-batch is stored and batch-joined to the stored rows in the same
time range. This needs no Spark watermark, and a tiled join spreads hot keys across tasks.
"""

import math
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemill.functions import booking_code
from tidemill.functions.clock import MICROS_PER_SECOND
from tidemill.operators import (
    KeySkew,
    measure_skew,
    require_non_null,
    select_columns,
    tiled_join,
)
from tidemill.plans.orders.cleaning import cleaned
from tidemill.plans.orders.packed import extract_message_fields
from tidemill.streaming.runtime import BatchLog, StreamJob

MATCHES = BatchLog(
    "booking_matches",
    "message_id bigint, order_id bigint, flight_code string, gap_seconds bigint",
)
_EVENTS = BatchLog("booking_events", "kind string, id bigint, code string, time bigint")

# Times are in microseconds. A message matches orders received up to this long before or after it.
_MATCH_WINDOW_MICROS = 3_600 * MICROS_PER_SECOND
_MIN_EVENT_TIME = -(2**62)

# The join key includes a time slot of this width, so only rows close in time are compared.
_SLOT_WIDTH_MICROS = 12 * _MATCH_WINDOW_MICROS
_JOIN_KEYS = ("code", "slot")


def start_booking_matches(
    job: StreamJob, disorder: timedelta = timedelta(hours=1)
) -> list[StreamingQuery]:
    """Left-join tracking messages to orders with the same booking code received within an hour.

    A match is appended as soon as both rows have arrived. A message is emitted as unmatched once
    both feeds have passed the end of its match window by `disorder` (the allowed lateness), or a
    heartbeat has reached the end of that window. If an order arrives after that, the match is also
    appended, and `read_matches` returns only the match.
    """

    def to_events(df: DataFrame, kind: str, **columns) -> DataFrame:
        return select_columns(
            df, kind=F.lit(kind), **columns, time=F.unix_micros("received_at")
        )

    messages = extract_message_fields(job.read("packed_bookings"))
    orders = job.read("flight_orders")
    feeds = [
        to_events(
            messages,
            "message",
            id=F.col("message_id"),
            code=booking_code("flight_code"),
        ),
        to_events(
            orders,
            "order",
            id=F.col("order_id"),
            code=booking_code(cleaned("flight_code")),
        ),
    ]
    valid_events = require_non_null(reduce(DataFrame.union, feeds), ["code"])
    events = valid_events.unionByName(
        to_events(job.read("heartbeats"), "beat"), allowMissingColumns=True
    )
    allowed_lateness_micros = disorder // timedelta(microseconds=1)
    process_batch = partial(
        _match_batch, output=job.output, patience=allowed_lateness_micros
    )
    return [job.start(MATCHES.name, events.writeStream.foreachBatch(process_batch))]


def send_heartbeat(job: StreamJob, complete_until: datetime) -> None:
    """Signal that both feeds have delivered all rows received up to `complete_until`."""
    heartbeat = job.spark.range(1, numPartitions=1).select(
        F.lit(complete_until).alias("received_at")
    )
    heartbeat.write.parquet(f"{job.inbox}/heartbeats", mode="append")


def read_matches(job: StreamJob) -> DataFrame:
    """Return all matches so far, plus the timed-out messages that are still unmatched."""
    results = MATCHES.read(job.spark, job.output).drop("batch_id")
    matches = require_non_null(results, ["order_id"])
    return matches.union(
        results.filter("order_id IS NULL").join(matches, "message_id", "anti")
    )


def _match_batch(
    arrivals: DataFrame, batch_id: int, output: str, patience: int
) -> None:
    """Store a micro-batch, then write its new matches and the messages that timed out unmatched."""
    spark = arrivals.sparkSession
    n_events, time_ranges = _store_events(arrivals, batch_id, output)
    prev_latest = MATCHES.record(spark, output, batch_id - 1).get("latest", {})
    latest = prev_latest | {
        kind: max(end, prev_latest.get(kind, end)) for kind, _, end in time_ranges
    }
    times = [time for kind, *bounds in time_ranges if kind != "beat" for time in bounds]
    prev_watermark = _compute_watermark(prev_latest, patience)
    watermark = _compute_watermark(latest, patience)
    if watermark > prev_watermark:
        times += [prev_watermark, watermark]

    start = min(times, default=-_MIN_EVENT_TIME) - _MATCH_WINDOW_MICROS
    end = max(times, default=_MIN_EVENT_TIME) + _MATCH_WINDOW_MICROS
    batch_ids = _find_batches_since(spark, output, batch_id, start)
    stored = _EVENTS.read_batches(spark, output, batch_ids).filter(
        F.col("time").between(start, end)
    )
    batch_sizes = (
        MATCHES.record(spark, output, i).get("n_events", math.inf)
        for i in batch_ids[:-1]
    )
    skew = measure_skew(
        _assign_time_slots(stored), _JOIN_KEYS, n_events + sum(batch_sizes)
    )
    is_new = (F.min("batch_id") == batch_id).alias("is_new")
    deduplicated = stored.groupBy("kind", "id", "code", "time").agg(is_new)
    times_out = (F.col("time") <= watermark) & (
        F.col("is_new") | (F.col("time") > prev_watermark)
    )
    results = _build_output_rows(
        _assign_time_slots(deduplicated.withColumn("falls_due", times_out)), skew
    )
    MATCHES.write(results, batch_id, output, latest=latest, n_events=n_events)


def _store_events(
    arrivals: DataFrame, batch_id: int, output: str
) -> tuple[int, list[tuple]]:
    """Store a micro-batch and return its row count and the min and max time per event kind.

    Rows are stored as they arrive, including duplicates. This keeps each feed in separate,
    time-ordered files, so readers can skip the event kinds and time ranges they do not need.
    """
    times = {
        k: F.when(F.col("kind") == k, F.col("time"))
        for k in ("message", "order", "beat")
    }
    time_ranges = [
        F.array(F.min(time), F.max(time)).alias(kind) for kind, time in times.items()
    ]
    observation = Observation()
    _EVENTS.write(
        arrivals.observe(observation, F.count("*").alias("n_rows"), *time_ranges),
        batch_id,
        output,
    )
    metrics = observation.get
    return metrics["n_rows"], [
        (kind, *metrics[kind]) for kind in times if None not in metrics[kind]
    ]


def _build_output_rows(events: DataFrame, skew: KeySkew) -> DataFrame:
    """Return the new matches and the unmatched messages that time out in this batch.

    A single outer join produces both, with two exceptions that use an anti join on message ID
    against the hot-key matches: messages with a hot key, whose orders span several tiles, and
    messages with a null ID, which the anti join always keeps.
    """
    times_out = F.col("falls_due")
    needs_anti_join = skew.is_hot | F.col("id").isNull()
    joined = _join_messages_to_orders(
        events.withColumn("falls_due", times_out & ~needs_anti_join), skew, "left"
    )
    should_emit = F.when(F.col("gap_seconds").isNull(), times_out).otherwise(
        F.col("is_new")
    )
    results = joined.filter(should_emit).drop("is_new", "falls_due")

    timed_out = events.filter(
        (F.col("kind") == "message") & times_out & needs_anti_join
    )
    candidates = timed_out.select("id", "code").toDF("message_id", "flight_code")
    hot_key_matches = _join_messages_to_orders(
        events.filter(skew.is_hot), skew, "inner"
    )
    unmatched = candidates.join(hot_key_matches, "message_id", "anti")
    return results.unionByName(unmatched, allowMissingColumns=True)


def _compute_watermark(latest: dict[str, int], patience: int) -> int:
    """Return the event time up to which messages are not expected to match any more orders.

    `latest` holds each feed's latest event time; `patience` is the allowed lateness in microseconds.
    """
    slowest_feed_time = min(
        latest.get(kind, _MIN_EVENT_TIME) for kind in ("message", "order")
    )
    return (
        max(slowest_feed_time - patience, latest.get("beat", _MIN_EVENT_TIME))
        - _MATCH_WINDOW_MICROS
    )


def _find_batches_since(
    spark: SparkSession, output: str, batch_id: int, time: int
) -> range:
    """Return the batch IDs from the first in which either feed reached `time` through `batch_id`."""
    start = batch_id
    while start:
        latest = MATCHES.record(spark, output, start - 1)["latest"]
        if (
            max(
                latest.get("message", _MIN_EVENT_TIME),
                latest.get("order", _MIN_EVENT_TIME),
            )
            < time
        ):
            break
        start -= 1
    return range(start, batch_id + 1)


def _assign_time_slots(events: DataFrame) -> DataFrame:
    """Assign each message to one `slot`, and each order to every slot its match window overlaps."""
    margin = F.when(F.col("kind") == "order", _MATCH_WINDOW_MICROS).otherwise(0)

    def get_slot(offset: Column) -> Column:
        return F.call_function("div", F.col("time") + offset, F.lit(_SLOT_WIDTH_MICROS))

    return events.withColumn(
        "slot", F.explode(F.sequence(get_slot(-margin), get_slot(margin)))
    )


def _join_messages_to_orders(events: DataFrame, skew: KeySkew, how: str) -> DataFrame:
    """Join messages to orders with the same booking code within the match window.

    `is_new` is true if either side is new, and `falls_due` if the message times out in this batch.
    """
    messages = events.filter("kind = 'message'")
    orders = events.filter("kind = 'order'")
    left = select_columns(
        messages, *_JOIN_KEYS, m=F.struct("id", "time", "is_new", "falls_due")
    )
    right = select_columns(orders, *_JOIN_KEYS, o=F.struct("id", "time", "is_new"))
    gap_micros = F.col("m.time") - F.col("o.time")
    in_window = F.abs(gap_micros) <= _MATCH_WINDOW_MICROS
    return select_columns(
        tiled_join(
            left, right, _JOIN_KEYS, skew.n_parts, ("m.id", "o.id"), [in_window], how
        ),
        message_id=F.col("m.id"),
        order_id=F.col("o.id"),
        flight_code=F.col("code"),
        gap_seconds=F.call_function("div", gap_micros, F.lit(MICROS_PER_SECOND)),
        is_new=F.col("m.is_new") | F.col("o.is_new"),
        falls_due=F.col("m.falls_due"),
    )

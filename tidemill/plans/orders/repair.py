"""Repair data that cleaning drops or misparses: malformed export lines and day/month swaps."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions import empty_to_null, fold_digits, normalize_date
from tidemill.operators import (
    latest_per_key,
    lookup_join,
    measure_skew,
    require_non_null,
    select_columns,
    select_once,
)
from tidemill.plans.orders.audit import drop_reason
from tidemill.plans.orders.cleaning import (
    CLEAN_SCHEMA,
    DATE_COLUMNS,
    ORDER_FORMAT,
    ORDER_POSITIONS,
    clean_fields,
    clean_lines,
    cleaned,
)
from tidemill.plans.orders.feed import deduplicate_orders
from tidemill.sources import split_lines
from tidemill.sources.delimited import field_at, remove_unclosed_quote
from tidemill.storage.keyed import KeyedTable
from tidemill.storage.scratch import stage
from tidemill.storage.versioned import VersionedTable

# A shifted line lacks two empty fields before position 14, so the date at position 20 moves to 18.
_SHIFT_POSITION = 14
_SHIFT_WIDTH = 2
_REPEATED_DATE_POSITION = 20


class RepairableOrders:
    """Cleaned orders in `<output>/repairable_orders`, with a quarantine in `<output>/held_lines`.

    A reload reads only the quarantine and upserts only repaired rows. The orders are committed
    before the quarantine, each atomically, so an interrupted reload is safe to retry.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.orders = KeyedTable(
            spark,
            f"{output}/repairable_orders",
            f"line_id bigint, repaired_from string, {CLEAN_SCHEMA}",
            key="line_id",
            by=["repaired_from"],
            resolve=lambda df: latest_per_key(df, ["line_id"], ["repaired_from"]),
        )
        self.quarantine = VersionedTable(
            spark,
            f"{output}/held_lines",
            "line_id bigint, file_name string, line_no bigint, line string, reason string",
            by=["reason"],
        )

    def load(self, batch: str, lines: DataFrame) -> None:
        """Upsert a named batch's orders and quarantine its rejected and 'shifted' lines."""
        orders = clean_lines(lines.select("line_id", "line"))
        self.orders.merge(
            batch, orders.withColumn("repaired_from", F.lit(None).cast("string"))
        )
        reason = F.coalesce(
            drop_reason(), F.when(_is_shifted(F.col("fields")), "shifted")
        )
        classified = split_lines(lines, "line", ORDER_FORMAT).withColumn(
            "reason", reason
        )
        self.quarantine.append(batch, require_non_null(classified, ["reason"]))

    def reload(self) -> None:
        """Upsert repairable lines into the orders table and remove them from the quarantine."""
        quarantined = self.quarantine.read()
        change_id = f"reload {len(self.quarantine.changes())}"
        lines = select_columns(
            quarantined, "line_id", "line", repaired_from=F.col("reason")
        )
        repaired = stage(clean_fields(repair_lines(lines)), "repaired-orders")
        if not repaired.isEmpty():
            self.orders.merge(change_id, repaired)
            self.quarantine.replace(
                change_id, quarantined.join(repaired, "line_id", "anti")
            )


def repair_lines(lines: DataFrame) -> DataFrame:
    """Repair each `line` and replace it with its sixteen raw fields.

    Remove any unclosed quote, drop extra fields, and realign the fields of shifted lines.
    """
    quotes_fixed = lines.withColumn(
        "line", remove_unclosed_quote(F.col("line"), ORDER_FORMAT)
    )
    fields = F.slice("fields", 1, ORDER_FORMAT.width)
    realigned_fields = F.concat(
        F.slice(fields, 1, _SHIFT_POSITION),
        F.lit([""] * _SHIFT_WIDTH),
        F.slice(fields, _SHIFT_POSITION + 1, ORDER_FORMAT.width),
    )
    passthrough_columns = [name for name in lines.columns if name != "line"]
    parsed = split_lines(quotes_fixed, "line", ORDER_FORMAT)
    repaired_fields = F.when(_is_shifted(fields), realigned_fields).otherwise(fields)
    repaired = select_once(parsed, *passthrough_columns, mended=repaired_fields)
    values = {
        name: field_at("mended", pos, ORDER_FORMAT)
        for pos, name in ORDER_POSITIONS.items()
    }
    return select_columns(repaired, *passthrough_columns, **values)


def _is_shifted(fields: Column) -> Column:
    shifted_date = normalize_date(F.get(fields, _REPEATED_DATE_POSITION - _SHIFT_WIDTH))
    return (
        F.array_size(fields) == ORDER_FORMAT.width - _SHIFT_WIDTH
    ) & shifted_date.isNotNull()


def repair_day_month(feed: DataFrame) -> DataFrame:
    """Return each order's dates, swapping ambiguous days and months in day-first markets.

    The format of each market (upper-cased country code) is inferred by majority vote: 25/3/2020
    counts as day-first, 3/25/2020 as month-first, and 4/3/2020 is ambiguous. `day_first` is true
    if day-first dates outnumber month-first ones. `n_changed` counts the order's dates that differ
    from the standard cleaning result.
    """

    def day_first_vote(name: str) -> Column:
        """Return 1 for day-first, -1 for month-first, 0 if ambiguous, or null for other formats."""
        pattern = r"^(\d{1,2})/(\d{1,2})/(?:\d\d){1,2}\z"
        first, second = (
            F.regexp_extract(fold_digits(name), pattern, group).try_cast("int")
            for group in (1, 2)
        )
        vote = (first > 12).cast("int") - (second > 12).cast("int")
        return F.when(F.col(name).contains("/"), vote)

    votes = {f"{name}_vote": day_first_vote(name) for name in DATE_COLUMNS}
    market = empty_to_null(cleaned("country_code"))
    orders = stage(
        deduplicate_orders(feed, *DATE_COLUMNS, market=market, **votes), "dated-orders"
    )
    dates = [(F.col(name), F.col(f"{name}_vote")) for name in DATE_COLUMNS]

    net_votes = sum(
        F.zeroifnull(F.when(date.isNotNull(), vote)) for date, vote in dates
    )
    market_formats = orders.groupBy("market").agg((F.sum(net_votes) > 0).alias("habit"))
    day_first = F.col("habit").eqNullSafe(True)
    repaired = [
        F.when(
            day_first & (vote == 0),
            F.make_date(F.year(date), F.day(date), F.month(date)),
        ).otherwise(date)
        for date, vote in dates
    ]
    changed_flags = [
        (~new.eqNullSafe(old)).cast("int") for new, (old, _) in zip(repaired, dates)
    ]
    return select_columns(
        lookup_join(
            orders, market_formats, measure_skew(orders, ["market"]), "order_id"
        ),
        "order_id",
        day_first=day_first,
        **dict(zip(DATE_COLUMNS, repaired)),
        n_changed=sum(changed_flags),
    )

"""Clean raw, headerless order export lines into sixteen normalised columns and publish them as JSON.

Cleaning runs in a single pass with no shuffle or Python UDFs. An unparseable value becomes null; it
never drops its row or fails the job.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions import (
    acquisition_channel,
    filled_ticket_type,
    lower_text,
    normalize_date,
    normalize_time,
    promo_flag,
    rescue_date,
    ticket_class_code,
    ticket_type_code,
    upper_text,
    whole_number,
)
from tidemill.operators import (
    drop_columns,
    drop_where_equal,
    measure_skew,
    name_positions,
    require_columns,
    require_non_null,
    with_running_total,
)
from tidemill.operators.columns import positional_column_name
from tidemill.sinks import (
    read_json_records,
    render_json_arrays,
    write_json_arrays,
    write_json_records,
)
from tidemill.sources import LineFormat, parse_delimited
from tidemill.storage.scratch import cut_lineage

ORDER_FORMAT = LineFormat(width=31)

# Export field positions mapped to column names. Consumers rely on these names, so the misspelt
# language column stays, as does `origin_loc_code`, which holds the arrival airport.
ORDER_POSITIONS = {
    0: "departure_date",
    1: "country_code",
    3: "lanaguage_code",
    5: "flight_code",
    8: "destination_route",
    10: "departure_loc_code",
    12: "origin_loc_code",
    14: "ticket_class",
    16: "no_pax",
    18: "ticket_type",
    21: "departure_time",
    23: "return_date",
    25: "has_promo",
    26: "country_name",
    27: "acquisition_type",
    28: "acquisition_source",
}
ORDER_COLUMNS = tuple(ORDER_POSITIONS.values())
CLEAN_SCHEMA = """
    departure_date date, country_code string, lanaguage_code string, flight_code string,
    destination_route string, departure_loc_code string, origin_loc_code string, ticket_class int,
    no_pax int, ticket_type int, departure_time string, return_date date, has_promo int,
    country_name string, acquisition_type string, acquisition_source string"""
DATE_COLUMNS = ("departure_date", "return_date")
CODE_COLUMNS = (
    "country_code",
    "lanaguage_code",
    "flight_code",
    "destination_route",
    "departure_loc_code",
    "origin_loc_code",
)

# By default a return date is parsed only if it contains a slash or an Arabic-Indic zero.
RETURN_DATE_FILTER_PATTERN = "[/٠]"

# Ticket types that appear only in corrupt export rows.
JUNK_TICKET_TYPES = ("6ab",)

ORDERS_FOLDER = "clean_orders"


@dataclass(frozen=True)
class CleaningOptions:
    """Options for dropping rows by raw ticket type, upper-casing codes and filtering return dates.

    With `rescue_dates`, padded, time-stamped, dotted and dashed dates are also parsed.
    """

    drop_ticket_types: Sequence[str] = ()
    upper_codes: bool = False
    return_date_gate: str | None = RETURN_DATE_FILTER_PATTERN
    rescue_dates: bool = False


STANDARD = CleaningOptions()
STRICT = CleaningOptions(JUNK_TICKET_TYPES, upper_codes=True, return_date_gate=None)


def cleaned(name: str, options: CleaningOptions = STRICT) -> Column:
    """Return the cleaning expression for a raw order column, aliased to the same name."""
    raw = F.col(name)
    parse_date = rescue_date if options.rescue_dates else normalize_date
    match name:
        case "return_date" if options.return_date_gate:
            value = F.when(raw.rlike(options.return_date_gate), parse_date(raw))
        case "departure_date" | "return_date":
            value = parse_date(raw)
        case "departure_time":
            value = normalize_time(raw)
        case "ticket_class":
            value = ticket_class_code(raw)
        case "ticket_type":
            value = ticket_type_code(filled_ticket_type(raw, "destination_route"))
        case "no_pax":
            value = whole_number(raw)
        case "has_promo":
            value = promo_flag(raw)
        case "country_name":
            value = lower_text(raw)
        case "acquisition_type":
            value = acquisition_channel(raw)
        case _:
            value = (
                upper_text(raw) if options.upper_codes and name in CODE_COLUMNS else raw
            )
    return value.alias(name)


def extract_order_fields(
    lines: DataFrame, line_format: LineFormat = ORDER_FORMAT
) -> DataFrame:
    """Replace each parseable `line` with the sixteen order fields as raw strings."""
    unused_columns = [
        positional_column_name(pos)
        for pos in range(line_format.width)
        if pos not in ORDER_POSITIONS
    ]
    return (
        parse_delimited(lines, "line", line_format)
        .transform(drop_columns, unused_columns)
        .transform(name_positions, ORDER_POSITIONS)
    )


def clean_fields(orders: DataFrame, options: CleaningOptions = STANDARD) -> DataFrame:
    """Drop orders without a route and normalise the order columns. Other columns pass through.

    `rescue_dates` adds `n_rescued`, the number of dates per row that would otherwise be null.
    """
    valid_orders = require_non_null(
        require_columns(orders, ORDER_COLUMNS), ["destination_route"]
    )
    for ticket_type in options.drop_ticket_types:
        valid_orders = drop_where_equal(valid_orders, "ticket_type", ticket_type)
    cleaned_columns = {name: cleaned(name, options) for name in ORDER_COLUMNS}
    if not options.rescue_dates:
        return valid_orders.withColumns(cleaned_columns)
    unparsed_flags = {
        f"_unread_{name}": normalize_date(name).isNull() for name in DATE_COLUMNS
    }
    rescued_flags = [
        F.col(f"_unread_{name}") & F.col(name).isNotNull() for name in DATE_COLUMNS
    ]
    n_rescued = sum(is_rescued.cast("int") for is_rescued in rescued_flags)
    cleaned_orders = valid_orders.withColumns(
        cleaned_columns | unparsed_flags
    ).withColumn("n_rescued", n_rescued)
    return cleaned_orders.drop(*unparsed_flags)


def clean_lines(lines: DataFrame, options: CleaningOptions = STANDARD) -> DataFrame:
    """Parse each `line` that contains an order into the sixteen cleaned columns."""
    return clean_fields(extract_order_fields(lines), options)


def publish_orders(orders: DataFrame, output: str) -> DataFrame:
    """Publish cleaned orders as JSON records in `<output>/clean_orders`, and read them back."""
    path = f"{output}/{ORDERS_FOLDER}"
    write_json_records(orders, path)
    return read_json_records(orders.sparkSession, path, orders.schema)


def publish_order_arrays(
    lines: DataFrame, output: str, size: int = 200, file_per_array: bool = False
) -> DataFrame:
    """Publish each file's cleaned orders, in file order, as JSON arrays of at most `size` records.

    Arrays are written to `<output>/order_arrays`, one per line, or one per file if
    `file_per_array` is set. Returns one row per array.
    """
    orders = number_orders(lines.select("file_name", "line_no", "line_id", "line"))
    return write_order_arrays(orders, output, size, file_per_array)


def number_orders(lines: DataFrame, max_lines: int | None = None) -> DataFrame:
    """Clean numbered lines and add each order's zero-based `row_idx` within its file.

    Pass `max_lines`, the largest line count per file name, to skip the skew probe when no file is
    large.
    """
    skew = measure_skew(lines, ["file_name"], max_lines)
    order_by = ["line_no", "line_id"]
    numbered_orders = with_running_total(
        clean_lines(lines), skew, order_by, F.lit(1), "row_idx"
    )
    return numbered_orders.withColumn("row_idx", F.col("row_idx") - 1)


def write_order_arrays(
    orders: DataFrame, output: str, size: int, file_per_array: bool
) -> DataFrame:
    """Write the result of `number_orders` as JSON arrays. See `publish_order_arrays`."""
    arrays = cut_lineage(
        render_json_arrays(orders, ["file_name"], ORDER_COLUMNS, size, "line_id")
    )
    write_json_arrays(arrays, f"{output}/order_arrays", ["file_name"], file_per_array)
    return arrays

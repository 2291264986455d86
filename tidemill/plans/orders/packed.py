"""Parsing and publishing of pipe-delimited booking messages from website tracking."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions import normalize_date
from tidemill.plans.orders.cleaning import ORDER_POSITIONS, cleaned
from tidemill.sinks import read_json_records, write_json_records
from tidemill.sources import report_problems, split_packed_record

# A message contains positions 1 to 25 of an export line. The departure date appears twice, in full
# and short formats, at two positions that the export leaves unused.
N_TOKENS = 25
_ORDER_TOKENS = {
    pos - 1: name for pos, name in ORDER_POSITIONS.items() if 1 <= pos <= N_TOKENS
}
_DATE_TOKENS = {19: "full_date", 5: "short_date"}

PACKED_FOLDER = "packed_bookings"


def is_well_formed() -> Column:
    """Check whether `packed` has exactly `N_TOKENS` tokens. Null input evaluates to false."""
    n_delimiters = F.octet_length("packed") - F.octet_length(
        F.replace("packed", F.lit("|"))
    )
    return n_delimiters.eqNullSafe(N_TOKENS - 1)


def extract_message_fields(messages: DataFrame) -> DataFrame:
    """Return the well-formed messages with their tokens added as raw order columns."""
    field_names = _ORDER_TOKENS | _DATE_TOKENS
    return split_packed_record(
        messages.filter(is_well_formed()), "packed", "|", field_names
    )


def unpack_messages(messages: DataFrame) -> DataFrame:
    """Parse well-formed messages, replacing `packed` with order columns cleaned in strict mode."""
    departure_date = F.coalesce(*map(normalize_date, _DATE_TOKENS.values()))
    return extract_message_fields(messages).select(
        *(name for name in messages.columns if name != "packed"),
        departure_date.alias("departure_date"),
        *map(cleaned, _ORDER_TOKENS.values()),
    )


def publish_messages(
    messages: DataFrame, output: str, strict: bool = False
) -> DataFrame:
    """Write parsed, deduplicated messages to `<output>/packed_bookings` as JSON and read them back.

    Malformed messages are quarantined in `<output>/malformed_messages` and fail a `strict` run.
    """
    malformed = messages.filter(~is_well_formed()).distinct()
    report_problems(malformed, f"{output}/malformed_messages", ["message_id"], strict)
    bookings = unpack_messages(messages.select("message_id", "packed")).distinct()
    write_json_records(bookings, f"{output}/{PACKED_FOLDER}")
    return read_json_records(
        messages.sparkSession, f"{output}/{PACKED_FOLDER}", bookings.schema
    )

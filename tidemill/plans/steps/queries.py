"""One query per pipeline step, named after the step and run on a full landing table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill import functions, operators, sinks, sources
from tidemill.plans.banks.report import EXCLUDED_STATES
from tidemill.plans.orders.cleaning import (
    ORDER_FORMAT,
    ORDER_POSITIONS,
    RETURN_DATE_FILTER_PATTERN,
)
from tidemill.plans.stamp import FIXED_LOAD_TIMESTAMP
from tidemill.plans.users import publish
from tidemill.plans.users.responses import USER_PATHS
from tidemill.sources import load_table
from tidemill.storage.scratch import create_scratch_folder


def _load_parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = load_table(spark, data_dir, "order_lines").select("line")
    return sources.parse_delimited(lines, "line", ORDER_FORMAT)


def _select_per_order(
    spark: SparkSession, data_dir: str, raw: str, **derived
) -> DataFrame:
    orders = load_table(spark, data_dir, "flight_orders")
    return operators.select_columns(orders, "order_id", raw, **derived)


def _load_closures(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "bank_closures").drop("listed_at")


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "user_records")


def html_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract city and state from each page's first table, even if other headers have changed."""
    pages = load_table(spark, data_dir, "bank_pages").select("page_id", "html")
    return sources.html_tables(pages, "html", ["CityCity", "StateSt"], on_error="skip")


def json_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse fields that the export omits, keeping a row for each invalid response or element."""
    payloads = load_table(spark, data_dir, "user_payloads").select("payload_id", "body")
    schema = "name struct<title: string>, location struct<zip: bigint>"
    users = sources.json_envelope(
        payloads, "body", schema, member="user", on_error="keep"
    )
    field_paths = ["record.name.title", "record.location.zip"]
    return users.select("payload_id", "result_pos", *field_paths, "problem")


def skip_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field count of each parseable export line."""
    lines = sources.skip_bad_lines(
        load_table(spark, data_dir, "order_lines"), "line", ORDER_FORMAT
    )
    return lines.select("line_id", F.array_size("fields").alias("n_fields"))


def split_packed_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the token count, raw booking code and raw route of each packed message."""
    messages = load_table(spark, data_dir, "packed_bookings").select(
        "message_id", "packed"
    )
    names = {4: "flight_code", 7: "destination_route"}
    return sources.split_packed_record(messages, "packed", "|", names).drop("packed")


def write_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all addresses through CSV, preserving quotes, line breaks and empty strings."""
    addresses = _records(spark, data_dir).select("record_id", "location.*")
    path = f"{create_scratch_folder(spark, 'addresses')}/csv"
    sinks.write_csv(addresses, path)
    return sinks.read_csv(spark, path, addresses.schema)


def write_partitioned_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all addresses through Parquet partitioned by state."""
    addresses = _records(spark, data_dir).select("record_id", "location.*")
    path = f"{create_scratch_folder(spark, 'addresses')}/parquet"
    sinks.write_partitioned_parquet(addresses, path, ["state"])
    return sinks.read_parquet(spark, path, addresses.schema, ["state"])


def one_file_per_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and writer tasks for each state partition."""
    addresses = _records(spark, data_dir).select("record_id", "location.state")
    return (
        sinks.one_file_per_partition(addresses, ["state"])
        .withColumn("task", F.spark_partition_id())
        .groupBy("state")
        .agg(F.count("*").alias("n_rows"), F.count_distinct("task").alias("n_writers"))
    )


def write_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all bank closures through JSON records."""
    closures = _load_closures(spark, data_dir)
    path = f"{create_scratch_folder(spark, 'closures')}/json"
    sinks.write_json_records(closures, path)
    return sinks.read_json_records(spark, path, closures.schema)


def render_html_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render closed banks and their acquirers as HTML pages of 500 rows."""
    closures = stripe_rows(spark, data_dir)
    return sinks.render_html_pages(
        closures, ["bank_name", "acquirer"], 500, "Takeovers"
    )


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the bank closure columns that the report omits."""
    return operators.drop_columns(
        _load_closures(spark, data_dir), ["cert", "acquirer", "fund"]
    )


def first_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the trailing campaign and count columns from export lines."""
    return operators.first_columns(
        _load_parsed_lines(spark, data_dir), max(ORDER_POSITIONS) + 1
    )


def drop_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the unused positional columns from export lines."""
    unused = [pos for pos in range(max(ORDER_POSITIONS)) if pos not in ORDER_POSITIONS]
    return operators.drop_positions(first_columns(spark, data_dir), unused)


def name_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign names to the retained positional columns of export lines."""
    return operators.name_positions(drop_positions(spark, data_dir), ORDER_POSITIONS)


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename bank closure columns to match the report."""
    names = {"bank_name": "bank_nm", "closing_date": "close_dt"}
    return operators.rename_columns(_load_closures(spark, data_dir), names)


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each user record's username and full name."""
    full_name = F.concat_ws(" ", "name.first", "name.last")
    records = _records(spark, data_dir)
    return operators.select_columns(
        records, "record_id", "username", full_name=full_name
    )


def unwrap_struct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each user record's location struct."""
    locations = _records(spark, data_dir).select("record_id", "location")
    return operators.unwrap_struct(locations, "location")


def select_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten user records into the export columns."""
    return operators.select_nested(_records(spark, data_dir), USER_PATHS)


def exclude_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out bank closures in the excluded states, keeping rows with a null state."""
    return operators.exclude_values(
        _load_closures(spark, data_dir), "state", EXCLUDED_STATES
    )


def require_non_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with a non-null route."""
    routes = _select_per_order(spark, data_dir, "destination_route")
    return operators.require_non_null(routes, ["destination_route"])


def drop_where_equal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out orders with the invalid ticket type '6ab', keeping null ticket types."""
    ticket_types = _select_per_order(spark, data_dir, "ticket_type")
    return operators.drop_where_equal(ticket_types, "ticket_type", "6ab")


def fill_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's ticket type as a string, inferring missing values from the route."""
    filled = functions.filled_ticket_type("ticket_type", "destination_route")
    return _select_per_order(spark, data_dir, "ticket_type", filled=filled)


def null_unless_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null out raw return dates that do not match the filter pattern."""
    filtered_date = functions.null_unless_match(
        "return_date", RETURN_DATE_FILTER_PATTERN
    )
    return _select_per_order(spark, data_dir, "return_date", gated=filtered_date)


def count_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bank closures by state and city."""
    return operators.count_by(_load_closures(spark, data_dir), ["state", "city"])


def with_row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a consecutive row index to bank closures in ingestion order."""
    return operators.with_row_index(_load_closures(spark, data_dir), ["entry_id"])


def stripe_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add alternating background styles to indexed bank closures."""
    return operators.stripe_rows(with_row_index(spark, data_dir))


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort bank closures by state ascending and city descending, adding a zero-based `position`."""
    keys = ["state", "-city", "entry_id"]
    closures = _load_closures(spark, data_dir)
    indexed = operators.with_row_index(closures, operators.sort_order(keys), "position")
    return operators.sort_rows(indexed, keys)


def email_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each user record's e-mail provider."""
    provider = functions.email_provider("email").alias("email_provider")
    return _records(spark, data_dir).select("record_id", "email", provider)


def provider_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count user records by gender and e-mail provider."""
    return publish.count_by_provider(_records(spark, data_dir))


def route_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the legs in each order's route."""
    legs = functions.route_legs("destination_route")
    return _select_per_order(spark, data_dir, "destination_route", legs=legs)


def ticket_type_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each order's raw ticket type to its code, without filling missing values."""
    code = functions.ticket_type_code("ticket_type")
    return _select_per_order(spark, data_dir, "ticket_type", code=code)


def promo_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag orders that used a promotion."""
    return _select_per_order(
        spark, data_dir, "has_promo", flag=functions.promo_flag("has_promo")
    )


def ticket_class_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each order's cabin class to its code."""
    code = functions.ticket_class_code("ticket_class")
    return _select_per_order(spark, data_dir, "ticket_class", code=code)


def acquisition_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each order's acquisition channel."""
    channel = functions.acquisition_channel("acquisition_type")
    return _select_per_order(spark, data_dir, "acquisition_type", channel=channel)


def lower_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each order's country name to lower case."""
    return _select_per_order(
        spark, data_dir, "country_name", lowered=functions.lower_text("country_name")
    )


def upper_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each order's booking code to upper case."""
    return _select_per_order(
        spark, data_dir, "flight_code", raised=functions.upper_text("flight_code")
    )


def is_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag orders whose marketing medium is entirely numeric."""
    numeric = functions.is_numeric("acquisition_type")
    return _select_per_order(spark, data_dir, "acquisition_type", is_number=numeric)


def fold_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the digits in each order's departure time to ASCII."""
    ascii_time = functions.fold_digits("departure_time")
    return _select_per_order(spark, data_dir, "departure_time", folded=ascii_time)


def normalize_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the closing date of each bank closure."""
    closed_on = functions.normalize_date("closing_date").alias("closed_on")
    return _load_closures(spark, data_dir).select("entry_id", "closing_date", closed_on)


def normalize_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's raw and normalised departure time."""
    padded = functions.normalize_time("departure_time")
    return _select_per_order(spark, data_dir, "departure_time", padded=padded)


def load_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the fixed load timestamp to each bank closure."""
    loaded_at = functions.load_timestamp(FIXED_LOAD_TIMESTAMP).alias("loaded_at")
    return _load_closures(spark, data_dir).select("entry_id", loaded_at)


def to_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each user record's fetch timestamp to local time in the publishing time zone."""
    local_fetch_time = functions.to_local_time("fetched_at").alias("fetched_locally")
    return _records(spark, data_dir).select("record_id", local_fetch_time)

"""DuckDB reference SQL for the single-step queries."""

from tidemill.plans import sql_fragments as sql
from tidemill.plans.orders.queries_sql import LINES
from tidemill.plans.users.queries_sql import (
    RECORDS,
    USERS,
    json_integer_sql,
    json_text_sql,
)

_CLOSURES = "(SELECT * EXCLUDE (listed_at) FROM bank_closures)"


def _select_per_order_sql(raw: str, name: str, value: str) -> str:
    return f"SELECT order_id, {raw}, {value} AS {name} FROM flight_orders"


def line_positions_sql(positions) -> str:
    """Build SQL that selects fields by zero-based position from the parseable export lines."""
    columns = ", ".join(f"f[{pos + 1}] AS _c{pos}" for pos in positions)
    return f"WITH {LINES} SELECT {columns} FROM readable"


JSON_ENVELOPE = f"""
WITH {USERS}
SELECT payload_id, result_pos, {json_text_sql("name.title")} AS title,
       {json_integer_sql("location.zip")} AS zip,
       CASE WHEN coalesce(body, '') = '' THEN 'no_body' WHEN document IS NULL THEN 'not_json'
            WHEN results IS NULL THEN 'no_results'
            WHEN len(results) > 0 AND json_type(u) IS DISTINCT FROM 'OBJECT' THEN 'no_record'
       END AS problem
FROM responses LEFT JOIN elements USING (payload_id)"""

SKIP_BAD_LINES = f"WITH {LINES} SELECT line_id, len(f)::INT AS n_fields FROM readable"

SPLIT_PACKED_RECORD = """
SELECT message_id, len(f)::INT AS n_tokens, nullif(f[5], '') AS flight_code,
       nullif(f[8], '') AS destination_route
FROM (SELECT *, string_split(packed, '|') AS f FROM packed_bookings)"""

ADDRESSES = "SELECT record_id, unnest(location) FROM user_records"

ADDRESSES_BY_STATE = f"SELECT * REPLACE (nullif(state, '') AS state) FROM ({ADDRESSES})"

ONE_FILE_PER_PARTITION = f"""
SELECT state, count(*) AS n_rows, 1::BIGINT AS n_writers
FROM ({ADDRESSES_BY_STATE}) GROUP BY state"""

CLOSURE_ENTRIES = f"SELECT * FROM {_CLOSURES}"

DROP_COLUMNS = (
    "SELECT entry_id, bank_name, city, state, closing_date FROM bank_closures"
)

FIRST_COLUMNS = line_positions_sql(range(29))

DROP_POSITIONS = line_positions_sql(
    (0, 1, 3, 5, 8, 10, 12, 14, 16, 18, 21, 23, 25, 26, 27, 28)
)

NAME_POSITIONS = f"WITH {LINES} SELECT * EXCLUDE (line_id) FROM fields"

RENAME_COLUMNS = """
SELECT entry_id, bank_name AS bank_nm, city, state, cert, acquirer, closing_date AS close_dt, fund
FROM bank_closures"""

SELECT_COLUMNS = """
SELECT record_id, username, concat_ws(' ', name.first, name.last) AS full_name FROM user_records"""

SELECT_NESTED = f"WITH {RECORDS} SELECT * EXCLUDE (record_id, fetched_at) FROM records"

EXCLUDE_VALUES = (
    f"SELECT * FROM {_CLOSURES} WHERE state IS NULL OR state NOT IN ('NE', 'KS', 'FL')"
)

REQUIRE_NON_NULL = """
SELECT order_id, destination_route FROM flight_orders WHERE destination_route IS NOT NULL"""

DROP_WHERE_EQUAL = """
SELECT order_id, ticket_type FROM flight_orders WHERE ticket_type IS DISTINCT FROM '6ab'"""

FILL_BY_RULES = _select_per_order_sql(
    "ticket_type",
    "filled",
    sql.fill_ticket_type_sql("ticket_type", "destination_route"),
)

NULL_UNLESS_MATCH = _select_per_order_sql(
    "return_date", "gated", "if(regexp_matches(return_date, '/|٠'), return_date, NULL)"
)

COUNT_BY = "SELECT state, city, count(*) AS count FROM bank_closures GROUP BY ALL"

WITH_ROW_INDEX = (
    f"SELECT row_number() OVER (ORDER BY entry_id) - 1 AS row_idx, * FROM {_CLOSURES}"
)

STRIPE_ROWS = (
    f"SELECT *, {sql.row_style_sql('row_idx')} AS row_style FROM ({WITH_ROW_INDEX})"
)

SORT_ROWS = f"""
SELECT row_number() OVER (ORDER BY state NULLS LAST, city DESC NULLS LAST, entry_id) - 1
       AS "position", *
FROM {_CLOSURES} ORDER BY 1"""

EMAIL_PROVIDER = f"""
SELECT record_id, email, {sql.email_provider_sql("email")} AS email_provider FROM user_records"""

PROVIDER_COUNTS = f"""
SELECT gender, {sql.email_provider_sql("email")} AS email_provider, count(*) AS count
FROM user_records GROUP BY ALL"""

ROUTE_LEGS = _select_per_order_sql(
    "destination_route", "legs", sql.count_legs_sql("destination_route")
)

TICKET_TYPE_CODE = _select_per_order_sql(
    "ticket_type", "code", sql.ticket_type_code_sql("ticket_type")
)

PROMO_FLAG = _select_per_order_sql("has_promo", "flag", sql.promo_flag_sql("has_promo"))

TICKET_CLASS_CODE = _select_per_order_sql(
    "ticket_class", "code", sql.ticket_class_code_sql("ticket_class")
)

ACQUISITION_CHANNEL = _select_per_order_sql(
    "acquisition_type", "channel", sql.acquisition_channel_sql("acquisition_type")
)

LOWER_TEXT = _select_per_order_sql("country_name", "lowered", "lower(country_name)")

UPPER_TEXT = _select_per_order_sql("flight_code", "raised", "upper(flight_code)")

IS_NUMERIC = _select_per_order_sql(
    "acquisition_type", "is_number", r"regexp_full_match(acquisition_type, '\p{N}+')"
)

FOLD_DIGITS = _select_per_order_sql(
    "departure_time", "folded", sql.ascii_digits_sql("departure_time")
)

NORMALIZE_DATE = f"""
SELECT entry_id, closing_date, {sql.parse_date_sql("closing_date")} AS closed_on FROM bank_closures"""

NORMALIZE_TIME = _select_per_order_sql(
    "departure_time", "padded", sql.normalize_time_sql("departure_time")
)

LOAD_TIMESTAMP = (
    "SELECT entry_id, TIMESTAMP '2021-03-11 03:14:39' AS loaded_at FROM bank_closures"
)

TO_LOCAL_TIME = f"""
SELECT record_id, {sql.to_local_time_sql("fetched_at")} AS fetched_locally FROM user_records"""

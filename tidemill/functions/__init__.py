"""Column functions. All except the UDF helpers use native Spark expressions."""

from tidemill.functions.clock import (
    load_timestamp,
    to_local_time,
    utc_day,
    utc_month,
    utc_quarter,
)
from tidemill.functions.custom import map_column, scalar_udf
from tidemill.functions.dates import normalize_date, normalize_time, rescue_date
from tidemill.functions.rules import (
    differing_fields,
    fill_by_rules,
    first_match,
    first_true,
    names_that_hold,
    null_if_missing,
    null_unless_match,
)
from tidemill.functions.text import (
    email_provider,
    empty_to_null,
    escape_html,
    fingerprint,
    fold_digits,
    is_numeric,
    lower_text,
    upper_text,
    whole_number,
)
from tidemill.functions.travel import (
    acquisition_channel,
    booking_code,
    filled_ticket_type,
    promo_flag,
    route_legs,
    route_stops,
    ticket_class_code,
    ticket_type_code,
)

__all__ = [
    "acquisition_channel",
    "booking_code",
    "differing_fields",
    "email_provider",
    "empty_to_null",
    "escape_html",
    "fill_by_rules",
    "filled_ticket_type",
    "fingerprint",
    "first_match",
    "first_true",
    "fold_digits",
    "is_numeric",
    "load_timestamp",
    "lower_text",
    "map_column",
    "names_that_hold",
    "normalize_date",
    "normalize_time",
    "null_if_missing",
    "null_unless_match",
    "promo_flag",
    "rescue_date",
    "route_legs",
    "route_stops",
    "scalar_udf",
    "ticket_class_code",
    "ticket_type_code",
    "to_local_time",
    "upper_text",
    "utc_day",
    "utc_month",
    "utc_quarter",
    "whole_number",
]

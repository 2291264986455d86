"""Map free-text flight order fields to standard codes.

Each rule table lists (pattern, value) pairs in priority order; the first match is used.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemill.functions.base import ColumnOrName, as_column
from tidemill.functions.rules import fill_by_rules, first_match, null_unless_match
from tidemill.functions.text import NUMERIC_PATTERN, lower_text, upper_text

Rules = Sequence[tuple[str, object]]

# Ticket types, matched by case-insensitive keyword.
MULTI_CITY, ONE_WAY, RETURN = 1, 2, 3
TICKET_TYPE_RULES = (
    ("(?iu)multi", MULTI_CITY),
    ("(?iu)one", ONE_WAY),
    ("(?iu)return", RETURN),
)

# Cabin classes, matched by a leading uppercase fare letter, then by name.
FIRST = 1
BUSINESS = 2
PREMIUM_ECONOMY = 3
ECONOMY = 4
TICKET_CLASS_RULES = (
    ("^F", FIRST),
    ("^J", BUSINESS),
    ("^W", PREMIUM_ECONOMY),
    ("^Y", ECONOMY),
    ("(?iu)first", FIRST),
    ("(?iu)business", BUSINESS),
    ("(?iu)economy", ECONOMY),
)

# Map marketing media that identify no channel to null, and normalize email and social variants.
CHANNEL_RULES = (
    ("none|not", None),
    ("(?iu)mail", "email"),
    ("(?iu)social", "social_media"),
    (NUMERIC_PATTERN, None),
)

# A promotion is an uppercase alphanumeric code or contains one of two campaign keywords.
PROMOTION_PATTERN = "(?d)^[A-Z0-9]*$|special|skywards"

BOOKING_CODE_PATTERN = r"^[A-Za-z0-9]{6}\z"
ROUTE_PATTERN = r"^[A-Za-z]{3}(?:-[A-Za-z]{3})++\z"


def route_legs(route: ColumnOrName) -> Column:
    """Return the number of legs in a route by counting its ASCII hyphens."""
    return F.regexp_count(route, F.lit("-"))


def route_stops(route: ColumnOrName) -> Column:
    """Split a route into an ordered array of uppercase airport codes, or null if malformed."""
    return F.split(upper_text(null_unless_match(route, ROUTE_PATTERN)), "-")


def booking_code(col: ColumnOrName) -> Column:
    """Return the uppercase booking code, or null unless it is six ASCII letters or digits."""
    return upper_text(null_unless_match(col, BOOKING_CODE_PATTERN))


def filled_ticket_type(ticket_type: ColumnOrName, route: ColumnOrName) -> Column:
    """Fill null ticket types by inferring them from the number of route legs."""
    legs = route_legs(route)
    fill_rules = [
        (legs == 1, "one way"),
        (legs == 2, "return"),
        (legs > 2, "multicity"),
    ]
    return fill_by_rules(ticket_type, fill_rules)


def ticket_type_code(col: ColumnOrName, rules: Rules = TICKET_TYPE_RULES) -> Column:
    """Encode the ticket type as 1 (multi-city), 2 (one way), 3 (return) or null."""
    return first_match(col, rules)


def ticket_class_code(col: ColumnOrName, rules: Rules = TICKET_CLASS_RULES) -> Column:
    """Encode the cabin as 1 (first), 2 (business), 3 (premium economy), 4 (economy) or null."""
    return first_match(col, rules)


def promo_flag(col: ColumnOrName, pattern: str = PROMOTION_PATTERN) -> Column:
    """Return 1 if the string indicates a promotion was used, 0 if not, and null for null input."""
    return as_column(col).rlike(pattern).cast("int")


def acquisition_channel(col: ColumnOrName, rules: Rules = CHANNEL_RULES) -> Column:
    """Map a marketing medium to its acquisition channel. Unmatched values are lowercased."""
    return first_match(col, rules, otherwise=lower_text(col))

"""String functions for case, digits, email addresses and escaping. All propagate nulls."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemill.functions.base import ColumnOrName, as_column
from tidemill.functions.rules import null_unless_match

# The Arabic-Indic and Persian digits, from zero to nine.
NON_ASCII_DIGITS = ("٠١٢٣٤٥٦٧٨٩", "۰۱۲۳۴۵۶۷۸۹")

NUMERIC_PATTERN = r"^\p{N}+\z"

# Replace ampersands first to avoid double-escaping the other entities.
_HTML_ESCAPES = {
    "&": "&amp;",
    "<": "&lt;",
    ">": "&gt;",
    '"': "&quot;",
    "'": "&#39;",
    "\t": "&#9;",
    "\n": "&#10;",
    "\r": "&#13;",
}


def lower_text(col: ColumnOrName) -> Column:
    """Convert to lowercase using Unicode's default case mapping, without trimming."""
    return F.lower(col)


def upper_text(col: ColumnOrName) -> Column:
    """Convert to uppercase using Unicode's default case mapping, without trimming."""
    return F.upper(col)


def empty_to_null(col: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return F.nullif(col, F.lit(""))


def is_numeric(col: ColumnOrName) -> Column:
    """Check whether the string is one or more Unicode numerals, with no sign or decimal point."""
    return as_column(col).rlike(NUMERIC_PATTERN)


def fold_digits(col: ColumnOrName) -> Column:
    """Normalize Arabic-Indic and Persian digits to ASCII."""
    normalized = F.translate(
        col, "".join(NON_ASCII_DIGITS), string.digits * len(NON_ASCII_DIGITS)
    )
    is_ascii = F.octet_length(col) == F.length(col)
    return F.when(is_ascii, as_column(col)).otherwise(normalized)


def whole_number(col: ColumnOrName, data_type: str = "int") -> Column:
    """Cast an ASCII digit string short enough to never overflow `data_type`, else return null."""
    max_digits = {"int": 9, "bigint": 18}[data_type]
    return null_unless_match(col, rf"^[0-9]{{1,{max_digits}}}\z").try_cast(data_type)


def email_provider(col: ColumnOrName) -> Column:
    """Return the domain after the last '@', or the whole string if it has none, preserving case."""
    return F.substring_index(col, "@", -1)


def escape_html(col: ColumnOrName) -> Column:
    """Escape text for HTML. The result is one line and decodes to exactly the original."""
    text = as_column(col)
    for character, entity in _HTML_ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text


def fingerprint(col: ColumnOrName) -> Column:
    """Return the 32-byte SHA-256 digest, for use as a compact shuffle key for long strings."""
    return F.unhex(F.sha2(col, 256))

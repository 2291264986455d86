"""Parse dates and times in mixed formats and digit scripts."""

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemill.functions.base import ColumnOrName, as_column
from tidemill.functions.text import NON_ASCII_DIGITS, fold_digits

# Formats are tried in order, so ambiguous dates are parsed month-first.
DATE_FORMATS = (
    "yyyy-M-d",
    "M/d/yyyy",
    "d/M/yyyy",
    "yyyy/M/d",
    "M/d/yy",
    "d/M/yy",
    "yyyyMMdd",
    "ddMMMyy",
    "MMMM d, yyyy",
)

# Additional formats that `rescue_date` tries after `DATE_FORMATS`.
FALLBACK_DATE_FORMATS = (
    "yyyy.M.d",
    "M.d.yyyy",
    "d.M.yyyy",
    "M-d-yyyy",
    "d-M-yyyy",
    "M.d.yy",
    "d.M.yy",
    "d-MMM-yyyy",
    "d-MMM-yy",
    "d MMM yyyy",
    "d MMMM yyyy",
    "MMM d, yyyy",
)


def _digit_pattern(low: int = 0, high: int = 9) -> str:
    """Build a regex matching one digit in the given range, in any supported script."""
    ranges = (
        f"{digits[low]}-{digits[high]}" for digits in (string.digits, *NON_ASCII_DIGITS)
    )
    return f"[{''.join(ranges)}]"


_ANY = _digit_pattern()
_ZERO = _digit_pattern(0, 0)
_TWO_DIGIT_MONTH = _digit_pattern(1, 1) + _digit_pattern(0, 2)
_FIELD_PATTERNS = {
    "yyyy": f"(?!{_ZERO}{{4}}){_ANY}{{4}}",
    "yy": f"{_ANY}{{2}}",
    "MMMM": "[A-Za-z]{3,9}",
    "MMM": "[A-Za-z]{3}",
    "MM": f"(?:{_TWO_DIGIT_MONTH}|{_ZERO}{_ANY})",
    "M": f"(?:{_TWO_DIGIT_MONTH}|{_ZERO}?{_ANY})",
    "dd": f"{_ANY}{{2}}",
    "d": f"{_ANY}{{1,2}}",
}
_HOUR = (
    f"(?:{_digit_pattern(2, 2)}{_digit_pattern(0, 3)}|{_digit_pattern(0, 1)}?{_ANY})"
)
_MINUTE_OR_SECOND = f"{_digit_pattern(0, 5)}?{_ANY}"
_TIME_PATTERN = rf"^{_HOUR}:{_MINUTE_OR_SECOND}:{_MINUTE_OR_SECOND}\z"


def _format_to_regex(fmt: str) -> str:
    """Convert a date format to a regex that matches candidate date strings."""
    parts = [match.group() for match in re.finditer(r"(.)\1*", fmt)]
    unsupported = [
        part for part in parts if part.isalpha() and part not in _FIELD_PATTERNS
    ]
    if unsupported:
        raise ValueError(f"unsupported fields {unsupported} in date layout {fmt!r}")
    return (
        "^"
        + "".join(_FIELD_PATTERNS.get(part, re.escape(part)) for part in parts)
        + r"\z"
    )


def normalize_date(col: ColumnOrName, layouts: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse the whole string with the first format that yields a valid date, or return null.

    Two-digit years map to 20yy, and English month names are case-insensitive. Spark throws an
    exception internally for each failed parse, so a regex check guards each format to limit
    that cost.
    """
    text = as_column(col)
    normalized = fold_digits(text)
    attempts = [
        F.when(text.rlike(_format_to_regex(fmt)), F.try_to_date(normalized, fmt))
        for fmt in layouts
    ]
    return F.coalesce(*attempts)


def strip_time(col: ColumnOrName) -> Column:
    """Trim a date string and remove any time component that follows 'T' or spaces."""
    return F.regexp_replace(
        F.trim(col), rf"(?s)(?:T|(?<! ) ++){_ANY}{{1,2}}:{_ANY}{{2}}.*", ""
    )


def rescue_date(col: ColumnOrName) -> Column:
    """Parse like `normalize_date`; on failure, apply `strip_time` and retry with more formats."""

    def parse_with_fallbacks(date_text: Column) -> Column:
        return normalize_date(date_text, DATE_FORMATS + FALLBACK_DATE_FORMATS)

    # Transform a one-element array so `strip_time` is evaluated once rather than once per format.
    return F.coalesce(
        normalize_date(col),
        F.transform(F.array(strip_time(col)), parse_with_fallbacks)[0],
    )


def normalize_time(col: ColumnOrName) -> Column:
    """Normalize 24-hour `H:M:S` to zero-padded ASCII `HH:MM:SS`. Return null for other input."""
    text = as_column(col)
    normalized = fold_digits(text)
    needs_padding = F.length(text) < len("HH:MM:SS")
    padded = F.when(
        needs_padding, F.regexp_replace(normalized, r"\b[0-9]\b", "0$0")
    ).otherwise(normalized)
    return F.when(text.rlike(_TIME_PATTERN), padded)

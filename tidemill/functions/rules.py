"""Helpers for building conditional expressions from ordered rules."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemill.functions.base import ColumnOrName, as_column

# Null placeholders written by spreadsheets and exporters. Matching is exact and case-sensitive.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "n/a",
    "nan",
    "null",
)


def first_true(
    rules: Sequence[tuple[Column, object]], otherwise: object = None
) -> Column:
    """Return the value of the first (condition, value) rule whose condition is true."""
    (condition, value), *remaining_rules = rules
    case_expr = F.when(condition, value)
    for condition, value in remaining_rules:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(otherwise)


def first_match(
    col: ColumnOrName, rules: Sequence[tuple[str, object]], otherwise: object = None
) -> Column:
    """Return the value of the first (pattern, value) rule whose regex is found in the string."""
    text = as_column(col)
    return first_true(
        [(text.rlike(pattern), value) for pattern, value in rules], otherwise
    )


def fill_by_rules(col: ColumnOrName, rules: Sequence[tuple[Column, object]]) -> Column:
    """Fill nulls using the first (condition, value) rule whose condition is true."""
    return F.coalesce(col, first_true(rules))


def null_unless_match(col: ColumnOrName, pattern: str) -> Column:
    """Return the string if it contains a match for `pattern`, otherwise null."""
    text = as_column(col)
    return F.when(text.rlike(pattern), text)


def null_if_missing(
    col: ColumnOrName, markers: Sequence[str | Column] = MISSING_MARKERS
) -> Column:
    """Replace missing-value markers with null."""
    text = as_column(col)
    return F.when(~text.isin(*markers), text)


def names_that_hold(conditions: dict[str, Column]) -> Column:
    """Return an array of the names whose conditions are true, preserving input order."""
    return F.array_compact(
        F.array(*(F.when(cond, name) for name, cond in conditions.items()))
    )


def differing_fields(
    left: ColumnOrName, right: ColumnOrName, fields: Sequence[str]
) -> Column:
    """Return an array naming the fields that differ between two structs, compared null-safely."""
    left, right = as_column(left), as_column(right)
    return names_that_hold(
        {name: ~left[name].eqNullSafe(right[name]) for name in fields}
    )

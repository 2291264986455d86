"""Reconcile banks parsed from list pages against the bank register table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions import (
    differing_fields,
    empty_to_null,
    first_true,
    lower_text,
    normalize_date,
)
from tidemill.operators import latest_per_key, rename_columns, select_columns
from tidemill.plans.banks.pages import extract_bank_rows

_TEXT_COLUMNS = ("bank_name", "city", "state", "acquirer")
COMPARED_COLUMNS = (*_TEXT_COLUMNS, "closing_date", "fund")


def reconcile_register(pages: DataFrame, register: DataFrame) -> DataFrame:
    """Compare each cert's latest page row with its latest register entry.

    `outcome` is 'same', 'different', 'only_pages' or 'only_register', and `differences` lists the
    columns that differ, ignoring case, whitespace and date format. If a page has duplicate certs,
    the first row for each is used. Banks since removed from the lists are still included.
    """
    rows = extract_bank_rows(pages.select("page_id", "fetched_at", "html"))
    renamed = rename_columns(rows, {"bank_nm": "bank_name", "close_dt": "closing_date"})
    ranked = renamed.withColumn("height", -F.col("row_pos"))
    latest_page_rows = _get_latest_per_cert(ranked, "fetched_at", "page_id", "height")
    latest_entries = _get_latest_per_cert(register, "listed_at", "entry_id")
    joined = latest_page_rows.withColumnRenamed("details", "listed").join(
        latest_entries, "cert", "full"
    )

    no_page_row = F.col("page_id").isNull()
    no_entry = F.col("entry_id").isNull()
    differences = F.array_join(
        differing_fields("listed", "details", COMPARED_COLUMNS), ","
    )
    outcomes = [
        (no_entry, "only_pages"),
        (no_page_row, "only_register"),
        (differences == "", "same"),
    ]
    return select_columns(
        joined,
        "cert",
        "page_id",
        "entry_id",
        outcome=first_true(outcomes, otherwise="different"),
        differences=F.when(~no_page_row & ~no_entry, differences),
    )


def _get_latest_per_cert(banks: DataFrame, *order_columns: str) -> DataFrame:
    """Return the latest row per cert by `order_columns`, with a normalized `details` struct."""
    banks_with_cert = banks.filter(F.col("cert").isNotNull()).select(
        "cert", *order_columns, *COMPARED_COLUMNS
    )
    details = F.struct(
        *(_normalize_text(name).alias(name) for name in _TEXT_COLUMNS),
        normalize_date("closing_date").alias("closing_date"),
        "fund",
    )
    latest = latest_per_key(banks_with_cert, ["cert"], order_columns)
    return select_columns(latest, "cert", *order_columns, details=details)


def _normalize_text(column_name: str) -> Column:
    return empty_to_null(
        F.trim(F.regexp_replace(lower_text(column_name), r"(?U)\s+", " "))
    )

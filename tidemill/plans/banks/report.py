"""Build, render and publish the closed banks report."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.functions.clock import PUBLISHING_ZONE
from tidemill.operators import (
    drop_columns,
    exclude_values,
    rename_columns,
    require_non_null,
    sort_order,
    stripe_rows,
    with_row_index,
)
from tidemill.plans.banks.pages import extract_bank_rows
from tidemill.plans.stamp import local_load_time
from tidemill.sinks import (
    render_html_pages,
    render_pdf_documents,
    write_html_pages,
    write_pdf_documents,
)
from tidemill.sources import report_problems
from tidemill.storage.scratch import cut_lineage, stage

# States excluded from the report (exact, case-sensitive match).
EXCLUDED_STATES = ("NE", "KS", "FL")

BANK_COLUMNS = ("bank_nm", "city", "state", "close_dt")
DISPLAY_COLUMNS = (*BANK_COLUMNS, "current_tmstmp")
REPORT_FOLDER = "bank_report"
PDF_FOLDER = "bank_report_pdf"

_PDF_COLUMN_WIDTHS = dict(
    zip(("row_idx", *DISPLAY_COLUMNS), (2, 9, 5, 1.5, 4, 4), strict=True)
)


@dataclass(frozen=True)
class ReportOptions:
    """Options for building and publishing the bank report.

    `sort` orders by state ascending and city descending instead of keeping the source order.
    `file_each` writes each HTML page to a separate file, and `pdf` also writes a PDF copy.
    """

    as_of: datetime | None = None
    zone: str = PUBLISHING_ZONE
    excluded_states: Sequence[str] = EXCLUDED_STATES
    sort: bool = False
    rows_per_page: int = 1_000
    file_each: bool = False
    pdf: bool = False


def build_report_rows(
    banks: DataFrame, source_order: Sequence[str], options: ReportOptions
) -> DataFrame:
    """Filter out excluded states, then add a row index, load timestamp and zebra striping.

    The `source_order` columns must uniquely identify a row.
    """
    filtered = exclude_values(banks, "state", options.excluded_states)
    sort_keys = ["state", "-city", *source_order] if options.sort else source_order
    return (
        with_row_index(
            filtered.select(*source_order, *BANK_COLUMNS), sort_order(sort_keys)
        )
        .withColumn("current_tmstmp", local_load_time(options.as_of, options.zone))
        .transform(stripe_rows)
    )


def build_report_from_entries(entries: DataFrame, options: ReportOptions) -> DataFrame:
    """Build report rows from tabular closure entries, retaining `entry_id`."""
    banks = rename_columns(
        entries, {"bank_name": "bank_nm", "closing_date": "close_dt"}
    )
    return build_report_rows(banks, ["entry_id"], options)


def render_report_html(
    report: DataFrame, rows_per_page: int, label: str = "row_idx"
) -> DataFrame:
    """Render report rows as HTML pages."""
    return render_html_pages(
        _format_for_display(report),
        DISPLAY_COLUMNS,
        rows_per_page,
        "Closed banks",
        label,
    )


def render_report_pdf(report: DataFrame) -> DataFrame:
    """Render report rows as PDF documents."""
    return render_pdf_documents(_format_for_display(report), _PDF_COLUMN_WIDTHS)


def publish_bank_report(
    pages: DataFrame,
    output: str,
    options: ReportOptions = ReportOptions(),
    strict: bool = False,
) -> DataFrame:
    """Publish the banks of all pages as HTML in `<output>/bank_report`, and return the rows.

    With the `pdf` option the same rows also go to `<output>/bank_report_pdf`. Unusable pages are
    listed in `<output>/unusable_pages`; a `strict` run then stops, leaving the earlier report in
    place. Each page is parsed once.
    """
    parsed = extract_bank_rows(pages.select("page_id", "html"), on_error="keep")
    rows = stage(drop_columns(parsed, ["cert", "acquirer", "fund"]), "bank-rows")
    invalid_pages = require_non_null(rows, ["problem"]).select("page_id", "problem")
    report_problems(
        invalid_pages, f"{output}/unusable_pages", invalid_pages.columns, strict
    )

    source_order = ["page_id", "row_pos"]
    report = build_report_rows(
        require_non_null(rows, ["row_pos"]), source_order, options
    )
    rendered = render_report_html(report, options.rows_per_page)
    write_html_pages(rendered, f"{output}/{REPORT_FOLDER}", options.file_each)
    if options.pdf:
        write_pdf_documents(
            cut_lineage(render_report_pdf(report)), f"{output}/{PDF_FOLDER}"
        )
    return drop_columns(report, source_order)


def _format_for_display(report: DataFrame) -> DataFrame:
    truncated_timestamp = F.substring_index(
        F.col("current_tmstmp").cast("string"), ".", 1
    )
    return report.withColumn("current_tmstmp", truncated_timestamp)

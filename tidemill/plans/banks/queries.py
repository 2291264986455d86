"""Bank jobs that read a directory of landing tables and write their outputs to scratch folders."""

from pyspark.sql import DataFrame, SparkSession

from tidemill.plans.banks import closures, pages, register, report
from tidemill.plans.stamp import FIXED_LOAD_TIMESTAMP
from tidemill.sinks import write_html_pages, write_pdf_documents
from tidemill.sources import load_table, table_cells
from tidemill.storage.scratch import cut_lineage, create_scratch_folder, stage


def _load_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "bank_pages")


def _load_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "bank_closures")


def html_table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every table on every fetched page as a grid of cell text."""
    return table_cells(_load_pages(spark, data_dir).select("page_id", "html"), "html")


def bank_page_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract bank rows from each valid page, matching columns by header text."""
    return pages.extract_bank_rows(
        _load_pages(spark, data_dir).select("page_id", "html")
    )


def bank_page_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every page to detect outages and header changes."""
    return pages.validate_pages(
        _load_pages(spark, data_dir), create_scratch_folder(spark, "page-validation")
    )


def bank_list_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize a change log of banks added, removed or updated between fetches of each list."""
    return stage(
        pages.diff_successive_fetches(_load_pages(spark, data_dir)), "list-changes"
    )


def bank_register_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the list pages against the bank register by cert."""
    entries = load_table(spark, data_dir, "bank_register")
    return register.reconcile_register(_load_pages(spark, data_dir), entries)


def bank_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the HTML report from all fetched pages and return its rows in page order."""
    options = report.ReportOptions(as_of=FIXED_LOAD_TIMESTAMP)
    output = create_scratch_folder(spark, "bank-report")
    return report.publish_bank_report(_load_pages(spark, data_dir), output, options)


def bank_report_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the HTML report from the latest fetch of each list and return its rows."""
    options = report.ReportOptions(as_of=FIXED_LOAD_TIMESTAMP)
    latest_pages = pages.get_latest_fetches(_load_pages(spark, data_dir))
    return report.publish_bank_report(
        latest_pages, create_scratch_folder(spark, "latest-report"), options
    )


def bank_report_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build report rows from the closure entries, ordered by state ascending and city descending."""
    options = report.ReportOptions(as_of=FIXED_LOAD_TIMESTAMP, sort=True)
    return report.build_report_from_entries(_load_entries(spark, data_dir), options)


def bank_html_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sorted report as HTML, with 100 rows per page."""
    rows = bank_report_sorted(spark, data_dir)
    rendered = cut_lineage(
        report.render_report_html(rows, rows_per_page=100, label="entry_id")
    )
    write_html_pages(
        rendered, f"{create_scratch_folder(spark, 'bank-pages')}/{report.REPORT_FOLDER}"
    )
    return rendered


def bank_report_pdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sorted report as printable PDF documents with zebra-striped rows."""
    rendered = cut_lineage(
        report.render_report_pdf(bank_report_sorted(spark, data_dir))
    )
    write_pdf_documents(
        rendered, f"{create_scratch_folder(spark, 'bank-pdf')}/{report.PDF_FOLDER}"
    )
    return rendered


def bank_closures_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count closed banks by state and year, with subtotals."""
    return closures.closures_rollup(_load_entries(spark, data_dir))


def top_acquirers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three acquirers in each state by number of closed banks acquired."""
    return closures.top_acquirers(_load_entries(spark, data_dir))


def acquirer_buying_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each acquirer's acquisitions into waves with gaps of at most 30 days."""
    return closures.acquisition_waves(_load_entries(spark, data_dir))


def bank_name_near_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find potential duplicate banks whose names are within an edit distance of two."""
    return closures.name_near_matches(_load_entries(spark, data_dir))


def bank_successor_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each closed bank's final owner by following acquirers that later closed."""
    return closures.successor_chains(_load_entries(spark, data_dir))

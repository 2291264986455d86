"""Parse, validate and diff fetched bank list pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions import differing_fields, first_true, whole_number
from tidemill.operators import (
    latest_per_key,
    measure_skew,
    rename_columns,
    select_columns,
    select_once,
    with_previous,
)
from tidemill.sources import find_table, html_tables, report_problems, text_under
from tidemill.sources.problems import OnError
from tidemill.storage.scratch import stage

# Maps source headers to column names. Each header is a long and a short label concatenated.
BANK_HEADERS = {
    "Bank NameBank": "bank_nm",
    "CityCity": "city",
    "StateSt": "state",
    "CertCert": "cert",
    "Acquiring InstitutionAI": "acquirer",
    "Closing DateClosing": "close_dt",
    "FundFund": "fund",
}
_NUMBER_COLUMNS = ("cert", "fund")


def extract_bank_rows(pages: DataFrame, on_error: OnError = "skip") -> DataFrame:
    """Replace each page's `html` with the bank rows of its first table, indexed by `row_pos`.

    A page is valid if that table has all seven headers. `cert` and `fund` are parsed as bigint.
    """
    rows = html_tables(pages, "html", list(BANK_HEADERS), on_error=on_error)
    numeric_columns = {name: whole_number(name, "bigint") for name in _NUMBER_COLUMNS}
    return rename_columns(rows, BANK_HEADERS).withColumns(numeric_columns)


def banks_per_page(pages: DataFrame) -> DataFrame:
    """Return valid pages with a `banks` array of the rows `extract_bank_rows` would produce."""

    def parse_bank_row(cells: Column) -> Column:
        values = {
            name: text_under(cells, index)
            for index, name in enumerate(BANK_HEADERS.values())
        }
        values |= {
            name: whole_number(values[name], "bigint") for name in _NUMBER_COLUMNS
        }
        return F.struct(*(value.alias(name) for name, value in values.items()))

    valid_pages = find_table(pages, "html", list(BANK_HEADERS)).filter(
        F.col("problem").isNull()
    )
    return select_once(
        valid_pages, *pages.columns, banks=F.transform("body", parse_bank_row)
    )


def get_latest_fetches(pages: DataFrame) -> DataFrame:
    """Return the latest fetch of each URL, which is the current snapshot of that list."""
    order_columns = ["fetched_at", "page_id"]
    latest_ids = latest_per_key(
        pages.select("url", *order_columns), ["url"], order_columns
    ).select("page_id")
    # Staging gives the IDs size statistics, so pages are shuffled only if the IDs are too large to broadcast.
    return pages.join(stage(latest_ids, "latest-fetches"), "page_id", "semi")


def validate_pages(pages: DataFrame, output: str, strict: bool = False) -> DataFrame:
    """Give every page a verdict, and copy the unusable ones to `<output>/page_quarantine`.

    The verdict is 'no_html', 'no_table', 'bad_header', 'no_rows' or 'ok'. A list without rows is
    usable, since there may be nothing to list. A `strict` run fails on an unusable page.
    """
    problem = F.col("problem")
    n_rows = F.when(problem.isNull(), F.array_size("body")).otherwise(0)
    validated = select_columns(
        find_table(pages, "html", list(BANK_HEADERS)),
        "page_id",
        verdict=F.coalesce(problem, F.when(n_rows == 0, "no_rows").otherwise("ok")),
        n_tables=F.col("n_tables"),
        missing_headers=F.when(
            problem == "bad_header", F.array_join("missing_headers", "|")
        ),
        n_rows=n_rows,
        unusable=F.when(problem.isNotNull(), F.struct(*pages.columns)),
    ).transform(stage, "page-verdicts")
    quarantined = validated.filter(F.col("unusable").isNotNull()).select(
        "unusable.*", "verdict"
    )
    report_problems(
        quarantined, f"{output}/page_quarantine", ["page_id", "verdict"], strict
    )
    return validated.drop("unusable")


def diff_successive_fetches(pages: DataFrame) -> DataFrame:
    """Return the banks added, removed or changed between consecutive valid fetches of each URL.

    Banks are keyed by cert. If a page has duplicate certs, the first row for each is used.
    """
    compared_columns = [name for name in BANK_HEADERS.values() if name != "cert"]
    parsed = extract_bank_rows(
        pages.select("page_id", "url", "fetched_at", "html"), on_error="keep"
    )
    rows = stage(parsed.filter(F.col("problem").isNull()), "bank-rows")

    # A valid page without banks has a single row with a null `row_pos`.
    fetches = rows.filter(F.zeroifnull("row_pos") == 0).select(
        "page_id", "url", "fetched_at"
    )
    skew = measure_skew(fetches, ["url"])
    diff_sides = (
        with_previous(
            fetches, skew, ["fetched_at", "page_id"], "page_id", "previous_page_id"
        )
        .filter(F.col("previous_page_id").isNotNull())
        .withColumn("side", F.explode(F.array("page_id", "previous_page_id")))
    )

    def get_first_row(page_id_column: str) -> Column:
        return F.min(
            F.when(
                F.col("side") == F.col(page_id_column),
                F.struct("row_pos", *compared_columns),
            )
        )

    paired = (
        rows.filter(F.col("cert").isNotNull())
        .select(F.col("page_id").alias("side"), "cert", "row_pos", *compared_columns)
        .join(diff_sides, "side")
        .groupBy("page_id", "cert", "url", "previous_page_id")
        .agg(
            get_first_row("page_id").alias("new"),
            get_first_row("previous_page_id").alias("old"),
        )
    )
    differences = differing_fields("old", "new", compared_columns)
    change_type = first_true(
        [
            (F.col("old").isNull(), "added"),
            (F.col("new").isNull(), "removed"),
            (F.array_size(differences) > 0, "changed"),
        ]
    )
    changed_columns = F.when(
        F.col("change_type") == "changed", F.array_join(differences, ",")
    )
    return (
        paired.withColumn("change_type", change_type)
        .filter(F.col("change_type").isNotNull())
        .withColumn("changed_columns", changed_columns)
        .drop("new", "old")
    )

"""Render indexed rows as HTML pages and JSON arrays of bounded size.

Rows are shuffled once, before rendering. Each aggregation group holds only one document's rows.
"""

import html
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from tidemill.functions.base import named
from tidemill.functions.text import escape_html
from tidemill.operators.columns import nan_to_null
from tidemill.sinks.files import JSON_OPTIONS, replacing_folders
from tidemill.sinks.folders import to_folder_values

_PAGE_STYLE = (
    "body{font-family:sans-serif}table{border-collapse:collapse}"
    "th,td{padding:2px 8px;text-align:left;white-space:pre-wrap}"
    "tr{break-inside:avoid;print-color-adjust:exact}"
)


def batch_rows(
    df: DataFrame, keys: Sequence[str], index: str, size: int, item: Column, label: str
) -> DataFrame:
    """Group each key's rows into batches of `size` using the zero-based `index` column.

    Returns the keys, `bundle` (the batch number), `n_items`, the `first` and `last` row's `label`,
    and `items`, an array of `item` values in index order.
    """
    if size < 1:
        raise ValueError(f"a document must hold at least one row, not {size}")
    batch_id = F.call_function("div", named(index), F.lit(size)).alias("bundle")
    entry = F.struct(
        named(index).alias("index"), named(label).alias("label"), item.alias("item")
    )
    entries = F.col("entries")
    # Range partitioning keeps batches ordered across tasks, and therefore across output files.
    return (
        df.select("*", batch_id)
        .repartitionByRange(*keys, "bundle")
        .select(*keys, "bundle", entry.alias("entry"))
        .groupBy(*keys, "bundle")
        .agg(F.sort_array(F.collect_list("entry")).alias("entries"))
        .select(
            *keys,
            "bundle",
            F.array_size(entries).alias("n_items"),
            F.element_at(entries, 1)["label"].alias("first"),
            F.element_at(entries, -1)["label"].alias("last"),
            entries["item"].alias("items"),
        )
    )


def render_html_pages(
    df: DataFrame,
    columns: Sequence[str],
    rows_per_page: int,
    title: str = "Report",
    label: str = "row_idx",
) -> DataFrame:
    """Render rows with `row_idx` and `row_style` columns as escaped HTML pages.

    Each page is a standalone document with one table: a header row, then each row's index and
    `columns`. Returns `page_no`, `n_rows`, `first_<label>`, `last_<label>` and `html`.
    """
    header = "".join(f"<th>{_heading(name)}</th>" for name in ("", *columns))
    page_prefix = (
        f'<!DOCTYPE html><html><head><meta charset="utf-8"><title>{_heading(title)}</title>'
        f"<style>{_PAGE_STYLE}</style></head><body><table><thead><tr>{header}</tr></thead><tbody>"
    )
    page_suffix = "</tbody></table></body></html>"

    def escape_column(name: str) -> Column:
        return F.coalesce(escape_html(named(name).cast("string")), F.lit(""))

    row_html = F.concat(
        F.lit('<tr style="'),
        escape_column("row_style"),
        F.lit('"><th>'),
        F.col("row_idx").cast("string"),
        F.lit("</th><td>"),
        F.concat_ws("</td><td>", *map(escape_column, columns)),
        F.lit("</td></tr>"),
    )
    page_html = F.concat(
        F.lit(page_prefix), F.array_join("items", ""), F.lit(page_suffix)
    )
    return (
        batch_rows(df, [], "row_idx", rows_per_page, row_html, label)
        .withColumn("items", page_html)
        .toDF("page_no", "n_rows", f"first_{label}", f"last_{label}", "html")
    )


def render_json_arrays(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    size: int,
    label: str = "row_idx",
) -> DataFrame:
    """Render rows, indexed per key by `row_idx`, as JSON arrays of at most `size` objects.

    Returns the keys, `shard_no`, `n_records`, `first_<label>`, `last_<label>` and `document`.
    """
    record_json = F.to_json(F.struct(*map(named, columns)), JSON_OPTIONS)
    return (
        batch_rows(nan_to_null(df), keys, "row_idx", size, record_json, label)
        .withColumn(
            "items", F.concat(F.lit("["), F.array_join("items", ","), F.lit("]"))
        )
        .toDF(
            *keys,
            "shard_no",
            "n_records",
            f"first_{label}",
            f"last_{label}",
            "document",
        )
    )


def write_html_pages(pages: DataFrame, path: str, file_each: bool = False) -> None:
    """Write rendered pages in order to UTF-8 `.htm` files, one per line, overwriting `path`.

    The file count scales with data volume. With `file_each`, each page is written to its own file
    under `page_no=<n>`, which suits reports that are small enough to browse.
    """
    # Only the CSV writer supports a custom file extension. A page is one line without tabs, so
    # these options write it unquoted and unchanged.
    csv_options = {"extension": "htm", "sep": "\t", "escapeQuotes": "false"}
    _document_writer(pages, ["page_no"], "html", file_each).options(**csv_options).csv(
        path
    )


def write_json_arrays(
    documents: DataFrame, path: str, keys: Sequence[str], file_each: bool = False
) -> None:
    """Write rendered arrays in order, one per line, overwriting `path`.

    With `file_each`, each array is written to its own file, partitioned by `keys` and `shard_no`.
    """
    _document_writer(documents, [*keys, "shard_no"], "document", file_each).text(path)


def _document_writer(
    documents: DataFrame, keys: Sequence[str], text_col: str, file_each: bool
) -> DataFrameWriter:
    if file_each:
        return replacing_folders(
            to_folder_values(documents, keys).select(*keys, text_col), keys
        )
    return (
        documents.sortWithinPartitions(*keys).select(text_col).write.mode("overwrite")
    )


def _heading(text: str) -> str:
    return html.escape(" ".join(text.split()))

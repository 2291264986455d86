"""Extract tables from a DataFrame of HTML pages.

Spark's XPath functions require well-formed XML, so a Python UDF extracts each page's cells.
Validation, null handling and all downstream processing run in the JVM.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tidemill.functions.base import named
from tidemill.functions.rules import first_true, null_if_missing
from tidemill.operators.columns import select_columns, select_once, unwrap_struct
from tidemill.sources import html_grid
from tidemill.sources.html_grid import extract_columns_by_header, parse_tables
from tidemill.sources.problems import OnError, handle_problems

# Pickle the helper module by value so executors don't need this library installed.
cloudpickle.register_pickle_by_value(html_grid)

# Explode spans in blocks of this many columns to avoid building a large array in a single row.
_COLUMNS_PER_BLOCK = 1 << 16


def _runs(html: Column) -> Column:
    """Return the cells of a page's top-level tables, with the column range each covers per row."""
    position_fields = {
        name: pa.int32() for name in ("table_idx", "row_idx", "first", "last")
    }
    run_type = pa.struct(
        {**position_fields, "text": pa.string(), "is_header": pa.bool_()}
    )

    def flatten_tables(page: str) -> list[tuple]:
        runs = [
            (table_idx, row_idx, start, stop - 1, text, is_header)
            for table_idx, rows in enumerate(parse_tables(page))
            for row_idx, row in enumerate(rows)
            for start, stop, text, is_header in row
        ]
        if any(last >= 2**31 for _, _, _, last, _, _ in runs):
            raise ValueError(
                f"a table is too wide to list its cells, on the page {page[:200]!r}"
            )
        return runs

    @F.arrow_udf(from_arrow_type(pa.list_(run_type)))
    def extract_runs(pages: pa.Array) -> pa.Array:
        runs = (flatten_tables(page.as_py() or "") for page in pages)
        return pa.array(runs, pa.list_(run_type), size=len(pages))

    return extract_runs(html)


def table_cells(df: DataFrame, html_col: str) -> DataFrame:
    """Explode each page into one row per occupied grid position in its top-level tables.

    Adds zero-based `table_idx`, `row_idx` and `col_idx`, plus `is_header` and `cell_text`. Spanning
    cells are repeated, whitespace is collapsed, and missing-value markers become null. The query
    fails if a table is wide enough to overflow `col_idx`, a 32-bit int.
    """
    source_cols = [name for name in df.columns if name != html_col]
    block_start = F.explode(F.sequence("first", "last", F.lit(_COLUMNS_PER_BLOCK)))
    block = F.col("block")
    block_end = block + F.least(F.col("last") - block, F.lit(_COLUMNS_PER_BLOCK - 1))
    return select_columns(
        df.select(*source_cols, F.inline(_runs(named(html_col)))).withColumn(
            "block", block_start
        ),
        *source_cols,
        "table_idx",
        "row_idx",
        col_idx=F.explode(F.sequence("block", block_end)),
        is_header=F.col("is_header"),
        cell_text=null_if_missing("text"),
    )


def find_table(
    df: DataFrame, html_col: str, headers: Sequence[str], table: int = 0
) -> DataFrame:
    """Match `headers` against the first row of the selected table on each page.

    Adds `n_tables`, sorted `missing_headers`, `body` (the values under the headers for each data
    row that has cells), and `problem`: 'no_html', 'no_table', 'bad_header' or null.
    """
    list_type = pa.list_(pa.string())
    result_type = pa.struct(
        {
            "n_tables": pa.int32(),
            "missing_headers": list_type,
            "body": pa.list_(list_type),
        }
    )

    @F.arrow_udf(from_arrow_type(result_type))
    def extract_table(pages: pa.Array) -> pa.Array:
        results = (
            extract_columns_by_header(page.as_py() or "", table, headers)
            for page in pages
        )
        return pa.array(results, result_type, size=len(pages))

    html = named(html_col)
    problem_rules = [
        (html.isNull() | (html == ""), "no_html"),
        (F.col("n_tables") <= table, "no_table"),
        (F.array_size("missing_headers") > 0, "bad_header"),
    ]
    parsed = unwrap_struct(select_once(df, "*", _found=extract_table(html)), "_found")
    return parsed.withColumn("problem", first_true(problem_rules))


def text_under(cells: Column, header_index: int) -> Column:
    """Return the text at `header_index` in a `find_table` body row, or null if it is missing."""
    return null_if_missing(F.get(cells, header_index))


def html_tables(
    df: DataFrame,
    html_col: str,
    headers: Sequence[str],
    table: int = 0,
    on_error: OnError = "raise",
) -> DataFrame:
    """Explode one table per page into rows with a zero-based `row_pos` and a column per header.

    Columns are matched by header text, in any order. Short rows are padded with nulls.
    """
    source_cols = [name for name in df.columns if name != html_col]
    valid_body = F.when(F.col("problem").isNull(), F.col("body"))
    rows = find_table(df, html_col, headers, table).select(
        *source_cols,
        "problem",
        F.posexplode_outer(valid_body).alias("row_pos", "cells"),
    )
    values = [
        text_under(F.col("cells"), idx).alias(header)
        for idx, header in enumerate(headers)
    ]
    decoded = rows.select(*source_cols, "row_pos", *values, "problem")
    return handle_problems(decoded, source_cols, "row_pos", on_error)

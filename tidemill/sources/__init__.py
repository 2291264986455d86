"""Readers and decoders for landing tables, delimited text, JSON, HTML and URLs."""

from tidemill.sources.charsets import decode_responses
from tidemill.sources.delimited import (
    LineFormat,
    parse_delimited,
    read_delimited,
    read_lines,
    skip_bad_lines,
    split_lines,
    split_packed_record,
)
from tidemill.sources.fetch import FetchPolicy, fetch_urls, store_responses
from tidemill.sources.html_pages import find_table, html_tables, table_cells, text_under
from tidemill.sources.json_documents import (
    is_object,
    json_envelope,
    open_envelope,
    parse_json,
)
from tidemill.sources.json_schema import infer_records, members_by_shape
from tidemill.sources.problems import UnusableInputError, report_problems
from tidemill.sources.tables import SCHEMAS, load_table, read_table
from tidemill.sources.text_files import join_quoted_lines, read_numbered_lines

__all__ = [
    "SCHEMAS",
    "FetchPolicy",
    "LineFormat",
    "UnusableInputError",
    "decode_responses",
    "fetch_urls",
    "find_table",
    "html_tables",
    "infer_records",
    "is_object",
    "join_quoted_lines",
    "json_envelope",
    "load_table",
    "members_by_shape",
    "open_envelope",
    "parse_delimited",
    "parse_json",
    "read_delimited",
    "read_lines",
    "read_numbered_lines",
    "read_table",
    "report_problems",
    "skip_bad_lines",
    "split_lines",
    "split_packed_record",
    "store_responses",
    "table_cells",
    "text_under",
]

"""Sinks for CSV, partitioned Parquet, JSON, HTML and PDF output."""

from tidemill.sinks.documents import (
    render_html_pages,
    render_json_arrays,
    write_html_pages,
    write_json_arrays,
)
from tidemill.sinks.files import (
    JSON_OPTIONS,
    one_file_per_partition,
    read_csv,
    read_json_records,
    read_parquet,
    replacing_folders,
    write_csv,
    write_json_records,
    write_partitioned_parquet,
)
from tidemill.sinks.pdf import render_pdf_documents, write_pdf_documents

__all__ = [
    "JSON_OPTIONS",
    "one_file_per_partition",
    "read_csv",
    "read_json_records",
    "read_parquet",
    "render_html_pages",
    "render_json_arrays",
    "render_pdf_documents",
    "replacing_folders",
    "write_csv",
    "write_html_pages",
    "write_json_arrays",
    "write_json_records",
    "write_partitioned_parquet",
    "write_pdf_documents",
]

"""Web archives: a Spark data source that reads WARC files, and a job that writes them."""

from tidemill.llm.warc.archive import archive_pages, read_pages
from tidemill.llm.warc.source import WarcDataSource, read_warc

__all__ = ["WarcDataSource", "archive_pages", "read_pages", "read_warc"]

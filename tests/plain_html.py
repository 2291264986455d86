"""A simple, unoptimized reference parser for HTML tables, built on `html.parser`."""

import re
from html.parser import HTMLParser

from tidemill.functions.rules import MISSING_MARKERS
from tidemill.plans.banks.pages import BANK_HEADERS


class _TableParser(HTMLParser):
    """Collects the outermost tables as rows of cells, keeping a stack of the open elements."""

    def __init__(self):
        super().__init__()
        self.tables, self.open = [], []

    def _close_within_table(self, *stop_tags: str) -> None:
        while self.open[-1] not in ("table", *stop_tags):
            self.open.pop()

    def handle_starttag(self, tag, attrs):
        in_outermost_table = self.open.count("table") == 1
        if tag == "table" and "table" not in self.open:
            self.tables.append([])
        if tag in ("table", "script", "style") or (tag == "caption" and self.open):
            self.open.append(tag)
        elif tag == "tr" and self.open:
            self._close_within_table()
            self.open.append("tr")
            if in_outermost_table:
                self.tables[-1].append([])
        elif tag in ("td", "th") and self.open:
            self._close_within_table("tr")
            if self.open[-1] == "table":
                self.handle_starttag("tr", [])
            self.open.append("cell")
            if in_outermost_table:
                self.tables[-1][-1].append(
                    {"tag": tag, "text": ""} | dict(reversed(attrs))
                )

    def handle_endtag(self, tag):
        if tag in ("script", "style", "caption"):
            while self.open[-1:] == [tag]:
                self.open.pop()
        elif tag in ("td", "th") and self.open:
            self._close_within_table("tr")
        elif tag in ("tr", "table") and self.open:
            self._close_within_table()
            if tag == "table":
                self.open.pop()

    def handle_data(self, data):
        open_ignored_tags = {"script", "style", "caption"} & set(self.open)
        if self.open[:3] == ["table", "tr", "cell"] and not open_ignored_tags:
            self.tables[-1][-1][-1]["text"] += data


def parse_table_grids(
    html: str | None,
) -> list[dict[tuple[int, int], tuple[bool, str | None]]]:
    """Parse each outermost table into a mapping from (row, column) to (is_header, text)."""
    return [_build_grid(rows) for rows in parse_raw_tables(html)]


def parse_raw_tables(html: str | None) -> list[list[list[dict]]]:
    """Parse each outermost table into rows of cells with their `tag`, raw `text` and attributes."""
    parser = _TableParser()
    parser.feed(html or "")
    parser.close()
    return parser.tables


def _build_grid(rows: list[list[dict]]) -> dict:
    def parse_span(value: str | None) -> int:
        return max(1, int(value)) if value and value.isdecimal() else 1

    grid = {}
    for start_row, cells in enumerate(rows):
        for cell in cells:
            start_column = next(
                column
                for column in range(len(grid) + 1)
                if (start_row, column) not in grid
            )
            text = " ".join(cell["text"].split())
            content = (cell["tag"] == "th", None if text in MISSING_MARKERS else text)
            for row in range(
                start_row, min(len(rows), start_row + parse_span(cell.get("rowspan")))
            ):
                for column in range(
                    start_column, start_column + parse_span(cell.get("colspan"))
                ):
                    grid.setdefault((row, column), content)
    return grid


def header_columns(html: str | None) -> dict[str, int]:
    """Map each header in the first row of the first table to its leftmost column index."""
    cells = sorted((parse_table_grids(html) or [{}])[0].items(), reverse=True)
    return {text: column for (row, column), (_, text) in cells if row == 0}


def parse_banks(html: str | None) -> list[dict] | None:
    """Parse the bank rows of a page, or return None if a required header is missing."""
    columns = header_columns(html)
    if not set(BANK_HEADERS) <= set(columns):
        return None
    grid = parse_table_grids(html)[0]
    banks = [
        {
            name: grid.get((row, columns[header]), (False, None))[1]
            for header, name in BANK_HEADERS.items()
        }
        for row in sorted({row for row, _ in grid} - {0})
    ]
    for bank in banks:
        for name in ("cert", "fund"):
            bank[name] = (
                int(bank[name])
                if re.fullmatch("[0-9]{1,18}", bank[name] or "")
                else None
            )
    return banks

"""Parse the tables in a possibly malformed HTML page into rows of cells. Runs on the executors.

Only table structure is needed, so tags are tokenized with a single regex, which is several times
faster than building a DOM. A cell that spans columns is run-length encoded, so memory usage scales
with the page size rather than with the declared spans.
"""

import re
from collections.abc import Iterator, Sequence
from decimal import Decimal
from html import unescape

# A run of columns occupied by one cell: (start, exclusive stop, text, is_header).
Run = tuple[int, int, str, bool]

_REST_OF_TAG = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?+)*+(?:>|\Z)"""
_MARKUP = re.compile(
    rf"""<(?:
        (/?(?:table|caption|tr|td|th))(?![^\s/>])({_REST_OF_TAG})
      | (script|style)(?![^\s/>]){_REST_OF_TAG}.*?(?:</\3(?![^\s/>]){_REST_OF_TAG}|\Z)
      | /?[a-z]{_REST_OF_TAG}
      | !--.*?(?:-->|\Z)
      | [!?/][^>]*+(?:>|\Z)
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/>]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?"""
)
_POSITIVE_INTEGER = re.compile(r"\s*0*([1-9][0-9]*)\s*")
_LONG_REFERENCE = re.compile(r"&#([0-9]{9,})")


def parse_tables(html: str) -> list[list[list[Run]]]:
    """Return a page's top-level tables in source order, as rows of runs sorted left to right."""
    return [list(_expand_spans(rows)) for rows in _scan(html)]


def extract_columns_by_header(
    html: str, table: int, headers: Sequence[str]
) -> tuple[int, list, list]:
    """Extract the `headers` columns from one table, as (table count, missing headers, data rows).

    Spans are expanded only for the selected table. Its first row is the header, and duplicate
    headers resolve to the leftmost column. Rows with no cells are skipped. No rows are returned
    if any header is missing.
    """
    tables = _scan(html)
    rows = _expand_spans(tables[table] if table < len(tables) else [])
    index_by_header = {text: start for start, _, text, _ in reversed(next(rows, []))}
    if missing_headers := sorted(set(headers) - index_by_header.keys()):
        return len(tables), missing_headers, []
    columns = [index_by_header[text] for text in headers]
    return len(tables), [], [_texts_at(runs, columns) for runs in rows if runs]


def _texts_at(runs: list[Run], columns: list[int]) -> list[str | None]:
    if runs[-1][1] == len(runs):
        return [runs[idx][2] if idx < len(runs) else None for idx in columns]
    return [
        next((run[2] for run in runs if run[0] <= idx < run[1]), None)
        for idx in columns
    ]


def _decode_entities(text: str) -> str:
    # Truncate long numeric references to stay within Python's int conversion limit. Eight
    # significant digits are already outside the Unicode range.
    return unescape(
        _LONG_REFERENCE.sub(lambda match: f"&#0{match[1].lstrip('0')[:8]}", text)
    )


def _scan(html: str) -> list[list[list[tuple]]]:
    """Parse tables into rows of (tag, attributes, text chunks). Nested tables become cell text."""
    tables, row, chunks = [], None, None
    depth = caption_depth = 0
    tokens = _MARKUP.split(html)
    for tag, attributes, text in zip(tokens[1::4], tokens[2::4], tokens[4::4]):
        tag = tag and tag.lower()
        if tag == "table":
            depth += 1
            if depth == 1:
                tables.append([])
        elif tag == "caption":
            caption_depth = caption_depth or depth
        elif tag and depth:
            if caption_depth == depth:
                caption_depth = 0
            if depth == 1 and tag != "/caption":
                chunks = [] if tag in ("td", "th") else None
                if tag == "tr" or (row is None and chunks is not None):
                    tables[-1].append(row := [])
                if chunks is not None:
                    row.append((tag, attributes, chunks))
                elif tag in ("/tr", "/table"):
                    row = None
            if tag == "/table":
                depth -= 1
        if text and chunks is not None and not caption_depth:
            chunks.append(_decode_entities(text) if "&" in text else text)
    return tables


def _expand_spans(rows: list[list[tuple]]) -> Iterator[list[Run]]:
    """Place each cell in its row's next free column and apply its colspan and rowspan."""
    active_spans: list[tuple[int, Run]] = []
    for row_idx, cells in enumerate(rows):
        runs, col_start = [], 0
        active_spans = [
            (row_stop, run) for row_stop, run in active_spans if row_stop > row_idx
        ]
        for _, run in active_spans:
            _insert_run(runs, run)
        for tag, attributes, chunks in cells:
            if runs and runs[-1][1] > col_start:
                for start, stop, _, _ in runs:
                    col_start = stop if start <= col_start < stop else col_start
            has_span = "span" in attributes.lower()
            col_stop = col_start + (
                _parse_span(attributes, "colspan") if has_span else 1
            )
            run = (col_start, col_stop, " ".join("".join(chunks).split()), tag == "th")
            _insert_run(runs, run)
            if has_span:
                active_spans.append((row_idx + _parse_span(attributes, "rowspan"), run))
            col_start = col_stop
        yield runs


def _insert_run(runs: list[Run], run: Run) -> None:
    """Insert the parts of `run` that don't overlap existing runs, keeping `runs` sorted."""
    if not runs or runs[-1][1] <= run[0]:
        runs.append(run)
        return
    start, stop, *cell = run
    gaps = zip(
        [start, *(other[1] for other in runs)], [*(other[0] for other in runs), stop]
    )
    parts = [(max(low, start), min(high, stop), *cell) for low, high in gaps]
    runs[:] = sorted([*runs, *(part for part in parts if part[0] < part[1])])


def _parse_span(attributes: str, attribute_name: str) -> int:
    for name, *values in _ATTRIBUTE.findall(attributes):
        if name.lower() == attribute_name:
            match = _POSITIVE_INTEGER.fullmatch("".join(values))
            return int(Decimal(match[1])) if match else 1
    return 1

"""Striped tables as printable PDF documents of bounded size.

A table in one of the fonts that every reader has takes only a few drawing commands, all plain
ASCII. They are put together with string functions, so no converter is needed on the executors.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.base import named
from tidemill.sinks.documents import batch_rows

# Landscape A4 in points, set in Courier, whose characters are all 0.6 of the font size wide.
_SHEET_WIDTH = 842
_SHEET_HEIGHT = 595
_MARGIN = 36
_FONT_SIZE, _ROW_HEIGHT, _PADDING = 9, 14, 4
_CHARACTER_WIDTH = 0.6 * _FONT_SIZE
_TABLE_WIDTH = _SHEET_WIDTH - 2 * _MARGIN
ROWS_PER_PDF_PAGE = (_SHEET_HEIGHT - 2 * _MARGIN) // _ROW_HEIGHT - 1

# The characters that the WinAnsi encoding has where Latin-1 has control codes, and their bytes.
_EXTRA_CHARACTERS = bytes(range(0x80, 0xA0)).decode("cp1252", errors="ignore")
_EXTRA_BYTES = _EXTRA_CHARACTERS.encode("cp1252").decode("latin-1")
_UNPRINTABLE = rf"[^\x20-\x7e\xa0-\xff{_EXTRA_CHARACTERS}]"

# Objects 1 and 2 describe the document. Each sheet then has one object, and one for its drawing.
_HEADER = "%PDF-1.4\n"
_CATALOG = "<</Type/Catalog/Pages 2 0 R>>"
_PAGE_TREE = (
    f"<</Type/Pages/Count %d/Kids[%s]/MediaBox[0 0 {_SHEET_WIDTH} {_SHEET_HEIGHT}]/Resources"
    "<</Font<</F<</Type/Font/Subtype/Type1/BaseFont/Courier/Encoding/WinAnsiEncoding>>>>>>>>"
)
_PAGE_OBJECT = "<</Type/Page/Parent 2 0 R/Contents %d 0 R>>"
_CONTENT_STREAM = "<</Length %d>>\nstream\n%s\nendstream"
_TRAILER = "xref\n0 %d\n0000000000 65535 f \n%strailer\n<</Size %d/Root 1 0 R>>\nstartxref\n%d\n%%%%EOF"


def render_pdf_documents(
    df: DataFrame, widths: Mapping[str, float], sheets_per_document: int = 50
) -> DataFrame:
    """Render rows that have a `row_idx` and a `row_style` as `document_no`, `n_rows` and `pdf`.

    `widths` names the columns to show and their relative widths. Every sheet repeats the header.
    A long value is narrowed to fit, never cut. A character that the font lacks prints as its
    code point, such as <U+0141>.
    """
    header = _draw_row(
        {name: F.lit(name) for name in widths}, widths, F.lit(0), F.lit("#fff")
    )
    texts = {name: named(name).cast("string") for name in widths}
    row = _draw_row(
        texts, widths, F.col("row_idx") % ROWS_PER_PDF_PAGE + 1, F.col("row_style")
    )
    bundles = batch_rows(
        df, [], "row_idx", sheets_per_document * ROWS_PER_PDF_PAGE, row, "row_idx"
    )

    def sheet_objects(sheet: Column) -> Column:
        rows = F.slice("items", sheet * ROWS_PER_PDF_PAGE + 1, ROWS_PER_PDF_PAGE)
        drawing = F.concat_ws("\n", header, rows)
        described = F.format_string(_PAGE_OBJECT, 2 * sheet + 4)
        return F.array(
            described, F.format_string(_CONTENT_STREAM, F.length(drawing), drawing)
        )

    sheets = F.sequence(
        F.lit(0), F.ceil(F.col("n_items") / ROWS_PER_PDF_PAGE).cast("int") - 1
    )
    links = F.transform(sheets, lambda sheet: F.format_string("%d 0 R", 2 * sheet + 3))
    sheet_list = F.format_string(
        _PAGE_TREE, F.array_size(sheets), F.array_join(links, " ")
    )
    bodies = F.concat(
        F.array(F.lit(_CATALOG), sheet_list),
        F.flatten(F.transform(sheets, sheet_objects)),
    )
    objects = F.transform(
        bodies, lambda body, at: F.format_string("%d 0 obj\n%s\nendobj\n", at + 1, body)
    )
    return (
        bundles.withColumn("objects", objects)
        .select("bundle", "n_items", _with_xref_table(F.col("objects")))
        .toDF("document_no", "n_rows", "pdf")
    )


def write_pdf_documents(documents: DataFrame, path: str) -> None:
    """Write rendered documents as `.pdf` files in one folder, in order, replacing earlier ones.

    They are read twice, so store them first.
    """
    lines = F.split("pdf", "\n")
    # All documents but the last are full and equally many lines long, so each fills one file.
    (n_lines,) = documents.agg(F.max(F.array_size(lines))).first()
    in_order = (
        documents.select("document_no", F.posexplode(lines).alias("line_no", "line"))
        .sortWithinPartitions("document_no", "line_no")
        .select("line")
    )
    # Only the CSV writer can choose the file ending, and no line has anything that it would quote.
    verbatim = {"extension": "pdf", "ignoreTrailingWhiteSpace": "false"}
    in_order.write.options(**verbatim, maxRecordsPerFile=n_lines or 0).csv(
        path, mode="overwrite"
    )


def _draw_row(
    texts: Mapping[str, Column],
    widths: Mapping[str, float],
    line: Column,
    style: Column,
) -> Column:
    """The commands that paint one line of a sheet in the style's colour and print its texts."""
    bottom = _SHEET_HEIGHT - _MARGIN - (line + 1) * _ROW_HEIGHT
    colour = F.regexp_replace(
        F.substring_index(style, "#", -1), "^(.)(.)(.)$", "$1$1$2$2$3$3"
    )
    channels = [
        F.conv(colour.substr(at, 2), 16, 10).cast("int") / 255 for at in (1, 3, 5)
    ]
    background = f"%.3f %.3f %.3f rg {_MARGIN} %d {_TABLE_WIDTH} {_ROW_HEIGHT} re f 0 g"
    commands = [F.format_string(background, *channels, bottom)]
    left = _MARGIN
    for name, text in texts.items():
        width = _TABLE_WIDTH * widths[name] / sum(widths.values())
        one_line = F.regexp_replace(F.coalesce(text, F.lit("")), r"\s", " ")
        printable = F.translate(
            _escape_unprintable(one_line), _EXTRA_CHARACTERS, _EXTRA_BYTES
        )
        room = (width - 2 * _PADDING) / _CHARACTER_WIDTH
        percent = 100 * room / F.greatest(F.length(printable), F.lit(room))
        cell = f"BT /F {_FONT_SIZE} Tf %.3f Tz {left + _PADDING:.1f} %d Td <%s> Tj ET"
        encoded = F.hex(F.encode(printable, "ISO-8859-1"))
        commands.append(F.format_string(cell, percent, bottom + _PADDING, encoded))
        left += width
    return F.concat_ws(" ", *commands)


def _escape_unprintable(text: Column) -> Column:
    def shown(character: Column) -> Column:
        code_point = F.format_string("<U+%04X>", F.ascii(character))
        return F.when(character.rlike(_UNPRINTABLE), code_point).otherwise(character)

    escaped = F.array_join(F.transform(F.split(text, ""), shown), "")
    return F.when(text.rlike(_UNPRINTABLE), escaped).otherwise(text)


def _with_xref_table(objects: Column) -> Column:
    """The whole file: its objects, followed by the table of their byte offsets."""
    sizes = F.transform(objects, lambda one: F.octet_length(one))

    def offset_after(count: Column) -> Column:
        return F.aggregate(
            F.slice(sizes, 1, count), F.lit(len(_HEADER)), lambda a, b: a + b
        )

    entries = F.transform(
        sizes, lambda _, at: F.format_string("%010d 00000 n \n", offset_after(at))
    )
    n = F.array_size(objects)
    trailer = F.format_string(
        _TRAILER, n + 1, F.array_join(entries, ""), n + 1, offset_after(n)
    )
    return F.concat(F.lit(_HEADER), F.array_join(objects, ""), trailer)

"""Test PDF output by parsing it as a viewer does, from the xref table at the end of the file."""

import re

from tests.support import list_data_files, collect_sorted_rows, run_sql
from tidemill.operators import stripe_rows
from tidemill.plans.banks import queries, queries_sql
from tidemill.plans.banks.report import DISPLAY_COLUMNS
from tidemill.sinks import render_pdf_documents, write_pdf_documents
from tidemill.sinks.pdf import ROWS_PER_PDF_PAGE


def parse_pdf_pages(pdf: str) -> list[list[tuple[float, list[str]]]]:
    """Return the rows of each page as (grey level, cell texts) tuples."""
    assert pdf.isascii() and pdf.startswith("%PDF-") and pdf.endswith("%%EOF")
    xref = pdf[int(pdf.split()[-2]) :]
    assert xref.startswith("xref")
    objects = {}
    for object_id, offset in enumerate(re.findall(r"(\d{10}) 00000 n \n", xref), 1):
        match = re.match(rf"(?s){object_id} 0 obj\n(.*?)\nendobj", pdf[int(offset) :])
        objects[str(object_id)] = match[1]

    pages = []
    for page_id in re.findall(r"(\d+) 0 R", objects["2"]):
        stream = objects[re.search(r"/Contents (\d+)", objects[page_id])[1]]
        length, content = re.match(
            r"(?s)<</Length (\d+)>>\nstream\n(.*)\nendstream", stream
        ).groups()
        assert int(length) == len(content)
        pages.append(
            [(float(line[:5]), _extract_texts(line)) for line in content.split("\n")]
        )
    return pages


def _extract_texts(line: str) -> list[str]:
    return [
        bytes.fromhex(text).decode("cp1252") for text in re.findall(r"<(\w*)> Tj", line)
    ]


def test_bank_report_pdf(spark, data_dir):
    def format_cell(value) -> str:
        text = "" if value is None else re.sub(r"[\t\r\n]", " ", str(value))
        return "".join(
            c if c.encode("cp1252", "ignore") else f"<U+{ord(c):04X}>" for c in text
        )

    documents = collect_sorted_rows(queries.bank_report_pdf(spark, data_dir))
    pages = [page for *_, pdf in documents for page in parse_pdf_pages(pdf)]
    assert all(page[0] == (1.0, ["row_idx", *DISPLAY_COLUMNS]) for page in pages)
    assert [line for page in pages for line in page[1:]] == [
        (1.0 if index % 2 else 0.8, [str(index), *map(format_cell, values[:5])])
        for index, _, *values in collect_sorted_rows(
            run_sql(data_dir, queries_sql.BANK_REPORT_SORTED)
        )
    ]


def test_documents_respect_page_limit_and_are_written_unchanged(spark, output):
    rows = stripe_rows(spark.range(20 * ROWS_PER_PDF_PAGE + 1).toDF("row_idx"))
    documents = render_pdf_documents(rows, {"row_idx": 1}, sheets_per_document=3)
    write_pdf_documents(documents, output)
    rendered = [pdf for *_, pdf in collect_sorted_rows(documents)]
    assert [len(parse_pdf_pages(pdf)) for pdf in rendered] == [3] * 7
    written = [(file.suffix, file.read_text()) for file in list_data_files(output)]
    assert written == [(".pdf", pdf + "\n") for pdf in rendered]


def test_preserves_cp1252_characters_and_escapes_others(spark):
    rows = stripe_rows(
        spark.createDataFrame([(0, "People’s € Łódź 😀\x81")], ["row_idx", "name"])
    )
    ((*_, pdf),) = collect_sorted_rows(render_pdf_documents(rows, {"name": 1}))
    assert parse_pdf_pages(pdf)[0][1][1] == [
        "People’s € <U+0141>ód<U+017A> <U+1F600><U+0081>"
    ]

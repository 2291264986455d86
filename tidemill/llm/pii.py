"""Finding and masking personal data by expanding anchors.

One Aho-Corasick pass finds every at-sign, scheme, digit and identifier cue of a text. Only there
does a parser look for the bounds of an address or number, so plain prose costs that one pass.
"""

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.llm.frames import reads_columns
from tidemill.llm.pii_parsers import RULES
from tidemill.llm.tasks import slice_batches
from tidemill.llm.words import utf8
from tidemill.operators.columns import select_columns, select_once

Span = tuple[str, int, int]


@reads_columns("text")
def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add the `spans` of personal data in each whole `text`, and the `masked_text`.

    A span has a `kind`, a `start` and an exclusive `end`, in code points. Spans are ordered by
    kind, then start. The kinds are 'email', 'ip' (parts up to 255), 'card' (16 to 19 digits with
    a Luhn check) and 'phone' (a plus and 8 to 15 digits), then those that need a scheme or cue:
    'phone_link', 'login_url', 'iban', 'account', 'ssn', 'secret' and 'key'. Within a kind,
    candidates are leftmost and do not overlap, and no part of an invalid one is tried again.
    Spans of different kinds may overlap, and then share one mask such as '<EMAIL>'.

    Rows are read one by one without a shuffle, so repeated rows get the same spans and an empty
    table stays empty. A null text has no spans and stays null. Other columns pass through unless
    a result has their name.
    """

    @F.arrow_udf(
        "spans array<struct<kind: string, start: int, end: int>>, masked string"
    )
    def scan_for_pii(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = build_anchor_automaton()
        span_type = pa.struct(
            {"kind": pa.string(), "start": pa.int32(), "end": pa.int32()}
        )
        result_type = pa.struct({"spans": pa.list_(span_type), "masked": pa.string()})
        for batch in slice_batches(batches):
            results = []
            for raw_text in batch.to_pylist():
                text = raw_text.decode(errors="replace")
                spans = find_spans(text, automaton)
                results.append((spans, mask_spans(text, spans) if spans else None))
            yield pa.array(results, result_type)

    return select_columns(
        select_once(docs, "*", found=scan_for_pii(utf8("text"))),
        *docs.columns,
        "found.spans",
        masked_text=F.coalesce("found.masked", "text"),
    )


def build_anchor_automaton() -> ahocorasick.Automaton:
    """Build an Aho-Corasick automaton that maps each anchor to its length and rule index."""
    automaton = ahocorasick.Automaton()
    for rule_idx, (_, _, anchors) in enumerate(RULES):
        for anchor in anchors:
            automaton.add_word(anchor, (len(anchor), rule_idx))
    automaton.make_automaton()
    return automaton


def find_spans(text: str, automaton: ahocorasick.Automaton) -> list[Span]:
    """Return the valid PII spans in `text`, ordered by kind and start offset."""
    last_ends, matches = [0] * len(RULES), []
    for last_idx, (length, rule_idx) in automaton.iter(text):
        anchor_start = last_idx + 1 - length
        if anchor_start >= last_ends[rule_idx] and (
            candidate := RULES[rule_idx][1](
                text, anchor_start, last_idx + 1, last_ends[rule_idx]
            )
        ):
            start, last_ends[rule_idx], is_valid = candidate
            if is_valid:
                matches.append((rule_idx, start, last_ends[rule_idx]))
    return [
        (RULES[rule_idx][0], start, end) for rule_idx, start, end in sorted(matches)
    ]


def mask_spans(text: str, spans: list[Span]) -> str:
    """Replace each group of overlapping spans with a placeholder for the first span's kind."""
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])

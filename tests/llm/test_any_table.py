"""Tests for all document operators: empty input, column name collisions and scratch cleanup."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import random_text, table
from tests.support import new_scratch_labels, collect_sorted_rows
from tidemill.functions.base import named
from tidemill.llm.line_dedup import remove_repeated_lines
from tidemill.llm.mixing import cyclic_weights, mix_sources
from tidemill.llm.near_dedup import find_near_duplicates
from tidemill.llm.pieces import encode_pieces
from tidemill.llm.pii import find_personal_data
from tidemill.llm.quality import judge_quality
from tidemill.llm.queries import BYTE_TOKENIZER, PIECE_MODEL
from tidemill.llm.substring_dedup import remove_repeated_substrings
from tidemill.llm.token_counts import count_tokens
from tidemill.llm.vocabularies import resolve_tokenizer_path

SCHEMA = "doc_id bigint, text string, source string"

# Name -> (operator, output column, expected value for the second of two identical texts).
OPERATORS = {
    "substrings": (remove_repeated_substrings, "n_removed", 20),
    "lines": (remove_repeated_lines, "n_removed_lines", 20),
    "near duplicates": (find_near_duplicates, "component_id", 1),
    "quality": (judge_quality, "kept", True),
    "personal data": (find_personal_data, "spans", []),
    "mixing": (lambda docs: mix_sources(docs, cyclic_weights(docs)), "taken", 20),
    "tokens": (
        lambda docs: count_tokens(docs, resolve_tokenizer_path(BYTE_TOKENIZER)),
        "n_tokens",
        None,
    ),
    "pieces": (
        lambda docs: encode_pieces(docs, resolve_tokenizer_path(PIECE_MODEL)),
        "ids",
        None,
    ),
}
INTERNAL_COLUMN_NAMES = [
    "variant",
    "cut",
    "found",
    "lines",
    "measures",
    "text_hash",
    "_kept0",
    "a.b`c",
]


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows(spark, name):
    operator, output_column, _ = OPERATORS[name]
    assert operator(table(spark, [], SCHEMA)).select(output_column).collect() == []


@pytest.mark.parametrize("name", OPERATORS)
def test_overwrites_output_columns_and_preserves_others(spark, name):
    operator, output_column, expected = OPERATORS[name]
    text = random_text(1, 20).replace(" ", "\n")
    extra_columns = {
        column: F.lit("mine")
        for column in [*INTERNAL_COLUMN_NAMES, output_column.upper()]
    }
    docs = table(spark, [(1, text, "a"), (2, text, "a")], SCHEMA).withColumns(
        extra_columns
    )
    with new_scratch_labels(spark) as remaining_tables:
        result_df = operator(docs)
    assert len(remaining_tables) <= 1
    assert output_column.upper() not in result_df.columns
    _, value, *passthrough_values = collect_sorted_rows(
        result_df.select("doc_id", output_column, *map(named, INTERNAL_COLUMN_NAMES))
    )[1]
    assert passthrough_values == ["mine"] * len(INTERNAL_COLUMN_NAMES)
    assert value == expected if expected is not None else value != "mine"

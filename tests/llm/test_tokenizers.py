"""Tests that token counts and SentencePiece IDs match the reference libraries."""

import json
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from tests.llm.corpora import EDGE_CASE_TEXTS, random_text, table
from tests.support import assert_same_rows, collect_sorted_rows
from tidemill.llm.pieces import Chunker, decode_pieces, encode_pieces
from tidemill.llm.queries import BYTE_TOKENIZER, PIECE_MODEL
from tidemill.llm.token_counts import TokenCounter, count_tokens, find_reachable_tokens
from tidemill.llm.vocabularies import resolve_tokenizer_path

FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u3000\u180e▁'.1é",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")
).map("".join)
TEXTS = [
    *EDGE_CASE_TEXTS * 2,
    *(random_text(seed, 200, 300) for seed in range(20)),
    random_text(1, 100_000),
]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def counter(library) -> TokenCounter:
    return TokenCounter(library.to_str(), find_reachable_tokens(library))


@pytest.fixture(scope="module")
def processor() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=resolve_tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module", params=[True, False], ids=["words", "whole texts"])
def chunker(request) -> Chunker:
    return Chunker(
        Path(resolve_tokenizer_path(PIECE_MODEL)).read_bytes(), request.param
    )


@settings(max_examples=1000, deadline=None)
@given(text=EDGE_CASE_TEXT_STRATEGY)
def test_token_count_matches_encoded_length(library, counter, text):
    assert counter.count(text) == len(library.encode(text, add_special_tokens=False))


def test_reachable_tokens_exclude_entries_that_bpe_merges_cannot_produce():
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "ab", "bc", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, [("a", "b"), ("b", "c"), ("a", "bc")]))
    assert find_reachable_tokens(tokenizer) == set(vocabulary) - {"abc"}


def test_count_tokens_loads_tokenizer_from_uri(spark, library):
    uri = Path(resolve_tokenizer_path(BYTE_TOKENIZER)).as_uri()
    counts_df = count_tokens(table(spark, enumerate(TEXTS)), uri).drop("text")
    assert_same_rows(
        counts_df,
        [
            (doc_id, len(library.encode(text or "")))
            for doc_id, text in enumerate(TEXTS)
        ],
    )


def test_rejects_tokenizer_with_unsupported_normalizer(spark, library, tmp_path):
    path = tmp_path / "lowering.json"
    config = json.loads(library.to_str()) | {"normalizer": {"type": "Lowercase"}}
    path.write_text(json.dumps(config))
    with pytest.raises(ValueError, match="normalizer"):
        count_tokens(table(spark, []), str(path))


@settings(max_examples=500, deadline=None)
@given(texts=st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=4))
def test_chunked_encoding_matches_full_text_encoding(processor, chunker, texts):
    cached_chunks = pa.array(["▁the".encode(), "▁".encode()])
    lookup_table = pa.table(
        {"chunk": cached_chunks, "ids": chunker.segment(cached_chunks)}
    )
    ids = chunker.encode(pa.array([text.encode() for text in texts]), lookup_table)
    assert ids.to_pylist() == processor.encode(texts)


@pytest.mark.parametrize("table_rows", [0, 100, 500_000])
def test_encode_and_decode_match_sentencepiece_for_any_lookup_table_size(
    spark, processor, table_rows
):
    model_path = resolve_tokenizer_path(PIECE_MODEL)
    docs_df = table(spark, enumerate(TEXTS))
    encoded_df = encode_pieces(
        docs_df, model_path, add_begin=not table_rows, table_rows=table_rows
    )
    ids_by_doc = processor.encode(
        [text or "" for text in TEXTS], add_bos=not table_rows, add_eos=True
    )
    expected = [
        (doc_id, token_ids, processor.decode(token_ids))
        for doc_id, token_ids in enumerate(ids_by_doc)
    ]
    assert_same_rows(decode_pieces(encoded_df, model_path).drop("text"), expected)


def test_invalid_ids_decode_to_null(spark):
    ids_df = table(
        spark, enumerate([None, [None], [-1], [32_000], []]), "at int, ids array<int>"
    )
    decoded = collect_sorted_rows(
        decode_pieces(ids_df, resolve_tokenizer_path(PIECE_MODEL)).drop("ids")
    )
    assert [text for _, text in decoded] == [None, None, None, None, ""]

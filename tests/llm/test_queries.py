"""Test the built-in queries on sample tables against SQL, brute force or reference libraries."""

import hashlib

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm import brute_force
from tests.support import assert_matches_sql, assert_same_rows, read_raw_rows
from tidemill.llm import __main__ as command_line
from tidemill.llm import queries, queries_sql
from tidemill.llm.vocabularies import resolve_tokenizer_path


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(larger_dir) -> list[tuple[int, str]]:
    return [
        (row["doc_id"], row["text"] or "")
        for row in read_raw_rows(larger_dir, "documents")
    ]


@pytest.mark.parametrize(
    "name", ["substring_dedup", "line_dedup", "nearest_embeddings"]
)
def test_query_matches_reference_sql(spark, larger_dir, name):
    result_df = getattr(queries, name)(spark, larger_dir)
    assert_matches_sql(result_df, larger_dir, getattr(queries_sql, name.upper()))


def test_personal_data(spark, larger_dir, texts):
    expected = []
    for doc_id, text in texts:
        spans = brute_force.expected_pii_spans(text)
        counts = [
            sum(span[0] == kind for span in spans) for kind in brute_force.BASE_PATTERNS
        ]
        expected.append(
            (doc_id, *counts, sha256(",".join("%s:%d:%d" % span for span in spans)))
        )
    assert_same_rows(queries.personal_data(spark, larger_dir).drop("spans"), expected)


def test_warc_round_trip(spark, larger_dir):
    first_page_ids, expected = {}, []
    pages = [
        (row["page_id"], row["html"] or "")
        for row in read_raw_rows(larger_dir, "pages")
    ]
    for page_id, html in sorted(pages):
        n_bytes = len(html.encode())
        original_id = (
            first_page_ids.setdefault(html, page_id) if n_bytes >= 100 else page_id
        )
        record_fields = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append((page_id, n_bytes, sha256(html), *record_fields))
    assert_same_rows(queries.warc_round_trip(spark, larger_dir), expected)


def test_token_counts(spark, larger_dir, texts):
    encode = Tokenizer.from_file(resolve_tokenizer_path(queries.BYTE_TOKENIZER)).encode
    sizes = [(doc_id, len(text.encode()), len(encode(text))) for doc_id, text in texts]
    expected = [(*row, row[-1] > 512) for row in sizes]
    assert_same_rows(queries.token_counts(spark, larger_dir), expected)


def test_near_duplicates(spark, larger_dir, texts):
    expected = brute_force.expected_duplicate_groups(texts, 85)
    assert_same_rows(queries.near_duplicates(spark, larger_dir), expected)


def test_piece_round_trip(spark, larger_dir, texts):
    processor = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(queries.PIECE_MODEL)
    )
    expected = []
    for doc_id, text in texts:
        ids = processor.encode(text, add_eos=True)
        digests = sha256(" ".join(map(str, ids))), sha256(processor.decode(ids))
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(queries.piece_round_trip(spark, larger_dir), expected)


def test_source_mix(spark, larger_dir):
    docs = read_raw_rows(larger_dir, "documents")
    targets = brute_force.expected_mix_targets(
        [(row["source"], row["text"]) for row in docs]
    )
    totals_df = (
        queries.source_mix(spark, larger_dir)
        .groupBy("source", "target")
        .agg(F.sum("taken"))
    )
    assert totals_df.count() == len(targets)
    for source, target, sampled_words in totals_df.collect():
        assert target == pytest.approx(
            targets[source]
        ) and sampled_words == pytest.approx(target, rel=0.01)


def test_quality_verdicts(spark, larger_dir, texts):
    metrics = [
        (doc_id, *brute_force.expected_quality_metrics(text)[:5])
        for doc_id, text in texts
    ]
    expected = [(*row, row[1] < 10 or 100 * row[5] > 20 * row[1]) for row in metrics]
    quality_df = queries.quality_verdicts(spark, larger_dir)
    assert_same_rows(quality_df.select(quality_df.columns[:7]), expected)
    assert quality_df.filter("kept AND base_failed").isEmpty()
    assert quality_df.filter("kept").count() > 0.8 * len(texts)


def test_cli_writes_query_result(spark, sample_dir, output, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    command_line.main(["quality_verdicts", "--input", sample_dir, "--output", output])
    written_df = spark.read.parquet(f"{output}/quality_verdicts")
    assert_same_rows(written_df, queries.quality_verdicts(spark, sample_dir))

"""Per-stage and end-to-end tests for the corpus pipeline."""

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_TEXTS, replace_random_words, random_text, table
from tests.support import new_scratch_labels
from tidemill.llm.frames import settle

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def apply_stages(spark, docs) -> list[list]:
    results = []
    for name, stage in corpus_pipeline.STAGES:
        docs = settle(stage(spark, docs, "unused"), name)
        results.append(docs.collect())
    return results


def test_each_stage_is_applied_and_retains_clean_documents(spark):
    footer = "\n".join(random_text(seed, 6) for seed in (90, 91, 92))
    texts = {
        1: f"{random_text(1, 50)}\n{footer}",
        2: f"{random_text(2, 50)}\n{footer}",
        3: footer,
        4: random_text(4, 200),
        5: replace_random_words(random_text(4, 200), 3, 0),
        6: "spam and eggs " * 50,
        7: random_text(7, 50_000),
        None: random_text(8, 30),
    }
    rows = [
        (doc_id, text, None, "b" if doc_id == 7 else None, len(text))
        for doc_id, text in texts.items()
    ]
    rows += [
        rows[0],
        *((100 + doc_id, text) for doc_id, text in enumerate(EDGE_CASE_TEXTS[:5])),
    ]
    extra_columns = {
        name: F.lit("mine") for name in ("kept", "size", "copies", "n_lines", "variant")
    }
    docs = table(spark, rows, SCHEMA).withColumns(extra_columns)
    filtered, line_deduped, near_deduped, mixed, encoded = results = apply_stages(
        spark, docs
    )

    assert {row.doc_id for row in filtered} == {1, 2, 3, 4, 5, 7, None}
    assert {row.doc_id: row.text for row in line_deduped} == {
        doc_id: random_text(2, 50) if doc_id == 2 else texts[doc_id]
        for doc_id in (1, 2, 4, 5, 7, None)
    }
    assert all(row.n_chars == len(row.text) for row in line_deduped)
    assert {row.doc_id for row in near_deduped} == {1, 2, 4, 7, None} and len(
        near_deduped
    ) == 5
    assert [row.doc_id for row in mixed].count(2) == 3
    assert len(encoded) == len(mixed) and all(row.is_lossless for row in encoded)
    assert all(list(result[0].asDict()) == docs.columns for result in results[:-1])
    assert all(row[name] == "mine" for row in encoded for name in extra_columns)


def test_dedup_lines_keeps_first_occurrence_of_long_and_frequent_lines(spark):
    long_line = random_text(90, 51)
    frequent_line = random_text(91, 4)
    unique_texts = [random_text(seed, 80) for seed in range(7)]
    texts = [
        f"{text}\n{long_line if i < 2 else frequent_line}"
        for i, text in enumerate(unique_texts)
    ]
    rows = [
        (i, text, None, None, len(text)) for i, text in enumerate([*texts, long_line])
    ]
    actual = corpus_pipeline.dedup_lines(
        spark, table(spark, rows, SCHEMA), "unused"
    ).collect()
    expected = dict(enumerate([texts[0], unique_texts[1], texts[2], *unique_texts[3:]]))
    assert {row.doc_id: row.text for row in actual} == expected
    assert all(row.n_chars == len(row.text) for row in actual)


def test_all_stages_handle_empty_corpus(spark):
    assert apply_stages(spark, table(spark, [], SCHEMA)) == [[]] * 5


def test_end_to_end_run_tokenizes_most_sample_documents(spark, sample_dir):
    n_docs = spark.read.parquet(f"{sample_dir}/documents.parquet").count()
    with new_scratch_labels(spark) as remaining_tables:
        corpus_df = corpus_pipeline.run(spark, sample_dir)
    assert remaining_tables == ["sentencepiece"]
    assert (
        corpus_df.filter("is_lossless AND n_tokens > 10").count()
        == corpus_df.count()
        > n_docs / 2
    )

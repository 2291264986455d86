"""From raw documents to a weighted, deduplicated and tokenized training corpus.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT

Each stage takes a SparkSession, the previous stage's output, and the input data directory.
All stages except the last preserve the input columns and keep `n_chars` in sync with the text.
See each stage's operator for how it handles nulls, duplicate rows and extra columns.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.llm.frames import reads_columns, materialize_steps
from tidemill.llm.line_dedup import remove_repeated_passages
from tidemill.llm.minhash import SimilarityConfig
from tidemill.llm.mixing import cyclic_weights, mix_sources, repeat_rows
from tidemill.llm.near_dedup import drop_near_duplicates
from tidemill.llm.pieces import encode_pieces
from tidemill.llm.quality import judge_quality
from tidemill.llm.queries import PIECE_MODEL, load_documents
from tidemill.llm.vocabularies import resolve_tokenizer_path
from tidemill.llm.words import text_or_empty
from tidemill.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""

    @reads_columns("text")
    def apply_quality_rules(df: DataFrame) -> DataFrame:
        return judge_quality(df).filter("kept").select(*df.columns)

    return apply_quality_rules(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long or frequent line sequences, and drop documents left with no lines."""

    @reads_columns("doc_id", "text", "n_chars")
    def dedup_passages(df: DataFrame) -> DataFrame:
        is_unchanged = F.col("n_removed_lines") == 0
        n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
        return (
            remove_repeated_passages(df)
            .filter(is_unchanged | (F.col("n_removed_lines") < F.col("n_lines")))
            .withColumn("n_chars", n_chars)
            .select(*df.columns)
        )

    return dedup_passages(docs)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest `doc_id` of each group of near duplicates, at a similarity of 0.8, once."""
    return drop_near_duplicates(docs, SimilarityConfig(threshold=0.8, shingle_words=5))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to source weights cycling through 1, 2, 3. Copies keep their `doc_id`."""

    @reads_columns("doc_id", "source", "text")
    def resample(df: DataFrame) -> DataFrame:
        mixed_df = mix_sources(
            df, cyclic_weights(df, (1, 2, 3)), share=1.0, max_passes=3
        )
        return repeat_rows(mixed_df).select(*df.columns)

    return resample(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with its SentencePiece `ids` and `n_tokens`.

    `is_lossless` is true if the ids decode to the original text. Null text is treated as empty.
    """
    encoded_df = encode_pieces(
        docs, resolve_tokenizer_path(PIECE_MODEL), round_trip=True
    )
    summary_columns = {
        "n_tokens": F.array_size("ids").cast("bigint"),
        "is_lossless": F.col("decoded_text") == text_or_empty("text"),
    }
    return encoded_df.withColumns(summary_columns).drop("text", "decoded_text")


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("minhash_near_dedup", dedup_documents),
    ("source_mixing", mix),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each output as Parquet in the shared directory.

    Each output is deleted once the next is written, so at most two exist at a time.
    """
    steps = [(name, partial(stage, spark, sf_dir=sf_dir)) for name, stage in STAGES]
    return materialize_steps(load_documents(spark, sf_dir), steps)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the tokenized corpus")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()

"""Queries that run each corpus operator on a full table with production settings.

Each query takes a Spark session and a data directory. It returns one compact row per document, with
hashes in place of texts and id lists, so that two runs can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.llm.line_dedup import remove_repeated_passages
from tidemill.llm.minhash import SimilarityConfig
from tidemill.llm.mixing import cyclic_weights, mix_sources
from tidemill.llm.near_dedup import find_near_duplicates
from tidemill.llm.pieces import encode_pieces
from tidemill.llm.pii import find_personal_data
from tidemill.llm.quality import judge_quality
from tidemill.llm.search import quantize, top_inner_products
from tidemill.llm.substring_dedup import remove_repeated_substrings
from tidemill.llm.token_counts import count_tokens
from tidemill.llm.vocabularies import resolve_tokenizer_path
from tidemill.llm.warc import archive_pages, read_pages
from tidemill.llm.words import normalize_whitespace, utf8
from tidemill.operators.columns import select_columns
from tidemill.storage.scratch import create_scratch_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 512

# PII kinds detected by format alone, without a keyword.
_BASE_KINDS = ("email", "ip", "card", "phone")


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the corpus, with columns `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_documents(spark, data_dir).select("doc_id", "text")


def _sha256(text: Column | str) -> Column:
    return F.sha2(utf8(text), 256)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove word 13-grams seen in earlier documents; return word counts and a hash of the rest."""
    deduplicated = remove_repeated_substrings(
        _load_texts(spark, data_dir), min_words=13
    )
    kept_sha256 = _sha256(normalize_whitespace("text"))
    return select_columns(
        deduplicated, "doc_id", "n_words", "n_removed", kept_sha256=kept_sha256
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's email, IP address, card and phone counts, plus all its PII spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column | str) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return select_columns(
        find_personal_data(_load_texts(spark, data_dir)),
        "doc_id",
        **{
            f"n_{kind}": F.array_size(filter_spans(kind)).cast("bigint")
            for kind in _BASE_KINDS
        },
        base_sha256=_sha256(serialize_spans(filter_spans(*_BASE_KINDS))),
        spans=serialize_spans("spans"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC files, with duplicate payloads as revisit records, and read them back."""
    archive_dir = create_scratch_folder(spark, "archives")
    archive_pages(spark.read.parquet(f"{data_dir}/pages.parquet"), archive_dir)
    restored = read_pages(spark, archive_dir)
    return restored.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag those exceeding a 512-token context window."""
    with_counts = count_tokens(
        _load_texts(spark, data_dir), resolve_tokenizer_path(BYTE_TOKENIZER, tokenizers)
    )
    return with_counts.select(
        "doc_id",
        F.length(utf8("text")).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near duplicates at a similarity of 0.85, and whether it is kept."""
    return find_near_duplicates(
        _load_texts(spark, data_dir), SimilarityConfig(threshold=0.85)
    ).drop("text")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 other embeddings by quantized inner product for every 100th embedding."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    vectors = select_columns(
        embeddings, "vec_id", vector=quantize("embedding", scale=1024)
    )
    return top_inner_products(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and hashes of its ids and decoded text."""
    model_path = resolve_tokenizer_path(PIECE_MODEL, tokenizers)
    return select_columns(
        encode_pieces(_load_texts(spark, data_dir), model_path, round_trip=True),
        "doc_id",
        n_tokens=F.array_size("ids").cast("bigint"),
        ids_sha256=_sha256(F.array_join(F.col("ids").cast("array<string>"), " ")),
        decoded_sha256=_sha256("decoded_text"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long or frequent line sequences, keeping the first occurrence of each."""
    deduplicated = remove_repeated_passages(_load_texts(spark, data_dir))
    return deduplicated.select("doc_id", "n_lines", "n_removed_lines", "text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words sampled per document, with cyclic source weights 1, 2, 3 and up to 3 passes."""
    docs = load_documents(spark, data_dir)
    mixed = mix_sources(docs, cyclic_weights(docs, (1, 2, 3)), share=1.0, max_passes=3)
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter.

    `base_failed` flags documents that are too short or have over 20% of their words in repeats.
    """
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit(["too_short", "repeated_words"])
    )
    return judge_quality(_load_texts(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        *("kept", "repeat_chars", "longest_repeat"),
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )

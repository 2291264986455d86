"""Small test corpora and helpers to build them. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "  Two   words\n\n",
    "no\u00a0break\u2003spaces\x1cand\x85separators stay\u2028inside",
    "nul\x00byte \ufffd 😀 e\u0301 ﬁ İ ΣΟΦΟΣ 漢字かな ١٢٣",
    "it's they'll I'D ''s 12'3 a.b,c!?  \n \tx",
    "<|endoftext|> a<|endoftext|><|endoftext|>  b <s></s><unk> <0x0A>",
    "▁marked▁▁words ▁ " + " " * 40 + "end▁",
    "x" * 5000,
]


def random_text(seed: int, n_words: int, vocabulary: int = 100_000) -> str:
    """Generate random words. The default vocabulary size avoids accidental repeated n-grams."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Replace `n_edits` randomly chosen words in `text` with new ones."""
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def assign_random_ids(texts: list, seed: int = 0) -> list[tuple]:
    """Return (doc_id, text) pairs with sparse, unordered ids that may be positive or negative."""
    return list(
        zip(random.Random(seed).sample(range(-(2**40), 2**40), len(texts)), texts)
    )


def table(
    spark: SparkSession, rows, schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Create a DataFrame with three partitions from tuples."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema)
    ).repartition(3)

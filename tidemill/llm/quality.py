"""Rule-based quality filtering, with repetition metrics computed from a word-level suffix array."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.rules import names_that_hold
from tidemill.llm.frames import reads_columns
from tidemill.llm.suffix_array import find_maximal_repeats
from tidemill.llm.tasks import slice_batches
from tidemill.llm.words import text_or_empty
from tidemill.operators.columns import select_once

# Characters that are rare in prose and frequent in markup and spam.
_SYMBOLS = b"#*$%&|<>"

_METRICS_SCHEMA = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,
    n_repeat_words bigint, repeat_chars bigint, longest_repeat bigint"""


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds. A repeat must be at least `repeat_words` words long."""

    repeat_words: int = 5
    min_words: int = 10
    max_repeat_word_percent: int = 20
    max_repeat_char_percent: int = 20
    max_longest_repeat: int = 200
    max_symbol_percent: int = 10

    def failures(self) -> dict[str, Column]:
        """Map each rule name to its failure condition on the metric columns."""

        def exceeds_percent(numerator: str, percent: int, denominator: str) -> Column:
            return 100 * F.col(numerator) > percent * F.col(denominator)

        return {
            "too_short": F.col("n_words") < self.min_words,
            "repeated_words": exceeds_percent(
                "n_repeat_words", self.max_repeat_word_percent, "n_words"
            ),
            "repeated_chars": exceeds_percent(
                "repeat_chars", self.max_repeat_char_percent, "word_chars"
            ),
            "long_repeat": F.col("longest_repeat") > self.max_longest_repeat,
            "symbols": exceeds_percent(
                "n_symbols", self.max_symbol_percent, "word_chars"
            ),
        }


@reads_columns("text")
def judge_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add quality metrics, the names of `failed_rules` and a `kept` flag for each full `text`.

    The metrics are `n_words`, `word_chars` (code points in words), `n_symbols`, `n_dup_lines`
    (non-blank lines that duplicate an earlier line), `n_repeat_words` and `repeat_chars` (words
    and their code points within any repeat, including first occurrences) and `longest_repeat` (in
    words; 0 if there are no repeats). Occurrences of a repeat may overlap.

    Rows are evaluated independently, without a shuffle, so duplicate rows get the same result and
    empty input gives empty output. A null text has no words and is too short. Memory usage scales
    with the longest text. Other columns are preserved unless they share a name with an output column.
    """
    repeat_words = rules.repeat_words
    if repeat_words < 1:
        raise ValueError(f"a repeat needs at least one word, not {repeat_words}")

    @F.arrow_udf(_METRICS_SCHEMA)
    def compute_batch_metrics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            _compute_metrics(texts, repeat_words) for texts in slice_batches(batches)
        )

    with_metrics = select_once(
        docs, "*", measures=compute_batch_metrics(text_or_empty("text"))
    )
    return (
        with_metrics.select(*docs.columns, "measures.*")
        .withColumn("failed_rules", names_that_hold(rules.failures()))
        .withColumn("kept", F.array_size("failed_rules") == 0)
    )


def _compute_metrics(texts: pa.Array, repeat_words: int) -> pa.StructArray:
    """Compute batch metrics with one suffix array, using a separate alphabet and sentinel per text."""
    tokens = pc.ascii_split_whitespace(texts)
    dict_encoded = tokens.flatten().dictionary_encode()
    word_ids = dict_encoded.indices.to_numpy()
    is_word = pc.binary_length(dict_encoded.dictionary).to_numpy()[word_ids] > 0
    word_ids = word_ids[is_word]
    word_to_doc = pc.list_parent_indices(tokens).to_numpy()[is_word]
    word_lengths = pc.utf8_length(dict_encoded.dictionary).to_numpy()[word_ids]

    def sum_by_doc(values: np.ndarray | None) -> np.ndarray:
        return np.bincount(word_to_doc, values, len(texts)).astype(np.int64)

    n_words = sum_by_doc(None)
    position_to_doc = np.repeat(np.arange(len(texts)), n_words + 1)
    word_positions = np.arange(len(word_to_doc)) + word_to_doc
    sequence = position_to_doc * (len(dict_encoded.dictionary) + 1)
    sequence[word_positions] += word_ids + 1
    starts, lengths = find_maximal_repeats(sequence, repeat_words)

    repeat_ends = np.zeros(len(sequence), np.int64)
    repeat_ends[starts] = starts + lengths
    in_repeat = np.maximum.accumulate(repeat_ends)[word_positions] > word_positions
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, position_to_doc[starts], lengths)

    raw_texts = texts.cast(pa.large_binary()).to_pylist()
    metrics = {
        "n_words": n_words,
        "word_chars": sum_by_doc(word_lengths),
        "n_symbols": [
            len(text) - len(text.translate(None, _SYMBOLS)) for text in raw_texts
        ],
        "n_dup_lines": [_count_repeated_lines(text) for text in raw_texts],
        "n_repeat_words": sum_by_doc(in_repeat),
        "repeat_chars": sum_by_doc(in_repeat * word_lengths),
        "longest_repeat": longest_repeat,
    }
    return pa.record_batch(metrics).to_struct_array()


def _count_repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))

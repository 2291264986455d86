"""Exact token counts for a byte-level BPE tokenizer, without materializing the tokens.

Most pre-tokens in a corpus are already a single token. The vocabulary entries that encode to
exactly one token are precomputed before any text is read. These count as one, and BPE merges run
only on the remaining pre-tokens.
"""

import json
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemill.functions.base import ColumnOrName
from tidemill.llm.frames import reads_columns
from tidemill.llm.tasks import slice_batches
from tidemill.llm.vocabularies import read_tokenizer_file
from tidemill.llm.words import utf8
from tidemill.operators.columns import select_once

# A space followed by a non-whitespace character always starts a byte-level pre-token, so the
# segments between such spaces can be counted independently.
_SEGMENT_START = re.compile(r" (?=\S)")

# Each task caches counts for this many short segments (about 60 MB), then clears the cache.
_MAX_CACHED_SEGMENTS = 600_000
_MAX_CACHED_SEGMENT_LENGTH = 40


@reads_columns("text")
def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add `n_tokens`, the token count of each full `text` for a byte-level BPE `tokenizer.json`.

    Counts match the tokenizers library with no BOS/EOS tokens, truncation or padding. As in that
    library, a special token's string in the text counts as one token. Raises ValueError if the
    tokenizer normalises text or uses a different pre-tokenization.

    Rows are counted independently without a shuffle, so duplicates get the same count and empty
    input produces empty output. Null text counts as 0. Other columns pass through unless named
    `n_tokens`.
    """
    return select_once(
        docs,
        "*",
        n_tokens=make_token_count_udf(docs.sparkSession, tokenizer_path)("text"),
    )


def make_token_count_udf(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[ColumnOrName], Column]:
    """Create a UDF that counts the tokens in a text column. See `count_tokens` for semantics."""
    tokenizer_json = read_tokenizer_file(spark, tokenizer_path).decode()
    _require_plain_byte_level(json.loads(tokenizer_json))
    reachable_tokens = find_reachable_tokens(Tokenizer.from_str(tokenizer_json))
    tokenizer_broadcast = spark.sparkContext.broadcast(
        (tokenizer_json, reachable_tokens)
    )

    @F.arrow_udf("bigint")
    def token_count_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = None
        for texts in slice_batches(batches):
            counter = counter or TokenCounter(*tokenizer_broadcast.value)
            decoded = (raw.decode(errors="replace") for raw in texts.to_pylist())
            yield pa.array(map(counter.count, decoded), pa.int64())

    return lambda text: token_count_udf(utf8(text))


def find_reachable_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the vocabulary entries that BPE encodes as exactly one token.

    Vocabulary membership is not enough: higher-priority merges can split a string differently.
    """
    tokenize = tokenizer.model.tokenize
    vocab = tokenizer.get_vocab(with_added_tokens=False)
    return frozenset(token for token in vocab if len(tokenize(token)) == 1)


class TokenCounter:
    """Counts tokens per text, using a bounded cache of segment counts."""

    def __init__(self, tokenizer_json: str, reachable_tokens: frozenset[str]):
        tokenizer = Tokenizer.from_str(tokenizer_json)
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self._pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self._merge = tokenizer.model.tokenize
        self._whole = reachable_tokens
        self._known: dict[str, int] = {}

    def count(self, text: str) -> int:
        """Return the total number of tokens in `text`."""
        parts = self._special.split(text)
        total = len(parts) - 1
        get_cached = self._known.get
        for part in parts:
            first_segment, *segments = _SEGMENT_START.split(part)
            total += self._count_stretch(first_segment)
            total += sum(
                [
                    get_cached(segment) or self._count_spaced(segment)
                    for segment in segments
                ]
            )
        return total

    def _count_spaced(self, segment: str) -> int:
        n_tokens = self._count_stretch(f" {segment}")
        if len(self._known) >= _MAX_CACHED_SEGMENTS:
            self._known.clear()
        if len(segment) <= _MAX_CACHED_SEGMENT_LENGTH:
            self._known[segment] = n_tokens
        return n_tokens

    def _count_stretch(self, segment: str) -> int:
        return sum(
            1 if pre_token in self._whole else len(self._merge(pre_token))
            for pre_token, _ in self._pre_tokenize(segment)
        )


def _require_plain_byte_level(config: dict) -> None:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    unsupported = {
        "a model other than BPE": model["type"] != "BPE",
        "dropout": model.get("dropout"),
        "a normalizer": config["normalizer"],
        "another pre-tokenizer": pre_tokenizer.get("type") != "ByteLevel",
        "no split pattern": not pre_tokenizer.get("use_regex", True),
        "a prefix space": pre_tokenizer.get("add_prefix_space"),
        "added tokens that look at their neighbours": any(
            token["single_word"] or token["lstrip"] or token["rstrip"]
            for token in added_tokens
        ),
    }
    if violations := [name for name, is_used in unsupported.items() if is_used]:
        raise ValueError(
            f"cannot count exactly for a tokenizer with {', '.join(violations)}"
        )

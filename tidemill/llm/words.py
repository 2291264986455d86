"""Word tokenization and n-gram hashing. Words are delimited by ASCII whitespace.

This matches `bytes.split()`, so tasks can process UTF-8 bytes without decoding them.
"""

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemill.functions.base import ColumnOrName

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The odd number nearest to 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def text_or_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def utf8(text: ColumnOrName) -> Column:
    """Encode the text as UTF-8, returning empty bytes for null."""
    return text_or_empty(text).cast("binary")


def word_count(text: ColumnOrName) -> Column:
    """Count the words in the text, returning 0 for null."""
    return F.regexp_count(text_or_empty(text), F.lit(WORD_PATTERN))


def normalize_whitespace(text: ColumnOrName) -> Column:
    """Trim the text and collapse whitespace to single spaces. The regex skips lone spaces."""
    whitespace_pattern = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]++|(?<!\x20))"
    return F.trim(F.regexp_replace(text_or_empty(text), whitespace_pattern, " "))


def hash_ngrams(words: list[bytes], n: int) -> np.ndarray:
    """Return a 64-bit hash of each word n-gram. Hashes are deterministic across processes."""
    n_grams = max(len(words) - n + 1, 0)
    hashes = np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, words)), "<u8")
    grams = hashes[:n_grams]
    for offset in range(1, n):
        grams = (grams ^ (grams >> np.uint64(32))) * _HASH_MULTIPLIER + hashes[
            offset : offset + n_grams
        ]
    return grams

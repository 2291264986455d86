"""An exact edit-distance self-join that avoids all-pairs comparison within large groups.

If a string is split into k + 1 segments, k edits leave at least one intact and shift it by at most
k positions (the Pass-Join filter of Li, Deng, Wang and Feng). Each string is therefore indexed by
its segments, and probes for strings of equal or shorter length using the substrings that could
match their segments.

Common phrases such as "National Bank" would put most strings in one bucket, so oversized buckets
are split further. The shared segment is removed, which keeps every true match within k edits, and
the filter is reapplied to the remainder until every bucket is small or cannot be split.
Unsplittable buckets are joined in tiles of bounded size, distributed across tasks.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.operators.columns import constant_rows, select_columns, select_once
from tidemill.operators.joins import lookup_join, tiled_join
from tidemill.operators.skew import KeySkew, measure_skew
from tidemill.session import shuffle_partitions
from tidemill.storage.scratch import cut_lineage, stage

_LONG_TEXT_BYTES = 256


def find_similar_pairs(
    df: DataFrame, group: str, text: str, max_edits: int, bucket_size: int = 128
) -> DataFrame:
    """Find all pairs of distinct strings at most `max_edits` apart within each non-null group.

    Returns the group, `text_a` < `text_b` and their `distance` in code points. `bucket_size` trades
    off the number of passes against the number of comparisons and does not affect the result.
    """
    texts = cut_lineage(
        df.select(group, text).toDF("group", "text").dropna().distinct()
    )
    # Maximum number of entries that one entry expands to in a pass.
    fan_out = (max_edits + 1) ** 2
    n_pending = texts.count() * (max_edits + 2)
    repartitioned = texts.repartition(
        shuffle_partitions(df.sparkSession, n_pending * fan_out)
    )
    pending = _bucket_by_length(repartitioned, max_edits)
    candidates = []
    while True:
        split = _bucket_by_segment(pending, max_edits)
        skew = measure_skew(split, ["bucket"], n_pending * fan_out)
        entries = stage(
            lookup_join(split, _bucket_sizes(split), skew, "text", "inner"), "buckets"
        )
        # With fewer characters left than segments, a bucket cannot be split further, only tiled.
        needs_split = (F.col("size") > bucket_size) & (F.col("width") > max_edits)
        candidates.append(
            _generate_candidate_pairs(
                entries.filter(~needs_split), max_edits, bucket_size
            )
        )
        if not (n_pending := entries.filter(needs_split).count()):
            break
        pending = cut_lineage(_trim_common_affixes(entries.filter(needs_split), skew))
    pairs = (
        reduce(DataFrame.union, candidates).distinct().withColumnRenamed("group", group)
    )
    scored = select_once(
        pairs, "*", distance=_bounded_edit_distance("text_a", "text_b", max_edits)
    )
    return scored.filter(F.col("distance") > 0)


def _bucket_by_length(texts: DataFrame, max_edits: int) -> DataFrame:
    """Index each string by length and emit probes for that length and up to `max_edits` shorter.

    `filed` is true for index entries and false for probes. `rest` is the unmatched remainder of
    the string, and `width` is the length of the bucket's indexed remainders.
    """
    roles = [(True, 0), *((False, length_diff) for length_diff in range(max_edits + 1))]
    entries = texts.select("*", constant_rows(roles, ["filed", "surplus"]))
    width = F.length("text") - F.col("surplus")
    return select_columns(
        entries,
        "group",
        "text",
        "filed",
        bucket=F.xxhash64("group", width),
        width=width,
        rest=F.col("text"),
    )


def _bucket_by_segment(entries: DataFrame, max_edits: int) -> DataFrame:
    """Split buckets by one more shared segment and remove that segment from `rest`."""
    n_segments = max_edits + 1
    segment_shifts = [
        (i, shift) for i in range(n_segments) for shift in range(-i, i + 1)
    ]
    segment, shift, width, rest = map(F.col, ("segment", "shift", "width", "rest"))
    # At least one intact segment has at most `segment` edits before it and the rest after it.
    is_valid_shift = F.abs(F.length(rest) - width - shift) <= max_edits - segment
    start, end = (
        F.floor(width * i / n_segments).cast("int") for i in (segment, segment + 1)
    )
    position, length = start + shift + 1, end - start
    in_bounds = (position >= 1) & (end + shift <= F.length(rest))
    segments = entries.select(
        "*", constant_rows(segment_shifts, ["segment", "shift"])
    ).filter(in_bounds & F.when(F.col("filed"), shift == 0).otherwise(is_valid_shift))
    return select_columns(
        segments,
        "group",
        "text",
        "filed",
        bucket=F.xxhash64("bucket", segment, rest.substr(position, length)),
        width=width - length,
        rest=F.overlay(rest, F.lit(""), position, length),
    )


def _trim_common_affixes(entries: DataFrame, skew: KeySkew) -> DataFrame:
    """Strip each bucket's common prefix and suffix from `rest`, which preserves edit distances.

    This removes a long common phrase in one pass, rather than a third at a time with each pass
    multiplying the entries.
    """

    def common_prefix_length(texts: Column) -> Column:
        first = F.split(F.min(texts), "")
        last = F.split(F.max(texts), "")
        char_matches = F.array_append(
            F.zip_with(first, last, lambda a, b: a.eqNullSafe(b)), False
        )
        return (F.array_position(char_matches, False) - 1).cast("int")

    rest, prefix_length = F.col("rest"), F.col("head")
    affix_lengths = entries.groupBy("bucket").agg(
        common_prefix_length(rest).alias("head"),
        common_prefix_length(F.reverse(rest)).alias("tail"),
    )
    n_trimmed = F.least(prefix_length + F.col("tail"), F.col("width"))
    return select_columns(
        lookup_join(entries, affix_lengths, skew, "text", "inner"),
        "group",
        "text",
        "filed",
        "bucket",
        width=F.col("width") - n_trimmed,
        rest=rest.substr(prefix_length + 1, F.length(rest) - n_trimmed),
    ).distinct()


def _bucket_sizes(entries: DataFrame) -> DataFrame:
    """Return the `size` of each bucket that can produce a candidate pair."""
    text_hash = F.xxhash64("text")
    has_index_and_probe = F.bool_or("filed") & ~F.bool_and("filed")
    has_pairs = has_index_and_probe & (F.min(text_hash) < F.max(text_hash))
    sizes = entries.groupBy("bucket").agg(
        F.count("*").alias("size"), has_pairs.alias("promising")
    )
    return sizes.filter("promising").drop("promising")


def _generate_candidate_pairs(
    entries: DataFrame, max_edits: int, tile_size: int
) -> DataFrame:
    """Pair entries per bucket, prefiltering on the much cheaper edit distance of short remainders."""
    entry = F.struct("text", "rest")
    join_keys = ["bucket", "group", "size"]
    indexed = entries.filter("filed").select(*join_keys, entry.alias("a"))
    probes = entries.filter("NOT filed").select(*join_keys, entry.alias("b"))
    n_salts = F.ceil(F.col("size") / tile_size)
    joined = tiled_join(indexed, probes, join_keys, n_salts, ("a.text", "b.text"))
    is_candidate = _is_long("a.rest") | (
        F.levenshtein("a.rest", "b.rest", max_edits) >= 0
    )
    return select_columns(
        joined.filter((F.col("a.text") != F.col("b.text")) & is_candidate),
        "group",
        text_a=F.least("a.text", "b.text"),
        text_b=F.greatest("a.text", "b.text"),
    )


def _is_long(text: str) -> Column:
    return F.octet_length(text) > _LONG_TEXT_BYTES


def _bounded_edit_distance(a: str, b: str, max_edits: int) -> Column:
    """Return the edit distance, or -1 if it exceeds `max_edits`.

    Spark's `levenshtein` takes quadratic time even with a threshold. Long strings instead use
    Ukkonen's algorithm (1985), which visits only the diagonals reachable within `max_edits`.
    """

    def ukkonen_distance(left: str, right: str) -> int:
        source, target = (
            np.frombuffer(s.encode("utf-32-le"), np.uint32) for s in (left, right)
        )
        furthest = {0: -1}
        for n_edits in range(max_edits + 1):
            previous, furthest = furthest, {}
            for diagonal in range(
                max(-n_edits, -len(source)), min(n_edits, len(target)) + 1
            ):
                transitions = ((diagonal, 1), (diagonal + 1, 1), (diagonal - 1, 0))
                end = min(len(source), len(target) - diagonal)
                row = min(
                    end,
                    max(previous[d] + step for d, step in transitions if d in previous),
                )
                mismatches = source[row:end] != target[row + diagonal : end + diagonal]
                furthest[diagonal] = row + int(np.append(mismatches, True).argmax())
            if furthest.get(len(target) - len(source)) == len(source):
                return n_edits
        return -1

    @F.arrow_udf("int")
    def edit_distance_udf(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        pairs = zip(left_texts.to_pylist(), right_texts.to_pylist())
        return pa.array(
            [left and ukkonen_distance(left, right) for left, right in pairs],
            pa.int32(),
        )

    long_texts = (F.when(_is_long(a), F.col(text)) for text in (a, b))
    return F.coalesce(edit_distance_udf(*long_texts), F.levenshtein(a, b, max_edits))

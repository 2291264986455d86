"""Substring deduplication with suffix automata: remove passages found in an earlier document.

Candidate duplicate text is split into reference shards, and a suffix automaton is built for each
shard. Documents are streamed through the automata to compute matching statistics, and the maximal
spans that meet the length threshold are removed.

Automata for the hottest shards are broadcast up to a fixed budget, so boilerplate and large
duplicate groups are matched without a shuffle. The full reference text grows with the corpus and
cannot be broadcast, so the remaining automata are built in the tasks that receive their passages.
"""

import pickle
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.llm.automaton import Automaton, build_automaton, find_matching_spans
from tidemill.llm.frames import (
    ROW_KEY,
    select_valid_texts,
    reads_columns,
    bloom_filter_join,
    materializes,
    with_variant,
)
from tidemill.llm.passage_routing import route_passages
from tidemill.llm.tasks import map_groups, map_rows, make_row_udf
from tidemill.llm.words import utf8
from tidemill.operators.columns import select_once

_PASSAGE_COLUMNS = [*ROW_KEY, "offset", "text"]
_SPAN_SCHEMA = "doc_id bigint, variant int, start int, end int"
_REMOVAL_SCHEMA = """
    rest binary, n_words bigint, n_removed bigint,
    removed_spans array<struct<start: int, end: int>>"""


@reads_columns("doc_id", "text")
def remove_repeated_substrings(
    docs: DataFrame,
    min_words: int = 13,
    broadcast_words: int = 200_000,
    lane_passages: int = 256,
) -> DataFrame:
    """Remove spans of at least `min_words` words from `text` if they occur in a lower `doc_id`.

    Spans are matched against the original input, not the deduplicated text. Adds `n_words` (the
    input word count), `n_removed` and `removed_spans` (end-exclusive word ranges). Each word is
    removed together with its trailing whitespace; all other whitespace is preserved.

    Broadcast automata are limited to `broadcast_words` words, at about 350 bytes per word in each
    task. Other shards are salted across one task per `lane_passages` duplicates. Neither setting
    affects the result.

    Null text has zero words and stays null. Rows with a null ID are neither modified nor used as
    references. Rows with the same ID are each compared with lower IDs, never with each other. Empty
    input produces empty output. Other columns pass through unless an output column shares the name.
    """
    if min_words < 1:
        raise ValueError(f"a repeated run needs at least one word, not {min_words}")
    spans = _find_repeated_spans(
        select_valid_texts(docs), min_words, broadcast_words, lane_passages
    )
    joined_df = bloom_filter_join(with_variant(docs), spans, ROW_KEY, "left")
    return (
        select_once(
            joined_df,
            "*",
            cut=make_row_udf(_remove_spans, _REMOVAL_SCHEMA)(utf8("text"), "spans"),
        )
        .withColumn("text", F.coalesce(F.col("cut.rest").cast("string"), "text"))
        .select(*docs.columns, "cut.n_words", "cut.n_removed", "cut.removed_spans")
    )


@materializes("spans")
def _find_repeated_spans(
    texts: DataFrame, min_words: int, broadcast_words: int, lane_passages: int
) -> DataFrame:
    """Return the matched `spans` for each text that has any. Spans may overlap."""
    passages = route_passages(texts, min_words, lane_passages)
    is_hot_shard = F.col("shard").isin(
        _select_broadcast_shards(passages, broadcast_words)
    )
    spans = _match_broadcast(passages.filter(is_hot_shard), min_words).union(
        _match_salted(passages.filter(~is_hot_shard), min_words)
    )
    return spans.groupBy(*ROW_KEY).agg(
        F.collect_set(F.array("start", "end")).alias("spans")
    )


def _select_broadcast_shards(
    passages: DataFrame, word_budget: int, max_shards: int = 1024
) -> list[int]:
    """Select shards by highest total-to-reference word ratio, up to `word_budget` reference words."""
    reference_words = F.sum(F.when(F.col("is_reference"), F.col("n_words")))
    shard_stats = passages.groupBy("shard").agg(
        reference_words.alias("size"),
        (F.sum("n_words") / reference_words).alias("reuse"),
    )
    selected_shards = []
    for shard, size, _ in shard_stats.orderBy(F.desc("reuse"), "shard").take(
        max_shards
    ):
        if size <= word_budget:
            selected_shards.append(shard)
            word_budget -= size
    return selected_shards


def _match_broadcast(passages: DataFrame, min_words: int) -> DataFrame:
    """Build shard automata in parallel, broadcast them, and match passages without a shuffle."""

    def build_serialized_automaton(reference: list[dict]) -> bytes:
        return pickle.dumps(
            build_automaton((row["doc_id"], row["text"]) for row in reference)
        )

    reference = F.collect_set(F.struct("doc_id", "text")).alias("reference")
    shards = passages.filter("is_reference").groupBy("shard").agg(reference)
    serialized = shards.select(
        "shard", make_row_udf(build_serialized_automaton, "binary")("reference")
    ).collect()
    sc = passages.sparkSession.sparkContext
    automata = sc.broadcast(
        {shard: pickle.loads(automaton) for shard, automaton in serialized}
    )

    def match_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for shard, *passage in rows:
            yield from _match_passages(automata.value[shard], [passage], min_words)

    return map_rows(
        passages.select("shard", *_PASSAGE_COLUMNS), match_partition, _SPAN_SCHEMA
    )


def _match_salted(passages: DataFrame, min_words: int) -> DataFrame:
    """Match by salted shard, replicating references to every salt and hashing other rows to one."""
    all_salts = F.sequence(F.lit(0), F.col("n_lanes") - 1)
    hashed_salt = F.array(F.pmod(F.xxhash64("doc_id", "offset"), "n_lanes").cast("int"))
    salts = F.when(F.col("is_reference"), all_salts).otherwise(hashed_salt)
    # Deduplicate first so that repeated input rows are not multiplied across every salt.
    is_replicated = F.col("is_reference") & (F.col("n_lanes") > 1)
    deduped_df = (
        passages.filter(is_replicated).distinct().union(passages.filter(~is_replicated))
    )
    salted_df = deduped_df.select(
        "shard", F.explode(salts).alias("lane"), "is_reference", *_PASSAGE_COLUMNS
    )

    def match_group(_: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
        for is_reference, group in groupby(rows, lambda row: row[0]):
            candidates = (row[1:] for row in group)
            if is_reference:
                # No document can match against the last one, and the first has no earlier match.
                reference = set(candidates)
                min_id, max_id = min(reference)[0], max(reference)[0]
                indexed_texts = [
                    (doc_id, text)
                    for doc_id, _, _, text in reference
                    if doc_id == min_id or doc_id < max_id
                ]
                automaton = build_automaton(indexed_texts)
                candidates = (passage for passage in reference if passage[0] > min_id)
            yield from _match_passages(automaton, candidates, min_words)

    return map_groups(
        salted_df,
        ["shard", "lane"],
        [F.desc("is_reference")],
        match_group,
        _SPAN_SCHEMA,
    )


def _match_passages(
    automaton: Automaton, passages: Iterable, min_words: int
) -> Iterator[tuple]:
    for doc_id, variant, offset, text in passages:
        for start, end in find_matching_spans(automaton, text, doc_id, min_words):
            yield doc_id, variant, offset + start, offset + end


def _remove_spans(text: bytes, spans: list[list[int]] | None) -> tuple:
    """Return (remaining text or None if unchanged, input word count, removed count, merged spans)."""
    byte_values = np.frombuffer(b" " + text, np.uint8)
    is_space = (byte_values == 32) | ((byte_values >= 9) & (byte_values <= 13))
    word_starts = np.flatnonzero(is_space[:-1] & ~is_space[1:])
    if not spans:
        return None, len(word_starts), 0, []
    is_removed = np.zeros(len(word_starts) + 2, bool)
    for start, end in spans:
        is_removed[start + 1 : end + 1] = True
    bounds = np.flatnonzero(is_removed[1:] != is_removed[:-1])
    offsets = [0, *np.append(word_starts, len(text))[bounds].tolist(), len(text)]
    remaining_text = b"".join(
        text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
    )
    merged_spans = list(zip(bounds[::2].tolist(), bounds[1::2].tolist()))
    return remaining_text, len(word_starts), int(is_removed.sum()), merged_spans

"""Partitioning of a corpus into small reference shards, and routing of candidate passages to them.

Scanning every document against every shard would be quadratic in corpus size. Instead, each window
of words gets a content-based fingerprint and is routed to the shard containing that fingerprint's
first occurrence. Identical windows are therefore always co-located, consecutive windows of a copied
passage stay together, and text that shares no fingerprint with another document is not routed.
Fingerprints are only used for routing; the shard's automaton determines the actual matches.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.llm.frames import ROW_KEY, bloom_filter_join, settle, materializes
from tidemill.llm.tasks import map_rows, make_row_udf
from tidemill.llm.words import hash_ngrams
from tidemill.operators.columns import select_columns, select_once

# A shard handles the fingerprints that first occur within one block of one document. Its reference
# text has at most `_MAX_DOC_FREQUENCY` occurrences of each, spanning at most `_MAX_RUN_WINDOWS`
# windows apiece. This bounds the shard size regardless of corpus or document size.
_BLOCK_WORDS = 1024
_MAX_DOC_FREQUENCY = 32
_MAX_RUN_WINDOWS = 64

_PASSAGE_KEY = [*ROW_KEY, "offset"]
_PASSAGE_SCHEMA = """
    doc_id bigint, variant int, offset int, text binary, n_words int,
    shard bigint, n_lanes int, is_reference boolean"""


def route_passages(texts: DataFrame, window: int, lane_passages: int) -> DataFrame:
    """Route the passages that may share `window` words with another document to their shards.

    `texts` is the output of `select_valid_texts`. Each passage has a word `offset`, `text`,
    `n_words` and `shard`, and `is_reference` marks the shard's reference text. `n_lanes` is the
    number of tasks the shard must be split across so that each gets at most `lane_passages`
    occurrences of a fingerprint.

    The first pass uses winnowing: a window's fingerprint is the minimum hash of its half-window
    n-grams, so about four windows share a row. Text around high-frequency fingerprints is rerouted
    by full-window hashes, which need only one reference occurrence, from the first document.
    """
    coarse = _route(
        texts.withColumn("offset", F.lit(0)), window, (window + 1) // 2, lane_passages
    )
    is_routed = F.col("shard").isNotNull()
    fine = _route(coarse.filter(~is_routed), window, window, lane_passages)
    return coarse.filter(is_routed).union(fine)


@materializes("passages")
def _route(texts: DataFrame, window: int, gram: int, lane_passages: int) -> DataFrame:
    texts = texts.select(*_PASSAGE_KEY, "text")
    fingerprints = _compute_fingerprints(texts, window, gram)
    position = F.col("offset") + F.col("first")
    stats = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("origin"),
        F.max("doc_id").alias("last_holder"),
        F.min_by(position, "doc_id").alias("origin_position"),
        F.count("*").alias("n_holders"),
    )
    shared_fingerprints = settle(
        stats.filter("origin < last_holder").drop("last_holder"), "fingerprints"
    )

    is_rare = F.col("n_holders") <= _MAX_DOC_FREQUENCY
    # Round up to a power of two so adjacent windows with similar counts stay in one passage.
    n_tasks = F.pow(2, F.ceil(F.log2(F.ceil(F.col("n_holders") / lane_passages)))).cast(
        "int"
    )
    block = F.floor(F.col("origin_position") / _BLOCK_WORDS)
    is_origin = (F.col("doc_id") == F.col("origin")) & (
        position == F.col("origin_position")
    )
    target = F.struct(
        F.xxhash64(F.lit(gram), "origin", block, n_tasks).alias("shard"),
        n_tasks.alias("n_lanes"),
        (is_rare | is_origin).alias("is_reference"),
    )
    runs = select_columns(
        bloom_filter_join(fingerprints, shared_fingerprints, ["fingerprint"]),
        *_PASSAGE_KEY,
        run=F.struct(
            "first", "stop", F.when(is_rare | (gram == window), target).alias("target")
        ),
    )
    routes = runs.groupBy(*_PASSAGE_KEY).agg(
        F.sort_array(F.collect_set("run")).alias("runs")
    )

    def extract_passages(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, variant, offset, text, text_runs in rows:
            words = text.split()
            for start, stop, route in map(dict.values, text_runs):
                passage = words[start : stop + window - 1]
                shard_columns = route.values() if route else (None, None, None)
                passage_key = doc_id, variant, offset + start
                yield *passage_key, b" ".join(passage), len(passage), *shard_columns

    routed = bloom_filter_join(
        texts, settle(_merge_adjacent_runs(routes), "routes"), _PASSAGE_KEY
    )
    return map_rows(routed, extract_passages, _PASSAGE_SCHEMA)


def _compute_fingerprints(texts: DataFrame, window: int, gram: int) -> DataFrame:
    """Return one row per run of windows [`first`, `stop`) with the same `fingerprint`."""

    def winnow(text: bytes) -> tuple[np.ndarray, np.ndarray]:
        min_hashes = hash_ngrams(text.split(), gram).view(np.int64)
        for _ in range(window - gram):
            min_hashes = np.minimum(min_hashes[:-1], min_hashes[1:])
        is_boundary = np.ones(len(min_hashes) + 1, bool)
        is_boundary[1:-1] = min_hashes[1:] != min_hashes[:-1]
        is_boundary[::_MAX_RUN_WINDOWS] = True
        bounds = np.flatnonzero(is_boundary).astype(np.int32)
        return min_hashes[bounds[:-1]], bounds

    winnow_udf = make_row_udf(winnow, "fingerprints array<bigint>, bounds array<int>")
    winnowed = select_once(texts, *_PASSAGE_KEY, runs=winnow_udf("text"))
    materialized = settle(winnowed.select(*_PASSAGE_KEY, "runs.*"), "winnowed")
    return select_columns(
        materialized.select(
            "*", F.posexplode("fingerprints").alias("at", "fingerprint")
        ),
        *_PASSAGE_KEY,
        "fingerprint",
        first=F.get("bounds", F.col("at")),
        stop=F.get("bounds", F.col("at") + 1),
    )


def _merge_adjacent_runs(routes: DataFrame) -> DataFrame:
    """Merge adjacent runs with the same target in each text's sorted `runs`."""

    def can_merge(left: Column, right: Column) -> Column:
        return left["stop"].eqNullSafe(right["first"]) & left["target"].eqNullSafe(
            right["target"]
        )

    def merge_runs(first_run: Column, last_run: Column) -> Column:
        return first_run.withField("stop", last_run["stop"])

    first_runs = F.filter("runs", lambda run, i: ~can_merge(F.get("runs", i - 1), run))
    last_runs = F.filter("runs", lambda run, i: ~can_merge(run, F.get("runs", i + 1)))
    sorted_routes = select_once(routes, *_PASSAGE_KEY, runs=F.col("runs"))
    return select_columns(
        sorted_routes, *_PASSAGE_KEY, runs=F.zip_with(first_runs, last_runs, merge_runs)
    )

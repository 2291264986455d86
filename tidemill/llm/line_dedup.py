"""Corpus-wide deduplication of runs of consecutive lines, using winnowing over line hashes.

Each window of consecutive lines selects its minimum hash as a fingerprint. Two documents that share
a full window select the same line from it, so only the selected positions need to be compared
(Schleimer, Wilkerson and Aiken, "Winnowing", 2003). A run shorter than the window may contain no
selected line, so its first line is used as its fingerprint. Only built-in Spark SQL is used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.llm.frames import (
    ROW_KEY,
    reads_columns,
    bloom_filter_join,
    settle,
    materializes,
    with_variant,
)
from tidemill.llm.words import WORD_PATTERN, word_count
from tidemill.operators.columns import select_columns, select_once


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Remove duplicate runs that have 3+ lines, have over 50 words, or occur in 5+ documents.

    A preset of `remove_repeated_lines` for prose, where a line may be a full paragraph or a notice.
    """
    return remove_repeated_lines(docs, min_lines=3, min_words=51, min_docs=5)


@reads_columns("doc_id", "text")
def remove_repeated_lines(
    docs: DataFrame,
    min_lines: int = 3,
    min_words: int | None = None,
    min_docs: int | None = None,
) -> DataFrame:
    """Deduplicate runs of `min_lines` or more lines in `text`, keeping the first occurrence.

    A shorter run is also deduplicated if it has at least `min_words` words, or occurs under at
    least `min_docs` distinct ids, including the first. Pass None to disable either rule.

    Occurrences are ordered by `doc_id`, then by position in the text. Duplicates are detected on
    the original input. Lines are split on '\\n' and must match exactly. Blank lines are not
    counted, do not interrupt a run, and are never removed. Adds `n_lines` (non-blank lines),
    `n_removed_lines` and `removed_lines` (zero-based line numbers).

    A null text has no lines and stays null. Rows with a null id keep all their lines and do not
    affect other rows. Among rows that share an id, a run is kept wherever it has the lowest start
    position, so duplicate rows get the same result. Empty input produces empty output. Other
    columns pass through unless an output column has the same name.
    """
    if min_lines < 1:
        raise ValueError(f"a repeated run needs at least one line, not {min_lines}")
    rows = with_variant(docs)
    deletions = _find_lines_to_delete(rows, min_lines, min_words, min_docs)
    deduplicated = _delete_lines(bloom_filter_join(rows, deletions, ROW_KEY, "left"))
    return deduplicated.select(
        *docs.columns, "n_lines", "n_removed_lines", "removed_lines"
    )


@materializes("deleted-lines")
def _find_lines_to_delete(
    rows: DataFrame, min_lines: int, min_words: int | None, min_docs: int | None
) -> DataFrame:
    """Return the lines to delete per affected row, as indices (`places`) among non-blank lines."""
    line_hashes = settle(
        _hash_lines(rows.dropna(subset=["doc_id", "text"])), "line-hashes"
    )
    repeated = settle(_find_repeated_lines(line_hashes), "repeated-prints")
    runs = _extend_matches(
        bloom_filter_join(_winnow(line_hashes, min_lines), repeated, ["fingerprint"]),
        min_lines,
    )
    if min_lines > 1:
        runs = runs.unionByName(
            _find_short_runs(line_hashes, repeated, min_lines, min_words, min_docs)
        )
    line_index = F.explode(F.transform("run", lambda _, i: F.col("start") + i)).alias(
        "place"
    )
    return (
        _find_duplicate_runs(runs)
        .select(*ROW_KEY, line_index)
        .groupBy(*ROW_KEY)
        .agg(F.sort_array(F.collect_set("place")).alias("places"))
    )


def _array_indices(array_col: str) -> Column:
    return F.transform(array_col, lambda _, i: i)


def _hash_lines(rows: DataFrame) -> DataFrame:
    """Compute the `hashes` and `word_counts` of each text's non-blank lines."""
    non_blank_lines = F.filter(
        F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return select_columns(
        select_once(rows, *ROW_KEY, lines=non_blank_lines),
        *ROW_KEY,
        hashes=F.transform("lines", lambda line: F.xxhash64(line)),
        word_counts=F.transform("lines", word_count),
    )


def _find_repeated_lines(line_hashes: DataFrame) -> DataFrame:
    """Return the `fingerprint` and document frequency (`n_docs`) of each repeated line."""
    return (
        line_hashes.select("doc_id", F.explode("hashes").alias("fingerprint"))
        .groupBy("fingerprint")
        .agg(F.count("*").alias("n_copies"), F.count_distinct("doc_id").alias("n_docs"))
        .filter("n_copies > 1")
        .drop("n_copies")
    )


def _winnow(line_hashes: DataFrame, width: int) -> DataFrame:
    """Return each selected `fingerprint` with the `context` hashes covered by its windows.

    The context starts at index `first` among the text's non-blank lines.
    """
    n_lines = F.array_size("hashes")

    def find_min_index(start: Column) -> Column:
        window = F.slice("hashes", start + 1, width)
        return start + F.array_position(window, F.array_min(window)).cast("int") - 1

    def build_fingerprint(index: Column) -> Column:
        start = F.greatest(index - width + 1, F.lit(0))
        context = F.slice("hashes", start + 1, index + width - start).alias("context")
        return F.struct(
            F.get("hashes", index).alias("fingerprint"), start.alias("first"), context
        )

    min_indices = F.array_distinct(
        F.transform(F.sequence(F.lit(0), n_lines - width), find_min_index)
    )
    return line_hashes.filter(n_lines >= width).select(
        *ROW_KEY, F.inline(F.transform(min_indices, build_fingerprint))
    )


def _extend_matches(matches: DataFrame, width: int) -> DataFrame:
    """Expand each matched position into every `run` of `width` lines that contains it.

    Two positions extend to a long enough match if and only if they agree on one of these runs.
    Grouping by run therefore replaces a pairwise comparison of each fingerprint's positions.
    Longer matches appear as overlapping runs.
    """
    offset = F.explode(F.sequence(F.lit(0), F.array_size("context") - width))
    return select_columns(
        matches.withColumn("step", offset),
        *ROW_KEY,
        start=F.col("first") + F.col("step"),
        run=F.slice("context", F.col("step") + 1, width),
    )


def _find_short_runs(
    line_hashes: DataFrame,
    repeated: DataFrame,
    width: int,
    min_words: int | None,
    min_docs: int | None,
) -> DataFrame:
    """Find runs of fewer than `width` lines that meet the `min_words` or `min_docs` threshold.

    Only runs that start with a repeated line are returned. If a run meets `min_docs`, so does each
    of its lines, so document frequency is only needed for single lines.
    """

    def build_runs(n_lines: int) -> Column:
        def build_run(fingerprint: Column, start: Column) -> Column:
            # Null if the run extends past the end of the text, so it never meets `min_words`.
            n_words = sum(
                F.get("word_counts", start + offset) for offset in range(n_lines)
            )
            return F.struct(
                fingerprint.alias("fingerprint"),
                start.alias("start"),
                F.slice("hashes", start + 1, n_lines).alias("run"),
                (n_words >= F.lit(min_words)).alias("is_long"),
            )

        return F.transform("hashes", build_run)

    runs = line_hashes.select(
        *ROW_KEY, F.inline(F.concat(*map(build_runs, range(1, width))))
    )
    candidates = runs.filter(F.col("is_long") | (F.array_size("run") == 1))
    return (
        bloom_filter_join(candidates, repeated, ["fingerprint"])
        .filter(F.col("is_long") | (F.col("n_docs") >= F.lit(min_docs)))
        .select(*ROW_KEY, "start", "run")
    )


def _find_duplicate_runs(runs: DataFrame) -> DataFrame:
    """Return every occurrence of each run except the first."""
    position = F.struct("doc_id", "start")
    bounds = runs.groupBy("run").agg(
        F.min(position).alias("earliest"), F.max(position).alias("latest")
    )
    # Materialize first: Spark only splits a skewed key when the join itself shuffles both sides.
    first_occurrences = settle(
        bounds.filter("earliest < latest").drop("latest"), "first-runs"
    )
    return bloom_filter_join(runs, first_occurrences, ["run"]).filter(
        position > F.col("earliest")
    )


def _delete_lines(rows: DataFrame) -> DataFrame:
    """Rebuild each text without the non-blank lines indexed by `places`."""
    with_lines = select_once(
        rows, "*", lines=F.split(F.coalesce("text", F.lit("")), "\n")
    )
    non_blank_indices = F.filter(
        _array_indices("lines"), lambda i: F.get("lines", i).rlike(WORD_PATTERN)
    )
    indexed = select_once(with_lines, "*", counted=non_blank_indices)
    removed_indices = F.transform(
        F.coalesce("places", F.array()), lambda i: F.get("counted", i)
    )
    retained_indices = F.array_except(_array_indices("lines"), "removed_lines")
    cleaned_text = F.array_join(
        F.transform(retained_indices, lambda i: F.get("lines", i)), "\n"
    )
    return select_once(indexed, "*", removed_lines=removed_indices).withColumns(
        {
            "text": F.when(F.col("places").isNull(), F.col("text")).otherwise(
                cleaned_text
            ),
            "n_lines": F.array_size("counted").cast("bigint"),
            "n_removed_lines": F.array_size("removed_lines").cast("bigint"),
        }
    )

"""Read text files as numbered lines and reassemble records with multiline quoted fields.

Files are read in regular input splits, so a large file is never processed by a single task.
"""

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tidemill.operators.columns import select_columns
from tidemill.operators.joins import lookup_join, null_safe_join
from tidemill.operators.ordering import (
    with_previous,
    with_running_maximum,
    with_running_total,
)
from tidemill.operators.skew import KeySkew, measure_skew
from tidemill.session import rows_per_task
from tidemill.sources.delimited import LineFormat, has_balanced_quotes
from tidemill.storage.scratch import stage

# Files are scanned in blocks of at most this many lines to distribute work evenly across tasks.
_LINES_PER_BLOCK = 10_000
_BLOCK_KEY_SKEW = KeySkew(("file_name", "block"))
_FILE_KEY_SKEW = KeySkew(("file_name",))
_QUOTE_STATE_COLUMNS = ("from_outside", "from_inside")


def read_numbered_lines(
    spark: SparkSession,
    path: str,
    keep_returns: bool = False,
    sizes: Observation | None = None,
) -> DataFrame:
    """Read UTF-8 files into rows of `line_id`, `file_name`, `line_no`, `received_at` and `line`.

    Lines are split on LF, and a trailing CR is stripped unless `keep_returns` is set. A file's
    leading byte order mark is dropped. `line_no` is one-based within each file, and `line_id` runs
    across all files in path order, so numbering is deterministic for the same files. `received_at`
    is the file's modification time.

    After an action runs, the `sizes` observation holds `most_lines`, the maximum line count per
    `file_name`. Files in different directories may share a `file_name`.
    """
    metadata_cols = [
        f"_metadata.{name}"
        for name in ("file_path", "file_name", "file_modification_time")
    ]
    scanned = select_columns(
        spark.read.text(path, lineSep="\n"),
        *metadata_cols,
        "_metadata.file_block_start",
        "value",
        place=F.monotonically_increasing_id(),
    )
    lines = stage(scanned, "lines")
    split_keys = ["file_path", "file_block_start"]

    def running_line_count(window: WindowSpec) -> Column:
        return F.sum(F.count("*")).over(window)

    def compute_offset(window: WindowSpec) -> Column:
        return running_line_count(window) - F.count("*") + 1 - F.min("place")

    # One row per file split, so this is no larger than the listing Spark builds to plan the scan.
    basename = F.substring_index("file_path", "/", -1)
    file_window = Window.partitionBy(basename, "file_path").orderBy("file_block_start")
    offsets = lines.groupBy(*split_keys).agg(
        running_line_count(Window.partitionBy(basename).orderBy(*split_keys)).alias(
            "lines_of_name"
        ),
        compute_offset(file_window).alias("to_line_no"),
        compute_offset(Window.orderBy(*split_keys)).alias("to_line_id"),
    )
    with_offsets = lines.join(F.broadcast(offsets), split_keys)
    if sizes:
        with_offsets = with_offsets.observe(
            sizes, F.max("lines_of_name").alias("most_lines")
        )
    return select_columns(
        with_offsets,
        line_id=F.col("place") + F.col("to_line_id"),
        file_name=F.url_decode(F.replace("file_name", F.lit("+"), F.lit("%2B"))),
        line_no=F.col("place") + F.col("to_line_no"),
        received_at=F.col("file_modification_time"),
        line=F.col("value") if keep_returns else _strip_carriage_return(F.col("value")),
    )


def join_quoted_lines(lines: DataFrame, line_format: LineFormat) -> DataFrame:
    """Combine each file's numbered lines into records, preserving newlines in quoted fields.

    Returns `file_name`, a one-based `record_no`, the record's first `line_no`, and its text as
    `line`. Blank lines between records are dropped. An unclosed quote would consume the rest of
    the file, so from that record onward each line is treated as a separate record, and
    `split_lines` flags the first of them as 'open_quote'.
    """
    scanned = _scan_blocks(lines, line_format)
    with_states = null_safe_join(
        scanned, _get_block_start_states(scanned), _BLOCK_KEY_SKEW.keys
    )
    ends_inside = _select_by_quote_state("from_inside", "from_outside")
    n_completed = F.col("n_before") + _select_by_quote_state(
        "ended_from_inside", "ended_from_outside"
    )
    unclosed_offset = F.greatest(F.col("line_no") - F.col("unclosed_from"), F.lit(0))
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"]
    return (
        with_states.filter(ends_inside | ~F.col("is_blank"))
        .withColumn(
            "record_no", n_completed + ends_inside.cast("bigint") + unclosed_offset
        )
        .groupBy("file_name", "record_no")
        .agg(
            F.min("line_no").alias("line_no"),
            _strip_carriage_return(F.array_join(sorted_lines, "\n")).alias("line"),
        )
    )


def _scan_blocks(lines: DataFrame, line_format: LineFormat) -> DataFrame:
    """Scan each `block` of lines for both possible start states: outside and inside quotes.

    For each start state, `from_outside` and `from_inside` indicate whether a line ends inside a
    quoted field. `ended_from_outside` and `ended_from_inside` are running counts of the records
    completed within the block.
    """
    block_size = min(_LINES_PER_BLOCK, rows_per_task(lines.sparkSession))
    line = F.coalesce("line", F.lit(""))
    quote_prefixed = F.concat(F.lit('"'), line)
    line_states = select_columns(
        lines,
        *("file_name", "line_no", "line"),
        block=F.call_function("div", "line_no", F.lit(block_size)),
        is_blank=F.ltrim(_strip_carriage_return(line)) == "",
        from_outside=line.contains('"') & ~has_balanced_quotes(line, line_format),
        from_inside=~line.contains('"')
        | ~has_balanced_quotes(quote_prefixed, line_format),
    )
    scanned = _propagate_quote_states(line_states, _BLOCK_KEY_SKEW, "line_no")
    for name in _QUOTE_STATE_COLUMNS:
        ends_record = (~F.col(name) & ~F.col("is_blank")).cast("bigint")
        scanned = with_running_total(
            scanned, _BLOCK_KEY_SKEW, ["line_no"], ends_record, f"ended_{name}"
        )
    return stage(scanned, "line-blocks")


def _get_block_start_states(scanned: DataFrame) -> DataFrame:
    """Return the file-level context needed to assign each block's lines to records.

    `begins_inside` is whether the block starts inside a quoted field, `n_before` counts the records
    completed before it, and `unclosed_from` is the first line of a record with an unclosed quote.
    """
    metrics = Observation()
    blocks = stage(
        _resolve_block_states(scanned).observe(metrics, F.count("*").alias("n_rows")),
        "blocks",
    )
    file_end_states = blocks.groupBy("file_name").agg(
        F.coalesce(F.max("last_end") + 1, F.min("first_line_no")).alias(
            "unclosed_from"
        ),
        F.max_by("ends_inside", "block").alias("is_unclosed"),
    )
    unclosed = file_end_states.filter("is_unclosed").drop("is_unclosed")
    start_states = blocks.select(*_BLOCK_KEY_SKEW.keys, "begins_inside", "n_before")
    skew = measure_skew(start_states, ["file_name"], metrics.get["n_rows"])
    return stage(lookup_join(start_states, unclosed, skew, "block"), "block-starts")


def _resolve_block_states(scanned: DataFrame) -> DataFrame:
    """Aggregate each block to one row, then resolve its start state from the preceding blocks.

    `last_end` is the block's last line that ends outside quotes, or null if there is none.
    """
    block_keys = _BLOCK_KEY_SKEW.keys
    end_state_cols = [
        *_QUOTE_STATE_COLUMNS,
        *(f"ended_{c}" for c in _QUOTE_STATE_COLUMNS),
    ]
    blocks = scanned.groupBy(*block_keys).agg(
        F.min("line_no").alias("first_line_no"),
        *(F.max_by(name, "line_no").alias(name) for name in end_state_cols),
        *(
            F.max(F.when(~F.col(c), F.col("line_no"))).alias(f"last_end_{c}")
            for c in _QUOTE_STATE_COLUMNS
        ),
    )
    propagated = _propagate_quote_states(blocks, _FILE_KEY_SKEW, "block")
    with_start_state = with_previous(
        propagated, _FILE_KEY_SKEW, ["block"], "from_outside", "begins_inside"
    )
    n_completed = _select_by_quote_state("ended_from_inside", "ended_from_outside")
    return select_columns(
        with_running_total(
            with_start_state, _FILE_KEY_SKEW, ["block"], n_completed, "n_so_far"
        ),
        *(*block_keys, "first_line_no", "begins_inside"),
        n_before=F.col("n_so_far") - n_completed,
        last_end=_select_by_quote_state(
            "last_end_from_inside", "last_end_from_outside"
        ),
        ends_inside=F.col("from_outside"),
    )


def _select_by_quote_state(inside_col: str, outside_col: str) -> Column:
    return F.when(F.col("begins_inside"), F.col(inside_col)).otherwise(
        F.col(outside_col)
    )


def _propagate_quote_states(df: DataFrame, skew: KeySkew, order_col: str) -> DataFrame:
    """Make the per-row `from_outside` and `from_inside` states cumulative within each key.

    A row that ends in the same state for both start states resets the quote state. Any other row
    preserves or toggles it. The cumulative state is therefore that of the last reset (or the start
    state if there is none), toggled once for each subsequent toggling row.
    """
    from_outside = F.col("from_outside")
    from_inside = F.col("from_inside")
    parity_mask = F.lit(1)
    toggles = (from_outside & ~from_inside).cast("bigint")
    with_toggles = with_running_total(df, skew, [order_col], toggles, "n_flips")
    # The running maximum's lowest bit is the state before any toggles, implied by the last reset.
    implied_state = (from_outside.cast("bigint") + F.col("n_flips")).bitwiseAND(
        parity_mask
    )
    reset_marker = F.when(
        from_outside == from_inside, 2 * F.col(order_col) + implied_state
    )
    with_last_reset = with_running_maximum(
        with_toggles, skew, [order_col], reset_marker, "settler"
    )

    def ends_inside(start_state: int) -> Column:
        return (
            F.coalesce("settler", F.lit(start_state)) + F.col("n_flips")
        ).bitwiseAND(parity_mask) == 1

    propagated = with_last_reset.withColumns(
        {"from_outside": ends_inside(0), "from_inside": ends_inside(1)}
    )
    return propagated.select(*df.columns)


def _strip_carriage_return(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)

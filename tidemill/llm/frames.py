"""DataFrame helpers for corpus operators: column passthrough, row keys and materialization."""

import functools
from collections.abc import Callable, Iterable, Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.functions.base import named
from tidemill.operators.columns import require_columns
from tidemill.session import session_settings
from tidemill.storage.scratch import stage, tracking_tables

# Composite key that identifies a row once `with_variant` has been applied.
ROW_KEY = ["doc_id", "variant"]

# Maximum number of (word index, bits) rows in a broadcast Bloom filter, about 80 MB in memory.
_MAX_FILTER_WORDS = 1 << 21


def reads_columns(*input_cols: str) -> Callable:
    """Decorate an operator that reads only `input_cols` from its first argument.

    Other columns pass through under temporary aliases to avoid collisions with intermediate
    columns. The result has the input columns in their original order, followed by new columns.
    A new column replaces any input column with the same name, ignoring case.
    """

    def decorator(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @functools.wraps(operator)
        def wrapper(df: DataFrame, /, *args, **kwargs) -> DataFrame:
            names = require_columns(df, input_cols).columns
            alias_to_name = {
                name if name in input_cols else f"_kept{i}": name
                for i, name in enumerate(names)
            }
            result = operator(df.toDF(*alias_to_name), *args, **kwargs)
            new_cols = [name for name in result.columns if name not in alias_to_name]
            retained = {
                alias: name
                for alias, name in alias_to_name.items()
                if name.lower() not in new_cols
            }
            restored_cols = [
                named(alias).alias(name) for alias, name in retained.items()
            ]
            return result.select(*restored_cols, *new_cols)

        return wrapper

    return decorator


def with_variant(docs: DataFrame) -> DataFrame:
    """Add `variant`, a text hash that distinguishes different texts with the same `doc_id`."""
    return docs.withColumn("variant", F.hash("text"))


def select_valid_texts(docs: DataFrame) -> DataFrame:
    """Select `ROW_KEY` and the text as UTF-8 bytes, dropping rows with a null ID or text."""
    valid_docs = with_variant(docs).dropna(subset=["doc_id", "text"])
    return valid_docs.select(
        F.col("doc_id").cast("bigint"), "variant", F.col("text").cast("binary")
    )


def settle(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` as a table in shared storage and let Spark clean up its shuffle files.

    Downstream steps recover from that table, so a job's peak disk usage is that of its largest step.
    """
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with session_settings(df.sparkSession, cleanup_conf):
        return stage(df, label)


def materializes(label: str) -> Callable:
    """Decorate a step to materialize its result and then drop its intermediate tables.

    Input tables are retained because they were created outside the step.
    """

    def decorator(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @functools.wraps(step)
        def wrapper(*args, **kwargs) -> DataFrame:
            with tracking_tables() as intermediate_tables:
                result = step(*args, **kwargs)
            materialized_df = settle(result, label)
            for table in intermediate_tables:
                table.discard()
            return materialized_df

        return wrapper

    return decorator


def materialize_steps(
    df: DataFrame, steps: Iterable[tuple[str, Callable[[DataFrame], DataFrame]]]
) -> DataFrame:
    """Apply labelled steps in order, materializing each result before dropping the previous one."""
    previous_tables = []
    for label, step in steps:
        with tracking_tables() as current_tables:
            df = materializes(label)(step)(df)
        for table in previous_tables:
            table.discard()
        previous_tables = current_tables
    return df


def bloom_filter_join(
    df: DataFrame,
    materialized_df: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left", "anti"] = "inner",
) -> DataFrame:
    """Join to a materialized table that grows with the corpus, shuffling only candidate matches.

    A Bloom filter on the table's join keys prunes most unmatched rows; left and anti joins scan
    `df` a second time to include them in the result. The filter size is capped, so it is skipped
    for tables above about 32 million rows, which would saturate it. The table itself is never
    broadcast because its Parquet size is a poor estimate of its in-memory size.
    """
    keys, n_keys, right_df = (
        list(keys),
        materialized_df.count(),
        materialized_df.hint("merge"),
    )
    if n_keys > 16 * _MAX_FILTER_WORDS:
        return df.join(right_df, keys, how)
    key_hash = F.xxhash64(
        *(F.col(key).cast(materialized_df.schema[key].dataType) for key in keys)
    )
    word_index = F.pmod(
        F.shiftright(key_hash, 18), F.lit(min(n_keys // 6 + 1, _MAX_FILTER_WORDS))
    )
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), pos)
        for pos in bit_positions
    )
    mask = functools.reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom = F.broadcast(
        materialized_df.groupBy(word_index.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
    )
    may_match = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    joined = df.join(bloom, may_match, "semi").join(right_df, keys, how)
    if how == "inner":
        return joined
    return joined.unionByName(
        df.join(bloom, may_match, "anti"), allowMissingColumns=True
    )

"""Null-safe and skew-aware equi-joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.operators.skew import KeySkew


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join on shared key columns, treating null keys as equal."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def lookup_join(
    facts: DataFrame, lookup: DataFrame, skew: KeySkew, salt_by: str, how: str = "left"
) -> DataFrame:
    """Join `facts` on `skew.keys` to a `lookup` table with few rows per key, salting hot keys.

    The salt is derived from the hash of `salt_by`, so it is deterministic across task retries.
    Only lookup rows for hot keys are replicated. Spark can still broadcast the lookup table if it
    is small enough.
    """
    if not skew.hot_hashes:
        return facts.join(lookup, list(skew.keys), how)
    n_salts = skew.n_parts
    salted = facts.withColumn("_salt", F.pmod(F.hash(salt_by), n_salts))
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted.join(replicated, [*skew.keys, "_salt"], how).drop("_salt")


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    n_salts: Column,
    salt_by: Sequence[str],
    conditions: Sequence[Column] = (),
    how: str = "inner",
) -> DataFrame:
    """Inner or left join on keys that may be skewed on both sides, plus any extra `conditions`.

    Each side is hashed into `n_salts` buckets per key using its column in `salt_by`. `n_salts`
    must be constant within a key. Every pair of left and right buckets gets its own join key, so a
    task processes at most two buckets at a time. A left join emits a null-padded left row for each
    right bucket in which that row has no match.
    """

    def add_salts(
        df: DataFrame, column: str, salt_col: str, replica_col: str
    ) -> DataFrame:
        salted = df.withColumn(salt_col, F.pmod(F.hash(column), n_salts))
        return salted.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), n_salts - 1))
        )

    salted_left = add_salts(left, salt_by[0], "_row", "_column")
    salted_right = add_salts(right, salt_by[1], "_column", "_row")
    aliases = {key: f"_right_{key}" for key in (*keys, "_row", "_column")}
    matches = [F.col(key) == F.col(alias) for key, alias in aliases.items()]
    joined = salted_left.join(
        salted_right.withColumnsRenamed(aliases), [*matches, *conditions], how
    )
    return joined.drop("_row", "_column", *aliases.values())

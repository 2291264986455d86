"""Skew detection and mitigation for keys with too many rows for one task."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.session import rows_per_task

# The sampling rate is chosen so that a key at the threshold yields about this many sampled rows.
_SAMPLE_HITS_AT_THRESHOLD = 100

# Any key outside the top 2,000 has under 1/2,000 of the rows, which is a normal load for a task.
_MAX_HOT_KEYS = 2_000


@dataclass(frozen=True)
class KeySkew:
    """Skew statistics: key columns, hot key hashes, and the number of tasks the largest key needs.

    These only affect how rows are distributed across tasks. Operators process every row and return
    the same result regardless of which keys are marked hot, so an estimate is sufficient.
    """

    keys: tuple[str, ...]
    hot_hashes: tuple[int, ...] = ()
    fan_out: int = 1

    @property
    def is_hot(self) -> Column:
        """Whether the row has a hot key."""
        return F.xxhash64(*self.keys).isin(*self.hot_hashes)

    @property
    def n_parts(self) -> Column:
        """The number of salt buckets for the row's key: `fan_out` if it is hot, otherwise 1."""
        return F.when(self.is_hot, self.fan_out).otherwise(1)


def measure_skew(
    df: DataFrame, keys: Sequence[str], n_rows: int | None = None
) -> KeySkew:
    """Estimate which keys exceed `spark.tidemill.rowsPerTask`, in one scan of the key columns.

    Pass `n_rows`, if known, to skip the scan when the table is too small to contain a hot key.
    """
    threshold = rows_per_task(df.sparkSession)
    if n_rows is not None and n_rows <= threshold:
        return KeySkew(tuple(keys))
    sample_rate = min(1.0, _SAMPLE_HITS_AT_THRESHOLD / threshold)
    hot_keys = (
        df.select(*keys)
        .sample(sample_rate, seed=0)
        .groupBy(F.xxhash64(*keys).alias("key_hash"))
        .agg((F.count("*") / sample_rate).alias("n_rows"))
        .filter(F.col("n_rows") > threshold)
        .orderBy(F.desc("n_rows"))
        .take(_MAX_HOT_KEYS)
    )
    fan_out = math.ceil(hot_keys[0].n_rows / threshold) if hot_keys else 1
    return KeySkew(
        tuple(keys),
        tuple(row.key_hash for row in hot_keys),
        min(fan_out, _MAX_HOT_KEYS),
    )


def thin_out_copies(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate rows on a non-null key within each Arrow batch, without a shuffle.

    Streaming `dropDuplicates` has no map-side deduplication and would send every duplicate of a
    row to one task. This function provides that map-side step.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(key)
            yield batch.take(pc.index_in(keys.unique(), keys))

    return df.mapInArrow(deduplicate_batches, df.schema)

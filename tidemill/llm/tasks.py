"""Helpers for running Python functions on Arrow data in Spark tasks with bounded memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

# Target batch size. Text processing needs tens of times the input size in memory.
_SLICE_BYTES = 1 << 21
_BYTES_PER_ROW = 256


def slice_batches(
    batches: Iterable[pa.Array], max_bytes: int = _SLICE_BYTES
) -> Iterator[pa.Array]:
    """Split non-null text arrays on row boundaries into slices of up to `max_bytes` plus one row."""
    for texts in batches:
        slice_ids = (
            np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // max_bytes
        )
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], len(texts)]):
            yield texts[start:end]


def make_row_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` to each row, converting one row at a time."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @F.arrow_udf(return_type)
    def row_udf(*columns: pa.Array) -> pa.Array:
        results = (func(*(value.as_py() for value in row)) for row in zip(*columns))
        return pa.array(results, arrow_type, size=len(columns[0]))

    return row_udf


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through `func`, which takes and yields plain tuples."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        buffer, n_bytes = [], 0
        for row in func(rows):
            buffer.append(row)
            n_bytes += _BYTES_PER_ROW + sum(
                len(value) for value in row if type(value) is bytes
            )
            if n_bytes >= _SLICE_BYTES:
                yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)
                buffer, n_bytes = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    func: Callable[[tuple, Iterator[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Call `func` with each group's key and an iterator of its sorted rows, minus the key columns.

    Unlike `applyInArrow`, this never loads a whole group and has negligible per-group overhead.
    """
    n_keys = len(keys)

    def process_groups(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, group in groupby(rows, lambda row: row[:n_keys]):
            yield from func(key, (row[n_keys:] for row in group))

    reordered_df = df.select(*keys, *(name for name in df.columns if name not in keys))
    partitioned_df = reordered_df.repartition(*keys).sortWithinPartitions(
        *keys, *order_by
    )
    return map_rows(partitioned_df, process_groups, schema)

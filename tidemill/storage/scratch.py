"""Materialized intermediate results that survive executor loss.

All data is stored under the shared directory configured in `spark.checkpoint.dir`.
"""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tidemill.storage.filesystem import TemporaryFolder

_tracked_tables: ContextVar[list["ScratchTable"]] = ContextVar("tracked")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tidemill-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared directory, deleted on application exit, and return its path."""
    return TemporaryFolder(spark, get_shared_folder(spark), label).path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Eagerly materialize `df` in a reliable checkpoint, preserving each partition's rows."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


class ScratchTable:
    """A DataFrame eagerly materialized as Parquet in the shared directory and exposed as `rows`.

    Unlike a checkpoint, it supports column pruning and predicate pushdown, and has a known size.
    Iterative self-joins need that: a checkpoint inherits the product of the join input sizes as
    its size estimate, which grows enough to stall the planner within twenty iterations.
    """

    def __init__(self, df: DataFrame, label: str):
        spark = df.sparkSession
        self._folder = TemporaryFolder(spark, get_shared_folder(spark), label)
        path = f"{self._folder.path}/rows"
        df.write.parquet(path)
        self.rows = spark.read.schema(df.schema).parquet(path)
        _tracked_tables.get([]).append(self)

    def discard(self) -> None:
        """Delete the table's files. Anything derived from `rows` must already be materialized."""
        self._folder.remove()


def stage(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` as a `ScratchTable` and return a DataFrame that reads from it."""
    return ScratchTable(df, label).rows


@contextmanager
def tracking_tables() -> Iterator[list[ScratchTable]]:
    """Track the scratch tables that the current thread creates inside the `with` block."""
    tables: list[ScratchTable] = []
    token = _tracked_tables.set(tables)
    try:
        yield tables
    finally:
        _tracked_tables.reset(token)
        _tracked_tables.get([]).extend(tables)

"""SparkSession creation and configuration helpers."""

import math
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

ROWS_PER_TASK_KEY = "spark.tidemill.rowsPerTask"

_MIN_ROWS_PER_PARTITION = 25_000
_SMALL_BATCH_BYTES = 1 << 21

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative and multi-batch jobs cycle through more generated classes than the default 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the job defaults. `master` defaults to the launcher's value."""
    builder = SparkSession.builder.appName("tidemill")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_SESSION_DEFAULTS, **(settings or {})}).getOrCreate()
    limit_codegen_method_size(spark)
    return spark


def limit_codegen_method_size(spark: SparkSession) -> None:
    """Limit the size of generated methods so the JVM can JIT-compile them.

    HotSpot runs methods over 8,000 bytes in interpreted mode, which halves the speed of cleaning
    steps over many columns. A limit already set on the session is preserved.
    """
    if spark.conf.get("spark.sql.codegen.hugeMethodLimit", None) is None:
        spark.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")


def rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a key is treated as a hot key and split across tasks."""
    return int(spark.conf.get(ROWS_PER_TASK_KEY, "2000000"))


def shuffle_partitions(spark: SparkSession, n_rows: int | None = None) -> int:
    """Return the configured shuffle partition count, scaled down if `n_rows` is small."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if n_rows is None:
        return configured
    return min(configured, max(2, math.ceil(n_rows / _MIN_ROWS_PER_PARTITION)))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override runtime settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def small_python_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit the Arrow batches sent to Python workers to 2 MB plus one row.

    Spark's default batch of 10,000 rows is tens of megabytes when each row is a whole document,
    and each Python worker then uses several times that much memory.
    """
    settings = {"spark.sql.execution.arrow.maxBytesPerBatch": _SMALL_BATCH_BYTES}
    return session_settings(spark, settings)

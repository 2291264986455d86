"""Download the URLs in a DataFrame on the executors."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import astuple, dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemill.sources import download as download_module
from tidemill.sources.download import build_opener, download

# Pickle the helper module by value so executors don't need this library installed.
cloudpickle.register_pickle_by_value(download_module)

_RESPONSE_SCHEMA = """
    fetched_at timestamp, http_status int, content_type string, content binary, error string"""
_RESPONSE_FIELDS = [
    ("fetched_at", pa.timestamp("us", "UTC")),
    ("http_status", pa.int32()),
    ("content_type", pa.string()),
    ("content", pa.binary()),
    ("error", pa.string()),
]

# Maximum responses per output batch, to bound each task's memory usage.
_RESPONSES_PER_BATCH = 64


@dataclass(frozen=True)
class FetchPolicy:
    """Allowed URL schemes and request limits. At most `tasks * threads` requests run at once."""

    schemes: tuple[str, ...] = ("http", "https")
    timeout: float = 30.0
    retries: int = 2
    tasks: int | None = None
    threads: int = 4


def fetch_urls(
    df: DataFrame, url_col: str, policy: FetchPolicy = FetchPolicy()
) -> DataFrame:
    """Add `fetched_at`, `http_status`, `content_type`, `content` (bytes) and `error` to each row.

    A failed request sets its row's `error` without failing the job. Every action fetches the URLs
    again, so materialize the result before reusing it. Requests are idempotent GETs, so task
    retries are safe.
    """
    schemes, timeout, retries, tasks, threads = astuple(policy)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opener = build_opener(schemes)
        with ThreadPoolExecutor(threads) as pool:
            for batch in batches:
                for start in range(0, batch.num_rows, _RESPONSES_PER_BATCH):
                    chunk = batch.slice(start, _RESPONSES_PER_BATCH)
                    urls = chunk.column(url_col).to_pylist()
                    responses = list(
                        pool.map(
                            lambda url: download(opener, url, timeout, retries), urls
                        )
                    )
                    for name, dtype in _RESPONSE_FIELDS:
                        chunk = chunk.append_column(
                            name, pa.array([r[name] for r in responses], dtype)
                        )
                    yield chunk

    schema = StructType([*df.schema, *StructType.fromDDL(_RESPONSE_SCHEMA)])
    n_tasks = tasks or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_tasks).mapInArrow(fetch_partition, schema)


def store_responses(
    df: DataFrame, url_col: str, path: str, policy: FetchPolicy = FetchPolicy()
) -> DataFrame:
    """Fetch each row's URL once, write a new Parquet table at `path`, and return that table.

    In addition to the response columns, adds `ok` and, on success, `n_bytes` and `body_sha256`.
    """
    ok = F.col("error").isNull()
    body = F.when(ok, F.col("content"))
    responses = fetch_urls(df, url_col, policy).withColumns(
        {
            "ok": ok,
            "n_bytes": F.length(body).cast("bigint"),
            "body_sha256": F.sha2(body, 256),
        }
    )
    responses.write.parquet(path)
    return df.sparkSession.read.schema(responses.schema).parquet(path)

"""Replay stored tables through a streaming job to backfill its output or test recovery."""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemill.plans.batches import batch_number
from tidemill.session import shuffle_partitions
from tidemill.storage.filesystem import Folder
from tidemill.storage.scratch import create_scratch_folder
from tidemill.streaming.runtime import StreamJob, running


def replay(
    start_queries: Callable[[StreamJob], list[StreamingQuery]],
    tables: Mapping[str, DataFrame],
    arrival_col: str,
    n_batches: int = 3,
    finish: Callable[[StreamJob], None] | None = None,
) -> StreamJob:
    """Replay landing tables through a job in `arrival_col` order and return the completed job.

    Rows are split into two or more batches by `arrival_col`, a timestamp or ID column. The job is
    stopped before the last batch and then resumed from its checkpoint. The optional `finish`
    callback runs before the restart and can add input to that batch.
    """
    arrivals = reduce(
        DataFrame.union, (table.select(arrival_col) for table in tables.values())
    )
    spark = arrivals.sparkSession
    observation = Observation()
    observed = arrivals.observe(observation, F.count("*").alias("n_rows"))
    batch_col = batch_number(observed, F.col(arrival_col).cast("bigint"), n_batches)
    n_rows = observation.get["n_rows"]

    root = Folder(spark, create_scratch_folder(spark, "replay"))
    for name, table in tables.items():
        writer = table.withColumn("batch", batch_col).write.partitionBy("batch")
        writer.parquet(f"{root.path}/held/{name}")
        Folder(spark, f"{root.path}/inbox/{name}").create()

    inbox = f"{root.path}/inbox"
    output = f"{root.path}/output"
    job = StreamJob(
        spark, inbox, output, state_partitions=shuffle_partitions(spark, n_rows)
    )

    def publish_batch(batch_id: int) -> None:
        for name in tables:
            if root.exists(f"held/{name}/batch={batch_id}"):
                root.rename(
                    f"held/{name}/batch={batch_id}", f"inbox/{name}/delivery-{batch_id}"
                )

    publish_batch(0)
    with running(start_queries(job)) as queries:
        for batch_id in range(1, n_batches - 1):
            _process_all_available(queries)
            publish_batch(batch_id)
        _process_all_available(queries)

    publish_batch(n_batches - 1)
    if finish:
        finish(job)
    with running(start_queries(job)) as queries:
        _process_all_available(queries)
    return job


def _process_all_available(queries: list[StreamingQuery]) -> None:
    for query in queries:
        query.processAllAvailable()

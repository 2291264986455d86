"""Structured Streaming file sources, query lifecycle helpers and idempotent micro-batch sinks."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidemill.operators import latest_per_key
from tidemill.session import limit_codegen_method_size, session_settings
from tidemill.sources import SCHEMAS
from tidemill.storage.filesystem import Folder

# Store state off-heap in RocksDB. Changelog checkpointing uploads only each batch's changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would require a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """Input and output paths, trigger mode and rate limit for a streaming job.

    Landing table files must arrive atomically, at any depth under `<inbox>/<table>`. With
    `catch_up`, the job stops after processing all available data. `state_partitions` defaults to
    the session's shuffle partition count and cannot change after the first run.
    """

    spark: SparkSession
    inbox: str
    output: str
    catch_up: bool = False
    max_bytes_per_batch: int | None = 4 * 2**30
    state_partitions: int | None = None

    def read(self, table: str) -> DataFrame:
        """Read a landing table as a stream, using its declared schema."""
        source_dir = Folder(self.spark, f"{self.inbox}/{table}")
        source_dir.create()
        reader = self.spark.readStream.schema(SCHEMAS[table]).option(
            "recursiveFileLookup", True
        )
        if self.max_bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", self.max_bytes_per_batch)
        return reader.parquet(source_dir.path)

    def start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        """Start or resume a query. A file sink writes to `<output>/<name>`."""
        limit_codegen_method_size(self.spark)
        settings = dict(_STATE_SETTINGS)
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        if self.catch_up:
            writer = writer.trigger(availableNow=True)
        checkpoint_path = f"{self.output}/checkpoints/{name}"
        # A query copies the session's settings when it starts.
        with session_settings(self.spark, settings):
            return writer.start(
                f"{self.output}/{name}", checkpointLocation=checkpoint_path
            )


@contextmanager
def running(queries: list[StreamingQuery]) -> Iterator[list[StreamingQuery]]:
    """Yield the queries and stop them all on exit, even if one has failed."""
    try:
        yield queries
    finally:
        for query in queries:
            query.stop()


def await_termination(queries: list[StreamingQuery]) -> None:
    """Block until all queries terminate or one fails."""
    with running(queries):
        while queries:
            queries = [query for query in queries if not query.awaitTermination(1)]


@dataclass(frozen=True)
class BatchLog:
    """A Parquet table at `<output>/<name>`, partitioned by micro-batch ID.

    A batch becomes visible once its commit record is written. Writes are idempotent: on restart,
    Spark replays the last batch with the same input, and the write is either skipped if already
    committed or overwrites the uncommitted partition.

    With `keys`, the table is a changelog of the rows each batch updated. The latest row per key is
    snapshotted every `snapshot_every` batches, so reading the current state only requires the
    latest snapshot and the batches after it.
    """

    name: str
    schema: str
    keys: tuple[str, ...] = ()
    snapshot_every: int = 50

    def write(
        self, batch_df: DataFrame, batch_id: int, output: str, **metadata
    ) -> None:
        """Write and commit a micro-batch, storing `metadata` in its commit record."""
        spark = batch_df.sparkSession
        commit_log = self._records(batch_df.sparkSession, output)
        if commit_log.exists(f"{batch_id}.json"):
            # Spark commits a batch's state only if all of its rows are consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        batch_df.write.parquet(
            f"{output}/{self.name}/batch_id={batch_id}", mode="overwrite"
        )
        snapshot_id = self.record(spark, output, batch_id - 1).get("snapshot", -1)
        if self.keys and batch_id - snapshot_id >= self.snapshot_every:
            current_df = self._current(spark, output, snapshot_id, batch_id)
            current_df.write.parquet(
                self._snapshot_path(output, batch_id), mode="overwrite"
            )
            snapshot_id = batch_id
        commit_log.write_record(
            f"{batch_id}.json", {"snapshot": snapshot_id, **metadata}
        )

    def record(self, spark: SparkSession, output: str, batch_id: int) -> dict:
        """Return a batch's commit record, or an empty dict for -1 (before the first batch)."""
        return (
            self._records(spark, output).read_record(f"{batch_id}.json")
            if batch_id >= 0
            else {}
        )

    def read(self, spark: SparkSession, output: str, since: int = 0) -> DataFrame:
        """Read committed batches from batch `since` onward, including the `batch_id` column."""
        last_id = self._records(spark, output).last_numbered_record()
        return self.read_batches(spark, output, range(since, last_id + 1))

    def read_batches(
        self, spark: SparkSession, output: str, batch_ids: Sequence[int]
    ) -> DataFrame:
        """Read the given batches, including `batch_id`, without listing other partitions."""
        schema = f"{self.schema}, batch_id bigint"
        base_path = f"{output}/{self.name}"
        if not batch_ids:
            return spark.createDataFrame([], schema)
        partition_paths = (f"{base_path}/batch_id={batch_id}" for batch_id in batch_ids)
        return (
            spark.read.schema(schema)
            .option("basePath", base_path)
            .parquet(*partition_paths)
        )

    def read_current(self, spark: SparkSession, output: str) -> DataFrame:
        """Return the latest committed row for each key."""
        last_id = self._records(spark, output).last_numbered_record()
        snapshot_id = self.record(spark, output, last_id).get("snapshot", -1)
        return self._current(spark, output, snapshot_id, last_id)

    def _current(
        self, spark: SparkSession, output: str, snap_id: int, last_id: int
    ) -> DataFrame:
        df = self.read_batches(spark, output, range(snap_id + 1, last_id + 1))
        if snap_id >= 0:
            snap_df = spark.read.schema(self.schema).parquet(
                self._snapshot_path(output, snap_id)
            )
            df = df.unionByName(snap_df.withColumn("batch_id", F.lit(snap_id)))
        return latest_per_key(df, self.keys, ["batch_id"]).drop("batch_id")

    def _records(self, spark: SparkSession, output: str) -> Folder:
        return Folder(spark, f"{output}/{self.name}/_batches")

    def _snapshot_path(self, output: str, batch_id: int) -> str:
        return f"{output}/{self.name}_snapshots/after-{batch_id}"

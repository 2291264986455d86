"""Streaming user jobs. None uses a watermark, because late data must never be dropped."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemill.functions import email_provider, to_local_time
from tidemill.plans.users.accounts import (
    RECENCY,
    current_accounts,
    flatten_account_records,
)
from tidemill.plans.users.publish import (
    COUNTS_SCHEMA,
    EXPORT_PARTITIONS,
    FLAT_USER_SCHEMA,
)
from tidemill.plans.users.responses import decode_users
from tidemill.sinks import read_csv, read_parquet, write_csv
from tidemill.sinks.folders import to_folder_values
from tidemill.storage.switched import RotatingOutput
from tidemill.streaming.runtime import BatchLog, StreamJob

LIVE_COUNTS_FOLDER = "live_provider_counts"
LIVE_COUNTS_SCHEMA = f"{COUNTS_SCHEMA}, last_fetched_at timestamp"
LIVE_EXPORT_FOLDER = "live_user_export"
LIVE_EXPORT_SCHEMA = (
    f"payload_id bigint, result_pos int, {FLAT_USER_SCHEMA}, current_time timestamp_ntz"
)
ACCOUNT_CHANGES = BatchLog(
    "account_changes",
    """username string, record_id bigint, email string, phone string, city string, state string,
    first_seen timestamp, last_seen timestamp, n_sightings bigint""",
    keys=("username",),
)


def start_provider_counts(job: StreamJob) -> list[StreamingQuery]:
    """Count users by gender and email provider, replacing the published CSV after each batch."""
    counts_df = (
        decode_users(job.read("user_payloads").select("fetched_at", "body"))
        .groupBy("gender", email_provider("email").alias("email_provider"))
        .agg(F.count("*").alias("count"), F.max("fetched_at").alias("last_fetched_at"))
    )

    def publish_counts(batch_df: DataFrame, _: int) -> None:
        _get_counts_output(job).replace(partial(write_csv, batch_df))

    writer = counts_df.writeStream.foreachBatch(publish_counts).outputMode("complete")
    return [job.start(LIVE_COUNTS_FOLDER, writer)]


def read_provider_counts(job: StreamJob) -> DataFrame:
    """Read the latest fully published provider counts."""
    return read_csv(job.spark, _get_counts_output(job).current(), LIVE_COUNTS_SCHEMA)


def _get_counts_output(job: StreamJob) -> RotatingOutput:
    # Three copies give readers one full extra batch to finish before their copy is overwritten.
    return RotatingOutput(job.spark, f"{job.output}/{LIVE_COUNTS_FOLDER}", n_copies=3)


def start_user_export(job: StreamJob) -> list[StreamingQuery]:
    """Append incoming users to the export, with their fetch timestamp in local time.

    Each batch is rebalanced so small partitions get one file and large ones are split across tasks.
    """
    users_df = (
        decode_users(
            job.read("user_payloads").select("payload_id", "fetched_at", "body")
        )
        .transform(to_folder_values, EXPORT_PARTITIONS)
        .withColumn("current_time", to_local_time("fetched_at"))
        .drop("fetched_at")
        .hint("rebalance", *EXPORT_PARTITIONS)
    )
    writer = users_df.writeStream.format("parquet").partitionBy(*EXPORT_PARTITIONS)
    return [job.start(LIVE_EXPORT_FOLDER, writer)]


def read_user_export(job: StreamJob) -> DataFrame:
    """Read all users exported so far."""
    path = f"{job.output}/{LIVE_EXPORT_FOLDER}"
    return read_parquet(job.spark, path, LIVE_EXPORT_SCHEMA, EXPORT_PARTITIONS)


def start_current_users(job: StreamJob) -> list[StreamingQuery]:
    """Track each account's latest contact details and write per-batch updates to the changelog."""
    cols = ["email", "phone", "city", "state"]
    users_df = flatten_account_records(job.read("user_records")).select(
        "username", *RECENCY, *cols
    )
    latest_df = current_accounts(
        users_df, first_seen=F.min("fetched_at"), n_sightings=F.count("*")
    )
    writer = (
        latest_df.withColumnRenamed("fetched_at", "last_seen")
        .writeStream.outputMode("update")
        .foreachBatch(partial(ACCOUNT_CHANGES.write, output=job.output))
    )
    return [job.start(ACCOUNT_CHANGES.name, writer)]

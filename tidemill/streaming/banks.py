"""A register of closed banks, updated incrementally from a stream of list pages."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemill.operators import latest_per_key, select_once
from tidemill.plans.banks.pages import banks_per_page
from tidemill.plans.banks.report import BANK_COLUMNS, EXCLUDED_STATES
from tidemill.streaming.runtime import BatchLog, StreamJob

CLOSURE_REGISTER = BatchLog(
    "closure_register",
    """cert bigint, bank_nm string, city string, state string, close_dt string,
    first_seen timestamp, last_seen timestamp, n_pages bigint, is_new boolean""",
    keys=("cert",),
)


def start_closure_register(job: StreamJob) -> list[StreamingQuery]:
    """Write the banks upserted by each micro-batch of pages, flagging the new ones.

    A batch processes only the banks it contains, since all other entries stay in the state store.
    There is no watermark because late pages must be processed in full.
    """
    # In a streaming query, current_timestamp() is the batch timestamp and is stable across retries.
    closures = _extract_latest_closures(job.read("bank_pages")).withColumn(
        "batch_time", F.current_timestamp()
    )
    entries = latest_per_key(
        closures,
        ["cert"],
        ["last_seen", "page_id"],
        first_seen=F.min("last_seen"),
        n_pages=F.count("*"),
        is_new=F.min("batch_time") == F.max("batch_time"),
    )
    writer = entries.writeStream.foreachBatch(
        partial(CLOSURE_REGISTER.write, output=job.output)
    )
    return [job.start(CLOSURE_REGISTER.name, writer.outputMode("update"))]


def read_register(job: StreamJob) -> DataFrame:
    """Return the current entry for each cert."""
    return CLOSURE_REGISTER.read_current(job.spark, job.output).drop("is_new")


def read_announcements(job: StreamJob, since: int = 0) -> DataFrame:
    """Return the certs first seen in batch `since` or later, with the `batch_id` that added each."""
    return (
        CLOSURE_REGISTER.read(job.spark, job.output, since)
        .filter("is_new")
        .drop("is_new")
    )


def _extract_latest_closures(pages: DataFrame) -> DataFrame:
    """Return the last reportable row per cert and page, using arrays to avoid a shuffle."""

    def is_reportable(bank: Column) -> Column:
        return bank["cert"].isNotNull() & ~bank["state"].isin(
            *EXCLUDED_STATES
        ).eqNullSafe(True)

    def to_sortable_struct(bank: Column, index: Column) -> Column:
        details = (bank[name].alias(name) for name in BANK_COLUMNS)
        return F.struct(bank["cert"].alias("cert"), index.alias("row_pos"), *details)

    def is_last_for_cert(bank: Column, index: Column) -> Column:
        return ~bank["cert"].eqNullSafe(F.get("by_cert", index + 1)["cert"])

    sorted_banks = F.sort_array(
        F.transform(F.filter("banks", is_reportable), to_sortable_struct)
    )
    last_seen = F.col("fetched_at").alias("last_seen")
    return (
        select_once(banks_per_page(pages), "page_id", last_seen, by_cert=sorted_banks)
        .select("page_id", "last_seen", F.inline(F.filter("by_cert", is_last_for_cert)))
        .drop("row_pos")
    )

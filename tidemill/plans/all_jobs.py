"""A single resumable entry point for the bank, user and order jobs."""

from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.operators import select_columns, sum_or_zero
from tidemill.plans.banks.report import (
    REPORT_FOLDER,
    ReportOptions,
    publish_bank_report,
)
from tidemill.plans.orders.cleaning import ORDERS_FOLDER, clean_lines, publish_orders
from tidemill.plans.stamp import FIXED_LOAD_TIMESTAMP
from tidemill.plans.users import publish
from tidemill.plans.users.publish import COUNTS_FOLDER, EXPORT_FOLDER
from tidemill.sources import load_table
from tidemill.storage.filesystem import Folder
from tidemill.storage.scratch import create_scratch_folder


def run_jobs(
    spark: SparkSession,
    data_dir: str,
    output: str,
    as_of: datetime | None = None,
    single_file: bool = True,
) -> Iterator[str]:
    """Run the pending jobs in order, yielding each job's name as it completes.

    `<output>/journal` records every run and every completed job. A job is recorded only after its
    output is fully written, so a rerun rewrites partial output and skips completed jobs.
    All runs for an output folder use the first run's load timestamp, which defaults to now.
    `single_file` controls whether the user export is written as a single file.
    """
    journal = Folder(spark, f"{output}/journal")
    previous_runs = journal.find("run-*.json")
    if previous_runs:
        as_of = datetime.fromisoformat(
            journal.read_record(previous_runs[0])["load_instant"]
        )
    as_of = as_of or datetime.now(UTC)
    run_number = len(previous_runs) + 1
    journal.write_record(
        f"run-{run_number:06d}.json", {"load_instant": as_of.isoformat()}
    )

    load_pages, load_responses, load_lines = (
        partial(load_table, spark, data_dir, name)
        for name in ("bank_pages", "user_payloads", "order_lines")
    )
    jobs = {
        REPORT_FOLDER: lambda: publish_bank_report(
            load_pages(), output, ReportOptions(as_of)
        ),
        COUNTS_FOLDER: lambda: publish.publish_provider_counts(
            load_responses(), output
        ),
        EXPORT_FOLDER: lambda: publish.publish_user_export(
            load_responses(), output, as_of, one_file=single_file
        ),
        ORDERS_FOLDER: lambda: publish_orders(
            clean_lines(load_lines().select("line")), output
        ),
    }
    for name, job in jobs.items():
        if not journal.exists(f"finished-{name}.json"):
            job()
            journal.write_record(f"finished-{name}.json", {"run": run_number})
            yield name


def summarize_outputs(spark: SparkSession, output: str) -> DataFrame:
    """Return `job`, `finished_in_run` and `rows_written` per job in a completed output folder."""
    journal = Folder(spark, f"{output}/journal")
    pages = spark.read.text(f"{output}/{REPORT_FOLDER}")
    row_counts = {
        REPORT_FOLDER: pages.agg(
            sum_or_zero(F.regexp_count("value", F.lit("<tr style=")))
        ),
        COUNTS_FOLDER: publish.read_counts(spark, output).groupBy().count(),
        EXPORT_FOLDER: publish.read_export(spark, output).groupBy().count(),
        ORDERS_FOLDER: spark.read.text(f"{output}/{ORDERS_FOLDER}").groupBy().count(),
    }
    summaries = [
        select_columns(
            count_df.toDF("n"),
            job=F.lit(name),
            finished_in_run=F.lit(journal.read_record(f"finished-{name}.json")["run"]),
            rows_written=F.col("n"),
        )
        for name, count_df in row_counts.items()
    ]
    return reduce(DataFrame.union, summaries)


def all_jobs_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a run after two jobs, resume it in a second run, and return the output summary."""
    output = create_scratch_folder(spark, "all-jobs")
    for completed_job in run_jobs(spark, data_dir, output, FIXED_LOAD_TIMESTAMP):
        if completed_job == COUNTS_FOLDER:
            break
    list(run_jobs(spark, data_dir, output))
    return summarize_outputs(spark, output)

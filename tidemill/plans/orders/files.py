"""Order jobs that ingest raw export files."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemill.operators import require_non_null, select_columns
from tidemill.plans.orders.audit import quarantine_lines
from tidemill.plans.orders.cleaning import (
    ORDER_FORMAT,
    number_orders,
    write_order_arrays,
)
from tidemill.sinks import read_parquet
from tidemill.sources import (
    SCHEMAS,
    join_quoted_lines,
    read_numbered_lines,
    report_problems,
    split_lines,
)
from tidemill.sources.delimited import may_have_defect
from tidemill.storage.scratch import stage


def publish_order_files(
    spark: SparkSession,
    input_dir: str,
    output: str,
    size: int = 200,
    file_per_array: bool = False,
) -> DataFrame:
    """Ingest, clean and quarantine the lines of the files in `input_dir`, overwriting prior output.

    Numbered lines are written to the landing table `<output>/order_lines.parquet`, which all other
    order jobs can read. Orders are written to `<output>/order_arrays` and rejected lines to
    `<output>/line_quarantine`. Returns the outcome of each line: its rejection `reason`, or the
    `shard_no` of its array and its `record_pos` within it.
    """
    landing_path = f"{output}/order_lines.parquet"
    size_metrics = Observation()
    read_numbered_lines(spark, input_dir, sizes=size_metrics).write.parquet(
        landing_path, mode="overwrite"
    )
    lines = read_parquet(spark, landing_path, SCHEMAS["order_lines"]).drop(
        "received_at"
    )
    numbered_orders = number_orders(
        lines.withColumn("raw_line", F.col("line")), size_metrics.get["most_lines"]
    )
    orders = stage(numbered_orders, "numbered-orders")
    write_order_arrays(orders, output, size, file_per_array)

    published = select_columns(
        orders,
        "file_name",
        "line_no",
        line=F.col("raw_line"),
        shard_no=F.call_function("div", "row_idx", F.lit(size)),
        record_pos=(F.col("row_idx") % size).cast("int"),
    )
    rejected = quarantine_lines(lines, output).select(
        "file_name", "line_no", "line", "reason"
    )
    return rejected.unionByName(published, allowMissingColumns=True)


def read_multiline_records(
    spark: SparkSession, input_dir: str, output: str, strict: bool = False
) -> DataFrame:
    """Read files whose quoted fields may span lines, returning one `line` per record for cleaning.

    Each record has its `file_name`, `record_no` and first `line_no`. Records with an unclosed quote
    or too many fields are reported in `<output>/unusable_records`, and fail the run if `strict` is
    set.
    """
    lines = read_numbered_lines(spark, input_dir, keep_returns=True)
    is_suspect = may_have_defect(F.col("line"), ORDER_FORMAT)
    # Materialise the flag so validation can skip row groups with no suspect records.
    flagged_records = join_quoted_lines(lines, ORDER_FORMAT).withColumn(
        "is_suspect", is_suspect
    )
    records = stage(flagged_records, "order-records")
    suspect_records = split_lines(records.filter("is_suspect"), "line", ORDER_FORMAT)
    malformed_records = require_non_null(
        suspect_records.drop("is_suspect", "fields"), ["defect"]
    )
    report_columns = ["file_name", "line_no", "defect"]
    report_problems(
        malformed_records, f"{output}/unusable_records", report_columns, strict
    )
    return records.drop("is_suspect")

"""Order tables: one loaded incrementally by file, and one partitioned by month for backfills."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemill.operators import lookup_join, measure_skew, select_once, sum_or_zero
from tidemill.plans.orders.cleaning import (
    CLEAN_SCHEMA,
    STANDARD,
    CleaningOptions,
    clean_fields,
    clean_lines,
    cleaned,
    extract_order_fields,
)
from tidemill.sinks import read_parquet, write_partitioned_parquet
from tidemill.storage.filesystem import Folder
from tidemill.storage.scratch import stage


class OrderLoader:
    """Loads each delivered file exactly once, as part of a numbered run.

    A run writes `<output>/orders/load_run=<n>`, then its file manifest to
    `<output>/files/load_run=<n>`, and finally a commit record in `<output>/runs`. Readers see only
    committed runs. An interrupted run can be retried, or the next run will pick up its files.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output
        self._runs = Folder(spark, f"{output}/runs")
        for table in ("orders", "files"):
            Folder(spark, f"{output}/{table}").create()

    def load(
        self, run: int, lines: DataFrame, arrived_before: datetime | None = None
    ) -> None:
        """Load the files in `lines` that have arrived and have not been loaded yet."""
        new_files = self.new_files(lines, arrived_before)
        if not new_files.isEmpty():
            self.write_orders(run, lines, new_files)
            self.record_files(run, new_files)

    def new_files(
        self, lines: DataFrame, arrived_before: datetime | None = None
    ) -> DataFrame:
        """Return the files to load, with their line ID ranges.

        A file's arrival time is the latest `received_at` of its lines. The result is staged, so
        Spark knows its size and can join it without shuffling the lines.
        """
        files = lines.groupBy("file_name").agg(
            F.max("received_at").alias("arrived_at"),
            F.min("line_id").alias("first_line_id"),
            F.max("line_id").alias("last_line_id"),
        )
        if arrived_before:
            files = files.filter(F.col("arrived_at") < arrived_before)
        return stage(files.join(self.files(), "file_name", "anti"), "new-files")

    def write_orders(self, run: int, lines: DataFrame, files: DataFrame) -> None:
        """Write a run's orders without committing. Only the lines of the given files are parsed."""
        if run in self._recorded_runs():
            raise ValueError(f"run {run} is finished; new files need a new run number")
        # Line IDs increase in ingestion order, so these bounds let the scan skip older data.
        id_range = files.agg(F.min("first_line_id"), F.max("last_line_id")).first()
        in_range = F.col("line_id").between(*id_range)
        recent_lines = lines.filter(in_range).select("file_name", "line_id", "line")
        new_lines = lookup_join(
            recent_lines,
            files,
            measure_skew(recent_lines, ["file_name"]),
            "line_id",
            "semi",
        )
        clean_lines(new_lines).write.parquet(
            f"{self.output}/orders/load_run={run}", mode="overwrite"
        )

    def record_files(self, run: int, files: DataFrame) -> None:
        """Write the file manifest and commit the run, making its orders visible."""
        files.write.parquet(f"{self.output}/files/load_run={run}", mode="overwrite")
        self._runs.write_record(f"{run}.json", {"load_run": run})

    def files(self) -> DataFrame:
        """Return the `file_name` and `load_run` of every loaded file."""
        return self._read("files", "file_name string")

    def orders(self) -> DataFrame:
        """Return every loaded order, with its `file_name`, `line_id` and `load_run`."""
        return self._read("orders", f"file_name string, line_id bigint, {CLEAN_SCHEMA}")

    def file_totals(self) -> DataFrame:
        """Return the load run, order count and passenger count for each loaded file."""
        return (
            self.files()
            .unionByName(self.orders(), allowMissingColumns=True)
            .groupBy("file_name", "load_run")
            .agg(
                F.count("line_id").alias("n_orders"),
                sum_or_zero("no_pax").alias("passengers"),
            )
        )

    def _recorded_runs(self) -> list[int]:
        return [int(name.removesuffix(".json")) for name in self._runs.find("*.json")]

    def _read(self, table: str, schema: str) -> DataFrame:
        df = self.spark.read.schema(f"{schema}, load_run int").parquet(
            f"{self.output}/{table}"
        )
        return df.filter(F.col("load_run").isin(self._recorded_runs()))


class MonthlyOrders:
    """Cleaned orders in `<output>/orders_by_month`, partitioned by departure month."""

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.path = f"{output}/orders_by_month"

    def store(self, lines: DataFrame, options: CleaningOptions = STANDARD) -> None:
        """Overwrite the whole table with the orders parsed from `lines`."""
        self._write(clean_fields(self._dated_fields(lines), options), keep_others=False)

    def backfill(
        self, lines: DataFrame, start: date, end: date, options: CleaningOptions
    ) -> None:
        """Reprocess whole months from `start` to `end` inclusive, leaving other partitions intact."""
        in_range = F.col("departure_month").between(start.replace(day=1), end)
        backfill_orders = self._dated_fields(lines).filter(in_range)
        self._write(clean_fields(backfill_orders, options), keep_others=True)

    def read(self) -> DataFrame:
        """Read the stored orders, including `departure_month`."""
        schema = StructType.fromDDL(f"{CLEAN_SCHEMA}, departure_month date")
        return read_parquet(self.spark, self.path, schema)

    def month_totals(self) -> DataFrame:
        """Count each month's orders (`n_orders`) and those with a return date (`n_returns`)."""
        totals = F.count("*").alias("n_orders"), F.count("return_date").alias(
            "n_returns"
        )
        return self.read().groupBy("departure_month").agg(*totals)

    @staticmethod
    def _dated_fields(lines: DataFrame) -> DataFrame:
        month = F.trunc(cleaned("departure_date"), "month")
        return select_once(
            extract_order_fields(lines.select("line")), "*", departure_month=month
        )

    def _write(self, orders: DataFrame, keep_others: bool) -> None:
        partition_columns = ["departure_month"]
        write_partitioned_parquet(
            orders, self.path, partition_columns, keep_others=keep_others
        )

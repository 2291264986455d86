"""Enforce data retention by deleting inactive accounts from a stored export."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.operators import lookup_join, measure_skew
from tidemill.plans.users.accounts import flatten_records
from tidemill.plans.users.publish import EXPORT_PARTITIONS, FLAT_USER_SCHEMA
from tidemill.sinks import read_parquet, write_partitioned_parquet
from tidemill.storage.scratch import stage
from tidemill.storage.switched import RotatingOutput


class RetainedSightings:
    """All account records, partitioned by gender and state in `<output>/retained_sightings`.

    Expired accounts span all partitions, so a purge copies the remaining rows once, switches
    readers to the new copy, and then overwrites the old copy with an empty DataFrame.
    """

    _SCHEMA = f"record_id bigint, fetched_at timestamp, {FLAT_USER_SCHEMA}"

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self._copies = RotatingOutput(spark, f"{output}/retained_sightings")

    def store(self, records: DataFrame) -> None:
        """Overwrite the export with the given user records."""
        self._replace(flatten_records(records).select(*self.read().columns))
        self._empty_old_copies()

    def read(self) -> DataFrame:
        """Read the stored account records."""
        return read_parquet(
            self.spark, self._copies.current(), self._SCHEMA, EXPORT_PARTITIONS
        )

    def erase_lapsed(self, cutoff: datetime) -> None:
        """Delete all rows of accounts last seen before `cutoff`. Rerun if interrupted.

        Each record without a username is treated as a separate account.
        """
        records = self.read()
        is_recent = F.col("fetched_at") >= cutoff
        has_username = F.coalesce("username", F.lit("")) != ""
        identified_df = records.filter(has_username)
        accounts = identified_df.groupBy("username").agg(
            F.bool_or(is_recent).alias("is_active")
        )
        expired_df = stage(
            accounts.filter("NOT is_active").select("username"), "lapsed-accounts"
        )
        if (
            not expired_df.isEmpty()
            or not records.filter(~has_username & ~is_recent).isEmpty()
        ):
            skew = measure_skew(identified_df, ["username"])
            active_df = lookup_join(
                identified_df, expired_df, skew, "record_id", "anti"
            )
            self._replace(
                records.filter(~has_username & is_recent).unionByName(active_df)
            )
        self._empty_old_copies()

    def _replace(self, df: DataFrame) -> None:
        self._copies.replace(
            lambda path: write_partitioned_parquet(df, path, EXPORT_PARTITIONS)
        )

    def _empty_old_copies(self) -> None:
        for path in self._copies.others():
            write_partitioned_parquet(self.read().limit(0), path, EXPORT_PARTITIONS)

"""Estimate rolling distinct account counts from daily HyperLogLog (HLL) sketches."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemill.functions import utc_day
from tidemill.operators import distinct_sketch, select_columns
from tidemill.plans.users.accounts import flatten_account_records

_SUMMARY_SCHEMA = "state string, seen_day date, n_sightings bigint, accounts binary"


def store_daily_summaries(records: DataFrame, output: str) -> None:
    """Write a record count and an HLL sketch of usernames for each state and UTC day."""
    summaries = (
        flatten_account_records(records)
        .groupBy("state", utc_day("fetched_at").alias("seen_day"))
        .agg(
            F.count("*").alias("n_sightings"),
            distinct_sketch("username").alias("accounts"),
        )
    )
    summaries.write.parquet(f"{output}/daily_reach", mode="overwrite")


def read_daily_summaries(spark: SparkSession, output: str) -> DataFrame:
    """Read the daily summaries stored under `output`."""
    return spark.read.schema(_SUMMARY_SCHEMA).parquet(f"{output}/daily_reach")


def rolling_reach(summaries: DataFrame, days: int = 28) -> DataFrame:
    """Return rolling record counts and approximate distinct accounts per state and day.

    Each window spans `days` days, up to and including `seen_day`.
    """
    window = (
        Window.partitionBy("state")
        .orderBy(F.unix_date("seen_day"))
        .rangeBetween(1 - days, 0)
    )
    return select_columns(
        summaries,
        "state",
        "seen_day",
        n_sightings=F.sum("n_sightings").over(window),
        approx_users=F.hll_sketch_estimate(F.hll_union_agg("accounts").over(window)),
    )

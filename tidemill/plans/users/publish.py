"""Publish provider counts as CSV and flattened users as Parquet partitioned by gender and state.

Each entry point decodes the responses once. Invalid responses and elements are reported in
`<output>/unusable_responses`; if there are any, a `strict` run fails and leaves existing outputs
unchanged.

Downstream consumers expect one file per export partition, which requires a single writer task per
partition. Set `one_file=False` for large exports so that files and tasks scale with partition size.
"""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemill.functions import email_provider, empty_to_null
from tidemill.functions.clock import PUBLISHING_ZONE
from tidemill.operators import count_by, require_non_null, select_columns, sum_or_zero
from tidemill.plans.stamp import local_load_time
from tidemill.plans.users.responses import decode_users
from tidemill.sinks import read_csv, read_parquet, write_csv, write_partitioned_parquet
from tidemill.sources import report_problems
from tidemill.sources.problems import handle_problems
from tidemill.storage.scratch import cut_lineage, stage

COUNTS_FOLDER = "user_provider_counts"
COUNTS_SCHEMA = "gender string, email_provider string, count bigint"

EXPORT_FOLDER = "user_export"
EXPORT_PARTITIONS = ("gender", "state")
FLAT_USER_SCHEMA = """
    email string, gender string, city string, state string, last string, phone string,
    registered bigint, username string, dob bigint"""


class PublishedUsers(NamedTuple):
    """Both outputs of the user job, as read back from storage."""

    counts: DataFrame
    export: DataFrame


def count_by_provider(users: DataFrame) -> DataFrame:
    """Count users by gender and email provider."""
    group_keys = select_columns(users, "gender", email_provider=email_provider("email"))
    return count_by(group_keys, group_keys.columns)


def publish_provider_counts(
    responses: DataFrame, output: str, single_file: bool = False, strict: bool = False
) -> DataFrame:
    """Publish the counts in `<output>/user_provider_counts`, and return them."""
    users = _decode_valid_users(responses, ["gender", "email"], output, strict)
    return _write_counts(users, output, single_file)


def publish_user_export(
    responses: DataFrame,
    output: str,
    as_of: datetime | None = None,
    zone: str = PUBLISHING_ZONE,
    strict: bool = False,
    one_file: bool = True,
) -> DataFrame:
    """Publish the users with their local load time in `<output>/user_export`, and read it back."""
    users = _decode_valid_users(
        responses, StructType.fromDDL(FLAT_USER_SCHEMA).names, output, strict
    )
    return _write_export(users, output, as_of, zone, one_file)


def publish_users(
    responses: DataFrame,
    output: str,
    as_of: datetime | None = None,
    zone: str = PUBLISHING_ZONE,
    single_file: bool = False,
    strict: bool = False,
    one_file: bool = True,
) -> PublishedUsers:
    """Publish the counts and the export from a single scan of the responses."""
    users = _decode_valid_users(
        responses, StructType.fromDDL(FLAT_USER_SCHEMA).names, output, strict
    )
    _write_counts(users, output, single_file)
    export = _write_export(users, output, as_of, zone, one_file)
    return PublishedUsers(read_counts(responses.sparkSession, output), export)


def read_counts(spark: SparkSession, output: str) -> DataFrame:
    """Read the provider counts published under `output`."""
    return read_csv(spark, f"{output}/{COUNTS_FOLDER}", COUNTS_SCHEMA)


def read_export(
    spark: SparkSession, output: str, **partition_filters: str
) -> DataFrame:
    """Read the export under `output`, optionally pruning partitions by `gender` or `state`."""
    schema = StructType.fromDDL(f"{FLAT_USER_SCHEMA}, current_time timestamp_ntz")
    return read_parquet(
        spark, f"{output}/{EXPORT_FOLDER}", schema, EXPORT_PARTITIONS, partition_filters
    )


def compare_outputs(published: PublishedUsers) -> DataFrame:
    """Return each output's user count and the export's state partition count, per gender."""
    provider_counts = select_columns(
        published.counts, "count", gender=empty_to_null("gender")
    )
    partition_counts = count_by(published.export, EXPORT_PARTITIONS, "n_rows")
    return (
        provider_counts.unionByName(partition_counts, allowMissingColumns=True)
        .groupBy("gender")
        .agg(
            sum_or_zero("count").alias("counted_users"),
            sum_or_zero("n_rows").alias("exported_users"),
            F.count("n_rows").alias("state_folders"),
        )
    )


def city_totals(export: DataFrame) -> DataFrame:
    """Return the row count and earliest and latest registration times per state and city."""
    return export.groupBy("state", "city").agg(
        F.count("*").alias("n_rows"),
        F.min("registered").alias("first_registered"),
        F.max("registered").alias("last_registered"),
    )


def _decode_valid_users(
    responses: DataFrame, columns: Sequence[str], output: str, strict: bool
) -> DataFrame:
    error_cols = ["payload_id", "result_pos", "problem"]
    decoded = decode_users(responses.select("payload_id", "body"), on_error="keep")
    staged = stage(decoded.select(*error_cols, *columns), "users")
    invalid_rows = require_non_null(staged, ["problem"]).select(*error_cols)
    report_problems(invalid_rows, f"{output}/unusable_responses", error_cols, strict)
    return handle_problems(staged, ["payload_id"], "result_pos", "skip").select(
        *columns
    )


def _write_counts(users: DataFrame, output: str, single_file: bool) -> DataFrame:
    counts = cut_lineage(count_by_provider(users))
    write_csv(counts, f"{output}/{COUNTS_FOLDER}", single_file)
    return counts


def _write_export(
    users: DataFrame, output: str, as_of: datetime | None, zone: str, one_file: bool
) -> DataFrame:
    timestamped_users = users.withColumn("current_time", local_load_time(as_of, zone))
    path = f"{output}/{EXPORT_FOLDER}"
    write_partitioned_parquet(
        timestamped_users, path, EXPORT_PARTITIONS, one_file=one_file
    )
    return read_export(users.sparkSession, output)

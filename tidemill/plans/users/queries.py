"""Run the user jobs on a directory of landing tables, writing outputs to scratch directories."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions import scalar_udf
from tidemill.operators import null_safe_join, select_columns, select_nested
from tidemill.plans.batches import batch_number, split_by_quarter
from tidemill.plans.stamp import FIXED_LOAD_TIMESTAMP
from tidemill.plans.users import (
    accounts,
    checks,
    maintenance,
    publish,
    reach,
    responses,
)
from tidemill.plans.users.retention import RetainedSightings
from tidemill.sinks import read_parquet, write_partitioned_parquet
from tidemill.sources import load_table
from tidemill.storage.scratch import create_scratch_folder, stage

RETENTION_CUTOFF = datetime(2020, 4, 1, tzinfo=UTC)


def _load_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "user_payloads")


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "user_records")


def user_payload_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the responses to one row per user, with its payload ID and result position."""
    return responses.decode_users(
        _load_responses(spark, data_dir).select("payload_id", "body")
    )


def user_payload_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every response, flagging malformed and duplicate payloads."""
    output = create_scratch_folder(spark, "response-validation")
    return responses.validate_responses(_load_responses(spark, data_dir), output)


def user_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types returned by the API, with first and last seen times."""
    return responses.detect_schema_drift(_load_responses(spark, data_dir))


def user_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a schema from all user objects, store them with it and return its fields."""
    output = create_scratch_folder(spark, "inferred-users")
    return responses.store_with_inferred_schema(
        _load_responses(spark, data_dir), output
    )


def user_provider_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish user counts by gender and email provider as CSV and return them."""
    output = create_scratch_folder(spark, "provider-counts")
    return publish.publish_provider_counts(_load_responses(spark, data_dir), output)


def user_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export flattened users as Parquet partitioned by gender and state, and read them back."""
    output = create_scratch_folder(spark, "user-export")
    return publish.publish_user_export(
        _load_responses(spark, data_dir), output, FIXED_LOAD_TIMESTAMP
    )


def user_publish_both(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the counts and the export in one run and reconcile their totals by gender."""
    output = create_scratch_folder(spark, "users")
    published = publish.publish_users(
        _load_responses(spark, data_dir), output, FIXED_LOAD_TIMESTAMP
    )
    return publish.compare_outputs(published)


def user_export_partition_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate female users by state and city, reading an export with partition pruning."""
    users = select_nested(_records(spark, data_dir), responses.USER_PATHS)
    path = f"{create_scratch_folder(spark, 'partition-read')}/{publish.EXPORT_FOLDER}"
    write_partitioned_parquet(users, path, publish.EXPORT_PARTITIONS)
    partition_filters = {"gender": "female"}
    female_users = read_parquet(
        spark, path, users.schema, publish.EXPORT_PARTITIONS, partition_filters
    )
    return publish.city_totals(female_users)


def user_export_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all records in three batches and return the export of current users."""
    records, n_batches = _records(spark, data_dir), 3
    export = maintenance.open_current_export(
        spark, create_scratch_folder(spark, "user-upsert")
    )
    batch_col = batch_number(records, F.col("record_id"), n_batches)
    for i in range(n_batches):
        maintenance.upsert_account_records(
            export, f"batch {i}", records.filter(batch_col == i)
        )
    export.compact()
    return export.read()


def user_export_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append quarterly batches to an export, compact it and return per-partition statistics."""
    export = maintenance.open_append_export(
        spark, create_scratch_folder(spark, "user-compaction")
    )
    for quarter, records in split_by_quarter(_records(spark, data_dir), "fetched_at"):
        export.append(quarter.isoformat(), accounts.flatten_records(records))
    partition_cols = publish.EXPORT_PARTITIONS
    stats_before = maintenance.summarize_partitions(export).selectExpr(
        *partition_cols, "n_files AS files_before"
    )
    export.compact(one_file=True)
    stats_after = maintenance.summarize_partitions(export).withColumnRenamed(
        "n_files", "files_after"
    )
    comparison = null_safe_join(stats_after, stats_before, partition_cols)
    return comparison.select(
        *partition_cols, "n_rows", "n_usernames", "files_before", "files_after"
    )


def user_export_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase accounts not seen since the retention cutoff and return the remaining records."""
    export = RetainedSightings(spark, create_scratch_folder(spark, "user-erasure"))
    export.store(_records(spark, data_dir))
    export.erase_lapsed(RETENTION_CUTOFF)
    return export.read()


def provider_counts_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account counts and net changes by gender and provider after each quarterly load."""
    counts = maintenance.ProviderCounts(
        spark, create_scratch_folder(spark, "incremental-counts")
    )
    loads = split_by_quarter(
        accounts.filter_account_records(_records(spark, data_dir)), "fetched_at"
    )
    for quarter, records in loads[:-1]:
        counts.load(quarter, records)
    # Replay the first load's records with the last load; the duplicates must not affect the counts.
    for quarter, records in loads[-1:]:
        counts.load(quarter, records.union(loads[0][1]))
    counts.publish()
    return counts.history.read().withColumnRenamed("load_date", "quarter_start")


def user_record_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failed data quality checks for each invalid user record."""
    return checks.partition_by_validity(
        _records(spark, data_dir), create_scratch_folder(spark, "user-checks")
    )


def user_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, stage and return each user's address history."""
    return stage(
        accounts.build_address_history(_records(spark, data_dir)), "address-history"
    )


def provider_share_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three email providers per state, using each account's latest record."""
    return accounts.provider_shares(_records(spark, data_dir))


def registration_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users by local registration month, gender and age band."""
    return accounts.registration_cohorts(_records(spark, data_dir))


def user_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts linked by shared email addresses or phone numbers."""
    return accounts.cluster_identities(_records(spark, data_dir))


def approx_rolling_user_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 28-day distinct accounts per state from stored daily summaries."""
    output = create_scratch_folder(spark, "user-reach")
    reach.store_daily_summaries(_records(spark, data_dir), output)
    return reach.rolling_reach(reach.read_daily_summaries(spark, output))


def custom_function_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each record's email provider with a Python UDF."""
    provider_udf = scalar_udf(lambda email: email.rpartition("@")[2], "string")
    records = _records(spark, data_dir)
    return select_columns(
        records, "record_id", "email", email_provider=provider_udf("email")
    )

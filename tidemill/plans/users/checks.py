"""Data quality checks for user records that would corrupt the counts or the export."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions import empty_to_null, names_that_hold, null_unless_match
from tidemill.sinks import read_parquet, replacing_folders

GENDERS = ("female", "male")


def failed_checks() -> Column:
    """Return an array column with the names of the checks that a nested user record fails."""
    return names_that_hold(
        {
            "email": null_unless_match("email", r"^[^@ ]++@[^@ ]++\z").isNull(),
            "gender": F.col("gender").isNull() | ~F.col("gender").isin(*GENDERS),
            "state": empty_to_null("location.state").isNull(),
            "username": empty_to_null("username").isNull(),
            "registered_in_future": F.col("registered") > F.unix_seconds("fetched_at"),
            "born_after_registration": F.col("dob") > F.col("registered"),
        }
    )


def partition_by_validity(records: DataFrame, output: str) -> DataFrame:
    """Sort records into `<output>/checked_records/status=sound` and `status=failing` in one pass.

    Returns one row per `record_id` and `failed_check`.
    """
    status = F.when(F.array_size("failed_checks") == 0, "sound").otherwise("failing")
    checked_records = records.withColumn("failed_checks", failed_checks()).withColumn(
        "status", status
    )
    path = f"{output}/checked_records"
    replacing_folders(checked_records, ["status"]).parquet(path)
    return (
        read_parquet(records.sparkSession, path, checked_records.schema)
        .filter(F.col("status") == "failing")
        .select("record_id", F.explode("failed_checks").alias("failed_check"))
    )

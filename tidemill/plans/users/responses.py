"""Parse and validate user API responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.functions import fingerprint, first_match
from tidemill.operators import (
    lookup_join,
    measure_skew,
    require_non_null,
    select_columns,
    select_nested,
    unwrap_struct,
)
from tidemill.session import session_settings
from tidemill.sources import (
    infer_records,
    is_object,
    json_envelope,
    members_by_shape,
    open_envelope,
    report_problems,
)
from tidemill.sources.problems import OnError
from tidemill.storage.scratch import stage

USER_SCHEMA = """
    email string, gender string, location struct<city: string, state: string>,
    name struct<last: string>, phone string, registered bigint, username string, dob bigint"""

# Field paths of the published user columns. Each column is named after its leaf field.
USER_PATHS = (
    "email",
    "gender",
    "location.city",
    "location.state",
    "name.last",
    "phone",
    "registered",
    "username",
    "dob",
)


def decode_users(responses: DataFrame, on_error: OnError = "skip") -> DataFrame:
    """Explode each response's `body` into one flattened row per user, indexed by `result_pos`."""
    records = json_envelope(
        responses, "body", USER_SCHEMA, member="user", on_error=on_error
    )
    metadata_cols = [name for name in records.columns if name != "record"]
    return select_nested(
        unwrap_struct(records, "record"), [*metadata_cols, *USER_PATHS]
    )


def validate_responses(
    responses: DataFrame, output: str, strict: bool = False
) -> DataFrame:
    """Assign each response a `verdict` and flag valid ones that duplicate an earlier body.

    Invalid responses are copied to `<output>/response_quarantine`. Valid responses with elements
    that contain no user are listed in `<output>/partial_responses`. `strict` mode fails on either.
    """
    is_valid = F.col("problem").isNull()
    users = F.filter(
        "elements", lambda x: is_object(F.try_variant_get(x, "$.user", "variant"))
    )
    validated_df = select_columns(
        open_envelope(responses, "body"),
        "payload_id",
        verdict=F.coalesce("problem", F.lit("ok")),
        n_results=F.array_size("elements"),
        n_users=F.array_size(users),
        body_print=F.when(is_valid, fingerprint("body")),
        unusable=F.when(~is_valid, F.struct(*responses.columns)),
    ).transform(stage, "response-verdicts")

    invalid_df = validated_df.filter(F.col("verdict") != "ok")
    valid_df = validated_df.filter(F.col("verdict") == "ok")
    quarantined = invalid_df.select("unusable.*", "verdict")
    report_problems(
        quarantined, f"{output}/response_quarantine", ["payload_id", "verdict"], strict
    )
    partial_df = valid_df.filter("n_users < n_results").select(
        "payload_id", "n_results", "n_users"
    )
    report_problems(
        partial_df, f"{output}/partial_responses", partial_df.columns, strict
    )

    duplicates = (
        valid_df.groupBy("body_print")
        .agg(F.min("payload_id").alias("original"), F.count("*").alias("n_copies"))
        .filter(F.col("n_copies") > 1)
    )
    return (
        lookup_join(
            valid_df, duplicates, measure_skew(valid_df, ["body_print"]), "payload_id"
        )
        .withColumn("repeat_of", F.nullif("original", "payload_id"))
        .unionByName(invalid_df, allowMissingColumns=True)
        .select("payload_id", "verdict", "n_results", "n_users", "repeat_of")
    )


def detect_schema_drift(responses: DataFrame) -> DataFrame:
    """Return the user count and first and last seen times for each field path and JSON type."""
    bodies = responses.select("fetched_at", "body")
    users = json_envelope(bodies, "body", "variant", member="user", on_error="skip")
    fields_df = members_by_shape(
        users, "record", first_seen=F.min("fetched_at"), last_seen=F.max("fetched_at")
    )
    json_type_mapping = [("bigint|double", "number"), ("struct", "object")]
    field_types_df = select_columns(
        fields_df,
        "shape",
        "n_records",
        "first_seen",
        "last_seen",
        path=F.array_join("path", "."),
        json_type=first_match("kind", json_type_mapping, otherwise=F.col("kind")),
    )
    # A field named "a.b" has the same path as b nested in a. Deduplicate to count each user once.
    return (
        field_types_df.distinct()
        .groupBy("path", "json_type")
        .agg(
            F.sum("n_records").alias("n_users"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def store_with_inferred_schema(responses: DataFrame, output: str) -> DataFrame:
    """Store all users with all their fields and return the inferred schema.

    Valid responses are landed as JSON Lines in `<output>/user_responses`. Users are read from
    there with schema inference and written as Parquet to `<output>/users`.
    """
    spark = responses.sparkSession
    raw_path = f"{output}/user_responses"
    valid = require_non_null(
        open_envelope(responses.select("body"), "body"), ["elements"]
    )
    # Line breaks are safe to strip because valid JSON only has them between tokens.
    valid.select(F.regexp_replace("body", r"[\r\n]\s*", "")).write.mode(
        "overwrite"
    ).text(raw_path)
    # JSON field names are case-sensitive.
    with session_settings(spark, {"spark.sql.caseSensitive": "true"}):
        users, field_paths = infer_records(
            spark, raw_path, envelope=("results", "user")
        )
        if users.columns:
            users.write.parquet(f"{output}/users", mode="overwrite")
    return field_paths

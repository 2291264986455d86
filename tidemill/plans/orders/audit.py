"""Audit, quarantine and profile the lines of incoming order files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions import (
    fingerprint,
    first_true,
    normalize_date,
    normalize_time,
    null_if_missing,
    whole_number,
)
from tidemill.operators import (
    count_by,
    exclude_values,
    most_frequent,
    select_columns,
    sum_or_zero,
)
from tidemill.plans.orders.cleaning import ORDER_FORMAT, ORDER_POSITIONS
from tidemill.sinks import read_parquet, write_partitioned_parquet
from tidemill.sources import LineFormat, skip_bad_lines, split_lines
from tidemill.storage.scratch import stage

_ROUTE_POSITION = next(
    position
    for position, name in ORDER_POSITIONS.items()
    if name == "destination_route"
)

# Minimum percentage of a field's values that must parse as a type for that type to be inferred.
_MIN_TYPE_MATCH_PERCENT = 80


def drop_reason() -> Column:
    """Return the reason cleaning drops a line parsed by `split_lines`, or null if it is valid."""
    no_route = null_if_missing(F.get("fields", _ROUTE_POSITION)).isNull()
    return F.coalesce("defect", F.when(no_route, "no_route"))


def with_drop_reason(lines: DataFrame) -> DataFrame:
    """Add each line's drop `reason` (null for valid lines) and field count `n_fields`."""
    return select_columns(
        split_lines(lines, "line", ORDER_FORMAT),
        *lines.columns,
        reason=drop_reason(),
        n_fields=F.when(~F.col("defect").eqNullSafe("blank"), F.array_size("fields")),
    )


def quarantine_lines(lines: DataFrame, output: str) -> DataFrame:
    """Keep the dropped lines, unchanged, in `<output>/line_quarantine/reason=<reason>`."""
    dropped = (
        with_drop_reason(lines)
        .filter(F.col("reason").isNotNull())
        .select("line_id", "file_name", "line_no", "reason", "n_fields", "line")
    )
    path = f"{output}/line_quarantine"
    write_partitioned_parquet(dropped, path, ["reason"])
    return read_parquet(lines.sparkSession, path, dropped.schema)


def audit_files(lines: DataFrame) -> DataFrame:
    """Count total, valid, padded and duplicate lines per file, and flag resent files."""
    is_valid = F.col("reason").isNull()
    audit_columns = ["file_name", "line_id", "received_at", "reason", "n_fields"]
    validated = select_columns(
        with_drop_reason(lines), *audit_columns, line_print=fingerprint("line")
    )
    validated = stage(validated, "checked-lines")
    file_stats = validated.groupBy("file_name").agg(
        F.count("*").alias("n_lines"),
        F.count_if(is_valid).alias("n_kept"),
        F.count_if(is_valid & (F.col("n_fields") < ORDER_FORMAT.width)).alias(
            "n_padded"
        ),
        F.max("received_at").alias("last_received_at"),
    )
    # Each distinct line has exactly one first occurrence, so duplicates can be counted by
    # subtraction, avoiding a self-join.
    first_occurrences = (
        validated.filter(is_valid)
        .groupBy("line_print")
        .agg(F.min_by("file_name", "line_id").alias("file_name"))
    )
    n_new = F.coalesce("n_new", F.lit(0))
    return file_stats.join(
        count_by(first_occurrences, ["file_name"], "n_new"), "file_name", "left"
    ).select(
        "file_name",
        "n_lines",
        "n_kept",
        "n_padded",
        (F.col("n_kept") - n_new).alias("n_repeated"),
        ((F.col("n_kept") > 0) & (n_new == 0)).alias("is_resend"),
        "last_received_at",
    )


def count_values_by_position(
    lines: DataFrame, line_format: LineFormat = ORDER_FORMAT
) -> DataFrame:
    """Count occurrences (`n`) of each non-null `value` per `field_pos` in the parseable lines."""
    fields = skip_bad_lines(lines.select("line"), "line", line_format).select(
        F.posexplode("fields").alias("field_pos", "value")
    )
    return count_by(
        exclude_values(fields, "value", line_format.missing), fields.columns, "n"
    )


def profile_columns(
    lines: DataFrame, line_format: LineFormat = ORDER_FORMAT
) -> DataFrame:
    """Profile each field of a headerless file: non-null count, cardinality, mode and inferred type.

    Type inference runs once per distinct value, not once per line.
    """
    parsers = {"integer": whole_number, "date": normalize_date, "time": normalize_time}
    n_filled = sum_or_zero("n")
    type_rules = [(n_filled == 0, "empty")]
    for type_name, parse in parsers.items():
        n_parsed = F.sum(F.when(parse("value").isNotNull(), F.col("n")))
        type_rules.append(
            (100 * n_parsed >= _MIN_TYPE_MATCH_PERCENT * n_filled, type_name)
        )

    positions = lines.sparkSession.range(line_format.width).select(
        F.col("id").cast("int").alias("field_pos")
    )
    return (
        count_values_by_position(lines, line_format)
        .unionByName(positions, allowMissingColumns=True)
        .groupBy("field_pos")
        .agg(
            n_filled.alias("n_filled"),
            F.count("value").alias("n_distinct"),
            F.max(F.length("value")).alias("max_length"),
            most_frequent("value", "n").alias("top_value"),
            F.coalesce(F.max("n"), F.lit(0)).alias("top_count"),
            first_true(type_rules, otherwise="text").alias("guessed_type"),
        )
    )

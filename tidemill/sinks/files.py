"""CSV, Parquet and JSON writers, with matching readers that round-trip the values.

Writers use Spark's save modes and overwrite existing output by default.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StringType, StructType

from tidemill.functions.base import named
from tidemill.functions.text import empty_to_null
from tidemill.operators.columns import nan_to_null
from tidemill.session import shuffle_partitions
from tidemill.sinks.folders import (
    from_folder_values,
    partition_filter,
    stored_schema,
    to_folder_values,
)

JSON_OPTIONS = {"ignoreNullFields": "false"}

# Quotes are doubled as in RFC 4180, and values are not trimmed. Null is written as an empty field
# and an empty string as a pair of quotes.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(
    df: DataFrame, path: str, single_file: bool = False, mode: str = "overwrite"
) -> None:
    """Write CSV with a header. `single_file` uses one task regardless of data size."""
    output_df = df.repartition(1) if single_file else df
    output_df.write.options(**_CSV_OPTIONS).csv(path, mode=mode)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the output of `write_csv`, distinguishing nulls from empty strings."""
    # Spark also reads a quoted empty field as null unless `nullValue` is set to something else.
    reader = spark.read.options(**_CSV_OPTIONS, multiLine="true", nullValue=chr(0xFFFF))
    return reader.schema(schema).csv(path)


def one_file_per_partition(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Repartition so that a write partitioned on `by` produces one file per output partition.

    Partitions are written in parallel, but each by a single task regardless of its size.
    """
    # Spark writes empty strings and nulls to the same partition directory.
    string_cols = [
        name for name in by if isinstance(df.schema[name].dataType, StringType)
    ]
    df = df.withColumns({name: empty_to_null(named(name)) for name in string_cols})
    return df.repartition(shuffle_partitions(df.sparkSession), *by)


def write_partitioned_parquet(
    df: DataFrame,
    path: str,
    by: Sequence[str],
    mode: str = "overwrite",
    one_file: bool = False,
    keep_others: bool = False,
) -> None:
    """Write Hive-style partitioned Parquet. Empty strings in the `by` columns are stored as null.

    Spark's rebalancing picks each partition's file and task count based on its size; `one_file`
    forces exactly one. Overwriting replaces the entire target, including stale partitions.
    `keep_others` enables dynamic partition overwrite, replacing only partitions present in `df`.
    """
    encoded = to_folder_values(df, by)
    output_df = (
        one_file_per_partition(encoded, by)
        if one_file
        else encoded.hint("rebalance", *by)
    )
    scope = "dynamic" if keep_others else "static"
    output_df.write.partitionBy(*by).option("partitionOverwriteMode", scope).parquet(
        path, mode=mode
    )


def replacing_folders(df: DataFrame, by: Sequence[str]) -> DataFrameWriter:
    """Return a writer partitioned on `by` that overwrites the entire target without a shuffle."""
    return (
        df.write.partitionBy(*by)
        .mode("overwrite")
        .option("partitionOverwriteMode", "static")
    )


def read_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    by: Sequence[str] = (),
    partition_values: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read Parquet with an explicit schema, so a partition value like `state=07` stays a string.

    Values of the `by` partition columns that were hashed on write are restored.
    `partition_values` filters on some of these columns; files in other partitions are not opened.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    df = spark.read.schema(stored_schema(schema, by)).parquet(path)
    for name, value in (partition_values or {}).items():
        df = df.filter(partition_filter(name, value))
    return from_folder_values(df, by).select(*map(named, schema.fieldNames()))


def write_json_records(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write JSON Lines, including null fields. NaN is written as null."""
    nan_to_null(df).write.options(**JSON_OPTIONS).json(path, mode=mode)


def read_json_records(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the output of `write_json_records`, failing on records that do not match `schema`."""
    return spark.read.schema(schema).json(path, mode="FAILFAST")

"""Encode partition values as safe directory names so that no value can fail a write.

Spark names each partition directory after its value, which fails for long strings and control
characters, and it reserves `__HIVE_DEFAULT_PARTITION__` for null. Unsafe values are replaced with
a hash, and the original is kept in the data column `<name>_in_full`, which is null otherwise.
"""

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidemill.functions.base import named
from tidemill.functions.text import empty_to_null

# Escaping can triple a value's length, and file systems limit names to 255 bytes.
_MAX_VALUE_BYTES = 72
_UNSAFE_VALUE_PATTERN = r"[\x00-\x1f]|^(__HIVE_DEFAULT_PARTITION__|~[0-9a-f]{64})\z"


def to_folder_values(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Encode the string columns in `by` as safe partition values. Empty strings become null."""
    columns = {}
    for name in _text_columns(df.schema, by):
        value = named(name)
        is_unsafe = (F.octet_length(value) > _MAX_VALUE_BYTES) | value.rlike(
            _UNSAFE_VALUE_PATTERN
        )
        hashed_value = F.concat(F.lit("~"), F.sha2(value, 256))
        columns[name] = F.when(is_unsafe, hashed_value).otherwise(empty_to_null(value))
        columns[_full_value_column(name)] = F.when(is_unsafe, value)
    return df.withColumns(columns)


def stored_schema(schema: StructType, by: Sequence[str]) -> StructType:
    """Return the read schema for data encoded with `to_folder_values`."""
    extras = [
        StructField(_full_value_column(name), StringType())
        for name in _text_columns(schema, by)
    ]
    return StructType([*schema, *extras])


def from_folder_values(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Restore the partition values encoded by `to_folder_values`."""
    names = _text_columns(df.schema, by)
    restored = {
        name: F.coalesce(named(_full_value_column(name)), named(name)) for name in names
    }
    return df.withColumns(restored).drop(*map(_full_value_column, names))


def partition_filter(name: str, value: str) -> Column:
    """Build an equality predicate on an encoded column that allows partition pruning."""
    hashed_value = f"~{hashlib.sha256(value.encode()).hexdigest()}"
    matches_value = F.coalesce(named(_full_value_column(name)), named(name)) == value
    return named(name).isin(value, hashed_value) & matches_value


def _full_value_column(name: str) -> str:
    return f"{name}_in_full"


def _text_columns(schema: StructType, names: Sequence[str]) -> list[str]:
    return [name for name in names if isinstance(schema[name].dataType, StringType)]

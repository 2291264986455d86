"""Row filters with explicit null handling. A plain `NOT IN` or `<>` would drop nulls."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tidemill.functions.base import named


def exclude_values(df: DataFrame, column: str, values: Sequence[object]) -> DataFrame:
    """Drop rows where `column` equals any of `values`. Nulls are kept."""
    return df.filter(named(column).isNull() | ~named(column).isin(*values))


def drop_where_equal(df: DataFrame, column: str, value: object) -> DataFrame:
    """Drop rows where `column` equals `value`. Nulls are kept unless `value` is None."""
    return df.filter(~named(column).eqNullSafe(value))


def require_non_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of `columns`, using filters that push down to Parquet scans."""
    for column in columns:
        df = df.filter(named(column).isNotNull())
    return df

"""Python UDF helpers for custom logic that Spark's built-in functions cannot express."""

from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tidemill.functions.base import ColumnOrName, named


def scalar_udf(
    func: Callable[[Any], Any], return_type: DataType | str
) -> Callable[[ColumnOrName], Column]:
    """Wrap a single-argument function in an Arrow-optimized UDF.

    Null inputs return null without calling `func`.
    """

    def null_safe_func(value: Any) -> Any:
        return None if value is None else func(value)

    return F.udf(null_safe_func, return_type, useArrow=True)


def map_column(
    df: DataFrame,
    column: str,
    func: Callable[[Any], Any],
    return_type: DataType | str,
    into: str | None = None,
) -> DataFrame:
    """Apply a scalar function to `column`, replacing it unless `into` names an output column."""
    return df.withColumn(into or column, scalar_udf(func, return_type)(named(column)))

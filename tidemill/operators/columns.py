"""Operators for selecting, renaming and reshaping columns.

Spark silently ignores unknown columns in `drop` and in renames. These operators raise instead, so
that source schema drift fails the job rather than propagating to its output.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StructType,
)

from tidemill.functions.base import ColumnOrName, named


def require_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Return `df`, or raise a ValueError listing the missing columns."""
    existing = set(df.columns)
    missing = [name for name in names if name not in existing]
    if missing:
        raise ValueError(f"the input lacks the columns {missing}; it has {df.columns}")
    return df


def positional_column_name(position: int) -> str:
    """Return the default column name for a 0-based position in a headerless file."""
    return f"_c{position}"


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop columns by name."""
    return require_columns(df, names).drop(*names)


def first_columns(df: DataFrame, n: int) -> DataFrame:
    """Select the first `n` columns, or all of them if there are fewer."""
    return df.select(*map(named, df.columns[:n]))


def drop_positions(df: DataFrame, positions: Iterable[int]) -> DataFrame:
    """Drop columns by their current 0-based position."""
    names = df.columns
    return df.drop(*(names[position] for position in positions))


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously, so that two names can be swapped."""
    return require_columns(df, mapping).toDF(
        *(mapping.get(name, name) for name in df.columns)
    )


def name_positions(df: DataFrame, mapping: Mapping[int, str]) -> DataFrame:
    """Rename a headerless file's columns by original position, even if others were dropped."""
    return rename_columns(
        df, {positional_column_name(pos): name for pos, name in mapping.items()}
    )


def select_columns(
    df: DataFrame, /, *kept: ColumnOrName, **derived: Column
) -> DataFrame:
    """Select the `kept` columns, followed by the `derived` expressions aliased by keyword."""
    return df.select(*kept, *(value.alias(name) for name, value in derived.items()))


def select_once(df: DataFrame, /, *kept: ColumnOrName, **derived: Column) -> DataFrame:
    """Like `select_columns`, but downstream filters do not re-evaluate the derived expressions.

    Catalyst's predicate pushdown inlines projected expressions into filters, which repeats
    expensive parsing. Generator output is not inlined, so the expressions are wrapped in a
    single-row generator. Filters on `kept` columns are still pushed down to the scan.
    """
    values = F.struct(*(value.alias(name) for name, value in derived.items()))
    return df.select(*kept, F.inline(F.array(values)))


def constant_rows(rows: Sequence[tuple], names: Sequence[str]) -> Column:
    """Build a generator for `select` that cross joins each row with a few literal tuples."""
    return F.inline(F.array(*(F.struct(*map(F.lit, row)) for row in rows))).alias(
        *names
    )


def unwrap_struct(df: DataFrame, field: str) -> DataFrame:
    """Flatten a struct column by one level, replacing it with its fields."""
    names = require_columns(df, [field]).columns
    return df.select(
        *(f"`{name}`.*" if name == field else named(name) for name in names)
    )


def select_nested(df: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Select struct fields or map values by dotted path, aliased to the last path segment."""
    return df.select(*(F.col(path).alias(path.rpartition(".")[2]) for path in paths))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace every NaN with null, including inside structs, arrays and map values."""
    cleaned = {
        field.name: _nan_to_null(named(field.name), field.dataType)
        for field in df.schema
    }
    return select_columns(df, **cleaned)


def _nan_to_null(value: Column, data_type: DataType) -> Column:
    match data_type:
        case FloatType() | DoubleType():
            return F.when(~F.isnan(value), value)
        case ArrayType(elementType=element_type):
            return F.transform(
                value, lambda element: _nan_to_null(element, element_type)
            )
        case MapType(valueType=value_type):
            return F.transform_values(value, lambda _, v: _nan_to_null(v, value_type))
        case StructType(fields=fields):
            cleaned = [
                _nan_to_null(value[f.name], f.dataType).alias(f.name) for f in fields
            ]
            return F.when(value.isNotNull(), F.struct(*cleaned))
    return value

"""Parse packed records and headerless delimited text with variable field counts.

Spark's CSV reader cannot keep short lines while dropping long ones, and which lines it treats as
malformed depends on column pruning. Lines are therefore read as text and split with string
functions. For multiline records, see `text_files`.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.base import ColumnOrName, named
from tidemill.functions.rules import MISSING_MARKERS, first_true, null_if_missing
from tidemill.functions.text import empty_to_null
from tidemill.operators.columns import (
    positional_column_name,
    select_columns,
    select_once,
)

_QUOTED_PART = r'"(?:[^"]++|"")*+"'


@dataclass(frozen=True)
class LineFormat:
    """Expected field count, separator and null markers of a delimited line."""

    width: int
    sep: str = "\t"
    missing: Sequence[str] = MISSING_MARKERS

    def __post_init__(self):
        if len(self.sep) != 1 or self.sep == '"':
            raise ValueError(
                f"the separator must be one character and no quote: {self.sep!r}"
            )


def _escape_for_regex(character: str) -> str:
    """A pattern for one character, in the form that Java splits on without a regex engine."""
    return character if character.isalnum() else "\\" + character


def _field_pattern(line_format: LineFormat) -> str:
    return f'(?:{_QUOTED_PART}|(?!"))[^{_escape_for_regex(line_format.sep)}]*+'


def has_balanced_quotes(line: Column, line_format: LineFormat) -> Column:
    """Check whether every quoted field is closed within the line."""
    field = _field_pattern(line_format)
    return line.rlike(rf"^(?:{field}{_escape_for_regex(line_format.sep)})*+{field}\z")


def remove_unclosed_quote(line: Column, line_format: LineFormat) -> Column:
    """Remove the opening quote of an unclosed quoted field, if any.

    All subsequent quotes are paired, so removing it never leaves another field unclosed.
    """
    closed_fields = (
        f"(?:{_field_pattern(line_format)}{_escape_for_regex(line_format.sep)})*+"
    )
    return F.regexp_replace(line, f'^({closed_fields})(?!{_QUOTED_PART})"', "$1")


def field_at(fields: ColumnOrName, position: int, line_format: LineFormat) -> Column:
    """Return the field at `position`, or null if it is absent or matches a null marker."""
    return null_if_missing(F.get(fields, position), line_format.missing)


def split_lines(df: DataFrame, line_col: str, line_format: LineFormat) -> DataFrame:
    """Split each line into unquoted `fields` and record any parse error in `defect`.

    Separators inside a quoted field are literal, as are quotes inside an unquoted field.
    `defect` is 'blank', 'open_quote', 'too_many_fields', or null for a valid line.
    """
    line = named(line_col)
    sep = _escape_for_regex(line_format.sep)
    terminated = F.concat(line, F.lit(line_format.sep))
    quoted_fields = F.regexp_extract_all(
        terminated, F.lit(f"({_field_pattern(line_format)}){sep}")
    )
    fields = first_true(
        [
            (~line.contains('"'), F.split(line, sep)),
            (
                has_balanced_quotes(line, line_format),
                F.transform(quoted_fields, _unquote),
            ),
        ]
    )
    defect_rules = [
        (line.isNull() | (F.ltrim(line) == ""), "blank"),
        (F.col("fields").isNull(), "open_quote"),
        (F.array_size("fields") > line_format.width, "too_many_fields"),
    ]
    return select_once(df, "*", fields=fields).withColumn(
        "defect", first_true(defect_rules)
    )


def may_have_defect(line: Column, line_format: LineFormat) -> Column:
    """Return a cheap prefilter matching every line for which `split_lines` reports a `defect`.

    False positives occur when quoted separators make a valid line appear to have too many fields.
    """
    n_separators = F.length(line) - F.length(F.replace(line, F.lit(line_format.sep)))
    is_unclosed = line.contains('"') & ~has_balanced_quotes(line, line_format)
    return (
        line.isNull()
        | (F.ltrim(line) == "")
        | (n_separators >= line_format.width)
        | is_unclosed
    )


def _unquote(field: Column) -> Column:
    # A quoted value is a run of adjacent "..." segments; each boundary is one escaped quote.
    return F.regexp_replace(field, r'\G"([^"]*+)"(?=("?))', "$1$2")


def skip_bad_lines(df: DataFrame, line_col: str, line_format: LineFormat) -> DataFrame:
    """Add the parsed `fields` and drop malformed lines. Lines with too few fields are kept."""
    return (
        split_lines(df, line_col, line_format)
        .filter(F.col("defect").isNull())
        .drop("defect")
    )


def parse_delimited(
    df: DataFrame,
    line_col: str,
    line_format: LineFormat,
    types: Mapping[int, str] | None = None,
) -> DataFrame:
    """Parse each valid line into columns `_c0`, `_c1`, ..., padding short lines with nulls.

    Null markers become null. Columns are strings unless `types` specifies a type for their
    position; values that fail the cast become null.
    """
    fields = F.col("fields")
    null_markers = [F.lit(marker) for marker in line_format.missing]
    values = [
        null_if_missing(F.get(fields, i), null_markers)
        for i in range(line_format.width)
    ]
    for i, data_type in (types or {}).items():
        values[i] = values[i].try_cast(data_type)
    passthrough_cols = [named(name) for name in df.columns if name != line_col]
    parsed_cols = [
        value.alias(positional_column_name(i)) for i, value in enumerate(values)
    ]
    return skip_bad_lines(df, line_col, line_format).select(
        *passthrough_cols, *parsed_cols
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into `file_name` and `line` columns."""
    return spark.read.text(path).select(
        "_metadata.file_name", F.col("value").alias("line")
    )


def read_delimited(
    spark: SparkSession,
    path: str,
    line_format: LineFormat,
    types: Mapping[int, str] | None = None,
) -> DataFrame:
    """Read headerless delimited files and parse them with `parse_delimited`."""
    return parse_delimited(
        read_lines(spark, path).select("line"), "line", line_format, types
    )


def split_packed_record(
    df: DataFrame, packed: ColumnOrName, sep: str, names: Mapping[int, str]
) -> DataFrame:
    """Add `n_tokens` and the named tokens of a packed record. Empty and absent tokens are null."""
    tokens = {name: empty_to_null(F.get("_tokens", i)) for i, name in names.items()}
    split_df = select_once(df, "*", _tokens=F.split(packed, _escape_for_regex(sep)))
    return select_columns(
        split_df, "*", n_tokens=F.array_size("_tokens"), **tokens
    ).drop("_tokens")

"""Error handling for documents and records that cannot be decoded."""

import logging
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

OnError = Literal["raise", "skip", "keep"]


class UnusableInputError(ValueError):
    """Raised in strict mode when input cannot be decoded."""


def handle_problems(
    decoded: DataFrame, source_cols: list[str], position_col: str, on_error: OnError
) -> DataFrame:
    """Apply an error policy to decoded rows that have a `problem` column.

    'keep' returns all rows, so every document has at least one; `position_col` is null for a
    document with no records. 'skip' returns only valid records. 'raise' does the same, but fails
    the query on the first problem and includes its `source_cols` in the error message.
    """
    if on_error == "keep":
        return decoded
    if on_error not in ("raise", "skip"):
        raise ValueError(
            f"on_error must be 'raise', 'skip' or 'keep', not {on_error!r}"
        )
    error_details = F.to_json(F.struct(*source_cols, position_col, "problem"))
    failure = F.raise_error(F.concat(F.lit("unusable input: "), error_details))
    is_record = F.when(F.col("problem").isNull(), F.col(position_col).isNotNull())
    is_valid = is_record.otherwise(failure if on_error == "raise" else False)
    return decoded.filter(is_valid).drop("problem")


def report_problems(
    problems: DataFrame, path: str, id_cols: list[str], strict: bool
) -> None:
    """Write invalid inputs to Parquet. If there are any, log a warning, or raise if `strict`.

    `id_cols` identify the first invalid input in the message.
    """
    # Invalid rows are sparse, so rebalance to avoid writing a small file for every input split.
    problems.hint("rebalance").write.parquet(path, mode="overwrite")
    stored = problems.sparkSession.read.schema(problems.schema).parquet(path)
    count, first = stored.agg(F.count("*"), F.min(F.struct(*id_cols))).first()
    if count:
        message = f"{count} unusable inputs are listed in {path}; the first is {first.asDict()}"
        if strict:
            raise UnusableInputError(message)
        log.warning(message)

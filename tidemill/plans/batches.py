"""Split a stored table into batches to simulate incremental loads."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions import utc_quarter


def split_by_quarter(
    df: DataFrame, timestamp_column: str
) -> list[tuple[date, DataFrame]]:
    """Return a (start date, rows) pair for each non-empty UTC quarter, oldest first."""

    def filter_to_quarter(quarter_start: date) -> DataFrame:
        # A plain range filter allows predicate pushdown to skip the other quarters' row groups.
        start = datetime.combine(quarter_start, time(), UTC)
        end = (start + timedelta(days=92)).replace(day=1)
        return df.filter(
            (F.col(timestamp_column) >= start) & (F.col(timestamp_column) < end)
        )

    quarters = df.select(utc_quarter(timestamp_column)).distinct().dropna().collect()
    return [
        (quarter_start, filter_to_quarter(quarter_start))
        for (quarter_start,) in sorted(quarters)
    ]


def batch_number(df: DataFrame, sort_key: Column, n_batches: int) -> Column:
    """Return a zero-based batch index that splits `df` into similarly sized ranges of `sort_key`."""
    quantiles = [n / n_batches for n in range(1, n_batches)]
    (bounds,) = df.agg(F.percentile_approx(sort_key, quantiles, accuracy=100)).first()
    return sum(((sort_key > bound).cast("int") for bound in bounds or []), F.lit(0))

"""Timestamp, time zone and UTC date functions, all independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemill.functions.base import ColumnOrName

# Time zone used for timestamps in published outputs.
PUBLISHING_ZONE = "Asia/Kuala_Lumpur"

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def load_timestamp(as_of: datetime | None = None) -> Column:
    """Return a constant timestamp: `as_of` for reproducible runs, or the query start time."""
    if as_of is None:
        return F.current_timestamp()
    if as_of.utcoffset() is None:
        raise ValueError(f"the load instant {as_of} needs a time zone")
    return F.lit(as_of)


def to_local_time(col: ColumnOrName, zone: str = PUBLISHING_ZONE) -> Column:
    """Convert a timestamp to local time in `zone`, as a TIMESTAMP_NTZ."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    utc_timestamp = F.timestamp_add("MICROSECOND", F.unix_micros(col), epoch)
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_timestamp)


def utc_day(col: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col) / SECONDS_PER_DAY))


def utc_month(col: ColumnOrName) -> Column:
    """Return the first day of a timestamp's month in UTC."""
    return F.trunc(utc_day(col), "month")


def utc_quarter(col: ColumnOrName) -> Column:
    """Return the first day of a timestamp's quarter in UTC."""
    return F.trunc(utc_day(col), "quarter")

"""Load timestamps for published rows."""

from datetime import UTC, datetime

from pyspark.sql import Column

from tidemill.functions import load_timestamp, to_local_time
from tidemill.functions.clock import PUBLISHING_ZONE

# The built-in queries use a fixed load timestamp so that their results are reproducible.
FIXED_LOAD_TIMESTAMP = datetime(2021, 3, 11, 3, 14, 39, tzinfo=UTC)


def local_load_time(as_of: datetime | None, time_zone: str = PUBLISHING_ZONE) -> Column:
    """Return the load timestamp as local time in `time_zone`.

    Defaults to the current time, captured once so that every evaluation of a job's result has the
    same timestamp.
    """
    return to_local_time(load_timestamp(as_of or datetime.now(UTC)), time_zone)

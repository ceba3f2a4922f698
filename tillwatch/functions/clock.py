"""UTC date and time helpers, independent of the session time zone. Timestamp columns are passed by name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def period_start(ts_col: str, period_seconds: int) -> Column:
    """Truncate a timestamp to the start of its minute, hour, day or other fixed-length period."""
    return F.expr(
        f"timestamp_seconds(unix_seconds({ts_col}) - pmod(unix_seconds({ts_col}), {period_seconds}))"
    )


def utc_date(ts_col: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.expr(
        f"date_from_unix_date(int(floor(unix_seconds({ts_col}) / {SECONDS_PER_DAY})))"
    )


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the elapsed time between two timestamps in fractional seconds."""
    return F.expr(
        f"(unix_micros({end_col}) - unix_micros({start_col})) / {MICROS_PER_SECOND}D"
    )


def timestamp_literal(epoch_micros: int) -> Column:
    """Create a timestamp literal from epoch microseconds."""
    return F.expr(f"timestamp_micros({epoch_micros}L)")

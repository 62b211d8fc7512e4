"""Date and timestamp expressions. All are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# In epoch microseconds, earlier than any timestamp.
MIN_TIME_SENTINEL = -(2**63)

# yyyy-MM-dd[( |T)HH:mm:ss[.fraction][Z|(+|-)HH:mm]]; year 0000 is not a valid calendar year.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[ T]\d\d:\d\d:\d\d(?:\.\d+)?"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 string to a timestamp truncated to microseconds, or null if it is invalid.

    Surrounding spaces are trimmed, the time defaults to midnight and the offset defaults to UTC. The patterns
    reject the looser formats that a cast would accept; the cast rejects invalid dates such as 30 February.
    """
    text = F.trim(text)
    with_timezone = (
        F.when(
            text.rlike(rf"^{_DATE_PATTERN}{_TIME_PATTERN}\z"),
            F.concat(text, F.lit("Z")),
        )
        .when(
            text.rlike(rf"^{_DATE_PATTERN}{_TIME_PATTERN}{_TIMEZONE_PATTERN}\z"), text
        )
        .when(text.rlike(rf"^{_DATE_PATTERN}\z"), F.concat(text, F.lit("T00:00:00Z")))
    )
    return with_timezone.try_cast("timestamp")


def time_bucket(timestamp: str | Column, bucket_seconds: int) -> Column:
    """Return the number of whole `bucket_seconds` intervals between the Unix epoch and the timestamp."""
    return F.floor(F.unix_seconds(timestamp) / bucket_seconds)


def utc_day(timestamp: str | Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(timestamp, SECONDS_PER_DAY).cast("int"))


def format_date(date_col: str = "day") -> Column:
    """Format a date column as yyyy-MM-dd, keeping its name."""
    return F.col(date_col).cast("string").alias(date_col)


def consecutive_dates(date_col: str, num_days: int) -> Column:
    """Return an array of `num_days` consecutive dates starting at `date_col`."""
    return F.array(*[F.date_add(date_col, offset) for offset in range(num_days)])

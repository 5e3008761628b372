"""Helpers for partition dates and change timestamps. All results are independent of the session time zone."""

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    expr,
    floor,
    length,
    lit,
    unix_seconds,
    when,
)

# Change timestamp format: yyyy-MM-dd, optionally followed by HH:mm:ss with up to six fractional digits.
CHANGE_TIME_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?\z"
)


def partition_date() -> Column:
    """Build a date from the `year`, `month` and `day` partition columns."""
    return expr("make_date(int(year), int(month), int(day))")


def date_partition_values(day: date) -> dict[str, str]:
    """Return the zero-padded partition values for `day`."""
    return {
        "year": f"{day.year:04d}",
        "month": f"{day.month:02d}",
        "day": f"{day.day:02d}",
    }


def date_partition_filter(day: date | None) -> Column:
    """Build a predicate for `day` on the raw partition columns to allow partition pruning. `None` matches no rows."""
    if day is None:
        return lit(False)
    return expr(
        " AND ".join(
            f"{part} = '{value}'" for part, value in date_partition_values(day).items()
        )
    )


def change_time(name: str) -> Column:
    """Parse string column `name` as a UTC timestamp, returning null for malformed text or an invalid date."""
    text = col(name)
    utc_text = concat(text, when(length(text) == 10, " 00:00:00Z").otherwise("Z"))
    return when(text.rlike(CHANGE_TIME_PATTERN), utc_text.try_cast("timestamp"))


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))


def to_utc_datetime(timestamp: datetime | None = None) -> datetime:
    """Convert `timestamp` to UTC, defaulting to the current time. Naive datetimes are assumed to be UTC."""
    if timestamp is None:
        return datetime.now(timezone.utc)
    return (
        timestamp.astimezone(timezone.utc)
        if timestamp.tzinfo
        else timestamp.replace(tzinfo=timezone.utc)
    )


def format_change_time(timestamp: datetime | None = None) -> str:
    """Format a run timestamp for published rows, in the format that `change_time` parses."""
    return to_utc_datetime(timestamp).replace(tzinfo=None).isoformat(sep=" ")

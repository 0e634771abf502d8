"""Date arithmetic that is independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_of(column: str) -> Column:
    """Return the calendar date of a timestamp without time zone."""
    return F.col(column).cast("date")


def week_of(column: str) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return F.trunc(day_of(column), "week")


def month_of(column: str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(day_of(column), "month")


def days_between(start: str, end: str) -> Column:
    """Count the calendar days from ``start`` to ``end``, ignoring the time of day."""
    return F.datediff(day_of(end), day_of(start))


def audit_timestamp() -> Column:
    """Return the current UTC time as a literal, so it is constant across rows and retries."""
    return F.lit(datetime.now(UTC).replace(tzinfo=None).isoformat()).cast(
        "timestamp_ntz"
    )

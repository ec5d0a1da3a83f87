"""Unit conversions for the source's packed integers and epoch timestamps.

Each function takes a column name. Dates are computed with integer arithmetic on milliseconds, so
they are in UTC regardless of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
DAY_SECONDS = 86_400

# A card with an interval of at least three weeks counts as mature, and its word as known.
MATURE_SECONDS = 21 * DAY_SECONDS


def interval_seconds(column: str) -> Column:
    """Convert a source interval to seconds. Negative values encode seconds, all others days."""
    return F.expr(f"{column} * if({column} < 0, -1L, {DAY_SECONDS}L)")


def steps_left(column: str) -> Column:
    """Extract the remaining learning steps (0 to 999) from a packed value's last three digits."""
    return F.expr(f"pmod({column}, 1000)")


def millis_to_seconds(column: str) -> Column:
    """Convert milliseconds to seconds as an exact decimal."""
    return F.expr(f"cast({column} * 0.001BD AS decimal(19,3))")


def period_number(column: str, period_ms: int) -> Column:
    """Return the index of the period containing an epoch timestamp; negative before 1970."""
    return F.expr(f"({column} - pmod({column}, {period_ms})) div {period_ms}")


def utc_date(column: str) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return F.date_from_unix_date(period_number(column, DAY_MS).cast("int"))

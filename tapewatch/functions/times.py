"""Trade timestamp helpers. All use UTC and integer microseconds, regardless of the session time zone."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    lit,
    sequence,
    trim,
    weekday,
    when,
)

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_DATE_AND_TIME = _DATE + r"[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_ZONE = r"(?:Z|[+-]\d\d:\d\d)"


@dataclass(frozen=True)
class TradingHours:
    """The weekday trading session, in microseconds since midnight UTC. Both bounds are inclusive."""

    opens: int = 9 * HOUR + 15 * MINUTE
    closes: int = 15 * HOUR + 30 * MINUTE


REGULAR_HOURS = TradingHours()


def parse_trade_time(column: str) -> Column:
    """Parse an ISO-8601 string as a timestamp, returning null for other formats and invalid dates.

    The time zone defaults to UTC and the time to midnight. The format is validated before the cast
    because Spark's parser also accepts partial values such as ``2025`` or ``10:15``.
    """
    text = trim(column)
    normalized = (
        when(text.rlike(rf"\A{_DATE_AND_TIME}\z"), concat(text, lit("Z")))
        .when(text.rlike(rf"\A{_DATE_AND_TIME}{_ZONE}\z"), text)
        .when(text.rlike(rf"\A{_DATE}\z"), concat(text, lit("T00:00:00Z")))
    )
    return normalized.try_cast("timestamp")


def time_bucket(micros: str, width: int) -> Column:
    """Return the index of the bucket of size `width` containing `micros`, a column name or SQL expression.

    Buckets are aligned to the Unix epoch and have the same width before and after it.
    """
    return expr(f"(({micros}) - pmod({micros}, {width}L)) div {width}L")


def buckets_covering(start: str, end: str, width: int) -> Column:
    """Return an array of all buckets that overlap the range from `start` to `end`, inclusive."""
    return sequence(time_bucket(start, width), time_bucket(end, width))


def utc_date(micros: str) -> Column:
    """Convert epoch microseconds to a UTC date."""
    return date_from_unix_date(time_bucket(micros, DAY).cast("int"))


def time_of_day(micros: str) -> Column:
    """Return the microseconds since midnight UTC."""
    return expr(f"pmod({micros}, {DAY}L)")


def is_weekend(micros: str) -> Column:
    """Return whether a timestamp falls on a Saturday or Sunday in UTC."""
    return weekday(utc_date(micros)) >= 5

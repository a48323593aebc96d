"""Date and time arithmetic on timezone-naive timestamps (``timestamp_ntz``).

These helpers avoid the implicit cast to a timezone-aware timestamp that ``date_trunc`` and ``timestampdiff``
perform, so results don't depend on the session time zone or its daylight saving gaps.
"""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    datediff,
    dayofweek,
    hour,
    lit,
    month,
    regexp_extract,
    timestamp_add,
    timestamp_seconds,
    trunc,
    unix_micros,
    year,
)

from tillhouse.functions.columns import ColumnOrName, as_column

EPOCH = datetime(1970, 1, 1)

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIMESTAMP_PATTERN = (
    rf"^({_DATE_PATTERN}[T ]\d\d:\d\d:\d\d(?:\.\d+)?)(?:Z|[+-]\d\d(?::?\d\d)?)?\z"
)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def moment(value: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. Dates are interpreted as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def parse_timestamp_ntz(text: ColumnOrName) -> Column:
    """Parse an ISO timestamp, discarding any UTC offset. Return null for invalid input."""
    return regexp_extract(text, _TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a date in strict YYYY-MM-DD format. Return null for invalid input."""
    return regexp_extract(text, rf"^{_DATE_PATTERN}\z", 0).try_cast("date")


def to_utc_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a timezone-aware timestamp to a ``timestamp_ntz`` in UTC."""
    return timestamp_add("MICROSECOND", unix_micros(timestamp), moment(EPOCH))


def from_utc_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a ``timestamp_ntz`` in UTC to a timezone-aware timestamp, truncated to seconds."""
    return timestamp_seconds(seconds_between(moment(EPOCH), timestamp))


def to_calendar_date(timestamp: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(timestamp).cast("date")


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp_add(
        "HOUR", hour(timestamp), to_calendar_date(timestamp).cast("timestamp_ntz")
    )


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the month."""
    return trunc(to_calendar_date(timestamp), "month")


def weekday(timestamp: ColumnOrName) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(to_calendar_date(timestamp)) - 1


def elapsed_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole seconds elapsed from ``start`` to a later ``end``: 0.9 to 2.1 gives 1."""
    return (as_column(end) - as_column(start)).cast("long")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the difference after truncating both timestamps to seconds: 0.9 to 2.1 gives 2."""
    origin = moment(datetime.min)
    return elapsed_seconds(origin, end) - elapsed_seconds(origin, start)


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the day boundaries crossed: 23:50 to 00:10 gives 1."""
    return datediff(to_calendar_date(end), to_calendar_date(start))


def months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the month boundaries crossed."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)

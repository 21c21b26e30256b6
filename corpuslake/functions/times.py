"""UTC dates and times, computed from the epoch so that the session time zone has no effect."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    current_timestamp,
    date_from_unix_date,
    format_string,
    lit,
    pmod,
    rlike,
    timestamp_micros,
    try_multiply,
    unix_date,
    unix_micros,
    when,
)

from corpuslake.functions.numbers import int_div

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_MICROSECOND = timedelta(microseconds=1)
_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_DAY = 86_400 * _MICROS_PER_SECOND
_ISO_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{6})?\z"


def run_timestamp(run_time: datetime | None = None) -> Column:
    """Return ``run_time``, or the query start time if omitted. Naive datetimes are read as UTC."""
    if run_time is None:
        return current_timestamp()
    aware_time = run_time if run_time.tzinfo else run_time.replace(tzinfo=UTC)
    return timestamp_micros(lit((aware_time - _EPOCH) // _MICROSECOND))


def shift(timestamp: Column | str, delta: timedelta) -> Column:
    """Shift a timestamp by a fixed duration. Adding an interval would follow daylight saving."""
    return timestamp_micros(unix_micros(timestamp) + delta // _MICROSECOND)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    micros = unix_micros(timestamp)
    return date_from_unix_date(
        int_div(micros - pmod(micros, _MICROS_PER_DAY), _MICROS_PER_DAY).cast("int")
    )


def utc_midnight(date: Column | str) -> Column:
    """Return the timestamp at the start of a date in UTC."""
    return timestamp_micros(try_multiply(unix_date(date), lit(_MICROS_PER_DAY)))


def iso_utc(timestamp: Column | str) -> Column:
    """Format a timestamp as an ISO 8601 string in UTC, e.g. ``2026-02-01T06:30:00.250000``."""
    micros = pmod(unix_micros(timestamp), _MICROS_PER_DAY)
    seconds = int_div(micros, _MICROS_PER_SECOND)
    hour = int_div(seconds, 3600)
    minute = int_div(seconds, 60) % 60
    second = seconds % 60
    time_part = format_string(
        "T%02d:%02d:%02d.%06d", hour, minute, second, micros % _MICROS_PER_SECOND
    )
    return concat(utc_date(timestamp).cast("string"), time_part)


def parse_iso_utc(text: Column | str) -> Column:
    """Parse the :func:`iso_utc` format, or return null. Fractional seconds are optional."""
    timestamp = concat(text, lit("Z")).try_cast("timestamp")
    return when(rlike(text, lit(_ISO_TIMESTAMP_PATTERN)), timestamp)

"""Arithmetic on `timestamp_ntz` values, which are interpreted as UTC.

Spark's `date_trunc`, `date_format` and `unix_*` functions first convert these values to the session
time zone, which shifts timestamps in a daylight-saving gap. These functions avoid that conversion.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripyard.functions.columns import ColumnOrName, as_column
from tripyard.functions.numbers import floor_divide

# Matches the yyyy-MM-dd HH:mm:ss format. The cast checks that the date and time are valid.
TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"

# Matches only timestamps in that format that are valid in any year, which excludes 29 February.
VALID_TIMESTAMP_PATTERN = (
    r"[12]\d{3}-(?!02-29|02-3|0[469]-31|11-31)(?:0[1-9]|1[0-2])-(?:[12]\d|0[1-9]|3[01]) "
    r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
)

_EPOCH = "1970-01-01"


def timestamp_literal(value: str | date) -> Column:
    """Create a `timestamp_ntz` literal from a date, datetime or ISO string."""
    return F.lit(str(value)).cast("timestamp_ntz")


def parse_time(text: ColumnOrName) -> Column:
    """Strictly parse a yyyy-MM-dd HH:mm:ss timestamp; null for other formats and invalid dates."""
    value = as_column(text)
    return F.when(
        value.rlike(rf"^{TIMESTAMP_PATTERN}\z"), value.try_cast("timestamp_ntz")
    )


def time_text(time: ColumnOrName) -> Column:
    """Format a timestamp as yyyy-MM-dd HH:mm:ss, dropping fractional seconds."""
    return F.substring_index(as_column(time).cast("string"), ".", 1)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact number of microseconds from `start` to `end`."""
    elapsed = as_column(end) - as_column(start)
    return F.call_function("div", elapsed, F.expr("INTERVAL '0.000001' SECOND"))


def whole_seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from `start` to `end`, rounded down."""
    return floor_divide(micros_between(start, end), 1_000_000)


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the duration from `start` to `end` in fractional minutes."""
    return micros_between(start, end) / 60_000_000


def epoch_seconds(time: ColumnOrName) -> Column:
    """Return the seconds since the Unix epoch, rounded down."""
    return whole_seconds_between(timestamp_literal(_EPOCH), time)


def epoch_millis(time: ColumnOrName) -> Column:
    """Return the milliseconds since the Unix epoch, rounded down."""
    return floor_divide(micros_between(timestamp_literal(_EPOCH), time), 1000)


def from_epoch_millis(millis: ColumnOrName) -> Column:
    """Convert milliseconds since the Unix epoch to a timestamp."""
    return timestamp_literal(_EPOCH) + F.expr("INTERVAL '0.001' SECOND") * as_column(
        millis
    )


def add_seconds(time: ColumnOrName, seconds: Column | int) -> Column:
    """Add a number of seconds, which may be negative, to a timestamp."""
    return as_column(time) + F.expr("INTERVAL '1' SECOND") * seconds


def calendar_date(time: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(time).cast("date")


def truncate_to_month(time: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(calendar_date(time), "month")


def hour_start(time: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return add_seconds(calendar_date(time).cast("timestamp_ntz"), F.hour(time) * 3600)


def explode_date_range(start_date: date, end_date: date) -> Column:
    """Generate one row per date from `start_date` to `end_date`, inclusive."""
    offsets = F.sequence(F.lit(0), F.lit((end_date - start_date).days))
    return F.explode(
        F.transform(offsets, lambda offset: F.date_add(F.lit(start_date), offset))
    )


def utc_now() -> Column:
    """Return the query start time in UTC."""
    return from_epoch_millis(F.unix_millis(F.current_timestamp()))

"""UTC time buckets and timestamp parsing.

Buckets are computed with integer arithmetic on epoch microseconds, which is cheaper than calendar
truncation and independent of the session time zone.
"""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    regexp_replace,
    timestamp_micros,
    timestamp_millis,
    translate,
    unix_micros,
    when,
)

POLL_INTERVAL = timedelta(minutes=2)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_MAX_EPOCH_MILLIS = 253_402_300_799_999
# The UTC format most feeds use, then any ISO-8601 calendar date and time (extended or basic).
_ISO_UTC_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?Z\z"
_ISO_DATETIME_PATTERN = (
    r"\A(\d{4})-?(\d\d)-?(\d\d)T(\d\d)(?::?(\d\d)(?::?(\d\d(?:[.,]\d+)?))?)?"
    r"(Z|[+-]\d\d(?::?\d\d)?)?\z"
)


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def bucket_number(ts: Column | str, width: timedelta = HOUR) -> Column:
    """Return the index of the bucket containing ``ts``, counted from the epoch."""
    return floor_div(unix_micros(ts), to_micros(width))


def bucket_start(bucket_index: Column, width: timedelta = HOUR) -> Column:
    """Return the start timestamp of the bucket at ``bucket_index``."""
    return timestamp_micros(bucket_index * to_micros(width))


def floor_time(ts: Column | str, width: timedelta = HOUR) -> Column:
    """Round ``ts`` down to the start of its bucket; the start is inclusive."""
    epoch_micros = unix_micros(ts)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(width))))


def shift_timestamp(ts: Column | str, offset: timedelta) -> Column:
    """Shift ``ts`` by a fixed offset."""
    return timestamp_micros(unix_micros(ts) + to_micros(offset))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def count_whole_intervals(
    start: Column | str, end: Column | str, width: timedelta = HOUR
) -> Column:
    """Count the whole intervals of length ``width`` between two timestamps."""
    return floor_div(micros_between(start, end), to_micros(width))


def utc_date(ts: Column | str) -> Column:
    """Return the UTC calendar date of ``ts``."""
    return date_from_unix_date(bucket_number(ts, DAY).cast("int"))


def utc_instant(moment: date | datetime) -> Column:
    """Build a timestamp literal, treating dates as midnight and naive datetimes as UTC."""
    if not isinstance(moment, datetime):
        moment = datetime.combine(moment, time())
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=UTC)
    return timestamp_micros(lit(to_micros(moment - _EPOCH)))


def is_epoch_millis(millis: Column) -> Column:
    """Check whether epoch milliseconds fall within the years 1970 to 9999."""
    return millis.between(0, _MAX_EPOCH_MILLIS)


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or null outside the years 1970 to 9999."""
    return timestamp_millis(when(is_epoch_millis(millis), millis))


def from_iso_text(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset; null if invalid."""
    extended = regexp_replace(text, _ISO_DATETIME_PATTERN, "$1-$2-$3T$4:$5:$6$7")
    padded = regexp_replace(translate(extended, ",", "."), r":(?!\d)", ":00")
    with_zone = regexp_replace(padded, r"(T[\d:.]+)\z", "$1Z")
    normalised = when(text.rlike(_ISO_UTC_PATTERN), text).when(
        text.rlike(_ISO_DATETIME_PATTERN), with_zone
    )
    return normalised.try_cast("timestamp")

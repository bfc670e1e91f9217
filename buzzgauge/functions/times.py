"""Event-time helpers. They use epoch arithmetic, so results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in seconds.
QUARTER_HOUR = 900
HOUR = 3600
DAY = 86400

WINDOWS_PER_DAY = DAY // QUARTER_HOUR
MAX_EPOCH_SECONDS = 2**31 - 1

_ISO_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d(?::?\d\d)?)\z"
)


def is_valid_timestamp(epoch_seconds: Column) -> Column:
    """Return whether epoch seconds are valid. Null, NaN and out-of-range values are treated as missing."""
    return (epoch_seconds >= 0) & (epoch_seconds <= MAX_EPOCH_SECONDS)


def event_time(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp truncated to whole seconds; null if missing or invalid."""
    return F.when(
        is_valid_timestamp(epoch_seconds), F.timestamp_seconds(F.floor(epoch_seconds))
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, 0 to 23."""
    return (second_of_day(timestamp) / HOUR).cast("int")


def second_of_day(timestamp: Column | str) -> Column:
    """Return the number of seconds since UTC midnight."""
    return F.pmod(F.unix_seconds(timestamp), F.lit(DAY))


def period_start(timestamp: Column | str, period_seconds: int = QUARTER_HOUR) -> Column:
    """Round `timestamp` down to the start of its epoch-aligned period of `period_seconds`."""
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(timestamp) / period_seconds) * period_seconds
    )


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add `seconds` to `timestamp`."""
    return F.timestamp_micros(F.unix_micros(timestamp) + seconds * 1_000_000)


def calendar_parts(timestamp: Column | str) -> dict[str, Column]:
    """Return the UTC `year`, `month` and `day` of a timestamp as a mapping for `withColumns`."""
    date = utc_date(timestamp)
    return {"year": F.year(date), "month": F.month(date), "day": F.dayofmonth(date)}


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 string with `Z` or a UTC offset as a timestamp; null for any other input."""
    with_seconds = F.regexp_replace(text, r"(T\d\d:\d\d)(?=[Z+-])", "$1:00")
    return F.regexp_extract(with_seconds, _ISO_TIMESTAMP_PATTERN, 0).try_cast(
        "timestamp"
    )

"""UTC date and time helpers, independent of the session time zone.

Calculations use numeric epoch values, which are formatted as strings only for output.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
HOUR_SECONDS = HOUR_MS // SECOND_MS

_EPOCH = date(1970, 1, 1)
_DAY_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = _DAY_PATTERN + r" \d\d:\d\d:\d\d"


def day_start_ms(day: str) -> int:
    """Return the start of a ``yyyy-MM-dd`` day in epoch milliseconds."""
    return (date.fromisoformat(day) - _EPOCH).days * DAY_MS


def is_day(text: Column) -> Column:
    """Check whether ``text`` is a valid date in strict ``yyyy-MM-dd`` format."""
    return text.rlike(rf"\A{_DAY_PATTERN}\z") & text.try_cast("date").isNotNull()


def is_valid_timestamp(text: Column) -> Column:
    """Check whether ``text`` is a valid timestamp in strict ``yyyy-MM-dd HH:mm:ss`` format."""
    return (
        text.rlike(rf"\A{_TIME_PATTERN}\z") & text.try_cast("timestamp_ntz").isNotNull()
    )


def epoch_seconds(text: Column) -> Column:
    """Convert a string that passes :func:`is_valid_timestamp` to epoch seconds."""
    return F.unix_timestamp(text.try_cast("timestamp_ntz"))


def period_index(epoch_time: Column, length: int) -> Column:
    """Return the epoch-aligned period index of ``epoch_time``. Both arguments use the same unit."""
    return F.floor(epoch_time / length)


def day_text(millis: Column) -> Column:
    """Format epoch milliseconds as ``yyyy-MM-dd``."""
    return F.date_from_unix_date(period_index(millis, DAY_MS).cast("int")).cast(
        "string"
    )


def second_text(millis: Column) -> Column:
    """Format epoch milliseconds as ``yyyy-MM-dd HH:mm:ss``."""
    epoch = F.lit(_EPOCH.isoformat()).cast("timestamp_ntz")
    return F.timestamp_add("SECOND", period_index(millis, SECOND_MS), epoch).cast(
        "string"
    )


def minute_text(millis: Column) -> Column:
    """Format epoch milliseconds as ``yyyy-MM-dd HH:mm``."""
    return second_text(millis).substr(1, 16)


def clock_text(millis: Column) -> Column:
    """Format epoch milliseconds as ``HH:mm``."""
    return second_text(millis).substr(12, 5)


def hour_label(text: Column | str) -> Column:
    """Extract the ``yyyy-MM-dd HH`` prefix, preserving sort order even for invalid timestamps."""
    return F.substring(text, 1, 13)

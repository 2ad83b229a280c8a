"""UTC arithmetic on timestamps.

Spark's casts, `to_date` and `date_trunc` depend on the session time zone. These functions do not, so a
job assigns an event to the same hour and date on every cluster. An *instant* is a `timestamp`;
`timestamp_ntz` values hold UTC wall-clock time.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    hour,
    lit,
    pmod,
    timestamp_add,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
    unix_millis,
    when,
)

from millrace.functions.numbers import div, floor_div
from millrace.functions.text import cast_if_matches

# Durations in microseconds, the resolution of a Spark timestamp.
MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Inclusive bounds of the SQL timestamp range (years 1 to 9999), in epoch milliseconds.
_FIRST_MILLI = -62_135_596_800_000
_LAST_MILLI = 253_402_300_799_999

ISO_INSTANT_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,9})?(?:Z|[+-]\d\d:\d\d)"


def period_number(instant: Column, period_micros: int) -> Column:
    """Return the index of the period containing the instant, counted from the epoch."""
    return floor_div(unix_micros(instant), period_micros)


def truncate_to_period(instant: Column, period_micros: int) -> Column:
    """Truncate an instant to the start of its millisecond, minute, hour or other fixed period."""
    micros = unix_micros(instant)
    return timestamp_micros(micros - pmod(micros, lit(period_micros)))


def utc_date(instant: Column) -> Column:
    return date_from_unix_date(period_number(instant, DAY).cast("int"))


def to_utc_ntz(instant: Column) -> Column:
    return timestamp_add(
        "MICROSECOND", unix_micros(instant), expr("TIMESTAMP_NTZ'1970-01-01'")
    )


def truncate_ntz_to_hour(timestamp_ntz: Column) -> Column:
    return timestamp_add(
        "HOUR", hour(timestamp_ntz), timestamp_ntz.cast("date").cast("timestamp_ntz")
    )


def millis_between(start: Column, end: Column) -> Column:
    """Return the milliseconds from `start` to `end`, truncated toward zero."""
    return div(unix_micros(end) - unix_micros(start), MILLISECOND)


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or null outside the years 1 to 9999."""
    return timestamp_millis(when(millis.between(_FIRST_MILLI, _LAST_MILLI), millis))


def read_instant(text: Column) -> Column:
    """Parse a zoned ISO 8601 timestamp, truncated to milliseconds. Return null for other formats or invalid dates."""
    return from_epoch_millis(
        unix_millis(cast_if_matches(text, ISO_INSTANT_PATTERN, "timestamp"))
    )

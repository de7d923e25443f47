"""Column expressions for local timestamps.

Times are ``timestamp_ntz`` values or integer epoch seconds since 1970-01-01 00:00 local time.
Nothing here depends on the session time zone or time parser policy.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dwellgrid.functions.columns import ColumnOrName, as_column

HOUR = 3600

# Matches a date and time with optional zero padding; trailing text is ignored.
TIME_PATTERN = "^ *((?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2})(?![0-9])"


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse a string matching ``TIME_PATTERN`` to second precision; return null if invalid."""
    matched = F.nullif(F.regexp_extract(text, TIME_PATTERN, 1), F.lit(""))
    return matched.try_cast("timestamp_ntz")


def to_seconds(ts: ColumnOrName) -> Column:
    """Convert a local timestamp to epoch seconds."""
    return F.unix_timestamp(ts)


def from_seconds(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a local timestamp."""
    return F.expr("timestamp_ntz'1970-01-01'") + as_column(seconds).cast(
        "interval second"
    )


def floor_seconds(seconds: ColumnOrName, step: int) -> Column:
    """Round epoch seconds down to a multiple of ``step``."""
    return as_column(seconds) - F.pmod(seconds, F.lit(step))


def hours_interval(hours: Column | int) -> Column:
    """Return an interval of the given number of hours."""
    return F.lit(hours) * F.expr("INTERVAL 1 HOUR")


def hour_start(ts: ColumnOrName) -> Column:
    """Truncate a local timestamp to the start of its hour."""
    return from_seconds(floor_seconds(to_seconds(ts), HOUR))


def hour_index(ts: ColumnOrName) -> Column:
    """Return the number of hours since the epoch, rounded down."""
    return F.floor(to_seconds(ts) / HOUR)


def format_timestamp(ts: ColumnOrName) -> Column:
    """Format a second-precision timestamp as ``yyyy-MM-dd HH:mm:ss``.

    Avoids ``date_format``, which applies the session time zone and shifts times in a DST gap.
    """
    return as_column(ts).cast("string")


def format_date(ts: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd``."""
    return F.to_date(ts).cast("string")


def is_weekend(date: ColumnOrName) -> Column:
    """Check whether a date or timestamp falls on a Saturday or Sunday."""
    return F.weekday(date) >= 5


def subscriber_hour_key(imsi: ColumnOrName, hour_ts: ColumnOrName) -> Column:
    """Build a composite subscriber-hour key, such as ``00101_2024-02-19 08:00:00``."""
    return F.concat(imsi, F.lit("_"), format_timestamp(hour_ts))


def split_subscriber_hour_key(key: ColumnOrName) -> Column:
    """Split a composite key into a struct of ``imsi`` and ``hour_ts``; the IMSI may contain '_'."""
    hour_str = F.substring_index(key, "_", -1)
    return F.struct(
        F.left(key, F.length(key) - F.length(hour_str) - 1).alias("imsi"),
        hour_str.try_cast("timestamp_ntz").alias("hour_ts"),
    )

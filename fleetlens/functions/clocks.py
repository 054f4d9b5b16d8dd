"""Date and time expressions. A ``clock`` is a Unix timestamp in whole seconds."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens.functions.columns import ColumnOrName, to_column, literal_map

MINUTE = 60
HOUR = 3_600
DAY = 86_400
WEEK = 604_800
MICROS = 1_000_000

# Sentinel later than any real timestamp: the first second of the year 9000.
END_OF_TIME = 221_845_392_000

# Seconds per unit of a duration such as "90", "2m" or "7d".
DURATION_UNITS = {"": 1, "s": 1, "m": MINUTE, "h": HOUR, "d": DAY, "w": WEEK}

_DURATION = r"^(\d+)([smhdw]?)\z"
_ISO_INSTANT = r"(?i)^\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)\z"


def floor_to_bucket(clock: ColumnOrName, bucket_seconds: int) -> Column:
    """Round a Unix timestamp down to a multiple of ``bucket_seconds``."""
    return to_column(clock) - F.pmod(clock, F.lit(bucket_seconds))


def day_of(clock: ColumnOrName = "clock") -> Column:
    """Return the UTC date of a Unix timestamp."""
    return F.date_from_unix_date(F.floor(to_column(clock) / DAY).cast("int"))


def age_micros(start: ColumnOrName, clock: ColumnOrName = "clock") -> Column:
    """Return the whole microseconds elapsed from the ``start`` timestamp to ``clock``."""
    return to_column(clock).cast("long") * MICROS - F.unix_micros(start)


def age_seconds(start: ColumnOrName, clock: ColumnOrName = "clock") -> Column:
    """Return ``clock - start`` in seconds, to the microsecond; negative if ``start`` is later."""
    return age_micros(start, clock) / MICROS


def format_utc(timestamp: ColumnOrName) -> Column:
    """A timestamp as the database prints it, such as ``2025-03-09 00:22:54.76528+00``."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    wall_time = F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)
    return F.concat(wall_time.cast("string"), F.lit("+00"))


def parse_utc(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as a UTC timestamp, returning null if invalid."""
    return F.concat(text, F.lit("Z")).try_cast("timestamp")


def parse_instant(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp with an offset (case-insensitive); null for any other input."""
    return F.when(
        to_column(text).rlike(_ISO_INSTANT), F.upper(text).try_cast("timestamp")
    )


def duration_seconds(text: ColumnOrName) -> Column:
    """Parse an integer with an optional unit suffix as seconds; null for macros and other input."""
    amount = F.regexp_extract(text, _DURATION, 1).try_cast("long")
    return F.try_multiply(
        amount, literal_map(DURATION_UNITS)[F.regexp_extract(text, _DURATION, 2)]
    )

"""Time parsing and bucketing that do not depend on the session time zone.

Event times arrive as zone-free ISO-8601 text in UTC.  Parsing appends ``Z``,
and day and wall-clock conversions go through epoch microseconds, so results
are the same whatever ``spark.sql.session.timeZone`` is.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-ddTHH:mm:ss with an optional fraction, no zone.
ISO_LOCAL_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?\z"
# yyyy-MM-dd.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

MICROS_PER_DAY = 86_400_000_000


def parse_event_time(text: Column) -> Column:
    """TIMESTAMP of zone-free ISO-8601 date-time text read as UTC; NULL otherwise."""
    return F.when(
        text.rlike(ISO_LOCAL_DATETIME),
        F.concat(text, F.lit("Z")).try_cast("timestamp"),
    )


def parse_date(text: Column) -> Column:
    """DATE of yyyy-MM-dd text, else NULL."""
    return F.when(text.rlike(ISO_DATE), text.try_cast("date"))


def to_wall_clock(ts: Column) -> Column:
    """TIMESTAMP_NTZ holding the UTC clock reading of an instant."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), epoch)


def utc_day(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def iso_utc_text(ts: Column) -> Column:
    """ISO-8601 UTC text with six fraction digits and no zone."""
    return F.date_format(to_wall_clock(ts), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")


def time_bucket(ts: Column, width: str = "1 minute") -> Column:
    """Start of the tumbling bucket holding ``ts``; NULL times stay NULL."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(duration_micros(width))))


def duration_micros(duration: str) -> int:
    """Microseconds of a duration such as ``"1 minute"`` or ``"90 seconds"``."""
    amount, unit = duration.strip().split(None, 1)
    unit = unit.lower().rstrip("s")
    scale = {
        "microsecond": 1,
        "millisecond": 1_000,
        "second": 1_000_000,
        "minute": 60_000_000,
        "hour": 3_600_000_000,
        "day": MICROS_PER_DAY,
    }[unit]
    return int(float(amount) * scale)

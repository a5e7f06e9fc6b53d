"""Start-time parsing: local ISO date-times read as UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shape: yyyy-MM-dd, a space or 'T', HH:mm, then optionally :ss with
# one to nine fraction digits.  Hours run 00-23 and minutes and seconds 00-59;
# whether the date exists (no 30 February) is left to the timestamp cast.
START_TIME_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}[ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?\z"
)

MICROS_PER_DAY = 86_400_000_000


def start_time_value(c: Column) -> Column:
    """Cast text of the accepted shape to a UTC TIMESTAMP (null for a date that
    does not exist); the caller has checked the shape."""
    canonical = F.concat(
        F.substring(c, 1, 10), F.lit("T"), F.substring(c, 12, 5),
        F.when(F.length(c) == 16, F.lit(":00")).otherwise(F.substring(c, 17, 32)),
        F.lit("Z"),
    )
    return canonical.try_cast("timestamp")


def start_day(c: Column) -> Column:
    """The UTC calendar day of an accepted start time, as ``yyyy-MM-dd``.

    The accepted shape begins with the local date, and local time is UTC.
    """
    return F.substring(c, 1, 10)


def day_index(ts: Column, shift_micros: int = 0) -> Column:
    """Days since 1970-01-01 of ``ts - shift``, by floor division in UTC."""
    m = F.unix_micros(ts) - F.lit(shift_micros)
    return ((m - F.pmod(m, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("long")

"""Zone-explicit time arithmetic on instants.

All arithmetic runs on integer microseconds since the epoch, so results never depend
on the session time zone and elapsed time ignores daylight-saving changes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros(ts: Column | str) -> Column:
    """Microseconds since the epoch of an instant."""
    return F.unix_micros(_col(ts))


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Elapsed microseconds from `start` to `end`; NULL if either is NULL."""
    return micros(end) - micros(start)


def elapsed_minutes(start: Column | str, end: Column | str) -> Column:
    """Elapsed fractional minutes from `start` to `end`, unrounded."""
    return elapsed_micros(start, end) / F.lit(float(MICROS_PER_MINUTE))


def utc_day_number(ts: Column | str) -> Column:
    """Days since 1970-01-01 of the UTC calendar date of an instant."""
    return F.floor(micros(ts) / F.lit(MICROS_PER_DAY))


def utc_hour(ts: Column | str) -> Column:
    """Hour of day, 0 to 23, of an instant read in UTC."""
    return F.floor(F.pmod(micros(ts), F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def iso_weekday_from_days(days: Column) -> Column:
    """ISO weekday, Monday 1 to Sunday 7, of a day number (1970-01-01 was a Thursday)."""
    return (F.pmod(days + F.lit(3), F.lit(7)) + F.lit(1)).cast("int")


def utc_iso_weekday(ts: Column | str) -> Column:
    return iso_weekday_from_days(utc_day_number(ts))


def utc_week_start(ts: Column | str) -> Column:
    """Monday 00:00 UTC on or before the instant."""
    days = utc_day_number(ts)
    monday = days - F.pmod(days + F.lit(3), F.lit(7))
    return F.timestamp_micros(monday * F.lit(MICROS_PER_DAY))


def week_start_in_zone(ts: Column | str, zone: str) -> Column:
    """Instant of local Monday 00:00 in `zone` of the local week holding the instant."""
    if zone.upper() == "UTC":
        return utc_week_start(ts)
    local_micros = micros(F.from_utc_timestamp(_col(ts), zone))
    days = F.floor(local_micros / F.lit(MICROS_PER_DAY))
    monday = days - F.pmod(days + F.lit(3), F.lit(7))
    local_monday = F.timestamp_micros(monday * F.lit(MICROS_PER_DAY))
    return F.to_utc_timestamp(local_monday, zone)

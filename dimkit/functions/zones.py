"""Column builders for the warehouse's US time-zone rule.

The warehouse stores four US zones with their *daylight* offsets and applies
a fixed daylight rule: from 2007 daylight time runs from the second Sunday of
March, 02:00 local standard time, to the first Sunday of November, 02:00 local
daylight time; for 1966-2006 it starts three weeks later and ends one week
earlier; before 1966 there is no rule and the current offset is NULL.  The
``iana`` variants use the JVM's time-zone database instead.

Window instants depend only on the year, so they are plain expressions of
``year(ts)`` evaluated in the same projection as the fact row: no lookup
table, join or shuffle is needed.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from dimkit.functions.times import epoch_seconds


class Zone(NamedTuple):
    name: str
    daylight_offset: int
    tz_name: str


# The four warehouse zones in storage order, with their daylight UTC offsets
# and the matching time-zone database names.
US_ZONES = [
    Zone("pacific", -7, "America/Los_Angeles"),
    Zone("mountain", -6, "America/Denver"),
    Zone("central", -5, "America/Chicago"),
    Zone("eastern", -4, "America/New_York"),
]

FIRST_RULE_YEAR = 1966
CURRENT_RULE_YEAR = 2007


def _day_start(d: Column) -> Column:
    return d.cast("timestamp_ntz")


def dst_start_day(year: Column) -> Column:
    """Local date daylight time begins; NULL before 1966."""
    second_sunday_march = F.next_day(F.make_date(year, F.lit(3), F.lit(7)), "Sun")
    day = F.when(year < CURRENT_RULE_YEAR, F.date_add(second_sunday_march, 21)).otherwise(second_sunday_march)
    return F.when(year >= FIRST_RULE_YEAR, day)


def dst_end_day(year: Column) -> Column:
    """Local date daylight time ends; NULL before 1966."""
    first_sunday_november = F.next_day(F.make_date(year, F.lit(10), F.lit(31)), "Sun")
    day = F.when(year < CURRENT_RULE_YEAR, F.date_sub(first_sunday_november, 7)).otherwise(first_sunday_november)
    return F.when(year >= FIRST_RULE_YEAR, day)


def dst_start_utc(year: Column, daylight_offset: int) -> Column:
    """UTC instant of 02:00 local standard time on the start day."""
    return F.timestamp_add("HOUR", F.lit(3 - daylight_offset), _day_start(dst_start_day(year)))


def dst_end_utc(year: Column, daylight_offset: int) -> Column:
    """UTC instant of 02:00 local daylight time on the end day."""
    return F.timestamp_add("HOUR", F.lit(2 - daylight_offset), _day_start(dst_end_day(year)))


def dst_start_day_seconds(year: Column) -> Column:
    """Epoch seconds of 00:00 on the local day daylight time begins (NULL before 1966)."""
    return F.unix_date(dst_start_day(year)).cast("long") * F.lit(86_400)


def dst_end_day_seconds(year: Column) -> Column:
    """Epoch seconds of 00:00 on the local day daylight time ends (NULL before 1966)."""
    return F.unix_date(dst_end_day(year)).cast("long") * F.lit(86_400)


def offset_from_day_bounds(seconds: Column, start_day_s: Column, end_day_s: Column, daylight_offset: int) -> Column:
    """Current offset from whole epoch seconds and the shared window days.

    The window days are the same local dates for every zone; only the hour of
    the switch differs, so callers compute the days once per row and apply
    this cheap integer test per zone.  NULL days (before 1966) give NULL.
    """
    start_s = start_day_s + F.lit((3 - daylight_offset) * 3600)
    end_s = end_day_s + F.lit((2 - daylight_offset) * 3600)
    inside = (seconds >= start_s) & (seconds < end_s)
    return F.when(start_day_s.isNotNull(), F.when(inside, F.lit(daylight_offset)).otherwise(F.lit(daylight_offset - 1))).cast("smallint")


def us_current_offset(ts: Column, daylight_offset: int) -> Column:
    """The zone's UTC offset at ``ts`` under the fixed rule (smallint, NULL before 1966)."""
    year = F.year(ts)
    in_daylight = (ts >= dst_start_utc(year, daylight_offset)) & (ts < dst_end_utc(year, daylight_offset))
    offset = F.when(in_daylight, F.lit(daylight_offset)).otherwise(F.lit(daylight_offset - 1))
    return F.when(year >= FIRST_RULE_YEAR, offset).cast("smallint")


def shift_hours(ts: Column, hours: Column) -> Column:
    return F.timestamp_add("HOUR", hours, ts)


def iana_local_time(ts: Column, tz_name: str) -> Column:
    """Wall-clock time of a UTC NTZ instant in ``tz_name``, microseconds kept."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz_name), ts)


def whole_hour_difference(local: Column, utc: Column) -> Column:
    """(local - utc) in whole hours, truncated toward zero, as smallint."""
    seconds = epoch_seconds(local) - epoch_seconds(utc)
    hours = F.when(seconds >= 0, F.floor(seconds / F.lit(3600))).otherwise(-F.floor(-seconds / F.lit(3600)))
    return hours.cast("smallint")

"""Column builders for zone-less timestamps, clock times and epoch values.

All timestamps are ``TIMESTAMP_NTZ``.  The helpers here only use functions that
read the wall-clock fields of an NTZ value (``to_date``, ``hour``, ``minute``,
``date_part``) or add intervals to it (``timestamp_add``), never casts to the
session-zoned ``TIMESTAMP`` type, so their results are the same in every
session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def ntz_lit(value: _dt.datetime | _dt.date | str) -> Column:
    """A TIMESTAMP_NTZ literal built from text, so no session zone applies."""
    if isinstance(value, _dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, _dt.date):
        text = value.isoformat() + " 00:00:00"
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


EPOCH = "1970-01-01 00:00:00"


def epoch_ntz() -> Column:
    return ntz_lit(EPOCH)


def micro_of_second(ts: Column) -> Column:
    """Microseconds within the second, 0-999999."""
    return (F.date_part(F.lit("SECOND"), ts) * F.lit(MICROS_PER_SECOND)).cast("long") % F.lit(MICROS_PER_SECOND)


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of the wall-clock value (floor)."""
    return (
        F.unix_date(F.to_date(ts)).cast("long") * F.lit(86_400)
        + F.hour(ts).cast("long") * F.lit(3_600)
        + F.minute(ts).cast("long") * F.lit(60)
        + F.second(ts).cast("long")
    )


def epoch_minutes(ts: Column) -> Column:
    """Whole minutes since the epoch (floor), the minute that holds ``ts``."""
    return (
        F.unix_date(F.to_date(ts)).cast("long") * F.lit(1_440)
        + F.hour(ts).cast("long") * F.lit(60)
        + F.minute(ts).cast("long")
    )


def epoch_micros(ts: Column) -> Column:
    """Microseconds since the epoch, exact."""
    return epoch_seconds(ts) * F.lit(MICROS_PER_SECOND) + micro_of_second(ts)


def floor_to_minute(ts: Column) -> Column:
    return F.timestamp_add("MINUTE", epoch_minutes(ts), epoch_ntz())


def utc_tens_key(ts: Column) -> Column:
    """Seconds since the epoch divided by 10, for a value already on a whole minute."""
    return epoch_minutes(ts) * F.lit(6)


def int_div(a: Column, b: int) -> Column:
    """Exact 64-bit integer division truncating toward zero (SQL ``div``)."""
    return F.call_function("div", a, F.lit(b))


def from_epoch_millis(ms: Column) -> Column:
    """Epoch milliseconds to a whole-second NTZ timestamp, truncating toward zero.

    -1500 ms becomes 1969-12-31 23:59:59, not 23:59:58; 64-bit arithmetic keeps
    values past January 2038 correct.  NULL stays NULL.
    """
    return F.timestamp_add("SECOND", int_div(ms.cast("long"), 1000), epoch_ntz())


def clock_text(ts: Column) -> Column:
    """'HH:mm:ss' of the wall clock, fraction dropped."""
    return F.when(ts.isNotNull(), F.format_string("%02d:%02d:%02d", F.hour(ts), F.minute(ts), F.second(ts)))


def clock_text_micros(ts: Column) -> Column:
    """'HH:mm:ss.ffffff' of the wall clock."""
    return F.when(ts.isNotNull(), F.format_string(
        "%02d:%02d:%02d.%06d", F.hour(ts), F.minute(ts), F.second(ts), micro_of_second(ts)))


def clock_text_to_micros(text: Column) -> Column:
    """Parse fixed-width 'HH:mm:ss[.ffffff]' text into microseconds of the day."""
    frac = F.rpad(F.substring(text, 10, 6), 6, "0")
    return (
        F.substring(text, 1, 2).cast("long") * F.lit(3_600 * MICROS_PER_SECOND)
        + F.substring(text, 4, 2).cast("long") * F.lit(60 * MICROS_PER_SECOND)
        + F.substring(text, 7, 2).cast("long") * F.lit(MICROS_PER_SECOND)
        + frac.cast("long")
    )


def date_and_clock_to_ntz(d: Column, clock: Column) -> Column:
    """A date plus 'HH:mm:ss.ffffff' text as one NTZ timestamp, to the microsecond."""
    return F.timestamp_add("MICROSECOND", clock_text_to_micros(clock), d.cast("timestamp_ntz"))


def period_of_day(hour: Column) -> Column:
    return F.when(hour < 12, F.lit("AM")).when(hour >= 12, F.lit("PM"))

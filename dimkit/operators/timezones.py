"""Time-zone operators: UTC spines, daylight windows, offsets and local times.

The minute-grain time-zone table is a ``Range`` followed by one projection:
transitions fall on whole hours and the daylight window depends only on the
year, so each minute is evaluated directly with no join, shuffle or sort.
Fact tables get the same columns through :func:`with_local_times`, again as a
pure projection.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimkit.functions import times as TM
from dimkit.functions import zones as Z

STEP_SECONDS = {"minute": 60, "hour": 3600}


def _as_datetime(value) -> _dt.datetime:
    if isinstance(value, _dt.datetime):
        return value
    if isinstance(value, _dt.date):
        return _dt.datetime(value.year, value.month, value.day)
    return _dt.datetime.fromisoformat(str(value))


def _epoch_seconds(value: _dt.datetime) -> int:
    return int((value - _dt.datetime(1970, 1, 1)).total_seconds() // 1)


def timestamp_spine(spark: SparkSession, start, end, step: str = "minute", num_partitions: int | None = None) -> DataFrame:
    """Every UTC ``step`` in [start, end) as ``utc_datetime`` with ``utc_year``,
    ``minute`` and the epoch second count ``_epoch_s`` for downstream keys."""
    first, last = _as_datetime(start), _as_datetime(end)
    size = STEP_SECONDS[step]
    first_s, last_s = _epoch_seconds(first), _epoch_seconds(last)
    base_s = -(-first_s // size) * size  # the first step at or after start
    n = max(0, -(-(last_s - base_s) // size))
    ids = spark.range(0, n, 1, num_partitions) if num_partitions else spark.range(n)
    epoch_s = F.lit(base_s) + F.col("id") * F.lit(size)
    utc = F.timestamp_add("SECOND", epoch_s, TM.epoch_ntz())
    return ids.select(
        utc.alias("utc_datetime"),
        F.year(utc).cast("smallint").alias("utc_year"),
        F.minute(utc).cast("smallint").alias("minute"),
        epoch_s.alias("_epoch_s"),
    )


def dst_windows(spark: SparkSession, first_year: int, last_year: int) -> DataFrame:
    """UTC start and end of daylight time per year and zone (NULL before 1966)."""
    years = spark.range(first_year, last_year + 1).select(F.col("id").cast("int").alias("year"))
    per_zone = [
        years.select(
            "year",
            F.lit(z.name).alias("zone"),
            F.lit(z.daylight_offset).cast("smallint").alias("timezone_offset"),
            Z.dst_start_utc(F.col("year"), z.daylight_offset).alias("start_utc"),
            Z.dst_end_utc(F.col("year"), z.daylight_offset).alias("end_utc"),
        )
        for z in Z.US_ZONES
    ]
    out = per_zone[0]
    for part in per_zone[1:]:
        out = out.unionByName(part)
    return out


MAX_BROADCAST_WINDOWS = 4 * 10_000  # four zones for every year a date can hold


def with_zone_offsets(df: DataFrame, col: str, windows: DataFrame | None = None) -> DataFrame:
    """One row per input row and US zone with ``zone``, ``timezone_offset``
    and ``current_offset`` at the instant; rows with a NULL instant are dropped.

    Without ``windows`` the rule is evaluated inline.  With a windows table
    (as built by :func:`dst_windows`) rows join it on their year; rows whose
    year it lacks are dropped.  The table is broadcast only when its row count
    is within one row per year and zone, otherwise joined normally.
    """
    if windows is not None:
        return _zone_offsets_from_windows(df, col, windows)
    ts = F.col(col)
    bounded = with_rule_bounds(df.where(ts.isNotNull()), col)
    zones = F.array(*[
        F.struct(F.lit(z.name).alias("zone"), F.lit(z.daylight_offset).cast("smallint").alias("timezone_offset"),
                 Z.offset_from_day_bounds(F.col(RULE_SECONDS), F.col(RULE_START_DAY), F.col(RULE_END_DAY),
                                          z.daylight_offset).alias("current_offset"))
        for z in Z.US_ZONES
    ])
    return (bounded.select(*df.columns, F.explode(zones).alias("_z"))
                   .select(*df.columns, "_z.zone", "_z.timezone_offset", "_z.current_offset"))


RULE_SECONDS, RULE_START_DAY, RULE_END_DAY = "_tz_s", "_tz_start_day_s", "_tz_end_day_s"


def with_rule_bounds(df: DataFrame, col: str, seconds: Column | None = None) -> DataFrame:
    """Add the per-row inputs of the US rule: whole epoch seconds of the instant
    and the epoch seconds of its year's daylight start and end days.

    They are shared by all four zones; keeping them in their own projection
    (Catalyst does not inline non-trivial expressions used many times) means
    the calendar arithmetic runs once per row instead of once per zone.
    """
    ts = F.col(col)
    year = F.year(ts)
    return df.select(
        "*",
        (seconds if seconds is not None else TM.epoch_seconds(ts)).alias(RULE_SECONDS),
        Z.dst_start_day_seconds(year).alias(RULE_START_DAY),
        Z.dst_end_day_seconds(year).alias(RULE_END_DAY),
    )


def _zone_offsets_from_windows(df: DataFrame, col: str, windows: DataFrame) -> DataFrame:
    w = windows.select(F.col("year").alias("_w_year"), "zone", "timezone_offset",
                       F.col("start_utc").alias("_w_start"), F.col("end_utc").alias("_w_end"))
    if w.count() <= MAX_BROADCAST_WINDOWS:
        w = F.broadcast(w)
    ts = F.col(col)
    joined = df.where(ts.isNotNull()).join(w, F.year(ts) == F.col("_w_year"), "inner")
    inside = (ts >= F.col("_w_start")) & (ts < F.col("_w_end"))
    current = F.when(F.col("_w_start").isNotNull(),
                     F.when(inside, F.col("timezone_offset")).otherwise(F.col("timezone_offset") - 1))
    return joined.select(*df.columns, "zone", "timezone_offset", current.cast("smallint").alias("current_offset"))


def local_time_columns(ts, rules: str = "us", zones=None) -> tuple[list, list]:
    """Per-zone offset and local-time columns as two projection stages.

    Each column of the second stage refers to a column the first stage
    defines, so nothing expensive is evaluated twice: for ``us`` the first
    stage holds the offsets (the frame must carry :func:`with_rule_bounds`)
    and the second the shifted local times; for ``iana`` the first holds the
    zone-database local times and the second the offsets derived from them.
    """
    first, second = [], []
    for z in zones or Z.US_ZONES:
        nominal = F.lit(z.daylight_offset).cast("smallint").alias(f"{z.name}_timezone_offset")
        current_name, local_name = f"{z.name}_current_offset", f"{z.name}_datetime"
        if rules == "us":
            current = Z.offset_from_day_bounds(F.col(RULE_SECONDS), F.col(RULE_START_DAY), F.col(RULE_END_DAY),
                                               z.daylight_offset)
            first += [nominal, current.alias(current_name)]
            second.append(Z.shift_hours(ts, F.col(current_name)).alias(local_name))
        elif rules == "iana":
            first.append(Z.iana_local_time(ts, z.tz_name).alias(local_name))
            second += [nominal, Z.whole_hour_difference(F.col(local_name), ts).alias(current_name)]
        else:
            raise ValueError(f"unknown rules {rules!r}; use 'us' or 'iana'")
    return first, second


def _zone_order(zones) -> list[str]:
    return [f"{z.name}_{part}" for z in zones for part in ("timezone_offset", "current_offset", "datetime")]


def with_local_times(df: DataFrame, col: str, rules: str = "us", zones=None) -> DataFrame:
    """Add <zone>_timezone_offset, <zone>_current_offset and <zone>_datetime
    for the four US zones, by the warehouse rule (``us``) or the zone database."""
    zones = zones or Z.US_ZONES
    ts = F.col(col)
    base = with_rule_bounds(df, col) if rules == "us" else df
    first, second = local_time_columns(ts, rules, zones)
    stage = base.select(*df.columns, *first)
    return stage.select("*", *second).select(*df.columns, *_zone_order(zones))


def with_utc_key(df: DataFrame, col: str, floor_to_minute: bool = True) -> DataFrame:
    """Add ``utc_minute`` and ``utc_int`` (epoch seconds div 10 of that minute)."""
    ts = F.col(col)
    if floor_to_minute:
        return df.select("*", TM.floor_to_minute(ts).alias("utc_minute"), TM.utc_tens_key(ts).alias("utc_int"))
    return df.select("*", TM.int_div(TM.epoch_seconds(ts), 10).alias("utc_int"))


TIMEZONE_COLUMNS = ["utc_datetime", "utc_int", "utc_year", "minute"] + [
    f"{z.name}_{part}" for z in Z.US_ZONES for part in ("timezone_offset", "current_offset", "datetime")
]


def timezone_dimension(spark: SparkSession, start, end, rules: str = "us", num_partitions: int | None = None) -> DataFrame:
    """The 16-column minute-grain UTC to US local-time table."""
    spine = timestamp_spine(spark, start, end, "minute", num_partitions)
    keyed = spine.select("utc_datetime", F.expr("_epoch_s div 10").alias("utc_int"), "utc_year", "minute", "_epoch_s")
    if rules == "us":
        keyed = with_rule_bounds(keyed, "utc_datetime", F.col("_epoch_s"))
    first, second = local_time_columns(F.col("utc_datetime"), rules)
    stage = keyed.select("utc_datetime", "utc_int", "utc_year", "minute", *first)
    return stage.select("*", *second).select(*TIMEZONE_COLUMNS)


def convert_epoch_millis(df: DataFrame, cols: dict[str, str]) -> DataFrame:
    """Add whole-second NTZ timestamps for epoch-millisecond columns
    (``{output: input}``), truncating toward zero; NULL stays NULL."""
    return df.select("*", *[TM.from_epoch_millis(F.col(src)).alias(out) for out, src in cols.items()])

"""Dimension builds: calendars, time of day, time zones and their helpers.

Each build generates its rows with ``spark.range`` (parallel across the
cluster), derives every column in one projection and replaces the stored
table by writing a new version.  The time-zone table can also be built in
yearly pieces that a restarted run skips once committed.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimkit.operators import calendar as C
from dimkit.operators import conform as K
from dimkit.operators import timeofday as TOD
from dimkit.operators import timezones as TZ
from dimkit.plans.common import build_param, job_store
from dimkit.sources.schemas import HOLIDAY
from dimkit.sources.tables import TableStore, read_or_empty, read_table, table_path

ONE_MICRO = _dt.timedelta(microseconds=1)


def _holidays_or_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_or_empty(spark, table_path(tables_dir, "holiday"), HOLIDAY)


def _store_and_read(store: TableStore, name: str, df: DataFrame, columns: list[str]) -> DataFrame:
    store.replace(name, df)
    return store.read(name).select(*columns)


ROWS_WRITTEN = "table_name string, rows_written long"


def _store_calendar(store: TableStore, cal: DataFrame, columns: list[str]) -> DataFrame:
    """Replace the stored calendar, which may hold no NULL, and note the number
    of rows written in the table ``rows_written``."""
    rows = store.replace_sorted("calendar", K.require_values(cal), ["full_date"])
    store.append("rows_written", store.spark.createDataFrame([("calendar", rows)], ROWS_WRITTEN))
    return store.read("calendar").select(*columns)


def build_calendar_classic(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """The 29-column calendar for 2011-2028 (fiscal year from 1 September) with
    its 1900-01-01 placeholder row, stored in full."""
    cal = C.date_dimension(spark, "2011-01-01", "2029-01-01", "2010-09-01", _holidays_or_empty(spark, tables_dir))
    return _store_calendar(job_store(spark, "calendar", store_root), cal, C.CLASSIC_COLUMNS)


def build_calendar_sequential(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """The 32-column calendar for 2020-2028 with sequential counters."""
    cal = C.date_dimension_sequential(spark, "2020-01-01", "2029-01-01", "2019-09-01",
                                      _holidays_or_empty(spark, tables_dir))
    return _store_calendar(job_store(spark, "calendar", store_root), cal, C.SEQUENTIAL_COLUMNS)


def build_calendar_iso(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """The 32-column calendar for 2020-2028 with ISO-8601 weeks."""
    cal = C.date_dimension_iso(spark, "2020-01-01", "2029-01-01", "2019-09-01", _holidays_or_empty(spark, tables_dir))
    return _store_calendar(job_store(spark, "calendar", store_root), cal, C.SEQUENTIAL_COLUMNS)


def build_calendar_day_shift(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """The 27-column calendar for 2017 (inclusive end, Sunday = 0, ISO weeks,
    122-day fiscal shift)."""
    cal = C.date_dimension_day_shift(spark, "2017-01-01", "2017-12-31", "2016-09-01",
                                     _holidays_or_empty(spark, tables_dir))
    return _store_calendar(job_store(spark, "calendar", store_root), cal, C.DAY_SHIFT_COLUMNS)


def calendar_of_day(spark: SparkSession, holidays: DataFrame, run_day: _dt.date) -> DataFrame:
    """The classic calendar as a run on ``run_day`` builds it: to the end of the
    following year, with the holidays entered by then."""
    known = holidays.where(F.to_date("created_date") <= F.lit(run_day))
    return C.date_dimension(spark, "2011-01-01", _dt.date(run_day.year + 2, 1, 1), "2010-09-01", known)


def roll_calendar(store: TableStore, holidays: DataFrame, run_day: _dt.date) -> DataFrame:
    """Replace the stored calendar by that of ``run_day``; return the days whose
    rows were added or changed, with their new holiday and business-day flags."""
    old = store.read("calendar").select("full_date", F.struct(*C.CLASSIC_COLUMNS).alias("_old"))
    new = _store_calendar(store, calendar_of_day(store.spark, holidays, run_day), C.CLASSIC_COLUMNS)
    compared = new.withColumn("_new", F.struct(*C.CLASSIC_COLUMNS)).join(old, "full_date", "left")
    return compared.where(~F.col("_new").eqNullSafe(F.col("_old"))).select(
        "full_date", F.when(F.col("_old").isNull(), "added").otherwise("changed").alias("change"),
        "is_holiday", "is_business_day")


def roll_calendar_forward(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                          run_day: _dt.date = _dt.date(2027, 1, 1),
                          first_run_day: _dt.date = _dt.date(2025, 6, 30)) -> DataFrame:
    """Bring the stored calendar up to ``run_day`` and list the days that tables
    built on it must recompute.  A store without a calendar starts with that of
    ``first_run_day``."""
    store = job_store(spark, "calendar", store_root)
    holidays = _holidays_or_empty(spark, tables_dir)
    if not store.exists("calendar"):
        _store_calendar(store, calendar_of_day(spark, holidays, first_run_day), C.CLASSIC_COLUMNS)
    return roll_calendar(store, holidays, run_day)


# dates after the first calendar's end are new; before it, only the holidays entered between the two runs change a day
ROLL_CALENDAR_FORWARD_SQL = """
WITH days AS (SELECT CAST(g AS DATE) AS d FROM generate_series(DATE '2011-01-01', DATE '2028-12-31', INTERVAL 1 DAY) t(g)),
h AS (SELECT CAST(observed_date AS DATE) AS d, min(CAST(created_date AS DATE)) AS known FROM holiday GROUP BY 1)
SELECT d AS full_date, CASE WHEN d > DATE '2026-12-31' THEN 'added' ELSE 'changed' END AS change,
       coalesce(known <= DATE '2027-01-01', false) AS is_holiday,
       isodow(d) <= 5 AND NOT coalesce(known <= DATE '2027-01-01', false) AS is_business_day
FROM days LEFT JOIN h USING (d)
WHERE d > DATE '2026-12-31' OR (known > DATE '2025-06-30' AND known <= DATE '2027-01-01')
"""


def calendar_sql(start: str, end_exclusive: str, *, shift: str, week: str, sunday: int, abbrev: str,
                 labels: str, sequential: bool, placeholder: bool) -> str:
    """DuckDB statement of a calendar build, for checking the Spark builders."""
    us_week = ("CAST(strftime({d}, '%U') AS INTEGER) + "
               "CASE WHEN dayofweek(date_trunc('year', {d})) = 0 THEN 0 ELSE 1 END")
    wk = (lambda d: us_week.format(d=d)) if week == "us" else (lambda d: f"weekofyear({d})")
    if abbrev == "extended":
        dabbr = ("CASE dayname(d) WHEN 'Tuesday' THEN 'Tues' WHEN 'Thursday' THEN 'Thur' "
                 "ELSE left(dayname(d), 3) END")
        mabbr = "CASE monthname(d) WHEN 'September' THEN 'Sept' ELSE left(monthname(d), 3) END"
    else:
        dabbr, mabbr = "left(dayname(d), 3)", "left(monthname(d), 3)"
    if labels == "slash":
        lab = (f"strftime(d, '%Y%m') AS yyyymm, strftime(d, '%Y%m%d') AS yyyymmdd, "
               f"{mabbr} || ' ' || strftime(d, '%Y') AS mmmyyyy, strftime(d, '%m-%Y') AS mmyyyy, "
               f"strftime(d, '%Y') || '/Q' || CAST(quarter(d) AS VARCHAR) AS yyyyqq, "
               f"strftime(f, '%Y') || '/Q' || CAST(quarter(f) AS VARCHAR) AS yyyyfq")
    else:
        lab = (f"strftime(d, '%Y%m') AS yyyymm, strftime(d, '%Y%m%d') AS yyyymmdd, "
               f"strftime(d, '%Y') || lpad(CAST(quarter(d) AS VARCHAR), 2, '0') AS yyyyqq, "
               f"strftime(f, '%Y') || lpad(CAST(quarter(f) AS VARCHAR), 2, '0') AS yyyyfq")
    seq = ""
    if sequential:
        seq = (f"CAST(d - DATE '{start}' + 1 AS BIGINT) AS sequential_day, "
               f"CAST(floor((d - DATE '{start}' + (isodow(DATE '{start}') % 7)) / 7.0) AS BIGINT) AS sequential_week, "
               f"CAST(12 * (year(d) - year(DATE '{start}')) + month(d) - month(DATE '{start}') + 1 AS BIGINT) AS sequential_month, ")
    body = f"""
WITH spine AS (SELECT CAST(g AS DATE) AS d FROM generate_series(DATE '{start}', DATE '{end_exclusive}' - 1, INTERVAL 1 DAY) t(g)),
hd AS (SELECT DISTINCT CAST(observed_date AS DATE) AS h FROM holiday),
s AS (SELECT d, CAST({shift} AS DATE) AS f, d IN (SELECT h FROM hd) AS hol FROM spine)
SELECT d AS full_date, {seq}
  CAST(isodow(d) % 7 + {sunday} AS INTEGER) AS day_of_week, dayname(d) AS day_of_week_name, {dabbr} AS day_of_week_abbrev,
  CAST(day(d) AS INTEGER) AS day_of_month, CAST(d - CAST(date_trunc('quarter', d) AS DATE) + 1 AS INTEGER) AS day_of_quarter,
  CAST(dayofyear(d) AS INTEGER) AS day_of_year, CAST({wk('d')} AS INTEGER) AS week_of_year,
  CAST(month(d) AS INTEGER) AS month_of_year, monthname(d) AS month_name, {mabbr} AS month_name_abbrev,
  CAST(quarter(d) AS INTEGER) AS quarter_of_year, CAST(year(d) AS INTEGER) AS year,
  CAST(day(f) AS INTEGER) AS fiscal_day_of_month, CAST(f - CAST(date_trunc('quarter', f) AS DATE) + 1 AS INTEGER) AS fiscal_day_of_quarter,
  CAST(dayofyear(f) AS INTEGER) AS fiscal_day_of_year, CAST({wk('f')} AS INTEGER) AS fiscal_week_of_year,
  CAST(month(f) AS INTEGER) AS fiscal_month_of_year, CAST(quarter(f) AS INTEGER) AS fiscal_quarter_of_year,
  CAST(year(f) AS INTEGER) AS fiscal_year,
  isodow(d) <= 5 AND NOT hol AS is_business_day, isodow(d) <= 5 AS is_weekday, hol AS is_holiday,
  {lab}
FROM s"""
    if placeholder:
        body += """
UNION ALL SELECT DATE '1900-01-01', 0, '', '', 0, 0, 0, 0, 0, '', '', 0, 0, 0, 0, 0, 0, 0, 0, 0,
  false, false, false, '', '', '', '', '', ''"""
    return body


BUILD_CALENDAR_CLASSIC_SQL = calendar_sql("2011-01-01", "2029-01-01", shift="d + INTERVAL 4 MONTH", week="us",
                                          sunday=1, abbrev="extended", labels="slash", sequential=False,
                                          placeholder=True)
BUILD_CALENDAR_SEQUENTIAL_SQL = calendar_sql("2020-01-01", "2029-01-01", shift="d + INTERVAL 4 MONTH", week="us",
                                             sunday=1, abbrev="extended", labels="slash", sequential=True,
                                             placeholder=False)
BUILD_CALENDAR_ISO_SQL = calendar_sql("2020-01-01", "2029-01-01", shift="d + INTERVAL 4 MONTH", week="iso",
                                      sunday=1, abbrev="extended", labels="slash", sequential=True, placeholder=False)
BUILD_CALENDAR_DAY_SHIFT_SQL = calendar_sql("2017-01-01", "2018-01-01", shift="d + 122", week="iso", sunday=0,
                                            abbrev="short", labels="compact", sequential=False, placeholder=False)


# --- time of day ------------------------------------------------------------------------

def seconds_reached(start: _dt.datetime, end: _dt.datetime) -> tuple[int, int]:
    """(first second of day, count) of the seconds of the day that an instant
    of [start, end) falls in; count is at most 86,400."""
    if end <= start:
        return 0, 0
    first = start.replace(microsecond=0)
    last = (end - ONE_MICRO).replace(microsecond=0)
    count = min(86_400, int((last - first).total_seconds()) + 1)
    sod = first.hour * 3600 + first.minute * 60 + first.second
    return sod, count


def build_time_of_day_dimension(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """One row per second of the day reached by the 'time_of_day' build range."""
    param = build_param(spark, tables_dir, "time_of_day")
    first, count = seconds_reached(*param) if param else (0, 0)
    secs = spark.range(count).select(((F.col("id") + F.lit(first)) % F.lit(86_400)).alias("s"))
    s = F.col("s")
    tod = secs.select(*TOD.time_columns((s / 3600).cast("long"), ((s % 3600) / 60).cast("long"), s % 60))
    return _store_and_read(job_store(spark, "time", store_root), "time_of_day", tod, TOD.TIME_COLUMNS)


BUILD_TIME_OF_DAY_DIMENSION_SQL = """
SELECT printf('%02d:%02d:%02d', s // 3600, (s % 3600) // 60, s % 60) AS time_key,
       printf('%02d:%02d:%02d', s // 3600, (s % 3600) // 60, s % 60) AS hhmmss,
       printf('%02d:%02d', s // 3600, (s % 3600) // 60) AS hhmm,
       s // 3600 AS hour, (s % 3600) // 60 AS minute, s % 60 AS second,
       CASE WHEN s < 43200 THEN 'AM' ELSE 'PM' END AS period_of_day
FROM range(86400) t(s)
WHERE EXISTS (SELECT 1 FROM time_build_param WHERE build_name = 'time_of_day')
"""


# --- time zones ---------------------------------------------------------------------------

def build_timezone_table(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """The minute-grain UTC to US local-time table over the 'timezone_table' range."""
    param = build_param(spark, tables_dir, "timezone_table")
    start, end = param if param else (_dt.datetime(1970, 1, 1), _dt.datetime(1970, 1, 1))
    table = TZ.timezone_dimension(spark, start, end)
    return _store_and_read(job_store(spark, "timezone", store_root), "timezone", table, TZ.TIMEZONE_COLUMNS)


def timezone_pieces(start: _dt.datetime, end: _dt.datetime) -> list[tuple[int, _dt.datetime, _dt.datetime]]:
    """Calendar-year pieces (year, piece start, piece end) covering [start, end)."""
    pieces = []
    for year in range(start.year, (end - ONE_MICRO).year + 1 if end > start else start.year):
        lo = max(start, _dt.datetime(year, 1, 1))
        hi = min(end, _dt.datetime(year + 1, 1, 1))
        if hi > lo:
            pieces.append((year, lo, hi))
    return pieces


def build_timezone_table_resumable(spark: SparkSession, start: _dt.datetime, end: _dt.datetime, store: TableStore,
                                   after_piece: Callable[[int], None] | None = None) -> DataFrame:
    """Build the time-zone table as one stored table per year.

    Pieces are stored under the range they cover, so a range that grew or
    shrank gets new pieces where it differs.  A piece counts as complete once its version folder holds Spark's commit
    marker; a restart skips complete pieces and rewrites the others as a new
    version, so a piece stopped half-way is never read.  ``after_piece`` is
    called with each year written (a hook for progress reporting).
    """
    paths = []
    for year, lo, hi in timezone_pieces(start, end):
        name = f"timezone_{lo:%Y%m%dT%H%M%S}_{hi:%Y%m%dT%H%M%S}"
        if not store.exists(name):
            store.replace(name, TZ.timezone_dimension(spark, lo, hi))
            if after_piece is not None:
                after_piece(year)
        paths.append(store.current_path(name))
    if not paths:
        return TZ.timezone_dimension(spark, start, start)
    return spark.read.parquet(*paths).select(*TZ.TIMEZONE_COLUMNS)


def resume_timezone_table_build(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Build (or finish building) the time-zone table in yearly pieces."""
    param = build_param(spark, tables_dir, "timezone_table")
    start, end = param if param else (_dt.datetime(1970, 1, 1), _dt.datetime(1970, 1, 1))
    return build_timezone_table_resumable(spark, start, end, job_store(spark, "timezone", store_root))


def timezone_sql(start: str, end: str) -> str:
    """DuckDB statement of the time-zone table over [start, end)."""
    zones = [("pacific", -7), ("mountain", -6), ("central", -5), ("eastern", -4)]

    def offset(off: int) -> str:
        y = "year(u)"
        start_day = (f"(make_date({y}, 3, 8) + CAST((7 - isodow(make_date({y}, 3, 8))) % 7 AS INTEGER)"
                     f" + CASE WHEN {y} < 2007 THEN 21 ELSE 0 END)")
        end_day = (f"(make_date({y}, 11, 1) + CAST((7 - isodow(make_date({y}, 11, 1))) % 7 AS INTEGER)"
                   f" - CASE WHEN {y} < 2007 THEN 7 ELSE 0 END)")
        return (f"CAST(CASE WHEN {y} < 1966 THEN NULL WHEN u >= CAST({start_day} AS TIMESTAMP) + to_hours({3 - off}) "
                f"AND u < CAST({end_day} AS TIMESTAMP) + to_hours({2 - off}) THEN {off} ELSE {off - 1} END AS SMALLINT)")

    cols = ", ".join(
        f"CAST({off} AS SMALLINT) AS {n}_timezone_offset, {offset(off)} AS {n}_current_offset, "
        f"u + to_hours({offset(off)}) AS {n}_datetime" for n, off in zones)
    return f"""
SELECT u AS utc_datetime, CAST(epoch(u) AS BIGINT) // 10 AS utc_int, CAST(year(u) AS SMALLINT) AS utc_year,
       CAST(minute(u) AS SMALLINT) AS minute, {cols}
FROM generate_series(TIMESTAMP '{start}', TIMESTAMP '{end}' - INTERVAL 1 MINUTE, INTERVAL 1 MINUTE) t(u)"""


BUILD_TIMEZONE_TABLE_SQL = timezone_sql("2010-01-01 00:00:00", "2029-01-01 00:00:00")


def build_dst_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daylight windows per year and zone for the years of the 'dst_windows' range."""
    param = build_param(spark, tables_dir, "dst_windows")
    if param is None or param[1] <= param[0]:
        return TZ.dst_windows(spark, 1, 0)
    return TZ.dst_windows(spark, param[0].year, (param[1] - ONE_MICRO).year)


BUILD_DST_WINDOWS_SQL = """
WITH y AS (SELECT CAST(y AS INTEGER) AS year FROM range(2010, 2029) t(y)),
z AS (SELECT * FROM (VALUES ('pacific', -7), ('mountain', -6), ('central', -5), ('eastern', -4)) v(zone, off))
SELECT year, zone, CAST(off AS SMALLINT) AS timezone_offset,
  CASE WHEN year < 1966 THEN NULL ELSE CAST(make_date(year, 3, 8) + CAST((7 - isodow(make_date(year, 3, 8))) % 7 AS INTEGER)
       + CASE WHEN year < 2007 THEN 21 ELSE 0 END AS TIMESTAMP) + to_hours(3 - off) END AS start_utc,
  CASE WHEN year < 1966 THEN NULL ELSE CAST(make_date(year, 11, 1) + CAST((7 - isodow(make_date(year, 11, 1))) % 7 AS INTEGER)
       - CASE WHEN year < 2007 THEN 7 ELSE 0 END AS TIMESTAMP) + to_hours(2 - off) END AS end_utc
FROM y, z
WHERE EXISTS (SELECT 1 FROM time_build_param WHERE build_name = 'dst_windows')
"""


def build_utc_hour_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every UTC hour of the 'utc_hour_spine' range with its year."""
    param = build_param(spark, tables_dir, "utc_hour_spine")
    start, end = param if param else (_dt.datetime(1970, 1, 1), _dt.datetime(1970, 1, 1))
    return TZ.timestamp_spine(spark, start, end, "hour").select("utc_datetime", "utc_year", "minute")


BUILD_UTC_HOUR_SPINE_SQL = """
SELECT u AS utc_datetime, CAST(year(u) AS SMALLINT) AS utc_year, CAST(0 AS SMALLINT) AS minute
FROM time_build_param p, generate_series(p.range_start, p.range_end - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR) t(u)
WHERE p.build_name = 'utc_hour_spine'
"""


# --- holidays -------------------------------------------------------------------------------

def holiday_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed days carrying two or more distinct holidays."""
    h = read_table(spark, tables_dir, "holiday")
    return (h.groupBy(F.to_date("observed_date").alias("observed_date"))
             .agg(F.countDistinct("holiday_key").alias("holiday_count"))
             .where(F.col("holiday_count") >= 2))


HOLIDAY_CONFLICTS_SQL = """
SELECT CAST(observed_date AS DATE) AS observed_date, count(DISTINCT holiday_key) AS holiday_count
FROM holiday GROUP BY 1 HAVING count(DISTINCT holiday_key) >= 2
"""

HOLIDAY_CONTRACT = K.TableContract(
    columns=[
        K.ColumnSpec("holiday_key", HOLIDAY["holiday_key"].dataType, not_null=True, max_length=18),
        K.ColumnSpec("actual_date", HOLIDAY["actual_date"].dataType, not_null=True),
        K.ColumnSpec("observed_date", HOLIDAY["observed_date"].dataType, not_null=True),
        K.ColumnSpec("description", HOLIDAY["description"].dataType, max_length=32),
        K.ColumnSpec("created_date", HOLIDAY["created_date"].dataType, not_null=True),
        K.ColumnSpec("modified_date", HOLIDAY["modified_date"].dataType),
    ],
    key=["holiday_key"],
)


def conform_holiday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broken declared rules of the holiday table, one row per (key, rule)."""
    h = K.conform(read_table(spark, tables_dir, "holiday"), HOLIDAY_CONTRACT)
    return K.violations(h, HOLIDAY_CONTRACT, "holiday_key")


CONFORM_HOLIDAY_SQL = """
SELECT DISTINCT holiday_key, rule FROM (
  SELECT holiday_key, 'not_null:holiday_key' AS rule FROM holiday WHERE holiday_key IS NULL
  UNION ALL SELECT holiday_key, 'too_long:holiday_key' FROM holiday WHERE length(holiday_key) > 18
  UNION ALL SELECT holiday_key, 'not_null:actual_date' FROM holiday WHERE actual_date IS NULL
  UNION ALL SELECT holiday_key, 'not_null:observed_date' FROM holiday WHERE observed_date IS NULL
  UNION ALL SELECT holiday_key, 'too_long:description' FROM holiday WHERE length(description) > 32
  UNION ALL SELECT holiday_key, 'not_null:created_date' FROM holiday WHERE created_date IS NULL
  UNION ALL SELECT holiday_key, 'duplicate_key' FROM holiday GROUP BY holiday_key HAVING count(*) > 1)
"""

"""Per-row enrichment of landed orders with calendar and clock attributes.

Every job here keeps one output row per landed row (repeats included) and is
a single scan plus projection; only the holiday flags add a join against the
distinct observed holiday dates.  The ``*_SQL`` constants state the same
results in DuckDB SQL, written independently, for the test-suite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimkit.functions import dates as D
from dimkit.functions.zones import US_ZONES
from dimkit.operators import calendar as C
from dimkit.operators import timeofday as TOD
from dimkit.operators import timezones as TZ
from dimkit.plans.common import holidays, orders

CLASSIC_FIRST_DAY = "2011-01-01"
CLASSIC_LAST_DAY = "2028-12-31"
PLACEHOLDER_DAY = "1900-01-01"
SEQUENCE_START = "2005-01-01"


def order_date_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar date parts of each order's business date."""
    df = orders(spark, tables_dir, "record_id", "order_date")
    return C.with_date_parts(df, "order_date").drop("order_date")


ORDER_DATE_PARTS_SQL = """
SELECT record_id,
       CAST(isodow(order_date) % 7 + 1 AS INTEGER) AS day_of_week,
       CAST(day(order_date) AS INTEGER) AS day_of_month,
       CAST(order_date - CAST(date_trunc('quarter', order_date) AS DATE) + 1 AS INTEGER) AS day_of_quarter,
       CAST(dayofyear(order_date) AS INTEGER) AS day_of_year,
       CAST(month(order_date) AS INTEGER) AS month_of_year,
       CAST((month(order_date) + 2) // 3 AS INTEGER) AS quarter_of_year,
       CAST(year(order_date) AS INTEGER) AS year
FROM order_extract
"""


def order_date_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """English day and month names with the warehouse's abbreviations."""
    df = orders(spark, tables_dir, "record_id", "order_date")
    return C.with_date_names(df, "order_date").drop("order_date")


ORDER_DATE_NAMES_SQL = """
SELECT record_id,
       dayname(order_date) AS day_of_week_name,
       CASE dayname(order_date) WHEN 'Tuesday' THEN 'Tues' WHEN 'Thursday' THEN 'Thur'
            ELSE left(dayname(order_date), 3) END AS day_of_week_abbrev,
       monthname(order_date) AS month_name,
       CASE monthname(order_date) WHEN 'September' THEN 'Sept' ELSE left(monthname(order_date), 3) END AS month_name_abbrev
FROM order_extract
"""


def order_week_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """US (Sunday start, 1-54) and ISO-8601 week of each business date."""
    df = orders(spark, tables_dir, "record_id", "order_date")
    d = F.col("order_date")
    return df.select("record_id", D.us_week_of_year(d).alias("us_week_of_year"),
                     D.iso_week_of_year(d).alias("iso_week_of_year"))


ORDER_WEEK_NUMBERS_SQL = """
SELECT record_id,
       CAST(CAST(strftime(order_date, '%U') AS INTEGER)
            + CASE WHEN dayofweek(date_trunc('year', order_date)) = 0 THEN 0 ELSE 1 END AS INTEGER) AS us_week_of_year,
       CAST(weekofyear(order_date) AS INTEGER) AS iso_week_of_year
FROM order_extract
"""


def order_sequence_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day, week and month counters from 2005-01-01 for period arithmetic."""
    df = orders(spark, tables_dir, "record_id", "order_date")
    return C.with_sequence_numbers(df, "order_date", SEQUENCE_START).drop("order_date")


ORDER_SEQUENCE_NUMBERS_SQL = """
SELECT record_id,
       CAST(order_date - DATE '2005-01-01' + 1 AS BIGINT) AS sequential_day,
       CAST(floor((order_date - DATE '2005-01-01' + 6) / 7.0) AS BIGINT) AS sequential_week,
       CAST(12 * (year(order_date) - 2005) + month(order_date) AS BIGINT) AS sequential_month
FROM order_extract
"""


def order_fiscal_by_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fiscal parts for a 1 September fiscal start: date plus four months, US weeks."""
    df = orders(spark, tables_dir, "record_id", "order_date")
    return C.with_fiscal_by_months(df, "order_date", 4, "us").drop("order_date")


def _fiscal_sql(shifted: str, week: str) -> str:
    return f"""
SELECT record_id,
       CAST(day(f) AS INTEGER) AS fiscal_day_of_month,
       CAST(f - CAST(date_trunc('quarter', f) AS DATE) + 1 AS INTEGER) AS fiscal_day_of_quarter,
       CAST(dayofyear(f) AS INTEGER) AS fiscal_day_of_year,
       CAST({week} AS INTEGER) AS fiscal_week_of_year,
       CAST(month(f) AS INTEGER) AS fiscal_month_of_year,
       CAST(quarter(f) AS INTEGER) AS fiscal_quarter_of_year,
       CAST(year(f) AS INTEGER) AS fiscal_year
FROM (SELECT record_id, CAST({shifted} AS DATE) AS f FROM order_extract)
"""


US_WEEK_OF_F = ("CAST(strftime(f, '%U') AS INTEGER) + "
                "CASE WHEN dayofweek(date_trunc('year', f)) = 0 THEN 0 ELSE 1 END")
ORDER_FISCAL_BY_MONTHS_SQL = _fiscal_sql("order_date + INTERVAL 4 MONTH", US_WEEK_OF_F)


def order_fiscal_by_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fiscal parts from a fixed 122-day shift with ISO weeks."""
    df = orders(spark, tables_dir, "record_id", "order_date")
    return C.with_fiscal_by_days(df, "order_date", 122, "iso").drop("order_date")


ORDER_FISCAL_BY_DAYS_SQL = _fiscal_sql("order_date + 122", "weekofyear(f)")


def order_period_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month, day, quarter and fiscal-quarter text labels."""
    df = orders(spark, tables_dir, "record_id", "order_date")
    return C.with_period_labels(df, "order_date").drop("order_date")


ORDER_PERIOD_LABELS_SQL = """
SELECT record_id,
       strftime(order_date, '%Y%m') AS yyyymm,
       strftime(order_date, '%Y%m%d') AS yyyymmdd,
       CASE WHEN month(order_date) = 9 THEN 'Sept' ELSE strftime(order_date, '%b') END || ' ' || strftime(order_date, '%Y') AS mmmyyyy,
       strftime(order_date, '%m-%Y') AS mmyyyy,
       strftime(order_date, '%Y') || '/Q' || CAST(quarter(order_date) AS VARCHAR) AS yyyyqq,
       strftime(CAST(order_date + INTERVAL 4 MONTH AS DATE), '%Y') || '/Q'
           || CAST(quarter(CAST(order_date + INTERVAL 4 MONTH AS DATE)) AS VARCHAR) AS yyyyfq
FROM order_extract
"""


def order_business_day_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekday, holiday and business-day flags of each business date."""
    df = orders(spark, tables_dir, "record_id", "order_date")
    return C.with_business_days(df, "order_date", holidays(spark, tables_dir)).drop("order_date")


ORDER_BUSINESS_DAY_FLAGS_SQL = """
SELECT o.record_id,
       CASE WHEN o.order_date IS NULL THEN NULL ELSE isodow(o.order_date) <= 5 END AS is_weekday,
       CASE WHEN o.order_date IS NULL THEN NULL
            ELSE EXISTS (SELECT 1 FROM holiday h WHERE CAST(h.observed_date AS DATE) = o.order_date) END AS is_holiday,
       CASE WHEN o.order_date IS NULL THEN NULL
            ELSE isodow(o.order_date) <= 5
                 AND NOT EXISTS (SELECT 1 FROM holiday h WHERE CAST(h.observed_date AS DATE) = o.order_date) END AS is_business_day
FROM order_extract o
"""


def orders_date_key_with_unknown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key each order to the classic calendar; missing or out-of-range dates
    go to its placeholder member."""
    df = orders(spark, tables_dir, "record_id", "order_date")
    d = F.col("order_date")
    in_range = d.between(D.date_lit(CLASSIC_FIRST_DAY), D.date_lit(CLASSIC_LAST_DAY))
    key = F.when(in_range, d).otherwise(D.date_lit(PLACEHOLDER_DAY))
    return df.select("record_id", key.alias("date_key"), F.coalesce(~in_range, F.lit(True)).alias("is_unknown"))


ORDERS_DATE_KEY_WITH_UNKNOWN_SQL = """
SELECT record_id,
       CASE WHEN order_date >= DATE '2011-01-01' AND order_date < DATE '2029-01-01' THEN order_date
            ELSE DATE '1900-01-01' END AS date_key,
       NOT coalesce(order_date >= DATE '2011-01-01' AND order_date < DATE '2029-01-01', false) AS is_unknown
FROM order_extract
"""


def business_days_to_due(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business days from each order's business date to its promised due date
    (a real yyyy-MM-dd date; anything else gives NULL)."""
    df = orders(spark, tables_dir, "record_id", "order_date", "due_date_text")
    df = df.select("record_id", "order_date", D.strict_iso_date(F.col("due_date_text")).alias("due_date"))
    counted = C.with_business_days_between(df, "order_date", "due_date", holidays(spark, tables_dir))
    return counted.select("record_id", "business_days")


BUSINESS_DAYS_TO_DUE_SQL = """
WITH o AS (
  SELECT record_id, order_date,
         CASE WHEN regexp_full_match(due_date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(due_date_text, '%Y-%m-%d')::DATE END AS due
  FROM order_extract
), h AS (SELECT DISTINCT CAST(observed_date AS DATE) AS d FROM holiday)
SELECT record_id,
  CAST(CASE WHEN order_date IS NULL OR due IS NULL THEN NULL
       WHEN due >= order_date THEN
         (SELECT count(*) FROM range(order_date + 1, due + 1, INTERVAL 1 DAY) r(x)
          WHERE isodow(x) <= 5 AND CAST(x AS DATE) NOT IN (SELECT d FROM h))
       ELSE -(SELECT count(*) FROM range(due + 1, order_date + 1, INTERVAL 1 DAY) r(x)
          WHERE isodow(x) <= 5 AND CAST(x AS DATE) NOT IN (SELECT d FROM h)) END AS INTEGER) AS business_days
FROM o
"""


def convert_order_epoch_millis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Epoch-millisecond order and version instants as whole-second timestamps."""
    df = orders(spark, tables_dir, "record_id", "order_ms", "modified_ms")
    return TZ.convert_epoch_millis(df, {"order_at": "order_ms", "modified_at": "modified_ms"}).select(
        "record_id", "order_at", "modified_at")


CONVERT_ORDER_EPOCH_MILLIS_SQL = """
SELECT record_id,
       TIMESTAMP '1970-01-01 00:00:00' + to_seconds(CAST(trunc(order_ms / 1000.0) AS BIGINT)) AS order_at,
       TIMESTAMP '1970-01-01 00:00:00' + to_seconds(CAST(trunc(modified_ms / 1000.0) AS BIGINT)) AS modified_at
FROM order_extract
"""


def order_utc_minute_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The minute-grain UTC key that joins a shipment to the time-zone table."""
    df = orders(spark, tables_dir, "record_id", "shipped_utc")
    return TZ.with_utc_key(df, "shipped_utc").select("record_id", "utc_minute", "utc_int")


ORDER_UTC_MINUTE_KEY_SQL = """
SELECT record_id,
       date_trunc('minute', shipped_utc) AS utc_minute,
       CAST(epoch(date_trunc('minute', shipped_utc)) AS BIGINT) // 10 AS utc_int
FROM order_extract
"""


def order_zone_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per shipment and US zone with nominal and current offsets."""
    df = orders(spark, tables_dir, "record_id", "shipped_utc")
    return TZ.with_zone_offsets(df, "shipped_utc")


def _us_window_sql(ts: str, offset: int) -> str:
    """DuckDB: is ``ts`` inside the zone's daylight window (rule as documented)."""
    y = f"year({ts})"
    mar7 = f"make_date({y}, 3, 7)"
    oct31 = f"make_date({y}, 10, 31)"
    start = f"({mar7} + CAST(7 - dayofweek({mar7}) AS INTEGER) + CASE WHEN {y} < 2007 THEN 21 ELSE 0 END)"
    end = f"({oct31} + CAST(7 - dayofweek({oct31}) AS INTEGER) - CASE WHEN {y} < 2007 THEN 7 ELSE 0 END)"
    return (f"({ts} >= CAST({start} AS TIMESTAMP) + to_hours({3 - offset}) "
            f"AND {ts} < CAST({end} AS TIMESTAMP) + to_hours({2 - offset}))")


def _us_offset_sql(ts: str, offset: int) -> str:
    return (f"CAST(CASE WHEN {ts} IS NULL OR year({ts}) < 1966 THEN NULL WHEN {_us_window_sql(ts, offset)} "
            f"THEN {offset} ELSE {offset - 1} END AS SMALLINT)")


_ZONES_SQL = [("pacific", -7), ("mountain", -6), ("central", -5), ("eastern", -4)]

ORDER_ZONE_OFFSETS_SQL = " UNION ALL ".join(
    f"SELECT record_id, shipped_utc, '{name}' AS zone, CAST({off} AS SMALLINT) AS timezone_offset, "
    f"{_us_offset_sql('shipped_utc', off)} AS current_offset FROM order_extract WHERE shipped_utc IS NOT NULL"
    for name, off in _ZONES_SQL
)


def order_local_times_us(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offsets and local times in the four US zones by the warehouse rule."""
    df = orders(spark, tables_dir, "record_id", "shipped_utc")
    return TZ.with_local_times(df, "shipped_utc", "us").drop("shipped_utc")


ORDER_LOCAL_TIMES_US_SQL = "SELECT record_id, " + ", ".join(
    f"CAST({off} AS SMALLINT) AS {name}_timezone_offset, {_us_offset_sql('shipped_utc', off)} AS {name}_current_offset, "
    f"shipped_utc + to_hours({_us_offset_sql('shipped_utc', off)}) AS {name}_datetime"
    for name, off in _ZONES_SQL
) + " FROM order_extract"


def order_local_times_iana(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Local times in the four US zones from the time-zone database."""
    df = orders(spark, tables_dir, "record_id", "shipped_utc")
    return TZ.with_local_times(df, "shipped_utc", "iana").drop("shipped_utc")


def order_time_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The time-of-day dimension's columns from each shipment's UTC clock time."""
    df = orders(spark, tables_dir, "record_id", "shipped_utc")
    return TOD.with_time_of_day(df, "shipped_utc").drop("shipped_utc")


ORDER_TIME_OF_DAY_SQL = """
SELECT record_id,
       strftime(shipped_utc, '%H:%M:%S') AS time_key,
       strftime(shipped_utc, '%H:%M:%S') AS hhmmss,
       strftime(shipped_utc, '%H:%M') AS hhmm,
       CAST(hour(shipped_utc) AS BIGINT) AS hour,
       CAST(minute(shipped_utc) AS BIGINT) AS minute,
       CAST(second(shipped_utc) AS BIGINT) AS second,
       CASE WHEN shipped_utc IS NULL THEN NULL WHEN hour(shipped_utc) < 12 THEN 'AM' ELSE 'PM' END AS period_of_day
FROM order_extract
"""


def with_eastern_local_time(df: DataFrame, col: str = "shipped_utc") -> DataFrame:
    """Add eastern_datetime by the warehouse rule (NULL before 1966)."""
    eastern = [z for z in US_ZONES if z.name == "eastern"]
    out = TZ.with_local_times(df, col, "us", eastern)
    return out.drop("eastern_timezone_offset", "eastern_current_offset")



_IANA_ZONES_SQL = [("pacific", -7, "America/Los_Angeles"), ("mountain", -6, "America/Denver"),
                   ("central", -5, "America/Chicago"), ("eastern", -4, "America/New_York")]


def _iana_local_sql(ts: str, tz: str) -> str:
    return f"timezone('{tz}', {ts} AT TIME ZONE 'UTC')"


ORDER_LOCAL_TIMES_IANA_SQL = "SELECT record_id, " + ", ".join(
    f"CAST({off} AS SMALLINT) AS {name}_timezone_offset, "
    f"CAST(trunc((epoch({_iana_local_sql('shipped_utc', tz)}) - epoch(shipped_utc)) / 3600) AS SMALLINT) AS {name}_current_offset, "
    f"{_iana_local_sql('shipped_utc', tz)} AS {name}_datetime"
    for name, off, tz in _IANA_ZONES_SQL
) + " FROM order_extract"


KEYS_PER_HOUR = 360  # the key counts tens of seconds


def join_shipments_to_timezone_table(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Look up each shipment's Eastern local minute in the stored time-zone table.

    A table already stored under ``store_root`` is reused; otherwise it is
    built and stored first.  Offsets change on whole hours only, so the table is
    read as one row per UTC hour: its first and last minute and the local time
    of the first.  That is 8,784 rows a year at most, small enough to broadcast,
    and the shipments are joined where they are, without a shuffle.
    """
    from dimkit.plans.common import job_store
    from dimkit.plans.dimensions import build_timezone_table

    store = job_store(spark, "timezone", store_root)
    stored = store.read("timezone") if store.exists("timezone") else build_timezone_table(spark, tables_dir, store.root)
    def hour(key: str) -> F.Column:
        return F.floor(F.col(key) / KEYS_PER_HOUR)

    hours = stored.groupBy(hour("utc_int").alias("_hour")).agg(
        F.min("utc_int").alias("_first"), F.max("utc_int").alias("_last"),
        F.min("eastern_datetime").alias("_local"), F.first("eastern_current_offset").alias("eastern_current_offset"))
    facts = TZ.with_utc_key(orders(spark, tables_dir, "record_id", "shipped_utc"), "shipped_utc")
    in_hour = (hour("utc_int") == F.col("_hour")) & F.col("utc_int").between(F.col("_first"), F.col("_last"))
    since_first = F.make_dt_interval(secs=(F.col("utc_int") - F.col("_first")) * 10)
    return facts.join(F.broadcast(hours), in_hour, "left").select(
        "record_id", "utc_int", (F.col("_local") + since_first).alias("eastern_datetime"), "eastern_current_offset")


JOIN_SHIPMENTS_TO_TIMEZONE_TABLE_SQL = """
WITH o AS (SELECT record_id, CAST(epoch(date_trunc('minute', shipped_utc)) AS BIGINT) // 10 AS utc_int,
                  date_trunc('minute', shipped_utc) AS m FROM order_extract)
SELECT record_id, utc_int,
  CASE WHEN m >= TIMESTAMP '2010-01-01' AND m < TIMESTAMP '2029-01-01' THEN m + to_hours(off) END AS eastern_datetime,
  CASE WHEN m >= TIMESTAMP '2010-01-01' AND m < TIMESTAMP '2029-01-01' THEN off END AS eastern_current_offset
FROM (SELECT *, CAST(CASE WHEN m IS NULL THEN NULL
        WHEN m >= CAST(make_date(year(m), 3, 8) + CAST((7 - isodow(make_date(year(m), 3, 8))) % 7 AS INTEGER) AS TIMESTAMP) + to_hours(7)
         AND m < CAST(make_date(year(m), 11, 1) + CAST((7 - isodow(make_date(year(m), 11, 1))) % 7 AS INTEGER) AS TIMESTAMP) + to_hours(6)
        THEN -4 ELSE -5 END AS SMALLINT) AS off FROM o)
"""


def business_days_to_ship(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business days from each order's business date to the Eastern local date
    it shipped, by the warehouse's daylight rule; NULL without a shipment, a
    business date, or an Eastern time (before 1966)."""
    df = with_eastern_local_time(orders(spark, tables_dir, "record_id", "order_date", "shipped_utc"))
    dated = df.select("record_id", "order_date", F.to_date("eastern_datetime").alias("ship_date"))
    counted = C.with_business_days_between(dated, "order_date", "ship_date", holidays(spark, tables_dir))
    return counted.select("record_id", "business_days")


BUSINESS_DAYS_TO_SHIP_SQL = """
WITH o AS (
  SELECT record_id, order_date,
    CAST(CASE WHEN year(shipped_utc) < 1966 OR shipped_utc IS NULL THEN NULL
       WHEN shipped_utc >= CAST(make_date(year(shipped_utc), 3, 8)
              + CAST((7 - isodow(make_date(year(shipped_utc), 3, 8))) % 7 AS INTEGER)
              + CASE WHEN year(shipped_utc) < 2007 THEN 21 ELSE 0 END AS TIMESTAMP) + to_hours(7)
        AND shipped_utc < CAST(make_date(year(shipped_utc), 11, 1)
              + CAST((7 - isodow(make_date(year(shipped_utc), 11, 1))) % 7 AS INTEGER)
              - CASE WHEN year(shipped_utc) < 2007 THEN 7 ELSE 0 END AS TIMESTAMP) + to_hours(6)
       THEN shipped_utc - to_hours(4) ELSE shipped_utc - to_hours(5) END AS DATE) AS ship
  FROM order_extract
), h AS (SELECT DISTINCT CAST(observed_date AS DATE) AS d FROM holiday)
SELECT record_id,
  CAST(CASE WHEN order_date IS NULL OR ship IS NULL THEN NULL
       WHEN ship >= order_date THEN
         (SELECT count(*) FROM range(order_date + 1, ship + 1, INTERVAL 1 DAY) r(x)
          WHERE isodow(x) <= 5 AND CAST(x AS DATE) NOT IN (SELECT d FROM h))
       ELSE -(SELECT count(*) FROM range(ship + 1, order_date + 1, INTERVAL 1 DAY) r(x)
          WHERE isodow(x) <= 5 AND CAST(x AS DATE) NOT IN (SELECT d FROM h)) END AS INTEGER) AS business_days
FROM o
"""

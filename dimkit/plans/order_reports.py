"""Order-level reports over the latest versions of landed orders.

Design for scale: reports aggregate *before* they join.  Orders are reduced
to one row per business date (or per account) with partial, map-side
aggregation, and only those small aggregates meet the holiday dates, the
calendar or the account master.  A date or an account holding a large share
of all orders therefore never concentrates rows in one join task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimkit.functions import dates as D
from dimkit.functions import zones as Z
from dimkit.functions.times import epoch_micros, period_of_day
from dimkit.operators import calendar as C
from dimkit.plans.common import distinct_orders, holidays, latest_orders, orders
from dimkit.plans.order_enrichment import with_eastern_local_time
from dimkit.sources.tables import read_table

LATE_LAG_SECONDS = 30 * 86_400


def latest_order_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (source_system_id, source_key): its latest landed version."""
    return latest_orders(orders(spark, tables_dir))


LATEST_ORDER_VERSIONS_SQL = """
SELECT source_system_id, source_key, record_id, account_code, order_ms, order_date, amount, currency, status, modified_ms
FROM (SELECT *, row_number() OVER (PARTITION BY source_system_id, source_key
                                   ORDER BY modified_ms DESC, record_id DESC) AS rn
      FROM order_extract)
WHERE rn = 1
"""


def late_arriving_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order versions landed more than 30 days after they were made."""
    df = orders(spark, tables_dir, "record_id", "source_system_id", "modified_ms", "extracted_at")
    lag_us = epoch_micros(F.col("extracted_at")) - F.col("modified_ms") * F.lit(1000)
    # copies of a record are identical, so only the few late rows are deduplicated
    return (df.where(lag_us > F.lit(LATE_LAG_SECONDS * 1_000_000)).dropDuplicates(["record_id"])
              .select("record_id", "source_system_id", F.floor(lag_us / F.lit(86_400_000_000)).cast("long").alias("lag_days")))


LATE_ARRIVING_ORDERS_SQL = """
SELECT DISTINCT record_id, source_system_id,
       CAST((epoch_us(extracted_at) - modified_ms * 1000) // 86400000000 AS BIGINT) AS lag_days
FROM order_extract
WHERE epoch_us(extracted_at) - modified_ms * 1000 > 2592000000000
"""


def orders_unregistered_source_systems(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source-system ids used by landed orders but unknown to the registry."""
    registry = read_table(spark, tables_dir, "source_system").select("source_system_id")
    used = orders(spark, tables_dir, "source_system_id", "record_id")
    unknown = used.join(registry, "source_system_id", "left_anti")
    return unknown.groupBy("source_system_id").agg(F.countDistinct("record_id").alias("row_count"))


ORDERS_UNREGISTERED_SOURCE_SYSTEMS_SQL = """
SELECT source_system_id, count(DISTINCT record_id) AS row_count
FROM order_extract
WHERE source_system_id NOT IN (SELECT source_system_id FROM source_system WHERE source_system_id IS NOT NULL)
GROUP BY source_system_id
"""


def _business_dates(df: DataFrame, spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep rows whose order_date is a business day (df is small: one row per date)."""
    return _on_business_days(df, holidays(spark, tables_dir))


def _on_business_days(df: DataFrame, holiday: DataFrame) -> DataFrame:
    flagged = C.with_business_days(df, "order_date", holiday)
    return flagged.where(F.col("is_business_day")).drop("is_weekday", "is_holiday", "is_business_day")


def revenue_by_fiscal_quarter(versions: DataFrame, holiday: DataFrame) -> DataFrame:
    """Order count and revenue per fiscal quarter of the latest order versions that are dated on a business day.

    Latest versions are reduced to one row per business date before the
    holiday join and the fiscal labelling, so both touch at most one row per
    calendar day whatever the order volume.
    """
    per_day = (latest_orders(versions, ["order_date", "amount"]).where(F.col("order_date").isNotNull())
               .groupBy("order_date")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount")))
    fq = D.year_quarter_label(D.fiscal_date_by_months(F.col("order_date"), 4))
    return _on_business_days(per_day, holiday).groupBy(fq.alias("yyyyfq")).agg(
        F.sum("n").cast("long").alias("order_count"), F.sum("amount").alias("revenue"))


def business_day_revenue_by_fiscal_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order count and revenue per fiscal quarter for orders placed on business days."""
    return revenue_by_fiscal_quarter(orders(spark, tables_dir, "source_system_id", "source_key", "record_id",
                                            "modified_ms", "order_date", "amount"), holidays(spark, tables_dir))


_LATEST_SQL = """
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_system_id, source_key
                                              ORDER BY modified_ms DESC, record_id DESC) AS rn
                 FROM order_extract) WHERE rn = 1),
hdays AS (SELECT DISTINCT CAST(observed_date AS DATE) AS d FROM holiday)"""

BUSINESS_DAY_REVENUE_BY_FISCAL_QUARTER_SQL = f"""
WITH {_LATEST_SQL}
SELECT strftime(CAST(order_date + INTERVAL 4 MONTH AS DATE), '%Y') || '/Q'
         || CAST(quarter(CAST(order_date + INTERVAL 4 MONTH AS DATE)) AS VARCHAR) AS yyyyfq,
       count(*) AS order_count,
       sum(amount) AS revenue
FROM latest
WHERE order_date IS NOT NULL AND isodow(order_date) <= 5 AND order_date NOT IN (SELECT d FROM hdays)
GROUP BY 1
"""


def _fiscal_month(d):
    f = D.fiscal_date_by_months(d, 4)
    return F.year(f).alias("fiscal_year"), F.month(f).alias("fiscal_month_of_year")


def fiscal_month_revenue_to_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per fiscal month and the running fiscal-year-to-date total."""
    latest = latest_orders(orders(spark, tables_dir, "source_system_id", "source_key", "record_id",
                                  "modified_ms", "order_date", "amount"), ["order_date", "amount"])
    kept = latest.where(F.col("order_date").isNotNull() & F.col("amount").isNotNull())
    monthly = kept.groupBy(*_fiscal_month(F.col("order_date"))).agg(F.sum("amount").alias("revenue"))
    # at most twelve rows per fiscal year in each window partition
    ytd = Window.partitionBy("fiscal_year").orderBy("fiscal_month_of_year").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select("fiscal_year", "fiscal_month_of_year", "revenue", F.sum("revenue").over(ytd).alias("revenue_to_date"))


FISCAL_MONTH_REVENUE_TO_DATE_SQL = f"""
WITH {_LATEST_SQL},
m AS (SELECT CAST(year(order_date + INTERVAL 4 MONTH) AS INTEGER) AS fiscal_year,
             CAST(month(order_date + INTERVAL 4 MONTH) AS INTEGER) AS fiscal_month_of_year,
             sum(amount) AS revenue
      FROM latest WHERE order_date IS NOT NULL AND amount IS NOT NULL GROUP BY 1, 2)
SELECT fiscal_year, fiscal_month_of_year, revenue,
       sum(revenue) OVER (PARTITION BY fiscal_year ORDER BY fiscal_month_of_year) AS revenue_to_date
FROM m
"""


def fiscal_month_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and revenue per fiscal month as known when the month closed and as known now.

    Fiscal months are calendar months and close as these end, so what was known
    of an order changes once a month at most: by its latest version among those
    landed so far.  Versions are reduced to one per order and landing month
    first; the window then holds a row per month at most, however often an order lands.
    """
    key = ["source_system_id", "source_key"]
    df = orders(spark, tables_dir, *key, "record_id", "modified_ms", "order_date", "amount", "extracted_at")
    per_month = df.groupBy(*key, F.trunc("extracted_at", "month").alias("landed")).agg(
        F.max(F.struct("modified_ms", "record_id", "order_date", "amount")).alias("latest"))
    in_time = Window.partitionBy(*key).orderBy("landed")
    known = per_month.select(F.max("latest").over(in_time).alias("v"), "landed", F.lead("landed").over(in_time).alias("until"))
    month = F.trunc("v.order_date", "month")
    is_last = F.col("until").isNull()
    at_close = (month >= F.col("landed")) & (is_last | (month < F.col("until")))
    counted = known.select(F.col("v.order_date").alias("order_date"), F.col("v.amount").alias("amount"),
                           is_last.alias("now"), at_close.alias("at_close")).where("order_date is not null and (now or at_close)")

    def revenue(flag):
        return F.coalesce(F.sum(F.when(F.col(flag), F.col("amount"))), F.lit(0.0))

    return counted.groupBy(*_fiscal_month(F.col("order_date"))).agg(
        F.count_if("at_close").alias("order_count_at_close"), F.count_if("now").alias("order_count"),
        revenue("at_close").alias("revenue_at_close"), revenue("now").alias("revenue"))


FISCAL_MONTH_RESTATEMENTS_SQL = f"""
WITH {_LATEST_SQL},
months AS (SELECT DISTINCT date_trunc('month', order_date) AS m FROM order_extract WHERE order_date IS NOT NULL),
closed AS (
  SELECT m, max(ROW(modified_ms, record_id, order_date, amount)) AS v
  FROM months JOIN order_extract ON extracted_at < m + INTERVAL 1 MONTH
  GROUP BY m, source_system_id, source_key),
counted AS (
  SELECT m, 1 AS closed, 0 AS now, struct_extract(v, 4) AS amount FROM closed
  WHERE date_trunc('month', struct_extract(v, 3)) = m
  UNION ALL SELECT date_trunc('month', order_date), 0, 1, amount FROM latest WHERE order_date IS NOT NULL)
SELECT CAST(year(m + INTERVAL 4 MONTH) AS INTEGER) AS fiscal_year, CAST(month(m + INTERVAL 4 MONTH) AS INTEGER) AS fiscal_month_of_year,
       CAST(sum(closed) AS BIGINT) AS order_count_at_close, CAST(sum(now) AS BIGINT) AS order_count,
       coalesce(sum(amount) FILTER (closed = 1), 0) AS revenue_at_close, coalesce(sum(amount) FILTER (now = 1), 0) AS revenue
FROM counted GROUP BY m
"""


def orders_per_business_day_by_fiscal_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business-day orders, business days and their ratio per fiscal month.

    The business-day count comes from a calendar spine of the calendar months
    that hold business-day orders; the four-month shift maps a calendar month
    onto exactly one fiscal month, so counting per calendar month is exact.
    """
    latest = latest_orders(orders(spark, tables_dir, "source_system_id", "source_key", "record_id",
                                  "modified_ms", "order_date"), ["order_date"])
    per_day = latest.where(F.col("order_date").isNotNull()).groupBy("order_date").agg(F.count(F.lit(1)).alias("n"))
    business = _business_dates(per_day, spark, tables_dir)
    counted = business.groupBy(*_fiscal_month(F.col("order_date"))).agg(F.sum("n").cast("long").alias("order_count"))
    months = business.select(F.trunc("order_date", "month").alias("m")).distinct()
    days = months.select(F.explode(F.sequence("m", F.last_day("m"))).alias("order_date"))
    bdays = _business_dates(days, spark, tables_dir).groupBy(*_fiscal_month(F.col("order_date"))).agg(
        F.count(F.lit(1)).alias("business_days"))
    out = counted.join(bdays, ["fiscal_year", "fiscal_month_of_year"], "left")
    return out.select("fiscal_year", "fiscal_month_of_year", "order_count", "business_days",
                      (F.col("order_count") / F.col("business_days")).alias("orders_per_business_day"))


ORDERS_PER_BUSINESS_DAY_BY_FISCAL_MONTH_SQL = f"""
WITH {_LATEST_SQL},
o AS (SELECT CAST(year(order_date + INTERVAL 4 MONTH) AS INTEGER) AS fy,
             CAST(month(order_date + INTERVAL 4 MONTH) AS INTEGER) AS fm, count(*) AS order_count
      FROM latest
      WHERE order_date IS NOT NULL AND isodow(order_date) <= 5 AND order_date NOT IN (SELECT d FROM hdays)
      GROUP BY 1, 2),
cal AS (SELECT CAST(r AS DATE) AS d FROM range(DATE '1900-01-01', DATE '2100-01-01', INTERVAL 1 DAY) t(r)),
b AS (SELECT CAST(year(d + INTERVAL 4 MONTH) AS INTEGER) AS fy, CAST(month(d + INTERVAL 4 MONTH) AS INTEGER) AS fm,
             count(*) AS business_days
      FROM cal WHERE isodow(d) <= 5 AND d NOT IN (SELECT d FROM hdays) GROUP BY 1, 2)
SELECT o.fy AS fiscal_year, o.fm AS fiscal_month_of_year, o.order_count, b.business_days,
       o.order_count / b.business_days AS orders_per_business_day
FROM o JOIN b USING (fy, fm)
"""


def revenue_by_account_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order count, revenue and ordering accounts per account segment.

    Orders are first summed per account_code, so the hot account becomes one
    row before it meets the master; the join is then one-to-one per account.
    """
    latest = latest_orders(orders(spark, tables_dir, "source_system_id", "source_key", "record_id",
                                  "modified_ms", "account_code", "amount"), ["account_code", "amount"])
    per_account = latest.groupBy("account_code").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))
    master = read_table(spark, tables_dir, "account_master").select("account_code", "segment")
    joined = per_account.join(master, "account_code", "left")
    return joined.groupBy("segment").agg(
        F.sum("n").cast("long").alias("order_count"),
        F.sum("amount").alias("revenue"),
        F.count("account_code").alias("account_count"),
    )


REVENUE_BY_ACCOUNT_SEGMENT_SQL = f"""
WITH {_LATEST_SQL}
SELECT m.segment, count(*) AS order_count, sum(l.amount) AS revenue, count(DISTINCT l.account_code) AS account_count
FROM latest l LEFT JOIN account_master m ON l.account_code = m.account_code
GROUP BY m.segment
"""


def approx_distinct_accounts_per_fiscal_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ordering accounts per fiscal month, estimated with a HyperLogLog sketch.

    Small groups are counted exactly and large ones with a standard error below
    1%, so every estimate lies inside a 5% band.  The sketch merges map-side, so the cost is one small
    register array per group and task whatever the data size.
    """
    df = orders(spark, tables_dir, "order_date", "account_code").where(F.col("order_date").isNotNull())
    return df.groupBy(*_fiscal_month(F.col("order_date"))).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("account_code", 14)).cast("double").alias("distinct_accounts"))


APPROX_DISTINCT_ACCOUNTS_EXACT_SQL = """
SELECT CAST(year(order_date + INTERVAL 4 MONTH) AS INTEGER) AS fiscal_year,
       CAST(month(order_date + INTERVAL 4 MONTH) AS INTEGER) AS fiscal_month_of_year,
       count(DISTINCT account_code) AS distinct_accounts
FROM order_extract WHERE order_date IS NOT NULL GROUP BY 1, 2
"""


def approx_amount_quantiles_by_fiscal_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile amount per fiscal quarter.

    ``percentile_approx`` with accuracy 10,000 keeps the rank error near
    0.01% of the group size, far inside the 1% allowed, using mergeable
    summaries with map-side combine.
    """
    latest = latest_orders(orders(spark, tables_dir, "source_system_id", "source_key", "record_id",
                                  "modified_ms", "order_date", "amount"), ["order_date", "amount"])
    kept = latest.where(F.col("order_date").isNotNull() & F.col("amount").isNotNull())
    fq = D.year_quarter_label(D.fiscal_date_by_months(F.col("order_date"), 4))
    agg = kept.groupBy(fq.alias("yyyyfq")).agg(
        F.count("amount").alias("amount_count"),
        F.percentile_approx("amount", [0.5, 0.9, 0.99], 10_000).alias("q"),
    )
    return agg.select("yyyyfq", "amount_count", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


def ambiguous_eastern_shipments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipments whose Eastern clock time falls in the repeated hour at the end
    of daylight time (1966 on)."""
    df = orders(spark, tables_dir, "record_id", "shipped_utc")
    ts = F.col("shipped_utc")
    end = Z.dst_end_utc(F.year(ts), -4)
    ambiguous = (F.year(ts) >= Z.FIRST_RULE_YEAR) & (ts >= end) & (ts < F.timestamp_add("HOUR", F.lit(1), end))
    return with_eastern_local_time(df.where(ambiguous).dropDuplicates(["record_id"])).select("record_id", "shipped_utc", "eastern_datetime")


def dst_rule_discrepancies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipments whose Eastern local time differs between the warehouse rule
    and the time-zone database (1966 on)."""
    df = orders(spark, tables_dir, "record_id", "shipped_utc").where(F.year("shipped_utc") >= Z.FIRST_RULE_YEAR)
    ts = F.col("shipped_utc")
    us = Z.shift_hours(ts, Z.us_current_offset(ts, -4))
    iana = Z.iana_local_time(ts, "America/New_York")
    return (df.select("record_id", "shipped_utc", us.alias("us_eastern_datetime"), iana.alias("iana_eastern_datetime"))
              .where(F.col("us_eastern_datetime") != F.col("iana_eastern_datetime")).dropDuplicates(["record_id"]))


def orders_by_eastern_local_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipments per Eastern local hour of day, by the warehouse rule."""
    df = with_eastern_local_time(distinct_orders(spark, tables_dir, "shipped_utc"))
    hour = F.hour("eastern_datetime")
    return (df.where(F.col("eastern_datetime").isNotNull())
              .groupBy(hour.alias("hour"))
              .agg(F.count(F.lit(1)).alias("shipment_count"))
              .select("hour", period_of_day(F.col("hour")).alias("period_of_day"), "shipment_count"))


_EASTERN_US_SQL = """
  CASE WHEN year(shipped_utc) < 1966 OR shipped_utc IS NULL THEN NULL
       WHEN shipped_utc >= CAST(make_date(year(shipped_utc), 3, 8)
              + CAST((7 - isodow(make_date(year(shipped_utc), 3, 8))) % 7 AS INTEGER)
              + CASE WHEN year(shipped_utc) < 2007 THEN 21 ELSE 0 END AS TIMESTAMP) + to_hours(7)
        AND shipped_utc < CAST(make_date(year(shipped_utc), 11, 1)
              + CAST((7 - isodow(make_date(year(shipped_utc), 11, 1))) % 7 AS INTEGER)
              - CASE WHEN year(shipped_utc) < 2007 THEN 7 ELSE 0 END AS TIMESTAMP) + to_hours(6)
       THEN shipped_utc - to_hours(4) ELSE shipped_utc - to_hours(5) END"""

_EASTERN_END_SQL = """CAST(make_date(year(shipped_utc), 11, 1)
              + CAST((7 - isodow(make_date(year(shipped_utc), 11, 1))) % 7 AS INTEGER)
              - CASE WHEN year(shipped_utc) < 2007 THEN 7 ELSE 0 END AS TIMESTAMP) + to_hours(6)"""

AMBIGUOUS_EASTERN_SHIPMENTS_SQL = f"""
SELECT DISTINCT record_id, shipped_utc, {_EASTERN_US_SQL} AS eastern_datetime
FROM order_extract
WHERE year(shipped_utc) >= 1966 AND shipped_utc >= {_EASTERN_END_SQL}
  AND shipped_utc < {_EASTERN_END_SQL} + INTERVAL 1 HOUR
"""

DST_RULE_DISCREPANCIES_SQL = f"""
SELECT * FROM (
  SELECT DISTINCT record_id, shipped_utc, {_EASTERN_US_SQL} AS us_eastern_datetime,
         timezone('America/New_York', shipped_utc AT TIME ZONE 'UTC') AS iana_eastern_datetime
  FROM order_extract WHERE year(shipped_utc) >= 1966)
WHERE us_eastern_datetime <> iana_eastern_datetime
"""

ORDERS_BY_EASTERN_LOCAL_HOUR_SQL = f"""
SELECT CAST(hour(e) AS INTEGER) AS hour, CASE WHEN hour(e) < 12 THEN 'AM' ELSE 'PM' END AS period_of_day,
       count(DISTINCT record_id) AS shipment_count
FROM (SELECT record_id, {_EASTERN_US_SQL} AS e FROM order_extract) WHERE e IS NOT NULL
GROUP BY 1, 2
"""


def fiscal_week_revenue_prior_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per fiscal year and US fiscal week beside the same week of the
    prior fiscal year (NULL when that week had no orders).

    Orders are reduced to one row per fiscal week before the self-join, so the
    join pairs at most 54 rows per fiscal year whatever the order volume.
    """
    latest = latest_orders(orders(spark, tables_dir, "source_system_id", "source_key", "record_id",
                                  "modified_ms", "order_date", "amount"), ["order_date", "amount"])
    kept = latest.where(F.col("order_date").isNotNull() & F.col("amount").isNotNull())
    f = D.fiscal_date_by_months(F.col("order_date"), 4)
    weekly = kept.groupBy(F.year(f).alias("fiscal_year"), D.us_week_of_year(f).alias("fiscal_week_of_year")).agg(
        F.sum("amount").alias("revenue"))
    prior = weekly.select((F.col("fiscal_year") + 1).alias("fiscal_year"), "fiscal_week_of_year",
                          F.col("revenue").alias("prior_year_revenue"))
    return weekly.join(prior, ["fiscal_year", "fiscal_week_of_year"], "left").select(
        "fiscal_year", "fiscal_week_of_year", "revenue", "prior_year_revenue")


FISCAL_WEEK_REVENUE_PRIOR_YEAR_SQL = f"""
WITH {_LATEST_SQL},
w AS (SELECT CAST(year(order_date + INTERVAL 4 MONTH) AS INTEGER) AS fy,
             CAST(CAST(strftime(CAST(order_date + INTERVAL 4 MONTH AS DATE), '%U') AS INTEGER)
                  + CASE WHEN dayofweek(date_trunc('year', CAST(order_date + INTERVAL 4 MONTH AS DATE))) = 0 THEN 0 ELSE 1 END
                  AS INTEGER) AS fw,
             sum(amount) AS revenue
      FROM latest WHERE order_date IS NOT NULL AND amount IS NOT NULL GROUP BY 1, 2)
SELECT a.fy AS fiscal_year, a.fw AS fiscal_week_of_year, a.revenue, b.revenue AS prior_year_revenue
FROM w a LEFT JOIN w b ON b.fy = a.fy - 1 AND b.fw = a.fw
"""

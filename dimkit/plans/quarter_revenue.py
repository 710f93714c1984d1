"""The stored report of business-day revenue per fiscal quarter, kept up to date without a full rebuild.

The report of a run day knows the orders that had landed and the holidays that
had been entered by the end of that day.  To move it on, the job looks at what
came in since: orders whose latest version changed touch the quarters of their
old and their new date, and a new holiday touches the quarter of its day.  Only
the orders of those quarters are read and added up again; all other quarters
keep their stored rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimkit.plans.common import holidays, job_store, orders
from dimkit.plans.order_reports import revenue_by_fiscal_quarter
from dimkit.sources.tables import TableStore

ORDER_KEY = ["source_system_id", "source_key"]
ORDER_COLUMNS = [*ORDER_KEY, "record_id", "modified_ms", "order_date", "amount", "extracted_at"]
REPORT = T.StructType([T.StructField("yyyyfq", T.StringType()), T.StructField("order_count", T.LongType()),
                       T.StructField("revenue", T.DoubleType()), T.StructField("run_day", T.DateType())])


def by_end_of(time: str, day: dt.date) -> Column:
    """Whether a column's instant falls on or before ``day``."""
    return F.col(time) < F.lit(str(day + dt.timedelta(1))).cast("timestamp_ntz")


def _quarter(date: Column) -> Column:
    """The first day of the fiscal quarter, as a date of the fiscal calendar, which is four months ahead."""
    return F.trunc(F.add_months(date, 4), "quarter")


def _of_keys(versions: DataFrame, keys: DataFrame) -> DataFrame:
    """The versions of the orders in ``keys``; keys that are NULL match each other."""
    keys = keys.select(*(F.col(c).alias(f"_{c}") for c in ORDER_KEY)).distinct()
    return versions.join(keys, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ORDER_KEY], "left_semi")


def touched_quarters(versions: DataFrame, holiday: DataFrame, since: dt.date, until: dt.date) -> list[dt.date]:
    """First days of the fiscal quarters whose report can differ between the two run days: a few for each year."""
    landed, before = versions.where(by_end_of("extracted_at", until)), by_end_of("extracted_at", since)
    changed = _of_keys(landed, landed.where(~before))
    version = F.struct("modified_ms", "record_id", "order_date", "amount")
    changed = changed.groupBy(*ORDER_KEY).agg(F.max(F.when(before, version)).alias("old"), F.max(version).alias("new"))
    changed = changed.where(~F.col("old").eqNullSafe(F.col("new")))
    days = changed.select(F.explode(F.array("old.order_date", "new.order_date")).alias("day")).unionByName(
        holiday.where(by_end_of("created_date", until) & ~by_end_of("created_date", since)).select(F.to_date("observed_date").alias("day")))
    found = days.where("day is not null").select(_quarter(F.col("day")).alias("quarter")).distinct()
    return sorted(row.quarter for row in found.collect())


def refresh_report(store: TableStore, versions: DataFrame, holiday: DataFrame, run_day: dt.date) -> None:
    """Bring the stored report up to ``run_day``.  It is built in full if there is none, and stays if it is as late already.

    The new report replaces the old one in one step, so a run that was stopped can simply be started again.
    """
    stored = store.read("quarter_revenue", REPORT)
    since = stored.agg(F.max("run_day")).first()[0]
    if since is not None and since >= run_day:
        return
    known = holiday.where(by_end_of("created_date", run_day))
    landed = versions.where(by_end_of("extracted_at", run_day))
    if since is None:
        report = revenue_by_fiscal_quarter(landed, known)
    else:
        quarters = touched_quarters(versions, holiday, since, run_day)
        labels = [f"{q.year:04}/Q{(q.month + 2) // 3}" for q in quarters]
        report = stored.where(~F.col("yyyyfq").isin(labels)).drop("run_day")
        if quarters:
            date = F.col("order_date")
            bounds = date.between(F.add_months(F.lit(quarters[0]), -4), F.date_sub(F.add_months(F.lit(quarters[-1]), -1), 1))
            dated = landed.where(bounds & _quarter(date).isin(quarters))  # some version of the order has such a date
            again = revenue_by_fiscal_quarter(_of_keys(landed, dated), known).where(F.col("yyyyfq").isin(labels))
            report = report.unionByName(again)
    store.replace("quarter_revenue", report.withColumn("run_day", F.lit(run_day)).coalesce(1))  # a few rows for each year


def refresh_quarter_revenue(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                            run_day: dt.date = dt.date(2027, 1, 1), first_run_day: dt.date = dt.date(2025, 6, 30)) -> DataFrame:
    """Bring the stored revenue report up to ``run_day`` and return it beside the report that it replaces.

    A store without a report starts with that of ``first_run_day``.
    """
    store = job_store(spark, "quarter_revenue", store_root)
    versions, holiday = orders(spark, tables_dir, *ORDER_COLUMNS), holidays(spark, tables_dir)
    if not store.exists("quarter_revenue"):
        refresh_report(store, versions, holiday, first_run_day)
    before = store.read("quarter_revenue", REPORT)
    refresh_report(store, versions, holiday, run_day)
    before = before.select("yyyyfq", F.col("order_count").alias("n"), F.col("revenue").alias("previous_revenue"))
    return store.read("quarter_revenue", REPORT).join(before, "yyyyfq", "full_outer").select(
        "yyyyfq", F.coalesce("order_count", F.lit(0)).alias("order_count"), "revenue",
        F.coalesce("n", F.lit(0)).alias("previous_order_count"), "previous_revenue")


def _report_sql(day: str) -> str:
    return f"""
  SELECT strftime(CAST(order_date + INTERVAL 4 MONTH AS DATE), '%Y') || '/Q'
           || CAST(quarter(CAST(order_date + INTERVAL 4 MONTH AS DATE)) AS VARCHAR) AS yyyyfq, count(*) AS n, sum(amount) AS revenue
  FROM (SELECT *, row_number() OVER (PARTITION BY source_system_id, source_key ORDER BY modified_ms DESC, record_id DESC) AS rn
        FROM order_extract WHERE CAST(extracted_at AS DATE) <= DATE '{day}')
  WHERE rn = 1 AND isodow(order_date) <= 5 AND order_date NOT IN
    (SELECT CAST(observed_date AS DATE) FROM holiday WHERE CAST(created_date AS DATE) <= DATE '{day}')
  GROUP BY 1"""


REFRESH_QUARTER_REVENUE_SQL = f"""
WITH old AS ({_report_sql('2025-06-30')}), new AS ({_report_sql('2027-01-01')})
SELECT yyyyfq, coalesce(new.n, 0) AS order_count, new.revenue, coalesce(old.n, 0) AS previous_order_count, old.revenue AS previous_revenue
FROM new FULL JOIN old USING (yyyyfq)
"""

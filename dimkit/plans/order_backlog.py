"""The daily snapshot of open orders, per source system.

An order's versions are reduced to the last one of each day, since only the
state at midnight counts.  Each open span then adds its order on one day and
takes it away on another, so an order that stays open for years is two rows,
not one for each day.  Running totals per source system give the snapshots; by
then there is at most one row for each day and system.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimkit.operators.ordering import DAY_MS
from dimkit.plans.common import job_store, orders

ORDER_KEY = ["source_system_id", "source_key"]
#: Amounts are added as decimals: what a closed order takes away is then exactly what it had added.
AMOUNT = "decimal(28,8)"


def order_backlog(versions: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Open orders and their amounts at the end of each day (UTC) from ``first_day`` to ``last_day``, per source system.

    A version holds from its ``modified_ms`` until the order's next one; of versions at one instant the greatest
    ``record_id`` counts.  Days on which a system has no open order have no row.  A missing amount adds nothing.
    """
    epoch = dt.date(1970, 1, 1)
    first, last = ((day - epoch).days for day in (first_day, last_day))
    is_open = F.coalesce(F.lower(F.trim("status")) == "open", F.lit(False)).alias("is_open")
    at_midnight = versions.groupBy(*ORDER_KEY, F.floor(F.col("modified_ms") / F.lit(DAY_MS)).alias("day")).agg(
        F.max(F.struct("modified_ms", "record_id", is_open, "amount")).alias("version"))
    spans = at_midnight.withColumn("until", F.lead("day").over(Window.partitionBy(*ORDER_KEY).orderBy("day")))
    spans = spans.where("version.is_open").where((F.col("day") <= last) & (F.col("until").isNull() | (F.col("until") > first)))
    amount = F.coalesce(F.col("version.amount").cast(AMOUNT), F.lit(0).cast(AMOUNT))
    opened = F.struct(F.greatest("day", F.lit(first)).alias("day"), F.lit(1).alias("orders"), amount.alias("amount"))
    closed = F.struct(F.col("until").alias("day"), F.lit(-1).alias("orders"), (-amount).alias("amount"))
    changes = spans.select("source_system_id", F.inline(F.array(opened, closed))).where(F.col("day") <= last)
    daily = changes.groupBy("source_system_id", "day").agg(F.sum("orders").alias("orders"), F.sum("amount").alias("amount"))
    by_day = Window.partitionBy("source_system_id").orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = daily.select("source_system_id", "day", F.sum("orders").over(so_far).alias("open_order_count"),
                          F.sum("amount").over(so_far).cast("double").alias("open_amount"),
                          F.coalesce(F.lead("day").over(by_day) - 1, F.lit(last)).alias("last"))
    dates = F.sequence(F.date_from_unix_date(F.col("day").cast("int")), F.date_from_unix_date(F.col("last").cast("int")))
    return totals.where("open_order_count > 0").select(
        F.explode(dates).alias("snapshot_date"), "source_system_id", "open_order_count", "open_amount")


def build_order_backlog(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                        first_day: dt.date = dt.date(2011, 1, 1), last_day: dt.date = dt.date(2026, 12, 31)) -> DataFrame:
    """Store the backlog's snapshot table, in order of date."""
    store = job_store(spark, "order-backlog", store_root)
    versions = orders(spark, tables_dir, *ORDER_KEY, "record_id", "modified_ms", "status", "amount")
    store.replace_sorted("order_backlog", order_backlog(versions, first_day, last_day), ["snapshot_date", "source_system_id"])
    return store.read("order_backlog")


BUILD_ORDER_BACKLOG_SQL = """
WITH v AS (SELECT source_system_id, source_key, modified_ms, status, amount FROM order_extract
           QUALIFY row_number() OVER (PARTITION BY source_system_id, source_key, modified_ms ORDER BY record_id DESC) = 1),
s AS (SELECT *, lead(modified_ms) OVER (PARTITION BY source_system_id, source_key ORDER BY modified_ms) AS until FROM v),
o AS (SELECT * FROM s WHERE lower(trim(status, ' ')) = 'open'),
d AS (SELECT CAST(range AS DATE) AS day, epoch_ms(range + INTERVAL 1 DAY) AS midnight
      FROM range(TIMESTAMP '2011-01-01', TIMESTAMP '2027-01-01', INTERVAL 1 DAY))
SELECT day AS snapshot_date, source_system_id, count(*) AS open_order_count, coalesce(sum(amount), 0) AS open_amount
FROM d JOIN o ON modified_ms < midnight AND coalesce(until, 9000000000000000) >= midnight
GROUP BY ALL
"""

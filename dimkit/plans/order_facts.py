"""Order facts with their dimension keys, and the analysis cube built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimkit.functions import dates as D
from dimkit.operators.ordering import attach_latest_per_key
from dimkit.operators.timeofday import time_columns
from dimkit.operators.timezones import convert_epoch_millis
from dimkit.plans.account_history import ACCOUNT_HISTORY_CTES, build_account_history
from dimkit.plans.common import job_store, latest_orders, orders
from dimkit.sources.tables import read_table

FACT_COLUMNS = ["source_system_id", "source_key", "source_system_key", "order_date_key", "order_time_key", "account_code",
                "account_version_ms", "amount", "currency", "status"]
ORDER_KEY = ["source_system_id", "source_key"]


def order_facts(latest: DataFrame, systems: DataFrame, history: DataFrame) -> DataFrame:
    """One fact row per order of ``latest``, with keys to its dimensions.

    Members that a dimension lacks become its placeholder: source system 0, the
    day 1900-01-01 (also outside the calendar, 2011 to 2028) and account version 0.
    """
    stamped = attach_latest_per_key(latest, history, ["account_code"], "order_ms", "valid_from_ms", "version")
    timed = convert_epoch_millis(stamped, {"order_at": "order_ms"})
    clock = time_columns(F.hour("order_at"), F.minute("order_at"), F.second("order_at"))[0]
    in_calendar = F.col("order_date").between(D.date_lit("2011-01-01"), D.date_lit("2028-12-31"))
    known = systems.select(F.col("source_system_id").alias("known_id")).distinct()
    return timed.join(known, F.col("source_system_id") == F.col("known_id"), "left").select(
        *ORDER_KEY, F.coalesce("known_id", F.lit(0)).alias("source_system_key"),
        F.when(in_calendar, F.col("order_date")).otherwise(D.date_lit("1900-01-01")).alias("order_date_key"),
        clock.alias("order_time_key"), "account_code", F.coalesce("version", F.lit(0)).alias("account_version_ms"),
        "amount", "currency", "status")


def load_order_fact(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Store the order fact table, built on an account history stored beside it.

    Each run replaces the whole table once its rows are complete, so a run after
    a stop loads no order twice.
    """
    store = job_store(spark, "order-fact", store_root)
    history = build_account_history(spark, tables_dir, store.root)
    latest = latest_orders(orders(spark, tables_dir), ["account_code", "order_ms", "order_date", "amount", "currency", "status"])
    store.replace("order_fact", order_facts(latest, read_table(spark, tables_dir, "source_system"), history))
    return store.read("order_fact").select(*FACT_COLUMNS)


_LATEST_CTE = """
latest AS (SELECT * FROM order_extract
           QUALIFY row_number() OVER (PARTITION BY source_system_id, source_key ORDER BY modified_ms DESC, record_id DESC) = 1)"""

LOAD_ORDER_FACT_SQL = f"""
WITH {ACCOUNT_HISTORY_CTES}, {_LATEST_CTE}
SELECT l.source_system_id, source_key,
       CASE WHEN l.source_system_id IN (SELECT source_system_id FROM source_system) THEN l.source_system_id ELSE 0 END AS source_system_key,
       CASE WHEN order_date BETWEEN DATE '2011-01-01' AND DATE '2028-12-31' THEN order_date ELSE DATE '1900-01-01' END AS order_date_key,
       strftime(TIMESTAMP '1970-01-01 00:00:00' + to_seconds(CAST(trunc(order_ms / 1000.0) AS BIGINT)), '%H:%M:%S') AS order_time_key,
       l.account_code, coalesce(h.valid_from_ms, 0) AS account_version_ms, amount, currency, status
FROM latest l ASOF LEFT JOIN history h ON l.account_code = h.account_code AND l.order_ms >= h.valid_from_ms
"""


def revenue_cube(latest: DataFrame, master: DataFrame) -> DataFrame:
    """Orders, revenue and ordering accounts for each combination of period
    (fiscal quarter, fiscal year, all time), segment and country, with totals.

    Orders are summed per account and period before anything else.  An account
    then has one row in each period, so counting accounts needs no distinct
    count, and an account with a large share of the orders is a few rows.
    """
    fiscal = D.fiscal_date_by_months(F.col("order_date"), 4)
    per_quarter = latest.where(F.col("order_date").isNotNull()).groupBy(
        "account_code", F.year(fiscal).alias("year"), F.quarter(fiscal).alias("quarter")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("amount"))
    none = F.lit(None).cast("int")
    periods = F.array(*[F.struct(F.lit(level).alias("period_level"), year.alias("fiscal_year"), quarter.alias("fiscal_quarter_of_year"))
                        for level, year, quarter in [("quarter", F.col("year"), F.col("quarter")), ("year", F.col("year"), none),
                                                     ("all", none, none)]])
    period = ["period_level", "fiscal_year", "fiscal_quarter_of_year"]
    per_account = per_quarter.select("account_code", "orders", "amount", F.inline(periods)).groupBy("account_code", *period).agg(
        F.sum("orders").alias("orders"), F.sum("amount").alias("amount"))
    placed = per_account.join(master.select("account_code", "segment", "country_code"), "account_code", "left")
    by = [F.col(c) for c in period]
    segment, country = F.col("segment"), F.col("country_code")
    return placed.groupingSets([[*by, segment, country], [*by, segment], [*by, country], by], *by, segment, country).agg(
        (F.grouping("segment") == 1).alias("all_segments"), (F.grouping("country_code") == 1).alias("all_countries"),
        F.sum("orders").alias("order_count"), F.sum("amount").alias("revenue"), F.count("account_code").alias("account_count"),
    ).select(*period, "all_segments", "segment", "all_countries", "country_code", "order_count", "revenue", "account_count")


def build_revenue_cube(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Store the analysis cube of the latest order versions that have a business date."""
    store = job_store(spark, "revenue-cube", store_root)
    latest = latest_orders(orders(spark, tables_dir, *ORDER_KEY, "record_id", "modified_ms", "order_date", "amount", "account_code"),
                           ["order_date", "amount", "account_code"])
    store.replace("revenue_cube", revenue_cube(latest, read_table(spark, tables_dir, "account_master")))
    return store.read("revenue_cube")


BUILD_REVENUE_CUBE_SQL = f"""
WITH {_LATEST_CTE},
o AS (SELECT CAST(year(order_date + INTERVAL 4 MONTH) AS INTEGER) AS fy, CAST(quarter(order_date + INTERVAL 4 MONTH) AS INTEGER) AS fq,
             m.segment, m.country_code, l.account_code, l.amount
      FROM latest l LEFT JOIN account_master m ON l.account_code = m.account_code WHERE order_date IS NOT NULL)
SELECT CASE WHEN grouping(fq) = 0 THEN 'quarter' WHEN grouping(fy) = 0 THEN 'year' ELSE 'all' END AS period_level,
       fy AS fiscal_year, fq AS fiscal_quarter_of_year, grouping(segment) = 1 AS all_segments, segment,
       grouping(country_code) = 1 AS all_countries, country_code,
       count(*) AS order_count, sum(amount) AS revenue, count(DISTINCT account_code) AS account_count
FROM o
GROUP BY GROUPING SETS ((fy, fq, segment, country_code), (fy, fq, segment), (fy, fq, country_code), (fy, fq),
                        (fy, segment, country_code), (fy, segment), (fy, country_code), (fy),
                        (segment, country_code), (segment), (country_code), ())
HAVING count(*) > 0
"""

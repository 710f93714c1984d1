"""Correcting the account versions that order facts name, after account changes that came in late.

Only accounts with late changes are looked at again: their versions are worked
out from all their changes, and their orders are placed among the new versions.
Each table is replaced in one step and follows from the inputs and the table
before it, so a run that was stopped can simply be started again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimkit.functions import times as TM
from dimkit.operators.ordering import attach_latest_per_key
from dimkit.plans.account_history import account_versions, store_history
from dimkit.plans.common import job_store, latest_orders, orders
from dimkit.plans.order_facts import ORDER_KEY, order_facts
from dimkit.sources.tables import TableStore, read_table


def _with_moves(facts: DataFrame, moves: DataFrame, how: str) -> DataFrame:
    """``facts`` beside the version that ``moves`` gives their order, as ``new_version``."""
    moves = moves.select(*(F.col(c).alias(f"_{c}") for c in ORDER_KEY), F.col("account_version_ms").alias("new_version"))
    return facts.join(moves, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ORDER_KEY], how)


def moved_orders(facts: DataFrame, latest: DataFrame, history: DataFrame) -> DataFrame:
    """Orders of ``latest`` whose fact names another account version than ``history`` does, with both; 0 is no version."""
    placed = attach_latest_per_key(latest, history, ["account_code"], "order_ms", "valid_from_ms", "version").select(
        *ORDER_KEY, F.coalesce("version", F.lit(0)).alias("account_version_ms"))
    return _with_moves(facts, placed, "inner").where("account_version_ms <> new_version").select(
        *ORDER_KEY, F.col("account_version_ms").alias("previous_account_version_ms"), F.col("new_version").alias("account_version_ms"))


def apply_late_changes(store: TableStore, latest: DataFrame, master: DataFrame, changes: DataFrame, late: DataFrame) -> DataFrame:
    """Bring the stored account history and order facts up to all ``changes``, of which ``late`` are new to them.

    Returns the orders that moved to another version, which are also stored, as ``moved_orders``.
    """
    accounts = late.where("account_code is not null and modified_ms is not null").select("account_code").distinct()

    def concerned(df: DataFrame) -> DataFrame:
        return df.join(accounts, "account_code", "left_semi")

    kept = store.read("account_history").join(accounts, "account_code", "left_anti")
    store_history(store, kept.unionByName(account_versions(concerned(master), concerned(changes))), changes)
    facts = store.read("order_fact")
    store.replace("moved_orders", moved_orders(facts, concerned(latest), concerned(store.read("account_history"))))
    moves = store.read("moved_orders")
    if not moves.isEmpty():
        version = F.coalesce("new_version", "account_version_ms")
        store.replace("order_fact", _with_moves(facts, moves, "left").withColumn("account_version_ms", version).select(*facts.columns))
    return moves


def rekey_order_fact(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                     late_since: dt.datetime = dt.datetime(2025, 7, 1)) -> DataFrame:
    """Apply the account changes received from ``late_since`` on, and return the orders that moved to another version.

    A store without facts starts with those that the earlier changes give.  A second run moves nothing.
    """
    store = job_store(spark, "order-fact", store_root)
    master, changes = read_table(spark, tables_dir, "account_master"), read_table(spark, tables_dir, "account_update")
    landed = orders(spark, tables_dir)
    is_late = F.col("received_at") >= TM.ntz_lit(late_since)
    if not store.exists("order_fact"):
        early = changes.where(~is_late)
        history = store_history(store, account_versions(master, early), early)
        latest = latest_orders(landed, ["account_code", "order_ms", "order_date", "amount", "currency", "status"])
        store.replace("order_fact", order_facts(latest, read_table(spark, tables_dir, "source_system"), history))
    return apply_late_changes(store, latest_orders(landed, ["account_code", "order_ms"]), master, changes, changes.where(is_late))


REKEY_ORDER_FACT_SQL = """
WITH latest AS (SELECT * FROM order_extract
                QUALIFY row_number() OVER (PARTITION BY source_system_id, source_key ORDER BY modified_ms DESC, record_id DESC) = 1),
said AS (
  SELECT account_code, modified_ms, -1 AS change, TIMESTAMP '1900-01-01' AS received_at,
         ROW(account_name, segment, region_code, country_code, is_active, credit_limit, source_system_id) AS v FROM account_master
  UNION ALL
  SELECT account_code, modified_ms, change_id, received_at,
         ROW(account_name, segment, region_code, country_code, is_active, credit_limit, source_system_id) FROM account_update
  WHERE account_code IS NOT NULL AND modified_ms IS NOT NULL),
both_times AS (SELECT s.*, complete FROM said s, (VALUES (false), (true)) AS t(complete)
               WHERE complete OR received_at < TIMESTAMP '2025-07-01'),
states AS (SELECT * FROM both_times
           QUALIFY row_number() OVER (PARTITION BY complete, account_code, modified_ms ORDER BY change DESC) = 1),
opened AS (SELECT * FROM states WINDOW w AS (PARTITION BY complete, account_code ORDER BY modified_ms)
           QUALIFY row_number() OVER w = 1 OR v IS DISTINCT FROM lag(v) OVER w),
placed AS (
  SELECT source_system_id, source_key, coalesce(a.modified_ms, 0) AS previous_account_version_ms, coalesce(b.modified_ms, 0) AS account_version_ms
  FROM latest l ASOF LEFT JOIN (SELECT account_code, modified_ms FROM opened WHERE NOT complete) a
                  ON l.account_code = a.account_code AND l.order_ms >= a.modified_ms
                ASOF LEFT JOIN (SELECT account_code, modified_ms FROM opened WHERE complete) b
                  ON l.account_code = b.account_code AND l.order_ms >= b.modified_ms)
SELECT * FROM placed WHERE previous_account_version_ms <> account_version_ms
"""

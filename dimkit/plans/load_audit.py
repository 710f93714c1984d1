"""Audit of the order load: what became of every landed row, batch by batch."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimkit.plans.common import job_store, orders
from dimkit.plans.etl_logging import STATE_TABLES
from dimkit.plans.order_loading import load_order_extract, order_rules
from dimkit.sources.tables import read_table


def load_outcomes(landed: DataFrame, loaded: DataFrame, batches: DataFrame) -> DataFrame:
    """Rows landed per batch, counted by outcome, and the amount that each batch brought into the order table ``loaded``.

    Of the rows that share a ``record_id`` all but one are repeats.  The one left is rejected if it breaks a load rule,
    loaded if the order table holds it, and superseded by a later version otherwise.  Batches without rows have zeros;
    rows without a batch are counted together.
    """
    rejected = reduce(or_, order_rules().values()).alias("is_rejected")
    records = landed.groupBy("record_id").agg(F.count(F.lit(1)).alias("landed"),
                                              F.max(F.struct("batch_id", "amount", rejected)).alias("row"))
    held = loaded.select(F.col("record_id").alias("held_id"))
    is_rejected, is_held = F.col("row.is_rejected"), F.col("held_id").isNotNull()
    counts = {"landed": F.col("landed"), "repeat": F.col("landed") - 1, "rejected": is_rejected.cast("long"),
              "superseded": (~is_rejected & ~is_held).cast("long"), "loaded": (~is_rejected & is_held).cast("long")}
    audited = records.join(held, F.col("record_id") == F.col("held_id"), "left").select(
        "row.batch_id", *(count.alias(f"{name}_count") for name, count in counts.items()),
        F.when(~is_rejected & is_held, F.col("row.amount")).alias("loaded_amount"))
    idle = batches.select("batch_id", *(F.lit(0).cast("long").alias(f"{name}_count") for name in counts),
                          F.lit(0.0).alias("loaded_amount"))
    return audited.unionByName(idle).groupBy("batch_id").agg(
        *(F.sum(f"{name}_count").alias(f"{name}_count") for name in counts),
        F.coalesce(F.sum("loaded_amount"), F.lit(0.0)).alias("loaded_amount"))


def reconcile_order_load(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Audit the order table of the store against the landed rows.  Without an order table, the load runs first."""
    store = job_store(spark, "load", store_root, tables_dir, STATE_TABLES)
    if not store.exists("orders"):
        load_order_extract(spark, tables_dir, store.root)
    landed = orders(spark, tables_dir, "record_id", "batch_id", "account_code", "order_ms", "amount", "due_date_text")
    return load_outcomes(landed, store.read("orders"), read_table(spark, tables_dir, "etl_batch"))


RECONCILE_ORDER_LOAD_SQL = """
WITH o AS (
  SELECT *, row_number() OVER (PARTITION BY record_id) > 1 AS again,
         account_code IS NULL OR order_ms IS NULL OR amount IS NULL OR (due_date_text IS NOT NULL AND NOT (
           regexp_full_match(due_date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(due_date_text, '%Y-%m-%d') IS NOT NULL)) AS bad
  FROM order_extract),
r AS (
  SELECT batch_id, amount, CASE WHEN again THEN 'repeat' WHEN bad THEN 'rejected' WHEN row_number() OVER (
           PARTITION BY again, bad, source_system_id, source_key ORDER BY modified_ms DESC, record_id DESC) = 1
         THEN 'loaded' ELSE 'superseded' END AS outcome
  FROM o
  UNION ALL SELECT batch_id, NULL, 'none' FROM etl_batch)
SELECT batch_id, count(*) FILTER (outcome <> 'none') AS landed_count, count(*) FILTER (outcome = 'repeat') AS repeat_count,
       count(*) FILTER (outcome = 'rejected') AS rejected_count, count(*) FILTER (outcome = 'superseded') AS superseded_count,
       count(*) FILTER (outcome = 'loaded') AS loaded_count, coalesce(sum(amount) FILTER (outcome = 'loaded'), 0) AS loaded_amount
FROM r GROUP BY batch_id
"""

"""Landed orders with one spelling for each key and code, between staging and warehouse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimkit.functions import dates as D
from dimkit.plans.common import job_store, orders


def due_date(text: Column) -> Column:
    """The date written as yyyy-MM-dd or MM/dd/yyyy, with all digits and any outer blanks; NULL for anything else."""
    return D.strict_iso_date(F.regexp_replace(F.trim(text), r"^([0-9]{2})/([0-9]{2})/([0-9]{4})\z", "$3-$1-$2"))


def normalize_orders(landed: DataFrame) -> DataFrame:
    """One row per source system and normalized key: the order's latest row, with its codes normalized.

    Outer blanks go, ``status`` becomes lower case and the other codes upper case; codes that are empty then are NULL.
    ``spelling_count`` tells how many spellings of the key the order came under.  Rows are reduced to one for each
    spelling first, then to one for each order, so counting needs no distinct count.
    """
    latest = F.struct("modified_ms", "record_id", "account_code", "order_date", "due_date_text", "amount", "currency", "status")
    spelled = landed.groupBy("source_system_id", "source_key").agg(F.max(latest).alias("latest"))
    merged = spelled.groupBy("source_system_id", F.upper(F.trim("source_key")).alias("source_key")).agg(
        F.max("latest").alias("latest"), F.count(F.lit(1)).alias("spelling_count"))

    def code(name: str, case=F.upper) -> Column:
        return F.nullif(case(F.trim(f"latest.{name}")), F.lit("")).alias(name)

    return merged.select("source_system_id", "source_key", "latest.record_id", code("account_code"), "latest.order_date",
                         due_date(F.col("latest.due_date_text")).alias("due_date"), "latest.amount", code("currency"),
                         code("status", F.lower), "spelling_count")


def normalize_landed_orders(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Store the normalized orders."""
    store = job_store(spark, "normalized-orders", store_root)
    store.replace("normalized_orders", normalize_orders(orders(spark, tables_dir)))
    return store.read("normalized_orders")


NORMALIZE_LANDED_ORDERS_SQL = """
WITH o AS (SELECT *, upper(trim(source_key, ' ')) AS k, trim(due_date_text, ' ') AS due FROM order_extract),
n AS (SELECT source_system_id, k, count(DISTINCT source_key) AS spelling_count FROM o GROUP BY ALL),
w AS (SELECT * FROM o QUALIFY row_number() OVER (PARTITION BY source_system_id, k ORDER BY modified_ms DESC, record_id DESC) = 1)
SELECT source_system_id, k AS source_key, record_id, nullif(upper(trim(account_code, ' ')), '') AS account_code, order_date,
       CAST(CASE WHEN regexp_full_match(due, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(due, '%Y-%m-%d')
                 WHEN regexp_full_match(due, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(due, '%m/%d/%Y') END AS DATE) AS due_date,
       amount, nullif(upper(trim(currency, ' ')), '') AS currency, nullif(lower(trim(status, ' ')), '') AS status, spelling_count
FROM w JOIN n USING (source_system_id, k)
"""

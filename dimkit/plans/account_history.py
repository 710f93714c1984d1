"""The account dimension with full history: one row per version of an account.

Every master row and every staged change states an account's values from its
``modified_ms`` on.  Statements at one instant are reduced to one with a
map-side maximum; predecessor and successor are then looked up within days, so
an account that changes constantly is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimkit.operators.ordering import DAY_MS, with_next_in_order
from dimkit.plans.common import job_store
from dimkit.sources.tables import TableStore, read_table

VALUES = ["account_name", "segment", "region_code", "country_code", "is_active", "credit_limit", "source_system_id"]
QUARANTINE = "account_update_quarantine"


def _day(ms: str):
    return F.floor(F.col(ms) / F.lit(DAY_MS))


def account_versions(master: DataFrame, changes: DataFrame) -> DataFrame:
    """Versions of each account with the span in which they held.

    At one instant a change outranks the master row, and the greatest
    ``change_id`` outranks other changes.  A statement that repeats the values
    before it opens no version.  Rows without account code or modification time
    are left out.
    """
    columns = ["account_code", "modified_ms", F.struct(*VALUES).alias("account")]
    said = master.select(*columns, F.lit(None).cast("long").alias("change_id")).unionByName(
        changes.select(*columns, "change_id")).where("account_code is not null and modified_ms is not null")
    # NULL, the master row, is the least change_id
    states = said.groupBy("account_code", "modified_ms").agg(F.max(F.struct("change_id", "account"))["account"].alias("account"))
    # backwards in time the next statement is the one before
    back = with_next_in_order(states.withColumn("back", -F.col("modified_ms")), ["back"], ["account"], _day("back"),
                              "before_", ["account_code"])
    opened = back.where(F.col("before_back").isNull() | ~F.col("account").eqNullSafe(F.col("before_account"))).select(
        "account_code", F.col("modified_ms").alias("valid_from_ms"), "account")
    spans = with_next_in_order(opened, ["valid_from_ms"], [], _day("valid_from_ms"), keys=["account_code"])
    until = F.col("next_valid_from_ms")
    return spans.select("account_code", "valid_from_ms", until.alias("valid_to_ms"), until.isNull().alias("is_current"), "account.*")


def store_history(store: TableStore, versions: DataFrame, changes: DataFrame) -> DataFrame:
    """Store the account versions that follow from ``changes``, and aside those changes that lack an account code or time."""
    store.replace(QUARANTINE, changes.where("account_code is null or modified_ms is null"))
    store.replace("account_history", versions)
    return store.read("account_history")


def build_account_history(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Store the account dimension with full history; changes without account
    code or modification time are stored in ``account_update_quarantine``."""
    store = job_store(spark, "account-history", store_root)
    changes = read_table(spark, tables_dir, "account_update")
    return store_history(store, account_versions(read_table(spark, tables_dir, "account_master"), changes), changes)


ACCOUNT_HISTORY_CTES = """
said AS (
  SELECT account_code, modified_ms, -1 AS rank, account_name, segment, region_code, country_code, is_active, credit_limit,
         source_system_id FROM account_master
  UNION ALL
  SELECT account_code, modified_ms, change_id, account_name, segment, region_code, country_code, is_active, credit_limit,
         source_system_id FROM account_update WHERE account_code IS NOT NULL AND modified_ms IS NOT NULL),
states AS (
  SELECT *, ROW(account_name, segment, region_code, country_code, is_active, credit_limit, source_system_id) AS v
  FROM said QUALIFY row_number() OVER (PARTITION BY account_code, modified_ms ORDER BY rank DESC) = 1),
opened AS (
  SELECT * FROM states WINDOW w AS (PARTITION BY account_code ORDER BY modified_ms)
  QUALIFY row_number() OVER w = 1 OR v IS DISTINCT FROM lag(v) OVER w),
history AS (
  SELECT account_code, modified_ms AS valid_from_ms, lead(modified_ms) OVER w AS valid_to_ms, lead(modified_ms) OVER w IS NULL AS is_current,
         account_name, segment, region_code, country_code, is_active, credit_limit, source_system_id
  FROM opened WINDOW w AS (PARTITION BY account_code ORDER BY modified_ms))"""

BUILD_ACCOUNT_HISTORY_SQL = f"WITH {ACCOUNT_HISTORY_CTES} SELECT * FROM history"

"""Landing, validating and loading order extracts.

* Ingest reads landed files with the declared schema (failing on a file that
  disagrees), stores rows missing a required column in ``order_quarantine``,
  drops repeated landings and appends to a staging table partitioned by landing date.  The
  append is an anti join on (landing_date, record_id): a repeated landing has
  the same extracted_at, so only the staged partitions of the landing dates
  being loaded are read, and a rerun writes nothing twice.
* Validation splits rows into passing rows and one error row per broken rule.
* The logged load starts a batch, logs failures and upserts passing rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimkit.functions import dates as D
from dimkit.operators import etl_log as L
from dimkit.operators import keyed as M
from dimkit.plans.common import LATEST_ORDER_COLUMNS, job_store, latest_orders
from dimkit.plans.etl_logging import LIVE_LOG, RUN_BATCH_ID, RUN_NOW, STATE_TABLES, begin_batch
from dimkit.sources.schemas import ETL_LOG, ORDER_EXTRACT
from dimkit.sources.tables import TableStore, read_declared, read_table, table_path

REQUIRED = ["record_id", "source_system_id", "source_key", "modified_ms", "extracted_at"]
STAGING_PARTITION = "landing_date"
VALIDATION_SCRIPT = "stage.Validate_OrderExtract"
ORDER_KEY = ["source_system_id", "source_key"]


def split_required(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows with every required column, quarantined rows)."""
    complete = F.lit(True)
    for c in REQUIRED:
        complete = complete & F.col(c).isNotNull()
    return df.where(complete), df.where(~complete)


def partition_values(df: DataFrame, col: str) -> list:
    """Distinct values of a date-valued partition column of ``df``.

    The list is bounded by the calendar span of the data (one value per day or
    month), and filtering the stored side on it prunes partitions at planning
    time; Spark's dynamic pruning does not apply to the anti join itself.
    """
    return [r[0] for r in df.select(col).distinct().collect() if r[0] is not None]


STAGING = "order_staging"
QUARANTINE = "order_quarantine"
STAGING_SCHEMA = T.StructType(ORDER_EXTRACT.fields + [T.StructField(STAGING_PARTITION, T.DateType())])


def stage_landings(landed: DataFrame, store: TableStore, table: str = STAGING) -> int:
    """Append new distinct landings to the staging table; return how many.

    Rerunning over the same input appends nothing.  The count compares the
    touched landing-date partitions before and after the append, so no copy of
    the new rows is kept.
    """
    dated = landed.withColumn(STAGING_PARTITION, F.to_date("extracted_at"))
    day = F.col(STAGING_PARTITION)
    days = partition_values(dated, STAGING_PARTITION)

    def touched() -> DataFrame:
        return store.read(table, STAGING_SCHEMA).where(day.isin(days) | day.isNull())

    before = touched().count()
    staged = touched().select(day.alias("_day"), F.col("record_id").alias("_record"))
    same = day.eqNullSafe(F.col("_day")) & F.col("record_id").eqNullSafe(F.col("_record"))
    new_rows = dated.dropDuplicates(["record_id"]).join(staged, same, "left_anti")
    # cluster rows by landing date for few files per partition; AQE still splits a hot date
    store.append(table, new_rows.hint("rebalance", STAGING_PARTITION), partition_by=[STAGING_PARTITION])
    return touched().count() - before


def ingest(landed: DataFrame, store: TableStore, table: str = STAGING) -> tuple[int, DataFrame]:
    """Stage landings that have every required column and store the others,
    each distinct row once, in the table ``order_quarantine``.

    Returns (number of rows staged, quarantined rows of this landing).
    """
    good, quarantine = split_required(landed)
    store.append(QUARANTINE, quarantine.subtract(store.read(QUARANTINE, ORDER_EXTRACT)))
    return stage_landings(good, store, table), quarantine


def staged_orders(store: TableStore, table: str = STAGING) -> DataFrame:
    return store.read(table, STAGING_SCHEMA).select(*ORDER_EXTRACT.fieldNames())


def ingest_order_extract(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Land order files into the staging table and return its contents."""
    landed = read_declared(spark, table_path(tables_dir, "order_extract"), ORDER_EXTRACT)
    store = job_store(spark, "staging", store_root)
    ingest(landed, store)
    return staged_orders(store)


INGEST_ORDER_EXTRACT_SQL = """
SELECT DISTINCT * FROM order_extract
WHERE record_id IS NOT NULL AND source_system_id IS NOT NULL AND source_key IS NOT NULL
  AND modified_ms IS NOT NULL AND extracted_at IS NOT NULL
"""


def order_rules() -> dict[str, F.Column]:
    """Load rules: name -> condition that is true when a row breaks it."""
    due = F.col("due_date_text")
    return {
        "account_code_missing": F.col("account_code").isNull(),
        "order_ms_missing": F.col("order_ms").isNull(),
        "amount_missing": F.col("amount").isNull(),
        "due_date_invalid": due.isNotNull() & D.strict_iso_date(due).isNull(),
    }


def validate_orders(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(error rows, passing rows) of distinct landed orders."""
    distinct = df.dropDuplicates(["record_id"])
    return L.capture_errors(distinct, order_rules(), ["record_id"], F.col("extracted_at"), VALIDATION_SCRIPT)


CHECKED_ORDERS = T.StructType([*ORDER_EXTRACT.fields, T.StructField("broken_rules", T.ArrayType(T.StringType())),
                               T.StructField("passes", T.BooleanType())])


def passing_orders(store: TableStore) -> DataFrame:
    """The landed rows, as they landed, that passed the last check stored in ``orders_checked``."""
    return store.read("orders_checked", CHECKED_ORDERS).where("passes").select(*ORDER_EXTRACT.fieldNames())


def capture_order_validation_errors(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """One error row per distinct (record_id, broken rule) of the landed orders.

    The landed rows are read once and stored in ``orders_checked``, those that
    pass apart from the others; see :func:`passing_orders`.
    """
    store = job_store(spark, "validation", store_root)
    checked = L.with_broken_rules(read_table(spark, tables_dir, "order_extract"), order_rules())
    store.replace("orders_checked", checked.withColumn("passes", F.size("broken_rules") == 0), ["passes"])
    failed = store.read("orders_checked", CHECKED_ORDERS).where(~F.col("passes"))
    errors = L.rule_errors(failed, ["record_id"], F.col("extracted_at"), VALIDATION_SCRIPT)
    return errors.dropDuplicates(["record_id", "rule"])  # copies of a record are identical and break the same rules


CAPTURE_ORDER_VALIDATION_ERRORS_SQL = """
WITH o AS (SELECT DISTINCT record_id, account_code, order_ms, amount, due_date_text, extracted_at FROM order_extract),
r AS (
  SELECT record_id, extracted_at, 'account_code_missing' AS rule FROM o WHERE account_code IS NULL
  UNION ALL SELECT record_id, extracted_at, 'order_ms_missing' FROM o WHERE order_ms IS NULL
  UNION ALL SELECT record_id, extracted_at, 'amount_missing' FROM o WHERE amount IS NULL
  UNION ALL SELECT record_id, extracted_at, 'due_date_invalid' FROM o
     WHERE due_date_text IS NOT NULL AND NOT (regexp_full_match(due_date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                              AND try_strptime(due_date_text, '%Y-%m-%d') IS NOT NULL))
SELECT record_id, rule, extracted_at AS ts, 'stage.Validate_OrderExtract' AS script_name, 16 AS severity,
       50000 AS error_number, 1 AS error_state, rule AS error_message
FROM r
"""


def validation_errors_by_source_system(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broken load rules per source system, landing date and rule, to spot a
    failing extract early.  Counts are per distinct landed record; the hot
    source system is pre-aggregated map-side before the shuffle."""
    landed = read_table(spark, tables_dir, "order_extract")
    errors, _passing = L.capture_errors(landed, order_rules(), ["record_id", "source_system_id"],
                                        F.col("extracted_at"), VALIDATION_SCRIPT)
    return errors.dropDuplicates(["record_id", "rule"]).groupBy("source_system_id", F.to_date("ts").alias("landing_date"), "rule").agg(
        F.count(F.lit(1)).alias("error_count"))


VALIDATION_ERRORS_BY_SOURCE_SYSTEM_SQL = """
WITH o AS (SELECT DISTINCT record_id, source_system_id, account_code, order_ms, amount, due_date_text, extracted_at
           FROM order_extract),
r AS (
  SELECT source_system_id, extracted_at, 'account_code_missing' AS rule FROM o WHERE account_code IS NULL
  UNION ALL SELECT source_system_id, extracted_at, 'order_ms_missing' FROM o WHERE order_ms IS NULL
  UNION ALL SELECT source_system_id, extracted_at, 'amount_missing' FROM o WHERE amount IS NULL
  UNION ALL SELECT source_system_id, extracted_at, 'due_date_invalid' FROM o
     WHERE due_date_text IS NOT NULL AND NOT (regexp_full_match(due_date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                              AND try_strptime(due_date_text, '%Y-%m-%d') IS NOT NULL))
SELECT source_system_id, CAST(extracted_at AS DATE) AS landing_date, rule, count(*) AS error_count
FROM r GROUP BY 1, 2, 3
"""


def _validation_log_rows(errors: DataFrame, batch_id: str) -> DataFrame:
    """Log-shaped rows for validation errors; custom_message names the record."""
    shaped = errors.select(
        "record_id", "rule", "ts", "script_name",
        F.concat(F.lit("record_id "), F.col("record_id").cast("string")).alias("custom_message"),
        "severity", "error_number", "error_state",
        F.lit(None).cast("string").alias("error_procedure"), F.lit(None).cast("int").alias("error_line"),
        "error_message",
    )
    return L.format_errors(shaped, keep=["record_id", "rule", "ts"]).withColumn("batch_id", F.lit(batch_id))


def load_orders(store: TableStore, landed: DataFrame, batch_id: str, now) -> DataFrame:
    """One logged load: start the batch, validate, log failures once, upsert
    the latest passing version per order into the stored order table."""
    begin_batch(store, batch_id, now)
    errors, passing = validate_orders(landed)
    rows = _validation_log_rows(errors, batch_id)
    live = store.read("etl_log", LIVE_LOG)
    history = store.read("etl_log_history", ETL_LOG)
    identity = ["batch_id", "script_name", "custom_message", "message"]
    logged = live.select(*identity).unionByName(history.select(*identity)).where(F.col("batch_id") == batch_id)
    fresh = rows.join(logged.distinct(), identity, "left_anti")
    numbered = L.assign_log_ids(fresh, ["ts", "record_id", "rule"], L.highest_log_id(live, history))
    store.append("etl_log", numbered.select(*L.LOG_COLUMNS, F.lit(None).cast("long").alias("error_id")))
    winners = latest_orders(passing, [c for c in LATEST_ORDER_COLUMNS if c not in ORDER_KEY])
    schema = T.StructType([ORDER_EXTRACT[c] for c in LATEST_ORDER_COLUMNS])
    current = store.read("orders", schema)
    store.replace("orders", M.upsert(current, winners, ORDER_KEY, check=False))
    return store.read("orders", schema)


def load_order_extract(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Run one logged load of the landed orders and return the order table."""
    store = job_store(spark, "load", store_root, tables_dir, STATE_TABLES)
    return load_orders(store, read_table(spark, tables_dir, "order_extract"), RUN_BATCH_ID, RUN_NOW)


LOAD_ORDER_EXTRACT_SQL = """
WITH o AS (SELECT DISTINCT * FROM order_extract),
p AS (SELECT * FROM o WHERE account_code IS NOT NULL AND order_ms IS NOT NULL AND amount IS NOT NULL
        AND (due_date_text IS NULL OR (regexp_full_match(due_date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                       AND try_strptime(due_date_text, '%Y-%m-%d') IS NOT NULL)))
SELECT source_system_id, source_key, record_id, account_code, order_ms, order_date, amount, currency, status, modified_ms
FROM (SELECT *, row_number() OVER (PARTITION BY source_system_id, source_key ORDER BY modified_ms DESC, record_id DESC) rn
      FROM p) WHERE rn = 1
"""

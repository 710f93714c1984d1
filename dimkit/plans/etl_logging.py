"""ETL batch registration, log rotation and error logging jobs.

State tables (``etl_batch``, ``etl_log``, ``etl_log_history``) live in a
:class:`~dimkit.sources.tables.TableStore`.  The job functions that take a
tables folder start a store whose initial state is the landed tables (read in
place until written), run the step and return the rows it produced.

Idempotency: batch registration and archiving are anti joins on their keys,
so a rerun after a stop adds nothing twice.  The live log and the history also
store the ``error_id`` a row was logged for (readers of the declared eight
columns do not see it), which lets the logger skip errors already logged,
before or after a rotation.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimkit.functions import dates as D
from dimkit.functions import logtext
from dimkit.functions import times as TM
from dimkit.operators import conform as K
from dimkit.operators import etl_log as L
from dimkit.operators.ordering import with_next_in_order
from dimkit.plans.common import job_store
from dimkit.sources.schemas import ETL_BATCH, ETL_LOG
from dimkit.sources.tables import TableStore, read_table

LIVE_LOG = T.StructType(ETL_LOG.fields + [T.StructField("error_id", T.LongType())])
RUN_BATCH_ID = "00000000-0000-4000-8000-000000000001"
RUN_NOW = _dt.datetime(2027, 1, 1, 0, 0, 0)
STATE_TABLES = ["etl_batch", "etl_log", "etl_log_history"]


# --- steps on a store ---------------------------------------------------------------------

def begin_batch(store: TableStore, batch_id: str, now: _dt.datetime) -> None:
    """Register a batch, archive every live log row not yet archived, then
    empty the live log.  Each write is idempotent, so a rerun after a stop at
    any point (even between archiving and emptying) ends in the same state."""
    spark = store.spark
    known = store.read("etl_batch", ETL_BATCH).select("batch_id")
    batch = spark.createDataFrame([(batch_id, now.date(), now.strftime("%H:%M:%S.%f"))], ETL_BATCH)
    store.append("etl_batch", batch.join(known, "batch_id", "left_anti"))
    live = store.read("etl_log", LIVE_LOG)
    archived = L.not_archived(live, store.read("etl_log_history", LIVE_LOG))
    store.append("etl_log_history", archived, sort_by=["log_created_date", "log_created_time"])
    store.replace("etl_log", spark.createDataFrame([], LIVE_LOG))


def logged_error_ids(first: _dt.date | None, last: _dt.date | None, *logs: DataFrame) -> DataFrame:
    """Ids of the errors that the logs hold for the days from ``first`` to
    ``last``, and of those without a time."""
    day = F.col("log_created_date")
    covered = F.col("error_id").isNotNull() & (day.between(first, last) | day.isNull())
    found = [log.where(covered).select("error_id") for log in logs]
    return reduce(DataFrame.unionByName, found)


def log_errors(store: TableStore, errors: DataFrame) -> DataFrame:
    """Append one live-log row per error not logged yet and return those rows.

    Each distinct error_id is stamped with the batch running at its ``ts``,
    formatted, and numbered after the highest log_id in the live log and the
    history, in (ts, error_id) order.  Only the live log is written.
    """
    live = store.read("etl_log", LIVE_LOG)
    history = store.read("etl_log_history", LIVE_LOG)
    # a redelivered error keeps its time, so the days of these errors are all that the logs are searched for
    first, last = errors.agg(F.min(F.to_date("ts")), F.max(F.to_date("ts"))).first()
    fresh = errors.dropDuplicates(["error_id"]).join(logged_error_ids(first, last, live, history), "error_id", "left_anti")
    stamped = L.attach_batch_asof(fresh, store.read("etl_batch", ETL_BATCH), last_day=last)
    shaped = L.format_errors(stamped, keep=["error_id", "ts", "batch_id"])
    numbered = L.assign_log_ids(shaped, ["ts", "error_id"], L.highest_log_id(live, history))
    rows = numbered.select(*L.LOG_COLUMNS, "error_id")
    store.append("etl_log", rows)
    return rows.select(*L.LOG_COLUMNS)


def _run_store(spark: SparkSession, tables_dir: str, store_root: str | None, label: str) -> TableStore:
    return job_store(spark, label, store_root, tables_dir, STATE_TABLES)


# --- jobs ------------------------------------------------------------------------------------

def etl_preprocess_batch(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Start an ETL run and return the log history after archiving."""
    store = _run_store(spark, tables_dir, store_root, "etl")
    begin_batch(store, RUN_BATCH_ID, RUN_NOW)
    return store.read("etl_log_history", ETL_LOG)


ETL_PREPROCESS_BATCH_SQL = """
SELECT * FROM etl_log_history
UNION ALL
SELECT * FROM etl_log WHERE log_id NOT IN (SELECT log_id FROM etl_log_history)
"""


def log_error_events(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Log captured error events to the live log and return the appended rows."""
    store = _run_store(spark, tables_dir, store_root, "etl")
    return log_errors(store, read_table(spark, tables_dir, "error_event"))


_BATCH_STARTS_SQL = """
starts AS (SELECT batch_start_date + CAST(batch_start_time AS TIME) AS s, max(batch_id) AS batch_id
           FROM etl_batch GROUP BY 1)"""

_MESSAGE_SQL = """CASE WHEN severity > 0 THEN
  'ErrorNumber - ' || coalesce(CAST(error_number AS VARCHAR), '') || ' ; ErrorState - ' || coalesce(CAST(error_state AS VARCHAR), '')
  || ' ; ErrorProcedure - ' || coalesce(error_procedure, '') || ' ; ErrorLine -' || coalesce(CAST(error_line AS VARCHAR), '')
  || ' ; ErrorMessage - ' || coalesce(error_message, '') END"""

LOG_ERROR_EVENTS_SQL = f"""
WITH {_BATCH_STARTS_SQL},
e AS (SELECT DISTINCT * FROM error_event),
m AS (SELECT coalesce(max(log_id), 0) AS m FROM (SELECT log_id FROM etl_log UNION ALL SELECT log_id FROM etl_log_history))
SELECT (SELECT m FROM m) + row_number() OVER (ORDER BY e.ts, e.error_id) AS log_id,
       s.batch_id, e.severity AS error_level, e.script_name, e.custom_message, {_MESSAGE_SQL} AS message,
       CAST(e.ts AS DATE) AS log_created_date, strftime(e.ts, '%H:%M:%S.%f') AS log_created_time
FROM e ASOF LEFT JOIN starts s ON e.ts >= s.s
"""


def stamp_errors_latest_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stamp every error with the single most recent batch."""
    errors = read_table(spark, tables_dir, "error_event").select("error_id")
    return L.attach_latest_batch(errors, read_table(spark, tables_dir, "etl_batch"))


STAMP_ERRORS_LATEST_BATCH_SQL = """
SELECT e.error_id,
       (SELECT batch_id FROM etl_batch ORDER BY batch_start_date DESC, batch_start_time DESC, batch_id DESC LIMIT 1) AS batch_id
FROM error_event e
"""


def stamp_errors_asof_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stamp each error with the batch that was latest when it occurred."""
    errors = read_table(spark, tables_dir, "error_event").select("error_id", "ts")
    return L.attach_batch_asof(errors, read_table(spark, tables_dir, "etl_batch")).select("error_id", "batch_id")


STAMP_ERRORS_ASOF_BATCH_SQL = f"""
WITH {_BATCH_STARTS_SQL}
SELECT e.error_id, s.batch_id FROM error_event e ASOF LEFT JOIN starts s ON e.ts >= s.s
"""


def format_error_log_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shape every captured error into log columns."""
    return L.format_errors(read_table(spark, tables_dir, "error_event"), keep=["error_id"])


FORMAT_ERROR_LOG_ROWS_SQL = f"""
SELECT error_id, severity AS error_level, script_name, custom_message, {_MESSAGE_SQL} AS message,
       CAST(ts AS DATE) AS log_created_date, strftime(ts, '%H:%M:%S.%f') AS log_created_time
FROM error_event
"""


def assign_log_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number every error event as a new log record after the highest used id."""
    records = read_table(spark, tables_dir, "error_event").select("error_id", "ts")
    after = L.highest_log_id(read_table(spark, tables_dir, "etl_log"), read_table(spark, tables_dir, "etl_log_history"))
    return L.assign_log_ids(records, ["ts", "error_id"], after).select("log_id", "error_id")


ASSIGN_LOG_IDS_SQL = """
SELECT (SELECT coalesce(max(log_id), 0) FROM (SELECT log_id FROM etl_log UNION ALL SELECT log_id FROM etl_log_history))
       + row_number() OVER (ORDER BY ts, error_id) AS log_id, error_id
FROM error_event
"""

LOG_CONTRACT = K.TableContract(columns=[
    K.ColumnSpec("log_id", T.LongType(), not_null=True),
    K.ColumnSpec("batch_id", T.StringType()),
    K.ColumnSpec("error_level", T.IntegerType()),
    K.ColumnSpec("script_name", T.StringType(), max_length=256),
    K.ColumnSpec("custom_message", T.StringType(), max_length=1000),
    K.ColumnSpec("message", T.StringType()),
    K.ColumnSpec("log_created_date", T.DateType(), not_null=True),
    K.ColumnSpec("log_created_time", T.StringType(), not_null=True),
])


def check_log_history(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(history in declared column order and types, broken rules per log_id)."""
    conformed = K.conform(history, LOG_CONTRACT)
    return conformed, K.violations(conformed, LOG_CONTRACT, "log_id")


def conform_etl_log_history(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Broken declared rules of the archived log, one row per (log_id, rule).
    The conformed rows are stored as ``etl_log_history_conformed``."""
    conformed, broken = check_log_history(read_table(spark, tables_dir, "etl_log_history"))
    job_store(spark, "etl", store_root).replace("etl_log_history_conformed", conformed)
    return broken


CONFORM_ETL_LOG_HISTORY_SQL = """
SELECT DISTINCT log_id, rule FROM (
  SELECT log_id, 'not_null:log_id' AS rule FROM etl_log_history WHERE log_id IS NULL
  UNION ALL SELECT log_id, 'not_null:log_created_date' FROM etl_log_history WHERE log_created_date IS NULL
  UNION ALL SELECT log_id, 'not_null:log_created_time' FROM etl_log_history WHERE log_created_time IS NULL
  UNION ALL SELECT log_id, 'too_long:script_name' FROM etl_log_history WHERE length(script_name) > 256
  UNION ALL SELECT log_id, 'too_long:custom_message' FROM etl_log_history WHERE length(custom_message) > 1000)
"""


def dedupe_log_history(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Keep one row per log_id in the history and store the repaired table."""
    store = job_store(spark, "etl", store_root, tables_dir, ["etl_log_history"])
    repaired = store.read("etl_log_history", LIVE_LOG).dropDuplicates(["log_id"])
    store.replace("etl_log_history", repaired)
    return store.read("etl_log_history", ETL_LOG)


DEDUPE_LOG_HISTORY_SQL = "SELECT DISTINCT * FROM etl_log_history"


def double_archived_log_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log ids stored more than once across the live log and its history."""
    live = read_table(spark, tables_dir, "etl_log").select("log_id", F.lit(True).alias("live"))
    hist = read_table(spark, tables_dir, "etl_log_history").select("log_id", F.lit(False).alias("live"))
    both = live.unionByName(hist)
    return (both.groupBy("log_id")
                .agg(F.count(F.lit(1)).alias("copies"), F.max("live").alias("in_live_log"))
                .where(F.col("copies") > 1))


DOUBLE_ARCHIVED_LOG_IDS_SQL = """
SELECT log_id, count(*) AS copies, bool_or(live) AS in_live_log
FROM (SELECT log_id, true AS live FROM etl_log UNION ALL SELECT log_id, false FROM etl_log_history)
GROUP BY log_id HAVING count(*) > 1
"""


def error_counts_by_script_and_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct logged entries per (script_name, error_level) across both logs."""
    cols = ["log_id", "script_name", "error_level"]
    both = read_table(spark, tables_dir, "etl_log").select(*cols).unionByName(
        read_table(spark, tables_dir, "etl_log_history").select(*cols))
    return both.groupBy("script_name", "error_level").agg(F.countDistinct("log_id").alias("log_count"))


ERROR_COUNTS_BY_SCRIPT_AND_LEVEL_SQL = """
SELECT script_name, error_level, count(DISTINCT log_id) AS log_count
FROM (SELECT log_id, script_name, error_level FROM etl_log
      UNION ALL SELECT log_id, script_name, error_level FROM etl_log_history)
GROUP BY script_name, error_level
"""


def recurring_log_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged errors per error number and procedure, read back from the message
    texts of both logs, with the batches and the days they span.

    Messages of another form count under NULL for both.
    """
    cols = ["log_id", "batch_id", "message", "log_created_date"]
    both = read_table(spark, tables_dir, "etl_log").select(*cols).unionByName(
        read_table(spark, tables_dir, "etl_log_history").select(*cols))
    number, procedure = logtext.number_and_procedure(F.col("message"))
    return (both.where(F.col("message").isNotNull())
                .groupBy(number.alias("error_number"), procedure.alias("error_procedure"))
                .agg(F.countDistinct("log_id").alias("entry_count"), F.countDistinct("batch_id").alias("batch_count"),
                     F.min("log_created_date").alias("first_date"), F.max("log_created_date").alias("last_date")))


RECURRING_LOG_ERRORS_SQL = r"""
WITH entries AS (
  SELECT log_id, batch_id, log_created_date,
         regexp_extract(message, '^ErrorNumber - (.*?) ; ErrorState - .*? ; ErrorProcedure - (.*?) ; ErrorLine -.*? ; ErrorMessage - ',
                        ['n', 'p'], 's') AS parts
  FROM (SELECT * FROM etl_log UNION ALL SELECT * FROM etl_log_history) WHERE message IS NOT NULL)
SELECT nullif(parts.n, '') AS error_number, nullif(parts.p, '') AS error_procedure, count(DISTINCT log_id) AS entry_count,
       count(DISTINCT batch_id) AS batch_count, min(log_created_date) AS first_date, max(log_created_date) AS last_date
FROM entries GROUP BY 1, 2
"""


def batch_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each batch's successor (by start, then batch_id) and the gap in microseconds."""
    batches = L.with_batch_start(read_table(spark, tables_dir, "etl_batch"))
    nexts = with_next_in_order(batches, ["batch_start", "batch_id"], [], F.col("batch_start_date"))
    gap = TM.epoch_micros(F.col("next_batch_start")) - TM.epoch_micros(F.col("batch_start"))
    return nexts.select("batch_id", "next_batch_id", gap.alias("gap_us"))


BATCH_INTERVALS_SQL = """
WITH b AS (SELECT batch_id, batch_start_date + CAST(batch_start_time AS TIME) AS s FROM etl_batch)
SELECT batch_id, lead(batch_id) OVER w AS next_batch_id, epoch_us(lead(s) OVER w) - epoch_us(s) AS gap_us
FROM b WINDOW w AS (ORDER BY s, batch_id)
"""


def errors_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct errors and severe errors per batch, attributing each error to
    the batch running at its time; empty batches show zero."""
    errors = read_table(spark, tables_dir, "error_event").select("error_id", "ts", "severity").dropDuplicates(["error_id"])
    batches = read_table(spark, tables_dir, "etl_batch")
    stamped = L.attach_batch_asof(errors, batches)
    counts = stamped.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("error_count"),
        F.count(F.when(F.col("severity") >= 16, F.lit(1))).alias("severe_count"),
    )
    per_batch = batches.select("batch_id").join(counts, "batch_id", "left").select(
        "batch_id", F.coalesce("error_count", F.lit(0)).alias("error_count"),
        F.coalesce("severe_count", F.lit(0)).alias("severe_count"))
    return per_batch.unionByName(counts.where(F.col("batch_id").isNull()))


ERRORS_PER_BATCH_SQL = f"""
WITH {_BATCH_STARTS_SQL},
e AS (SELECT DISTINCT error_id, ts, severity FROM error_event),
st AS (SELECT e.*, s.batch_id FROM e ASOF LEFT JOIN starts s ON e.ts >= s.s),
c AS (SELECT batch_id, count(*) AS n, count(*) FILTER (WHERE severity >= 16) AS sev FROM st GROUP BY batch_id)
SELECT b.batch_id, coalesce(c.n, 0) AS error_count, coalesce(c.sev, 0) AS severe_count
FROM etl_batch b LEFT JOIN c ON b.batch_id = c.batch_id
UNION ALL SELECT batch_id, n, sev FROM c WHERE batch_id IS NULL
"""


def error_volume_by_fiscal_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors of positive severity per fiscal year and US fiscal week."""
    errors = (read_table(spark, tables_dir, "error_event").select("error_id", "ts", "severity")
              .where(F.col("severity") > 0).dropDuplicates(["error_id"]))
    f = D.fiscal_date_by_months(F.to_date("ts"), 4)
    return errors.groupBy(F.year(f).alias("fiscal_year"), D.us_week_of_year(f).alias("fiscal_week_of_year")).agg(
        F.count(F.lit(1)).alias("error_count"))


ERROR_VOLUME_BY_FISCAL_WEEK_SQL = """
WITH e AS (SELECT DISTINCT error_id, CAST(CAST(ts AS DATE) + INTERVAL 4 MONTH AS DATE) AS f
           FROM error_event WHERE severity > 0)
SELECT CAST(year(f) AS INTEGER) AS fiscal_year,
       CAST(CAST(strftime(f, '%U') AS INTEGER) + CASE WHEN dayofweek(date_trunc('year', f)) = 0 THEN 0 ELSE 1 END AS INTEGER)
         AS fiscal_week_of_year,
       count(*) AS error_count
FROM e GROUP BY 1, 2
"""

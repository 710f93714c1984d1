"""ETL batch and error-log operators.

The log keeps one row per logged error with a numeric ``log_id`` that grows
across rotations: the live log is archived to the history at each batch start,
and new ids continue after the highest id in both.  These operators work on
whole DataFrames of errors instead of one error per call.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimkit.functions import logtext
from dimkit.functions import times as TM
from dimkit.operators.ordering import assign_sequence, attach_asof

LOG_COLUMNS = [
    "log_id", "batch_id", "error_level", "script_name", "custom_message", "message",
    "log_created_date", "log_created_time",
]


def with_batch_start(batches: DataFrame, name: str = "batch_start") -> DataFrame:
    """Add the batch's start instant: date plus 'HH:mm:ss.ffffff', to the microsecond."""
    return batches.withColumn(name, TM.date_and_clock_to_ntz(F.col("batch_start_date"), F.col("batch_start_time")))


def latest_batch_id(batches: DataFrame) -> str | None:
    """The batch with the greatest start date, then start time (fixed-width text),
    then batch_id; None when there is no batch.  One row reaches the driver."""
    best = batches.agg(F.max(F.struct("batch_start_date", "batch_start_time", "batch_id")).alias("b")).first()["b"]
    return None if best is None else best["batch_id"]


def attach_latest_batch(errors: DataFrame, batches: DataFrame, name: str = "batch_id") -> DataFrame:
    """Stamp every row with the single most recent batch (NULL when none)."""
    return errors.withColumn(name, F.lit(latest_batch_id(batches)).cast("string"))


def attach_batch_asof(errors: DataFrame, batches: DataFrame, ts_col: str = "ts", name: str = "batch_id",
                      last_day: date | None = None) -> DataFrame:
    """Stamp each row with the batch that was latest when it occurred: the
    greatest start at or before ``ts_col``, ties to the greatest batch_id."""
    return attach_asof(errors, ts_col, with_batch_start(batches), "batch_start", "batch_id", name, last_day)


def attach_batch(errors: DataFrame, batches: DataFrame, ts_col: str | None = None, has_batch: bool = True,
                 name: str = "batch_id") -> DataFrame:
    """Stamp errors with a batch: NULL when ``has_batch`` is false, the single
    latest batch when ``ts_col`` is None, else the batch running at ``ts_col``."""
    if not has_batch:
        return errors.withColumn(name, F.lit(None).cast("string"))
    if ts_col is None:
        return attach_latest_batch(errors, batches, name)
    return attach_batch_asof(errors, batches, ts_col, name)


def rotate_log(batches: DataFrame, log: DataFrame, history: DataFrame, batch_id: str, now) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(batches, live log, history) after starting a batch: the batch row is
    added once, live rows whose log_id is not archived yet move to the history
    with their ids unchanged, and the live log is empty."""
    spark = batches.sparkSession
    row = spark.createDataFrame([(batch_id, now.date(), now.strftime("%H:%M:%S.%f"))], batches.schema)
    new_batches = batches.unionByName(row.join(batches.select("batch_id"), "batch_id", "left_anti"))
    return new_batches, log.limit(0), history.unionByName(not_archived(log, history).select(*history.columns))


def not_archived(log: DataFrame, history: DataFrame) -> DataFrame:
    """Live rows whose log_id the history lacks.  Ids grow with time, so only
    the history between the lowest and the highest live id is read."""
    ids = log.agg(F.min("log_id").alias("low"), F.max("log_id").alias("high")).first()
    archived = history.where(F.col("log_id").between(ids["low"], ids["high"])).select("log_id")
    return log.join(archived, "log_id", "left_anti").select(*log.columns)


def append_log(log: DataFrame, history: DataFrame, records: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
    """The live log with ``records`` appended under ids that continue after the
    highest id in the log and its history."""
    numbered = assign_log_ids(records, order_by, highest_log_id(log, history))
    return log.unionByName(numbered.select(*log.columns))


def format_errors(errors: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Shape captured errors into log columns (without ``log_id`` and ``batch_id``)."""
    ts = F.col("ts")
    return errors.select(
        *keep,
        F.col("severity").alias("error_level"),
        "script_name",
        "custom_message",
        logtext.error_message(F.col("severity"), F.col("error_number"), F.col("error_state"),
                              F.col("error_procedure"), F.col("error_line"), F.col("error_message")).alias("message"),
        F.to_date(ts).alias("log_created_date"),
        TM.clock_text_micros(ts).alias("log_created_time"),
    )


def highest_log_id(*logs: DataFrame) -> int:
    """The greatest log_id over the given logs, 0 when all are empty (one job,
    reading only the log_id column)."""
    ids = logs[0].select("log_id")
    for log in logs[1:]:
        ids = ids.unionByName(log.select("log_id"))
    value = ids.agg(F.max("log_id").alias("m")).first()["m"]
    return 0 if value is None else int(value)


def assign_log_ids(records: DataFrame, order_by: Sequence[str | Column], after: int) -> DataFrame:
    """Give records ``log_id`` = after+1, after+2, ... in ``order_by`` order."""
    return assign_sequence(records, order_by, after + 1, "log_id")


def with_broken_rules(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Add ``broken_rules``, the names of the rules that a row breaks.

    ``rules`` maps a rule name to a Boolean Column that is true when a row breaks the rule.
    """
    checks = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()])
    return df.withColumn("broken_rules", F.filter(checks, lambda x: x.isNotNull()))


def rule_errors(checked: DataFrame, key: Sequence[str], ts: Column, script_name: str, severity: int = 16,
                error_number: int = 50000, error_state: int = 1) -> DataFrame:
    """One error row, shaped for :func:`format_errors`, for each of a row's
    ``broken_rules``, with the rule name as its message."""
    return checked.select(*key, F.explode("broken_rules").alias("rule"), ts.alias("ts")).select(
        *key, "rule", "ts",
        F.lit(script_name).alias("script_name"),
        F.lit(severity).cast("int").alias("severity"),
        F.lit(error_number).cast("int").alias("error_number"),
        F.lit(error_state).cast("int").alias("error_state"),
        F.col("rule").alias("error_message"),
    )


def capture_errors(df: DataFrame, rules: Mapping[str, Column], key: Sequence[str], ts: Column,
                   script_name: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into (error rows, passing rows).

    Rows that break no rule pass; the others yield an error row per broken
    rule.  Nothing raises, so a load carries on whatever rows fail.
    """
    checked = with_broken_rules(df, rules)
    return rule_errors(checked, key, ts, script_name), checked.where(F.size("broken_rules") == 0).drop("broken_rules")

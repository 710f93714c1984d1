"""How long each load script stayed broken: unbroken series of runs in which it failed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimkit.functions import times as TM
from dimkit.operators.etl_log import with_batch_start
from dimkit.operators.ordering import DAY_MS, attach_asof, attach_latest_per_key, with_next_in_order
from dimkit.sources.tables import read_table, shared_dir

#: Microseconds of failed runs that one task puts in order for a script.
SLICE = 90 * DAY_MS * 1000


def failure_streaks(errors: DataFrame, batches: DataFrame) -> DataFrame:
    """One row per script and series of successive runs in which it raised errors of positive severity.

    A run lasts from a batch start to the next later one.  A failed run opens a streak if the script did not fail in
    the run before; every other failed run belongs to the latest streak opened.  That look-up is cut into slices of
    time, so a script that fails all the time is spread over many tasks.  Scripts without a name count as one script.
    """
    starts = with_batch_start(batches, "start").select("start").distinct()
    runs = with_next_in_order(starts, ["start"], [], F.to_date("start")).select("start", F.struct("start", "next_start").alias("run"))
    raised = errors.where("severity > 0").select("error_id", "script_name", "ts").dropDuplicates(["error_id"])
    script = F.coalesce(F.concat(F.lit("="), F.col("script_name")), F.lit("")).alias("script")
    failed = attach_asof(raised, "ts", runs, "start", "run", "run").where("run is not null").groupBy("script_name", "run").agg(
        F.count(F.lit(1)).alias("errors")).select("script_name", script, "run.*", "errors")
    shared_dir(errors.sparkSession)
    failed = failed.withColumn("at", TM.epoch_micros(F.col("start"))).checkpoint()  # read three times below
    after_failure = failed.select("script", F.col("next_start").alias("start"))
    opening = failed.join(after_failure, ["script", "start"], "left_anti")
    return attach_latest_per_key(failed, opening, ["script"], "at", "at", "opened", SLICE).groupBy("script", "opened").agg(
        F.max("script_name").alias("script_name"), F.min("start").alias("failing_since"),
        F.max_by("next_start", "start").alias("recovered_at"), F.count(F.lit(1)).alias("run_count"),
        F.sum("errors").alias("error_count")).drop("script", "opened")


def script_failure_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The streaks of failure of every script, over all captured errors and batches."""
    return failure_streaks(read_table(spark, tables_dir, "error_event"), read_table(spark, tables_dir, "etl_batch"))


SCRIPT_FAILURE_STREAKS_SQL = """
WITH runs AS (
  SELECT start, lead(start) OVER (ORDER BY start) AS next_start, row_number() OVER (ORDER BY start) AS n
  FROM (SELECT DISTINCT batch_start_date + CAST(batch_start_time AS TIME) AS start FROM etl_batch)),
e AS (SELECT DISTINCT error_id, script_name, ts FROM error_event WHERE severity > 0),
failed AS (SELECT script_name, n, start, next_start, count(*) AS errors FROM e ASOF JOIN runs ON ts >= start GROUP BY ALL),
placed AS (SELECT *, n - row_number() OVER (PARTITION BY script_name ORDER BY n) AS streak FROM failed)
SELECT script_name, min(start) AS failing_since, CASE WHEN count(next_start) = count(*) THEN max(next_start) END AS recovered_at,
       count(*) AS run_count, CAST(sum(errors) AS BIGINT) AS error_count
FROM placed GROUP BY script_name, streak
"""

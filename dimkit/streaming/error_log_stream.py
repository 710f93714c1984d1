"""Continuous error logging: error events in, numbered log rows out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimkit.operators.etl_log import LOG_COLUMNS
from dimkit.plans.etl_logging import LIVE_LOG, STATE_TABLES, log_errors
from dimkit.plans.common import job_store
from dimkit.sources.tables import TableStore
from dimkit.streaming.common import landed_stream, run_to_end


def log_errors_continuously(spark: SparkSession, landing_dir: str, store: TableStore, checkpoint: str) -> None:
    """Stream error events into the live log.

    Every micro-batch is logged with :func:`~dimkit.plans.etl_logging.log_errors`:
    error ids already in the live log or its history are skipped, so repeated deliveries and
    replayed micro-batches log nothing twice, and new ids always continue after
    the highest id stored.
    """
    def step(batch: DataFrame, _epoch: int) -> None:
        log_errors(store, batch)

    run_to_end(landed_stream(spark, landing_dir, "error_event"), step, checkpoint)


def stream_error_events_to_log(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Log the landed error events as a stream; return the rows it appended."""
    store = job_store(spark, "errorlog", store_root, tables_dir, STATE_TABLES)
    log_errors_continuously(spark, tables_dir, store, f"{store.root}/_checkpoints/errors")
    return store.read("etl_log", LIVE_LOG).where(F.col("error_id").isNotNull()).select(*LOG_COLUMNS)


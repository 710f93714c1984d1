"""Continuous landing of order files into the staging table, once per record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimkit.plans.common import job_store
from dimkit.plans.order_loading import stage_landings, staged_orders
from dimkit.sources.tables import TableStore
from dimkit.streaming.common import landed_stream, run_to_end


def land_orders_continuously(spark: SparkSession, landing_dir: str, store: TableStore, checkpoint: str) -> None:
    """Stream landed order files into the staging table.

    Every row is staged, complete or not; nothing is quarantined.  Each
    micro-batch goes through the same idempotent step as the batch job: a record_id already staged (in this or any earlier micro-batch, or in a
    replay after a restart) is not written again, and no dedup state has to
    be kept in the stream itself.
    """
    def step(batch: DataFrame, _epoch: int) -> None:
        stage_landings(batch, store)

    run_to_end(landed_stream(spark, landing_dir, "order_extract"), step, checkpoint)


def stream_order_extract_dedupe(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Land the order files as a stream and return the staging table."""
    store = job_store(spark, "landing", store_root)
    land_orders_continuously(spark, tables_dir, store, f"{store.root}/_checkpoints/landing")
    return staged_orders(store)


STREAM_ORDER_EXTRACT_DEDUPE_SQL = "SELECT DISTINCT * FROM order_extract"

"""Shipments per Eastern local hour, counted continuously with a watermark.

Event time is the shipment's Eastern wall-clock time under the warehouse
rule.  Spark's watermark needs a TIMESTAMP column, so the zone-less value is
carried as the instant with the same epoch microseconds; hourly windows then
fall on whole local hours, and the bounds are turned back into zone-less
values on output.  Windows are emitted once the watermark passes their end
plus the allowed lateness; rows arriving after that are dropped, which is the
intended trade of completeness for bounded state.  A micro-batch takes all that
has landed, so no row is late because of the file it came in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimkit.functions import times as TM
from dimkit.plans.common import job_store
from dimkit.plans.order_enrichment import with_eastern_local_time
from dimkit.streaming.common import landed_stream

DEFAULT_LATENESS = "2 hours"
HOURLY_SCHEMA = "window_start timestamp_ntz, window_end timestamp_ntz, shipment_count long"


def hourly_counts(orders: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Streaming count of distinct shipments per Eastern local hour window."""
    local = with_eastern_local_time(orders.select("record_id", "shipped_utc"), "shipped_utc")
    timed = (local.where(F.col("eastern_datetime").isNotNull())
                  .select("record_id", F.timestamp_micros(TM.epoch_micros(F.col("eastern_datetime"))).alias("event_time")))
    watermarked = timed.withWatermark("event_time", lateness).dropDuplicatesWithinWatermark(["record_id"])
    counted = watermarked.groupBy(F.window("event_time", "1 hour").alias("w")).agg(F.count(F.lit(1)).alias("shipment_count"))

    def ntz(c):
        return F.timestamp_add("MICROSECOND", F.unix_micros(c), TM.epoch_ntz())

    return counted.select(ntz(F.col("w.start")).alias("window_start"), ntz(F.col("w.end")).alias("window_end"),
                          "shipment_count")


def count_shipments_continuously(spark: SparkSession, landing_dir: str, output: str, checkpoint: str,
                                 lateness: str = DEFAULT_LATENESS, available_now: bool = True):
    """Append closed hourly windows to a Parquet folder (exactly once per window)."""
    counts = hourly_counts(landed_stream(spark, landing_dir, "order_extract"), lateness)
    writer = (counts.writeStream.outputMode("append").format("parquet").option("path", output)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_shipments_per_local_hour_watermark(spark: SparkSession, tables_dir: str,
                                              store_root: str | None = None) -> DataFrame:
    """Run the windowed count over the landed orders; return the closed windows."""
    root = job_store(spark, "hourly", store_root).root
    query = count_shipments_continuously(spark, tables_dir, f"{root}/hourly", f"{root}/_checkpoints/hourly")
    query.awaitTermination()
    return spark.read.schema(HOURLY_SCHEMA).parquet(f"{root}/hourly")

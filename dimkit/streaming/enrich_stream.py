"""Continuous enrichment of landed orders with calendar and Eastern-time columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimkit.functions import dates as D
from dimkit.operators import calendar as C
from dimkit.plans.common import job_store
from dimkit.plans.order_enrichment import with_eastern_local_time
from dimkit.plans.order_loading import partition_values
from dimkit.sources.tables import TableStore, read_table
from dimkit.streaming.common import landed_stream, run_to_end

OUTPUT = "order_enriched"
OUTPUT_COLUMNS = ["record_id", "order_date", "yyyyfq", "is_business_day", "eastern_datetime"]
PARTITION = "landing_month"
OUTPUT_SCHEMA = ("record_id long, order_date date, yyyyfq string, is_business_day boolean, eastern_datetime timestamp_ntz, "
                 "landing_month date")


def enrich_orders(orders: DataFrame, holidays: DataFrame) -> DataFrame:
    """The enriched columns of each order row (plus its landing month)."""
    flagged = C.with_business_days(orders, "order_date", holidays)
    labelled = flagged.withColumn("yyyyfq", D.year_quarter_label(D.fiscal_date_by_months(F.col("order_date"), 4)))
    timed = with_eastern_local_time(labelled, "shipped_utc")
    return timed.select(*OUTPUT_COLUMNS, F.trunc(F.to_date("extracted_at"), "month").alias(PARTITION))


def enrich_orders_continuously(spark: SparkSession, landing_dir: str, holidays: DataFrame, store: TableStore,
                               checkpoint: str) -> None:
    """Append enriched rows for record ids not yet in the output.

    The holiday list is a static side of every micro-batch.  The anti join
    on (landing_month, record_id) makes replays and repeated deliveries add
    nothing (a redelivery carries the same extracted_at), and only the stored
    partitions of the landing months present in the batch are read.
    """
    def step(batch: DataFrame, _epoch: int) -> None:
        fresh = batch.dropDuplicates(["record_id"])
        enriched = enrich_orders(fresh, holidays)
        months = partition_values(batch.select(F.trunc(F.to_date("extracted_at"), "month").alias(PARTITION)), PARTITION)
        done = store.read(OUTPUT, OUTPUT_SCHEMA).where(F.col(PARTITION).isin(months))
        enriched = enriched.join(done.select(PARTITION, "record_id"), [PARTITION, "record_id"], "left_anti")
        store.append(OUTPUT, enriched.hint("rebalance", PARTITION), partition_by=[PARTITION])

    run_to_end(landed_stream(spark, landing_dir, "order_extract"), step, checkpoint)


def stream_orders_calendar_zone_enrich(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Enrich the landed orders as a stream and return the stored output."""
    store = job_store(spark, "enrich", store_root)
    holidays = read_table(spark, tables_dir, "holiday")
    enrich_orders_continuously(spark, tables_dir, holidays, store, f"{store.root}/_checkpoints/enrich")
    return store.read(OUTPUT, OUTPUT_SCHEMA).select(*OUTPUT_COLUMNS)


STREAM_ORDERS_CALENDAR_ZONE_ENRICH_SQL = """
WITH o AS (SELECT DISTINCT record_id, order_date, shipped_utc FROM order_extract),
h AS (SELECT DISTINCT CAST(observed_date AS DATE) AS d FROM holiday)
SELECT record_id, order_date,
       strftime(CAST(order_date + INTERVAL 4 MONTH AS DATE), '%Y') || '/Q'
         || CAST(quarter(CAST(order_date + INTERVAL 4 MONTH AS DATE)) AS VARCHAR) AS yyyyfq,
       CASE WHEN order_date IS NULL THEN NULL ELSE isodow(order_date) <= 5 AND order_date NOT IN (SELECT d FROM h) END
         AS is_business_day,
       CASE WHEN year(shipped_utc) < 1966 OR shipped_utc IS NULL THEN NULL
            WHEN shipped_utc >= CAST(make_date(year(shipped_utc), 3, 8)
                   + CAST((7 - isodow(make_date(year(shipped_utc), 3, 8))) % 7 AS INTEGER)
                   + CASE WHEN year(shipped_utc) < 2007 THEN 21 ELSE 0 END AS TIMESTAMP) + to_hours(7)
             AND shipped_utc < CAST(make_date(year(shipped_utc), 11, 1)
                   + CAST((7 - isodow(make_date(year(shipped_utc), 11, 1))) % 7 AS INTEGER)
                   - CASE WHEN year(shipped_utc) < 2007 THEN 7 ELSE 0 END AS TIMESTAMP) + to_hours(6)
            THEN shipped_utc - to_hours(4) ELSE shipped_utc - to_hours(5) END AS eastern_datetime
FROM o
"""

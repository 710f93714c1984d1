"""Streaming jobs: final state equals the batch result, across restarts."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from dimkit.plans import accounts as A
from dimkit.plans import etl_logging as EL
from dimkit.plans.etl_logging import LIVE_LOG, STATE_TABLES
from dimkit.sources.schemas import ORDER_EXTRACT
from dimkit.sources.tables import TableStore, read_table, seed_store
from dimkit.streaming import account_stream, enrich_stream, error_log_stream, hourly_watermark, landing_stream

from table_checks import compare_with_sql


def _land_in_pieces(duck, table: str, folder: str, pieces: int, key: str, reverse: bool = False,
                    only: range | None = None) -> list[str]:
    """Split a table into several landed files (in reverse key order if asked)."""
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i in (only if only is not None else range(pieces)):
        part = (pieces - 1 - i) if reverse else i
        path = os.path.join(folder, f"{table}_{i:03d}.parquet")
        duck.execute(f"COPY (SELECT * FROM {table} WHERE hash({key}) % {pieces} = {part}) TO '{path}' (FORMAT PARQUET)")
        paths.append(path)
    return paths


def test_order_landing_stream(spark, small_duck, small_dir):
    compare_with_sql(landing_stream.stream_order_extract_dedupe(spark, small_dir), small_duck,
                     landing_stream.STREAM_ORDER_EXTRACT_DEDUPE_SQL)


def test_order_landing_stream_restarts_and_redeliveries(spark, small_duck, tmp_path):
    duck = small_duck
    landing = str(tmp_path / "landing")
    _land_in_pieces(duck, "order_extract", landing, 3, "record_id")
    store = TableStore(spark, str(tmp_path / "wh"))
    checkpoint = str(tmp_path / "ck")
    landing_stream.land_orders_continuously(spark, landing, store, checkpoint)
    # a later file delivers every row again, and the stream restarts from its checkpoint
    duck.execute(f"COPY (SELECT * FROM order_extract) TO '{landing}/order_extract_again.parquet' (FORMAT PARQUET)")
    landing_stream.land_orders_continuously(spark, landing, store, checkpoint)
    out = store.read("order_staging").select(*[f.name for f in ORDER_EXTRACT.fields])
    compare_with_sql(out, duck, landing_stream.STREAM_ORDER_EXTRACT_DEDUPE_SQL)


def test_order_landing_stream_keeps_incomplete_rows(spark, tmp_path):
    # order rows made up for this test
    rows = spark.createDataFrame([(1,), (2,), (2,)], "record_id long").select(
        *[F.col("record_id") if f.name == "record_id" else F.lit(None).cast(f.dataType).alias(f.name) for f in ORDER_EXTRACT.fields])
    rows.write.parquet(f"{tmp_path}/in/order_extract.parquet")
    for _ in range(2):
        got = landing_stream.stream_order_extract_dedupe(spark, f"{tmp_path}/in", f"{tmp_path}/wh")
        assert sorted(r.record_id for r in got.collect()) == [1, 2]


def test_account_stream_any_order_equals_batch_upsert(spark, duck, tables_dir, tmp_path):
    landing = str(tmp_path / "landing")
    _land_in_pieces(duck, "account_update", landing, 4, "change_id", reverse=True, only=range(2))
    store = TableStore(spark, str(tmp_path / "wh"))
    start = read_table(spark, tables_dir, "account_master").withColumn(
        account_stream.APPLIED, F.lit(None).cast(account_stream.APPLIED_TYPE))
    account_stream.stored_master(store).write(start)
    # first run sees two files; then the rest land and the stream restarts
    checkpoint = str(tmp_path / "ck")
    account_stream.upsert_accounts_continuously(spark, landing, store, checkpoint)
    _land_in_pieces(duck, "account_update", landing, 4, "change_id", reverse=True, only=range(2, 4))
    account_stream.upsert_accounts_continuously(spark, landing, store, checkpoint)
    out = account_stream.stored_master(store).read().select(*account_stream.MASTER_COLUMNS)
    compare_with_sql(out, duck, A.UPSERT_ACCOUNT_MASTER_SQL)


def test_account_stream_job(spark, duck, tables_dir):
    compare_with_sql(account_stream.stream_account_upserts(spark, tables_dir), duck, account_stream.STREAM_ACCOUNT_UPSERTS_SQL)


def test_error_log_stream_matches_batch_logging(spark, duck, tables_dir, tmp_path):
    landing = str(tmp_path / "landing")
    _land_in_pieces(duck, "error_event", landing, 3, "error_id")
    # every error delivered a second time in a later file
    duck.execute(f"COPY (SELECT * FROM error_event) TO '{landing}/error_event_again.parquet' (FORMAT PARQUET)")
    store = TableStore(spark, str(tmp_path / "wh"))
    seed_store(spark, tables_dir, store, STATE_TABLES)
    before = EL.L.highest_log_id(read_table(spark, tables_dir, "etl_log"), read_table(spark, tables_dir, "etl_log_history"))
    error_log_stream.log_errors_continuously(spark, landing, store, str(tmp_path / "ck"))
    appended = store.read("etl_log", LIVE_LOG).where("error_id is not null")
    assert appended.count() == appended.select("log_id").distinct().count()
    assert appended.agg({"log_id": "min"}).first()[0] > before
    without_ids = appended.drop("log_id", "error_id")
    expected = f"SELECT * EXCLUDE (log_id) FROM ({EL.LOG_ERROR_EVENTS_SQL})"
    compare_with_sql(without_ids, duck, expected)


def test_enrich_stream(spark, duck, tables_dir):
    compare_with_sql(enrich_stream.stream_orders_calendar_zone_enrich(spark, tables_dir), duck,
                     enrich_stream.STREAM_ORDERS_CALENDAR_ZONE_ENRICH_SQL)


def test_watermark_drops_late_rows(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    schema = pa.schema([(f.name, {"bigint": pa.int64(), "string": pa.string(), "date": pa.date32(), "double": pa.float64(),
                                  "timestamp_ntz": pa.timestamp("us")}[f.dataType.simpleString()]) for f in ORDER_EXTRACT.fields])

    def land(name, shipped):
        # shipment rows made up for this test
        rows = {f.name: [None] * len(shipped) for f in ORDER_EXTRACT.fields}
        rows["record_id"] = [rid for rid, _ in shipped]
        rows["shipped_utc"] = [ts for _, ts in shipped]
        pq.write_table(pa.table(rows, schema=schema), landing / name)
        stamp = 1_700_000_000 + 100 * len(os.listdir(landing))  # streams read older files first
        os.utime(landing / name, (stamp, stamp))

    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")

    def arrive(name, shipped):
        land(name, shipped)
        hourly_watermark.count_shipments_continuously(spark, str(landing), out, ck, lateness="1 hour").awaitTermination()

    base = dt.datetime(2024, 6, 1, 16, 0)  # 12:00 Eastern daylight time
    arrive("order_extract_1.parquet", [(1, base), (2, base + dt.timedelta(minutes=10)), (1, base)])
    arrive("order_extract_2.parquet", [(3, base + dt.timedelta(hours=5))])
    arrive("order_extract_3.parquet", [(5, base + dt.timedelta(hours=9))])
    # late rows are judged against the watermark of the batch before, so this one is past it
    arrive("order_extract_4.parquet", [(4, base + dt.timedelta(minutes=20))])
    got = {(r.window_start, r.shipment_count) for r in spark.read.schema(hourly_watermark.HOURLY_SCHEMA).parquet(out).collect()}
    # noon window closed with records 1 and 2; record 4 arrived after the watermark passed and was dropped
    assert (dt.datetime(2024, 6, 1, 12, 0), 2) in got
    assert all(start != dt.datetime(2024, 6, 1, 21, 0) for start, _ in got)  # latest window still open


def test_account_stream_reads_folders_and_survives_a_restart(spark, small_dir, tmp_path):
    for name in ("account_master", "account_update"):
        table = spark.read.parquet(f"{small_dir}/{name}.parquet")
        table.repartition(3).write.parquet(f"{tmp_path}/landed/{name}.parquet")
    whole = account_stream.stream_account_upserts(spark, small_dir, str(tmp_path / "one")).collect()
    for _ in range(2):  # the second call finds nothing new and keeps what was applied
        again = account_stream.stream_account_upserts(spark, str(tmp_path / "landed"), str(tmp_path / "many")).collect()
        assert sorted(map(str, again)) == sorted(map(str, whole))


def test_hourly_counts_do_not_depend_on_files(spark, small_duck, tmp_path):
    counts = []
    for pieces in (1, 6):
        _land_in_pieces(small_duck, "order_extract", str(tmp_path / f"landing{pieces}"), pieces, "record_id")
        hourly_watermark.count_shipments_continuously(
            spark, str(tmp_path / f"landing{pieces}"), str(tmp_path / f"out{pieces}"), str(tmp_path / f"ck{pieces}")).awaitTermination()
        found = spark.read.schema(hourly_watermark.HOURLY_SCHEMA).parquet(str(tmp_path / f"out{pieces}"))
        counts.append(sorted(map(tuple, found.collect())))
    assert counts[0] and counts[0] == counts[1]

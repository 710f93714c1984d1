"""ETL logging jobs: DuckDB comparison and rotation properties."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dimkit.operators import etl_log as L
from dimkit.plans import etl_logging as EL
from dimkit.sources.schemas import ERROR_EVENT, ETL_BATCH, ETL_LOG
from dimkit.sources.tables import TableStore

from table_checks import compare_with_sql

CASES = [
    (EL.etl_preprocess_batch, EL.ETL_PREPROCESS_BATCH_SQL),
    (EL.log_error_events, EL.LOG_ERROR_EVENTS_SQL),
    (EL.stamp_errors_latest_batch, EL.STAMP_ERRORS_LATEST_BATCH_SQL),
    (EL.stamp_errors_asof_batch, EL.STAMP_ERRORS_ASOF_BATCH_SQL),
    (EL.format_error_log_rows, EL.FORMAT_ERROR_LOG_ROWS_SQL),
    (EL.assign_log_ids, EL.ASSIGN_LOG_IDS_SQL),
    (EL.conform_etl_log_history, EL.CONFORM_ETL_LOG_HISTORY_SQL),
    (EL.dedupe_log_history, EL.DEDUPE_LOG_HISTORY_SQL),
    (EL.double_archived_log_ids, EL.DOUBLE_ARCHIVED_LOG_IDS_SQL),
    (EL.error_counts_by_script_and_level, EL.ERROR_COUNTS_BY_SCRIPT_AND_LEVEL_SQL),
    (EL.batch_intervals, EL.BATCH_INTERVALS_SQL),
    (EL.errors_per_batch, EL.ERRORS_PER_BATCH_SQL),
    (EL.error_volume_by_fiscal_week, EL.ERROR_VOLUME_BY_FISCAL_WEEK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck, tables_dir, job, sql):
    compare_with_sql(job(spark, tables_dir), duck, sql)


def _error(spark, rows):
    return spark.createDataFrame(rows, ERROR_EVENT)


def test_message_format(spark):
    # an error made up for this test
    e = _error(spark, [(1, dt.datetime(2024, 1, 2, 3, 4, 5, 6), "s", "c", 16, 50000, 1, None, 7, "boom"),
                       (2, dt.datetime(2024, 1, 2, 3, 4, 5), "s", None, 0, None, None, None, None, None),
                       (3, dt.datetime(2024, 1, 2, 3, 4, 5), "s", None, None, None, None, None, None, None)])
    got = {r.error_id: r for r in L.format_errors(e, keep=["error_id"]).collect()}
    assert got[1].message == "ErrorNumber - 50000 ; ErrorState - 1 ; ErrorProcedure -  ; ErrorLine -7 ; ErrorMessage - boom"
    assert got[1].log_created_time == "03:04:05.000006"
    assert got[2].message is None and got[3].message is None


def test_rotation_keeps_ids_and_reruns_safely(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"))
    store.replace("etl_batch", spark.createDataFrame([], ETL_BATCH))
    store.replace("etl_log", spark.createDataFrame([], ETL_LOG))
    store.replace("etl_log_history", spark.createDataFrame([], ETL_LOG))
    # errors made up for this test
    first = _error(spark, [(10, dt.datetime(2024, 1, 1, 1), "s", None, 16, 1, 1, None, 1, "a"),
                           (11, dt.datetime(2024, 1, 1, 2), "s", None, 16, 1, 1, None, 1, "b")])
    assert sorted(r.log_id for r in EL.log_errors(store, first).collect()) == [1, 2]
    assert EL.log_errors(store, first).count() == 0  # rerun logs nothing twice
    EL.begin_batch(store, "b-1", dt.datetime(2024, 1, 1, 3))
    EL.begin_batch(store, "b-1", dt.datetime(2024, 1, 1, 3))  # rerun after a stop
    assert EL.log_errors(store, first).count() == 0  # delivered again after the rotation
    later = _error(spark, [(12, dt.datetime(2024, 1, 1, 4), "s", None, 16, 1, 1, None, 1, "c")])
    rows = EL.log_errors(store, later).collect()
    assert [(r.log_id, r.batch_id) for r in rows] == [(3, "b-1")]
    assert sorted(r.log_id for r in store.read("etl_log_history", ETL_LOG).collect()) == [1, 2]
    assert [r.log_id for r in store.read("etl_log", ETL_LOG).collect()] == [3]
    assert store.read("etl_batch", ETL_BATCH).count() == 1


def test_archived_rows_are_clustered_by_time(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"))
    days = [dt.date(2024, 1, 1) + dt.timedelta(i * 37 % 80) for i in range(400)]  # made-up log rows of 80 days
    rows = [(i, None, 0, "s", None, None, day, f"{i % 24:02}:00:00.000000") for i, day in enumerate(days)]
    store.replace("etl_log", spark.createDataFrame(rows, ETL_LOG))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # these few rows would go into one file
    try:
        EL.begin_batch(store, "b-1", dt.datetime(2024, 6, 1))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    history = store.read("etl_log_history", ETL_LOG).withColumn("file", F.input_file_name())
    week = history.where(F.col("log_created_date").between(dt.date(2024, 2, 1), dt.date(2024, 2, 7)))
    assert history.count() == 400 and week.count() == 35
    assert history.select("file").distinct().count() >= 8 and week.select("file").distinct().count() <= 2


def test_assign_sequence_is_dense_over_many_partitions(spark):
    from dimkit.operators.ordering import assign_sequence
    df = spark.range(0, 5000).select((F.col("id") % 7).alias("k"), F.col("id").alias("v"))
    out = assign_sequence(df, ["k", "v"], 101, "seq", num_partitions=13).toPandas()
    expected = out.sort_values(["k", "v"])["seq"].tolist()
    assert expected == list(range(101, 5101))


def test_asof_ties_and_before_first(spark):
    batches = spark.createDataFrame(
        [("b", dt.date(2024, 1, 1), "10:00:00.000000"), ("a", dt.date(2024, 1, 1), "10:00:00.000000"),
         ("c", dt.date(2024, 1, 5), "00:00:00.000000")], ETL_BATCH)
    errors = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 1, 9)), (2, dt.datetime(2024, 1, 1, 10)), (3, dt.datetime(2024, 1, 4, 23)),
         (4, dt.datetime(2024, 1, 5)), (5, dt.datetime(2025, 6, 1)), (6, None)], "error_id long, ts timestamp_ntz")
    got = {r.error_id: r.batch_id for r in L.attach_batch_asof(errors, batches).collect()}
    assert got == {1: None, 2: "b", 3: "b", 4: "c", 5: "c", 6: None}


def test_dataframe_rotation_and_append(spark):
    # log rows made up for this test
    batches = spark.createDataFrame([("b-0", dt.date(2024, 1, 1), "00:00:00.000000")], ETL_BATCH)
    log = spark.createDataFrame([(3, "b-0", 16, "s", None, "m", dt.date(2024, 1, 2), "01:00:00.000000")], ETL_LOG)
    history = spark.createDataFrame([(1, None, 0, "s", None, None, dt.date(2024, 1, 1), "01:00:00.000000"),
                                     (2, None, 0, "s", None, None, dt.date(2024, 1, 1), "02:00:00.000000")], ETL_LOG)
    b, lv, h = L.rotate_log(batches, log, history, "b-1", dt.datetime(2024, 1, 3))
    assert sorted(r.batch_id for r in b.collect()) == ["b-0", "b-1"]
    assert lv.count() == 0 and sorted(r.log_id for r in h.collect()) == [1, 2, 3]
    b2, _, h2 = L.rotate_log(b, log, h, "b-1", dt.datetime(2024, 1, 3))
    assert b2.count() == 2 and h2.count() == 3
    errors = _error(spark, [(7, dt.datetime(2024, 1, 4), "s", None, 16, 1, 1, None, 1, "x")])
    records = L.attach_batch(L.format_errors(errors, keep=["error_id", "ts"]), b2, "ts")
    appended = L.append_log(lv, h2, records, ["ts", "error_id"])
    assert [(r.log_id, r.batch_id) for r in appended.collect()] == [(4, "b-1")]
    assert L.attach_batch(errors, b2, None, has_batch=False).first().batch_id is None

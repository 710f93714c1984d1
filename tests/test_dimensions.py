"""Dimension builds: DuckDB comparison, golden rows and restart behaviour."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pyarrow.parquet as pq
import pytest

from dimkit.operators import calendar as C
from dimkit.operators import timezones as TZ
from dimkit.plans import dimensions as DIM
from dimkit.sources.tables import TableStore

from table_checks import compare_with_sql

CASES = [
    (DIM.build_calendar_classic, DIM.BUILD_CALENDAR_CLASSIC_SQL),
    (DIM.build_calendar_sequential, DIM.BUILD_CALENDAR_SEQUENTIAL_SQL),
    (DIM.build_calendar_iso, DIM.BUILD_CALENDAR_ISO_SQL),
    (DIM.build_calendar_day_shift, DIM.BUILD_CALENDAR_DAY_SHIFT_SQL),
    (DIM.build_time_of_day_dimension, DIM.BUILD_TIME_OF_DAY_DIMENSION_SQL),
    (DIM.build_dst_windows, DIM.BUILD_DST_WINDOWS_SQL),
    (DIM.build_utc_hour_spine, DIM.BUILD_UTC_HOUR_SPINE_SQL),
    (DIM.holiday_conflicts, DIM.HOLIDAY_CONFLICTS_SQL),
    (DIM.conform_holiday, DIM.CONFORM_HOLIDAY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck, tables_dir, job, sql):
    compare_with_sql(job(spark, tables_dir), duck, sql)


def test_calendar_columns_and_no_nulls(spark, tables_dir):
    cal = DIM.build_calendar_classic(spark, tables_dir)
    assert cal.columns == C.CLASSIC_COLUMNS
    assert cal.count() == 6576
    from pyspark.sql import functions as F
    nulls = cal.select([F.sum(F.col(c).isNull().cast("int")).alias(c) for c in cal.columns]).first()
    assert all(v == 0 for v in nulls.asDict().values())


def test_sequential_golden_rows(spark, tables_dir):
    cal = DIM.build_calendar_sequential(spark, tables_dir)
    rows = {r["full_date"]: r for r in cal.where(
        "full_date in (date'2020-01-01', date'2020-01-05', date'2020-02-29', date'2020-08-31', "
        "date'2020-09-01', date'2020-10-28', date'2020-10-31', date'2021-01-01')").collect()}
    r = rows[dt.date(2020, 1, 1)]
    assert (r.sequential_day, r.sequential_week, r.sequential_month, r.day_of_week) == (1, 0, 1, 4)
    assert (r.fiscal_day_of_year, r.fiscal_week_of_year) == (122, 18)
    assert rows[dt.date(2020, 1, 5)].sequential_week == 1
    r = rows[dt.date(2020, 2, 29)]
    assert (r.day_of_week, r.week_of_year, r.day_of_quarter, r.fiscal_day_of_year) == (7, 9, 60, 181)
    r = rows[dt.date(2020, 8, 31)]
    assert (r.fiscal_day_of_year, r.fiscal_week_of_year) == (366, 53)
    r = rows[dt.date(2020, 9, 1)]
    assert (r.day_of_week_abbrev, r.mmmyyyy, r.mmyyyy, r.yyyyqq, r.yyyyfq, r.fiscal_day_of_year) == (
        "Tues", "Sept 2020", "09-2020", "2020/Q3", "2021/Q1", 1)
    assert rows[dt.date(2020, 10, 28)].fiscal_day_of_year == rows[dt.date(2020, 10, 31)].fiscal_day_of_year == 59
    assert rows[dt.date(2021, 1, 1)].week_of_year == 1


def test_week_54_and_iso(spark):
    df = spark.createDataFrame([(dt.date(2000, 12, 31),), (dt.date(2021, 1, 1),)], "d date")
    got = {r.d: (r.us, r.iso) for r in C.with_week_of_year(C.with_week_of_year(df, "d", "us", "us"), "d", "iso", "iso").collect()}
    assert got == {dt.date(2000, 12, 31): (54, 52), dt.date(2021, 1, 1): (1, 53)}


def test_holiday_flags_made_up_rows(spark):
    # holiday rows made up for this test
    hol = spark.createDataFrame(
        [("HOL-A", "2020-07-03 00:00:00"), ("HOL-B", "2020-12-25 00:00:00"), ("HOL-C", "2020-12-25 00:00:00"),
         ("HOL-D", "2020-11-26 09:30:00"), ("HOL-E", "2020-04-12 00:00:00")],
        "holiday_key string, observed_date string",
    ).selectExpr("holiday_key", "cast(observed_date as timestamp_ntz) as observed_date")
    cal = C.date_dimension_sequential(spark, "2020-01-01", "2021-01-01", "2019-09-01", hol)
    assert cal.count() == 366
    flags = {r.full_date: (r.is_holiday, r.is_business_day, r.is_weekday) for r in cal.collect()}
    assert flags[dt.date(2020, 7, 3)] == (True, False, True)
    assert flags[dt.date(2020, 7, 4)] == (False, False, False)
    assert flags[dt.date(2020, 11, 26)] == (True, False, True)
    assert flags[dt.date(2020, 4, 12)] == (True, False, False)
    empty = C.date_dimension_sequential(spark, "2020-01-01", "2021-01-01", "2019-09-01", None)
    assert empty.where("is_business_day <> is_weekday").count() == 0


def test_timezone_table_around_transitions(spark, duck):
    for start, end in [("2024-03-09 00:00:00", "2024-03-12 00:00:00"), ("2024-11-02 00:00:00", "2024-11-04 00:00:00"),
                       ("2006-04-01 00:00:00", "2006-04-04 00:00:00"), ("2006-10-27 00:00:00", "2006-10-31 00:00:00")]:
        df = TZ.timezone_dimension(spark, start, end)
        compare_with_sql(df, duck, DIM.timezone_sql(start, end))


def test_timezone_golden_rows_in_new_york_session(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = TZ.timezone_dimension(spark, "2024-03-10 06:58:00", "2024-03-10 07:01:00")
        rows = {r.utc_datetime: r for r in df.collect()}
        r = rows[dt.datetime(2024, 3, 10, 6, 59)]
        assert (r.eastern_datetime, r.eastern_current_offset, r.utc_int) == (dt.datetime(2024, 3, 10, 1, 59), -5, 171005394)
        r = rows[dt.datetime(2024, 3, 10, 7, 0)]
        assert (r.eastern_datetime, r.eastern_current_offset) == (dt.datetime(2024, 3, 10, 3, 0), -4)
        assert r.pacific_datetime == dt.datetime(2024, 3, 9, 23, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


class _Stop(Exception):
    pass


def test_resumable_timezone_build(spark, tmp_path):
    start, end = dt.datetime(2010, 12, 31, 22), dt.datetime(2013, 1, 1, 2)
    full = TZ.timezone_dimension(spark, start, end)
    store = TableStore(spark, str(tmp_path / "wh"))

    def stop_after_first(year):
        raise _Stop(year)

    with pytest.raises(_Stop):
        DIM.build_timezone_table_resumable(spark, start, end, store, after_piece=stop_after_first)
    # a piece left half-written by a stop: files without Spark's commit marker
    half = tmp_path / "wh" / "timezone_20110101T000000_20120101T000000" / "v00000001"
    os.makedirs(half)
    full.limit(5).toPandas().to_parquet(half / "part-0.parquet")
    done = []
    result = DIM.build_timezone_table_resumable(spark, start, end, store, after_piece=done.append)
    assert done == [2011, 2012, 2013]
    assert result.count() == full.count()
    assert result.exceptAll(full).count() == 0 and full.exceptAll(result).count() == 0
    again = []
    rerun = DIM.build_timezone_table_resumable(spark, start, end, store, after_piece=again.append)
    assert again == [] and rerun.count() == full.count()


def test_resumed_timezone_build_follows_a_changed_range(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"))
    start = dt.datetime(2011, 3, 1)
    for days in (1, 2, 1):  # the range grows, then shrinks
        built = DIM.build_timezone_table_resumable(spark, start, start + dt.timedelta(days=days), store)
        fresh = TZ.timezone_dimension(spark, start, start + dt.timedelta(days=days))
        assert built.count() == 1440 * days and built.exceptAll(fresh).count() == 0


def test_calendar_reports_its_rows_and_refuses_nulls(spark, tables_dir, tmp_path):
    store = TableStore(spark, str(tmp_path))
    DIM.build_calendar_day_shift(spark, tables_dir, str(tmp_path))
    assert [tuple(r) for r in store.read("rows_written").collect()] == [("calendar", 365)]
    with pytest.raises(Exception, match="full_date must not be NULL"):
        DIM._store_calendar(store, spark.sql("select cast(null as date) full_date"), ["full_date"])
    assert store.read("calendar").count() == 365


def test_stored_calendar_is_in_date_order_and_declares_no_nulls(spark, tables_dir, tmp_path):
    DIM.build_calendar_classic(spark, tables_dir, str(tmp_path))
    files = sorted(glob.glob(f"{tmp_path}/calendar/v*/*.parquet"))
    days = [d for f in files for d in pq.read_table(f, partitioning=None)["full_date"].to_pylist()]
    assert days == sorted(days) and days[0] == dt.date(1900, 1, 1) and len(days) == 6576
    assert not any(field.nullable for f in files for field in pq.read_schema(f))


def test_calendar_without_an_end_reaches_the_year_after_next(spark):
    days = C.date_spine(spark, "2024-12-30", today="2025-06-15").collect()
    assert (days[0][0], days[-1][0]) == (dt.date(2024, 12, 30), dt.date(2026, 12, 31))
    assert C.date_dimension(spark, "2020-01-01", None, "2019-09-01").agg({"full_date": "max"}).first()[0] == dt.date(
        dt.date.today().year + 1, 12, 31)


def test_full_timezone_table_size(spark, tables_dir):
    assert DIM.build_timezone_table(spark, tables_dir).count() == 9_993_600

"""Operator-level checks: properties against Python's datetime, and golden rows."""

from __future__ import annotations

import calendar as pycal
import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dimkit.operators import calendar as C
from dimkit.operators import keyed as M
from dimkit.operators import timeofday as TOD
from dimkit.operators import timezones as TZ
from dimkit.sources.tables import write_table

DATES = st.lists(st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2100, 12, 31)), min_size=1, max_size=60)


def _add_months(d: dt.date, n: int) -> dt.date:
    m = d.month - 1 + n
    y, m = d.year + m // 12, m % 12 + 1
    return dt.date(y, m, min(d.day, pycal.monthrange(y, m)[1]))


def _us_week(d: dt.date) -> int:
    jan1 = dt.date(d.year, 1, 1)
    jan1_dow = jan1.isoweekday() % 7 + 1
    return (d.timetuple().tm_yday + jan1_dow - 2) // 7 + 1


@settings(max_examples=25, deadline=None)
@given(DATES)
def test_date_parts_match_python(spark, dates):
    df = spark.createDataFrame([(d,) for d in dates], "d date")
    df = C.with_fiscal_by_months(C.with_date_parts(df, "d"), "d", 4, "us")
    df = C.with_week_of_year(C.with_week_of_year(df, "d", "us", "us_w"), "d", "iso", "iso_w")
    for r in df.collect():
        d = r.d
        assert r.day_of_week == d.isoweekday() % 7 + 1
        assert (r.day_of_month, r.day_of_year, r.month_of_year, r.year) == (d.day, d.timetuple().tm_yday, d.month, d.year)
        q_start = dt.date(d.year, 3 * ((d.month - 1) // 3) + 1, 1)
        assert r.quarter_of_year == (d.month - 1) // 3 + 1 and r.day_of_quarter == (d - q_start).days + 1
        assert r.us_w == _us_week(d) and r.iso_w == d.isocalendar()[1]
        f = _add_months(d, 4)
        assert (r.fiscal_year, r.fiscal_month_of_year, r.fiscal_day_of_year) == (f.year, f.month, f.timetuple().tm_yday)
        assert r.fiscal_week_of_year == _us_week(f)


@settings(max_examples=15, deadline=None)
@given(DATES)
def test_sequence_numbers_match_python(spark, dates):
    start = dt.date(2005, 1, 1)
    df = C.with_sequence_numbers(spark.createDataFrame([(d,) for d in dates], "d date"), "d", start)
    for r in df.collect():
        n = (r.d - start).days
        assert r.sequential_day == n + 1 and r.sequential_week == (n + 6) // 7
        assert r.sequential_month == 12 * (r.d.year - 2005) + r.d.month


def test_spine_is_gapless_and_unique(spark):
    spine = C.date_spine(spark, "2019-12-30", "2021-01-03")
    days = [r.full_date for r in spine.orderBy("full_date").collect()]
    assert len(days) == len(set(days)) == (dt.date(2021, 1, 3) - dt.date(2019, 12, 30)).days
    assert all((b - a).days == 1 for a, b in zip(days, days[1:]))
    assert C.date_spine(spark, "2017-01-01", "2017-12-31", inclusive=True).count() == 365


def test_epoch_millis_golden(spark):
    df = spark.createDataFrame([(1613172943151,), (0,), (999,), (-999,), (-1500,), (2147483648000,), (None,)], "ms long")
    got = [r.ts for r in TZ.convert_epoch_millis(df, {"ts": "ms"}).collect()]
    assert got == [dt.datetime(2021, 2, 12, 23, 35, 43), dt.datetime(1970, 1, 1), dt.datetime(1970, 1, 1),
                   dt.datetime(1970, 1, 1), dt.datetime(1969, 12, 31, 23, 59, 59), dt.datetime(2038, 1, 19, 3, 14, 8), None]


def test_time_dimension(spark):
    tod = TOD.time_dimension(spark)
    assert tod.count() == tod.select("time_key").distinct().count() == 86_400
    got = {r.time_key: r.period_of_day for r in tod.where("time_key in ('00:00:00','11:59:59','12:00:00','23:59:59')").collect()}
    assert got == {"00:00:00": "AM", "11:59:59": "AM", "12:00:00": "PM", "23:59:59": "PM"}


def test_dst_windows_golden(spark):
    w = {(r.year, r.zone): (r.start_utc, r.end_utc) for r in TZ.dst_windows(spark, 1960, 2030).collect()}
    assert w[(2024, "eastern")] == (dt.datetime(2024, 3, 10, 7), dt.datetime(2024, 11, 3, 6))
    assert w[(2024, "pacific")] == (dt.datetime(2024, 3, 10, 10), dt.datetime(2024, 11, 3, 9))
    assert w[(1998, "eastern")][0] == dt.datetime(1998, 3, 29, 7)
    assert w[(1965, "eastern")] == (None, None)
    assert len(w) == 71 * 4


def test_upsert_family_golden(spark):
    schema = "id long, name string, version long"
    target = spark.createDataFrame([(0, "Unknown", None), (1, "Billing", 1), (2, "Shop", 10), (3, None, 4)], schema)
    source = spark.createDataFrame([(1, "Ledger", 2), (2, None, None), (3, "Support", 4), (4, "Web", 1)], schema)

    def rows(df):
        return sorted(map(tuple, df.collect()))

    assert rows(M.upsert(target, source, ["id"])) == [(0, "Unknown", None), (1, "Ledger", 2), (2, None, None),
                                                     (3, "Support", 4), (4, "Web", 1)]
    assert rows(M.update_changed(target, source, ["id"], ["name"])) == [(0, "Unknown", None), (1, "Ledger", 1),
                                                                        (2, "Shop", 10), (3, None, 4)]
    assert rows(M.insert_missing(target, source, ["id"])) == rows(target) + [(4, "Web", 1)]
    twice = M.upsert(M.upsert(target, source, ["id"]), source, ["id"])
    assert rows(twice) == rows(M.upsert(target, source, ["id"]))


def test_upsert_rejects_repeated_or_null_keys(spark):
    import pytest
    schema = "id long, name string"
    target = spark.createDataFrame([(1, "a")], schema)
    for bad in ([(1, "x"), (1, "y")], [(None, "x")]):
        with pytest.raises(M.KeyViolation):
            M.upsert(target, spark.createDataFrame(bad, schema), ["id"])


def test_extend_lookup_golden(spark):
    lookup = spark.createDataFrame([("dwh",), ("master",), ("olap",), ("stage",)], "schema_name string")
    values = spark.createDataFrame([(None,), ("erp",), ("erp",), ("stage",), ("sf",)], "s string")
    got = sorted(r.schema_name for r in M.extend_lookup(lookup, values, "s").collect())
    assert got == ["dwh", "erp", "master", "olap", "sf", "stage"]


def test_unknown_member(spark):
    cal = C.date_dimension(spark, "2020-01-01", "2020-01-03", "2019-09-01")
    placeholder = cal.where(F.col("full_date") == F.lit("1900-01-01").cast("date")).first()
    assert cal.count() == 3
    assert placeholder.day_of_week == 0 and placeholder.month_name == "" and placeholder.is_holiday is False


def test_write_table_counts_and_appends(spark, tmp_path):
    path = str(tmp_path / "t")
    df = spark.range(10).withColumnRenamed("id", "k")
    assert write_table(df, path, sort_by=["k"]) == 10
    assert write_table(df, path, mode="append") == 10
    assert spark.read.parquet(path).count() == 20


def test_conform_orders_casts_fills_and_reports(spark):
    from pyspark.sql import types as T

    from dimkit.operators import conform as K

    contract = K.TableContract(
        columns=[K.ColumnSpec("id", T.LongType(), not_null=True), K.ColumnSpec("name", T.StringType(), max_length=3),
                 K.ColumnSpec("active", T.BooleanType(), not_null=True, default=True)],
        key=["id"])
    # rows made up for this test, including a repeated key, a NULL key and an overlong name
    df = spark.createDataFrame([("1", "abc"), ("1", "abcd"), (None, "x"), ("2", None)], "id string, name string")
    shaped = K.conform(df, contract)
    assert shaped.columns == ["id", "name", "active"] and dict(shaped.dtypes)["id"] == "bigint"
    assert {r.active for r in shaped.collect()} == {True}
    got = sorted((r.id is None, r.id or 0, r.rule) for r in K.violations(shaped, contract, "id").collect())
    assert got == [(False, 1, "duplicate_key"), (False, 1, "too_long:name"), (True, 0, "not_null:id")]


def test_missing_holiday_table_counts_as_empty(spark, tmp_path):
    from dimkit.plans import dimensions as DIM

    cal = DIM.build_calendar_sequential(spark, str(tmp_path), store_root=str(tmp_path / "wh"))
    assert cal.count() == 3288
    assert cal.where("is_holiday or is_business_day <> is_weekday").count() == 0


def test_zone_offsets_from_a_windows_table_match_the_inline_rule(spark, tables_dir):
    from dimkit.plans.common import orders

    shipped = orders(spark, tables_dir, "record_id", "shipped_utc")
    bounds = shipped.selectExpr("min(year(shipped_utc)) lo", "max(year(shipped_utc)) hi").first()
    windows = TZ.dst_windows(spark, bounds.lo, bounds.hi)
    inline = TZ.with_zone_offsets(shipped, "shipped_utc")
    joined = TZ.with_zone_offsets(shipped, "shipped_utc", windows)
    assert inline.count() == joined.count()
    assert inline.exceptAll(joined).count() == 0 and joined.exceptAll(inline).count() == 0

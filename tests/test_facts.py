"""History, fact, cube and calendar jobs compared with independent DuckDB SQL and made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dimkit.functions import logtext
from dimkit.operators.ordering import attach_latest_per_key
from dimkit.plans import account_history as AH
from dimkit.plans import dimensions as DIM
from dimkit.plans import etl_logging as EL
from dimkit.plans import order_facts as OF
from dimkit.plans import order_reports as OR
from dimkit.plans import quarter_revenue as QR
from dimkit.sources.schemas import ACCOUNT_MASTER, ACCOUNT_UPDATE, HOLIDAY, ORDER_EXTRACT
from dimkit.sources.tables import TableStore

from table_checks import assert_same_rows, compare_with_sql

CASES = [
    (AH.build_account_history, AH.BUILD_ACCOUNT_HISTORY_SQL),
    (OF.load_order_fact, OF.LOAD_ORDER_FACT_SQL),
    (OF.build_revenue_cube, OF.BUILD_REVENUE_CUBE_SQL),
    (OR.fiscal_month_restatements, OR.FISCAL_MONTH_RESTATEMENTS_SQL),
    (EL.recurring_log_errors, EL.RECURRING_LOG_ERRORS_SQL),
    (DIM.roll_calendar_forward, DIM.ROLL_CALENDAR_FORWARD_SQL),
    (QR.refresh_quarter_revenue, QR.REFRESH_QUARTER_REVENUE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck, tables_dir, job, sql):
    assert compare_with_sql(job(spark, tables_dir), duck, sql)


def _rows(spark, schema, rows):
    return spark.createDataFrame([tuple(row.get(c) for c in schema.fieldNames()) for row in rows], schema)


def test_account_versions(spark):
    # made-up accounts: values return to earlier ones, several statements share an instant
    master = _rows(spark, ACCOUNT_MASTER, [{"account_code": "A", "account_name": "one", "modified_ms": 5}])
    changes = _rows(spark, ACCOUNT_UPDATE, [
        {"change_id": 1, "account_code": "A", "account_name": "two", "modified_ms": 5},
        {"change_id": 2, "account_code": "A", "account_name": None, "modified_ms": 5},
        {"change_id": 3, "account_code": "A", "account_name": None, "modified_ms": 9 * 86_400_000},
        {"change_id": 4, "account_code": "A", "account_name": "two", "modified_ms": 10 * 86_400_000},
        {"change_id": 5, "account_code": "A", "account_name": "zero", "modified_ms": -7},
        {"change_id": 6, "account_code": "a", "account_name": "two", "modified_ms": 1},
        {"change_id": 7, "account_code": None, "account_name": "x", "modified_ms": 1},
        {"change_id": 8, "account_code": "A", "account_name": "x", "modified_ms": None},
    ])
    got = AH.account_versions(master, changes).select("account_code", "valid_from_ms", "valid_to_ms", "is_current", "account_name")
    assert set(map(tuple, got.collect())) == {
        ("A", -7, 5, False, "zero"), ("A", 5, 864_000_000, False, None), ("A", 864_000_000, None, True, "two"),
        ("a", 1, None, True, "two")}


def test_latest_per_key_against_brute_force(spark):
    marks = [("h" if i % 3 else "k", i * 7 % 101 - 20) for i in range(40)]
    events = [(i, ["h", "k", "none", None][i % 4], None if i % 11 == 0 else i % 130 - 30) for i in range(400)]
    got = attach_latest_per_key(spark.createDataFrame(events, "id long, key string, t long"),
                                spark.createDataFrame(marks, "key string, m long"), ["key"], "t", "m", "last", slice_width=10)
    expected = {(i, k, t, max((m for key, m in marks if key == k and t is not None and m <= t), default=None)) for i, k, t in events}
    rows = got.collect()
    assert len(rows) == len(events) and set(map(tuple, rows)) == expected


def test_calendar_rolls_once(spark, tmp_path):
    holidays = _rows(spark, HOLIDAY, [  # made up: known before, entered between the runs (a Saturday), entered later
        {"holiday_key": "a", "observed_date": dt.datetime(2024, 7, 4), "created_date": dt.datetime(2020, 1, 1)},
        {"holiday_key": "b", "observed_date": dt.datetime(2024, 7, 6, 9, 30), "created_date": dt.datetime(2025, 3, 1, 23, 59)},
        {"holiday_key": "c", "observed_date": dt.datetime(2024, 7, 8), "created_date": dt.datetime(2025, 3, 2)}])
    store = TableStore(spark, str(tmp_path))
    store.replace("calendar", DIM.calendar_of_day(spark, holidays, dt.date(2024, 12, 31)))
    changed = DIM.roll_calendar(store, holidays, dt.date(2025, 3, 1)).collect()
    assert [tuple(r) for r in changed if r.change == "changed"] == [(dt.date(2024, 7, 6), "changed", True, False)]
    assert sorted(r.full_date for r in changed if r.change == "added") == [dt.date(2026, 1, 1) + dt.timedelta(i) for i in range(365)]
    assert DIM.roll_calendar(store, holidays, dt.date(2025, 3, 1)).count() == 0


def test_number_and_procedure_of_messages(spark):
    tail = " ; ErrorLine -3 ; ErrorMessage - "
    texts = [f"ErrorNumber - 12 ; ErrorState - 1 ; ErrorProcedure - p{tail}a\nb ; ErrorProcedure - q{tail}",
             f"ErrorNumber -  ; ErrorState - 1 ; ErrorProcedure - {tail}", "ErrorNumber - 12 ; ErrorState - 1",
             f"x ErrorNumber - 12 ; ErrorState - 1 ; ErrorProcedure - p{tail}", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "m string")
    got = df.select(*logtext.number_and_procedure(F.col("m"))).collect()
    assert list(map(tuple, got)) == [("12", "p")] + [(None, None)] * 5


def test_report_refreshed_in_steps_equals_a_full_rebuild(spark, tmp_path, tables_dir):
    versions = OR.orders(spark, tables_dir, *QR.ORDER_COLUMNS).cache()
    holiday = OR.holidays(spark, tables_dir)
    steps = TableStore(spark, str(tmp_path / "steps"))
    for day in (dt.date(2015, 3, 1), dt.date(2015, 3, 2), dt.date(2021, 8, 31), dt.date(2021, 8, 31), dt.date(2026, 1, 1)):
        QR.refresh_report(steps, versions, holiday, day)
    whole = TableStore(spark, str(tmp_path / "whole"))
    QR.refresh_report(whole, versions, holiday, dt.date(2026, 1, 1))
    assert_same_rows(steps.read("quarter_revenue").collect(), whole.read("quarter_revenue").collect())


def test_only_touched_quarters_are_recalculated(spark, tmp_path):
    def order(record, key, version, day, amount, landed):
        return {"record_id": record, "source_system_id": 1, "source_key": key, "modified_ms": version, "order_date": day,
                "amount": amount, "extracted_at": dt.datetime.combine(landed, dt.time(23, 59))}

    first, second = dt.date(2024, 5, 1), dt.date(2024, 5, 2)
    versions = _rows(spark, ORDER_EXTRACT, [  # made-up orders
        order(1, "stays", 1, dt.date(2023, 1, 3), 5.0, first), order(2, "moves", 1, dt.date(2023, 6, 1), 7.0, first),
        order(3, "moves", 2, dt.date(2023, 9, 1), None, second), order(3, "moves", 2, dt.date(2023, 9, 1), None, second),
        order(4, None, 1, dt.date(2024, 1, 2), 2.0, first), order(5, None, 2, dt.date(2024, 1, 3), -3.0, second),
        order(6, "off", 1, dt.date(2024, 4, 1), 9.0, first), order(7, "stays", 0, dt.date(2020, 1, 2), 1.0, second)])
    holiday = _rows(spark, HOLIDAY, [{"holiday_key": "h", "observed_date": dt.datetime(2024, 4, 1), "created_date": dt.datetime(2024, 5, 2, 8)}])
    assert QR.touched_quarters(versions, holiday, first, second) == [
        dt.date(2023, 10, 1), dt.date(2024, 1, 1), dt.date(2024, 4, 1), dt.date(2024, 7, 1)]
    store = TableStore(spark, str(tmp_path))
    QR.refresh_report(store, versions, holiday, first)
    marked = store.read("quarter_revenue").withColumn("revenue", F.expr("if(yyyyfq = '2023/Q2', 99, revenue)"))
    store.replace("quarter_revenue", marked)  # a value that a new calculation would not give
    QR.refresh_report(store, versions, holiday, second)
    assert {tuple(r)[:3] for r in store.read("quarter_revenue").collect()} == {
        ("2023/Q2", 1, 99.0), ("2024/Q1", 1, None), ("2024/Q2", 1, -3.0)}

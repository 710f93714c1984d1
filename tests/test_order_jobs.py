"""Backlog, normalizing, load audit, fact correction and failure streaks: against DuckDB SQL and rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from dimkit.plans import account_history as AH
from dimkit.plans import fact_rekeying as FR
from dimkit.plans import load_audit as LA
from dimkit.plans import order_backlog as OB
from dimkit.plans import order_facts as OF
from dimkit.plans import order_normalizing as ON
from dimkit.plans import script_failures as SF
from dimkit.sources.schemas import ACCOUNT_MASTER, ACCOUNT_UPDATE, ERROR_EVENT, ETL_BATCH, ORDER_EXTRACT
from dimkit.sources.tables import TableStore

from table_checks import assert_same_rows, compare_with_sql

DAY = 86_400_000
CASES = [
    (OB.build_order_backlog, OB.BUILD_ORDER_BACKLOG_SQL),
    (ON.normalize_landed_orders, ON.NORMALIZE_LANDED_ORDERS_SQL),
    (LA.reconcile_order_load, LA.RECONCILE_ORDER_LOAD_SQL),
    (SF.script_failure_streaks, SF.SCRIPT_FAILURE_STREAKS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck, tables_dir, job, sql):
    assert compare_with_sql(job(spark, tables_dir), duck, sql)


def _rows(spark, schema, rows):
    return spark.createDataFrame([tuple(row.get(c) for c in schema.fieldNames()) for row in rows], schema)


def test_backlog_of_orders_that_close_and_open_again(spark):
    def version(record, key, at, status, amount, system=1):
        return {"record_id": record, "source_system_id": system, "source_key": key, "modified_ms": at, "status": status, "amount": amount}

    versions = _rows(spark, ORDER_EXTRACT, [  # made-up orders; day 0 is 1970-01-01
        version(1, "a", -5 * DAY, " OPEN ", 0.1), version(2, "a", 3 * DAY, "closed", 0.1), version(3, "a", 5 * DAY - 1, "open", None),
        version(4, "b", 2 * DAY, "open", 0.2), version(5, "b", 2 * DAY + 9, None, 0.2), version(4, "b", 2 * DAY, "open", 0.2),
        version(6, "c", 3 * DAY - 1, "open", 0.2), version(7, "c", 3 * DAY - 1, "shipped", 0.2), version(8, "c", 4 * DAY, "open", -7.5),
        version(9, "d", 6 * DAY, "open", 1.0), version(10, "e", 1 * DAY, "open", 3.0, 2), version(11, "e", 1 * DAY + 5, "open", 4.0, 2),
        version(12, "f", -9 * DAY, "open", 1.0), version(13, "f", 1 * DAY - 1, "closed", 1.0)])
    found = {(r[0].day - 1, *r[1:]) for r in OB.order_backlog(versions, dt.date(1970, 1, 1), dt.date(1970, 1, 6)).collect()}
    assert found == {(0, 1, 1, 0.1), (1, 1, 1, 0.1), (2, 1, 1, 0.1), (4, 1, 2, -7.5), (5, 1, 2, -7.5),
                     *((day, 2, 1, 4.0) for day in range(1, 6))}


def test_spellings_of_an_order_are_merged(spark):
    landed = _rows(spark, ORDER_EXTRACT, [  # made-up orders
        {"record_id": 1, "source_system_id": 1, "source_key": "so-1 ", "modified_ms": 5, "due_date_text": "TBD"},
        {"record_id": 2, "source_system_id": 1, "source_key": "SO-1", "modified_ms": 5, "account_code": " ac 1", "currency": "  ",
         "status": "Open ", "due_date_text": " 02/29/2024 "},
        {"record_id": 2, "source_system_id": 1, "source_key": "SO-1", "modified_ms": 5, "account_code": " ac 1", "currency": "  ",
         "status": "Open ", "due_date_text": " 02/29/2024 "},
        {"record_id": 3, "source_system_id": 2, "source_key": "SO-1", "modified_ms": 9, "currency": "eur", "due_date_text": "2023-02-29"},
        {"record_id": 4, "source_system_id": 2, "source_key": " ", "modified_ms": 9, "due_date_text": "2/3/2024"},
        {"record_id": 5, "source_system_id": 3, "source_key": "x", "modified_ms": 9, "due_date_text": "2024-02-03"}])
    assert_same_rows(ON.normalize_orders(landed).collect(), [
        (1, "SO-1", 2, "AC 1", None, dt.date(2024, 2, 29), None, None, "open", 2),
        (2, "SO-1", 3, None, None, None, None, "EUR", None, 1), (2, "", 4, None, None, None, None, None, None, 1),
        (3, "X", 5, None, None, dt.date(2024, 2, 3), None, None, None, 1)])


def test_audit_accounts_for_every_row(spark, tables_dir, tmp_path):
    store = str(tmp_path)
    audit = LA.reconcile_order_load(spark, tables_dir, store)
    total = audit.groupBy().sum("landed_count", "repeat_count", "rejected_count", "superseded_count", "loaded_count").first()
    assert total[0] == sum(total[1:]) == spark.read.parquet(f"{tables_dir}/order_extract.parquet").count()
    assert total[4] == TableStore(spark, store).read("orders").count()
    assert_same_rows(LA.reconcile_order_load(spark, tables_dir, store).collect(), audit.collect())


def test_streaks_end_with_a_run_without_errors(spark):
    def error(error_id, minute, script="s", severity=16):
        return {"error_id": error_id, "ts": dt.datetime(2024, 1, 1, 0, minute), "script_name": script, "severity": severity}

    batches = _rows(spark, ETL_BATCH, [  # made-up runs every ten minutes from 00:10, one of them started twice
        {"batch_id": f"b{i}", "batch_start_date": dt.date(2024, 1, 1), "batch_start_time": f"00:{m}:00.000000"}
        for i, m in enumerate([10, 20, 20, 30, 40, 50])])
    errors = _rows(spark, ERROR_EVENT, [
        error(1, 9), error(2, 10), error(2, 10), error(3, 29), error(4, 30, severity=0), error(5, 35, severity=None),
        error(6, 40), error(7, 59), error(8, 20, None), error(9, 30, ""), error(10, 40, None)])
    at = [dt.datetime(2024, 1, 1, 0, 10 * i) for i in range(6)]
    assert_same_rows(SF.failure_streaks(errors, batches).collect(), [
        ("s", at[1], at[3], 2, 2), ("s", at[4], None, 2, 2), (None, at[2], at[3], 1, 1), (None, at[4], at[5], 1, 1), ("", at[3], at[4], 1, 1)])


def test_late_changes_move_orders(spark, duck, tables_dir, tmp_path):
    store = TableStore(spark, str(tmp_path))
    moved = FR.rekey_order_fact(spark, tables_dir, store.root)
    assert compare_with_sql(moved, duck, FR.REKEY_ORDER_FACT_SQL)
    assert_same_rows(store.read("order_fact").collect(), duck.execute(OF.LOAD_ORDER_FACT_SQL).fetchall())
    assert_same_rows(store.read("account_history").collect(), duck.execute(AH.BUILD_ACCOUNT_HISTORY_SQL).fetchall())
    assert FR.rekey_order_fact(spark, tables_dir, store.root).isEmpty()  # a second run moves nothing
    assert_same_rows(store.read("order_fact").collect(), duck.execute(OF.LOAD_ORDER_FACT_SQL).fetchall())


def test_a_stopped_correction_can_be_started_again(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    master = _rows(spark, ACCOUNT_MASTER, [{"account_code": c, "account_name": "one", "modified_ms": 10} for c in "AB"])
    early = [{"change_id": 1, "account_code": "A", "account_name": "two", "modified_ms": 30}]
    late = [{"change_id": 2, "account_code": "A", "account_name": "two", "modified_ms": 20},  # opens a version, and closes that of 30
            {"change_id": 3, "account_code": None, "account_name": "x", "modified_ms": 20}]
    history = AH.store_history(store, AH.account_versions(master, _rows(spark, ACCOUNT_UPDATE, early)), _rows(spark, ACCOUNT_UPDATE, early))
    latest = _rows(spark, ORDER_EXTRACT, [  # made-up orders
        {"source_system_id": 1, "source_key": f"{account}{at}", "account_code": account, "order_ms": at}
        for account in ("A", "B", None) for at in (5, 15, 25, 35, None)])
    systems = spark.createDataFrame([(1,)], "source_system_id long")
    store.replace("order_fact", OF.order_facts(latest, systems, history))
    changes, new = _rows(spark, ACCOUNT_UPDATE, early + late), _rows(spark, ACCOUNT_UPDATE, late)
    # stopped after the history was stored
    store.replace("account_history", AH.account_versions(master, changes))
    expected = [(1, "A25", 10, 20), (1, "A35", 30, 20)]
    assert_same_rows(FR.apply_late_changes(store, latest, master, changes, new).collect(), expected)
    assert_same_rows(store.read("order_fact").collect(), OF.order_facts(latest, systems, store.read("account_history")).collect())
    assert FR.apply_late_changes(store, latest, master, changes, new).isEmpty()

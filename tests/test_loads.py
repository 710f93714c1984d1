"""Registry, account and order loads compared with DuckDB, plus rerun safety."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from dimkit.operators import conform as K
from dimkit.operators.keyed import KeyViolation
from dimkit.plans import accounts as A
from dimkit.plans import order_loading as OL
from dimkit.plans import registry as R
from dimkit.plans.etl_logging import STATE_TABLES
from dimkit.sources.parts import PartedTable
from dimkit.sources.schemas import ACCOUNT_MASTER, ETL_LOG, ORDER_EXTRACT
from dimkit.sources.tables import TableStore, read_table, seed_store

from table_checks import compare_with_sql, data_root

CASES = [
    (R.merge_source_system_registry, R.MERGE_SOURCE_SYSTEM_REGISTRY_SQL),
    (R.sync_source_system_registry, R.SYNC_SOURCE_SYSTEM_REGISTRY_SQL),
    (R.derive_warehouse_schemas, R.DERIVE_WAREHOUSE_SCHEMAS_SQL),
    (R.conform_source_system_stage, R.CONFORM_SOURCE_SYSTEM_STAGE_SQL),
    (A.upsert_account_master, A.UPSERT_ACCOUNT_MASTER_SQL),
    (A.update_changed_account_names, A.UPDATE_CHANGED_ACCOUNT_NAMES_SQL),
    (A.insert_missing_accounts, A.INSERT_MISSING_ACCOUNTS_SQL),
    (OL.ingest_order_extract, OL.INGEST_ORDER_EXTRACT_SQL),
    (OL.capture_order_validation_errors, OL.CAPTURE_ORDER_VALIDATION_ERRORS_SQL),
    (OL.validation_errors_by_source_system, OL.VALIDATION_ERRORS_BY_SOURCE_SYSTEM_SQL),
    (OL.load_order_extract, OL.LOAD_ORDER_EXTRACT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck, tables_dir, job, sql):
    compare_with_sql(job(spark, tables_dir), duck, sql)


def test_merge_fails_without_writing_on_repeated_stage_ids(spark, tmp_path):
    odd = os.path.join(data_root(), "odd")
    store = TableStore(spark, str(tmp_path / "wh"))
    seed_store(spark, odd, store, ["source_system"])
    before = store.current_path("source_system")
    with pytest.raises(KeyViolation):
        R.merge_registry(store, read_table(spark, odd, "source_system_stage"))
    assert store.current_path("source_system") == before


def test_upsert_rewrites_touched_parts_only(spark, duck, tables_dir, tmp_path):
    root = str(tmp_path / "wh")
    for _ in range(2):  # the rerun finds no difference and writes nothing
        compare_with_sql(A.upsert_account_master(spark, tables_dir, root), duck, A.UPSERT_ACCOUNT_MASTER_SQL)
    master = PartedTable(TableStore(spark, root), "account_master_parts", ACCOUNT_MASTER, A.KEY)
    before = master.folders()
    assert len(before) > 4 and len({f.rsplit("/", 1)[0] for f in before.values()}) == 1
    change = read_table(spark, tables_dir, "account_update").where("account_code is not null").limit(1).select(
        "change_id", *A.KEY, *(F.lit("renamed").alias(c) if c == "account_name" else F.col(c) for c in A.VALUE_COLUMNS))
    change = change.withColumn("account_code", F.lit("a new account, made up for this test"))
    assert len(A.apply_to_master(master, change)) == 1 and A.apply_to_master(master, change) == []
    after = master.folders()
    assert sum(after[p] != before.get(p) for p in after) == 1
    assert master.read().where("account_name = 'renamed'").count() == 1
    added = A.insert_missing_accounts(spark, tables_dir, root)
    assert added.count() == master.read().count() == duck.execute(f"SELECT count(*) + 1 FROM ({A.UPSERT_ACCOUNT_MASTER_SQL})").fetchone()[0]


def test_merge_is_idempotent(spark, tables_dir, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"))
    seed_store(spark, tables_dir, store, ["source_system"])
    stage = read_table(spark, tables_dir, "source_system_stage")
    once = sorted(map(tuple, R.merge_registry(store, stage).collect()), key=str)
    twice = sorted(map(tuple, R.merge_registry(store, stage).collect()), key=str)
    assert once == twice


def test_ingest_rerun_writes_nothing_twice(spark, small_dir, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"))
    landed = read_table(spark, small_dir, "order_extract")
    n, _ = OL.ingest(landed, store)
    again, _ = OL.ingest(landed, store)
    assert again == 0
    assert store.read("order_staging").count() == n == landed.select("record_id").distinct().count()


# order rows made up for the tests below
ORDER = dict(record_id=1, source_system_id=1, source_key="a", account_code="x", order_ms=1, amount=1.0, modified_ms=1,
             extracted_at=dt.datetime(2024, 1, 2))


def _orders(spark, *changes):
    rows = [tuple((ORDER | change).get(name) for name in ORDER_EXTRACT.fieldNames()) for change in changes]
    return spark.createDataFrame(rows, ORDER_EXTRACT)


def test_ingest_stores_quarantined_rows_once(spark, tmp_path):
    landed = _orders(spark, {}, {"record_id": 2, "source_key": None}, {"record_id": None}, {"record_id": None})
    landed.write.parquet(f"{tmp_path}/in/order_extract.parquet")
    for _ in range(2):
        got = OL.ingest_order_extract(spark, f"{tmp_path}/in", f"{tmp_path}/wh").collect()
        assert [r.record_id for r in got] == [1]
        kept = TableStore(spark, f"{tmp_path}/wh").read(OL.QUARANTINE, ORDER_EXTRACT).collect()
        assert sorted(str(r.record_id) for r in kept) == ["2", "None"]


@pytest.mark.parametrize("change", [
    lambda df: df.drop("amount"), lambda df: df.withColumn("extra", F.lit(1)), lambda df: df.withColumn("amount", F.lit("1"))])
def test_ingest_checks_every_file(spark, tmp_path, change):
    path = f"{tmp_path}/in/order_extract.parquet"
    _orders(spark, {}).write.parquet(path)
    change(_orders(spark, {"record_id": 2})).write.mode("append").parquet(path)
    with pytest.raises(ValueError, match="does not match"):
        OL.ingest_order_extract(spark, f"{tmp_path}/in", f"{tmp_path}/wh")


def test_ingest_of_an_empty_landing(spark, tmp_path):
    os.makedirs(tmp_path / "order_extract.parquet")
    assert OL.ingest_order_extract(spark, str(tmp_path), f"{tmp_path}/wh").count() == 0


def test_validation_stores_passing_rows(spark, tmp_path):
    _orders(spark, {}, {"record_id": 2, "amount": None}).write.parquet(f"{tmp_path}/in/order_extract.parquet")
    broken = OL.capture_order_validation_errors(spark, f"{tmp_path}/in", f"{tmp_path}/wh").collect()
    assert [(r.record_id, r.rule) for r in broken] == [(2, "amount_missing")]
    landed = read_table(spark, f"{tmp_path}/in", "order_extract").where("record_id = 1")
    assert OL.passing_orders(TableStore(spark, f"{tmp_path}/wh")).collect() == landed.collect()


def test_failed_casts_are_reported(spark):
    stage = spark.createDataFrame([("1", "true"), ("x", "true"), (None, "maybe")], "source_system_id string, is_production string")
    got = K.failed_casts(stage, R.REGISTRY_CONTRACT, "source_system_id").collect()
    assert sorted(map(str, map(tuple, got))) == ["('x', 'bad_value:source_system_id')", "(None, 'bad_value:is_production')"]


def test_logged_load_reruns_without_duplicates(spark, tables_dir, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"))
    seed_store(spark, tables_dir, store, STATE_TABLES)
    landed = read_table(spark, tables_dir, "order_extract")
    first = sorted(map(tuple, OL.load_orders(store, landed, OL.RUN_BATCH_ID, OL.RUN_NOW).collect()), key=str)
    logged = store.read("etl_log", ETL_LOG).count()
    assert logged == OL.capture_order_validation_errors(spark, tables_dir).count()
    second = sorted(map(tuple, OL.load_orders(store, landed, OL.RUN_BATCH_ID, OL.RUN_NOW).collect()), key=str)
    assert first == second
    both = store.read("etl_log", ETL_LOG).unionByName(store.read("etl_log_history", ETL_LOG))
    mine = both.where(both.batch_id == OL.RUN_BATCH_ID)
    assert mine.count() == logged and mine.select("log_id").distinct().count() == logged


def test_store_prunes_only_its_own_old_versions(spark, tmp_path):
    root = str(tmp_path / "wh")
    other = TableStore(spark, root)
    other.replace("t", spark.range(1))
    store = TableStore(spark, root)
    written = [store.replace("t", spark.range(n)) for n in (2, 3, 4, 5)]
    removed = store.prune_own_versions("t")
    assert removed == written[:2]
    assert store.read("t").count() == 5
    assert other.current_path("t") == written[-1]
    assert spark.read.parquet(f"{root}/t/v00000001").count() == 1


def test_store_reads_landed_tables_until_it_writes_them(spark, tables_dir, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"), landed_dir=tables_dir, landed_names=["etl_batch", "source_system"])
    landed = read_table(spark, tables_dir, "etl_batch")
    assert not store.exists("orders")  # landed tables not named are never read through the store
    assert store.exists("etl_batch") and store.current_path("etl_batch") is None
    assert store.read("etl_batch").count() == landed.count()
    store.replace("source_system", read_table(spark, tables_dir, "source_system").limit(3))
    assert store.read("source_system").count() == 3  # a replace supersedes the landed table
    extra = landed.limit(1).selectExpr("'made-up-batch' as batch_id", "batch_start_date", "batch_start_time")
    store.append("etl_batch", extra)  # only the new row is written
    assert spark.read.parquet(f"{tmp_path}/wh/etl_batch/added").count() == 1
    assert store.read("etl_batch").count() == landed.count() + 1
    assert read_table(spark, tables_dir, "etl_batch").count() == landed.count()

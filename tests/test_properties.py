"""Approximate results within their bounds, plan shape, session-zone independence,
and the DuckDB-checked jobs on tables with nulls, repeats and repeated keys."""

from __future__ import annotations

import math
import os

import pytest

from dimkit.operators import timezones as TZ
from dimkit.plans import accounts as A
from dimkit.plans import dimensions as DIM
from dimkit.plans import etl_logging as EL
from dimkit.plans import order_enrichment as OE
from dimkit.plans import order_loading as OL
from dimkit.plans import order_reports as OR
from dimkit.plans import registry as R

from table_checks import compare_with_sql, data_root, duck_for


def test_approx_distinct_within_five_percent(spark, duck, tables_dir):
    got = {(r.fiscal_year, r.fiscal_month_of_year): r.distinct_accounts
           for r in OR.approx_distinct_accounts_per_fiscal_month(spark, tables_dir).collect()}
    exact = {(y, m): n for y, m, n in duck.execute(OR.APPROX_DISTINCT_ACCOUNTS_EXACT_SQL).fetchall()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


def test_approx_quantiles_rank_error(spark, duck, tables_dir):
    rows = OR.approx_amount_quantiles_by_fiscal_quarter(spark, tables_dir).collect()
    amounts = {}
    for fq, amount in duck.execute(f"""
        WITH {OR._LATEST_SQL}
        SELECT strftime(CAST(order_date + INTERVAL 4 MONTH AS DATE), '%Y') || '/Q'
                 || CAST(quarter(CAST(order_date + INTERVAL 4 MONTH AS DATE)) AS VARCHAR), amount
        FROM latest WHERE order_date IS NOT NULL AND amount IS NOT NULL""").fetchall():
        amounts.setdefault(fq, []).append(amount)
    assert {r.yyyyfq for r in rows} == amounts.keys()
    for r in rows:
        values = sorted(amounts[r.yyyyfq])
        n = len(values)
        assert r.amount_count == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            target = math.ceil(q * n)
            assert ranks and min(abs(rank - target) for rank in ranks) <= 0.01 * n, (r.yyyyfq, q)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_timezone_table_plan_has_no_shuffle_or_python(spark):
    plan = _plan(TZ.timezone_dimension(spark, "2024-01-01", "2024-01-02"))
    assert "Exchange" not in plan and "Python" not in plan


def test_fact_enrichment_is_narrow(spark, tables_dir):
    for job in (OE.order_local_times_us, OE.order_fiscal_by_months, OE.order_period_labels, OE.order_time_of_day):
        plan = _plan(job(spark, tables_dir))
        assert "Exchange" not in plan and "Python" not in plan, job.__name__


def test_scan_reads_only_needed_columns(spark, tables_dir):
    plan = _plan(OE.order_date_parts(spark, tables_dir))
    read_schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "order_date" in read_schema and "note" not in read_schema and "amount" not in read_schema


@pytest.mark.parametrize("job", [OE.order_utc_minute_key, OE.order_local_times_us, OE.order_local_times_iana,
                                 OE.order_time_of_day, EL.format_error_log_rows, OE.convert_order_epoch_millis])
def test_results_ignore_session_time_zone(spark, tables_dir, job):
    utc = sorted(map(tuple, job(spark, tables_dir).collect()), key=str)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = sorted(map(tuple, job(spark, tables_dir).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other


ODD_CASES = [
    (OE.order_date_parts, OE.ORDER_DATE_PARTS_SQL),
    (OE.order_date_names, OE.ORDER_DATE_NAMES_SQL),
    (OE.order_period_labels, OE.ORDER_PERIOD_LABELS_SQL),
    (OE.order_business_day_flags, OE.ORDER_BUSINESS_DAY_FLAGS_SQL),
    (OE.business_days_to_due, OE.BUSINESS_DAYS_TO_DUE_SQL),
    (OE.convert_order_epoch_millis, OE.CONVERT_ORDER_EPOCH_MILLIS_SQL),
    (OE.order_local_times_us, OE.ORDER_LOCAL_TIMES_US_SQL),
    (OE.order_local_times_iana, OE.ORDER_LOCAL_TIMES_IANA_SQL),
    (OR.latest_order_versions, OR.LATEST_ORDER_VERSIONS_SQL),
    (OR.business_day_revenue_by_fiscal_quarter, OR.BUSINESS_DAY_REVENUE_BY_FISCAL_QUARTER_SQL),
    (OR.revenue_by_account_segment, OR.REVENUE_BY_ACCOUNT_SEGMENT_SQL),
    (OR.orders_per_business_day_by_fiscal_month, OR.ORDERS_PER_BUSINESS_DAY_BY_FISCAL_MONTH_SQL),
    (OR.late_arriving_orders, OR.LATE_ARRIVING_ORDERS_SQL),
    (DIM.holiday_conflicts, DIM.HOLIDAY_CONFLICTS_SQL),
    (DIM.conform_holiday, DIM.CONFORM_HOLIDAY_SQL),
    (DIM.build_calendar_classic, DIM.BUILD_CALENDAR_CLASSIC_SQL),
    (EL.log_error_events, EL.LOG_ERROR_EVENTS_SQL),
    (EL.errors_per_batch, EL.ERRORS_PER_BATCH_SQL),
    (EL.batch_intervals, EL.BATCH_INTERVALS_SQL),
    (EL.etl_preprocess_batch, EL.ETL_PREPROCESS_BATCH_SQL),
    (EL.double_archived_log_ids, EL.DOUBLE_ARCHIVED_LOG_IDS_SQL),
    (EL.error_counts_by_script_and_level, EL.ERROR_COUNTS_BY_SCRIPT_AND_LEVEL_SQL),
    (EL.conform_etl_log_history, EL.CONFORM_ETL_LOG_HISTORY_SQL),
    (R.conform_source_system_stage, R.CONFORM_SOURCE_SYSTEM_STAGE_SQL),
    (R.derive_warehouse_schemas, R.DERIVE_WAREHOUSE_SCHEMAS_SQL),
    (A.upsert_account_master, A.UPSERT_ACCOUNT_MASTER_SQL),
    (A.update_changed_account_names, A.UPDATE_CHANGED_ACCOUNT_NAMES_SQL),
    (OL.capture_order_validation_errors, OL.CAPTURE_ORDER_VALIDATION_ERRORS_SQL),
]


@pytest.fixture(scope="module")
def odd_dir():
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="module")
def odd_duck(odd_dir):
    con = duck_for(odd_dir)
    yield con
    con.close()


@pytest.mark.parametrize("job,sql", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_odd_tables(spark, odd_duck, odd_dir, job, sql):
    compare_with_sql(job(spark, odd_dir), odd_duck, sql)

"""Order enrichment and report jobs compared with independent DuckDB SQL."""

from __future__ import annotations

import pytest

from dimkit.plans import order_enrichment as OE
from dimkit.plans import order_reports as OR

from table_checks import compare_with_sql

CASES = [
    (OE.order_date_parts, OE.ORDER_DATE_PARTS_SQL),
    (OE.order_date_names, OE.ORDER_DATE_NAMES_SQL),
    (OE.order_week_numbers, OE.ORDER_WEEK_NUMBERS_SQL),
    (OE.order_sequence_numbers, OE.ORDER_SEQUENCE_NUMBERS_SQL),
    (OE.order_fiscal_by_months, OE.ORDER_FISCAL_BY_MONTHS_SQL),
    (OE.order_fiscal_by_days, OE.ORDER_FISCAL_BY_DAYS_SQL),
    (OE.order_period_labels, OE.ORDER_PERIOD_LABELS_SQL),
    (OE.order_business_day_flags, OE.ORDER_BUSINESS_DAY_FLAGS_SQL),
    (OE.orders_date_key_with_unknown, OE.ORDERS_DATE_KEY_WITH_UNKNOWN_SQL),
    (OE.business_days_to_due, OE.BUSINESS_DAYS_TO_DUE_SQL),
    (OE.convert_order_epoch_millis, OE.CONVERT_ORDER_EPOCH_MILLIS_SQL),
    (OE.order_utc_minute_key, OE.ORDER_UTC_MINUTE_KEY_SQL),
    (OE.order_zone_offsets, OE.ORDER_ZONE_OFFSETS_SQL),
    (OE.order_local_times_us, OE.ORDER_LOCAL_TIMES_US_SQL),
    (OE.order_time_of_day, OE.ORDER_TIME_OF_DAY_SQL),
    (OE.order_local_times_iana, OE.ORDER_LOCAL_TIMES_IANA_SQL),
    (OE.business_days_to_ship, OE.BUSINESS_DAYS_TO_SHIP_SQL),
    (OE.join_shipments_to_timezone_table, OE.JOIN_SHIPMENTS_TO_TIMEZONE_TABLE_SQL),
    (OR.ambiguous_eastern_shipments, OR.AMBIGUOUS_EASTERN_SHIPMENTS_SQL),
    (OR.dst_rule_discrepancies, OR.DST_RULE_DISCREPANCIES_SQL),
    (OR.orders_by_eastern_local_hour, OR.ORDERS_BY_EASTERN_LOCAL_HOUR_SQL),
    (OR.latest_order_versions, OR.LATEST_ORDER_VERSIONS_SQL),
    (OR.late_arriving_orders, OR.LATE_ARRIVING_ORDERS_SQL),
    (OR.orders_unregistered_source_systems, OR.ORDERS_UNREGISTERED_SOURCE_SYSTEMS_SQL),
    (OR.business_day_revenue_by_fiscal_quarter, OR.BUSINESS_DAY_REVENUE_BY_FISCAL_QUARTER_SQL),
    (OR.fiscal_month_revenue_to_date, OR.FISCAL_MONTH_REVENUE_TO_DATE_SQL),
    (OR.orders_per_business_day_by_fiscal_month, OR.ORDERS_PER_BUSINESS_DAY_BY_FISCAL_MONTH_SQL),
    (OR.revenue_by_account_segment, OR.REVENUE_BY_ACCOUNT_SEGMENT_SQL),
    (OR.fiscal_week_revenue_prior_year, OR.FISCAL_WEEK_REVENUE_PRIOR_YEAR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck, tables_dir, job, sql):
    compare_with_sql(job(spark, tables_dir), duck, sql)


def test_timezone_lookup_reuses_a_stored_table(spark, tables_dir, tmp_path):
    from dimkit.plans import dimensions as DIM
    from dimkit.sources.tables import TableStore

    root = str(tmp_path / "wh")
    DIM.build_timezone_table(spark, tables_dir, root)
    before = TableStore(spark, root).current_path("timezone")
    first = OE.join_shipments_to_timezone_table(spark, tables_dir, root)
    assert TableStore(spark, root).current_path("timezone") == before
    assert first.count() == spark.read.parquet(f"{tables_dir}/order_extract.parquet").count()

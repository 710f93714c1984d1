"""Order reports against rows worked out by hand.  All orders are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from dimkit.plans import order_reports as R
from dimkit.sources.schemas import ACCOUNT_MASTER, HOLIDAY, ORDER_EXTRACT

# record_id, source_key, modified_ms, order_date, amount, account_code
ORDERS = [
    (1, "a", 1, dt.date(2024, 8, 30), 10.0, "A"),
    (1, "a", 1, dt.date(2024, 8, 30), 10.0, "A"),  # delivered twice
    (2, "a", 2, dt.date(2024, 8, 30), 12.0, "A"),
    (3, "a", 2, dt.date(2024, 9, 3), 15.0, "A"),  # changed at the same time as record 2: the greater id is the latest
    (4, "b", 1, dt.date(2024, 9, 2), 5.0, "B"),  # a holiday
    (5, "c", 1, dt.date(2024, 8, 31), 7.0, "B"),  # a Saturday, the last day of fiscal year 2024
    (6, "d", 1, dt.date(2024, 8, 29), None, None),
    (7, "e", 1, dt.date(2024, 10, 31), -2.0, "a"),  # four months later is the end of February
    (8, "f", 1, None, 100.0, "A"),
]


@pytest.fixture(scope="module")
def made_up(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("reports"))

    def write(name, schema, rows):
        filled = [tuple(row.get(c) for c in schema.fieldNames()) for row in rows]
        spark.createDataFrame(filled, schema).write.parquet(f"{folder}/{name}.parquet")

    names = ["record_id", "source_key", "modified_ms", "order_date", "amount", "account_code"]
    write("order_extract", ORDER_EXTRACT, [dict(zip(names, row), source_system_id=1) for row in ORDERS])
    write("holiday", HOLIDAY, [{"holiday_key": "labor", "observed_date": dt.datetime(2024, 9, 2)}])
    write("account_master", ACCOUNT_MASTER, [{"account_code": "A", "segment": "gold"}, {"account_code": "B"}])
    return folder


@pytest.mark.parametrize("report,expected", [
    (R.business_day_revenue_by_fiscal_quarter, {("2024/Q4", 1, None), ("2025/Q1", 2, 13.0)}),
    (R.fiscal_month_revenue_to_date, {(2024, 12, 7.0, 7.0), (2025, 1, 20.0, 20.0), (2025, 2, -2.0, 18.0)}),
    (R.orders_per_business_day_by_fiscal_month, {(2024, 12, 1, 22, 1 / 22), (2025, 1, 1, 20, 1 / 20), (2025, 2, 1, 23, 1 / 23)}),
    (R.revenue_by_account_segment, {("gold", 2, 115.0, 1), (None, 4, 10.0, 2)}),
    (R.fiscal_week_revenue_prior_year, {(2024, 53, 7.0, None), (2025, 1, 20.0, None), (2025, 9, -2.0, None)}),
], ids=lambda x: getattr(x, "__name__", ""))
def test_report(spark, made_up, report, expected):
    assert set(map(tuple, report(spark, made_up).collect())) == expected

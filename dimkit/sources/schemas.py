"""Declared schemas of the warehouse's input and output tables.

Reading with a declared schema keeps types stable across files and lets a
load fail fast on a file that does not match, instead of inferring types.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, B, DBL, TS, SH = (
    T.StringType(), T.LongType(), T.IntegerType(), T.DateType(),
    T.BooleanType(), T.DoubleType(), T.TimestampNTZType(), T.ShortType(),
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


HOLIDAY = _schema(
    ("holiday_key", S), ("actual_date", TS), ("observed_date", TS),
    ("description", S), ("created_date", TS), ("modified_date", TS),
)

SOURCE_SYSTEM = _schema(
    ("source_system_id", L), ("system_name", S), ("system_version", S),
    ("system_type", S), ("external_schema", S), ("is_production", B),
)

ORDER_EXTRACT = _schema(
    ("record_id", L), ("source_system_id", L), ("source_key", S), ("account_code", S),
    ("order_ms", L), ("order_date", D), ("shipped_utc", TS), ("due_date_text", S),
    ("amount", DBL), ("currency", S), ("status", S), ("modified_ms", L),
    ("extracted_at", TS), ("batch_id", S), ("note", S),
)

ACCOUNT_MASTER = _schema(
    ("account_code", S), ("account_name", S), ("segment", S), ("region_code", S),
    ("country_code", S), ("is_active", B), ("credit_limit", DBL), ("valid_from", D),
    ("modified_ms", L), ("source_system_id", L),
)

ACCOUNT_UPDATE = _schema(
    ("change_id", L), ("account_code", S), ("account_name", S), ("segment", S),
    ("region_code", S), ("country_code", S), ("is_active", B), ("credit_limit", DBL),
    ("modified_ms", L), ("source_system_id", L), ("received_at", TS),
)

ETL_BATCH = _schema(("batch_id", S), ("batch_start_date", D), ("batch_start_time", S))

ETL_LOG = _schema(
    ("log_id", L), ("batch_id", S), ("error_level", I), ("script_name", S),
    ("custom_message", S), ("message", S), ("log_created_date", D), ("log_created_time", S),
)

ERROR_EVENT = _schema(
    ("error_id", L), ("ts", TS), ("script_name", S), ("custom_message", S),
    ("severity", I), ("error_number", I), ("error_state", I), ("error_procedure", S),
    ("error_line", I), ("error_message", S),
)

TIME_BUILD_PARAM = _schema(("build_name", S), ("range_start", TS), ("range_end", TS))

ORDERS = _schema(
    ("o_orderkey", L), ("o_custkey", L), ("o_orderstatus", S), ("o_totalprice", DBL),
    ("o_orderdate", TS), ("o_orderpriority", S),
)

TABLES: dict[str, T.StructType] = {
    "holiday": HOLIDAY,
    "source_system": SOURCE_SYSTEM,
    "source_system_stage": SOURCE_SYSTEM,
    "order_extract": ORDER_EXTRACT,
    "account_master": ACCOUNT_MASTER,
    "account_update": ACCOUNT_UPDATE,
    "etl_batch": ETL_BATCH,
    "etl_log": ETL_LOG,
    "etl_log_history": ETL_LOG,
    "error_event": ERROR_EVENT,
    "time_build_param": TIME_BUILD_PARAM,
    "orders": ORDERS,
}

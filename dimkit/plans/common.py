"""Shared pieces of the warehouse jobs: table access and workspace handling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimkit.operators.keyed import latest_per_key
from dimkit.sources.tables import TableStore, new_workspace, read_table


def orders(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    """Landed order rows, projected so the Parquet scan reads only ``cols``."""
    df = read_table(spark, tables_dir, "order_extract")
    return df.select(*cols) if cols else df


def distinct_orders(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    """One row per record_id: rows sharing a record_id are copies of one landing."""
    return orders(spark, tables_dir, "record_id", *[c for c in cols if c != "record_id"]).dropDuplicates(["record_id"])


LATEST_ORDER_COLUMNS = [
    "source_system_id", "source_key", "record_id", "account_code", "order_ms", "order_date",
    "amount", "currency", "status", "modified_ms",
]


def latest_orders(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The latest version of each (source_system_id, source_key), compared exactly:
    greatest modified_ms, then greatest record_id."""
    cols = columns or [c for c in LATEST_ORDER_COLUMNS if c not in ("source_system_id", "source_key")]
    return latest_per_key(df, ["source_system_id", "source_key"], ["modified_ms", "record_id"], cols)


def holidays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "holiday")


def build_param(spark: SparkSession, tables_dir: str, name: str):
    """The (range_start, range_end) row of a time build, or None when absent."""
    row = (read_table(spark, tables_dir, "time_build_param")
           .where(F.col("build_name") == name).select("range_start", "range_end").first())
    return None if row is None else (row["range_start"], row["range_end"])


def job_store(spark: SparkSession, label: str, root: str | None = None, landed_dir: str | None = None,
              landed_names: tuple[str, ...] | list[str] = ()) -> TableStore:
    """The store a job writes to: ``root`` if given, else a fresh run folder
    under the shared checkpoint folder.  The landed tables named in
    ``landed_names`` are its starting state, read in place until written."""
    return TableStore(spark, root or new_workspace(spark, label), landed_dir, landed_names)

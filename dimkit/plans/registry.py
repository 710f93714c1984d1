"""Source-system registry loads and the warehouse namespace list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from dimkit.operators import conform as K
from dimkit.operators import keyed as M
from dimkit.plans.common import job_store
from dimkit.sources.schemas import SOURCE_SYSTEM
from dimkit.sources.tables import TableStore, read_table

KEY = ["source_system_id"]
# The namespaces every warehouse gets, before external schemas are added.
STANDARD_SCHEMAS = ["dwh", "master", "olap", "stage"]


def _registry_store(spark: SparkSession, tables_dir: str, store_root: str | None) -> TableStore:
    return job_store(spark, "registry", store_root, tables_dir, ["source_system"])


def merge_registry(store: TableStore, stage: DataFrame) -> DataFrame:
    """Keyed merge of staged rows into the stored registry; raises
    :class:`~dimkit.operators.keyed.KeyViolation` before writing when a stage
    id repeats or is NULL."""
    M.check_unique_keys(stage, KEY)
    merged = M.upsert(store.read("source_system", SOURCE_SYSTEM), stage, KEY, check=False)
    store.replace("source_system", merged)
    return store.read("source_system", SOURCE_SYSTEM)


def sync_registry(store: TableStore, stage: DataFrame) -> DataFrame:
    """Update changed names of existing ids, then insert missing ids."""
    M.check_unique_keys(stage, KEY)
    current = store.read("source_system", SOURCE_SYSTEM)
    renamed = M.update_changed(current, stage, KEY, ["system_name"], check=False)
    synced = M.insert_missing(renamed, stage, KEY, check=False)
    store.replace("source_system", synced)
    return store.read("source_system", SOURCE_SYSTEM)


def merge_source_system_registry(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Type-1 merge of the staged registry rows into the registry."""
    stage = read_table(spark, tables_dir, "source_system_stage")
    return merge_registry(_registry_store(spark, tables_dir, store_root), stage)


MERGE_SOURCE_SYSTEM_REGISTRY_SQL = """
SELECT * FROM source_system_stage
UNION ALL
SELECT * FROM source_system WHERE source_system_id NOT IN (SELECT source_system_id FROM source_system_stage)
"""


def sync_source_system_registry(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Name updates plus inserts of the staged registry rows."""
    stage = read_table(spark, tables_dir, "source_system_stage")
    return sync_registry(_registry_store(spark, tables_dir, store_root), stage)


SYNC_SOURCE_SYSTEM_REGISTRY_SQL = """
SELECT t.source_system_id,
       CASE WHEN s.system_name IS NOT NULL AND t.system_name IS NOT NULL AND s.system_name <> t.system_name
            THEN s.system_name ELSE t.system_name END AS system_name,
       t.system_version, t.system_type, t.external_schema, t.is_production
FROM source_system t LEFT JOIN source_system_stage s USING (source_system_id)
UNION ALL
SELECT * FROM source_system_stage WHERE source_system_id NOT IN (SELECT source_system_id FROM source_system)
"""


def derive_warehouse_schemas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The standard namespaces plus every distinct external schema in the registry."""
    standard = spark.createDataFrame([(s,) for s in STANDARD_SCHEMAS], "schema_name string")
    registry = read_table(spark, tables_dir, "source_system")
    return M.extend_lookup(standard, registry, "external_schema", "schema_name")


DERIVE_WAREHOUSE_SCHEMAS_SQL = """
SELECT schema_name FROM (VALUES ('dwh'), ('master'), ('olap'), ('stage')) v(schema_name)
UNION
SELECT external_schema FROM source_system WHERE external_schema IS NOT NULL
"""

REGISTRY_CONTRACT = K.TableContract(
    columns=[
        K.ColumnSpec("source_system_id", T.LongType(), not_null=True),
        K.ColumnSpec("system_name", T.StringType(), max_length=32),
        K.ColumnSpec("system_version", T.StringType(), max_length=16),
        K.ColumnSpec("system_type", T.StringType(), max_length=32),
        K.ColumnSpec("external_schema", T.StringType(), max_length=16),
        K.ColumnSpec("is_production", T.BooleanType(), not_null=True),
    ],
    key=KEY,
)


def check_stage(stage: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(stage in the registry's column order and types, broken rules per id)."""
    conformed = K.conform(stage, REGISTRY_CONTRACT)
    return conformed, K.violations(conformed, REGISTRY_CONTRACT, "source_system_id")


def conform_source_system_stage(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Broken declared rules of the staged registry rows.  The conformed rows
    are stored as ``source_system_stage_conformed``."""
    conformed, broken = check_stage(read_table(spark, tables_dir, "source_system_stage"))
    job_store(spark, "registry", store_root).replace("source_system_stage_conformed", conformed)
    return broken


CONFORM_SOURCE_SYSTEM_STAGE_SQL = """
SELECT DISTINCT source_system_id, rule FROM (
  SELECT source_system_id, 'not_null:source_system_id' AS rule FROM source_system_stage WHERE source_system_id IS NULL
  UNION ALL SELECT source_system_id, 'too_long:system_name' FROM source_system_stage WHERE length(system_name) > 32
  UNION ALL SELECT source_system_id, 'too_long:system_version' FROM source_system_stage WHERE length(system_version) > 16
  UNION ALL SELECT source_system_id, 'too_long:system_type' FROM source_system_stage WHERE length(system_type) > 32
  UNION ALL SELECT source_system_id, 'too_long:external_schema' FROM source_system_stage WHERE length(external_schema) > 16
  UNION ALL SELECT source_system_id, 'not_null:is_production' FROM source_system_stage WHERE is_production IS NULL
  UNION ALL SELECT source_system_id, 'duplicate_key' FROM source_system_stage GROUP BY source_system_id HAVING count(*) > 1)
"""


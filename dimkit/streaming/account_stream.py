"""Continuous type-1 upserts of account changes into the account master.

The stored master carries, per account, the (modified_ms, change_id) of the
change it last applied.  A micro-batch's winning change replaces the stored
row only when it is later than that, so changes can arrive in any order and a
late, older change never overwrites a newer one; replaying a micro-batch
changes nothing.  The master is stored in parts by account.  Each micro-batch
writes those that it has changes for, and a stop mid-write leaves all parts as
they were; what this run wrote and has replaced since is removed as it goes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimkit.operators import keyed as M
from dimkit.plans.accounts import KEY, UPSERT_ACCOUNT_MASTER_SQL, VALUE_COLUMNS
from dimkit.plans.common import job_store
from dimkit.sources.parts import PartedTable
from dimkit.sources.schemas import ACCOUNT_MASTER
from dimkit.sources.tables import TableStore, read_table
from dimkit.streaming.common import landed_stream, run_to_end

APPLIED = "_applied_change"
APPLIED_TYPE = T.StructType([T.StructField("modified_ms", T.LongType()), T.StructField("change_id", T.LongType())])
STORED_MASTER = T.StructType(ACCOUNT_MASTER.fields + [T.StructField(APPLIED, APPLIED_TYPE)])
MASTER_COLUMNS = [f.name for f in ACCOUNT_MASTER.fields]


def apply_changes(master: DataFrame, changes: DataFrame) -> DataFrame:
    """New stored master after applying ``changes`` (order independent)."""
    keyed = changes.where(F.col("account_code").isNotNull())
    winners = M.latest_per_key(keyed, KEY, ["modified_ms", "change_id"], [*VALUE_COLUMNS, "change_id"])
    w = winners.select(*KEY, *[F.col(c).alias(f"_w_{c}") for c in VALUE_COLUMNS],
                       F.struct("modified_ms", "change_id").cast(APPLIED_TYPE).alias("_w_key"))
    joined = master.join(w, KEY, "full_outer")
    later = F.col("_w_key").isNotNull() & (F.col(APPLIED).isNull() | (F.col("_w_key") > F.col(APPLIED)))
    cols = [F.col(k) for k in KEY]
    for c in MASTER_COLUMNS:
        if c in VALUE_COLUMNS:
            cols.append(F.when(later, F.col(f"_w_{c}")).otherwise(F.col(c)).alias(c))
        elif c not in KEY:
            cols.append(F.col(c))
    cols.append(F.when(later, F.col("_w_key")).otherwise(F.col(APPLIED)).alias(APPLIED))
    return joined.select(*cols)


def stored_master(store: TableStore) -> PartedTable:
    return PartedTable(store, "account_master", STORED_MASTER, KEY)


def upsert_accounts_continuously(spark: SparkSession, landing_dir: str, store: TableStore, checkpoint: str) -> None:
    """Stream landed account changes into the stored master, rewriting the parts
    that a micro-batch touches; the checkpoint records which files were applied."""
    master = stored_master(store)

    def step(batch: DataFrame, _epoch: int) -> None:
        changes = batch.where(F.col("account_code").isNotNull())
        if parts := master.touched(changes):
            master.write(apply_changes(master.read(parts), changes))
            master.prune()

    run_to_end(landed_stream(spark, landing_dir, "account_update"), step, checkpoint)


def stream_account_upserts(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Apply the landed account changes as a stream; return the stored master."""
    store = job_store(spark, "accounts", store_root)
    master = stored_master(store)
    if not master.folders():  # a restart goes on with what it has applied
        start = read_table(spark, tables_dir, "account_master").withColumn(APPLIED, F.lit(None).cast(APPLIED_TYPE))
        master.write(start)
    upsert_accounts_continuously(spark, tables_dir, store, f"{store.root}/_checkpoints/accounts")
    return master.read().select(*MASTER_COLUMNS)


STREAM_ACCOUNT_UPSERTS_SQL = UPSERT_ACCOUNT_MASTER_SQL

"""Account master maintenance from staged account changes.

Per account_code (compared exactly; NULL codes ignored) the winning change is
the one with the greatest modified_ms (NULL lowest), then the greatest
change_id.  Picking winners is a hash aggregate with map-side combine, so the
account that receives a large share of all changes is reduced per task before
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimkit.operators import keyed as M
from dimkit.plans.common import job_store
from dimkit.sources.parts import PartedTable
from dimkit.sources.schemas import ACCOUNT_MASTER
from dimkit.sources.tables import TableStore, read_table

KEY = ["account_code"]
VALUE_COLUMNS = ["account_name", "segment", "region_code", "country_code", "is_active", "credit_limit",
                 "modified_ms", "source_system_id"]


def winning_changes(changes: DataFrame) -> DataFrame:
    """The latest change per account_code, carrying the master's value columns."""
    keyed = changes.where(F.col("account_code").isNotNull())
    return M.latest_per_key(keyed, KEY, ["modified_ms", "change_id"], VALUE_COLUMNS)


def upsert_accounts(master: DataFrame, changes: DataFrame) -> DataFrame:
    """Type-1 upsert of the winning changes; valid_from is kept for existing
    accounts and NULL for new ones."""
    return M.upsert(master, winning_changes(changes), KEY, update_columns=VALUE_COLUMNS, check=False)


def _master_store(spark: SparkSession, tables_dir: str, store_root: str | None) -> TableStore:
    return job_store(spark, "accounts", store_root, tables_dir, ["account_master"])


def _parted(store: TableStore) -> PartedTable:
    """The master in parts.  Until an upsert has written it, the master is the landed one with what was appended."""
    return PartedTable(store, "account_master_parts", ACCOUNT_MASTER, KEY)


def apply_to_master(master: PartedTable, changes: DataFrame) -> list[int]:
    """Upsert ``changes`` into the stored master and return the parts that were written.

    Only changes that make a difference count, so parts without any stay as they are, and a rerun writes nothing.
    """
    winners = winning_changes(changes)
    stored = master.read().select(*KEY, F.struct(*VALUE_COLUMNS).alias("_stored"))
    differing = winners.join(stored, KEY, "left").where(~F.struct(*VALUE_COLUMNS).eqNullSafe(F.col("_stored"))).drop("_stored")
    parts = master.touched(differing)
    if parts:
        inside = winners.where(master.part().isin(parts))
        master.write(M.upsert(master.read(parts), inside, KEY, update_columns=VALUE_COLUMNS, check=False))
    return parts


def upsert_account_master(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Apply staged account changes to the stored master as a type-1 upsert.

    The master is stored in parts by account, of which only those with changes are written.  A store without one
    starts from the landed master, which is written together with the changes.
    """
    store = _master_store(spark, tables_dir, store_root)
    master, changes = _parted(store), read_table(spark, tables_dir, "account_update")
    if master.folders():
        apply_to_master(master, changes)
    else:
        master.write(upsert_accounts(store.read("account_master", ACCOUNT_MASTER), changes))
    return master.read()


_WINNERS_SQL = """
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY account_code
                                                  ORDER BY modified_ms DESC NULLS LAST, change_id DESC) AS rn
                     FROM account_update WHERE account_code IS NOT NULL) WHERE rn = 1)"""

UPSERT_ACCOUNT_MASTER_SQL = f"""
WITH {_WINNERS_SQL}
SELECT m.account_code, w.account_name, w.segment, w.region_code, w.country_code, w.is_active, w.credit_limit,
       m.valid_from, w.modified_ms, w.source_system_id
FROM account_master m JOIN w USING (account_code)
UNION ALL SELECT * FROM account_master WHERE account_code NOT IN (SELECT account_code FROM w)
UNION ALL SELECT account_code, account_name, segment, region_code, country_code, is_active, credit_limit,
                 NULL, modified_ms, source_system_id
          FROM w WHERE account_code NOT IN (SELECT account_code FROM account_master)
"""


def update_changed_account_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Master rows with account_name updated where the winning change carries a
    different non-NULL name."""
    master = read_table(spark, tables_dir, "account_master")
    winners = winning_changes(read_table(spark, tables_dir, "account_update"))
    return M.update_changed(master, winners, KEY, ["account_name"], check=False)


UPDATE_CHANGED_ACCOUNT_NAMES_SQL = f"""
WITH {_WINNERS_SQL}
SELECT m.account_code,
       CASE WHEN w.account_name IS NOT NULL AND m.account_name IS NOT NULL AND w.account_name <> m.account_name
            THEN w.account_name ELSE m.account_name END AS account_name,
       m.segment, m.region_code, m.country_code, m.is_active, m.credit_limit, m.valid_from, m.modified_ms,
       m.source_system_id
FROM account_master m LEFT JOIN w USING (account_code)
"""


def insert_missing_accounts(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Append accounts known only from staged changes to the stored master."""
    store = _master_store(spark, tables_dir, store_root)
    parted, winners = _parted(store), winning_changes(read_table(spark, tables_dir, "account_update"))
    if parted.folders():
        missing = M.missing_rows(parted.read(), winners, KEY)
        if parts := parted.touched(missing):
            parted.write(parted.read(parts).unionByName(missing))
        return parted.read()
    master = store.read("account_master", ACCOUNT_MASTER)
    store.append("account_master", M.missing_rows(master, winners, KEY))
    return store.read("account_master", ACCOUNT_MASTER)


INSERT_MISSING_ACCOUNTS_SQL = f"""
WITH {_WINNERS_SQL}
SELECT * FROM account_master
UNION ALL SELECT account_code, account_name, segment, region_code, country_code, is_active, credit_limit,
                 NULL, modified_ms, source_system_id
          FROM w WHERE account_code NOT IN (SELECT account_code FROM account_master)
"""

"""Reading landed tables and keeping job state in a shared warehouse folder.

Landed inputs are single Parquet datasets named ``<name>.parquet`` inside a
tables folder.  Job state (calendars, registries, logs) lives in a
:class:`TableStore`: one folder per table holding numbered version folders.
A replace writes a new version and becomes visible only when Spark's commit
has written its ``_SUCCESS`` marker, so a job stopped half-way never exposes a
half-written table and a restart simply writes the version again.  Appends go
into the current version, or beside a landed table that has none yet; callers
make them idempotent with an anti join on the table's key.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimkit.sources.schemas import TABLES

#: Files whose footers are read at the same time.
FOOTERS_AT_ONCE = 16
_VERSION = re.compile(r"^v(\d{8})$")


# --- file-system access through Spark's Hadoop configuration ----------------------

def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]


# --- shared scratch space ------------------------------------------------------------

def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide checkpoint folder named by ``spark.checkpoint.dir``.

    On a local master with no setting, a fresh temporary folder is used and
    registered, which is what tests need; a cluster must name a shared folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="dimkit-")
    sc.setCheckpointDir(folder)
    return folder


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared checkpoint folder for one job run."""
    return f"{shared_dir(spark)}/dimkit-runs/{label}-{uuid.uuid4().hex[:12]}"


# --- landed tables --------------------------------------------------------------------

def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a landed table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Scan a Parquet table; a missing one behaves as an empty table of ``schema``."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet with a declared schema, failing when any file disagrees with it.

    Every declared column must be present with the declared type; extra columns
    are an error too.  Spark reads the footer of each file for the check, on any
    storage that it can read, several files at a time.  A folder without files
    is an empty table.
    """
    table = spark.read.schema(schema).parquet(path)
    want = [(f.name, f.dataType) for f in schema.fields]
    partitions = {c for c in table.columns if c not in schema.names}

    def differing(file: str) -> str | None:
        found = spark.read.parquet(unquote(file)).schema
        fields = [(f.name, f.dataType) for f in found.fields if f.name not in partitions]
        return None if fields == want else f"{file} has {found.simpleString()}"

    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        wrong = [text for text in pool.map(inheritable_thread_target(spark)(differing), table.inputFiles()) if text]
    if wrong:
        raise ValueError(f"{path} does not match its declared schema {schema.simpleString()}: {'; '.join(wrong[:3])}")
    return table


def write_table(df: DataFrame, path: str, mode: str = "overwrite", sort_by: list[str] | None = None,
                partition_by: list[str] | None = None) -> int:
    """Write ``df`` as Parquet (full refresh or append) and return the rows written.

    With ``sort_by`` the whole table is in key order, from file to file and
    within each, so that Parquet's statistics serve range lookups.  Rows are
    counted as they are written.
    """
    written = Observation()
    out = (df.orderBy(*sort_by) if sort_by else df).observe(written, F.count(F.lit(1)).alias("rows"))
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return written.get.get("rows", 0)


# --- versioned job state -------------------------------------------------------------

class TableStore:
    """Parquet tables under ``root``, replaced by writing numbered versions.

    With ``landed_dir`` and ``landed_names``, each named table the store has no
    version of reads as the landed ``<name>.parquet`` there (read only) plus the
    rows appended since, which are stored on their own.  A replace supersedes
    both, so landed rows are never copied.
    """

    def __init__(self, spark: SparkSession, root: str, landed_dir: str | None = None,
                 landed_names: tuple[str, ...] | list[str] = ()):
        self.spark = spark
        self.root = root.rstrip("/")
        self.landed_dir = landed_dir
        self.landed_names = frozenset(landed_names)
        self._written: dict[str, list[str]] = {}

    def _landed_path(self, name: str) -> str | None:
        if self.landed_dir is None or name not in self.landed_names:
            return None
        path = table_path(self.landed_dir, name)
        return path if path_exists(self.spark, path) else None

    def _table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _added_dir(self, name: str) -> str:
        return f"{self._table_dir(name)}/added"

    def _complete_versions(self, name: str) -> list[int]:
        table_dir = self._table_dir(name)
        versions = []
        for child in child_dirs(self.spark, table_dir):
            m = _VERSION.match(child)
            if m and path_exists(self.spark, f"{table_dir}/{child}/_SUCCESS"):
                versions.append(int(m.group(1)))
        return sorted(versions)

    def _version_dir(self, name: str, version: int) -> str:
        return f"{self._table_dir(name)}/v{version:08d}"

    def complete_versions(self, name: str) -> list[str]:
        """The folders of all complete versions, oldest first."""
        return [self._version_dir(name, v) for v in self._complete_versions(name)]

    def current_path(self, name: str) -> str | None:
        versions = self._complete_versions(name)
        return self._version_dir(name, versions[-1]) if versions else None

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None or self._landed_path(name) is not None

    def read(self, name: str, schema: T.StructType | str | None = None) -> DataFrame:
        """The current version (or the landed table); with ``schema``, a missing
        table reads as empty."""
        path = self.current_path(name)
        if path is not None:
            return (self.spark.read if schema is None else self.spark.read.schema(schema)).parquet(path)
        landed = self._landed_path(name)
        if landed is None:
            if schema is None:
                raise FileNotFoundError(f"table {name!r} has no committed version under {self.root}")
            return self.spark.createDataFrame([], schema)
        schema = schema or TABLES.get(name) or self.spark.read.parquet(landed).schema
        table = self.spark.read.schema(schema).parquet(landed)
        if path_exists(self.spark, self._added_dir(name)):
            table = table.unionByName(self.spark.read.schema(schema).parquet(self._added_dir(name)))
        return table

    def _next_version_dir(self, name: str) -> str:
        taken = [int(m.group(1)) for c in child_dirs(self.spark, self._table_dir(name)) if (m := _VERSION.match(c))]
        return self._version_dir(name, (max(taken) + 1) if taken else 1)

    def replace_sorted(self, name: str, df: DataFrame, sort_by: list[str]) -> int:
        """Like :meth:`replace`, with rows in key order; returns the number of rows written."""
        target = self._next_version_dir(name)
        rows = write_table(df, target, "errorifexists", sort_by)
        self._written.setdefault(name, []).append(target)
        return rows

    def replace(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as the next version; it becomes current once committed."""
        target = self._next_version_dir(name)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        self._written.setdefault(name, []).append(target)
        return target

    def prune_own_versions(self, name: str, keep: int = 2, needed: Collection[str] = ()) -> list[str]:
        """Delete versions of ``name`` that this store wrote earlier in this run,
        keeping the newest ``keep`` of them (the current one and the one before,
        which a reader may still be scanning).  Versions written by anyone else
        are never touched, nor are those ``needed``.  Returns the deleted folders."""
        own = self._written.get(name, [])
        current = self.current_path(name)
        doomed = [v for v in own[:-keep] if v != current and v not in needed] if keep > 0 else []
        for folder in doomed:
            fs, hpath = _fs_and_path(self.spark, folder)
            fs.delete(hpath, True)
        self._written[name] = [v for v in own if v not in doomed]
        return doomed

    def append(self, name: str, df: DataFrame, partition_by: list[str] | None = None, sort_by: list[str] | None = None) -> str:
        """Append rows to the current version, or beside the landed table
        (creating the table if there is neither).  Only ``df`` is written.
        With ``sort_by`` each new file covers a range of its own, so that
        Parquet's statistics let a query on a range skip the other files."""
        if sort_by:
            df = df.orderBy(*sort_by)
        path = self.current_path(name)
        if path is None:
            if self._landed_path(name) is None:
                return self.replace(name, df, partition_by)
            path = self._added_dir(name)
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path


def seed_store(spark: SparkSession, tables_dir: str, store: TableStore, names: list[str]) -> None:
    """Copy landed tables into ``store`` as the starting state of a job."""
    for name in names:
        store.replace(name, read_table(spark, tables_dir, name))

"""Keyed tables stored in parts, so that a change rewrites only the parts it touches.

A row belongs to the part that the hash of its key names.  Each write is a new
version of a :class:`~dimkit.sources.tables.TableStore` table that holds whole
parts only; of each part the newest complete version counts.  Nothing is
changed in place: a stopped write leaves every part as it was.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimkit.sources.tables import TableStore, child_dirs

PART = "_part"


class PartedTable:
    """The table ``name`` of ``store``, in ``parts`` parts by ``keys``.  A stored table keeps its number of parts."""

    def __init__(self, store: TableStore, name: str, schema: T.StructType, keys: Sequence[str], parts: int = 16):
        self.store, self.name, self.schema, self.keys, self.parts = store, name, schema, list(keys), parts

    def part(self) -> Column:
        """The part that a row belongs to."""
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.parts)).cast("int")

    def folders(self) -> dict[int, str]:
        """Where each stored part lies now."""
        found = {}
        for version in self.store.complete_versions(self.name):
            for folder in child_dirs(self.store.spark, version):
                found[int(folder.removeprefix(f"{PART}="))] = f"{version}/{folder}"
        return found

    def read(self, parts: Iterable[int] | None = None) -> DataFrame:
        """The table, or some parts of it."""
        folders = self.folders()
        wanted = [folders[p] for p in (sorted(folders) if parts is None else parts) if p in folders]
        if not wanted:
            return self.store.spark.createDataFrame([], self.schema)
        return self.store.spark.read.schema(self.schema).parquet(*wanted)

    def write(self, rows: DataFrame) -> None:
        """Replace the parts that ``rows`` belong to by these rows."""
        self.store.replace(self.name, rows.withColumn(PART, self.part()).repartition(PART), [PART])

    def touched(self, rows: DataFrame) -> list[int]:
        """The parts that ``rows`` belong to: at most the number of parts."""
        return sorted(r[0] for r in rows.select(self.part()).distinct().collect())

    def prune(self) -> None:
        """Delete what this run wrote and has replaced since, but for the latest two writes."""
        self.store.prune_own_versions(self.name, needed={folder.rsplit("/", 1)[0] for folder in self.folders().values()})

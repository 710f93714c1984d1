"""Table contracts: declared columns, NOT NULL, length limits and keys.

Parquet tables cannot enforce the constraints a warehouse declares in DDL,
so :func:`conform` shapes a DataFrame to its declaration and
:func:`violations` reports each broken rule as data, one row per offending
key and rule, for the error log or a load report.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import date
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    data_type: T.DataType
    not_null: bool = False
    max_length: int | None = None
    default: Any = None


@dataclass(frozen=True)
class TableContract:
    columns: Sequence[ColumnSpec]
    key: Sequence[str] = field(default_factory=tuple)

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.data_type, not c.not_null) for c in self.columns])


def conform(df: DataFrame, contract: TableContract) -> DataFrame:
    """Columns in declared order and types; omitted columns take their default
    (NULL unless the contract names one).

    Casts use ``try_cast`` so a bad value becomes NULL instead of failing the
    job under ANSI mode; :func:`failed_casts` reports such values.
    """
    cols = []
    for spec in contract.columns:
        if spec.name in df.columns:
            source = F.col(spec.name)
            cols.append(source.try_cast(spec.data_type).alias(spec.name)
                        if df.schema[spec.name].dataType != spec.data_type else source)
        else:
            cols.append(F.lit(spec.default).cast(spec.data_type).alias(spec.name))
    return df.select(*cols)


def failed_casts(df: DataFrame, contract: TableContract, report_key: str) -> DataFrame:
    """One row per distinct (``report_key``, ``bad_value:<column>``) where ``df``,
    not conformed yet, holds a value that its declared type cannot take."""
    changed = [c for c in contract.columns if c.name in df.columns and df.schema[c.name].dataType != c.data_type]
    checks = [F.when(F.col(c.name).isNotNull() & F.col(c.name).try_cast(c.data_type).isNull(), F.lit(f"bad_value:{c.name}"))
              for c in changed]
    found = F.array(*checks) if checks else F.array().cast("array<string>")
    return df.select(report_key, F.explode(F.filter(found, lambda x: x.isNotNull())).alias("rule")).distinct()


_PRESENT = {"string": "", "boolean": False, "date": date(1900, 1, 1), "smallint": 0, "int": 0, "bigint": 0, "double": 0.0}


def require_values(df: DataFrame) -> DataFrame:
    """``df``, failing the job that reads it if any value is NULL.

    Columns of the types in ``_PRESENT`` end with a value that is never used, which tells Spark that they hold no NULL,
    so that tables written from them declare it.
    """
    def required(c: str):
        kind = df.schema[c].dataType
        checks = [F.col(c), F.raise_error(F.lit(f"{c} must not be NULL")).cast(kind)]
        if kind.simpleString() in _PRESENT:
            checks.append(F.lit(_PRESENT[kind.simpleString()]).cast(kind))
        return F.coalesce(*checks).alias(c)

    return df.select(*map(required, df.columns))


def violations(df: DataFrame, contract: TableContract, report_key: str) -> DataFrame:
    """One row per distinct (``report_key``, rule) broken.

    Rules are ``not_null:<column>``, ``too_long:<column>`` (Unicode characters,
    blanks included; NULL never too long) and ``duplicate_key`` when the
    contract's key occurs in more than one row, exact repeats included.
    """
    checks = []
    for spec in contract.columns:
        if spec.not_null:
            checks.append(F.when(F.col(spec.name).isNull(), F.lit(f"not_null:{spec.name}")))
        if spec.max_length is not None:
            checks.append(F.when(F.char_length(spec.name) > spec.max_length, F.lit(f"too_long:{spec.name}")))
    parts = []
    if checks:
        broken = F.filter(F.array(*checks), lambda x: x.isNotNull())
        parts.append(df.select(F.col(report_key), F.explode(broken).alias("rule")))
    if contract.key:
        key = list(contract.key)
        dup = (df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
                 .select(F.col(report_key), F.lit("duplicate_key").alias("rule")))
        parts.append(dup)
    if not parts:
        return df.sparkSession.createDataFrame([], T.StructType([df.schema[report_key], T.StructField("rule", T.StringType())]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()

"""Keyed table maintenance: latest version per key, upserts and lookups.

Each operator returns the new state of the target table as a lazy DataFrame;
writing it is the caller's job.  Picking a winner per key is a ``groupBy``
with ``max(struct(order..., values...))``: a hash aggregate with map-side
partial aggregation, so a key holding a third of all rows is reduced to one
row per map task before the shuffle instead of being sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class KeyViolation(ValueError):
    """Raised when a merge source repeats a key or has a NULL key."""


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                   columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order_by`` values (NULL lowest).

    Returns ``keys`` followed by ``columns`` (default: every other column).
    Exact copies of a row tie with themselves, so repeated landings are harmless.
    """
    keys, order_by = list(keys), list(order_by)
    if columns is None:
        columns = [c for c in df.columns if c not in keys]
    rest = [c for c in columns if c not in order_by and c not in keys]
    packed = F.struct(*[F.col(c) for c in order_by], *[F.col(c) for c in rest])
    winners = df.groupBy(*keys).agg(F.max(packed).alias("_winner"))
    return winners.select(*keys, *[F.col(f"_winner.{c}").alias(c) for c in columns if c not in keys])


def check_unique_keys(source: DataFrame, keys: Sequence[str]) -> None:
    """Raise :class:`KeyViolation` if ``source`` repeats a key or has a NULL key."""
    keys = list(keys)
    null_key = F.greatest(*[F.col(k).isNull() for k in keys]) if len(keys) > 1 else F.col(keys[0]).isNull()
    counts = source.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    bad = counts.where((F.col("n") > 1) | null_key).limit(1).collect()
    if bad:
        raise KeyViolation(f"merge source has a repeated or NULL key: {bad[0].asDict()}")


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str],
           update_columns: Sequence[str] | None = None, check: bool = True) -> DataFrame:
    """Type-1 merge: matched rows take the source's ``update_columns`` (default:
    every non-key column), NULLs included; new keys are inserted with the
    source's values (columns the source lacks are NULL); nothing is deleted."""
    keys = list(keys)
    if check:
        check_unique_keys(source, keys)
    values = [c for c in target.columns if c not in keys]
    update = set(values if update_columns is None else update_columns)
    t = target.select(*keys, *[F.col(c).alias(f"_t_{c}") for c in values], F.lit(True).alias("_in_t"))
    s_vals = [c for c in values if c in source.columns]
    s = source.select(*keys, *[F.col(c).alias(f"_s_{c}") for c in s_vals], F.lit(True).alias("_in_s"))
    joined = t.join(s, keys, "full_outer")
    out = []
    for c in values:
        from_source = F.col(f"_s_{c}") if c in s_vals else F.lit(None).cast(target.schema[c].dataType)
        if c in update:
            out.append(F.when(F.col("_in_s"), from_source).otherwise(F.col(f"_t_{c}")).alias(c))
        else:
            out.append(F.when(F.col("_in_t"), F.col(f"_t_{c}")).otherwise(from_source).alias(c))
    return joined.select(*keys, *out).select(*target.columns)


def update_changed(target: DataFrame, source: DataFrame, keys: Sequence[str], columns: Sequence[str],
                   check: bool = True) -> DataFrame:
    """Update only ``columns`` of matched rows where the values differ under SQL
    ``<>``: a NULL on either side is never a difference.  No inserts."""
    keys = list(keys)
    if check:
        check_unique_keys(source, keys)
    s = source.select(*keys, *[F.col(c).alias(f"_s_{c}") for c in columns])
    joined = target.join(s, keys, "left")
    out = [
        F.when(F.col(c) != F.col(f"_s_{c}"), F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c) if c in columns else F.col(c)
        for c in target.columns
    ]
    return joined.select(*out)


def missing_rows(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Source rows whose key is absent from the target, shaped like the target
    (columns the source lacks are NULL)."""
    fill = [F.col(c) if c in source.columns else F.lit(None).cast(target.schema[c].dataType).alias(c)
            for c in target.columns]
    return source.join(target.select(*keys), list(keys), "left_anti").select(*fill)


def insert_missing(target: DataFrame, source: DataFrame, keys: Sequence[str], check: bool = True) -> DataFrame:
    """Append source rows whose key is absent from the target; existing rows
    are left alone."""
    keys = list(keys)
    if check:
        check_unique_keys(source, keys)
    return target.unionByName(missing_rows(target, source, keys))


def extend_lookup(lookup: DataFrame, df: DataFrame, col: str, lookup_col: str | None = None) -> DataFrame:
    """Add to a one-column lookup the distinct non-NULL values of ``df[col]`` it lacks."""
    name = lookup_col or lookup.columns[0]
    values = df.select(F.col(col).alias(name)).where(F.col(name).isNotNull()).distinct()
    return lookup.select(name).unionByName(values.join(lookup.select(name), name, "left_anti"))

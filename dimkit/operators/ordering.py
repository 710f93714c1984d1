"""Order-dependent operators that stay distributed.

* :func:`assign_sequence` numbers rows 1..n in a total order without a
  single-partition window: rows are range-partitioned on the order (Spark
  samples the keys, so a burst of equal timestamps still spreads when the
  order has a tie-breaker), numbered within each partition, and shifted by the
  row counts of the earlier partitions, a table with one row per partition.
* :func:`with_next_in_order` finds each row's successor with a window per
  day and a second window over the first row of each day, whose size is
  bounded by the number of calendar days covered, not by the data.
* :func:`attach_asof` stamps events with the latest mark at or before them
  by joining on the event's day against mark intervals expanded per day; AQE
  picks broadcast or sort-merge from runtime sizes and splits skewed days.
  Where some day has many marks, both sides are sorted together instead, in
  slices of time that Spark cuts at quantiles.
* :func:`attach_latest_per_key` does the same among the marks of the event's
  own key, splitting a key that holds much of the data over slices of time.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimkit.sources.tables import shared_dir

PARTITION_SHIFT = 1 << 33  # monotonically_increasing_id keeps the row number in the low 33 bits
#: Rows that one task sorts and numbers, about.
SEQUENCE_ROWS = 1 << 17
#: Marks in a day up to which each event is compared with those of its day.
MARKS_PER_DAY = 256


def assign_sequence(df: DataFrame, order_by: Sequence[str | Column], first: int, name: str,
                    num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` = first, first+1, ... following ``order_by`` (ascending).

    The rows are stored once in the shared checkpoint folder, where they are
    counted and sampled, so ``df`` is worked out a single time.  The numbered
    rows are checkpointed too, which fixes the ids once assigned, even if
    executors are lost and stages rerun.
    """
    shared_dir(df.sparkSession)  # make sure a reliable checkpoint folder is registered
    df = df.checkpoint()
    parts = num_partitions or max(1, -(-df.count() // SEQUENCE_ROWS))
    ranged = df.repartitionByRange(parts, *order_by).sortWithinPartitions(*order_by)
    tagged = ranged.select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mono")
    ).checkpoint(eager=True)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    position = F.col("_mono") - F.col("_part").cast("long") * F.lit(PARTITION_SHIFT)
    # one row per partition: a size bounded by the partition count
    return tagged.join(F.broadcast(offsets), "_part").select(
        *df.columns, (F.lit(first) + F.col("_before") + position).cast("long").alias(name)
    )


def with_next_in_order(df: DataFrame, order_by: Sequence[str], carry: Sequence[str], bucket: Column,
                       prefix: str = "next_", keys: Sequence[str] = ()) -> DataFrame:
    """Add ``prefix + c`` for each column in ``order_by`` and ``carry``: the
    values of the following row in ``order_by`` order (NULL for the last row).
    With ``keys``, which may not be NULL, the following row of the same keys.

    ``bucket`` must be non-decreasing in that order (for example the date of
    the first order column); rows are windowed per bucket, and a bucket's last
    row takes the first row of the next non-empty bucket.
    """
    fields = list(dict.fromkeys([*order_by, *carry]))
    packed = F.struct(*[F.col(c) for c in fields])
    b = df.withColumn("_bucket", bucket)
    within = Window.partitionBy(*keys, "_bucket").orderBy(*order_by)
    with_lead = b.withColumn("_next", F.lead(packed).over(within))
    heads = b.groupBy(*keys, "_bucket").agg(F.min(packed).alias("_head"))
    across = Window.partitionBy(*keys).orderBy("_bucket")
    next_heads = heads.select(*keys, "_bucket", F.lead("_head").over(across).alias("_next_head"))
    joined = with_lead.join(next_heads, [*keys, "_bucket"], "left")
    nxt = F.coalesce(F.col("_next"), F.col("_next_head"))
    return joined.select(*df.columns, *[nxt[c].alias(f"{prefix}{c}") for c in fields])


def mark_intervals(marks: DataFrame, time_col: str, value_col: str) -> DataFrame:
    """[start, next start) intervals from marks; tied marks keep the greatest value."""
    collapsed = marks.where(F.col(time_col).isNotNull()).groupBy(F.col(time_col).alias("_start")).agg(
        F.max(value_col).alias("_value"))
    nexts = with_next_in_order(collapsed, ["_start"], [], F.to_date("_start"))
    return nexts.select("_start", F.col("next__start").alias("_end"), "_value")


def attach_asof(events: DataFrame, ts_col: str, marks: DataFrame, time_col: str, value_col: str,
                out_col: str, last_day: date | None = None, marks_per_day: int = MARKS_PER_DAY) -> DataFrame:
    """Add ``out_col``: the ``value_col`` of the latest mark with time <= the
    event's ``ts_col`` (ties on time to the greatest value); NULL when none.
    ``last_day`` is the last day of any event, found by a pass over them if not given.

    Every event row is kept exactly once.  No event is compared with more than
    ``marks_per_day`` marks: if a day has more, see :func:`attach_asof_sorted`.
    """
    busiest = marks.groupBy(F.to_date(time_col)).count().agg(F.max("count")).first()[0] or 0
    if busiest > marks_per_day:
        return attach_asof_sorted(events, ts_col, marks, time_col, value_col, out_col)
    return _attach_asof_by_day(events, ts_col, marks, time_col, value_col, out_col, last_day)


def attach_asof_sorted(events: DataFrame, ts_col: str, marks: DataFrame, time_col: str, value_col: str,
                       out_col: str) -> DataFrame:
    """What :func:`attach_asof` adds, for any number of marks and events a day.

    Events and marks are sorted together by time, marks first, and cut into
    slices of like size; a burst in one instant is cut too.  The latest mark is
    a running maximum within a slice, or the last one of the slices before.
    """
    shared_dir(events.sparkSession)
    order = ["_t", "_event", "_tie"]
    timed = events.select("*", F.col(ts_col).alias("_t"), F.lit(True).alias("_event"), F.xxhash64(*events.columns).alias("_tie"))
    time, value = F.col(time_col), F.col(value_col)
    marked = marks.where(time.isNotNull()).select(time.alias("_t"), F.lit(False).alias("_event"), F.xxhash64(time, value).alias("_tie"),
                                                  F.struct(time.alias("time"), value.alias("value")).alias("_mark"))
    both = timed.unionByName(marked, allowMissingColumns=True).repartitionByRange(*order)
    both = both.withColumn("_slice", F.spark_partition_id()).checkpoint()  # the cuts are drawn once
    so_far = Window.partitionBy("_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = both.groupBy("_slice").agg(F.max("_mark").alias("_last")).select("_slice", F.max("_last").over(earlier).alias("_before"))
    latest = F.coalesce("_here", "_before")["value"]
    stamped = both.withColumn("_here", F.max("_mark").over(so_far)).where("_event")
    # one row per slice: a size bounded by the number of partitions
    return stamped.join(F.broadcast(carried), "_slice").select(*events.columns, latest.alias(out_col))


def _attach_asof_by_day(events: DataFrame, ts_col: str, marks: DataFrame, time_col: str, value_col: str,
                        out_col: str, last_day: date | None) -> DataFrame:
    """Join on the event's day and a range condition, against mark intervals with one row per day they cover."""
    intervals = mark_intervals(marks, time_col, value_col)
    horizon = last_day or events.agg(F.max(F.to_date(ts_col)).alias("h")).first()["h"]
    until = F.coalesce(F.to_date("_end"), F.lit(horizon).cast("date"), F.to_date("_start"))
    until = F.greatest(F.to_date("_start"), until)
    per_day = intervals.select(
        F.explode(F.sequence(F.to_date("_start"), until)).alias("_iday"), "_start", "_end", "_value"
    )
    ev = events.withColumn("_eday", F.to_date(ts_col))
    ts = F.col(ts_col)
    cond = (
        (F.col("_eday") == F.col("_iday"))
        & (ts >= F.col("_start"))
        & (F.col("_end").isNull() | (ts < F.col("_end")))
    )
    return ev.join(per_day, cond, "left").select(*events.columns, F.col("_value").alias(out_col))


DAY_MS = 86_400_000


def attach_latest_per_key(events: DataFrame, marks: DataFrame, keys: Sequence[str], ts_col: str, mark_col: str,
                          out_col: str, slice_width: int = DAY_MS) -> DataFrame:
    """Add ``out_col``: the greatest ``mark_col`` at or before the event's
    ``ts_col`` among the marks with the same ``keys``; NULL when there is none,
    or when a key or ``ts_col`` is NULL.  Both times are whole numbers.

    Events and marks of a key are ordered within slices of time, each of which
    also takes the last mark of the slices before it.  A key with a large share
    of all rows is thus spread over as many tasks as it has slices.
    """
    keys = list(keys)
    # events without a time match nothing; their hash spreads them
    untimed = F.lit(1 << 60) + F.pmod(F.xxhash64(*events.columns), F.lit(1024))
    rows = events.select("*", F.col(ts_col).alias("_t"), F.lit(None).cast("long").alias("_mark"), F.lit(True).alias("_event"))
    rows = rows.withColumn("_slice", F.coalesce(F.floor(F.col("_t") / F.lit(slice_width)), untimed))
    marked = marks.select(*keys, F.col(mark_col).alias("_t"), F.col(mark_col).alias("_mark"), F.lit(False).alias("_event"),
                          F.floor(F.col(mark_col) / F.lit(slice_width)).alias("_slice"))
    both = rows.unionByName(marked, allowMissingColumns=True)
    within = Window.partitionBy(*keys, "_slice").orderBy("_t").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    stamped = both.withColumn("_here", F.max("_mark").over(within)).where("_event")
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = both.groupBy(*keys, "_slice").agg(F.max("_mark").alias("_last")).select(
        *keys, "_slice", F.max("_last").over(earlier).alias("_before"))
    latest = F.when(F.col("_t").isNotNull(), F.coalesce("_here", "_before"))
    return stamped.join(carried, [*keys, "_slice"], "left").select(*events.columns, latest.alias(out_col))

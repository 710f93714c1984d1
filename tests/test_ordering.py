"""Distributed ordering operators against brute-force Python on random input."""

from __future__ import annotations

import bisect
import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dimkit.operators.ordering import assign_sequence, attach_asof, attach_asof_sorted, with_next_in_order

BASE = dt.datetime(2024, 1, 1)
# instants over a few days with many exact ties
INSTANTS = st.integers(min_value=0, max_value=4 * 24 * 6).map(lambda k: BASE + dt.timedelta(minutes=10 * k))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(INSTANTS, st.integers(min_value=0, max_value=30)), min_size=0, max_size=80),
       st.integers(min_value=1, max_value=9))
def test_assign_sequence_matches_sorted_enumeration(spark, rows, parts):
    df = spark.createDataFrame(rows, "ts timestamp_ntz, k long")
    got = sorted(((r.seq, r.ts, r.k) for r in assign_sequence(df, ["ts", "k"], 11, "seq", parts).collect()))
    assert [seq for seq, _, _ in got] == list(range(11, 11 + len(rows)))
    assert [(ts, k) for _, ts, k in got] == sorted(rows)


def test_numbering_spreads_rows_over_tasks(spark):
    numbered = assign_sequence(spark.range(300_000), [F.col("id").desc()], 1, "seq")
    assert numbered.where("seq + id != 300000").count() == 0
    sizes = [r["count"] for r in numbered.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) > 1 and max(sizes) < 200_000


@settings(max_examples=15, deadline=None)
@given(st.sets(st.tuples(INSTANTS, st.integers(min_value=0, max_value=5)), max_size=60))
def test_next_in_order_matches_python(spark, rows):
    rows = sorted(rows)
    df = spark.createDataFrame(rows, "ts timestamp_ntz, k long")
    got = {(r.ts, r.k): (r.next_ts, r.next_k)
           for r in with_next_in_order(df, ["ts", "k"], [], F.to_date("ts")).collect()}
    expected = {rows[i]: (rows[i + 1] if i + 1 < len(rows) else (None, None)) for i in range(len(rows))}
    assert got == expected


@pytest.mark.parametrize("attach", [attach_asof, attach_asof_sorted])
@settings(max_examples=10, deadline=None)
@given(marks=st.lists(st.tuples(INSTANTS, st.sampled_from(["a", "b", "c", "d"])), max_size=25),
       events=st.lists(st.one_of(st.none(), INSTANTS), max_size=40))
def test_asof_matches_brute_force(spark, attach, marks, events):
    mark_df = spark.createDataFrame(marks, "t timestamp_ntz, v string")
    event_rows = list(enumerate(events))
    event_df = spark.createDataFrame(event_rows, "id long, ts timestamp_ntz")
    got = sorted((r.id, r.v) for r in attach(event_df, "ts", mark_df, "t", "v", "v").collect())

    def latest(ts):
        if ts is None:
            return None
        before = [(t, v) for t, v in marks if t <= ts]
        return max(before)[1] if before else None

    assert got == sorted((i, latest(ts)) for i, ts in event_rows)


def test_a_day_of_many_marks_and_a_burst_of_events_is_split(spark):
    marks = [(BASE + dt.timedelta(seconds=i * 7 % 86_400, microseconds=i % 3), f"b{i:05}") for i in range(10_000)]
    events = [(i, BASE + dt.timedelta(seconds=40_000 if i % 2 else i * 11 % 86_400)) for i in range(20_000)]
    stamped = attach_asof(spark.createDataFrame(events, "id long, ts timestamp_ntz"), "ts",
                          spark.createDataFrame(marks, "t timestamp_ntz, v string"), "t", "v", "v")
    found = {r.id: r.v for r in stamped.collect()}
    order = sorted(marks)
    times = [t for t, _ in order]
    assert found == {i: order[at - 1][1] if (at := bisect.bisect_right(times, ts)) else None for i, ts in events}

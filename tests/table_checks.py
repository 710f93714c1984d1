"""Helpers of the tests: the test tables, DuckDB views over them, and comparison of results."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float) and math.isnan(value):
        return ("nan",)
    return value


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(actual, expected, rel=1e-9, abs_tol=1e-6):
    """Compare two row multisets, floats within tolerance."""
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_sort_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_), (ra, re_)
        for va, ve in zip(ra, re_):
            if isinstance(va, float) or isinstance(ve, float):
                assert va is not None and ve is not None and math.isclose(va, ve, rel_tol=rel, abs_tol=abs_tol), (ra, re_)
            else:
                assert va == ve, (ra, re_)


def compare_with_sql(df, con, sql, rel=1e-9):
    actual = [tuple(r) for r in df.collect()]
    expected = con.execute(sql).fetchall()
    assert_same_rows(actual, expected, rel=rel)
    return actual

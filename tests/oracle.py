"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

from tests.conftest import TABLES


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _key(v):
    if isinstance(v, float):
        return ("f", "nan" if math.isnan(v) else f"{v:.4g}")
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_key(x) for x in v))
    return ("v", repr(v))


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_rows_equal(got, want, rel: float = 1e-9):
    got = sorted((tuple(r) for r in got), key=lambda r: tuple(_key(v) for v in r))
    want = sorted((tuple(r) for r in want), key=lambda r: tuple(_key(v) for v in r))
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(_close(x, y, rel) for x, y in zip(g, w)), (g, w)


def assert_same(spark_df, con, sql: str, rel: float = 1e-9):
    assert_rows_equal([tuple(r) for r in spark_df.collect()], con.execute(sql).fetchall(), rel)

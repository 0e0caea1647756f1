"""Operators on small hand-built frames, compared with brute-force Python answers."""

from __future__ import annotations

import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import stats
from quarry.operators.cleaning import drop_duplicate_rows, latest_per_key
from quarry.operators.relational import join_on_any


def interp(values, p):
    v = sorted(values)
    pos = p * (len(v) - 1)
    lo, hi = int(np.floor(pos)), int(np.ceil(pos))
    return v[lo] + (pos - lo) * (v[hi] - v[lo])


def test_medians_small_cases(spark):
    rows = [("a", 1.0), ("a", 2.0), ("a", 3.0), ("a", 10.0), ("b", 5.0), ("c", 2.0), ("c", 2.0), ("c", 9.0),
            ("d", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r["median"] for r in stats.group_median(df, ["g"], "v").collect()}
    assert got == {"a": 2.5, "b": 5.0, "c": 2.0}


def test_quantiles_exact_on_a_large_skewed_group(spark):
    # One group far above the whole-ranking limit, with heavy ties, plus small groups.
    rng = random.Random(3)
    rows = [("hot", float(rng.choice([0, 0, 0, 1, 2, 3]) * 1000 + rng.randint(0, 50))) for _ in range(60_000)]
    rows += [("small", float(x)) for x in [4, 1, 3]]
    df = spark.createDataFrame(rows, "g string, v double").repartition(8)
    got = {r["g"]: r for r in stats.group_quantiles(df, ["g"], "v", {"q1": 0.25, "m": 0.5, "q3": 0.75},
                                                    small_group=1000).collect()}
    for g in ("hot", "small"):
        vals = [v for k, v in rows if k == g]
        assert got[g]["rows"] == len(vals)
        for name, p in (("q1", 0.25), ("m", 0.5), ("q3", 0.75)):
            assert got[g][name] == pytest.approx(interp(vals, p))


def test_box_stats_whiskers(spark):
    vals = [1.0, 2.0, 3.0, 4.0, 100.0]
    df = spark.createDataFrame([("x", v) for v in vals], "g string, v double")
    r = stats.box_stats(df, ["g"], "v").first()
    assert (r["q1"], r["median"], r["q3"]) == (2.0, 3.0, 4.0)
    assert (r["low_whisker"], r["high_whisker"], r["outliers"]) == (1.0, 4.0, 1)


def test_histogram_edges_and_constant(spark):
    df = spark.createDataFrame([(v,) for v in [0.0, 1.0, 2.0, 3.0, 4.0]], "y double")
    got = [(r["bin"], r["titles"]) for r in stats.histogram(df, "y", 4).orderBy("bin").collect()]
    assert got == [(1, 1), (2, 1), (3, 1), (4, 2)]
    const = spark.createDataFrame([(7.0,), (7.0,)], "y double")
    got = [(r["bin"], r["titles"]) for r in stats.histogram(const, "y", 4).orderBy("bin").collect()]
    assert got == [(1, 2), (2, 0), (3, 0), (4, 0)]


def test_correlation_skips_incomplete_pairs_and_constants(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, None, 5.0), (3.0, 6.0, 5.0), (4.0, 8.1, 5.0)],
                               "a double, b double, c double")
    got = {(r["col_a"], r["col_b"]): r["correlation"] for r in stats.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert got[("a", "a")] == 1.0 and got[("a", "c")] is None and got[("c", "c")] is None
    assert got[("a", "b")] == pytest.approx(np.corrcoef([1, 3, 4], [2, 6, 8.1])[0, 1])


def test_latest_per_key_and_dedupe(spark):
    df = spark.createDataFrame([(1, 10, "a"), (1, 20, "b"), (2, 5, None), (2, 5, "z")], "k long, t int, x string")
    got = sorted(tuple(r) for r in latest_per_key(df, "k", "t").collect())
    assert got == [(1, 20, "b"), (2, 5, "z")]
    dup = spark.createDataFrame([(3, "a", None), (1, "a", None), (2, "b", 1)], "r long, x string, y int")
    assert sorted(tuple(r) for r in drop_duplicate_rows(dup, ["x", "y"], "r").collect()) == [(1, "a", None), (2, "b", 1)]


def test_or_join_matches_once(spark):
    left = spark.createDataFrame([(1, 1), (1, 2), (3, 4)], "a int, b int")
    right = spark.createDataFrame([(1, "one"), (2, "two")], "id int, name string")
    got = sorted(tuple(r) for r in join_on_any(left, right, ["a", "b"], "id").collect())
    assert got == [(1, 1, 1, "one"), (1, 2, 1, "one"), (1, 2, 2, "two")]


def test_statistics_module_median_agrees_with_python(spark):
    rng = random.Random(11)
    rows = [(rng.choice("abc"), float(rng.randint(0, 30))) for _ in range(500)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r["median"] for r in stats.group_median(df, ["g"], "v").collect()}
    for g in "abc":
        assert got[g] == statistics.median([v for k, v in rows if k == g])

"""Profiling and summary statistics: quantiles, box statistics, moments, histograms, matrices."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.cleaning import is_missing
from quarry.operators.ordering import total_before
from quarry.session import checkpoint_root

# Groups up to this many values are ranked whole; larger ones only inside a narrow value band.
SMALL_GROUP = 20_000
# Rows of a table of groups that may be broadcast.
BROADCAST_GROUPS = 200_000


def _present(col: Column) -> Column:
    return col.isNotNull() & ~F.isnan(col)


def join_groups(data: DataFrame, groups: DataFrame, by: Sequence[str], how: str = "inner") -> DataFrame:
    """Join rows to a table of their groups without shuffling the rows by group.

    The group table is written first and its rows are counted; up to ``BROADCAST_GROUPS`` it is sent to
    every task.  A larger one has no group that matters much, or adaptive execution splits it.
    """
    checkpoint_root(data.sparkSession)
    groups = groups.checkpoint()
    return data.join(F.broadcast(groups) if groups.count() <= BROADCAST_GROUPS else groups, list(by), how)


def group_quantiles(df: DataFrame, by: Sequence[str], value: str, probs: Mapping[str, float],
                    accuracy: int = 10_000, small_group: int = SMALL_GROUP) -> DataFrame:
    """Exact quantiles per group, linearly interpolated at position ``p * (n - 1)`` of the sorted values.

    ``p = 0.5`` is the usual median (even counts average the two middle values).  Returns the
    ``by`` columns, ``rows`` (the group's count of present values) and one column per name in
    ``probs``.  Groups without present values give no row.

    No group is ever sorted whole in one task.  A first pass keeps a mergeable quantile sketch
    per group (rank error at most ``n / accuracy``); it brackets every wanted rank between two
    sampled values.  A second pass counts the rows below each bracket and the distinct values
    inside it, both aggregated map-side, and ranks only the values inside the bracket.  Groups of
    at most ``small_group`` values use an unbounded bracket, so they are ranked exactly too.  A
    bracket that missed its rank would raise an error instead of returning a wrong value.
    """
    by = list(by)
    names = list(probs)
    ps = [float(probs[n]) for n in names]
    err = 1.0 / accuracy
    margin = err + 3.0 / small_group
    data = df.select(*by, F.col(value).cast("double").alias("_v")).where(_present(F.col("_v")))

    lows = [max(p - margin, 0.0) for p in ps]
    highs = [min(p + margin, 1.0) for p in ps]
    stats = data.groupBy(*by).agg(
        F.count("*").alias("_n"),
        F.percentile_approx("_v", F.array(*[F.lit(x) for x in lows + highs]), accuracy).alias("_b"),
    )
    small = F.col("_n") <= small_group
    k = len(ps)
    targets = stats.select(*by, "_n", F.explode(F.array(*[
        F.struct(
            F.lit(i).alias("i"),
            F.when(small, F.lit(float("-inf"))).otherwise(F.col("_b")[i]).alias("lo"),
            F.when(small, F.lit(float("inf"))).otherwise(F.col("_b")[k + i]).alias("hi"),
            (F.lit(p) * (F.col("_n") - 1)).alias("pos"),
        ) for i, p in enumerate(ps)
    ])).alias("_t")).select(
        *by, "_n",
        F.col("_t.i").alias("_i"), F.col("_t.lo").alias("_lo"), F.col("_t.hi").alias("_hi"),
        (F.floor("_t.pos") + 1).alias("_r1"), (F.ceil("_t.pos") + 1).alias("_r2"),
        (F.col("_t.pos") - F.floor("_t.pos")).alias("_frac"),
    )

    keys = [*by, "_i", "_n", "_r1", "_r2", "_frac"]
    banded = (join_groups(data, targets, by)
              .where(F.col("_v") <= F.col("_hi"))
              .withColumn("_bv", F.when(F.col("_v") >= F.col("_lo"), F.col("_v")))
              .groupBy(*keys, "_bv").agg(F.count("*").alias("_c")))
    w = (Window.partitionBy(*by, "_i").orderBy(F.col("_bv").asc_nulls_first())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = banded.withColumn("_end", F.sum("_c").over(w)).withColumn("_start", F.col("_end") - F.col("_c") + 1)

    def at_rank(r: str) -> Column:
        hit = F.col("_bv").isNotNull() & (F.col("_start") <= F.col(r)) & (F.col(r) <= F.col("_end"))
        return F.max(F.when(hit, F.col("_bv")))

    picked = ranked.groupBy(*keys).agg(at_rank("_r1").alias("_v1"), at_rank("_r2").alias("_v2"))
    found = F.col("_v1").isNotNull() & F.col("_v2").isNotNull()
    interpolated = F.when(F.col("_frac") == 0, F.col("_v1")).otherwise(
        F.col("_v1") + F.col("_frac") * (F.col("_v2") - F.col("_v1")))
    picked = picked.withColumn("_q", F.when(found, interpolated).otherwise(
        F.raise_error(F.lit("quantile bracket missed its rank")).cast("double")))
    return picked.groupBy(*by).agg(
        F.max("_n").cast("long").alias("rows"),
        *[F.max(F.when(F.col("_i") == i, F.col("_q"))).alias(name) for i, name in enumerate(names)],
    )


def group_median(df: DataFrame, by: Sequence[str], value: str, name: str = "median") -> DataFrame:
    """Exact median per group (see :func:`group_quantiles`)."""
    return group_quantiles(df, by, value, {name: 0.5})


def box_stats(df: DataFrame, by: Sequence[str], value: str, whisker: float = 1.5) -> DataFrame:
    """Quartiles, whiskers and outlier counts per group, as drawn by a box plot.

    Whiskers reach the furthest values within ``whisker * IQR`` of the quartiles; outliers are
    the values beyond.  Two scans: exact quartiles, then one aggregate against the fences.
    """
    by = list(by)
    q = group_quantiles(df, by, value, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    fences = q.withColumn("_iqr", F.col("q3") - F.col("q1")).withColumns({
        "_lf": F.col("q1") - whisker * F.col("_iqr"),
        "_hf": F.col("q3") + whisker * F.col("_iqr"),
    })
    v = F.col(value).cast("double")
    data = df.select(*by, v.alias("_v")).where(_present(F.col("_v")))
    inside = (F.col("_v") >= F.col("_lf")) & (F.col("_v") <= F.col("_hf"))
    edges = join_groups(data, fences.select(*by, "_lf", "_hf"), by).groupBy(*by).agg(
        F.min(F.when(F.col("_v") >= F.col("_lf"), F.col("_v"))).alias("low_whisker"),
        F.max(F.when(F.col("_v") <= F.col("_hf"), F.col("_v"))).alias("high_whisker"),
        F.count(F.when(~inside, 1)).cast("long").alias("outliers"),
    )
    return q.join(edges, by).select(*by, "rows", "q1", "median", "q3", "low_whisker", "high_whisker", "outliers")


def missing_counts(df: DataFrame, cols: Sequence[str] | None = None, nan_is_missing: bool = False) -> DataFrame:
    """Missing values per column in one scan, as ``(column, missing)`` rows in column order."""
    cols = list(cols or df.columns)
    types = dict(df.dtypes)
    agg = df.agg(*[
        F.count_if(is_missing(c, types[c]) if nan_is_missing else F.col(c).isNull()).cast("long").alias(c)
        for c in cols
    ])
    return unpivot_row(agg, cols, "column", "missing")


def unpivot_row(df: DataFrame, cols: Sequence[str], name_col: str, value_col: str) -> DataFrame:
    """Turn the columns of a (typically one-row) frame into ``(name, value)`` rows."""
    pairs = F.array(*[F.struct(F.lit(c).alias("n"), F.col(c).alias("v")) for c in cols])
    return df.select(F.inline(pairs)).toDF(name_col, value_col)


def describe_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, min and max per column in one scan.

    Numeric columns get mean and deviation and numeric min/max; text columns get NULL moments
    and code-point min/max.  min and max are returned as text, so mixed columns share one schema.
    """
    types = dict(df.dtypes)
    numeric = {c for c in cols if types[c] in ("int", "bigint", "double", "float", "smallint", "tinyint")}
    exprs = []
    for c in cols:
        col = F.col(c)
        exprs += [
            F.count(col).cast("long").alias(f"{c}__count"),
            (F.avg(col) if c in numeric else F.lit(None).cast("double")).alias(f"{c}__mean"),
            (F.stddev_samp(col) if c in numeric else F.lit(None).cast("double")).alias(f"{c}__std"),
            F.min(col).cast("string").alias(f"{c}__min"),
            F.max(col).cast("string").alias(f"{c}__max"),
        ]
    row = df.agg(*exprs)
    rows = F.array(*[F.struct(
        F.lit(c).alias("column"), F.col(f"{c}__count").alias("count"), F.col(f"{c}__mean").alias("mean"),
        F.col(f"{c}__std").alias("stddev"), F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"),
    ) for c in cols])
    return row.select(F.inline(rows))


def numeric_summary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count, mean, sample deviation, min and max of numeric columns in one scan."""
    exprs = []
    for c in cols:
        col = F.col(c).cast("double")
        exprs += [F.count(col).cast("long").alias(f"{c}__n"), F.avg(col).alias(f"{c}__mean"),
                  F.stddev_samp(col).alias(f"{c}__std"), F.min(col).alias(f"{c}__min"), F.max(col).alias(f"{c}__max")]
    rows = F.array(*[F.struct(
        F.lit(c).alias("column"), F.col(f"{c}__n").alias("count"), F.col(f"{c}__mean").alias("mean"),
        F.col(f"{c}__std").alias("stddev"), F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"),
    ) for c in cols])
    return df.agg(*exprs).select(F.inline(rows))


def _pair_moments(a: str, b: str) -> tuple[Column, Column, Column, Column]:
    both = _present(F.col(a)) & _present(F.col(b))
    x = F.when(both, F.col(a).cast("double"))
    y = F.when(both, F.col(b).cast("double"))
    return F.covar_samp(x, y), F.stddev_samp(x), F.stddev_samp(y), F.count(x)


def covariance_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Sample covariance of every ordered column pair over pairwise-complete rows, in one scan."""
    cols = list(cols)
    exprs = []
    for a in cols:
        for b in cols:
            cov, _, _, n = _pair_moments(a, b)
            exprs.append(F.when(n >= 2, cov).alias(f"{a}__{b}"))
    rows = F.array(*[F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                              F.col(f"{a}__{b}").alias("covariance")) for a in cols for b in cols])
    return df.agg(*exprs).select(F.inline(rows))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair over pairwise-complete rows, in one scan.

    NULL for fewer than two complete pairs or a constant side; the diagonal is exactly 1 otherwise.
    """
    cols = list(cols)
    exprs = []
    for a in cols:
        for b in cols:
            cov, sa, sb, n = _pair_moments(a, b)
            ok = (n >= 2) & (sa > 0) & (sb > 0)
            r = F.lit(1.0) if a == b else F.try_divide(cov, sa * sb)
            exprs.append(F.when(ok, r).alias(f"{a}__{b}"))
    rows = F.array(*[F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                              F.col(f"{a}__{b}").alias("correlation")) for a in cols for b in cols])
    return df.agg(*exprs).select(F.inline(rows))


def pearson(x: Column, y: Column) -> tuple[Column, Column]:
    """(pairs, correlation) aggregate over rows where both sides are present; NULL if undefined."""
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x.cast("double")), F.when(both, y.cast("double"))
    n = F.count(xs)
    sx, sy = F.stddev_samp(xs), F.stddev_samp(ys)
    corr = F.when((n >= 2) & (sx > 0) & (sy > 0), F.try_divide(F.covar_samp(xs, ys), sx * sy))
    return n.cast("long"), corr


def equal_width_bin(value: Column, lo: Column, hi: Column, bins: int) -> Column:
    """1-based bin of ``value`` among ``bins`` equal-width bins from ``lo`` to ``hi``.

    Bin i holds ``edge(i-1) <= v < edge(i)`` with ``edge(i) = lo + i * (hi - lo) / bins``; the
    last bin also holds ``hi`` and a constant column falls in bin 1.  The arithmetic guess is
    corrected against the edges themselves, so values on an edge land where the edge says.
    """
    def edge(i: Column) -> Column:
        return lo + i.cast("double") * (hi - lo) / F.lit(float(bins))

    guess = F.floor((value - lo) * F.lit(float(bins)) / (hi - lo)).cast("int") + 1
    guess = F.least(F.greatest(guess, F.lit(1)), F.lit(bins))
    down = F.when((guess > 1) & (value < edge(guess - 1)), guess - 1).otherwise(guess)
    up = F.when((down < bins) & (value >= edge(down)), down + 1).otherwise(down)
    return F.when(hi == lo, F.lit(1)).when(value.isNotNull(), up)


def histogram(df: DataFrame, col: str, bins: int = 4, weights: Sequence[str] = ()) -> DataFrame:
    """Equal-width histogram over the column's own range, empty bins included.

    Returns ``bin, lower, upper, titles`` (row counts) plus the sum of each weight column.  The
    range is a one-row aggregate joined by broadcast; the bin list has ``bins`` rows.
    """
    spark = df.sparkSession
    v = F.col(col).cast("double")
    present = df.where(_present(v))
    bounds = present.agg(F.min(v).alias("_lo"), F.max(v).alias("_hi"))
    binned = present.crossJoin(F.broadcast(bounds)).withColumn(
        "bin", equal_width_bin(v, F.col("_lo"), F.col("_hi"), bins))
    counts = binned.groupBy("bin").agg(
        F.count("*").cast("long").alias("titles"),
        *[F.sum(F.col(w).cast("double")).alias(w) for w in weights])
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).crossJoin(F.broadcast(bounds))
    grid = grid.select("bin", (F.col("_lo") + (F.col("bin") - 1).cast("double") * (F.col("_hi") - F.col("_lo"))
                              / F.lit(float(bins))).alias("lower"),
                       F.when(F.col("bin") == bins, F.col("_hi")).otherwise(
                           F.col("_lo") + F.col("bin").cast("double") * (F.col("_hi") - F.col("_lo"))
                           / F.lit(float(bins))).alias("upper"))
    out = grid.join(counts, "bin", "left")
    return out.select("bin", "lower", "upper", F.coalesce("titles", F.lit(0)).cast("long").alias("titles"),
                      *[F.coalesce(F.col(w), F.lit(0.0)).alias(w) for w in weights]).where(
        F.col("lower").isNotNull())


def pair_density(df: DataFrame, cols: Sequence[str], bins: int = 10) -> DataFrame:
    """Row counts on a ``bins x bins`` grid for every unordered pair of columns, in one scan.

    Each column is cut over its own range as in :func:`histogram`; only non-empty cells appear.
    """
    cols = list(cols)
    bounds = df.agg(*[F.min(F.col(c).cast("double")).alias(f"_lo_{c}") for c in cols],
                    *[F.max(F.col(c).cast("double")).alias(f"_hi_{c}") for c in cols])
    binned = df.crossJoin(F.broadcast(bounds)).select(*[
        F.when(_present(F.col(c)), equal_width_bin(F.col(c).cast("double"), F.col(f"_lo_{c}"),
                                                   F.col(f"_hi_{c}"), bins)).alias(c) for c in cols])
    pairs = F.array(*[F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                               F.col(a).alias("bin_a"), F.col(b).alias("bin_b"))
                      for a, b in combinations(cols, 2)])
    cells = binned.select(F.inline(pairs)).where(F.col("bin_a").isNotNull() & F.col("bin_b").isNotNull())
    return cells.groupBy("col_a", "col_b", "bin_a", "bin_b").agg(F.count("*").cast("long").alias("rows"))


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Frequency of every value of each column, numbered per column from the most frequent.

    One scan: the columns are unpivoted and counted together; ties are ordered by value.  NULL
    values are not counted.
    """
    cells = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
                                        for c in cols])))
    counts = cells.where(F.col("value").isNotNull()).groupBy("column", "value").agg(
        F.count("*").cast("long").alias("rows"))
    w = Window.partitionBy("column").orderBy(F.col("rows").desc(), F.col("value").asc())
    return counts.withColumn("position", F.row_number().over(w))


def distribution_distances(first: DataFrame, second: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Largest difference between the shares of ``first`` and ``second`` with a value up to any number, per column.

    Returns ``(feature, distance, first_rows, second_rows)``; NULLs do not count, and a column without values in one
    of the frames has no row.  Each value weighs the size of the other frame, with a sign for its own, so one exact
    running total over the distinct values holds the difference.  A column's values spread over many tasks.
    """
    sizes = [frame.agg(*[F.count(c).alias(f"c{i}") for i, c in enumerate(cols)]).first() for frame in (first, second)]
    used = [(c, n, m) for c, n, m in zip(cols, *sizes) if n and m]

    def weighed(frame: DataFrame, weights: list[int]) -> DataFrame:
        return frame.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"),
                     F.lit(w).cast("decimal(38,0)").alias("weight")) for (c, _, _), w in zip(used, weights)])))

    names = first.sparkSession.createDataFrame(used, "feature string, first_rows long, second_rows long")
    if not used:
        return names.select("feature", F.lit(0.0).alias("distance"), "first_rows", "second_rows")
    values = weighed(first, [m for _, _, m in used]).unionByName(weighed(second, [-n for _, n, _ in used]))
    steps = values.where("value is not null").groupBy("feature", "value").agg(
        F.sum("weight").cast("decimal(38,0)").alias("weight"))
    gaps = total_before(steps, ["feature"], "value", "weight", "before").groupBy("feature").agg(
        F.max(F.abs(F.col("before") + F.col("weight"))).cast("double").alias("gap"))
    return gaps.join(F.broadcast(names), "feature").select(
        "feature", (F.col("gap") / F.col("first_rows") / F.col("second_rows")).alias("distance"), "first_rows", "second_rows")

"""Row cleaning: re-delivered copies, fills, imputation and duplicate removal."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """One row per ``key``: the one with the largest ``order_col``.

    Implemented as a ``max`` over a struct led by ``order_col``, which aggregates partially before
    the shuffle, so a key repeated across a large share of the rows is combined map-side instead
    of landing whole in one task.  Equal ``order_col`` values are broken by the remaining columns,
    which makes the survivor deterministic.
    """
    others = [c for c in df.columns if c not in (key, order_col)]
    picked = F.max(F.struct(F.col(order_col), *[F.col(c) for c in others])).alias("_row")
    return df.groupBy(key).agg(picked).select(key, *[F.col(f"_row.{c}").alias(c) for c in df.columns if c != key])


def fill_missing(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Per-column constant fills, typed per column (``coalesce`` keeps each column's type)."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in values.items()})


def is_missing(col_name: str, dtype: str) -> F.Column:
    """NULL, or NaN for floating columns."""
    col = F.col(col_name)
    if dtype in ("double", "float"):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def impute_mean(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace missing values (NULL or NaN) with the unrounded mean of the present values.

    The means form a one-row frame that is cross-joined by broadcast: its size is one row by
    construction.  Columns are cast to double first, as filling an integer column would truncate.
    """
    types = dict(df.dtypes)
    means = df.agg(*[F.avg(F.when(~is_missing(c, types[c]), F.col(c).cast("double"))).alias(f"_mean_{c}")
                     for c in cols])
    filled = df.crossJoin(F.broadcast(means))
    return filled.withColumns({
        c: F.when(is_missing(c, types[c]), F.col(f"_mean_{c}")).otherwise(F.col(c).cast("double"))
        for c in cols
    }).drop(*[f"_mean_{c}" for c in cols])


def drop_duplicate_rows(df: DataFrame, cols: Sequence[str], keep_min: str) -> DataFrame:
    """Keep one row of each set of rows equal on ``cols``: the one with the smallest ``keep_min``.

    Grouping treats NULL as equal to NULL.  ``min`` over a struct led by ``keep_min`` aggregates
    partially before the shuffle, so large sets of copies are combined map-side.
    """
    rest = [c for c in df.columns if c not in cols and c != keep_min]
    picked = F.min(F.struct(F.col(keep_min), *[F.col(c) for c in rest])).alias("_row")
    kept = df.groupBy(*cols).agg(picked)
    return kept.select(*[F.col(c) if c in cols else F.col(f"_row.{c}").alias(c) for c in df.columns])


def duplicate_count(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows, rows repeating an earlier equal row, and rows left after removing repeats."""
    groups = df.groupBy(*cols).count()
    return groups.agg(
        F.sum("count").cast("long").alias("rows_before"),
        F.sum(F.col("count") - 1).cast("long").alias("duplicates"),
        F.count("*").cast("long").alias("rows_after"),
    )

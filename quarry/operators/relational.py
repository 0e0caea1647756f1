"""Joins whose strategy depends on a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table, in rows, that is shipped whole to every task.
BROADCAST_ROW_LIMIT = 100_000


def lookup_join(df: DataFrame, lookup: DataFrame, on, how: str = "inner",
                max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join a fact frame to a lookup table, broadcasting the lookup only if its size is checked small.

    The row count of ``lookup`` is measured first; above ``max_rows`` the join is left to the
    planner (sort-merge or a runtime broadcast under adaptive execution).
    """
    if lookup.count() <= max_rows:
        return df.join(F.broadcast(lookup), on, how)
    return df.join(lookup, on, how)


def join_on_any(df: DataFrame, right: DataFrame, left_cols: list[str], right_col: str,
                how: str = "inner") -> DataFrame:
    """Join where any of ``left_cols`` equals ``right_col``; a row matching twice appears once.

    A literal ``a = id OR b = id`` condition plans as a nested-loop join; exploding the distinct
    candidate keys turns it into one hashed equi-join.
    """
    keyed = df.withColumn("_any_key", F.explode(F.array_distinct(F.array(*[F.col(c) for c in left_cols]))))
    return keyed.join(right, keyed["_any_key"] == right[right_col], how).drop("_any_key")

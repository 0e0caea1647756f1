"""Connected components of a link table, without collecting links or components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint_root


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For links ``(a, b)`` between long ids, every linked id with the smallest id it reaches.

    Returns ``(node, component)``.  Alternates the "large star" and "small star" steps of Kiveris et
    al. (2014): each step hangs the neighbours of a node under their smallest member, so the table
    never outgrows the links and a chain of n links needs O(log^2 n) steps.  Each step is
    checkpointed to the shared folder.
    """
    checkpoint_root(links.sparkSession)
    edges = _ordered(links.select("a", "b")).checkpoint()
    before = None
    while True:
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _hang(both, F.col("b") > F.col("a")).checkpoint()
        edges = _hang(edges, F.lit(True)).checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _ordered(edges: DataFrame) -> DataFrame:
    """Each link once, from the larger to the smaller id."""
    return edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _hang(edges: DataFrame, moved) -> DataFrame:
    """Link the ``moved`` neighbours of each ``a``, and ``a`` itself, to its smallest neighbour."""
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    hung = edges.filter(moved).join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _ordered(hung.union(least.select("a", F.col("m").alias("b"))))

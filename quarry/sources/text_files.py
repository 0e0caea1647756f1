"""Plain text files as tables whose rows keep their place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.relational import lookup_join
from quarry.session import checkpoint_root

#: Bits of a line's id that hold its number; the bits above hold the file's place among all files.
LINE_BITS = 40


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of UTF-8 text files as ``(doc_id, file, line, text)``, empty and repeated lines included.

    Only a newline ends a line; all else stays as it is (but for a byte-order mark at the start of a file).  ``line``
    counts from 1 in each file.  ``doc_id`` is made of the file's place in the order of paths and of the line, so it is
    the same however Spark cuts the files into pieces.  Large files are read by many tasks: lines are numbered within
    their piece, and the sizes of the pieces before it are added.
    """
    checkpoint_root(spark)
    # Written once: a second reading could cut the files elsewhere.
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("at"),
        F.col("value").alias("text")).checkpoint()
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each piece of a file, so few even for a very large corpus.
    blocks = lines.groupBy("path", "block").agg(F.min("at").alias("first"), F.count("*").alias("size")).select(
        "path", "block", (F.coalesce(F.sum("size").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"),
        (F.dense_rank().over(Window.orderBy("path")) - 1).cast("long").alias("place"))
    line = F.col("at") + F.col("shift")
    return lookup_join(lines, blocks, ["path", "block"]).select(
        (F.shiftleft("place", LINE_BITS) + line).alias("doc_id"), "file", line.alias("line"), "text")

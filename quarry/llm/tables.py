"""Readers and staging shared by the training-data operators."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import scratch_path
from quarry.sources.tables import table_path


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored Parquet table of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Cuts the lineage: a lost executor costs no recomputation, and values that depend on the
    physical layout (row numbers, partition ids) stay what they were.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_by_key(df: DataFrame, name: str, key: str) -> DataFrame:
    """Like :func:`stage`, in buckets of ``key``, so that joins on ``key`` read ``df`` without shuffling it again.

    ``key`` and the order of the rows must be the same when a task is run again, as with rows read from files.
    """
    spark = df.sparkSession
    # As many buckets as a shuffle has partitions at least, since joins with fewer would be shuffled after all.
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), df.rdd.getNumPartitions())
    table = f"{name.replace('-', '_')}_{uuid.uuid4().hex}"
    (df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
     .option("path", scratch_path(spark, name)).saveAsTable(table))
    staged = spark.table(table)
    spark.sql(f"DROP TABLE `{table}`")  # only the catalog entry: the files stay, and so does the plan that reads them
    return staged


def packed(df: DataFrame) -> DataFrame:
    """All columns as the one struct ``row``, so that no name can clash with what an operator adds."""
    return df.select(F.struct(*(df[f"`{c}`"] for c in df.columns)).alias("row"))


def unpacked(df: DataFrame, *added: str) -> DataFrame:
    """The columns in ``row`` followed by those ``added``, which replace columns of the same name."""
    old = [F.col("row")[c].alias(c) for c in df.schema["row"].dataType.names if c not in added]
    return df.select(*old, *added)

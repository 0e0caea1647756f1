"""Vectors of whole documents from the vectors of their words, and the documents closest to each."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators._shipping import ship_by_value
from quarry.operators.vectors import approximate_neighbours, norm, unit_vectors
from quarry.session import checkpoint_root

ship_by_value(__name__)

#: Word vectors of up to this many bytes are sent to every task.
SENT_BYTES = 256 << 20


def _means(key: str, tokens: str, model):
    def run(batches):
        words, units = model.value
        index = pd.Index(words)
        for pdf in batches:
            means = []
            for found in map(index.get_indexer, pdf[tokens]):
                places, counts = np.unique(found[found >= 0], return_counts=True)
                means.append(counts @ units[places] / counts.sum() if len(places) else None)
            yield pd.DataFrame({key: pdf[key], "vector": means})
    return run


def document_vectors(docs: DataFrame, vectors: DataFrame, key: str, tokens: str = "tokens",
                     sent_bytes: int = SENT_BYTES) -> DataFrame:
    """``(key, vector)``: the mean unit vector of a document's tokens, every occurrence counted.

    Documents without a known word are left out.  ``key`` and the words of ``vectors`` must be unique.  The size of the
    word vectors is checked: up to ``sent_bytes`` they go to every task and no token is shuffled, beyond it documents'
    word counts are joined with them.
    """
    units = unit_vectors(vectors.select("word", "vector")).where("unit is not null").select("word", "unit")
    size = units.agg(F.sum(F.size("unit") * 8 + F.octet_length("word"))).first()[0] or 0
    if size > sent_bytes:
        counts = docs.select(key, F.explode(tokens).alias("word")).groupBy(key, "word").count()
        mean = Summarizer.mean(array_to_vector("unit"), F.col("count").cast("double"))
        return counts.join(units, "word").groupBy(key).agg(vector_to_array(mean).alias("vector"))
    known = units.toPandas()
    model = docs.sparkSession.sparkContext.broadcast(
        (known["word"].tolist(), np.array(known["unit"].tolist(), dtype=float)))
    kind = docs.schema[key].dataType.simpleString()
    means = docs.select(key, tokens).where(F.col(tokens).isNotNull()).mapInPandas(
        _means(key, tokens, model), f"`{key}` {kind}, vector array<double>")
    return means.where("vector is not null")


def related_documents(vectors: DataFrame, key: str, k: int = 5) -> DataFrame:
    """About the ``k`` closest other documents (cosine) of each: ``(key, position, neighbor_id, similarity)``.

    Documents with equal vectors are searched for once, however many there are.  What is found for their vector,
    themselves included, is at most ``k + 1`` documents for each of ``k + 1`` vectors, and each takes its own list from
    that.  Vectors of length zero have no neighbours.
    """
    checkpoint_root(vectors.sparkSession)
    content = F.concat_ws("-", F.hex(F.xxhash64("vector")), F.hex(F.xxhash64(F.lit(1), "vector")))
    keyed = vectors.where(norm(F.col("vector")) > 0).select(key, "vector", content.alias("word")).checkpoint()
    members = (keyed.select("word", F.col(key).alias("id")).withColumn("place", F.row_number().over(
        Window.partitionBy("word").orderBy("id"))).where(F.col("place") <= k + 1).select("word", "id"))
    near = approximate_neighbours(keyed.groupBy("word").agg(F.any_value("vector").alias("vector")), k)
    others = near.join(members.withColumnRenamed("word", "neighbor"), "neighbor").select("word", "similarity", "id")
    lists = members.select("word", F.lit(1.0).alias("similarity"), "id").unionByName(others).groupBy("word").agg(
        F.sort_array(F.collect_list(F.struct("similarity", "id")), asc=False).alias("found"))
    own = F.slice(F.filter("found", lambda x: x["id"] != F.col(key)), 1, k)
    return keyed.select(key, "word").join(lists, "word").select(key, F.posexplode(own)).select(
        key, (F.col("pos") + 1).alias("position"), F.col("col.id").alias("neighbor_id"), "col.similarity")

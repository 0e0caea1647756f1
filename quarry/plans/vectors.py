"""Jobs over stored word vectors (``word_vectors``: word, count, vector): analogies, export, neighbours."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.documents import document_vectors, related_documents
from quarry.operators.vectors import approximate_neighbours, analogy_search as search, vector_text_lines, write_vector_text
from quarry.plans.corpus import prepare_corpus
from quarry.session import scratch_path
from quarry.sources.tables import read_table


def _vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "word_vectors")


def frequent_words(vectors: DataFrame, n: int) -> list[str]:
    """The n most frequent stored words (count descending, ties by word); a bounded top-n."""
    return [r["word"] for r in vectors.orderBy(F.col("count").desc(), F.col("word")).select("word").limit(n).collect()]


def default_queries(vectors: DataFrame) -> list[tuple[int, list[str], list[str]]]:
    """Four probes built from the most frequent words: two analogies, one similarity, one mixed."""
    w = frequent_words(vectors, 11)
    if len(w) < 11:
        return [(1, w[:1], [])] if w else []
    return [(1, [w[0], w[1]], [w[2]]), (2, [w[3], w[4]], [w[5]]), (3, [w[6]], []), (4, [w[7], w[8]], [w[9], w[10]])]


def analogy_search(spark: SparkSession, data_dir: str,
                   queries: Sequence[tuple[int, Sequence[str], Sequence[str]]] | None = None,
                   topn: int = 5) -> DataFrame:
    """For each (query_id, positive words, negative words), the topn closest stored words."""
    vectors = _vectors(spark, data_dir)
    return search(vectors, list(queries) if queries is not None else default_queries(vectors), topn)


def word_vectors_export(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the stored vectors in the plain word-vector text format and return the numbered lines."""
    lines = vector_text_lines(_vectors(spark, data_dir)).cache()
    write_vector_text(lines, output or scratch_path(spark, "word-vectors-text"))
    return lines


def word_neighbors_approx(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most similar stored words of every stored word, found in the cells closest to it."""
    return approximate_neighbours(_vectors(spark, data_dir), k)


def related_abstracts(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k abstracts closest in meaning to each abstract, by the mean vector of its prepared words."""
    prepared = prepare_corpus(read_table(spark, data_dir, "abstracts"), read_table(spark, data_dir, "lemma_forms"))
    return related_documents(document_vectors(prepared, _vectors(spark, data_dir), "abstract_id"), "abstract_id", k)


ANALOGY_SEARCH_SQL = """
WITH r AS (SELECT word, row_number() OVER (ORDER BY count DESC, word) AS rk FROM word_vectors),
q(query_id, rk, sign) AS (VALUES (1, 1, 1), (1, 2, 1), (1, 3, -1), (2, 4, 1), (2, 5, 1), (2, 6, -1), (3, 7, 1),
                                 (4, 8, 1), (4, 9, 1), (4, 10, -1), (4, 11, -1)),
qw AS (SELECT q.query_id, r.word, q.sign FROM q JOIN r USING (rk)),
u AS (SELECT word, list_transform(CAST(vector AS DOUBLE[]), lambda x: x / sqrt(list_sum(list_transform(CAST(vector AS DOUBLE[]), lambda y: y * y)))) AS unit
      FROM word_vectors),
d AS (SELECT qw.query_id, t.i, avg(qw.sign * u.unit[t.i]) AS comp
      FROM qw JOIN u USING (word), range(1, 65) t(i) GROUP BY 1, 2),
dir AS (SELECT query_id, list(comp ORDER BY i) AS dir FROM d GROUP BY 1),
s AS (SELECT dir.query_id, u.word,
             list_dot_product(dir.dir, u.unit) / sqrt(list_dot_product(dir.dir, dir.dir)) AS similarity
      FROM dir, u WHERE NOT EXISTS (SELECT 1 FROM qw WHERE qw.query_id = dir.query_id AND qw.word = u.word))
SELECT query_id, CAST(position AS INTEGER) AS position, word, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY similarity DESC, word) AS position FROM s)
WHERE position <= 5
"""

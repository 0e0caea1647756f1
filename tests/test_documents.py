"""Related documents against a comparison of all pairs, and document vectors on both of their ways."""

from __future__ import annotations

import numpy as np
import pytest

from quarry.operators.documents import document_vectors, related_documents
from quarry.plans import vectors


def test_many_copies_and_few_documents(spark):
    rows = [(i, [1.0, 0.0]) for i in range(9)] + [(20, [1.0, 1.0]), (21, [0.0, 0.0])]
    found = related_documents(spark.createDataFrame(rows, "id long, vector array<double>"), "id", 3).toPandas()
    assert found.groupby("id").size().to_dict() == {i: 3 for i in [*range(9), 20]}
    assert (found[found["id"] < 9]["similarity"] == 1).all() and (found["neighbor_id"] != found["id"]).all()
    pair = related_documents(spark.createDataFrame(rows[8:], "id long, vector array<double>"), "id", 3).collect()
    assert sorted((r["id"], r["neighbor_id"]) for r in pair) == [(8, 20), (20, 8)]
    assert related_documents(spark.createDataFrame([], "id long, vector array<double>"), "id", 3).count() == 0


def test_document_vectors_are_the_same_joined_or_sent(spark):
    words = spark.createDataFrame([("a", [3.0, 4.0]), ("b", [0.0, 2.0]), ("zero", [0.0, 0.0])], "word string, vector array<float>")
    docs = spark.createDataFrame([(1, ["a", "b", "b", "x"]), (2, ["x", "zero"]), (3, []), (4, None)], "id long, tokens array<string>")
    for limit in (0, 1 << 20):
        (row,) = document_vectors(docs, words, "id", sent_bytes=limit).collect()
        assert row["id"] == 1 and np.allclose(row["vector"], [0.2, 2.8 / 3])

"""Stored-vector jobs: analogy errors, exact text export and neighbour recall."""

from __future__ import annotations

import glob

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from quarry.plans import vectors
from tests.conftest import data_dir

SF = "sf0.01"


def test_export_reads_back_exactly(spark, scratch_dir):
    d = data_dir(SF)
    out = f"{scratch_dir}/vectors-text"
    lines = vectors.word_vectors_export(spark, d, out).orderBy("line_no").collect()
    text = []
    for part in sorted(glob.glob(f"{out}/part-*")):
        with open(part) as fh:
            text += fh.read().splitlines()
    wv = pq.read_table(f"{d}/word_vectors.parquet").to_pandas().sort_values(["count", "word"], ascending=[False, True])
    assert text[0] == f"{len(wv)} 64" and [r["line"] for r in lines] == text
    for line, (_, row) in zip(text[1:], wv.iterrows()):
        parts = line.split(" ")
        assert parts[0] == row.word
        assert np.array_equal(np.array(parts[1:], dtype=np.float32), np.asarray(row.vector, dtype=np.float32))


def test_neighbours_recall_and_exact_similarity(spark):
    d = data_dir(SF)
    got = vectors.word_neighbors_approx(spark, d).toPandas()
    wv = pq.read_table(f"{d}/word_vectors.parquet").to_pandas()
    m = np.vstack(wv.vector.to_numpy()).astype(float)
    m /= np.linalg.norm(m, axis=1, keepdims=True)
    sims = m @ m.T
    np.fill_diagonal(sims, -np.inf)
    words = wv.word.to_numpy()
    idx = {w: i for i, w in enumerate(words)}
    found = got.groupby("word")["neighbor"].apply(set).to_dict()
    recall = []
    for i, w in enumerate(words):
        tenth = np.sort(sims[i])[-10]
        exact = set(words[sims[i] >= tenth - 1e-12])
        recall.append(min(len(found.get(w, set()) & exact), 10) / 10)
        assert len(found.get(w, ())) == 10
    assert np.mean(recall) >= 0.9
    exact_sims = np.array([sims[idx[a], idx[b]] for a, b in zip(got.word, got.neighbor)])
    assert np.allclose(got.similarity.to_numpy(), exact_sims, rtol=1e-5)

"""Word associations, topics, feature drift and text files on small inputs, and the topics' quality on stored ones."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from quarry.operators.stats import distribution_distances
from quarry.plans.delivery import load_corpus_text
from quarry.sources.text_files import read_lines


def test_distances_between_distributions(spark):
    first = spark.createDataFrame([(1.0, 5.0, None), (2.0, 5.0, None), (2.0, 5.0, 1.0), (9.0, 5.0, None)], "a double, b double, c double")
    second = spark.createDataFrame([(2.0, 5.0, None), (3.0, 5.0, None)], "a double, b double, c double")
    for x, y in ((first, second), (second, first)):
        got = {r["feature"]: r["distance"] for r in distribution_distances(x, y, ["a", "b", "c"]).collect()}
        assert got == {"a": 0.25, "b": 0.0}
    assert distribution_distances(first, second.limit(0), ["a"]).count() == 0


def test_lines_keep_their_ids_in_pieces_of_any_size(spark, tmp_path):
    texts = {"a.txt": ["", "two\t words ", "", "café  x", "same", "same"] + [f"line {i}" * (i % 7) for i in range(400)],
             "b.txt": ["only\rone"]}
    for name, lines in texts.items():
        (tmp_path / name).write_bytes("".join(line + "\n" for line in lines).encode())
    want = {(name, i, line) for name, lines in texts.items() for i, line in enumerate(lines, 1)}
    seen = []
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("64", "1000", before):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            rows = read_lines(spark, str(tmp_path)).collect()
            assert {(r["file"], r["line"], r["text"]) for r in rows} == want and len(rows) == len(want)
            seen.append({(r["doc_id"], r["file"], r["line"]) for r in rows})
            assert len({r["doc_id"] for r in rows}) == len(rows)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert seen[0] == seen[1] == seen[2]
    for _ in range(2):
        assert load_corpus_text(spark, str(tmp_path), "lines_test").count() == len(want) == spark.table("lines_test").count()

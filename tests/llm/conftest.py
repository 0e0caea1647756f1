"""Small documents with odd rows, all invented for the tests."""

from __future__ import annotations

import random

import pytest

WORDS = "ash birch cedar elm fir hazel larch maple oak pine rowan willow yew alder beech holly".split()


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "en", "y"]) for _ in range(n))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Ids and texts: null, empty and blank texts, a very long one, ties, repeated rows and a clashing column."""
    shared = prose(1, 90)
    texts = [None, "", "  \n\t ", "!!! ... 123", prose(2, 1), prose(3, 2), prose(4, 60), prose(4, 60),
             prose(5, 50) + " " + shared + " " + prose(6, 40), prose(7, 30) + "\n" + shared, "ÄÖ é ß " * 90,
             prose(8, 20_000), "x" * 3000, prose(9, 40) + " é" + shared[3:] + "ß end"]
    rows = [(i, t, "en", "src", i % 3) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, _row int").repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string, source string")


def texts_of(docs) -> dict[int, str | None]:
    return {r["doc_id"]: r["text"] for r in docs.select("doc_id", "text").collect()}

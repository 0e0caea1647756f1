"""Near-duplicate texts and vectors, and repeated passages, against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from quarry.llm import repeats, simhash, suffixes, vectors
from quarry.llm.components import smallest_reachable
from tests.llm.conftest import prose, texts_of


def groups(ids, linked) -> dict[int, int]:
    """Smallest id reachable from each id, by trying all pairs."""
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if root[b] < root[a] and linked(a, b):
                    root[a], changed = root[b], True
    return root


def plain_simhash(text: str | None) -> int:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    runs = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(odd_docs):
    prints = {i: plain_simhash(t) for i, t in texts_of(odd_docs).items()}
    want = groups(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    got = {r["doc_id"]: r for r in simhash.near_duplicates(odd_docs).collect()}
    assert {i: r["fingerprint"] % (1 << 64) for i, r in got.items()} == prints
    assert {i: r["component_id"] for i, r in got.items()} == want
    kept = simhash.keep_one_per_group(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(want.values()))


def test_unrelated_documents_stay_whatever_their_ids(spark):
    texts = [prose(seed, 60) for seed in range(6)]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (7, texts[3]), (None, texts[4]),
            (9, texts[4]), (8, texts[4]), (None, texts[5]), (None, texts[5])]
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert Counter(map(tuple, kept)) == Counter([(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]),
                                                 (8, texts[4]), (None, texts[5])])


def test_fingerprint_links_are_exact(spark):
    rng = random.Random(5)
    base = [rng.getrandbits(64) for _ in range(30)]
    near = [b ^ sum(1 << x for x in rng.sample(range(64), k)) for b in base for k in (1, 2, 3)]
    values = sorted({v - (1 << 63) for v in base + near})
    got = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), 2)
    want = {(a, b) for a in values for b in values if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 2}
    assert {(min(r), max(r)) for r in map(tuple, got.collect())} == want


def test_components_follow_long_chains(spark):
    chain = [(i, i + 1) for i in range(0, 40)] + [(100, 90), (90, 95), (7, 7)]
    got = {r["node"]: r["component"] for r in smallest_reachable(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {90: 90, 95: 90, 100: 90}


def test_suffix_order():
    rng = random.Random(1)
    for _ in range(300):
        text = np.array([rng.randint(1, rng.choice([1, 2, 5])) for _ in range(rng.randint(0, 40))], dtype=np.int64)
        order = sorted(range(len(text)), key=lambda i: text[i:].tolist())
        assert suffixes.inverse(suffixes.suffix_ranks(text)).tolist() == order


def plain_repeats(texts: dict[int, str | None], length: int) -> dict[int, tuple]:
    raw = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(b[k:k + length] for b in raw.values() for k in range(len(b) - length + 1))
    out = {}
    for i, b in raw.items():
        gone = np.zeros(len(b) + 1, dtype=bool)
        for k in range(len(b) - length + 1):
            if seen[b[k:k + length]] > 1:
                gone[k:k + length] = True
        kept = bytes(c for c, g in zip(b, gone) if not g)
        out[i] = (len(b), int(gone.sum()), int(np.count_nonzero(np.diff(gone.astype(int), prepend=0) == 1)),
                  hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize("group_bytes", [repeats.GROUP_BYTES, 1000])
def test_repeated_passages(odd_docs, monkeypatch, group_bytes):
    monkeypatch.setattr(repeats, "GROUP_BYTES", group_bytes)
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], hashlib.sha256(r["kept"]).hexdigest())
           for r in repeats.remove_repeats(odd_docs).collect()}
    assert got == plain_repeats(texts_of(odd_docs), repeats.LENGTH)
    assert sum(r[1] for r in got.values()) > 1000


def test_cut_texts_stay_valid(odd_docs):
    cut = repeats.texts_without_repeats(odd_docs)
    before, after = texts_of(odd_docs), texts_of(cut)
    assert cut.columns == odd_docs.columns and after[0] is None and after[11] == before[11]
    assert "�" not in "".join(t or "" for t in after.values()) and len(after[9]) < len(before[9])


@pytest.mark.parametrize("group_bytes", [repeats.GROUP_BYTES, 1000])
def test_passages_of_over_fifty_short_words_are_cut(spark, monkeypatch, group_bytes):
    monkeypatch.setattr(repeats, "GROUP_BYTES", group_bytes)
    words = [f"{c}{d}" for c in "abcdefgh" for d in "ijklmnop"]
    shared, other = " ".join(words[:51]), " ".join(words[20:50])  # 152 and 89 bytes
    texts = [prose(21, 30) + f" {shared} " + prose(22, 9), shared, prose(23, 9) + f"\n{shared}", prose(24, 9) + " " + other]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    after = texts_of(repeats.texts_without_repeats(docs))
    assert [after[i].split() for i in range(4)] == [t.replace(shared, " ").split() for t in texts]


def test_vector_links(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((12, 32))
    rows = [(c + rng.standard_normal(32) * s).tolist() for c in centres for s in (0, 0.05, 0.1, 0.3, 0.4, 1.0)]
    rows += [rows[0], rows[0], [2 * x for x in rows[0]], None, [0.0] * 32, [float("nan")] * 32, [], rows[1][:31] + [None]]
    got = {r["vec_id"]: r for r in vectors.near_duplicates(
        spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")).collect()}
    usable = {i: np.array(r) for i, r in enumerate(rows) if r and None not in r and np.isfinite(r).all() and any(r)}
    close = {(a, b) for a in usable for b in usable if a != b
             and usable[a] @ usable[b] >= 0.95 * np.linalg.norm(usable[a]) * np.linalg.norm(usable[b])}
    links = Counter(a for a, _ in close)
    found = sum(r["n_links"] for r in got.values())
    assert len(got) == len(rows) and all(r["n_links"] <= links[i] for i, r in got.items())
    assert found >= 0.97 * len(close) > 50
    if found == len(close):
        assert {i: r["component_id"] for i, r in got.items()} == groups(range(len(rows)), lambda a, b: (a, b) in close)


def test_vectors_with_null_and_repeated_ids(spark):
    rows = [(None, [1.0, 0.0]), (None, [1.0, 0.0]), (4, [1.0, 0.0]), (4, [1.0, 0.01]), (3, [0.0, 1.0]), (9, [0.01, 1.0])]
    got = vectors.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((r["vec_id"] or 0, r["component_id"] or 0, r["kept"]) for r in got) == [
        (0, 0, True), (0, 0, True), (3, 3, True), (4, 4, True), (4, 4, True), (9, 3, False)]


def test_empty_tables(spark, no_docs):
    assert simhash.near_duplicates(no_docs).count() == repeats.remove_repeats(no_docs).count() == 0
    assert vectors.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0

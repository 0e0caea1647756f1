"""Benchmark passages inside training documents, found by spaced seeds."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.arrays import LOWER, mixed, slices, span_hashes, word_spans
from quarry.llm.tables import load

#: Word positions that each seed compares; the others may hold any word.  Wherever words are replaced
#: in a passage of 10 to 20 words, as many as ``AGREEMENT`` allows, one seed fits between them.
SEEDS = ((0, 1, 2, 3, 4, 5), (0, 1, 2, 4, 6, 9), (0, 1, 2, 5, 6, 7), (0, 1, 3, 4, 6, 7), (0, 1, 3, 5, 8, 9))
#: Items of fewer words must stand in a text whole and unchanged.
SPAN = 10
#: A leak is a window of this many words (or the whole item, if shorter) ...
WINDOW = 20
#: ... of which at least this share agree, position by position.
AGREEMENT = 0.8
#: Benchmark text searched for at once; a larger benchmark is searched for in several blocks.
BLOCK_BYTES = 24 << 20

LEAKS = T.ArrayType(T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("first_word", T.IntegerType()),
    T.StructField("n_words", T.IntegerType()),
    T.StructField("agreement", T.DoubleType()),
]))

#: Letters and digits of ASCII, and every byte of a longer UTF-8 character, make up words.
_WORD = np.zeros(256, dtype=bool)
_WORD[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = True


def _words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every lower-cased word, and the first word of each row (with an end mark)."""
    lower = LOWER[data]
    starts, ends = word_spans(lower, bounds, _WORD)
    return span_hashes(lower, starts, ends), np.searchsorted(starts, bounds)


#: Odd factors that tell apart the places of a key's words.
_FACTORS = mixed(np.arange(1, SPAN + 1, dtype=np.uint64)) | np.uint64(1)


def _keys(words: np.ndarray, places: Sequence[int]) -> np.ndarray:
    """Key of the words at ``places`` (ascending from 0), counted from every word that has them all after it."""
    n = max(0, len(words) - places[-1])
    key = np.zeros(n, dtype=np.uint64)
    for at in places:
        key += words[at:at + n] * _FACTORS[at]
    return key


class SeedIndex:
    """Seed keys of benchmark items, sorted, each with its item and place."""

    def __init__(self, ids: list[int | None], texts: list[str | None]):
        data = pa.array(texts, pa.string())
        runs, firsts, total = [], [np.zeros(1, np.int64)], 0
        for _, raw, bounds in slices(data):
            words, first = _words(raw, bounds)
            runs.append(words)
            firsts.append(first[1:] + total)
            total += len(words)
        self.ids = ids
        self.words = np.concatenate(runs) if runs else np.zeros(0, np.uint64)
        self.first = np.concatenate(firsts)
        sizes = np.diff(self.first)
        #: Lengths of the items that are too short for seeds.
        self.short = np.unique(sizes[(sizes > 0) & (sizes < SPAN)]).tolist()
        item = np.repeat(np.arange(len(sizes)), sizes)
        keys, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for seed in SEEDS:
            key = _keys(self.words, seed)
            at = np.flatnonzero((item[:len(key)] == item[seed[-1]:]) & (sizes[item[:len(key)]] >= SPAN))
            keys.append(key[at])
            places.append(at)
        for size in self.short:
            at = self.first[:-1][sizes == size]
            keys.append(_keys(self.words, range(size))[at])
            places.append(at)
        order = np.argsort(joined := np.concatenate(keys), kind="stable")
        self.keys, self.places = joined[order], np.concatenate(places)[order]
        #: One bit of every key's low 22 bits, to pass over most document words cheaply.
        self.seen = np.zeros(1 << 22, dtype=bool)
        self.seen[self.keys & np.uint64(len(self.seen) - 1)] = True

    def hits(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (document word, benchmark word) at which some seed agrees or a short item begins.

        Of a short item's places in one row, only the first counts.
        """
        ours, theirs = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for places in (*SEEDS, *map(range, self.short)):
            key = _keys(words, places)
            at = np.flatnonzero(self.seen[key & np.uint64(len(self.seen) - 1)])
            low, high = (np.searchsorted(self.keys, key[at], side=s) for s in ("left", "right"))
            if isinstance(places, range):
                row = np.searchsorted(first, at, side="right")
                inside = np.flatnonzero((high > low) & (at + len(places) <= first[np.minimum(row, len(first) - 1)]))
                once = np.unique(np.stack([row[inside], low[inside]]), axis=1, return_index=True)[1]
                at, low, high = (x[inside[once]] for x in (at, low, high))
            n = high - low
            ours.append(np.repeat(at, n))
            theirs.append(self.places[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())])
        return np.concatenate(ours), np.concatenate(theirs)

    def leaks(self, texts: pa.Array) -> list[list[dict]]:
        """For every text, the best window of each benchmark item that it holds."""
        found: list[list[dict]] = []
        for _, data, bounds in slices(texts):
            words, first = _words(data, bounds)
            ours, theirs = self.hits(words, first)
            row = np.searchsorted(first, ours, side="right") - 1
            item = np.searchsorted(self.first, theirs, side="right") - 1
            # One alignment of a row with an item is checked once, however many seeds agree on it.
            lines = np.unique(np.stack([row, item, ours - theirs]), axis=1).T if len(ours) else []
            best: dict[tuple[int, int], dict] = {}
            for r, i, shift in lines:
                low = max(first[r], self.first[i] + shift)
                high = min(first[r + 1], self.first[i + 1] + shift)
                size = min(WINDOW, self.first[i + 1] - self.first[i])
                if high - low < size:
                    continue
                agree = np.concatenate([[0], np.cumsum(words[low:high] == self.words[low - shift:high - shift])])
                good = np.flatnonzero(agree[size:] - agree[:-size] >= AGREEMENT * size)
                if len(good):
                    start, end = int(good[0]), int(good[-1] + size)
                    leak = {"item_id": self.ids[i], "first_word": int(low - first[r]) + start,
                            "n_words": end - start, "agreement": float(agree[end] - agree[start]) / (end - start)}
                    best[r, i] = max(best.get((r, i), leak), leak, key=lambda x: (x["n_words"], x["agreement"]))
            rows: list[list[dict]] = [[] for _ in range(len(bounds) - 1)]
            for (r, _), leak in sorted(best.items()):
                rows[r].append(leak)
            found += rows
        return found


def leaks_of(items: DataFrame, text_col: str = "text") -> Column:
    """Array column of the benchmark items that a text holds, in part or whole (see ``LEAKS``).

    Fixed masks leave out some word positions, so a passage is found although words in it were
    replaced.  Keys of the masks over the benchmark (``item_id``, ``text``) and over every
    position of every document are matched; around each match, words are compared position by
    position, and a window of ``WINDOW`` words with ``AGREEMENT`` of them equal is a leak.  Case,
    punctuation and white space do not matter.  Documents are not shuffled, so a passage that very
    many of them share costs no more than another.

    Null and empty texts hold nothing, and benchmark items without words match nothing.  Items of fewer
    than ``SPAN`` words are found where all their words stand in order, unchanged; equal items are
    reported each, and items without an id with a null one.
    """
    context = items.sparkSession.sparkContext
    items = items.select("item_id", "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    columns = []
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        index = context.broadcast(SeedIndex([r.item_id for r in part], [r.text for r in part]))
        columns.append(_search(index)(F.col(text_col)))
    return columns[0] if blocks == 1 else F.concat(*columns)


def _search(index):
    @F.arrow_udf(LEAKS)
    def compute(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("first_word", pa.int32()), ("n_words", pa.int32()),
                                   ("agreement", pa.float64())]))
        return pa.array(index.value.leaks(texts), kind)

    return compute


def without_leaks(docs: DataFrame, items: DataFrame, least_words: int = 5) -> DataFrame:
    """Documents that hold no benchmark passage of ``least_words`` or more.

    Shorter items, such as the answer "yes", stand in many documents that have nothing to do with the benchmark.
    """
    return docs.filter(~F.exists(leaks_of(items), lambda leak: leak["n_words"] >= least_words))


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per stored document and benchmark item found in it, with the place of the passage."""
    found = leaks_of(load(spark, data_dir, "benchmark"))
    return load(spark, data_dir, "documents").select("doc_id", F.inline(found))

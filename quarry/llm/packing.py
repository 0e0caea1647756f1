"""Token ids in compact word-aligned blocks (Simple-8b)."""

from __future__ import annotations

import json
import os
from array import array
from itertools import pairwise
from operator import attrgetter
from string import punctuation

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm.tables import load
from quarry.session import scratch_path

#: Ids in a 64-bit word, by selector (its top four bits); each has an equal share of the other 60.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = 60 // COUNTS
#: Selector of an escape: the next word holds one id of up to 64 bits as it is.
ESCAPE = 15
#: A block is closed once it has this many ids.
BLOCK_IDS = 1 << 16
#: Encoded words that a worker process remembers before it starts afresh.
REMEMBERED = 500_000


def pack(ids: np.ndarray) -> np.ndarray:
    """Ids (uint64) as words, each holding as many of the next ids as fit.

    How many ids fit at a place follows from running maxima, for all places at once; only the walk
    from word to word is a loop.
    """
    n = len(ids)
    need = np.maximum(np.frexp(ids.astype(np.float64))[1], 1)  # rounding may ask for one bit more, never for less
    padded = np.concatenate([need, np.full(60, 99)]).astype(np.uint8)
    best = np.full(n, ESCAPE, dtype=np.uint8)
    widest, width = padded, 1  # widest[i]: the most bits among ``width`` ids from i
    for selector in range(len(COUNTS) - 1, -1, -1):
        count = int(COUNTS[selector])
        while 2 * width <= count:
            widest, width = np.maximum(widest[:-width], widest[width:]), 2 * width
        most = np.maximum(widest[:n], widest[count - width:count - width + n])
        best[most <= WIDTHS[selector]] = selector
    steps = np.append(COUNTS, [1, 1])[best].tolist()
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at += steps[at]
    starts = np.array(starts, dtype=np.int64)
    chosen = best[starts]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for selector, (count, bits) in enumerate(zip(COUNTS.tolist(), WIDTHS.tolist())):
        rows = np.flatnonzero(chosen == selector)
        for k in range(count):
            words[rows] |= ids[starts[rows] + k] << np.uint64(k * bits)
    escaped = np.flatnonzero(chosen == ESCAPE)
    return np.insert(words, escaped + 1, ids[starts[escaped]])


def unpack(words: np.ndarray) -> np.ndarray:
    """The ids of ``pack``, decoded selector by selector for all words at once."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    raw = np.zeros(len(words), dtype=bool)
    for at in np.flatnonzero(selectors == ESCAPE).tolist():  # what follows an escape is not a packed word
        if not raw[at]:
            raw[at + 1] = True
    sizes = np.append(COUNTS, [0, 0])[selectors]
    sizes[raw] = 1
    ends = np.cumsum(sizes)
    out = np.empty(ends[-1] if len(ends) else 0, dtype=np.uint64)
    out[ends[raw] - 1] = words[raw]
    for selector, (count, bits) in enumerate(zip(COUNTS.tolist(), WIDTHS.tolist())):
        rows = np.flatnonzero((selectors == selector) & ~raw)
        values = words[rows, None] >> (np.arange(count, dtype=np.uint64) * np.uint64(bits))
        out[(ends[rows] - count)[:, None] + np.arange(count)] = values & np.uint64((1 << bits) - 1)
    return out


#: How byte-level vocabularies cut a text before merging: contractions, then runs of letters, digits, other signs
#: and white space, each with one space before it.
_PARTS = regex.compile(r"'(?:[stmd]|re|ve|ll)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def _byte_signs() -> np.ndarray:
    """The sign that stands for each byte: its Latin-1 character if that is visible, else one from 256 on."""
    signs = np.arange(256, dtype="<u4")
    hidden = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
    signs[hidden] = 256 + np.arange(len(hidden))
    signs[255] = ord("\n")
    return signs


_TOKEN_ID = attrgetter("id")


class WordEncoder:
    """Ids of whole texts by the BPE model of a byte-level tokenizer, which sees each distinct part of a word once.

    No part crosses a single space between two words from the left, so words are encoded one by one and
    remembered.  Texts with other white space beside a space are cut as a whole.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        stated = json.loads(definition)
        cut = stated["pre_tokenizer"] or {}
        self.special = [t["content"] for t in stated["added_tokens"]]
        if (cut.get("type") != "ByteLevel" or cut["add_prefix_space"] or not cut.get("use_regex", True)
                or stated["normalizer"] or any(regex.search(r"\s", t) for t in self.special)):
            raise ValueError("not a plain byte-level tokenizer")
        self.model, self.signs = self.tokenizer.model, _byte_signs()
        self.words: dict[str, bytes | None] = {}
        self.parts: dict[str, bytes] = {}
        self.closing: dict[str, bytes] = {}
        self._merge(list(punctuation), self.closing, list(punctuation))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.words) > REMEMBERED:
            self.words.clear()
            self.parts.clear()
        split = [t.split(" ") for t in texts]
        new = set().union(*split).difference(self.words)
        plain = set(filter(str.isalpha, new))  # a single part each
        # Letters and one sign after them, as before a comma or full stop, are two parts.
        closed = [w for w in new if w[-1:] in self.closing and w[:-1].isalpha() and not any(s in w for s in self.special)]
        letters = list(plain.union(w[:-1] for w in closed).difference(self.words))
        self._merge([" " + w for w in letters], self.words, letters)
        self.words.update([(w, self.words[w[:-1]] + self.closing[w[-1]]) for w in closed])
        mixed = list(new.difference(plain, closed))
        self.words.update(zip(mixed, self._cut([" " + w for w in mixed])))
        self.words.update((w, None) for w in mixed if not w or w[0].isspace() or w[-1].isspace())
        firsts = self._cut([words[0] for words in split])
        found = [list(map(self.words.__getitem__, words[1:])) for words in split]
        for at, ids in enumerate(found):
            if None in ids or ids and self.words[split[at][0]] is None:  # other white space beside a space
                firsts[at], found[at] = self._cut([texts[at]])[0], []
        return [np.frombuffer(first + b"".join(ids), dtype="<u4") for first, ids in zip(firsts, found)]

    def _cut(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, part by part; texts that name a special token go to the tokenizer as they are."""
        cut = list(map(_PARTS.findall, texts))
        new = list(set().union(*cut).difference(self.parts))
        self._merge(new, self.parts, new)
        ids = [b"".join([self.parts[p] for p in c]) for c in cut]
        for special in self.special:
            for at in [i for i, t in enumerate(texts) if special in t]:
                ids[at] = array("I", self.tokenizer.encode(texts[at], add_special_tokens=False).ids).tobytes()
        return ids

    def _merge(self, parts: list[str], known: dict[str, bytes | None], names: list[str]) -> None:
        """Let the model merge each part's bytes, written in its signs, and keep the ids in ``known`` by name.

        The byte 255, which UTF-8 never has, stands between parts.
        """
        raw = np.frombuffer(b"\xff".join([p.encode() for p in parts]), dtype=np.uint8)
        ids, ends = array("I"), [0]
        for signs in self.signs[raw].tobytes().decode("utf-32-le").split("\n"):
            ids.extend(map(_TOKEN_ID, self.model.tokenize(signs)))
            ends.append(4 * len(ids))
        data = ids.tobytes()
        known.update(zip(names, (data[start:end] for start, end in pairwise(ends))))


_encoders: dict[str, WordEncoder] = {}


def token_ids(texts: list[str], definition: str) -> list[np.ndarray]:
    """Ids of whole texts by the tokenizer that ``definition`` (JSON) states; a worker process keeps its encoder."""
    if definition not in _encoders:
        _encoders.clear()
        _encoders[definition] = WordEncoder(definition)
    return _encoders[definition].encode(texts)


def write_token_blocks(docs: DataFrame, path: str, definition: str, end_id: int = 0, id_col: str = "doc_id",
                       text_col: str = "text") -> None:
    """Encode texts, close each with ``end_id``, and write all ids in ascending order of ``id_col``.

    ``definition`` is a tokenizer's JSON.  The files are Parquet with one row per block: ``part`` and
    ``block`` (their order), ``words`` (Simple-8b, little-endian), and for every document in the block its
    id and number of ids, so any block can be read and decoded by itself.  Null texts are empty; rows
    with a null or repeated id keep their own entries, nulls first.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(definition)

    def encode(batches):
        ids, sizes, parts, held, block = [], [], [], 0, 0

        def closed():
            row = {"block": [block], "doc_ids": [ids], "sizes": [sizes],
                   "words": [pack(np.concatenate(parts).astype(np.uint64)).astype("<u8").tobytes()]}
            return pa.RecordBatch.from_pydict(row, pa.schema([
                ("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())),
                ("words", pa.binary())]))

        for batch in batches:
            for at in range(0, len(batch), 1024):
                piece = batch.slice(at, 1024)
                texts = [t or "" for t in piece["text"].to_pylist()]
                for doc_id, found in zip(piece["id"].to_pylist(), token_ids(texts, shipped.value)):
                    ids.append(doc_id)
                    sizes.append(len(found) + 1)
                    parts += [found, np.array([end_id], dtype="<u4")]
                    held += len(found) + 1
                    if held >= BLOCK_IDS:
                        yield closed()
                        ids, sizes, parts, held, block = [], [], [], 0, block + 1
        if ids:
            yield closed()

    ordered = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id"))
    blocks = ordered.mapInArrow(encode, "block long, doc_ids array<long>, sizes array<long>, words binary")
    blocks.withColumn("part", F.spark_partition_id()).write.parquet(path)


def read_token_blocks(spark: SparkSession, path: str, as_bytes: bool = False) -> DataFrame:
    """Every document of the files at ``path``: ``doc_id``, ``start`` (ids before it), ``n_tokens`` and ``ids``.

    With ``as_bytes``, ``ids`` is binary, four little-endian bytes an id, which is far cheaper to pass on.
    """
    blocks = spark.read.parquet(path)
    size = F.aggregate("sizes", F.lit(0).cast("long"), lambda a, n: a + n)
    # Only sizes are summed up in one place: a number per part, then per block of a part.
    parts = blocks.groupBy("part").agg(F.sum(size).alias("n")).select(
        "part", F.expr("coalesce(sum(n) over (order by part rows between unbounded preceding and 1 preceding), 0)")
        .alias("part_start"))
    inside = blocks.select("part", "block", size.alias("n")).select("part", "block", F.expr(
        "coalesce(sum(n) over (partition by part order by block rows between unbounded preceding and 1 preceding), 0)")
        .alias("block_start"))
    starts = inside.join(parts, "part").select("part", "block", (F.col("part_start") + F.col("block_start")).alias("start"))

    def decode(batches):
        for batch in batches:
            for doc_ids, sizes, words, start in zip(*(batch[c].to_pylist() for c in ("doc_ids", "sizes", "words", "start"))):
                ids = unpack(np.frombuffer(words, "<u8")).astype(np.uint32)
                ends = np.concatenate([[0], np.cumsum(sizes)])
                if as_bytes:
                    found = pa.array([ids[a:b].astype("<u4").tobytes() for a, b in zip(ends, ends[1:])], pa.binary())
                else:
                    found = pa.LargeListArray.from_arrays(ends, pa.array(ids.astype(np.int64))).cast(pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array(start + ends[:-1]), pa.array(sizes, pa.int64()), found],
                    names=["doc_id", "start", "n_tokens", "ids"])

    return blocks.join(starts, ["part", "block"]).select("doc_ids", "sizes", "words", "start").mapInArrow(
        decode, f"doc_id long, start long, n_tokens long, ids {'binary' if as_bytes else 'array<long>'}")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Place, number and checksum of every stored document's token ids, as read back from the files."""
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    path = scratch_path(spark, "token-blocks")
    write_token_blocks(load(spark, data_dir, "documents"), path, definition)
    return read_token_blocks(spark, path, as_bytes=True).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))

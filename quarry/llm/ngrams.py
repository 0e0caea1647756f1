"""Probability of texts under an n-gram model kept in Elias-Fano tries."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.arrays import LOWER, byte_view, span_hashes, word_spans
from quarry.llm.language import id_remainder
from quarry.llm.tables import load, stage

#: Bytes of text whose n-grams are counted and looked up together.
CHUNK_BYTES = 4 << 20
#: Bytes of corpus text for each trie.
TRIE_TEXT = 8 << 20
#: Bytes of text whose words are hashed together, which takes over 50 times as much memory.
HASHED_BYTES = 1 << 19
#: Word pairs looked up together in a trie, whose levels are read once for them.
LOOKED_UP = 1 << 19
#: Count that is taken from every seen word pair and given to unseen ones.
DISCOUNT = 0.75
#: Count that every word, and one unknown word, has before any text is read.
PRIOR = 0.1

#: Stand for the start and the end of a text among the hashes of words.
START, END = np.uint64(0), np.uint64(1)
#: Bits that tell apart the words after one context.
_RELATIVE = 40
#: Steps of a stored probability, for each halving.
_STEPS = 2048


def to_planes(values: np.ndarray, width: int) -> bytes:
    """The low ``width`` bytes of every value, plane by plane, which compresses well."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def from_planes(raw: bytes, width: int) -> np.ndarray:
    out = np.zeros((len(raw) // width, 8), dtype=np.uint8)
    out[:, :width] = np.frombuffer(raw, np.uint8).reshape(width, -1).T
    return out.view("<u8").ravel()


def to_code(p: np.ndarray) -> np.ndarray:
    """Probability as a 16-bit logarithm, rounded down; the last code is zero."""
    with np.errstate(divide="ignore"):
        return np.minimum(np.ceil(-np.log2(p) * _STEPS), 65535).astype("<u2")


def from_code(code: np.ndarray) -> np.ndarray:
    return np.where(code == 65535, 0.0, 2.0 ** (code / -_STEPS))


@dataclass
class EliasFano:
    """Ascending integers: whole low bytes as they are, and the rest as gaps in unary bits."""

    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        spare = int(values[-1]) // len(values) if len(values) else 0
        width = spare.bit_length() // 8
        marks = np.zeros((int(values[-1]) >> 8 * width) + len(values) + 1 if len(values) else 0, dtype=bool)
        marks[(values >> np.uint64(8 * width)).astype(np.int64) + np.arange(len(values))] = True
        return cls(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width], np.packbits(marks))

    def values(self) -> np.ndarray:
        places = np.flatnonzero(np.unpackbits(self.high))
        out = np.zeros((len(places), 8), dtype=np.uint8)
        out[:, :self.low.shape[1]] = self.low
        return out.view("<u8").ravel() | ((places - np.arange(len(places))).astype(np.uint64)
                                          << np.uint64(8 * self.low.shape[1]))


class Trie:
    """Words, and below each the words seen after it, in memory-mapped levels.

    ``words`` are ascending hashes with their counts; ``pointers[k]`` is where the successors of word ``k``
    begin.  A successor is stored relative to its context: the context's rank, then 40 bits of its own
    hash.  With it goes the quantised share of the context's count that it keeps after discounting.
    """

    def __init__(self, words, counts, contexts, successors, pair_counts):
        seen = counts > 0
        rank = np.cumsum(seen) - 1
        kept = pair_counts > 0
        contexts, successors, pair_counts = rank[contexts[kept]], successors[kept], pair_counts[kept]
        words, counts = words[seen], counts[seen]
        pointers = np.searchsorted(contexts, np.arange(len(words) + 1)).astype(np.uint64)
        share = (pair_counts - DISCOUNT) / counts[contexts]
        relative = (contexts.astype(np.uint64) << np.uint64(_RELATIVE)) | successors
        self.levels = [EliasFano(*map(_mapped, (e.low, e.high)))
                       for e in map(EliasFano.of, (words, pointers, relative))]
        self.counts, self.shares = _mapped(counts), _mapped(to_code(share))

    def look_up(self, words: np.ndarray, degrees: np.ndarray, successors: np.ndarray):
        """Counts and left-over shares of ``words``, and the shares of their ``successors`` (``degrees`` each)."""
        known, pointers, relative = (e.values() for e in self.levels)
        if not len(known):
            return np.zeros(len(words), np.int64), np.ones(len(words)), np.full(len(successors), 65535, "<u2")
        at = np.minimum(np.searchsorted(known, words), len(known) - 1)
        found = known[at] == words
        counts = np.where(found, self.counts[at], 0)
        left = np.where(found, DISCOUNT * np.diff(pointers)[at] / self.counts[at], 1.0)
        left = np.where(left > 0, left, 1.0)
        context, there = np.repeat(at, degrees), np.repeat(found, degrees)
        wanted = (context.astype(np.uint64) << np.uint64(_RELATIVE)) | successors
        place = np.minimum(np.searchsorted(relative, wanted), max(0, len(relative) - 1))
        there = there & (relative[place] == wanted) if len(relative) else np.zeros(len(wanted), dtype=bool)
        return counts, left, np.where(there, self.shares[place] if len(relative) else 65535, 65535).astype("<u2")


def _mapped(values: np.ndarray) -> np.ndarray:
    """The array in a temporary file that is gone with the task, mapped into memory."""
    if not values.size:
        return values
    with tempfile.TemporaryFile() as f:
        f.write(np.ascontiguousarray(values).tobytes())
        f.flush()
        return np.memmap(f, dtype=values.dtype, mode="r", shape=values.shape)


@dataclass
class Chunk:
    """Distinct words and word pairs of some texts, ascending, and each token's pair."""

    words: np.ndarray
    pair_context: np.ndarray
    pair_word: np.ndarray
    token_pair: np.ndarray
    first_token: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, bounds: np.ndarray) -> Chunk:
        lower = LOWER[data]
        starts, ends = word_spans(lower, bounds)
        first = np.searchsorted(starts, bounds)
        tokens = np.insert(_word_hashes(lower, starts, ends), first[1:], END)
        first = first + np.arange(len(first))
        words, token_word = np.unique(np.append(tokens, [START, END]), return_inverse=True)
        token_word = token_word[:-2]
        context = np.roll(token_word, 1)
        context[first[:-1]] = 0
        pairs, token_pair = np.unique(context * len(words) + token_word, return_inverse=True)
        return cls(words, pairs // len(words), pairs % len(words), token_pair, first)


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Content hashes of the words of a chunk, slice by slice, since hashing takes many times a text's own memory."""
    hashes, at = np.empty(len(starts), np.uint64), 0
    while at < len(starts):
        first = starts[at]
        stop = max(at + 1, int(np.searchsorted(ends, first + HASHED_BYTES, side="right")))
        hashes[at:stop] = span_hashes(data[first:ends[stop - 1]], starts[at:stop] - first, ends[at:stop] - first)
        at = stop
    return hashes


def _trie_of(words: np.ndarray, tries: int) -> np.ndarray:
    """The trie that each word belongs to; ascending like the hashes."""
    return (((words >> np.uint64(32)) * np.uint64(tries)) >> np.uint64(32)).astype(np.int64)


def _gather(batches):
    """Rows ``(id, learn, text)`` as chunks of about ``CHUNK_BYTES``."""
    number, held, size = TaskContext.get().partitionId() << 32, [], 0
    for batch in batches:
        data, bounds = byte_view(batch["text"])
        row = 0
        while row < len(batch):
            end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + CHUNK_BYTES - size, side="right")) - 1)
            held.append((batch["id"].slice(row, end - row), batch["learn"].slice(row, end - row),
                         data[bounds[row]:bounds[end]].tobytes(), np.diff(bounds[row:end + 1])))
            size += len(held[-1][2])
            row = end
            if size >= CHUNK_BYTES or row < len(batch):
                yield _chunk_row(number, held)
                number, held, size = number + 1, [], 0
    if held:
        yield _chunk_row(number, held)


def _chunk_row(number: int, held: list) -> pa.RecordBatch:
    ids, learn = (pa.concat_arrays([h[i] for h in held]).to_pylist() for i in (0, 1))
    return pa.RecordBatch.from_pydict(
        {"chunk": [number], "ids": [ids], "learn": [learn], "sizes": [np.concatenate([h[3] for h in held])],
         "text": [b"".join(h[2] for h in held)]},
        pa.schema([("chunk", pa.int64()), ("ids", pa.list_(pa.int64())), ("learn", pa.list_(pa.bool_())),
                   ("sizes", pa.list_(pa.int64())), ("text", pa.binary())]))


def _read_chunk(row: dict) -> Chunk:
    return Chunk.of(np.frombuffer(row["text"], np.uint8), np.concatenate([[0], np.cumsum(row["sizes"])]).astype(np.int64))


def _questions(tries: int):
    """For every chunk and trie: the words and pairs to look up, with their counts in training texts."""
    def ask(batches):
        for batch in batches:
            for at in range(len(batch)):
                row = batch.slice(at, 1).to_pylist()[0]
                c = _read_chunk(row)
                learn = np.repeat(np.array(row["learn"], dtype=bool), np.diff(c.first_token))
                pair_counts = np.bincount(c.token_pair[learn], minlength=len(c.pair_word))
                counts = np.bincount(c.pair_word, pair_counts, len(c.words)).astype(np.int64)
                counts[0] = sum(row["learn"])  # a text has one start
                degrees = np.bincount(c.pair_context, minlength=len(c.words))
                cuts = np.searchsorted(_trie_of(c.words, tries), np.arange(tries + 1))
                pair_cuts = np.concatenate([[0], np.cumsum(degrees)])[cuts]
                successors = c.words[c.pair_word] >> np.uint64(64 - _RELATIVE)
                for k, (a, b, p, q) in enumerate(zip(cuts, cuts[1:], pair_cuts, pair_cuts[1:])):
                    if b > a:
                        yield pa.RecordBatch.from_pydict({
                            "trie": [k], "chunk": [row["chunk"]], "words": [to_planes(c.words[a:b], 8)],
                            "counts": [to_planes(counts[a:b], 5)], "degrees": [to_planes(degrees[a:b], 4)],
                            "successors": [to_planes(successors[p:q], 5)],
                            "pair_counts": [to_planes(pair_counts[p:q], 5)]})

    return ask


def _column(asked: pa.RecordBatch, name: str, width: int) -> np.ndarray:
    return np.concatenate([from_planes(x, width) for x in asked[name].to_pylist()])


def _pieces(asked: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Runs of whole rows that ask for about ``LOOKED_UP`` word pairs each."""
    turns = np.cumsum([len(x.as_buffer()) // 5 if x.is_valid else 0 for x in asked["successors"]]) // LOOKED_UP
    cuts = np.flatnonzero(np.diff(turns, prepend=-1, append=-1))
    for first, stop in zip(cuts, cuts[1:]):
        yield asked.slice(first, stop - first)


def _summed(parts: Iterable[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of all ``(keys, counts)``, ascending, with their summed counts.

    Parts are added up as they come, so memory follows the distinct keys and not how often they are sent.
    """
    def merged() -> tuple[np.ndarray, np.ndarray]:
        keys = np.concatenate([part[0] for part in held])
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
        return keys[first], np.add.reduceat(np.concatenate([part[1] for part in held])[order], first).astype(np.int64)

    held, waiting = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))], 0
    for part in parts:
        held.append(part)
        waiting += len(part[0])
        if waiting > max(LOOKED_UP, len(held[0][0])):
            held, waiting = [merged()], 0
    return merged() if waiting else held[0]


def _trie(asked: Callable[[], Iterator[pa.RecordBatch]]) -> tuple[Trie, np.ndarray]:
    """The trie of all chunks' counts, and the counts of its words that are not starts of texts."""
    words, counts = _summed((_column(some, "words", 8), _column(some, "counts", 5)) for some in asked())

    def pairs():
        for some in asked():
            place = np.searchsorted(words, _column(some, "words", 8)).astype(np.uint64) << np.uint64(_RELATIVE)
            yield (np.repeat(place, _column(some, "degrees", 4).astype(np.int64)) | _column(some, "successors", 5),
                   _column(some, "pair_counts", 5))

    keys, pair_counts = _summed(pairs())
    return Trie(words, counts, (keys >> np.uint64(_RELATIVE)).astype(np.int64),
                keys & np.uint64((1 << _RELATIVE) - 1), pair_counts), counts[words != START]


def _answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build one trie from all chunks' counts and look up what the chunks ask for, several of them at a time.

    A frequent word is asked for by every chunk, so the questions wait in a temporary file, not in memory.
    """
    with tempfile.TemporaryFile() as f:
        writer = None
        for batch in batches:
            writer = writer or pa.ipc.new_stream(f, batch.schema)
            for some in _pieces(batch):
                writer.write_batch(some)
        writer.close()

        def asked() -> Iterator[pa.RecordBatch]:
            f.seek(0)
            yield from pa.ipc.open_stream(f)

        trie, real = _trie(asked)
        tokens, types = int(real.sum()), int(np.count_nonzero(real))
        for some in asked():
            word_cuts = np.cumsum([len(x) // 8 for x in some["words"].to_pylist()])[:-1]
            pair_cuts = np.cumsum([len(x) // 5 for x in some["successors"].to_pylist()])[:-1]
            found, left, shares = trie.look_up(_column(some, "words", 8), _column(some, "degrees", 4).astype(np.int64),
                                               _column(some, "successors", 5))
            yield pa.RecordBatch.from_pydict({
                "trie": some["trie"], "chunk": some["chunk"], "tokens": [tokens] * len(some), "types": [types] * len(some),
                "counts": [to_planes(x, 5) for x in np.split(found, word_cuts)],
                "left": [to_planes(to_code(x), 2) for x in np.split(left, word_cuts)],
                "shares": [to_planes(x, 2) for x in np.split(shares, pair_cuts)]})
    pa.default_memory_pool().release_unused()  # workers are used again, and would keep what the largest trie took


def _score(tokens: int, types: int):
    """Put a chunk's answers together and sum up the log probabilities of its texts."""
    def score(chunks: pa.Table, answers: pa.Table) -> pa.Table:
        found = answers.sort_by("trie")
        parts = []
        for at in range(len(chunks)):
            row = chunks.slice(at, 1).to_pylist()[0]
            c = _read_chunk(row)
            counts, left, shares = (np.concatenate([from_planes(x, width) for x in found[name].to_pylist()])
                                    for name, width in (("counts", 5), ("left", 2), ("shares", 2)))
            alone = (counts + PRIOR) / (tokens + PRIOR * (types + 1))
            p = from_code(shares) + from_code(left)[c.pair_context] * alone[c.pair_word]
            cuts = c.first_token[:-1]
            known = (counts > 0)[c.pair_word]
            parts.append(pa.table({
                "id": pa.array(row["ids"], pa.int64()), "n_tokens": np.diff(c.first_token),
                "n_known": np.add.reduceat(known[c.token_pair].astype(np.int64), cuts),
                "base_score": np.add.reduceat(np.log10(alone)[c.pair_word][c.token_pair], cuts),
                "score": np.add.reduceat(np.log10(p)[c.token_pair], cuts)}))
        return pa.concat_tables(parts)

    return score


def score_texts(docs: DataFrame, learn, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every text under a model of word pairs, learned where ``learn`` holds.

    Words are split at ASCII white space and lower-cased in A-Z; each text ends with an end token, which
    counts.  Returns one row per text: the id, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (single words with a small prior count) and ``score``: the discounted
    share of a word after the one before it, plus what the discount leaves, dealt out by single words.

    The model is never in one place: chunks of text send their distinct words and pairs, with counts,
    to the trie that their context belongs to, and get back probabilities in the same order.  Null and
    empty texts have their end token only; repeated rows are scored each; without any training text all
    probability lies on the unknown word.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), learn.alias("learn"), F.col(text_col).alias("text"))
    chunks = stage(rows.mapInArrow(
        _gather, "chunk long, ids array<long>, learn array<boolean>, sizes array<long>, text binary"), "chunks")
    size = chunks.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    asked = chunks.mapInArrow(_questions(8 + size // TRIE_TEXT), "trie long, chunk long, words binary, counts binary, "
                              "degrees binary, successors binary, pair_counts binary")
    answers = stage(asked.groupBy("trie").applyInArrow(
        _answer, "trie long, chunk long, tokens long, types long, counts binary, left binary, shares binary"), "answers")
    total = answers.select("trie", "tokens", "types").distinct().agg(
        F.coalesce(F.sum("tokens"), F.lit(0)).alias("tokens"), F.coalesce(F.sum("types"), F.lit(0)).alias("types")).first()
    scored = chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        _score(total["tokens"], total["types"]),
        "id long, n_tokens long, n_known long, base_score double, score double")
    return scored.select(F.col("id").alias(id_col), "n_tokens", "n_known",
                         F.lit(total["tokens"]).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all stored documents; a tenth of them, marked ``held_out``, is not learned from."""
    held_out = id_remainder(10) == 0
    return score_texts(load(spark, data_dir, "documents"), ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")

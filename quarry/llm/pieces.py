"""Encoding and decoding with a SentencePiece BPE vocabulary by suffix-array matching."""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.suffixes import inverse, suffix_ranks
from quarry.llm.tables import load

SPACE = "▁"
#: Characters of new words indexed at once.
INDEX_SYMBOLS = 1 << 19
#: Unbroken runs of more characters than this are left to the library's own encoder.
LONGEST_WORD = 20_000
#: Encoded words that a worker process remembers before it starts afresh.
REMEMBERED = 900_000

_NEVER = np.iinfo(np.int64).max


class PieceTable:
    """A vocabulary's pieces and merge order as arrays, small enough to broadcast.

    Merges are taken best score first and leftmost first.  ``right_edge[d, p]`` is the symbol at the
    right end of piece ``p`` ``d`` merges before it was complete, and ``right_until[d, p]`` the time
    at which that symbol was merged away; ``left_edge`` and ``left_until`` say the same of its left end.
    """

    def __init__(self, model: bytes):
        self.model = model
        reader = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = reader.get_piece_size()
        names = [reader.id_to_piece(i) for i in range(size)]
        usable = [not (reader.is_byte(i) or reader.is_control(i) or reader.is_unknown(i) or reader.is_unused(i))
                  for i in range(size)]
        self.raw = [bytes([int(n[3:5], 16)]) if reader.is_byte(i) else n.encode() if usable[i] else b""
                    for i, n in enumerate(names)]
        self.byte_ids = np.full(256, reader.unk_id())
        for i in filter(reader.is_byte, range(size)):
            self.byte_ids[self.raw[i][0]] = i
        ids = {n: i for i, n in enumerate(names) if usable[i]}
        spaces = [n for n in ids if n.startswith(SPACE * 2)]
        if any(SPACE in n.lstrip(SPACE) or n.strip(SPACE) for n in ids if n.count(SPACE) > 1):
            raise ValueError("pieces that span several words are not supported")
        self.space_runs = {len(n): ids[n] for n in spaces} | {1: ids[SPACE]}

        # Pieces of one word, by name; the piece after the last stands for a character without a piece.
        self.names = sorted(set(ids) - set(spaces))
        self.ids = np.array([ids[n] for n in self.names] + [-1])
        place = {n: i for i, n in enumerate(self.names)}
        ranks = {n: k for k, n in enumerate(sorted(self.names, key=lambda n: -reader.get_score(ids[n])))}
        when = {n: ranks[n] for n in self.names if len(n) > 1}
        pairs = sorted((place[n[:k]] * (size + 1) + place[n[k:]], t) for n, t in when.items()
                       for k in range(1, len(n)) if n[:k] in place and n[k:] in place)
        self.pair_keys, self.pair_times = (np.array(x, dtype=np.int64) for x in zip(*pairs))
        self.base = size + 1

        ends = {n: self._edges(n, when) for n in self.names}
        self.reachable = np.array([ends[n] is not None for n in self.names] + [True])
        depth = max(len(e) for x in ends.values() if x for e in x)
        shape = (depth, len(self.names) + 1)
        self.left_edge, self.right_edge = np.full(shape, -1), np.full(shape, -1)
        self.left_until, self.right_until = np.full(shape, _NEVER), np.full(shape, _NEVER)
        for n, found in ends.items():
            for edge, until, chain in zip((self.left_edge, self.right_edge), (self.left_until, self.right_until),
                                          found or ()):
                for d, (symbol, time) in enumerate(chain):
                    edge[d, place[n]], until[d, place[n]] = place.get(symbol, len(self.names)), time
        self.left_edge[0, -1] = self.right_edge[0, -1] = len(self.names)
        width = max(map(len, self.names))
        self.symbols = np.zeros((len(self.names), width), dtype=np.int64)
        for i, n in enumerate(self.names):
            self.symbols[i, :len(n)] = [ord(c) + 2 for c in n]
        self.lengths = np.array([len(n) for n in self.names])

    @staticmethod
    def _edges(name: str, when: dict[str, int]):
        """Symbols at both ends of a piece as it is built, last first, or None if it never comes about."""
        parts, left, right = list(name), [], []
        left.append([parts[0], _NEVER])
        right.append([parts[-1], _NEVER])
        while len(parts) > 1:
            time, k = min(((when.get(parts[i] + parts[i + 1], _NEVER), i) for i in range(len(parts) - 1)))
            if time == _NEVER:
                return None
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
            for chain, symbol in ((left, parts[0]), (right, parts[-1])):
                if symbol != chain[-1][0] or len(parts) == 1 and len(symbol) > len(chain[-1][0]):
                    chain[-1][1] = time
                    chain.append([symbol, _NEVER])
        return left[::-1], right[::-1]

    def stay_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether pieces ``a`` and ``b`` side by side are left as they are by the merge order.

        They are not if, while both were built, the symbols at their border could merge before
        either was merged inwards; at equal times the left one goes first.
        """
        apart = np.ones(len(a), dtype=bool)
        for i in range(len(self.right_edge)):
            for j in range(len(self.left_edge)):
                live = np.flatnonzero(apart & (self.right_edge[i, a] >= 0) & (self.left_edge[j, b] >= 0))
                if not len(live):
                    break
                key = self.right_edge[i, a[live]] * self.base + self.left_edge[j, b[live]]
                at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
                time = np.where(self.pair_keys[at] == key, self.pair_times[at], _NEVER)
                apart[live[(time < self.right_until[i, a[live]]) & (time <= self.left_until[j, b[live]])
                           & (time < _NEVER)]] = False
        return apart

    def occurrences(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every place of every piece in ``text``: start positions and pieces, from its suffix array."""
        order = inverse(suffix_ranks(text))
        padded = np.concatenate([text, np.zeros(self.symbols.shape[1], dtype=np.int64)])
        heads = (padded[order] << 42) | (padded[order + 1] << 21) | padded[order + 2]
        wanted = self.symbols[:, :3] @ (1 << np.array([42, 21, 0]))
        missing = 1 << (21 * np.maximum(0, 3 - self.lengths))

        def bound(after: bool) -> np.ndarray:
            """Binary search for all pieces at once: by three symbols, then by the rest of longer pieces."""
            low, high = np.searchsorted(heads, wanted), np.searchsorted(heads, wanted + missing)
            out = high if after else low
            live = np.flatnonzero((self.lengths > 3) & (low < high))
            low, high = low[live], high[live]
            while len(live):
                middle = (low + high) // 2
                there, piece = padded[order[middle][:, None] + np.arange(3, self.symbols.shape[1])], self.symbols[live, 3:]
                differ = (there != piece) & (piece > 0)
                first, rows = differ.argmax(axis=1), np.arange(len(live))
                smaller = np.where(differ[rows, first], there[rows, first] < piece[rows, first], after)
                low, high = np.where(smaller, middle + 1, low), np.where(smaller, high, middle)
                out[live] = low
                still = low < high
                live, low, high = live[still], low[still], high[still]
            return out

        low, high = bound(False), bound(True)
        n = high - low
        at = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
        return order[at], np.repeat(np.arange(len(self.names)), n)

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Piece ids (int32) of words without white space, each with its leading space mark."""
        text = np.frombuffer("\n".join(words).encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.int64) + 2
        sizes = np.array([len(w) for w in words])
        begins = np.cumsum(sizes + 1) - sizes - 1
        text[(begins + sizes)[:-1]] = 1
        starts, pieces = self.occurrences(text)
        # A character without a piece is an edge of its own.
        covered = np.zeros(len(text), dtype=bool)
        covered[starts[self.lengths[pieces] == 1]] = True
        bare = np.flatnonzero(~covered & (text != 1))
        starts, pieces = np.append(starts, bare), np.append(pieces, np.full(len(bare), len(self.names)))
        ends = starts + np.append(self.lengths, 1)[pieces]
        inside = self.reachable[pieces]
        starts, pieces, ends = starts[inside], pieces[inside], ends[inside]

        # Relax the edges in order of where they end within their word, all words together.  One piece
        # at most can stand last before each place, as what precedes it is encoded the same without it.
        origin = np.repeat(begins, sizes + 1)[:len(text)]
        depth = ends - 1 - origin[ends - 1] + 1
        by_depth = np.argsort(depth.astype(np.uint16), kind="stable")
        starts, pieces, ends = starts[by_depth], pieces[by_depth], ends[by_depth]
        cuts = np.searchsorted(depth[by_depth], np.arange(1, depth.max(initial=0) + 2))
        last, came_from = np.full(len(text) + 1, -1), np.zeros(len(text) + 1, dtype=np.int64)
        for low, high in zip(cuts, cuts[1:]):
            s, p, e = starts[low:high], pieces[low:high], ends[low:high]
            first = s == origin[s]
            before = last[np.maximum(s - 1, 0)]
            linked = np.flatnonzero(~first & (before >= 0))
            keys, back = np.unique(before[linked] * self.base + p[linked], return_inverse=True)
            fits = first.copy()
            fits[linked] = self.stay_apart(keys // self.base, keys % self.base)[back]
            last[e[fits] - 1], came_from[e[fits] - 1] = p[fits], s[fits]
        return self._read_back(text, begins, sizes, last, came_from)

    def _read_back(self, text, begins, sizes, last, came_from) -> list[bytes]:
        """Follow the last pieces back from the end of every word, all words together."""
        taken = np.zeros(len(last), dtype=bool)
        at, origin = begins + sizes, begins
        while len(at):
            taken[at - 1] = True
            at = came_from[at - 1]
            at, origin = at[at > origin], origin[at > origin]
        ends = np.flatnonzero(taken)
        bare = np.flatnonzero(last[ends] == len(self.names))
        raw = [chr(c - 2).encode("utf-8", "surrogatepass") for c in text[ends[bare]].tolist()]
        widths = np.ones(len(ends), dtype=np.int64)
        widths[bare] = [len(r) for r in raw]
        places = np.concatenate([[0], np.cumsum(widths)])
        ids = np.repeat(self.ids[last[ends]], widths).astype(np.int32)
        for place, r in zip(places[bare].tolist(), raw):
            ids[place:place + len(r)] = self.byte_ids[list(r)]
        cuts = 4 * places[np.searchsorted(ends, np.append(begins, len(last)))]
        found = ids.tobytes()
        return [found[a:b] for a, b in zip(cuts.tolist(), cuts[1:].tolist())]

    def encode(self, texts: list[str], known: dict[str, bytes]) -> list[np.ndarray]:
        """Piece ids of whole texts; ``known`` keeps the words encoded so far."""
        split = [t.replace(SPACE, " ").split(" ") if t else [] for t in texts]
        new = list(set().union(*split).difference(known))
        if long := [w for w in new if len(w) > LONGEST_WORD]:
            reader = sentencepiece.SentencePieceProcessor(model_proto=self.model)
            known.update((w, np.array(reader.encode(w), dtype=np.int32).tobytes()) for w in long)
            new = [w for w in new if len(w) <= LONGEST_WORD]
        size = np.cumsum([len(w) + 2 for w in new]) // INDEX_SYMBOLS
        for _, part in groupby(zip(size.tolist(), new), key=lambda x: x[0]):
            batch = [w for _, w in part]
            known.update(zip(batch, self.encode_words([SPACE + w for w in batch])))
        return [np.frombuffer(b"".join(self._joined(words, known)), dtype=np.int32) for words in split]

    def _joined(self, words: list[str], known: dict[str, bytes]) -> list[bytes]:
        ids = [known[w] for w in words]
        if "" not in words:
            return ids
        out, lone, blanks = [], np.int32(self.space_runs[1]).tobytes(), 0
        for found in ids:
            if found[:4] == lone:  # a space that no letter took joins the run before it
                blanks, found = blanks + 1, found[4:]
            if found:
                out += [self._blank(blanks), found]
                blanks = 0
        return [*out, self._blank(blanks)]

    def _blank(self, n: int) -> bytes:
        """Ids of a run of ``n`` spaces, longest first."""
        out = []
        for size in sorted(self.space_runs, reverse=True):
            out += [self.space_runs[size]] * (n // size)
            n %= size
        return np.array(out, dtype=np.int32).tobytes()

    def decode(self, ids: list[int]) -> str:
        text = b"".join([self.raw[i] for i in ids]).decode("utf-8", "replace")
        return text.replace(SPACE, " ")[1:]


def read_model(path: str | None = None) -> PieceTable:
    """The BPE model at ``path`` (default: ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR)."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return PieceTable(f.read())


def encode_texts(docs: DataFrame, table: PieceTable, text_col: str = "text", output: str = "piece_ids") -> DataFrame:
    """Add array column ``output`` with the ids that SentencePiece gives the text.

    All pieces are looked up in a suffix array of a batch's distinct words; the places found are
    edges, which are relaxed from left to right under the vocabulary's merge order.  Null texts give
    null, empty texts no ids.  A column named like ``output`` is replaced.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(table)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[str, bytes] = {}  # words encoded so far; gone with the task
        for texts in batches:
            parts = [pa.array([], pa.list_(pa.int32()))]
            for at in range(0, len(texts), 1024):
                if len(known) > REMEMBERED:
                    known.clear()
                part = texts[at:at + 1024]
                ids = shipped.value.encode([t or "" for t in part.to_pylist()], known)
                offsets = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
                parts.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)), mask=part.is_null()))
            yield pa.concat_arrays(parts)

    return docs.withColumn(output, encode(F.col(text_col)))


def decode_texts(docs: DataFrame, table: PieceTable, ids_col: str = "piece_ids", output: str = "decoded") -> DataFrame:
    """Add column ``output`` with the text of an id column; null ids give null."""
    shipped = docs.sparkSession.sparkContext.broadcast(table)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return pa.array([shipped.value.decode(x.values.to_numpy()) if x.is_valid else None for x in ids], pa.string())

    return docs.withColumn(output, decode(F.col(ids_col)))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every stored document, and whether decoding them gives the text back."""
    table = read_model()
    encoded = encode_texts(load(spark, data_dir, "documents").select("doc_id", "text"), table)
    return decode_texts(encoded, table).select("doc_id", F.coalesce(F.size("piece_ids"), F.lit(0)).alias("n_pieces"),
                                               "piece_ids", F.col("decoded").eqNullSafe(F.col("text")).alias("restored"))

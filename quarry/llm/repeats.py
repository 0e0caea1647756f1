"""Long passages that occur more than once in a corpus, removed byte by byte."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.arrays import byte_view, slices, span_hashes, word_spans
from quarry.llm.suffixes import MAX_SYMBOLS, repeated_windows
from quarry.llm.tables import load, packed, stage, stage_by_key, unpacked

#: A byte goes if a string of this many bytes that covers it also starts elsewhere.
LENGTH = 400
#: Bytes of text under an anchor.
GRAM = 64
#: Bytes suffix-sorted at once, but for the group that passes this bound.
SORT_BYTES = MAX_SYMBOLS // 2
#: An anchor with more bytes of different segments than this is divided before they are sorted.
GROUP_BYTES = SORT_BYTES // 2
#: Windows in a part of a divided segment, from one division to the next.
PARTS = (16, 1)
#: Shorter words count as this many bytes in running text: with the spaces between, 51 words reach ``LENGTH`` bytes.
SHORTEST_WORD = 7
#: Text whose windows are found at once inside a task.
SLICE = 1 << 19
#: Fills up short words; no UTF-8 text holds this byte.
FILL = 0xFF


def _lists(rows: np.ndarray, n_rows: int, columns: dict[str, np.ndarray]) -> pa.Array:
    """One list of structs for each of ``n_rows`` rows; ``rows`` says, ascending, where each struct belongs."""
    items = pa.StructArray.from_arrays([pa.array(v) for v in columns.values()], list(columns))
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(n_rows + 1)).astype(np.int32)), items)


def _digests(data: bytes | np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """128-bit content hash of each byte range, as two columns of long."""
    raw = memoryview(data)
    found = (xxhash.xxh128_digest(raw[a:b]) for a, b in zip(starts.tolist(), ends.tolist()))
    return np.frombuffer(b"".join(found), dtype="<i8").reshape(-1, 2)


_SEGMENTS = T.ArrayType(T.StructType([
    T.StructField("anchor", T.LongType()), T.StructField("place", T.IntegerType()),
    T.StructField("first", T.IntegerType()), T.StructField("last", T.IntegerType()),
    T.StructField("high", T.LongType()), T.StructField("low", T.LongType())]))
_CUT = T.StructType([T.StructField("kept", T.BinaryType()), T.StructField("n_removed", T.LongType()),
                     T.StructField("n_spans", T.LongType())])


def _filled(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts and their offsets with ``FILL`` bytes before every word that is shorter than ``SHORTEST_WORD``."""
    starts, ends = word_spans(data, bounds)
    missing = np.maximum(0, SHORTEST_WORD - (ends - starts))
    before = np.concatenate([[0], np.cumsum(missing)])
    edges = np.zeros(len(data) + before[-1] + 1, dtype=np.int8)
    first = (starts + before[:-1])[missing > 0]
    edges[first] = 1
    edges[first + missing[missing > 0]] = -1
    out = np.full(len(edges) - 1, FILL, dtype=np.uint8)
    out[np.cumsum(edges[:-1], dtype=np.int8) == 0] = data
    return out, bounds + before[np.searchsorted(starts, bounds)]


@F.arrow_udf(T.BinaryType())
def filled_words(texts: pa.Array) -> pa.Array:
    """Each text with its short words filled up."""
    data, bounds = byte_view(texts)
    # Room for the shortest words; memory that is not written to is never taken.
    out, offsets, size = np.empty(len(data) * (SHORTEST_WORD + 1), np.uint8), np.zeros(len(bounds), np.int32), 0
    for row, part, cuts in slices(texts, SLICE):
        filled, ends = _filled(part, cuts)
        out[size:size + len(filled)] = filled
        offsets[row:row + len(ends)] = ends + size
        size += len(filled)
    return pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(out[:size])])


def _windows_by_anchor(texts: pa.Array, fill_words: bool) -> pa.Array:
    """The ``LENGTH``-byte windows of each text, in runs that share an anchor.

    A window's anchor is the ``GRAM``-byte string with the smallest hash inside it (the first of equal
    ones), so equal windows have equal anchors at equal places, wherever they stand.  A segment has
    the anchor's hash and place, the first and last window, and a content hash of all their bytes.
    """
    parts = []
    reach = LENGTH - GRAM + 1
    for _, data, bounds in slices(texts, SLICE):
        if fill_words:
            data, bounds = _filled(data, bounds)
        at = np.arange(max(0, len(data) - GRAM + 1))
        windows = np.flatnonzero(np.arange(len(data)) + LENGTH <= np.repeat(bounds[1:], np.diff(bounds)))
        hashes = span_hashes(data, at, at + GRAM)
        place_bits = np.uint64((1 << len(data).bit_length()) - 1)
        least, width = (hashes & ~place_bits) | at.astype(np.uint64), 1
        while 2 * width <= reach:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        least = np.minimum(least[windows], least[windows + reach - width])
        cuts = np.flatnonzero(np.diff(least, prepend=~least[:1]))
        first, last = windows[cuts], windows[np.append(cuts[1:], len(windows))[:len(cuts)] - 1]
        place = (least[cuts] & place_bits).astype(np.int64)
        rows = np.searchsorted(bounds, first, side="right") - 1
        high, low = _digests(data, first, last + LENGTH).T
        start = bounds[rows]
        parts.append(_lists(rows, len(bounds) - 1, {
            "anchor": hashes[place].view(np.int64), "place": (place - start).astype(np.int32),
            "first": (first - start).astype(np.int32), "last": (last - start).astype(np.int32),
            "high": high, "low": low}))
    return pa.concat_arrays(parts) if parts else _lists(*[np.zeros(0, np.int64)], 0, {
        k: np.zeros(0, t) for k, t in (("anchor", np.int64), ("place", np.int32), ("first", np.int32),
                                       ("last", np.int32), ("high", np.int64), ("low", np.int64))})


@F.arrow_udf(_SEGMENTS)
def anchored_segments(texts: pa.Array) -> pa.Array:
    """Segments of texts as they are."""
    return _windows_by_anchor(texts, False)


@F.arrow_udf(_SEGMENTS)
def filled_segments(texts: pa.Array) -> pa.Array:
    """Segments of texts whose short words are filled up."""
    return _windows_by_anchor(texts, True)


def _divided(part: int):
    """Column function: cut a segment into runs of at most ``part`` windows.

    Cuts lie at fixed distances from the anchor, and a run's new anchor is the text common to every
    window that could be in it, so equal windows meet again even where a segment ends inside a run.
    """
    @F.arrow_udf(_SEGMENTS)
    def compute(texts: pa.Array, place: pa.Array, first: pa.Array, last: pa.Array) -> pa.Array:
        found = []
        for raw, p, a, b in zip(*(x.to_pylist() for x in (texts, place, first, last))):
            windows = np.arange(a, b + 1)
            cuts = np.flatnonzero(np.diff((p - windows) // part, prepend=-1))
            start, end = windows[cuts], np.append(windows[cuts[1:]], b + 1) - 1
            latest = p - (p - start) // part * part  # the last window that could be in the run
            core = _digests(raw, latest - a, latest - part + 1 - a + LENGTH)
            whole = _digests(raw, start - a, end - a + LENGTH)
            found.append([{"anchor": int(c[0]), "place": p, "first": int(x), "last": int(y), "high": int(w[0]),
                           "low": int(w[1])} for c, w, x, y in zip(core, whole, start, end)])
        kind = pa.list_(pa.struct([("anchor", pa.int64()), ("place", pa.int32()), ("first", pa.int32()),
                                   ("last", pa.int32()), ("high", pa.int64()), ("low", pa.int64())]))
        return pa.array(found, kind)

    return compute


def _sort_groups(batches):
    """Repeated windows of segments that arrive ordered by anchor, as ``(_row, first, last)``."""
    pending: list[tuple[int, int, int, bytes]] = []
    size = group_start = 0

    def found(rows):
        runs = {"_row": [], "first": [], "last": []}
        for (_, row, first, raw), repeated in zip(rows, repeated_windows([r[3] for r in rows], LENGTH)):
            edges = np.flatnonzero(np.diff(repeated.astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
            runs["_row"] += [row] * len(edges)
            runs["first"] += (edges[:, 0] + first).tolist()
            runs["last"] += (edges[:, 1] - 1 + first).tolist()
        return pa.RecordBatch.from_pydict(runs, pa.schema([("_row", pa.int64()), ("first", pa.int32()),
                                                           ("last", pa.int32())]))

    for batch in batches:
        for item in zip(*(batch[c].to_pylist() for c in ("anchor", "_row", "first", "bytes"))):
            if pending and item[0] != pending[-1][0]:
                group_start = len(pending)
            pending.append(item)
            size += len(item[3]) + 1
            if size > SORT_BYTES and group_start:
                yield found(pending[:group_start])
                pending = pending[group_start:]
                size, group_start = sum(len(x[3]) + 1 for x in pending), 0
    if pending:
        yield found(pending)


def _repeated(segments: DataFrame, rows: DataFrame, parts: tuple[int, ...], fill_words: bool) -> DataFrame:
    """Windows that occur more than once, as runs ``(_row, first, last)``.

    Equal segments (``copies`` of them stand behind each) are merged before anything else, so a
    passage in very many documents is sorted once.  The rest is suffix-sorted, anchor by anchor.
    Where too many different segments share an anchor, they are divided and grouped anew by more of
    their text; single windows need no sorting, since equal ones merge.
    """
    content = ["anchor", "high", "low"]
    kinds = stage(segments.groupBy(content).agg(
        F.sum("copies").alias("copies"), F.min(F.struct("_row", "place", "first", "last")).alias("one")),
        "segment-kinds").select(*content, "copies", "one.*")
    size = F.sum(F.col("last") - F.col("first") + LENGTH + 1)
    groups = kinds.groupBy("anchor").agg(F.count("*").alias("n"), size.alias("size")).filter("n > 1")
    several = (segments.join(kinds.filter("copies > 1").select(*content), content, "left_semi")
               .select("_row", "first", "last"))

    def with_text(pieces: DataFrame) -> DataFrame:
        found = pieces.join(rows, "_row")
        if fill_words:  # once for each text, after the join, so that texts stay where they are
            lists = pieces.groupBy("_row").agg(F.collect_list(F.struct(pieces.drop("_row").columns)).alias("pieces"))
            found = lists.join(rows, "_row").select("_row", "pieces", filled_words("bytes").alias("bytes")).select(
                "_row", "bytes", F.inline("pieces"))
        return found.withColumn(
            "bytes", F.expr(f"substring(bytes, first + 1, last - first + {LENGTH})"))

    small = with_text(kinds.join(groups.filter(F.col("size") <= GROUP_BYTES), "anchor", "left_semi"))
    ordered = small.select("anchor", "_row", "first", "bytes").repartition("anchor").sortWithinPartitions("anchor")
    found = several.union(ordered.mapInArrow(_sort_groups, "_row long, first int, last int"))
    large = groups.filter(F.col("size") > GROUP_BYTES)
    if not parts or large.isEmpty():
        return found
    pieces = with_text(kinds.join(large, "anchor", "left_semi"))
    cut = pieces.select("_row", "copies", F.inline(_divided(parts[0])("bytes", "place", "first", "last")))
    return found.union(_repeated(stage(cut, "segment-parts"), rows, parts[1:], fill_words))


def _cut_out(fill_words: bool):
    """Column function: each text without the bytes under its repeated windows."""
    @F.arrow_udf(_CUT)
    def compute(texts: pa.Array, runs: pa.Array) -> pa.Array:
        kept, removed, spans = [], [], []
        for text, found in zip(texts, runs.to_pylist()):
            raw = np.frombuffer(text.as_buffer(), np.uint8)
            gone = np.zeros(len(raw), dtype=bool)
            if found:
                measured = _filled(raw, np.array([0, len(raw)]))[0] if fill_words else raw
                cover = np.zeros(len(measured) + 1, dtype=np.int32)
                np.add.at(cover, [r["first"] for r in found], 1)
                np.add.at(cover, [r["last"] + LENGTH for r in found], -1)
                gone = (np.cumsum(cover)[:-1] > 0)[measured != FILL]
            kept.append(raw[~gone].tobytes() if found else raw.tobytes())
            removed.append(int(gone.sum()))
            spans.append(int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)))
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed, pa.int64()),
                                           pa.array(spans, pa.int64())], ["kept", "n_removed", "n_spans"])

    return compute


def remove_repeats(docs: DataFrame, text_col: str = "text", fill_words: bool = False) -> DataFrame:
    """Add to every row its text without the passages that also stand elsewhere.

    Texts are UTF-8 bytes.  A byte is removed if a string of ``LENGTH`` bytes that covers it starts
    at two places or more, in one text or in several; all occurrences go, and what counts is the
    input, not what is left.  New columns: ``kept`` (binary), ``n_bytes``, ``n_removed`` and
    ``n_spans`` (removed runs); columns with these names are replaced.  With ``fill_words``, words of
    fewer than ``SHORTEST_WORD`` bytes count as that many, so that every passage of over 50 words is long
    enough, however short its words.

    Only windows whose anchor occurs twice can repeat.  Their segments are merged where equal and
    suffix-sorted with a difference cover, in tasks of bounded size; neighbours in that order whose
    first ``LENGTH`` bytes agree are repeats.  Null reads as empty; rows may repeat.  ``docs`` must
    come in the same order whenever it is read, as a stored table does.
    """
    # Texts are shuffled once, here; every later join on the row number moves only the other side.
    rows = stage_by_key(packed(docs).withColumn("_row", F.monotonically_increasing_id()), "documents", "_row")
    raw = F.coalesce(F.col("row")[text_col], F.lit("")).cast("binary").alias("bytes")
    texts = rows.select("_row", raw)
    anchored = filled_segments if fill_words else anchored_segments
    segments = stage(texts.select("_row", F.inline(anchored("bytes"))), "segments")
    # Staged, so that adaptive execution can split the join where very many segments share an anchor.
    shared = stage(segments.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1"), "shared-anchors")
    candidates = stage(segments.join(shared, "anchor", "left_semi").withColumn("copies", F.lit(1)), "candidates")
    runs = (_repeated(candidates, texts, PARTS, fill_words).groupBy("_row")
            .agg(F.collect_list(F.struct("first", "last")).alias("runs")))
    cut = rows.join(runs, "_row", "left").select("row", raw, _cut_out(fill_words)(raw, "runs").alias("cut"))
    return unpacked(cut.select("row", F.octet_length("bytes").cast("long").alias("n_bytes"), "cut.*"),
                    "kept", "n_bytes", "n_removed", "n_spans")


def texts_without_repeats(docs: DataFrame) -> DataFrame:
    """Documents without passages of over 50 words, or of ``LENGTH`` bytes in longer words, that also stand elsewhere.

    They are cut from ``text``; a character cut in two goes whole.
    """
    @F.arrow_udf("string")
    def decoded(kept: pa.Array) -> pa.Array:
        return pa.array([k.as_py().decode("utf-8", "ignore") for k in kept], pa.string())

    found = remove_repeats(docs, fill_words=True)
    text = F.when(F.col("n_removed") > 0, decoded("kept")).otherwise(F.col("text"))
    return found.withColumn("text", text).select(docs.columns)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every stored document once repeated passages are cut, with a digest of it."""
    found = remove_repeats(load(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

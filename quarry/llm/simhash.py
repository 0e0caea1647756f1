"""Near-duplicate documents by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import smallest_reachable
from quarry.llm.tables import load, packed, stage, unpacked

#: A fingerprint's population count is taken over each of its four 16-bit parts.
PARTS = 4
#: Fingerprints compared in one tile; bounds a task's comparison matrix.
TILE = 4096

_hash = partial(xxhash.xxh64_intdigest, seed=42)


def simhash(text: bytes, shingle: int) -> int:
    """The majority of each bit over the hashes of all ``shingle``-word runs, repeats included."""
    words = text.lower().split()
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words] if words else []
    hashes = np.fromiter(map(_hash, map(b" ".join, runs)), dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text, shingle: int):
    """Column with the signed 64-bit fingerprint of a text column; null and blank texts give 0."""
    @F.arrow_udf("long")
    def compute(texts: pa.Array) -> pa.Array:
        found = [simhash(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle) for t in texts]
        return pa.array(np.array(found, dtype=np.uint64).view(np.int64))

    return compute(text)


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Pairs ``(a, b)`` of different fingerprints in column ``fingerprint`` within ``radius`` bits.

    Exact: fingerprints are tiled by the population counts of their four parts, and two tiles are
    compared (exclusive-or and bit count in NumPy) only if those counts differ by no more than
    ``radius`` in all, since every differing bit changes a count by one.  A fingerprint has at most
    2,080 others within two bits, however many documents share it.
    """
    value = F.col("fingerprint")
    counts = [F.bit_count(F.shiftrightunsigned(value, 16 * p).bitwiseAND(0xFFFF)) for p in range(PARTS)]
    tiled = prints.select("fingerprint").distinct().withColumn("tile", F.array(*counts))
    # At most 17^4 tiles exist, so the table of their sizes may be broadcast.
    sizes = tiled.groupBy("tile").agg(F.ceil(F.count("*") / TILE).alias("pieces"))
    tiles = (tiled.join(F.broadcast(sizes), "tile")
             .groupBy("tile", F.pmod(F.xxhash64("fingerprint"), "pieces").alias("piece"))
             .agg(F.collect_list("fingerprint").alias("prints")))
    steps = [s for s in product(range(-radius, radius + 1), repeat=PARTS)
             if sum(map(abs, s)) <= radius and s >= (0,) * PARTS]
    reach = F.explode(F.array(*(F.array(*(F.lit(x) for x in s)) for s in steps)))
    left = (tiles.withColumn("step", reach)
            .select(F.zip_with("tile", "step", lambda t, s: t + s).alias("tile"), F.col("piece").alias("left_piece"),
                    F.col("prints").alias("left"), (F.array_max(F.transform("step", F.abs)) == 0).alias("same")))
    pairs = left.join(tiles, "tile").filter("not same or left_piece <= piece").select("left", "prints")

    def compare(batches):
        for batch in batches:
            found = [_within(np.array(a, dtype=np.int64), np.array(b, dtype=np.int64), radius)
                     for a, b in zip(batch["left"].to_numpy(zero_copy_only=False),
                                     batch["prints"].to_numpy(zero_copy_only=False))]
            a, b = (np.concatenate([f[i] for f in found] or [np.zeros(0, np.int64)]) for i in (0, 1))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return pairs.mapInArrow(compare, "a long, b long")


def _within(a: np.ndarray, b: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    i, j = np.nonzero(np.bitwise_count((a[:, None] ^ b[None, :]).view(np.uint64)) <= radius)
    other = a[i] != b[j]
    return a[i[other]], b[j[other]]


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Each document's id, ``fingerprint`` and ``component_id``, the smallest id it is linked to.

    Fingerprints link at ``radius`` or fewer differing bits; links are followed to whole groups.
    Words are split at ASCII white space and lower-cased in A-Z.  Null, empty and blank texts have
    fingerprint zero and link like any other.  Repeated rows share a group; a null id is ignored
    when the smallest is taken, and an empty table gives an empty result.
    """
    prints = stage(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle).alias("fingerprint")),
                   "fingerprints")
    groups = smallest_reachable(fingerprint_links(prints, radius))
    firsts = prints.groupBy("fingerprint").agg(F.min("id").alias("first"))
    # A fingerprint without links is its own group.
    grouped = (firsts.join(groups, firsts["fingerprint"] == groups["node"], "left")
               .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("group")))
    least = grouped.groupBy("group").agg(F.min("first").alias("component_id"))
    members = grouped.join(least, "group").select("fingerprint", "component_id")
    return prints.join(members, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """Documents with one left of each near-duplicate group: the one with the smallest ``doc_id``.

    Null ids count as the largest.  Rows are told apart by a number of their own, so documents that
    repeat an id, or have none, stay unless their texts are near-duplicates.
    """
    rows = stage(packed(docs).withColumn("number", F.monotonically_increasing_id()), "numbered-documents")
    rank = F.struct(F.col("row.doc_id").isNull().alias("no_id"), F.col("row.doc_id").alias("doc_id"), "number")
    groups = near_duplicates(rows.select(rank.alias("rank"), "row.text"), shingle, radius, "rank")
    kept = groups.filter(F.col("rank.number") == F.col("component_id.number")).select("rank.number")
    return unpacked(rows.join(kept, "number", "left_semi"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all stored documents, fingerprints as 16 hexadecimal digits."""
    found = near_duplicates(load(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))

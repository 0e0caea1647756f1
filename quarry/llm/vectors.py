"""Near-duplicate vectors, found by counting collisions in many one-dimensional projections."""

from __future__ import annotations

from math import comb, erf, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import smallest_reachable
from quarry.llm.tables import load, stage

#: Vectors compared in one tile.
TILE = 2048
#: Vectors whose collisions are counted at once; their counts stay in the processor's cache.
QUERIES = 128
#: Random directions that vectors are projected on.
PROJECTIONS = 16
#: Share of the pairs just at the least similarity that must reach the collision count.
RECALL = 0.995
SEED = 29


def window_and_count(least: float) -> tuple[float, int]:
    """Half width of a query's window, and the collisions that a pair of cosine ``least`` reaches with ``RECALL``.

    The difference of two unit vectors, projected on a normal direction, is normal with their distance as
    deviation; closer pairs collide more often.
    """
    distance = sqrt(2 - 2 * least)
    window = 1.4 * distance
    hit = erf(window / distance / sqrt(2))
    chance = [comb(PROJECTIONS, k) * hit ** k * (1 - hit) ** (PROJECTIONS - k) for k in range(PROJECTIONS + 1)]
    return window, max(c for c in range(PROJECTIONS + 1) if sum(chance[c:]) >= RECALL)


def colliding_pairs(a: np.ndarray, b: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``a`` and ``b`` (unit vectors) with cosine ``least`` or more among those that collide often enough."""
    window, enough = window_and_count(least)
    directions = np.random.default_rng(SEED).standard_normal((a.shape[1], PROJECTIONS))
    ours, theirs = a @ directions, b @ directions
    order = np.argsort(ours, axis=0)
    rank = np.argsort(order, axis=0).astype(np.uint32)
    low, high = (np.stack([np.searchsorted(ours[order[:, k], k], theirs[:, k] + w, side=s) for k in range(PROJECTIONS)])
                 .astype(np.uint32) for w, s in ((-window, "left"), (window, "right")))
    if len(a) < 1 << 16:
        rank, low, high = (x.astype(np.uint16) for x in (rank, low, high))
    found = []
    for at in range(0, len(b), QUERIES):
        part = slice(at, at + QUERIES)
        counts = np.zeros((len(a), len(b[part])), dtype=np.uint8)
        for k in range(PROJECTIONS):
            # Unsigned, so a place before the window is as far off as one behind it.
            counts += rank[:, k, None] - low[k, part] < high[k, part] - low[k, part]
        i, j = np.nonzero(counts >= enough)
        found.append((i, j + at))
    i, j = (np.concatenate([f[x] for f in found]) for x in (0, 1))
    close = np.zeros(len(i), dtype=bool)
    for at in range(0, len(i), 1 << 16):
        part = slice(at, at + (1 << 16))
        close[part] = np.einsum("ij,ij->i", a[i[part]], b[j[part]]) >= least
    return i[close], j[close]


def _linked(a: dict, b: dict, least: float, same: bool) -> dict[str, np.ndarray]:
    """For each vector linked within two tiles: copies it links to, and the smallest id of its local group."""
    i, j = colliding_pairs(a["unit"], b["unit"], least)
    if same:
        i, j = i[i < j], j[i < j]
    ids = a["id"] if same else np.concatenate([a["id"], b["id"]])
    copies = a["copies"] if same else np.concatenate([a["copies"], b["copies"]])
    j = j if same else j + len(a["id"])
    links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
    root = ids.copy()
    while True:
        before = root.copy()
        least_root = np.minimum(root[i], root[j])
        np.minimum.at(root, i, least_root)
        np.minimum.at(root, j, least_root)
        if (root == before).all():
            break
    found = links > 0
    return {"a": ids[found], "b": root[found], "links": links[found].astype(np.int64)}


def near_duplicates(vectors: DataFrame, least: float = 0.95, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """Links between vectors whose cosine is at least ``least``, whatever their labels.

    Returns one row per vector: its id, ``n_links`` (other vectors linked directly), ``component_id``
    (smallest id reachable by links) and ``kept`` (whether that is its own).  Equal vectors are merged
    first.  The others are dealt into tiles; within two tiles, pairs that lie in each other's window on
    enough of the sorted projections are checked by their cosine in double precision.  All tiles meet, so
    the work grows with the square of the number of different vectors.

    Vectors that are null, zero or of no length, or hold null or non-finite components, link with
    nothing, and neither do vectors without an id; vectors of different length do not link.  Rows that repeat an
    id are separate vectors, but what is found for one of them counts for all.
    """
    vector = F.col(vector_col).cast("array<double>")
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False)) & F.col(id_col).isNotNull()
    rows = stage(vectors.select(F.col(id_col).alias("id"), F.when(usable, vector).alias("vector")), "vectors")
    kinds = stage(rows.filter("vector is not null").groupBy("vector")
                  .agg(F.min("id").alias("node"), F.count("*").alias("copies")), "vector-kinds")
    pieces = 1 + kinds.count() // TILE
    tiles = (kinds.groupBy(F.size("vector").alias("length"), F.pmod(F.xxhash64("node"), F.lit(pieces)).alias("tile"))
             .agg(F.collect_list(F.struct("node", "copies", "vector")).alias("rows")))
    left = tiles.select("length", F.col("tile").alias("first"), F.col("rows").alias("left"),
                        F.explode(F.sequence("tile", F.lit(pieces - 1))).alias("tile"))
    pairs = left.join(tiles, ["length", "tile"]).select((F.col("first") == F.col("tile")).alias("same"), "left", "rows")

    def read(column: pa.ListScalar) -> dict[str, np.ndarray]:
        items = column.values
        flat = items.field("vector").flatten().to_numpy().reshape(len(items), -1)
        flat = flat / np.abs(flat).max(axis=1, keepdims=True)
        return {"id": items.field("node").to_numpy(), "copies": items.field("copies").to_numpy(),
                "unit": flat / np.linalg.norm(flat, axis=1, keepdims=True)}

    def compare(batches):
        for batch in batches:
            for same, a, b in zip(batch["same"].to_pylist(), batch["left"], batch["rows"]):
                yield pa.RecordBatch.from_pydict(_linked(read(a), read(b), least, same))

    found = stage(pairs.mapInArrow(compare, "a long, b long, links long"), "vector-links")
    groups = smallest_reachable(found).withColumnRenamed("node", "a")
    links = found.groupBy("a").agg(F.sum("links").alias("links")).join(groups, "a", "left")
    nodes = kinds.join(links, kinds["node"] == links["a"], "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"))
    joined = rows.join(nodes, "vector", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"))
    return joined.withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all stored embeddings."""
    return near_duplicates(load(spark, data_dir, "embeddings"))

"""Uniform shuffle of a table into shards of exact size, with built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import load, packed, stage, unpacked

#: Rows that are ordered together inside a shard.
BUCKET_ROWS = 20_000
#: The communication matrix is broadcast up to this many cells; a larger one is joined by shuffling.
BROADCAST_CELLS = 4_000_000
#: Standard deviations around the mean within which a count is drawn; the rest has less than 1e-20.
REACH = 10


def uniform(*seeds: Column) -> Column:
    """A number in [0, 1) that depends on ``seeds`` alone, so that a repeated task draws it again."""
    return F.shiftrightunsigned(F.xxhash64(*seeds), 11) * F.lit(2.0 ** -53)


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def hypergeometric(u: Column, population: Column, marked: Column, drawn: Column) -> Column:
    """How many of ``drawn`` items out of ``population`` are among its ``marked`` ones, by inversion at ``u``.

    Relative probabilities follow from one count to the next by a ratio of four factors, so no
    factorials are needed.
    """
    n, k, m = (c.cast("double") for c in (population, marked, drawn))
    others = F.greatest(n, F.lit(1.0))
    spread = F.sqrt(m * (k / others) * (1 - k / others) * (n - m) / F.greatest(n - 1, F.lit(1.0)))
    low = F.greatest(F.lit(0.0), m + k - n, F.floor(m * k / others - REACH * spread - REACH))
    high = F.least(m, k, F.ceil(m * k / others + REACH * spread + REACH))

    def step(s: Column, count: Column) -> Column:
        ratio = (k - count) * (m - count) / ((count + 1) * (n - k - m + count + 1))
        return F.struct((s["weight"] * ratio).alias("weight"), (s["total"] + s["weight"]).alias("total"),
                        (s["below"] + F.when(s["total"] + s["weight"] <= s["goal"], 1).otherwise(0)).alias("below"))

    def run(bounds: Column, goal: Column, result: str) -> Column:
        start = F.struct(F.lit(1.0).alias("weight"), F.lit(0.0).alias("total"), F.lit(0).cast("long").alias("below"))
        counts = F.sequence(bounds["low"], bounds["high"])
        return F.aggregate(counts, start, lambda s, c: step(F.struct(s["weight"].alias("weight"),
                                                                     s["total"].alias("total"),
                                                                     s["below"].alias("below"),
                                                                     goal.alias("goal")), c.cast("double")),
                           lambda s: s[result])

    bounds = F.struct(low.cast("long").alias("low"), high.cast("long").alias("high"))
    return _let(bounds, lambda b: _let(u * run(b, F.lit(-1.0), "total"), lambda goal: b["low"] + F.least(
        b["high"] - b["low"], run(b, goal, "below"))))


def _split(quota: Column, rows: Column, *seeds: Column) -> Column:
    """How many of ``rows`` rows, drawn from all that ``quota`` counts by shard, go to each shard."""
    start = F.struct(F.aggregate(quota, F.lit(0).cast("long"), lambda a, b: a + b).alias("population"),
                     rows.cast("long").alias("rows"), F.array().cast("array<long>").alias("drawn"))

    def draw(s: Column, places: Column) -> Column:
        count = hypergeometric(uniform(*seeds, F.size(s["drawn"])), s["population"], places, s["rows"])
        return _let(count, lambda x: F.struct((s["population"] - places).alias("population"),
                                              (s["rows"] - x).alias("rows"), F.array_append(s["drawn"], x).alias("drawn")))

    return F.aggregate(quota, start, draw, lambda s: s["drawn"])


def communication_matrix(sizes: DataFrame, quota: list[int], seed: int) -> DataFrame:
    """Rows that each partition sends to each shard: ``(part, to)`` with one count per shard.

    ``sizes`` has ``part`` and ``n``.  The counts are distributed as under a uniform permutation of all
    rows, given the sizes of partitions and shards: the partitions are halved again and again, and
    each half draws its share of the places that its parent has in every shard.
    """
    parts = F.array_sort(F.collect_list(F.struct("part", "n")))
    nodes = sizes.agg(parts.alias("parts")).filter(F.size("parts") > 0).withColumn(
        "to", F.array(*(F.lit(q).cast("long") for q in quota)))
    for _ in range(max(0, sizes.count() - 1).bit_length()):
        half = F.ceil(F.size("parts") / 2).cast("int")
        split = nodes.withColumn("left", F.slice("parts", F.lit(1), half))
        rows = F.aggregate("left", F.lit(0).cast("long"), lambda a, p: a + p["n"])
        split = split.withColumn("went", F.when(F.size("parts") == 1, F.col("to")).otherwise(
            _split(F.col("to"), rows, F.lit(seed), F.col("parts")[0]["part"], F.size("parts"))))
        rest = F.struct(F.slice("parts", half + 1, F.size("parts")).alias("parts"),
                        F.zip_with("to", "went", lambda a, b: a - b).alias("to"))
        nodes = (split.select(F.explode(F.array(F.struct(F.col("left").alias("parts"), F.col("went").alias("to")), rest))
                              .alias("node")).select("node.*").filter(F.size("parts") > 0))
    return nodes.select(F.col("parts")[0]["part"].alias("part"), "to")


def shuffle_into_shards(rows: DataFrame, shards: int = 16, seed: int = 17) -> DataFrame:
    """Put every row at a uniformly random place: columns ``shard`` and ``slot`` (from 0, without gaps).

    Shard sizes differ by one row at most.  Each partition orders its rows at random, the
    communication matrix says how many of them go to which shard, and the rows are exchanged once and
    ordered at random again.  Rows are told apart by their place, not their content, so nulls and
    repeated rows are like any others; columns named ``shard`` or ``slot`` are replaced.
    """
    mixed = (packed(rows).withColumn("_order", uniform(F.lit(seed), F.monotonically_increasing_id()))
             .sortWithinPartitions("_order").withColumn("_id", F.monotonically_increasing_id()))
    staged = stage(mixed.withColumns({"_part": F.shiftright("_id", 33), "_at": F.col("_id").bitwiseAND((1 << 33) - 1)})
                   .drop("_order", "_id"), "shuffled")
    sizes = stage(staged.groupBy(F.col("_part").alias("part")).agg(F.count("*").alias("n")), "partition-sizes")
    found = sizes.agg(F.count("*").alias("parts"), F.coalesce(F.sum("n"), F.lit(0)).alias("rows")).first()
    quota = [found["rows"] // shards + (s < found["rows"] % shards) for s in range(shards)]
    buckets = 1 + found["rows"] // (shards * BUCKET_ROWS)

    ends = F.aggregate("to", F.array().cast("array<long>"),
                       lambda a, n: F.array_append(a, n + F.coalesce(F.try_element_at(a, F.lit(-1)), F.lit(0))))
    matrix = stage(communication_matrix(sizes, quota, seed), "communication").select(
        F.col("part").alias("_part"), ends.alias("_ends"))
    if found["parts"] * shards <= BROADCAST_CELLS:
        matrix = F.broadcast(matrix)
    sent = staged.join(matrix, "_part").withColumns({
        "shard": F.size(F.filter("_ends", lambda end: end <= F.col("_at"))),
        "_order": F.xxhash64(F.lit(seed + 1), "_part", "_at")}).drop("_ends")
    sent = sent.withColumn("_bucket", F.pmod("_order", F.lit(buckets)))

    before = "sum(n) over (partition by shard order by _bucket rows between unbounded preceding and 1 preceding)"
    starts = (sent.groupBy("shard", "_bucket").agg(F.count("*").alias("n"))
              .select("shard", "_bucket", F.expr(f"coalesce({before}, 0)").alias("_start")))
    place = F.expr("row_number() over (partition by shard, _bucket order by _order, _part, _at)")
    placed = sent.join(starts, ["shard", "_bucket"]).withColumn("slot", F.col("_start") + place - 1)
    return unpacked(placed, "shard", "slot")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every stored document in a uniform shuffle, with size and checksum of its text."""
    docs = shuffle_into_shards(load(spark, data_dir, "documents").select("doc_id", "text"))
    return docs.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"), "shard",
        "slot", F.lit(None).cast("int").alias("grown_shard"))

"""What each text filter removes, and what it adds to the others, for every order of applying them."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import load, stage

FILTERS = "ABCDE"
#: Rows whose posting lists are merged at once.
RANGE_ROWS = 1 << 16

LISTS = (*FILTERS, "good", "toxic")
_SIZES = "part string, filter string, before int, removed long, good_lost long, toxic_lost long"


def merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union of two sorted id lists: the shorter one's ids are searched in the longer one and put in place."""
    short, long = (a, b) if len(a) < len(b) else (b, a)
    at, known = _found(short, long)
    return np.insert(long, at[~known], short[~known])


def without(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Sorted ids of ``a`` that are not in ``b``; the shorter list is searched in the longer one."""
    if len(a) < len(b):
        return a[~_found(a, b)[1]]
    at, known = _found(b, a)
    return np.delete(a, at[known])


def _found(ids: np.ndarray, within: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.searchsorted(within, ids)
    known = np.zeros(len(ids), dtype=bool)
    inside = at < len(within)
    known[inside] = within[at[inside]] == ids[inside]
    return at, known


def removals(lists: dict[str, np.ndarray]) -> Iterator[tuple[str, int, int, int, int]]:
    """For each filter and each set of others applied before it (a bit mask), what it still removes.

    Gives the filter, the mask, and how many ids it removes: in all, of ``good`` and of ``toxic``.
    Unions are built from smaller ones, one merge each.
    """
    gone = {0: np.zeros(0, dtype=np.int64)}
    for mask in range(1, 1 << len(FILTERS)):
        last = mask.bit_length() - 1
        gone[mask] = merged(gone[mask ^ (1 << last)], lists[FILTERS[last]])
    for place, name in enumerate(FILTERS):
        for mask, before in gone.items():
            if not mask >> place & 1:
                removed = without(lists[name], before)
                yield (name, mask, len(removed), *(len(removed) - len(without(removed, lists[label]))
                                                   for label in ("good", "toxic")))


def _merge_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for row in range(batch.num_rows):
            lists = {name: batch.column(name)[row].values.to_numpy() for name in LISTS}
            out += [(batch.column("part")[row].as_py(), *sizes) for sizes in removals(lists)]
        names = [field.split()[0] for field in _SIZES.split(", ")]
        types = [pa.string(), pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        columns = zip(*out) if out else [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def audit(rows: DataFrame) -> DataFrame:
    """Effects of the filters in every order, from one row per document: ``part``, one flag per filter
    (true: it fails), ``good`` and ``toxic``.

    Rows are numbered and dealt into ranges of ``RANGE_ROWS``.  Each part of a range becomes one
    sorted list of failing numbers per filter, so no part, however large, meets in one task.  The sizes of
    unions and differences of these lists add up over the ranges.

    Returns per ``part``, ``filter_order`` and ``step`` (from 1; its filter is that letter of the
    order) the documents ``kept`` after it, ``removed`` by it, ``redundant`` (failing it, removed
    before), ``unique_fails`` (failing it alone), ``good_lost`` and ``toxic_lost`` (removed by it), and
    ``shapley``: what the filter removes, summed over all orders.
    """
    numbered = stage(rows.withColumn("_row", F.monotonically_increasing_id()), "filter-flags")
    lists = [F.array_sort(F.collect_list(F.when(F.col(name), F.col("_row")))).alias(name) for name in LISTS]
    postings = numbered.groupBy("part", F.floor(F.col("_row") / RANGE_ROWS).alias("_range")).agg(*lists)
    sizes = (postings.select("part", *LISTS).mapInArrow(_merge_ranges, _SIZES).groupBy("part", "filter", "before")
             .agg(*(F.sum(c).alias(c) for c in ("removed", "good_lost", "toxic_lost"))))
    by_part = sizes.groupBy("part").agg(F.map_from_entries(F.collect_list(F.struct(
        F.concat("filter", F.col("before").cast("string")),
        F.struct("removed", "good_lost", "toxic_lost")))).alias("sizes"))
    totals = numbered.groupBy("part").agg(F.count("*").alias("documents"))

    orders = F.explode(F.array(*(F.lit("".join(order)) for order in permutations(FILTERS)))).alias("filter_order")
    steps = by_part.join(totals, "part").select("part", "documents", "sizes", orders).select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))
    return steps.select("part", "filter_order", "step", *_effects())


def _effects() -> list[Column]:
    """Columns of a step, looked up among a part's ``sizes`` by filter and the set applied before it."""
    def mask(letters: Column) -> Column:
        return F.aggregate(F.split(letters, ""), F.lit(0), lambda bits, letter: bits + F.when(
            letter == "", 0).otherwise(F.pow(F.lit(2.0), F.instr(F.lit(FILTERS), letter) - 1).cast("int")))

    def size(letter: Column, before: Column, name: str = "removed") -> Column:
        return F.element_at("sizes", F.concat(letter, before.cast("string")))[name]

    order, step = F.col("filter_order"), F.col("step")
    letter = F.substring(order, step, F.lit(1))
    before = mask(F.substring(order, F.lit(1), step - 1))
    gone = F.aggregate(F.sequence(F.lit(1), step), F.lit(0).cast("long"), lambda total, k: total + size(
        F.substring(order, k, F.lit(1)), mask(F.substring(order, F.lit(1), k - 1))))
    others = mask(F.lit(FILTERS)) - mask(letter)
    # A set of k filters comes first, in any order, and the rest last: k! (n - 1 - k)! orders.
    last = len(FILTERS) - 1
    sets = F.filter(F.sequence(F.lit(0), F.lit((1 << len(FILTERS)) - 1)),
                    lambda m: m.bitwiseAND(mask(letter)) == 0)
    shapley = F.aggregate(sets, F.lit(0).cast("long"), lambda total, m: total + size(letter, m) * (
        F.factorial(F.bit_count(m)) * F.factorial(last - F.bit_count(m))))
    return [(F.col("documents") - gone).alias("kept"), size(letter, before).alias("removed"),
            (size(letter, F.lit(0)) - size(letter, before)).alias("redundant"),
            size(letter, others).alias("unique_fails"), size(letter, before, "good_lost").alias("good_lost"),
            size(letter, before, "toxic_lost").alias("toxic_lost"), shapley.alias("shapley")]


def failed_filters(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` (language) and whether each filter fails a document's whole text.

    A: under 100 words.  B: under 80 % of the words are distinct.  C: over 10 % of the characters are
    capitals A to Z.  D: holds one of ``#$%&*|``.  E: a document with a smaller id has the same text.
    A null text counts as empty.  Documents with a null id are nobody's repeat, and rows that share
    an id are not each other's.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    flags = docs.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"),
        F.length(text).alias("characters"), F.length(F.regexp_replace(text, "[^A-Z]+", "")).alias("capitals"),
        text.rlike("[#$%&*|]").alias("D"), F.transform(F.array(words), lambda w: F.struct(
            F.size(w).alias("words"), F.size(F.array_distinct(w)).alias("distinct")))[0].alias("n"))
    flags = stage(flags.select("doc_id", "part", "digest", (F.col("n.words") < 100).alias("A"),
                               (100 * F.col("n.distinct") < 80 * F.col("n.words")).alias("B"),
                               (100 * F.col("capitals") > 10 * F.col("characters")).alias("C"), "D"), "text-flags")
    # Joined on text and id together, so that copies of one text do not meet under one key.
    first = flags.groupBy("digest").agg(F.min("doc_id").alias("first")).select("digest", F.col("first").alias("doc_id"),
                                                                               F.lit(True).alias("is_first"))
    return flags.join(first, ["digest", "doc_id"], "left").select(
        "doc_id", "part", "A", "B", "C", "D", (F.col("is_first").isNull() & F.col("doc_id").isNotNull()).alias("E"))


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of all documents by language, with what is lost of the good and the toxic ones."""
    labels = load(spark, data_dir, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    flags = failed_filters(load(spark, data_dir, "documents"))
    return audit(flags.join(labels, "doc_id", "left").drop("doc_id"))

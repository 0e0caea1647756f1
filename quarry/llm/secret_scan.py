"""Secrets in texts: known shapes of keys and passwords, and strings that pass a battery of randomness tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import load, stage

#: Values assigned to a telling name; the value is group 1.
ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Shortest value of an assignment that counts.
ASSIGNED_LENGTH = 8
#: Access key ids: 16 characters or more.
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
#: Hexadecimal strings: 32 characters or more.
HEX_STRING = r"[0-9a-f]{32,}"
#: Kinds of spans, in the order in which equal starts are listed.
KINDS = ("assign", "access", "hex", "random")

#: Strings that are tested for randomness; longer runs are tested piece by piece.
CANDIDATE = r"[A-Za-z0-9+/_-]{20,512}"
SYMBOLS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/_-"
#: Alphabets: a string belongs to the first that holds all of it. Each has a pattern, its number of
#: symbols, and how often two symbols of ordinary writing in it agree (numbers cannot be told from random ones).
ENCODINGS = ((r"^[0-9]+$", 10, 0.1), (r"^([0-9a-f]+|[0-9A-F]+)$", 16, 0.15), (r"^([a-z]+|[A-Z]+)$", 26, 0.065),
             (r"^([0-9a-z]+|[0-9A-Z]+)$", 36, 0.06), (r"", 64, 0.055))
#: Share of neighbours in ordinary writing that differ in kind (small, capital, digit, sign).
KIND_CHANGES = 0.2
#: Correlation of neighbours from which a string counts as a pattern (an alphabet, a ramp, an alternation).
PATTERN_CORRELATION = 0.8
#: Expected share of ordinary strings among those reported as random.
FALSE_DISCOVERIES = 0.01
#: Steps of evidence in a factor of ten of probability, and the most steps told apart.
STEPS, MOST_STEPS = 10, 300

_BLOCK = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often and wherever ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _running_totals(numbers: Column, start: Column) -> Column:
    """``start``, then the sums up to and with each number.  Copies the sums at each step."""
    return F.aggregate(numbers, F.array(start), lambda done, x: F.concat(done, F.array(F.element_at(done, -1) + x)))


def running_totals(numbers: Column) -> Column:
    """Sums of an array of longs up to and with each place; block by block, so that long arrays stay cheap."""
    def totals(blocks: Column) -> Column:
        sums = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0).cast("long"), lambda s, x: s + x))
        return let(_running_totals(sums, F.lit(0).cast("long")), lambda starts: F.flatten(F.transform(
            blocks, lambda b, i: F.slice(_running_totals(b, F.get(starts, i)), F.lit(2), F.size(b)))))

    return let(numbers, lambda whole: let(F.transform(
        F.sequence(F.lit(0), F.floor(F.size(whole) / _BLOCK).cast("int")),
        lambda b: F.slice(whole, b * _BLOCK + 1, _BLOCK)), totals))


def matches(text: Column, pattern: str, value_group: int = 0) -> Column:
    """Leftmost matches that do not overlap: ``start`` and ``end`` in characters, and the ``value`` of a group.

    The text between matches is split off with the same pattern; lengths then add up to places.
    """
    def placed(found: Column) -> Column:
        steps = F.zip_with(F.split(text, pattern, -1), found,
                           lambda gap, match: (F.length(gap) + F.coalesce(F.length(match), F.lit(0))).cast("long"))
        values = found if value_group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group))
        places = F.arrays_zip(found.alias("match"), values.alias("value"), running_totals(steps).alias("end"))
        return F.transform(F.slice(places, F.lit(1), F.size(found)), lambda p: F.struct(
            (p["end"] - F.length(p["match"])).alias("start"), p["end"].alias("end"), p["value"].alias("value")))

    spans = let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)
    nothing = F.array().cast("array<struct<start:long,end:long,value:string>>")
    return F.coalesce(F.when(text.rlike(pattern), spans), nothing)


def as_spans(found: Column, kind: int) -> Column:
    """Matches as spans of one kind, ordered by start, then kind."""
    return F.transform(found, lambda m: F.struct(
        m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end")))


def of_kind(spans: Column, kind: int) -> Column:
    return F.filter(spans, lambda s: s["kind"] == kind)


def unlike_writing(token: Column) -> Column:
    """How many standard deviations a string is from ordinary writing, in the test that tells least.

    Three tests, on the alphabet that the string's symbols suggest.  Uniformity: chi-squared of the
    symbol counts, against its value for writing of that length.  Runs: changes between small letters,
    capitals, digits and signs.  Serial correlation: of neighbouring symbols, against a pattern's.
    Each is measured from what writing would give, so a short string, which shows little, stays near it.
    """
    n = F.length(token).cast("double")
    size, excess = (F.coalesce(*(F.when(token.rlike(pattern), F.lit(value)) for pattern, value in column)) for column in (
        [(pattern, float(symbols)) for pattern, symbols, _ in ENCODINGS],
        [(pattern, symbols * agreement - 1) for pattern, symbols, agreement in ENCODINGS]))
    squares = F.aggregate(F.lit(list(SYMBOLS)), F.lit(0.0), lambda total, symbol: total + F.pow(
        n - F.length(F.replace(token, symbol, F.lit(""))), F.lit(2.0)))
    spread = n * excess
    uniformity = (size - 1 + spread - (size * squares / n - n)) / F.sqrt(2 * (size - 1 + 2 * spread))

    changes = F.regexp_count(token, F.lit("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+")) - 1
    runs = (changes - KIND_CHANGES * (n - 1)) / F.sqrt(KIND_CHANGES * (1 - KIND_CHANGES) * (n - 1))

    serial = let(neighbour_correlation(token), lambda correlation: F.when(correlation.isNull(), F.lit(0.0)).otherwise(
        (F.atanh(F.lit(PATTERN_CORRELATION)) - F.atanh(F.least(F.abs(correlation), F.lit(0.999)))) * F.sqrt(n - 3)))
    return F.least(uniformity, runs, serial)


def neighbour_correlation(token: Column) -> Column:
    """Correlation of each symbol's place in ``SYMBOLS`` with the next one's; null if all are equal."""
    def total(numbers: Column) -> Column:
        return F.aggregate(numbers, F.lit(0.0), lambda s, v: s + v)

    def correlation(centred: Column) -> Column:
        products = F.zip_with(F.slice(centred, F.lit(1), F.size(centred) - 1), F.slice(centred, F.lit(2), F.size(centred)),
                              lambda a, b: a * b)
        return F.try_divide(total(products), total(F.transform(centred, lambda v: v * v)))

    values = F.transform(F.split(token, ""), lambda symbol: F.instr(F.lit(SYMBOLS), symbol).cast("double"))
    return let(values, lambda v: let(total(v) / F.size(v), lambda mean: let(
        F.transform(v, lambda x: x - mean), correlation)))


def evidence(deviations: Column) -> Column:
    """Steps of ``10 ** (-1 / STEPS)`` that the chance of such a string in ordinary writing lies below 1.

    Uses the bound ``exp(-z * z / 2) / 2`` of the normal tail, so the chance is never put too low.
    """
    bound = (deviations * deviations / 2 + F.log(F.lit(2.0))) / F.log(F.lit(10.0))
    steps = F.floor(bound * STEPS).cast("int")
    return F.when(deviations > 0, F.least(steps, F.lit(MOST_STEPS))).otherwise(F.lit(0))


def length_class(n: Column) -> Column:
    """Strings are judged among those of like length: four classes for each doubling."""
    return F.floor(F.log2(n.cast("double")) * 4).cast("int")


def thresholds(candidates: DataFrame, share: float = FALSE_DISCOVERIES) -> dict[int, int]:
    """For each length class of ``(length_class, evidence)`` rows, the least evidence to report.

    Benjamini and Hochberg's rule within each class: the most strings such that the chance of the
    weakest, times the number tested, is at most ``share`` of those reported.  At most a few dozen
    classes and ``MOST_STEPS`` steps in each reach one task; classes without a discovery are left out.
    """
    counts = candidates.groupBy("length_class", "evidence").agg(F.count("*").alias("n"))
    steps = (counts.groupBy("length_class").agg(F.sum("n").alias("tested"),
                                                F.collect_list(F.struct("evidence", "n")).alias("steps"))
             .select("length_class", "tested", "steps", F.explode("steps.evidence").alias("least")))
    reported = F.aggregate(F.filter("steps", lambda s: s["evidence"] >= F.col("least")), F.lit(0).cast("long"),
                           lambda total, s: total + s["n"])
    passing = steps.where(F.pow(F.lit(10.0), -F.col("least") / STEPS) * F.col("tested") <= share * reported)
    return {r[0]: r[1] for r in passing.groupBy("length_class").agg(F.min("least")).collect()}


def find_secrets(docs: DataFrame, share: float = FALSE_DISCOVERIES) -> DataFrame:
    """All secrets of each text: ``doc_id`` and ``spans``, an array of ``(start, kind, end)`` by start and kind.

    ``kind`` is a place in ``KINDS``: assigned values, access key ids and hexadecimal strings by
    their shape, then strings of 20 characters or more that are random by :func:`unlike_writing`.  A
    random string is listed beside the shape it may have.  Places count characters; ``end`` is exclusive.

    Whole texts are read, in one pass; what it finds is staged, and thresholds come from all of it.  No text
    leaves its task.  Null and empty texts have no spans; every row gives one row, repeated and null ids
    included.  Other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    shaped = [F.filter(matches(text, ASSIGNED, 1), lambda m: F.length(m["value"]) >= ASSIGNED_LENGTH),
              matches(text, ACCESS_KEY), matches(text, HEX_STRING)]
    base = F.concat(*(as_spans(found, kind) for kind, found in enumerate(shaped)))
    tested = F.transform(matches(text, CANDIDATE), lambda m: F.struct(
        m["start"].alias("start"), m["end"].alias("end"),
        length_class(m["end"] - m["start"]).alias("length_class"), evidence(unlike_writing(m["value"])).alias("evidence")))
    found = stage(docs.select("doc_id", base.alias("base"), tested.alias("tested")), "secrets")

    limits = thresholds(found.select(F.inline("tested")), share)
    if limits:
        least = F.create_map(*(F.lit(v) for item in limits.items() for v in item))
        random = F.filter("tested", lambda c: F.coalesce(c["evidence"] >= least[c["length_class"]], F.lit(False)))
    else:
        random = F.slice("tested", 1, 0)
    return found.select("doc_id", F.array_sort(
        F.concat("base", as_spans(random, KINDS.index("random")))).alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.lit(list(KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its number of secrets of each known shape, a checksum of those, and all spans."""
    found = find_secrets(load(spark, data_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"] < KINDS.index("random"))
    counts = [F.size(of_kind(F.col("spans"), kind)).cast("long").alias(f"n_{name}")
              for kind, name in enumerate(KINDS[:-1])]
    return found.select("doc_id", *counts, F.sha2(span_list(base), 256).alias("base_sha256"),
                        span_list(F.col("spans")).alias("spans"))

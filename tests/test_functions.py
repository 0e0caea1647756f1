"""Column expressions on small hand-built rows, odd values included."""

from __future__ import annotations

import unicodedata

import pytest
from pyspark.sql import functions as F

from quarry.functions.amounts import amount_outcome, clamp_min, parse_amount
from quarry.functions.formatting import format_money, share_percent


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_parse_amount(spark):
    raw = ["1,200", "12.7", "-99", "-", "1e3", "3000000000", " 2,788,393 ", "approx 5000", "", None, "-0", "+7",
           "28,754.00", "12.", "0"]
    got = [r[0] for r in one_col(spark, raw).select(parse_amount(F.col("v"))).collect()]
    assert got == [1200, 12, -99, None, None, None, 2788393, None, None, None, 0, 7, 28754, None, 0]


def test_amount_outcomes(spark):
    raw = [None, "x", "", "99999999999", "-5", "0", "0.9", "12"]
    got = [r[0] for r in one_col(spark, raw).select(amount_outcome(F.col("v"))).collect()]
    assert got == ["missing", "unparsable", "unparsable", "overflow", "negative", "zero", "zero", "positive"]


def test_clamp_keeps_null(spark):
    got = [r[0] for r in one_col(spark, [-3, None, 5], "int").select(clamp_min(F.col("v"), 0)).collect()]
    assert got == [0, None, 5]


def test_money_rounds_half_up_and_groups(spark):
    got = [r[0] for r in one_col(spark, [999.0, 1812.0, 1234567.0, 84502.5, 0.49, None], "double")
           .select(format_money(F.col("v"))).collect()]
    assert got == ["$999", "$1,812", "$1,234,567", "$84,503", "$0", None]


def test_shares(spark):
    df = spark.createDataFrame([(1, 8), (7, 8), (0, 0)], "c int, t int")
    got = [r[0] for r in df.select(share_percent(F.col("c"), F.col("t"))).collect()]
    assert got == ["13%", "88%", None]


def _reference_normalize(text):
    # Python's own Unicode tables: lower, decompose, keep ASCII bases, expand the listed letters.
    out = []
    for ch in text.lower():
        extra = {"ß": "ss", "æ": "ae", "œ": "oe", "ø": "o", "đ": "d", "ł": "l", "þ": "th",
                 "α": "a", "β": "b", "γ": "g", "δ": "d", "κ": "k", "μ": "m", " ": " "}
        if ch in extra:
            out.append(extra[ch])
            continue
        base = unicodedata.normalize("NFD", ch)
        if base[0].isascii() and all(unicodedata.category(c) == "Mn" for c in base[1:]):
            out.append(base[0])
    return "".join(out)


@pytest.mark.parametrize("bad", ["approx 1", "1.0e+07"])
def test_exponent_and_words_are_unparsable(spark, bad):
    assert one_col(spark, [bad]).select(parse_amount(F.col("v"))).first()[0] is None

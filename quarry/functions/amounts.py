"""Parsing of typed-in pay amounts such as ``85,000``, `` 1,200.50 `` or ``-99``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number as accepted from a survey answer after spaces are trimmed and commas removed:
# an optional sign, digits, and optionally a point followed by digits.
AMOUNT_PATTERN = r"^[+-]?[0-9]+([.][0-9]+)?$"
INTEGER_PART = r"^([+-]?[0-9]+)"


def amount_text(col: Column) -> Column:
    """The amount with surrounding spaces trimmed and every comma removed."""
    return F.regexp_replace(F.trim(col), ",", "")


def integer_part(col: Column) -> Column:
    """Integer part (toward zero) of a well-formed amount as bigint text, NULL when malformed."""
    text = amount_text(col)
    return F.when(text.rlike(AMOUNT_PATTERN), F.regexp_extract(text, INTEGER_PART, 1))


def parse_amount(col: Column) -> Column:
    """Amount as a 32-bit int: fractions truncate; junk, blanks and out-of-range values are NULL."""
    return integer_part(col).try_cast("int")


def amount_outcome(col: Column) -> Column:
    """How a raw amount parses: missing, unparsable, overflow, negative, zero or positive."""
    whole = integer_part(col)
    value = whole.try_cast("int")
    return (F.when(col.isNull(), F.lit("missing"))
            .when(whole.isNull(), F.lit("unparsable"))
            .when(value.isNull(), F.lit("overflow"))
            .when(value < 0, F.lit("negative"))
            .when(value == 0, F.lit("zero"))
            .otherwise(F.lit("positive")))


def clamp_min(col: Column, lower: int | float = 0) -> Column:
    """Raise values below ``lower`` to it; NULL stays NULL (unlike ``greatest``)."""
    return F.when(col < lower, F.lit(lower)).otherwise(col)

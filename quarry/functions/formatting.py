"""Display formats for report columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(col: Column) -> Column:
    """Round to a whole number, halves away from zero."""
    return F.round(col, 0)


def format_money(col: Column) -> Column:
    """``84502.4`` becomes ``$84,502``: round half up first, then group thousands with commas.

    Rounding before ``format_number`` matters: that function rounds halves to even.
    """
    return F.when(col.isNotNull(), F.concat(F.lit("$"), F.format_number(round_half_up(col), 0)))


def format_percent(col: Column) -> Column:
    """``94.4`` becomes ``94%`` (rounded half up)."""
    return F.when(col.isNotNull(), F.concat(round_half_up(col).cast("long").cast("string"), F.lit("%")))


def share_percent(count: Column, total: Column) -> Column:
    """A count as a whole percent of a total, NULL when the total is 0."""
    return format_percent(F.try_divide(count * F.lit(100.0), total))

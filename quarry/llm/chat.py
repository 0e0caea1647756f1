"""Preference pairs of conversations as one shared prompt and two masked completions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rendered(role: Column, text: Column) -> Column:
    """One message with its role mark and end mark.

    A backslash goes into whatever looks like the start of a mark in the message itself (``<|`` becomes ``<\\|``, and
    ``<\\|`` one with two), so no message can pass for several.
    """
    role, text = (F.regexp_replace(c, r"<(\\*)\|", r"<\\$1|") for c in (role, text))
    return F.concat(F.lit("<|"), role, F.lit("|>\n"), text, F.lit("<|end|>\n"))


def format_preferences(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Format pairs of conversations, given as messages ``(conv_id, turn, role, text)`` with equal ids.

    Returns one row per message: ``conv_id``, ``part`` (``prompt``, ``chosen`` or ``rejected``), ``turn``,
    ``role``, ``content`` (the rendered message) and ``trained``, true for what the assistant says in a
    completion.  The prompt is the longest run of turns from the start that both conversations share,
    and is rendered once; each completion is what follows in its own conversation.  Read in the order
    of ``turn``, the rows of a part make up its text, so even a very long conversation needs no task
    that holds it whole.

    Repeated messages count once.  Several messages of one turn belong together: the turn is shared if
    all of them are.  Null turns come before all others, a null role reads ``user`` and a null text is
    empty.  Equal conversations are all prompt; where one side is missing, all of the other is its
    completion.  Further columns are ignored.
    """
    def side(messages: DataFrame, in_chosen: bool) -> DataFrame:
        return messages.select("conv_id", "turn", F.coalesce("role", F.lit("user")).alias("role"),
                               F.coalesce("text", F.lit("")).alias("text"), F.lit(in_chosen).alias("in_chosen"),
                               F.lit(not in_chosen).alias("in_rejected"))

    messages = (side(chosen, True).unionByName(side(rejected, False)).groupBy("conv_id", "turn", "role", "text")
                .agg(F.max("in_chosen").alias("in_chosen"), F.max("in_rejected").alias("in_rejected")))
    place = F.coalesce(F.col("turn").cast("long"), F.lit(-(1 << 63)))
    parting = messages.groupBy(F.col("conv_id").alias("pair")).agg(
        F.min(F.when(~(F.col("in_chosen") & F.col("in_rejected")), place)).alias("parting"))
    # An equi-join on one key, which adaptive execution splits where a conversation is very long.
    joined = messages.join(parting, F.col("conv_id").eqNullSafe(F.col("pair")))
    shared = F.col("parting").isNull() | (place < F.col("parting"))
    parts = F.when(shared, F.array(F.lit("prompt"))).otherwise(F.array_compact(F.array(
        F.when(F.col("in_chosen"), "chosen"), F.when(F.col("in_rejected"), "rejected"))))
    return joined.withColumn("part", F.explode(parts)).select(
        "conv_id", "part", "turn", "role", rendered(F.col("role"), F.col("text")).alias("content"),
        ((F.col("part") != "prompt") & (F.col("role") == "assistant")).alias("trained"))

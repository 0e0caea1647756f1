"""Least squares on category indicators, from pair counts that Spark adds up."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Share of its own size below which what is left of a column counts as rounding.
TOLERANCE = 1e-9


@dataclass
class IndicatorSums:
    """Cross products of a constant, an effect column and one indicator per value of each factor.

    ``products[i, j]`` sums column i times column j over all rows, ``targets[i]`` column i times the
    target's distance from its mean; ``factors[i]`` is the number of the factor that column i belongs
    to (-1: the constant, -2: the effect).
    """

    rows: int
    products: np.ndarray
    targets: np.ndarray
    target_squares: float
    factors: np.ndarray

    def fit(self, factors: int) -> tuple[float | None, float | None]:
        """The effect's coefficient beside the first ``factors`` factors, and the share of variance explained.

        The coefficient is None if the other columns already determine the effect column, the share
        if the target does not vary.
        """
        others = np.flatnonzero((self.factors == -1) | ((self.factors >= 0) & (self.factors < factors)))
        effect = int(np.flatnonzero(self.factors == -2)[0])
        scale = 1 / np.sqrt(np.diag(self.products)[others])
        values, vectors = np.linalg.eigh(self.products[np.ix_(others, others)] * np.outer(scale, scale))
        sound = values > TOLERANCE * values[-1]
        basis = vectors[:, sound] / np.sqrt(values[sound]) * scale[:, None]
        shared, known = basis.T @ self.products[others, effect], basis.T @ self.targets[others]
        own = self.products[effect, effect] - shared @ shared
        determined = own > TOLERANCE * self.products[effect, effect]
        coefficient = (self.targets[effect] - shared @ known) / own if determined else None
        if not self.target_squares > 0:
            return (0.0 if determined else None), None
        explained = known @ known + (own * coefficient ** 2 if determined else 0.0)
        return (float(coefficient) if determined else None), float(min(explained / self.target_squares, 1.0))


def indicator_sums(df: DataFrame, target: str, effect: str, factors: Sequence[str]) -> IndicatorSums | None:
    """Sums for regressions of ``target`` on the 0/1 column ``effect`` and the values of ``factors``; None without rows.

    Rows with equal values are counted together before anything is shuffled, and only counts of pairs of
    values are collected: a matrix as wide as the factors have values, however many rows there are.
    """
    whole = df.agg(F.count("*"), F.avg(target), F.min(target) == F.max(target)).first()
    if not whole[0]:
        return None
    distance = F.lit(0.0) if whole[2] else F.col(target) - F.lit(whole[1])
    cells = df.groupBy(effect, *factors).agg(F.count("*").alias("n"), F.sum(distance).alias("y"),
                                             F.sum(distance * distance).alias("yy"))

    def column(factor: int, value) -> F.Column:
        return F.struct(F.lit(factor).alias("factor"), value.cast("string").alias("value"))

    present = F.concat(F.array(column(-1, F.lit("")), *(column(i, F.col(c)) for i, c in enumerate(factors))),
                       F.when(F.col(effect) == 1, F.array(column(-2, F.lit("")))).otherwise(F.array().cast(
                           "array<struct<factor:int,value:string>>")))
    pairs = (cells.select("n", "y", "yy", F.explode(present).alias("a"), present.alias("all"))
             .select("n", "y", "yy", "a", F.explode("all").alias("b"))
             .groupBy("a", "b").agg(F.sum("n").alias("n"), F.sum("y").alias("y"), F.sum("yy").alias("yy")).collect())
    names = sorted({tuple(r["a"]) for r in pairs} | {(-2, "")}, key=lambda name: (name[0], name[1] or "", name[1] is None))
    place = {name: i for i, name in enumerate(names)}
    products, targets, squares = np.zeros((len(names), len(names))), np.zeros(len(names)), 0.0
    for r in pairs:
        a, b = place[tuple(r["a"])], place[tuple(r["b"])]
        products[a, b] = r["n"]
        if a == b:
            targets[a] = r["y"]
            squares = r["yy"] if names[a][0] == -1 else squares
    return IndicatorSums(whole[0], products, targets, squares, np.array([name[0] for name in names]))

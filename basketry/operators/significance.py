"""Tell rules that say more than chance from those that follow from popular items and large baskets.

Chance means: every table is equally likely in which each basket keeps its size
and each item its number of baskets.  In the largest part of these tables a
basket holds an item with odds ``x * y``, ``x`` for the basket and ``y`` for the
item, set so that all sizes and counts are met on average.  Baskets of equal
size share their ``x`` and items of equal count their ``y``, so fitting needs
only the two histograms, and no table is ever shuffled at random.

That sizes and counts are met exactly, not just on average, makes items push
each other out of a basket and narrows how often a set occurs.  Both are
corrected for by normal approximations.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sizes and counts up to this are told apart, larger ones if they differ by over
# 1%: a histogram has at most some thousand bars however large the table is.
EXACT_UP_TO, WIDTH = 100, 0.01
ROUNDS, CLOSE = 5000, 1e-7


def _histogram(values: DataFrame, value: str) -> tuple[np.ndarray, np.ndarray]:
    """Mean value and number of rows of each bar."""
    own = F.col(value)
    bar = F.when(own <= EXACT_UP_TO, own).otherwise(EXACT_UP_TO + F.ceil(F.log(own / EXACT_UP_TO) / log(1 + WIDTH)))
    bars = values.groupBy(bar.alias("bar")).agg(F.avg(own), F.count(F.lit(1))).orderBy("bar").collect()
    return np.array([b[1] for b in bars], float), np.array([b[2] for b in bars], float)


@dataclass
class ChanceTable:
    """Baskets by size: how many there are, their ``x``, and the variance of their size if it were free."""

    sizes: np.ndarray
    baskets: np.ndarray
    x: np.ndarray
    variance: np.ndarray

    def inclusion(self, p: np.ndarray) -> np.ndarray:
        """Probability, per size, that a basket holds all items whose free probabilities are the rows of ``p``."""
        rest = np.maximum(self.variance - (p * (1 - p)).sum(0), 1e-9)
        pushed_out = np.sqrt(self.variance / rest) * np.exp(-((1 - p).sum(0) ** 2) / (2 * rest))
        return np.where(self.sizes >= len(p), np.minimum(p.prod(0) * pushed_out, p.min(0)), 0)

    def probabilities(self, count: float) -> np.ndarray:
        """Free probability, per size, of an item that ``count`` baskets hold."""
        low, high = -60.0, 60.0
        for _ in range(60):
            middle = (low + high) / 2
            odds = self.x * np.exp(middle)
            p = odds / (1 + odds)
            low, high = (middle, high) if self.baskets @ self.inclusion(p[None]) < count else (low, middle)
        return p

    def occurrences(self, p: np.ndarray) -> tuple[float, float]:
        """Mean and variance of the number of baskets that hold all items with these probabilities."""
        both = self.inclusion(p)
        alone = np.array([self.inclusion(one[None]) for one in p])
        spread = p * (1 - p)
        # Covariance of the items' own counts, and of the set's count with them; the former are fixed.
        counts = -(spread * self.baskets / self.variance) @ spread.T
        np.fill_diagonal(counts, (alone * (1 - alone)) @ self.baskets)
        shared = (both * (1 - alone)) @ self.baskets
        free = self.baskets @ (both * (1 - both))
        return self.baskets @ both, max(free - shared @ np.linalg.pinv(counts) @ shared, 0.0)


def chance_table(sizes: np.ndarray, baskets: np.ndarray, counts: np.ndarray, items: np.ndarray) -> ChanceTable:
    """Fit the odds to histograms of basket sizes and item counts."""
    scale = np.sqrt(sizes @ baskets)
    x, y = sizes / scale, counts / scale
    for _ in range(ROUNDS):
        before = x
        x = sizes / ((y / (1 + np.outer(x, y))) @ items)
        y = counts / (baskets @ (x[:, None] / (1 + np.outer(x, y))))
        if np.abs(x / before - 1).max() < CLOSE:
            break
    p = np.outer(x, y) / (1 + np.outer(x, y))
    return ChanceTable(sizes, baskets, x, np.maximum((p * (1 - p)) @ items, 1e-9))


def rule_significance(baskets: DataFrame, rules: DataFrame, itemsets: DataFrame, level: float = 0.03) -> DataFrame:
    """``rules`` with ``freq``, ``expected`` and ``significant``.

    ``itemsets`` are the frequent itemsets the rules come from.  ``freq`` counts
    the baskets with all items of a rule, ``expected`` is its mean over chance
    tables, and a rule is significant if less than ``level`` of these reach
    ``freq``.
    """
    whole = F.sort_array(F.concat("antecedent", F.array("consequent")))
    counted = rules.withColumn("items", whole).join(itemsets, "items")
    single = itemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), F.col("freq").alias("count"))
    counts = (
        counted.select("items", F.explode("items").alias("item")).distinct().join(single, "item")
        .groupBy("items").agg(F.sort_array(F.collect_list("count")).alias("counts"))
    )
    sizes = _histogram(baskets.select(F.size("items").alias("size")).where("size > 0"), "size")
    if not len(sizes[0]):
        return counted.selectExpr("antecedent", "consequent", "confidence", "freq", "0D AS expected", "false AS significant")
    every = baskets.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("held"))
    table = chance_table(*sizes, *_histogram(every, "held"))
    needed = NormalDist().inv_cdf(1 - level)

    @F.pandas_udf("expected double, significant boolean")
    def judged(counts: pd.Series, freq: pd.Series) -> pd.DataFrame:
        free = {c: table.probabilities(c) for c in {c for row in counts for c in row}}
        found = [table.occurrences(np.array([free[c] for c in row])) for row in counts]
        # Counts are whole numbers: reaching freq starts half below it.
        above = [f - 0.5 - mean > needed * variance**0.5 for f, (mean, variance) in zip(freq, found)]
        return pd.DataFrame({"expected": [mean for mean, _ in found], "significant": above})

    return counted.join(counts, "items").withColumn("chance", judged("counts", "freq")).select(
        "antecedent", "consequent", "confidence", "freq", "chance.expected", "chance.significant"
    )

"""Chance counts of rules against tables shuffled at random."""

from __future__ import annotations

import numpy as np
import pytest

from basketry.operators.mining import mine
from basketry.operators.rules import association_rules
from basketry.operators.significance import rule_significance


def _shuffled(table: np.ndarray, rng, trades: int) -> None:
    """Let random pairs of baskets trade items that only one of them holds; sizes and item counts stay."""
    for _ in range(trades):
        a, b = rng.choice(len(table), 2, replace=False)
        differ = np.flatnonzero(table[a] != table[b])
        own = table[a, differ]
        rng.shuffle(own)
        table[a, differ], table[b, differ] = own, ~own


@pytest.mark.parametrize("n", [60, 250])
def test_expected_counts_and_significance_match_shuffled_tables(spark, n):
    rng = np.random.default_rng(n)
    # Made-up baskets of very different sizes: few popular items, many rare ones.
    popularity = np.r_[[3.0, 2.0, 1.5, 1.0, 0.8, 0.6], np.full(150, 0.06)]
    odds = np.outer(rng.lognormal(-0.3, 0.8, n), popularity)
    table = rng.random(odds.shape) < odds / (1 + odds)
    # Items 4 and 5 go together.
    together = rng.random(n) < 0.8
    table[together, 5] = table[together, 4]
    table = table[table.any(1)]
    rows = [(i, [int(x) for x in np.flatnonzero(held)]) for i, held in enumerate(table)]
    baskets = spark.createDataFrame(rows, "id long, items array<int>")
    itemsets = mine(baskets, 0.12).itemsets
    found = rule_significance(baskets, association_rules(itemsets, 0.5), itemsets).collect()

    sets = [[*r["antecedent"], r["consequent"]] for r in found]
    real = np.array([table[:, s].all(1).sum() for s in sets])
    assert [r["freq"] for r in found] == real.tolist()
    _shuffled(table, rng, 20 * len(table))
    samples = []
    for _ in range(600):
        _shuffled(table, rng, 2 * len(table))
        samples.append([table[:, s].all(1).sum() for s in sets])
    samples = np.array(samples)
    assert len({len(s) for s in sets}) > 2
    np.testing.assert_allclose([r["expected"] for r in found], samples.mean(0), rtol=0.1)
    reached = (samples >= real).mean(0)
    wrong = [(s, p) for s, p, r in zip(sets, reached, found) if (p < 0.005 and not r["significant"]) or (p > 0.12 and r["significant"])]
    assert not wrong
    assert {r["significant"] for r in found if {4, 5} == {*r["antecedent"], r["consequent"]}} == {True}
    assert not all(r["significant"] for r in found)


def test_no_rules_without_baskets(spark):
    baskets = spark.createDataFrame([], "id long, items array<int>")
    itemsets = mine(baskets, 0.5).itemsets
    assert rule_significance(baskets, association_rules(itemsets, 0.5), itemsets).count() == 0

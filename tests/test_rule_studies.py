"""Condensed itemsets and rules, threshold sweeps, monthly rules and backtests against brute force."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from basketry.operators.condense import closed_itemsets, essential_rules
from basketry.operators.evaluate import backtest, rules_by_period, threshold_sweep
from basketry.operators.mining import mine
from basketry.operators.rules import association_rules
from tests.compare import assert_same_rows

SUPPORT, CONFIDENCE = 0.15, 0.5
MONTHS = [dt.date(2026, 1, 1), dt.date(2026, 2, 1), None]


@pytest.fixture(scope="module")
def rows():
    """Random baskets, made up for these tests, with a month each; the items differ in frequency."""
    rng = random.Random(5)
    made = [[i for i in range(1, 8) if rng.random() < 0.75 - 0.08 * i] + [100 + n] for n in range(80)]
    return [(n, items, MONTHS[n % 3]) for n, items in enumerate(made)]


@pytest.fixture(scope="module")
def baskets(spark, rows):
    return spark.createDataFrame(rows, "id long, items array<int>, month date")


@pytest.fixture(scope="module")
def itemsets(baskets):
    return mine(baskets, SUPPORT).itemsets


def _rules(itemsets, confidence=CONFIDENCE):
    return [(set(r[0]), r[1], r[2]) for r in association_rules(itemsets, confidence).collect()]


def _best(rules, held):
    fit = [(-c, str(y), y) for x, y, c in rules if x <= held and y not in held]
    return min(fit)[2] if fit else None


def test_closed_itemsets(itemsets):
    sets = {frozenset(r["items"]): r["freq"] for r in itemsets.collect()}
    expected = []
    for one, freq in sets.items():
        above = [f for other, f in sets.items() if one < other]
        if freq not in above:
            expected.append((sorted(one), freq, not above))
    assert_same_rows([tuple(r) for r in closed_itemsets(itemsets).collect()], expected)


def test_essential_rules(itemsets):
    rules = _rules(itemsets)
    expected = [
        (sorted(x), y, c) for x, y, c in rules if not any(a < x and b == y and d >= c for a, b, d in rules)
    ]
    assert 0 < len(expected) < len(rules)
    found = essential_rules(association_rules(itemsets, CONFIDENCE)).collect()
    assert_same_rows([tuple(r) for r in found], expected)


def test_threshold_sweep(baskets, rows):
    expected = []
    for support in (0.15, 0.3):
        result = mine(baskets, support)
        for confidence in (0.5, 0.7):
            rules = _rules(result.itemsets, confidence)
            served = sum(_best(rules, set(items)) is not None for _, items, _ in rows)
            expected.append((support, confidence, result.min_count, result.itemsets.count(), len(rules), served))
    found = threshold_sweep(baskets, baskets, "id", (0.15, 0.3), (0.5, 0.7)).collect()
    assert_same_rows([tuple(r) for r in found], expected)


def test_rules_by_month(spark, baskets, itemsets, rows):
    # The last rule, made up, has an antecedent and a consequent that one month lacks.
    rules = [*_rules(itemsets), ({100}, 101, 1.0)]
    expected = []
    for month in MONTHS[:2]:
        held = [set(items) for _, items, m in rows if m == month]
        for x, y, _ in rules:
            n, both = sum(x <= h for h in held), sum(x | {y} <= h for h in held)
            share = sum(y in h for h in held) / len(held)
            confidence = both / n if n else None
            expected.append((sorted(x), y, month, n, confidence, confidence / share if n and share else None))
    table = spark.createDataFrame([(sorted(x), y, c) for x, y, c in rules], "antecedent array<int>, consequent int, confidence double")
    assert_same_rows([tuple(r) for r in rules_by_period(baskets, table, "id", "month").collect()], expected)
    assert rules_by_period(baskets.where("month is null"), table, "id", "month").count() == 0


def test_backtest(baskets, rows):
    training, test = baskets.where("id < 50"), baskets.where("id >= 50")
    rules = _rules(mine(training, SUPPORT).itemsets)
    expected = {}
    for _, items, _ in rows[50:]:
        for hidden in items:
            found = _best(rules, set(items) - {hidden})
            counts = expected.setdefault(hidden, [0, 0, 0])
            counts[0] += 1
            counts[1] += found is not None
            counts[2] += found == hidden
    got = backtest(training, test, "id", SUPPORT, CONFIDENCE).collect()
    assert_same_rows([tuple(r) for r in got], [(item, *counts) for item, counts in expected.items()])
    without_rules = backtest(training.limit(0), test, "id", SUPPORT, CONFIDENCE).collect()
    assert {(r["item"], r["trials"], r["suggested"]) for r in without_rules} == {(i, c[0], 0) for i, c in expected.items()}

"""Top and high-value sets against listing every combination."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from basketry.operators import ranked_sets
from tests.compare import assert_same_rows


def _subsets(items, least):
    return (c for size in range(least, len(items) + 1) for c in combinations(sorted(items), size))


@pytest.mark.parametrize("k, first_items", [(1, 2), (40, 3), (10_000, 64)])
def test_top_sets_match_counting_every_combination(spark, monkeypatch, k, first_items):
    monkeypatch.setattr(ranked_sets, "FIRST_ITEMS", first_items)
    rng = random.Random(k)
    baskets = [rng.sample(range(12), rng.randint(0, 6)) for _ in range(120)]
    counts = Counter(s for b in baskets for s in _subsets(b, 2))
    wanted = sorted(counts, key=lambda s: (-counts[s], len(s), s))[:k]
    table = spark.createDataFrame([(b,) for b in baskets] + [(None,)], "items array<int>")
    found = ranked_sets.top_itemsets(table, k).orderBy("position").collect()
    assert [(r["position"], tuple(r["items"]), r["freq"]) for r in found] == [(i, s, counts[s]) for i, s in enumerate(wanted)]


def test_high_value_sets_match_adding_up_every_combination(spark):
    rng = random.Random(2)
    lines = [(rng.randrange(60), rng.choice("abcdefg"), rng.choice([None, -5.0, 1.0, 2.0, 40.0])) for _ in range(300)]
    lines += [(None, "a", 900.0), (1, None, 900.0), (99, "z", 700.0)]
    sold = defaultdict(Counter)
    for basket, item, value in lines:
        if basket is not None and item is not None:
            sold[basket][item] += max(value or 0.0, 0.0)
    orders, revenue = Counter(), Counter()
    for values in sold.values():
        for chosen in _subsets(values, 1):
            orders[chosen] += 1
            revenue[chosen] += sum(values[i] for i in chosen)
    limit = 0.05 * sum(sum(v.values()) for v in sold.values())
    wanted = [(list(s), orders[s], r) for s, r in revenue.items() if r >= limit]
    # Some sets are worth more than each of their subsets.
    assert any(len(s) > 1 and all(revenue[t] < r for t in combinations(s, len(s) - 1)) for s, r in revenue.items() if r >= limit)
    table = spark.createDataFrame(lines, "b int, i string, v double")
    assert_same_rows([tuple(r) for r in ranked_sets.high_value_sets(table, 0.05, "b", "i", "v").collect()], wanted)
    assert ranked_sets.high_value_sets(table.limit(0), 0.05, "b", "i", "v").count() == 0

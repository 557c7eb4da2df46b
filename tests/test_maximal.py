"""Maximal itemsets against those picked from all frequent sets."""

from __future__ import annotations

import random

import pytest

from basketry.operators import maximal
from basketry.operators.mining import mine
from tests.compare import assert_same_rows


def _plain_maximal(itemsets):
    sets = {frozenset(r["items"]): r["freq"] for r in itemsets.collect()}
    return [(sorted(s), n) for s, n in sets.items() if not any(s < other for other in sets)]


@pytest.mark.parametrize("seed, support", [(1, 0.1), (2, 0.3), (3, 0.02), (4, 1.0)])
def test_maximal_sets_match_all_frequent_ones(spark, monkeypatch, seed, support):
    # Few sets at a time and small blocks, so that the search takes many rounds.
    monkeypatch.setattr(maximal, "COUNTS_AT_ONCE", 60)
    monkeypatch.setattr(maximal, "BLOCK_BASKETS", 64)
    rng = random.Random(seed)
    kinds = [rng.sample("abcdefghijk", 7) for _ in range(3)]
    baskets = [sorted(w for w in rng.choice(kinds) if rng.random() < 0.8) for _ in range(300)] + [[], ["z"]]
    table = spark.createDataFrame([(b,) for b in baskets] + [(None,)], "items array<string>")
    found = maximal.maximal_itemsets(table, support).collect()
    assert_same_rows([tuple(r) for r in found], _plain_maximal(mine(table, support).itemsets))


def test_long_common_sets_need_no_listing_of_subsets(spark):
    # Both halves of 70 items are frequent: 2**35 subsets each.
    baskets = [(list(range(35)),), (list(range(35, 70)),)] * 20
    found = maximal.maximal_itemsets(spark.createDataFrame(baskets, "items array<int>"), 0.4).collect()
    assert_same_rows([tuple(r) for r in found], [(list(range(35)), 20), (list(range(35, 70)), 20)])
    empty = spark.createDataFrame([], "items array<int>")
    assert maximal.maximal_itemsets(empty, 0.4).count() == 0

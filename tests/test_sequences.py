"""Frequent sequences against brute force; learnt suggestions against their rules."""

from __future__ import annotations

import datetime as dt
import math
import random

from basketry.operators.learned import fit_suggestions, hidden_trials, hits, popular_items, suggest
from basketry.operators.sequences import frequent_sequences, histories
from basketry.plans import folder_runs
from tests.compare import assert_same_rows


def _follows(history, pattern):
    """Whether the earliest fitting dates for the sets of ``pattern`` exist."""
    dates = iter(history)
    return all(any(one <= held for held in dates) for one in map(set, pattern))


def _patterns(histories_, least):
    """Grow patterns item by item for as long as enough histories follow them."""
    items = sorted({i for h in histories_ for s in h for i in s})
    found, border = {}, [()]
    while border:
        pattern = border.pop()
        longer = [(*pattern, (i,)) for i in items]
        longer += [(*pattern[:-1], (*pattern[-1], i)) for i in items if pattern and i > pattern[-1][-1]]
        for one in longer:
            freq = sum(_follows(h, one) for h in histories_)
            if freq >= least:
                found[one] = freq
                border.append(one)
    return found


def test_sequences_match_brute_force(spark):
    # Purchases made up for this test: repeats, nulls and several items a day.
    rng = random.Random(9)
    days = [dt.date(2026, 1, d) for d in range(1, 6)]
    rows = [(rng.randrange(30), rng.choice(days), rng.choice([1, 1, 2, 3, 10])) for _ in range(330)]
    rows += [(None, days[0], 1), (99, None, 1), (98, days[0], None)]
    held = {}
    for owner, day, item in rows[:330]:
        held.setdefault(owner, {}).setdefault(day, set()).add(item)
    plain = [[h[d] for d in sorted(h)] for h in held.values()]
    expected = _patterns(plain, math.ceil(0.4 * len(plain)))
    assert max(map(len, expected)) > 2
    purchases = spark.createDataFrame(rows, "owner long, day date, item int")
    found = frequent_sequences(histories(purchases, "owner", "day", "item"), 0.4).collect()
    assert_same_rows([tuple(r) for r in found], [([list(s) for s in p], f) for p, f in expected.items()])


def test_model_finds_the_missing_item(spark, tmp_path):
    # Made-up baskets: 1 goes with 2, 3 with 4; 5 is the most popular item.
    rng = random.Random(10)
    rows = [(n, sorted([*rng.choice([(1, 2), (3, 4)]), *([5] if rng.random() < 0.8 else []), 100 + n])) for n in range(300)]
    baskets = spark.createDataFrame(rows, "id long, items array<int>")
    popular = popular_items(baskets, 0.1)
    assert popular[0] == 5 and set(popular) == {1, 2, 3, 4, 5}
    assert hidden_trials(baskets, "id", popular).count() == sum(len(items) - 1 for _, items in rows)
    fit_suggestions(baskets, "id", popular, f"{tmp_path}/model")
    found = suggest(spark, baskets, "id", popular, f"{tmp_path}/model")
    held = {n: set(items) for n, items in rows}
    partner = {1: 2, 2: 1, 3: 4, 4: 3}
    for r in found.collect():
        rest = held[r["id"]] - {r["hidden"]}
        assert r["suggested"] not in rest and r["baseline"] == next(p for p in popular if p not in rest)
        if r["hidden"] != 5:
            assert r["suggested"] == r["hidden"] == partner[next(iter(rest & {1, 2, 3, 4}))]
    trials, right, baseline = hits(found).first()
    assert right == trials > baseline


def test_one_popular_item_is_always_suggested(spark, tmp_path):
    baskets = spark.createDataFrame([(1, [7]), (2, [7, 8]), (3, [7, 9])], "id long, items array<int>")
    popular = popular_items(baskets, 0.5)
    fit_suggestions(baskets, "id", popular, f"{tmp_path}/model")
    found = suggest(spark, baskets, "id", popular, f"{tmp_path}/model").collect()
    assert {tuple(r)[1:] for r in found} == {(7, 7, 7)} and len(found) == 3


def test_learnt_suggestions_beat_the_most_popular_item(spark, sf001, caplog):
    caplog.set_level("INFO", logger=folder_runs.__name__)
    found = folder_runs.learned_recommend(spark, sf001)
    assert found.where("suggested is null or hidden is null").count() == 0
    trials, right, baseline = caplog.records[-1].args
    assert trials == found.count() >= 1000
    assert right >= 1.1 * baseline

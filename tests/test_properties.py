"""Mining, rules and matching against brute force on random small baskets.

Laws checked: exact counts equal to brute-force subset counting, downward
closure, independence from row order and partitioning, agreement with Spark
ML's FP-growth, and top-1 recommendations equal to a scan of all rules.
"""

from __future__ import annotations

import math
import random
from itertools import combinations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from basketry.operators.approx import approx_frequent_items, sampled_frequent_itemsets
from basketry.operators.mining import fpgrowth_itemsets, mine
from basketry.operators.recommend import applicable_consequents, match_rules, recommend
from basketry.operators.rules import association_rules

baskets_strategy = st.lists(
    st.lists(st.integers(min_value=1, max_value=9), min_size=0, max_size=6, unique=True), min_size=1, max_size=40
)
users_strategy = st.lists(st.lists(st.integers(min_value=1, max_value=10), min_size=0, max_size=6), min_size=1, max_size=12)


def brute_itemsets(baskets, min_support):
    n = len(baskets)
    threshold = max(math.ceil(min_support * n), 1)
    counts = {}
    for basket in baskets:
        items = sorted(basket)
        for k in range(1, len(items) + 1):
            for subset in combinations(items, k):
                counts[subset] = counts.get(subset, 0) + 1
    return {s: c for s, c in counts.items() if c >= threshold}


def brute_rules(itemsets, min_confidence):
    rules = {}
    for items, freq in itemsets.items():
        if len(items) < 2:
            continue
        for y in items:
            x = tuple(i for i in items if i != y)
            confidence = freq / itemsets[x]
            if confidence >= min_confidence:
                rules[(x, y)] = confidence
    return rules


def brute_best(user, rules):
    held = set(user)
    applicable = [(-c, str(y), y) for (x, y), c in rules.items() if set(x) <= held and y not in held]
    return min(applicable)[2] if applicable else None


def _frame(spark, baskets, partitions=3):
    return spark.createDataFrame([(b,) for b in baskets], "items array<int>").repartition(partitions)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(baskets=baskets_strategy, support=st.sampled_from([0.0, 0.1, 0.25, 0.5]))
def test_itemsets_equal_brute_force(spark, baskets, support):
    got = {tuple(r["items"]): r["freq"] for r in mine(_frame(spark, baskets), support).itemsets.collect()}
    assert got == brute_itemsets(baskets, support)
    for items, freq in got.items():
        for k in range(1, len(items)):
            for subset in combinations(items, k):
                assert got[subset] >= freq


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(baskets=baskets_strategy, users=users_strategy, confidence=st.sampled_from([0.0, 0.3, 0.6, 1.0]))
def test_rules_and_recommendations_equal_brute_force(spark, baskets, users, confidence):
    itemsets = brute_itemsets(baskets, 0.1)
    expected_rules = brute_rules(itemsets, confidence)
    mined = mine(_frame(spark, baskets), 0.1).itemsets
    rules = association_rules(mined, confidence)
    got_rules = {(tuple(r["antecedent"]), r["consequent"]): r["confidence"] for r in rules.collect()}
    assert got_rules == expected_rules
    frame = spark.createDataFrame([(i, sorted(set(u))) for i, u in enumerate(users)], "user_no bigint, items array<int>")
    recs = {r["user_no"]: r["item"] for r in recommend(frame, rules, "user_no").collect()}
    assert recs == {i: brute_best(u, expected_rules) for i, u in enumerate(users)}
    pairs = {(r["user_no"], tuple(r["antecedent"]), r["consequent"]) for r in match_rules(frame, rules, "user_no").collect()}
    assert pairs == {(i, x, y) for i, u in enumerate(users) for (x, y) in expected_rules
                     if set(x) <= set(u) and y not in set(u)}
    consequents = {r["user_no"]: list(r["items"]) for r in applicable_consequents(frame, rules, "user_no").collect()}
    assert consequents == {i: sorted({y for (j, _, y) in pairs if j == i}) for i in range(len(users))}


def test_result_does_not_depend_on_order_or_partitions(spark):
    rng = random.Random(7)
    baskets = [rng.sample(range(1, 15), rng.randint(0, 8)) for _ in range(300)]
    first = None
    for partitions in (1, 4, 11):
        shuffled = baskets[:]
        rng.shuffle(shuffled)
        got = sorted((tuple(r["items"]), r["freq"]) for r in mine(_frame(spark, shuffled, partitions), 0.05).itemsets.collect())
        first = first or got
        assert got == first
    assert dict(first) == brute_itemsets(baskets, 0.05)


def test_fpgrowth_cross_check(spark):
    rng = random.Random(3)
    baskets = [rng.sample(range(1, 12), rng.randint(1, 7)) for _ in range(200)]
    frame = _frame(spark, baskets)
    ours = sorted((tuple(r["items"]), r["freq"]) for r in mine(frame, 0.1).itemsets.collect())
    theirs = sorted((tuple(r["items"]), r["freq"]) for r in fpgrowth_itemsets(frame, 0.1).collect())
    assert ours == theirs


def test_string_items(spark):
    baskets = [["a", "b"], ["a", "c"], ["a", "b", "c"], ["b"]]
    frame = spark.createDataFrame([(b,) for b in baskets], "items array<string>")
    got = {tuple(r["items"]): r["freq"] for r in mine(frame, 0.5).itemsets.collect()}
    assert got == {("a",): 3, ("b",): 3, ("c",): 2, ("a", "b"): 2, ("a", "c"): 2}


def test_approx_frequent_items_bounds_hold(spark):
    rng = random.Random(11)
    # Skewed made-up baskets: a few hot items and a long tail.
    baskets = [sorted({rng.choice([1, 1, 1, 2, 2, 3]) for _ in range(2)} | set(rng.sample(range(10, 5000), 5)))
               for _ in range(4000)]
    frame = _frame(spark, baskets, 6)
    n = len(baskets)
    error = 0.01
    truth = {}
    for b in baskets:
        for i in b:
            truth[i] = truth.get(i, 0) + 1
    min_count = math.ceil(0.05 * n)
    got = {r["item"]: r["freq"] for r in approx_frequent_items(frame, 0.05, error=error).collect()}
    for item, count in truth.items():
        if count >= min_count:
            assert item in got
    for item, freq in got.items():
        assert truth[item] >= min_count - error * n
        assert abs(freq - truth[item]) <= error * n


def test_sampled_itemsets_exact_when_sample_covers_input(spark):
    rng = random.Random(5)
    baskets = [rng.sample(range(1, 10), rng.randint(1, 5)) for _ in range(500)]
    got = {tuple(r["items"]): r["support"] for r in sampled_frequent_itemsets(_frame(spark, baskets), 0.2, seed=1).collect()}
    expected = {s: c / 500 for s, c in brute_itemsets(baskets, 0.2).items()}
    assert got.keys() == expected.keys()
    assert all(abs(got[s] - expected[s]) < 1e-12 for s in got)


@pytest.mark.parametrize("slack", [1.1])
def test_sample_size_grows_as_support_falls(slack):
    from basketry.operators.approx import sample_size

    assert sample_size(0.092, slack) > sample_size(0.2, slack) > 0


def test_rule_closure_equals_brute_force(spark):
    from basketry.operators.recommend import rule_closure

    rng = random.Random(17)
    baskets = [rng.sample(range(1, 9), rng.randint(1, 5)) for _ in range(120)]
    users = [sorted(set(rng.sample(range(1, 11), rng.randint(0, 4)))) for _ in range(30)]
    expected_rules = brute_rules(brute_itemsets(baskets, 0.1), 0.3)
    rules = association_rules(mine(_frame(spark, baskets), 0.1).itemsets, 0.3)
    frame = spark.createDataFrame([(i, u) for i, u in enumerate(users)], "user_no bigint, items array<int>")
    got = {r["user_no"]: (list(r["added"]), r["steps"]) for r in rule_closure(frame, rules, "user_no").collect()}
    for i, user in enumerate(users):
        held, added = set(user), []
        while (item := brute_best(held, expected_rules)) is not None:
            added.append(item)
            held.add(item)
        assert got[i] == (added, len(added))

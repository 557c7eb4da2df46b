"""Inputs at the edge of what the jobs accept, and results that must not depend on size limits."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from basketry.functions.text import token_count
from basketry.operators import mining, recommend
from basketry.operators.approx import approx_frequent_items
from basketry.operators.mining import frequent_items, mine, prune_baskets, support_threshold
from basketry.operators.recommend import RuleIndex
from basketry.operators.rules import association_rules
from basketry.plans import folder_runs
from basketry.plans.jobs import text_files_run
from basketry.sources.lines import read_baskets
from basketry.sources.tables import brand_number


def _random_baskets(spark):
    rng = random.Random(5)
    baskets = [(i, rng.sample(range(1, 13), rng.randint(1, 8))) for i in range(150)]
    return spark.createDataFrame(baskets, "user_no long, items array<int>")


@pytest.mark.parametrize("limit", [0, 1000])
def test_baskets_that_repeat_an_item_are_rejected(spark, monkeypatch, limit):
    monkeypatch.setattr(mining, "INLINE_ITEMS_LIMIT", limit)
    baskets = spark.createDataFrame([([1, 1, 2],), ([2],)], "items array<int>")
    with pytest.raises(ValueError, match="more than once"):
        mine(baskets, 0.5)


def test_size_limits_do_not_change_results(spark, monkeypatch):
    baskets = _random_baskets(spark)

    def results(broadcast_limit):
        itemsets = mine(baskets, 0.1, broadcast_limit=broadcast_limit).itemsets
        recs = RuleIndex(association_rules(itemsets, 0.4), broadcast_limit).recommend(baskets, "user_no")
        return sorted((tuple(r["items"]), r["freq"]) for r in itemsets.collect()), sorted(map(tuple, recs.collect()))

    usual = results(2_000_000)
    monkeypatch.setattr(mining, "INLINE_ITEMS_LIMIT", 0)
    monkeypatch.setattr(recommend, "INLINE_ITEMS_LIMIT", 0)
    assert results(0) == usual


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_approximate_counts_keep_every_frequent_item(spark, data_root, scale):
    baskets = read_baskets(spark.read.parquet(f"{data_root}/{scale}/basket_lines.parquet")).persist()
    n, _, min_count = support_threshold(baskets, 0.092).first()
    truth = {r["item"]: r["freq"] for r in frequent_items(baskets, 1).where(F.col("freq") > min_count / 2).collect()}
    found = {r["item"]: r["freq"] for r in approx_frequent_items(baskets, 0.092, 0.001).collect()}
    baskets.unpersist()
    assert {i for i, f in truth.items() if f >= min_count} <= set(found)
    assert all(truth[i] >= min_count - 0.001 * n and abs(truth[i] - f) <= 0.001 * n for i, f in found.items())


def test_line_ends_are_not_skipped_by_patterns(spark):
    # Made-up values that end in characters some patterns treat as the end of a line.
    rows = spark.createDataFrame([("1 2 \u0085", "Brand#13\n"), ("1 2 ", "Brand#13")], "line string, p_brand string")
    got = rows.select(token_count(F.col("line")), brand_number()).collect()
    assert [tuple(r) for r in got] == [(3, None), (2, 13)]


def test_text_files_give_the_same_outputs_again(spark, tmp_path):
    (tmp_path / "D.dat").write_text("1 2 3\n1 2\n1 2 3\n2 3\nx\n1 1\n")
    (tmp_path / "U.dat").write_text("1\n9\n2 3 3\n")
    folders = [str(tmp_path), str(tmp_path / "out"), str(tmp_path / "work")]

    def run():
        counts = dict(map(tuple, text_files_run(spark, *folders, min_support=0.5, min_confidence=0.7).collect()))
        lines = {n: [r[0] for r in spark.read.text(f"{folders[1]}/{n}").collect()] for n in ("Freq", "Rec")}
        return counts, lines

    counts, lines = run()
    assert counts["quarantine"] == 2 and counts["Rec"] == 3
    assert sorted(lines["Rec"]) == ["0", "1", "2"] and "2: 4" in lines["Freq"]
    assert run() == (counts, lines)


def test_customer_brand_suggestions_by_brute_force(spark, sf0001):
    baskets = {r["o_custkey"]: set(r["items"]) for r in folder_runs._customer_brand(spark, sf0001).collect()}
    rules = [
        (-r["confidence"], str(r["consequent"]), set(r["antecedent"]), r["consequent"])
        for r in folder_runs.customer_brand_rules(spark, sf0001).collect()
    ]

    def best(held):
        fit = [(c, t, y) for c, t, x, y in rules if x <= held and y not in held]
        return min(fit)[2] if fit else None

    def closure(held):
        held, added = set(held), []
        while (item := best(held)) is not None:
            added.append(item)
            held.add(item)
        return added

    got = {tuple(r)[0]: tuple(r)[1] for r in folder_runs.customer_brand_recommend(spark, sf0001).collect()}
    assert got == {user: best(items) for user, items in baskets.items()}
    closed = {r["user_id"]: r["added"] for r in folder_runs.customer_brand_rule_closure(spark, sf0001).collect()}
    assert closed == {user: closure(items) for user, items in baskets.items()}


@pytest.mark.parametrize("limit", [0, 1000])
def test_pruned_baskets_run_from_frequent_to_rare(spark, monkeypatch, limit):
    monkeypatch.setattr(mining, "INLINE_ITEMS_LIMIT", limit)
    ranks = spark.createDataFrame([(7, 0), (2, 1), (5, 2)], "item int, rank int")
    baskets = spark.createDataFrame([(1, [2, 5, 7, 9]), (2, [9]), (3, None), (1, [5, 7])], "id long, items array<int>")
    got = sorted((r["id"], r["items"]) for r in prune_baskets(baskets, ranks, "id").collect())
    assert got == [(1, [7, 2, 5]), (1, [7, 5]), (2, []), (3, [])]


def test_matching_leaves_nothing_cached(spark):
    baskets = _random_baskets(spark)
    rules = association_rules(mine(baskets, 0.1).itemsets, 0.4)
    spark.catalog.clearCache()
    RuleIndex(rules).recommend(baskets, "user_no").collect()
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == 0

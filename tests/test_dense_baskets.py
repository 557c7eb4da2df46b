"""Queries on dense or long baskets, checked against Spark ML's FP-growth and order laws."""

from __future__ import annotations

import os

import pytest

from basketry.operators.mining import fpgrowth_itemsets
from basketry.plans import folder_runs as q


def _sets(df):
    return sorted((tuple(r["items"]), r["freq"]) for r in df.collect())


@pytest.mark.parametrize("query,baskets,support", [
    (q.customer_brand_itemsets, q._customer_brand, 0.5),
    (q.document_word_itemsets, q._documents, 0.4),
])
def test_itemsets_equal_fpgrowth(spark, data_root, query, baskets, support):
    folder = os.path.join(data_root, "sf0.001")
    assert _sets(query(spark, folder)) == _sets(fpgrowth_itemsets(baskets(spark, folder), support))


def test_rule_confidences_follow_itemset_counts(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    itemsets = {tuple(r["items"]): r["freq"] for r in q.customer_brand_itemsets(spark, folder).collect()}
    rules = q.customer_brand_rules(spark, folder).collect()
    assert rules
    for r in rules:
        full = tuple(sorted(list(r["antecedent"]) + [r["consequent"]]))
        assert r["confidence"] == itemsets[full] / itemsets[tuple(r["antecedent"])] >= 0.8


def test_sorted_exports_are_dense_and_ordered(spark, sf001):
    rules = sorted(q.job_sort_rules(spark, sf001).collect(), key=lambda r: r["position"])
    assert [r["position"] for r in rules] == list(range(len(rules)))
    keys = [(-r["confidence"], str(r["consequent"])) for r in rules]
    assert keys == sorted(keys)
    lines = sorted(q.sort_itemsets_by_lead(spark, sf001).collect(), key=lambda r: r["position"])
    assert [r["position"] for r in lines] == list(range(len(lines)))
    leads = [r["lead"] for r in lines]
    assert leads == sorted(leads) and all(r["line"].split(" ")[0] == r["lead"] for r in lines)


def test_approx_distinct_items_within_five_percent(spark, sf001):
    exact = {r["dataset"]: r["items"] for r in q.input_profile(spark, sf001).collect()}
    approx = {r["dataset"]: r["items"] for r in q.approx_input_distinct_items(spark, sf001).collect()}
    assert exact.keys() == approx.keys() == {"D", "U"}
    for name, count in exact.items():
        assert abs(approx[name] - count) <= 0.05 * count

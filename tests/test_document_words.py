"""Word baskets of documents: the recommendation equals a brute-force scan of all rules."""

from __future__ import annotations

import os

from basketry.operators.mining import mine
from basketry.operators.rules import association_rules
from basketry.plans import folder_runs as q


def test_document_word_recommend_equals_brute_force(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    got = {r["doc_id"]: r["word"] for r in q.document_word_recommend(spark, folder).collect()}
    baskets = {r["doc_id"]: set(r["items"]) for r in q._documents(spark, folder).collect()}
    rules = [(set(r["antecedent"]), r["consequent"], r["confidence"])
             for r in association_rules(mine(q._documents(spark, folder), 0.4).itemsets, 0.8).collect()]
    assert rules
    expected = {}
    for doc, words in baskets.items():
        options = [(-c, y) for x, y, c in rules if x <= words and y not in words]
        expected[doc] = min(options)[1] if options else None
    assert got == expected


def test_document_word_baskets_follow_the_word_rule(spark):
    # Made-up documents: accented letters, digits, apostrophes and hyphens end words.
    docs = spark.createDataFrame(
        [(1, "Café au-lait, l'été 2026!"), (2, None), (3, "123 456"), (1, "AU lait")], "doc_id bigint, text string"
    )
    from basketry.sources.tables import document_word_baskets

    got = {r["doc_id"]: list(r["items"]) for r in document_word_baskets(docs).collect()}
    assert got == {1: ["au", "caf", "l", "lait", "t"]}


def test_rules_are_matched_once_per_distinct_set(spark, monkeypatch):
    from basketry.operators.recommend import RuleIndex

    matched, n_rows = RuleIndex.matched, []

    def counted(self, held, *rest):
        n_rows.append(held.count())
        return matched(self, held, *rest)

    monkeypatch.setattr(RuleIndex, "matched", counted)
    rules = spark.createDataFrame([(["a"], "b", 0.9), (["a", "b"], "c", 0.8)], "antecedent array<string>, consequent string, confidence double")
    users = [(i, [["a", "x"], ["a", "b", str(i)], ["x"]][i % 3]) for i in range(30)]
    # An id that repeats gets the best of its rows, on each of them; so does a null id, which then matches no row.
    users += [(40, ["a", "b"]), (40, ["a"]), (None, ["a"])]
    got = RuleIndex(rules).recommend(spark.createDataFrame(users, "id long, items array<string>"), "id").collect()
    expected = [(i, "bc"[i % 3] if i % 3 < 2 else None) for i in range(30)] + [(40, "b"), (40, "b"), (None, None)]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))
    assert n_rows == [2]

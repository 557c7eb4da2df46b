"""Exact semantics on small hand-built inputs: parsing, thresholds, ties, sinks.

The ten-basket example and its expected itemsets, report lines, rule counts
and recommendations were worked out by hand from the definitions.
"""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from basketry.operators.diff import diff_results, diff_summary, sequence
from basketry.operators.mining import mine, min_count_for, support_threshold
from basketry.operators.ordering import dense_position
from basketry.operators.profile import raw_token_histogram, segment_users
from basketry.operators.recommend import recommend, rule_closure
from basketry.operators.rules import association_rules, filter_rules, validate_rules
from basketry.plans.jobs import recommendation_lines, report_lines
from basketry.session import fresh_dir
from basketry.sources.lines import read_baskets, read_users, validate_baskets
from basketry.sources.store import load_model, load_rules, save_model, save_rules
from basketry.sources.textfiles import read_ordered_lines, write_ordered_lines

BASKETS = ["1 2 10", "1 2 9", "1 2 9 10", "1 9", "1 10", "1 2 9 10", "2 3", "1 2", "1 9 10", "4"]
USERS = ["1", "1 2", "2", "9 10", "1 2 9 10", "7", "1 2 10", "2 2 3"]


def _lines(spark, lines, id_col="line_id"):
    return spark.createDataFrame([(i, "f", i, line) for i, line in enumerate(lines)],
                                 f"{id_col} bigint, file_name string, line_no bigint, line string")


def _int_sets(rows):
    return sorted((tuple(r["items"]), r["freq"]) for r in rows)


@pytest.fixture(scope="module")
def golden(spark):
    baskets = read_baskets(_lines(spark, BASKETS))
    return mine(baskets, 0.3)


def test_golden_itemsets(golden):
    assert golden.n == 10 and golden.min_count == 3
    assert _int_sets(golden.itemsets.collect()) == sorted([
        ((1,), 8), ((2,), 6), ((9,), 5), ((10,), 5), ((1, 2), 5), ((1, 9), 5), ((1, 10), 5),
        ((2, 9), 3), ((2, 10), 3), ((9, 10), 3), ((1, 2, 9), 3), ((1, 2, 10), 3), ((1, 9, 10), 3),
    ])


def test_golden_report_lines_order_equal_counts_by_descending_item(golden):
    lines = sorted(r["line"] for r in report_lines(golden).collect())
    assert lines == [
        "10 1: 5", "10 2 1: 3", "10 2: 3", "10 9 1: 3", "10 9: 3", "10: 5", "1: 8",
        "2 1: 5", "2: 6", "9 1: 5", "9 2 1: 3", "9 2: 3", "9: 5",
    ]


@pytest.mark.parametrize("confidence,count", [(0.8, 6), (0.6, 19)])
def test_golden_rule_counts(golden, confidence, count):
    rules = association_rules(golden.itemsets, confidence)
    assert rules.count() == count
    assert rules.where(F.array_contains("antecedent", F.col("consequent"))).count() == 0


@pytest.mark.parametrize("confidence,expected", [
    (0.6, [10, 10, 1, 1, None, None, 9, 1]),
    (0.8, [None, None, 1, 1, None, None, None, 1]),
])
def test_golden_recommendations(spark, golden, confidence, expected):
    users = read_users(_lines(spark, USERS, "user_no"))
    recs = recommend(users, association_rules(golden.itemsets, confidence), "user_no")
    got = {r["user_no"]: r["item"] for r in recs.collect()}
    assert [got[i] for i in range(len(USERS))] == expected


def test_rec_lines_write_zero_for_none(spark, golden):
    users = read_users(_lines(spark, USERS, "user_no"))
    recs = recommend(users, association_rules(golden.itemsets, 0.8), "user_no")
    lines = recommendation_lines(recs).orderBy("position").collect()
    assert [r["line"] for r in lines] == ["0", "0", "1", "1", "0", "0", "0", "1"]


def test_parse_edge_cases(spark):
    # Made-up raw lines covering each malformed form and the accepted edge forms.
    raw = ["", "1  2", "1\t2", "x", "1.0", "2147483648", "0x1F", " \t1 2\r", "+7 -3 007", "1 1", "7 007",
           "-2147483648 2147483647"]
    lines = _lines(spark, raw)
    valid = {r["line_id"]: r["items"] for r in read_baskets(lines).collect()}
    assert valid == {7: [1, 2], 11: [-2147483648, 2147483647]}
    reasons = {r["line_id"]: r["reason"] for r in validate_baskets(lines).collect()}
    assert reasons == {0: "malformed", 1: "malformed", 2: "malformed", 3: "malformed", 4: "malformed",
                       5: "malformed", 6: "malformed", 8: "repeated_item", 9: "repeated_item", 10: "repeated_item"}
    users = {r["user_no"]: r["items"] for r in read_users(_lines(spark, raw, "user_no")).collect()}
    assert users[8] == [-3, 7] and users[9] == [1] and users[10] == [7]


def test_support_threshold_uses_double_ceil(spark):
    assert min_count_for(0.07, 100) == 8
    baskets = spark.createDataFrame([([1],) if i < 7 else ([2],) for i in range(100)], "items array<int>")
    row = support_threshold(baskets, 0.07).first()
    assert (row["n"], row["min_count"]) == (100, 8)
    assert mine(baskets, 0.07).itemsets.where(F.array_contains("items", 1)).count() == 0


def test_empty_baskets_count_and_null_baskets_do_not(spark):
    empty = spark.createDataFrame([([1],), ([2],), ([],), ([],)], "items array<int>")
    nulls = spark.createDataFrame([([1],), ([2],), (None,), (None,)], "items array<int>")
    assert mine(empty, 0.5).itemsets.count() == 0
    assert _int_sets(mine(nulls, 0.5).itemsets.collect()) == [((1,), 1), ((2,), 1)]


def test_support_zero_reports_only_occurring_sets(spark):
    baskets = spark.createDataFrame([([1, 2],), ([3],)], "items array<int>")
    assert _int_sets(mine(baskets, 0.0).itemsets.collect()) == [((1,), 1), ((1, 2), 1), ((2,), 1), ((3,), 1)]


@pytest.mark.parametrize("bad", [-0.1, 1.5])
def test_thresholds_outside_unit_interval_fail(spark, bad):
    baskets = spark.createDataFrame([([1],)], "items array<int>")
    with pytest.raises(ValueError):
        mine(baskets, bad)
    with pytest.raises(ValueError):
        association_rules(mine(baskets, 0.5).itemsets, bad)


def test_confidence_outranks_text_order(spark):
    rules = spark.createDataFrame([([1], 2, 0.9), ([1], 10, 0.8)], "antecedent array<int>, consequent int, confidence double")
    users = spark.createDataFrame([(0, [1])], "user_no bigint, items array<int>")
    assert recommend(users, rules, "user_no").first()["item"] == 2


def test_no_rules_keeps_every_user_with_null(spark):
    rules = spark.createDataFrame([], "antecedent array<int>, consequent int, confidence double")
    users = spark.createDataFrame([(0, [1]), (1, [2, 3])], "user_no bigint, items array<int>")
    assert sorted(tuple(r) for r in recommend(users, rules, "user_no").collect()) == [(0, None), (1, None)]


def test_rule_closure_first_step_is_the_recommendation(spark, golden):
    users = read_users(_lines(spark, USERS, "user_no"))
    rules = association_rules(golden.itemsets, 0.6)
    closure = {r["user_no"]: list(r["added"]) for r in rule_closure(users, rules, "user_no").collect()}
    recs = {r["user_no"]: r["item"] for r in recommend(users, rules, "user_no").collect()}
    for user, added in closure.items():
        assert (added[0] if added else None) == recs[user]
    assert closure[0] == [10, 2, 9]


def test_validate_rules_fails_on_overlap(spark):
    bad = spark.createDataFrame([([1, 2], 2, 0.9)], "antecedent array<int>, consequent int, confidence double")
    with pytest.raises(PySparkException):
        validate_rules(bad).collect()


def test_filter_rules_keeps_threshold_inclusive(spark):
    rules = spark.createDataFrame([([1], 2, 0.9), ([1], 3, 0.8999999), ([1, 2], 4, 1.0)],
                                  "antecedent array<int>, consequent int, confidence double")
    kept = filter_rules(rules, 0.9, max_antecedent=2).collect()
    assert sorted(r["consequent"] for r in kept) == [2]


def test_token_histogram_bounds_are_inclusive(spark):
    lengths = [10, 11, 1195, 1196, 1]
    lines = _lines(spark, [" ".join(["1"] * n) for n in lengths] + [""])
    got = {r["bucket"]: r["lines"] for r in raw_token_histogram(lines).collect()}
    assert got == {"<=10": 3, "11-100": 1, "101-500": 0, "501-800": 0, "801-1000": 0, "1001-1195": 1, ">1195": 1}


def test_segment_bands(spark):
    users = spark.createDataFrame([(i, n) for i, n in enumerate([1, 25, 26, 50, 51, 100, 101, 500, 501])],
                                  "user_no bigint, n_items int")
    bands = [r["band"] for r in segment_users(users, "user_no").orderBy("user_no").collect()]
    assert bands == ["<=25", "<=25", "26-50", "26-50", "51-100", "51-100", "101-500", "101-500", ">500"]


def test_diff_reports_swaps_and_length(spark):
    left = spark.createDataFrame([("a", 0, "x"), ("a", 1, "y"), ("b", 0, "z")], "file_name string, line_no bigint, line string")
    right = spark.createDataFrame([("p", 0, "y"), ("q", 0, "x"), ("q", 1, "z"), ("q", 2, "w")],
                                  "file_name string, line_no bigint, line string")
    ls, rs = sequence(left), sequence(right)
    diffs = sorted(tuple(r) for r in diff_results(ls, rs).collect())
    assert diffs == [(0, "x", "y"), (1, "y", "x"), (3, None, "w")]
    summary = diff_summary(ls, rs, diff_results(ls, rs)).first()
    assert tuple(summary) == (3, 4, 0, 3)
    same = diff_results(sequence(left), sequence(left.withColumn("file_name", F.lit("one")).withColumn("line_no", F.monotonically_increasing_id())))
    assert same.count() == 0


def test_dense_position_is_dense_over_many_partitions(spark):
    df = spark.range(0, 5000, numPartitions=13).select((F.col("id") * 7919 % 5000).alias("v"))
    rows = dense_position(df, [F.col("v")]).collect()
    assert sorted(r["position"] for r in rows) == list(range(5000))
    assert all(r["position"] == r["v"] for r in rows)


def test_ordered_text_round_trip_keeps_order(spark):
    lines = spark.range(0, 3000, numPartitions=7).select(
        F.col("id").alias("position"), F.format_string("line %05d\r", "id").alias("line"))
    target = fresh_dir(spark, "text-test")
    write_ordered_lines(lines, target)
    back = read_ordered_lines(spark, target).orderBy("position").collect()
    assert [r["line"] for r in back] == [f"line {i:05d}\r" for i in range(3000)]


def test_rule_and_model_stores_round_trip(spark, golden):
    rules = association_rules(golden.itemsets, 0.6)
    rules_dir = fresh_dir(spark, "rules-test")
    save_rules(rules, rules_dir)
    assert sorted(tuple(map(str, r)) for r in load_rules(spark, rules_dir).collect()) == sorted(
        tuple(map(str, r)) for r in rules.collect())
    assert load_rules(spark, fresh_dir(spark, "missing")).count() == 0
    model_dir = fresh_dir(spark, "model-test")
    save_model(golden, model_dir)
    model = load_model(spark, model_dir)
    assert (model.n, model.min_count, model.min_support) == (10, 3, 0.3)
    assert association_rules(model.itemsets, 0.6).count() == 19


def test_numbered_lines_stay_dense_across_many_splits(spark):
    from basketry.sources.textfiles import read_numbered_lines

    target = fresh_dir(spark, "split-test")
    lines = spark.range(0, 6000, numPartitions=3).select(
        F.col("id").alias("position"), F.format_string("%d x\r y", "id").alias("line"))
    write_ordered_lines(lines, target)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        back = read_numbered_lines(spark, target)
        rows = back.collect()
        assert back.rdd.getNumPartitions() > 10
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    by_position = sorted(rows, key=lambda r: r["position"])
    assert [r["line"] for r in by_position] == [f"{i} x\r y" for i in range(6000)]
    per_file = {}
    for r in by_position:
        per_file.setdefault(r["file_path"], []).append(r["line_no"])
    assert all(nos == list(range(len(nos))) for nos in per_file.values())

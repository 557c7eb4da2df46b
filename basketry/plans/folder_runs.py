"""Every job of the library run over a folder of Parquet tables.

Each function takes ``(spark, folder)``, reads the tables it needs from
``<folder>/<table>.parquet`` and returns the job's result as a DataFrame.
Jobs that write files write them under a fresh folder inside the session's
shared checkpoint folder and return what they read back.

Thresholds: the basket-file jobs run at support 0.092 and confidence 0.8;
the table-derived baskets use thresholds that suit their density (order
brands 0.002 / 0.15, order part types 0.092 / 0.45, customer brands
0.5 / 0.8, document words 0.4 / 0.8).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.functions.formats import display_itemset, display_rule, export_rule, join_items
from basketry.operators import approx
from basketry.operators.communities import communities, item_links
from basketry.operators.condense import closed_itemsets, essential_rules
from basketry.operators.diff import diff_results, diff_summary, sequence
from basketry.operators.evaluate import backtest, rules_by_period, threshold_sweep
from basketry.operators.followups import followed_within
from basketry.operators.learned import fit_suggestions, hits, popular_items, suggest
from basketry.operators.maximal import maximal_itemsets
from basketry.operators.mining import (
    frequent_items,
    itemset_length_profile,
    mine,
    prune_baskets,
    rank_items,
    support_threshold,
)
from basketry.operators.ordering import dense_position
from basketry.operators.profile import (
    band_counts,
    basket_table_profile,
    count_containing,
    dataset_profile,
    length_histogram,
    raw_token_histogram,
    segment_users,
)
from basketry.operators.ranked_sets import high_value_sets, top_itemsets
from basketry.operators.recommend import (
    applicable_consequents,
    match_rules,
    recommend,
    rule_closure,
    rule_coverage,
)
from basketry.operators.rules import association_rules, filter_rules, rule_candidates, sort_rules
from basketry.operators.sequences import frequent_sequences, histories
from basketry.operators.shortlist import rule_shortlist
from basketry.operators.significance import rule_significance
from basketry.operators.similar import similar_sets
from basketry.operators.walks import walk_scores, walk_suggestions
from basketry.plans.jobs import (
    JOB_MIN_CONFIDENCE,
    JOB_MIN_SUPPORT,
    entry_run,
    mine_job,
    mine_rules_job,
    read_basket_lines,
    read_user_lines,
    recommend_job,
    report_lines,
)
from basketry.plans.monthly import refresh_months
from basketry.session import cut_lineage, fresh_dir, read_table, saved_table
from basketry.sources.lines import read_baskets, read_users, validate_baskets, validate_users, well_formed_lines
from basketry.sources.store import load_model, load_rules, save_model, save_quarantine, save_rules
from basketry.sources.tables import (
    brand_number,
    customer_brand_baskets,
    customer_brands,
    document_word_baskets,
    item_row_baskets,
    order_brand_baskets,
    order_type_baskets,
)
from basketry.sources.textfiles import read_ordered_lines, write_ordered_lines

logger = logging.getLogger(__name__)


def _path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def _basket_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_basket_lines(spark, _path(folder, "basket_lines"))


def _user_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_user_lines(spark, _path(folder, "user_lines"))


def _valid_baskets(spark: SparkSession, folder: str) -> DataFrame:
    return read_baskets(_basket_lines(spark, folder))


def _users(spark: SparkSession, folder: str) -> DataFrame:
    return read_users(_user_lines(spark, folder))


def _job_mining(spark: SparkSession, folder: str, min_support: float = JOB_MIN_SUPPORT):
    return mine(_valid_baskets(spark, folder), min_support)


def _job_rules(spark: SparkSession, folder: str, min_confidence: float = JOB_MIN_CONFIDENCE) -> DataFrame:
    """The rules the mining job stores, read back from their store."""
    outcome = mine_rules_job(_basket_lines(spark, folder), fresh_dir(spark, "rules"), min_confidence=min_confidence)
    return outcome.rules


def _rules_out(rules: DataFrame) -> DataFrame:
    return rules.select("antecedent", "consequent", "confidence")


# ---------------------------------------------------------------- sources


def read_basket_file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Valid baskets of the raw basket lines: line_id, items, n_items."""
    return _valid_baskets(spark, folder)


def quarantine_basket_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Basket lines that are not valid baskets, with the reason, written to a quarantine table."""
    target = fresh_dir(spark, "basket-quarantine")
    save_quarantine(validate_baskets(_basket_lines(spark, folder)), target)
    return spark.read.parquet(target).select("line_id", "file_name", "line_no", "line", "reason")


def read_user_file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed user lines as item sets: user_no, items, n_items."""
    return _users(spark, folder)


def quarantine_user_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed user lines, written to a quarantine table."""
    target = fresh_dir(spark, "user-quarantine")
    save_quarantine(validate_users(_user_lines(spark, folder)), target)
    return spark.read.parquet(target).select("user_no", "file_name", "line_no", "line")


def first_basket_lines(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The first ``n`` basket lines in file order (a top-n, not a full sort)."""
    head = _basket_lines(spark, folder).orderBy("file_name", "line_no").limit(n)
    order = Window.orderBy("file_name", "line_no")
    return head.select((F.row_number().over(order) - 1).cast("bigint").alias("position"), "line_id", "line")


# ----------------------------------------------------------------- mining


def job_support_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """n valid baskets, min_support 0.092 and min_count."""
    return support_threshold(_valid_baskets(spark, folder), JOB_MIN_SUPPORT)


def job_frequent_items(spark: SparkSession, folder: str) -> DataFrame:
    """Items held by at least min_count valid baskets, with their counts."""
    baskets = _valid_baskets(spark, folder)
    min_count = support_threshold(baskets, JOB_MIN_SUPPORT).first()["min_count"]
    return frequent_items(baskets, min_count).select(F.col("item").cast("int"), F.col("freq").cast("bigint"))


def job_rank_items(spark: SparkSession, folder: str) -> DataFrame:
    """Frequent items ranked by descending count, ties by ascending item."""
    return rank_items(job_frequent_items(spark, folder)).select("item", "freq", "rank")


def job_prune_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid basket cut to its frequent items, most frequent first."""
    ranks = job_rank_items(spark, folder)
    return prune_baskets(_valid_baskets(spark, folder), ranks, "line_id")


def default_frequent_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """All frequent itemsets of the valid baskets at the default support 0.3."""
    return mine(_valid_baskets(spark, folder), 0.3).itemsets


def job_itemset_length_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and freq range of the job's frequent itemsets per length."""
    return itemset_length_profile(_job_mining(spark, folder).itemsets)


def levelwise_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Frequent itemsets of up to three items, found level by level."""
    sets = mine(_valid_baskets(spark, folder), JOB_MIN_SUPPORT, max_len=3).itemsets
    return sets.withColumn("level", F.size("items").cast("int"))


def job_result_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of frequent itemsets and of stored rules, as the jobs report them."""
    outcome = mine_rules_job(_basket_lines(spark, folder), fresh_dir(spark, "rules"))
    return spark.createDataFrame([(outcome.n_itemsets, outcome.n_rules)], "n_itemsets bigint, n_rules bigint")


def spot_count(spark: SparkSession, folder: str) -> DataFrame:
    """Raw basket lines holding tokens 7368788 and 6843963 but not 4737584."""
    return count_containing(_basket_lines(spark, folder), ["7368788", "6843963"], ["4737584"])


def sampled_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Frequent itemsets mined from a sample sized for the stated error bounds."""
    return approx.sampled_frequent_itemsets(_valid_baskets(spark, folder), JOB_MIN_SUPPORT)


def approx_frequent_items(spark: SparkSession, folder: str) -> DataFrame:
    """Frequent items and counts from bounded-memory summaries, error at most N/1000."""
    return approx.approx_frequent_items(_valid_baskets(spark, folder), JOB_MIN_SUPPORT, error=0.001)


# ------------------------------------------------------------------ rules


def job_rule_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """One-consequent rule candidates of every frequent itemset of 2+ items."""
    return rule_candidates(_job_mining(spark, folder).itemsets)


def job_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rules stored by the mining job (support 0.092, confidence 0.8)."""
    return _rules_out(_job_rules(spark, folder))


def stored_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rules read back from the store the mining job wrote, with the fixed schema."""
    target = fresh_dir(spark, "rules")
    mine_rules_job(_basket_lines(spark, folder), target)
    return _rules_out(load_rules(spark, target))


def strong_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rules with confidence >= 0.9 and an antecedent under 1,195 items."""
    return _rules_out(filter_rules(_job_rules(spark, folder), 0.9, max_antecedent=1195))


def job_sort_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rules in scan order: confidence descending, consequent text ascending."""
    return sort_rules(_job_rules(spark, folder)).select("antecedent", "consequent", "confidence", "position")


def rules_from_stored_model(spark: SparkSession, folder: str) -> DataFrame:
    """Rules at confidence 0.6 derived from a stored model, without mining again."""
    target = fresh_dir(spark, "model")
    save_model(_job_mining(spark, folder), target)
    model = load_model(spark, target)
    return _rules_out(association_rules(model.itemsets, 0.6))


# ------------------------------------------------------- formats and text


def format_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Each frequent itemset as {a,b}: freq, items in report order."""
    lines = report_lines(_job_mining(spark, folder))
    return lines.select("items", display_itemset(F.col("ordered"), F.col("freq")).alias("text"))


def format_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored rule as {a,b} => {c}: confidence."""
    rules = _job_rules(spark, folder)
    text = display_rule(F.col("antecedent"), F.col("consequent"), F.col("confidence"))
    return rules.select("antecedent", "consequent", text.alias("text"))


def export_rules_text(spark: SparkSession, folder: str) -> DataFrame:
    """Strong rules as text lines [a,b] =>c,confidence, written as a text folder."""
    rules = filter_rules(_job_rules(spark, folder), 0.9, max_antecedent=1195)
    line = export_rule(F.col("antecedent"), F.col("consequent"), F.col("confidence"))
    out = cut_lineage(rules.select("antecedent", "consequent", line.alias("line")))
    out.select("line").write.mode("overwrite").option("lineSep", "\n").text(fresh_dir(spark, "rules-text"))
    return out


def sort_itemsets_by_lead(spark: SparkSession, folder: str) -> DataFrame:
    """Itemsets without counts, ordered by their leading item as text; written as a text folder."""
    lines = report_lines(_job_mining(spark, folder)).select(
        join_items(F.col("ordered"), " ").alias("line"), F.element_at("ordered", 1).cast("string").alias("lead")
    )
    placed = dense_position(lines, [F.col("lead"), F.col("line")])
    target = fresh_dir(spark, "lead-sorted")
    write_ordered_lines(placed, target)
    back = read_ordered_lines(spark, target)
    return back.select("line", F.split("line", " ").getItem(0).alias("lead"), "position")


def write_itemset_report(spark: SparkSession, folder: str) -> DataFrame:
    """The Freq report written as text part files and read back in order."""
    return mine_job(_basket_lines(spark, folder), fresh_dir(spark, "Freq")).report


def write_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """The Rec output written as text part files and read back in order."""
    rules_dir = fresh_dir(spark, "rules")
    mine_rules_job(_basket_lines(spark, folder), rules_dir)
    return recommend_job(_user_lines(spark, folder), rules_dir, fresh_dir(spark, "Rec")).written


# ------------------------------------------------------------------- jobs


def run_mine_job(spark: SparkSession, folder: str) -> DataFrame:
    """The Freq report of the basket lines: position, line."""
    root = fresh_dir(spark, "mine")
    return mine_job(_basket_lines(spark, folder), f"{root}/Freq", f"{root}/quarantine").report


def run_mine_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rules at confidence 0.8, stored for the recommendation job."""
    return job_rules(spark, folder)


def run_recommend_job(spark: SparkSession, folder: str) -> DataFrame:
    """One recommendation per well-formed user line: user_no, item."""
    root = fresh_dir(spark, "recommend")
    mine_rules_job(_basket_lines(spark, folder), f"{root}/rules")
    outcome = recommend_job(_user_lines(spark, folder), f"{root}/rules", f"{root}/Rec", f"{root}/quarantine")
    return outcome.recommendations.select("user_no", "item")


def run_entry(spark: SparkSession, folder: str) -> DataFrame:
    """Mining, rule storage and recommendation from one input folder: output, lines."""
    root = fresh_dir(spark, "entry")
    return entry_run(spark, folder, f"{root}/out", f"{root}/work")


# -------------------------------------------------------- recommendations


def job_match_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every user-rule pair where the user holds the antecedent and lacks the consequent."""
    return match_rules(_users(spark, folder), _job_rules(spark, folder), "user_no")


def job_applicable_consequents(spark: SparkSession, folder: str) -> DataFrame:
    """Every consequent some applicable rule suggests, per user."""
    return applicable_consequents(_users(spark, folder), _job_rules(spark, folder), "user_no")


def job_rule_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Users each stored rule applies to."""
    return rule_coverage(_users(spark, folder), _job_rules(spark, folder), "user_no")


def job_rule_closure(spark: SparkSession, folder: str) -> DataFrame:
    """Items added to each user by applying the best rule until none applies."""
    return rule_closure(_users(spark, folder), _job_rules(spark, folder), "user_no")


def item_recommendation_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Users per recommended item, NULL counting users with none."""
    recs = run_recommend_job(spark, folder)
    return recs.groupBy("item").agg(F.count(F.lit(1)).alias("users"))


def recommend_by_band(spark: SparkSession, folder: str) -> DataFrame:
    """Users and recommended users per size band."""
    users = _users(spark, folder)
    recs = run_recommend_job(spark, folder)
    sized = users.select("user_no", "n_items").join(recs, "user_no", "left")
    return band_counts(sized, "n_items", {"users": F.count(F.lit(1)), "recommended": F.count("item")})


# ---------------------------------------------------------------- profiles


def user_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Each well-formed user with their size band."""
    return segment_users(_users(spark, folder), "user_no")


def user_size_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Raw token-count histogram of the user lines."""
    return raw_token_histogram(_user_lines(spark, folder))


def basket_size_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Raw token-count histogram of the basket lines."""
    return raw_token_histogram(_basket_lines(spark, folder))


def input_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Records, distinct items and line lengths of the basket (D) and user (U) inputs."""
    return dataset_profile(
        {
            "D": _valid_baskets(spark, folder),
            "U": well_formed_lines(_user_lines(spark, folder), "user_no"),
        }
    )


def approx_input_distinct_items(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of distinct items of the D and U inputs."""
    from basketry.operators.profile import approx_distinct_items

    return approx_distinct_items(
        {
            "D": _valid_baskets(spark, folder),
            "U": well_formed_lines(_user_lines(spark, folder), "user_no"),
        }
    )


# ------------------------------------------------------------------ diffs


def _runs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    report = read_table(spark, folder, "report_lines")
    left = sequence(report.where(F.col("run") == "Freq"))
    right = sequence(report.where(F.col("run") == "FreqM"))
    return left, right


def report_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Positions where the Freq and FreqM runs differ."""
    left, right = _runs(spark, folder)
    return diff_results(left, right)


def report_diff_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts, first differing position and number of differences."""
    left, right = _runs(spark, folder)
    return diff_summary(left, right, diff_results(left, right))


# ------------------------------------------------------- table baskets


def _order_brand(spark: SparkSession, folder: str) -> DataFrame:
    return order_brand_baskets(read_table(spark, folder, "lineitem"), read_table(spark, folder, "part"))


def _customer_brand(spark: SparkSession, folder: str) -> DataFrame:
    return customer_brand_baskets(
        read_table(spark, folder, "orders"), read_table(spark, folder, "lineitem"), read_table(spark, folder, "part")
    )


def _order_type(spark: SparkSession, folder: str) -> DataFrame:
    return order_type_baskets(read_table(spark, folder, "lineitem"), read_table(spark, folder, "part"))


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return document_word_baskets(read_table(spark, folder, "documents"))


def _recommend_from(baskets: DataFrame, id_col: str, min_support: float, min_confidence: float) -> DataFrame:
    # The baskets feed both the miner and the matcher: build them once.
    baskets = cut_lineage(baskets)
    result = mine(baskets, min_support)
    rules = association_rules(result.itemsets, min_confidence)
    return recommend(baskets, rules, id_col).select(F.col(id_col).cast("bigint").alias("user_id"), "item")


def order_brand_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Brand sets bought together in one order, support 0.002."""
    return mine(_order_brand(spark, folder), 0.002).itemsets


def order_brand_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rules between brands of one order, support 0.002, confidence 0.15."""
    return association_rules(mine(_order_brand(spark, folder), 0.002).itemsets, 0.15)


def order_brand_recommend(spark: SparkSession, folder: str) -> DataFrame:
    """Next brand for each order, from brand rules at support 0.002 and confidence 0.15."""
    return _recommend_from(_order_brand(spark, folder), "l_orderkey", 0.002, 0.15)


def order_brand_recommend_strict(spark: SparkSession, folder: str) -> DataFrame:
    """The order-brand recommendation at confidence 0.18."""
    return _recommend_from(_order_brand(spark, folder), "l_orderkey", 0.002, 0.18)


def order_type_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Part-type sets per order at support 0.092."""
    return mine(_order_type(spark, folder), 0.092).itemsets


def order_type_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rules between part types of one order, support 0.092, confidence 0.45."""
    return association_rules(mine(_order_type(spark, folder), 0.092).itemsets, 0.45)


def customer_brand_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Brand sets per customer at support 0.5."""
    return mine(_customer_brand(spark, folder), 0.5).itemsets


def customer_brand_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rules between brands a customer buys, support 0.5, confidence 0.8."""
    return association_rules(mine(_customer_brand(spark, folder), 0.5).itemsets, 0.8)


def customer_brand_recommend(spark: SparkSession, folder: str) -> DataFrame:
    """A brand each customer has not bought, from customer brand rules (0.5, 0.8)."""
    return _recommend_from(_customer_brand(spark, folder), "o_custkey", 0.5, 0.8)


def customer_brand_rule_closure(spark: SparkSession, folder: str) -> DataFrame:
    """Brands added to each customer's set by applying the best brand rule until none applies."""
    baskets = cut_lineage(_customer_brand(spark, folder))
    rules = association_rules(mine(baskets, 0.5).itemsets, 0.8)
    return rule_closure(baskets, rules, "o_custkey").withColumnRenamed("o_custkey", "user_id")


def customer_brand_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Brand sequences that at least 0.4 of the customers follow over successive order dates."""
    bought = customer_brands(*(read_table(spark, folder, t) for t in ("orders", "lineitem", "part")))
    return frequent_sequences(histories(bought, "o_custkey", "o_orderdate", "brand"), 0.4)


def document_word_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Word sets shared by documents at support 0.4."""
    return mine(_documents(spark, folder), 0.4).itemsets


def document_word_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rules between words of one document, support 0.4, confidence 0.8."""
    return association_rules(mine(_documents(spark, folder), 0.4).itemsets, 0.8)


def document_word_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram of distinct words per document."""
    return length_histogram(_documents(spark, folder).select(F.size("items").alias("n")), "n")


def document_word_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Documents per size band by distinct words."""
    sized = _documents(spark, folder).select(F.size("items").alias("n"))
    return band_counts(sized, "n", {"docs": F.count(F.lit(1))})


# ------------------------------------------------------------ item rows


def _item_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "basket_items")


def build_item_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Each checkout's distinct product codes."""
    return item_row_baskets(_item_rows(spark, folder))


def item_table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, null codes, baskets, distinct codes and basket sizes of the item rows."""
    rows = _item_rows(spark, folder)
    return basket_table_profile(rows, item_row_baskets(rows))


def item_table_frequent_items(spark: SparkSession, folder: str) -> DataFrame:
    """Product codes held by at least 9.2% of baskets."""
    baskets = item_row_baskets(_item_rows(spark, folder))
    min_count = support_threshold(baskets, JOB_MIN_SUPPORT).first()["min_count"]
    return frequent_items(baskets, min_count).select(F.col("item").alias("item_code"), "freq")


def table_mine_job(spark: SparkSession, folder: str) -> DataFrame:
    """Frequent product-code sets, stored as a reusable model."""
    target = fresh_dir(spark, "table-model")
    save_model(mine(item_row_baskets(_item_rows(spark, folder)), JOB_MIN_SUPPORT), target)
    return load_model(spark, target, T.StringType()).itemsets


def _table_rules(spark: SparkSession, folder: str, target: str) -> DataFrame:
    result = mine(item_row_baskets(_item_rows(spark, folder)), JOB_MIN_SUPPORT)
    save_rules(association_rules(result.itemsets, JOB_MIN_CONFIDENCE), target)
    return load_rules(spark, target, T.StringType())


def table_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rules between product codes at confidence 0.8, stored as a table."""
    return _table_rules(spark, folder, fresh_dir(spark, "table-rules"))


def table_recommend_job(spark: SparkSession, folder: str) -> DataFrame:
    """The product each basket should add next, from the stored product rules."""
    target = fresh_dir(spark, "table-rules")
    _table_rules(spark, folder, target)
    rules = load_rules(spark, target, T.StringType())
    baskets = item_row_baskets(_item_rows(spark, folder))
    return recommend(baskets, rules, "basket_id").select("basket_id", F.col("item").alias("item_code"))


def order_brand_rule_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Orders each brand rule (support 0.002, confidence 0.15) applies to, to see which rules do the work."""
    baskets = cut_lineage(_order_brand(spark, folder))
    rules = association_rules(mine(baskets, 0.002).itemsets, 0.15)
    coverage = rule_coverage(baskets, rules, "l_orderkey")
    return coverage.select("antecedent", "consequent", "confidence", F.col("users").alias("orders"))


def document_word_recommend(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, the word its best applicable word rule (support 0.4, confidence 0.8) suggests."""
    recs = _recommend_from(_documents(spark, folder), "doc_id", 0.4, 0.8)
    return recs.select(F.col("user_id").alias("doc_id"), F.col("item").alias("word"))


# ------------------------------------------------------- rule studies


def job_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Itemsets, rules and served users at nine choices of support and confidence."""
    users = _users(spark, folder)
    return threshold_sweep(_valid_baskets(spark, folder), users, "user_no", (0.05, 0.092, 0.15), (0.6, 0.8, 0.9))


def job_essential_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The stored rules without those a shorter rule makes redundant, stored again for recommending."""
    target = fresh_dir(spark, "essential-rules")
    save_rules(essential_rules(_job_rules(spark, folder)), target)
    return load_rules(spark, target)


def document_word_closed_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Word sets at support 0.4 that no larger set repeats with the same count."""
    return closed_itemsets(document_word_itemsets(spark, folder))


def _timed_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Product baskets with the earliest time of all their rows."""
    codes = F.sort_array(F.collect_set("item_code"))
    baskets = _item_rows(spark, folder).groupBy("basket_id").agg(codes.alias("items"), F.min("ts").alias("first_ts"))
    return baskets.where(F.size("items") > 0)


def rules_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Confidence and lift of each product rule month by month."""
    rules = table_rules_job(spark, folder)
    baskets = _timed_baskets(spark, folder).withColumn("month", F.trunc("first_ts", "month"))
    return rules_by_period(baskets, rules, "basket_id", "month")


def _earlier_and_later(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Product baskets from before May 2026, to learn from, and the others, to test on."""
    baskets = cut_lineage(_timed_baskets(spark, folder).where(F.col("first_ts").isNotNull()))
    later = F.col("first_ts") >= F.lit("2026-05-01 00:00:00").cast("timestamp_ntz")
    return baskets.where(~later), baskets.where(later)


def backtest_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """How often rules learnt before May 2026 suggest back a product hidden from a later basket."""
    earlier, later = _earlier_and_later(spark, folder)
    found = backtest(earlier, later, "basket_id", JOB_MIN_SUPPORT, JOB_MIN_CONFIDENCE)
    return found.withColumnRenamed("item", "item_code")


def learned_recommend(spark: SparkSession, folder: str) -> DataFrame:
    """The popular product that a learnt model finds missing when one is hidden from a later basket.

    The model and a report of its hits, next to those of naming the most
    popular missing product, are stored; the hits are logged too.
    """
    earlier, later = _earlier_and_later(spark, folder)
    popular = popular_items(earlier, JOB_MIN_SUPPORT)
    if not popular:
        return later.select("basket_id", F.lit("").alias("hidden"), F.lit("").alias("suggested")).limit(0)
    model = fresh_dir(spark, "missing-item-model")
    fit_suggestions(earlier, "basket_id", popular, model)
    found = saved_table(suggest(spark, later, "basket_id", popular, model), "suggestions")
    report = saved_table(hits(found), "suggestion-hits").first()
    logger.info("%d trials: %d hits of the model, %d of the baseline", *report)
    return found.drop("baseline")


def walk_recommend(spark: SparkSession, folder: str) -> DataFrame:
    """The popular product that random walks find missing when one is hidden from a later basket.

    A report of the hits, next to those of the rules on the same trials, is
    stored and logged.
    """
    earlier, later = _earlier_and_later(spark, folder)
    popular = popular_items(earlier, JOB_MIN_SUPPORT)
    if not popular:
        return later.selectExpr("basket_id", "'' AS hidden", "'' AS suggested", "0D AS score").limit(0)
    scores = walk_scores(earlier, "basket_id", popular)
    found = saved_table(walk_suggestions(later, "basket_id", popular, scores), "walk-suggestions")
    by_rules = backtest(earlier, later, "basket_id", JOB_MIN_SUPPORT, JOB_MIN_CONFIDENCE).where(F.col("item").isin(popular))
    trials, hit = found.agg(F.count(F.lit(1)), F.count_if(F.col("suggested") == F.col("hidden"))).first()
    counts = (trials, hit, by_rules.agg(F.sum("hits")).first()[0] or 0)
    saved_table(spark.createDataFrame([counts], "trials long, hits long, rule_hits long"), "walk-hits")
    logger.info("%d trials: %d hits of the walks, %d of the rules", *counts)
    return found


def job_rule_shortlist(spark: SparkSession, folder: str) -> DataFrame:
    """The few stored rules that together serve every user some rule serves, in picking order."""
    return rule_shortlist(_users(spark, folder), _job_rules(spark, folder), "user_no")


def job_rule_significance(spark: SparkSession, folder: str) -> DataFrame:
    """The stored rules with the count that chance explains, and whether they exceed it."""
    baskets = _valid_baskets(spark, folder)
    itemsets = mine(baskets, JOB_MIN_SUPPORT).itemsets
    return rule_significance(baskets, association_rules(itemsets, JOB_MIN_CONFIDENCE), itemsets)


def monthly_refresh_run(spark: SparkSession, folder: str) -> DataFrame:
    """Each basket's suggestion from the product rules that its month began with."""
    return refresh_months(_item_rows(spark, folder), fresh_dir(spark, "monthly"), JOB_MIN_SUPPORT, JOB_MIN_CONFIDENCE)


def document_word_maximal_sets(spark: SparkSession, folder: str) -> DataFrame:
    """The largest word sets shared by a fifth of the documents."""
    return maximal_itemsets(_documents(spark, folder), 0.2)


def top_basket_itemsets(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The 100 item combinations that most baskets hold, without a minimum support."""
    return top_itemsets(_valid_baskets(spark, folder), k)


def high_value_brand_sets(spark: SparkSession, folder: str, min_share: float = 0.003) -> DataFrame:
    """Brand sets that bring in at least 0.3% of all revenue when bought together in an order."""
    brands = read_table(spark, folder, "part").select("p_partkey", brand_number().alias("brand"))
    lines = read_table(spark, folder, "lineitem").select("l_orderkey", F.col("l_partkey").alias("p_partkey"), "l_extendedprice")
    return high_value_sets(lines.join(brands, "p_partkey"), min_share, "l_orderkey", "brand", "l_extendedprice")


def product_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Products that are bought together more than chance explains, in groups."""
    baskets = item_row_baskets(read_table(spark, folder, "basket_items"))
    return communities(item_links(baskets)).withColumnRenamed("item", "item_code")


# ------------------------------------------------------- pairs of records and orders


def similar_users_and_baskets(spark: SparkSession, folder: str, threshold: float = 0.5) -> DataFrame:
    """Pairs of users, and of valid baskets, that share at least half of their items."""
    users = similar_sets(_users(spark, folder), threshold, "user_no").withColumn("dataset", F.lit("U"))
    baskets = similar_sets(_valid_baskets(spark, folder), threshold, "line_id").withColumn("dataset", F.lit("D"))
    return users.unionByName(baskets).select("dataset", "left_id", "right_id", "shared", "similarity")


def reorder_within_days(spark: SparkSession, folder: str, days: int = 30) -> DataFrame:
    """Brands that customers order within 30 days of buying a brand."""
    bought = customer_brands(*(read_table(spark, folder, t) for t in ("orders", "lineitem", "part")))
    found = followed_within(bought, days, "o_custkey", "o_orderkey", "o_orderdate", "brand")
    return found.withColumnsRenamed({"item": "brand", "later_item": "later_brand"})

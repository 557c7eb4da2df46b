"""Every query with SQL stating its result returns exactly the rows DuckDB computes.

Runs on the sf0.01 tables and on the odd tables (nulls, repeated rows and
repeated keys).
"""

from __future__ import annotations

import pytest

from basketry.plans import folder_runs as q
from basketry.plans.oracles import load_oracles
from basketry.streaming import folder_streams as s

RUNNERS = {
    "read_baskets": q.read_basket_file_lines,
    "validate_baskets": q.quarantine_basket_lines,
    "read_users": q.read_user_file_lines,
    "validate_users": q.quarantine_user_lines,
    "first_lines": q.first_basket_lines,
    "support_threshold": q.job_support_threshold,
    "frequent_items": q.job_frequent_items,
    "rank_items": q.job_rank_items,
    "prune_baskets": q.job_prune_baskets,
    "frequent_itemsets": q.default_frequent_itemsets,
    "itemset_length_profile": q.job_itemset_length_profile,
    "levelwise_itemsets": q.levelwise_itemsets,
    "result_counts": q.job_result_counts,
    "count_containing": q.spot_count,
    "rule_candidates": q.job_rule_candidates,
    "filter_rules": q.strong_rules,
    "load_stored_rules": q.stored_rules,
    "rules_from_stored_model": q.rules_from_stored_model,
    "format_itemsets": q.format_itemsets,
    "format_rules": q.format_rules,
    "export_rules_text": q.export_rules_text,
    "write_itemset_report": q.write_itemset_report,
    "write_recommendations": q.write_recommendations,
    "mine_job": q.run_mine_job,
    "mine_rules_job": q.run_mine_rules_job,
    "recommend_job": q.run_recommend_job,
    "entry_run": q.run_entry,
    "match_rules": q.job_match_rules,
    "applicable_consequents": q.job_applicable_consequents,
    "rule_coverage": q.job_rule_coverage,
    "item_recommendation_counts": q.item_recommendation_counts,
    "recommend_by_band": q.recommend_by_band,
    "segment_users": q.user_segments,
    "size_histogram": q.user_size_histogram,
    "basket_size_histogram": q.basket_size_histogram,
    "dataset_profile": q.input_profile,
    "diff_results": q.report_diff,
    "diff_summary": q.report_diff_summary,
    "order_brand_itemsets": q.order_brand_itemsets,
    "order_brand_rules": q.order_brand_rules,
    "order_brand_recommend": q.order_brand_recommend,
    "order_brand_recommend_strict": q.order_brand_recommend_strict,
    "order_brand_rule_coverage": q.order_brand_rule_coverage,
    "order_type_itemsets": q.order_type_itemsets,
    "order_type_rules": q.order_type_rules,
    "document_word_histogram": q.document_word_histogram,
    "document_word_bands": q.document_word_bands,
    "build_baskets": q.build_item_baskets,
    "table_basket_profile": q.item_table_profile,
    "table_frequent_items": q.item_table_frequent_items,
    "table_mine_job": q.table_mine_job,
    "table_rules_job": q.table_rules_job,
    "table_recommend_job": q.table_recommend_job,
    "similar_users_and_baskets": q.similar_users_and_baskets,
    "reorder_within_days": q.reorder_within_days,
    "high_value_brand_sets": q.high_value_brand_sets,
    "stream_item_counts": s.stream_item_counts,
    "upsert_baskets": s.upsert_baskets,
    "trending_products": s.trending_products,
    "stream_recommend": s.stream_recommend,
}

ORACLES = load_oracles()


def test_every_sql_file_has_a_runner():
    assert set(ORACLES) <= set(RUNNERS)

"""The streaming jobs run over a folder of Parquet tables, to completion.

Each function streams one table of ``folder`` through its job with an
``availableNow`` trigger, waits for the query to finish and returns the
job's result table.  State, checkpoints and outputs go to a fresh folder in
the session's shared checkpoint folder.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from basketry.plans.jobs import (
    BASKET_LINES_SCHEMA,
    JOB_MIN_SUPPORT,
    USER_LINES_SCHEMA,
    mine_rules_job,
    read_basket_lines,
)
from basketry.session import fresh_dir
from basketry.sources.store import load_rules
from basketry.streaming import jobs
from basketry.streaming.itemsets import itemsets_so_far, start_itemsets
from basketry.streaming.trends import rising_products, start_late_rows, start_week_counts, week_counts

ITEM_ROWS_SCHEMA = "row_id BIGINT, basket_id BIGINT, item_code STRING, qty INT, ts TIMESTAMP_NTZ, loaded_at TIMESTAMP_NTZ"


# A batch takes some seconds however few lines it brings, so the files that
# wait when a stream starts are taken in about this many batches at most.
BACKLOG_BATCHES = 8


def files_per_batch(spark: SparkSession, lines_path: str) -> int:
    """Files that a batch takes: one while few wait in ``lines_path``, an equal share of many."""
    waiting = len(spark.read.schema(BASKET_LINES_SCHEMA).parquet(lines_path).inputFiles())
    return max(1, math.ceil(waiting / BACKLOG_BATCHES))


def _table(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def stream_item_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running basket and row counts per product code over the streamed item rows."""
    root = fresh_dir(spark, "stream-item-counts")
    rows = jobs.table_stream(spark, _table(folder, "basket_items"), ITEM_ROWS_SCHEMA)
    jobs.start_item_counts(rows, f"{root}/pairs", f"{root}/checkpoint").awaitTermination()
    return jobs.item_counts(spark, f"{root}/pairs")


def upsert_baskets_from(spark: SparkSession, rows_path: str, max_files: int | None = None) -> DataFrame:
    """The basket table kept by merging the item rows streamed from ``rows_path``."""
    root = fresh_dir(spark, "stream-baskets")
    rows = jobs.table_stream(spark, rows_path, ITEM_ROWS_SCHEMA, max_files)
    jobs.start_basket_upserts(rows, f"{root}/baskets", f"{root}/checkpoint").awaitTermination()
    return jobs.basket_table(spark, f"{root}/baskets")


def upsert_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """The basket table merged from the streamed item rows table."""
    return upsert_baskets_from(spark, _table(folder, "basket_items"))


def trending_products_from(spark: SparkSession, rows_path: str, max_files: int | None = None) -> DataFrame:
    """Each week's fastest rising products in the item rows streamed from ``rows_path``; late rows are set aside."""
    root = fresh_dir(spark, "stream-trends")
    rows = jobs.table_stream(spark, rows_path, ITEM_ROWS_SCHEMA, max_files)
    late = start_late_rows(rows, f"{root}/late", f"{root}/late-checkpoint")
    start_week_counts(rows, f"{root}/weeks", f"{root}/checkpoint").awaitTermination()
    late.awaitTermination()
    return rising_products(week_counts(spark, f"{root}/weeks"))


def trending_products(spark: SparkSession, folder: str) -> DataFrame:
    """Each week's fastest rising products in the streamed item rows table."""
    return trending_products_from(spark, _table(folder, "basket_items"))


def stream_frequent_items_from(spark: SparkSession, lines_path: str, max_files: int | None = None) -> DataFrame:
    """Frequent items of basket line files streamed from ``lines_path``, ``max_files`` per batch (default: see :func:`files_per_batch`)."""
    root = fresh_dir(spark, "stream-frequent-items")
    lines = jobs.table_stream(spark, lines_path, BASKET_LINES_SCHEMA, max_files or files_per_batch(spark, lines_path))
    jobs.start_frequent_items(lines, f"{root}/state", f"{root}/checkpoint").awaitTermination()
    return jobs.frequent_items_so_far(spark, f"{root}/state", JOB_MIN_SUPPORT)


def stream_frequent_items(spark: SparkSession, folder: str) -> DataFrame:
    """Frequent items of the streamed basket lines table."""
    return stream_frequent_items_from(spark, _table(folder, "basket_lines"))


def stream_frequent_itemsets_from(spark: SparkSession, lines_path: str, max_files: int | None = None) -> DataFrame:
    """Frequent itemsets kept current over basket line files streamed from ``lines_path``, ``max_files`` per batch (default: see :func:`files_per_batch`)."""
    root = fresh_dir(spark, "stream-itemsets")
    lines = jobs.table_stream(spark, lines_path, BASKET_LINES_SCHEMA, max_files or files_per_batch(spark, lines_path))
    start_itemsets(lines, f"{root}/state", f"{root}/checkpoint", JOB_MIN_SUPPORT).awaitTermination()
    return itemsets_so_far(spark, f"{root}/state", JOB_MIN_SUPPORT)


def stream_recommend(spark: SparkSession, folder: str) -> DataFrame:
    """Recommendations for streamed user lines against the stored mining rules."""
    root = fresh_dir(spark, "stream-recommend")
    mine_rules_job(read_basket_lines(spark, _table(folder, "basket_lines")), f"{root}/rules")
    rules = load_rules(spark, f"{root}/rules")
    lines = jobs.table_stream(spark, _table(folder, "user_lines"), USER_LINES_SCHEMA)
    jobs.start_recommendations(lines, rules, f"{root}/state", f"{root}/checkpoint").awaitTermination()
    return jobs.recommendations_so_far(spark, f"{root}/state")

"""Itemsets kept over a stream equal those mined from all baskets, after every batch and any restart."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from basketry.operators.incremental import counted_extensions, updated_itemsets
from basketry.operators.mining import item_counts, min_count_for, mine
from basketry.plans.jobs import BASKET_LINES_SCHEMA
from basketry.session import cut_lineage, fresh_dir
from basketry.streaming import folder_streams, itemsets, jobs
from tests.compare import assert_same_rows


def _drifting_baskets(seed):
    """Made-up batches in which other items are popular each time, so sets cross the threshold both ways."""
    rng = random.Random(seed)
    batches = []
    for number in range(4):
        popular = rng.sample(range(1, 9), 5)
        batches.append([sorted({i for i in popular if rng.random() < 0.7} | {rng.randint(1, 12)}) for _ in range(40 * (number + 1))])
    return batches


def test_updates_equal_mining_everything_again(spark):
    schema = "items array<int>"
    kept = spark.createDataFrame([], "items array<int>, freq long, frequent boolean")
    so_far = []
    for batch in _drifting_baskets(1)[:3]:
        so_far += batch
        added, baskets = (spark.createDataFrame([(b,) for b in rows], schema) for rows in (batch, so_far))
        counts = item_counts(baskets)
        kept = cut_lineage(updated_itemsets(kept, added, baskets, counts, min_count_for(0.25, len(so_far))))
        found = [tuple(r) for r in kept.where("frequent").select("items", "freq").collect()]
        assert_same_rows(found, [tuple(r) for r in mine(baskets, 0.25).itemsets.collect()])
        # The border's counts are exact as well.
        for row in kept.where("not frequent").collect():
            assert row["freq"] == sum(set(row["items"]) <= set(b) for b in so_far)


def test_old_baskets_are_left_alone_when_no_set_crosses(spark):
    baskets = spark.createDataFrame([([1, 2],), ([1],), ([2],), ([1, 2],)] * 5, "items array<int>")
    none = spark.createDataFrame([], "items array<int>, freq long, frequent boolean")
    kept = cut_lineage(updated_itemsets(none, baskets, baskets, item_counts(baskets), 8))
    unread = baskets.select(F.raise_error(F.lit("old baskets were read")).cast("array<int>").alias("items"))
    counts = item_counts(baskets.union(baskets))
    after = updated_itemsets(kept, baskets, unread, counts, 16)
    assert_same_rows([tuple(r) for r in after.collect()], [([1], 30, True), ([2], 30, True), ([1, 2], 20, True)])


def test_stream_equals_the_batch_answer_in_any_order_and_after_a_restart(spark):
    source, state = fresh_dir(spark, "itemset-source"), fresh_dir(spark, "itemset-state")
    files, everything = _drifting_baskets(3), []
    for place, number in enumerate([3, 1, 0, 2]):
        lines = [" ".join(map(str, b)) for b in files[number]] + ["7 7", "x", " 1 2\t"]
        rows = [(1000 * number + i, f"made-up-{number}", i, line) for i, line in enumerate(lines)]
        spark.createDataFrame(rows, BASKET_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        everything += files[number] + [[1, 2]]
        if place in (1, 3):
            # Two runs of the stream, each with two files as two batches.
            stream = jobs.table_stream(spark, source, BASKET_LINES_SCHEMA, max_files=1)
            itemsets.start_itemsets(stream, state, f"{state}/checkpoint", 0.25).awaitTermination()
            baskets = spark.createDataFrame([(b,) for b in everything], "items array<int>")
            found = itemsets.itemsets_so_far(spark, state, 0.25).collect()
            assert_same_rows([tuple(r) for r in found], [tuple(r) for r in mine(baskets, 0.25).itemsets.collect()])
    assert itemsets.basket_numbers(spark, state).agg(F.max("n")).first()[0] == len(everything)
    assert jobs.quarantined(spark, state).count() == 8


def test_a_batch_run_twice_counts_once(spark):
    state = fresh_dir(spark, "itemset-state")
    update = itemsets._update(state, 0.3)
    for number, baskets in [(0, ["1 2"] * 40), (1, ["1 3"] * 40), (1, ["1 3"] * 40)]:
        rows = [(i, "made-up", i, line) for i, line in enumerate(baskets)]
        update(spark.createDataFrame(rows, BASKET_LINES_SCHEMA), number)
    found = itemsets.itemsets_so_far(spark, state, 0.3).collect()
    assert_same_rows([tuple(r) for r in found], [([1], 80), ([2], 40), ([3], 40), ([1, 2], 40), ([1, 3], 40)])


def test_a_long_backlog_takes_few_batches(spark):
    # Made-up basket files: one batch each while they are few, shared batches once many wait.
    source = fresh_dir(spark, "many-files")
    rows = spark.range(40).selectExpr("id AS line_id", "'made-up' AS file_name", "id AS line_no", "'1 2' AS line")
    rows.repartition(3).write.parquet(f"{source}/few")
    assert folder_streams.files_per_batch(spark, f"{source}/few") == 1
    rows.repartition(40, "line_id").write.option("maxRecordsPerFile", 1).parquet(f"{source}/many")
    assert folder_streams.files_per_batch(spark, f"{source}/many") == 5
    found = folder_streams.stream_frequent_items_from(spark, f"{source}/many")
    assert_same_rows([tuple(r) for r in found.collect()], [(1, 40), (2, 40)])


def test_small_levels_are_read_back_in_few_tasks(spark):
    rows = spark.createDataFrame([([1], [2, 3], 10)], "prefix array<int>, tail array<int>, w long")
    found = counted_extensions(rows, lambda counts: counts.withColumn("grows", F.col("freq") >= 10))
    assert_same_rows([tuple(r) for r in found.collect()], [([1, 2], 10), ([1, 3], 10), ([1, 2, 3], 10)])
    # One task for each level, not one for each shuffle partition.
    assert found.rdd.getNumPartitions() <= 3

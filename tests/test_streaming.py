"""Streaming jobs: results equal the batch answers, and restarts neither lose nor repeat rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from basketry.plans.jobs import BASKET_LINES_SCHEMA, USER_LINES_SCHEMA
from basketry.session import fresh_dir
from basketry.streaming import jobs
from basketry.streaming.folder_streams import ITEM_ROWS_SCHEMA
from basketry.sources.tables import item_row_baskets
from tests.compare import assert_same_rows

ROW_SCHEMA = "row_id bigint, basket_id bigint, item_code string, qty int, ts timestamp_ntz, loaded_at timestamp_ntz"


def _rows(spark, rows):
    t = dt.datetime(2026, 1, 1)
    return spark.createDataFrame([(i, b, c, 1, t, t) for i, (b, c) in enumerate(rows)], ROW_SCHEMA)


@pytest.mark.parametrize("compact_every", [1, 2, 20])
def test_item_counts_and_upserts_survive_a_restart(spark, monkeypatch, compact_every):
    monkeypatch.setattr(jobs, "COMPACT_EVERY", compact_every)
    # Made-up item rows, delivered as three files in two runs; file three
    # carries a late row for a basket written in the first run.
    files = [
        [(1, "P-1"), (1, "P-2"), (2, "P-1"), (2, None)],
        [(3, "P-3"), (1, "P-1"), (3, "P-3")],
        [(2, "P-9"), (4, None)],
    ]
    source = fresh_dir(spark, "stream-source")
    root = fresh_dir(spark, "stream-state")
    offset = 0
    for run, chunk in enumerate([files[:2], files[2:]]):
        for rows in chunk:
            frame = _rows(spark, rows).withColumn("row_id", F.col("row_id") + offset)
            offset += len(rows)
            frame.coalesce(1).write.mode("append").parquet(source)
        stream = jobs.table_stream(spark, source, ITEM_ROWS_SCHEMA, max_files=1)
        jobs.start_item_counts(stream, f"{root}/pairs", f"{root}/cp-counts").awaitTermination()
        stream = jobs.table_stream(spark, source, ITEM_ROWS_SCHEMA, max_files=1)
        jobs.start_basket_upserts(stream, f"{root}/baskets", f"{root}/cp-baskets").awaitTermination()

    counts = jobs.item_counts(spark, f"{root}/pairs").collect()
    assert_same_rows([tuple(r) for r in counts], [("P-1", 2, 3), ("P-2", 1, 1), ("P-3", 1, 2), ("P-9", 1, 1)])
    table = jobs.basket_table(spark, f"{root}/baskets").collect()
    everything = spark.read.parquet(source)
    expected = item_row_baskets(everything).collect()
    assert_same_rows([tuple(r) for r in table], [tuple(r) for r in expected])
    assert {r["basket_id"]: list(r["items"]) for r in table}[2] == ["P-1", "P-9"]


def _lines(spark, folder, id_col, lines):
    """Add one file of made-up lines to ``folder``."""
    schema = f"{id_col} bigint, file_name string, line_no bigint, line string"
    rows = [(number, "made-up", number, line) for number, line in lines]
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_frequent_items_and_quarantine_survive_a_restart(spark):
    source, state = fresh_dir(spark, "basket-source"), fresh_dir(spark, "basket-state")
    for files in [[[(1, "1 2"), (2, "x")], [(3, "1 3")]], [[(4, "2 2"), (5, "1 2")]]]:
        for lines in files:
            _lines(spark, source, "line_id", lines)
        stream = jobs.table_stream(spark, source, BASKET_LINES_SCHEMA, max_files=1)
        jobs.start_frequent_items(stream, state, f"{state}/checkpoint").awaitTermination()
    found = jobs.frequent_items_so_far(spark, state, 0.5).collect()
    assert_same_rows([tuple(r) for r in found], [(1, 3), (2, 2)])
    assert sorted(r["line_id"] for r in jobs.quarantined(spark, state).collect()) == [2, 4]


def test_recommendations_and_quarantine_survive_a_restart(spark):
    source, state = fresh_dir(spark, "user-source"), fresh_dir(spark, "user-state")
    rules = spark.createDataFrame([([1], 2, 0.9), ([1, 2], 3, 0.8)], "antecedent array<int>, consequent int, confidence double")
    for files in [[[(1, "1"), (2, "x")], [(3, "2 1")]], [[(4, "7")]]]:
        for lines in files:
            _lines(spark, source, "user_no", lines)
        stream = jobs.table_stream(spark, source, USER_LINES_SCHEMA, max_files=1)
        jobs.start_recommendations(stream, rules, state, f"{state}/checkpoint").awaitTermination()
    found = jobs.recommendations_so_far(spark, state).collect()
    assert_same_rows([tuple(r) for r in found], [(1, 2), (3, 3), (4, None)])
    assert [r["user_no"] for r in spark.read.parquet(f"{state}/quarantine").collect()] == [2]

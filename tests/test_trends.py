"""Weekly trends of a stream against plain counting: late rows, restarts and dropped state."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from basketry.session import fresh_dir
from basketry.streaming import jobs, trends
from basketry.streaming.folder_streams import ITEM_ROWS_SCHEMA
from tests.compare import assert_same_rows

START = dt.datetime(2026, 1, 5)  # A Monday.


def _plain_trends(rows, places):
    baskets = defaultdict(set)
    for _, basket, code, _, ts, loaded in rows:
        if code and ts and loaded <= ts + dt.timedelta(days=28):
            baskets[ts.date() - dt.timedelta(days=ts.weekday()), code].add(basket)
    weeks = {week for week, _ in baskets}
    found = []
    for week in weeks:
        before = week - dt.timedelta(days=7)
        rises = []
        for (w, code), held in baskets.items():
            previous = len(baskets.get((before, code), ()))
            if w == week and before in weeks and len(held) > previous:
                rises.append((previous - len(held), code, len(held), previous))
        found += [(week, i, code, n, previous) for i, (_, code, n, previous) in enumerate(sorted(rises)[:places])]
    return found


def test_late_rows_count_until_their_week_closes(spark):
    rng = random.Random(4)
    # Made-up scans over twenty weeks; some rows load weeks later, a few too late, some twice.
    rows = []
    for i in range(4000):
        ts = START + dt.timedelta(minutes=rng.randrange(20 * 7 * 24 * 60))
        late = dt.timedelta(days=rng.choice([0] * 12 + [20, 28, 29]), seconds=0 if i % 9 else 1)
        row = (i, rng.randrange(900), rng.choice([None, "P-1", "P-2", "P-3", "P-4", "P-5"]), 1, ts if i % 50 else None, ts + late)
        rows += [row] * rng.choice([1, 1, 2])
    rows.sort(key=lambda r: r[5])
    source, state = fresh_dir(spark, "trend-source"), fresh_dir(spark, "trend-state")
    size = len(rows) // 6 + 1
    for run in range(2):
        for part in range(3 * run, 3 * run + 3):
            frame = spark.createDataFrame(rows[part * size : (part + 1) * size], ITEM_ROWS_SCHEMA)
            frame.coalesce(1).write.mode("append").parquet(source)
        stream = jobs.table_stream(spark, source, ITEM_ROWS_SCHEMA, max_files=1)
        trends.start_late_rows(stream, f"{state}/late", f"{state}/late-checkpoint").awaitTermination()
        query = trends.start_week_counts(stream, f"{state}/weeks", f"{state}/checkpoint")
        query.awaitTermination()
        found = trends.rising_products(trends.week_counts(spark, f"{state}/weeks"), 3).collect()
        assert_same_rows([tuple(r) for r in found], _plain_trends(rows[: 3 * size * (run + 1)], 3))
    kept = query.lastProgress.stateOperators[0].numRowsTotal
    # Weeks that closed have left the state: at most six of the twenty are still open.
    counted = trends.week_counts(spark, f"{state}/weeks").agg({"baskets": "sum"}).first()[0]
    assert 0 < kept < 0.4 * counted
    late = sum(r[4] is None or r[5] > r[4] + dt.timedelta(days=28) for r in rows)
    assert spark.read.parquet(f"{state}/late").count() == late > 0

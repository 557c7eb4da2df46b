"""Similar sets and follow-up purchases against comparing every pair."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from basketry.operators import followups
from basketry.operators.followups import followed_within
from tests.compare import assert_same_rows


@pytest.mark.parametrize("days", [1, 7, 30])
def test_follow_ups_match_comparing_all_purchases(spark, days):
    rng = random.Random(days)
    start = dt.date(1969, 12, 1)  # Buckets before and after day 0.
    orders = [(n, rng.randrange(8), start + dt.timedelta(days=rng.randrange(90))) for n in range(160)]
    orders += [(200, 99, start), (201, 99, start + dt.timedelta(days=days)), (202, 99, start + dt.timedelta(days=2 * days + 1))]
    rows = [(o, who, day, rng.choice("abc")) for o, who, day in orders for _ in range(3)]
    nulls = [(300, None, start, "a"), (301, 1, None, "a"), (302, 1, start, None)]
    table = spark.createDataFrame(rows + nulls, "o int, who int, day date, brand string")
    bought = set(rows)
    wanted = []
    for item in "abc":
        purchases = [r for r in bought if r[3] == item]
        for later in "abc":
            followed = sum(any(r[1] == p[1] and r[3] == later and 1 <= (r[2] - p[2]).days <= days for r in bought) for p in purchases)
            if followed:
                wanted.append((item, later, len(purchases), followed))
    found = followed_within(table, days, "who", "o", "day", "brand").collect()
    assert_same_rows([tuple(r) for r in found], wanted)


def test_follow_ups_use_more_tasks_for_more_purchases(spark, monkeypatch):
    monkeypatch.setattr(followups, "TASK_ROWS", 10)
    rows = [(n, n % 50, dt.date(2026, 1, 1) + dt.timedelta(days=n // 50), "a") for n in range(1000)]
    table = spark.createDataFrame(rows, "o int, who int, day date, brand string")
    found = followed_within(table, 30, "who", "o", "day", "brand")
    assert [tuple(r) for r in found.collect()] == [("a", "a", 1000, 950)]
    assert found._jdf.queryExecution().toString().count(", 101), REPARTITION_BY_NUM") >= 3
